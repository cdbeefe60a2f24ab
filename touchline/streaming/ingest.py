"""Streaming ingestion of player registration lines and new matches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.columns import PLAYER_SLOT_COLUMNS
from touchline.operators.lookup import materialize_lookup
from touchline.plans.lineups import (
    PLAYER_BIO_COLUMNS,
    LINEUP_FEATURES,
    MATCH_ORDER,
    PLAYER_KEY,
    lineup_averages,
    to_player_appearances,
    with_lineup_features,
)
from touchline.plans.player_files import LINE_STATUSES, classify_lines, route_lines
from touchline.sources.keyed_table import KeyedTable
from touchline.sources.storage import materialize, new_output_path
from touchline.sources.tables import read_table
from touchline.streaming.feeds import (
    FILES_PER_BATCH,
    append_batches,
    read_appended,
    read_feed,
)
from touchline.streaming.rating_history import RatingHistory

FILE_COUNTS_TABLE = "file_counts"
LINEUPS_TABLE = "lineup_features"
LINEUPS_SCHEMA = ", ".join(
    ["match_api_id bigint", *(f"{name} double" for name in LINEUP_FEATURES)]
)


def stream_player_csv_ingest(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append valid lines as typed players, quarantine invalid ones and return counts per file."""
    folder = f"{out_dir or new_output_path(spark, 'stream')}/player_ingest"
    status_count_exprs = {
        f"{status}_lines": f"count_if(status = '{status}')" for status in LINE_STATUSES
    }
    count_exprs = {"line_count": "count(*)", **status_count_exprs}

    def transform_batch(batch: DataFrame) -> dict[str, DataFrame]:
        classified = materialize(batch)
        aggregations = (F.expr(sql).alias(name) for name, sql in count_exprs.items())
        file_counts = classified.groupBy("file_name").agg(*aggregations)
        return {**route_lines(classified), FILE_COUNTS_TABLE: file_counts}

    lines = read_feed(spark, source_dir, "player_lines", files_per_batch)
    append_batches(classify_lines(lines), folder, transform_batch)
    schema = ", ".join(
        ["file_name string", *(f"{name} bigint" for name in count_exprs)]
    )
    batch_counts = read_appended(spark, folder, FILE_COUNTS_TABLE, schema)
    return batch_counts.groupBy("file_name").agg(
        *(F.sum(name).alias(name) for name in count_exprs)
    )


def stream_lineup_features(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append each incoming match with its lineup demographics and ratings as of the match date.

    The first run in ``out_dir`` partitions the player tables by player and period. Each micro-batch
    then reads only the partitions for its own players and dates.
    """
    folder = f"{out_dir or new_output_path(spark, 'stream')}/lineups"
    player_bios = KeyedTable(spark, f"{folder}/players", [PLAYER_KEY])
    if player_bios.latest_version() is None:
        player_bios.replace(
            read_table(spark, source_dir, "players").select(
                PLAYER_KEY, *PLAYER_BIO_COLUMNS
            )
        )
    snapshots = read_table(spark, source_dir, "player_attributes")
    history = RatingHistory.stored_once(snapshots, f"{folder}/rating_history")

    def transform_batch(matches: DataFrame) -> dict[str, DataFrame]:
        appearances = to_player_appearances(matches)
        player_ids = materialize_lookup(appearances.select(PLAYER_KEY).distinct())
        players = player_bios.read_near(player_ids).join(
            player_ids, PLAYER_KEY, "left_semi"
        )
        feature_inputs = map(materialize, (players, history.snapshots_for(appearances)))
        averages = lineup_averages(matches, *feature_inputs)
        return {
            LINEUPS_TABLE: with_lineup_features(
                matches.select("match_api_id"), averages
            )
        }

    matches = read_feed(spark, source_dir, "league_matches", files_per_batch)
    append_batches(
        matches.select(*MATCH_ORDER, *PLAYER_SLOT_COLUMNS), folder, transform_batch
    )
    return read_appended(spark, folder, LINEUPS_TABLE, LINEUPS_SCHEMA)
