"""Maintain the latest state of matches, ratings and tactics from rows that may arrive out of order.

The latest state is aggregated by each row's event date and id, never by arrival order. Spark keeps
one state row per key and partially aggregates a hot key's rows within each task before the shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.columns import RATING_COLUMNS
from touchline.operators.latest import last_non_null
from touchline.plans.lineups import PLAYER_KEY, SNAPSHOT_ORDER
from touchline.plans.maintenance import MATCH_KEY, get_latest_versions
from touchline.plans.tactics import SEASON_TACTICS_KEY, season_tactics
from touchline.sources.keyed_table import KeyedTable
from touchline.sources.storage import new_output_path
from touchline.streaming.feeds import FILES_PER_BATCH, keep_current, read_feed


def stream_match_upserts(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert each match's latest version. A late-arriving older version never overwrites it."""
    updates = read_feed(spark, source_dir, "match_updates", files_per_batch)
    path = f"{out_dir or new_output_path(spark, 'stream')}/match_versions"
    return keep_current(
        get_latest_versions(updates), KeyedTable(spark, path, MATCH_KEY)
    )


def stream_season_tactics(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain each team's latest tactics per season. Late-arriving snapshots can update past seasons."""
    snapshots = read_feed(spark, source_dir, "team_attributes", files_per_batch)
    path = f"{out_dir or new_output_path(spark, 'stream')}/season_tactics"
    return keep_current(
        season_tactics(snapshots), KeyedTable(spark, path, SEASON_TACTICS_KEY)
    )


def stream_latest_ratings(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the latest non-null value of each rating per player. Nulls never overwrite a value."""
    snapshots = read_feed(spark, source_dir, "player_attributes", files_per_batch)
    latest = snapshots.groupBy(PLAYER_KEY).agg(
        F.count("*").alias("snapshots"),
        F.max("attr_date").alias("last_attr_date"),
        *(last_non_null(rating, SNAPSHOT_ORDER) for rating in RATING_COLUMNS),
    )
    path = f"{out_dir or new_output_path(spark, 'stream')}/latest_ratings"
    return keep_current(latest, KeyedTable(spark, path, [PLAYER_KEY]))
