"""Source table profiling: row counts, nulls, referential integrity and bookmaker coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.columns import (
    BOOKMAKERS,
    PLAYER_SLOT_COLUMNS,
    get_odds_columns,
    prefix_with_sides,
)
from touchline.concurrency import run_concurrently
from touchline.functions.sql_text import format_identifiers, text_literal
from touchline.operators.profile import null_profile, preview
from touchline.operators.reshape import aggregate_to_rows, union_all
from touchline.plans.lineups import to_player_appearances
from touchline.plans.raw_tables import by_table
from touchline.sources.schemas import SOURCE_TABLES
from touchline.sources.tables import read_table, read_tables

PREVIEW_ROWS = 3


def preview_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each source table's size, plus its first and last three rows by id as JSON."""
    tables = read_tables(spark, source_dir, SOURCE_TABLES)
    previews = run_concurrently(
        spark, lambda df: preview(df, "id", PREVIEW_ROWS), tables.values()
    )
    return by_table(dict(zip(tables, previews, strict=True)))


def raw_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return null counts for every source column, ranked in descending order within each table."""
    tables = read_tables(spark, source_dir, SOURCE_TABLES)
    return by_table(
        {name: null_profile(table) for name, table in tables.items()}
    ).select(
        "table_name",
        "column_name",
        "row_count",
        "null_count",
        F.try_divide("null_count", "row_count").alias("null_share"),
        "null_rank",
    )


def odds_coverage_by_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the matches each bookmaker priced per season, to decide whose odds to keep."""

    def build_coverage_exprs(bookmaker: str) -> dict[str, str]:
        odds_count = " + ".join(
            f"int({column} IS NOT NULL)" for column in get_odds_columns(bookmaker)
        )
        return {
            "bookmaker": text_literal(bookmaker),
            "match_count": "count(*)",
            "fully_priced": f"count_if({odds_count} = 3)",
            "partly_priced": f"count_if({odds_count} IN (1, 2))",
            "coverage": f"count_if({odds_count} = 3) / count(*)",
        }

    matches = read_table(spark, source_dir, "league_matches")
    return aggregate_to_rows(matches, ["season"], map(build_coverage_exprs, BOOKMAKERS))


def raw_integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count orphaned foreign keys, missing results and duplicates in the source tables.

    Failed checks do not stop the job. Duplicates are detected by counting rows per key rather than
    comparing rows, so each task emits one row per key regardless of the number of duplicates.
    """
    tables = read_tables(spark, source_dir, SOURCE_TABLES)
    matches = tables["league_matches"]
    team_ids = tables["teams"].select("team_api_id")
    player_ids = tables["players"].select("player_api_id")
    return union_all(
        [
            _check_competitions(
                matches,
                tables["countries"].select("id"),
                tables["leagues"].select("id"),
            ),
            _check_fixtures(matches, team_ids),
            _check_lineups_and_results(matches, player_ids),
            _check_snapshots(
                tables["player_attributes"], player_ids, "rating", "player"
            ),
            _check_snapshots(tables["team_attributes"], team_ids, "tactics", "team"),
        ]
    )


def _check_competitions(
    matches: DataFrame, country_ids: DataFrame, league_ids: DataFrame
) -> DataFrame:
    counts = _count_rows(matches, "country_id", "league_id")
    counts = _join_known_ids(
        _join_known_ids(counts, "country_id", country_ids), "league_id", league_ids
    )
    return _summarize_checks(
        counts,
        match_unknown_country="IF(known_country_id IS NULL, n, 0)",
        match_unknown_league="IF(known_league_id IS NULL, n, 0)",
    )


def _check_fixtures(matches: DataFrame, team_ids: DataFrame) -> DataFrame:
    home_key, away_key = prefix_with_sides(["team_api_id"])
    fixture_counts = _count_rows(matches, "match_date", home_key, away_key)
    return _summarize_checks(
        _join_known_ids(
            _join_known_ids(fixture_counts, home_key, team_ids), away_key, team_ids
        ),
        match_unknown_team=f"IF(known_{home_key} IS NULL OR known_{away_key} IS NULL, n, 0)",
        match_repeated_fixture="n - 1",
    )


def _check_lineups_and_results(matches: DataFrame, player_ids: DataFrame) -> DataFrame:
    unknown_player_counts = (
        to_player_appearances(matches, ["id"])
        .join(player_ids, "player_api_id", "left_anti")
        .agg(F.lit(0).alias("n"), F.count_distinct("id").alias("unknown_player"))
    )
    players = f"array_compact(array({format_identifiers(PLAYER_SLOT_COLUMNS)}))"
    row_check_counts = matches.selectExpr(
        "count(*) AS n",
        "count_if(home_team_goal IS NULL OR away_team_goal IS NULL) AS missing_goals",
        f"count_if(size(array_distinct({players})) < size({players})) AS repeated_player",
    )
    return _summarize_checks(
        union_all([row_check_counts, unknown_player_counts]),
        match_unknown_player="unknown_player",
        match_missing_goals="missing_goals",
        match_repeated_player="repeated_player",
    )


def _check_snapshots(
    snapshots: DataFrame, entity_ids: DataFrame, check_prefix: str, entity: str
) -> DataFrame:
    key = f"{entity}_api_id"
    entity_counts = (
        _count_rows(snapshots, key, "attr_date")
        .groupBy(key)
        .agg(F.sum("n").alias("n"), F.count("*").alias("dates"))
    )
    failure_exprs = {
        f"{check_prefix}_unknown_{entity}": f"IF(known_{key} IS NULL, n, 0)",
        f"{check_prefix}_repeated_date": "n - dates",
    }
    return _summarize_checks(
        _join_known_ids(entity_counts, key, entity_ids), **failure_exprs
    )


def _count_rows(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count("*").alias("n"))


def _join_known_ids(df: DataFrame, key: str, unique_ids: DataFrame) -> DataFrame:
    """Add ``known_<key>``, which is null where the key has no match in ``unique_ids``."""
    return df.join(
        unique_ids.toDF(f"known_{key}"), F.expr(f"{key} = known_{key}"), "left"
    )


def _summarize_checks(counts: DataFrame, **failure_exprs: str) -> DataFrame:
    """Sum each group's row count ``n`` and failure counts into one report row per check."""
    row_exprs = (
        {
            "check_name": text_literal(name),
            "checked_rows": "coalesce(sum(n), 0)",
            "failed_rows": f"coalesce(sum({failure_expr}), 0)",
        }
        for name, failure_expr in failure_exprs.items()
    )
    return aggregate_to_rows(counts, [], row_exprs)
