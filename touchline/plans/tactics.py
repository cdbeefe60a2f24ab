"""Team tactics features, taken from the previous season so that they are known at kick-off."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.columns import SIDES, TACTIC_COLUMNS, prefix_with_sides
from touchline.functions.seasons import previous_season, season_from_date
from touchline.operators.latest import latest_rows
from touchline.operators.lookup import materialize_lookup
from touchline.sources.tables import read_table

SIDE_TACTICS = prefix_with_sides(TACTIC_COLUMNS)
SEASON_TACTICS_KEY = ("team_api_id", "season")

# Maps each home-minus-away difference feature to its source tactic column.
TACTIC_DIFFERENCES = {
    "diff_speed": "buildupplayspeed",
    "diff_shooting": "chancecreationshooting",
    "diff_pressure": "defencepressure",
}


def season_tactics(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot row per team and season. Also supports streaming DataFrames."""
    with_season = snapshots.select(
        "team_api_id",
        season_from_date("attr_date").alias("season"),
        "id",
        "attr_date",
        *TACTIC_COLUMNS,
    )
    return latest_rows(with_season, SEASON_TACTICS_KEY, ["attr_date", "id"])


def build_tactic_differences() -> dict[str, Column]:
    """Build the three home-minus-away tactic columns, each null if either side is null."""
    return {
        name: F.expr(f"home_{tactic} - away_{tactic}")
        for name, tactic in TACTIC_DIFFERENCES.items()
    }


def with_previous_tactics(matches: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add ``prev_season``, both teams' latest tactics from that season, and their differences."""
    latest_tactics = materialize_lookup(
        season_tactics(snapshots).drop("id", "attr_date")
    )
    matches = matches.withColumn("prev_season", previous_season("season"))
    for side in SIDES:
        team_key = f"{side}_team_api_id"
        side_tactics = latest_tactics.selectExpr(
            f"team_api_id AS {team_key}",
            "season AS prev_season",
            *(f"{tactic} AS {side}_{tactic}" for tactic in TACTIC_COLUMNS),
        )
        matches = matches.join(side_tactics, [team_key, "prev_season"], "left")
    return matches.withColumns(build_tactic_differences())


def last_tactics_per_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each team's latest tactics in each July-to-June season."""
    return season_tactics(read_table(spark, source_dir, "team_attributes"))


def previous_season_tactics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return both teams' previous-season tactics per match, with no fallback to older seasons."""
    matches = read_table(spark, source_dir, "league_matches")
    return with_previous_tactics(
        matches.select("match_api_id", "season", *prefix_with_sides(["team_api_id"])),
        read_table(spark, source_dir, "team_attributes"),
    ).select("match_api_id", "prev_season", *SIDE_TACTICS, *TACTIC_DIFFERENCES)
