"""Build the feature table: one row per eligible match, using only data known before kick-off."""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from touchline.columns import (
    SELECTED_ODDS_COLUMNS,
    ODDS_COLUMNS,
    PLAYER_POSITION_COLUMNS,
    PLAYER_SLOT_COLUMNS,
    RATING_COLUMNS,
    MATCH_REPORT_COLUMNS,
    prefix_with_sides,
)
from touchline.concurrency import run_concurrently
from touchline.functions.seasons import SPLIT_SEASONS
from touchline.functions.sql_text import text_literal
from touchline.operators.profile import null_profile
from touchline.operators.reshape import aggregate_to_rows, drop_columns_strict, melt
from touchline.plans.form import (
    FORM_METRICS,
    HEAD_TO_HEAD_METRICS,
    get_matches_with_complete_form,
    with_head_to_head,
    with_outcome,
)
from touchline.plans.lineups import (
    DEMOGRAPHIC_METRICS,
    DEMOGRAPHIC_FEATURES,
    COMPOSITE_SKILLS,
    LINEUP_FEATURES,
    SKILL_FEATURES,
    compute_average_demographics,
    get_side_average_columns,
    lineup_averages,
    with_lineup_features,
)
from touchline.plans.season_progress import STAGE_KEY, build_season_progress_lookup
from touchline.plans.tactics import (
    SIDE_TACTICS,
    TACTIC_DIFFERENCES,
    with_previous_tactics,
)
from touchline.session import ROW_LIMITED_ARROW_SETTINGS, with_session_settings
from touchline.sources.csv_files import write_csv
from touchline.sources.schemas import COUNT_TYPE, ID_TYPE, NUMBER_TYPE, TEXT
from touchline.sources.storage import (
    materialize_columns,
    new_output_path,
    write_scratch_table,
)
from touchline.sources.tables import read_table, read_tables, store_table

FEATURE_TABLE = "feature_table"
FEATURE_CSV = "feature_table.csv"

# Columns that no feature is derived from: post-match reports, and odds from
# bookmakers that cover too few matches.
UNUSED_COLUMNS = (
    "country_id",
    *MATCH_REPORT_COLUMNS,
    *PLAYER_POSITION_COLUMNS,
    *(column for column in ODDS_COLUMNS if column not in SELECTED_ODDS_COLUMNS),
)

MATCH_FEATURE_COLUMNS = (
    "match_api_id",
    "id",
    "league_id",
    "season",
    "stage",
    "match_date",
    *prefix_with_sides(["team_api_id"]),
    "match_year",
    "match_month",
    "outcome",
    *prefix_with_sides(FORM_METRICS),
    *HEAD_TO_HEAD_METRICS,
    "prev_season",
    *SIDE_TACTICS,
    *TACTIC_DIFFERENCES,
    *DEMOGRAPHIC_FEATURES,
    "match_importance",
    "match_phase",
)
FEATURE_TABLE_COLUMNS = (
    *(
        column
        for column in MATCH_FEATURE_COLUMNS
        if column not in ("match_api_id", "match_date")
    ),
    *SELECTED_ODDS_COLUMNS,
    *SKILL_FEATURES,
)

# All other feature table columns are doubles.
_COLUMN_TYPE_OVERRIDES = {
    **dict.fromkeys(("id", "league_id", *prefix_with_sides(["team_api_id"])), ID_TYPE),
    **dict.fromkeys(("season", "prev_season", "outcome"), TEXT),
    **dict.fromkeys(("stage", "match_year", "match_month", "match_phase"), COUNT_TYPE),
    **dict.fromkeys(("h2h_wins_last3", "h2h_nobs"), COUNT_TYPE),
}
FEATURE_TABLE_SCHEMA = StructType(
    [
        StructField(name, _COLUMN_TYPE_OVERRIDES.get(name, NUMBER_TYPE))
        for name in FEATURE_TABLE_COLUMNS
    ]
)

# Match metadata. These columns are grouping keys for median imputation, not features.
CONTEXT_COLUMNS = (
    "league_id",
    "season",
    "prev_season",
    *prefix_with_sides(["team_api_id"]),
)
FEATURES = tuple(
    c for c in FEATURE_TABLE_COLUMNS if c not in ("id", *CONTEXT_COLUMNS, "outcome")
)
SIDE_AVERAGES = get_side_average_columns(
    [*DEMOGRAPHIC_METRICS, *RATING_COLUMNS, *COMPOSITE_SKILLS]
)

DEFAULT_AUDIT_CUTOFF = datetime(2015, 1, 1)
AUDIT_TOLERANCE = 1e-9


class RawTables(NamedTuple):
    """The four source tables that features are derived from."""

    league_matches: DataFrame
    team_attributes: DataFrame
    players: DataFrame
    player_attributes: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str) -> "RawTables":
        """Read the tables from ``source_dir``."""
        return cls(**read_tables(spark, source_dir, cls._fields))

    def before(self, cutoff: datetime) -> "RawTables":
        """Return the tables filtered to matches and snapshots dated strictly before ``cutoff``."""
        cutoff_ts = F.lit(cutoff.isoformat()).cast("timestamp_ntz")
        return self._replace(
            league_matches=self.league_matches.filter(F.col("match_date") < cutoff_ts),
            team_attributes=self.team_attributes.filter(F.col("attr_date") < cutoff_ts),
            player_attributes=self.player_attributes.filter(
                F.col("attr_date") < cutoff_ts
            ),
        )


def build_team_features(matches: DataFrame, tactics: DataFrame) -> DataFrame:
    """Build all features that do not depend on line-ups, for matches with complete form.

    Form is computed over all matches; head-to-head records and season progress use only the
    eligible ones. These are materialized as Parquet because several steps read them, and most
    need only a few columns.
    """
    form = get_matches_with_complete_form(matches).select(
        "match_api_id", *prefix_with_sides(FORM_METRICS)
    )
    pruned = matches.drop(*UNUSED_COLUMNS, *PLAYER_SLOT_COLUMNS)
    eligible_matches = materialize_columns(pruned.join(form, "match_api_id"))
    progress_lookup = build_season_progress_lookup(eligible_matches)
    enriched = with_previous_tactics(with_head_to_head(eligible_matches), tactics)
    return with_outcome(enriched).join(progress_lookup, STAGE_KEY, "left")


def feature_rows(
    raw: RawTables, columns: Sequence[str] = FEATURE_TABLE_COLUMNS
) -> DataFrame:
    """Compute the feature table rows for all seasons, without imputation.

    ``columns`` may include side averages not in the table, which are computed in the same pass.
    Fails if a column to be dropped is missing from the match table, since that means its schema
    has drifted from the one these features were designed for.
    """
    matches = drop_columns_strict(
        raw.league_matches, [*UNUSED_COLUMNS, *PLAYER_SLOT_COLUMNS]
    )
    lineup_cols = [
        name for name in SIDE_AVERAGES if name in (*LINEUP_FEATURES, *columns)
    ]

    def compute_team_features() -> DataFrame:
        return build_team_features(matches, raw.team_attributes)

    def compute_lineup_features() -> DataFrame:
        averages = lineup_averages(
            raw.league_matches, raw.players, raw.player_attributes
        )
        selected = averages.select("match_api_id", *lineup_cols)
        path = write_scratch_table(
            with_session_settings(selected, ROW_LIMITED_ARROW_SETTINGS)
        )
        return selected.sparkSession.read.schema(selected.schema).parquet(path)

    feature_dfs = run_concurrently(
        matches.sparkSession,
        lambda build: build(),
        [compute_team_features, compute_lineup_features],
    )
    return with_lineup_features(*feature_dfs, lineup_cols).selectExpr(*columns)


def write_feature_table(
    spark: SparkSession, source_dir: str, out_dir: str, csv: bool = False
) -> DataFrame:
    """Write the feature table to ``out_dir``, optionally also as CSV; return the stored rows."""
    stored = store_table(
        feature_rows(RawTables.read(spark, source_dir)), out_dir, FEATURE_TABLE
    )
    if csv:
        write_csv(stored, out_dir, FEATURE_CSV)
    return stored


def count_changed_values(left: DataFrame, right: DataFrame, join_key: str) -> DataFrame:
    """Count the differing values per column among rows present in both DataFrames."""

    def build_diff_aggregates(name: str, is_double: bool) -> dict[str, str]:
        is_unchanged = f"a.{name} <=> b.{name}"
        if is_double:
            is_unchanged = f"coalesce(abs(a.{name} - b.{name}) <= {AUDIT_TOLERANCE}, {is_unchanged})"
        return {
            "column_name": text_literal(name),
            "compared_rows": "count(*)",
            "changed_rows": f"count_if(NOT {is_unchanged})",
        }

    fields = [field for field in left.schema if field.name != join_key]
    aggregates = (
        build_diff_aggregates(field.name, isinstance(field.dataType, DoubleType))
        for field in fields
    )
    return aggregate_to_rows(
        left.alias("a").join(right.alias("b"), join_key), [], aggregates
    )


def build_match_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the outcome and features of each eligible match.

    The features cover form, head-to-head records, tactics, line-up demographics and season progress.
    """
    matches = read_table(spark, source_dir, "league_matches")
    team_features = build_team_features(
        matches.drop(*ODDS_COLUMNS), read_table(spark, source_dir, "team_attributes")
    )
    demographics = compute_average_demographics(
        matches, read_table(spark, source_dir, "players")
    )
    return with_lineup_features(team_features, demographics).select(
        *MATCH_FEATURE_COLUMNS
    )


def build_feature_table(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, csv: bool = False
) -> DataFrame:
    """Write the feature table and return it in long format, one row per match and feature."""
    stored = write_feature_table(
        spark, source_dir, out_dir or new_output_path(spark, "features"), csv
    )
    passthrough_cols = [*CONTEXT_COLUMNS, "outcome"]
    long_df = melt(
        stored, ["id", *passthrough_cols], FEATURES, "feature_name", "feature_value"
    )
    return long_df.select("id", "feature_name", *passthrough_cols, "feature_value")


def feature_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the nulls in each column of the feature table, overall and in the training seasons."""
    train_filter = f"season IN ({', '.join(map(text_literal, SPLIT_SEASONS['train']))})"
    return null_profile(
        feature_rows(RawTables.read(spark, source_dir)), {"train": train_filter}
    )


def feature_leak_audit(
    spark: SparkSession, source_dir: str, cutoff: datetime = DEFAULT_AUDIT_CUTOFF
) -> DataFrame:
    """Count, per column, the pre-cutoff matches whose value changes when later data is removed.

    Changed rows indicate look-ahead leakage. This is by design for ``match_importance`` and
    ``match_phase``, which are computed relative to full seasons.
    """
    raw = RawTables.read(spark, source_dir)
    full_features, cutoff_features = run_concurrently(
        spark, feature_rows, [raw, raw.before(cutoff)]
    )
    return count_changed_values(full_features, cutoff_features, "id")
