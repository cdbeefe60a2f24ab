"""Match outcome labels, plus recent-form and head-to-head features from earlier results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from touchline.columns import SIDES, prefix_with_sides
from touchline.functions.numeric import smoothed_rate
from touchline.functions.outcomes import (
    label_from_goals,
    outcome_flags,
    outcome_from_goals,
    win_flag,
)
from touchline.operators.reshape import spread
from touchline.operators.windows import lagged_weighted_means, with_lookback_columns
from touchline.sources.tables import read_table

# Weights of a team's previous five matches, from oldest to newest.
FORM_WEIGHTS = (1, 2, 3, 4, 5)
FORM_WINDOW_SIZE = len(FORM_WEIGHTS)
FORM_INPUTS = {
    "wins_last5": "is_win",
    "avg_gs_last5": "goals_for",
    "avg_gc_last5": "goals_against",
}
FORM_METRICS = tuple(FORM_INPUTS)
FORM_KEY = ("match_api_id", "side")
FORM_COLUMNS = (*FORM_KEY, "team_id", "match_date", *FORM_METRICS)
APPEARANCE_ORDER = ("match_date", "match_api_id", "side_no")

# Use a team pair's last three meetings, smoothed with a prior of one home win in two meetings.
HEAD_TO_HEAD_WINDOW_SIZE = 3
PRIOR_MEETINGS = 2
PRIOR_HOME_WIN_RATE = 0.5
TEAM_PAIR_KEY = ("team_low", "team_high")
MEETING_ORDER = ("match_date", "match_api_id")
HEAD_TO_HEAD_METRICS = ("h2h_wins_last3", "h2h_nobs", "h2h_win_rate_last3")


def with_outcome(matches: DataFrame) -> DataFrame:
    """Add ``match_year``, ``match_month`` and the ``outcome`` text."""
    return matches.withColumns(
        {
            "match_year": F.year("match_date"),
            "match_month": F.month("match_date"),
            "outcome": outcome_from_goals(),
        }
    )


def to_team_appearances(matches: DataFrame) -> DataFrame:
    """Unpivot each match into one row per team. ``side_no`` sorts home before away."""
    stack_expr = """stack(2,
        'home', 0, home_team_api_id, home_team_goal, away_team_goal,
        'away', 1, away_team_api_id, away_team_goal, home_team_goal
    ) AS (side, side_no, team_id, goals_for, goals_against)"""
    appearances = matches.selectExpr("match_api_id", "match_date", stack_expr)
    return appearances.withColumn("is_win", win_flag("goals_for", "goals_against"))


def with_form(appearances: DataFrame) -> DataFrame:
    """Add the weighted means of each team's wins and goals over its previous five matches."""
    build_window_columns = lagged_weighted_means(FORM_INPUTS, FORM_WEIGHTS)
    return with_lookback_columns(
        appearances,
        ["team_id"],
        APPEARANCE_ORDER,
        FORM_WINDOW_SIZE,
        build_window_columns,
    )


def get_matches_with_complete_form(matches: DataFrame) -> DataFrame:
    """Return both teams' ids and form for matches where all six form metrics are non-null."""
    complete_form = with_form(to_team_appearances(matches)).dropna(
        subset=list(FORM_METRICS)
    )
    pivoted = spread(
        complete_form.withColumnRenamed("team_id", "team_api_id"),
        ["match_api_id", "match_date"],
        "side",
        SIDES,
        ["team_api_id", *FORM_METRICS],
    )
    return pivoted.dropna(subset=list(prefix_with_sides(FORM_METRICS))).select(
        "match_api_id",
        "match_date",
        *prefix_with_sides(["team_api_id"]),
        *prefix_with_sides(FORM_METRICS)
    )


def to_meetings(matches: DataFrame) -> DataFrame:
    """Add a venue-independent team pair key and a ``home_win`` flag."""
    team_id_columns = prefix_with_sides(["team_api_id"])
    return matches.withColumns(
        {
            "team_low": F.least(*team_id_columns),
            "team_high": F.greatest(*team_id_columns),
            "home_win": win_flag("home_team_goal", "away_team_goal"),
        }
    )


def with_head_to_head_rate(counts: DataFrame) -> DataFrame:
    """Add the smoothed home win rate from a team pair's home win and meeting counts."""
    rate = smoothed_rate(
        "h2h_wins_last3", "h2h_nobs", PRIOR_HOME_WIN_RATE, PRIOR_MEETINGS
    )
    return counts.withColumn("h2h_win_rate_last3", rate)


def with_head_to_head(matches: DataFrame) -> DataFrame:
    """Add home win metrics over the pair's previous three meetings, whichever team was at home."""

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        lookback_window = window.rowsBetween(-HEAD_TO_HEAD_WINDOW_SIZE, -1)
        return {
            "h2h_wins_last3": F.count_if(F.col("home_win") == 1)
            .over(lookback_window)
            .cast("int"),
            "h2h_nobs": F.count("*").over(lookback_window).cast("int"),
        }

    counts = with_lookback_columns(
        to_meetings(matches),
        TEAM_PAIR_KEY,
        MEETING_ORDER,
        HEAD_TO_HEAD_WINDOW_SIZE,
        build_window_columns,
    )
    return with_head_to_head_rate(counts).drop("home_win")


def match_outcome_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each match's year and month, and its outcome as text, a label and one-hot flags."""
    matches = with_outcome(read_table(spark, source_dir, "league_matches"))
    return matches.select(
        "match_api_id",
        "match_year",
        "match_month",
        "outcome",
        label_from_goals().alias("label"),
    ).withColumns(outcome_flags())


def team_match_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per team and match with goals for, goals against and a win flag."""
    return to_team_appearances(read_table(spark, source_dir, "league_matches")).select(
        *FORM_KEY, "match_date", "team_id", "goals_for", "goals_against", "is_win"
    )


def team_form_last5(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each team's pre-match form, which is null until it has five previous matches."""
    matches = read_table(spark, source_dir, "league_matches")
    return with_form(to_team_appearances(matches)).select(*FORM_COLUMNS)


def matches_with_form(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return form features for matches where both teams' form is complete, as models require."""
    return get_matches_with_complete_form(
        read_table(spark, source_dir, "league_matches")
    )


def head_to_head_last3(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each match's head-to-head metrics. A first meeting gets the prior rate of 0.5."""
    matches = read_table(spark, source_dir, "league_matches").select(
        *MEETING_ORDER, *prefix_with_sides(["team_api_id", "team_goal"])
    )
    return with_head_to_head(matches).select(
        "match_api_id", *TEAM_PAIR_KEY, *HEAD_TO_HEAD_METRICS
    )


def events_weighted_lag(
    spark: SparkSession, source_dir: str, weights: Sequence[float] = FORM_WEIGHTS
) -> DataFrame:
    """Compute the weighted mean of each user's previous event values, as for team form.

    The log may contain duplicate rows, which need a tiebreaker to be split across slices. The
    source file path and row index provide one that stays deterministic across task retries.
    """
    events = (
        read_table(spark, source_dir, "events")
        .filter("user_id IS NOT NULL AND ts IS NOT NULL")
        .selectExpr(
            "event_id",
            "user_id",
            "ts",
            "IF(abs(value) < double('inf'), value, NULL) AS value",
            "xxhash64(_metadata.file_path) AS _file",
            "_metadata.row_index AS _row",
        )
    )
    build_window_columns = lagged_weighted_means({"weighted_mean": "value"}, weights)
    order_by = ["ts", "event_id", "value", "_file", "_row"]
    return with_lookback_columns(
        events, ["user_id"], order_by, len(weights), build_window_columns
    ).drop("_file", "_row")
