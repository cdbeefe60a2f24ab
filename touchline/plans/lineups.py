"""Line-up features: player appearances, demographics and ratings as of the match date.

All unidentified players share one placeholder id, which heavily skews the snapshots and
appearances. It needs no special handling here because the window operators split any hot key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.columns import (
    PLAYER_SLOT_COLUMNS,
    RATING_COLUMNS,
    SIDES,
    SLOTS,
    prefix_with_sides,
)
from touchline.functions.numeric import row_mean
from touchline.functions.seasons import age_in_years
from touchline.operators.as_of import as_of_join
from touchline.operators.packed_means import pivot_means
from touchline.operators.reshape import union_all
from touchline.operators.windows import forward_fill, with_row_number
from touchline.sources.tables import read_table

PLAYER_KEY = "player_api_id"
MATCH_ORDER = ("match_date", "match_api_id")
SNAPSHOT_ORDER = ("attr_date", "id")
PLAYER_BIO_COLUMNS = ("birthday", "height", "weight")
DEMOGRAPHIC_METRICS = ("height", "weight", "age")

# Each composite skill is the mean of these side averages and may reference earlier composites.
COMPOSITE_SKILLS = {
    "pace": ("acceleration", "sprint_speed"),
    "tackle": ("standing_tackle", "sliding_tackle"),
    "passing_skill": ("short_passing", "long_passing", "ball_control"),
    "dribbling_skill": ("dribbling", "ball_control"),
    "shooting_skill": (
        "long_shots",
        "shot_power",
        "curve",
        "free_kick_accuracy",
        "volleys",
    ),
    "physical": ("strength", "stamina"),
    "defensive_skill": ("interceptions", "tackle"),
}

# The ratings and composite skills that the models use.
MODEL_SKILLS = (
    "overall_rating",
    "potential",
    "pace",
    "passing_skill",
    "dribbling_skill",
    "shooting_skill",
    "finishing",
    "physical",
    "defensive_skill",
    "crossing",
    "heading_accuracy",
    "penalties",
)


def get_side_average_columns(metrics: Sequence[str]) -> tuple[str, ...]:
    """Return the column names of the metrics' home averages, followed by their away averages."""
    return prefix_with_sides(f"avg_{metric}" for metric in metrics)


DEMOGRAPHIC_FEATURES = get_side_average_columns(DEMOGRAPHIC_METRICS)
SKILL_FEATURES = get_side_average_columns(MODEL_SKILLS)
LINEUP_FEATURES = (*DEMOGRAPHIC_FEATURES, *SKILL_FEATURES)


def to_player_appearances(
    matches: DataFrame, id_columns: Sequence[str] = MATCH_ORDER
) -> DataFrame:
    """Return one row per filled slot with ``id_columns``, ``side``, ``slot`` and ``player_api_id``.

    Slot columns missing from ``matches`` are treated as empty.
    """
    available_columns = set(matches.columns)
    player_ids_sql = ", ".join(
        f"bigint({slot if slot in available_columns else 'NULL'})"
        for slot in PLAYER_SLOT_COLUMNS
    )
    (home, away), slots_per_team = SIDES, len(SLOTS)
    side_expr = f"IF(_place < {slots_per_team}, '{home}', '{away}') AS side"
    return (
        matches.selectExpr(
            *id_columns,
            f"posexplode(array({player_ids_sql})) AS (_place, {PLAYER_KEY})",
        )
        .filter(f"{PLAYER_KEY} IS NOT NULL")
        .selectExpr(
            *id_columns,
            side_expr,
            f"_place % {slots_per_team} + {SLOTS[0]} AS slot",
            PLAYER_KEY,
        )
    )


def join_snapshots_as_of(
    appearances: DataFrame,
    snapshots: DataFrame,
    columns: Sequence[str] = RATING_COLUMNS,
    keep_packed: bool = False,
) -> DataFrame:
    """Add the player's latest value of each column as of the match date to each appearance."""
    packable_columns = [column for column in columns if column in RATING_COLUMNS]
    sort_keys = MATCH_ORDER, SNAPSHOT_ORDER
    return as_of_join(
        appearances,
        snapshots,
        PLAYER_KEY,
        *sort_keys,
        columns,
        packable_columns,
        keep_packed,
    )


def compute_side_averages(
    appearances: DataFrame, metrics: Sequence[str], match_count: int
) -> DataFrame:
    """Return one row per match with each side's mean of each metric, ignoring nulls.

    The input is partitioned by player, so a match's slots rarely share a partition and partial
    aggregation would only double the width of the shuffled rows. Rows are shuffled unaggregated
    instead, with the number of partitions derived from ``match_count``.
    """
    slot_count = match_count * len(PLAYER_SLOT_COLUMNS)
    return pivot_means(
        appearances, "match_api_id", "side", SIDES, metrics, RATING_COLUMNS, slot_count
    )


def with_age(appearances: DataFrame) -> DataFrame:
    """Add the player's ``age`` on match day."""
    return appearances.withColumn("age", age_in_years("birthday", "match_date"))


def compute_average_demographics(matches: DataFrame, players: DataFrame) -> DataFrame:
    """Compute each side's mean height, weight and age for matches with at least one filled slot."""
    enriched = to_player_appearances(matches).join(
        players.select(PLAYER_KEY, *PLAYER_BIO_COLUMNS), PLAYER_KEY, "left"
    )
    return compute_side_averages(
        with_age(enriched), DEMOGRAPHIC_METRICS, matches.count()
    )


def compute_average_ratings(matches: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute each side's mean match-day ratings for matches with at least one filled slot."""
    appearances = to_player_appearances(matches).drop("slot")
    enriched = join_snapshots_as_of(appearances, snapshots, keep_packed=True)
    return compute_side_averages(enriched, RATING_COLUMNS, matches.count())


def with_composite_skills(averages: DataFrame) -> DataFrame:
    """Add both sides' composite skills to their average ratings."""
    return averages.withColumns(
        {
            f"{side}_avg_{skill}": row_mean(
                [f"{side}_avg_{component}" for component in components]
            )
            for side in SIDES
            for skill, components in COMPOSITE_SKILLS.items()
        }
    )


def with_lineup_features(
    matches: DataFrame, averages: DataFrame, features: Sequence[str] = LINEUP_FEATURES
) -> DataFrame:
    """Left join the ``features`` available in ``averages``. Matches without a line-up get nulls."""
    available_columns = set(averages.columns)
    selected_features = averages.select(
        "match_api_id", *(name for name in features if name in available_columns)
    )
    return matches.join(selected_features, "match_api_id", "left")


def lineup_averages(
    matches: DataFrame, players: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Compute mean demographics, ratings and composite skills per side for matches with a line-up.

    Each player's bio is unioned in as an undated snapshot, so it applies to every match. This way
    the appearances, the largest dataset in the feature build, are shuffled by player only once.
    """
    snapshots_with_bio = union_all(
        [snapshots, players.select(PLAYER_KEY, *PLAYER_BIO_COLUMNS)]
    )
    appearances = to_player_appearances(matches).drop("slot")
    enriched = join_snapshots_as_of(
        appearances,
        snapshots_with_bio,
        [*PLAYER_BIO_COLUMNS, *RATING_COLUMNS],
        keep_packed=True,
    )
    averages = compute_side_averages(
        with_age(enriched), [*DEMOGRAPHIC_METRICS, *RATING_COLUMNS], matches.count()
    )
    return with_composite_skills(averages)


def _read_matches_and_snapshots(
    spark: SparkSession, source_dir: str
) -> tuple[DataFrame, DataFrame]:
    return (
        read_table(spark, source_dir, "league_matches"),
        read_table(spark, source_dir, "player_attributes"),
    )


def lineup_slots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unpivot the 22 line-up columns into one row per player appearance."""
    appearances = to_player_appearances(read_table(spark, source_dir, "league_matches"))
    return appearances.select("match_api_id", "side", "slot", "match_date", PLAYER_KEY)


def lineup_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every match with the mean height, weight and age of each side's known players."""
    matches = read_table(spark, source_dir, "league_matches")
    demographics = compute_average_demographics(
        matches, read_table(spark, source_dir, "players")
    )
    return with_lineup_features(matches.select("match_api_id"), demographics)


def player_event_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Combine each player's rating snapshots and appearances into one numbered timeline.

    On the same date, ratings sort before matches, reflecting the order they became available.
    """
    matches, snapshots = _read_matches_and_snapshots(spark, source_dir)
    rating_events = snapshots.selectExpr(
        PLAYER_KEY,
        "attr_date AS event_date",
        "'rating' AS kind",
        "id AS attribute_id",
        *RATING_COLUMNS,
    )
    match_events = to_player_appearances(matches).selectExpr(
        PLAYER_KEY,
        "match_date AS event_date",
        "'match' AS kind",
        "match_api_id",
        "side",
        "slot",
    )
    events = union_all(
        [rating_events, match_events.withColumn("_is_away", F.col("side") == "away")]
    )
    # Nulls sort first, so rating rows, which have no match id, precede matches on the same date.
    order_by = ["event_date", "match_api_id", "attribute_id", "_is_away", "slot"]
    event_columns = [
        "event_date",
        "kind",
        "attribute_id",
        "match_api_id",
        "side",
        "slot",
    ]
    numbered = with_row_number(events, [PLAYER_KEY], order_by, "event_no")
    return numbered.select(PLAYER_KEY, "event_no", *event_columns, *RATING_COLUMNS)


def ratings_forward_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forward-fill null ratings in each snapshot with the player's last non-null values."""
    snapshots = read_table(spark, source_dir, "player_attributes")
    ratings = snapshots.select("id", PLAYER_KEY, "attr_date", *RATING_COLUMNS)
    return forward_fill(ratings, [PLAYER_KEY], SNAPSHOT_ORDER, RATING_COLUMNS)


def lineup_ratings_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every appearance with its ratings as of the match date, ignoring later snapshots."""
    matches, snapshots = _read_matches_and_snapshots(spark, source_dir)
    return join_snapshots_as_of(to_player_appearances(matches), snapshots).select(
        "match_api_id", "side", "slot", PLAYER_KEY, "match_date", *RATING_COLUMNS
    )


def build_player_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average each of the 22 match-day ratings per side for matches with a line-up."""
    return compute_average_ratings(*_read_matches_and_snapshots(spark, source_dir))


def composite_skills(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each side's seven composite skills for matches with a line-up."""
    skills = with_composite_skills(build_player_stats(spark, source_dir))
    return skills.select(
        "match_api_id", *get_side_average_columns(list(COMPOSITE_SKILLS))
    )


def merge_player_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every match with the twelve rating features per side that the models use."""
    matches, snapshots = _read_matches_and_snapshots(spark, source_dir)
    skills = with_composite_skills(compute_average_ratings(matches, snapshots))
    return with_lineup_features(matches.select("match_api_id", "id", "season"), skills)


def lineup_rating_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report match-day rating coverage and staleness of line-up slots per league and season."""
    matches, snapshots = _read_matches_and_snapshots(spark, source_dir)
    group_keys = ["league_id", "season"]
    rated_snapshots = snapshots.filter("overall_rating IS NOT NULL").withColumn(
        "rated_on", F.col("attr_date")
    )
    appearances = to_player_appearances(matches, [*MATCH_ORDER, *group_keys])
    coverage = (
        join_snapshots_as_of(appearances, rated_snapshots, ["rated_on"])
        .withColumn("age_days", F.expr("datediff(date(match_date), date(rated_on))"))
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("filled_slots"),
            F.count("age_days").alias("rated_slots"),
            F.avg("age_days").alias("mean_age_days"),
            F.max("age_days").alias("max_age_days"),
        )
    )
    slot_counts = matches.groupBy(*group_keys).agg(
        (F.count("*") * len(PLAYER_SLOT_COLUMNS)).alias("slot_count")
    )
    return slot_counts.join(coverage, group_keys, "left").fillna(
        0, ["filled_slots", "rated_slots"]
    )
