"""Season progress features: how far into its league's season each match is played.

These features depend only on the match count per stage. Ranks and quantiles are computed on that
small aggregate and joined back, so a large league is never shuffled into a single partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.operators.binning import bin_number
from touchline.operators.lookup import materialize_lookup, broadcast_if_small
from touchline.operators.quantiles import SKETCH_ACCURACY, quantiles_from_counts
from touchline.sources.storage import materialize
from touchline.sources.tables import read_table

STAGE_KEY = ["league_id", "season", "stage"]

# Stage rank quantiles used as bin edges for the early, middle and late phases.
PHASE_QUANTILES = {"lowest": 0.0, "low_edge": 0.33, "high_edge": 0.66, "highest": 1.0}


def compute_stage_progress(matches: DataFrame) -> DataFrame:
    """Return ``match_count`` and season progress for each league, season and stage.

    ``pct_stage`` is the average rank of the stage's matches divided by the season's match count.
    """
    season_window = Window.partitionBy("league_id", "season")
    cumulative_count = F.sum("match_count").over(season_window.orderBy("stage"))
    average_rank = cumulative_count - (F.col("match_count") - 1) / 2
    return (
        matches.groupBy(*STAGE_KEY)
        .agg(F.count("*").alias("match_count"))
        .withColumns(
            {
                "max_stage": F.max("stage").over(season_window),
                "pct_stage": average_rank / F.sum("match_count").over(season_window),
            }
        )
        .withColumn("match_importance", F.try_divide("stage", "max_stage"))
    )


def assign_phase(edges: Sequence[float | None] | None) -> Column:
    """Bin ``pct_stage`` into phases 1 to 3, given the four ``PHASE_QUANTILES`` of all matches."""
    edges = tuple(edges or ())
    if len(set(edges)) < len(PHASE_QUANTILES):
        raise ValueError(
            f"cannot cut three match phases: the phase edges {edges} coincide"
        )
    return bin_number("pct_stage", edges[1:-1])


def build_season_progress_lookup(matches: DataFrame) -> DataFrame:
    """Build a per-stage lookup of ``match_importance``, ``pct_stage`` and exact ``match_phase``."""
    stages = materialize(compute_stage_progress(matches))
    by_rank = stages.groupBy(F.col("pct_stage").alias("value"))
    counts = by_rank.agg(F.sum("match_count").alias("occurrences"))
    edges = (
        quantiles_from_counts(counts, [], PHASE_QUANTILES)
        .select(*PHASE_QUANTILES)
        .collect()
    )
    phase = assign_phase(edges[0] if edges else None).alias("match_phase")
    return broadcast_if_small(
        stages.select(*STAGE_KEY, "match_importance", "pct_stage", phase)
    )


def _read_match_stages(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "league_matches").select(
        "match_api_id", *STAGE_KEY
    )


def match_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each match's stage as a fraction of the last stage of its league and season."""
    matches = _read_match_stages(spark, source_dir)
    progress = compute_stage_progress(matches)
    stages = materialize_lookup(
        progress.select(*STAGE_KEY, "max_stage", "match_importance")
    )
    return matches.join(stages, STAGE_KEY, "left").select(
        "match_api_id", *stages.columns
    )


def match_phase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each match's stage rank and phase. Fails if the phase bin edges are not distinct."""
    matches = _read_match_stages(spark, source_dir)
    return matches.join(
        build_season_progress_lookup(matches), STAGE_KEY, "left"
    ).select("match_api_id", *STAGE_KEY, "pct_stage", "match_phase")


def approx_match_phase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bin exact stage ranks into phases by approximate quantiles, adding the edges to each row."""
    matches = _read_match_stages(spark, source_dir)
    stages = materialize_lookup(
        compute_stage_progress(matches).select(*STAGE_KEY, "pct_stage")
    )
    ranked = matches.join(stages, STAGE_KEY, "left")
    edges = ranked.approxQuantile(
        "pct_stage", list(PHASE_QUANTILES.values()), 1 / SKETCH_ACCURACY
    )
    phase = assign_phase(edges)
    return ranked.select("match_api_id", "pct_stage").withColumns(
        {
            "low_edge": F.lit(edges[1]),
            "high_edge": F.lit(edges[2]),
            "match_phase": phase,
        }
    )
