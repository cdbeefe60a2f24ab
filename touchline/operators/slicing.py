"""Split the ordered rows of hot keys into slices that can be processed by separate tasks.

A window sends all rows of a key to one task, and adaptive query execution (AQE) cannot split it.
Before a window runs, a small sample of its key and order columns is used to detect skew and, if a
key is too large, to choose its slice boundaries. Sampling only affects how the work is
distributed: results do not depend on the boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.sql_text import format_identifiers, quoted
from touchline.operators.binning import with_bin_index
from touchline.sources.storage import materialize

SLICE_COLUMN = "_slice"
LAST_SLICE_COLUMN = "_last_slice"

SLICE_ROWS_SETTING = "spark.touchline.sliceRows"
DEFAULT_SLICE_ROWS = 100_000

# Slices exceed the configured size when a table would need more boundaries than this. That bounds
# both the sample and the broadcast list of boundaries, regardless of table size.
MAX_CUTS = 100_000
SAMPLES_PER_SLICE = 32
SAMPLE_SEED = 7
DOWNSAMPLE_SEED = 1 << 40

# Target number of narrow rows per sort or aggregation task. Above 200 partitions Spark also sorts
# its shuffle output, so tasks grow to the maximum size before more partitions are added.
ROWS_PER_TASK = 500_000
_MAX_ROWS_PER_TASK = 2_500_000
_MAX_SMALL_TASKS = 200


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition about ``row_count`` narrow rows by key, sizing partitions to avoid spills.

    AQE only coalesces the session's shuffle partitions; it does not split oversized ones.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    waves = -(-row_count // (cores * ROWS_PER_TASK))
    num_partitions = max(
        min(waves * cores, _MAX_SMALL_TASKS), -(-row_count // _MAX_ROWS_PER_TASK)
    )
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions > cores
        else df.repartition(*keys)
    )


def slice_hot_keys(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame | None:
    """Add ``SLICE_COLUMN`` per row and ``LAST_SLICE_COLUMN`` per key; return None if no key is hot.

    Within a key, slice indices increase with ``order``, and tied rows share a slice. Keys that
    are not hot get a single slice, 0, and a null last slice.
    """
    position_sql = f"struct({format_identifiers(order)})"
    sample_exprs = (
        f"struct({format_identifiers(keys)}) AS _key",
        f"{position_sql} AS _position",
    )

    slice_rows = int(
        df.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
    )
    rate = _sample_rate(slice_rows)
    sample = df.sample(rate, SAMPLE_SEED).selectExpr(*sample_exprs).persist()
    try:
        key_counts = sample.groupBy("_key").count()
        sample_count, max_key_count = key_counts.agg(
            F.sum("count"), F.max("count")
        ).first()
        slice_rows = max(slice_rows, int((sample_count or 0) / rate) // MAX_CUTS)
        if int((max_key_count or 0) / rate) <= slice_rows:
            return None
        boundaries, max_boundaries = _bounded_slice_boundaries(sample, rate, slice_rows)
    finally:
        sample.unpersist()

    join_condition = " AND ".join(
        f"{quoted(key)} <=> _key.{quoted(key)}" for key in keys
    )
    joined = df.join(
        F.broadcast(boundaries), F.expr(join_condition), "left"
    ).withColumns(
        {LAST_SLICE_COLUMN: F.array_size("_cuts"), "_position": F.expr(position_sql)}
    )
    sliced = with_bin_index(joined, "_position", "_cuts", max_boundaries, SLICE_COLUMN)
    return sliced.drop("_key", "_cuts", "_position")


def _sample_rate(slice_rows: int) -> float:
    return min(1.0, SAMPLES_PER_SLICE / slice_rows)


def _bounded_slice_boundaries(
    sample: DataFrame, rate: float, slice_rows: int
) -> tuple[DataFrame, int]:
    """Return at most ``MAX_CUTS`` materialized boundaries and the maximum count for any key."""
    while True:
        downsampled = sample.sample(_sample_rate(slice_rows) / rate, DOWNSAMPLE_SEED)
        boundaries = materialize(_choose_slice_boundaries(downsampled, slice_rows))
        total, max_per_key = boundaries.agg(
            F.sum(F.size("_cuts")), F.max(F.size("_cuts"))
        ).first()
        if (total or 0) <= MAX_CUTS:
            return boundaries, max_per_key or 0
        slice_rows *= 2


def _choose_slice_boundaries(sample: DataFrame, slice_rows: int) -> DataFrame:
    """Return the sorted slice start positions for each key that spans more than one slice."""
    samples_per_slice = min(SAMPLES_PER_SLICE, slice_rows)
    row_index = F.row_number().over(Window.partitionBy("_key").orderBy("_position")) - 1
    return (
        sample.withColumn("_run", F.floor(row_index / samples_per_slice))
        .filter("_run > 0")
        .groupBy("_key", "_run")
        .agg(F.min("_position").alias("_cut"))
        .groupBy("_key")
        .agg(F.sort_array(F.collect_set("_cut")).alias("_cuts"))
    )
