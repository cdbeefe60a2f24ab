"""Prepare the lookup side of a many-to-one join."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.sources.storage import materialize

BROADCAST_CELLS_SETTING = "spark.touchline.broadcastCells"
DEFAULT_BROADCAST_CELLS = 4_000_000


def fits_broadcast(spark: SparkSession, cell_count: int) -> bool:
    """Return whether ``cell_count`` numbers and short keys fit within the broadcast threshold."""
    return cell_count <= int(
        spark.conf.get(BROADCAST_CELLS_SETTING, str(DEFAULT_BROADCAST_CELLS))
    )


def broadcast_if_small(df: DataFrame, cells_per_row: int | None = None) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough. The input should be cheap to count."""
    cell_count = df.count() * (cells_per_row or len(df.columns))
    return F.broadcast(df) if fits_broadcast(df.sparkSession, cell_count) else df


def materialize_lookup(df: DataFrame, cells_per_row: int | None = None) -> DataFrame:
    """Materialize an aggregate before joining it to a large table, and broadcast it if small.

    A direct join performs poorly at either size. If the aggregate is small, the planner finds out
    only after shuffling the large table. Otherwise, the join reuses the aggregate's partitioning,
    which prevents adaptive query execution (AQE) from splitting skewed partitions.
    """
    return broadcast_if_small(materialize(df), cells_per_row)
