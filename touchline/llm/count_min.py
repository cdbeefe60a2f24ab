"""A count-min sketch stored as a distributed table so that it scales with the input."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.sources.storage import materialize_columns


@dataclass(frozen=True)
class CountMinSketch:
    """A sparse count-min sketch with ``depth`` rows of ``width`` counters.

    Each item increments one counter per row. Its estimated frequency is the minimum of those
    counters, which can overcount due to hash collisions but never undercounts.
    """

    width: int
    depth: int = 2

    def _cell(self, item_col: str, row: int) -> Column:
        return row * self.width + F.pmod(
            F.xxhash64(F.lit(row), item_col), F.lit(self.width)
        )

    def counters(self, items_df: DataFrame, item_col: str) -> DataFrame:
        """Return the ``count`` for each ``cell``. Partial aggregation builds a sketch per
        partition, and the shuffle merges the sketches by summing each cell.
        """
        cells = F.array(*(self._cell(item_col, row) for row in range(self.depth)))
        return items_df.select(F.explode(cells).alias("cell")).groupBy("cell").count()

    def frequent(self, items_df: DataFrame, item_col: str, least: int) -> DataFrame:
        """Add each item's frequency ``estimate`` and keep rows where it is ``least`` or more."""
        counters_df = materialize_columns(
            self.counters(items_df, item_col).filter(F.col("count") >= least)
        )
        candidates_df = items_df.withColumn("estimate", F.lit(None).cast("long"))
        for row in range(self.depth):
            joined_df = candidates_df.withColumn(
                "cell", self._cell(item_col, row)
            ).join(counters_df, "cell")
            estimate = F.least("estimate", "count").alias("estimate")
            candidates_df = joined_df.select(*items_df.columns, estimate)
        return candidates_df
