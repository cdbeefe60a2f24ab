"""Bin-pack document pieces into as few training sequences as possible.

The planner receives only the length histogram. Its layouts are converted to a small slot table,
and the n-th piece of each length is assigned to the n-th slot of that length.
"""

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.batches import unique_column_name
from touchline.llm.packing_plan import Layout, plan_packing
from touchline.operators.lookup import materialize_lookup
from touchline.sources.reports import create_report_df
from touchline.sources.storage import materialize_columns

MIN_ROWS_PER_GROUP = 256
_SLOTS_SCHEMA = """
    slot_length bigint, first_number bigint, end_number bigint,
    first_sequence bigint, first_offset bigint, per_sequence bigint
"""


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset`` based on its ``length``.

    Pieces in a sequence are contiguous from offset 0 and total at most ``capacity`` tokens.
    Sequence ids start at 0. Pieces of equal length are interchangeable, and duplicate rows each
    get a slot. Rows whose length is null, below 1 or above the capacity get nulls. Empty input
    produces empty output. Existing columns with the output names are overwritten.
    """
    row_id = unique_column_name(pieces, "_row")
    with_row_ids = materialize_columns(
        pieces.withColumn(row_id, F.monotonically_increasing_id())
    )
    length = F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(0)
    df = with_row_ids.select(
        F.struct("*").alias("piece"),
        F.col(row_id).alias("row_id"),
        length.alias("length"),
    )

    histogram = np.zeros(capacity + 1, np.int64)
    for piece_length, count in df.groupBy("length").count().collect():
        histogram[piece_length] = count
    layouts = plan_packing(np.append(0, histogram[1:]))
    slots = create_report_df(
        pieces.sparkSession, _iter_slot_runs(layouts), _SLOTS_SCHEMA
    )

    join_condition = F.expr(
        "length = slot_length AND number >= first_number AND number < end_number"
    )
    assigned = _with_row_number_by_length(df, histogram).join(
        F.broadcast(slots), join_condition, "left"
    )
    index_in_run = "(number - first_number)"
    piece = (
        F.col("piece")
        .withField(
            "sequence_id", F.expr(f"first_sequence + {index_in_run} div per_sequence")
        )
        .withField(
            "offset", F.expr(f"first_offset + {index_in_run} % per_sequence * length")
        )
    )
    return assigned.select(piece.alias("piece")).select("piece.*").drop(row_id)


def _iter_slot_runs(layouts: Sequence[Layout]) -> Iterator[tuple[int, ...]]:
    """Yield one ``_SLOTS_SCHEMA`` row per distinct length in each layout."""
    slot_counts, sequence_id = Counter(), 0
    for lengths, repeats in layouts:
        offset = 0
        for length, per_sequence in Counter(lengths).items():
            first_slot = slot_counts[length]
            slot_counts[length] += repeats * per_sequence
            yield length, first_slot, slot_counts[
                length
            ], sequence_id, offset, per_sequence
            offset += length * per_sequence
        sequence_id += repeats


def _with_row_number_by_length(df: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Add a zero-based row ``number`` within each length, salting the window to avoid skew.

    Each length gets about one salt per ``MIN_ROWS_PER_GROUP`` rows. For very common lengths, both
    the group size and the number of groups grow only with the square root of the row count.
    """
    group_counts = (
        np.minimum(histogram // MIN_ROWS_PER_GROUP, np.sqrt(histogram).astype(np.int64))
        + 1
    )
    num_salts = F.lit(group_counts)[F.col("length").cast("int")]
    salted = df.withColumn("salt", F.pmod(F.xxhash64("row_id"), num_salts))
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    groups = salted.groupBy("length", "salt").count()
    offsets = materialize_lookup(
        groups.select(
            "length", "salt", (running_total - F.col("count")).alias("earlier")
        )
    )
    index_in_group = (
        F.row_number().over(Window.partitionBy("length", "salt").orderBy("row_id")) - 1
    )
    return salted.join(offsets, ["length", "salt"]).withColumn(
        "number", F.col("earlier") + index_in_group
    )
