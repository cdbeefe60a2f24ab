"""Score a DataFrame with a tree ensemble, using vectorized level-by-level traversal of row blocks.

If the ensemble is too large to broadcast, the rows are hash-partitioned into blocks, and the blocks
are cross joined with the tree groups, reading both sides from storage.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.shipping import ship_library
from touchline.sources.storage import materialize

VALUES_PER_BLOCK = 4_000_000
TREE_GROUP_ARRAYS = (
    "roots",
    "features",
    "thresholds",
    "lefts",
    "rights",
    "leaf_values",
)


def sum_leaf_values(rows: DataFrame, tree_groups: DataFrame, labels: int) -> DataFrame:
    """Return per-label leaf ``sums`` for each unique ``row`` ID, given its feature ``values``."""
    ship_library(rows.sparkSession)
    num_blocks = (
        rows.agg(F.sum(F.size("values"))).first()[0] or 0
    ) // VALUES_PER_BLOCK + 1
    bucketed_rows = rows.withColumn(
        "block", F.expr(f"int(pmod(xxhash64(row), {num_blocks}))")
    )
    blocks = materialize(
        bucketed_rows.repartitionById(num_blocks, "block")
        .groupBy("block")
        .applyInArrow(_pack_block, "rows binary, values binary")
    )
    # The join holds one right-side partition in memory, and each partition is a single block.
    pairs = tree_groups.select(*TREE_GROUP_ARRAYS).crossJoin(
        blocks.hint("shuffle_replicate_nl")
    )
    sum_columns = [f"sum{label}" for label in range(labels)]
    schema = ", ".join(["row bigint", *(f"{name} double" for name in sum_columns)])
    partial_sums = pairs.mapInArrow(partial(_score_blocks, sum_columns), schema)
    return partial_sums.groupBy("row").agg(
        F.array(*map(F.sum, sum_columns)).alias("sums")
    )


def sum_broadcast_leaf_values(
    values: Column, tree_groups: DataFrame, start: Sequence[float]
) -> Column:
    """Return ``start`` plus each row's per-label leaf sums, using broadcast tree groups.

    The tree groups must fit in each task's memory. Rows are scored in batches without a shuffle.
    """
    spark = tree_groups.sparkSession
    ship_library(spark)
    group_table = (
        tree_groups.select("grove", *TREE_GROUP_ARRAYS).toArrow().sort_by("grove")
    )
    columns = (
        [cell.values.to_numpy() for cell in group_table[name]]
        for name in TREE_GROUP_ARRAYS
    )
    broadcast_groups = spark.sparkContext.broadcast(list(zip(*columns)))

    def score_batch(batch: pa.Array) -> pa.Array:
        sums = np.array(start, float)[:, None].repeat(len(batch), axis=1)
        for tree_group in broadcast_groups.value if len(batch) else ():
            _accumulate_leaf_values(
                sums, batch.flatten().to_numpy().reshape(len(batch), -1), *tree_group
            )
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(start)
        return pa.ListArray.from_arrays(offsets, sums.T.ravel())

    return F.arrow_udf(score_batch, "array<double>")(values)


def _pack_block(members: pa.Table) -> pa.Table:
    values = members["values"].combine_chunks().flatten().to_numpy()
    return pa.table(
        {"rows": [members["row"].to_numpy().tobytes()], "values": [values.tobytes()]}
    )


def _score_blocks(
    names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each row's partial sums over the tree groups paired with its block in this task."""
    block_totals = {}
    for batch in batches:
        for pair_index in range(len(batch)):
            row_ids = np.frombuffer(batch["rows"][pair_index].as_py(), np.int64)
            values = np.frombuffer(batch["values"][pair_index].as_buffer(), np.float32)
            tree_group = (
                batch[name][pair_index].values.to_numpy() for name in TREE_GROUP_ARRAYS
            )
            _, sums = block_totals.setdefault(
                row_ids[0], (row_ids, np.zeros((len(names), len(row_ids))))
            )
            _accumulate_leaf_values(sums, values.reshape(len(row_ids), -1), *tree_group)
    for row_ids, sums in block_totals.values():
        yield pa.record_batch([row_ids, *sums], ["row", *names])


def _accumulate_leaf_values(
    sums: np.ndarray, values: np.ndarray, *tree_group: np.ndarray
) -> None:
    roots, features, thresholds, lefts, rights, leaf_values = tree_group
    (num_rows, num_features), children = (
        values.shape,
        np.column_stack([rights, lefts]).ravel(),
    )
    for root in roots:
        final_nodes = np.full(num_rows, root)
        rows = np.flatnonzero(final_nodes >= 0)
        nodes = final_nodes[rows].astype(np.intp)
        while len(rows):
            goes_left = values.take(
                rows * num_features + features.take(nodes)
            ) <= thresholds.take(nodes)
            nodes = children.take(2 * nodes + goes_left).astype(np.intp)
            if nodes.min() < 0:
                final_nodes[rows] = nodes
                active_indices = np.flatnonzero(nodes >= 0)
                rows = rows.take(active_indices)
                nodes = nodes.take(active_indices)
        sums += leaf_values.take(~final_nodes + np.arange(len(sums))[:, None])
