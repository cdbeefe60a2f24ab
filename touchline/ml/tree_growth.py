"""Level-wise training of any number of trees over blocks of rows, with one Spark job per level.

Each task routes its blocks' rows through the trees and emits a histogram for every open node. A
``groupBy`` sums the histograms and selects the splits, and only the new nodes return to the driver.
When there are too few histograms to justify that second stage, they are collected instead.

Deep in a tree, a node's rows take less space than its histograms. The blocks then emit the rows
instead, and the receiving task grows the rest of the subtree locally. The sums are the same either
way, so the switchover point does not affect the tree. This follows Panda et al., "PLANET:
massively parallel learning of tree ensembles with MapReduce" (2009).
"""

import gc
import pickle
from collections.abc import Callable, Iterator, Sequence
from functools import cache, partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from touchline.ml.binned_rows import (
    NUM_BINS,
    BinnedRows,
    Block,
    count_block_tasks,
    iter_rows,
)
from touchline.ml.nodes import (
    NODE_SCHEMA,
    Plan,
    Routes,
    from_arrow,
    merge_node_tables,
    create_root_nodes,
    sample_candidate_columns,
    to_arrow,
    prune_to_leaf_limit,
)
from touchline.ml.split_search import (
    BINS_PER_BATCH,
    Entries,
    find_best_splits,
    grow_subtrees,
    split_nodes,
)

# Takes a row of the block table, its training rows and an array of tree IDs. Returns, for each
# sampled entry, its index into that array, its row index and its packed statistics.
Sampler = Callable[[dict, Block, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]
_Key = tuple[pa.Scalar, ...]

# Number of rows equal in byte size to one block's histograms for a node and one child.
BRANCH_ROWS_PER_BLOCK = 1024
# Fan-in of the multi-level merge: the maximum number of blocks whose messages one task reads.
BLOCKS_PER_MERGE = 64
# Maximum node bundles, at about 1 MB each, whose histograms a task pre-aggregates across blocks.
PARCELS_SUMMED = 64
# Skip the shuffle and collect when a job has at most this many partial sums across all tasks.
SUMS_COLLECTED = 64
# Trees that never exceed this many open nodes can be grown entirely with shuffle-free jobs.
_SMALL_NODE_COUNT = 16
_ROWS_PER_BUNDLE = 16_000
_ENTRIES_PER_BATCH = 200_000
_MESSAGE_SCHEMA = (
    StructType().add("parcel", "integer").add("share", "integer").add("sent", "binary")
)


def is_local_subtree(
    nodes: np.ndarray, plans: np.ndarray, parts: Sequence[BinnedRows]
) -> np.ndarray:
    """Return a mask of the nodes whose rows are shuffled to one task to grow the subtree locally.

    A node's rows must fit in one block. A root that is the only node in its job never qualifies,
    since that would send all rows to one task. A few shallow trees produce so few histograms that
    only very small nodes justify a shuffle.
    """
    max_open = (1 << (Plan(*plans.T).depth[np.unique(nodes["tree"])] - 1)).sum()
    if (
        max_open <= _SMALL_NODE_COUNT
        and (nodes["rows"][nodes["is_open"]] > 2 * BRANCH_ROWS_PER_BLOCK).any()
    ):
        return np.zeros(len(nodes), bool)
    limits = np.array(
        [min(BRANCH_ROWS_PER_BLOCK * p.blocks, p.rows_per_block) for p in parts]
    )
    is_small = nodes["rows"] <= limits[Plan(*plans.T).part[nodes["tree"]]]
    return is_small & ((nodes["number"] > 1) | (len(nodes) > 1))


@cache
def _freeze_gc() -> None:
    """Exclude existing objects from garbage collection, once per worker.

    Workers run a collection after each task, which takes longer than most of these tasks. Nearly
    all of that time is spent scanning imported modules.
    """
    gc.collect()
    gc.freeze()


class _Level(NamedTuple):
    """The ``nodes`` one job searches, in bundles delimited by ``bounds``.

    A ``parcel`` is the index of a bundle.
    """

    nodes: np.ndarray
    bounds: np.ndarray
    as_rows: np.ndarray
    widths: np.ndarray
    plans: np.ndarray
    fan_in: int

    def columns(self, parcel: int) -> np.ndarray:
        return sample_candidate_columns(
            self.members(parcel), self.plans, self.widths[parcel]
        )

    def members(self, parcel: int) -> np.ndarray:
        return self.nodes[self.bounds[parcel] : self.bounds[parcel + 1]]

    def tally(
        self,
        routes: Routes,
        slots: np.ndarray,
        sampler: Sampler,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield each bundle's partial histograms or sampled rows from a task's blocks."""
        _freeze_gc()
        tree_ids = np.unique(self.nodes["tree"])
        part_by_tree = Plan(*self.plans.T).part
        sums, merge_groups = {}, {}
        for row in iter_rows(batches):
            merge_group = row["block"] // self.fan_in
            block = pickle.loads(row["content"]).training_rows()
            tree_idx = np.flatnonzero(part_by_tree[tree_ids] == row["part"])
            chunk_size = _ENTRIES_PER_BATCH // (len(block.numbers) + 1) + 1
            for chunk in (
                tree_idx[i : i + chunk_size]
                for i in range(0, len(tree_idx), chunk_size)
            ):
                tree, rows, stats = sampler(row, block, tree_ids[chunk])
                node_idx = routes.follow(routes.roots[chunk][tree], block.codes, rows)
                entries = Entries(block.codes, rows, slots[node_idx], stats).by_slot()
                for parcel in np.flatnonzero(
                    np.diff(np.searchsorted(entries.slot, self.bounds))
                ):
                    bundle_entries = entries.between(*self.bounds[parcel : parcel + 2])
                    if self.as_rows[parcel]:
                        yield _serialize_message(
                            parcel, merge_group, bundle_entries.for_sending()
                        )
                        continue
                    histograms = bundle_entries.histograms(self.columns(parcel))
                    if parcel in sums:
                        sums[parcel] += histograms
                    elif len(sums) < PARCELS_SUMMED:
                        sums[parcel], merge_groups[parcel] = (
                            histograms.astype(np.int64),
                            merge_group,
                        )
                    else:
                        yield _serialize_message(parcel, merge_group, histograms)
        for parcel, total in sums.items():
            downcast = total.astype(np.int32)
            yield _serialize_message(
                parcel,
                merge_groups[parcel],
                downcast if (downcast == total).all() else total,
            )

    def settle(self, parcel: int, total: Any) -> Iterator[pa.RecordBatch]:
        """Split a bundle's nodes and yield them along with their new descendants."""
        nodes = self.members(parcel)
        if self.as_rows[parcel]:
            yield to_arrow(grow_subtrees(nodes, total, self.plans))
        else:
            plan = Plan.of_nodes(self.plans, nodes)
            splits = find_best_splits(
                total, self.columns(parcel), plan.ridge, plan.rows_per_leaf
            )
            yield to_arrow(np.concatenate(split_nodes(nodes, splits, self.plans)))

    def total(self, parcel: int, batches: Iterator[pa.RecordBatch]) -> Any:
        """Merge a bundle's messages by concatenating their rows or summing their histograms."""
        messages = (pickle.loads(row["sent"]) for row in iter_rows(batches))
        return (
            Entries.joined(messages)
            if self.as_rows[parcel]
            else sum(messages, np.int64(0))
        )


def _serialize_message(parcel: int, merge_group: int, payload: Any) -> pa.RecordBatch:
    keys = (pa.array([key], pa.int32()) for key in (parcel, merge_group))
    return pa.record_batch(
        [*keys, pa.array([pickle.dumps(payload)])], _MESSAGE_SCHEMA.names
    )


def _bundle_nodes(
    nodes: np.ndarray,
    as_rows: np.ndarray,
    plans: np.ndarray,
    parts: Sequence[BinnedRows],
) -> tuple[_Level, np.ndarray]:
    """Group compatible nodes into size-bounded bundles. Return the level and node sort order."""
    plan = Plan.of_nodes(plans, nodes)
    # Sibling subtrees go in separate bundles, so even a single tree runs in two parallel tasks.
    group_key = as_rows * (1 + nodes["number"] % 2) * len(parts) + plan.part
    load = np.where(
        as_rows,
        nodes["rows"] / _ROWS_PER_BUNDLE,
        plan.offered * NUM_BINS / BINS_PER_BATCH,
    )
    order = np.argsort(group_key, kind="stable")
    bundle_key = group_key[order] + (np.cumsum(load[order]) - load[order]).astype(int)
    bounds = np.flatnonzero(np.diff(bundle_key, prepend=-1, append=-1))
    first_nodes = order[bounds[:-1]]
    widths = np.array([len(part.bins.features) for part in parts])
    bundle_attrs = as_rows[first_nodes], widths[plan.part[first_nodes]]
    return _Level(nodes[order], bounds, *bundle_attrs, plans, BLOCKS_PER_MERGE), order


def _build_node_messages(
    table: DataFrame,
    parts: Sequence[BinnedRows],
    nodes: np.ndarray,
    selected: np.ndarray,
    plans: np.ndarray,
    sampler: Sampler,
) -> tuple[_Level, DataFrame]:
    """Bundle the ``selected`` nodes and build the DataFrame of map-side messages for them."""
    as_rows = is_local_subtree(nodes, plans, parts)
    level, order = _bundle_nodes(
        nodes.compress(selected), as_rows[selected], plans, parts
    )
    slots = np.full(len(nodes), -1, np.int32)
    slots[np.flatnonzero(selected)[order]] = np.arange(len(order))
    routes = Routes.of(nodes)
    active_roots = routes.roots[
        np.isin(nodes["tree"][routes.roots], level.nodes["tree"])
    ]

    map_blocks = partial(
        level.tally, routes._replace(roots=active_roots), slots, sampler
    )
    return level, table.mapInArrow(map_blocks, _MESSAGE_SCHEMA)


def _settled_in_tasks(
    level: _Level, messages: DataFrame, parts: Sequence[BinnedRows]
) -> DataFrame:
    num_senders = max(part.blocks for part in parts)
    workload = np.where(
        level.as_rows, 1, min(num_senders / BLOCKS_PER_MERGE * 4, 1)
    ).sum()
    parallelism = messages.sparkSession.sparkContext.defaultParallelism

    def estimate_partitions(num_bundles: float) -> int:
        return round(max(min(num_bundles, 2 * parallelism), num_bundles / 32, 1))

    def merge(key: _Key, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parcel, merge_group = (value.as_py() for value in key)
        yield _serialize_message(
            parcel, merge_group // level.fan_in, level.total(parcel, batches)
        )

    def find_splits(
        key: _Key, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        _freeze_gc()
        return level.settle(key[0].as_py(), level.total(key[0].as_py(), batches))

    while (num_senders := -(-num_senders // BLOCKS_PER_MERGE)) > 1:
        shuffled = messages.repartition(
            estimate_partitions(workload + num_senders), "parcel", "share"
        )
        messages = shuffled.groupBy("parcel", "share").applyInArrow(
            merge, _MESSAGE_SCHEMA
        )
    by_bundle = messages.repartitionById(
        estimate_partitions(workload), "parcel"
    ).groupBy("parcel")
    return by_bundle.applyInArrow(find_splits, NODE_SCHEMA)


def _find_splits_locally(level: _Level, messages: pa.Table) -> pa.Table:
    parcels = messages["parcel"].to_numpy()
    node_batches = [to_arrow(create_root_nodes([]))]
    for parcel in np.unique(parcels):
        message_batches = messages.filter(parcels == parcel).to_batches()
        node_batches += level.settle(parcel, level.total(parcel, message_batches))
    return pa.Table.from_batches(node_batches)


def search_nodes(
    table: DataFrame,
    parts: Sequence[BinnedRows],
    nodes: np.ndarray,
    selected: np.ndarray,
    plans: np.ndarray,
    sampler: Sampler,
) -> DataFrame:
    """Return the ``selected`` nodes with their splits, plus new nodes. ``nodes`` must be sorted."""
    return _settled_in_tasks(
        *_build_node_messages(table, parts, nodes, selected, plans, sampler), parts
    )


def grow_level(
    table: DataFrame,
    parts: Sequence[BinnedRows],
    nodes: np.ndarray,
    selected: np.ndarray,
    plans: np.ndarray,
    sampler: Sampler,
) -> np.ndarray:
    """Split the ``selected`` nodes and return all nodes. A root with no samples becomes a leaf."""
    level, messages = _build_node_messages(
        table, parts, nodes, selected, plans, sampler
    )
    if (
        level.as_rows.any()
        or len(level.as_rows) * count_block_tasks(parts) > SUMS_COLLECTED
    ):
        updates = from_arrow(_settled_in_tasks(level, messages, parts).toArrow())
    else:
        updates = from_arrow(_find_splits_locally(level, messages.toArrow()))
    nodes = nodes.copy()
    nodes["is_open"] &= ~selected
    merged = merge_node_tables(updates, nodes)
    return prune_to_leaf_limit(merged, merged["tree"], plans)
