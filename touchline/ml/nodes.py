"""Decision trees stored as node tables, with seeded row and column sampling.

Node 1 is a tree's root, and node n has children 2n and 2n + 1. Each random value is a hash of the
seed, the tree and the row or node, so sampling is deterministic across tasks.
"""

import heapq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import from_arrow_schema

from touchline.ml.binned_rows import NUM_BINS
from touchline.ml.trees import UNLIMITED_DEPTH

# Statistics summed over a node's rows. The three labels' residuals sum to 0, so only two are stored.
SUM_FIELDS = ("rows", "first", "weight", "second")
# An open node awaits its split search. A node with positive gain routes rows above ``bin`` right.
NODE_DTYPE = np.dtype(
    [(name, np.int64) for name in ("tree", "number", *SUM_FIELDS)]
    + [("gain", float), ("column", np.int32), ("bin", np.int16), ("is_open", bool)],
    align=True,
)
# Odd 64-bit multipliers: the golden ratio constant and the two SplitMix64 finaliser constants.
_STRIDE, *_MIXERS = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


class Plan(NamedTuple):
    """A tree's training data selection and growth limits. Sizes are unweighted row counts.

    ``offered`` is the number of candidate split columns, resampled per node if ``draws_per_node``.
    ``ridge`` is added to the weight of each child of a split, shrinking the gain of low-weight ones.
    """

    part: int
    seed: int
    offered: int
    draws_per_node: bool
    depth: int | None
    rows_to_split: int
    rows_per_leaf: int
    leaves: int | None = None
    ridge: int = 1

    def as_numbers(self) -> np.ndarray:
        """Encode the plan as a row of an integer matrix with one row per tree."""
        max_depth = min(self.depth or UNLIMITED_DEPTH, UNLIMITED_DEPTH)
        return np.array(
            self._replace(depth=max_depth, leaves=self.leaves or 2**max_depth), np.int64
        )

    @classmethod
    def of_nodes(cls, plans: np.ndarray, nodes: np.ndarray) -> "Plan":
        """Return a plan whose fields are arrays with one value per node."""
        return cls(*plans[nodes["tree"]].T)


def seeded_random_ints(seeds: np.ndarray | int, keys: np.ndarray) -> np.ndarray:
    """Hash each seed and key to a pseudorandom integer in [0, 2 ** 63)."""
    hashes = keys.astype(np.uint64) * _STRIDE + np.asarray(seeds).astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIXERS):
        hashes = (hashes ^ (hashes >> shift)) * multiplier
    return ((hashes ^ (hashes >> 31)) >> 1).view(np.int64)


def sample_candidate_columns(
    nodes: np.ndarray, plans: np.ndarray, num_columns: int
) -> np.ndarray:
    """Sample each node's candidate split columns, in ascending order; -1 marks an unused slot.

    If most columns are sampled, each keeps its position so that whole rows can be aggregated.
    """
    plan = Plan.of_nodes(plans, nodes)
    columns = np.arange(num_columns)
    if (plan.offered == num_columns).all():
        return np.broadcast_to(columns, (len(nodes), num_columns))
    seeds = seeded_random_ints(plan.seed, -1 - nodes["number"] * plan.draws_per_node)
    random_keys = seeded_random_ints(seeds[:, None], columns)
    thresholds = np.sort(random_keys, axis=1)[np.arange(len(nodes)), plan.offered - 1]
    candidates = np.where(
        random_keys <= thresholds[:, None], columns.astype(np.int32), -1
    )
    max_candidates = plan.offered.max()
    return (
        candidates
        if 2 * max_candidates > num_columns
        else np.sort(candidates, axis=1)[:, -max_candidates:]
    )


def create_root_nodes(
    tree_ids: np.ndarray | list[int], max_rows: np.ndarray | list[int] | int = 0
) -> np.ndarray:
    """Create an open root node per tree, with ``max_rows`` as an upper bound on its sample size."""
    roots = np.zeros(len(tree_ids), NODE_DTYPE)
    roots["tree"], roots["number"], roots["rows"], roots["is_open"] = (
        tree_ids,
        1,
        max_rows,
        True,
    )
    return roots


def merge_node_tables(*tables: np.ndarray) -> np.ndarray:
    """Merge, sort and deduplicate nodes by tree and number. Earlier tables take precedence."""
    nodes = np.concatenate(tables)
    return nodes.take(
        np.unique(nodes["tree"] << 32 | nodes["number"], return_index=True)[1]
    )


def residual_sums(nodes: np.ndarray) -> np.ndarray:
    """Return the nodes' residual sums for each of the three labels."""
    return np.array(
        [nodes["first"], nodes["second"], -nodes["first"] - nodes["second"]]
    )


def to_arrow(nodes: np.ndarray) -> pa.RecordBatch:
    """Convert a node array to an Arrow record batch for Spark."""
    return pa.record_batch(
        {name: np.ascontiguousarray(nodes[name]) for name in NODE_DTYPE.names}
    )


def from_arrow(table: pa.Table) -> np.ndarray:
    """Convert an Arrow table from Spark to a node array."""
    nodes = np.empty(len(table), NODE_DTYPE)
    for name in NODE_DTYPE.names:
        nodes[name] = table[name].to_numpy()
    return nodes


NODE_SCHEMA = from_arrow_schema(to_arrow(create_root_nodes([])).schema)


def prune_to_leaf_limit(
    nodes: np.ndarray, subtree_ids: np.ndarray, plans: np.ndarray
) -> np.ndarray:
    """Prune each subtree to its leaf limit, keeping the splits that best-first growth would make.

    This is also safe on a partial tree, since the remaining nodes can only add competing splits.
    """
    max_leaves = Plan(*plans.T).leaves[nodes["tree"]]
    keep_mask = np.ones(len(nodes), bool)
    exceeds_limit = (
        np.bincount(subtree_ids, nodes["gain"] > 0)[subtree_ids] >= max_leaves
    )
    for indices in (
        np.flatnonzero(subtree_ids == subtree_id)
        for subtree_id in np.unique(subtree_ids[exceeds_limit])
    ):
        node_numbers = nodes["number"][indices]
        gains = dict(zip(node_numbers.tolist(), nodes["gain"][indices].tolist()))
        leaf_heap, split_nodes = [(0.0, min(gains))], []
        while len(leaf_heap) < max_leaves[indices[0]]:
            split_nodes.append(heapq.heappop(leaf_heap)[1])
            for child in (2 * split_nodes[-1], 2 * split_nodes[-1] + 1):
                heapq.heappush(leaf_heap, (-gains[child], child))
        nodes["gain"][indices] *= np.isin(node_numbers, split_nodes)
        keep_mask[indices] = np.isin(node_numbers // 2, split_nodes) | (
            node_numbers == min(gains)
        )
    return nodes.compress(keep_mask)


class Routes(NamedTuple):
    """Traversal arrays for sorted nodes. A row goes to ``left``, or ``left + 1`` if above ``bin``."""

    roots: np.ndarray
    column: np.ndarray
    bin: np.ndarray
    left: np.ndarray
    depth: int

    @classmethod
    def of(cls, nodes: np.ndarray) -> "Routes":
        """Build the arrays from entire trees stored consecutively. A leaf points to itself."""
        is_root = nodes["number"] == 1
        is_split = nodes["gain"] > 0
        first_child = np.cumsum(is_root) + 2 * np.cumsum(is_split) - 2
        left = np.where(is_split, first_child, np.arange(len(nodes)))
        last_left_bin = np.where(is_split, nodes["bin"], NUM_BINS).astype(np.uint8)
        depth = int(nodes["number"].max(initial=1)).bit_length() - 1
        return cls(
            np.flatnonzero(is_root), nodes["column"].copy(), last_left_bin, left, depth
        )

    def follow(
        self, node_indices: np.ndarray, bin_codes: np.ndarray, row_indices: np.ndarray
    ) -> np.ndarray:
        """Return the leaf each row reaches from its start node. The index arrays have equal shapes."""
        flat_codes = bin_codes.ravel()
        row_offsets = row_indices * bin_codes.shape[1]
        for _ in range(self.depth):
            goes_right = flat_codes.take(
                row_offsets + self.column.take(node_indices)
            ) > self.bin.take(node_indices)
            node_indices = self.left.take(node_indices) + goes_right
        return node_indices
