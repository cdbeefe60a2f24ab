"""Partition a forest's nodes into tree groups (``grove``) of bounded size, regardless of tree size.

Trees occupy consecutive ranges of one key space, where each child node covers half of its parent's
range. A tree group is a contiguous range: several small trees, or a shard of a large one. A shard
keeps the path from its root, and every branch that leaves the group ends in a zero-valued leaf.
The shards of a tree therefore sum to the whole tree, so scoring needs no special handling.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from touchline.ml.nodes import Plan
from touchline.ml.trees import UNLIMITED_DEPTH
from touchline.operators.binning import with_bin_index


def _node_depths(nodes: np.ndarray) -> np.ndarray:
    return np.frexp(nodes["number"])[1].astype(np.int64) - 1


def _subtree_ranges(nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the inclusive start and exclusive end of each node's range."""
    widths = 1 << (UNLIMITED_DEPTH - _node_depths(nodes))
    starts = ((nodes["tree"] - 1) << UNLIMITED_DEPTH) + nodes["number"] * widths
    return starts, starts + widths


class GroveLayout(NamedTuple):
    """A range partitioning of nodes, with each tree group between two consecutive ``bounds``."""

    bounds: np.ndarray

    @classmethod
    def of(
        cls,
        top_nodes: np.ndarray,
        plans: np.ndarray,
        group_by_tree: np.ndarray,
        nodes_per_shard: int,
    ) -> "GroveLayout":
        """Place a boundary wherever ``group_by_tree`` changes, and within any oversized tree.

        Open nodes in ``top_nodes`` need not be expanded yet. Each subtree is estimated at one node
        per row, and its actual size is always less than twice that.
        """
        leaves = top_nodes.compress(top_nodes["gain"] == 0)
        leaves = leaves.take(np.argsort(_subtree_ranges(leaves)[0]))
        max_nodes = 2 << (Plan.of_nodes(plans, leaves).depth - _node_depths(leaves))
        sizes = np.where(leaves["is_open"], np.minimum(leaves["rows"], max_nodes), 1)
        offsets = np.cumsum(sizes) - sizes
        shards = (
            offsets - offsets[np.searchsorted(leaves["tree"], leaves["tree"])]
        ) // nodes_per_shard
        is_start = (np.diff(shards, prepend=0) > 0) | (
            np.diff(group_by_tree[leaves["tree"]], prepend=-1) > 0
        )
        return cls(
            np.append(
                _subtree_ranges(leaves)[0][is_start], len(plans) << UNLIMITED_DEPTH
            )
        )

    @property
    def first_trees(self) -> np.ndarray:
        """The index of the first tree in each group."""
        return self.bounds[:-1] >> UNLIMITED_DEPTH

    def dealt(self, nodes_df: DataFrame) -> DataFrame:
        """Replicate each node to every group its parent overlaps, with one group per partition."""
        num_groups = len(self.first_trees)
        parent = "greatest(number div 2, 1)"
        width = f"shiftleft(1L, {UNLIMITED_DEPTH + 1} - length(bin({parent})))"
        ranges_df = nodes_df.selectExpr(
            "*",
            f"array({', '.join(f'{bound}L' for bound in self.bounds[1:])}) AS ends",
            f"{width} AS width",
            f"shiftleft(tree - 1, {UNLIMITED_DEPTH}) + {parent} * width AS low",
            "low + width - 1 AS high",
        )
        for side in ("low", "high"):
            ranges_df = with_bin_index(
                ranges_df, side, "ends", num_groups - 1, f"{side}_grove"
            )
        explode_expr = "explode(sequence(low_grove, high_grove)) AS grove"
        return ranges_df.selectExpr(*nodes_df.columns, explode_expr).repartitionById(
            num_groups, "grove"
        )

    def holds(self, group_id: int, nodes: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes that overlap the group's range. The rest branch out of it."""
        starts, ends = _subtree_ranges(nodes)
        return (ends > self.bounds[group_id]) & (starts < self.bounds[group_id + 1])

    def continues_tree(self, group_id: int) -> bool:
        """Return whether the group's first tree continues from the previous group."""
        return bool(self.bounds[group_id] % (1 << UNLIMITED_DEPTH))
