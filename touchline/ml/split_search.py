"""Per-node histogram aggregation and best-split search.

Row statistics are quantized to integers, so their sums, and therefore the splits, are independent
of row partitioning and order.
"""

from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from touchline.ml.binned_rows import NUM_BINS
from touchline.ml.nodes import (
    NODE_DTYPE,
    SUM_FIELDS,
    Plan,
    sample_candidate_columns,
    prune_to_leaf_limit,
)

# Sample weights are scaled so that the largest in a fit equals this value.
WEIGHT_SCALE = 2**14
# Histogram bins per batch, across all nodes and columns, sized to fit in the CPU cache.
BINS_PER_BATCH = 24_000
# Bin codes per batch, sized to fit in the CPU cache along with their indices and increments.
CODES_PER_BATCH = 32_000
# Minimum average rows per node for building histograms two columns at a time.
ROWS_FOR_PAIRS = 1500


def pack_row_stats(weights: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """Pack each row's ``SUM_FIELDS`` into two int64 values, so one addition sums two fields."""
    packed = np.rint(residuals[:2]).astype(np.int64) << 32
    packed[0] += 1
    packed[1] += np.ceil(weights).astype(np.int64)
    return packed


class Entries(NamedTuple):
    """Sampled ``rows`` of ``codes``, with packed stats (``tallies``) and node index (``slot``)."""

    codes: np.ndarray
    rows: np.ndarray
    slot: np.ndarray
    tallies: np.ndarray

    @classmethod
    def joined(cls, parts: Iterable["Entries"]) -> "Entries":
        """Concatenate entries from multiple blocks that share the same slots."""
        codes, rows, slots, stats = zip(*parts)
        offsets = np.cumsum([0, *map(len, codes)], dtype=np.int32)
        shifted_rows = np.concatenate(
            [indices + offset for indices, offset in zip(rows, offsets)]
        )
        return cls(
            np.concatenate(codes), shifted_rows, np.concatenate(slots), np.hstack(stats)
        )

    def for_sending(self) -> "Entries":
        """Compact ``codes`` to the referenced rows, deduplicated across trees, for shuffling."""
        used, rows = np.unique(self.rows, return_inverse=True)
        return self._replace(
            codes=self.codes.take(used, axis=0), rows=rows.astype(np.int32)
        )

    def by_slot(self) -> "Entries":
        """Sort the entries by slot, dropping those with a negative slot."""
        order = np.argsort(self.slot)[np.count_nonzero(self.slot < 0) :]
        return Entries(
            self.codes, *(column.take(order, axis=-1) for column in self[1:])
        )

    def between(self, low: int, high: int) -> "Entries":
        """Slice sorted entries to the slots in ``[low, high)``, renumbering the slots from 0."""
        span = slice(*self.slot.searchsorted(np.array([low, high], self.slot.dtype)))
        return Entries(
            self.codes,
            self.rows[span],
            self.slot[span] - int(low),
            self.tallies[:, span],
        )

    def histograms(self, columns: np.ndarray) -> np.ndarray:
        """Aggregate ``SUM_FIELDS`` by bin, slot and each slot's candidate ``columns``.

        The shape is ``(2, bins, slots, columns, 2)``; the two outer axes index the four fields.
        """
        num_slots, width = columns.shape
        if (
            width == self.codes.shape[1]
            and len(self.rows) >= ROWS_FOR_PAIRS * num_slots
        ):
            return self._histograms_by_pairs(num_slots)
        dtype = np.min_scalar_type(NUM_BINS * columns.size)
        offsets = np.arange(columns.size, dtype=dtype).reshape(num_slots, width)
        sums = np.zeros((2, NUM_BINS * columns.size), np.int64)
        batch_size = CODES_PER_BATCH // width + 1
        for batch in (
            slice(i, i + batch_size) for i in range(0, len(self.rows), batch_size)
        ):
            rows, slot = self.rows[batch], self.slot[batch]
            if width == self.codes.shape[1]:
                codes = self.codes.take(rows, axis=0)
            else:
                row_starts = rows[:, None] * self.codes.shape[1]
                codes = self.codes.take(columns.take(slot, axis=0) + row_starts)
            cells = (
                offsets.take(slot, axis=0) + codes * dtype.type(columns.size)
            ).astype(np.intp)
            for histogram, increments in zip(sums, self.tallies[:, batch]):
                np.add.at(histogram, cells.ravel(), increments.repeat(width))
        return sums.view("<i4").reshape(2, NUM_BINS, num_slots, width, 2)

    def _histograms_by_pairs(self, num_slots: int) -> np.ndarray:
        """Build a joint histogram per column pair, then marginalize it to get each column's."""
        width = self.codes.shape[1]
        num_pairs = -(-width // 2)
        batch_size = CODES_PER_BATCH // width + 1
        joint_codes = np.empty((num_pairs, len(self.rows)), np.uint16)
        for batch in (
            slice(i, i + batch_size) for i in range(0, len(self.rows), batch_size)
        ):
            codes = self.codes.take(self.rows[batch], axis=0)
            joint_codes[:, batch] = (
                codes[:, :num_pairs] * np.uint16(NUM_BINS) + codes[:, -num_pairs:]
            ).T
        offsets = self.slot.astype(np.intp) * NUM_BINS**2
        stats = np.ascontiguousarray(self.tallies)
        joint_sums = np.zeros((num_pairs, 2, num_slots * NUM_BINS**2), np.int64)
        for pair_sums, pair_codes in zip(joint_sums, joint_codes):
            cells = offsets + pair_codes
            for histogram, increments in zip(pair_sums, stats):
                np.add.at(histogram, cells, increments)
        joint_sums = joint_sums.reshape(num_pairs, 2, num_slots, NUM_BINS, NUM_BINS)
        sums = np.empty((2, NUM_BINS, num_slots, width), np.int64)
        sums[..., :num_pairs] = np.einsum("phsab->hasp", joint_sums)
        sums[..., -num_pairs:] = np.einsum("phsab->hbsp", joint_sums)
        return sums.view("<i4").reshape(2, NUM_BINS, num_slots, width, 2)


def find_best_splits(
    histograms: np.ndarray,
    columns: np.ndarray,
    ridge: np.ndarray,
    rows_per_leaf: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Find the split per slot that most reduces weighted squared error, taking the first on ties.

    Returns the gain (0 if there is no split), the column, the last left bin, and the ``SUM_FIELDS``
    of the left child and of the whole node. Overwrites ``histograms`` with cumulative sums.
    """
    for pairs in histograms:
        for previous, current in pairwise(pairs.reshape(NUM_BINS, -1)):
            current += previous
    counts, resid0, weight, resid1 = (
        pairs[..., half] for pairs in histograms for half in (0, 1)
    )
    resid0, weight, resid1 = (
        sums.astype(np.float32) for sums in (resid0, weight, resid1)
    )
    total_weight = np.maximum(weight[-1], 1)
    penalty = ridge[:, None].astype(np.float32)
    resid0 -= weight * (resid0[-1] / total_weight)
    resid1 -= weight * (resid1[-1] / total_weight)

    gains = resid0 + resid1
    gains *= resid0
    gains += np.square(resid1, out=resid1)
    weight *= total_weight - weight
    weight += penalty * (total_weight + penalty)
    gains /= weight
    counts, min_count = counts.copy(), np.full_like(counts[-1], rows_per_leaf[:, None])
    gains *= (counts >= min_count) & (
        counts <= (counts[-1] - min_count) * (columns >= 0)
    )

    slots = np.arange(len(columns))
    best_idx = gains.max(axis=0).argmax(axis=1)
    last_left_bin = gains[:, slots, best_idx].argmax(axis=0)
    gain_per_weight = gains[last_left_bin, slots, best_idx]
    gain = np.where(
        gain_per_weight > 1e-9, gain_per_weight * (total_weight[:, 0] + 2 * ridge), 0
    )
    sums = (
        histograms[:, last_bin, slots, best_idx] for last_bin in (last_left_bin, -1)
    )
    return gain, columns[slots, best_idx].clip(0), last_left_bin, *map(np.hstack, sums)


def split_nodes(
    nodes: np.ndarray, splits: tuple[np.ndarray, ...], plans: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the split nodes and their children, marked open if the plan allows another split."""
    nodes, (gain, column, last_left_bin, left_sums, node_sums) = nodes.copy(), splits
    gain = gain * (node_sums[:, 0] >= Plan.of_nodes(plans, nodes).rows_to_split)
    nodes["gain"], nodes["column"], nodes["bin"] = gain, column, last_left_bin
    nodes["is_open"] = False

    parents = np.flatnonzero(gain)
    children = np.zeros((len(parents), 2), NODE_DTYPE)
    children["tree"] = nodes["tree"][parents, None]
    children["number"] = 2 * nodes["number"][parents, None] + [0, 1]
    for name, left, total in zip(SUM_FIELDS, left_sums.T, node_sums.T):
        nodes[name], children[name] = (
            total,
            np.column_stack([left, total - left])[parents],
        )
    children = children.ravel()
    plan = Plan.of_nodes(plans, children)
    has_enough_rows = children["rows"] >= np.maximum(
        plan.rows_to_split, 2 * plan.rows_per_leaf
    )
    children["is_open"] = has_enough_rows & (children["number"] < 1 << plan.depth)
    return nodes, children


def _search_splits(
    nodes: np.ndarray, entries: Entries, plans: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Run ``find_best_splits`` in batches. Requires all the nodes' entries, sorted by slot."""
    columns = sample_candidate_columns(nodes, plans, entries.codes.shape[1])
    batch_size = BINS_PER_BATCH // (NUM_BINS * columns.shape[1]) + 1
    plan, splits = Plan.of_nodes(plans, nodes), []
    for batch in (slice(i, i + batch_size) for i in range(0, len(nodes), batch_size)):
        sums = entries.between(batch.start, batch.stop).histograms(columns[batch])
        splits.append(
            find_best_splits(
                sums, columns[batch], plan.ridge[batch], plan.rows_per_leaf[batch]
            )
        )
    return tuple(map(np.concatenate, zip(*splits)))


def grow_subtrees(nodes: np.ndarray, entries: Entries, plans: np.ndarray) -> np.ndarray:
    """Grow and return the full subtree rooted at each open node, given all of its rows."""
    levels = []
    subtree_ids = []
    level_ids = np.arange(len(nodes))
    while len(nodes):
        entries = entries.by_slot()
        nodes, children = split_nodes(
            nodes, _search_splits(nodes, entries, plans), plans
        )
        is_split = nodes["gain"] > 0
        is_open = children["is_open"]
        slot = entries.slot
        inherited_ids = level_ids[is_split].repeat(2)
        levels += [nodes, children.compress(~is_open)]
        subtree_ids += [level_ids, inherited_ids[~is_open]]

        next_slots = np.full((len(nodes), 2), -1, np.int32)
        next_slots[is_split] = np.where(is_open, np.cumsum(is_open) - 1, -1).reshape(
            -1, 2
        )
        goes_right = (
            entries.codes[entries.rows, nodes["column"][slot]] > nodes["bin"][slot]
        )
        entries = entries._replace(slot=next_slots.take(2 * slot + goes_right))
        nodes = children.compress(is_open)
        level_ids = inherited_ids[is_open]
    return prune_to_leaf_limit(
        np.concatenate(levels), np.concatenate(subtree_ids), plans
    )
