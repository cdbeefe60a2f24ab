"""Random forests on bootstrap samples of all training rows.

Only the top of each tree, the few nodes with too many rows for one task, is collected.
Subtrees go directly from their tasks to the tree group table, and a tree that is too large for
one group is stored in shards, so no process ever holds all of it.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.outcomes import LABELS
from touchline.ml.binned_rows import BinnedRows, Block, SpreadBlocks
from touchline.ml.grove_layout import GroveLayout
from touchline.ml.nodes import (
    Plan,
    seeded_random_ints,
    from_arrow,
    merge_node_tables,
    create_root_nodes,
    residual_sums,
    to_arrow,
)
from touchline.ml.split_search import WEIGHT_SCALE, pack_row_stats
from touchline.ml.tree_growth import grow_level, is_local_subtree, search_nodes
from touchline.ml.tree_model import (
    TREE_GROUP_SCHEMA,
    NODES_PER_GROVE,
    Ensemble,
    build_tree_group_row,
)
from touchline.ml.trees import UNLIMITED_DEPTH, ForestSettings
from touchline.sources.storage import write_scratch_table

# Trees are batched until their samples total this many rows, subject to a minimum tree count.
ROWS_PER_BATCH = 8_000_000
_MIN_TREES_PER_BATCH = 16
# A row is sampled once for each bound its random draw exceeds, giving Poisson(1) counts.
_POISSON_CDF_BOUNDS = np.cumsum(
    [int(2**63 / math.e / math.factorial(k)) for k in range(12)]
)


class _TreeGroupPlan(NamedTuple):
    """A fit's trees for one group, or a single oversized tree, with one ``plans`` row per tree."""

    fit: int
    rows: BinnedRows
    label_weights: np.ndarray
    plans: np.ndarray


def _plan_tree_groups(
    fit_id: int, rows: BinnedRows, part: int, settings: ForestSettings
) -> list[_TreeGroupPlan]:
    """Plan a fit's trees in groups. Each split considers sqrt(feature count) candidate features."""
    max_features = min(math.isqrt(len(rows.features)), len(rows.bins.features))
    limits = settings.max_depth, settings.min_samples_split, settings.min_samples_leaf
    seeds = seeded_random_ints(settings.seed, np.arange(settings.n_estimators))
    plans = np.array(
        [Plan(part, seed, max_features, True, *limits).as_numbers() for seed in seeds]
    )
    weights = rows.label_weights(settings.class_weighted)
    scaled_weights = np.ceil(weights / weights.max() * (WEIGHT_SCALE // len(LABELS)))

    estimated_leaves = min(
        2 ** (settings.max_depth or UNLIMITED_DEPTH), rows.row_count / 4
    )
    max_trees = max(ROWS_PER_BATCH // rows.row_count, _MIN_TREES_PER_BATCH)
    size = min(math.ceil(NODES_PER_GROVE / (2 * estimated_leaves)), max_trees)
    return [
        _TreeGroupPlan(fit_id, rows, scaled_weights, plans[i : i + size])
        for i in range(0, len(plans), size)
    ]


def _bootstrap_sample(
    seeds: np.ndarray,
    label_weights: np.ndarray,
    _row: dict,
    block: Block,
    trees: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Sample each tree's rows. Using one-hot labels minus 1/3 as residuals gives the Gini gain."""
    draws = seeded_random_ints(seeds[trees, None], block.numbers)
    tree, rows = np.nonzero(draws > _POISSON_CDF_BOUNDS[0])
    labels = block.labels[rows]
    counts = np.searchsorted(_POISSON_CDF_BOUNDS, draws[tree, rows])
    scaled_weights = counts * label_weights[trees][tree, labels]
    residuals = len(LABELS) * (labels == np.arange(2)[:, None]) - 1
    return (
        tree,
        rows,
        pack_row_stats(len(LABELS) * scaled_weights, residuals * scaled_weights),
    )


def _class_probabilities(nodes: np.ndarray) -> np.ndarray:
    """Return each node's class probabilities, or equal negligible values for an empty sample."""
    weights = residual_sums(nodes) + nodes["weight"] // len(LABELS)
    return np.where(
        nodes["weight"] > 0, weights / np.maximum(nodes["weight"], 1), 1e-12
    )


def _grow_tree_groups(
    blocks: SpreadBlocks, groups: Sequence[_TreeGroupPlan], first_id: int
) -> tuple[DataFrame, list[int]]:
    """Grow the groups. Return ``TREE_GROUP_SCHEMA`` rows from ``first_id`` on and their fit ids."""
    group_by_tree = np.repeat(
        np.arange(len(groups)), [len(group.plans) for group in groups]
    )
    plans = np.concatenate([group.plans for group in groups])
    weights = np.array([group.label_weights for group in groups])[group_by_tree]
    sampler = partial(_bootstrap_sample, Plan(*plans.T).seed, weights)

    row_counts = np.array([group.rows.row_count for group in groups])
    top_nodes = create_root_nodes(np.arange(len(plans)), row_counts[group_by_tree])
    while (
        is_large := top_nodes["is_open"]
        & ~is_local_subtree(top_nodes, plans, blocks.parts)
    ).any():
        top_nodes = grow_level(
            blocks.table, blocks.parts, top_nodes, is_large, plans, sampler
        )
    nodes_df = blocks.spark.createDataFrame(
        pa.table(to_arrow(top_nodes[~top_nodes["is_open"]]))
    )
    if (is_local := top_nodes["is_open"]).any():
        nodes_df = nodes_df.union(
            search_nodes(
                blocks.table, blocks.parts, top_nodes, is_local, plans, sampler
            )
        )

    layout = GroveLayout.of(top_nodes, plans, group_by_tree, NODES_PER_GROVE)
    source_groups = [groups[index] for index in group_by_tree[layout.first_trees]]
    bins = [group.rows.bins for group in source_groups]

    def assemble_group(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        index = key[0].as_py()
        nodes = merge_node_tables(from_arrow(table))
        in_group = layout.holds(index, nodes)
        nodes["gain"] *= in_group
        probs = _class_probabilities(nodes) * in_group
        return build_tree_group_row(
            first_id + index, nodes, probs, bins[index], layout.continues_tree(index)
        )

    tree_groups_df = (
        layout.dealt(nodes_df)
        .groupBy("grove")
        .applyInArrow(assemble_group, TREE_GROUP_SCHEMA)
    )
    return tree_groups_df, [group.fit for group in source_groups]


def grow_forests(
    fits: Sequence[tuple[BinnedRows, ForestSettings]],
) -> Iterator[dict[int, Ensemble]]:
    """Train the forests in shared jobs, yielding them keyed by fit index as they finish."""
    with SpreadBlocks(rows for rows, _ in fits) as blocks:
        groups = [
            group
            for fit_id, (rows, settings) in enumerate(fits)
            for group in _plan_tree_groups(
                fit_id, rows, blocks.parts.index(rows), settings
            )
        ]
        last_group_by_fit = {group.fit: index for index, group in enumerate(groups)}
        max_rows = ROWS_PER_BATCH // _MIN_TREES_PER_BATCH
        offsets = np.cumsum(
            [0, *(len(g.plans) * min(g.rows.row_count, max_rows) for g in groups)]
        )
        reader = blocks.parts[0].spark.read.schema(TREE_GROUP_SCHEMA)
        paths: dict[int, dict[int, str]] = defaultdict(dict)

        def load_ensemble(fit_id: int) -> Ensemble:
            in_fit = F.col("grove").between(min(paths[fit_id]), max(paths[fit_id]))
            return Ensemble.of(
                reader.parquet(*set(paths[fit_id].values())).filter(in_fit)
            )

        for _, batch in groupby(
            range(len(groups)), lambda i: offsets[i] // ROWS_PER_BATCH
        ):
            indices, first_id = list(batch), sum(map(len, paths.values()))
            tree_groups_df, fit_ids = _grow_tree_groups(
                blocks, [groups[i] for i in indices], first_id
            )
            path = write_scratch_table(tree_groups_df)
            for group_id, fit_id in enumerate(fit_ids, first_id):
                paths[fit_id][group_id] = path
            yield {
                fit_id: load_ensemble(fit_id)
                for fit_id, last in last_group_by_fit.items()
                if last in indices
            }
