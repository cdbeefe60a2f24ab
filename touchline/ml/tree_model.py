"""Tree ensemble storage and JVM-side scoring.

Trees are stored in a table with one row of flat arrays per tree group, keyed by ``grove``. A scalar
subquery sends each group to the tasks, and a SQL expression traverses its trees for each row.
Scoring therefore needs no Python, shuffle or join, and works on both batch and streaming
DataFrames. Only large or numerous trees are delegated to ``block_scoring``.
"""

from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.outcomes import LABELS
from touchline.functions.sql_text import double_literal
from touchline.ml.binned_rows import Bins, feature_values
from touchline.ml.block_scoring import (
    TREE_GROUP_ARRAYS,
    sum_leaf_values,
    sum_broadcast_leaf_values,
)
from touchline.ml.model import with_scores
from touchline.ml.nodes import Routes
from touchline.ml.persistence import FittedStage
from touchline.sources.storage import materialize_columns, read_json, write_json
from touchline.sources.tables import read_table, store_table

# A split has a feature, a threshold, and left and right children. A leaf is encoded as the bitwise
# complement of its offset into leaf_values, where it has one value per label.
TREE_GROUP_SCHEMA = """
    grove int, trees int, nodes int, depth int, roots array<int>, features array<int>,
    thresholds array<float>, lefts array<int>, rights array<int>, leaf_values array<float>
"""
TREE_GROUPS_TABLE = "groves"
NODES_PER_GROVE = 800_000
# Maximum nodes (14 bytes each) sent to a task, unless a single tree group is larger.
NODES_PER_PASS_SETTING = "spark.touchline.nodesPerPass"
DEFAULT_NODES_PER_PASS = 10_000_000
# Above this node count, row-by-row traversal costs more than partitioning the rows into blocks.
NODES_IN_SCAN = 800_000
# SQL traversal is interpreted. Above this many steps per row, tables are scored in batches.
STEPS_IN_SQL = 600

_STEPS_PER_STRIDE = 5
_ROW, _LEAVES = "_tree_row", "_tree_leaves"
_VALUES = "_tree_input"
_GROVES = "_groves"
_SUMS = "_tree_sums"
_SHARES = "_tree_shares"


def build_tree_group_row(
    group_id: int,
    nodes: np.ndarray,
    values: np.ndarray,
    bins: Bins,
    continues_tree: bool = False,
) -> pa.Table:
    """Build a ``TREE_GROUP_SCHEMA`` row from sorted tree nodes and their per-label values.

    A tree that spans multiple groups is counted only in the first.
    """
    routes = Routes.of(nodes)
    is_split = nodes["gain"] > 0
    node_refs = np.where(
        is_split, np.cumsum(is_split) - 1, ~((np.cumsum(~is_split) - 1) * len(values))
    )
    columns = nodes["column"][is_split]
    num_trees = len(routes.roots) - continues_tree
    sizes = TreeGroupSize(group_id, num_trees, len(nodes), routes.depth)._asdict()
    arrays = (
        node_refs[routes.roots].astype(np.int32),
        bins.features[columns].astype(np.int32),
        bins.edges[columns, nodes["bin"][is_split]],
        *(node_refs[routes.left[is_split] + side].astype(np.int32) for side in (0, 1)),
        values.T[~is_split].ravel().astype(np.float32),
    )
    return pa.table(
        {name: pa.array([size], pa.int32()) for name, size in sizes.items()}
        | {
            name: pa.ListArray.from_arrays([0, len(a)], a)
            for name, a in zip(TREE_GROUP_ARRAYS, arrays)
        }
    )


def _let_sql(name: str, value: str, body: str) -> str:
    """Build SQL that binds ``name`` to ``value`` in ``body``, evaluating ``value`` only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _traverse_to_leaf_sql(start: str, max_steps: int, step: str) -> str:
    """Build SQL that applies ``step`` to ``node`` up to ``max_steps`` times, stopping at a leaf."""
    return f"aggregate(array_repeat(0, {max_steps}), {start}, (node, n) -> IF(node < 0, node, {step}))"


def _sum_leaf_values_sql(depth: int, labels: int) -> str:
    """Build SQL that adds a row's leaf values from every tree in every group to its running sums.

    Steps are grouped into strides, so a row that reaches its leaf early skips most of them.
    Tree groups must never be the result of a transform, which would copy them for every row.
    """
    step = "IF(x[features[node]] > thresholds[node], rights[node], lefts[node])"
    stride = _traverse_to_leaf_sql("node", min(depth, _STEPS_PER_STRIDE), step)
    leaf = _traverse_to_leaf_sql("root", -(-depth // _STEPS_PER_STRIDE), stride)
    new_sums = ", ".join(
        f"sums[{label}] + leaf_values[~leaf + {label}]" for label in range(labels)
    )
    group_sql = f"aggregate(roots, before, (sums, root) -> {_let_sql('leaf', leaf, f'array({new_sums})')})"
    for name in TREE_GROUP_ARRAYS:
        group_sql = _let_sql(name, f"grove.{name}", group_sql)
    return _let_sql(
        "x", _VALUES, f"aggregate({_GROVES}, {_SUMS}, (before, grove) -> {group_sql})"
    )


class TreeGroupSize(NamedTuple):
    """Size metadata for a tree group, available without reading its arrays."""

    grove: int
    trees: int
    nodes: int
    depth: int


class Ensemble(NamedTuple):
    """A tree ensemble. Forests average leaf probabilities; boosting adds leaves to ``start``."""

    groves: DataFrame
    sizes: Sequence[TreeGroupSize]
    start: Sequence[float] | None

    @classmethod
    def of(
        cls, tree_groups: DataFrame, start: Sequence[float] | None = None
    ) -> "Ensemble":
        """Create an ensemble from all the tree groups in a stored table."""
        sizes = sorted(tree_groups.select(*TreeGroupSize._fields).collect())
        return cls(tree_groups, [TreeGroupSize(*size) for size in sizes], start)

    @property
    def tree_count(self) -> int:
        """Total number of trees."""
        return sum(size.trees for size in self.sizes)

    def with_shares(
        self, rows: DataFrame, values: Column, output_col: str
    ) -> DataFrame:
        """Add an array of class probabilities, given the features as an array of floats.

        Large ensembles score batch input in blocks. For streaming input, an ensemble too large to
        send to the tasks must be applied within ``foreachBatch``.
        """
        max_nodes = int(
            rows.sparkSession.conf.get(
                NODES_PER_PASS_SETTING, str(DEFAULT_NODES_PER_PASS)
            )
        )
        num_nodes = sum(size.nodes for size in self.sizes)
        if rows.isStreaming and num_nodes > max_nodes and len(self.sizes) > 1:
            raise ValueError(
                f"the trees exceed {NODES_PER_PASS_SETTING}; score each micro-batch"
            )
        base_scores = self.start or [0] * len(LABELS)
        num_steps = sum(size.trees * size.depth for size in self.sizes)
        rows = rows.withColumn(
            _SUMS, F.expr(f"array({', '.join(map(double_literal, base_scores))})")
        )
        fits_in_task = num_nodes <= min(max_nodes, NODES_IN_SCAN)
        if rows.isStreaming or (fits_in_task and num_steps <= STEPS_IN_SQL):
            rows = self._added_in_scan(rows.withColumn(_VALUES, values))
        elif fits_in_task:
            rows = rows.withColumn(
                _SUMS, sum_broadcast_leaf_values(values, self.groves, base_scores)
            )
        else:
            rows = self._added_in_blocks(rows, values)
        scores = (
            f"transform({_SUMS}, s -> exp(s - array_max({_SUMS})))"
            if self.start
            else _SUMS
        )
        probabilities = f"transform({output_col}, x -> x / aggregate({output_col}, 0D, (a, b) -> a + b))"
        unnormalized_df = rows.withColumn(output_col, F.expr(scores)).drop(
            _VALUES, _SUMS
        )
        return unnormalized_df.withColumn(output_col, F.expr(probabilities))

    def save(self, path: str) -> None:
        """Save the tree groups and their metadata to the directory ``path``."""
        # Write one file per tree group, because a reader decodes all groups in a file at once.
        store_table(
            self.groves.repartitionById(len(self.sizes), "grove"),
            path,
            TREE_GROUPS_TABLE,
        )
        metadata = {
            "sizes": [size._asdict() for size in self.sizes],
            "start": self.start,
        }
        write_json(self.groves.sparkSession, f"{path}/ensemble.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Ensemble":
        """Load an ensemble written by ``save``. The trees are read lazily, at scoring time."""
        metadata = read_json(spark, f"{path}/ensemble.json")
        sizes = [TreeGroupSize(**size) for size in metadata["sizes"]]
        return cls(read_table(spark, path, TREE_GROUPS_TABLE), sizes, metadata["start"])

    def _added_in_scan(self, rows: DataFrame) -> DataFrame:
        sums_sql = _sum_leaf_values_sql(
            max(size.depth for size in self.sizes), len(self.start or LABELS)
        )
        group_dfs = (
            self.groves.filter(F.col("grove") == size.grove) for size in self.sizes
        )
        groups = F.array(
            *(df.select(F.struct(*TREE_GROUP_ARRAYS)).scalar() for df in group_dfs)
        )
        return (
            rows.withColumn(_GROVES, groups)
            .withColumn(_SUMS, F.expr(sums_sql))
            .drop(_GROVES)
        )

    def _added_in_blocks(self, rows: DataFrame, values: Column) -> DataFrame:
        indexed_df = materialize_columns(
            rows.withColumn(_ROW, F.monotonically_increasing_id())
        )
        inputs = indexed_df.select(F.col(_ROW).alias("row"), values.alias("values"))
        leaf_sums = sum_leaf_values(
            inputs, self.groves, len(self.start or LABELS)
        ).toDF(_ROW, _LEAVES)
        new_sums = F.zip_with(_SUMS, _LEAVES, lambda acc, leaf_sum: acc + leaf_sum)
        return (
            indexed_df.join(leaf_sums, _ROW)
            .withColumn(_SUMS, new_sums)
            .drop(_ROW, _LEAVES)
        )


class TreeModel(FittedStage):
    """Predicts loss, draw or win from imputed feature columns, for batch or streaming input."""

    def __init__(
        self, features: Sequence[str], ensemble: Ensemble, settings: Mapping[str, Any]
    ) -> None:
        super().__init__()
        self.features = list(features)
        self.ensemble = ensemble
        self.settings = dict(settings)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df = self.ensemble.with_shares(
            dataset, feature_values(self.features), _SHARES
        )
        return with_scores(scored_df.drop(*self.features), _SHARES)

    def save_learned(self, spark: SparkSession, path: str) -> None:
        """Store the trees, the features' order, and the settings as ``settings.json``."""
        self.ensemble.save(path)
        write_json(spark, f"{path}/features.json", self.features)
        write_json(spark, f"{path}/settings.json", self.settings)

    @classmethod
    def load_learned(cls, spark: SparkSession, path: str) -> "TreeModel":
        """Load a model written by ``save_learned``."""
        features = read_json(spark, f"{path}/features.json")
        return cls(
            features,
            Ensemble.load(spark, path),
            read_json(spark, f"{path}/settings.json"),
        )
