"""Training data for tree models: features are binned and written once, in blocks of rows."""

import pickle
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.outcomes import LABELS
from touchline.functions.sql_text import quoted
from touchline.ml.trees import MAX_ROWS_PER_BLOCK
from touchline.ml.weights import balanced_weights
from touchline.operators.reshape import union_all
from touchline.operators.windows import with_global_row_number, running_total
from touchline.session import clone_session
from touchline.shipping import ship_library
from touchline.sources.storage import scratch_tables, write_scratch_table

# As in MLlib, the split candidates are 32 quantiles of each feature.
NUM_BINS = 32
# A row is used for fitting, early stopping or evaluation, respectively.
ROLES = TRAIN, VALIDATION, HOLDOUT = range(3)

# Small tables are split into at least two blocks, and into more if each keeps this many rows.
_MIN_ROWS_PER_BLOCK = 4_000
_MAX_SMALL_BLOCKS = 64
_MAX_TASKS = 100_000
# Task startup costs more than aggregating a block, so each task handles up to this many blocks.
_MAX_BLOCKS_PER_TASK = 8
_BLOCK_SCHEMA = "block int, content binary"
_SHORT_JOB_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.inMemoryColumnarStorage.batchSize": "1",
    "spark.sql.parquet.columnarReaderBatchSize": "1",
}


def feature_values(features: Sequence[str]) -> Column:
    """Assemble the features into one float array, replacing nulls and NaNs with 0.

    Single precision drops the low-order bits of an average, which depend on summation order and
    could otherwise send identical line-ups to different sides of a split.
    """
    exprs = (f"nanvl(coalesce(float({quoted(name)}), 0F), 0F)" for name in features)
    return F.expr(f"array({', '.join(exprs)})")


class Bins(NamedTuple):
    """The indices of the ``features`` eligible for splitting, and the bin ``edges`` of each.

    Edges are inclusive upper bounds. The last bin and any unused bins have an infinite edge.
    """

    features: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, train_df: DataFrame) -> "Bins":
        """Bin low-cardinality features by distinct value, and the rest by exact quantile.

        Constant features are dropped, as are duplicates of an earlier one, such as most gap flags.
        """
        exploded_df = train_df.select(
            "id", F.posexplode("values").alias("feature", "value")
        )
        with scratch_tables(train_df.sparkSession) as store:
            counts_df = store(
                exploded_df.groupBy("feature", "value").agg(
                    F.count("*").alias("rows"),
                    F.expr("bit_xor(xxhash64(id, value)) AS digest"),
                )
            )
            stats = (
                counts_df.groupBy("feature")
                .agg(F.count("*"), F.bit_xor("digest"))
                .collect()
            )
            low_cardinality = [
                feature for feature, n_unique, _ in stats if n_unique <= NUM_BINS
            ]
            cumulative_df = running_total(
                counts_df, ["feature"], ["value"], "rows", "reached", "total"
            )
            is_edge = F.expr(
                f"{NUM_BINS} * reached div total > {NUM_BINS} * (reached - rows) div total"
            )
            cuts = cumulative_df.filter(
                is_edge | F.col("feature").isin(low_cardinality)
            ).groupBy("feature")
            edges = dict(cuts.agg(F.sort_array(F.collect_list("value"))).collect())

        feature_by_digest = {
            digest: f for f, n_unique, digest in sorted(stats)[::-1] if n_unique > 1
        }
        features = sorted(feature_by_digest.values()) or [0]
        padded = [
            [*edges.get(feature, [])[:-1], *[np.inf] * NUM_BINS][:NUM_BINS]
            for feature in features
        ]
        return cls(np.array(features), np.array(padded, np.float32))

    def codes(self, values: np.ndarray) -> np.ndarray:
        """Return the bin index of each selected feature for every row of ``values``."""
        columns = map(np.searchsorted, self.edges, values.T[self.features])
        return np.column_stack([column.astype(np.uint8) for column in columns])


class Block(NamedTuple):
    """One block of rows. Training rows come first, and their ``numbers`` are their ranks by id."""

    numbers: np.ndarray
    roles: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    codes: np.ndarray

    def training_rows(self) -> "Block":
        """Return the block without its validation and holdout rows."""
        num_train_rows = np.count_nonzero(self.roles == TRAIN)
        return Block(*(column[:num_train_rows] for column in self))


@dataclass(frozen=True, eq=False)
class BinnedRows:
    """A binned dataset stored as ``blocks`` blocks, which any number of fits can share."""

    spark: SparkSession
    path: str
    blocks: int
    rows_per_block: int
    bins: Bins
    features: Sequence[str]
    validation_rows: int
    label_counts: Mapping[int, int]
    label_totals: Mapping[int, float]
    heaviest_row: float

    @classmethod
    def of(
        cls,
        train: DataFrame,
        features: Sequence[str],
        rows_per_block: int = MAX_ROWS_PER_BLOCK,
        validation: DataFrame | None = None,
        holdout: DataFrame | None = None,
    ) -> "BinnedRows":
        """Bin rows with a unique ``id``, a ``label`` and features, using edges fit on ``train``."""
        features = sorted(features)
        values = feature_values(features).alias("values")
        role_dfs = (
            df.select(
                "id", "label", values, F.expr("1D AS weight"), F.lit(role).alias("role")
            )
            for role, df in zip(ROLES, (train, validation, holdout))
            if df is not None
        )
        return cls.of_values(union_all(role_dfs), rows_per_block, features)

    @classmethod
    def of_values(
        cls, df: DataFrame, rows_per_block: int, features: Sequence[str] = ()
    ) -> "BinnedRows":
        """Bin rows with ``id``, ``role``, ``label``, ``weight`` and an array of ``values``."""
        if not 0 < rows_per_block <= MAX_ROWS_PER_BLOCK:
            raise ValueError(f"a block must hold from 1 to {MAX_ROWS_PER_BLOCK} rows")
        spark = df.sparkSession
        ship_library(spark)
        agg_exprs = map(
            F.expr, ("count(*) AS size", "sum(weight) AS total", "max(weight) AS most")
        )
        groups = sorted(df.groupBy("role", "label").agg(*agg_exprs).collect())
        train_groups = [group for group in groups if group.role == TRAIN]
        num_rows = sum(group.size for group in groups)
        num_small_blocks = min(num_rows // _MIN_ROWS_PER_BLOCK, _MAX_SMALL_BLOCKS)
        num_blocks = max(-(-num_rows // rows_per_block), num_small_blocks, 2)
        train_df = df.filter(F.col("role") == TRAIN)
        eval_df = df.filter(F.col("role") != TRAIN)
        bins, (numbered_df, _) = Bins.of(train_df), with_global_row_number(
            train_df, "id", "number"
        )

        def serialize_block(table: pa.Table) -> pa.Table:
            table = table.sort_by("role")
            values = table["values"].combine_chunks().flatten().to_numpy()
            columns = (
                table[name].to_numpy() for name in ("number", "role", "label", "weight")
            )
            block = Block(*columns, bins.codes(values.reshape(len(table), -1)))
            return pa.table(
                {"block": table["block"][:1], "content": [pickle.dumps(block)]}
            )

        assigned_df = numbered_df.unionByName(
            eval_df.withColumn("number", F.xxhash64("id"))
        ).withColumn("block", F.expr(f"int(pmod(number, {num_blocks}))"))
        return cls(
            spark,
            write_scratch_table(
                assigned_df.groupBy("block").applyInArrow(
                    serialize_block, _BLOCK_SCHEMA
                )
            ),
            num_blocks,
            rows_per_block,
            bins,
            features,
            validation_rows=sum(
                group.size for group in groups if group.role == VALIDATION
            ),
            label_counts={group.label: group.size for group in train_groups},
            label_totals={group.label: group.total for group in train_groups},
            heaviest_row=max((group.most for group in train_groups), default=1.0),
        )

    @property
    def row_count(self) -> int:
        """The number of training rows."""
        return sum(self.label_counts.values())

    def label_weights(self, class_weighted: bool) -> np.ndarray:
        """Return the row weight multiplier for each label."""
        weights = balanced_weights(self.label_counts) if class_weighted else {}
        return np.array([weights.get(label, 1.0) for label in LABELS])


def count_block_tasks(datasets: Sequence[BinnedRows]) -> int:
    """Return the number of tasks to distribute the datasets' blocks across."""
    num_blocks = sum(dataset.blocks for dataset in datasets)
    num_cores = datasets[0].spark.sparkContext.defaultParallelism
    num_waves = -(-num_blocks // (num_cores * _MAX_BLOCKS_PER_TASK))
    return min(num_blocks, num_waves * num_cores, _MAX_TASKS)


class SpreadBlocks:
    """The blocks of several datasets (``parts``), such as tuning folds, cached across executors.

    Tree training runs many short jobs whose partitioning is known in advance. They use a separate
    session that disables adaptive query execution and deletes shuffle files after each job.
    """

    def __init__(self, datasets: Iterable[BinnedRows]) -> None:
        self.parts = list(dict.fromkeys(datasets))
        self.spark = clone_session(self.parts[0].spark, _SHORT_JOB_SETTINGS)
        self._tasks = count_block_tasks(self.parts)
        reader = self.spark.read.schema(_BLOCK_SCHEMA)
        blocks_df = union_all(
            reader.parquet(dataset.path).selectExpr(
                "*",
                f"{index} AS part",
                f"block + {self._blocks_before(index)} AS place",
            )
            for index, dataset in enumerate(self.parts)
        )
        # Make the plan unique: identical plans share a cache, which the first search to end drops.
        self.table = self.in_place(
            blocks_df.withColumn("owner", F.lit(uuid.uuid4().hex))
        )

    def in_place(self, df: DataFrame) -> DataFrame:
        """Co-partition rows with the blocks by ``place`` to avoid shuffling the blocks."""
        return df.repartitionById(self._tasks, "place")

    def __enter__(self) -> "SpreadBlocks":
        self.table.cache()
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.table.unpersist()

    def _blocks_before(self, index: int) -> int:
        return sum(dataset.blocks for dataset in self.parts[:index])


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each row as a dict, converting one at a time because the values are large."""
    for batch in batches:
        for index in range(len(batch)):
            yield from batch.slice(index, 1).to_pylist()
