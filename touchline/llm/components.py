"""Connected components by iterative graph contraction."""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.words import mixed
from touchline.operators.lookup import materialize_lookup
from touchline.shipping import ship_library
from touchline.sources.storage import materialize

EDGES_PER_TASK = 1_000_000


def merge_components(
    labelled_df: DataFrame, edges_df: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Assign one ``component`` label to all rows whose components are connected by ``a``-``b`` edges.

    Edges are hash-partitioned evenly, regardless of node degree. Each task finds its local
    components, each node takes the label of the lowest-ranked node that any task connected it to,
    and the edges are relabelled. Ranks are rehashed on every iteration, so even a long chain shrinks
    by a constant fraction each time. A component's final label is one of its original labels.
    """
    ship_library(edges_df.sparkSession)
    edges_df = materialize(edges_df.select("a", "b").filter("a != b"))
    for iteration in count(1):
        num_buckets = -(-edges_df.count() // links_per_task)
        if not num_buckets:
            break
        mapping_df = materialize_lookup(_contract(edges_df, num_buckets, iteration))
        labelled_df = _relabel_components(labelled_df, "component", mapping_df)
        if num_buckets == 1:
            break
        edges_df = _relabel_components(
            _relabel_components(edges_df, "a", mapping_df), "b", mapping_df
        )
        edges_df = materialize(edges_df.filter("a != b").distinct())
    return labelled_df


def _relabel_components(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    joined_df = df.join(mapping_df.toDF(column, "_name"), column, "left")
    return joined_df.withColumn(column, F.coalesce("_name", column)).select(*df.columns)


def _contract(edges_df: DataFrame, num_buckets: int, iteration: int) -> DataFrame:
    def find_local_roots(bucket: pa.Table) -> pa.Table:
        endpoints = np.concatenate([bucket["a"], bucket["b"]])
        ranks = mixed(mixed(endpoints.view(np.uint64)) + np.uint64(iteration)).view(
            np.int64
        )
        ranks, first_indices, inverse_indices = np.unique(
            ranks, return_index=True, return_inverse=True
        )
        roots = _find_component_roots(len(ranks), *inverse_indices.reshape(2, -1))
        return pa.table(
            {
                "node": endpoints[first_indices],
                "root": endpoints[first_indices[roots]],
                "rank": ranks[roots],
            }
        )

    return (
        edges_df.groupBy(
            F.pmod(F.xxhash64("a", "b"), F.lit(num_buckets)).alias("share")
        )
        .applyInArrow(find_local_roots, "node bigint, root bigint, rank bigint")
        .groupBy("node")
        .agg(F.min_by("root", "rank"))
    )


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Find the smallest node in each node's component using hooking and pointer jumping."""
    parents = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        roots_differ = parents[src] != parents[dst]
        src = parents[src[roots_differ]]
        dst = parents[dst[roots_differ]]
    return parents
