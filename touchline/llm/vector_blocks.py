"""Searching all vectors for a set of queries, through one stored index per block of candidates."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.latest import top_n_rows
from touchline.operators.reshape import union_all
from touchline.shipping import ship_library
from touchline.sources.storage import materialize

BLOCK_ROWS = 8192
# Each pass takes a query to so many times the blocks that it has seen.
_PROBE_GROWTH_FACTOR = 8
_MAX_TASKS = 100_000


class Block(NamedTuple):
    """Vectors of one length as the rows of a matrix."""

    ids: np.ndarray
    vectors: np.ndarray


class BlockSearch(NamedTuple):
    """How to ``index`` the vectors of a block, which rise by id, and how to ``search`` with that.

    The search gets the index, its ids, queries, and for each a *bar*: a score that enough other
    candidates have reached, or None. For each query it yields its best rows and their scores.
    """

    index: Callable[[np.ndarray], Any]
    search: Callable[
        [Any, np.ndarray, Block, list], Iterable[tuple[np.ndarray, np.ndarray]]
    ]


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """One ``embedding`` of doubles per ``vec_id``.

    A row takes no part if its id is null, or its vector is null, empty or holds anything but finite
    numbers. Of several vectors under one id, the greatest counts, once.
    """
    finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    return (
        vectors.filter(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max("embedding").cast("array<double>").alias("embedding"))
    )


def search_in_blocks(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    method: BlockSearch,
    block_rows: int,
) -> DataFrame:
    """Each query's ``k`` best of what ``method`` finds in all blocks, ties to the smaller id.

    Blocks are dealt by a hash of the id, so they are even however the vectors cluster, and each is
    indexed once. A query visits one block first, and more in each further pass, where its ``k``-th
    score so far is the bar. It meets only the candidates of its own length. Scores have the type of
    the vectors' components.
    """
    ship_library(queries.sparkSession)
    blocks = candidates.count() // block_rows + 1
    score_type = candidates.schema["embedding"].dataType.elementType.simpleString()
    placed = [
        "size(embedding) AS width",
        f"int(pmod(xxhash64(vec_id), {blocks})) AS block",
    ]

    def index_block(rows: pa.Table) -> pa.Table:
        ids, vectors = _to_block(rows.sort_by("vec_id"))
        content = pickle.dumps((method.index(vectors), ids))
        return rows.select(["width", "block"])[:1].append_column("index", [[content]])

    by_block = candidates.selectExpr("*", *placed).groupBy("width", "block")
    indexes = materialize(
        by_block.applyInArrow(index_block, "width int, block int, index binary")
    )

    def visit(asking: DataFrame, first: int, end: int) -> DataFrame:
        further = f"explode(transform(sequence({first}, {end - 1}), n -> (block + n) % {blocks}))"
        met = union_all([indexes, asking.withColumn("block", F.expr(further))])
        return (
            met.repartitionById(min(blocks, _MAX_TASKS), "block")
            .sortWithinPartitions("block", "width", F.isnull("index"))
            .mapInArrow(
                lambda batches: _search_sorted_batches(batches, method),
                f"query_id bigint, vec_id bigint, score {score_type}",
            )
        )

    def ranked(found: DataFrame) -> DataFrame:
        return top_n_rows(
            found, ["query_id"], [F.desc("score"), F.asc("vec_id")], k, "rank"
        )

    asked, seen = queries.selectExpr("*", *placed), 1
    best = ranked(visit(asked.withColumn("bar", F.lit(None).cast(score_type)), 0, seen))
    while seen < blocks:
        best, end = materialize(best), min(seen * _PROBE_GROWTH_FACTOR, blocks)
        bars = best.filter(F.col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS bar"
        )
        found = visit(asked.join(bars, "vec_id", "left"), seen, end)
        best = ranked(best.drop("rank").union(found))
        seen = end
    return best.select("query_id", "rank", "vec_id", "score")


def _search_sorted_batches(
    batches: Iterator[pa.RecordBatch], method: BlockSearch
) -> Iterator[pa.RecordBatch]:
    """Each index is followed by the queries that visit it, which stream past in batches."""
    current, index, ids = None, None, None
    for batch in batches:
        places = (
            batch["block"].to_numpy().astype(np.int64) << 31 | batch["width"].to_numpy()
        )
        is_query = batch["index"].is_null().to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(2 * places + is_query, prepend=-1, append=-1))
        for start, end in pairwise(cuts):
            if not is_query[start]:
                current, (index, ids) = places[start], pickle.loads(
                    batch["index"][start].as_py()
                )
            elif places[start] == current:
                asked = _to_block(pa.table(batch[start:end]))
                bars = batch["bar"][start:end]
                rows, scores = zip(*method.search(index, ids, asked, bars.to_pylist()))
                query_ids = np.repeat(asked.ids, list(map(len, rows)))
                columns = [query_ids, ids[np.concatenate(rows)], np.concatenate(scores)]
                yield pa.record_batch(columns, ["query_id", "vec_id", "score"])


def _to_block(rows: pa.Table) -> Block:
    components = rows["embedding"].combine_chunks().flatten().to_numpy()
    return Block(rows["vec_id"].to_numpy(), components.reshape(rows.num_rows, -1))
