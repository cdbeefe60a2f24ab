"""Exact top-k search by inner product, without random access.

Each dimension of a candidate block is a list sorted by value. The lists are scanned sequentially
while tracking lower and upper bounds on each candidate's score. A query stops scanning once no
other candidate can enter its top ``k``, and only those vectors are then looked up. This is the
NRA algorithm of Fagin, Lotem and Naor, "Optimal aggregation algorithms for middleware" (2001).
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.vector_blocks import (
    BLOCK_ROWS,
    Block,
    BlockSearch,
    search_in_blocks,
    filter_valid_vectors,
)

_QUERY_BATCH_SIZE = 64
_UNREAD_SHRINK_FACTOR = 4


class SortedLists:
    """One sorted list per dimension, scanned from both ends because weights can be negative.

    Scanned entries have exact values. Unread entries are bounded by the values at their list's
    low and high cursors. The bounds from each scan step are cached for later queries.
    """

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        self._rows = np.argsort(vectors, axis=0).astype(
            np.min_scalar_type(len(vectors))
        )
        self._low, self._high = 0, len(vectors)
        self._steps: list[tuple[np.ndarray, np.ndarray]] = []

    @property
    def unread(self) -> int:
        """The number of unread entries per list."""
        return self._high - self._low

    def after(self, step: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the midpoint and radius of each entry's bounding interval after a scan step."""
        while len(self._steps) <= step:
            self._read_on()
        return self._steps[step]

    def _read_on(self) -> None:
        previous = self._steps[-1][0] if self._steps else np.zeros_like(self.vectors)
        mid = previous.copy()
        radius = np.zeros_like(previous)
        dims = np.arange(previous.shape[1])
        remaining = self.unread // _UNREAD_SHRINK_FACTOR
        low = self._low + (self.unread - remaining) // 2
        for rows in (
            self._rows[self._low : low],
            self._rows[low + remaining : self._high],
        ):
            mid[rows, dims] = self.vectors[rows, dims]
        self._low, self._high = low, low + remaining
        if remaining:
            rows = self._rows[self._low : self._high]
            lower, upper = self.vectors[rows[[0, -1]], dims]
            mid[rows, dims] = unread_mid = lower + (upper - lower) // 2
            radius[rows, dims] = upper - unread_mid
        self._steps.append((mid, radius))


def find_top_k_rows(
    lists: SortedLists, queries: np.ndarray, k: int, bars: np.ndarray
) -> list[np.ndarray]:
    """Scan until each query's top ``k`` rows are determined, breaking ties by lowest row index.

    Only the first step computes bounds for every row. A row is pruned once its upper bound falls
    below the query's minimum score (``bars``) or its ``k``-th largest lower bound. Later steps
    evaluate only the remaining candidates.
    """
    mid, radius = (part.astype(queries.dtype, copy=False).T for part in lists.after(0))
    estimate, margin = queries @ mid, np.abs(queries) @ radius
    lower, upper = estimate - margin, estimate + margin
    cutoffs = np.maximum(np.partition(lower, -k, axis=1)[:, -k], bars)
    query, row = np.nonzero(upper >= cutoffs[:, None])
    lower, upper = lower[query, row], upper[query, row]

    top_rows = [row[:0]] * len(queries)
    for step in count(1):
        order = np.lexsort((row, -lower, query))
        query, row, lower, upper = (
            values[order] for values in (query, row, lower, upper)
        )
        starts = np.searchsorted(query, query)
        in_top_k, kth = (
            np.arange(len(row)) - starts < k,
            np.minimum(starts + k, len(row)) - 1,
        )
        can_outrank = ~in_top_k & (
            (upper > lower[kth]) | (upper == lower[kth]) & (row < row[kth])
        )
        is_active = np.isin(query, query[can_outrank])
        for finished_query in np.unique(query[~is_active]):
            top_rows[finished_query] = row[in_top_k & (query == finished_query)]
        if not is_active.any():
            return top_rows

        query, row = (
            values[is_active & (in_top_k | can_outrank)] for values in (query, row)
        )
        mid, radius = lists.after(step)
        estimate = np.einsum("ij,ij->i", queries[query], mid[row])
        margin = np.einsum("ij,ij->i", np.abs(queries[query]), radius[row])
        mask = estimate + margin >= bars[query]
        query, row, lower, upper = (
            v[mask] for v in (query, row, estimate - margin, estimate + margin)
        )


def _search_block(
    lists: SortedLists,
    ids: np.ndarray,
    queries: Block,
    bars: Sequence[int | None],
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    magnitudes = [
        np.abs(vectors.astype(float)) for vectors in (queries.vectors, lists.vectors)
    ]
    score_bound = (magnitudes[0] @ (magnitudes[1].max(axis=0) + 1)).max()
    if score_bound >= 2.0**63:
        raise OverflowError(
            "the scores may not fit in 64 bits; quantise with a smaller scale"
        )
    # Doubles multiply much faster, and are exact as long as all sums stay below 2 ** 53.
    weights = queries.vectors.astype(np.float64 if score_bound < 2.0**51 else np.int64)
    min_scores = np.array(
        [np.iinfo(np.int64).min if score is None else score for score in bars]
    )
    for start in range(0, len(weights), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        # Fetch one extra row, since the results may include a self-match.
        top_rows = find_top_k_rows(
            lists, weights[batch], min(k + 1, len(ids)), min_scores[batch]
        )
        for query_idx, rows in enumerate(top_rows, start):
            scores = lists.vectors[rows] @ queries.vectors[query_idx]
            mask = (ids[rows] != queries.ids[query_idx]) & (
                scores >= min_scores[query_idx]
            )
            yield rows[mask], scores[mask]


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    scale: int = 1024,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product.

    The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``. Components are
    quantised to ``floor(scale * x)``, so scores are exact integers. Ties go to the smaller id, and
    self-matches are excluded. If there are fewer than ``k`` candidates, all are returned; if either
    input is empty, so is the result. Inputs are filtered with ``filter_valid_vectors``, and other
    columns are ignored. The job fails with an ``OverflowError`` if scores might not fit in 64 bits.
    """

    def quantize(vectors: DataFrame) -> DataFrame:
        components = F.transform("embedding", lambda x: F.floor(x * scale))
        return filter_valid_vectors(vectors).withColumn("embedding", components)

    method = BlockSearch(SortedLists, partial(_search_block, k=k))
    return search_in_blocks(
        quantize(queries), quantize(candidates), k, method, block_rows
    )
