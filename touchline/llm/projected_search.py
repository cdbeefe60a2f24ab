"""Approximate nearest neighbor search by inner product, using a Gaussian random projection.

The Gaussian distribution is 2-stable: a squared distance after projection to ``m`` dimensions is
the true one times a chi-square variable with ``m`` degrees of freedom. Candidates are read from a
kd-tree in order of projected distance and verified. The search stops once any vector closer than
the current ``k``-th would have been seen with high probability. See Sun et al., "SRS: Solving
c-approximate nearest neighbor queries in high dimensional Euclidean space with a tiny index"
(2014).
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.kd_tree import KdTree
from touchline.llm.vector_blocks import (
    BLOCK_ROWS,
    Block,
    BlockSearch,
    search_in_blocks,
    filter_valid_vectors,
)

# Added to squared distances on the unit sphere so rounding error cannot exclude identical vectors.
_ROUNDING_TOLERANCE = 1e-5


@dataclass(frozen=True)
class ProjectionSettings:
    """Random projection parameters.

    Each true neighbor is found with probability at least ``confidence``, regardless of the data.
    """

    dimensions: int = 12
    confidence: float = 0.95
    seed: int = 42


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using its recurrence over the degrees of freedom."""
    half = value / 2
    base_cdf = math.erf(math.sqrt(half)) if dof % 2 else 1.0
    shapes = (lower_dof / 2 for lower_dof in range(dof % 2, dof, 2))
    return base_cdf - sum(
        math.exp(a * math.log(half) - half - math.lgamma(a + 1)) for a in shapes
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile (inverse CDF) by bisection."""
    low, high = 0.0, 10.0 * dof + 100
    for _ in range(60):
        middle = (low + high) / 2
        is_below = chi_square_cdf(middle, dof) < probability
        low, high = (middle, high) if is_below else (low, middle)
    return high


class ProjectedIndex:
    """A kd-tree over the low-dimensional projections of one block of vectors.

    Vectors are augmented with an extra component so they all have the same norm. This reduces
    maximum inner product search to nearest neighbor search around the normalized query.
    """

    def __init__(self, vectors: np.ndarray, settings: ProjectionSettings) -> None:
        sq_norms = np.einsum("ij,ij->i", vectors, vectors)
        self._vectors = vectors
        self._radius = math.sqrt(sq_norms.max())
        augmented = (
            np.column_stack([vectors, np.sqrt(sq_norms.max() - sq_norms)])
            / self._radius
        )
        rng = np.random.default_rng(settings.seed)
        self._projection = rng.normal(size=(augmented.shape[1], settings.dimensions))
        self._tree = KdTree((augmented @ self._projection).astype(np.float32))
        self._rounded = augmented[self._tree.rows, :-1].astype(np.float32)
        self._stretch = chi_square_quantile(settings.confidence, settings.dimensions)

    def search(
        self, query: np.ndarray, k: int, min_score: float = -np.inf
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Search for the top ``k`` rows scoring at least ``min_score``.

        Return the row indices, their scores and the number of candidates verified.
        """
        query_norm = np.linalg.norm(query)
        unit_query = (query / query_norm).astype(np.float32)
        projected = (unit_query @ self._projection[:-1]).astype(np.float32)
        error_bound = (len(query) + 2) * np.finfo(np.float32).eps

        def compute_bounds(score: float) -> tuple[float, float]:
            cosine = score / (query_norm * self._radius)
            return cosine - error_bound, self._stretch * (
                2 - 2 * cosine + _ROUNDING_TOLERANCE
            )

        top_rows = np.empty(0, np.int64)
        scores = np.empty(0)
        num_verified = 0
        min_cosine, max_distance = compute_bounds(min_score)
        for positions, distances in self._tree.nearest_first(projected):
            positions = positions[distances <= max_distance]
            num_verified += len(positions)
            # float32 is precise enough to prune most rows; the bound allows for its rounding error.
            approx_cosines = self._rounded.take(positions, axis=0) @ unit_query
            rows = self._tree.rows[positions[approx_cosines >= min_cosine]]
            top_rows = np.append(top_rows, rows)
            scores = np.append(scores, np.einsum("ij,j->i", self._vectors[rows], query))
            if len(top_rows) >= k:
                min_score = max(min_score, np.partition(scores, -k)[-k])
                min_cosine, max_distance = compute_bounds(min_score)
            top_rows = top_rows[scores >= min_score]
            scores = scores[scores >= min_score]
            if distances.max() > max_distance:
                break
        order = np.lexsort((top_rows, -scores))[:k]
        return top_rows[order], scores[order], num_verified


def _search_block(
    index: ProjectedIndex,
    ids: np.ndarray,
    queries: Block,
    bars: Sequence[float | None],
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for query_id, query, min_score, in_block in zip(
        *queries, bars, np.isin(queries.ids, ids)
    ):
        rows, scores, _ = index.search(
            query, k + int(in_block), -np.inf if min_score is None else min_score
        )
        not_self = ids[rows] != query_id
        yield rows[not_self], scores[not_self]


def approximate_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    settings: ProjectionSettings = ProjectionSettings(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbors of each query.

    The output columns are ``query_id``, ``rank``, ``vec_id`` and the exact ``score``.

    Every candidate is indexed. Ties are broken by smaller id, and a query never matches its own id.
    With fewer than ``k`` candidates, all are returned; if either input is empty, so is the result.
    Zero vectors and rows dropped by ``filter_valid_vectors`` are excluded. Other columns are
    ignored.
    """

    def filter_vectors(vectors: DataFrame) -> DataFrame:
        return filter_valid_vectors(
            vectors.filter(F.exists("embedding", lambda x: x != 0))
        )

    method = BlockSearch(
        partial(ProjectedIndex, settings=settings), partial(_search_block, k=k)
    )
    return search_in_blocks(
        filter_vectors(queries), filter_vectors(candidates), k, method, block_rows
    )
