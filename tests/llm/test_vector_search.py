"""Tests for exact and approximate top-k vector search against brute-force scoring."""

import numpy as np
import pytest

from tests.llm.corpora import with_extra_columns
from tests.support import create_df
from touchline.llm.exact_search import SortedLists, exact_top_k, find_top_k_rows
from touchline.llm.kd_tree import KdTree
from touchline.llm.projected_search import (
    ProjectedIndex,
    ProjectionSettings,
    approximate_top_k,
    chi_square_quantile,
)

# Small enough for a search to take three passes.
SMALL_BLOCK_SIZE = 130


def create_vector_df(spark, rows):
    return create_df(spark, "vec_id bigint, embedding array<float>", rows).repartition(
        3
    )


def create_vector_df_with_edge_cases(spark, vectors: np.ndarray):
    """Create a DataFrame of vectors keyed by row index, plus duplicates and invalid rows to be ignored."""
    rows = list(enumerate(vectors.tolist()))
    padding = [9.0] * (vectors.shape[1] - 1)
    invalid_vectors = [
        None,
        [],
        *([value, *padding] for value in (None, np.nan, np.inf, -np.inf)),
        padding,
    ]
    rows += [
        *rows[:40],
        (None, [9.0, *padding]),
        *((-20 * n, v) for n, v in enumerate(invalid_vectors, 1)),
    ]
    return with_extra_columns(
        create_vector_df(spark, rows), "score", "rank", "id", "query_id"
    )


def brute_force_top_k(vectors: np.ndarray, query_stride: int, k: int) -> list[tuple]:
    expected = []
    for query_id in range(0, len(vectors), query_stride):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:k], 1)
        ]
    return expected


@pytest.mark.parametrize("magnitude", [1, 2**18], ids=["unit", "beyond doubles"])
def test_exact_search_matches_brute_force_including_ties(spark, magnitude):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1200, 12)).astype(np.float32) * magnitude
    vectors[:400] = vectors[:400].round()
    vectors[::3], vectors[40] = vectors[0], 0
    vectors_df = create_vector_df_with_edge_cases(spark, vectors)

    result_df = exact_top_k(
        vectors_df.filter("vec_id % 20 = 0"),
        vectors_df,
        10,
        block_rows=SMALL_BLOCK_SIZE,
    )

    quantized = np.floor(1024 * vectors.astype(float)).astype(np.int64)
    assert sorted(result_df.collect()) == brute_force_top_k(quantized, 20, 10)


def test_bounds_hold_and_scan_stops_once_top_k_is_known():
    rng = np.random.default_rng(2)
    vectors = rng.integers(-5, 6, (4000, 6))
    query = np.array([[3, -2, 1, 4, -1, 2]])
    vectors[[7, 70, 700]] = 50 * query
    sorted_lists = SortedLists(vectors)

    top_k_rows = find_top_k_rows(
        sorted_lists, np.vstack([query, -query]), k=3, bars=np.array([0, 100])
    )

    midpoint, radius = sorted_lists.after(0)
    assert [rows.tolist() for rows in top_k_rows] == [
        [7, 70, 700],
        [],
    ] and sorted_lists.unread >= 1000
    assert (abs(vectors - midpoint) <= radius).all() and radius.any()


def test_rejects_scores_that_may_overflow_int64(spark):
    vectors_df = create_vector_df(spark, [(1, [1e9, 1e9]), (2, [1e9, 1e9])])

    with pytest.raises(Exception, match="may not fit in 64 bits"):
        exact_top_k(vectors_df, vectors_df, 1).collect()


@pytest.mark.parametrize("block_rows", [SMALL_BLOCK_SIZE, 10_000])
def test_approximate_search_reaches_90_percent_recall_with_exact_scores(
    spark, block_rows
):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(2000, 48)) * rng.uniform(0.5, 2, (2000, 1))
    vectors = vectors.astype(np.float32).astype(float)
    vectors_df = create_vector_df_with_edge_cases(spark, vectors)

    queries_df = vectors_df.filter("vec_id % 20 = 0")
    actual = sorted(
        approximate_top_k(queries_df, vectors_df, 20, block_rows=block_rows).collect()
    )

    expected = brute_force_top_k(vectors, 20, 20)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)
    assert actual == sorted(actual, key=lambda row: (row.query_id, -row.score))
    exact_scores = [vectors[row.query_id] @ vectors[row.vec_id] for row in actual]
    assert [row.score for row in actual] == pytest.approx(exact_scores, rel=1e-12)


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    vectors = np.random.default_rng(4).normal(size=(1500, 16))
    vectors[::2] = 3 * vectors[0]
    vectors_df = create_vector_df(spark, enumerate(vectors.tolist()))

    result_df = approximate_top_k(
        vectors_df.filter("vec_id = 4"), vectors_df, 5, block_rows=SMALL_BLOCK_SIZE
    )

    assert [row.vec_id for row in sorted(result_df.collect())] == [0, 2, 6, 8, 10]


def test_chi_square_criterion_stops_early_when_neighbors_are_close():
    rng = np.random.default_rng(5)
    vectors = np.repeat(rng.normal(size=(200, 64)), 25, axis=0)
    vectors += 0.1 * rng.normal(size=vectors.shape)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)

    rows, scores, num_verified = ProjectedIndex(vectors, ProjectionSettings()).search(
        vectors[0], k=10
    )

    assert rows.tolist() == np.argsort(-vectors @ vectors[0])[:10].tolist()
    assert num_verified < len(vectors) / 10
    other_clusters_index = ProjectedIndex(vectors[25:], ProjectionSettings())
    without_threshold, with_threshold = (
        other_clusters_index.search(vectors[0], 10, threshold)
        for threshold in (-np.inf, scores[-1])
    )
    assert (
        len(with_threshold[0]) == 0 and with_threshold[2] < without_threshold[2] / 100
    )


def test_kd_tree_yields_each_point_once_in_distance_order():
    points = np.random.default_rng(6).normal(size=(3001, 3)).round(1)

    tree = KdTree(points)
    batches = list(tree.nearest_first(np.zeros(3)))

    assert sorted(
        np.concatenate([tree.rows[positions] for positions, _ in batches])
    ) == [*range(3001)]
    distances = np.concatenate([np.sort(batch) for _, batch in batches])
    assert distances == pytest.approx(np.sort((points**2).sum(axis=1)))


@pytest.mark.parametrize(
    ("degrees", "tabulated"), [(1, 3.841), (7, 14.067), (12, 21.026)]
)
def test_chi_square_quantiles_match_tabulated_values(degrees, tabulated):
    assert chi_square_quantile(0.95, degrees) == pytest.approx(tabulated, abs=1e-3)


@pytest.mark.parametrize(
    ("search", "found"), [(exact_top_k, [4, 3, 2]), (approximate_top_k, [4, 2])]
)
def test_handles_fewer_than_k_candidates_and_empty_inputs(spark, search, found):
    vectors_df = create_vector_df(
        spark, [(1, [1, 0]), (2, [-1, 0]), (3, [0, 0]), (4, [1, 1])]
    )
    query_df = vectors_df.filter("vec_id = 1")
    empty_df = create_vector_df(spark, [])

    assert [
        row.vec_id for row in sorted(search(query_df, vectors_df, 10).collect())
    ] == found
    for queries, candidates in (
        (query_df, query_df),
        (query_df, empty_df),
        (empty_df, vectors_df),
    ):
        assert search(queries, candidates, 10).collect() == []
