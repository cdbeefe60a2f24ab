"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    brute_force_components,
    sort_rows,
    generate_random_words,
    build_shingles,
    with_extra_columns,
)
from tests.support import create_df, session_settings
from touchline.llm import jaccard_candidates, jaccard_join, ngram_order
from touchline.llm.components import merge_components
from touchline.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    with_overlaps,
)
from touchline.llm.ngram_order import FIRST_FREQUENT_KEY, NgramOrder
from touchline.operators.lookup import BROADCAST_CELLS_SETTING


def build_near_duplicate_corpus() -> list[tuple]:
    """Build near-threshold clusters, an edit chain, boilerplate, a long pair and edge-case rows."""
    rng = random.Random(1)
    boilerplate, texts = generate_random_words(rng, 12), []
    for num_words, cluster_size in ((20, 8), (60, 40), (150, 300), (400, 10)):
        base = boilerplate + generate_random_words(rng, num_words)
        texts += [
            apply_random_edits(rng, base, rng.randint(0, 4))
            for _ in range(cluster_size)
        ]
    chain_doc = generate_random_words(rng, 100)
    texts += [chain_doc := apply_random_edits(rng, chain_doc, 1) for _ in range(40)]
    texts += [boilerplate + generate_random_words(rng, i % 5) for i in range(30)]
    long_doc = generate_random_words(rng, 40_000)
    texts += [long_doc, apply_random_edits(rng, long_doc, 200), long_doc[:30_000]]
    texts = (
        [" ".join(words) for words in texts]
        + 2 * EDGE_CASE_TEXTS
        + ["TWO\nWORDS", "É", "é"]
    )
    rng.shuffle(texts)
    rows = list(enumerate(texts, -5))
    return [
        *rows,
        rows[0],
        (None, rows[1][1]),
        (None, "without any id"),
        (3, "an id used twice"),
    ]


@pytest.mark.parametrize(
    ("n", "threshold", "broadcast_cells"), [(3, "0.9", 10**6), (5, "0.8", 0)]
)
def test_components_match_brute_force(spark, n, threshold, broadcast_cells):
    rows = build_near_duplicate_corpus()
    docs = with_extra_columns(
        documents(spark, rows), "key", "size", "row_id", "component_id"
    )

    with session_settings(spark, {BROADCAST_CELLS_SETTING: broadcast_cells}):
        actual = jaccard_components(docs, n, float(threshold)).collect()

    assert sort_rows(actual) == sort_rows(brute_force_components(rows, n, threshold))


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c d e f g h i j"),
        (2, "a b c d e f g h i"),
        (3, "k l m n o p q r s"),
    ]
    rows.append((4, "k l m n o p q r"))

    components_df = jaccard_components(documents(spark, rows), n=1, threshold=0.9)

    assert sorted(components_df.collect()) == [
        (1, 10, 1),
        (2, 9, 1),
        (3, 9, 3),
        (4, 8, 4),
    ]


def test_connects_large_component_without_verifying_all_pairs(spark, monkeypatch):
    rng, pair_counts = random.Random(2), []
    base = generate_random_words(rng, 200)
    rows = [
        (doc_id, " ".join(apply_random_edits(rng, base, 1))) for doc_id in range(1500)
    ]

    def spy_with_overlaps(pairs, *args):
        pair_counts.append(pairs.count())
        return with_overlaps(pairs, *args)

    monkeypatch.setattr(jaccard_join, "with_overlaps", spy_with_overlaps)
    actual = jaccard_components(documents(spark, rows)).collect()

    assert {row.component_id for row in actual} == {0}
    assert sum(pair_counts) < 20 * len(rows)


@pytest.fixture
def tiles(monkeypatch) -> list[tuple[int, str]]:
    """Record the tile count and executed plan each time groups with many probe sets are tiled."""
    calls = []
    pruned_tiles = jaccard_candidates.pruned_tiles

    def spy_pruned_tiles(*args):
        tiles_df = pruned_tiles(*args)
        calls.append(
            (
                len(tiles_df.toArrow()),
                tiles_df._jdf.queryExecution().executedPlan().toString(),
            )
        )
        return tiles_df

    monkeypatch.setattr(jaccard_candidates, "pruned_tiles", spy_pruned_tiles)
    return calls


def test_documents_sharing_only_a_template_produce_no_tiles(spark, tiles):
    rng = random.Random(5)
    template = generate_random_words(rng, 184)
    rows = [
        (n, " ".join(template + generate_random_words(rng, 16))) for n in range(2000)
    ]

    actual = jaccard_components(documents(spark, rows), n=3, threshold=0.9).collect()

    assert all(row.component_id == row.doc_id for row in actual)
    assert [count for count, _ in tiles] == [0]


def test_tile_pruning_preserves_components_and_avoids_broadcast(
    spark, tiles, monkeypatch
):
    monkeypatch.setattr(jaccard_candidates, "BLOCK_ROWS", 4)
    rng = random.Random(6)
    words = generate_random_words(rng, 24)
    rows = [(n, " ".join(rng.sample(words, rng.randint(3, 12)))) for n in range(500)]

    actual = jaccard_components(documents(spark, rows), n=1, threshold=0.65).collect()

    assert sort_rows(actual) == sort_rows(brute_force_components(rows, 1, "0.65"))
    assert sum(row.component_id != row.doc_id for row in actual) > 40
    assert tiles[0][0] > 100 and not any("Broadcast" in plan for _, plan in tiles)


def test_partial_overlaps_sum_across_balanced_fragments(spark):
    rng = random.Random(3)
    base = generate_random_words(rng, 4000)
    boilerplate = "a line in every document"
    texts = [
        " ".join(base),
        " ".join(apply_random_edits(rng, base, 300)),
        *[boilerplate] * 50,
    ]
    docs = documents(spark, enumerate(texts))

    order = NgramOrder.of(docs, n=3, fragments=4)
    pair_df = create_df(spark, "left bigint, right bigint", [(0, 1)])
    overlaps_df = with_overlaps(
        pair_df, docs.withColumnRenamed("doc_id", "row_id"), order
    )

    assert overlaps_df.first().overlap == len(
        build_shingles(texts[0], 3) & build_shingles(texts[1], 3)
    )
    keys, _ = order.sorted_sets(pa.array(texts[:1]))
    assert np.bincount(np.searchsorted(order.pivots, keys)) == pytest.approx(
        [1000] * 4, rel=0.15
    )
    assert (
        order.sorted_sets(pa.array([boilerplate]))[0].min()
        >= FIRST_FREQUENT_KEY
        > keys.max()
    )


def test_counters_scale_with_corpus_size_to_detect_frequent_ngrams(spark, monkeypatch):
    rng = random.Random(7)
    boilerplate = "a line that some documents share"
    texts = [boilerplate] * 80 + [
        " ".join(generate_random_words(rng, 1000)) for _ in range(640)
    ]
    monkeypatch.setattr(ngram_order, "FEWEST_COUNTERS", 512)

    def get_counter_stats(num_docs: int) -> tuple[int, bool]:
        order = NgramOrder.of(
            documents(spark, enumerate(texts[:num_docs])), n=3, fragments=2
        )
        keys, _ = order.sorted_sets(pa.array([boilerplate]))
        return len(order.classes), keys.min() >= FIRST_FREQUENT_KEY

    assert get_counter_stats(100) == (1024, True) and get_counter_stats(len(texts)) == (
        32_768,
        True,
    )
    monkeypatch.setattr(ngram_order, "MOST_COUNTERS", 1024)
    assert get_counter_stats(len(texts)) == (1024, False)


def test_deduplication_keeps_one_row_per_component_with_all_columns(spark):
    words = generate_random_words(random.Random(4), 80)
    text = " ".join(words)
    near_duplicate = " ".join(words[:-1])
    rows = [
        (None, text),
        (7, text),
        (5, near_duplicate),
        (5, near_duplicate),
        (8, None),
        (9, ""),
        (None, "alone"),
    ]
    rows.append((8, None))
    docs = with_extra_columns(documents(spark, rows), "_key", "component")

    deduped_df = drop_near_duplicates(docs)

    expected = [(5, near_duplicate), (8, None), (9, ""), (None, "alone")]
    assert sort_rows(deduped_df.collect()) == sort_rows(
        (*r, "_key", "component") for r in expected
    )


def test_empty_input_has_no_components(spark):
    assert jaccard_components(documents(spark, [])).collect() == []


@pytest.mark.parametrize("threshold", [0, Fraction(3, 2)])
def test_rejects_out_of_range_threshold(spark, threshold):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_components(documents(spark, []), threshold=threshold)


def test_merges_components_when_edges_span_multiple_tasks(spark):
    chain = [(node, node + 1) for node in range(199)]
    star = [(200, leaf) for leaf in range(201, 400)]
    edges = create_df(spark, "a bigint, b bigint", [*chain, *star, *star, (400, 400)])
    nodes = spark.range(401).selectExpr("id", "id AS component")

    merged_df = merge_components(nodes, edges, links_per_task=60)

    components = merged_df.groupBy("component").agg({"id": "collect_list"}).collect()
    assert sorted(sorted(ids) for _, ids in components) == [
        [*range(200)],
        [*range(200, 400)],
        [400],
    ]


def test_size_filter_prunes_candidates_sharing_a_rare_ngram(spark):
    prefix_rows = [
        (1, 100, [7, 8]),
        (2, 200, [7, 9]),
        (3, 400, [7, 8]),
        (4, 180, [9]),
        (5, 89, [8]),
    ]
    rows = [(*row, b"") for row in prefix_rows]
    schema = "row_id long, size long, prefix array<long>, bitmap binary"
    prefixes_df = spark.createDataFrame(rows, schema)

    members_df = jaccard_candidates.build_group_members(
        prefixes_df, Fraction(9, 10), lambda df: df
    )

    assert sorted(members_df.select("gram", "row_id").collect()) == [(9, 2), (9, 4)]
