"""Tests for substring deduplication against a brute-force reference that enumerates every window."""

import random
from collections import Counter

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    sort_rows,
    generate_random_words,
    with_extra_columns,
    brute_force_substring_dedup,
    split_words,
)
from tests.support import create_df
from touchline.llm.count_min import CountMinSketch
from touchline.llm.substring_dedup import remove_repeated_passages


def build_repeated_passage_corpus() -> list[tuple]:
    """Build rows with near-window-size passages, duplicates, single-word runs, a long text and edge cases."""
    rng = random.Random(1)

    def generate_filler(max_words: int) -> list[str]:
        return generate_random_words(rng, rng.randint(0, max_words))

    passages = [generate_random_words(rng, size) for size in (49, 50, 51, 130)]
    texts = [
        generate_filler(40) + rng.choice(passages) + generate_filler(40)
        for _ in range(150)
    ]
    base_words = generate_random_words(rng, 300)
    texts += [
        apply_random_edits(rng, base_words, num_edits) for num_edits in (0, 0, 1, 3, 9)
    ]
    texts += [
        ["la"] * 500,
        ["la"] * 60 + generate_filler(9),
        ["La"] * 60,
        3 * generate_random_words(rng, 70),
    ]
    texts += [generate_random_words(rng, 40_000) + passages[3]]
    separators = [" "] * 8 + ["\n", " \t "]
    texts = [
        "".join(word + rng.choice(separators) for word in words) for words in texts
    ]
    texts += 2 * EDGE_CASE_TEXTS
    rng.shuffle(texts)
    rows = list(enumerate(texts, -20))
    shared_text = " ".join(generate_random_words(rng, 60))
    return [
        *rows,
        *rows[:30],
        (None, " ".join(base_words)),
        (7, shared_text),
        (7, f"{shared_text} again"),
    ]


@pytest.mark.parametrize(
    ("window", "counters"),
    [(50, 64), (50, 0), (7, 0.5), (1, 64)],
    ids=["roomy sketch", "one counter", "crowded sketch", "single words"],
)
def test_matches_brute_force_regardless_of_sketch_size(spark, window, counters):
    rows = build_repeated_passage_corpus()

    deduplicated = remove_repeated_passages(
        documents(spark, rows), window, counters
    ).collect()

    actual = [
        (r.doc_id, r.n_words, r.n_removed, split_words(r.text)) for r in deduplicated
    ]
    assert sort_rows(actual) == sort_rows(brute_force_substring_dedup(rows, window))


def test_preserves_whitespace_and_other_columns(spark):
    rows = [
        (1, " a b c\n"),
        (2, "x\n\ty  a b\nc z\n"),
        (3, None),
        (4, ""),
        (5, "a b c"),
    ]
    conflicting_columns = ("_key", "_repeats", "_kept", "_record", "key", "anchor")
    docs = with_extra_columns(documents(spark, rows), *conflicting_columns, "n_words")

    deduplicated_df = remove_repeated_passages(docs, window=3).orderBy("doc_id")

    assert deduplicated_df.select("text", "n_words", "n_removed").collect() == [
        (" a b c\n", 3, 0),
        ("x\n\ty  z\n", 6, 3),
        (None, 0, 0),
        ("", 0, 0),
        ("", 3, 3),
    ]
    assert deduplicated_df.select(*conflicting_columns).distinct().collect() == [
        conflicting_columns
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_sketch_never_underestimates_and_has_few_false_positives(spark):
    items = [*range(3000), *range(100), *[5] * 1000]
    items_df = create_df(spark, "item bigint", [(item,) for item in items]).repartition(
        4
    )

    estimates = dict(
        CountMinSketch(width=30_000).frequent(items_df, "item", least=2).collect()
    )

    assert all(
        estimates[item] >= count for item, count in Counter(items).items() if count > 1
    )
    assert 100 < len(estimates) < 160
