"""Tests for winnowing fingerprints against a brute-force reference implementation."""

import random
import re
from functools import reduce

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_words,
    with_extra_columns,
)
from tests.support import create_df
from touchline.llm.winnowing import (
    CHARACTER_PATTERN,
    WinnowingSettings,
    format_fingerprint,
    jaccard_similarity,
    shared_positions,
    window_minima,
    with_fingerprint,
)

SPARK_HASH_SEED = 42


def reference_window_minima(hashes: list[int], window: int) -> list[tuple[int, int]]:
    starts = range(max(len(hashes) - window + 1, bool(hashes)))
    windows = (range(start, min(start + window, len(hashes))) for start in starts)
    min_positions = {
        min(reversed(positions), key=hashes.__getitem__) for positions in windows
    }
    return [(hashes[position], position) for position in sorted(min_positions)]


def reference_fingerprint(
    text: str | None, settings: WinnowingSettings = WinnowingSettings()
) -> list[tuple[int, int]]:
    """Compute a fingerprint by hashing each k-gram from scratch and taking each window's minimum."""
    tokens = re.findall(settings.token_pattern, (text or "").lower(), re.ASCII)
    token_hashes = [
        xxhash.xxh64_intdigest(token.encode(), SPARK_HASH_SEED) for token in tokens
    ]

    def hash_kgram(start: int) -> int:
        kgram = token_hashes[start : start + settings.k]
        unsigned = reduce(
            lambda acc, value: (acc << 1 | acc >> 63) % 2**64 ^ value, kgram, 0
        )
        return unsigned - (unsigned >> 63 << 64)

    starts = range(max(len(token_hashes) - settings.k + 1, bool(token_hashes)))
    return reference_window_minima(list(map(hash_kgram, starts)), settings.window)


def collect_fingerprints(
    spark, texts, settings: WinnowingSettings = WinnowingSettings()
) -> list[list[tuple]]:
    df = with_fingerprint(documents(spark, enumerate(texts)), settings).orderBy(
        "doc_id"
    )
    return [
        list(map(tuple, row.fingerprint)) for row in df.select("fingerprint").collect()
    ]


@pytest.mark.parametrize(
    "settings",
    [
        WinnowingSettings(),
        WinnowingSettings(1, 1),
        WinnowingSettings(2, 40),
        WinnowingSettings(20, 9, CHARACTER_PATTERN),
    ],
)
def test_fingerprints_match_brute_force_reference(spark, settings):
    rng = random.Random(1)
    texts = [" ".join(generate_random_words(rng, size)) for size in (*range(40), 300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "la " * 90,
        "tick tock " * 45,
        "文字没有空格所以每个字都算一个词",
    ]

    assert collect_fingerprints(spark, texts, settings) == [
        reference_fingerprint(t, settings) for t in texts
    ]


@pytest.mark.parametrize("window", [1, 2, 4, 7])
def test_window_minima_breaks_ties_by_rightmost_hash(spark, window):
    rng = random.Random(window)
    hash_lists = [
        rng.choices([-1, 0, 1], k=size) for size in range(30) for _ in range(4)
    ]
    df = create_df(spark, "hashes array<bigint>", ([hashes] for hashes in hash_lists))

    for hashes, minima in df.select(
        "hashes", window_minima(F.col("hashes"), window)
    ).collect():
        assert list(map(tuple, minima)) == reference_window_minima(hashes, window)


def test_shared_positions_locates_passages_of_guaranteed_length(spark):
    rng = random.Random(2)
    settings = WinnowingSettings()

    def make_text_pair(shared_length: int) -> list[str]:
        passage = generate_random_words(rng, shared_length)
        padding = (generate_random_words(rng, rng.randint(1, 30)) for _ in range(4))
        return [" ".join(next(padding) + passage + next(padding)) for _ in range(2)]

    lengths = [settings.guarantee, settings.k - 1] * 60
    pairs_df = create_df(
        spark,
        "shared int, one string, other string",
        ([n, *make_text_pair(n)] for n in lengths),
    )
    fingerprint_cols = [
        settings.fingerprint(F.col(name)).alias(f"of_{name}")
        for name in ("one", "other")
    ]
    matches_col = shared_positions(F.col("of_one"), F.col("of_other"))

    result_df = pairs_df.select("*", *fingerprint_cols).select(
        *pairs_df.columns, matches_col
    )

    for shared_length, left_text, right_text, matches in result_df.collect():
        assert bool(matches) == (shared_length == settings.guarantee)
        for left_pos, right_pos, _ in matches:
            assert (
                left_text.split()[left_pos:][: settings.k]
                == right_text.split()[right_pos:][: settings.k]
            )


def test_jaccard_similarity_decreases_with_text_overlap(spark):
    rng = random.Random(3)
    words = generate_random_words(rng, 2000)
    other_words = generate_random_words(rng, 2000)
    text = " ".join(words)
    pairs = [
        (text, " ".join(words[:overlap] + other_words[overlap:]))
        for overlap in (2000, 1000, 0)
    ]
    pairs += [(text, "\n ".join(words).upper()), (None, ""), ("", "word")]
    df = create_df(spark, "one string, other string", pairs)

    similarity_df = df.select(
        jaccard_similarity(
            *(WinnowingSettings().fingerprint(df[c]) for c in df.columns)
        )
    )

    assert [row[0] for row in similarity_df.collect()] == [
        1,
        pytest.approx(1 / 3, abs=0.03),
        0,
        1,
        1,
        0,
    ]


def test_long_text_is_fingerprinted_without_truncation(spark):
    text = " ".join(generate_random_words(random.Random(4), 100_000))

    assert collect_fingerprints(spark, [text]) == [reference_fingerprint(text)]


def test_handles_duplicates_null_ids_column_collisions_and_empty_input(spark):
    rows = [
        (1, "the same few words"),
        (1, "the same few words"),
        (None, "the same few words"),
    ]
    docs_df = with_extra_columns(
        documents(spark, rows), "fingerprint", "hash", "position"
    )
    ((expected_hash, _),) = reference_fingerprint(rows[0][1])

    actual = (
        with_fingerprint(docs_df)
        .select(format_fingerprint(F.col("fingerprint")), "hash")
        .collect()
    )

    assert list(map(tuple, actual)) == [(f"0:{expected_hash % 2**64:X}", "hash")] * 3
    assert with_fingerprint(documents(spark, [])).collect() == []


def test_fingerprint_plan_has_no_shuffle_or_python_udf(spark, tiny_dir):
    fingerprinted_df = with_fingerprint(
        spark.read.parquet(f"{tiny_dir}/documents.parquet")
    )

    assert not re.search(
        "Exchange|Python|Arrow", fingerprinted_df._jdf.queryExecution().toString()
    )


def test_rejects_invalid_settings():
    for k, window in ((0, 4), (64, 4), (5, 0)):
        with pytest.raises(ValueError, match="k must be"):
            WinnowingSettings(k, window)
