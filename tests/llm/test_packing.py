"""Tests for document splitting against the tokenizer and sequence packing against lower bounds."""

import random
from collections import Counter, defaultdict
from collections.abc import Sequence
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_random_words,
    with_extra_columns,
)
from tests.support import create_df
from touchline.llm.chunked_encoding import resolve_tokenizer_path
from touchline.llm.jobs import TOKENIZER_FILE
from touchline.llm.packing import pack_pieces
from touchline.llm.packing_plan import (
    pack_best_fit_decreasing,
    fit_repeat_counts,
    enumerate_full_patterns,
    plan_packing,
)
from touchline.llm.pieces import cut_into_pieces


def count_gapless_sequences(pieces: Sequence[Row], capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda row: row.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def sequence_count_lower_bound(lengths: Sequence[int], capacity: int) -> float:
    """Return a bin packing lower bound, rounding sizes so that no valid sequence sums to more than 1."""
    normalized_sizes = np.array(lengths) / capacity
    bounds = [normalized_sizes.sum()]
    for threshold in np.arange(capacity // 2) / capacity:
        sizes = np.where(normalized_sizes > 1 - threshold, 1, normalized_sizes)[
            normalized_sizes >= threshold
        ]
        bounds.append(sizes.sum())
        for scale in range(2, 9):
            scaled = scale * sizes
            bounds.append(
                np.where(scaled % 1 == 0, sizes, scaled // 1 / (scale - 1)).sum()
            )
    return max(bounds)


def count_sequences(layouts) -> int:
    return sum(layout.repeats for layout in layouts)


def test_pieces_contain_token_ids_and_eos_token(spark):
    rng = random.Random(1)
    whitespace_texts = ["".join(rng.choices("  \n 　a'.s", k=30)) for _ in range(200)]
    texts = [
        *EDGE_CASE_TEXTS,
        *whitespace_texts,
        " a" * 63,
        " a" * 64,
        " ".join(generate_random_words(rng, 20_000)),
    ]
    rows = [*enumerate(texts), (4, texts[4]), (None, "no id")]
    docs = with_extra_columns(documents(spark, rows), "pieces", "length")
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True

    pieces = cut_into_pieces(
        docs, resolve_tokenizer_path(TOKENIZER_FILE), max_length=64, end_id=2
    )

    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        starts = [0, *reversed(range(len(ids) - 64, 0, -64))]
        for index, piece_ids in enumerate(np.split(ids, starts[1:])):
            expected.append(
                (doc_id, index, starts[index], len(piece_ids), piece_ids.tobytes())
            )
    assert sort_rows(pieces.collect()) == sort_rows(expected)


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(Exception, match="must be byte-level"):
        unsupported_path = resolve_tokenizer_path("word_bpe_49k.json")
        cut_into_pieces(
            documents(spark, [(1, "text")]), unsupported_path, 64, 2
        ).collect()


@pytest.mark.parametrize("hot_length", [32, 37])
def test_packs_each_piece_once_with_near_optimal_sequence_count(spark, hot_length):
    rng = random.Random(2)
    lengths = [rng.randint(1, 128) for _ in range(4000)] + [hot_length] * 2000
    rows = [*enumerate(lengths), (0, lengths[0]), (None, 5)]
    conflicting_columns = ("_row", "piece", "salt", "number", "row_id")
    pieces = with_extra_columns(
        create_df(spark, "doc_id long, length int", rows),
        *conflicting_columns,
        "offset",
    )

    packed = pack_pieces(pieces.repartition(3), capacity=128).collect()

    assert sort_rows(row[:7] for row in packed) == sort_rows(
        (*r, *conflicting_columns) for r in rows
    )
    assert count_gapless_sequences(packed, 128) <= 1.003 * sequence_count_lower_bound(
        lengths, 128
    )


def test_rows_with_invalid_length_are_unassigned(spark):
    pieces = create_df(spark, "length int", [(None,), (0,), (-1,), (9,), (8,)])

    packed = {row.length: row[1:] for row in pack_pieces(pieces, capacity=8).collect()}

    assert packed == {**dict.fromkeys([None, 0, -1, 9], (None, None)), 8: (0, 0)}


def test_empty_input_returns_no_sequences(spark):
    pieces = cut_into_pieces(
        documents(spark, []), resolve_tokenizer_path(TOKENIZER_FILE), 64, 2
    )

    assert pack_pieces(pieces, 64).collect() == []


def test_enumerates_all_full_patterns_of_up_to_three_pieces():
    expected = [
        [2, 2, 2],
        [3, 2, 1],
        [3, 3, 0],
        [4, 1, 1],
        [4, 2, 0],
        [5, 1, 0],
        [6, 0, 0],
    ]

    assert sorted(enumerate_full_patterns(6).tolist()) == expected


def test_fitted_repeat_counts_reproduce_feasible_histogram():
    patterns = enumerate_full_patterns(60)
    rng = np.random.default_rng(3)
    histogram = np.bincount(rng.choice(patterns, 5000).ravel(), minlength=61)

    repeats = fit_repeat_counts(patterns, histogram)

    fitted_histogram = np.bincount(patterns.ravel(), np.repeat(repeats, 3))
    assert repeats.min() >= 0 and np.count_nonzero(repeats) <= 60
    assert fitted_histogram[1:] == pytest.approx(histogram[1:], abs=0.5)


def test_plan_outperforms_greedy_best_fit_on_billions_of_pieces():
    histogram = np.bincount([44, 30, 26], minlength=101) * 10**10

    assert count_sequences(plan_packing(histogram)) == 10**10
    assert count_sequences(pack_best_fit_decreasing([], histogram)) > 1.1 * 10**10


def test_small_plans_nearly_always_match_brute_force_optimum():
    @cache
    def min_sequence_count(
        lengths: tuple[int, ...], free_capacities: tuple[int, ...] = ()
    ) -> int:
        if not lengths:
            return len(free_capacities)
        next_states = (
            [*free_capacities[:index], free - lengths[0], *free_capacities[index + 1 :]]
            for index, free in enumerate([*free_capacities, 16])
            if free >= lengths[0]
        )
        return min(
            min_sequence_count(lengths[1:], tuple(sorted(state)))
            for state in next_states
        )

    rng = random.Random(4)
    cases = [tuple(sorted(rng.choices(range(2, 12), k=10))[::-1]) for _ in range(150)]

    excess = [
        count_sequences(plan_packing(np.bincount(c, minlength=17)))
        - min_sequence_count(c)
        for c in cases
    ]

    assert set(excess) <= {0, 1} and sum(excess) <= 0.03 * len(cases)


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000]), min_size=1, max_size=40))
def test_plan_has_exactly_one_slot_per_piece(counts):
    histogram = np.array([0, *counts])
    slots = Counter()

    for lengths, repeats in plan_packing(histogram):
        assert repeats > 0 and 0 < sum(lengths) <= len(counts)
        slots.update(
            {length: count * repeats for length, count in Counter(lengths).items()}
        )

    assert [slots[length] for length in range(len(histogram))] == histogram.tolist()
