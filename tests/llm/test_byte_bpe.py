"""Test that relational BPE matches tiktoken and round-trips to the original text."""

import random
import string
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_words,
    with_extra_columns,
)
from tests.support import create_df
from touchline.llm import chunked_encoding
from touchline.llm.byte_bpe import (
    SPLIT_PATTERN,
    RelationalBpe,
    read_ranks,
    build_vocabulary_table,
    with_decoded,
    with_token_ids,
)
from touchline.llm.chunked_encoding import ChunkedEncoder, resolve_tokenizer_path
from touchline.llm.jobs import RANKS_FILE


@pytest.fixture(scope="module")
def vocabulary() -> pa.Table:
    return read_ranks(resolve_tokenizer_path(RANKS_FILE))


def build_tiktoken_encoder(vocabulary: pa.Table):
    ranks = {bytes.fromhex(row["hex"]): row["token"] for row in vocabulary.to_pylist()}
    options = {
        "pat_str": SPLIT_PATTERN.pattern,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("plain", **options).encode_ordinary


def as_ids(content: bytes) -> list[int]:
    return np.frombuffer(content, "<u4").tolist()


def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(spark, vocabulary):
    rng = random.Random(1)
    long_words = [
        "a" * 20_001,
        "ab" * 700,
        " " * 3000 + "x",
        "=-" * 300 + "=" * 777,
        "文" * 400,
    ]
    long_words.append("".join(rng.choices(string.ascii_lowercase, k=1500)))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *long_words,
        " ".join(generate_random_words(rng, 30_000)),
    ]
    docs = with_extra_columns(
        documents(spark, [(None, t) for t in texts]), "ids", "_record"
    )

    rows = with_decoded(with_token_ids(docs, vocabulary), vocabulary).collect()

    reference_encode = build_tiktoken_encoder(vocabulary)
    assert len(rows) == len(texts)
    for row in rows:
        assert as_ids(row.ids) == reference_encode(row.text or "")
        assert (row.decoded.decode(), row["_record"]) == (row.text or "", "_record")


@pytest.mark.parametrize("name", [RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_whitespace_chunking_preserves_token_ids(name, monkeypatch):
    monkeypatch.setattr(chunked_encoding, "REMEMBERED_CHUNKS", 50)
    vocabulary = read_ranks(resolve_tokenizer_path(name))
    encode = ChunkedEncoder(RelationalBpe(vocabulary).encode_chunks)
    reference_encode = build_tiktoken_encoder(vocabulary)

    @settings(max_examples=40, deadline=None, database=None, derandomize=True)
    @given(st.lists(st.text("   \n\t\x1c\x85  　'stle1.é文"), min_size=1))
    def assert_matches_tiktoken(texts: list[str]) -> None:
        assert list(map(as_ids, encode(pa.array(texts)).to_pylist())) == list(
            map(reference_encode, texts)
        )

    assert_matches_tiktoken()


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"bc": 256,
        b"ab": 257,
        b"aa": 258,
    }

    encoded = RelationalBpe(build_vocabulary_table(ranks)).encode_chunks(
        pa.array(["abc", "aaa"])
    )

    assert list(map(as_ids, encoded.to_pylist())) == [[97, 256], [258, 97]]


def test_out_of_order_ranks_match_tiktoken_across_word_lengths():
    rng = random.Random(2)
    candidate_tokens = [
        bytes(letters) for size in (2, 3, 4) for letters in product(b"ab", repeat=size)
    ]
    words = ["a" * size for size in (255, 256, 257, 258)]
    words += ["".join(rng.choices("ab", k=size)) for size in (30, 250, 300)]

    for tokens in (
        [b"aaa", b"aa"],
        *(rng.sample(candidate_tokens, 20) for _ in range(2)),
    ):
        ranks = {bytes([byte]): byte for byte in range(256)} | dict(
            zip(tokens, range(256, 300))
        )
        vocabulary = build_vocabulary_table(ranks)
        encoded = RelationalBpe(vocabulary).encode_chunks(pa.array(words)).to_pylist()
        assert list(map(as_ids, encoded)) == list(
            map(build_tiktoken_encoder(vocabulary), words)
        )


def test_very_long_random_word_matches_tiktoken(vocabulary):
    word = "".join(random.Random(3).choices(string.ascii_lowercase, k=100_000))

    (encoded,) = RelationalBpe(vocabulary).encode_chunks(pa.array([word])).to_pylist()

    assert as_ids(encoded) == build_tiktoken_encoder(vocabulary)(word)


def test_null_ids_decode_to_empty_bytes_and_unknown_ids_to_null(spark, vocabulary):
    rows = [(1, None), (2, b""), (3, np.array([64, 2**32 - 1], "<u4").tobytes())]

    decoded_df = with_decoded(
        create_df(spark, "doc_id bigint, ids binary", rows), vocabulary
    )

    assert [row.decoded for row in decoded_df.orderBy("doc_id").collect()] == [
        b"",
        b"",
        None,
    ]


def test_empty_input_returns_empty_output(spark, vocabulary):
    assert with_decoded(
        with_token_ids(documents(spark, []), vocabulary), vocabulary
    ).isEmpty()


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        build_vocabulary_table({b"a": 0})
