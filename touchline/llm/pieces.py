"""Tokenising documents and cutting them into pieces that fit a training sequence."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from touchline.llm.batches import (
    BatchFunction,
    build_binary_array,
    get_data_and_offsets,
    expand_ranges,
    counts_to_offsets,
    with_batch_results,
)
from touchline.llm.chunked_encoding import (
    TOKEN_DTYPE,
    ChunkedEncoder,
    starts_at_safe_boundary,
    joined,
)
from touchline.llm.words import to_bytes_array

_PIECES_SCHEMA = (
    "pieces array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"
)
_CHUNKS_PER_CALL = 512


class _ByteLevelTokenizer:
    """Encodes many chunks per call, and finds their ends again by the bytes that tokens spell."""

    def __init__(self, definition: str) -> None:
        # A task has one core, on which a pool of threads would only spin.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        splitter = self._tokenizer.pre_tokenizer
        plain = isinstance(splitter, ByteLevel) and splitter.use_regex
        if not plain or splitter.add_prefix_space or self._tokenizer.normalizer:
            raise ValueError(
                "the tokenizer must be byte-level, with no normaliser or prefix space"
            )
        # A byte-level vocabulary spells each byte as one character.
        vocabulary = self._tokenizer.get_vocab()
        self._widths = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        )

    def encode_chunks(self, chunks: pa.Array) -> pa.Array:
        begins_run = ~starts_at_safe_boundary(chunks)
        begins_run[::_CHUNKS_PER_CALL] = True
        runs = joined(chunks, np.append(np.flatnonzero(begins_run), len(chunks)))
        ids = np.concatenate(
            [self._encode(run.decode()) for run in to_bytes_array(runs)]
        )
        _, chunk_ends = get_data_and_offsets(chunks)
        return build_binary_array(
            ids, np.searchsorted(counts_to_offsets(self._widths[ids]), chunk_ends)
        )

    def _encode(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_DTYPE)


def _cut(encoded: pa.Array, end_id: int, max_length: int) -> pa.Array:
    data, offsets = get_data_and_offsets(encoded)
    offsets = offsets // TOKEN_DTYPE.itemsize
    ids = np.insert(data.view(TOKEN_DTYPE), offsets[1:], end_id)
    totals = np.diff(offsets) + 1
    counts = -(-totals // max_length)
    piece = expand_ranges(np.zeros_like(counts), counts)
    end = np.repeat(totals - (counts - 1) * max_length, counts) + piece * max_length
    start = np.maximum(end - max_length, 0)
    length = end - start
    columns = [piece, start, length, build_binary_array(ids, counts_to_offsets(length))]
    pieces = pa.StructArray.from_arrays(columns, ["piece", "start", "length", "ids"])
    return pa.ListArray.from_arrays(counts_to_offsets(counts), pieces)


def cut_into_pieces(
    docs: DataFrame, tokenizer_path: str, max_length: int, end_id: int
) -> DataFrame:
    """One row per piece: ``doc_id``, ``piece`` from 0, ``start``, ``length`` and ``ids``.

    A document is the ids of its whole text and then ``end_id``, as little-endian unsigned 32-bit
    integers. Only one of more than ``max_length`` ids is cut, and then all its pieces but the first
    are full; ``start`` counts the ids before a piece. A special token's name is ordinary text.

    A null or empty text gives one piece with just ``end_id``. Every row is cut, also if it is
    repeated or has a null id. Other columns are not carried over.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")

    def start_task() -> BatchFunction:
        encode = ChunkedEncoder(_ByteLevelTokenizer(definition).encode_chunks)
        return lambda texts: [_cut(encode(texts), end_id, max_length)]

    inputs = [F.make_valid_utf8("text")]
    key = (definition, end_id, max_length)
    cut = with_batch_results(docs, inputs, _PIECES_SCHEMA, start_task, keep_as=key)
    return cut.select("doc_id", F.inline_outer("pieces"))
