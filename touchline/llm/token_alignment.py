"""Aligning the tokens of a byte-level BPE (side A) with those of a SentencePiece model (side B).

Both libraries report which characters each token covers. Those spans give the cuts, except where
several tokens share one character, as the bytes of a rare sign do; there the tokens' decoded bytes
place them. The byte offsets at which both sides are cut divide a text into *groups*.

An alignment lists the groups in order, each as its A ids and then its B ids. They are little-endian
unsigned 32-bit integers, and ``SIDE_B`` is added to the ids of side B.
"""

import os
import re
from collections.abc import Iterable, Sequence
from functools import lru_cache
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from touchline.llm.batches import (
    BatchFunction,
    build_binary_array,
    get_data_and_offsets,
    counts_to_offsets,
    counts_to_segment_ids,
    with_batch_results,
)
from touchline.llm.chunked_encoding import (
    TOKEN_DTYPE,
    ChunkedEncoder,
    cut_into_chunks,
    starts_at_safe_boundary,
    joined,
)

SIDE_B_FLAG = 1 << 31
_UNALIGNED_MARKER = np.iinfo(TOKEN_DTYPE).max
_CHUNKS_PER_BATCH = 512
_SPACE_MARKER = "▁"
# The bytes that a byte-level vocabulary spells as themselves. The others follow from U+0100 on.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_ALIGNMENT_SCHEMA = (
    "alignment binary, n_a bigint, n_b bigint, n_groups bigint, n_links bigint"
)
_GROUPS_SCHEMA = (
    "groups array<struct<start: int, end: int, a_ids: array<int>, b_ids: array<int>>>"
)


class TokenizerPair(NamedTuple):
    """The content of both tokenizers' files, which travels to the tasks."""

    byte_level: str
    sentence_piece: bytes

    @classmethod
    def read(cls, byte_level_path: str, sentence_piece_path: str) -> "TokenizerPair":
        """Read a ``tokenizers`` JSON file and a SentencePiece model."""
        byte_level = Path(byte_level_path).read_text(encoding="utf-8")
        return cls(byte_level, Path(sentence_piece_path).read_bytes())


class Groups(NamedTuple):
    """The ``tokens`` of some alignments, where each group starts, and each text's first group."""

    tokens: np.ndarray
    starts: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, alignments: pa.Array) -> "Groups":
        """Find the groups: each begins where side B gives way to side A."""
        data, offsets = get_data_and_offsets(alignments)
        tokens = data.view(TOKEN_DTYPE)
        is_b = np.concatenate([[True], tokens >= SIDE_B_FLAG, [False]])
        starts = np.flatnonzero(is_b[:-1] & ~is_b[1:])
        return cls(
            tokens, starts, np.searchsorted(starts, offsets // TOKEN_DTYPE.itemsize)
        )

    def sides(self) -> tuple[np.ndarray, np.ndarray]:
        """Where each group starts among the tokens of side A alone, and among those of side B."""
        on_a = counts_to_offsets(self.tokens < SIDE_B_FLAG)[self.starts]
        return on_a, self.starts - on_a


class _TokenSpans(NamedTuple):
    """One side's tokens of some texts, with the character of its text at which each one ends."""

    counts: np.ndarray
    ids: np.ndarray
    ends: np.ndarray
    ends_inside_character: np.ndarray

    def byte_ends(self, texts: pa.Array, spellings: pa.Array) -> np.ndarray:
        """Where each token ends in the bytes of all the texts."""
        data, offsets = get_data_and_offsets(texts)
        characters = np.flatnonzero(np.append(data, 0) & 0xC0 != 0x80)
        first_characters = np.searchsorted(characters, offsets[:-1])
        cuts = np.append(
            0,
            characters[
                first_characters[counts_to_segment_ids(self.counts)] + self.ends
            ],
        )

        is_coarse = np.append(False, self.ends_inside_character)
        last_exact = np.maximum.accumulate(np.arange(len(cuts)) * ~is_coarse)[is_coarse]
        decoded = counts_to_offsets(
            np.diff(get_data_and_offsets(spellings)[1])[self.ids]
        )
        cuts[is_coarse] = cuts[last_exact] + decoded[is_coarse] - decoded[last_exact]
        return cuts[1:]


def _flatten_ids_and_spans(
    ids: Sequence[list[int]], spans: Iterable[list[tuple[int, int]]]
) -> tuple[np.ndarray, ...]:
    bounds = np.fromiter(chain.from_iterable(chain.from_iterable(spans)), np.int64)
    flat_ids = np.fromiter(chain.from_iterable(ids), TOKEN_DTYPE)
    return np.fromiter(map(len, ids), np.int64), flat_ids, bounds[0::2], bounds[1::2]


class _ByteLevelSide:
    """Side A. Every token that holds a part of a character reports the whole character."""

    def __init__(self, definition: str) -> None:
        # A task has one core, on which a pool of threads would only spin.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        splitter = tokenizer.pre_tokenizer
        if not (isinstance(splitter, ByteLevel) and splitter.use_regex):
            raise ValueError(
                "side A must be a byte-level tokenizer that splits at blanks"
            )
        tokenizer.encode_special_tokens = True
        tokenizer.post_processor = None
        tokenizer.no_truncation()
        tokenizer.no_padding()

        hidden = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
        to_bytes = dict(enumerate(hidden, 0x100))
        entries = (
            tokenizer.id_to_token(n) or "" for n in range(tokenizer.get_vocab_size())
        )
        spelled = [
            entry.translate(to_bytes).encode("latin-1", "ignore") for entry in entries
        ]
        self.spellings = pa.array(spelled, pa.large_binary())

    def spans(self, texts: list[str]) -> _TokenSpans:
        found = self._tokenizer.encode_batch(texts, add_special_tokens=False)
        counts, ids, starts, ends = _flatten_ids_and_spans(
            [e.ids for e in found], (e.offsets for e in found)
        )
        is_continued = np.diff(counts_to_segment_ids(counts), append=-1) == 0
        return _TokenSpans(
            counts, ids, ends, is_continued & (np.roll(starts, -1) < ends)
        )


class _SentencePieceSide:
    """Side B. It adds the first blank itself, and only a character's last byte has a span."""

    def __init__(self, model: bytes) -> None:
        self._model = SentencePieceProcessor(model_proto=model)
        ids = range(self._model.get_piece_size())
        pieces = [self._model.id_to_piece(n).replace(_SPACE_MARKER, " ") for n in ids]
        if any(re.search("[^ ] ", piece) for piece in pieces):
            raise ValueError(
                "side B must be a SentencePiece model that splits at blanks"
            )
        self._is_byte = np.array([self._model.is_byte(n) for n in ids])
        spelled = [
            bytes.fromhex(piece[3:5]) if is_byte else piece.encode()
            for piece, is_byte in zip(pieces, self._is_byte)
        ]
        self.spellings = pa.array(spelled, pa.large_binary())

    def spans(self, texts: list[str]) -> _TokenSpans:
        bare = [text[1:] for text in texts]
        found = self._model.encode(bare, return_type="offset_mapping", num_threads=1)
        spans = (encoding["offsets"] for encoding in found)
        counts, ids, starts, ends = _flatten_ids_and_spans(
            [encoding["ids"] for encoding in found], spans
        )
        return _TokenSpans(counts, ids, ends + 1, self._is_byte[ids] & (starts == ends))


def _split_at_single_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Like ``cut_into_chunks``, but never within a run of blanks, which side B may merge."""
    data, offsets = get_data_and_offsets(texts)
    chunks, firsts = cut_into_chunks(texts)
    cuts = get_data_and_offsets(chunks)[1]
    stays = np.append(0, data)[cuts] != ord(" ")
    stays[firsts] = True
    return build_binary_array(data, cuts[stays]), np.searchsorted(cuts[stays], offsets)


class _Aligner:
    """Aligns texts chunk by chunk, since no token of either side reaches across a lone blank."""

    def __init__(self, pair: TokenizerPair) -> None:
        self._sides = _ByteLevelSide(pair.byte_level), _SentencePieceSide(
            pair.sentence_piece
        )
        self._align = ChunkedEncoder(
            self._align_chunks, _split_at_single_spaces, ids_per_byte=2
        )

    def __call__(self, texts: pa.Array) -> list:
        alignments = self._align(texts)
        data, offsets = get_data_and_offsets(alignments)
        failures = (
            np.flatnonzero(data.view(TOKEN_DTYPE) == _UNALIGNED_MARKER)
            * TOKEN_DTYPE.itemsize
        )
        if len(failures):
            has_failed = np.diff(np.searchsorted(failures, offsets)) > 0
            alignments = pc.if_else(
                has_failed, pa.scalar(b"", alignments.type), alignments
            )

        groups = Groups.of(alignments)
        on_a, on_b = groups.sides()
        totals = (
            on_a,
            on_b,
            np.arange(len(on_a)),
            counts_to_offsets(np.diff(on_a) * np.diff(on_b)),
        )
        return [alignments, *(np.diff(total[groups.firsts]) for total in totals)]

    def _align_chunks(self, chunks: pa.Array) -> pa.Array:
        parts = (
            chunks.slice(n, _CHUNKS_PER_BATCH)
            for n in range(0, len(chunks), _CHUNKS_PER_BATCH)
        )
        return pa.concat_arrays(list(map(self._align_some, parts)))

    def _align_some(self, chunks: pa.Array) -> pa.Array:
        """Chunks are encoded as runs, which saves calls. One that fails is found by halving."""
        data, offsets = get_data_and_offsets(chunks)
        continues_run = starts_at_safe_boundary(chunks)[1:] & (
            data[offsets[1:-1] - 1] != ord(" ")
        )
        runs = joined(
            chunks, np.flatnonzero(np.concatenate([[True], ~continues_run, [True]]))
        )
        texts = runs.cast(pa.large_string()).to_pylist()
        ids = []
        ends = []
        for side in self._sides:
            spans = side.spans(texts)
            if not runs.equals(
                joined(side.spellings.take(spans.ids), counts_to_offsets(spans.counts))
            ):
                if len(chunks) == 1:
                    return build_binary_array(
                        np.array([_UNALIGNED_MARKER], TOKEN_DTYPE), np.arange(2)
                    )
                halves = chunks[: len(chunks) // 2], chunks[len(chunks) // 2 :]
                return pa.concat_arrays(list(map(self._align_some, halves)))
            ids.append(spans.ids)
            ends.append(spans.byte_ends(runs, side.spellings))

        both = np.concatenate(ends)
        group_numbers = np.cumsum(np.bincount(both) == 2)[both - 1]
        tokens = np.append(ids[0], ids[1] + SIDE_B_FLAG)[
            np.argsort(group_numbers, kind="stable")
        ]
        return build_binary_array(
            tokens, sum(np.searchsorted(own, offsets, "right") for own in ends)
        )


@lru_cache(maxsize=1)
def _get_worker_aligner(pair: TokenizerPair) -> _Aligner:
    return _Aligner(pair)


def with_alignment(docs: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Add each whole text's ``alignment``, and ``n_a``, ``n_b``, ``n_groups`` and ``n_links``.

    Both sides encode a blank and then the text, in which a special token's name is ordinary text.
    A link is an A token and a B token of one group. A null or empty text has an empty alignment
    and zeros, and so has one that either side does not spell back exactly.

    Rows are independent, so length, repeats and null ids make no difference, and an empty table
    stays empty. Columns that bear the outputs' names are replaced.
    """
    led = F.when(F.col("text") != "", F.concat(F.lit(" "), F.make_valid_utf8("text")))
    return with_batch_results(
        docs, [led], _ALIGNMENT_SCHEMA, lambda: _get_worker_aligner(pair)
    )


def with_alignment_groups(aligned: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Add ``groups``: each one's ids on both sides, and the bytes from ``start`` up to ``end``.

    Byte 0 is the blank in front of the text. A null or empty alignment has no groups.
    """

    def start_task() -> BatchFunction:
        widths = np.diff(
            get_data_and_offsets(_ByteLevelSide(pair.byte_level).spellings)[1]
        )

        def unpack(alignments: pa.Array) -> list[pa.Array]:
            groups = Groups.of(alignments)
            (on_a, on_b), is_b = groups.sides(), groups.tokens >= SIDE_B_FLAG
            reached = counts_to_offsets(widths[groups.tokens[~is_b]])[on_a]
            before = np.repeat(reached[groups.firsts[:-1]], np.diff(groups.firsts))
            fields = {
                "start": reached[:-1] - before,
                "end": reached[1:] - before,
                "a_ids": pa.ListArray.from_arrays(on_a, groups.tokens[~is_b]),
                "b_ids": pa.ListArray.from_arrays(
                    on_b, groups.tokens[is_b] - SIDE_B_FLAG
                ),
            }
            records = pa.StructArray.from_arrays(list(fields.values()), list(fields))
            return [pa.ListArray.from_arrays(groups.firsts, records)]

        return unpack

    return with_batch_results(aligned, ["alignment"], _GROUPS_SCHEMA, start_task)


@lru_cache(maxsize=1)
def _build_delimited_id_strings(size: int) -> pa.Array:
    return pa.array(
        [f"{number}{mark}" for mark in (",", "|", ";", "") for number in range(size)]
    )


def _format_alignments(alignments: pa.Array) -> list[pa.Array]:
    tokens, starts, firsts = Groups.of(alignments)
    ids = tokens % SIDE_B_FLAG
    is_b = tokens >= SIDE_B_FLAG
    mark = (is_b != np.roll(is_b, -1)) * (1 + is_b.astype(np.int32))
    ends = starts[firsts]
    mark[ends[ends > 0] - 1] = 3
    size = 1 << max(int(ids.max(initial=0)).bit_length(), 16)
    return [
        joined(_build_delimited_id_strings(size).take(mark * size + ids), ends).view(
            pa.large_string()
        )
    ]


def with_notation(aligned: DataFrame) -> DataFrame:
    """Add ``notation``, the alignment written like ``a1,a2|b1;a3|b2,b3``; empty without tokens."""
    return with_batch_results(
        aligned, ["alignment"], "notation string", lambda: _format_alignments
    )
