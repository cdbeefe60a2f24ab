"""Cached byte-level BPE that encodes each distinct word in a corpus about once per worker.

The pre-tokenization pattern never looks back across a space followed by a non-whitespace
character. Texts can therefore be split before those spaces and the chunks encoded independently
without changing the token ids. Most chunks repeat, so most are served from the cache.
"""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from touchline.llm.batches import build_binary_array, get_data_and_offsets
from touchline.llm.words import hash_strings

TOKEN_DTYPE = np.dtype("<u4")
REMEMBERED_CHUNKS = 1_500_000
_IDS_PER_CHUNK = 6
_NUM_CACHE_SLOTS = 1 << 22

# Possible leading bytes of a UTF-8 whitespace character.
_MAY_BE_SPACE = np.isin(
    np.arange(256), [*range(9, 14), *range(28, 33), 0xC2, 0xE1, 0xE2, 0xE3]
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def cut_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks, returning a flat chunk array and each text's offsets into it."""
    data, offsets = get_data_and_offsets(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    space_positions = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[space_positions] = ~_MAY_BE_SPACE[data[space_positions + 1]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return build_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def starts_at_safe_boundary(chunks: pa.Array) -> np.ndarray:
    """Flag chunks that start at a context-independent boundary; a text's first chunk rarely does."""
    data, offsets = get_data_and_offsets(chunks)
    first_bytes = data[offsets[:-1]]
    second_bytes = data[np.minimum(offsets[:-1] + 1, offsets[1:] - 1)]
    return (first_bytes == ord(" ")) & ~_MAY_BE_SPACE[second_bytes]


def joined(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary values between each pair of consecutive ``offsets``."""
    data, part_offsets = get_data_and_offsets(parts)
    return build_binary_array(data, part_offsets[offsets])


class ChunkedEncoder:
    """Encodes texts with ``encode_chunks``, caching results for ``REMEMBERED_CHUNKS`` chunks.

    Token ids are packed as ``TOKEN_DTYPE`` into one binary value per chunk and one per text. The
    cache uses flat arrays keyed by a 128-bit chunk hash, which take a third of a dict's memory.
    """

    def __init__(
        self,
        encode_chunks: Callable[[pa.Array], pa.Array],
        split_fn: Callable[[pa.Array], tuple[pa.Array, np.ndarray]] = cut_into_chunks,
        ids_per_byte: int = 1,
    ) -> None:
        self._encode_chunks = encode_chunks
        self._cut = split_fn
        self._growth = ids_per_byte * TOKEN_DTYPE.itemsize
        self._forget(REMEMBERED_CHUNKS)

    def __call__(self, texts: pa.Array) -> pa.Array:
        chunks, offsets = self._cut(texts)
        dict_encoded = chunks.dictionary_encode()
        # Each byte produces at most one chunk and ``ids_per_byte`` ids.
        num_bytes = len(get_data_and_offsets(dict_encoded.dictionary)[0])
        exceeds_capacity = self._count + len(dict_encoded.dictionary) > len(
            self._hashes
        )
        if exceeds_capacity or self._offsets[
            self._count
        ] + num_bytes * self._growth > len(self._ids):
            self._forget(max(REMEMBERED_CHUNKS, num_bytes + 1))

        hashes = hash_strings(dict_encoded.dictionary).T
        slots = hashes[:, 0] % _NUM_CACHE_SLOTS
        entries = self._entry_in_slot[slots]
        cache_misses = np.flatnonzero(
            (self._hashes.take(entries, axis=0) != hashes).any(axis=1)
        )
        if len(cache_misses):
            new_entries = self._add(
                hashes[cache_misses],
                self._encode_chunks(dict_encoded.dictionary.take(cache_misses)),
            )
            entries[cache_misses] = self._entry_in_slot[slots[cache_misses]] = (
                new_entries
            )
        cached_ids = build_binary_array(self._ids, self._offsets[: self._count + 1])
        return joined(cached_ids.take(entries).take(dict_encoded.indices), offsets)

    def _add(self, hashes: np.ndarray, ids: pa.Array) -> np.ndarray:
        data, offsets = get_data_and_offsets(ids)
        entries = self._count + np.arange(len(ids))
        start = self._offsets[self._count]
        self._hashes[entries], self._offsets[entries + 1] = hashes, start + offsets[1:]
        self._ids[start : start + len(data)] = data
        self._count += len(ids)
        return entries

    def _forget(self, capacity: int) -> None:
        self._entry_in_slot, self._count = np.zeros(_NUM_CACHE_SLOTS, np.int32), 1
        self._hashes, self._offsets = np.zeros((capacity, 2), np.uint64), np.zeros(
            capacity + 1, np.int64
        )
        self._ids = np.zeros(capacity * _IDS_PER_CHUNK * self._growth, np.uint8)
