"""Vectorized word tokenization and word sequence hashing for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from touchline.llm.batches import expand_ranges, counts_to_offsets

# Odd 64-bit multipliers: the golden ratio constant and the two SplitMix64 finalizer constants.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


class TokenizedTexts(NamedTuple):
    """The flattened words of a batch of texts, dictionary-encoded as indices into a vocabulary."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and counts of the ``length``-word windows within each text."""
        counts = np.maximum(self.counts - length + 1, 0)
        return expand_ranges(self.offsets[:-1], counts), counts


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace (space and character codes 9 to 13)."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(is_non_empty).dictionary_encode()
    offsets = counts_to_offsets(is_non_empty)[word_lists.offsets.to_numpy()]
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return two independent 64-bit hashes per string, as an array of shape ``(2, n)``."""
    digests = b"".join(map(xxhash.xxh3_128_digest, to_bytes_array(strings)))
    return np.frombuffer(digests, "<u8").reshape(-1, 2).T.copy()


def to_bytes_array(strings: pa.Array) -> np.ndarray:
    """Convert an Arrow string or binary array to a NumPy array of Python ``bytes``."""
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection that mixes all 64 bits evenly."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(_MIX_MULTIPLIERS[1])
    return values ^ (values >> 31)


class SequenceHasher:
    """Hashes any slice of a sequence of 64-bit hashes in constant time using prefix sums."""

    def __init__(self, hashes: np.ndarray) -> None:
        def compute_powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(hashes), base, np.uint64))

        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * compute_powers(_HASH_BASE), out=self._sums[1:])
        self._inverse_powers = compute_powers(pow(_HASH_BASE, -1, 1 << 64))

    def __call__(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        range_sums = self._sums[starts + lengths] - self._sums[starts]
        return mixed(range_sums * self._inverse_powers[starts])
