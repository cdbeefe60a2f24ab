"""Global rarest-first ordering of a corpus's word n-grams, range-partitioned into fragments.

Each n-gram has a 63-bit sort key that any task can compute. The high bits hold a frequency class
derived from hashed counts over all documents. Next is a brevity score, because of two n-grams in
the same class, the longer is usually the rarer. The remaining bits are a hash.

The ordering affects only performance, not which links are found. The number of counters scales
with the corpus but is capped, because every task holds one byte per counter in memory.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.batches import (
    get_data_and_offsets,
    expand_ranges,
    counts_to_offsets,
    iter_text_batches,
)
from touchline.llm.words import SequenceHasher, split_words, hash_strings
from touchline.shipping import ship_library

_HASH_BITS, _BREVITY_BITS, _CLASS_BITS = 53, 6, 4
_BREVITIES = 1 << _BREVITY_BITS
_CLASSES = 1 << _CLASS_BITS
FIRST_FREQUENT_KEY = 1 << (_HASH_BITS + _BREVITY_BITS)

FEWEST_COUNTERS, MOST_COUNTERS = 1 << 21, 1 << 25
_BYTES_PER_COUNTER = 256
_NUM_SLICES = 64
_MAX_PARTIAL_COUNTS = 16_384


def _hash_ngrams(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each n-gram's hash and brevity score, and the n-gram count per text.

    ASCII letters are lowercased. A text with 1 to ``n - 1`` words counts as a single n-gram.
    """
    words = split_words(pc.ascii_lower(texts))
    counts = np.maximum(words.counts - n + 1, words.counts > 0)
    starts = expand_ranges(words.offsets[:-1], counts)
    lengths = np.repeat(np.minimum(words.counts, n), counts)
    hashes = SequenceHasher(hash_strings(words.vocabulary)[0][words.codes])(
        starts, lengths
    )
    byte_offsets = counts_to_offsets(
        pc.binary_length(words.vocabulary).to_numpy()[words.codes]
    )
    byte_lengths = byte_offsets[starts + lengths] - byte_offsets[starts]
    return (
        (hashes >> 1).view(np.int64),
        np.maximum(_BREVITIES - byte_lengths, 0),
        counts,
    )


@dataclass(frozen=True)
class NgramOrder:
    """An n-gram ordering: each counter's frequency class and the fragment boundary keys."""

    n: int
    classes: np.ndarray
    pivots: np.ndarray

    @classmethod
    def of(cls, docs: DataFrame, n: int, fragments: int) -> "NgramOrder":
        """Count all n-grams and split the key range into fragments with roughly equal counts."""
        classes, class_counts, brevity_counts = _compute_ngram_stats(docs, n)
        cdf = np.append(0, np.cumsum(np.outer(class_counts, brevity_counts) + 1))
        bounds = np.interp(
            np.arange(1, fragments) / fragments * cdf[-1], cdf, np.arange(len(cdf))
        )
        return cls(n, classes, (bounds * (1 << _HASH_BITS)).astype(np.int64))

    def sorted_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, deduplicated keys as one flat array, with per-text offsets."""
        hashes, brevities, counts = _hash_ngrams(texts, self.n)
        classes = self.classes[hashes % len(self.classes)].astype(np.int64)
        keys = (classes << _BREVITY_BITS | brevities) << _HASH_BITS | hashes % (
            1 << _HASH_BITS
        )
        offsets = counts_to_offsets(counts)
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            keys[start:end].sort()
        is_new = np.diff(keys, prepend=-1, append=-1) != 0
        is_new[offsets] = True
        return keys[is_new[:-1]], counts_to_offsets(is_new)[offsets]


def _choose_num_counters(text_bytes: int) -> int:
    """Choose a power of two that keeps n-grams per counter, and thus collision noise, stable."""
    num_counters = 1 << (text_bytes // _BYTES_PER_COUNTER).bit_length()
    return min(max(num_counters, FEWEST_COUNTERS), MOST_COUNTERS)


def _bucket_frequencies(counts: np.ndarray) -> np.ndarray:
    """Bucket counts by log2 of their excess over the median; excess within the noise maps to 0."""
    median = np.median(counts)
    signal_to_noise = np.maximum((counts - median) / (4 * np.sqrt(median) + 8), 1)
    return np.ceil(np.log2(signal_to_noise)).clip(max=_CLASSES - 1).astype(np.uint8)


def _compute_ngram_stats(
    docs: DataFrame, n: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each counter's frequency class, and n-gram counts by class and by brevity score.

    Counters are summed per slice, and only their classes (one byte each) are sent to the driver.
    """
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_counters = _choose_num_counters(text_bytes)

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(num_counters, np.uint32)
        brevity_counts = np.zeros(_BREVITIES, np.uint32)
        for batch in batches:
            for (texts,) in iter_text_batches(batch["text"]):
                hashes, brevities, _ = _hash_ngrams(texts, n)
                np.add.at(counters, hashes % num_counters, np.uint32(1))
                np.add.at(brevity_counts, brevities, np.uint32(1))
        if brevity_counts.any():
            for slice_id, counts in enumerate(
                [*np.split(counters, _NUM_SLICES), brevity_counts]
            ):
                yield pa.record_batch(
                    {"slice": [slice_id], "counts": [counts.tobytes()]}
                )

    def merge_partial_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        parts = (
            get_data_and_offsets(b["counts"])[0].view(np.uint32).reshape(len(b), -1)
            for b in batches
        )
        slice_id = key[0].as_py()
        counts = sum(part.sum(axis=0, dtype=np.int64) for part in parts)
        classes = np.empty(0, np.uint8)
        if slice_id < _NUM_SLICES:
            classes = _bucket_frequencies(counts)
            counts = np.bincount(classes, counts, _CLASSES).astype(np.int64)
        yield pa.record_batch(
            {"slice": [slice_id], "classes": [classes.tobytes()], "mass": [counts]}
        )

    ship_library(docs.sparkSession)
    slice_stats = (
        docs.select("text")
        .coalesce(_MAX_PARTIAL_COUNTS)
        .mapInArrow(count_partition_ngrams, "slice bigint, counts binary")
        .groupBy("slice")
        .applyInArrow(
            merge_partial_counts, "slice bigint, classes binary, mass array<bigint>"
        )
    )
    classes = np.zeros((_NUM_SLICES, num_counters // _NUM_SLICES), np.uint8)
    class_counts, brevity_counts = np.zeros(_CLASSES), np.zeros(_BREVITIES)
    for slice_id, slice_classes, histogram in slice_stats.collect():
        if slice_id < _NUM_SLICES:
            classes[slice_id] = np.frombuffer(slice_classes, np.uint8)
            class_counts += histogram
        else:
            brevity_counts += histogram
    return classes.ravel(), class_counts, brevity_counts
