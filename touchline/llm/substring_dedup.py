"""Substring deduplication: remove passages that already appear in an earlier document.

The first pass counts sliding word windows in a count-min sketch. The second pass does an exact
grouping of only those windows that the sketch estimates to occur in at least two documents. The
sketch never underestimates, so no duplicates are missed.

The sketch keys each window by its anchor (a minimizer): the minimum hash of the shorter word
n-grams inside it. Identical windows share an anchor, which is all the sketch requires. Most
adjacent windows do too, so one update and one lookup cover about twenty windows.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.batches import (
    build_binary_array,
    get_data_and_offsets,
    counts_to_offsets,
    counts_to_segment_ids,
    iter_text_batches,
    unique_column_name,
    with_batch_results,
)
from touchline.llm.count_min import CountMinSketch
from touchline.llm.documents import document_key
from touchline.llm.words import SequenceHasher, mixed, split_words, hash_strings
from touchline.sources.storage import materialize_columns

DOCUMENTS_PER_GROUP = 64
_WINDOW_CACHE_SIZE = 50_000
_WINDOWS_SCHEMA = """
    doc_id bigint, version bigint, start int, further_starts array<int>,
    anchor bigint, part bigint, digest bigint, more_digest int, repeated_by bigint
"""
_IS_SPACE = np.isin(np.arange(256), [*range(9, 14), 32])


class _WindowBatch:
    """All word windows in a batch of texts, grouped into consecutive runs that share an anchor."""

    def __init__(self, texts: pa.Array, length: int) -> None:
        self.words = split_words(texts)
        self.starts, counts = self.words.windows(length)
        self._length = length
        primary_hashes, self._other_hashes = hash_strings(self.words.vocabulary)
        self._hasher = SequenceHasher(primary_hashes[self.words.codes])

        anchors = self._anchors()[self.starts]
        rows = counts_to_segment_ids(counts)
        is_run_start = np.ones(len(rows), bool)
        is_run_start[1:] = (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])
        self.run_rows = rows[is_run_start]
        self.run_anchors = mixed(anchors[is_run_start]).view(np.int64)
        self.run_lengths = np.diff(np.flatnonzero(is_run_start), append=len(rows))

    def _anchors(self) -> np.ndarray:
        width = ngram_size = -(-self._length // 3)
        min_hashes = self._hasher(
            np.arange(len(self.words.codes) - ngram_size + 1), ngram_size
        )
        while width < self._length:
            step = min(width - ngram_size + 1, self._length - width)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        return min_hashes

    def digests(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return 96-bit digests that distinguish windows with the same anchor."""
        secondary_hashes = SequenceHasher(self._other_hashes[self.words.codes])(
            starts, self._length
        )
        return secondary_hashes.view(np.int64), self._hasher(
            starts, self._length
        ).astype(np.int32)


def _compute_anchors(length: int, texts: pa.Array) -> list[pa.Array]:
    windows = _WindowBatch(texts, length)
    offsets = counts_to_offsets(np.bincount(windows.run_rows, minlength=len(texts)))
    return [pa.ListArray.from_arrays(offsets, windows.run_anchors)]


def _emit_candidate_windows(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per document and distinct window whose anchor is in the ``suspects`` column.

    Two measures limit skew. Frequent anchors are salted with a ``part`` number. Windows that the
    task already knows to be duplicates have ``repeated_by`` set to their own ``doc_id``, leaving
    only about one document per task to compare for each frequent window.
    """
    seen_windows: dict[tuple[int, ...], int] = {}
    for batch in batches:
        for texts, keys, candidates in iter_text_batches(
            batch["text"], batch["key"], batch["suspects"]
        ):
            windows = _WindowBatch(texts, length)
            anchors, estimates = candidates.flatten().flatten()
            anchor_idx = pc.index_in(pa.array(windows.run_anchors), anchors)
            estimates = estimates.take(anchor_idx).fill_null(0).to_numpy()
            is_candidate = np.repeat(estimates > 0, windows.run_lengths)
            starts = windows.starts[is_candidate]
            runs = counts_to_segment_ids(windows.run_lengths)[is_candidate]

            rows = windows.run_rows[runs]
            doc_ids, versions = (field.to_numpy()[rows] for field in keys.flatten())
            fingerprint = windows.run_anchors[runs], *windows.digests(starts)
            starts = (starts - windows.words.offsets[rows]).astype(np.int32)
            first_idx, further_starts, is_duplicate = _combine_duplicate_windows(
                fingerprint, doc_ids, rows, starts
            )
            anchor, digest, extra_digest = (field[first_idx] for field in fingerprint)
            num_salts = estimates[runs[first_idx]] // DOCUMENTS_PER_GROUP + 1
            frequent_idx = np.flatnonzero((num_salts > 1) & ~is_duplicate)
            lookup_columns = (
                column[first_idx[frequent_idx]].tolist()
                for column in (doc_ids, *fingerprint)
            )
            is_duplicate[frequent_idx] = _check_seen_earlier(
                seen_windows, *lookup_columns
            )
            columns = {
                "doc_id": doc_ids[first_idx],
                "version": versions[first_idx],
                "start": starts[first_idx],
                "further_starts": further_starts,
                "anchor": pa.array(anchor, mask=is_duplicate),
                "part": pa.array(digest % num_salts, mask=is_duplicate),
                "digest": pa.array(digest, mask=is_duplicate),
                "more_digest": pa.array(extra_digest, mask=is_duplicate),
                "repeated_by": pa.array(doc_ids[first_idx], mask=~is_duplicate),
            }
            yield pa.record_batch(columns)


def _check_seen_earlier(
    seen_windows: dict[tuple[int, ...], int],
    doc_ids: list[int],
    *fingerprint: list[int],
) -> list[bool]:
    """Flag windows seen with a smaller ``doc_id`` in an earlier batch, using a best-effort cache."""
    if len(seen_windows) > _WINDOW_CACHE_SIZE:
        seen_windows.clear()
    return [
        seen_windows.setdefault(key, doc_id) < doc_id
        for doc_id, key in zip(doc_ids, zip(*fingerprint))
    ]


def _combine_duplicate_windows(
    fingerprint: tuple[np.ndarray, ...],
    doc_ids: np.ndarray,
    rows: np.ndarray,
    starts: np.ndarray,
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Group identical windows within each text.

    For each group, return the index of the first occurrence, the start offsets of the others, and
    whether the window also occurs under a smaller ``doc_id`` in this batch.
    """
    order = np.lexsort((doc_ids, fingerprint[1]))

    def differs_from_prev(values: np.ndarray) -> np.ndarray:
        return np.diff(values[order], prepend=~values[order[:1]]) != 0

    is_new_window = np.any(list(map(differs_from_prev, fingerprint)), axis=0)
    min_doc_ids = doc_ids[order[is_new_window]][np.cumsum(is_new_window) - 1]
    is_first = is_new_window | differs_from_prev(rows)
    repeat_counts = np.diff(np.flatnonzero(is_first), append=len(order)) - 1
    further_starts = pa.ListArray.from_arrays(
        counts_to_offsets(repeat_counts),
        starts[order[~is_first]],
        mask=pa.array(repeat_counts == 0),
    )
    input_order = np.argsort(order[is_first])
    is_duplicate = doc_ids[order] > min_doc_ids
    return (
        order[is_first][input_order],
        further_starts.take(input_order),
        is_duplicate[is_first][input_order],
    )


def _find_repeated_windows(
    texts: DataFrame, length: int, counters_per_anchor: float
) -> DataFrame:
    """Return, per ``key``, 64-bit masks of the starts of windows seen in an earlier document."""
    valid_df = texts.filter(F.col("key.doc_id").isNotNull())
    doc_anchors_df = with_batch_results(
        valid_df,
        ["text"],
        "anchors array<bigint>",
        lambda: partial(_compute_anchors, length),
    )
    distinct_anchors = F.array_distinct("anchors").alias("anchors")
    doc_anchors_df = materialize_columns(
        doc_anchors_df.select("key.*", distinct_anchors)
    )
    anchors_df = doc_anchors_df.select(
        "doc_id", "version", F.explode("anchors").alias("anchor")
    )
    sketch = CountMinSketch(width=int(counters_per_anchor * anchors_df.count()) + 1)

    key = F.struct("doc_id", "version").alias("key")
    candidates_df = (
        sketch.frequent(anchors_df, "anchor", least=2)
        .groupBy("doc_id", "version")
        .agg(F.collect_set(F.struct("anchor", "estimate")).alias("suspects"))
        .select(key, "suspects")
    )
    windows_df = texts.join(candidates_df, "key").mapInArrow(
        partial(_emit_candidate_windows, length=length), _WINDOWS_SCHEMA
    )

    window_spec = Window.partitionBy(
        "anchor", "part", "repeated_by", "digest", "more_digest"
    )
    return (
        windows_df.repartition("anchor", "part", "repeated_by")
        .withColumn("first_holder", F.min("doc_id").over(window_spec))
        .filter("repeated_by IS NOT NULL OR doc_id > first_holder")
        .withColumn(
            "start",
            F.expr("explode(array_append(nvl(further_starts, array()), start))"),
        )
        .groupBy("doc_id", "version", F.expr("start - start % 64").alias("start"))
        .agg(F.expr("bit_or(shiftleft(1L, start % 64))").alias("mask"))
        .groupBy("doc_id", "version")
        .agg(F.collect_list(F.struct("start", "mask")).alias("repeats"))
        .select(key, "repeats")
    )


def _remove_covered_words(texts: pa.Array, repeats: pa.Array, length: int) -> tuple:
    """Remove the words covered by duplicate windows, along with their trailing whitespace.

    Return the deduplicated texts, the original word counts and the removed word counts.
    """
    data, offsets = get_data_and_offsets(texts)
    is_space = np.append(_IS_SPACE[data], True)
    is_boundary = np.roll(is_space, 1)
    is_boundary[offsets] = True
    word_starts = np.flatnonzero(is_boundary & ~is_space)
    first_word_idx = np.searchsorted(word_starts, offsets)

    mask_starts, masks = (field.to_numpy() for field in repeats.flatten().flatten())
    rows = counts_to_segment_ids(pc.list_value_length(repeats).fill_null(0).to_numpy())
    mask_idx, bit_idx = np.nonzero(masks[:, None] >> np.arange(64) & 1)
    window_starts = first_word_idx[rows[mask_idx]] + mask_starts[mask_idx] + bit_idx
    start_counts = np.bincount(window_starts, minlength=len(word_starts))
    coverage = np.cumsum(start_counts)
    coverage[length:] -= coverage[:-length].copy()
    removed_idx = np.flatnonzero(coverage)

    removed_rows = np.searchsorted(first_word_idx, removed_idx, side="right") - 1
    ends = np.minimum(
        np.append(word_starts, len(data))[removed_idx + 1], offsets[removed_rows + 1]
    )
    edges = np.column_stack([word_starts[removed_idx], ends]).ravel()
    segment_lengths = np.diff(edges, prepend=0, append=len(data))
    deduped_data = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    bytes_removed = np.bincount(removed_rows, segment_lengths[1::2], len(texts))
    deduped_texts = build_binary_array(
        deduped_data, offsets - counts_to_offsets(bytes_removed)
    ).view(pa.large_string())
    return (
        deduped_texts,
        np.diff(first_word_idx),
        np.bincount(removed_rows, minlength=len(texts)),
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, counters_per_anchor: float = 64
) -> DataFrame:
    """Remove from ``text`` every run of ``window`` words that also occurs in a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization; windows are matched
    against the original input. Adds ``n_words`` and ``n_removed``. The remaining text keeps its
    formatting. ``counters_per_anchor`` sizes the sketch, which affects the cost of the second pass
    but never the result.

    A null text stays null and has zero words. Duplicates within a single document are kept. Rows
    with the same id are not deduplicated against each other, and rows with a null id are neither
    modified nor matched against. Every window is checked, even in very long texts. Empty input
    gives empty output, and existing columns with the output names are replaced.
    """
    texts = docs.select("text", document_key().alias("key"))
    key_col, repeats_col, deduped_col = (
        unique_column_name(docs, name) for name in ("_key", "_repeats", "_kept")
    )
    repeats_df = _find_repeated_windows(texts, window, counters_per_anchor).toDF(
        key_col, repeats_col
    )
    joined_df = docs.withColumn(key_col, document_key()).join(
        repeats_df, key_col, "left"
    )
    schema = f"{deduped_col} string, n_words bigint, n_removed bigint"
    remove_words = partial(_remove_covered_words, length=window)
    deduped_df = with_batch_results(
        joined_df, ["text", repeats_col], schema, lambda: remove_words
    )
    # Take doc_id from the join key so a job that needs no other columns shuffles the texts once.
    doc_id = F.col(key_col)["doc_id"].cast(docs.schema["doc_id"].dataType)
    text = F.when(F.col("text").isNotNull(), F.col(deduped_col))
    return deduped_df.withColumns({"doc_id": doc_id, "text": text}).drop(
        key_col, repeats_col, deduped_col
    )
