"""Count token id co-occurrences between two tokenizers and score how typical each text's links are.

A link is a pair of an A token and a B token in the same alignment group. Links are never enumerated
individually: duplicate groups and duplicate ids within a group are aggregated into counts, so the
cost of a long group is bounded by its distinct ids.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.batches import (
    build_binary_array,
    get_data_and_offsets,
    expand_ranges,
    counts_to_offsets,
    counts_to_segment_ids,
    iter_text_batches,
    with_batch_results,
)
from touchline.llm.chunked_encoding import TOKEN_DTYPE
from touchline.llm.token_alignment import SIDE_B_FLAG, Groups
from touchline.shipping import ship_library
from touchline.sources.storage import materialize_columns

# Maximum number of id pairs (17 bytes each) to broadcast in one pass.
MAX_PAIRS_PER_PASS = 4_000_000
_ID_BITS = 32


class _Links(NamedTuple):
    """A batch's distinct id ``pairs``, with sparse (text, pair, occurrences) count entries."""

    pairs: np.ndarray
    text: np.ndarray
    pair: np.ndarray
    occurrences: np.ndarray

    @classmethod
    def of(cls, alignments: pa.Array) -> "_Links":
        tokens, starts, first_group_indices = Groups.of(alignments)
        encoded_groups = build_binary_array(tokens, starts).dictionary_encode()
        text_idx, group_idx, group_counts = _count_pairs(
            counts_to_segment_ids(np.diff(first_group_indices)),
            encoded_groups.indices.to_numpy(),
        )
        keys, links_per_pair, pairs_per_group = _count_links_by_group(
            encoded_groups.dictionary
        )
        pairs, pair_idx = np.unique(keys, return_inverse=True)
        link_idx = expand_ranges(
            counts_to_offsets(pairs_per_group)[group_idx], pairs_per_group[group_idx]
        )
        entry_idx = counts_to_segment_ids(pairs_per_group[group_idx])
        return cls(
            pairs,
            text_idx[entry_idx],
            pair_idx[link_idx],
            group_counts[entry_idx] * links_per_pair[link_idx],
        )


def _count_pairs(segment_ids: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct (segment id, value) pairs and their counts."""
    keys, counts = np.unique(segment_ids << _ID_BITS | values, return_counts=True)
    return *np.divmod(keys, 1 << _ID_BITS), counts


def _count_links_by_group(groups: pa.Array) -> tuple[np.ndarray, ...]:
    """Return each group's distinct id pairs, their link counts, and the pair count per group."""
    data, offsets = get_data_and_offsets(groups)
    lengths = np.diff(offsets) // TOKEN_DTYPE.itemsize
    group_ids, tokens, token_counts = _count_pairs(
        counts_to_segment_ids(lengths), data.view(TOKEN_DTYPE)
    )
    a_rows = np.flatnonzero(tokens < SIDE_B_FLAG)
    b_rows = np.flatnonzero(tokens >= SIDE_B_FLAG)
    b_counts = np.bincount(group_ids[b_rows], minlength=len(groups))
    a_idx = np.repeat(a_rows, b_counts[group_ids[a_rows]])
    b_idx = b_rows[
        expand_ranges(
            counts_to_offsets(b_counts)[group_ids[a_rows]], b_counts[group_ids[a_rows]]
        )
    ]
    keys = tokens[a_idx] << _ID_BITS | tokens[b_idx] - SIDE_B_FLAG
    return (
        keys,
        token_counts[a_idx] * token_counts[b_idx],
        np.bincount(group_ids[a_idx], minlength=len(groups)),
    )


def _count_documents_per_pair(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for (alignments,) in iter_text_batches(batch["alignment"]):
            links = _Links.of(alignments)
            _, pair_idx, _ = _count_pairs(links.text, links.pair)
            yield pa.record_batch(
                {"pair": links.pairs, "documents": np.bincount(pair_idx)}
            )


def link_counts(aligned_df: DataFrame) -> DataFrame:
    """Count the ``documents`` in which each (``a_id``, ``b_id``) pair is linked.

    ``is_best`` flags the most frequent pairs for each A id, including ties. Every row counts as a
    document, including duplicates. The result is materialized. Empty input gives empty output.
    """
    ship_library(aligned_df.sparkSession)
    batch_counts_df = aligned_df.select("alignment").mapInArrow(
        _count_documents_per_pair, "pair long, documents long"
    )
    counts_df = batch_counts_df.groupBy("pair").agg(
        F.sum("documents").alias("documents")
    )
    unpacked_df = counts_df.selectExpr(
        f"int(pair >> {_ID_BITS}) AS a_id",
        f"int(pair % {1 << _ID_BITS}) AS b_id",
        "documents",
    )
    # Window partitions are bounded: an A id has at most one row per side B vocabulary entry.
    max_documents = F.max("documents").over(Window.partitionBy("a_id"))
    return materialize_columns(
        unpacked_df.withColumn("is_best", F.col("documents") == max_documents)
    )


def _accumulate_scores(
    known: Broadcast, alignments: pa.Array, *so_far: pa.Array
) -> list[np.ndarray]:
    keys, *metrics = known.value
    links = _Links.of(alignments)
    key_idx = np.searchsorted(keys, links.pairs, side="right") - 1
    is_known = keys[key_idx] == links.pairs
    text_offsets = np.searchsorted(links.text, np.arange(len(alignments) + 1))
    increments = (
        (metric[key_idx] * is_known)[links.pair] * links.occurrences
        for metric in metrics
    )
    return [
        total.to_numpy() + np.diff(counts_to_offsets(increment)[text_offsets])
        for total, increment in zip(so_far, increments)
    ]


def with_link_scores(
    aligned_df: DataFrame,
    counts_df: DataFrame,
    pairs_per_pass: int = MAX_PAIRS_PER_PASS,
) -> DataFrame:
    """Add ``n_best`` (links flagged ``is_best``) and ``count_sum`` (sum of all links' counts).

    ``counts_df`` is broadcast, so frequent pairs cannot become hot keys. Its rows are counted
    eagerly; above ``pairs_per_pass`` it is sharded, and the alignments are scanned once per shard.

    Pairs missing from ``counts_df`` contribute nothing, and a null or empty alignment gets zeros.
    All rows are preserved. Existing output columns are overwritten.
    """
    schema = "n_best bigint, count_sum bigint"
    output_cols = ["n_best", "count_sum"]
    scored_df = aligned_df.withColumns(
        dict.fromkeys(output_cols, F.lit(0).cast("long"))
    )
    keyed_df = counts_df.selectExpr(
        f"bigint(a_id) << {_ID_BITS} | b_id AS key", "is_best", "documents"
    )
    num_passes = -(-counts_df.count() // pairs_per_pass)
    for pass_idx in range(num_passes):
        shard = (
            keyed_df.filter(f"pmod(xxhash64(key), {num_passes}) = {pass_idx}")
            .toArrow()
            .sort_by("key")
        )
        if shard.num_rows:
            broadcast_counts = aligned_df.sparkSession.sparkContext.broadcast(
                [c.to_numpy() for c in shard]
            )
            source_df = materialize_columns(scored_df) if pass_idx else scored_df
            init_task = partial(partial, _accumulate_scores, broadcast_counts)
            scored_df = with_batch_results(
                source_df, ["alignment", *output_cols], schema, init_task
            )
    return scored_df
