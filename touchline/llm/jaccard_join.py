"""An exact Jaccard self-join on word n-grams, using vertical partitioning.

The global n-gram order is range-partitioned into fragments, and each set is split accordingly.
Overlaps are computed per fragment and then summed per pair, so no task needs two whole documents.
The method is that of Rong et al., "Fast and scalable distributed set similarity joins for big data
analytics" (2017).

The output is the connected components. Pairs already in the same component cannot change the
result and are skipped, which keeps the cost of a large near-duplicate cluster close to linear.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.batches import (
    expand_ranges,
    counts_to_offsets,
    counts_to_segment_ids,
    unique_column_name,
    with_batch_results,
)
from touchline.llm.components import merge_components
from touchline.llm.documents import document_key
from touchline.llm.jaccard_candidates import (
    Materializer,
    generate_candidate_pairs,
    build_group_members,
    mark_leaders_as_probes,
    mark_outsiders_as_probes,
    build_parity_bitmaps,
)
from touchline.llm.ngram_order import NgramOrder
from touchline.operators.lookup import materialize_lookup, broadcast_if_small
from touchline.sources.storage import materialize, materialize_columns, scratch_tables

_PROFILE_SCHEMA = "size bigint, digest binary, bitmap binary, prefix array<bigint>"
_PARTNER_GROWTH_FACTOR = 16


def _compute_set_profiles(
    texts: pa.Array, order: NgramOrder, threshold: Fraction
) -> tuple:
    keys, offsets = order.sorted_sets(texts)
    sizes = np.diff(offsets)
    digests = [
        xxhash.xxh3_128_digest(keys[start:end])
        for start, end in zip(offsets, offsets[1:])
    ]
    distance_numerator, denominator = (1 - threshold).as_integer_ratio()
    prefix_lengths = np.minimum(sizes * distance_numerator // denominator + 1, sizes)
    prefix_keys = keys[expand_ranges(offsets[:-1], prefix_lengths)]
    prefixes = pa.ListArray.from_arrays(counts_to_offsets(prefix_lengths), prefix_keys)
    return sizes, digests, build_parity_bitmaps(keys, sizes), prefixes


def _split_keys_by_fragment(texts: pa.Array, order: NgramOrder) -> list[pa.Array]:
    """Split each text's n-gram keys into one list per fragment."""
    keys, offsets = order.sorted_sets(texts)
    fragments = len(order.pivots) + 1
    segment_ids = counts_to_segment_ids(np.diff(offsets)) * fragments + np.searchsorted(
        order.pivots, keys
    )
    sizes = np.bincount(segment_ids, minlength=len(texts) * fragments)
    segments = pa.ListArray.from_arrays(counts_to_offsets(sizes), keys)
    return [pa.ListArray.from_arrays(np.arange(len(texts) + 1) * fragments, segments)]


def with_overlaps(
    pairs: DataFrame,
    texts: DataFrame,
    order: NgramOrder,
    store: Materializer = materialize_columns,
) -> DataFrame:
    """Add ``overlap``, the number of n-grams shared by rows ``left`` and ``right`` of ``texts``."""
    schema = "segments array<array<bigint>>"
    segmented = with_batch_results(
        texts, ["text"], schema, lambda: partial(_split_keys_by_fragment, order=order)
    )
    segments = store(segmented.select("row_id", F.posexplode_outer("segments")))
    return (
        pairs.join(segments.toDF("left", "fragment", "left_keys"), "left")
        .join(segments.toDF("right", "fragment", "right_keys"), ["right", "fragment"])
        .groupBy(*pairs.columns)
        .agg(
            F.sum(F.size(F.array_intersect("left_keys", "right_keys"))).alias("overlap")
        )
    )


class _JaccardJoin:
    """Materialised state for one run: row profiles and the prefix groups of the distinct sets."""

    def __init__(
        self,
        docs: DataFrame,
        n: int,
        threshold: Fraction,
        fragments: int,
        store: Materializer,
    ) -> None:
        self.threshold, self.store = threshold, store
        self.texts = docs.select(document_key().alias("key"), "text")
        self.order = NgramOrder.of(docs, n, fragments)
        profile_fn = partial(
            _compute_set_profiles, order=self.order, threshold=threshold
        )
        rows = with_batch_results(
            self.texts, ["text"], _PROFILE_SCHEMA, lambda: profile_fn
        )
        self.rows = store(
            rows.drop("text").withColumn("row_id", F.monotonically_increasing_id())
        )

        by_digest = self.rows.filter("size > 0").groupBy("digest")
        canonical = by_digest.agg(
            F.min("row_id").alias("original"), F.count("*").alias("rows")
        )
        duplicates = self.rows.join(
            materialize_lookup(canonical.filter("rows > 1"), 4), "digest"
        )
        self.copies = materialize_lookup(
            duplicates.filter("row_id != original").select("row_id", "original")
        )
        distinct_sets = self.rows.join(self.copies, "row_id", "left_anti")
        self.members = store(build_group_members(distinct_sets, threshold, store))

    def components(self) -> DataFrame:
        """Return each row's ``key``, ``size``, ``row_id`` and ``component`` label.

        The first pass probes with group leaders, which connects most members. Later passes probe
        with sets outside their group's largest component, raising the per-set candidate limit
        until no candidates are omitted.
        """
        labels = self.members.select(
            "row_id", F.col("row_id").alias("component")
        ).distinct()
        members = mark_leaders_as_probes(self.members)
        seen_pairs = materialize(
            generate_candidate_pairs(members, self.threshold, 1, self.store)
        )
        labels = self._connect(labels, seen_pairs)
        # A two-member group has only one pair, which the leader pass already covered.
        unresolved = self.members.filter("holders > 2")
        partners, has_more = 2, True
        while has_more:
            members = mark_outsiders_as_probes(unresolved.join(labels, "row_id"))
            candidates = materialize(
                generate_candidate_pairs(members, self.threshold, partners, self.store)
            )
            (has_more,) = candidates.agg(F.max("held_back")).first()
            seen_keys = broadcast_if_small(seen_pairs.select("left", "right"))
            new_pairs = materialize(
                candidates.join(seen_keys, ["left", "right"], "left_anti")
            )
            if not new_pairs.isEmpty():
                labels = self._connect(labels, new_pairs)
                seen_pairs = seen_pairs.union(new_pairs)
            partners *= _PARTNER_GROWTH_FACTOR

        return (
            self.rows.join(self.copies, "row_id", "left")
            .withColumn("original", F.coalesce("original", "row_id"))
            .join(labels.toDF("original", "component"), "original", "left")
            .select(
                "key",
                "size",
                "row_id",
                F.coalesce("component", "original").alias("component"),
            )
        )

    def _connect(self, labels: DataFrame, pairs: DataFrame) -> DataFrame:
        """Merge the components of ``pairs`` that meet the threshold and return the new labels."""
        row_ids = pairs.select(
            F.explode(F.array("left", "right")).alias("row_id")
        ).distinct()
        keys = self.rows.join(row_ids, "row_id", "left_semi").select("key", "row_id")
        lookup = materialize_lookup(keys, cells_per_row=4)
        texts = (
            self.texts.join(lookup, "key")
            .select("row_id", "text")
            .dropDuplicates(["row_id"])
        )
        numerator, denominator = self.threshold.as_integer_ratio()
        edges = with_overlaps(pairs, texts, self.order, self.store).filter(
            denominator * F.col("overlap")
            >= numerator * (F.col("total_size") - F.col("overlap"))
        )
        return materialize_lookup(merge_components(labels, edges))


def _compute_components(
    docs: DataFrame, n: int, threshold: float, fragments: int
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    with scratch_tables(docs.sparkSession) as store:
        return materialize_columns(
            _JaccardJoin(docs, n, ratio, fragments, store).components()
        )


def jaccard_components(
    docs: DataFrame, n: int = 5, threshold: float = 0.8, fragments: int = 8
) -> DataFrame:
    """Cluster documents into connected components by Jaccard similarity.

    Each output row has ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its
    component. A document is represented by its distinct ``n``-word shingles, after splitting on
    ASCII whitespace and lowercasing A to Z. A text with fewer words forms a single shingle. Two
    documents match if their Jaccard similarity is greater than or equal to ``threshold``.

    Null or blank texts have no shingles and match nothing. Each row is a separate document, even
    if its id is duplicated or null. A component with only null ids has a null ``component_id``.
    Long texts are not truncated. Other columns are ignored, and empty input returns no rows.
    """
    rows = _compute_components(docs, n, threshold, fragments).select(
        "key.doc_id", "size", "component"
    )
    min_doc_id = F.min("doc_id").alias("least")
    components = rows.groupBy("component").agg(min_doc_id, F.count("*").alias("rows"))
    return rows.join(
        materialize_lookup(components.filter("rows > 1")), "component", "left"
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("least", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, n: int = 5, threshold: float = 0.8, fragments: int = 8
) -> DataFrame:
    """Keep one row per ``jaccard_components`` component, preserving all columns.

    The row with the smallest id is kept, with nulls sorted last. Rows with null or blank text are
    retained, but rows with the same id and text are always deduplicated. Only dropped or duplicate
    keys are joined back to the documents, so no other text is shuffled as long as those keys are
    small enough to broadcast.
    """
    rows = _compute_components(docs, n, threshold, fragments)
    min_key = F.min(F.struct(F.col("key.doc_id").isNull(), "key"))["key"].alias(
        "winner"
    )
    canonical = (
        rows.groupBy("component")
        .agg(min_key, F.count("*").alias("rows"))
        .filter("rows > 1")
    )
    key_status = (
        rows.join(
            materialize_lookup(canonical.drop("rows"), cells_per_row=4),
            "component",
            "left",
        )
        .groupBy("key")
        .agg(F.count("*").alias("rows"), F.expr("max(nvl(winner, key) = key) AS stays"))
    )
    affected_keys = materialize(key_status.filter("rows > 1 OR NOT stays"))

    key = unique_column_name(docs, "_key")
    keyed_docs = docs.withColumn(key, document_key())

    def join_on_key(keys: DataFrame, how: str) -> DataFrame:
        return keyed_docs.join(
            broadcast_if_small(keys.select(F.col("key").alias(key)), 4), key, how
        )

    deduped = join_on_key(affected_keys, "left_anti")
    if not (duplicate_keys := affected_keys.filter("stays")).isEmpty():
        deduped = deduped.union(
            join_on_key(duplicate_keys, "left_semi").dropDuplicates([key])
        )
    return deduped.drop(key)
