"""Candidate pair generation for the Jaccard similarity join.

Two sets that meet the threshold must share an n-gram in their prefixes, their first few n-grams in
the global order. Sets are therefore grouped by prefix n-gram (prefix filtering). Within a group,
positional and bitmap filters prune most pairs without false negatives. Groups are split into
blocks rather than collected in a single task.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.batches import (
    get_data_and_offsets,
    expand_ranges,
    counts_to_offsets,
    counts_to_segment_ids,
)
from touchline.llm.ngram_order import FIRST_FREQUENT_KEY
from touchline.operators.lookup import materialize_lookup
from touchline.operators.reshape import union_all

BLOCK_ROWS = 128
BITMAP_BITS = 2048
_PAIRS_PER_BATCH = 1 << 17
_CANDIDATES_SCHEMA = """
    left bigint, right bigint, a bigint, b bigint, total_size bigint, held_back boolean
"""

Materializer = Callable[[DataFrame], DataFrame]


class _Members(NamedTuple):
    row_id: np.ndarray
    component: np.ndarray
    size: np.ndarray
    place: np.ndarray
    bitmap: np.ndarray

    @classmethod
    def of(cls, blocks: pa.Array) -> "_Members":
        *numeric_columns, bitmaps = blocks.flatten().flatten()
        words = (
            get_data_and_offsets(bitmaps)[0]
            .view(np.uint64)
            .reshape(-1, BITMAP_BITS // 64)
        )
        return cls(*(column.to_numpy() for column in numeric_columns), words)


def build_parity_bitmaps(keys: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """Build a bitmap for each set by toggling one bit per key.

    The Hamming distance of two bitmaps is at most the size of their sets' symmetric difference.
    """
    flips = np.zeros(len(sizes) * BITMAP_BITS, np.uint8)
    np.add.at(
        flips,
        counts_to_segment_ids(sizes) * BITMAP_BITS + keys % BITMAP_BITS,
        np.uint8(1),
    )
    return list(map(bytes, np.packbits(flips & 1).reshape(len(sizes), -1)))


def _reach(threshold: Fraction) -> Column:
    """Return the maximum size of a matching set, assuming no overlap before position ``place``."""
    numerator, denominator = threshold.as_integer_ratio()
    return F.expr(f"{denominator + numerator} * (size - place) div {numerator} - size")


def build_group_members(
    sets: DataFrame, threshold: Fraction, store: Materializer
) -> DataFrame:
    """Return one row per set and group, with ``gram``, its position ``place`` and the ``leader``.

    In larger corpora, more of a set's rare n-grams appear in other prefixes by chance. A set
    therefore joins a rare n-gram's group only if a larger member is within its maximum match
    size, or it is within that of a smaller member.

    N-grams with identical members are deduplicated to the first, where the bounds are loosest.
    The leader is the member with the fewest rarer n-grams, which makes it the most likely to be
    similar to all the others.
    """
    postings = sets.select(
        "row_id", "size", F.posexplode("prefix").alias("place", "gram")
    )
    # The frequency counts bound the number of sets per rare n-gram, so a window over them is safe.
    by_size = Window.partitionBy("gram").orderBy("size", "row_id")
    max_size = _reach(threshold)
    preceding_window = by_size.rowsBetween(Window.unboundedPreceding, -1)
    can_match_larger = F.lead("size").over(by_size) <= max_size
    can_match_smaller = F.max(max_size).over(preceding_window) >= F.col("size")
    rare = (
        postings.filter(F.col("gram") < FIRST_FREQUENT_KEY)
        .withColumn("may_link", can_match_larger | can_match_smaller)
        .filter("may_link")
        .drop("may_link")
    )
    filtered = store(
        rare.union(postings.filter(F.col("gram") >= FIRST_FREQUENT_KEY)).drop("size")
    )
    groups = (
        filtered.groupBy("gram")
        .agg(
            F.count("*").alias("holders"),
            *(
                F.bit_xor(F.xxhash64(F.lit(seed), "row_id")).alias(f"hash{seed}")
                for seed in (1, 2)
            ),
            F.min_by("row_id", "place").alias("leader"),
        )
        .filter("holders > 1")
        .groupBy("holders", "hash1", "hash2")
        .agg(F.min("gram").alias("gram"), F.min_by("leader", "gram").alias("leader"))
    )
    members = filtered.join(
        materialize_lookup(groups.select("gram", "leader", "holders")), "gram"
    )
    return members.join(sets.select("row_id", "size", "bitmap"), "row_id")


def mark_leaders_as_probes(members: DataFrame) -> DataFrame:
    """Mark each group's leader as its only probe and assign every set its own component."""
    is_leader = F.col("row_id") == F.col("leader")
    singletons = members.withColumn("component", F.col("row_id"))
    return singletons.withColumns({"probes": is_leader, "probers": F.lit(1)})


def mark_outsiders_as_probes(members: DataFrame) -> DataFrame:
    """Mark sets outside their group's largest ``component`` as probes; drop groups with none."""
    unresolved_groups = (
        members.groupBy("gram", "component")
        .count()
        .groupBy("gram")
        .agg(
            F.max_by("component", "count").alias("largest"),
            (F.sum("count") - F.max("count")).alias("probers"),
        )
        .filter("probers > 0")
    )
    unresolved_members = members.join(materialize_lookup(unresolved_groups), "gram")
    return unresolved_members.withColumn(
        "probes", F.col("component") != F.col("largest")
    )


def generate_candidate_pairs(
    members: DataFrame, threshold: Fraction, partners: int, store: Materializer
) -> DataFrame:
    """Pair probes with sets from other components that pass the positional and bitmap filters.

    Each pair has row ids ``left`` and ``right``, components ``a`` and ``b``, and the
    ``total_size`` of both sets. Within a block pair, each set keeps its ``partners`` most likely
    matches. If any candidates were omitted, ``held_back`` is true and the caller must run again.
    """
    tiles = _build_replicated_probe_tiles(
        members.filter(F.col("probers") <= BLOCK_ROWS)
    )
    if not (large_groups := members.filter(F.col("probers") > BLOCK_ROWS)).isEmpty():
        tiles = tiles.union(pruned_tiles(large_groups, threshold, store))
    pairs = tiles.mapInArrow(
        partial(_generate_tile_pairs, threshold=threshold, partners=partners),
        _CANDIDATES_SCHEMA,
    )
    return pairs.groupBy(*pairs.columns[:-1]).agg(F.max("held_back").alias("held_back"))


def _build_replicated_probe_tiles(members: DataFrame) -> DataFrame:
    """Replicate a group's probes to each of its blocks, at most doubling the block size."""
    num_blocks = F.ceil(F.col("holders") / BLOCK_ROWS)
    member = F.struct(*_Members._fields)
    salt = F.pmod(F.xxhash64("row_id"), num_blocks)
    all_salts = F.sequence(F.lit(0), num_blocks - 1)
    probed = members.select("gram", salt.alias("block"), member.alias("probed"))
    probing = members.filter("probes").select(
        "gram", F.explode(all_salts).alias("block"), member.alias("probing")
    )
    agg_exprs = (F.collect_list(side).alias(side) for side in ("probing", "probed"))
    tiles = union_all([probing, probed]).groupBy("gram", "block").agg(*agg_exprs)
    return tiles.filter(F.size("probed") > 0).select("probing", "probed")


def pruned_tiles(
    members: DataFrame, threshold: Fraction, store: Materializer
) -> DataFrame:
    """Return the (``probing``, ``probed``) block pairs that pass the positional filter.

    A set's suffix, starting at the group's n-gram, determines its maximum match size (``reach``).
    ``is_late`` flags sets whose limit is below their own size, and two such sets never match.
    Pages that share only boilerplate are all flagged, so they produce no tiles. Blocks are
    assigned in (``is_late``, ``size``, ``reach``) order and paired by id and bounds before their
    members are shuffled.
    """
    max_size = _reach(threshold)
    members = members.withColumns(
        {"reach": max_size, "is_late": max_size < F.col("size")}
    )
    bucket_cols = ["is_late", "size", "reach"]
    gram_window = Window.partitionBy("gram")
    offsets = {
        "before": F.sum("count").over(gram_window.orderBy(*bucket_cols))
        - F.col("count"),
        "early": F.sum(F.when(~F.col("is_late"), F.col("count"))).over(gram_window),
    }
    buckets = (
        members.groupBy("gram", *bucket_cols)
        .count()
        .withColumns(offsets)
        .filter("early > 0")
    )

    member = F.struct(*_Members._fields)
    block_id = F.expr(
        f"(before + pmod(xxhash64(row_id), count)) div {BLOCK_ROWS} AS block"
    )
    blocks = store(
        members.join(materialize_lookup(buckets), ["gram", *bucket_cols])
        .groupBy("gram", block_id)
        .agg(
            F.collect_list(F.when(F.col("probes"), member)).alias("probing"),
            F.collect_list(member).alias("probed"),
            F.expr("struct(min(size) AS size, max(reach) AS reach) AS bounds"),
            F.expr(
                "max(CASE WHEN NOT probes THEN 0 WHEN is_late THEN early ELSE holders END) met"
            ),
        )
    ).hint("merge")

    probed_blocks_expr = f"explode(sequence(0L, (met - 1) div {BLOCK_ROWS})) AS block"
    id_pairs = (
        blocks.filter("met > 0")
        .selectExpr("gram", "block AS prober", "bounds AS own", probed_blocks_expr)
        .join(blocks.select("gram", "block", "bounds"), ["gram", "block"])
        .filter("own.size <= bounds.reach AND bounds.size <= own.reach")
    )
    return (
        id_pairs.join(
            blocks.selectExpr("gram", "block AS prober", "probing"), ["gram", "prober"]
        )
        .join(blocks.select("gram", "block", "probed"), ["gram", "block"])
        .repartition(_get_num_partitions(members), "gram", "prober", "block")
        .select("probing", "probed")
    )


def _get_num_partitions(df: DataFrame) -> int:
    """Return an explicit partition count, since AQE underestimates a tile's cost from its size."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _generate_tile_pairs(
    batches: Iterator[pa.RecordBatch], threshold: Fraction, partners: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        heights, widths = (
            pc.list_value_length(side).to_numpy() for side in batch.columns
        )
        chunk_ids = counts_to_offsets(heights * widths)[:-1] // _PAIRS_PER_BATCH
        boundaries = np.flatnonzero(np.diff(chunk_ids, prepend=-1, append=-1))
        for start, end in zip(boundaries, boundaries[1:]):
            tile = counts_to_segment_ids(heights[start:end])
            offsets = counts_to_offsets(widths[start:end])[tile]
            counts = widths[start:end][tile]
            sides = (_Members.of(side[start:end]) for side in batch.columns)
            pair_indices = counts_to_segment_ids(counts), expand_ranges(offsets, counts)
            yield _filter_candidate_pairs(*sides, *pair_indices, threshold, partners)


def _filter_candidate_pairs(
    x: _Members,
    y: _Members,
    i: np.ndarray,
    j: np.ndarray,
    threshold: Fraction,
    partners: int,
) -> pa.RecordBatch:
    numerator, denominator = threshold.as_integer_ratio()

    def meets_threshold(overlap: np.ndarray) -> np.ndarray:
        return (denominator + numerator) * overlap >= numerator * (
            x.size[i] + y.size[j]
        )

    # Positional filter: at the first shared n-gram, the shorter suffix bounds the overlap.
    max_overlap = np.minimum((x.size - x.place)[i], (y.size - y.place)[j])
    is_candidate = (x.component[i] != y.component[j]) & meets_threshold(max_overlap)
    i, j = i[is_candidate], j[is_candidate]
    hamming_distance = np.bitwise_count(x.bitmap[i] ^ y.bitmap[j]).sum(
        axis=1, dtype=np.int64
    )
    is_candidate = meets_threshold((x.size[i] + y.size[j] - hamming_distance) // 2)
    i, j, hamming_distance = (
        i[is_candidate],
        j[is_candidate],
        hamming_distance[is_candidate],
    )

    is_selected = np.zeros(len(i), bool)
    for side in (i, j):
        order = np.lexsort((hamming_distance, side))
        ranks = np.arange(len(order)) - np.searchsorted(side[order], side[order])
        is_selected[order] |= ranks < partners
    i, j = i[is_selected], j[is_selected]
    columns = {
        "left": np.minimum(x.row_id[i], y.row_id[j]),
        "right": np.maximum(x.row_id[i], y.row_id[j]),
        "a": np.minimum(x.component[i], y.component[j]),
        "b": np.maximum(x.component[i], y.component[j]),
        "total_size": x.size[i] + y.size[j],
        "held_back": np.full(len(i), not is_selected.all()),
    }
    return pa.record_batch(columns)
