"""Merkle manifest for a corpus: a single root hash and an inclusion proof for each document.

Each source has a tree over its documents, and a top-level tree is built over their roots
(*subroots*). A proof lists the sibling digests at each level of the path from a leaf to the root.

Proofs are assembled by pointer jumping. Each node starts with its siblings and a pointer to its
parent. A self-join appends the ancestor's partial proof and adopts the ancestor's pointer, which
doubles the distance covered, so a path of n levels takes log2(n) joins.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.lookup import materialize_lookup
from touchline.operators.reshape import union_all
from touchline.sources.storage import materialize_columns, scratch_tables

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# Sentinel id for the top-level tree. Per-source trees use the position of their first leaf.
_TOP_TREE_ID = -1
# Number of adjacent nodes collected into one row to compute several levels without a shuffle.
_NODES_PER_ROW = 243
# Number of adjacent nodes that share a salt, and thus one copy of their ancestor's partial proof.
_NODES_PER_SALT = 27
_SALTS_PER_PARTITION = 16

Materializer = Callable[[DataFrame], DataFrame]


def leaf_digest(fields: Sequence[str] = LEAF_FIELDS) -> Column:
    """Return the SHA-256 of a row's fields, each encoded as ``<bytes>:<value>`` (``-`` if null)."""

    def encode_field(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(
            F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-")
        )

    return F.sha2(F.concat(*map(encode_field, fields)), 256)


def _to_hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def proof_to_hex(proof: Column) -> Column:
    """Concatenate a proof's digests into a hex string, level by level and left to right."""
    return F.array_join(
        F.transform(proof, lambda s: _to_hex(F.concat(s.before, s.after))), ""
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its ``before`` and ``after`` siblings at each level."""

    def hash_with_siblings(node: Column, step: Column) -> Column:
        return F.sha2(F.concat(_to_hex(step.before), node, _to_hex(step.after)), 256)

    return F.aggregate(proof, leaf, hash_with_siblings)


def _with_positions(
    df: DataFrame, order: Sequence[str], materialize: Materializer
) -> tuple[DataFrame, int]:
    """Add a zero-based global ``position`` to a materialised DataFrame and return the row count too.

    Only per-partition statistics are collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    id_columns = {
        "part": F.spark_partition_id(),
        "tick": F.monotonically_increasing_id(),
    }
    indexed_df = materialize(sorted_df.withColumns(id_columns))
    stats_df = indexed_df.groupBy("part").agg(F.struct(F.count("*"), F.min("tick")))
    stats = dict(stats_df.collect())
    sizes, min_ids = zip(
        *(
            stats.get(partition, (0, 0))
            for partition in range(max(stats, default=0) + 1)
        )
    )
    offsets = accumulate(sizes, initial=0)
    shifts = ", ".join(
        f"{offset - min_id}L" for offset, min_id in zip(offsets, min_ids)
    )
    position = F.expr(f"tick + array({shifts})[part]")
    return indexed_df.withColumn("position", position).drop(*id_columns), sum(sizes)


def _tree_height(num_leaves: int, arity: int) -> int:
    return next(height for height in count() if arity**height >= num_leaves)


def _build_tree_levels(
    nodes: DataFrame, height: int, arity: int, materialize: Materializer
) -> DataFrame:
    """Build trees bottom-up from leaves with ``tree``, ``width``, ``index`` and ``digest`` columns.

    Each output row holds a contiguous chunk of ``digests`` from one ``level``, starting at index
    ``first``. The root level has a ``width`` of 1.
    """
    levels_per_pass = _tree_height(_NODES_PER_ROW, arity)

    def add_level(levels: Column, _step: Column) -> Column:
        children = F.element_at(levels, -1)
        starts = F.sequence(F.lit(1), F.size(children.digests), F.lit(arity))
        parents = F.struct(
            (children.level + 1).alias("level"),
            F.ceil(children.width / arity).alias("width"),
            F.floor(children["first"] / arity).alias("first"),
            F.transform(
                starts,
                lambda i: F.sha2(
                    F.array_join(F.slice(children.digests, i, arity), ""), 256
                ),
            ).alias("digests"),
        )
        return F.when(children.width > 1, F.concat(levels, F.array(parents))).otherwise(
            levels
        )

    level_dfs = []
    for level in range(0, max(height, 1), levels_per_pass):
        chunk_start = F.expr(f"index - index % {arity**levels_per_pass} AS first")
        digests = F.sort_array(
            F.collect_list(F.struct("index", "digest"))
        ).digest.alias("digests")
        base_level = F.struct(F.lit(level).alias("level"), "width", "first", "digests")
        levels = F.aggregate(
            F.array_repeat(F.lit(0), levels_per_pass), F.array(base_level), add_level
        )
        chunks = nodes.groupBy("tree", "width", chunk_start).agg(digests)
        pass_df = materialize(chunks.select("tree", F.inline(levels)))
        needs_next_pass = F.expr(f"level = {level + levels_per_pass} AND width > 1")
        level_dfs.append(pass_df.filter(~needs_next_pass))
        nodes = pass_df.filter(needs_next_pass).selectExpr(
            "tree", "width", "first index", "digests[0] digest"
        )
    return union_all(level_dfs)


def _node_key_expr(tree: str, level: str, index: str) -> str:
    return f"struct(bigint({tree}) AS tree, {level} AS level, bigint({index}) AS index)"


def _link_to_parents(levels: DataFrame, arity: int) -> DataFrame:
    """Return each non-root ``node`` with its parent as ``ancestor`` and a single-step ``proof``."""
    before = f"unhex(array_join(slice(digests, i - i % {arity} + 1, i % {arity}), ''))"
    after = f"unhex(array_join(slice(digests, i + 2, {arity - 1} - i % {arity}), ''))"
    steps = f"transform(digests, (digest, i) -> struct({before} AS before, {after} AS after))"
    return (
        levels.filter("width > 1")
        .selectExpr("tree", "level", "first", f"posexplode({steps}) AS (i, step)")
        .selectExpr(
            f"{_node_key_expr('tree', 'level', 'first + i')} AS node",
            f"{_node_key_expr('tree', 'level + 1', f'(first + i) div {arity}')} AS ancestor",
            "array(step) AS proof",
        )
    )


def _jump_pointers(nodes: DataFrame, distance: int) -> DataFrame:
    """Advance ancestor pointers from ``distance`` levels up to twice that, stopping at the root.

    In per-source trees, later rounds only visit levels that are multiples of the new distance, so
    the rest are pruned. The join is salted to handle skew, since a third of all leaves may point to
    one ancestor: adjacent nodes share a salt, and the ancestor row is replicated once per salt.
    """
    num_salts = _SALTS_PER_PARTITION * int(
        nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salt = F.expr(
        f"pmod(xxhash64(node.tree, node.index div {_NODES_PER_SALT}), {num_salts})"
    )
    in_top_tree = f"node.tree = {_TOP_TREE_ID}"
    salted_nodes = nodes.filter(
        f"{in_top_tree} OR node.level % {2 * distance} = 0"
    ).withColumn("salt", salt)
    ancestors = nodes.filter(f"{in_top_tree} OR node.level > 0").selectExpr(
        "node AS ancestor", "struct(ancestor, proof, subroot) AS beyond"
    )
    salted_ancestors = (
        salted_nodes.select("ancestor", "salt").distinct().join(ancestors, "ancestor")
    )
    return salted_nodes.join(salted_ancestors, ["ancestor", "salt"], "left").selectExpr(
        "node",
        "document",
        "nvl(beyond.ancestor, ancestor) AS ancestor",
        "concat(proof, nvl(beyond.proof, array())) AS proof",
        "nvl(subroot, beyond.subroot) AS subroot",
    )


def _build_indexed_leaves(
    docs: DataFrame, fields: Sequence[str], materialize: Materializer
) -> DataFrame:
    digests = docs.select("doc_id", "source", leaf_digest(fields).alias("leaf"))
    # A unique row id spreads duplicates across partitions, even if they are a third of the table.
    with_row_ids = materialize(
        digests.withColumn("row", F.monotonically_increasing_id())
    )
    leaves, _ = _with_positions(
        with_row_ids, ["source", "doc_id", "leaf", "row"], materialize
    )
    trees = leaves.groupBy(F.col("source").alias("of_source")).agg(
        F.min("position").alias("tree"), F.count("*").alias("width")
    )
    joined = leaves.join(
        materialize_lookup(trees, cells_per_row=32), F.expr("source <=> of_source")
    )
    return joined.withColumns(
        {"index": F.expr("position - tree"), "digest": F.col("leaf")}
    )


def build_manifest(
    docs: DataFrame, arity: int = 3, fields: Sequence[str] = LEAF_FIELDS
) -> DataFrame:
    """Build a Merkle manifest with one entry per input row.

    The columns are ``doc_id``, ``source``, ``position``, ``leaf``, ``subroot``, ``root``, ``proof``.

    Leaves are sorted by id within each source. Each parent is the SHA-256 of the concatenated hex
    digests of ``arity`` consecutive nodes (possibly fewer for the last group). A level with a single
    node is the tree's root. Subroots are sorted bytewise by source.

    Null sources and ids sort first, and ties on id are broken by leaf digest. Duplicate rows each
    get a leaf, and null and empty fields hash differently. Text of any length is hashed during the
    scan and never shuffled. Other columns are ignored, and empty input produces empty output.
    """
    if arity < 2:
        raise ValueError("a node needs room for at least two children")
    with scratch_tables(docs.sparkSession) as materialize:
        leaves = _build_indexed_leaves(docs, fields, materialize)
        source_height = _tree_height(leaves.agg(F.max("width")).first()[0] or 0, arity)
        source_levels = _build_tree_levels(leaves, source_height, arity, materialize)

        roots = source_levels.filter("width = 1").selectExpr(
            "tree", "level", "digests[0] AS digest"
        )
        subroots, num_sources = _with_positions(roots, ["tree"], materialize)
        top_exprs = [
            f"{_TOP_TREE_ID}L AS tree",
            f"{num_sources}L AS width",
            "position AS index",
            "digest",
        ]
        top_levels = _build_tree_levels(
            subroots.selectExpr(*top_exprs),
            _tree_height(num_sources, arity),
            arity,
            materialize,
        )
        (root,) = top_levels.filter("width = 1").agg(F.expr("max(digests[0])")).first()

        # Each subroot is also a leaf of the top-level tree, so link the two with an empty proof.
        subroot_links = subroots.selectExpr(
            f"{_node_key_expr('tree', 'level', '0')} AS node",
            f"{_node_key_expr(str(_TOP_TREE_ID), '0', 'position')} AS ancestor",
            "CAST(array() AS array<struct<before: binary, after: binary>>) AS proof",
            "digest AS subroot",
        )
        documents = leaves.selectExpr(
            f"{_node_key_expr('tree', '0', 'index')} AS node",
            "struct(doc_id, source, position, leaf) AS document",
        )
        nodes = union_all(
            [_link_to_parents(source_levels.union(top_levels), arity), subroot_links]
        )
        nodes = nodes.join(documents, "node", "left")
        for iteration in range(
            (source_height + _tree_height(num_sources, arity)).bit_length()
        ):
            nodes = _jump_pointers(materialize(nodes), 2**iteration)

        output_columns = [
            "document.*",
            "subroot",
            F.lit(root).cast("string").alias("root"),
            "proof",
        ]
        return materialize_columns(
            nodes.filter("document IS NOT NULL").select(*output_columns)
        )


def verify_documents(
    docs: DataFrame, manifest: DataFrame, fields: Sequence[str] = LEAF_FIELDS
) -> DataFrame:
    """Return each row's manifest entry, its recomputed ``folded_root`` and a ``verified`` flag.

    Rows are matched to entries by a null-safe join on id. If several match, one with the same leaf
    is preferred, otherwise the first. Unmatched rows get nulls and fail verification. ``docs`` may
    be any subset of the corpus; use ``compare_manifests`` to detect missing rows.
    """
    leaves = docs.select("doc_id", leaf_digest(fields).alias("leaf"))
    for name, keys in (("same_leaf", ["doc_id", "leaf"]), ("same_id", ["doc_id"])):
        min_positions = manifest.groupBy(F.struct(*keys).alias("key")).agg(
            F.min("position").alias(name)
        )
        leaves = leaves.join(
            materialize_columns(min_positions), F.struct(*keys) == F.col("key"), "left"
        )
        leaves = leaves.drop("key")
    resolved = leaves.selectExpr(
        "doc_id", "leaf AS found", "nvl(same_leaf, same_id) AS position"
    )
    return (
        resolved.join(manifest.drop("doc_id"), "position", "left")
        .select(
            *manifest.columns,
            compute_root_from_proof(F.col("found"), F.col("proof")).alias(
                "folded_root"
            ),
        )
        .withColumn("verified", F.expr("(folded_root = root) IS TRUE"))
    )


def compare_manifests(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return ``rows_removed``, ``rows_added`` and ``change`` for each ``doc_id`` that differs.

    ``change`` is ``added``, ``removed``, or ``changed`` if the id has both added and removed rows.
    Sources with the same subroot in both manifests are skipped without comparing their leaves.

    Duplicates are counted, so dropping one copy counts as one removed row. Null ids are reported
    as a single group. Identical manifests produce no rows; if one is empty, every id differs.
    """
    tree = F.struct("source", "subroot").alias("tree")
    # Map-side aggregation shuffles one row per source per task, regardless of the document count.
    common_trees = old.select(tree).distinct().join(new.select(tree).distinct(), "tree")
    unchanged_trees = materialize_lookup(common_trees, cells_per_row=32)
    leaves = union_all(
        manifest.select(tree, "doc_id", "leaf", F.lit(sign).alias("sign"))
        for manifest, sign in ((old, -1), (new, 1))
    )
    change = (
        F.when(F.col("rows_removed") == 0, "added")
        .when(F.col("rows_added") == 0, "removed")
        .otherwise("changed")
    )
    return (
        leaves.join(unchanged_trees, "tree", "left_anti")
        .groupBy("doc_id", "leaf")
        .agg(F.sum("sign").alias("gained"))
        .filter("gained != 0")
        .groupBy("doc_id")
        .agg(
            F.expr("sum(greatest(-gained, 0)) AS rows_removed"),
            F.expr("sum(greatest(gained, 0)) AS rows_added"),
        )
        .withColumn("change", change)
    )
