"""Tests for the Merkle manifest against a pure-Python, level-by-level reference implementation."""

import hashlib
from itertools import batched, groupby

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, sort_rows, with_extra_columns
from tests.support import create_df, session_settings, collect_sorted_tuples
from touchline.llm.merkle import (
    build_manifest,
    compare_manifests,
    proof_to_hex,
    verify_documents,
)
from touchline.operators.lookup import BROADCAST_CELLS_SETTING

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def build_reference_tree(
    leaves: list[str], arity: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root hash and each leaf's proof: the left and right siblings at every level."""
    level, positions, proofs = leaves, range(len(leaves)), [[] for _ in leaves]
    while len(level) > 1:
        groups = list(batched(level, arity))
        for proof, (group_index, offset) in zip(
            proofs, (divmod(position, arity) for position in positions)
        ):
            proof.append(
                (
                    "".join(groups[group_index][:offset]),
                    "".join(groups[group_index][offset + 1 :]),
                )
            )
        level, positions = [digest(*group) for group in groups], [
            position // arity for position in positions
        ]
    return level[0], proofs


def build_reference_manifest(rows: list[tuple], arity: int = 3) -> list[tuple]:
    """Return (doc_id, leaf, subroot, root, proof) for each row, in leaf order."""

    def sort_key(row: tuple) -> tuple:
        source_key = (row[1] is not None, (row[1] or "").encode())
        return source_key, row[0] is not None, row[0] or 0, plain_leaf(row)

    source_groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[1])
    ]
    subtrees = [
        build_reference_tree(list(map(plain_leaf, group)), arity)
        for group in source_groups
    ]
    root, subroot_proofs = build_reference_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return [
        (row[0], plain_leaf(row), subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            source_groups, subtrees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]


def collect_manifest(manifest) -> list[tuple]:
    rows = manifest.orderBy("position").collect()
    assert [row.position for row in rows] == list(range(len(rows)))
    return [
        (
            r.doc_id,
            r.leaf,
            r.subroot,
            r.root,
            [(s.before.hex(), s.after.hex()) for s in r.proof],
        )
        for r in rows
    ]


def corpus(sizes: dict[str | None, int]) -> list[tuple]:
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return [
        (n * 37 % 4099 - 50, source, "en", n, f"text\n{n}")
        for n, source in enumerate(sources)
    ]


@pytest.mark.parametrize(
    ("arity", "sizes"),
    [
        (
            3,
            {"hot": 730, "full": 243, None: 2, "": 1, "é": 3, "Z": 4, "￮": 9, "😀": 10},
        ),
        (2, {"hot": 300, **{f"site{n}": 1 + n % 2 for n in range(270)}}),
        (16, {"only": 17}),
        (3, {"lone": 1}),
    ],
    ids=["uneven sources", "many sources", "one source", "one document"],
)
def test_manifest_matches_reference(spark, arity, sizes):
    rows = corpus(sizes)
    large_scale_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        BROADCAST_CELLS_SETTING: 0,
    }

    with session_settings(spark, large_scale_conf):
        manifest = build_manifest(create_df(spark, SCHEMA, rows).repartition(3), arity)

    assert collect_manifest(manifest) == build_reference_manifest(rows, arity)


def test_verifies_nulls_long_texts_duplicates_and_conflicting_columns(spark):
    texts = [*EDGE_CASE_TEXTS, "x" * 3_000_000]
    rows = [(n % 7, "web", None, None, text) for n, text in enumerate(texts)]
    rows += [(None, None, None, None, None)] * 3 + [(None, "web", "-", 0, "-"), rows[4]]
    docs = with_extra_columns(
        create_df(spark, SCHEMA, rows), "leaf", "root", "position", "tree", "key"
    )

    manifest = build_manifest(docs)

    expected = build_reference_manifest(rows)
    verification_df = verify_documents(docs, manifest).select(
        "doc_id", "leaf", "verified"
    )
    assert collect_manifest(manifest) == expected
    assert sort_rows(verification_df.collect()) == sort_rows(
        (*row[:2], True) for row in expected
    )
    hex_proofs = (
        manifest.orderBy("position").select(proof_to_hex(F.col("proof"))).collect()
    )
    assert [row[0] for row in hex_proofs] == [
        "".join(map("".join, row[4])) for row in expected
    ]


def test_only_modified_and_unknown_documents_fail_verification(spark):
    rows = sorted(corpus({"a": 12, "b": 5}))
    manifest = build_manifest(create_df(spark, SCHEMA, rows))
    # Simulate tampering: modify a text, a language and a source, and insert an unknown document.
    tampered_rows = [
        (*rows[0][:4], "other"),
        (*rows[1][:2], None, *rows[1][3:]),
        (rows[2][0], "c", *rows[2][2:]),
        (10**6, *rows[3][1:]),
    ]

    verification_df = verify_documents(
        create_df(spark, SCHEMA, tampered_rows + rows[3:10]), manifest
    )

    assert collect_sorted_tuples(verification_df.filter("NOT verified"), "doc_id") == [
        row[:1] for row in tampered_rows
    ]
    assert collect_sorted_tuples(
        verification_df.filter("folded_root = root"), "doc_id"
    ) == [row[:1] for row in rows[3:10]]


def test_handles_empty_input_and_rejects_invalid_arity(spark):
    empty_df = create_df(spark, SCHEMA, [])

    assert verify_documents(empty_df, build_manifest(empty_df)).collect() == []
    with pytest.raises(ValueError, match="two children"):
        build_manifest(empty_df, arity=1)


def test_manifest_diff_reports_only_added_removed_and_changed_rows(spark):
    def make_row(
        doc_id: int | None, source: str | None, text: str | None = "kept"
    ) -> tuple:
        return doc_id, source, "en", None, text

    shared = [
        make_row(1, "quiet"),
        make_row(2, "quiet"),
        make_row(3, None),
        make_row(4, "busy"),
        make_row(5, "busy"),
    ]
    before = [
        make_row(5, "busy"),
        make_row(6, "busy"),
        make_row(7, "busy"),
        make_row(8, "closed"),
        make_row(None, "busy"),
    ]
    after = [
        make_row(6, "busy", None),
        make_row(7, "moved"),
        make_row(9, "busy"),
        make_row(9, "busy"),
    ]
    old, new = (
        build_manifest(create_df(spark, SCHEMA, shared + rows))
        for rows in (before, after)
    )
    expected = [
        (None, 1, 0, "removed"),
        (5, 1, 0, "removed"),
        (6, 1, 1, "changed"),
        (7, 1, 1, "changed"),
        (8, 1, 0, "removed"),
        (9, 0, 2, "added"),
    ]
    # These corrupted leaves only appear in the diff if it fails to skip subtrees with equal subroots.
    corrupted = new.withColumn("leaf", F.expr("IF(doc_id <= 3, '', leaf)"))

    for broadcast_cells, manifest in ((0, new), (1000, corrupted)):
        with session_settings(spark, {BROADCAST_CELLS_SETTING: broadcast_cells}):
            changes = compare_manifests(old, manifest).collect()
        assert sort_rows(changes) == sort_rows(expected)
    assert compare_manifests(old, old).isEmpty()
    diff_from_empty = (
        compare_manifests(old.limit(0), new).groupBy("change").sum("rows_added")
    )
    assert diff_from_empty.collect() == [("added", len(shared + after))]
