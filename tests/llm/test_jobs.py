"""Test the corpus jobs on the sample tables."""

import hashlib
import re
import zlib

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.llm.test_byte_bpe import build_tiktoken_encoder
from tests.llm.test_packing import count_gapless_sequences
from tests.llm.test_personal_data import REFERENCE_RULES, plain_spans
from tests.llm.test_vector_search import brute_force_top_k
from tests.support import assert_same_rows, session_settings
from touchline.llm import jobs, jobs_sql
from touchline.llm.byte_bpe import read_ranks
from touchline.llm.chunked_encoding import resolve_tokenizer_path


@pytest.fixture(scope="module")
def texts(small_dir) -> pd.Series:
    return pd.read_parquet(f"{small_dir}/documents.parquet").set_index("doc_id").text


@pytest.fixture(scope="module")
def token_ids(texts) -> pd.Series:
    return texts.map(
        build_tiktoken_encoder(read_ranks(resolve_tokenizer_path(jobs.RANKS_FILE)))
    )


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def get_held_out_rows(spark, job, source_dir: str) -> pd.DataFrame:
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 10_000}
    ):
        scored = job(spark, source_dir).toArrow().to_pandas()
    assert list(scored.held_out) == [
        zlib.crc32(b"%d" % i) % 4 == 2 for i in scored.doc_id
    ]
    return scored[scored.held_out].merge(
        pd.read_parquet(f"{source_dir}/labels.parquet")
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.search_exactly, jobs_sql.TOP_K_INNER_PRODUCTS),
        (jobs.group_near_copies, jobs_sql.NEAR_DUPLICATE_GROUPS),
        (jobs.trim_repeated_passages, jobs_sql.WORDS_AFTER_SUBSTRING_DEDUP),
    ],
    ids=["search", "near copies", "passages"],
)
def test_exact_job_matches_reference_sql(spark, small_dir, job, sql):
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings"):
            conn.read_parquet(f"{small_dir}/{name}.parquet").create_view(name)
        assert_same_rows(job(spark, small_dir), pa.table(conn.sql(sql)))


def test_packing_covers_all_documents_with_little_padding(spark, small_dir, token_ids):
    pieces = jobs.pack_documents(spark, small_dir).collect()

    total_tokens = token_ids.map(len).sum() + len(token_ids)
    assert sum(piece.length for piece in pieces) == total_tokens
    assert count_gapless_sequences(pieces, 1024) <= 1.005 * total_tokens / 1024
    for piece in pieces:
        ids = [*token_ids[piece.doc_id], 2][piece.start :][: piece.length]
        assert piece.ids_crc32 == zlib.crc32(np.array(ids, "<u4"))


def test_encoding_matches_tiktoken_and_round_trips(spark, small_dir, texts, token_ids):
    expected = [
        (i, len(ids), sha256(np.array(ids, "<u4").tobytes()), sha256(texts[i].encode()))
        for i, ids in token_ids.items()
    ]

    assert sorted(jobs.encode_and_decode(spark, small_dir).collect()) == sorted(
        expected
    )


def test_pii_counts_and_spans_match_reference(spark, small_dir, texts):
    rows = jobs.find_personal_data(spark, small_dir).collect()

    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = plain_spans(texts[row.doc_id])
        serialized_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        assert list(row[1:5]) == [
            sum(span[0] == pii_type for span in spans) for pii_type in REFERENCE_RULES
        ]
        assert row.base_sha256 == sha256(
            serialized_spans.encode()
        ) and row.spans.startswith(serialized_spans)


def test_identifies_every_license_notice_in_sample(spark, small_dir, texts):
    rows = jobs.scan_licenses(spark, small_dir).collect()

    ids_with_notice = set(texts.index[texts.str.contains("icense|rights reserved")])
    assert {row.doc_id for row in rows if row.licenses} == ids_with_notice
    assert "unknown" not in {row.license_category for row in rows}


def test_toxicity_model_has_high_recall_and_few_false_positives_on_held_out_data(
    spark, data_dir
):
    rows = get_held_out_rows(spark, jobs.score_toxicity, str(data_dir / "sf0.1"))

    assert rows.predicted[rows.toxic == 1].mean() > 0.9
    assert rows.predicted[rows.toxic == 0].mean() < 0.01


def test_quality_model_is_accurate_on_held_out_data(spark, data_dir):
    rows = get_held_out_rows(spark, jobs.grade_quality, str(data_dir / "sf0.1"))

    assert rows.keep[rows.quality == 1].mean() > 0.99
    assert rows.keep[rows.quality == 0].mean() < 0.05


def test_approximate_search_meets_recall_target(spark, data_dir):
    embeddings = pd.read_parquet(data_dir / "sf0.1" / "embeddings.parquet").sort_values(
        "vec_id"
    )
    expected = {
        row[::2]
        for row in brute_force_top_k(
            np.stack(embeddings.embedding).astype(float), 20, 20
        )
    }

    rows = jobs.search_approximately(spark, str(data_dir / "sf0.1")).collect()
    actual = {row[::2] for row in rows}

    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


@pytest.mark.parametrize("job", [jobs.find_personal_data, jobs.scan_licenses])
def test_native_scan_has_no_python_udf_or_shuffle(spark, tiny_dir, capsys, job):
    job(spark, tiny_dir).explain("formatted")

    plan = capsys.readouterr().out
    assert not re.search("Python|Pandas|Arrow|Exchange", plan)
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_substring_dedup_shuffles_texts_once(spark, tiny_dir, capsys):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        deduped_df = jobs.trim_repeated_passages(spark, tiny_dir)
        deduped_df.collect()
    deduped_df.explain()

    assert re.search(r"ReusedExchange \[[^\]]*text#", capsys.readouterr().out)
