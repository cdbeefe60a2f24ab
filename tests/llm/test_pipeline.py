"""Tests for the five pipeline stages on the sample corpus plus a few synthetic documents."""

import random
import shutil
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import sort_rows, with_extra_columns
from tests.llm.test_packing import count_gapless_sequences
from tests.support import create_df
from touchline.llm.chunked_encoding import resolve_tokenizer_path
from touchline.llm.jobs import TOKENIZER_FILE
from touchline.sources.tables import read_table, store_table

CONFLICTING_COLUMNS = ("keep", "n_words", "n_removed", "others", "row", "spans", "_key")
CLEAN, COPY, NEAR_COPY, QUOTING, PRIVATE, JUNK, NULL, EMPTY = range(10_001, 10_009)


@pytest.fixture(scope="module")
def planted(small_dir) -> dict[int, str | None]:
    sample = pd.read_parquet(f"{small_dir}/documents.parquet")
    high_quality = sample.merge(pd.read_parquet(f"{small_dir}/labels.parquet")).query(
        "quality == 1"
    )
    words = [
        word
        for word in " ".join(high_quality.text).split()
        if word.strip(".,").isalpha()
    ]
    rng = random.Random(1)
    clean_words, quoting_words, pii_doc_words = (
        rng.choices(words, k=300) for _ in range(3)
    )
    words_by_id = {
        CLEAN: clean_words,
        COPY: clean_words,
        NEAR_COPY: [*clean_words[:150], "changed", *clean_words[151:]],
        QUOTING: quoting_words[:100] + clean_words[:60] + quoting_words[100:],
        # The email address is synthetic.
        PRIVATE: [*pii_doc_words, "jo@example.org"],
        JUNK: [f"{word.upper()}!!" for word in quoting_words],
    }
    return {
        doc_id: " ".join(doc_words) for doc_id, doc_words in words_by_id.items()
    } | {NULL: None, EMPTY: ""}


@pytest.fixture(scope="module")
def work_dir(spark, small_dir, planted, tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("pipeline"))
    synthetic_df = create_df(
        spark, "doc_id bigint, text string", [*planted.items(), (CLEAN, planted[CLEAN])]
    )
    docs = read_table(spark, small_dir, "documents").unionByName(
        synthetic_df, allowMissingColumns=True
    )
    store_table(with_extra_columns(docs, *CONFLICTING_COLUMNS), data_dir, "documents")
    shutil.copy(f"{small_dir}/labels.parquet", data_dir)
    corpus_pipeline.run(spark, data_dir, data_dir)
    return data_dir


def test_each_stage_handles_its_target_case_and_preserves_schema(
    spark, work_dir, planted
):
    def collect_stage_output(stage: str) -> list[tuple]:
        docs = read_table(spark, work_dir, stage)
        assert docs.schema == read_table(spark, work_dir, "documents").schema
        assert docs.select(*CONFLICTING_COLUMNS).distinct().collect() == [
            CONFLICTING_COLUMNS
        ]
        return sorted(
            docs.where(f"doc_id >= {CLEAN}").select("doc_id", "text").collect()
        )

    def get_input_rows(*ids: int) -> list[tuple]:
        return [(i, planted[i]) for i in ids]

    quoting_words = planted[QUOTING].split()
    trimmed = (QUOTING, " ".join(quoting_words[:100] + quoting_words[160:]))
    masked = (PRIVATE, planted[PRIVATE].replace("jo@example.org", "<EMAIL>"))
    assert collect_stage_output("quality") == get_input_rows(
        CLEAN, CLEAN, COPY, NEAR_COPY, QUOTING, PRIVATE
    )
    assert collect_stage_output("near_copies") == get_input_rows(
        CLEAN, QUOTING, PRIVATE
    )
    assert collect_stage_output("repeated_passages") == [
        *get_input_rows(CLEAN),
        trimmed,
        *get_input_rows(PRIVATE),
    ]
    assert collect_stage_output("personal_data") == [
        *get_input_rows(CLEAN),
        trimmed,
        masked,
    ]


def test_packed_sequences_decode_to_cleaned_documents(spark, work_dir):
    cleaned = read_table(spark, work_dir, "personal_data").collect()
    pieces = read_table(spark, work_dir, "packing").orderBy("piece").collect()
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILE))

    count_gapless_sequences(pieces, 1024)
    assert {piece.doc_id for piece in pieces} == {doc.doc_id for doc in cleaned}
    for doc in cleaned:
        *ids, eos_id = np.frombuffer(
            b"".join(p.ids for p in pieces if p.doc_id == doc.doc_id), "<u4"
        )
        assert (tokenizer.decode(ids), eos_id, doc.n_chars) == (
            doc.text,
            2,
            len(doc.text),
        )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_null_empty_long_and_duplicate_rows(
    spark, small_dir, planted, stage
):
    # The email address is synthetic.
    clean_text = planted[CLEAN]
    email_suffix = " jo@example.org"
    filler_words = planted[PRIVATE].removesuffix(email_suffix).split()
    long_text = " ".join(random.Random(2).choices(filler_words, k=100_000))
    blank_rows = [(1, None), (2, ""), (None, None)]
    rows = [
        *blank_rows,
        (3, clean_text),
        (3, clean_text),
        (4, f"{long_text} {clean_text}{email_suffix}"),
    ]
    docs = with_extra_columns(
        create_df(spark, "doc_id bigint, text string", rows), *CONFLICTING_COLUMNS
    )

    result = dict(corpus_pipeline.STAGES)[stage](spark, docs, small_dir)

    if stage == "packing":
        tokenizer, expected = (
            Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILE)),
            Counter(),
        )
        for doc_id, text in rows:
            expected[doc_id] += len(tokenizer.encode(text or "")) + 1
        assert dict(result.groupBy("doc_id").sum("length").collect()) == expected
        return
    expected = {
        "quality": rows[3:],
        "near_copies": [*blank_rows, *rows[4:]],
        "repeated_passages": [*rows[:5], (4, long_text + email_suffix)],
        "personal_data": [*rows[:5], (4, f"{long_text} {clean_text} <EMAIL>")],
    }
    assert sort_rows(result.collect()) == sort_rows(
        (*r, *CONFLICTING_COLUMNS) for r in expected[stage]
    )


def test_empty_corpus_passes_through_all_stages(spark, tiny_dir, tmp_path):
    for name in ("documents", "labels"):
        store_table(read_table(spark, tiny_dir, name).limit(0), str(tmp_path), name)

    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
