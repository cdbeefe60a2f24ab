"""Tests for executor memory use outside the JVM heap during text processing."""

import weakref

import pyarrow as pa
import pytest

import corpus_pipeline
from touchline.llm import batches


def test_worker_evicts_cached_function_when_another_step_starts(monkeypatch):
    def create_batch_function():
        return lambda texts: [texts]

    monkeypatch.setattr(batches, "_kept_by_worker", {})
    cached_ref = weakref.ref(
        batches._get_task_batch_function(create_batch_function, "tokens")
    )

    assert (
        batches._get_task_batch_function(create_batch_function, "tokens")
        is cached_ref()
    )
    uncached_ref = weakref.ref(
        batches._get_task_batch_function(create_batch_function, None)
    )
    assert cached_ref() is None and uncached_ref() is None


def test_pack_sequences_limits_arrow_batch_size_and_preserves_session_config(
    spark, monkeypatch
):
    def measure_batches(record_batches):
        return (
            pa.record_batch({"rows": [len(b)], "bytes": [b.nbytes]})
            for b in record_batches
        )

    def record_batch_sizes(docs_df, *_settings):
        sizes.extend(
            docs_df.mapInArrow(measure_batches, "rows long, bytes long").collect()
        )
        assert docs_df.schema["text"].metadata == {"unit": "page"}
        raise InterruptedError

    sizes = []
    limit_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    monkeypatch.setattr(corpus_pipeline, "cut_into_pieces", record_batch_sizes)
    docs_df = spark.range(0, 200, 1, 1).selectExpr(
        "id AS doc_id", "repeat('word ', 20000) AS text"
    )
    original_limit = spark.conf.get(limit_key)

    with pytest.raises(InterruptedError):
        corpus_pipeline.pack_sequences(
            spark, docs_df.withMetadata("text", {"unit": "page"}), ""
        )

    assert (
        sum(size.rows for size in sizes) == 200
        and max(size.bytes for size in sizes) < 4 << 20
    )
    assert spark.conf.get(limit_key) == original_limit
