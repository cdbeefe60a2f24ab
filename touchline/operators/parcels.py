"""Shuffle large numbers of narrow rows as compressed Arrow batches.

Shuffling and sorting such rows individually costs far more than processing them. Instead, each task
sends a few columnar batches to each target partition. These also compress better than rows do.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.functions.sql_text import format_identifiers
from touchline.operators.slicing import ROWS_PER_TASK
from touchline.shipping import ship_library

BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

BYTES_PER_CHUNK = 48 << 20
_MIN_ROWS_PER_TASK = 50_000
_TASK_COLUMN = "_task"


def map_by_keys(
    df: DataFrame,
    keys: Sequence[str],
    row_count: int,
    work: BatchTransform,
    schema: StructType,
) -> DataFrame:
    """Apply ``work`` like ``mapInArrow``, with all rows of a key in one partition, unsorted.

    The number of tasks is derived from the estimated ``row_count``.
    """
    ship_library(df.sparkSession)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = -(-row_count // (num_cores * ROWS_PER_TASK))
    num_tasks = max(min(tasks_per_core * num_cores, row_count // _MIN_ROWS_PER_TASK), 2)
    assigned_df = df.withColumn(
        _TASK_COLUMN, F.expr(f"pmod(hash({format_identifiers(keys)}), {num_tasks})")
    )
    serialized_df = assigned_df.mapInArrow(
        _serialize_by_task, "task int, parcel binary"
    )
    # For a small table, allow AQE to coalesce the two partitions.
    shuffled_df = (
        serialized_df.repartitionById(num_tasks, "task")
        if num_tasks > 2
        else serialized_df.repartition("task")
    )
    return shuffled_df.mapInArrow(partial(_deserialize_and_apply, work), schema)


def rebatch_by_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate batches into chunks of about ``BYTES_PER_CHUNK`` bytes."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.get_total_buffer_size()
        if buffered_bytes >= BYTES_PER_CHUNK:
            chunk = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield chunk
    if buffer:
        yield pa.concat_batches(buffer)


def argsort_rows(batch: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Return the indices that sort rows by scalar columns in Spark's order: nulls first, NaN last.

    The column ranks are combined into one integer key, which sorts much faster than multiple keys.
    """
    sort_key = np.zeros(len(batch), np.int64)
    key_range = 1
    for name in columns:
        encoded = batch[name].dictionary_encode()
        ranks = pc.rank(encoded.dictionary, tiebreaker="dense").cast(pa.int64())
        if key_range * (len(ranks) + 1) >= 2**63:
            sort_key = np.unique(sort_key, return_inverse=True)[1]
            key_range = len(batch)
        sort_key = (
            sort_key * (len(ranks) + 1)
            + ranks.take(encoded.indices).fill_null(0).to_numpy()
        )
        key_range *= len(ranks) + 1
    return np.argsort(sort_key, kind="stable")


def _serialize_by_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for chunk in rebatch_by_size(batches):
        row_task_ids = chunk[_TASK_COLUMN].to_numpy()
        row_counts = np.bincount(row_task_ids)
        sort_indices = np.argsort(
            row_task_ids.astype(np.min_scalar_type(len(row_counts))), kind="stable"
        )
        sorted_batch = chunk.drop_columns(_TASK_COLUMN).take(sort_indices)
        task_ids = np.flatnonzero(row_counts)
        payloads = []
        for row_count, end in zip(
            row_counts[task_ids], np.cumsum(row_counts)[task_ids]
        ):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(
                sink, sorted_batch.schema, options=options
            ) as writer:
                writer.write_batch(sorted_batch.slice(end - row_count, row_count))
            payloads.append(sink.getvalue().to_pybytes())
        yield pa.record_batch({"task": task_ids.astype(np.int32), "parcel": payloads})


def _deserialize_and_apply(
    work: BatchTransform, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    payloads = (payload.as_py() for batch in batches for payload in batch["parcel"])
    return work(
        pa.ipc.open_stream(payload, options=options).read_next_batch()
        for payload in payloads
    )
