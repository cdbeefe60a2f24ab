"""Vectorised text processing in size-limited Arrow batches."""

import ctypes
import sys
from collections.abc import Callable, Hashable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.functions.sql_text import quoted
from touchline.session import with_session_settings
from touchline.shipping import ship_library

BATCH_BYTES = 1 << 20
ARROW_BATCH_BYTES = 3 * BATCH_BYTES

BatchFunction = Callable[..., Sequence[pa.Array | np.ndarray | list]]

_kept_by_worker: dict[Hashable, BatchFunction] = {}


def get_data_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by slicing ``data`` at ``offsets``, given in elements, not bytes."""
    byte_offsets = offsets if data.itemsize == 1 else offsets * data.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` integers starting at each ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def counts_to_segment_ids(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to a segment index for each element."""
    return np.repeat(np.arange(len(counts)), counts)


def iter_text_batches(
    texts: pa.Array, *other_columns: pa.Array
) -> Iterator[tuple[pa.Array, ...]]:
    """Yield aligned column slices of about ``BATCH_BYTES`` of whole texts; null texts become empty."""
    texts = texts.fill_null("")
    _, offsets = get_data_and_offsets(texts)
    boundaries = np.flatnonzero(
        np.diff(offsets[:-1] // BATCH_BYTES, prepend=-1, append=-1)
    )
    for start, end in zip(boundaries, boundaries[1:]):
        yield tuple(column[start:end] for column in (texts, *other_columns))
    # Workers are reused across tasks and would otherwise retain their peak memory allocation.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def limit_arrow_batch_size(docs_df: DataFrame) -> DataFrame:
    """Return the same rows with downstream Arrow batches limited to ``ARROW_BATCH_BYTES``.

    Spark's default batches can reach 64 MB, and several copies of each are held off-heap.
    """
    settings = {"spark.sql.execution.arrow.maxBytesPerBatch": str(ARROW_BATCH_BYTES)}
    aliased_columns = (
        F.col(quoted(f.name)).alias(f.name, metadata=f.metadata) for f in docs_df.schema
    )
    return with_session_settings(docs_df, settings).select(*aliased_columns)


def _release_freed_memory() -> None:
    """Return freed memory to the OS, since glibc otherwise retains it in a fragmented heap."""
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))


def _get_task_batch_function(
    create_batch_fn: Callable[[], BatchFunction], keep_as: Hashable | None
) -> BatchFunction:
    if keep_as in _kept_by_worker:
        return _kept_by_worker[keep_as]
    _kept_by_worker.clear()
    batch_fn = create_batch_fn()
    if keep_as is not None:
        _kept_by_worker[keep_as] = batch_fn
    _release_freed_memory()
    return batch_fn


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields as columns."""
    temp_col = unique_column_name(df, "_record")
    struct_df = df.withColumn(temp_col, struct_expr)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def with_batch_results(
    df: DataFrame,
    input_cols: Sequence[str | Column],
    schema: str,
    create_batch_fn: Callable[[], BatchFunction],
    keep_as: Hashable | None = None,
) -> DataFrame:
    """Add the columns in ``schema``, computed from batches of ``input_cols``.

    Each task calls ``create_batch_fn`` once. The resulting function receives slices from
    ``iter_text_batches``, sized by the first input, and returns one array per new column. The other
    columns of ``df`` never leave the JVM.

    ``keep_as`` is an optional cache key. A worker reuses the function across tasks with the same
    key, and evicts it when a task has a different key or no key.
    """
    ship_library(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(output_schema))

    @F.arrow_udf(output_schema)
    def batch_results(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = None
        for batch in batches:
            batch_fn = batch_fn or _get_task_batch_function(create_batch_fn, keep_as)
            for columns in iter_text_batches(*batch.flatten()):
                results = zip(batch_fn(*columns), fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in results]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
        _release_freed_memory()

    # Marked nondeterministic only to stop the optimiser from duplicating the UDF in a later filter.
    return with_struct_fields(
        df, batch_results.asNondeterministic()(F.struct(*input_cols))
    )
