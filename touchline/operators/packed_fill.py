"""Forward-fill packed rows without unpacking them.

A window would need a column for every packed byte, and would update each of them for every row.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.compact import UNPACKED_COLUMN, Packing
from touchline.operators.parcels import argsort_rows, map_by_keys


def forward_fill_packed(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    plain_columns: Sequence[str],
    packing: Packing,
    row_count: int,
) -> DataFrame:
    """Forward-fill nulls in ``plain_columns`` and the packed columns; ``row_count`` is an estimate.

    Each task sorts its partition in memory, so hot keys must already be split into slices.
    """
    batch_size = int(
        df.sparkSession.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    )

    def fill_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _forward_fill_batches(
            keys,
            plain_columns,
            packing,
            _sort_batches(batches, [*keys, *order], batch_size),
        )

    # Spark's Arrow writer takes quadratic time on consecutive null arrays, but not on empty ones.
    df = df.withColumn(UNPACKED_COLUMN, F.coalesce(UNPACKED_COLUMN, F.array()))
    filled_df = map_by_keys(df, keys, row_count, fill_partition, df.schema)
    return filled_df.withColumn(
        UNPACKED_COLUMN, F.when(F.size(UNPACKED_COLUMN) > 0, F.col(UNPACKED_COLUMN))
    )


def _sort_batches(
    batches: Iterator[pa.RecordBatch], columns: Sequence[str], batch_size: int
) -> Iterator[pa.RecordBatch]:
    if rows := list(batches):
        rows = pa.concat_batches(rows)
        sort_indices = argsort_rows(rows, columns)
        step = batch_size if batch_size > 0 else len(rows)
        for start in range(0, len(rows), step):
            yield rows.take(sort_indices[start : start + step])


def _forward_fill_batches(
    keys: Sequence[str],
    plain_columns: Sequence[str],
    packing: Packing,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Forward-fill sorted batches within each key.

    Only the last row carries over to the next batch, so a key may have any number of rows.
    """
    carryover = []
    for batch in filter(len, batches):
        names = batch.schema.names
        arrays = {
            name: pa.concat_arrays([b[name] for b in (*carryover, batch)])
            for name in names
        }
        is_group_start = np.any(
            [_differs_from_previous(arrays[key]) for key in keys], axis=0
        )
        for name in plain_columns:
            arrays[name] = arrays[name].take(
                _last_true_index(is_group_start | _is_not_null(arrays[name]))
            )
        arrays |= _fill_packed_columns(arrays, is_group_start, packing)
        filled = pa.record_batch(list(arrays.values()), schema=batch.schema).slice(
            len(carryover)
        )
        yield filled
        carryover = [filled.slice(len(filled) - 1)]


def _is_not_null(values: pa.Array) -> np.ndarray:
    return values.is_valid().to_numpy(zero_copy_only=False)


def _differs_from_previous(values: pa.Array) -> np.ndarray:
    codes = values.dictionary_encode(null_encoding="encode").indices.to_numpy()
    return np.diff(codes, prepend=-1) != 0


def _last_true_index(mask: np.ndarray) -> np.ndarray:
    """Return the index of the last true entry at or before each row, per column for a 2D mask."""
    return np.maximum.accumulate((mask.T * np.arange(len(mask))).T)


def _fill_packed_columns(
    arrays: Mapping[str, pa.Array], is_group_start: np.ndarray, packing: Packing
) -> dict[str, pa.Array]:
    """Forward-fill the packed columns.

    Only rows that start a group or contain a value are merged; the rest copy the last merged row.
    """
    words = np.array(
        [arrays[name].fill_null(0).to_numpy() for name in packing.words], "<i8"
    )
    has_unpacked = arrays[UNPACKED_COLUMN].value_lengths().to_numpy() > 0
    unpacked_values = arrays[UNPACKED_COLUMN].flatten()
    needs_merge = is_group_start | has_unpacked | words.any(axis=0)
    width = len(packing.columns)
    codes = np.ascontiguousarray(words.T[needs_merge]).view(np.uint8)
    has_unpacked = has_unpacked[needs_merge]

    is_fill_source = (codes > 0) | is_group_start[needs_merge, None]
    is_fill_source[has_unpacked, :width] |= _is_not_null(unpacked_values).reshape(
        -1, width
    )
    source_rows = np.ascontiguousarray(_last_true_index(is_fill_source))
    filled_words = codes.take(
        source_rows * codes.shape[1] + np.arange(codes.shape[1])
    ).view("<i8")

    from_unpacked = has_unpacked[source_rows[:, :width]]
    needs_unpacked = from_unpacked.any(axis=1)
    value_indices = (np.cumsum(has_unpacked) - has_unpacked)[
        source_rows[needs_unpacked, :width]
    ] * width + range(width)
    filled_unpacked = pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(needs_unpacked) * width), pa.int32()),
        unpacked_values.take(
            pa.array(value_indices.ravel(), mask=~from_unpacked[needs_unpacked].ravel())
        ),
        type=arrays[UNPACKED_COLUMN].type,
    )
    last_merged_indices = np.cumsum(needs_merge) - 1
    columns = (*map(pa.array, filled_words.T), filled_unpacked)
    return {
        name: column.take(last_merged_indices)
        for name, column in zip(packing.carriers, columns)
    }
