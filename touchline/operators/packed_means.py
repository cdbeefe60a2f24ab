"""Compute means over many small groups, optionally packing columns for the shuffle."""

from collections.abc import Collection, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from touchline.functions.sql_text import quoted, text_literal
from touchline.operators.compact import UNPACKED_COLUMN, Packing
from touchline.operators.parcels import rebatch_by_size, map_by_keys

_GROUP_COLUMN = "_group"


def pivot_means(
    df: DataFrame,
    key: str,
    pivot_column: str,
    groups: Sequence[str],
    columns: Sequence[str],
    packable_columns: Collection[str],
    row_count: int,
) -> DataFrame:
    """Return one row per ``key`` with ``<group>_avg_<column>`` for each group, ignoring nulls.

    Every value of ``pivot_column`` must be in ``groups``. ``packable_columns`` are shuffled in
    packed form, and ``row_count`` is an estimate of the input size. Each task keeps only running
    totals for its keys, so a key may have any number of rows.
    """
    packing = Packing.of(df, packable_columns)
    plain_columns = [name for name in columns if name not in packing.columns]
    when_clauses = " ".join(
        f"WHEN {text_literal(group)} THEN {i}S" for i, group in enumerate(groups)
    )
    select_exprs = [
        quoted(key),
        f"CASE {quoted(pivot_column)} {when_clauses} END AS {_GROUP_COLUMN}",
    ]
    select_exprs += [f"double({name}) AS {name}" for name in map(quoted, plain_columns)]
    if packing.columns:
        # Spark's Arrow writer takes quadratic time on consecutive null arrays, but not on empty ones.
        select_exprs += [
            *packing.words,
            f"coalesce({UNPACKED_COLUMN}, array()) AS {UNPACKED_COLUMN}",
        ]
        df = packing.with_carriers(df)
    mean_fields = (
        StructField(f"{group}_avg_{c}", DoubleType())
        for group in groups
        for c in columns
    )
    schema = StructType([df.schema[key], *mean_fields])
    compute_means = partial(_compute_group_means, key, groups, columns, packing)
    return map_by_keys(
        df.selectExpr(*select_exprs), [key], row_count, compute_means, schema
    )


def _compute_group_means(
    key: str,
    groups: Sequence[str],
    columns: Sequence[str],
    packing: Packing,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    seen_keys = []
    totals = dict.fromkeys(columns, np.zeros((2, 0)))
    for chunk in rebatch_by_size(batches):
        # Keys are encoded in order of appearance, so keys from earlier chunks keep their indices.
        encoded = pa.concat_arrays([*seen_keys, chunk[key]]).dictionary_encode(
            null_encoding="encode"
        )
        seen_keys, num_bins = [encoded.dictionary], len(encoded.dictionary) * len(
            groups
        )
        bin_indices = encoded.indices[-len(chunk) :].to_numpy().astype(np.intp) * len(
            groups
        )
        bin_indices += chunk[_GROUP_COLUMN].to_numpy()
        for name, weight_arrays in zip(
            columns, _values_and_counts(chunk, columns, packing)
        ):
            new_totals = np.array(
                [
                    np.bincount(bin_indices, weights, num_bins)
                    for weights in weight_arrays
                ]
            )
            new_totals[:, : totals[name].shape[1]] += totals[name]
            totals[name] = new_totals
    for keys in seen_keys:
        means = {
            f"{group}_avg_{name}": pa.array(
                sums / np.maximum(counts, 1), mask=counts == 0
            )
            for group_index, group in enumerate(groups)
            for name in columns
            for sums, counts in [totals[name][:, group_index :: len(groups)]]
        }
        yield pa.record_batch({key: keys, **means})


def _values_and_counts(
    batch: pa.RecordBatch, columns: Sequence[str], packing: Packing
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each column's values, with nulls replaced by 0, and its validity mask."""
    if packing.columns:
        words = [
            batch[name].fill_null(0).to_numpy().astype("<i8") for name in packing.words
        ]
        codes = [
            byte
            for word in words
            for byte in word.view(np.uint8).reshape(len(batch), -1).T
        ]
        unpacked_rows = np.flatnonzero(
            batch[UNPACKED_COLUMN].value_lengths().to_numpy()
        )
        flat_arrays = _fill_nulls_with_mask(batch[UNPACKED_COLUMN].flatten())
        unpacked_values, has_unpacked = (
            array.reshape(-1, len(packing.columns)) for array in flat_arrays
        )
    for name in columns:
        if name not in packing.columns:
            yield _fill_nulls_with_mask(batch[name])
            continue
        column_index = packing.columns.index(name)
        values = codes[column_index].astype(float)
        is_valid = values > 0
        use_unpacked = has_unpacked[:, column_index] & ~is_valid[unpacked_rows]
        values[unpacked_rows[use_unpacked]], is_valid[unpacked_rows[use_unpacked]] = (
            unpacked_values[use_unpacked, column_index],
            True,
        )
        yield values, is_valid


def _fill_nulls_with_mask(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return values.fill_null(0).to_numpy(), values.is_valid().to_numpy(
        zero_copy_only=False
    )
