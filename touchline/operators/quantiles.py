"""Exact and approximate quantiles that never collect a group's values in a single task.

Spark's ``percentile`` holds every distinct value of a group in the memory of one task. Instead,
exact quantiles count values with a regular aggregation, then use a running total of the counts to
find the values at the target ranks.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.sql_text import double_literal, quoted, text_literal
from touchline.operators.parcels import rebatch_by_size
from touchline.operators.reshape import (
    aggregate_to_rows,
    column_name_sql,
    posexplode_columns,
    union_all,
)
from touchline.operators.windows import running_total
from touchline.session import ROW_LIMITED_ARROW_SETTINGS, with_session_settings
from touchline.shipping import ship_library
from touchline.sources.storage import materialize

# At this accuracy, a sketch's rank error is at most 1/10,000 of the row count.
SKETCH_ACCURACY = 10_000
# Relative rank error allowed for the bounds of a bracket around the median.
BRACKET_ERROR = 0.002
# Adding a value to a sketch costs far more than sorting it, so only every nth sorted value is used.
DOWNSAMPLE_FACTOR = 32
# Candidate bracket widths on either side of the median, as fractions of the row count.
_BRACKET_HALF_WIDTHS = (0.004, 0.008, 0.032, 0.128)


def quantiles_from_counts(
    counts_df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute exact quantiles per key from one row per key and ``value`` with its ``occurrences``.

    Quantile q lies at position ``q * (n - 1)`` of the n sorted values, interpolated linearly. The
    result has ``value_count`` and one column per entry of ``quantiles``. Keys may be null. To
    retain a key that has no values, include a null value with zero occurrences.
    """
    group_keys = list(keys) or ["_all"]
    counts_df = counts_df.withColumn("_all", F.lit(0))
    counts_df = materialize(counts_df.select(*group_keys, "value", "occurrences"))
    cumulative_df = running_total(
        counts_df, group_keys, ["value"], "occurrences", "_reached", "value_count"
    )

    def build_quantile_sql(q: float) -> str:
        position = f"({double_literal(q)} * (value_count - 1))"
        lower = f"min(IF(_reached > floor({position}), value, NULL))"
        upper = f"min(IF(_reached > ceil({position}), value, NULL))"
        weight = f"({position} - floor({position}))"
        return f"IF({lower} = {upper}, {lower}, {lower} * (1 - {weight}) + {upper} * {weight})"

    return (
        cumulative_df.groupBy(*group_keys, "value_count")
        .agg(
            *(
                F.expr(f"{build_quantile_sql(q)} AS {quoted(name)}")
                for name, q in quantiles.items()
            )
        )
        .select(*keys, "value_count", *quantiles)
    )


def exact_medians(
    df: DataFrame, keys_by_column: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute exact medians of multiple columns, both overall and per group.

    ``keys_by_column`` maps a column to its grouping keys, if any. The result has one row per group
    and ``column_name`` with ``value_count`` and ``median``. ``is_overall`` marks the rows that cover
    the whole table; keys that do not apply to a row are null. Null values are ignored.
    """
    columns_by_grouping: dict[tuple[str, ...], list[str]] = {}
    for column, grouping in keys_by_column.items():
        columns_by_grouping.setdefault(tuple(grouping), []).append(column)

    count_dfs = []
    for grouping, names in columns_by_grouping.items():
        values_df = df if grouping else _clamp_to_median_bracket(df, names)
        grouped = posexplode_columns(values_df, grouping, names).groupBy(
            *grouping, "_place", "_value"
        )
        select_exprs = (
            f"{column_name_sql(names)} AS column_name",
            "_value AS value",
            "occurrences",
        )
        counts_df = grouped.agg(F.count("_value").alias("occurrences"))
        counts_df = counts_df.selectExpr(*map(quoted, grouping), *select_exprs)
        if grouping:
            count_dfs.append(counts_df.withColumn("is_overall", F.lit(False)))
            counts_df = counts_df.groupBy("column_name", "value")
            counts_df = counts_df.agg(F.sum("occurrences").alias("occurrences"))
        count_dfs.append(counts_df.withColumn("is_overall", F.lit(True)))

    keys = dict.fromkeys(key for grouping in columns_by_grouping for key in grouping)
    return quantiles_from_counts(
        union_all(count_dfs), [*keys, "is_overall", "column_name"], {"median": 0.5}
    )


def _downsample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield every ``DOWNSAMPLE_FACTOR``-th sorted value and one null marker per chunk and column."""
    for chunk in rebatch_by_size(batches):
        for column_index, column in enumerate(chunk.columns):
            sample = np.sort(column.drop_null().to_numpy())[
                DOWNSAMPLE_FACTOR - 1 :: DOWNSAMPLE_FACTOR
            ]
            values = pa.concat_arrays([pa.array(sample), pa.nulls(1, pa.float64())])
            yield pa.record_batch(
                {"place": np.full(len(values), column_index, np.int32), "value": values}
            )


def median_brackets(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[float, float]]:
    """Return bounds guaranteed to enclose the middle values of each column with enough data.

    Downsampling a sorted chunk shifts any rank by less than one sampled value, so the number of
    chunks bounds the error added to the sketch's own. Each column gets the narrowest bracket that
    covers both errors.
    """
    ship_library(df.sparkSession)
    numeric_df = df.selectExpr(
        *(f"double({quoted(c)}) AS column_{i}" for i, c in enumerate(columns))
    )
    sampled_df = with_session_settings(
        numeric_df, ROW_LIMITED_ARROW_SETTINGS
    ).mapInArrow(_downsample_batches, "place int, value double")
    quantiles = [
        0.5 + sign * half_width
        for half_width in _BRACKET_HALF_WIDTHS
        for sign in (-1, 1)
    ]
    sketch = F.approx_percentile("value", quantiles, round(1 / BRACKET_ERROR))
    bounds_df = sampled_df.groupBy("place").agg(F.count("*"), F.count("value"), sketch)
    brackets = {}
    for column_index, row_count, sample_count, bounds in bounds_df.collect():
        chunk_count = row_count - sample_count
        for half_width, bracket in zip(_BRACKET_HALF_WIDTHS, batched(bounds or (), 2)):
            if (half_width - BRACKET_ERROR) * sample_count > chunk_count + 2:
                brackets.setdefault(columns[column_index], bracket)
    return brackets


def _clamp_to_median_bracket(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Clamp each column to approximate bounds guaranteed to enclose its middle values.

    This preserves the exact median, while only the few values inside the bracket remain distinct.
    """
    brackets = median_brackets(df, columns)

    def clamp_column(name: str) -> Column:
        value, (low, high) = quoted(name), map(double_literal, brackets[name])
        return F.expr(
            f"IF({value} < {low}, {low}, IF({value} > {high}, {high}, {value}))"
        )

    return df.withColumns({name: clamp_column(name) for name in brackets})


def approx_medians(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute ``value_count`` and approximate ``median`` per key and ``column_name`` in one pass."""
    row_exprs = (
        {
            "column_name": text_literal(column),
            "value_count": f"count({quoted(column)})",
            "median": f"approx_percentile(double({quoted(column)}), 0.5, {SKETCH_ACCURACY})",
        }
        for column in columns
    )
    return aggregate_to_rows(df, keys, row_exprs)
