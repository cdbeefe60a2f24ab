"""Assign values to bins defined by sorted edges."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.sql_text import double_literal, quoted


def bin_number(value_col: str, edges: Sequence[float]) -> Column:
    """Return the 1-based bin of ``value_col`` for a short list of edges. Bins are right-closed."""
    comparisons = (
        f"int({quoted(value_col)} > {double_literal(edge)})" for edge in edges
    )
    return F.expr(" + ".join(["1", *comparisons]))


def with_bin_index(
    df: DataFrame, value_col: str, edges_col: str, max_edges: int, output_col: str
) -> DataFrame:
    """Add the count of elements in the sorted array ``edges_col`` that are at most ``value_col``.

    A null array is treated as empty. The binary search is unrolled into one projection per step, so
    it stays in generated code and never copies the array.
    """
    index = quoted(output_col)
    df = df.withColumn(output_col, F.lit(0))
    for bit in reversed(range(max_edges.bit_length())):
        step = 1 << bit
        edge = f"try_element_at({quoted(edges_col)}, {index} + {step})"
        df = df.withColumn(
            output_col,
            F.expr(f"{index} + IF({edge} <= {quoted(value_col)}, {step}, 0)"),
        )
    return df
