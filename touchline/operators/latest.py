"""Select the latest rows or values per key.

Each task reduces its rows before the shuffle, so a hot key shuffles at most a few rows per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.sql_text import format_identifiers, quoted


def latest_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the latest row per key by ``order``, preserving its nulls. Supports streaming input."""
    value_columns = [column for column in df.columns if column not in keys]
    latest = F.expr(
        f"max_by(struct({format_identifiers(value_columns)}), struct({format_identifiers(order)})) AS _latest"
    )
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*")


def last_non_null(column: str, order: Sequence[str]) -> Column:
    """Return an aggregate for the last non-null value of ``column`` by ``order``."""
    name = quoted(column)
    struct_sql = f"struct({format_identifiers(order)}, {name} AS _value)"
    return F.expr(f"max(IF({name} IS NOT NULL, {struct_sql}, NULL))._value AS {name}")


def last_n_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int
) -> DataFrame:
    """Return the last ``n`` rows per key by ``order``."""
    return top_n_rows(df, keys, [F.desc(column) for column in order], n, "_place").drop(
        "_place"
    )


def top_n_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order``, numbered from 1 in ``rank_column``.

    Spark recognises the filter on the row number and applies the limit before the shuffle.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_column, F.row_number().over(window)).filter(
        F.col(rank_column) <= n
    )
