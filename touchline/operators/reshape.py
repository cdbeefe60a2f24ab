"""Reshape DataFrames between wide and long formats."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.sql_text import quoted, text_literal


def posexplode_columns(
    df: DataFrame,
    id_columns: Sequence[str],
    columns: Sequence[str],
    kind: str = "double",
) -> DataFrame:
    """Explode ``columns`` into rows, with the column index in ``_place`` and its value in ``_value``.

    Nulls are preserved. Exploding one array generates far less code than ``DataFrame.unpivot``,
    which creates a projection per column. The array is built in a separate step because Spark skips
    codegen for a generator with many input columns. Indices are cheaper to group by than names.
    """
    values_sql = ", ".join(f"CAST({quoted(column)} AS {kind})" for column in columns)
    quoted_ids = [quoted(column) for column in id_columns]
    # A non-outer explode would build each array a second time to check whether it is empty.
    explode_func = "posexplode_outer" if columns else "posexplode"
    arrays_df = df.selectExpr(*quoted_ids, f"array({values_sql}) AS _values")
    return arrays_df.selectExpr(
        *quoted_ids, f"{explode_func}(_values) AS (_place, _value)"
    )


def column_name_sql(columns: Sequence[str]) -> str:
    """Build SQL that looks up the source column name of a ``posexplode_columns`` row."""
    return f"array({', '.join(map(text_literal, columns))})[_place]"


def melt(
    df: DataFrame,
    id_columns: Sequence[str],
    columns: Sequence[str],
    var_name: str = "column_name",
    value_name: str = "value",
    kind: str = "double",
) -> DataFrame:
    """Unpivot ``columns`` into rows holding the column name and its value cast to ``kind``."""
    return posexplode_columns(df, id_columns, columns, kind).selectExpr(
        *map(quoted, id_columns),
        f"{column_name_sql(columns)} AS {quoted(var_name)}",
        f"_value AS {quoted(value_name)}",
    )


def spread(
    df: DataFrame,
    keys: Sequence[str],
    pivot_column: str,
    groups: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Pivot on ``pivot_column`` to one row per key, with ``<group>_<column>`` for each of ``groups``.

    The input must have at most one row per key and group.
    """
    return df.groupBy(*keys).agg(
        *(
            F.expr(
                f"max(IF({quoted(pivot_column)} = {text_literal(group)}, {quoted(column)}, NULL))"
                f" AS {quoted(f'{group}_{column}')}"
            )
            for group in groups
            for column in columns
        )
    )


def aggregate_to_rows(
    df: DataFrame, keys: Sequence[str], row_exprs: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Aggregate once and explode the results into multiple rows per key.

    Each entry in ``row_exprs`` maps the output columns to SQL aggregates or constants. Without
    keys, the rows are returned even for empty input.
    """
    structs_sql = ", ".join(
        "struct("
        + ", ".join(f"{sql} AS {quoted(name)}" for name, sql in row.items())
        + ")"
        for row in row_exprs
    )
    aggregated_df = df.groupBy(*keys).agg(F.expr(f"array({structs_sql}) AS _rows"))
    return aggregated_df.select(*keys, F.inline("_rows"))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``ValueError`` if ``df`` is missing any of ``columns``."""
    existing = set(df.columns)
    missing = [column for column in columns if column not in existing]
    if missing:
        raise ValueError(f"expected columns are absent: {', '.join(missing)}")


def drop_columns_strict(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns, raising ``ValueError`` if any are missing.

    ``DataFrame.drop`` ignores unknown names, so a renamed column would be silently retained.
    """
    require_columns(df, columns)
    return df.drop(*columns)
