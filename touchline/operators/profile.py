"""Table profiling: null counts, column statistics and head/tail previews."""

from collections.abc import Iterator, Mapping
from itertools import starmap

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from touchline.functions.sql_text import quoted, text_literal
from touchline.operators.reshape import aggregate_to_rows, union_all
from touchline.sources.reports import create_report_df
from touchline.sources.storage import materialize_columns

# Maps each profiling category to its Spark types and the common type they are cast to.
_TYPE_CATEGORIES = {
    "whole": (IntegralType, "bigint"),
    "fraction": (FractionalType, "double"),
    "text": (StringType, "string"),
    "time": (DateType | TimestampNTZType | TimestampType, "timestamp_ntz"),
    "other": (object, "string"),
}
# Approximate bytes of values each task deduplicates, and the overhead per value beyond its text.
VALUE_BYTES_PER_TASK = 64 << 20
_BYTES_PER_VALUE = 128
_BYTES_PER_CHUNK = 32 << 20


def null_profile(df: DataFrame, subsets: Mapping[str, str] | None = None) -> DataFrame:
    """Compute ``row_count``, ``null_count`` and ``null_rank`` per ``column_name``.

    Rank 1 has the most nulls; ties are broken by name. ``subsets`` maps a name to a SQL predicate
    and adds ``<name>_rows`` and ``<name>_null_count`` for the matching rows.
    """

    def build_stat_exprs(column: str) -> dict[str, str]:
        exprs = {
            "column_name": text_literal(column),
            "row_count": "count(*)",
            "null_count": f"count(*) - count({quoted(column)})",
        }
        for name, condition in (subsets or {}).items():
            exprs[f"{name}_rows"] = f"count_if({condition})"
            exprs[f"{name}_null_count"] = (
                f"count_if({quoted(column)} IS NULL AND ({condition}))"
            )
        return exprs

    counts_df = aggregate_to_rows(df, [], map(build_stat_exprs, df.columns))
    sorted_stats_sql = (
        "sort_array(collect_list(struct(-null_count, struct(*) AS figures)))"
    )
    return (
        counts_df.selectExpr(f"{sorted_stats_sql} AS _columns")
        .select(F.posexplode("_columns"))
        .selectExpr("col.figures.*", "pos + 1 AS null_rank")
    )


def fill_profile(df: DataFrame) -> DataFrame:
    """Compute ``column_no``, ``row_count``, ``filled_count`` and ``text_chars`` per ``column_name``.

    A value counts as filled if it is neither null nor an empty string. ``text_chars`` is the total
    length of a string column and null for other types.
    """

    def build_stat_exprs(column_no: int, field: StructField) -> dict[str, str]:
        name = quoted(field.name)
        is_string = isinstance(field.dataType, StringType)
        return {
            "column_name": text_literal(field.name),
            "column_no": str(column_no),
            "row_count": "count(*)",
            "filled_count": (
                f"count_if({name} <> '')" if is_string else f"count({name})"
            ),
            "text_chars": (
                f"coalesce(sum(length({name})), 0)" if is_string else "bigint(NULL)"
            ),
        }

    return aggregate_to_rows(
        df, [], (build_stat_exprs(i, field) for i, field in enumerate(df.schema, 1))
    )


def _partial_value_counts(table: DataFrame, counts_empty_text: bool) -> DataFrame:
    """Count ``rows`` per ``column_no`` and value within each chunk.

    Each value is stored in the column for its type category.
    """
    categories = [
        next(
            category
            for category, (types, _) in _TYPE_CATEGORIES.items()
            if isinstance(field.dataType, types)
        )
        for field in table.schema
    ]
    value_fields_ddl = ", ".join(
        f"{category} {sql_type}" for category, (_, sql_type) in _TYPE_CATEGORIES.items()
    )
    schema = StructType.fromDDL(f"column_no int, {value_fields_ddl}, rows bigint")
    arrow_schema = to_arrow_schema(schema)

    def build_cast_sql(index: int, name: str) -> str:
        value, category = quoted(name), categories[index]
        if category == "text" and not counts_empty_text:
            value = f"nullif({value}, '')"
        return f"CAST({value} AS {_TYPE_CATEGORIES[category][1]}) AS column_{index}"

    def count_chunk_values(chunk: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for column_no, (category, column) in enumerate(
            zip(categories, pa.Table.from_batches(chunk).columns), 1
        ):
            values, counts = column.value_counts().flatten()
            arrays = {
                field.name: pa.nulls(len(counts), field.type) for field in arrow_schema
            }
            arrays |= {
                "column_no": pa.repeat(column_no, len(counts)),
                category: values,
                "rows": counts,
            }
            yield pa.record_batch(arrays).cast(arrow_schema)

    def count_partition_values(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            if (buffered_bytes := buffered_bytes + batch.nbytes) >= _BYTES_PER_CHUNK:
                yield from count_chunk_values(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield from count_chunk_values(buffer)

    return table.selectExpr(
        *starmap(build_cast_sql, enumerate(table.columns))
    ).mapInArrow(count_partition_values, schema)


def count_distinct_values(
    tables: Mapping[str, DataFrame], counts_empty_text: bool = True
) -> DataFrame:
    """Return each distinct value per ``table_name`` and ``column_no``, with its count in ``rows``.

    The partition count is based on the in-memory size of the values. AQE would use their
    compressed size, which is many times smaller for IDs.
    """
    partial_counts_df = materialize_columns(
        union_all(
            _partial_value_counts(table, counts_empty_text).withColumn(
                "table_name", F.lit(name)
            )
            for name, table in tables.items()
        )
    )
    estimated_bytes = F.expr(
        f"sum({_BYTES_PER_VALUE} + octet_length(coalesce(text, other, '')))"
    )
    min_partitions = (
        partial_counts_df.agg(estimated_bytes).first()[0] or 0
    ) // VALUE_BYTES_PER_TASK + 1
    num_partitions = max(
        min_partitions, partial_counts_df.sparkSession.sparkContext.defaultParallelism
    )
    keys = ["table_name", "column_no", *_TYPE_CATEGORIES]
    return (
        partial_counts_df.repartition(num_partitions, *keys)
        .groupBy(*keys)
        .agg(F.sum("rows").alias("rows"))
    )


def value_profile(
    spark: SparkSession, tables: Mapping[str, DataFrame], counts_empty_text: bool = True
) -> DataFrame:
    """Compute statistics for detecting data changes, one row per ``table_name`` and ``column_name``.

    These are ``row_count``, ``value_count`` and the exact ``distinct_count``, plus, where they
    apply to the ``column_type``: ``min_whole``, ``max_whole``, ``value_sum``, ``text_chars``,
    ``max_text`` and ``last_time``. Each table is scanned once, and value counts are pre-aggregated
    before the shuffle.
    """
    # A zero-count metadata row supplies each column's name, even for an empty table.
    metadata_df = create_report_df(
        spark,
        (
            (name, *c, i, 0)
            for name, table in tables.items()
            for i, c in enumerate(table.dtypes, 1)
        ),
        "table_name string, column_name string, column_type string, column_no int, rows bigint",
    ).withColumns(
        {
            category: F.lit(None).cast(sql_type)
            for category, (_, sql_type) in _TYPE_CATEGORIES.items()
        }
    )
    has_value = " OR ".join(f"{category} IS NOT NULL" for category in _TYPE_CATEGORIES)
    stat_exprs = (
        "max(column_name) AS column_name",
        "max(column_type) AS column_type",
        "sum(rows) AS row_count",
        f"sum(IF({has_value}, rows, 0)) AS value_count",
        f"count_if({has_value}) AS distinct_count",
        "min(whole) AS min_whole",
        "max(whole) AS max_whole",
        "sum(rows * nvl(double(whole), fraction)) AS value_sum",
        "sum(rows * length(text)) AS text_chars",
        "max(text) AS max_text",
        "max(time) AS last_time",
    )
    values_df = (
        union_all([metadata_df, count_distinct_values(tables, counts_empty_text)])
        if tables
        else metadata_df
    )
    return values_df.groupBy("table_name", "column_no").agg(*map(F.expr, stat_exprs))


def preview(df: DataFrame, key: str, n: int) -> DataFrame:
    """Return the table's dimensions and its first and last ``n`` rows by a unique integer key.

    The keys are selected by scanning only the key column. Full rows are then fetched with a
    pushed-down filter, so most of a wide table is never decoded.
    """
    keys_by_edge = {
        edge: sorted(value for (value,) in df.select(key).orderBy(order).take(n))
        for edge, order in (("head", F.asc(key)), ("tail", F.desc(key)))
    }
    row_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    preview_df = df.where(
        F.col(key).isin([*keys_by_edge["head"], *keys_by_edge["tail"]])
    )
    json_by_key = dict(preview_df.select(key, row_json).collect())
    shape = (df.count(), len(df.columns))
    rows = (
        (edge, row_no, value, *shape, json_by_key[value])
        for edge, values in keys_by_edge.items()
        for row_no, value in enumerate(values, 1)
    )
    schema = f"""edge string, row_no int, {quoted(key)} bigint, row_count bigint, column_count int,
                 row_json string"""
    return create_report_df(df.sparkSession, rows, schema)
