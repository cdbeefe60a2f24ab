"""CSV readers and writers that preserve quotes, line breaks and surrounding whitespace."""

from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegralType, MapType, StructField, StructType

from touchline.functions.sql_text import quoted, text_literal
from touchline.operators.lookup import materialize_lookup
from touchline.operators.windows import running_total
from touchline.sources.storage import exists, materialize, materialize_columns

# RFC 4180 quoting. An explicit line separator preserves carriage returns inside values.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}
AUTO_LINE_SEP_OPTIONS = {
    option: value for option, value in CSV_OPTIONS.items() if option != "lineSep"
}
RECORD_NO = "_record_no"

# Multiline CSV files are not splittable (one task reads each), so limit the file size.
BYTES_PER_FILE = 128 << 20
_BYTES_PER_NUMBER = 10
_SAMPLE_ROWS = 10_000


def csv_path(folder: str, name: str) -> str:
    """Return the path of the CSV dataset ``name`` in ``folder``."""
    return f"{folder}/{name}"


def serialize_nested_columns(df: DataFrame) -> DataFrame:
    """Serialize array, map and struct columns to JSON, since CSV does not support them."""
    nested_columns = (
        f.name
        for f in df.schema
        if isinstance(f.dataType, ArrayType | MapType | StructType)
    )
    return df.withColumns({name: F.to_json(quoted(name)) for name in nested_columns})


def write_csv(df: DataFrame, folder: str, name: str, **options: str) -> None:
    """Write ``df`` as CSV files with headers under ``folder/name``, overwriting existing data."""
    writer = df.write.options(
        **CSV_OPTIONS | options, maxRecordsPerFile=_estimate_rows_per_file(df)
    )
    writer.csv(csv_path(folder, name), mode="overwrite")


def _estimate_rows_per_file(df: DataFrame) -> int:
    """Estimate how many rows fit in ``BYTES_PER_FILE`` from the string sizes of the first rows."""
    string_columns = [quoted(name) for name, dtype in df.dtypes if dtype == "string"]
    row_bytes = _BYTES_PER_NUMBER * len(df.columns)
    if string_columns:
        sizes = df.selectExpr(
            f"octet_length(concat_ws('', {', '.join(string_columns)})) AS size"
        )
        row_bytes += fmean(size for (size,) in sizes.take(_SAMPLE_ROWS) or [(0,)])
    return int(BYTES_PER_FILE / row_bytes) + 1


def read_csv(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: StructType | None = None,
    **options: str,
) -> DataFrame:
    """Read a CSV dataset. Without a schema, types are inferred in an extra pass over all rows.

    With a schema, a mismatched header or a value that cannot be parsed as its type fails
    the first action that reads it.
    """
    strict_options = {"multiLine": True, "enforceSchema": False, "mode": "FAILFAST"}
    reader = spark.read.options(**CSV_OPTIONS | strict_options | options)
    return reader.csv(
        _require_csv_path(spark, folder, name),
        schema=schema,
        inferSchema=schema is None,
    )


def _require_csv_path(spark: SparkSession, folder: str, name: str) -> str:
    for path in (csv_path(folder, name), csv_path(folder, f"{name}.csv")):
        if exists(spark, path):
            return path
    raise FileNotFoundError(f"the CSV data set {name} is missing from {folder}")


def build_strict_cast_sql(header: str, field: StructField, data_set: str) -> str:
    """Build SQL that casts the string column ``header`` to ``field`` and raises on invalid values.

    Integers may be formatted like ``7.0``, as some tools do for columns that contain nulls.
    """
    source_column = cast_input = quoted(header)
    if isinstance(field.dataType, IntegralType):
        cast_input = f"IF(endswith({source_column}, '.0'), left({source_column}, length({source_column}) - 2), {source_column})"
    error_sql = f"raise_error(concat({text_literal(f'{data_set}.{field.name} cannot hold ')}, {source_column}))"
    cast_sql = f"coalesce(try_cast({cast_input} AS {field.dataType.simpleString()}), {error_sql})"
    return f"IF({source_column} IS NULL, NULL, {cast_sql}) AS {quoted(field.name)}"


def read_header(spark: SparkSession, folder: str, name: str) -> list[str]:
    """Return the column names of a CSV dataset."""
    return (
        spark.read.options(**AUTO_LINE_SEP_OPTIONS)
        .csv(_require_csv_path(spark, folder, name))
        .columns
    )


def read_by_header(
    spark: SparkSession, folder: str, name: str, schema: StructType, *further: str
) -> DataFrame:
    """Read the columns of ``schema`` by header name, plus the SQL expressions in ``further``.

    Each record must be on a single line, so that large files can be split across tasks.
    """
    reader = spark.read.options(
        **AUTO_LINE_SEP_OPTIONS, enforceSchema=False, mode="FAILFAST"
    )
    cast_exprs = (build_strict_cast_sql(field.name, field, name) for field in schema)
    return reader.csv(_require_csv_path(spark, folder, name)).selectExpr(
        *cast_exprs, *further
    )


def read_with_record_numbers(
    spark: SparkSession, folder: str, name: str, schema: StructType
) -> tuple[DataFrame, int]:
    """Like ``read_by_header``, but add a 1-based ``RECORD_NO`` across files, in file name order.

    Records get consecutive IDs within each file split, and a running total of the split sizes
    gives the offsets that make the numbering global. Also returns the record count.
    """
    split_expr = "struct(_metadata.file_name, _metadata.file_block_start) AS _piece"
    records = materialize_columns(
        read_by_header(
            spark,
            folder,
            name,
            schema,
            split_expr,
            "monotonically_increasing_id() AS _tick",
        )
    )
    split_stats = records.groupBy("_piece").agg(
        F.count("*").alias("size"), F.max("_tick").alias("last")
    )
    split_stats = materialize(split_stats.withColumn("data_set", F.lit(name)))
    cumulative_counts = running_total(
        split_stats, ["data_set"], ["_piece"], "size", "end"
    )
    offsets = materialize_lookup(
        cumulative_counts.selectExpr("_piece", "end - last AS _shift"), cells_per_row=16
    )
    numbered = records.join(offsets, "_piece").withColumn(
        RECORD_NO, F.expr("_tick + _shift")
    )
    return numbered.drop("_piece", "_tick", "_shift"), records.count()
