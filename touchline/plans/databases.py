"""Export tables from a SQLite file or from a database in the session's catalog."""

import re
import uuid
from collections.abc import Collection, Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from touchline.concurrency import run_concurrently
from touchline.functions.sql_text import quoted, text_literal
from touchline.operators.profile import value_profile
from touchline.operators.reshape import union_all
from touchline.sources.csv_files import (
    TIMESTAMP_OPTIONS,
    serialize_nested_columns,
    read_csv,
    write_csv,
)
from touchline.sources.schemas import NUMBER_TYPE, SOURCE_TABLES
from touchline.sources.sqlite_file import SqliteFile
from touchline.sources.storage import new_output_path
from touchline.sources.tables import read_table, store_table, table_path

FORMATS = ("csv", "parquet")
CATALOG_TABLES = (*SOURCE_TABLES, "match_updates", "forecasts", "search_trials")


def _safe_file_name(table_name: str) -> str:
    """Escape a table name to prevent path traversal and keep Spark from treating it as hidden."""
    return re.sub("^_", "%5F", quote(table_name, safe="").replace(".", "%2E"))


def extract_database(
    spark: SparkSession,
    database_file: str,
    out_dir: str,
    exclude: Collection[str] = (),
    fractional: Collection[str] = (),
) -> DataFrame:
    """Write every table in a SQLite file as Parquet and CSV, and return a profile of each column.

    SQLite's internal tables are skipped, and the file is not modified. ``fractional`` lists
    columns, as ``table.column``, that are declared as integers but contain fractional values.
    """
    database = SqliteFile(spark, database_file)
    table_names = [name for name in database.tables if name not in exclude]

    def extract_table(name: str) -> DataFrame:
        fields = [
            (
                StructField(field.name, NUMBER_TYPE)
                if f"{name}.{field.name}" in fractional
                else field
            )
            for field in database.schema(name)
        ]
        stored = store_table(
            database.read(name, StructType(fields)), out_dir, _safe_file_name(name)
        )
        hex_columns = {
            c: F.hex(quoted(c)) for c, dtype in stored.dtypes if dtype == "binary"
        }
        write_csv(
            stored.withColumns(hex_columns), out_dir, f"{_safe_file_name(name)}.csv"
        )
        return stored

    profile = value_profile(
        spark,
        dict(zip(table_names, run_concurrently(spark, extract_table, table_names))),
    )
    return profile.selectExpr(
        *("table_name", "column_name", "column_no", "column_type", "row_count"),
        "row_count - value_count AS null_count",
        *("distinct_count", "min_whole", "max_whole"),
        "IF(column_type = 'double', value_sum, NULL) AS value_sum",
        *("text_chars", "max_text"),
    )


def store_in_catalog(
    spark: SparkSession,
    source_dir: str,
    database: str,
    location: str,
    table_names: Sequence[str] = CATALOG_TABLES,
) -> None:
    """Copy tables to ``location`` and register them in ``database``, overwriting existing ones.

    The tables can then be queried as ``database.name``. Works with any catalog the session uses.
    """
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {text_literal(location)}"
    )

    def save_table(name: str) -> None:
        writer = (
            read_table(spark, source_dir, name)
            .write.format("parquet")
            .mode("overwrite")
        )
        writer.saveAsTable(
            f"{quoted(database)}.{quoted(name)}", path=table_path(location, name)
        )

    run_concurrently(spark, save_table, table_names)


def export_database(
    spark: SparkSession,
    database: str,
    out_dir: str,
    file_format: str = "csv",
    exclude: Collection[str] = (),
) -> dict[str, DataFrame]:
    """Export every table in a catalog database and return the output, read back, by table name."""
    if file_format not in FORMATS:
        raise ValueError(
            f"the format must be one of {', '.join(FORMATS)}, not {file_format!r}"
        )
    if not spark.catalog.databaseExists(quoted(database)):
        raise ValueError(f"the catalog has no database {database}")
    permanent_tables = (
        t.name for t in spark.catalog.listTables(quoted(database)) if not t.isTemporary
    )
    table_names = [
        name for name in permanent_tables if name.lower() not in map(str.lower, exclude)
    ]

    def export_table(name: str) -> DataFrame:
        df = spark.table(f"{quoted(database)}.{quoted(name)}")
        if file_format == "parquet":
            return store_table(df, out_dir, _safe_file_name(name))
        serialized = serialize_nested_columns(df)
        csv_name = f"{_safe_file_name(name)}.csv"
        write_csv(serialized, out_dir, csv_name, **TIMESTAMP_OPTIONS)
        return read_csv(
            spark, out_dir, csv_name, serialized.schema, **TIMESTAMP_OPTIONS
        )

    return dict(zip(table_names, run_concurrently(spark, export_table, table_names)))


def export_catalog_tables(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
    formats: Sequence[str] = FORMATS,
    exclude: Collection[str] = ("search_trials",),
) -> DataFrame:
    """Save the tables to a catalog database, export it in each format, and profile the output.

    A new database is created if ``database`` is omitted. Empty strings count as missing values,
    since CSV cannot distinguish them from nulls.
    """
    out_dir = out_dir or new_output_path(spark, "catalog")
    database = database or f"touchline_{uuid.uuid4().hex}"
    store_in_catalog(spark, source_dir, database, f"{out_dir}/database")

    def export_and_profile(file_format: str) -> DataFrame:
        exported = export_database(
            spark, database, f"{out_dir}/export", file_format, exclude
        )
        return value_profile(spark, exported, counts_empty_text=False).selectExpr(
            f"{text_literal(file_format)} AS file_format",
            *(
                "table_name",
                "column_name",
                "column_no",
                "row_count",
                "value_count AS filled_count",
            ),
            *("distinct_count", "value_sum", "text_chars", "last_time"),
        )

    return union_all(run_concurrently(spark, export_and_profile, formats))
