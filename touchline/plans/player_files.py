"""Parsing, validation and schema inference for raw player registration CSV lines."""

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.concurrency import run_concurrently
from touchline.functions.csv_text import (
    DECIMAL_PATTERN,
    as_id,
    as_measure,
    as_time,
    parse_field,
    is_full_match,
    split_raw_fields,
    unquote_field,
)
from touchline.operators.latest import top_n_rows
from touchline.sources.schemas import SCHEMAS
from touchline.sources.storage import materialize, new_output_path
from touchline.sources.tables import read_table, store_table

PLAYER_FIELDS = tuple(SCHEMAS["players"].names)
REQUIRED_FIELDS = ("id", "player_api_id")
HEADER = ",".join(PLAYER_FIELDS)

# Converters from each field's string value to its target type.
FIELD_CONVERTERS = {
    "id": as_id,
    "player_api_id": as_id,
    "player_name": lambda text: text,
    "birthday": as_time,
    "height": as_measure,
    "weight": as_measure,
}

LINE_STATUSES = ("ok", "bad", "header", "blank")
ACCEPTED_TABLE = "new_players"
QUARANTINE_TABLE = "quarantine"

# Ordered from narrowest to widest: a column gets the first type that fits all its values.
INFERRED_TYPES = ("bigint", "double", "string")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``status`` and, for ``ok`` lines, the six typed fields. Never raises on malformed lines."""
    text_columns = {name: F.col(f"_{name}") for name in PLAYER_FIELDS}
    parsed = lines.withColumn(
        "_fields", split_raw_fields(F.col("line_text"))
    ).withColumns(
        {
            f"_{name}": parse_field(F.get("_fields", index))
            for index, name in enumerate(PLAYER_FIELDS)
        }
    )
    typed = parsed.withColumns(
        {name: FIELD_CONVERTERS[name](text) for name, text in text_columns.items()}
    )
    is_valid = reduce(
        operator.and_,
        [
            F.size("_fields") == len(PLAYER_FIELDS),
            *(F.isnotnull(name) for name in REQUIRED_FIELDS),
            *(
                F.isnull(text_columns[name]) | F.isnotnull(name)
                for name in FIELD_CONVERTERS
            ),
        ],
    )
    status = (
        F.when(F.col("line_text") == "", "blank")
        .when(F.col("line_text") == HEADER, "header")
        .when(is_valid, "ok")
        .otherwise("bad")
    )
    field_exprs = (
        f"IF(status = 'ok', {name}, NULL) AS {name}" for name in PLAYER_FIELDS
    )
    return typed.withColumn("status", status).selectExpr(
        *lines.columns, "status", *field_exprs
    )


def route_lines(classified: DataFrame) -> dict[str, DataFrame]:
    """Return typed valid rows and invalid lines with their source location, keyed by output table."""
    return {
        ACCEPTED_TABLE: classified.filter("status = 'ok'").select(
            "line_id", *PLAYER_FIELDS
        ),
        QUARANTINE_TABLE: classified.filter("status = 'bad'").select(
            "line_id", "file_name", "line_no", "line_text"
        ),
    }


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type for each column of each file and count its non-null values.

    Data lines are aggregated by file, field count and column position before the header join,
    which keeps only those with the header's field count. Only the aggregates are shuffled, never
    the data lines. If a file was delivered twice, its duplicate first line is treated as data,
    like any repeated header.
    """
    first_lines = lines.filter("line_no = 1")
    header_lines = top_n_rows(
        first_lines, ["file_name"], [F.asc("line_id")], 1, "_place"
    )
    duplicate_headers = first_lines.join(header_lines, "line_id", "left_anti")
    data_lines = lines.filter("line_no <> 1").unionByName(duplicate_headers)

    join_keys = ["file_name", "width", "column_no"]
    value = F.col("value")
    type_index = (
        F.when(is_full_match(value, "-?[0-9]{1,18}"), INFERRED_TYPES.index("bigint"))
        .when(
            is_full_match(value, f"-?{DECIMAL_PATTERN}"), INFERRED_TYPES.index("double")
        )
        .when(value.isNotNull(), INFERRED_TYPES.index("string"))
    )
    column_stats = (
        _explode_fields(data_lines)
        .withColumn("value", parse_field(F.col("field")))
        .groupBy(*join_keys)
        .agg(F.max(type_index).alias("type_no"), F.count("value").alias("value_count"))
    )
    widest_type = F.get(F.lit(list(INFERRED_TYPES)), "type_no")
    columns = _explode_fields(header_lines).join(column_stats, join_keys, "left")
    return columns.select(
        "file_name",
        "column_no",
        unquote_field(F.col("field")).alias("column_name"),
        F.coalesce(widest_type, F.lit("double")).alias("inferred_type"),
        F.coalesce("value_count", F.lit(0)).alias("value_count"),
    )


def _explode_fields(lines: DataFrame) -> DataFrame:
    """Explode non-empty, well-formed lines into raw ``field`` rows, with field count as ``width``."""
    return (
        lines.filter("line_text <> ''")
        .select("file_name", split_raw_fields(F.col("line_text")).alias("fields"))
        .withColumn("width", F.size("fields"))
        .selectExpr("file_name", "width", "posexplode(fields) AS (place, field)")
        .selectExpr("file_name", "width", "place + 1 AS column_no", "field")
    )


def parse_player_csv(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid player records, quarantine invalid lines and return each line's parse result."""
    out_dir = out_dir or new_output_path(spark, "player-files")
    classified = materialize(
        classify_lines(read_table(spark, source_dir, "player_lines"))
    )
    output_tables = route_lines(classified)
    run_concurrently(
        spark,
        lambda name: store_table(output_tables[name], out_dir, name),
        output_tables,
    )
    return classified.select("line_id", "status", *PLAYER_FIELDS)


def infer_csv_column_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Infer each registration file's column types to reveal schema conflicts between files."""
    return infer_column_types(read_table(spark, source_dir, "player_lines"))
