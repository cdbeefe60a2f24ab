"""Tests for extracting tables from SQLite and exporting tables from the Spark catalog."""

import sqlite3
from contextlib import closing
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import assert_same_rows, session_settings, collect_sorted_tuples
from touchline import cli
from touchline.operators import profile
from touchline.plans.databases import (
    export_database,
    extract_database,
    store_in_catalog,
)
from touchline.sources.csv_files import read_csv
from touchline.sources.sqlite_file import SqliteFile
from touchline.sources.tables import list_tables, read_table

# Synthetic rows with a highly skewed key distribution and strings that are hard to serialize.
KEYS = [-(2**63), *range(98), 2**63 - 1]
TEXTS = [None, "", ' a,"b"\r\n\\ ', "é🙂", "x" * 200_000]
ROWS = [(key, None if n % 3 else n / 4, TEXTS[n % 5]) for n, key in enumerate(KEYS)]


@pytest.fixture(scope="module")
def database_file(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("database") / "a file.sqlite"
    with closing(sqlite3.connect(path)) as connection, connection:
        connection.executescript("""
            CREATE TABLE Match (id INTEGER PRIMARY KEY AUTOINCREMENT, odds NUMERIC, "cross" TEXT);
            CREATE TABLE "../empty one" (n BIGINT, x DOUBLE, day DATE, "a.b");
            CREATE TABLE pairs (b INT, a TEXT, height INTEGER, photo BLOB, PRIMARY KEY (a, b))
                WITHOUT ROWID;
            CREATE VIEW no_table AS SELECT 1;
        """)
        connection.executemany("INSERT INTO Match VALUES (?, ?, ?)", ROWS)
        pairs = [(n, "xy"[n % 2], 170 + n / 2, bytes([n])) for n in range(10)]
        connection.executemany("INSERT INTO pairs VALUES (?, ?, ?, ?)", pairs)
    return str(path)


def count_rows_per_partition(df) -> list[int]:
    return [
        size for _, size in sorted(df.groupBy(F.spark_partition_id()).count().collect())
    ]


def test_sqlite_read_covers_table_with_equal_sized_partitions(spark, database_file):
    database = SqliteFile(spark, f"file:{database_file}")

    matches_df = database.read("Match", rows_per_task=30)
    pairs_df = database.read("pairs", StructType.fromDDL("b bigint"), rows_per_task=4)
    filtered_df = database.read("Match", where="odds > 24 OR id < 0", rows_per_task=30)

    assert database.tables == ["../empty one", "Match", "pairs"]
    assert sorted(matches_df.collect()) == ROWS and count_rows_per_partition(
        matches_df
    ) == [30, 30, 30, 10]
    assert collect_sorted_tuples(pairs_df, "b") == [
        (n,) for n in range(10)
    ] and count_rows_per_partition(pairs_df) == [4, 4, 2]
    assert sorted(filtered_df.collect()) == [ROWS[0], ROWS[-1]]


def test_filter_pushdown_does_not_leak_into_later_scans(spark, database_file):
    with session_settings(spark, {"spark.sql.python.filterPushdown.enabled": True}):
        matches_df = SqliteFile(spark, database_file).read("Match")

        assert [matches_df.where("id > 90").count(), matches_df.count()] == [
            8,
            len(ROWS),
        ]


def test_extract_writes_parquet_and_csv_without_modifying_source(
    spark, database_file, tmp_path
):
    original_bytes = Path(database_file).read_bytes()
    out_dir = f"{tmp_path}/out"

    profile_df = extract_database(
        spark, database_file, out_dir, fractional=["pairs.height"]
    )

    stats = {row[:2]: row[2:] for row in profile_df.collect()}
    total_chars = 20 * sum(map(len, TEXTS[1:]))
    assert stats["Match", "id"] == (
        1,
        "bigint",
        100,
        0,
        100,
        KEYS[0],
        KEYS[-1],
        None,
        None,
        None,
    )
    assert stats["Match", "odds"] == (
        2,
        "double",
        100,
        66,
        34,
        None,
        None,
        420.75,
        None,
        None,
    )
    assert stats["Match", "cross"] == (
        3,
        "string",
        100,
        20,
        4,
        None,
        None,
        None,
        total_chars,
        "é🙂",
    )
    assert stats["pairs", "height"][-3] == 1722.5
    assert stats["../empty one", "a.b"] == (4, "string", 0, 0, 0, *[None] * 5)
    assert list_tables(spark, out_dir) == ["%2E%2E%2Fempty%20one", "Match", "pairs"]
    stored_df = read_table(spark, out_dir, "Match")
    assert sorted(stored_df.collect()) == ROWS
    assert_same_rows(
        read_csv(spark, out_dir, "Match", stored_df.schema), stored_df.replace("", None)
    )
    assert (
        Path(database_file).read_bytes() == original_bytes
        and len(list(tmp_path.iterdir())) == 1
    )


def test_missing_file_and_type_mismatch_raise_clear_errors(
    spark, database_file, tmp_path
):
    with pytest.raises(
        FileNotFoundError, match="database file .*absent.sqlite is missing"
    ):
        extract_database(spark, f"{tmp_path}/absent.sqlite", str(tmp_path))
    with pytest.raises(Exception, match="pairs.height is not all int64"):
        SqliteFile(spark, database_file).read("pairs").collect()
    assert not list(tmp_path.iterdir())


def test_export_uses_tables_and_schemas_from_catalog(
    spark, tiny_dir, small_dir, tmp_path, monkeypatch
):
    for source_dir in (small_dir, tiny_dir):
        store_in_catalog(
            spark, source_dir, "league", f"{tmp_path}/league", ["teams", "leagues"]
        )
    spark.sql(
        """CREATE TABLE league.added USING parquet AS
                 SELECT '007' AS code, timestamp_ntz'2016-10-16 00:30:00.000001' AS time"""
    )
    spark.range(1).createOrReplaceTempView("no_table")

    for file_format in ("csv", "parquet"):
        exported = export_database(
            spark, "league", f"{tmp_path}/out", file_format, ["Leagues"]
        )
        assert sorted(exported) == ["added", "teams"]
        assert_same_rows(exported["added"], spark.table("league.added"))
        assert_same_rows(exported["teams"], read_table(spark, tiny_dir, "teams"))

    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    with pytest.raises(ValueError, match="no database absent"):
        cli.main(["export", "absent", str(tmp_path), "--catalog", "csv"])
    with pytest.raises(ValueError, match="format must be one of csv, parquet"):
        export_database(spark, "league", str(tmp_path), "xlsx")


def test_distinct_values_per_task_stay_bounded_as_table_grows(spark, monkeypatch):
    monkeypatch.setattr(profile, "VALUE_BYTES_PER_TASK", 128_000)

    for size in (10_000, 40_000):
        ids_df = spark.range(2 * size).selectExpr(f"id % {size} AS id")
        counts_df = profile.count_distinct_values({"ids": ids_df})

        counts_pdf = (
            counts_df.select("rows", F.spark_partition_id().alias("task"))
            .toArrow()
            .to_pandas()
        )
        assert list(counts_pdf.rows) == [2] * size
        assert counts_pdf.task.value_counts().max() < 1000
