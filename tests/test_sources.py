"""Tests for reading and writing data: round trips, validation errors and interrupted writes."""

from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    create_df,
    session_settings,
    collect_sorted_tuples,
)
from touchline.plans import features, player_files, search_logs
from touchline.sources import csv_files
from touchline.sources.database_dump import read_dumped_table
from touchline.sources.keyed_table import IS_REMOVED, KeyedTable
from touchline.sources.storage import scratch_tables, get_shared_folder
from touchline.sources.tables import read_table, store_table


def test_read_dumped_table_raises_on_type_mismatch(spark, tmp_path):
    # Synthetic file with a deliberately fractional id.
    (tmp_path / "Country.csv").write_text("id,name\n1.5,A\n")

    with pytest.raises(Exception, match="countries.id cannot hold 1.5"):
        read_dumped_table(spark, str(tmp_path), "countries").collect()


def test_feature_rows_raises_if_column_to_drop_is_missing(spark, tiny_dir, tmp_path):
    raw = features.RawTables.read(spark, tiny_dir)
    store_table(raw.league_matches.drop("possession"), str(tmp_path), "league_matches")
    incomplete_df = read_table(spark, str(tmp_path), "league_matches")

    with pytest.raises(ValueError, match="absent: possession"):
        features.feature_rows(raw._replace(league_matches=incomplete_df))


def test_store_table_overwrites_all_partitions_even_in_dynamic_mode(spark, tmp_path):
    store_table(
        create_df(spark, "k string, v int", [("a", 1)]), str(tmp_path), "t", ["k"]
    )
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        stored_df = store_table(
            create_df(spark, "k string, v int", [("b", 2)]), str(tmp_path), "t", ["k"]
        )

    assert stored_df.collect() == [("b", 2)]


def test_valid_lines_are_stored_and_invalid_lines_quarantined(
    spark, awkward_dir, tmp_path
):
    parsed_df = player_files.parse_player_csv(spark, awkward_dir, str(tmp_path))

    invalid_df = parsed_df.where("status = 'bad'")
    lines_df = read_table(spark, awkward_dir, "player_lines")
    assert_same_rows(
        read_table(spark, str(tmp_path), player_files.ACCEPTED_TABLE),
        parsed_df.where("status = 'ok'").drop("status"),
    )
    assert_same_rows(
        read_table(spark, str(tmp_path), player_files.QUARANTINE_TABLE),
        lines_df.join(invalid_df, "line_id", "left_semi"),
    )


def test_export_best_params_overwrites_previous_export(
    spark, awkward_dir, small_dir, tmp_path
):
    search_logs.export_best_params(spark, awkward_dir, str(tmp_path))
    best_params = search_logs.export_best_params(
        spark, small_dir, str(tmp_path)
    ).collect()

    partition_dirs = {
        path.name for path in (tmp_path / search_logs.BEST_PARAMS).glob("model=*")
    }
    assert partition_dirs == {f"model={row.model_name}" for row in best_params}


def test_keyed_table_preserves_upserts_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"], max_changes=2)
    expected = {}
    for step in range(6):
        batch = {0: step, step + 1: None, step // 2 + 1: -step}
        table.upsert(create_df(spark, "k int, v int", batch.items()))
        expected.update(batch)
        assert collect_sorted_tuples(table.read(), "k", "v") == sorted(expected.items())

    assert [Path(folder).name[-9:] for folder in table.obsolete_folders()] == [
        "0000-full",
        "1-changes",
        "2-changes",
        "3-changes",
    ]


def test_keyed_table_ignores_replayed_version_and_recovers_from_failed_write(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["k"])
    old_df, new_df = (
        create_df(spark, "k int, v int", [(1, value)]) for value in (10, 20)
    )
    with pytest.raises(FileNotFoundError):
        table.read()

    assert table.upsert(old_df, version=0)
    assert not table.upsert(new_df, version=0)
    with pytest.raises(Exception, match="stopped halfway"):
        error_expr = F.raise_error("stopped halfway").cast("int")
        table.upsert(new_df.repartition(2).withColumn("v", error_expr))
    assert table.read().collect() == [(1, 10)]

    table.upsert(new_df)
    assert (table.latest_version(), table.read().collect()) == (1, [(1, 20)])


def test_lookups_and_compactions_access_only_matching_buckets(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"], max_changes=1)
    table.replace(spark.range(200).selectExpr("id AS k", "0 AS v"))
    for value in (1, 2):
        table.upsert(create_df(spark, "k bigint, v int", [(7, value)]))

    pruned_df = table.read_near(create_df(spark, "k int", [(7,)]))

    assert (
        len(list(tmp_path.glob("*-merged/*/*.parquet")))
        == len(pruned_df.inputFiles())
        == 1
    )
    assert (7, 2) in pruned_df.collect() and len(table.read().inputFiles()) == 8
    assert collect_sorted_tuples(table.read(), "k", "v") == [
        (k, 2 * (k == 7)) for k in range(200)
    ]
    assert not any(folder.endswith("full") for folder in table.obsolete_folders())


def test_lookup_of_recent_ids_scans_small_fraction_of_large_table(spark, tmp_path):
    num_rows = 6_000_000
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.replace(spark.range(num_rows))
    table.upsert(spark.range(num_rows, num_rows + 10))
    batch_df = spark.range(num_rows - 20, num_rows + 1000).union(spark.range(7, 8))

    with session_settings(spark, {"spark.sql.adaptive.enabled": False}):
        pruned_df = table.read_near(batch_df)
        found_ids = sorted(pruned_df.toArrow()["id"].to_pylist())

    scans = pruned_df._jdf.queryExecution().executedPlan().collectLeaves()
    rows_read = sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )
    assert (
        found_ids == [7, *range(num_rows - 20, num_rows + 10)]
        and 0 < rows_read < num_rows / 20
    )


@pytest.mark.parametrize("max_changes", [0, 16])
def test_deleted_key_stays_deleted_until_reinserted(spark, tmp_path, max_changes):
    table = KeyedTable(spark, str(tmp_path), ["k"], max_changes)
    df = create_df(spark, "k int, v int", [(1, 10), (2, 20)])
    table.replace(df)

    table.upsert(df.where("k = 1").withColumn(IS_REMOVED, F.lit(True)))
    table.upsert(df.limit(0))
    assert table.read().collect() == [(2, 20)]

    table.upsert(df)
    assert_same_rows(table.read(), df)


def test_write_csv_writes_fewer_rows_per_file_for_long_strings(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "BYTES_PER_FILE", 100_000)
    for name, length in (("short", 1), ("long", 1000)):
        df = spark.range(1000, numPartitions=1).selectExpr(
            f"repeat('x', {length}) AS text"
        )
        csv_files.write_csv(df, str(tmp_path), name)

    assert [
        len(list(tmp_path.glob(f"{name}/*.csv"))) for name in ("short", "long")
    ] == [1, 10]


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark) as store:
        (file,) = store(spark.range(3, numPartitions=1)).inputFiles()
        assert (table_dir := Path(file.removeprefix("file:")).parent).exists()

    assert not table_dir.exists() and table_dir.parent.exists()


def make_stub_session(master: str, settings: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_shared_folder_requires_checkpoint_dir_except_in_local_mode():
    yarn_session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    local = make_stub_session("local[2]", {})

    assert get_shared_folder(yarn_session) == "hdfs:///shared"
    assert (
        get_shared_folder(local)
        == get_shared_folder(local)
        == local.sparkContext.folder
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_folder(make_stub_session(master, {}))
