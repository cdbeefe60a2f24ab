"""Tests that wide feature matrix rows are only sorted in tasks of bounded size."""

import pytest

from tests.support import session_settings, collect_sorted_tuples
from touchline.operators.lookup import BROADCAST_CELLS_SETTING
from touchline.plans import split_files


@pytest.mark.parametrize("broadcast_cells", [0, 10**6])
def test_file_count_scales_with_split_size_and_label_lookup_avoids_sort_merge_join(
    spark, tmp_path, monkeypatch, capsys, broadcast_cells
):
    def explain_and_store(df, *args):
        df.explain()
        return original_store_table(df, *args)

    original_store_table = split_files.store_table
    monkeypatch.setattr(split_files, "store_table", explain_and_store)
    monkeypatch.setattr(split_files, "CELLS_PER_TASK", 50)
    input_df = spark.range(60).selectExpr(
        "id", "id % 3 AS label", "id / 2 AS x", "'train' AS split"
    )
    broadcast_conf = {
        BROADCAST_CELLS_SETTING: broadcast_cells,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }

    with session_settings(spark, broadcast_conf):
        split_files.write_split_csv(input_df, ["x"], str(tmp_path))
        loaded_df = split_files.import_split_csv(spark, str(tmp_path), str(tmp_path))

    assert len(list((tmp_path / "X_train").glob("*.csv"))) == 3
    assert "SortMergeJoin [_record_no" not in capsys.readouterr().out
    assert collect_sorted_tuples(loaded_df, "row_no", "label", "x") == [
        (n + 1, n % 3, n / 2) for n in range(60)
    ]
