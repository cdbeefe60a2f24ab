"""Tests for pipeline stages that read CSV files written by external tools."""

import shutil
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.types import StructType
from touchline import cli
from touchline.ml.families import FOREST
from touchline.plans import split_files
from touchline.plans.features import FEATURE_CSV, FEATURE_TABLE
from touchline.plans.preprocessing import MODEL_FEATURES

FEATURES = list(MODEL_FEATURES)


@pytest.fixture(scope="module")
def rows(matrices) -> pd.DataFrame:
    return matrices.toArrow().sort_by("id").to_pandas()


@pytest.fixture
def csv_dir(rows, tmp_path) -> Path:
    """Write the six datasets with reversed columns and different file boundaries for X and y."""
    for split, split_df in rows.groupby("split"):
        split_df[FEATURES[::-1]].to_csv(
            tmp_path / f"X_{split}.csv", index=False, lineterminator="\r\n"
        )
        (tmp_path / f"y_{split}").mkdir()
        for i, labels in enumerate(np.split(split_df.label.to_numpy(), [3, 3, 100])):
            part_file = tmp_path / f"y_{split}" / f"{i}.csv"
            pd.DataFrame({"outcome": labels}).to_csv(part_file, index=False)
    return tmp_path


def read_csv_dataset(dataset_dir: Path) -> pd.DataFrame:
    return pd.concat(map(pd.read_csv, sorted(dataset_dir.glob("*.csv"))))


def test_import_raises_on_row_count_mismatch_or_missing_dataset(spark, csv_dir):
    (csv_dir / "y_train" / "0.csv").write_text("outcome\n1\n")
    with pytest.raises(ValueError, match="X_train has .* records, but y_train"):
        split_files.import_split_csv(spark, str(csv_dir), f"{csv_dir}/out")

    shutil.rmtree(csv_dir / "y_train")
    with pytest.raises(FileNotFoundError, match="y_train"):
        split_files.import_split_csv(spark, str(csv_dir), f"{csv_dir}/out")


def test_splits_shuffled_feature_csv_and_excludes_dropped_columns(
    spark, prepared_dir, rows, tmp_path, monkeypatch
):
    features = pd.read_parquet(f"{prepared_dir}/{FEATURE_TABLE}.parquet")
    without_test = features[features.season != "2015/2016"]
    shuffled = without_test.sample(frac=1, random_state=1).iloc[:, ::-1]
    shuffled.to_csv(tmp_path / FEATURE_CSV, index=False)

    profile_df = split_files.split_feature_csv(
        spark, str(tmp_path), str(tmp_path), ["id", "stage"]
    )

    written = read_csv_dataset(tmp_path / "X_train")
    train = rows[rows.split == "train"]
    feature_columns = [name for name in FEATURES if name != "stage"]
    assert "season" in written and not {"id", "stage", "outcome"} & set(written)
    np.testing.assert_allclose(
        written[feature_columns], train[feature_columns], rtol=1e-12
    )
    assert list(read_csv_dataset(tmp_path / "y_train").outcome) == list(train.label)
    column_stats = {row[:2]: row[2:] for row in profile_df.collect()}
    assert column_stats["y_test", "outcome"] == (0, 0, None, None, None)
    assert column_stats["X_train", "season"] == (len(train), 0, None, None, None)

    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    with pytest.raises(ValueError, match="absent: no_such_column"):
        cli.main(["split", str(tmp_path), str(tmp_path), "--drop", "no_such_column"])


def test_profile_casts_all_columns_with_one_expression(spark, tmp_path, capsys):
    (tmp_path / "X.csv").write_text("x,n,note\n1.5,2,a\nNaN,3,\n,,b\n")
    schemas = {"X": StructType.fromDDL("x double, n int, note string")}

    profile_df = split_files._profile_columns(spark, str(tmp_path), schemas)

    profile_df.explain("formatted")
    assert capsys.readouterr().out.count(" as double)") == 1
    assert sorted(profile_df.collect()) == [
        ("X", "n", 3, 1, 2, 3, 5),
        ("X", "note", 3, 1, None, None, None),
        ("X", "x", 3, 1, 1.5, 1.5, 1.5),
    ]
