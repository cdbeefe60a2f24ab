"""Tests that models with default hyperparameters clearly beat naive baselines given enough data."""

import pytest
from pyspark.sql import functions as F

from touchline.concurrency import run_concurrently
from touchline.ml.families import BOOST_SAMPLED, FAMILIES, LOGISTIC
from touchline.ml.persistence import load_stage
from touchline.operators import metrics
from touchline.plans import preprocessing, training
from touchline.plans.features import FEATURE_TABLE
from touchline.sources.tables import read_table


@pytest.fixture(scope="module")
def trained_dir(spark, data_dir, tmp_path_factory) -> str:
    out_dir = str(tmp_path_factory.mktemp("trained"))
    matrices_df = preprocessing.prepare_matrices(
        spark, str(data_dir / "sf0.1"), out_dir
    )
    run_concurrently(
        spark,
        lambda family: training.fit_and_save(matrices_df, family, out_dir),
        FAMILIES,
    )
    return out_dir


@pytest.fixture(scope="module")
def many_rows(spark, trained_dir):
    return read_table(spark, trained_dir, preprocessing.MATRICES_TABLE)


@pytest.mark.parametrize("family", FAMILIES, ids=lambda family: family.name)
def test_mean_recall_beats_chance_on_test_season(spark, trained_dir, many_rows, family):
    model = load_stage(spark, training.model_path(trained_dir, family.name))

    predictions_df = training.predict_splits(model, many_rows, "test")

    row_count, recall = predictions_df.agg(F.count("*"), metrics.mean_recall()).first()
    assert row_count >= 2000 and recall > 0.37


def test_one_vs_rest_mean_recall_beats_chance(spark, many_rows, monkeypatch):
    monkeypatch.setattr(training, "prepare_matrices", lambda *_: many_rows)

    predictions_df = training.train_one_vs_rest(spark, "not read").filter(
        "split = 'test'"
    )

    assert predictions_df.agg(metrics.mean_recall()).first()[0] > 0.37


def test_backtest_beats_majority_class_baseline(spark, trained_dir, monkeypatch):
    features_df = read_table(spark, trained_dir, FEATURE_TABLE)
    monkeypatch.setattr(training, "write_feature_table", lambda *_: features_df)

    season_results = training.season_backtest(spark, "not read").collect()

    assert (
        sum(
            row.scored_rows * (row.accuracy - row.baseline_accuracy)
            for row in season_results
        )
        > 0
    )
