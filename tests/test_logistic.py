"""Tests for logistic regression jobs against an independent Newton solver on the same matrices."""

import json

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import PCAModel
from pyspark.ml.linalg import DenseMatrix

from tests.support import assert_same_rows, create_df
from touchline.functions.outcomes import PROBABILITY_COLUMNS
from touchline.ml.families import LOGISTIC, fit_model
from touchline.ml.logistic import feature_coefficients, encode_pca_examples
from touchline.ml.persistence import load_stage
from touchline.ml.scaler import feature_role
from touchline.plans import training
from touchline.plans.features import FEATURE_TABLE
from touchline.plans.preprocessing import MODEL_FEATURES
from touchline.sources.tables import read_table

FEATURES = list(MODEL_FEATURES)


class ReferenceLogisticRegression:
    """L2-regularized multinomial regression, solved to machine precision by Newton's method."""

    def __init__(
        self, train: pd.DataFrame, C: float = 0.562, features: list = FEATURES
    ) -> None:
        self.train = train
        self.C = C
        self.features = features
        x = self.design(train)
        y_one_hot = np.eye(3)[train.label]
        penalty_mask = np.tile(np.append(np.ones(len(features)), 0), 3)
        self.weights = np.zeros((3, x.shape[1]))
        for _ in range(15):
            p = self.probabilities(train)
            gradient = (
                C * ((p - y_one_hot).T @ x).ravel()
                + penalty_mask * self.weights.ravel()
            )
            curvature = [
                [p[:, a] * ((a == b) - p[:, b]) for b in range(3)] for a in range(3)
            ]
            blocks = [[x.T * cell @ x for cell in row] for row in curvature]
            hessian = C * np.block(blocks) + np.diag(penalty_mask + 1e-9)
            self.weights -= np.linalg.solve(hessian, gradient).reshape(3, -1)

    def design(self, rows: pd.DataFrame) -> np.ndarray:
        numeric_cols = [
            name for name in self.features if feature_role(name) == "numeric"
        ]
        values = rows[self.features].astype(float)
        train_values = self.train[numeric_cols]
        std = train_values.std(ddof=0).where(train_values.nunique() > 1, 1)
        values[numeric_cols] = (values[numeric_cols] - train_values.mean()) / std
        return np.column_stack([values.fillna(0), np.ones(len(rows))])

    def probabilities(
        self, rows: pd.DataFrame, weights: np.ndarray | None = None
    ) -> np.ndarray:
        exp_logits = np.exp(
            self.design(rows) @ (self.weights if weights is None else weights).T
        )
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def objective(self, weights: np.ndarray) -> float:
        true_class_probs = np.choose(
            self.train.label, self.probabilities(self.train, weights).T
        )
        return (
            -self.C * np.log(true_class_probs).sum() + (weights[:, :-1] ** 2).sum() / 2
        )

    def accuracy(self, rows: pd.DataFrame) -> float:
        return (self.probabilities(rows).argmax(axis=1) == rows.label).mean()


@pytest.fixture(scope="module")
def rows(matrices) -> pd.DataFrame:
    return matrices.toArrow().sort_by("id").to_pandas()


@pytest.fixture(scope="module")
def exact(rows) -> ReferenceLogisticRegression:
    return ReferenceLogisticRegression(rows[rows.split == "train"])


def test_predictions_match_reference_and_saved_model(
    spark, small_dir, out_dir, matrices, rows, exact
):
    predictions_df = training.train_logistic(spark, small_dir, out_dir)

    actual = predictions_df.toArrow().sort_by("id").to_pandas()
    holdout = rows[rows.split != "train"]
    probabilities = actual[list(PROBABILITY_COLUMNS)].to_numpy()
    np.testing.assert_array_equal(
        actual[["id", "split", "label"]], holdout[["id", "split", "label"]]
    )
    np.testing.assert_allclose(probabilities, exact.probabilities(holdout), atol=0.005)
    np.testing.assert_array_equal(actual.prediction, probabilities.argmax(axis=1))

    loaded_model = load_stage(spark, training.model_path(out_dir, "logistic"))
    assert loaded_model.settings == {"C": 0.562, "penalty": "l2", "max_iter": 4000}
    assert_same_rows(
        training.predict_splits(loaded_model, matrices, "val", "test"), predictions_df
    )


def test_coefficients_minimize_objective(spark, small_dir, out_dir, exact):
    coefficients = (
        training.logistic_coefficients(spark, small_dir, out_dir).toArrow().to_pandas()
    )

    pivoted = coefficients.pivot(
        index="label", columns="feature_name", values="coefficient"
    )
    weights = pivoted[[*FEATURES, "intercept"]].to_numpy()
    assert len(coefficients) == 438 and set(coefficients.train_rows) == {
        len(exact.train)
    }
    assert weights[:, -1].sum() == pytest.approx(0, abs=1e-9)
    assert list(coefficients.objective.unique()) == pytest.approx(
        [exact.objective(weights)], rel=1e-9
    )
    assert exact.objective(weights) == pytest.approx(
        exact.objective(exact.weights), rel=1e-5
    )


def test_backtest_fits_on_earlier_seasons_only(spark, small_dir, out_dir, rows, exact):
    backtest_df = training.season_backtest(spark, small_dir, out_dir)
    results_by_season = {row.season: row for row in backtest_df.collect()}

    row_counts = dict(
        read_table(spark, out_dir, FEATURE_TABLE).groupBy("season").count().collect()
    )
    assert list(results_by_season) == list(training.MODELLED_SEASONS[1:])
    for season, row in results_by_season.items():
        prior_row_count = sum(
            count for name, count in row_counts.items() if "2008/2009" <= name < season
        )
        assert (row.fit_rows, row.scored_rows) == (prior_row_count, row_counts[season])

    val = rows[rows.split == "val"]
    assert results_by_season["2014/2015"].accuracy == pytest.approx(
        exact.accuracy(val), abs=0.005
    )
    majority_label = exact.train.label.mode()[0]
    assert (
        results_by_season["2014/2015"].baseline_accuracy
        == (val.label == majority_label).mean()
    )


@pytest.mark.parametrize("labels", [[1], [0, 0, 0], [0, 1, 0, 1, 1]], ids=str)
def test_tiny_training_set_with_missing_classes_yields_three_probabilities(
    spark, labels
):
    examples = [(i, label, float(i), None) for i, label in enumerate(labels)]
    train = create_df(spark, "id long, label tinyint, x double, empty double", examples)

    scored_df = fit_model(
        encode_pca_examples(train, ["x", "empty"]), LOGISTIC.defaults
    ).transform(train)

    for row in scored_df.collect():
        assert row.p_loss + row.p_draw + row.p_win == pytest.approx(1)
        assert row.prediction in labels


def test_skips_rotation_when_pca_components_are_not_orthonormal(spark, monkeypatch):
    examples = [(i, i // 4, float(i), float(i & 5)) for i in range(12)]
    train = create_df(spark, "id long, label tinyint, x double, y double", examples)
    rotated_model = fit_model(encode_pca_examples(train, ["x", "y"]), LOGISTIC.defaults)

    monkeypatch.setattr(PCAModel, "pc", DenseMatrix(2, 2, [1, 0, 1, 0]))
    unrotated_model = fit_model(
        encode_pca_examples(train, ["x", "y"]), LOGISTIC.defaults
    )
    monkeypatch.undo()

    assert (
        rotated_model.encoder.rotation is not None
        and unrotated_model.encoder.rotation is None
    )
    for actual, expected in zip(
        feature_coefficients(unrotated_model), feature_coefficients(rotated_model)
    ):
        assert actual == pytest.approx(expected, abs=1e-4)


def test_rejects_empty_training_set(spark):
    empty_df = create_df(spark, "id long, label tinyint, x double", [])

    with pytest.raises(ValueError, match="no training rows"):
        fit_model(encode_pca_examples(empty_df, ["x"]), LOGISTIC.defaults)
