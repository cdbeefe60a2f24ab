"""Tests for imputation rules and feature ablations against pandas and the reference regression."""

import numpy as np
import pandas as pd
import pytest

from tests.test_logistic import ReferenceLogisticRegression
from touchline.functions.outcomes import OUTCOMES
from touchline.functions.seasons import SPLIT_SEASONS, in_splits
from touchline.ml import logistic, model
from touchline.plans.experiments import (
    FEATURE_GROUPS,
    score_imputation_rules,
    score_feature_ablations,
)
from touchline.plans.features import FEATURE_TABLE, FEATURES
from touchline.plans.preprocessing import FILL_RULES, MODEL_FEATURES
from touchline.plans.tactics import TACTIC_DIFFERENCES
from touchline.sources.storage import materialize
from touchline.sources.tables import read_table

GROUP_KEY_COUNTS = {"league_season": 2, "league": 1, "overall": 0}


def reference_impute(pdf: pd.DataFrame, fit_pdf: pd.DataFrame, num_keys: int) -> tuple:
    """Impute ``pdf`` with medians from ``fit_pdf`` and return the result with imputation stats.

    The stats are the counts of values filled by group median, filled by global median and
    left null, followed by the sum of the imputed values.
    """
    columns, stats = {}, np.zeros(4)
    for rule in FILL_RULES:
        names = list(rule.columns)
        keys = list(rule.group_by[:num_keys])
        original = group_imputed = pdf[names]
        if keys:
            group_imputed = original.fillna(
                pdf[keys].join(fit_pdf.groupby(keys)[names].median(), on=keys)
            )
        imputed = group_imputed.fillna(fit_pdf[names].median())
        non_null_counts = [
            table.count().sum() for table in (original, group_imputed, imputed)
        ]
        stats += [
            *np.diff([*non_null_counts, original.size]),
            imputed[original.isna()].sum().sum(),
        ]
        columns |= dict(imputed) | dict(original.isna().add_suffix(rule.flag_suffix))
    for name, tactic in TACTIC_DIFFERENCES.items():
        columns[name] = (columns[f"home_{tactic}"] - columns[f"away_{tactic}"]).fillna(
            0
        )
    return pd.DataFrame(dict(pdf) | columns), stats


def test_imputation_rules_fit_medians_scaler_and_model_on_training_fold_only(
    spark, prepared_dir
):
    features_df = read_table(spark, prepared_dir, FEATURE_TABLE)
    train = features_df.toArrow().sort_by("id").to_pandas()
    train = train[train.season.isin(SPLIT_SEASONS["train"])]
    train = train.assign(label=train.outcome.map(OUTCOMES.index))

    scores = score_imputation_rules(features_df).collect()

    assert [row[:2] for row in scores] == [
        (rule, n) for rule in GROUP_KEY_COUNTS for n in (1, 2, 3)
    ]
    assert len({row.filled_sum for row in scores}) == 9
    for row in scores:
        fit_pdf = train[: row.fit_rows]
        holdout_pdf = train[row.fit_rows :][: row.holdout_rows]
        assert row.fit_rows == len(train) - (4 - row.fold) * (len(train) // 4)
        imputed_pdf, stats = reference_impute(
            holdout_pdf, fit_pdf, GROUP_KEY_COUNTS[row.fill_rule]
        )
        reference = ReferenceLogisticRegression(
            reference_impute(fit_pdf, fit_pdf, GROUP_KEY_COUNTS[row.fill_rule])[0]
        )
        assert row[4:8] == pytest.approx(stats, rel=1e-9)
        assert row.accuracy == pytest.approx(reference.accuracy(imputed_pdf), abs=0.005)
        fold_accuracies = [
            other.accuracy for other in scores if other.fill_rule == row.fill_rule
        ]
        assert row.mean_accuracy == pytest.approx(np.mean(fold_accuracies))
    with pytest.raises(ValueError, match="at least 4 rows"):
        score_imputation_rules(features_df.where(in_splits("train")).limit(3))


def test_ablation_drops_each_group_with_its_missing_indicators_and_refits(matrices):
    pdf = matrices.toArrow().to_pandas()
    train, val = (pdf[pdf.split == split] for split in ("train", "val"))

    scores = {row.left_out: row for row in score_feature_ablations(matrices).collect()}

    assert sorted(sum(map(list, FEATURE_GROUPS.values()), [])) == sorted(FEATURES)
    assert [row.feature_count for row in scores.values()] == [
        145,
        140,
        135,
        142,
        114,
        133,
        97,
        109,
    ]
    for group, row in scores.items():
        remaining_features = [
            f
            for f in MODEL_FEATURES
            if not f.startswith(tuple(FEATURE_GROUPS.get(group, ())))
        ]
        reference = ReferenceLogisticRegression(train, features=remaining_features)
        log_loss = -np.log(np.choose(val.label, reference.probabilities(val).T)).mean()
        assert (row.train_rows, row.val_rows) == (len(train), len(val))
        assert row.objective == pytest.approx(
            reference.objective(reference.weights), rel=1e-5
        )
        assert row.val_accuracy == pytest.approx(reference.accuracy(val), abs=0.007)
        assert row.val_log_loss == pytest.approx(log_loss, abs=1e-3)
        assert row.loss_increase == row.val_log_loss - scores["none"].val_log_loss


def test_ablation_reports_only_objective_without_validation_rows(matrices):
    (row,) = score_feature_ablations(matrices.where("split = 'train'"), {}).collect()

    assert row.objective > 0 and (row.val_rows, *row[-3:]) == (0, None, None, None)


def test_ablation_materializes_training_data_once(matrices, monkeypatch):
    materialized_dfs = []

    def spy_materialize(df):
        materialized_dfs.append(df)
        return materialize(df)

    for module in (logistic, model):
        monkeypatch.setattr(module, "materialize", spy_materialize)

    scores_df = score_feature_ablations(matrices, {"odds": FEATURE_GROUPS["odds"]})

    assert scores_df.count() == 2 and len(materialized_dfs) == 1


def test_max_concurrent_fits_decreases_as_cached_rows_grow():
    assert [
        logistic.max_concurrent_fits(num_rows) for num_rows in (0, 10**4, 10**6, 10**8)
    ] == [8, 8, 2, 1]
