"""Tests that block scoring matches inline scoring in the scan stage."""

import pytest

from tests.support import assert_same_rows
from tests.test_trees import FEATURES, make_classification_df
from touchline.ml import block_scoring, forest, tree_model
from touchline.ml.binned_rows import BinnedRows
from touchline.ml.families import fit_model
from touchline.ml.persistence import load_stage
from touchline.ml.trees import BoostingSettings, ForestSettings


@pytest.mark.parametrize(
    "settings",
    [
        ForestSettings(6),
        ForestSettings(2, min_samples_split=10**4),
        BoostingSettings(2, 0.3, 2),
    ],
    ids=["forest", "no splits", "boosting"],
)
def test_block_scoring_uses_cross_join_and_matches_inline_scoring(
    spark, tmp_path, monkeypatch, settings
):
    monkeypatch.setattr(forest, "NODES_PER_GROVE", 300)
    model = fit_model(
        BinnedRows.of(make_classification_df(spark, 0), FEATURES), settings
    )
    model.save(f"{tmp_path}/model")
    duplicated_df = make_classification_df(spark, 300).union(
        make_classification_df(spark, 300)
    )
    expected = model.transform(duplicated_df).toArrow()
    monkeypatch.setattr(tree_model, "NODES_IN_SCAN", 0)
    monkeypatch.setattr(block_scoring, "VALUES_PER_BLOCK", 1000)

    scored_df = load_stage(spark, f"{tmp_path}/model").transform(duplicated_df)

    assert_same_rows(scored_df, expected)
    plan = scored_df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "Subquery" not in plan
    assert model.transform(make_classification_df(spark, 0, rows=0)).isEmpty()
