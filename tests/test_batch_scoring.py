"""Tests for vectorized batch scoring of ensembles with many small trees."""

from tests.support import collect_sorted_tuples
from tests.test_trees import FEATURES, make_classification_df
from touchline.ml import forest, tree_model
from touchline.ml.binned_rows import BinnedRows
from touchline.ml.families import fit_model
from touchline.ml.trees import ForestSettings


def test_batch_scoring_avoids_shuffle_and_matches_sql_scoring(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(forest, "NODES_PER_GROVE", 3000)
    model = fit_model(
        BinnedRows.of(make_classification_df(spark, 0), FEATURES),
        ForestSettings(180, max_depth=4),
    )

    scored_df = model.transform(make_classification_df(spark, 1000))

    scored_df.explain()
    plan = capsys.readouterr().out
    assert "ArrowEvalPython" in plan and "Exchange" not in plan
    assert model.transform(make_classification_df(spark, 0, rows=0)).isEmpty()
    monkeypatch.setattr(tree_model, "STEPS_IN_SQL", 10**6)
    sql_scored_df = model.transform(make_classification_df(spark, 1000))
    assert collect_sorted_tuples(
        scored_df, *scored_df.columns
    ) == collect_sorted_tuples(sql_scored_df, *sql_scored_df.columns)
