"""Tests for encoding logistic regression training examples."""

import numpy as np

from touchline.ml import logistic, model
from touchline.sources.storage import materialize


def test_pca_vectors_are_materialized_once_and_decorrelated_across_all_rows(
    spark, monkeypatch
):
    def spy_materialize(df):
        materialized_dfs.append(df)
        return materialize(df)

    materialized_dfs = []
    for module in (logistic, model):
        monkeypatch.setattr(module, "materialize", spy_materialize)
    feature_exprs = [
        "id % 7 AS x",
        "id % 5 + x AS y",
        "x - y AS gap",
        "int(id = 899) AS rare",
    ]
    train_df = spark.range(900).selectExpr(
        "id", "tinyint(id % 3) AS label", *feature_exprs
    )

    examples = logistic.encode_pca_examples(train_df, ["x", "y", "gap", "rare"])

    vectors = np.array([row[model.VECTOR_COLUMN] for row in examples.vectors.collect()])
    assert len(materialized_dfs) == 1 and vectors.shape == (900, 3)
    np.testing.assert_allclose(np.corrcoef(vectors.T), np.eye(3), atol=1e-9)
