"""Tests for how the scaler groups values by feature."""

import re

from tests.support import create_df
from touchline.ml.scaler import FeatureScaler, ScalingParams


def test_scaler_groups_by_column_index_and_computes_per_feature_stats(
    spark, monkeypatch, capsys
):
    def explain_and_collect(df):
        df.explain()
        return original_collect(df)

    train_df = create_df(
        spark, "b double, none double, a double", [(1.0, None, 7.0), (5.0, None, 7.0)]
    )
    original_collect = type(train_df).collect
    monkeypatch.setattr(type(train_df), "collect", explain_and_collect)

    scales = FeatureScaler(["b", "none", "a"]).fit(train_df).scales

    assert re.search(r"HashAggregate\(keys=\[_place#\d+\]", capsys.readouterr().out)
    expected = {"b": (3.0, 2.0), "none": (None, None), "a": (7.0, 1.0)}
    assert scales == tuple(
        ScalingParams(name, "numeric", *stats) for name, stats in expected.items()
    )
