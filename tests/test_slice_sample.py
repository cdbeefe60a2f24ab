"""Tests for the sampling step that detects hot keys."""

from touchline.operators.slicing import SLICE_COLUMN, slice_hot_keys


def test_rows_are_sampled_before_split_points_are_built(spark, monkeypatch):
    def spy_sample(df, *args):
        sampled_columns.append(df.columns)
        return original_sample(df, *args)

    skewed_df = spark.range(400_000).selectExpr("0 AS player", "id")
    sampled_columns = []
    original_sample = type(skewed_df).sample
    monkeypatch.setattr(type(skewed_df), "sample", spy_sample)

    slice_sizes = dict(
        slice_hot_keys(skewed_df, ["player"], ["id"])
        .groupBy(SLICE_COLUMN)
        .count()
        .collect()
    )

    assert sampled_columns[0] == ["player", "id"]
    assert sum(slice_sizes.values()) == 400_000 and max(slice_sizes.values()) < 200_000
