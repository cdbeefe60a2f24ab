"""Tests that bounds estimated from downsampled values contain the exact medians."""

import numpy as np
import pytest

from touchline.operators.quantiles import exact_medians, median_brackets


@pytest.mark.parametrize("partitions", [1, 24])
def test_brackets_are_narrow_and_medians_are_exact(spark, partitions):
    column_exprs = {
        "rising": "double(id)",
        "skewed": "exp(id * 7919 % 10007 / 500)",
        "gappy": "IF(id % 3 = 0, double(hash(id)), NULL)",
        "rare": "IF(id % 5000 = 0, double(id), NULL)",
    }
    columns = (f"{sql} AS {name}" for name, sql in column_exprs.items())
    df = spark.range(0, 100_000, 1, partitions).selectExpr(*columns)

    brackets = median_brackets(df, list(column_exprs))
    medians_df = exact_medians(df, dict.fromkeys(column_exprs, ())).select(
        "column_name", "median"
    )

    table = df.toArrow()
    sorted_values = {
        name: np.sort(table[name].drop_null().to_numpy()) for name in column_exprs
    }
    assert dict(medians_df.collect()) == {
        name: np.median(values) for name, values in sorted_values.items()
    }
    assert set(brackets) == {"rising", "skewed", "gappy"}
    for name, (low, high) in brackets.items():
        values = sorted_values[name]
        assert (
            low <= values[(len(values) - 1) // 2] and values[len(values) // 2] <= high
        )
        assert np.mean((values >= low) & (values <= high)) < 0.1
