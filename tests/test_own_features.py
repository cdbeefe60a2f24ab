"""Tests for training from a feature CSV with user-defined columns."""

import numpy as np
import pandas as pd
import pytest
from touchline.ml.roles import get_feature_columns, with_feature_metadata
from touchline.plans.features import CONTEXT_COLUMNS, FEATURE_TABLE
from touchline.plans.own_features import train_from_feature_csv
from touchline.plans.preprocessing import MATRICES_TABLE

KEYS = ["id", "outcome", *CONTEXT_COLUMNS]
TREATMENTS = {
    "stage": ("none", "ordinal"),
    "diff_speed": ("none", "numeric"),
    "home_buildupplayspeed": ("tactics", "numeric"),
    "b365_gap": ("odds", "numeric"),
    "home_avg_x": ("player_attr", "numeric"),
    "away_avg_never": ("player_attr", "numeric"),
    "rest.days (home)": ("none", "numeric"),
    "home_avg_keeper_missing": ("none", "flag"),
}


@pytest.fixture(scope="module")
def own(prepared_dir) -> pd.DataFrame:
    """Return a few standard features plus synthetic ones with nulls, one of which predicts wins."""
    features = pd.read_parquet(f"{prepared_dir}/{FEATURE_TABLE}.parquet").sort_values(
        "id"
    )
    noise = np.random.default_rng(1).normal(size=len(features))
    synthetic_columns = {
        "b365_gap": features.b365a - features.b365h,
        "home_avg_x": (2 * (features.outcome == "Win") + noise).where(
            features.id % 5 > 0
        ),
        "away_avg_never": np.nan,
        "rest.days (home)": (features.id % 9).where(features.id % 4 > 0),
        "home_avg_keeper_missing": features.id % 2,
    }
    return features.assign(**synthetic_columns)[[*TREATMENTS, *KEYS]]


def test_trains_when_no_feature_needs_imputation_or_scaling(spark, own, tmp_path):
    own[[*KEYS, "stage"]].assign(note="text").to_csv(tmp_path / "own.csv", index=False)

    drop_columns = [*CONTEXT_COLUMNS, "note"]
    report = train_from_feature_csv(
        spark, f"{tmp_path}/own.csv", str(tmp_path), drop_columns
    )

    assert [row.feature_name for row in report.collect()] == ["stage", "intercept"]


@pytest.mark.parametrize(
    ("spoil", "message"),
    [
        (lambda df: df.assign(outcome="Void"), "unknown outcome: Void"),
        (lambda df: df.drop(columns="prev_season"), "absent: prev_season"),
        (lambda df: df.assign(weather="rain"), "weather cannot hold rain"),
    ],
    ids=["outcome", "absent column", "text"],
)
def test_invalid_feature_csv_raises(spark, own, tmp_path, spoil, message):
    spoil(own).to_csv(tmp_path / "own.csv", index=False)

    with pytest.raises(Exception, match=message):
        train_from_feature_csv(spark, f"{tmp_path}/own.csv", str(tmp_path))


def test_only_numeric_columns_can_be_marked_as_features(spark):
    df = spark.sql("SELECT 'rain' AS weather")

    with pytest.raises(ValueError, match="weather is not numeric"):
        with_feature_metadata(df, {"weather": "none"})
    with pytest.raises(ValueError, match="no column is marked"):
        get_feature_columns(df)
