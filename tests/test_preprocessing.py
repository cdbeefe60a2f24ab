"""Tests for the imputer, the scaler and the preprocessing output tables."""

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df, run_sql, collect_sorted_tuples
from touchline.functions.seasons import SPLITS
from touchline.ml.imputer import ImputationRule, MedianImputer, MedianImputerModel
from touchline.ml.scaler import FeatureScaler, FeatureScalerModel, sort_by_role
from touchline.plans import features_sql, preprocessing
from touchline.plans.features import FEATURE_TABLE, FEATURE_TABLE_SCHEMA, FEATURES
from touchline.sources.csv_files import read_csv
from touchline.sources.tables import read_table

SCHEMA = "id int, g string, x double, empty double, y double"
RULES = (
    ImputationRule(("x", "empty"), "_missing", ("g",)),
    ImputationRule(("y",), "_missing"),
)
TRAIN = [
    (1, "a", 1.0, None, 0.0),
    (2, "a", 2.0, None, 3.0),
    (3, "b", None, None, None),
    (4, None, 9.0, None, 4.0),
]
TEST_ROWS = [
    (n, group, None, None, None) for n, group in enumerate(["a", "b", "unseen", None])
]


def test_imputer_uses_group_median_then_falls_back_to_overall_median(spark, tmp_path):
    MedianImputer(*RULES).fit(create_df(spark, SCHEMA, TRAIN)).save(
        f"{tmp_path}/imputer"
    )
    imputer = MedianImputerModel.load(f"{tmp_path}/imputer")
    test_df = create_df(spark, SCHEMA, [*TEST_ROWS, (4, "a", 0.0, 7.0, 8.0)])

    assert collect_sorted_tuples(
        imputer.transform(test_df), "id", "x", "x_missing", "empty", "y", "y_missing"
    ) == [
        (0, 1.5, 1, None, 3.0, 1),
        (1, 2.0, 1, None, 3.0, 1),
        (2, 2.0, 1, None, 3.0, 1),
        (3, 2.0, 1, None, 3.0, 1),
        (4, 0.0, 0, 7.0, 8.0, 0),
    ]
    assert sorted(imputer.tier_counts(test_df, []).collect()) == [
        ("empty", 5, 1, 0, 0, 4),
        ("x", 5, 1, 1, 3, 0),
        ("y", 5, 1, 0, 4, 0),
    ]


def test_scaler_skips_flags_and_ordinals_and_uses_unit_scale_for_constants(
    spark, tmp_path
):
    schema = "stage int, x_missing int, x double, constant double, empty double"
    rows = [(3, 0, 1.0, 0.5, None), (5, 1, 5.0, 0.5, None), (7, 1, None, 0.5, None)]
    train_df = create_df(spark, schema, rows)
    test_df = create_df(spark, schema, [(9, 1, 7.0, 2.5, 1.0), (1, 0, None, 0.5, None)])
    FeatureScaler(train_df.columns).fit(train_df).save(f"{tmp_path}/scaler")

    scaler = FeatureScalerModel.load(f"{tmp_path}/scaler")
    scaled_df = scaler.transform(test_df)

    assert scaled_df.columns == ["x", "constant", "empty", "x_missing", "stage"]
    assert scaled_df.collect() == [(2.0, 2.0, None, 1, 9), (None, 0.0, None, 0, 1)]
    assert sort_by_role(train_df.columns) == scaled_df.columns


def test_imputer_and_scaler_compose_as_mllib_stages(spark):
    train_df = create_df(spark, SCHEMA, TRAIN)

    model = Pipeline(
        stages=[MedianImputer(*RULES), FeatureScaler(["x", "x_missing"])]
    ).fit(train_df)

    moments = model.transform(train_df).agg(F.avg("x"), F.stddev_pop("x"))
    assert moments.first() == pytest.approx((0, 1))


def test_param_map_overrides_one_fit_without_mutating_imputer(spark):
    imputer = MedianImputer(*RULES)
    train_df = create_df(spark, SCHEMA, TRAIN)

    def impute_first_row(params: dict) -> dict:
        return (
            imputer.fit(train_df, params)
            .transform(create_df(spark, SCHEMA, TEST_ROWS))
            .first()
            .asDict()
        )

    row = impute_first_row(
        {imputer.columns: [["y"], []], imputer.flagSuffixes: ["_gap", ""]}
    )
    assert row == {"id": 0, "g": "a", "x": None, "empty": None, "y": 1.5, "y_gap": 1}
    assert impute_first_row({imputer.groupBy: [[], []]})["x"] == 2.0
    assert impute_first_row({imputer.columns: [[], []]}) == dict(
        zip(train_df.columns, TEST_ROWS[0])
    )
    assert impute_first_row({})["x"] == 1.5
    with pytest.raises(ValueError, match="one entry per rule"):
        impute_first_row({imputer.groupBy: [[]]})


def test_unfitted_pipeline_preserves_params_after_save_and_load(spark, tmp_path):
    train_df = create_df(spark, SCHEMA, TRAIN)
    test_df = create_df(spark, SCHEMA, TEST_ROWS)
    pipeline = Pipeline(
        stages=[MedianImputer(*RULES), FeatureScaler(["x", "y"], ["y"])]
    )
    pipeline.save(f"{tmp_path}/pipeline")

    loaded = Pipeline.load(f"{tmp_path}/pipeline")

    scaler = loaded.getStages()[1]
    assert_same_rows(
        loaded.fit(train_df).transform(test_df),
        pipeline.fit(train_df).transform(test_df),
    )
    assert scaler.fit(train_df).scales[1] == ("y", "ordinal", 0, 1)
    assert scaler.fit(train_df, {scaler.inputCols: ["id"]}).scales[0][:3] == (
        "id",
        "numeric",
        2.5,
    )


def test_feature_table_matches_schema_reference_sql_and_csv_export(
    spark, small_dir, prepared_dir
):
    df = read_table(spark, prepared_dir, FEATURE_TABLE)

    assert (len(df.columns), len(FEATURES), len(preprocessing.MISSING_FLAGS)) == (
        86,
        79,
        66,
    )
    assert df.schema == FEATURE_TABLE_SCHEMA
    assert_same_rows(df, run_sql(features_sql.FEATURE_ROWS, small_dir))
    assert_same_rows(
        read_csv(spark, prepared_dir, f"{FEATURE_TABLE}.csv", df.schema), df
    )


@pytest.mark.parametrize("split", SPLITS)
def test_each_split_is_exported_as_csv(spark, prepared_dir, matrices, split):
    split_df = preprocessing.filter_splits(matrices, split)

    expected = {
        "features": split_df.drop("label", "split"),
        "labels": split_df.select("id", "label"),
    }
    for kind, df in expected.items():
        assert_same_rows(
            read_csv(spark, prepared_dir, f"{split}_{kind}.csv", df.schema), df
        )


def test_labelled_matrix_rejects_unknown_outcome_or_missing_column(spark, prepared_dir):
    df = read_table(spark, prepared_dir, FEATURE_TABLE)
    imputer = MedianImputerModel.load(f"{prepared_dir}/{preprocessing.IMPUTER_FOLDER}")

    invalid_df = preprocessing.build_labelled_matrix(
        df.withColumn("outcome", F.lit("Void")), imputer
    )
    with pytest.raises(Exception, match="unknown outcome: Void"):
        invalid_df.select("label").collect()
    with pytest.raises(ValueError, match="absent: home_team_api_id"):
        preprocessing.build_labelled_matrix(df.drop("home_team_api_id"), imputer)
