"""Train on a user-supplied feature CSV, inferring each column's preprocessing from its name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.seasons import in_splits
from touchline.ml.families import LOGISTIC
from touchline.ml.imputer import MedianImputerModel
from touchline.ml.logistic import LogisticSettings, feature_coefficients
from touchline.ml.roles import RULE_KEY
from touchline.plans.features import CONTEXT_COLUMNS
from touchline.plans.predictors import predictor_path, save_predictor
from touchline.plans.preprocessing import IMPUTER_FOLDER, write_matrices
from touchline.plans.split_files import import_feature_csv
from touchline.plans.training import fit_and_save
from touchline.sources.reports import create_report_df

FEATURE_REPORT_SCHEMA = """
    feature_name string, fill_rule string, filled_count bigint, feature_role string,
    centre double, spread double, coef_loss double, coef_draw double, coef_win double
"""


def train_from_feature_csv(
    spark: SparkSession,
    csv_path: str,
    out_dir: str,
    drop: Sequence[str] = CONTEXT_COLUMNS,
    settings: LogisticSettings = LOGISTIC.defaults,
) -> DataFrame:
    """Fit a logistic regression on a CSV file or directory and return a per-feature report.

    Every column except ``id``, ``outcome`` and those in ``drop`` is a feature, and its name
    determines how it is imputed and scaled. The matrices, model and predictor are saved in
    ``out_dir``; the predictor scores unimputed rows with the same columns. Fails on an unknown
    outcome, a missing ``drop`` column or a string-valued feature.
    """
    parent_dir, _, name = csv_path.rstrip("/").rpartition("/")
    features = import_feature_csv(spark, parent_dir or ".", out_dir, drop, name)
    matrices = write_matrices(spark, out_dir, out_dir, drop=drop)
    model = fit_and_save(matrices, LOGISTIC, out_dir, settings)
    save_predictor(spark, model, out_dir, predictor_path(out_dir, LOGISTIC.name))

    imputer = MedianImputerModel.load(f"{out_dir}/{IMPUTER_FOLDER}")
    tier_counts = imputer.tier_counts(features.filter(in_splits("train")), []).collect()
    imputed_counts = {
        row.column_name: row.from_group + row.from_overall for row in tier_counts
    }
    feature_stats = {
        name: (
            matrices.schema[name].metadata[RULE_KEY],
            imputed_counts.get(name, 0),
            *scaling,
        )
        for name, *scaling in model.encoder.scaler.scales
    }
    coefs_by_label = feature_coefficients(model)
    rows = (
        (
            name,
            *feature_stats.get(name, [None] * 5),
            *(coefs[name] for coefs in coefs_by_label),
        )
        for name in coefs_by_label[0]
    )
    return create_report_df(spark, rows, FEATURE_REPORT_SCHEMA)
