"""Imputation and feature ablation experiments that refit the logistic regression."""

from collections.abc import Collection, Mapping, Sequence
from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.columns import SELECTED_ODDS_COLUMNS, prefix_with_sides
from touchline.concurrency import run_concurrently
from touchline.functions.outcomes import label_from_outcome
from touchline.functions.seasons import in_splits
from touchline.ml.families import LOGISTIC, fit_model
from touchline.ml.folds import Fold, make_expanding_folds
from touchline.ml.imputer import tier_count_aggregates
from touchline.ml.logistic import (
    LogisticSettings,
    max_concurrent_fits,
    select_example_features,
    final_objective,
    encode_scaled_examples,
)
from touchline.ml.roles import get_feature_columns
from touchline.operators import metrics
from touchline.plans.features import write_feature_table
from touchline.plans.form import FORM_METRICS, HEAD_TO_HEAD_METRICS
from touchline.plans.lineups import DEMOGRAPHIC_FEATURES, SKILL_FEATURES
from touchline.plans.predictors import match_pipeline
from touchline.plans.preprocessing import (
    FILL_RULES,
    fill_rules,
    prepare_matrices,
    filter_splits,
)
from touchline.plans.tactics import SIDE_TACTICS, TACTIC_DIFFERENCES
from touchline.sources.reports import create_report_df
from touchline.sources.storage import materialize_columns, new_output_path

Groupings = Mapping[str, Sequence[Sequence[str]]]

# Candidate grouping keys for median imputation of the odds, tactics and side averages.
IMPUTATION_GROUPINGS = {
    "league_season": [rule.group_by for rule in FILL_RULES],
    "league": [["league_id"], ["league_id"], []],
    "overall": [[], [], []],
}
FEATURE_GROUPS = {
    "calendar": (
        "stage",
        "match_year",
        "match_month",
        "match_importance",
        "match_phase",
    ),
    "form": prefix_with_sides(FORM_METRICS),
    "head_to_head": HEAD_TO_HEAD_METRICS,
    "tactics": (*SIDE_TACTICS, *TACTIC_DIFFERENCES),
    "build": DEMOGRAPHIC_FEATURES,
    "ratings": SKILL_FEATURES,
    "odds": SELECTED_ODDS_COLUMNS,
}

IMPUTATION_SCORES_SCHEMA = """
    fill_rule string, fold int, fit_rows bigint, holdout_rows bigint, from_group bigint,
    from_overall bigint, still_null bigint, filled_sum double, accuracy double, mean_accuracy double
"""
ABLATION_SCHEMA = """
    left_out string, feature_count int, train_rows bigint, val_rows bigint, objective double,
    val_accuracy double, val_log_loss double, loss_increase double
"""


def score_imputation_rules(
    features: DataFrame, groupings: Groupings = IMPUTATION_GROUPINGS
) -> DataFrame:
    """Report imputation stats and accuracy per grouping and expanding fold of the training seasons.

    The pipeline is fitted on each fold's unimputed rows, with the grouping passed as a param map,
    so holdout data does not leak into the medians or the scaling.
    """
    train = features.filter(in_splits("train")).withColumn(
        "label", label_from_outcome()
    )
    indexed, folds = make_expanding_folds(train)
    indexed, pipeline = materialize_columns(indexed), match_pipeline(features.columns)
    imputer = pipeline.getStages()[0]

    def evaluate_trial(trial: tuple[str, Fold]) -> tuple:
        name, fold = trial
        model = pipeline.fit(fold.fit_part(indexed), {imputer.groupBy: groupings[name]})
        holdout = fold.holdout_part(indexed)
        imputed_sum = F.expr("sum(IF(tier > 0, nvl(value, 0D), 0D))")
        _, *imputation_stats = (
            model.stages[0]
            .filled_cells(holdout)
            .agg(*tier_count_aggregates(), imputed_sum)
            .first()
        )
        return (
            *imputation_stats,
            model.transform(holdout).agg(metrics.accuracy()).first()[0],
        )

    spark = features.sparkSession
    trials = list(product(groupings, folds))
    results = dict(zip(trials, run_concurrently(spark, evaluate_trial, trials)))
    rows = (
        (
            name,
            *fold,
            *results[name, fold],
            fmean(results[name, cv_fold][-1] for cv_fold in folds),
        )
        for name, fold in trials
    )
    return create_report_df(spark, rows, IMPUTATION_SCORES_SCHEMA)


def score_feature_ablations(
    matrices: DataFrame,
    groups: Mapping[str, Collection[str]] = FEATURE_GROUPS,
    settings: LogisticSettings = LOGISTIC.defaults,
) -> DataFrame:
    """Refit the regression with all features, and without each group and its missing-value flags.

    ``loss_increase`` is the increase in validation log loss from dropping the group. All fits
    share one materialized copy of the scaled training rows.
    """
    train = filter_splits(matrices, "train")
    val = filter_splits(matrices, "val")
    scaled = encode_scaled_examples(train, get_feature_columns(matrices))
    trials = {"none": (), **groups}

    def evaluate_trial(name: str) -> tuple:
        excluded = {
            *trials[name],
            *(flag for rule in fill_rules(trials[name]) for flag in rule.flags),
        }
        features = [
            feature
            for feature in get_feature_columns(matrices)
            if feature not in excluded
        ]
        examples = select_example_features(scaled, features)
        model = fit_model(examples, settings)
        scores = model.transform(val).agg(
            F.count("*"), metrics.accuracy(), metrics.log_loss()
        )
        val_rows, *val_metrics = scores.first()
        counts = len(features), examples.row_count, val_rows
        return name, *counts, final_objective(model, examples), *val_metrics

    parallelism = max_concurrent_fits(scaled.row_count)
    results = run_concurrently(
        matrices.sparkSession, evaluate_trial, trials, parallelism
    )
    baseline_loss = results[0][-1]
    rows = (
        (*row, None if baseline_loss is None else row[-1] - baseline_loss)
        for row in results
    )
    return create_report_df(matrices.sparkSession, rows, ABLATION_SCHEMA)


def compare_fill_rules(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    groupings: Groupings = IMPUTATION_GROUPINGS,
) -> DataFrame:
    """Evaluate the regression on each fold for each median imputation grouping."""
    features = write_feature_table(
        spark, source_dir, out_dir or new_output_path(spark, "fill-rules")
    )
    return score_imputation_rules(features, groupings)


def feature_group_ablation(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    groups: Mapping[str, Collection[str]] = FEATURE_GROUPS,
) -> DataFrame:
    """What each group of features adds to the regression, measured on the validation season."""
    matrices = prepare_matrices(
        spark, source_dir, out_dir or new_output_path(spark, "ablation")
    )
    return score_feature_ablations(matrices, groups)
