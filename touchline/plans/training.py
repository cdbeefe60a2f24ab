"""Train a single model with given hyperparameters and evaluate it on held-out seasons.

Each job builds the matrices from the source tables first. To work from matrices that are already
stored, call ``fit_and_save`` and ``predict_splits`` directly.
"""

from pyspark.ml import Estimator, Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.concurrency import run_concurrently
from touchline.functions.outcomes import OUTCOMES
from touchline.functions.seasons import SPLIT_SEASONS
from touchline.ml.classifiers import TwoClassBoosting
from touchline.ml.families import (
    BOOST_LEAFWISE,
    BOOST_SAMPLED,
    FOREST,
    GRADIENT_BOOST,
    LOGISTIC,
    Family,
    Model,
    Settings,
    encode_examples,
    fit_model,
)
from touchline.ml.logistic import (
    LogisticSettings,
    feature_coefficients,
    encode_pca_examples,
    final_objective,
)
from touchline.ml.model import SCORE_COLUMNS
from touchline.ml.one_vs_rest import OneVsRest
from touchline.ml.persistence import save_stage
from touchline.ml.roles import get_feature_columns
from touchline.ml.stages import FeatureAssembler
from touchline.ml.trees import BoostingSettings, ForestSettings
from touchline.ml.weights import balanced_weights, lookup_by_label, label_counts
from touchline.operators import metrics
from touchline.plans.features import write_feature_table
from touchline.plans.preprocessing import (
    MODEL_FEATURES,
    fit_imputer,
    build_labelled_matrix,
    prepare_matrices,
    filter_splits,
)
from touchline.sources.reports import create_report_df
from touchline.sources.storage import materialize, new_output_path

MODELLED_SEASONS = tuple(
    season for seasons in SPLIT_SEASONS.values() for season in seasons
)


def model_path(out_dir: str, family_name: str) -> str:
    """Return the path where a family's model is saved."""
    return f"{out_dir}/models/{family_name}"


def fit_to_matrices(matrices: DataFrame, settings: Settings) -> Model:
    """Fit a model on the training split, using all feature columns in the matrices."""
    train = filter_splits(matrices, "train")
    validation = filter_splits(matrices, "val")
    return fit_model(
        encode_examples(train, get_feature_columns(matrices), settings, validation),
        settings,
    )


def fit_and_save(
    matrices: DataFrame, family: Family, out_dir: str, settings: Settings | None = None
) -> Model:
    """Fit a model on the training split, by default with its family's settings, and save it."""
    model = fit_to_matrices(matrices, settings or family.defaults)
    save_stage(matrices.sparkSession, model, model_path(out_dir, family.name))
    return model


def predict_splits(model: Model, matrices: DataFrame, *splits: str) -> DataFrame:
    """Return the true label, prediction and probabilities for each row in the given splits."""
    return model.transform(filter_splits(matrices, *splits)).select(
        "id", "split", "label", *SCORE_COLUMNS
    )


def _train_and_predict(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None,
    family: Family,
    settings: Settings,
) -> tuple[Model, DataFrame]:
    out_dir = out_dir or new_output_path(spark, family.name)
    matrices = prepare_matrices(spark, source_dir, out_dir)
    model = fit_and_save(matrices, family, out_dir, settings)
    return model, predict_splits(model, matrices, "val", "test")


def train_logistic(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    settings: LogisticSettings = LOGISTIC.defaults,
) -> DataFrame:
    """Train and save the logistic regression, and predict the held-out seasons."""
    return _train_and_predict(spark, source_dir, out_dir, LOGISTIC, settings)[1]


def train_random_forest(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    settings: ForestSettings = FOREST.defaults,
) -> DataFrame:
    """Train and save the class-weighted random forest, and predict the held-out seasons."""
    return _train_and_predict(spark, source_dir, out_dir, FOREST, settings)[1]


def train_gradient_boosting(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    settings: BoostingSettings = GRADIENT_BOOST.defaults,
) -> DataFrame:
    """Train and save boosted trees with a fixed number of rounds; predict the held-out seasons."""
    return _train_and_predict(spark, source_dir, out_dir, GRADIENT_BOOST, settings)[1]


def train_sampled_boosting(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    settings: BoostingSettings = BOOST_SAMPLED.defaults,
) -> DataFrame:
    """Train and save shallow boosted trees with row and feature subsampling and early stopping.

    Returns the held-out predictions, with the number of boosting rounds used.
    """
    model, predictions = _train_and_predict(
        spark, source_dir, out_dir, BOOST_SAMPLED, settings
    )
    return predictions.withColumn("rounds_used", F.lit(model.ensemble.tree_count))


def train_leafwise_boosting(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    settings: BoostingSettings = BOOST_LEAFWISE.defaults,
) -> DataFrame:
    """Train and save deep, class-weighted boosted trees with a leaf limit and early stopping.

    Returns the held-out predictions, with the number of boosting rounds used.
    """
    model, predictions = _train_and_predict(
        spark, source_dir, out_dir, BOOST_LEAFWISE, settings
    )
    return predictions.withColumn("rounds_used", F.lit(model.ensemble.tree_count))


def train_one_vs_rest(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    learner: Estimator | None = None,
) -> DataFrame:
    """Train and save one binary classifier per outcome, and predict the held-out seasons.

    ``learner`` is any classifier that outputs probabilities for a ``features`` vector, by default
    subsampled boosting. Training rows are class-weighted, and the validation season is used only
    for early stopping. The result has each outcome's raw score, its score normalised over the three
    outcomes, and the number of boosting rounds its model uses.
    """
    out_dir = out_dir or new_output_path(spark, "one_vs_rest")
    matrices = prepare_matrices(spark, source_dir, out_dir)
    is_val = F.col("split") == "val"
    class_weight = lookup_by_label(
        balanced_weights(label_counts(filter_splits(matrices, "train")))
    )
    fit_columns = {
        "weight": F.when(is_val, 1.0).otherwise(class_weight),
        "is_val": is_val,
    }
    learner = learner or TwoClassBoosting()
    stages = [
        FeatureAssembler(sorted(get_feature_columns(matrices))),
        OneVsRest(learner, weightCol="weight", validationIndicatorCol="is_val"),
    ]
    model = Pipeline(stages=stages).fit(
        filter_splits(matrices, "train", "val").withColumns(fit_columns)
    )
    save_stage(spark, model, model_path(out_dir, "one_vs_rest"))

    rounds = F.lit(model.stages[-1].rounds).cast("array<int>")
    array_columns = {
        "score": F.col("scores"),
        "p": F.col("probabilities"),
        "rounds": rounds,
    }
    outcome_columns = (
        values[label].alias(f"{prefix}_{outcome.lower()}")
        for prefix, values in array_columns.items()
        for label, outcome in enumerate(OUTCOMES)
    )
    scored = model.transform(filter_splits(matrices, "val", "test"))
    return scored.select(
        "id", "split", "label", F.col("prediction").cast("byte"), *outcome_columns
    )


def logistic_coefficients(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    settings: LogisticSettings = LOGISTIC.defaults,
) -> DataFrame:
    """Return each standardised feature's coefficient per outcome, and the final objective value."""
    matrices = prepare_matrices(
        spark, source_dir, out_dir or new_output_path(spark, "coefficients")
    )
    train = encode_pca_examples(filter_splits(matrices, "train"), MODEL_FEATURES)
    model = fit_model(train, settings)
    objective = final_objective(model, train)
    rows = (
        (label, name, coefficient, train.row_count, objective)
        for label, coefficients in enumerate(feature_coefficients(model))
        for name, coefficient in coefficients.items()
    )
    schema = (
        "label tinyint, feature_name string, coefficient double, "
        "train_rows bigint, objective double"
    )
    return create_report_df(spark, rows, schema)


def season_backtest(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    settings: LogisticSettings = LOGISTIC.defaults,
) -> DataFrame:
    """Backtest each season, fitting the median imputer, scaling and model on all earlier seasons.

    ``baseline_accuracy`` is the accuracy of always predicting the training data's majority class.
    """
    features = write_feature_table(
        spark, source_dir, out_dir or new_output_path(spark, "backtest")
    )
    features = features.filter(F.col("season").isin(*MODELLED_SEASONS))
    seasons = sorted(
        row.season for row in features.select("season").distinct().collect()
    )

    def evaluate_season(season: str) -> tuple[str, int, int, float, float]:
        history = features.filter(F.col("season") < season)
        imputer = fit_imputer(history)
        train = encode_pca_examples(
            materialize(build_labelled_matrix(history, imputer)), MODEL_FEATURES
        )
        majority_label = min(
            train.label_counts, key=lambda label: (-train.label_counts[label], label)
        )
        holdout = build_labelled_matrix(
            features.filter(F.col("season") == season), imputer
        )
        scored = fit_model(train, settings).transform(holdout)
        baseline_accuracy = F.avg((F.col("label") == majority_label).cast("int"))
        scores = scored.agg(F.count("*"), metrics.accuracy(), baseline_accuracy).first()
        return season, train.row_count, *scores

    schema = (
        "season string, fit_rows bigint, scored_rows bigint, "
        "accuracy double, baseline_accuracy double"
    )
    return create_report_df(
        spark, run_concurrently(spark, evaluate_season, seasons[1:]), schema
    )
