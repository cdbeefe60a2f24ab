"""Evaluate logged forecasts and bookmaker odds against actual match results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.columns import SELECTED_BOOKMAKERS, get_odds_columns
from touchline.functions.outcomes import (
    DRAW,
    LABELS,
    LOSS,
    PROBABILITY_COLUMNS,
    WIN,
    has_result,
    label_from_goals,
)
from touchline.functions.seasons import SPLITS, in_splits, split_from_season
from touchline.functions.sql_text import format_identifiers
from touchline.operators import metrics
from touchline.sources.storage import materialize
from touchline.sources.tables import read_table

MODEL_KEY = ["model_name"]


def played_matches(matches: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return completed matches with their league, season, true ``label`` and any extra columns."""
    return matches.filter(has_result()).select(
        "match_api_id",
        "league_id",
        "season",
        label_from_goals().alias("label"),
        *extra_columns,
    )


def has_pick() -> Column:
    """Check whether a forecast's ``pick`` is one of the three outcome labels."""
    return F.col("pick").isin(*LABELS)


def has_probabilities() -> Column:
    """Check whether all three of a forecast's probabilities are non-null."""
    return F.expr(
        " AND ".join(f"{column} IS NOT NULL" for column in PROBABILITY_COLUMNS)
    )


def join_forecasts_to_results(
    forecasts: DataFrame,
    results: DataFrame,
    picks: bool = False,
    probabilities: bool = False,
) -> DataFrame:
    """Join forecasts to match results, optionally requiring a valid pick, probabilities or both.

    Duplicate deliveries are dropped; a match rescored under a new forecast id counts separately.
    """
    columns = ["forecast_id", *MODEL_KEY, "match_api_id"]
    if picks:
        forecasts = forecasts.filter(has_pick())
        columns.append("pick AS prediction")
    if probabilities:
        forecasts = forecasts.filter(has_probabilities())
        columns.extend(PROBABILITY_COLUMNS)
    return forecasts.selectExpr(*columns).distinct().join(results, "match_api_id")


def _load_settled_forecasts(
    spark: SparkSession, source_dir: str, **filters: bool
) -> DataFrame:
    results = played_matches(read_table(spark, source_dir, "league_matches"))
    return join_forecasts_to_results(
        read_table(spark, source_dir, "forecasts"), results, **filters
    )


def evaluate_forecasts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each model's accuracy, macro F1 and macro AUC over the same complete forecasts."""
    settled = _load_settled_forecasts(spark, source_dir, picks=True, probabilities=True)
    predictions = materialize(
        settled.select(*MODEL_KEY, "label", "prediction", *PROBABILITY_COLUMNS)
    )
    return metrics.summary_scores(predictions, MODEL_KEY).withColumnRenamed(
        "row_count", "forecast_count"
    )


def confusion_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, including cells with a zero count."""
    counts = metrics.confusion_counts(
        _load_settled_forecasts(spark, source_dir, picks=True), MODEL_KEY
    )
    return counts.toDF(*MODEL_KEY, "true_label", "pick", "forecast_count")


def classification_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each model's per-class precision, recall and F1, their averages, and accuracy."""
    return metrics.label_report(
        _load_settled_forecasts(spark, source_dir, picks=True), MODEL_KEY
    )


def auc_one_vs_rest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the exact one-vs-rest AUC for each model and outcome."""
    return metrics.exact_auc(
        _load_settled_forecasts(spark, source_dir, probabilities=True), MODEL_KEY
    )


def approx_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate one-vs-rest AUC within 0.004, for logs with too many distinct scores to sort."""
    settled = _load_settled_forecasts(spark, source_dir, probabilities=True)
    predictions = materialize(settled.select(*MODEL_KEY, "label", *PROBABILITY_COLUMNS))
    return metrics.binned_auc(predictions, MODEL_KEY).withColumnRenamed(
        "auc", "approx_auc"
    )


def multiclass_log_loss(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each model's log loss per season, which penalises confident wrong predictions."""
    return (
        _load_settled_forecasts(spark, source_dir, probabilities=True)
        .groupBy(*MODEL_KEY, "season")
        .agg(F.count("*").alias("forecast_count"), metrics.log_loss().alias("log_loss"))
    )


def accuracy_by_league_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each model's accuracy per league and season with an always-home-win baseline."""
    aggregations = {
        "forecast_count": F.count("*"),
        "accuracy": metrics.accuracy(),
        "home_win_share": F.avg((F.col("label") == WIN).cast("int")),
    }
    leagues = read_table(spark, source_dir, "leagues").withColumnRenamed(
        "id", "league_id"
    )
    countries = read_table(spark, source_dir, "countries").withColumnRenamed(
        "id", "country_id"
    )
    return (
        _load_settled_forecasts(spark, source_dir, picks=True)
        .groupBy(*MODEL_KEY, "league_id", "season")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .join(leagues, "league_id", "left")
        .join(countries, "country_id", "left")
        .select(
            *MODEL_KEY,
            "league_id",
            "season",
            "league_name",
            "country_name",
            *aggregations,
        )
    )


def select_best_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Select the logged model with the highest validation accuracy, breaking ties by name.

    Test metrics are reported only for that model, so the test season cannot bias the selection.
    """
    in_val = in_splits("val")
    in_test = in_splits("test")
    is_correct = (F.col("label") == F.col("prediction")).cast("int")
    scores = materialize(
        _load_settled_forecasts(spark, source_dir, picks=True)
        .filter(in_splits("val", "test"))
        .groupBy(*MODEL_KEY)
        .agg(
            F.count_if(in_val).alias("val_count"),
            F.avg(F.when(in_val, is_correct)).alias("val_accuracy"),
            F.count_if(in_test).alias("test_count"),
            F.avg(F.when(in_test, is_correct)).alias("test_accuracy"),
        )
        .filter("val_count > 0")
    )
    best_model = scores.orderBy(F.desc("val_accuracy"), *MODEL_KEY).first()
    if best_model is None:
        raise ValueError(
            "no model has a forecast for a played match of the validation season"
        )
    is_best = F.col("model_name") == best_model.model_name
    return scores.select(
        *MODEL_KEY,
        "val_count",
        "val_accuracy",
        is_best.alias("is_best"),
        *(
            F.when(is_best, F.col(name)).alias(name)
            for name in ("test_count", "test_accuracy")
        ),
    )


def bookmaker_baseline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Evaluate each selected bookmaker's favourite as a baseline classifier for the models."""
    stack_args = ", ".join(
        f"'{name}', {format_identifiers(get_odds_columns(name))}"
        for name in SELECTED_BOOKMAKERS
    )
    favourite_expr = f"""CASE least(home_win, draw, away_win)
                    WHEN away_win THEN {LOSS} WHEN draw THEN {DRAW} ELSE {WIN} END"""
    return (
        read_table(spark, source_dir, "league_matches")
        .filter(has_result() & in_splits(*SPLITS))
        .select(
            split_from_season().alias("split"),
            label_from_goals().alias("label"),
            F.expr(
                f"stack({len(SELECTED_BOOKMAKERS)}, {stack_args}) AS (bookmaker, home_win, draw, away_win)"
            ),
        )
        .filter("home_win > 0 AND draw > 0 AND away_win > 0")
        .withColumn("prediction", F.expr(favourite_expr))
        .groupBy("bookmaker", "split")
        .agg(
            F.count("*").alias("match_count"),
            metrics.accuracy().alias("accuracy"),
            metrics.macro_f1().alias("macro_f1"),
        )
    )


def forecast_calibration(
    spark: SparkSession, source_dir: str, bands: int = 10
) -> DataFrame:
    """Compare each model's predicted probabilities with the observed outcome frequencies.

    Returns one row per model, outcome and probability band, numbered from 1. Accuracy and AUC
    depend only on how the probabilities rank; this shows whether they are well calibrated.
    """
    band_expr = f"least(greatest(int(floor(probability * {bands})) + 1, 1), {bands})"
    return (
        metrics.explode_one_vs_rest(
            _load_settled_forecasts(spark, source_dir, probabilities=True), MODEL_KEY
        )
        .withColumnRenamed("score", "probability")
        .groupBy(*MODEL_KEY, "label", F.expr(band_expr).alias("band"))
        .agg(
            F.count("*").alias("forecast_count"),
            F.avg("probability").alias("mean_probability"),
            F.avg(F.col("is_positive").cast("int")).alias("observed_share"),
        )
    )


def forecasts_against_market(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each model's log loss per season with the market's on the same matches.

    Implied probabilities are the inverse odds, summed over the selected bookmakers with complete
    odds for the match and normalised to sum to 1. A positive ``edge`` means the model did better.
    """
    matches = read_table(spark, source_dir, "league_matches")
    inverse_odds_sql = ", ".join(
        _sum_inverse_odds_sql(outcome_suffix) for outcome_suffix in "adh"
    )
    results_with_odds = played_matches(
        matches, F.expr(f"array({inverse_odds_sql}) AS implied")
    ).filter("implied[0] > 0")
    market_loss_expr = "-ln(implied[label] / (implied[0] + implied[1] + implied[2]))"
    return (
        join_forecasts_to_results(
            read_table(spark, source_dir, "forecasts"),
            results_with_odds,
            probabilities=True,
        )
        .groupBy(*MODEL_KEY, "season")
        .agg(
            F.count("*").alias("forecast_count"),
            metrics.log_loss().alias("log_loss"),
            F.avg(F.expr(market_loss_expr)).alias("market_log_loss"),
        )
        .withColumn("edge", F.col("market_log_loss") - F.col("log_loss"))
    )


def _sum_inverse_odds_sql(outcome_suffix: str) -> str:
    def build_inverse_odds_sql(bookmaker: str) -> str:
        has_complete_odds = " AND ".join(
            f"{column} > 0" for column in get_odds_columns(bookmaker)
        )
        return (
            f"IF({has_complete_odds}, try_divide(1, {bookmaker}{outcome_suffix}), 0D)"
        )

    return " + ".join(map(build_inverse_odds_sql, SELECTED_BOOKMAKERS))
