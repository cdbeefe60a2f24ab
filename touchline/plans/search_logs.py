"""Result tables built from the per-fold trial log of hyperparameter searches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.ml.folds import FOLDS
from touchline.operators.latest import top_n_rows
from touchline.sources.storage import new_output_path
from touchline.sources.tables import read_table

SEARCH_KEY = ["search_id", "model_name"]
CONFIG_COLUMNS = ["config_no", "params", "mean_score"]
SCORE_DECIMALS = 6
BEST_PARAMS = "best_params"


def compute_config_scores(trials: DataFrame) -> DataFrame:
    """Return each config's latest ``params`` and its ``mean_score`` over each fold's latest trial.

    The mean is null if a fold is missing or failed. It is first rounded to a much higher precision,
    so that floating-point error cannot cause an exact half to round down.
    """
    sum_expr = " + ".join(
        f"max_by(score, IF(fold = {fold}, trial_id, NULL))" for fold in FOLDS
    )
    mean_expr = f"round(round(({sum_expr}) / {len(FOLDS)}, 13), {SCORE_DECIMALS})"
    return trials.groupBy(*SEARCH_KEY, "config_no").agg(
        F.max_by("params", "trial_id").alias("params"),
        F.expr(mean_expr).alias("mean_score"),
    )


def with_config_rank(settings: DataFrame) -> DataFrame:
    """Add each config's rank within its search. Ties share a rank, and failed configs rank last.

    The window runs over a search's distinct scores. These are accuracies rounded to six decimals,
    so a window partition has at most about a million rows regardless of the number of configs.
    """
    join_key = F.struct(*SEARCH_KEY, "mean_score").alias("_level")
    score_window = Window.partitionBy(*SEARCH_KEY).orderBy(
        F.desc_nulls_last("mean_score")
    )
    rank = F.sum("count").over(score_window) - F.col("count") + 1
    ranks = (
        settings.groupBy(*SEARCH_KEY, "mean_score")
        .count()
        .select(join_key, rank.cast("int").alias("config_rank"))
    )
    return settings.select("*", join_key).join(ranks, "_level").drop("_level")


def get_top_configs(settings: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` configs with a non-null score per search, numbered in ``place``."""
    scored = settings.filter("mean_score IS NOT NULL")
    return top_n_rows(
        scored, SEARCH_KEY, [F.desc("mean_score"), F.asc("config_no")], n, "place"
    )


def _read_config_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return compute_config_scores(read_table(spark, source_dir, "search_trials"))


def rank_search_configs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every logged config with its mean score and its rank within its search."""
    return with_config_rank(_read_config_scores(spark, source_dir))


def top_five_search_configs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top five configs of every logged search."""
    return get_top_configs(_read_config_scores(spark, source_dir), 5).select(
        *SEARCH_KEY, "place", *CONFIG_COLUMNS
    )


def export_best_params(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each search's best config as JSON, partitioned by model, and read the output back."""
    path = f"{out_dir or new_output_path(spark, 'search-logs')}/{BEST_PARAMS}"
    best_configs = get_top_configs(_read_config_scores(spark, source_dir), 1).select(
        *SEARCH_KEY, *CONFIG_COLUMNS
    )
    # Partition by a copy of model_name, since Spark omits partition columns from the data files.
    best_configs.withColumn("model", F.col("model_name")).write.partitionBy(
        "model"
    ).option("partitionOverwriteMode", "static").json(path, mode="overwrite")
    return spark.read.schema(best_configs.schema).json(path, recursiveFileLookup=True)
