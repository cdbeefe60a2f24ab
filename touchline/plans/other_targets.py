"""Predict any match column from the home team's class frequencies and report per-class metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.sql_text import quoted
from touchline.ml.label_index import LabelIndexer
from touchline.operators.class_metrics import class_report
from touchline.operators.lookup import materialize_lookup
from touchline.plans.preprocessing import filter_splits, with_split
from touchline.sources.storage import new_output_path
from touchline.sources.tables import read_table, store_table

CLASS_PREDICTIONS_TABLE = "class_predictions"


def compute_class_frequencies(train: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a ``record`` per key of label proportions (``scores``) and the mode (``prediction``)."""
    counts = train.groupBy(*keys, "label").agg(F.count("*").alias("rows"))
    stats_by_key = counts.groupBy(*keys).agg(
        F.expr("map_from_entries(collect_list(struct(label, rows))) AS counts"),
        F.expr("sum(rows) AS total"),
        F.expr("min_by(label, struct(-rows, label)) AS prediction"),
    )
    scores_expr = "transform_values(counts, (label, rows) -> rows / total)"
    return stats_by_key.selectExpr(
        *keys, f"struct({scores_expr} AS scores, prediction) AS record"
    )


def predict_from_class_frequencies(
    train: DataFrame, df: DataFrame, keys: Sequence[str], num_classes: int
) -> DataFrame:
    """Add ``scores`` and ``prediction`` by key, using overall ``train`` frequencies for unseen keys.

    Returns no rows if ``train`` is empty, since nothing can be predicted.
    """
    lookup = materialize_lookup(
        compute_class_frequencies(train, keys), cells_per_row=2 * num_classes + 2
    )
    record = F.coalesce("record", compute_class_frequencies(train, []).scalar())
    predictions = df.join(lookup, list(keys), "left").withColumn("record", record)
    return predictions.select(*df.columns, "record.*").filter("prediction IS NOT NULL")


def evaluate_any_classes(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    target: str = "home_team_goal",
) -> DataFrame:
    """Evaluate the home-team frequency baseline for ``target``, per held-out split and class.

    Each distinct target value is a class. Each held-out match is written with its prediction,
    non-zero scores and an indicator for every class.
    """
    matches = with_split(read_table(spark, source_dir, "league_matches"))
    targets = matches.selectExpr(
        "id", "split", "home_team_api_id", f"{quoted(target)} AS target"
    )
    indexer = LabelIndexer("target").fit(targets)
    labelled = indexer.transform(targets.filter("target IS NOT NULL"))
    train = filter_splits(labelled, "train")
    held_out = filter_splits(labelled, "val", "test")
    predictions = predict_from_class_frequencies(
        train, held_out, ["home_team_api_id"], len(indexer.classes)
    )

    decoded = predictions.select(
        "id",
        "split",
        *(
            indexer.class_name(F.col(name)).alias(name)
            for name in ("label", "prediction")
        ),
        F.transform_keys("scores", lambda label, _: indexer.class_name(label)).alias(
            "scores"
        ),
        "flags",
    )
    stored = store_table(
        decoded, out_dir or new_output_path(spark, "classes"), CLASS_PREDICTIONS_TABLE
    )
    return class_report(stored, ["split"]).withColumnRenamed("label", "class_name")
