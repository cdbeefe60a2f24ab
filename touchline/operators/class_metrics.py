"""Multiclass metrics in long format, so the query plan does not grow with the number of classes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.sql_text import quoted
from touchline.operators.metrics import auc_from_counts
from touchline.sources.storage import materialize


def class_report(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute precision, recall, F1 and one-vs-rest AUC per key and true or predicted ``label``.

    The input has the true ``label``, the ``prediction``, and ``scores``, a map from label to score
    in which missing labels default to 0. Keys and labels must be non-null. Division by zero yields
    0, and AUC is null unless a label has both positive and negative rows. Every output row also
    includes its key's ``accuracy``, ``macro_f1`` and ``macro_auc``.
    """
    class_counts = materialize(_class_counts(scored_df, keys))
    with_auc = class_counts.join(
        _one_vs_rest_auc(scored_df, class_counts, keys), [*keys, "label"]
    )
    per_class = with_auc.withColumns(
        {
            "precision_score": F.expr("coalesce(try_divide(hits, picked_count), 0D)"),
            "recall_score": F.expr("coalesce(try_divide(hits, support), 0D)"),
            "f1_score": F.expr("2 * hits / (support + picked_count)"),
        }
    )
    key_window = Window.partitionBy(*keys)
    return per_class.select(
        *keys,
        *(
            "label",
            "support",
            "picked_count",
            "precision_score",
            "recall_score",
            "f1_score",
            "auc",
        ),
        (F.sum("hits").over(key_window) / F.col("row_count")).alias("accuracy"),
        F.avg("f1_score").over(key_window).alias("macro_f1"),
        F.avg("auc").over(key_window).alias("macro_auc"),
    )


def _class_counts(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    indicator_rows = """inline(array(
        struct(label, 1 AS is_true, 0 AS is_picked, int(label = prediction) AS is_hit),
        struct(prediction AS label, 0 AS is_true, 1 AS is_picked, 0 AS is_hit)))"""
    sums = (
        "sum(is_true) AS support",
        "sum(is_picked) AS picked_count",
        "sum(is_hit) AS hits",
    )
    return (
        scored_df.selectExpr(*map(quoted, keys), indicator_rows)
        .groupBy(*keys, "label")
        .agg(*map(F.expr, sums))
        .withColumn("row_count", F.sum("support").over(Window.partitionBy(*keys)))
    )


def _one_vs_rest_auc(
    scored_df: DataFrame, class_counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute one-vs-rest AUC per key and label from sparse scores.

    All rows are first counted at score 0, then each explicit score moves its counts out of that
    bucket. The cost scales with the number of explicit scores rather than rows times classes.
    """
    quoted_keys = list(map(quoted, keys))
    group_cols = [*keys, "label"]
    explicit_counts = (
        scored_df.selectExpr(
            *quoted_keys, "label AS truth", "explode(scores) AS (label, score)"
        )
        .groupBy(*group_cols, "score")
        .agg(
            F.expr("count_if(label = truth) AS own"),
            F.expr("count_if(label != truth) AS others"),
        )
    )
    deltas = "stack(2, double(score), own, others, 0D, -own, -others) AS (score, own, others)"
    counts = (
        explicit_counts.selectExpr(*quoted_keys, "label", deltas)
        .union(
            class_counts.selectExpr(
                *quoted_keys, "label", "0D", "support", "row_count - support"
            )
        )
        .groupBy(*group_cols, "score")
        .agg(F.sum("own").alias("_positives"), F.sum("others").alias("_negatives"))
    )
    return auc_from_counts(counts, group_cols).select(*group_cols, "auc")
