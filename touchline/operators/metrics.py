"""Three-class classification metrics implemented as aggregations.

The input has the true ``label``, the ``prediction`` and the probabilities ``p_loss``, ``p_draw``
and ``p_win``; each metric reads only the columns it needs. MLlib's evaluators handle one group at
a time and support neither macro F1 nor multiclass AUC.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.outcomes import LABELS, OUTCOMES, PROBABILITY_COLUMNS
from touchline.functions.sql_text import (
    double_literal,
    format_identifiers,
    quoted,
    text_literal,
)
from touchline.operators.binning import with_bin_index
from touchline.operators.lookup import materialize_lookup
from touchline.operators.quantiles import SKETCH_ACCURACY
from touchline.operators.reshape import aggregate_to_rows
from touchline.operators.windows import running_total
from touchline.sources.storage import materialize

MIN_PROBABILITY = 1e-15
AUC_BINS = 128


def _support_sql(label: int) -> str:
    return f"count_if(label = {label})"


def _predicted_count_sql(label: int) -> str:
    return f"count_if(prediction = {label})"


def _cell(label: int, prediction: int) -> str:
    return f"count_if(label = {label} AND prediction = {prediction})"


def _safe_divide_sql(part: str, total: str) -> str:
    return f"coalesce(try_divide({part}, {total}), 0D)"


def _precision_sql(label: int) -> str:
    return _safe_divide_sql(_cell(label, label), _predicted_count_sql(label))


def _recall_sql(label: int) -> str:
    return _safe_divide_sql(_cell(label, label), _support_sql(label))


def _f1_sql(label: int) -> str:
    return _safe_divide_sql(
        f"2 * {_cell(label, label)}",
        f"{_support_sql(label)} + {_predicted_count_sql(label)}",
    )


def _macro_avg_sql(metric_sql: Callable[[int], str]) -> str:
    """Build SQL for a metric's unweighted mean over the true or predicted labels.

    Absent labels score 0, so they add nothing to the sum.
    """
    label_count_sql = " + ".join(
        f"int({_support_sql(label)} + {_predicted_count_sql(label)} > 0)"
        for label in LABELS
    )
    return f"try_divide({' + '.join(map(metric_sql, LABELS))}, {label_count_sql})"


def _weighted_avg_sql(metric_sql: Callable[[int], str]) -> str:
    terms = " + ".join(
        f"{metric_sql(label)} * {_support_sql(label)}" for label in LABELS
    )
    return f"try_divide({terms}, count(*))"


_ACCURACY_SQL = "try_divide(count_if(label = prediction), count(*))"


def correct_count() -> Column:
    """Return an aggregate for the number of correct predictions."""
    return F.expr("count_if(label = prediction)")


def accuracy() -> Column:
    """Return an aggregate for the fraction of correct predictions."""
    return F.expr(_ACCURACY_SQL)


def macro_f1() -> Column:
    """Return an aggregate for the unweighted mean F1 over the true or predicted labels."""
    return F.expr(_macro_avg_sql(_f1_sql))


def mean_recall() -> Column:
    """Return an aggregate for mean recall over all three labels; those with no support score 0."""
    return F.expr(f"({' + '.join(map(_recall_sql, LABELS))}) / {len(LABELS)}")


def log_loss() -> Column:
    """Return an aggregate for the mean negative log of the true label's clipped probability."""
    probability_sql = f"array({format_identifiers(PROBABILITY_COLUMNS)})[label]"
    return F.expr(
        f"avg(-ln(least(greatest({probability_sql}, {double_literal(MIN_PROBABILITY)}), 1D)))"
    )


def confusion_counts(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` of all nine ``label``/``prediction`` pairs per key, even if 0."""
    cells = (
        {
            "label": str(label),
            "prediction": str(prediction),
            "row_count": _cell(label, prediction),
        }
        for label in LABELS
        for prediction in LABELS
    )
    return aggregate_to_rows(scored, keys, cells)


def label_report(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute precision, recall, F1 and support per key and ``report_line``.

    The report has one row for each true or predicted outcome, followed by ``macro_avg``,
    ``weighted_avg`` and ``accuracy``. Accuracy is reported in the F1 column.
    """
    metrics = {
        "precision_score": _precision_sql,
        "recall_score": _recall_sql,
        "f1_score": _f1_sql,
    }

    def build_row(
        name: str, values: Sequence[str], support: str, condition: str
    ) -> dict[str, str]:
        exprs = dict(zip(metrics, values, strict=True))
        return {
            "report_line": text_literal(name),
            **exprs,
            "support": support,
            "_shown": condition,
        }

    label_rows = [
        build_row(
            OUTCOMES[label],
            [metric_sql(label) for metric_sql in metrics.values()],
            _support_sql(label),
            f"{_support_sql(label)} + {_predicted_count_sql(label)} > 0",
        )
        for label in LABELS
    ]
    summaries = {
        "macro_avg": [_macro_avg_sql(metric_sql) for metric_sql in metrics.values()],
        "weighted_avg": [
            _weighted_avg_sql(metric_sql) for metric_sql in metrics.values()
        ],
        "accuracy": [double_literal(None), double_literal(None), _ACCURACY_SQL],
    }
    summary_rows = [
        build_row(name, values, "count(*)", "count(*) > 0")
        for name, values in summaries.items()
    ]
    return (
        aggregate_to_rows(scored, keys, label_rows + summary_rows)
        .filter("_shown")
        .drop("_shown")
    )


def explode_one_vs_rest(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode each row into three, one per ``label``, with its ``score`` and ``is_positive`` flag."""
    quoted_keys = [quoted(key) for key in keys]
    return scored.selectExpr(
        *quoted_keys,
        "label AS _truth",
        f"posexplode(array({format_identifiers(PROBABILITY_COLUMNS)})) AS (label, score)",
    ).selectExpr(*quoted_keys, "label", "score", "label = _truth AS is_positive")


def exact_auc(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the one-vs-rest ``auc`` per key and ``label``.

    The AUC is the fraction of correctly ranked positive-negative pairs, with ties counting half,
    or null if there are no pairs. It uses counts per distinct score and never enumerates the pairs.
    """
    return _auc_from_scores(explode_one_vs_rest(scored, keys), [*keys, "label"])


def binned_auc(
    scored: DataFrame, keys: Sequence[str], bins: int = AUC_BINS
) -> DataFrame:
    """Approximate ``exact_auc``, shuffling only a few hundred counts per key and label.

    Bin edges are approximate quantiles of the positive scores, and a score equal to an edge gets
    its own bin. Only pairs strictly between the same two edges are miscounted, each by one
    half, so the error is below ``1 / (2 * bins) + 1 / SKETCH_ACCURACY`` for any distribution:
    0.004 by default. The input is scanned twice.
    """
    group_keys = [*keys, "label"]
    scores_df = explode_one_vs_rest(scored, keys)
    quantiles_sql = ", ".join(double_literal(i / bins) for i in range(1, bins))
    edges_sql = (
        f"approx_percentile(score, array({quantiles_sql}), {SKETCH_ACCURACY}) AS _edges"
    )
    edges_df = (
        scores_df.filter("is_positive").groupBy(*group_keys).agg(F.expr(edges_sql))
    )
    joined_df = scores_df.join(
        materialize_lookup(edges_df, cells_per_row=bins), group_keys, "left"
    )
    indexed_df = with_bin_index(joined_df, "score", "_edges", bins - 1, "_at")
    binned_df = indexed_df.withColumn(
        "score", F.expr("2 * _at - int(get(_edges, _at - 1) <=> score)")
    )
    return _auc_from_scores(binned_df, group_keys)


def summary_scores(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``row_count``, ``accuracy``, ``macro_f1`` and ``macro_auc`` per key.

    The macro AUC is null if any label has no support.
    """
    metrics_df = scored.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        accuracy().alias("accuracy"),
        macro_f1().alias("macro_f1"),
    )
    macro_auc = F.expr(f"IF(count(auc) = {len(LABELS)}, avg(auc), NULL) AS macro_auc")
    return metrics_df.join(
        exact_auc(scored, keys).groupBy(*keys).agg(macro_auc), list(keys)
    )


def _auc_from_scores(scores_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    counts_df = scores_df.groupBy(*group_keys, "score").agg(
        F.expr("count_if(is_positive) AS _positives"),
        F.expr("count_if(NOT is_positive) AS _negatives"),
    )
    return auc_from_counts(counts_df, group_keys)


def auc_from_counts(counts_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute each group's AUC from its ``_positives`` and ``_negatives`` counts per ``score``."""
    cumulative_df = running_total(
        materialize(counts_df), group_keys, ["score"], "_negatives", "_reached"
    )
    concordant_pairs_sql = "sum(_positives * (_reached - _negatives / 2))"
    return cumulative_df.groupBy(*group_keys).agg(
        F.expr("sum(_positives) AS positives"),
        F.expr("sum(_negatives) AS negatives"),
        F.expr(
            f"try_divide({concordant_pairs_sql}, double(sum(_positives)) * sum(_negatives)) AS auc"
        ),
    )
