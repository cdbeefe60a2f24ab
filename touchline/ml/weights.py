"""Class weights that give every outcome the same total weight."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.outcomes import LABELS
from touchline.functions.sql_text import double_literal


def label_counts(df: DataFrame) -> dict[int, int]:
    """Return the row count for each label present in ``df``."""
    return dict(sorted(df.groupBy("label").count().collect()))


def label_proportions(counts: Mapping[int, int]) -> dict[int, float]:
    """Return the fraction of rows with each label."""
    return {label: count / sum(counts.values()) for label, count in counts.items()}


def balanced_weights(counts: Mapping[int, int]) -> dict[int, float]:
    """Return inverse-frequency class weights, normalized to a mean of 1 over the labels present."""
    inverse_count_sum = sum(1 / count for count in counts.values())
    return {
        label: len(counts) / (count * inverse_count_sum)
        for label, count in counts.items()
    }


def lookup_by_label(values: Mapping[int, float]) -> Column:
    """Return a column that looks up each row's ``label`` in ``values``."""
    ordered_literals = ", ".join(double_literal(values.get(label)) for label in LABELS)
    return F.expr(f"array({ordered_literals})[int(label)]")
