"""Row-wise arithmetic across columns."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.functions.sql_text import quoted


def row_count(columns: Sequence[str]) -> Column:
    """Count the non-null values across ``columns``."""
    return F.expr(
        " + ".join(f"int({quoted(column)} IS NOT NULL)" for column in columns)
    )


def row_sum(columns: Sequence[str]) -> Column:
    """Sum the non-null values across ``columns``; return 0 if all are null."""
    return F.expr(" + ".join(f"coalesce({quoted(column)}, 0D)" for column in columns))


def row_mean(columns: Sequence[str]) -> Column:
    """Average the non-null values across ``columns``; return null if all are null."""
    return F.try_divide(row_sum(columns), row_count(columns))


def weighted_mean(values: Sequence[Column], weights: Sequence[float]) -> Column:
    """Return the weighted mean of ``values``, or null if any value is null."""
    if not sum(weights):
        raise ValueError("the weights must not sum to zero")
    terms = (
        value * float(weight) for value, weight in zip(values, weights, strict=True)
    )
    return reduce(operator.add, terms) / float(sum(weights))


def smoothed_rate(
    successes_col: str, trials_col: str, prior_rate: float, prior_trials: float
) -> Column:
    """Smooth the success rate with ``prior_trials`` pseudo-observations at ``prior_rate``."""
    return (F.col(successes_col) + prior_rate * prior_trials) / (
        F.col(trials_col) + prior_trials
    )
