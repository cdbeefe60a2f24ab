"""Pairwise Pearson correlations between columns that may contain nulls.

MLlib's correlation matrix does not support pairwise null deletion, and one aggregate per pair would
need tens of thousands of expressions. Instead, each task pre-aggregates with a few matrix products.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.sql_text import quoted
from touchline.operators.reshape import melt, union_all
from touchline.shipping import ship_library

TOLERANCE = 1e-9
# Each statistic is a matrix: entry (i, j) covers column i over the rows where i and j are non-null.
_SUM_STATS = ("count", "sum", "squares", "products")
_MAX_STATS = ("greatest", "negated_least")


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the correlation of each column pair over the rows where both are non-null.

    Returns one row per pair, with ``feature_a`` sorting before ``feature_b``. ``correlation`` is
    null if either column is constant across those ``pair_count`` rows.
    """
    ship_library(df.sparkSession)
    names = np.array(sorted(columns))
    means = dict(melt(df, [], columns).groupBy("column_name").avg("value").collect())
    mean_vector = np.array([means.get(name) or 0.0 for name in names])

    def compute_partial_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(_SUM_STATS), len(names), len(names)))
        maxima = np.full((len(_MAX_STATS), len(names), len(names)), -np.inf)
        for batch in batches:
            values = np.column_stack(
                [column.to_numpy(zero_copy_only=False) for column in batch]
            )
            sums += _sums(values - mean_vector)
            maxima = np.fmax(maxima, _pairwise_maxima(values))
        a, b = np.triu_indices(len(names), 1)
        stats = (
            matrix[pair] for matrix in (*sums, *maxima) for pair in ((a, b), (b, a))
        )
        yield pa.record_batch(
            [names[a], names[b], *stats], ["feature_a", "feature_b", *agg_funcs]
        )

    agg_by_stat = dict.fromkeys(_SUM_STATS, F.sum) | dict.fromkeys(_MAX_STATS, F.max)
    agg_funcs = {
        f"{name}_{side}": func for name, func in agg_by_stat.items() for side in "ab"
    }
    schema = ", ".join(
        ["feature_a string, feature_b string", *(f"{n} double" for n in agg_funcs)]
    )
    numeric_df = df.selectExpr(
        *(f"double({quoted(name)}) AS {quoted(name)}" for name in names)
    )
    # An all-null row leaves the statistics unchanged but ensures empty input still yields all pairs.
    null_row_df = df.sparkSession.range(1, numPartitions=1).select()
    partial_stats_df = union_all([numeric_df, null_row_df]).mapInArrow(
        compute_partial_stats, schema
    )
    stats_df = partial_stats_df.groupBy("feature_a", "feature_b").agg(
        *(func(name).alias(name) for name, func in agg_funcs.items())
    )

    both_vary_sql = " AND ".join(
        f"greatest_{side} > -negated_least_{side}" for side in "ab"
    )
    norm_sql = "sqrt(greatest(squares_{0} - sum_{0} * sum_{0} / count_a, 0))".format
    pearson_sql = f"try_divide(products_a - sum_a * sum_b / count_a, {norm_sql('a')} * {norm_sql('b')})"
    raw_correlation = F.expr(f"IF({both_vary_sql}, {pearson_sql}, NULL)")
    clamped_sql = f"IF(abs(exact) < {TOLERANCE}, 0, exact / greatest(abs(exact), 1))"
    return stats_df.withColumn("exact", raw_correlation).selectExpr(
        "feature_a",
        "feature_b",
        "bigint(count_a) AS pair_count",
        f"{clamped_sql} AS correlation",
    )


def _sums(centred: np.ndarray) -> np.ndarray:
    valid = 1.0 - np.isnan(centred)
    values = np.nan_to_num(centred)
    return np.array(
        [valid.T @ valid, values.T @ valid, values.T**2 @ valid, values.T @ values]
    )


def _pairwise_maxima(values: np.ndarray) -> np.ndarray:
    """Compute the maximum and negated minimum for each column pair, skipping nulls pairwise.

    Columns with the same validity mask select the same rows, so each mask is evaluated only once.
    """
    maxima_by_mask: dict[bytes, list[np.ndarray]] = {}
    validity_masks = [mask.tobytes() for mask in ~np.isnan(values.T)]
    for mask in set(validity_masks):
        rows = values[np.frombuffer(mask, bool)]
        maxima_by_mask[mask] = [
            np.fmax.reduce(signed, initial=-np.inf) for signed in (rows, -rows)
        ]
    return np.stack([maxima_by_mask[mask] for mask in validity_masks], axis=-1)
