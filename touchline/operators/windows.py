"""Ordered window operators that stay exact and balanced under key skew.

Without a hot key, each operator uses a single regular window. A hot key's rows are split into
slices, each preceded by a few *lead-in* rows that carry state from earlier slices: the trailing
rows for a lag, the last non-null values for a forward fill, or the prefix sum for a running total.
Lead-in rows are reduced map-side, so the table itself is still shuffled only once.

The input is read more than once, so materialize it first if it is expensive to compute.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from touchline.functions.numeric import weighted_mean
from touchline.functions.sql_text import double_literal, quoted
from touchline.operators.binning import with_bin_index
from touchline.operators.compact import Packing
from touchline.operators.latest import last_n_rows, last_non_null
from touchline.operators.packed_fill import forward_fill_packed
from touchline.operators.reshape import union_all
from touchline.operators.slicing import LAST_SLICE_COLUMN, SLICE_COLUMN, slice_hot_keys

WindowMeasures = Callable[[WindowSpec], dict[str, Column]]
# Transforms a DataFrame, given its partition columns and the columns that order each partition.
_WindowTransform = Callable[[DataFrame, Sequence[str], Sequence[str]], DataFrame]

IS_OWN_COLUMN = "_is_own"
MAX_RANGES = 10_000


def with_lookback_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    depth: int,
    measures: WindowMeasures,
) -> DataFrame:
    """Add window columns that read at most ``depth`` preceding rows.

    ``measures`` builds the columns from the ordered window. ``order`` must be unique within a key.
    """
    build_lead_ins = partial(
        lead_in_rows, keys=keys, part=SLICE_COLUMN, order=order, depth=depth
    )
    return _apply_with_overlap(
        df, keys, order, _make_window_transform(measures), build_lead_ins
    )


def lagged_weighted_means(
    columns: Mapping[str, str], weights: Sequence[float]
) -> WindowMeasures:
    """Build weighted means of the preceding rows as measures for ``with_lookback_columns``.

    ``columns`` maps each output column to its input column, and ``weights`` are ordered from
    oldest to newest. A mean is null unless there is a value for every weight.
    """

    def build_measures(window: WindowSpec) -> dict[str, Column]:
        offsets = range(len(weights), 0, -1)
        return {
            output_col: weighted_mean(
                [F.lag(input_col, n).over(window) for n in offsets], weights
            )
            for output_col, input_col in columns.items()
        }

    return build_measures


def lead_in_rows(
    df: DataFrame, keys: Sequence[str], part: str, order: Sequence[str], depth: int
) -> DataFrame:
    """Return the ``depth`` rows preceding each partition of a key, reassigned to that partition.

    ``part`` must increase with ``order``. If partitions are small, a row is copied into several.
    """
    trailing_rows = last_n_rows(df, [*keys, part], order, depth)
    following_frame = Window.partitionBy(*keys).orderBy(*order).rowsBetween(1, depth)
    return (
        trailing_rows.withColumn(
            "_later_parts", F.collect_set(part).over(following_frame)
        )
        .withColumn(part, F.explode(F.array_remove("_later_parts", F.col(part))))
        .drop("_later_parts")
    )


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    small: Collection[str] = (),
    keep_packed: bool = False,
) -> DataFrame:
    """Replace each null in ``columns`` with the last preceding non-null value for the same key.

    ``small`` lists columns that mostly hold small integers, which are shuffled and filled in
    packed form; keys must then be IDs or strings, and order columns scalar. ``keep_packed`` retains
    the packed form alongside the values, for a later shuffle of the same, unmodified columns.
    """

    def build_fill_exprs(frame: WindowSpec) -> dict[str, Column]:
        return {c: F.expr(f"last({quoted(c)}, true)").over(frame) for c in columns}

    def build_lead_ins(hot_rows: DataFrame) -> DataFrame:
        # All-null rows are skipped, so one slice's values may carry over into several slices.
        non_null_rows = hot_rows.filter(
            " OR ".join(f"{quoted(column)} IS NOT NULL" for column in columns)
        )
        by_slice = non_null_rows.groupBy(*keys, SLICE_COLUMN, LAST_SLICE_COLUMN)
        window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
        return (
            by_slice.agg(*(last_non_null(column, order) for column in columns))
            .withColumns(
                {
                    **build_fill_exprs(_cumulative_frame(window)),
                    "_next": F.lead(SLICE_COLUMN).over(window),
                }
            )
            .filter(f"{SLICE_COLUMN} < {LAST_SLICE_COLUMN}")
            .withColumn(
                SLICE_COLUMN,
                F.expr(
                    f"explode(sequence({SLICE_COLUMN} + 1, nvl(_next, {LAST_SLICE_COLUMN})))"
                ),
            )
            .drop("_next")
        )

    packing = Packing.of(df, set(small) & set(columns))
    if not packing.columns:
        fill_unpacked = _make_window_transform(
            lambda window: build_fill_exprs(_cumulative_frame(window))
        )
        return _apply_with_overlap(df, keys, order, fill_unpacked, build_lead_ins)

    def fill_packed(
        input_df: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> DataFrame:
        packed = input_df.drop(*packing.columns)
        unpacked_cols = [name for name in columns if name not in packing.columns]
        return forward_fill_packed(
            packed, partition_cols, order_cols, unpacked_cols, packing, df.count()
        )

    pack = packing.with_carriers
    filled = _apply_with_overlap(
        pack(df),
        keys,
        order,
        fill_packed,
        lambda hot_rows: pack(build_lead_ins(hot_rows)),
    )
    return packing.unpacked(
        filled, [*df.columns, *(packing.carriers if keep_packed else ())]
    )


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    output_col: str,
    grand_total_col: str | None = None,
) -> DataFrame:
    """Add the cumulative sum of ``value_col`` per key, including the current row.

    ``grand_total_col`` names an optional extra column for the sum over all of the key's rows.
    """
    total_col = grand_total_col or "_total"

    def build_measures(window: WindowSpec) -> dict[str, Column]:
        full_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return {
            output_col: F.sum(value_col).over(_cumulative_frame(window)),
            total_col: F.coalesce(
                F.first(total_col).over(full_frame), F.sum(value_col).over(full_frame)
            ),
        }

    def build_lead_ins(hot_rows: DataFrame) -> DataFrame:
        slice_totals = hot_rows.groupBy(*keys, SLICE_COLUMN).agg(
            F.sum(value_col).alias(value_col)
        )
        key_window = Window.partitionBy(*keys)
        preceding_frame = key_window.orderBy(SLICE_COLUMN).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return slice_totals.withColumns(
            {
                value_col: F.sum(value_col).over(preceding_frame),
                total_col: F.sum(value_col).over(key_window),
            }
        )

    input_df = df.withColumn(total_col, F.lit(None))
    summed = _apply_with_overlap(
        input_df, keys, order, _make_window_transform(build_measures), build_lead_ins
    )
    return summed if grand_total_col else summed.drop(total_col)


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based bigint row number within each key."""
    with_ones = df.withColumn("_one", F.lit(1).cast("long"))
    return running_total(with_ones, keys, order, "_one", output_col).drop("_one")


def with_global_row_number(
    df: DataFrame, order: str, output_col: str
) -> tuple[DataFrame, int]:
    """Add a 1-based global row number by the numeric column ``order``; also return the row count.

    Rows are range-partitioned at approximate quantiles and numbered within each range. Only the
    per-range counts are collected to the driver, to compute the offsets.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = min(4 * num_partitions, MAX_RANGES)
    edges = df.approxQuantile(
        order, [i / num_ranges for i in range(1, num_ranges)], 0.25 / num_ranges
    )
    edge_array = F.expr(f"array({', '.join(map(double_literal, edges or [None]))})")
    binned = with_bin_index(
        df.withColumn("_edges", edge_array), order, "_edges", num_ranges, SLICE_COLUMN
    )

    range_counts = dict(binned.groupBy(SLICE_COLUMN).count().collect())
    offsets = list(
        accumulate((range_counts.get(i, 0) for i in range(num_ranges)), initial=0)
    )
    offset = F.expr(f"array({', '.join(f'{n}L' for n in offsets)})[{SLICE_COLUMN}]")
    local_row_number = F.count("*").over(
        _cumulative_frame(Window.partitionBy(SLICE_COLUMN).orderBy(order))
    )
    return (
        binned.withColumn(output_col, offset + local_row_number).drop(
            "_edges", SLICE_COLUMN
        ),
        offsets[-1],
    )


def _make_window_transform(measures: WindowMeasures) -> _WindowTransform:
    def apply_measures(
        df: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> DataFrame:
        return df.withColumns(
            measures(Window.partitionBy(*partition_cols).orderBy(*order_cols))
        )

    return apply_measures


def _apply_with_overlap(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    transform: _WindowTransform,
    build_lead_ins: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    sliced = slice_hot_keys(df, keys, order)
    if sliced is None:
        return transform(df, keys, order)
    combined = union_all(
        [
            sliced.withColumn(IS_OWN_COLUMN, F.lit(True)),
            build_lead_ins(sliced.filter(F.isnotnull(LAST_SLICE_COLUMN))).withColumn(
                IS_OWN_COLUMN, F.lit(False)
            ),
        ]
    )
    result = transform(
        combined.drop(LAST_SLICE_COLUMN), [*keys, SLICE_COLUMN], [IS_OWN_COLUMN, *order]
    ).filter(IS_OWN_COLUMN)
    return result.drop(IS_OWN_COLUMN, SLICE_COLUMN)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
