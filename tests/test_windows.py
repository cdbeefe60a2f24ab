"""Tests comparing window operators with plain Python, with and without hot key slicing."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, session_settings, collect_sorted_tuples
from touchline.operators import slicing
from touchline.operators.as_of import as_of_join
from touchline.operators.binning import with_bin_index
from touchline.operators.slicing import SLICE_COLUMN, SLICE_ROWS_SETTING, slice_hot_keys
from touchline.operators.windows import (
    forward_fill,
    lagged_weighted_means,
    lead_in_rows,
    with_lookback_columns,
    with_global_row_number,
    running_total,
)

SCHEMA = "id long, key string, day int, a double, b double"
ORDER = ["day", "id"]


@pytest.fixture(params=[1, 7, 60, 10_000], ids="slices of {}".format)
def any_slicing(spark, request):
    with session_settings(spark, {SLICE_ROWS_SETTING: request.param}):
        yield


def generate_skewed_rows(count: int = 400, seed: int = 0) -> list[tuple]:
    """Generate rows with two hot keys (one null), a third on one day, and ``b`` mostly null."""
    rng = random.Random(seed)
    return [
        (
            row_id,
            rng.choice(["hot", None, f"cold{rng.randrange(25)}"]),
            rng.choice([5, rng.randrange(12), rng.randrange(12)]),
            float(rng.randrange(9)) if rng.random() < 0.93 else None,
            float(row_id) if rng.random() < 0.03 else None,
        )
        for row_id in range(count)
    ]


def group_rows_by_key(rows: list[tuple]) -> list[list[tuple]]:
    by_key = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[2], row[0])):
        by_key[row[1]].append(row)
    return list(by_key.values())


def last_non_null(rows: list[tuple], column_index: int) -> float | None:
    return next(
        (row[column_index] for row in reversed(rows) if row[column_index] is not None),
        None,
    )


def test_lagged_weighted_mean(spark, any_slicing):
    rows, weights = generate_skewed_rows(), (1, 2, 5)
    expected = []
    for history in group_rows_by_key(rows):
        for position, row in enumerate(history):
            lagged_values = [prior_row[3] for prior_row in history[:position][-3:]]
            is_complete = len(lagged_values) == 3 and None not in lagged_values
            mean = (
                sum(w * v for w, v in zip(weights, lagged_values)) / 8
                if is_complete
                else None
            )
            expected.append((row[0], mean))

    measures = lagged_weighted_means({"mean": "a"}, weights)
    result = with_lookback_columns(
        create_df(spark, SCHEMA, rows), ["key"], ORDER, 3, measures
    )

    assert result.columns == ["id", "key", "day", "a", "b", "mean"]
    assert collect_sorted_tuples(result, "id", "mean") == sorted(expected)


def test_forward_fill(spark, any_slicing):
    rows = generate_skewed_rows()
    expected = [
        (
            row[0],
            last_non_null(history[:position], 3),
            last_non_null(history[:position], 4),
        )
        for history in group_rows_by_key(rows)
        for position, row in enumerate(history, 1)
    ]

    result = forward_fill(create_df(spark, SCHEMA, rows), ["key"], ORDER, ["a", "b"])

    assert collect_sorted_tuples(result, "id", "a", "b") == sorted(expected)


def test_running_and_grand_total(spark, any_slicing):
    rows = generate_skewed_rows()
    expected = [
        (row[0], sum(r[2] for r in history[:position]), sum(r[2] for r in history))
        for history in group_rows_by_key(rows)
        for position, row in enumerate(history, 1)
    ]

    df = create_df(spark, SCHEMA, rows).withColumn("amount", F.col("day"))
    result = running_total(df, ["key"], ORDER, "amount", "so_far", "in_all")

    assert collect_sorted_tuples(result, "id", "so_far", "in_all") == sorted(expected)


def test_as_of_join(spark, any_slicing):
    snapshots = sorted(
        generate_skewed_rows(60, seed=1), key=lambda row: (row[2], row[0])
    )
    events = [row[:3] for row in generate_skewed_rows(400, seed=2)]
    expected = []
    for event_id, key, day in events:
        history = [row for row in snapshots if row[1] == key and row[2] <= day]
        expected.append(
            (event_id, last_non_null(history, 3), last_non_null(history, 4))
        )

    result = as_of_join(
        create_df(spark, "event long, key string, at int", events),
        create_df(spark, SCHEMA, snapshots),
        "key",
        ("at", "event"),
        ("day", "id"),
        ["a", "b"],
    )

    assert collect_sorted_tuples(result, "event", "a", "b") == expected


def create_hot_key_df(spark):
    key_expr = "IF(id < 100000, -1, id DIV 10) AS key"
    return spark.range(300_000).selectExpr("id", key_expr, "0 AS day")


def test_hot_key_is_split_into_slices_near_configured_size(spark):
    with session_settings(spark, {SLICE_ROWS_SETTING: 2_000}):
        sliced_df = slice_hot_keys(create_hot_key_df(spark), ["key"], ORDER)
    slice_sizes_df = sliced_df.groupBy("key", SLICE_COLUMN).count()

    assert slice_sizes_df.agg(F.sum("count"), F.max("count") < 4_000).first() == (
        300_000,
        True,
    )
    assert slice_sizes_df.filter(f"key >= 0 AND {SLICE_COLUMN} > 0").isEmpty()


def test_slice_size_grows_to_respect_boundary_limit(spark, monkeypatch):
    monkeypatch.setattr(slicing, "MAX_CUTS", 30)
    with session_settings(spark, {SLICE_ROWS_SETTING: 100}):
        sliced_df = slice_hot_keys(create_hot_key_df(spark), ["key"], ORDER)

    assert 5 <= sliced_df.agg(F.max(SLICE_COLUMN)).first()[0] <= 30


def test_slicing_is_skipped_without_hot_keys(spark):
    uniform_df = spark.range(300_000).selectExpr("id", "id DIV 10 AS key", "0 AS day")

    assert slice_hot_keys(uniform_df, ["key"], ORDER) is None
    assert slice_hot_keys(uniform_df.limit(0), ["key"], ORDER) is None


def test_row_is_replicated_to_every_partition_starting_within_lookback(spark):
    rows = [
        ("x", partition_id, position)
        for position, partition_id in enumerate([1, 1, 1, 4, 9, 9, 9, 10])
    ]
    df = create_df(spark, "key string, part int, at int", rows)

    overlap_df = lead_in_rows(df, ["key"], "part", ["at"], 2)

    assert collect_sorted_tuples(overlap_df, "part", "at") == [
        (4, 1),
        (4, 2),
        (9, 2),
        (9, 3),
        (10, 5),
        (10, 6),
    ]


def test_global_row_number_orders_ids_beyond_double_precision(spark):
    ids = sorted([*range(-50, 50), *(2**62 + offset for offset in range(0, 3000, 7))])

    numbered_df, total = with_global_row_number(
        create_df(spark, "id long", zip(reversed(ids))), "id", "number"
    )

    assert total == len(ids)
    assert collect_sorted_tuples(numbered_df, "number", "id") == list(enumerate(ids, 1))


def test_global_row_number_handles_empty_input(spark):
    numbered_df, total = with_global_row_number(spark.range(0), "id", "number")

    assert (numbered_df.count(), total) == (0, 0)


def test_bin_index_counts_equal_edges_and_treats_null_edges_as_empty(spark):
    edges = [1, 3, 3, 3, 8]
    rows = [(value, edges) for value in range(10)] + [(10, None)]

    binned_df = with_bin_index(
        create_df(spark, "v int, e array<int>", rows), "v", "e", 5, "n"
    )

    assert [n for _, n in collect_sorted_tuples(binned_df, "v", "n")] == [
        0,
        1,
        1,
        4,
        4,
        4,
        4,
        4,
        5,
        5,
        0,
    ]
