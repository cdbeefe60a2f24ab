"""Tests that forward-filling packed columns matches a window function, with bounded task sizes."""

import random
import re
from datetime import datetime

import pytest

from tests.support import (
    create_df,
    session_settings,
    create_table_df,
    collect_sorted_tuples,
)
from touchline.operators.slicing import SLICE_ROWS_SETTING, repartition_by_keys
from touchline.operators.windows import forward_fill
from touchline.plans.lineups import compute_average_ratings


@pytest.mark.parametrize("slice_rows", [20, 10_000])
def test_fills_packable_and_unpackable_values_across_batches_and_slices(
    spark, slice_rows
):
    rng = random.Random(0)
    columns = [f"c{i}" for i in range(11)]
    unpackable_values = [0.0, -0.0, -1.0, 256.0, 64.5, float("inf"), float("nan")]
    values = [None] * 200 + [1.0, 127.0, 128.0, 255.0] * 20 + unpackable_values
    rows = [
        (
            row_id,
            rng.choice([1, None, rng.randrange(30)]),
            *rng.choices(pool, k=len(columns)),
        )
        for row_id, pool in enumerate(rng.choices([values, [None]], k=300))
    ]
    expected, latest = [], {}
    for row_id, key, *current in rows:
        latest[key] = [
            a if b is None else b for a, b in zip(latest.get(key, current), current)
        ]
        expected.append((row_id, key, *latest[key]))
    df = create_df(
        spark, ", ".join(["id long, key long", *(f"{c} double" for c in columns)]), rows
    )

    settings = {
        SLICE_ROWS_SETTING: slice_rows,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }
    with session_settings(spark, settings):
        filled_df = forward_fill(df, ["key"], ["id"], columns, small=columns[1:])
        assert filled_df.dtypes == df.dtypes
        assert repr(collect_sorted_tuples(filled_df, *filled_df.columns)) == repr(
            expected
        )


def test_ratings_stay_packed_from_snapshots_to_team_averages(spark, capsys):
    slots = {"home_player_1": 5, "home_player_11": 6, "away_player_1": 5}
    match = {"match_api_id": 1, "match_date": datetime(2012, 1, 1), **slots}
    snapshots = [
        {
            "id": year,
            "player_api_id": player,
            "attr_date": datetime(year, 1, 1),
            "curve": curve,
        }
        for year, player, curve in [
            (2009, 5, 70.0),
            (2010, 5, None),
            (2011, 6, 0.5),
            (2013, 6, 9),
        ]
    ]
    matches = create_table_df(spark, "league_matches", [match])

    averages = compute_average_ratings(
        matches, create_table_df(spark, "player_attributes", snapshots)
    )

    averages.explain("formatted")
    assert not re.search(r"\) Window", capsys.readouterr().out)
    assert collect_sorted_tuples(averages, "home_avg_curve", "away_avg_curve") == [
        (35.25, 70.0)
    ]


def test_partition_count_scales_with_row_count(spark):
    dfs = (
        repartition_by_keys(spark.range(9), ["id"], count)
        for count in (10**8, 10**9, 2 * 10**9)
    )

    assert [df.rdd.getNumPartitions() for df in dfs] == [200, 400, 800]
