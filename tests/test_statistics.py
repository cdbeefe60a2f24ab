"""Tests for quantiles and metrics against NumPy and brute force, and for sketch error bounds."""

import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.support import create_df, run_sql, session_settings, collect_sorted_tuples
from touchline.operators import metrics
from touchline.operators.correlation import pairwise_correlations
from touchline.operators.quantiles import exact_medians, quantiles_from_counts
from touchline.operators.slicing import SLICE_ROWS_SETTING
from touchline.plans import (
    forecasts,
    forecasts_sql,
    preprocessing,
    season_progress,
    season_progress_sql,
)
from touchline.plans.features_sql import SPLIT
from touchline.streaming import final_states_sql

PREDICTIONS_SCHEMA = "model string, label int, prediction int, p_loss double, p_draw double, p_win double"


def assert_near_median(median: float | None, count: int, values) -> None:
    values = values.dropna().to_numpy()
    assert count == len(values)
    if count == 0:
        assert median is None
    else:
        assert values.min() - 1e-9 <= median <= values.max() + 1e-9
        max_side_count = max(
            (values < median - 1e-9).sum(), (values > median + 1e-9).sum()
        )
        assert max_side_count <= 0.501 * count + 1


@pytest.fixture(scope="module")
def gappy() -> pd.DataFrame:
    """Return columns with varied nulls: one with a large offset, two sparse, one step function."""
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(rng.normal(size=(6000, 2)), columns=["x", "noise"])
    pdf["far"] = (1e9 + pdf.x + pdf.noise).where(rng.random(6000) < 0.7)
    pdf["positive"], pdf["step"] = pdf.x.where(pdf.x > 0), 0.1 * (pdf.x > 0)
    pdf["two"], pdf["some"] = pdf.x[:2], pdf.noise[:130]
    return pdf.assign(Empty=np.nan)


def test_correlations_use_pairwise_complete_rows(spark, gappy):
    df = spark.createDataFrame(pa.Table.from_pandas(gappy)).repartition(3)

    pairs = pairwise_correlations(df, list(gappy)).collect()

    assert len(pairs) == 28 and all(a < b for a, b, *_ in pairs)
    for a, b, count, correlation in pairs:
        complete = gappy[[a, b]].dropna()
        expected = (
            complete[a].corr(complete[b]) if complete.nunique().min() > 1 else None
        )
        assert (count, correlation) == pytest.approx(
            (len(complete), expected), abs=1e-9
        )
    assert pairwise_correlations(df.limit(0), ["x", "far"]).collect() == [
        ("far", "x", 0, None)
    ]


def test_bracketed_median_is_exact_for_sparse_columns(spark, gappy):
    df = spark.createDataFrame(pa.Table.from_pandas(gappy)).repartition(7)

    medians = exact_medians(df, dict.fromkeys(gappy, ())).select(
        "column_name", "median"
    )

    assert dict(medians.collect()) == {**gappy.median(), "Empty": None}


@pytest.mark.parametrize("slice_rows", [5, 10_000])
def test_quantiles_from_counts(spark, slice_rows):
    rng = random.Random(3)
    counts = [
        (rng.choice("aab"), rng.randrange(60) / 7, rng.randint(1, 4))
        for _ in range(200)
    ]
    counts.append(("single", 0.1, 1))
    levels = {"q0": 0.0, "q33": 0.33, "q50": 0.5, "q100": 1.0}

    with session_settings(spark, {SLICE_ROWS_SETTING: slice_rows}):
        df = create_df(spark, "key string, value double, occurrences long", counts)
        result = quantiles_from_counts(df, ["key"], levels).collect()

    assert len(result) == 3
    for key, count, *quantiles in result:
        values = [
            value
            for row_key, value, freq in counts
            if row_key == key
            for _ in range(freq)
        ]
        assert count == len(values)
        assert quantiles == pytest.approx(
            np.quantile(values, list(levels.values())), rel=1e-12
        )


def test_medians_keep_empty_groups_and_distinguish_null_group_from_overall(spark):
    rows = [("a", 1.0, 5), ("a", 4.0, None), ("b", None, 6), (None, 9.0, None)]

    medians = exact_medians(
        create_df(spark, "g string, x double, y int", rows), {"x": ["g"], "y": []}
    )

    assert collect_sorted_tuples(
        medians, "column_name", "is_overall", "g", "value_count", "median"
    ) == [
        ("x", False, None, 1, 9.0),
        ("x", False, "a", 2, 2.5),
        ("x", False, "b", 0, None),
        ("x", True, None, 3, 4.0),
        ("y", True, None, 2, 5.5),
    ]


def test_exact_auc_matches_brute_force_pair_count(spark):
    rng = random.Random(4)
    rows = [
        ("m", rng.randrange(3), 0, *(rng.randrange(9) / 8 for _ in "ldw"))
        for _ in range(90)
    ]

    result = collect_sorted_tuples(
        metrics.exact_auc(create_df(spark, PREDICTIONS_SCHEMA, rows), ["model"]),
        "label",
        "auc",
    )

    assert len(result) == 3
    for label, auc in result:
        positives = [row[3 + label] for row in rows if row[1] == label]
        negatives = [row[3 + label] for row in rows if row[1] != label]
        pair_scores = [(p > n) + (p == n) / 2 for p in positives for n in negatives]
        assert auc == pytest.approx(np.mean(pair_scores))


def test_binned_auc_is_within_error_bound_for_clustered_or_tied_scores(spark):
    scored_df = (
        spark.range(60_000)
        .selectExpr("'m' AS model", "int(rand(1) * 3) AS label")
        .selectExpr(
            "*",
            "0.5 + (rand(2) + 0.4 * int(label = 0)) * 1e-9 AS p_loss",
            "IF(rand(3) < 0.6, 0.3, 0.3 + (rand(4) - 0.9 * int(label <> 1)) * 1e-3) AS p_draw",
            "IF(label = 2, rand(5), 0.5 + rand(6) * 1e-6) AS p_win",
        )
    )

    exact, binned = (
        collect_sorted_tuples(
            auc_fn(scored_df, ["model"]), "label", "positives", "negatives", "auc"
        )
        for auc_fn in (metrics.exact_auc, metrics.binned_auc)
    )

    assert [row[:3] for row in binned] == [row[:3] for row in exact]
    assert [row[3] for row in binned] == pytest.approx(
        [row[3] for row in exact], abs=0.0041
    )


def test_macro_f1_scores_unpredicted_label_as_zero_and_excludes_absent_label(spark):
    pairs_by_model = {
        "shy": [(0, 0), (1, 0), (2, 2), (2, 2)],
        "two": [(0, 0), (2, 0), (2, 2)],
    }
    rows = [
        (model, *pair, 0.2, 0.3, 0.5)
        for model, pairs in pairs_by_model.items()
        for pair in pairs
    ]

    scores = metrics.summary_scores(
        create_df(spark, PREDICTIONS_SCHEMA, rows), ["model"]
    )

    assert collect_sorted_tuples(
        scores, "model", "accuracy", "macro_f1", "macro_auc"
    ) == [
        ("shy", 0.75, pytest.approx((2 / 3 + 0 + 1) / 3), 0.5),
        ("two", pytest.approx(2 / 3), pytest.approx(2 / 3), None),
    ]


@pytest.fixture(params=["largest sample", "awkward"])
def source_dir(request, data_dir, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(data_dir / "sf0.1")


def test_approximate_auc(spark, source_dir):
    exact = run_sql(forecasts_sql.AUC_ONE_VS_REST, source_dir).to_pylist()

    rows = forecasts.approx_auc(spark, source_dir).collect()
    estimates = {row[:4]: row.approx_auc for row in rows}

    assert estimates == pytest.approx(
        {tuple(r.values())[:4]: r["auc"] for r in exact}, abs=0.005
    )


def test_approximate_odds_medians(spark, source_dir):
    train = run_sql(
        f"SELECT * FROM league_matches WHERE {SPLIT} = 'train'", source_dir
    ).to_pandas()
    groups = dict(list(train.groupby(["league_id", "season"])))

    rows = preprocessing.approx_odds_medians(spark, source_dir).collect()

    assert len(rows) == 18 * len(groups)
    for row in rows:
        group_values = groups[row.league_id, row.season][row.column_name]
        assert_near_median(row.group_median, row.group_count, group_values)
    overall = {(row.column_name, row.overall_median, row.overall_count) for row in rows}
    assert len(overall) == 18
    for name, median, count in overall:
        assert_near_median(median, count, train[name])


def test_approximate_lineup_medians(spark, source_dir):
    averages_sql = f"""SELECT f.* FROM ({final_states_sql.LINEUP_FEATURES}) f
                   JOIN league_matches USING (match_api_id) WHERE {SPLIT} = 'train'"""
    train = run_sql(averages_sql, source_dir).to_pandas()

    rows = preprocessing.approx_lineup_medians(spark, source_dir).collect()

    assert len(rows) == 30
    for row in rows:
        assert_near_median(row.approx_median, row.value_count, train[row.column_name])


def test_approximate_match_phase(spark, source_dir):
    exact = run_sql(season_progress_sql.MATCH_PHASE, source_dir).sort_by("match_api_id")

    result = (
        season_progress.approx_match_phase(spark, source_dir)
        .toArrow()
        .sort_by("match_api_id")
    )

    ranks = result["pct_stage"].to_numpy()
    np.testing.assert_array_equal(ranks, exact["pct_stage"])
    (low,), (high,) = (
        result[edge].unique().to_pylist() for edge in ("low_edge", "high_edge")
    )
    for q, edge in ((0.33, low), (0.66, high)):
        assert (ranks < edge).sum() <= (q + 0.001) * len(ranks) + 1
        assert (ranks <= edge).sum() >= (q - 0.001) * len(ranks) - 1
    np.testing.assert_array_equal(
        result["match_phase"], 1 + (ranks > low) + (ranks > high)
    )
