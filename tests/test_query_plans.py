"""Tests that physical query plans scale to large inputs."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import session_settings
from touchline.columns import PLAYER_SLOT_COLUMNS
from touchline.operators.lookup import BROADCAST_CELLS_SETTING, broadcast_if_small
from touchline.operators.slicing import SLICE_ROWS_SETTING
from touchline.plans import (
    forecasts,
    form,
    lineups,
    maintenance,
    preprocessing,
    quality,
    search_logs,
    tactics,
)
from touchline.sources.schemas import SCHEMAS, SOURCE_TABLES
from touchline.sources.tables import read_table, store_table
from touchline.streaming.rating_history import RatingHistory


@pytest.fixture(autouse=True)
def nothing_looks_small(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def parse_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def parse_scanned_columns(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):\w", " ".join(re.findall(r"ReadSchema: (.*)", plan))))


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (form.match_outcome_labels, 0),
        (lineups.lineup_slots, 0),
        (form.team_form_last5, 1),
        (form.head_to_head_last3, 1),
        (form.events_weighted_lag, 1),
        (lineups.lineup_ratings_as_of, 1),
        (preprocessing.expanding_folds, 1),
        (forecasts.bookmaker_baseline, 1),
        (form.matches_with_form, 2),
        (lineups.build_player_stats, 2),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_plan_has_expected_shuffles_and_no_single_partition(
    spark, tiny_dir, plan_of, job, shuffles
):
    plan = plan_of(job(spark, tiny_dir))

    assert parse_operators(plan).count("Exchange") == shuffles
    assert not re.search("SinglePartition|Cartesian|NestedLoop|EvalPython", plan)


def test_team_form_scan_is_pruned_to_six_columns(spark, tiny_dir, plan_of):
    assert (
        len(parse_scanned_columns(plan_of(form.team_form_last5(spark, tiny_dir)))) == 6
    )


def test_season_filter_is_pushed_down(spark, tiny_dir, plan_of):
    assert "PushedFilters: [In(season" in plan_of(
        preprocessing.class_weights(spark, tiny_dir)
    )


def test_top_n_limit_is_applied_before_shuffle(spark, tiny_dir, plan_of):
    with session_settings(spark, {SLICE_ROWS_SETTING: 10}):
        for job in (search_logs.top_five_search_configs, form.team_form_last5):
            assert re.search(
                r"row_number\(\), 5, Partial", plan_of(job(spark, tiny_dir))
            )


def test_lookup_is_broadcast_only_within_threshold(spark, plan_of):
    for max_cells, expected in ((100, True), (99, False)):
        with session_settings(spark, {BROADCAST_CELLS_SETTING: max_cells}):
            joined_df = spark.range(1000).join(
                broadcast_if_small(spark.range(100)), "id"
            )
        assert ("BroadcastExchange" in parse_operators(plan_of(joined_df))) is expected


@pytest.fixture(scope="module")
def hot_key_dir(spark, small_dir, tmp_path_factory) -> str:
    """Write multi-file sample tables skewed towards one team, player, match and search."""
    output_dir = str(tmp_path_factory.mktemp("hot"))
    hot_team = {"home_team_api_id": "1L", "season": "'2012/2013'"}
    hot_values = {
        "league_matches": {**hot_team, **dict.fromkeys(PLAYER_SLOT_COLUMNS, "9999L")},
        "match_updates": hot_team,
        "player_attributes": {
            "player_api_id": "9999L",
            "attr_date": "timestampadd(SECOND, id % 100000, TIMESTAMP_NTZ '2012-03-01')",
        },
        "forecasts": {"match_api_id": "1L"},
        "search_trials": {
            "search_id": "1L",
            "config_no": "int(trial_id)",
            "model_name": "'m'",
        },
    }
    hot_values = {name: {} for name in SOURCE_TABLES} | hot_values
    for name, values in hot_values.items():
        is_hot = f"hash({SCHEMAS[name].names[0]}) > 0"
        overrides = {
            key: F.expr(f"IF({is_hot}, {value}, {key})")
            for key, value in values.items()
        }
        skewed_df = read_table(spark, small_dir, name).withColumns(overrides)
        store_table(skewed_df.repartition(4), output_dir, name)
    RatingHistory.stored_once(
        read_table(spark, output_dir, "player_attributes"), f"{output_dir}/history"
    )
    return output_dir


def history_of_updated_teams(spark, source_dir):
    matches = read_table(spark, source_dir, "league_matches")
    updates = read_table(spark, source_dir, "match_updates")
    return maintenance.get_affected_appearances(
        form.to_team_appearances(matches), matches, updates
    )


def ratings_of_a_micro_batch(spark, source_dir):
    history = RatingHistory(spark, f"{source_dir}/history")
    return history.snapshots_for(lineups.lineup_slots(spark, source_dir))


@pytest.mark.parametrize(
    "job",
    [
        tactics.previous_season_tactics,
        lineups.lineup_demographics,
        forecasts.confusion_matrix,
        search_logs.rank_search_configs,
        history_of_updated_teams,
        quality.raw_integrity_report,
        ratings_of_a_micro_batch,
    ],
)
def test_non_broadcast_join_splits_skewed_partitions(spark, hot_key_dir, plan_of, job):
    skew_join_settings = {
        BROADCAST_CELLS_SETTING: 0,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 3,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with session_settings(spark, skew_join_settings):
        result = job(spark, hot_key_dir)
        result.collect()

    assert "skew=true" in plan_of(result)
