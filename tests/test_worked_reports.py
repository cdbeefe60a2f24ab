"""Tests for the audit and evaluation reports, with hand-computed expected results."""

from datetime import datetime
from math import log

import pytest

from tests.support import collect_sorted_tuples, write_tables
from touchline.columns import get_odds_columns
from touchline.functions.outcomes import PROBABILITY_COLUMNS
from touchline.plans import (
    features,
    forecasts,
    lineups,
    player_files,
    quality,
    search_logs,
)
from touchline.sources.schemas import SCHEMAS


def september_date(day: int) -> datetime:
    return datetime(2014, 9, day)


def match(
    match_id: int, home_goals: int | None = 0, away_goals: int | None = 0, **overrides
) -> dict:
    """Build a match between teams 1 and 2, using ``match_id`` as its id, stage and day."""
    fixture = dict(
        id=match_id,
        match_api_id=match_id,
        stage=match_id,
        match_date=september_date(match_id),
    )
    competition = {"country_id": 1, "league_id": 1, "season": "2014/2015"}
    teams = {"home_team_api_id": 1, "away_team_api_id": 2}
    goals = {"home_team_goal": home_goals, "away_team_goal": away_goals}
    return fixture | competition | teams | goals | overrides


def rating(
    rating_id: int, player_id: int, day: int, overall: float | None = None
) -> dict:
    return dict(
        id=rating_id,
        player_api_id=player_id,
        attr_date=september_date(day),
        overall_rating=overall,
    )


@pytest.fixture(scope="module")
def forecast_dir(tmp_path_factory) -> str:
    """Write a home win, a draw and an unplayed match, with the first forecast duplicated."""
    match_odds = [
        dict(zip(get_odds_columns("b365"), odds))
        for odds in ((2.0, 4.0, 4.0), (2.5, 5.0, 2.5))
    ]
    predictions = [
        (1, (0.1, 0.1, 0.8)),
        (1, (0.1, 0.1, 0.8)),
        (2, (0.25, 0.25, 0.5)),
        (3, (1, 0, 0)),
    ]
    return write_tables(
        tmp_path_factory.mktemp("forecasts"),
        league_matches=[
            match(1, 2, 0, **match_odds[0]),
            match(2, 1, 1, **match_odds[1]),
            match(3, None),
        ],
        forecasts=[
            {
                "forecast_id": n,
                "match_api_id": n,
                "model_name": "m",
                **dict(zip(PROBABILITY_COLUMNS, p)),
            }
            for n, p in predictions
        ],
    )


def test_log_loss_uses_probability_of_actual_outcome(spark, forecast_dir):
    model_loss = -(log(0.8) + log(0.25)) / 2
    market_loss = -(log(0.5) + log(0.2)) / 2

    (loss_row,) = forecasts.multiclass_log_loss(spark, forecast_dir).collect()
    (comparison_row,) = forecasts.forecasts_against_market(
        spark, forecast_dir
    ).collect()

    assert tuple(loss_row) == pytest.approx(("m", "2014/2015", 2, model_loss))
    assert tuple(comparison_row) == pytest.approx(
        (*loss_row, market_loss, market_loss - model_loss)
    )


def test_calibration_compares_predicted_and_observed_rates_per_band(
    spark, forecast_dir
):
    bands = sorted(
        forecasts.forecast_calibration(spark, forecast_dir, bands=2).collect()
    )

    expected = [(0, 1, 2, 0.175, 0.0), (1, 1, 2, 0.175, 0.5), (2, 2, 2, 0.65, 0.5)]
    assert [row[1:] for row in bands] == list(map(pytest.approx, expected))


def test_bookmaker_baseline_picks_lowest_odds_and_breaks_ties_toward_home_loss(
    spark, forecast_dir
):
    (row,) = forecasts.bookmaker_baseline(spark, forecast_dir).collect()

    assert tuple(row) == pytest.approx(("b365", "val", 2, 1 / 2, 1 / 3))


def test_integrity_report_counts_violations_per_check(spark, tmp_path):
    source_dir = write_tables(
        tmp_path,
        countries=[{"id": 1}],
        leagues=[{"id": 1}],
        teams=[{"team_api_id": 1}, {"team_api_id": 2}],
        players=[{"player_api_id": 7}],
        player_attributes=[*(rating(n, 7, 1) for n in (1, 2, 3)), rating(4, 8, 1)],
        team_attributes=[
            {"team_api_id": 9, "attr_date": september_date(day)} for day in (1, 2)
        ],
        league_matches=[
            match(1, country_id=5, league_id=5, home_player_1=8, home_player_2=9),
            match(2, league_id=5, away_team_api_id=9, home_player_1=7, away_player_1=7),
            match(3, None, match_date=september_date(1)),
        ],
    )

    report = quality.raw_integrity_report(spark, source_dir).collect()

    assert {name: counts for name, *counts in report} == {
        "match_unknown_country": [3, 1],
        "match_unknown_league": [3, 2],
        "match_unknown_team": [3, 1],
        "match_unknown_player": [3, 1],
        "match_missing_goals": [3, 1],
        "match_repeated_fixture": [3, 1],
        "match_repeated_player": [3, 1],
        "rating_unknown_player": [4, 1],
        "rating_repeated_date": [4, 2],
        "tactics_unknown_team": [2, 2],
        "tactics_repeated_date": [2, 0],
    }


def test_type_inference_widens_on_single_mismatch_and_ignores_missing_values(
    spark, tmp_path
):
    # Synthetic CSV lines.
    lines = [
        ",".join(SCHEMAS["players"].names),
        "1,5,Ann,1990-01-02,170,NA",
        "2,x,Bo,,170.5,",
    ]
    rows = [
        dict(line_id=n, file_name="f", line_no=n, line_text=t)
        for n, t in enumerate(lines, 1)
    ]

    types_df = player_files.infer_csv_column_types(
        spark, write_tables(tmp_path, player_lines=rows)
    )

    assert {row.column_name: row.inferred_type for row in types_df.collect()} == {
        "id": "bigint",
        "player_api_id": "string",
        "player_name": "string",
        "birthday": "string",
        "height": "double",
        "weight": "double",
    }


@pytest.fixture
def lineup_dir(tmp_path) -> str:
    """Write lineups with player 7 on days 5 and 20, and unrated player 8 on day 5."""
    return write_tables(
        tmp_path,
        league_matches=[
            match(5, away_player_2=7, home_player_1=8),
            match(20, home_player_9=7),
        ],
        player_attributes=[rating(9, 7, 2, 60), rating(1, 7, 5), rating(2, 7, 21, 70)],
    )


def test_rating_age_is_measured_from_latest_non_null_snapshot(spark, lineup_dir):
    (row,) = lineups.lineup_rating_coverage(spark, lineup_dir).collect()

    assert row == (1, "2014/2015", 44, 3, 2, (3 + 18) / 2, 18)


def test_timeline_orders_rating_before_same_day_match(spark, lineup_dir):
    events_df = lineups.player_event_timeline(spark, lineup_dir)

    assert collect_sorted_tuples(
        events_df, "player_api_id", "event_no", "kind", "attribute_id", "match_api_id"
    ) == [
        (7, 1, "rating", 9, None),
        (7, 2, "rating", 1, None),
        (7, 3, "match", None, 5),
        (7, 4, "match", None, 20),
        (7, 5, "rating", 2, None),
        (8, 1, "match", None, 5),
    ]


def test_only_season_progress_features_leak_future_data(spark, tmp_path):
    matches = [match(match_id, match_id % 3, 1) for match_id in range(1, 15)]
    empty_tables = dict.fromkeys(features.RawTables._fields[1:], [])

    audit_df = features.feature_leak_audit(
        spark,
        write_tables(tmp_path, league_matches=matches, **empty_tables),
        cutoff=september_date(9),
    )

    # Matches 6-8 are the first third of matches 6-14, but with the cutoff each is in its own phase.
    assert collect_sorted_tuples(
        audit_df.filter("changed_rows > 0"), *audit_df.columns
    ) == [
        ("match_importance", 3, 3),
        ("match_phase", 3, 2),
    ]


def test_search_configs_are_ranked_using_latest_trial_per_fold(spark, tmp_path):
    trials = [
        (1, 1, 0.9),
        (1, 1, 0.4),
        (1, 2, 0.5),
        (1, 3, 0.6),
        (3, 1, 0.9),
        (3, 2, 0.9),
    ]
    trials += [
        (config, fold, score)
        for config, score in ((2, 0.5), (4, 0.2))
        for fold in (1, 2, 3)
    ]
    columns = ("trial_id", "search_id", "model_name", "config_no", "fold", "score")
    rows = [
        dict(zip(columns, (trial_id, 1, "m", *trial)))
        for trial_id, trial in enumerate(trials)
    ]

    ranked_df = search_logs.rank_search_configs(
        spark, write_tables(tmp_path, search_trials=rows)
    )

    expected = [(1, 0.5, 1), (2, 0.5, 1), (3, None, 4), (4, 0.2, 3)]
    assert (
        collect_sorted_tuples(ranked_df, "config_no", "mean_score", "config_rank")
        == expected
    )
