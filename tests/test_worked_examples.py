"""Tests on small inputs with hand-computed expected results."""

from datetime import datetime, timedelta

import pytest

from tests.support import (
    create_df,
    create_table_df,
    collect_sorted_tuples,
    write_tables,
)
from touchline.columns import PLAYER_SLOT_COLUMNS
from touchline.functions.numeric import row_mean
from touchline.functions.seasons import age_in_years, previous_season, season_from_date
from touchline.ml.folds import fold_membership
from touchline.ml.weights import balanced_weights
from touchline.plans import (
    forecasts,
    form,
    lineups,
    player_files,
    quality,
    season_progress,
    tactics,
)
from touchline.sources.schemas import SCHEMAS, SOURCE_TABLES


def day(offset: int) -> datetime:
    return datetime(2012, 9, 1) + timedelta(offset)


def build_matches(*results: tuple) -> list[dict]:
    """Build one match per day from (home team, away team, home goals, away goals) tuples."""
    columns = (
        "home_team_api_id",
        "away_team_api_id",
        "home_team_goal",
        "away_team_goal",
    )
    return [
        {
            "match_api_id": match_id,
            "match_date": day(match_id),
            **dict(zip(columns, result)),
        }
        for match_id, result in enumerate(results, 1)
    ]


def test_form_requires_five_prior_matches_and_excludes_current_match(spark):
    scores = [(1, 0), (0, 0), (3, 1), (0, 2), (2, 1), (None, 4), (9, 9)]
    matches_df = create_table_df(
        spark, "league_matches", build_matches(*((1, 2, *score) for score in scores))
    )

    home_form_df = form.with_form(form.to_team_appearances(matches_df)).filter(
        "side = 'home'"
    )

    assert collect_sorted_tuples(home_form_df, "match_api_id", *form.FORM_METRICS) == [
        *((match_id, None, None, None) for match_id in range(1, 6)),
        (6, (1 + 3 + 5) / 15, (1 + 9 + 10) / 15, (3 + 8 + 5) / 15),
        (7, (2 + 4) / 15, None, (2 + 6 + 4 + 20) / 15),
    ]
    assert collect_sorted_tuples(
        form.get_matches_with_complete_form(matches_df), "match_api_id"
    ) == [(6,)]


def test_head_to_head_counts_home_wins_by_either_team(spark):
    results = [(1, 2, 1, 0), (2, 1, 1, 0), (1, 2, None, 0), (2, 1, 0, 1), (1, 2, 5, 0)]

    head_to_head_df = form.with_head_to_head(
        create_table_df(spark, "league_matches", build_matches(*results))
    )

    assert collect_sorted_tuples(
        head_to_head_df, "match_api_id", *form.HEAD_TO_HEAD_METRICS
    ) == [
        (1, 0, 0, 1 / 2),
        (2, 1, 1, 2 / 3),
        (3, 2, 2, 3 / 4),
        (4, 2, 3, 3 / 5),
        (5, 1, 3, 2 / 5),
    ]


def test_ratings_include_same_day_snapshot_and_forward_fill_nulls(spark):
    snapshots = [
        {
            "id": 9,
            "player_api_id": 7,
            "attr_date": day(0),
            "potential": 50.0,
            "curve": 40.0,
        },
        {"id": 1, "player_api_id": 7, "attr_date": day(5), "potential": 60.0},
        {"id": 2, "player_api_id": 7, "attr_date": day(5), "potential": 61.0},
        {
            "id": 3,
            "player_api_id": 7,
            "attr_date": day(6),
            "potential": 99.0,
            "curve": 99.0,
        },
    ]
    matches = [
        {"match_api_id": n, "match_date": day(n), "away_player_3": 7}
        for n in (-1, 4, 5)
    ]

    averages_df = lineups.compute_average_ratings(
        create_table_df(spark, "league_matches", matches),
        create_table_df(spark, "player_attributes", snapshots),
    )

    columns = ("match_api_id", "away_avg_potential", "away_avg_curve", "home_avg_curve")
    assert collect_sorted_tuples(averages_df, *columns) == [
        (-1, None, None, None),
        (4, 50, 40, None),
        (5, 61, 40, None),
    ]


def test_missing_slot_and_feature_columns_are_skipped(spark):
    match = {
        "match_api_id": 1,
        "match_date": day(0),
        "home_player_1": 5,
        "away_player_11": 6,
    }
    matches_df = create_table_df(spark, "league_matches", [match])
    averages_df = create_df(
        spark, "match_api_id long, away_avg_pace double, other int", [(1, 2.0, 3)]
    )

    appearances_df = lineups.to_player_appearances(
        matches_df.drop(*PLAYER_SLOT_COLUMNS[:11])
    )
    joined_df = lineups.with_lineup_features(
        matches_df.select("match_api_id"), averages_df
    )

    assert collect_sorted_tuples(appearances_df, "side", "slot", "player_api_id") == [
        ("away", 11, 6)
    ]
    assert joined_df.columns == ["match_api_id", "away_avg_pace"]


def test_season_tactics_use_latest_snapshot_through_june_30_without_filling_nulls(
    spark,
):
    snapshots = [
        {"id": 1, "attr_date": datetime(2013, 6, 30, 23), "defencepressure": 30.0},
        {"id": 2, "attr_date": datetime(2013, 6, 30, 23)},
        {"id": 3, "attr_date": datetime(2013, 7, 1), "defencepressure": 50.0},
        {"id": 4, "attr_date": datetime(2012, 7, 1), "defencepressure": 70.0},
    ]

    latest_df = tactics.season_tactics(
        create_table_df(spark, "team_attributes", snapshots)
    )

    assert collect_sorted_tuples(latest_df, "season", "id", "defencepressure") == [
        ("2012/2013", 2, None),
        ("2013/2014", 3, 50.0),
    ]


def test_previous_season_requires_two_four_digit_years(spark):
    seasons = [
        "2012/2013",
        "2000/2005",
        "2012",
        "12/13",
        "2012/2013\n",
        "٢٠١٢/٢٠١٣",
        None,
    ]

    result = (
        create_df(spark, "s string", zip(seasons))
        .select(previous_season("s"))
        .collect()
    )

    assert [row[0] for row in result] == ["2011/2012", "1999/2004", *[None] * 5]


def test_age_floors_days_and_years_including_negative_intervals(spark):
    year = timedelta(days=365)
    second = timedelta(seconds=1)
    intervals = [year, year - second, -second, -year, -year - second]
    rows = [(day(0) - interval, day(0)) for interval in intervals] + [(None, day(0))]
    timestamps_df = create_df(spark, "born timestamp_ntz, at timestamp_ntz", rows)

    ages = timestamps_df.select(age_in_years("born", "at")).collect()

    assert [age for (age,) in ages] == [1, 0, -1, -1, -2, None]
    assert timestamps_df.select(season_from_date("at")).first()[0] == "2012/2013"


def test_row_mean_skips_nulls(spark):
    df = create_df(spark, "a double, b double", [(1.0, 2.0), (None, 4.0), (None, None)])

    assert [row[0] for row in df.select(row_mean(["a", "b"])).collect()] == [
        1.5,
        4.0,
        None,
    ]


def test_tied_stages_get_average_rank(spark):
    rows = [(1, "s", stage) for stage in (1, 1, 2, 4)] + [(2, "s", 0)]
    matches_df = create_df(spark, "league_id long, season string, stage int", rows)

    progress_df = season_progress.compute_stage_progress(matches_df)

    assert collect_sorted_tuples(
        progress_df, "league_id", "stage", "pct_stage", "match_importance"
    ) == [
        (1, 1, 1.5 / 4, 0.25),
        (1, 2, 3 / 4, 0.5),
        (1, 4, 1.0, 1.0),
        (2, 0, 1.0, None),
    ]


@pytest.mark.parametrize(
    "job", [season_progress.match_phase, season_progress.approx_match_phase]
)
@pytest.mark.parametrize("stages", [[1, 1, 1, 1, 2, 3], []], ids=["lopsided", "empty"])
def test_match_phase_raises_on_duplicate_bin_edges(spark, tmp_path, job, stages):
    matches = [{"league_id": 1, "season": "s", "stage": stage} for stage in stages]

    with pytest.raises(ValueError, match="phase edges .* coincide"):
        job(spark, write_tables(tmp_path, league_matches=matches))


def test_remainder_rows_go_to_first_fold(spark):
    membership_df = fold_membership(spark.range(10, 17))

    holdout_df = membership_df.filter("fold_role = 'holdout'")
    assert collect_sorted_tuples(holdout_df, "fold", "id") == [
        (1, 14),
        (2, 15),
        (3, 16),
    ]
    assert collect_sorted_tuples(
        membership_df.groupBy("fold").count(), "fold", "count"
    ) == [(1, 5), (2, 6), (3, 7)]
    with pytest.raises(ValueError, match="at least 4 rows"):
        fold_membership(spark.range(3))


def test_class_weights_have_unit_mean_over_observed_labels():
    assert balanced_weights({0: 1, 2: 3}) == pytest.approx({0: 1.5, 2: 0.5})


def test_classify_lines_assigns_status_and_parses_valid_rows(spark):
    # Synthetic lines, most of them deliberately malformed.
    expected_statuses = {
        '7.0,"8","O""Neil, Al",1992-02-29,NA,150.5': "ok",
        "7,8,Al,1993-02-29,170,150": "bad",
        '7,8,O"Neil,,170,150': "bad",
        "7,NaN,Al,,170,150": "bad",
        "7,8,Al,,170, 150": "bad",
        "7,8,Al,,170": "bad",
        player_files.HEADER: "header",
        "": "blank",
    }

    rows = player_files.classify_lines(
        create_df(spark, "line_text string", zip(expected_statuses))
    ).collect()

    assert {row.line_text: row.status for row in rows} == expected_statuses
    assert rows[0][2:] == (7, 8, 'O"Neil, Al', datetime(1992, 2, 29), None, 150.5)
    assert all(value is None for row in rows[1:] for value in row[2:])


def test_preview_handles_long_short_and_empty_tables(spark, tmp_path):
    tables = dict.fromkeys(SOURCE_TABLES, [])
    tables["teams"] = [{"id": team_id} for team_id in (8, 2**62 + 1, -1, 5, 3)]
    tables["countries"] = [{"id": 2, "country_name": 'A "b"'}, {"id": 1}]

    previews = quality.preview_tables(spark, write_tables(tmp_path, **tables)).collect()

    assert sorted(row[:6] for row in previews) == [
        *(
            ("countries", section, n, n, 2, 2)
            for section in ("head", "tail")
            for n in (1, 2)
        ),
        *(
            ("teams", section, row_no, key, 5, len(SCHEMAS["teams"]))
            for section, keys in (("head", (-1, 3, 5)), ("tail", (5, 8, 2**62 + 1)))
            for row_no, key in enumerate(keys, 1)
        ),
    ]
    assert {row.row_json for row in previews if row.table_name == "countries"} == {
        '{"id":1,"country_name":null}',
        '{"id":2,"country_name":"A \\"b\\""}',
    }


def test_model_selection_requires_validation_forecasts(spark, tmp_path):
    matches = [{**build_matches((1, 2, 1, 0))[0], "season": "2015/2016"}]
    forecast_rows = [
        {"forecast_id": 1, "model_name": "forest", "match_api_id": 1, "pick": 2}
    ]
    source_dir = write_tables(tmp_path, league_matches=matches, forecasts=forecast_rows)

    with pytest.raises(ValueError, match="validation season"):
        forecasts.select_best_model(spark, source_dir)
