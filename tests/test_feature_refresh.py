"""Tests that a refresh computes lineup features only for matches in the new feature table."""

from touchline.plans import feature_refresh
from touchline.plans.features import RawTables, build_team_features
from touchline.plans.lineups import LINEUP_FEATURES
from touchline.sources.tables import read_table


def test_refresh_skips_lineups_for_excluded_matches(spark, awkward_dir, monkeypatch):
    def fake_lineup_averages(matches_df, *_tables):
        match_counts.append(matches_df.count())
        return stored_df.limit(0)

    raw_tables = RawTables.read(spark, awkward_dir)
    match_counts = []
    team_features_df = build_team_features(
        raw_tables.league_matches, raw_tables.team_attributes
    )
    stored_df = team_features_df.selectExpr(
        "match_api_id", *(f"1D AS {name}" for name in LINEUP_FEATURES)
    )
    empty_updates_df = read_table(spark, awkward_dir, "match_updates").limit(0)
    monkeypatch.setattr(feature_refresh, "lineup_averages", fake_lineup_averages)

    feature_refresh.recompute_feature_rows(stored_df, raw_tables, empty_updates_df)

    assert stored_df.count() < raw_tables.league_matches.count() and match_counts == [0]
