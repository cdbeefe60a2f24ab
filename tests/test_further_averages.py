"""Tests for home and away lineup averages that are not in the default feature table."""

from tests.support import assert_same_rows
from touchline.plans.features import RawTables, feature_rows
from touchline.plans.lineups import composite_skills


def test_feature_rows_includes_extra_lineup_averages_when_requested(spark, awkward_dir):
    columns = ["match_api_id", "home_avg_tackle", "away_avg_tackle"]

    features_df = feature_rows(RawTables.read(spark, awkward_dir), columns)

    skills_df = composite_skills(spark, awkward_dir).select(*columns)
    assert not features_df.dropna().isEmpty()
    assert_same_rows(
        features_df,
        features_df.select("match_api_id").join(skills_df, "match_api_id", "left"),
    )
