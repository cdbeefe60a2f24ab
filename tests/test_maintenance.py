"""Tests that table updates are order-independent, idempotent and resumable after a failure."""

import pytest

from tests.support import assert_same_rows, run_sql, write_tables
from touchline.plans import (
    feature_refresh,
    feature_refresh_sql,
    maintenance,
    maintenance_sql,
)
from touchline.plans.form import FORM_KEY
from touchline.plans.form_sql import build_form_sql
from touchline.sources.keyed_table import KeyedTable
from touchline.sources.tables import read_table


def test_merge_is_order_independent_and_idempotent(spark, awkward_dir, tmp_path):
    updates_df = read_table(spark, awkward_dir, "match_updates")
    table = KeyedTable(spark, str(tmp_path), maintenance.MATCH_KEY)
    table.replace(
        maintenance.to_initial_versions(
            read_table(spark, awkward_dir, "league_matches")
        )
    )

    for batch_filter in (
        "update_id >= 20",
        "update_id < 20",
        "update_id BETWEEN 10 AND 30",
    ):
        maintenance.merge_match_updates(table, updates_df.filter(batch_filter))

    assert_same_rows(
        table.read(), run_sql(maintenance_sql.UPSERTED_MATCHES, awkward_dir)
    )


def test_form_refresh_matches_sql_and_is_idempotent(spark, awkward_dir, tmp_path):
    expected = run_sql(
        build_form_sql(f"({maintenance_sql.UPSERTED_MATCHES})"), awkward_dir
    )

    first_run_df, second_run_df = (
        maintenance.refresh_form_after_updates(spark, awkward_dir, str(tmp_path))
        for _ in range(2)
    )

    assert not first_run_df.isEmpty() and second_run_df.isEmpty()
    assert_same_rows(KeyedTable(spark, f"{tmp_path}/form", FORM_KEY).read(), expected)


def test_feature_refresh_matches_sql_and_is_idempotent(spark, tiny_dir, tmp_path):
    first_run_df, second_run_df = (
        feature_refresh.refresh_feature_table(spark, tiny_dir, str(tmp_path))
        for _ in range(2)
    )

    stored_df = KeyedTable(spark, f"{tmp_path}/features", maintenance.MATCH_KEY).read()
    assert not first_run_df.isEmpty() and second_run_df.isEmpty()
    assert_same_rows(stored_df, run_sql(feature_refresh_sql.REFRESHED_ROWS, tiny_dir))


class FailingBackfill(maintenance.FormBackfill):
    def store_period(self, period, appearances):
        if period == 2012:
            appearances = appearances.filter(
                "raise_error(concat('stopped at ', team_id)) IS NULL"
            )
        super().store_period(period, appearances)


def test_backfill_resumes_after_failure_and_can_reprocess_a_year(
    spark, tiny_dir, tmp_path
):
    matches_df = read_table(spark, tiny_dir, "league_matches")
    with pytest.raises(Exception, match="stopped at"):
        FailingBackfill(spark, str(tmp_path)).run(matches_df)

    backfill = maintenance.FormBackfill(spark, str(tmp_path))

    assert backfill.finished_periods() == list(range(2007, 2012))
    assert backfill.run(matches_df) == list(range(2012, 2017))
    assert backfill.run(matches_df) == []
    assert backfill.run(matches_df, redo=[2010]) == [2010]
    assert_same_rows(backfill.read(), run_sql(maintenance_sql.FORM_BY_YEAR, tiny_dir))


def test_backfill_handles_empty_input(spark, tmp_path):
    source_dir = write_tables(tmp_path, league_matches=[])

    stored_df = maintenance.backfill_form_by_year(spark, source_dir)

    assert_same_rows(stored_df, run_sql(maintenance_sql.FORM_BY_YEAR, source_dir))
