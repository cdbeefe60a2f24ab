"""Tests that every job with a SQL equivalent matches the DuckDB result."""

from functools import cache

import pytest

from tests.jobs_with_sql import JOBS_WITH_SQL
from tests.support import assert_same_rows, run_sql, session_settings
from touchline.operators.lookup import BROADCAST_CELLS_SETTING
from touchline.operators.slicing import SLICE_ROWS_SETTING
from touchline.plans import preprocessing
from touchline.plans.features import FEATURE_TABLE, write_feature_table
from touchline.sources.storage import new_output_path
from touchline.sources.tables import store_table

parametrize_jobs = pytest.mark.parametrize(
    "job", JOBS_WITH_SQL, ids=lambda job: job.__name__
)


@cache
def feature_table_of(spark, source_dir):
    return write_feature_table(spark, source_dir, new_output_path(spark, "test"))


@pytest.fixture(autouse=True)
def build_each_feature_table_once(monkeypatch):
    """Give downstream jobs a copy of the cached feature table instead of rebuilding it."""

    def copy_feature_table(spark, source_dir, out_dir):
        return store_table(feature_table_of(spark, source_dir), out_dir, FEATURE_TABLE)

    monkeypatch.setattr(preprocessing, "write_feature_table", copy_feature_table)


@parametrize_jobs
def test_job_matches_sql_on_sample_tables(spark, small_dir, job):
    assert_same_rows(job(spark, small_dir), run_sql(JOBS_WITH_SQL[job], small_dir))


@parametrize_jobs
def test_job_matches_sql_on_edge_case_tables_with_large_scale_plans(
    spark, awkward_dir, job
):
    """Use tiny slices and disable broadcast joins to force the code paths hot keys take at scale."""
    large_scale_settings = {
        SLICE_ROWS_SETTING: 20,
        BROADCAST_CELLS_SETTING: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    expected = run_sql(JOBS_WITH_SQL[job], awkward_dir)
    assert expected.num_rows > 0
    with session_settings(spark, large_scale_settings):
        assert_same_rows(job(spark, awkward_dir), expected)
