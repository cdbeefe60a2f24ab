"""Fixtures for the corpus operators."""

import pytest

from tests.support import session_settings


@pytest.fixture(autouse=True)
def several_small_batches(spark):
    """Use a small Arrow batch size so that even small tables span multiple batches."""
    settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
        "spark.sql.shuffle.partitions": 3,
    }
    with session_settings(spark, settings):
        yield
