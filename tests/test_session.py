"""Tests for cloning a Spark session with config overrides."""

from tests.support import session_settings
from touchline.operators.slicing import SLICE_ROWS_SETTING
from touchline.session import clone_session

ADAPTIVE = "spark.sql.adaptive.enabled"
PARTITIONS = "spark.sql.shuffle.partitions"


def test_cloned_session_inherits_parent_config_without_modifying_it(spark):
    with session_settings(spark, {PARTITIONS: 5, SLICE_ROWS_SETTING: 7}):
        cloned = clone_session(spark, {ADAPTIVE: "false"})

    assert list(map(cloned.conf.get, (PARTITIONS, SLICE_ROWS_SETTING))) == ["5", "7"]
    assert (cloned.conf.get(ADAPTIVE), spark.conf.get(ADAPTIVE)) == ("false", "true")
