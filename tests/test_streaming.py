"""Tests that streams reach the same final state regardless of batching, order, restarts or replays."""

import re
import shutil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tests.support import assert_same_rows, session_settings
from touchline.ml.families import LOGISTIC
from touchline.plans import lineups
from touchline.sources.tables import read_table
from touchline.streaming import snapshots
from touchline.streaming.rating_history import RatingHistory


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


def shuffle_and_split(table: pa.Table, num_batches: int) -> list[pa.Table]:
    permutation = np.random.default_rng(0).permutation(table.num_rows)
    return [table.take(indices) for indices in np.array_split(permutation, num_batches)]


def delete_last_commit(out_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash right after the last batch write."""
    (commits_dir,) = out_dir.glob("*.checkpoint/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in commits_dir.iterdir():
        if path.name.lstrip(".").split(".")[0] == str(last_batch_id):
            path.unlink()


def copy_tables_with_empty_feed(
    source_dir: str, feed_table: str, target_dir: Path
) -> Path:
    """Copy the source tables, leaving the feed table empty, and return the feed's directory."""
    feed_dir_name = f"{feed_table}.parquet"
    copy_dir = shutil.copytree(
        source_dir, target_dir / "source", ignore=shutil.ignore_patterns(feed_dir_name)
    )
    (copy_dir / feed_dir_name).mkdir()
    return copy_dir / feed_dir_name


def test_snapshot_lookup_reads_only_matching_rating_partitions(
    spark, tiny_dir, tmp_path
):
    all_snapshots = read_table(spark, tiny_dir, "player_attributes")
    appearances = lineups.lineup_slots(spark, tiny_dir)
    batch_df = appearances.where("player_api_id = 9999 AND year(match_date) = 2012")
    history = RatingHistory.stored_once(all_snapshots, str(tmp_path))

    files = list(tmp_path.glob("ratings.parquet/*/*/*.parquet"))
    for file in files:
        player_ratings = (
            pq.ParquetFile(file).read().to_pandas().query("player_api_id == 9999")
        )
        if player_ratings.attr_date.dt.year.max() != 2012:
            # Corrupt the file so that the test fails if it is read.
            file.write_bytes(b"unreadable")

    assert len(files) > 50 and not batch_df.isEmpty()
    assert_same_rows(
        lineups.join_snapshots_as_of(batch_df, history.snapshots_for(batch_df)),
        lineups.join_snapshots_as_of(batch_df, all_snapshots),
    )
