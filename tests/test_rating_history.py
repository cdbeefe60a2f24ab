"""Tests for partitioning the rating history by period."""

import re
from datetime import datetime

from tests.support import create_table_df, collect_sorted_tuples
from touchline.sources.tables import read_table, store_table
from touchline.streaming import rating_history


def test_ratings_are_packed_for_shuffle_and_stored_unchanged(
    spark, tmp_path, monkeypatch, capsys
):
    def explain_and_store(df, *args):
        df.explain("formatted")
        return store_table(df, *args)

    monkeypatch.setattr(rating_history, "store_table", explain_and_store)
    rows = [
        {
            "id": 1,
            "player_api_id": 5,
            "attr_date": datetime(2010, 1, 1),
            "potential": 70.0,
        },
        {
            "id": 2,
            "player_api_id": 5,
            "attr_date": datetime(2011, 6, 1),
            "volleys": 0.5,
        },
    ]
    snapshots = create_table_df(spark, "player_attributes", rows)

    rating_history.RatingHistory.stored_once(snapshots, str(tmp_path))

    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert shuffle_inputs and not any(
        "potential" in columns for columns in shuffle_inputs
    )
    stored = collect_sorted_tuples(
        read_table(spark, str(tmp_path), "ratings"), "period", "potential", "volleys"
    )
    assert stored == [(1, 70.0, None), (2, 70.0, None), (2, 70.0, 0.5)]
