"""Tests that column packing is lossless and that ratings are shuffled in packed form."""

import re

from tests.support import create_df
from touchline.operators.compact import apply_packed
from touchline.plans import lineups


def test_packing_round_trips_doubles_whether_or_not_they_fit_in_a_byte(spark):
    packable = [None, 1.0, 127.0, 128.0, 255.0]
    unpackable = [0.0, -0.0, -1.0, 256.0, 64.5, 1e300, float("inf"), float("nan")]
    columns = [f"c{i}" for i in range(10)]
    rows = [
        (
            7,
            *(
                value if name == target_column else 255.0 - i
                for i, name in enumerate(columns)
            ),
        )
        for value in packable + unpackable
        for target_column in columns
    ]
    df = create_df(
        spark, ", ".join(["whole int", *(f"{name} double" for name in columns)]), rows
    )

    shuffled_df = apply_packed(
        df, df.columns, lambda packed_df: packed_df.repartition(3)
    )

    assert shuffled_df.dtypes == df.dtypes
    assert sorted(map(repr, shuffled_df.collect())) == sorted(map(repr, df.collect()))


def test_player_stats_does_not_shuffle_unpacked_rating_columns(spark, tiny_dir, capsys):
    lineups.build_player_stats(spark, tiny_dir).explain("formatted")

    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert len(shuffle_inputs) == 2 and not any(
        "overall_rating" in columns for columns in shuffle_inputs
    )
