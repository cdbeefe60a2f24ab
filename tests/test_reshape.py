"""Tests for unpivoting tables from wide to long format."""

import re

from tests.support import session_settings, collect_sorted_tuples
from touchline.operators.reshape import melt


def test_melt_uses_codegen_when_table_exceeds_max_fields(spark, tmp_path, capsys):
    columns = [f"c{i:03}" for i in range(120)]
    exprs = (f"nullif(id + {i}, 7) AS {name}" for i, name in enumerate(columns))
    spark.range(1).selectExpr("id", *exprs).write.parquet(f"{tmp_path}/wide")

    with session_settings(spark, {"spark.sql.codegen.maxFields": 100}):
        long_df = melt(spark.read.parquet(f"{tmp_path}/wide"), ["id"], columns)
        long_df.explain()
        actual = collect_sorted_tuples(long_df, "id", "column_name", "value")

    plan = capsys.readouterr().out
    assert re.search(r"\*\(\d+\) Generate", plan) and " Filter " not in plan
    assert actual == [
        (0, name, None if i == 7 else i) for i, name in enumerate(columns)
    ]
