"""Tests for writing a table with a small number of partitions."""

from pyspark.sql import DataFrameWriter

from tests.support import assert_same_rows
from touchline.sources.tables import read_table, store_table

MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def test_few_partitions_use_concurrent_writers_and_preserve_metadata(
    spark, tmp_path, monkeypatch
):
    def spy_parquet(writer, *args, **kwargs):
        writer_limits.append(int(writer._spark.conf.get(MAX_WRITERS_CONF)))
        original_parquet(writer, *args, **kwargs)

    writer_limits = []
    original_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    df = (
        spark.range(30)
        .selectExpr("id", "int(id % 3) AS part")
        .withMetadata("id", {"a": "b"})
    )

    stored_df = store_table(df, str(tmp_path), "rows", ["part"], partitions=3)

    assert writer_limits == [4] and spark.conf.get(MAX_WRITERS_CONF) == "0"
    assert stored_df.sparkSession is spark
    assert_same_rows(stored_df, df)
    assert read_table(spark, str(tmp_path), "rows").schema["id"].metadata == {"a": "b"}
