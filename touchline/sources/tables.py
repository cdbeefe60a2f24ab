"""Read and write Parquet tables. A table is a file or a folder named ``<name>.parquet``."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.concurrency import run_concurrently
from touchline.functions.sql_text import quoted
from touchline.session import with_session_settings
from touchline.sources.schemas import SCHEMAS
from touchline.sources.storage import exists, list_names

TABLE_SUFFIX = ".parquet"


def table_path(folder: str, name: str) -> str:
    """Return the path of the table ``name`` in ``folder``."""
    return f"{folder}/{name}{TABLE_SUFFIX}"


def list_tables(
    spark: SparkSession, folder: str, exclude: Collection[str] = ()
) -> list[str]:
    """List the table names in ``folder``, except those in ``exclude``."""
    if not exists(spark, str(folder)):
        raise FileNotFoundError(f"the source folder {folder} does not exist")
    entries = list_names(spark, str(folder))
    names = [
        entry.removesuffix(TABLE_SUFFIX)
        for entry in entries
        if entry.endswith(TABLE_SUFFIX)
    ]
    return [name for name in names if name not in exclude]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, applying its declared schema if it has one.

    Declared columns missing from the files are omitted instead of filled with nulls, so a job
    that needs one fails rather than silently processing nulls.
    """
    path = table_path(folder, name)
    if not exists(spark, path):
        raise FileNotFoundError(f"the table {name} is missing from {folder}")
    stored_df = spark.read.parquet(path)
    declared_schema = SCHEMAS.get(name)
    if declared_schema is None or declared_schema == stored_df.schema:
        return stored_df
    stored_columns = {column.lower() for column in stored_df.columns}
    schema = StructType(
        [field for field in declared_schema if field.name in stored_columns]
    )
    return spark.read.schema(schema).parquet(path)


def read_tables(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> dict[str, DataFrame]:
    """Read several tables concurrently and return them keyed by name."""
    tables = run_concurrently(
        spark, lambda name: read_table(spark, folder, name), names
    )
    return dict(zip(names, tables, strict=True))


def store_table(
    df: DataFrame,
    folder: str,
    name: str,
    partition_by: Sequence[str] = (),
    partitions: int = 0,
) -> DataFrame:
    """Overwrite the table ``name`` in ``folder`` with ``df`` and return the stored table.

    Set ``partitions`` if the partition count is known to be small. Each task then keeps one writer
    open per partition instead of sorting its rows, which would spill to disk for wide rows.
    """
    path, output_df = table_path(folder, name), df
    if partitions:
        writer_settings = {
            "spark.sql.maxConcurrentOutputFileWriters": str(partitions + 1)
        }
        columns_with_metadata = (
            F.col(quoted(f.name)).alias(f.name, metadata=f.metadata) for f in df.schema
        )
        output_df = with_session_settings(df, writer_settings).select(
            *columns_with_metadata
        )
    writer = output_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(path, partitionBy=list(partition_by) or None)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.selectExpr(*map(quoted, df.columns)) if partition_by else stored_df
