"""Read CSV dumps of the source database: one file per table, using the database's own names."""

from pyspark.sql import DataFrame, SparkSession

from touchline.sources.csv_files import AUTO_LINE_SEP_OPTIONS, build_strict_cast_sql
from touchline.sources.schemas import SCHEMAS
from touchline.sources.storage import list_names

# Maps each table to its source table name and any source column names that differ.
SOURCE_NAME_MAPPING = {
    "countries": ("Country", {"country_name": "name"}),
    "leagues": ("League", {"league_name": "name"}),
    "teams": ("Team", {}),
    "team_attributes": ("Team_Attributes", {"attr_date": "date"}),
    "players": ("Player", {}),
    "player_attributes": ("Player_Attributes", {"attr_date": "date"}),
    "league_matches": ("Match", {"match_date": "date", "crosses": "cross"}),
}


def read_dumped_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table from a dump and cast it to its declared schema.

    File and column names are case-insensitive, lines may end in LF or CRLF, and extra columns are
    ignored. Integers may be formatted like ``7.0``, as some tools do for columns that contain
    nulls. A missing column, or any other value that cannot be cast to its type, fails the job.

    Values may span lines, so files are not splittable. Dump a large table as a folder of files.
    """
    source_table, column_mapping = SOURCE_NAME_MAPPING[name]
    files = {entry.lower(): entry for entry in list_names(spark, folder)}
    file_name = files.get(f"{source_table.lower()}.csv")
    if file_name is None:
        raise FileNotFoundError(f"{source_table}.csv is missing from {folder}")

    cast_exprs = (
        build_strict_cast_sql(column_mapping.get(f.name, f.name), f, name)
        for f in SCHEMAS[name]
    )
    reader = spark.read.options(
        **AUTO_LINE_SEP_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(f"{folder}/{file_name}").selectExpr(*cast_exprs)
