"""A Spark data source that reads a SQLite file in parallel, without a server or a JDBC driver.

Each task opens the file read-only and scans one key range of a table. SQLite requires a local
path, so the file must be on a volume mounted on the driver and all executors.

Predicates are pushed down through the ``where`` option, not ``pushFilters``. Spark 4.1 caches a
reader with pushed filters and reuses it for the next unfiltered scan, which would drop rows.
"""

import sqlite3
from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, DataType, StructField, StructType

from touchline.functions.sql_text import format_identifiers, quoted
from touchline.shipping import ship_library
from touchline.sources.schemas import ID_TYPE, NUMBER_TYPE, TEXT
from touchline.sources.storage import to_local_path

CELLS_PER_TASK = 2_000_000
_CELLS_PER_BATCH = 200_000

# The first keyword found in a column's declared type sets its Spark type. The default is string.
_TYPES_BY_KEYWORD = {
    "INT": ID_TYPE,
    **dict.fromkeys(("CHAR", "CLOB", "TEXT"), TEXT),
    "BLOB": BinaryType(),
    **dict.fromkeys(("REAL", "FLOA", "DOUB", "NUM", "DEC"), NUMBER_TYPE),
    "BOOL": ID_TYPE,
}


def _connect(path: str) -> closing[sqlite3.Connection]:
    if not Path(path).is_file():
        raise FileNotFoundError(f"the database file {path} is missing on this machine")
    return closing(
        sqlite3.connect(f"{Path(path).resolve().as_uri()}?mode=ro", uri=True)
    )


def _to_spark_type(declared_type: str) -> DataType:
    return next(
        (
            dtype
            for keyword, dtype in _TYPES_BY_KEYWORD.items()
            if keyword in declared_type.upper()
        ),
        TEXT,
    )


@dataclass
class _KeyRange(InputPartition):
    """A key range from ``first`` (inclusive) to ``end`` (exclusive); None means unbounded."""

    first: tuple | None
    end: tuple | None


class _RangeReader(DataSourceReader):
    def __init__(self, options: dict[str, str], schema: StructType) -> None:
        self._path = options["path"]
        self._table = options["table"]
        self._condition = options.get("where") or "true"
        self._schema = to_arrow_schema(schema)
        self._rows_per_task = int(
            options.get("rowsPerTask") or CELLS_PER_TASK // len(schema)
        )
        with _connect(self._path) as conn:
            self._key = format_identifiers(self._storage_order(conn))

    def partitions(self) -> Sequence[_KeyRange]:
        """Split the table into key ranges with equal row counts, regardless of key distribution."""
        boundaries = [None]
        with _connect(self._path) as conn:
            offset_clause = f"ORDER BY {self._key} LIMIT 1 OFFSET {self._rows_per_task}"
            while boundary := self._select(
                conn, self._key, boundaries[-1], None, offset_clause
            ).fetchone():
                boundaries.append(boundary)
        return [_KeyRange(*bounds) for bounds in pairwise([*boundaries, None])]

    def read(self, partition: _KeyRange) -> Iterator[pa.RecordBatch]:
        columns = format_identifiers(self._schema.names)
        condition = self._condition
        with _connect(self._path) as conn:
            bounds = partition.first, partition.end
            cursor = self._select(conn, columns, *bounds, f"AND ({condition})")
            while rows := cursor.fetchmany(_CELLS_PER_BATCH // len(self._schema)):
                arrays = map(self._typed, zip(*rows), self._schema)
                yield pa.record_batch(list(arrays), self._schema)

    def _storage_order(self, conn: sqlite3.Connection) -> list[str]:
        """Return the rowid column, or the primary key columns of a WITHOUT ROWID table."""
        query = """SELECT c.name FROM pragma_table_list(?1) AS t, pragma_table_info(?1) AS c
                 WHERE t.wr AND c.pk ORDER BY c.pk"""
        return [name for (name,) in conn.execute(query, [self._table])] or ["_rowid_"]

    def _select(
        self,
        conn: sqlite3.Connection,
        columns: str,
        lower_bound: tuple | None,
        upper_bound: tuple | None,
        sql_suffix: str,
    ) -> sqlite3.Cursor:
        bounds = {
            op: key for op, key in ((">=", lower_bound), ("<", upper_bound)) if key
        }
        predicates = [
            f"({self._key}) {op} ({','.join('?' * len(k))})" for op, k in bounds.items()
        ]
        source = f"{quoted(self._table)} WHERE {' AND '.join(predicates or ['true'])}"
        return conn.execute(
            f"SELECT {columns} FROM {source} {sql_suffix}", sum(bounds.values(), ())
        )

    def _typed(self, values: Sequence, field: pa.Field) -> pa.Array:
        """Cast values to the field's type. SQLite is dynamically typed, so lossy casts raise."""
        try:
            return pa.array(values).cast(field.type)
        except (pa.ArrowInvalid, pa.ArrowTypeError) as error:
            raise ValueError(
                f"{self._table}.{field.name} is not all {field.type}"
            ) from error


class SqliteSource(DataSource):
    """The ``sqlite`` data source, with the options ``table``, ``where`` and ``rowsPerTask``."""

    @classmethod
    def name(cls) -> str:
        return "sqlite"

    def schema(self) -> StructType:
        return _read_declared_schema(self.options["path"], self.options["table"])

    def reader(self, schema: StructType) -> DataSourceReader:
        return _RangeReader(self.options, schema)


def _read_declared_schema(path: str, table: str) -> StructType:
    with _connect(path) as conn:
        query = "SELECT name, type FROM pragma_table_xinfo(?) WHERE hidden != 1 ORDER BY cid"
        columns = conn.execute(query, [table]).fetchall()
    if not columns:
        raise ValueError(f"the database file {path} has no table {table}")
    return StructType(
        [
            StructField(name, _to_spark_type(declared_type))
            for name, declared_type in columns
        ]
    )


class SqliteFile:
    """Read-only access to the tables in a SQLite database file."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = to_local_path(spark, path)
        query = r"""SELECT name FROM sqlite_schema
                     WHERE type = 'table' AND name NOT LIKE 'sqlite\_%' ESCAPE '\' ORDER BY name"""
        with _connect(self._path) as conn:
            self.tables = [name for (name,) in conn.execute(query)]
        ship_library(spark)
        spark.dataSource.register(SqliteSource)

    def schema(self, table: str) -> StructType:
        """Return a table's Spark schema, derived from its declared column types."""
        return _read_declared_schema(self._path, table)

    def read(
        self,
        table: str,
        schema: StructType | None = None,
        where: str | None = None,
        rows_per_task: int | None = None,
    ) -> DataFrame:
        """Read a table, pushing the ``schema`` projection and ``where`` filter down to SQLite."""
        options = {
            "table": table,
            "where": where or "",
            "rowsPerTask": rows_per_task or "",
        }
        reader = self._spark.read.format(SqliteSource.name()).options(**options)
        return reader.schema(schema or self.schema(table)).load(self._path)
