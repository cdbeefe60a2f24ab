"""Upserts and lookups by key in plain Parquet folders."""

import re
from collections.abc import Collection, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from touchline.functions.sql_text import quoted
from touchline.operators.latest import latest_rows
from touchline.sources.storage import (
    is_complete,
    list_names,
    mark_complete,
    read_json,
    write_json,
)

BUCKETS_SETTING = "spark.touchline.tableBuckets"
DEFAULT_BUCKETS = 8
# Lookup keys are grouped into fixed-width bins, then merged into at most _MAX_RANGES ranges.
_KEYS_PER_BIN = 1 << 12
_MAX_BINS = 10_000
_MAX_RANGES = 32

VERSION = "_version"
IS_REMOVED = "_is_removed"
BUCKET = "key_bucket"
# A version holds the changed rows of one write, compacted buckets, or a full table snapshot.
VERSION_KINDS = CHANGES, MERGED, FULL = "changes", "merged", "full"
VERSION_FOLDER_PATTERN = re.compile(rf"v(\d+)-({'|'.join(VERSION_KINDS)})")


def get_bucket_count(spark: SparkSession) -> int:
    """Return the configured number of buckets for new tables."""
    return int(spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))


def assign_bucket(keys: Sequence[str | Column], num_buckets: int) -> Column:
    """Return a column that hashes ``keys`` to a bucket ID."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets)).cast("int").alias(BUCKET)


def _build_key_range_filter(keys_df: DataFrame, key: str) -> str:
    """Build a SQL range predicate that covers all integer lookup keys and skips the widest gaps."""
    column = quoted(key)
    bins = (
        keys_df.select(column).dropna().groupBy(F.expr(f"{column} div {_KEYS_PER_BIN}"))
    )
    bounds = sorted(
        row[1:] for row in bins.agg(F.min(column), F.max(column)).take(_MAX_BINS)
    )
    if len(bounds) in (0, _MAX_BINS):
        return "true"
    indices_by_gap = sorted(
        range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
    )
    ranges = pairwise([0, *sorted(indices_by_gap[: _MAX_RANGES - 1]), len(bounds)])
    return " OR ".join(
        f"{column} BETWEEN {bounds[start][0]} AND {bounds[end - 1][1]}"
        for start, end in ranges
    )


class _Version(NamedTuple):
    number: int
    kind: str
    path: str


class KeyedTable:
    """A single-writer, merge-on-read table with one row per key, bucketed by a hash of the key.

    Each upsert writes only its own rows to a new version folder, which becomes visible once marked
    complete. An interrupted write therefore leaves the previous state readable. Beyond
    ``max_changes`` such folders, the affected buckets are compacted to bound read amplification.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], max_changes: int = 16
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.max_changes = max_changes

    def latest_version(self) -> int | None:
        """Return the latest committed version number, or None if there is none."""
        committed = (
            v for v in reversed(self._versions()) if is_complete(self.spark, v.path)
        )
        return next((version.number for version in committed), None)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._read(range(self._layout()[1]))

    def read_or_empty(self, schema: StructType) -> DataFrame:
        """Read the table, or return an empty DataFrame with ``schema`` if it was never written."""
        return (
            self._parquet(schema, []) if self.latest_version() is None else self.read()
        )

    def read_near(self, keys_df: DataFrame) -> DataFrame:
        """Read a superset of the rows matching the keys in ``keys_df``, for a subsequent join.

        Only the buckets for those keys are scanned. Files are sorted by key, so for integer keys,
        such as IDs that increase over time, Parquet also skips pages outside the key ranges.
        """
        schema, num_buckets = self._layout()
        keys = [F.col(key).cast(schema[key].dataType) for key in self.keys]
        bucket_rows = (
            keys_df.select(assign_bucket(keys, num_buckets)).distinct().collect()
        )
        is_integer_key = isinstance(schema[self.keys[0]].dataType, IntegralType)
        condition = (
            _build_key_range_filter(keys_df, self.keys[0]) if is_integer_key else "true"
        )
        return self._read({bucket for (bucket,) in bucket_rows}, condition)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        latest = self.latest_version()
        self._commit(rows, 0 if latest is None else latest + 1, FULL)

    def upsert(self, rows: DataFrame, version: int | None = None) -> bool:
        """Insert ``rows``, which must be unique by key, replacing existing rows with the same keys.

        A row with ``IS_REMOVED`` set to true is a tombstone and deletes its key. Passing a
        ``version``, as streaming jobs do, makes the write idempotent: if the table has already
        reached that version, the write is skipped and False is returned.
        """
        latest = self.latest_version()
        next_version = 0 if latest is None else latest + 1
        version_number = next_version if version is None else version
        if version_number < next_version:
            return False
        self._commit(rows, version_number, FULL if latest is None else CHANGES)
        buckets_per_change = [
            buckets for v, buckets in self._live().items() if v.kind == CHANGES
        ]
        if len(buckets_per_change) > self.max_changes:
            self._commit(
                self._read(affected_buckets := set().union(*buckets_per_change)),
                version_number,
                MERGED,
                affected_buckets,
            )
        return True

    def obsolete_folders(self) -> list[str]:
        """List version folders whose buckets are all superseded. The owner may delete them."""
        live, latest = self._live(), self.latest_version()
        return [
            v.path
            for v in self._versions()
            if live and v not in live and v.number <= latest
        ]

    def _read(self, buckets: Collection[int], condition: str = "true") -> DataFrame:
        schema, _ = self._layout()
        base_paths, change_paths = [], []
        for version, live_buckets in self._live().items():
            partition_names = {
                f"{BUCKET}={n}" for n in live_buckets.intersection(buckets)
            }
            existing_names = sorted(
                partition_names.intersection(list_names(self.spark, version.path))
            )
            folders = [f"{version.path}/{name}" for name in existing_names]
            (change_paths if version.kind == CHANGES else base_paths).append(folders)

        base_df = self._parquet(schema, sum(base_paths, [])).filter(condition)
        if not any(change_paths):
            return base_df
        change_schema = (
            StructType(list(schema)).add(VERSION, "long").add(IS_REMOVED, "boolean")
        )
        changes_df = self._parquet(change_schema, sum(change_paths, [])).filter(
            condition
        )
        unchanged_df = base_df.join(changes_df, self.keys, "left_anti")
        if len(change_paths) > 1:
            changes_df = latest_rows(changes_df, self.keys, [VERSION])
        upserts_df = changes_df.filter(f"{IS_REMOVED} IS NOT TRUE").drop(
            VERSION, IS_REMOVED
        )
        return unchanged_df.unionByName(upserts_df).select(*schema.names)

    def _parquet(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*folders)

    def _commit(
        self,
        rows: DataFrame,
        version_number: int,
        kind: str,
        affected_buckets: Collection[int] = (),
    ) -> None:
        folder = f"{self.path}/v{version_number:010d}-{kind}"
        num_buckets = (
            get_bucket_count(self.spark) if kind == FULL else self._layout()[1]
        )
        metadata_columns = {
            VERSION: F.lit(version_number).cast("long"),
            BUCKET: assign_bucket(self.keys, num_buckets),
        }
        bucketed_df = rows.withColumns(metadata_columns).hint("rebalance", BUCKET)
        writer = bucketed_df.sortWithinPartitions(BUCKET, *self.keys).write.partitionBy(
            BUCKET
        )
        writer.option("partitionOverwriteMode", "static").parquet(
            folder, mode="overwrite"
        )

        written_buckets = re.findall(
            rf"{BUCKET}=(\d+)", " ".join(list_names(self.spark, folder))
        )
        covered_buckets = {*affected_buckets, *map(int, written_buckets)}
        schema = rows.drop(IS_REMOVED).schema.jsonValue()
        layout = {
            "schema": schema,
            "buckets": num_buckets,
            "held": sorted(covered_buckets),
        }
        write_json(self.spark, f"{folder}/_layout.json", layout)
        mark_complete(self.spark, folder)

    def _versions(self) -> list[_Version]:
        matches = filter(
            None,
            map(VERSION_FOLDER_PATTERN.fullmatch, list_names(self.spark, self.path)),
        )
        return sorted(_Version(int(m[1]), m[2], f"{self.path}/{m[0]}") for m in matches)

    def _layout(self) -> tuple[StructType, int]:
        for version in reversed(self._versions()):
            if is_complete(self.spark, version.path):
                layout = read_json(self.spark, f"{version.path}/_layout.json")
                return StructType.fromJson(layout["schema"]), layout["buckets"]
        raise FileNotFoundError(f"no complete table at {self.path}")

    def _live(self) -> dict[_Version, set[int]]:
        """Map each live committed version to its non-superseded buckets, newest first."""
        live, compacted_buckets = {}, set()
        for version in reversed(self._versions()):
            if is_complete(self.spark, version.path):
                layout = read_json(self.spark, f"{version.path}/_layout.json")
                live_buckets = set(layout["held"]) - compacted_buckets
                if live_buckets or not live:
                    live[version] = live_buckets
                if version.kind == MERGED:
                    compacted_buckets |= live_buckets
                if version.kind == FULL or len(compacted_buckets) == layout["buckets"]:
                    break
        return live
