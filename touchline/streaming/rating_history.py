"""Player rating history, partitioned so that lookups for a small batch of matches read few files."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.columns import RATING_COLUMNS
from touchline.operators.compact import apply_packed
from touchline.operators.latest import latest_rows
from touchline.operators.lookup import broadcast_if_small
from touchline.operators.windows import forward_fill
from touchline.plans.lineups import PLAYER_KEY, SNAPSHOT_ORDER
from touchline.sources.keyed_table import BUCKET, assign_bucket, get_bucket_count
from touchline.sources.storage import (
    is_complete,
    mark_complete,
    materialize,
    read_json,
    write_json,
)
from touchline.sources.tables import store_table, table_path

PERIOD_COLUMN = "period"
_TABLE = "ratings"
_SCHEMA = ", ".join(
    [
        f"id bigint, {PLAYER_KEY} bigint, attr_date timestamp_ntz",
        *(f"{rating} double" for rating in RATING_COLUMNS),
        f"{PERIOD_COLUMN} int, {BUCKET} int",
    ]
)


class RatingHistory:
    """Forward-filled rating snapshots, computed once and partitioned by period and player bucket.

    Each year with snapshots starts a new period. A period holds each player's latest snapshot per
    date, plus their latest one from before the period, so a match lookup reads only one period.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._layout = read_json(spark, f"{path}/layout.json")
        self._stored = spark.read.schema(_SCHEMA).parquet(table_path(path, _TABLE))

    @classmethod
    def stored_once(cls, snapshots: DataFrame, path: str) -> "RatingHistory":
        """Load the history at ``path``, building it from ``snapshots`` if missing or incomplete."""
        spark = snapshots.sparkSession
        if not is_complete(spark, path):
            distinct_years = snapshots.select(F.year("attr_date")).distinct().collect()
            years = sorted(year for (year,) in distinct_years)
            layout = {"years": years, "buckets": get_bucket_count(spark)}
            store_table(
                _to_storage_layout(snapshots, **layout),
                path,
                _TABLE,
                [PERIOD_COLUMN, BUCKET],
            )
            write_json(spark, f"{path}/layout.json", layout)
            mark_complete(spark, path)
        return cls(spark, path)

    def snapshots_for(self, appearances: DataFrame) -> DataFrame:
        """Return a pruned set of snapshots that gives ``appearances`` the same ratings as a full scan."""
        period = _assign_period("match_date", self._layout["years"])
        bucket = assign_bucket([PLAYER_KEY], self._layout["buckets"])
        lookup_keys = materialize(
            appearances.select(PLAYER_KEY, period, bucket).distinct()
        )
        buckets_by_period = (
            lookup_keys.groupBy(PERIOD_COLUMN).agg(F.collect_set(BUCKET)).collect()
        )
        partition_filters = (
            f"{PERIOD_COLUMN} = {period_id} AND {BUCKET} IN ({', '.join(map(str, buckets))})"
            for period_id, buckets in buckets_by_period
        )
        pruned = self._stored.filter(" OR ".join(["false", *partition_filters]))
        join_keys = broadcast_if_small(lookup_keys.drop(BUCKET))
        return pruned.join(join_keys, [PLAYER_KEY, PERIOD_COLUMN], "left_semi").drop(
            PERIOD_COLUMN, BUCKET
        )


def _assign_period(date_column: str, years: list[int]) -> Column:
    """Return the period index: the number of ``years`` that start on or before the date."""
    started_years = F.filter(
        F.lit(years).cast("array<int>"), lambda year: year <= F.year(date_column)
    )
    return F.size(started_years).alias(PERIOD_COLUMN)


def _to_storage_layout(
    snapshots: DataFrame, years: list[int], buckets: int
) -> DataFrame:
    def partition_snapshots(filled: DataFrame) -> DataFrame:
        bucketed = _split_into_periods(filled, years).select(
            "*", assign_bucket([PLAYER_KEY], buckets)
        )
        return bucketed.hint("rebalance", PERIOD_COLUMN, BUCKET)

    ratings = snapshots.select("id", PLAYER_KEY, "attr_date", *RATING_COLUMNS)
    filled = forward_fill(
        ratings, [PLAYER_KEY], SNAPSHOT_ORDER, RATING_COLUMNS, small=RATING_COLUMNS
    )
    return apply_packed(filled, RATING_COLUMNS, partition_snapshots)


def _split_into_periods(filled: DataFrame, years: list[int]) -> DataFrame:
    deduplicated = latest_rows(filled, [PLAYER_KEY, "attr_date"], ["id"])
    deduplicated = materialize(
        deduplicated.select("*", _assign_period("attr_date", years))
    )

    end_period = F.lead(PERIOD_COLUMN, 1, len(years)).over(
        Window.partitionBy(PLAYER_KEY).orderBy(PERIOD_COLUMN)
    )
    carried_forward = (
        latest_rows(deduplicated, [PLAYER_KEY, PERIOD_COLUMN], SNAPSHOT_ORDER)
        .withColumn("_reach", end_period)
        .filter(f"{PERIOD_COLUMN} < _reach")
        .withColumn(
            PERIOD_COLUMN, F.expr(f"explode(sequence({PERIOD_COLUMN} + 1, _reach))")
        )
    )
    return deduplicated.unionByName(carried_forward.drop("_reach"))
