"""SparkSession helpers and the recommended configuration for these jobs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from touchline.sources.storage import get_shared_folder

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Joins that are too large to broadcast rely on adaptive execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming queries keep a state row per match, player or team season, so store state on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # The matrices have about 150 columns, and a feature build generates hundreds of classes.
    "spark.sql.codegen.maxFields": "200",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every expression dominates planning for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # TCP adds about 40 ms of latency per Python task, and tree training runs thousands of tasks.
    "spark.python.unix.domain.socket.enabled": "true",
}
# Spark recomputes an Arrow batch's byte size after every row, which takes longer than writing the
# row. For rows of bounded width, the row count limit per batch is sufficient.
ROW_LIMITED_ARROW_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``.

    The recommended settings only affect performance; the jobs give the same results in any session.
    """
    builder = SparkSession.builder.appName("touchline")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone ``spark`` and apply ``settings`` as overrides to the clone only."""
    # Resolving the shared folder registers it in the SparkContext, so the new session reuses it.
    get_shared_folder(spark)
    session = spark.newSession()
    defaults = session.conf.getAll
    inherited_settings = {
        key: value
        for key, value in spark.conf.getAll.items() - defaults.items()
        if spark.conf.isModifiable(key) or key.startswith("spark.touchline.")
    }
    for key, value in {**inherited_settings, **settings}.items():
        session.conf.set(key, value)
    return session


def with_session_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Return ``df`` bound to a cloned session with ``settings`` applied.

    This works because a union runs in the session of its first DataFrame.
    """
    empty_df = clone_session(df.sparkSession, settings).range(0).limit(0).select()
    return empty_df.unionByName(df, allowMissingColumns=True)
