"""Spark session tuning defaults for these jobs. They do not affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Settings that cannot be changed after the application starts.
STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression doubles the time spent on building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterations and micro-batches repeat the same plans, so reuse their generated classes.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Every sort and aggregation in a task zeroes a whole memory page, up to 64 MB by default.
    "spark.buffer.pageSize": "2m",
}

PLAN_DEFAULTS = {
    # These joins fan out, so even small shuffles are worth spreading over all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Prefer shuffled hash join to sort-merge join when AQE finds all partitions of one side small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

# Late events are never dropped, so streaming state is unbounded and must be stored off-heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``settings``, applying defaults for anything left unset."""
    builder = SparkSession.builder.appName(app_name).config(
        map=STARTUP_DEFAULTS | dict(settings or {})
    )
    spark = builder.getOrCreate()
    apply_defaults(spark, PLAN_DEFAULTS | STATE_STORE_DEFAULTS)
    return spark


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    """Apply each default unless the deployment or the caller has already set that key."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
