"""SparkSession configuration for the jobs. These settings affect performance only, not results."""

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

JOB_SETTINGS = {
    # One token, pair or tag can make up a third of a table, so split skewed join partitions even if it adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Concurrent writers let a task that writes only a few date partitions skip the sort.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Unlike the default INT96, this encoding has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A small table still writes one file per date partition, so avoid coalescing it into a single task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}

MAX_FILES_PER_TASK = 64

# Order books expand to several times their compressed size in memory, so use small partitions to avoid sort spills.
SMALL_TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
}

MARKET_SETTINGS = (
    JOB_SETTINGS
    | SMALL_TASK_SETTINGS
    | {
        # Spark falls back to sorting as soon as this many files are open.
        "spark.sql.maxConcurrentOutputFileWriters": str(MAX_FILES_PER_TASK + 1),
    }
)

_STARTUP_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One daily run compiles more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, use the one passed to spark-submit."""
    builder = SparkSession.builder.appName("marketbook")
    builder = builder.config(
        map={**_STARTUP_SETTINGS, **JOB_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark):
        # Local mode needs few shuffle partitions, and listing files on the driver is faster than launching a job.
        local_settings = {
            "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism,
            "spark.sql.sources.parallelPartitionDiscovery.threshold": 1000,
        }
        for key, value in local_settings.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def with_settings(
    spark: SparkSession, settings: Mapping[str, str] = MARKET_SETTINGS
) -> SparkSession:
    """Return a session with `settings` applied on top of the current config, without modifying `spark`."""
    if all(spark.conf.get(key, None) == value for key, value in settings.items()):
        return spark
    session = spark.newSession()
    inherited_settings = session.conf.getAll
    for key, value in (spark.conf.getAll | dict(settings)).items():
        if inherited_settings.get(key) != value:
            session.conf.set(key, value)
    return session
