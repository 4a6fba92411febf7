"""SparkSession builders and performance tuning settings.

Every function also works in a caller-provided session, with or without ANSI mode. The session time zone
only affects landed files with time-zone-aware timestamps, which are read as wall-clock time in that zone.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

# Max partitions a task writes concurrently, with one open file each. By default Spark first sorts all of the
# task's rows, which take about 15 times their Parquet size. Above this limit, a task sorts its remaining rows.
PARTITIONS_PER_TASK = 32
_UNSORTED_WRITES = {
    "spark.sql.maxConcurrentOutputFileWriters": str(PARTITIONS_PER_TASK + 1)
}

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # AQE splits skewed date partitions before a write and skewed keys in a join.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    **_UNSORTED_WRITES,
    # Keep streaming state (sketches and windows) off-heap, and checkpoint only the changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Applied to every table write, in any session. Spark does not support these as per-write options.
WRITE_SETTINGS = {
    **_UNSORTED_WRITES,
    # A task processes far more date and zone groups than the default threshold of 128, above which a sketch
    # aggregation falls back to sorting its entire input. The higher limit still bounds the sketches in memory.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # The JVM does not JIT-compile larger methods, so splitting the generated code is faster for wide rows.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# (session, setting) -> the number of active `tuned` blocks that rely on it.
_settings_ref_counts = Counter()
_settings_lock = Lock()


def build_session(
    app_name: str = "fareflow", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions are left to `spark-submit`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session with one shuffle partition per core."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        # Listing a local directory on the driver is faster than scheduling a task to do it.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    }
    return build_session(settings={**local_settings, **(settings or {})})


@contextmanager
def tuned(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `settings` without overriding values already set on the session.

    Settings are visible to other threads sharing the session. Each is reference-counted and unset only when
    the last block using it exits, because a write planned without a sort must also run with concurrent writers.
    Any partitioned write running in another thread alongside these jobs should therefore apply `WRITE_SETTINGS` too.
    """
    java_session = spark._jsparkSession
    acquired_keys = []
    try:
        with _settings_lock:
            for key, value in settings.items():
                if spark.conf.get(key, None) is None:
                    spark.conf.set(key, value)
                elif not _settings_ref_counts[java_session, key]:
                    continue
                _settings_ref_counts[java_session, key] += 1
                acquired_keys.append(key)
        yield
    finally:
        with _settings_lock:
            for key in acquired_keys:
                _settings_ref_counts[java_session, key] -= 1
                if not _settings_ref_counts[java_session, key]:
                    del _settings_ref_counts[java_session, key]
                    spark.conf.unset(key)
