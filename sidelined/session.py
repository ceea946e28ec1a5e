"""SparkSession setup with the recommended configuration for this project's jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# Streams never drop late rows, so state grows without bound and must be stored off-heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# By default an Arrow batch can hold 10,000 full pages, and a Python worker keeps several copies of its batch.
PAGE_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**21)}
# These apply unless the cluster, spark-submit or the caller sets them.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the legacy default, this timestamp type has statistics that enable data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    **STATE_SETTINGS,
    **PAGE_BATCH_SETTINGS,
}
# These are read once, when the session starts.
STARTUP_SETTINGS = {
    # Recording the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh generates far more than the 100 classes Spark caches by default, and reuses many of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With a per-session class loader, compiling generated code queries the session on every class lookup.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The settings above affect performance and load balancing, never results."""
    builder = SparkSession.builder.appName("sidelined")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(options or {})}).getOrCreate()
    for name, value in get_unset_settings(spark, RECOMMENDED_SETTINGS).items():
        spark.conf.set(name, value)
    return spark


def get_unset_settings(
    spark: SparkSession, values: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``values`` that are not explicitly set on the session."""
    return {
        name: value
        for name, value in values.items()
        if spark.conf.get(name, None) is None
    }


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def limit_page_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap Arrow batches at a few megabytes for actions run in this context, unless the session sets its own limit."""
    return settings(spark, get_unset_settings(spark, PAGE_BATCH_SETTINGS))
