"""Build a Spark session with the recommended performance settings. Results do not depend on them."""

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Allow small cached aggregates to be coalesced into a few partitions.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # A single refresh generates more classes than the default of 100, and evicted ones must be recompiled.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Unlike the default INT96, this type has statistics that enable data skipping for time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming state grows with the feeds, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording a Python call site for every column expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "quayside", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session.

    ``settings`` take precedence, followed by the ``spark-submit`` and cluster configuration, then
    ``RECOMMENDED_SETTINGS``.
    """
    # SparkConf only picks up the submitted settings once the JVM has started.
    SparkContext._ensure_initialized(
        conf=SparkConf().setAll(list((settings or {}).items()))
    )
    submitted_conf = SparkConf()
    defaults = {
        key: value
        for key, value in RECOMMENDED_SETTINGS.items()
        if not submitted_conf.contains(key)
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**defaults, **(settings or {})})
        .getOrCreate()
    )
