"""Spark session settings that the jobs depend on."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

REQUIRED_SETTINGS = {
    # Use UTC for all day, week and month boundaries.
    "spark.sql.session.timeZone": "UTC",
    # Let AQE split skewed join partitions, even if that adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Accept JSON objects with duplicate keys, keeping the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Variant shredding doubles the write time for small records without speeding up reads.
    "spark.sql.variant.inferShreddingSchema": "false",
}

PREFERRED_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs have more codegen stages than the default cache holds, and reuse them in loops.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Unlike the default INT96, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Keep streaming state on executor disks instead of the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the required settings to an existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(
    app_name: str = "counthouse", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resources come from `settings` or spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    return configure_session(
        builder.config(map={**PREFERRED_SETTINGS, **(settings or {})}).getOrCreate()
    )
