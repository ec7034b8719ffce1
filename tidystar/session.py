"""Spark session setup for the jobs. These settings affect performance only, not results."""

from pyspark.sql import SparkSession

_STATE_STORE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"

DEFAULT_SPARK_CONF = {
    # Deduplication state never expires, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_STORE_PACKAGE}.RocksDBStateStoreProvider",
    # Without this limit, codegen for rules on wide tables produces methods too large for HotSpot to JIT-compile.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def apply_default_conf(spark: SparkSession) -> SparkSession:
    """Apply the default settings without overriding any that are already configured."""
    for key, value in DEFAULT_SPARK_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_session(app_name: str = "tidystar") -> SparkSession:
    """Get or create a Spark session and apply the default settings."""
    return apply_default_conf(SparkSession.builder.appName(app_name).getOrCreate())
