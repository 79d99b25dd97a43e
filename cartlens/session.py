"""SparkSession setup for the CLI. The library itself works with any session."""

from pyspark import SparkConf
from pyspark.sql import SparkSession

_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Streaming state has a row per user or user-item pair, which is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_session(app_name: str = "cartlens") -> SparkSession:
    """Return the active session or create one. ``spark-submit`` settings override SQL defaults."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    submit_conf = SparkConf()
    for key, default in _SQL_DEFAULTS.items():
        spark.conf.set(key, submit_conf.get(key, default))
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, preferring the AQE initial count if set."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
