"""Spark settings the jobs are designed for."""

from __future__ import annotations

from pyspark.sql import SparkSession


def recommended_conf(shuffle_partitions: int = 2000) -> dict[str, str]:
    """Settings for running the jobs on a cluster.

    * AQE re-plans joins and aggregations from runtime sizes, coalesces small
      shuffle partitions and splits skewed join partitions.
    * The RocksDB state store keeps the unbounded stream-join and
      de-duplication state on local disk instead of the JVM heap.
    * Scan splits and post-shuffle partitions of about 256 MB keep each task's
      share of a wide payload column well inside executor memory.
    * Changelog checkpointing makes each micro-batch commit upload only the
      state changes, not state snapshots.
    * Session time is UTC, the time zone of the log's timestamps.
    * `shuffle_partitions` also fixes the state partitioning of a stream at
      its first start; choose it for the largest expected state.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }


def build_session(app: str = "logweave", shuffle_partitions: int = 2000, **extra: str) -> SparkSession:
    """A session with `recommended_conf`, plus any extra settings given as keyword pairs."""
    builder = SparkSession.builder.appName(app)
    for k, v in {**recommended_conf(shuffle_partitions), **extra}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
