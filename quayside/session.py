"""Session settings these jobs are designed around.

``cluster_settings`` returns Spark settings for large inputs; pass them to the
session builder (most are read when a query is planned, a few at start-up).  The
jobs do not change settings of a running session themselves.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def cluster_settings(total_cores: int, checkpoint_dir: str) -> dict[str, str]:
    """Settings for a cluster with ``total_cores`` executor cores.

    - Adaptive execution re-plans joins from measured sizes (a broadcast only when
      a side really is small), coalesces small shuffle partitions and splits skewed
      join partitions, so hot keys do not land in one task.
    - The initial shuffle width is a few partitions per core; adaptive execution
      shrinks it where the data is small.
    - Streaming state (one entry per order id for the monthly counts) lives in
      RocksDB rather than on the JVM heap.
    - ``checkpoint_dir`` must be a shared file system or object store: jobs write
      their outputs and lineage cuts beneath it.  Reliable checkpoints that are no
      longer referenced are removed by the context cleaner (the upsert stream cuts
      lineage on every batch).
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
        "spark.sql.shuffle.partitions": str(max(8, 3 * total_cores)),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
        "spark.checkpoint.dir": checkpoint_dir,
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }


def build_session(app_name: str, total_cores: int, checkpoint_dir: str, master: str | None = None) -> SparkSession:
    """A session with ``cluster_settings`` applied (``master`` only for local runs)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in cluster_settings(total_cores, checkpoint_dir).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
