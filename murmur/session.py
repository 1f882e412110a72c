"""Session settings and the shared work folder.

Jobs that write intermediate tables (topics, ledgers, outboxes, result folders)
and iterative jobs that cut lineage with ``DataFrame.checkpoint()`` use the
folder that the cluster names in ``spark.checkpoint.dir``; that folder is
shared storage, so executors lost mid-job can be replaced and the job
continues from what was written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the engine relies on.  Adaptive execution re-plans joins and
# coalesces shuffle partitions at run time, and splits skewed join partitions
# (the feed has one bot author holding about a tenth of all rows).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming deduplication state lives off-heap in RocksDB, so it can grow
    # past executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "murmur", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the engine's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    Only when neither is set does it choose one, under the session's
    warehouse folder (shared storage on a cluster), and registers it with the
    context so ``DataFrame.checkpoint()`` works.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_murmur_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/murmur/{name}-{uuid.uuid4().hex[:12]}"
