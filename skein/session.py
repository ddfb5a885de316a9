"""Session settings and the shared working folder that jobs write into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job in this library assumes: UTC timestamps, adaptive query
# execution with partition coalescing and skew-join splitting, no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


# Settings for large clusters and logs of many terabytes: many initial shuffle
# partitions that adaptive execution coalesces toward 256 MB each, large scan
# splits, skew splitting above 1 GB, and RocksDB for streaming state (record
# identities kept by de-duplicating streams) with changelog checkpoints.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1g",
    "spark.sql.files.maxPartitionBytes": "512m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


# Deletes a query's shuffle files at its end instead of when the driver's objects are collected.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "skein", cluster: bool = False,
                  **conf: str) -> SparkSession:
    """Create or fetch a session with the library's recommended settings.

    ``cluster`` adds ``CLUSTER_CONF``; keyword settings override both.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    base = {**RECOMMENDED_CONF, **(CLUSTER_CONF if cluster else {})}
    for key, value in {**base, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints (``spark.checkpoint.dir``).

    On a cluster the setting must be present, because every executor has to
    reach the files. A local session without it gets a fresh folder of its own,
    which is also registered as the checkpoint folder of the session.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    master = spark.conf.get("spark.master", "") or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="skein-")
    spark.conf.set("spark.checkpoint.dir", folder)
    _set_checkpoint_dir(spark, folder)
    return folder


def _set_checkpoint_dir(spark: SparkSession, folder: str) -> None:
    try:
        context = spark.sparkContext
    except Exception:
        # Spark Connect sessions take the folder from the spark.checkpoint.dir setting.
        return
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable: point it at the shared folder."""
    folder = shared_dir(spark)
    _set_checkpoint_dir(spark, folder)
    return folder


def new_workspace(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused sub-folder of the shared folder for one run."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    """Write ``df`` as a Parquet table in a fresh folder of the shared folder and read it back.

    Cuts the lineage of iterative or multi-consumer plans; the written table
    survives lost executors and gives the optimizer exact sizes. Shuffle files
    of the write are deleted when it ends, since nothing reads them again.
    Returns the table and its folder, which the caller may remove once nothing
    reads it.
    """
    spark = df.sparkSession
    path = new_workspace(spark, purpose)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.parquet(path), path


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this library wrote earlier in the same run (never a caller's path).

    Best effort: without access to the JVM (Spark Connect) the folder stays.
    """
    try:
        context = spark.sparkContext
        hadoop_path = context._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(context._jsc.hadoopConfiguration()).delete(hadoop_path, True)
    except Exception:
        return
