"""Shared plumbing of the jobs: loading tables, staging results, writing sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skein.session import ensure_checkpoint_dir, new_workspace
from skein.sources.tables import table


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``<data_dir>/<name>.parquet``."""
    return table(spark, data_dir, name)


def stage(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder, so several sinks can read it.

    A reliable checkpoint survives lost executors and cuts the lineage.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when its scan gives fewer partitions than that.

    Large tables already arrive in many splits and pass unchanged.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without direct access to the cluster (Spark Connect) keep the scan as it is.
        return df
    return df.repartition(cores) if splits < cores else df


def workspace(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return new_workspace(spark, purpose)


def write_lines(df: DataFrame, column: str, location: str) -> None:
    """Write one text line per row (a console's output, kept as files)."""
    df.select(column).write.mode("errorifexists").text(location)


def write_table(df: DataFrame, location: str, partition_by: list[str] | None = None) -> None:
    """Write a result table as Parquet, optionally partitioned."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(location)
