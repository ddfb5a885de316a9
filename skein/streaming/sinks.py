"""Exactly-once multi-output sinks for streaming jobs.

``foreachBatch`` hands each micro-batch to a function; writing every output
of batch ``n`` into its own ``batch=<n>`` folder with overwrite makes a replayed
batch (after a failure or restart) replace what it wrote before instead of
adding to it. Together with the query's checkpoint this writes every output
exactly once. Batch numbers belong to a checkpoint, so each checkpoint has a
folder of its own and never touches what another one wrote.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Output = Callable[[DataFrame], DataFrame]


def batch_folder(root: str, name: str, checkpoint: str, batch_id: int) -> str:
    """Where output ``name`` of micro-batch ``batch_id`` of a checkpoint is written."""
    writer = hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:16]
    return f"{root}/{name}/writer=w{writer}/batch={batch_id}"


def multi_sink(root: str, checkpoint: str, outputs: dict[str, tuple[Output, str]]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing several projections of each micro-batch.

    ``outputs`` maps an output name to ``(projection, format)`` where format is
    ``parquet`` or ``text``. The micro-batch is persisted while its outputs are
    written, so the projections do not recompute it; a lost block is recomputed
    from the source, which replays the same micro-batch.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        staged = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for name, (project, fmt) in outputs.items():
                project(staged).write.mode("overwrite").format(fmt).save(batch_folder(root, name, checkpoint, batch_id))
        finally:
            staged.unpersist()

    return write


def batch_clock(spark: SparkSession, root: str, checkpoint: str, batch_id: int) -> int:
    """The wall clock of a micro-batch in epoch milliseconds: read once, stored, and the same whenever the batch is replayed."""
    folder = batch_folder(root, "clock", checkpoint, batch_id)

    def stored() -> int | None:
        try:
            row = spark.read.schema("clock_ms bigint").parquet(folder).first()
        except AnalysisException:  # the batch runs for the first time
            return None
        return row and row.clock_ms

    if stored() is None:
        spark.range(1).select(F.unix_millis(F.current_timestamp()).alias("clock_ms")).write.mode("overwrite").parquet(folder)
    return stored()


def clocked_sink(root: str, checkpoint: str, prepare: Callable[[DataFrame, Column], DataFrame], outputs: dict[str, tuple[Output, str]]) -> Callable[[DataFrame, int], None]:
    """``multi_sink`` for outputs that carry the wall clock: ``prepare`` gets the micro-batch and its time."""
    write = multi_sink(root, checkpoint, outputs)

    def stamp_and_write(batch: DataFrame, batch_id: int) -> None:
        clock = batch_clock(batch.sparkSession, root, checkpoint, batch_id)
        write(prepare(batch, F.timestamp_millis(F.lit(clock))), batch_id)

    return stamp_and_write


def read_output(spark, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Everything multi-sink queries wrote under ``name``, all checkpoints and batches."""
    return spark.read.format(fmt).load(f"{root}/{name}").drop("writer")
