"""Consumer groups whose positions are kept in a commit table: read on where the last run stopped."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.functions.clock import HOUR_US, floor_utc
from skein.functions.codec import as_text
from skein.operators import records as ops
from skein.operators.sizing import broadcast_if_small
from skein.operators.topic_log import COMMIT_ID, PARTITION_ID, positions, since_cut
from skein.session import materialize
from skein.sources.topics import INPUT_TOPIC, RELAY_GROUP, records

COMMITS = "group_id string, topic string, partition int, committed_offset bigint, commit_ts timestamp, run int"


def unread(log: DataFrame, commits: DataFrame, group: str, topic: str, columns: list[str]) -> DataFrame:
    """Distinct records of a topic that a group has not dealt with: those from its position on, and all of partitions without one."""
    position = broadcast_if_small(positions(commits, group).select(*PARTITION_ID, "position"))
    return records(log, [topic], columns).join(position, PARTITION_ID, "left") \
        .where(F.col("position").isNull() | (F.col("offset") >= F.col("position"))).drop("position")


def start_offsets(commits: DataFrame, group: str) -> dict[tuple[str, int], int]:
    """Where a group's stream from a broker has to start: pass it as ``start`` to ``sources.topics.stream_kafka``."""
    return {(r.topic, r.partition): r.position for r in positions(commits, group).collect()}  # one row per partition


def relay_run(log: DataFrame, root: str, run: int, group: str = RELAY_GROUP, commits: DataFrame | None = None) -> None:
    """Relay upper-cased what arrived in ``input-topic`` since the group's earlier runs, then commit how far it got.

    Writes ``records``, ``lines``, ``relayed`` and ``commits`` under ``root``, each in a folder for this ``run``, and never touches
    those of earlier runs. Numbers of runs rise. A run that failed is repeated under its number and replaces what it had written, so
    every record is relayed exactly once. The first run starts from ``commits`` if given. State is one position per partition, whatever
    the length of the log; copies of records below it, as from a segment stored again, are passed over.
    """
    spark = log.sparkSession
    try:
        earlier = spark.read.schema(COMMITS).parquet(f"{root}/commits").where(F.col("run") < run).drop("run")
        earlier.isEmpty()
    except AnalysisException:  # no run has ended yet
        earlier = spark.createDataFrame([], COMMITS).drop("run")
    if commits is not None:
        earlier = earlier.unionByName(commits.select(earlier.columns))
    new, _ = materialize(unread(log, earlier, group, INPUT_TOPIC, ["key", "value"]), "unread-records")
    lined = ops.consumed_lines(new.withColumns({"key": as_text("key"), "value": as_text("value")}), "value", form="relay")
    sent = ops.uppercase(lined)
    folder = lambda name: f"{root}/{name}/run={run}"
    sent.select("topic", F.encode("key", "UTF-8").alias("key"), F.encode("value", "UTF-8").alias("value")).write.mode("overwrite").parquet(folder("records"))
    sent.select("line").write.mode("overwrite").text(folder("lines"))
    sent.select("partition", "offset", "key", "value").write.mode("overwrite").parquet(folder("relayed"))
    new.groupBy(F.lit(group).alias("group_id"), *PARTITION_ID).agg((F.max("offset") + 1).alias("committed_offset"), F.current_timestamp().alias("commit_ts")) \
        .write.mode("overwrite").parquet(folder("commits"))


def processing_delay(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Per group, topic and hour: records the group has dealt with, those still pending, and how long the former waited.

    A group has dealt with a record once it commits a larger offset; going back later does not undo that. The log is read
    once for all groups: records are summed up between the offsets that any group reached, and only these sums meet the groups.
    """
    before = Window.partitionBy(*COMMIT_ID).orderBy("commit_ts").rowsBetween(Window.unboundedPreceding, -1)
    advances = commits.groupBy(*COMMIT_ID, "commit_ts").agg(F.max("committed_offset").alias("upto")) \
        .withColumn("at", F.coalesce(F.max("upto").over(before), F.lit(-1))).where(F.col("upto") > F.col("at"))
    advances, _ = materialize(advances, "group-advances")
    sums = since_cut(log, advances.select(*PARTITION_ID, F.col("upto").alias("cut")).distinct(), ["timestamp"]) \
        .groupBy(*PARTITION_ID, F.coalesce("cut", F.lit(-1)).alias("at"), floor_utc("timestamp", HOUR_US).alias("hour")) \
        .agg(F.count("*").alias("n"), F.sum(F.pmod(F.unix_micros("timestamp"), F.lit(HOUR_US))).alias("into_hour"), F.min("timestamp").alias("first"))
    each = sums.join(advances.select(*COMMIT_ID).distinct(), PARTITION_ID)
    # Every advance starts where the one before ended; the last one at or below an offset is the one that covers it, if any does.
    marks = advances.select(*COMMIT_ID, "at", F.struct("at", "upto", "commit_ts").alias("advance"))
    reached = F.max("advance").over(Window.partitionBy(*COMMIT_ID).orderBy("at"))
    found = each.unionByName(marks, allowMissingColumns=True).withColumn("advance", reached).where("n is not null")
    done = F.col("at") < F.col("advance.upto")
    committed = F.unix_micros("advance.commit_ts")
    waited = F.col("n") * (committed - F.unix_micros("hour")).cast("double") - F.col("into_hour")
    n_done = F.coalesce(F.sum(F.when(done, F.col("n"))), F.lit(0))
    return found.groupBy("group_id", "topic", "hour").agg(
        n_done.alias("n_done"), (F.sum("n") - n_done).alias("n_pending"),
        F.try_divide(F.sum(F.when(done, waited)), n_done).alias("mean_delay_us"),
        F.max(F.when(done, committed - F.unix_micros("first"))).alias("max_delay_us"))
