"""Topic logs in Kafka's row layout.

A topic log has the columns of Spark's Kafka source: ``key``, ``value`` (bytes),
``topic``, ``partition``, ``offset``, ``timestamp``, ``timestampType`` and
``headers``. A record is identified by ``(topic, partition, offset)``; a stored log
may hold exact copies of a record (re-ingested segments), which every reader
here collapses. Logs live either on a Kafka broker or as Parquet folders
partitioned by ``topic``; both give the same DataFrame shape.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from skein.functions.codec import as_text

RECORD_ID = ["topic", "partition", "offset"]

KAFKA_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType", "headers"]

KAFKA_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                "timestamp timestamp, timestampType int, "
                "headers array<struct<key:string,value:binary>>")

# Defaults of the sensor and relay jobs: broker, topics and consumer groups.
DEFAULT_BROKER = "localhost:9092"
PRESSURE_TOPIC = "pressure-topic"
TEMPERATURE_TOPIC = "temperature-topic"
INPUT_TOPIC = "input-topic"
SENSOR_TOPICS = [PRESSURE_TOPIC, TEMPERATURE_TOPIC]
OUTPUT_TOPIC = "output-topic"
WORD_COUNT_TOPIC = "streams-wordcount-output"
MERGE_GROUP = "flink-group"
RELAY_GROUP = "otel-group"
PRINTER_GROUP = "consumer-group"


def records(log: DataFrame, topics: Iterable[str] | None = None,
            columns: Iterable[str] | None = None, exact_copies: bool = True) -> DataFrame:
    """One row per stored record of the chosen topics, stored copies collapsed.

    ``columns`` prunes the log before the de-duplicating shuffle, so only the
    columns a job needs travel over the network. The topic filter is pushed into
    the scan. A stored log repeats a record only as an exact copy (a re-ingested
    segment), so distinct rows are distinct records: a hash aggregate with
    map-side combining, no sort. With ``exact_copies=False`` rows sharing an
    identity may differ, and the first one seen is kept.
    """
    df = log
    if topics is not None:
        df = df.where(F.col("topic").isin(list(topics)))
    if columns is not None:
        wanted = list(dict.fromkeys([*RECORD_ID, *columns]))
        df = df.select(*wanted)
    return df.distinct() if exact_copies else df.dropDuplicates(RECORD_ID)


def values(log: DataFrame, topic: str, keep: Iterable[str] = ()) -> DataFrame:
    """Value-only scan of one topic: decoded ``value`` plus any metadata in ``keep``."""
    keep = list(keep)
    recs = records(log, [topic], ["value", *keep])
    return recs.select(*keep, as_text("value").alias("value"))


def keyed(log: DataFrame, topic: str) -> DataFrame:
    """Keyed scan of one topic as consumers receive it: decoded key and value, headers as stored."""
    recs = records(log, [topic], ["timestamp", "key", "value", "headers"])
    return recs.select("partition", "offset", "timestamp",
                       as_text("key").alias("key"), as_text("value").alias("value"), "headers")


def from_position(recs: DataFrame, start) -> DataFrame:
    """Records from a start position: ``earliest``, ``latest`` or ``{partition: offset}``.

    ``latest`` keeps none of the stored records; a mapping starts listed
    partitions at their offsets and reads unlisted partitions in full.
    """
    if start == "earliest":
        return recs
    if start == "latest":
        return recs.limit(0)
    if isinstance(start, Mapping):
        cond: Column = F.lit(True)
        for partition, offset in start.items():
            cond = cond & ~((F.col("partition") == F.lit(int(partition))) & (F.col("offset") < F.lit(int(offset))))
        return recs.where(cond)
    raise ValueError(f"unknown start position {start!r}")


def kafka_options(topics: Iterable[str], bootstrap: str = DEFAULT_BROKER, start="earliest",
                  group: str | None = None, headers: bool = True) -> dict[str, str]:
    """Options for ``spark.read.format("kafka")`` / ``readStream`` to subscribe to topics."""
    opts = {
        "kafka.bootstrap.servers": bootstrap,
        "subscribe": ",".join(topics),
        "includeHeaders": "true" if headers else "false",
    }
    if isinstance(start, Mapping):
        by_topic: dict[str, dict[str, int]] = {}
        for (topic, partition), offset in start.items():
            by_topic.setdefault(topic, {})[str(partition)] = int(offset)
        opts["startingOffsets"] = json.dumps(by_topic)
    else:
        opts["startingOffsets"] = start
    if group:
        opts["kafka.group.id"] = group
    return opts


def kafka_sink_options(bootstrap: str = DEFAULT_BROKER, topic: str | None = None) -> dict[str, str]:
    """Options for a Kafka sink acknowledged by all replicas; ``topic`` when rows carry none."""
    opts = {"kafka.bootstrap.servers": bootstrap, "kafka.acks": "all"}
    if topic:
        opts["topic"] = topic
    return opts


def read_kafka(spark: SparkSession, topics: Iterable[str], **options) -> DataFrame:
    """Batch read of topics from a broker (needs the Spark Kafka connector on the classpath)."""
    return spark.read.format("kafka").options(**kafka_options(topics, **options)).load()


def stream_kafka(spark: SparkSession, topics: Iterable[str], max_offsets_per_trigger: int | None = None,
                 **options) -> DataFrame:
    """Streaming read of topics from a broker, in the same row layout as a topic folder."""
    reader = spark.readStream.format("kafka").options(**kafka_options(topics, **options))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def write_kafka(records_stream: DataFrame, checkpoint: str, bootstrap: str = DEFAULT_BROKER,
                topic: str | None = None):
    """Start a stream of outgoing records (``topic``, ``key``, ``value``, optional ``headers``) to a broker.

    Delivery to a broker is at least once; the checkpoint keeps the source position.
    """
    cols = [c for c in ["topic", "key", "value", "headers"] if c in records_stream.columns]
    return (records_stream.select(*cols).writeStream.format("kafka")
            .options(**kafka_sink_options(bootstrap, topic)).option("checkpointLocation", checkpoint).start())


def read_log(spark: SparkSession, location: str) -> DataFrame:
    """Batch read of a Parquet topic folder (partitioned by ``topic``) or a single Parquet log."""
    return spark.read.schema(KAFKA_SCHEMA).parquet(location)


def stream_log(spark: SparkSession, location: str, topics: Iterable[str] | None = None,
               files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a Parquet topic folder: new segment files become new micro-batches."""
    reader = spark.readStream.schema(KAFKA_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    df = reader.parquet(location)
    if topics is not None:
        df = df.where(F.col("topic").isin(list(topics)))
    return df


def to_records(df: DataFrame, topic, key=None, value="value", headers=None,
               timestamp=None) -> DataFrame:
    """Map rows to outgoing records: the caller picks topic, key, value and headers.

    Each argument is a Column, a column name, or (for ``topic``) a fixed topic
    name. Text is encoded as UTF-8; binary columns pass unchanged.
    """
    def as_col(c, literal_ok=False):
        if c is None:
            return F.lit(None)
        if isinstance(c, Column):
            return c
        return F.lit(c) if literal_ok else F.col(c)

    def to_binary(c):
        return F.when(c.isNull(), F.lit(None).cast("binary")).otherwise(
            c if _is_binary(df, c) else F.encode(c.cast("string"), "UTF-8"))

    cols = [as_col(topic, literal_ok=True).cast("string").alias("topic"),
            to_binary(as_col(key)).alias("key"),
            to_binary(as_col(value)).alias("value")]
    if headers is not None:
        cols.append(as_col(headers).cast("array<struct<key:string,value:binary>>").alias("headers"))
    if timestamp is not None:
        cols.append(as_col(timestamp).cast("timestamp").alias("timestamp"))
    return df.select(*cols)


def _is_binary(df: DataFrame, c: Column) -> bool:
    try:
        return df.select(c).schema.fields[0].dataType.typeName() == "binary"
    except Exception:
        return False


def write_records(recs: DataFrame, location: str, mode: str = "append") -> None:
    """Append outgoing records to a Parquet topic folder, one sub-folder per topic.

    The broker assigns partition and offset; a folder has no broker, so rows are
    stored with what they carry. Use ``kafka_sink_options`` with
    ``write.format("kafka")`` to publish to a broker instead.
    """
    recs.write.mode(mode).partitionBy("topic").parquet(location)


def read_records(spark: SparkSession, location: str) -> DataFrame:
    """Read back a Parquet topic folder written by ``write_records``; topics stay text, whatever their names."""
    found = spark.read.parquet(location).schema
    typed = StructType([StructField("topic", StringType()) if f.name == "topic" else f for f in found])
    return spark.read.schema(typed).parquet(location)
