"""Streaming jobs over topic folders, span tables and span batches.

Each ``start_*`` function takes a streaming DataFrame (from a Kafka source or
a Parquet folder read with ``readStream``), an output root and a checkpoint
folder, and returns the started ``StreamingQuery``. The transformations are
the batch operators of this library; only the sinks are streaming-specific.
A checkpoint belongs to one consumer: restarting on it resumes where the
query stopped, a new checkpoint replays from the source's start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skein.functions.clock import record_clock
from skein.functions.codec import as_text
from skein.functions.text import consumed_line
from skein.operators import otlp
from skein.operators import records as ops
from skein.operators import traced_jobs, traces
from skein.operators.publishing import publish_readings
from skein.operators.tracing import receive_spans, send_spans
from skein.sources.topics import INPUT_TOPIC, MERGE_GROUP, OUTPUT_TOPIC, RECORD_ID, RELAY_GROUP, SENSOR_TOPICS, WORD_COUNT_TOPIC
from skein.streaming.copies import first_copies
from skein.streaming.sinks import clocked_sink, multi_sink, read_output


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def merged_sensor_stream(log_stream: DataFrame, dedupe: bool = True, clock: Column | None = None,
                         keyed: bool = False) -> DataFrame:
    """Tagged lines of both sensor topics as keyless ``output-topic`` records with their source.

    No watermark and no event-time state, so no record is ever late. With
    ``dedupe`` the stream drops stored copies of a record (one bit of state for
    each record); a broker-fed stream has no copies and needs none. ``clock``
    stamps the lines, by default with each record's own time. ``keyed`` gives each
    record its sensor's key (``pressure-key``, ``temperature-key``).
    """
    recs = log_stream.where(F.col("topic").isin(SENSOR_TOPICS)).select(*RECORD_ID, "value", "timestamp")
    if dedupe:
        recs = first_copies(recs)
    tagged = ops.tag_sensor_topics(recs.withColumn("value", as_text("value")),
                                   record_clock("timestamp") if clock is None else clock)
    key = F.encode(ops.sensor_record_key("topic"), "UTF-8") if keyed else F.lit(None).cast("binary")
    return tagged.select(
        F.lit(OUTPUT_TOPIC).alias("topic"), key.alias("key"),
        F.encode("value", "UTF-8").alias("value"), F.col("topic").alias("source_topic"),
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"))


def start_sensor_merge(log_stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                       interval: str | None = None, query_name: str = "sensor_merge",
                       dedupe: bool = True, clock: Column | None = None, keyed: bool = False) -> StreamingQuery:
    """Run the sensor merge into a Parquet topic folder, append-only, exactly once per checkpoint.

    ``dedupe=False`` suits a broker-fed stream, which holds no stored copies. The
    sink writes values only: of ``keyed`` records it drops the key.
    """
    merged = merged_sensor_stream(log_stream, dedupe, clock, keyed).withColumn("key", F.lit(None).cast("binary"))
    writer = (merged.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).queryName(query_name))
    return _trigger(writer, available_now, interval).start(sink)


def kafka_sensor_merge(log_stream: DataFrame, checkpoint: str, bootstrap: str,
                       interval: str | None = None, clock: Column | None = None) -> StreamingQuery:
    """Run the sensor merge into ``output-topic`` on a broker, acknowledged by all replicas."""
    out = merged_sensor_stream(log_stream, dedupe=False, clock=clock).select("key", "value")
    writer = (out.writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap)
              .option("kafka.acks", "all").option("topic", OUTPUT_TOPIC)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, False, interval).start()


def start_value_sink(log_stream: DataFrame, sink: str, checkpoint: str, target: str = OUTPUT_TOPIC,
                     source_topic: str = INPUT_TOPIC, available_now: bool = True) -> StreamingQuery:
    """Write a topic's non-null values as keyless records to ``target``, exactly once per checkpoint."""
    vals = first_copies(log_stream.where(F.col("topic") == source_topic).select(*RECORD_ID, "value")).where(F.col("value").isNotNull())
    out = vals.select(F.lit(target).alias("topic"), F.lit(None).cast("binary").alias("key"),
                      F.encode(as_text("value"), "UTF-8").alias("value"))
    writer = (out.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, None).start(sink)


def start_uppercase_relay(log_stream: DataFrame, root: str, checkpoint: str,
                          available_now: bool = True, strict: bool = False) -> StreamingQuery:
    """Relay ``input-topic`` upper-cased; outputs ``records``, ``lines`` (text) and ``relayed``."""
    recs = first_copies(log_stream.where(F.col("topic") == INPUT_TOPIC).select(*RECORD_ID, "key", "value")) \
        .withColumns({"key": as_text("key"), "value": as_text("value")})
    relayed = ops.uppercase(ops.consumed_lines(recs, "value", "relay"), strict=strict)
    sink = multi_sink(root, checkpoint, {
        "records": (lambda b: b.select("topic", F.encode("key", "UTF-8").alias("key"),
                                       F.encode("value", "UTF-8").alias("value")), "parquet"),
        "lines": (lambda b: b.select("line"), "text"),
        "relayed": (lambda b: b.select(F.col("partition").alias("source_partition"),
                                       F.col("offset").alias("source_offset"), "key", "value", "line"), "parquet"),
    })
    writer = relayed.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, None).start()


def _traced_outputs(*source: str) -> dict:
    """What traced jobs write of each micro-batch: ``records`` with one header each, and ``spans`` of both kinds."""
    return {
        "records": (lambda b: b.select(*source, F.lit(OUTPUT_TOPIC).alias("topic"), F.encode("out_key", "UTF-8").alias("key"), F.encode("value", "UTF-8").alias("value"),
                                       F.col("out_headers").alias("headers")), "parquet"),
        "spans": (lambda b: receive_spans(b, F.timestamp_micros("start_us")).unionByName(send_spans(b, F.timestamp_micros("start_us"))), "parquet"),
    }


def start_traced_sensor_merge(log_stream: DataFrame, root: str, checkpoint: str, service: str = "sensor-merge",
                              group: str = MERGE_GROUP, available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """The sensor merge as deployed: lines stamped with the wall clock, and a span for every receive and send.

    Outputs ``records``, ``spans`` and ``merged`` (which record gave which line, and the traces of both spans).
    A micro-batch has one clock time, which is stored before anything else is written.
    """
    recs = first_copies(log_stream.where(F.col("topic").isin(SENSOR_TOPICS)).select(*RECORD_ID, "value", "timestamp", "headers"))
    prepare = lambda batch, now: traced_jobs.merge(batch, service, group, now).withColumn("out_key", F.lit(None).cast("string"))
    sink = clocked_sink(root, checkpoint, prepare, _traced_outputs() | {
        "merged": (lambda b: b.select(*RECORD_ID, F.regexp_extract("value", r"(?s)^(.*)\|[0-9]+\z", 1).alias("tagged"),
                                      (F.col("start_us") / 1000).cast("bigint").alias("clock_ms"), F.col("trace_id").alias("receive_trace_id"),
                                      F.col("parent_span_id").alias("receive_parent_span_id"), "send_trace_id", "value"), "parquet")})
    return _trigger(recs.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint), available_now, interval).start()


def start_traced_uppercase_relay(log_stream: DataFrame, root: str, checkpoint: str, service: str = "uppercase-relay",
                                 group: str = RELAY_GROUP, available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """The upper-case relay as deployed, with a span for every receive and send.

    Outputs ``records``, ``spans``, ``lines`` (text) and ``relayed`` (which record was sent as what, and its traces).
    """
    recs = first_copies(log_stream.where(F.col("topic") == INPUT_TOPIC).select(*RECORD_ID, "key", "value", "timestamp", "headers"))
    prepare = lambda batch, now: traced_jobs.relay(batch, service, group, now=now).withColumn("out_key", F.col("key"))
    sink = clocked_sink(root, checkpoint, prepare, _traced_outputs() | {
        "lines": (lambda b: b.select("line"), "text"),
        "relayed": (lambda b: b.select("partition", "offset", "key", "value", F.col("trace_id").alias("receive_trace_id"),
                                       F.col("parent_span_id").alias("receive_parent_span_id"), F.col("traceparent").alias("out_traceparent")), "parquet")})
    return _trigger(recs.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint), available_now, interval).start()


WORD = r"[\p{L}\p{M}\p{N}]+"


def start_word_split(log_stream: DataFrame, sink: str, checkpoint: str, topic: str = INPUT_TOPIC,
                     available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Write every word of a topic's values as a row ``word``: the longest runs of letters, marks and numbers, as they stand."""
    recs = first_copies(log_stream.where(F.col("topic") == topic).select(*RECORD_ID, "value"))
    words = recs.select(F.explode(F.regexp_extract_all(as_text("value"), F.lit(WORD), F.lit(0))).alias("word"))
    writer = words.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start(sink)


def start_word_count(words: DataFrame, root: str, checkpoint: str, available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Count the words that ``start_word_split`` writes, publishing each count that a micro-batch changes.

    Outputs ``records`` (one per word, for ``streams-wordcount-output``) and ``counts``. State is one number per word.
    """
    sink = multi_sink(root, checkpoint, {
        "records": (lambda b: b.select(F.lit(WORD_COUNT_TOPIC).alias("topic"), F.encode("word", "UTF-8").alias("key"),
                                       F.encode(F.col("n_occurrences").cast("string"), "UTF-8").alias("value")), "parquet"),
        "counts": (lambda b: b, "parquet")})
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n_occurrences"))
    writer = counts.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def read_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """The latest count of each word. Counts only rise, so the largest is the latest."""
    return read_output(spark, root, "counts").groupBy("word").agg(F.max("n_occurrences").alias("n_occurrences"))


def start_topic_printer(log_stream: DataFrame, root: str, checkpoint: str, topic: str = INPUT_TOPIC,
                        available_now: bool = True) -> StreamingQuery:
    """Print ``Consumed: <value>`` per record of a topic; outputs ``lines`` (text) and ``printed``."""
    recs = first_copies(log_stream.where(F.col("topic") == topic).select(*RECORD_ID, "value"))
    lines = recs.select("partition", "offset", consumed_line(as_text("value"), "printer").alias("line"))
    sink = multi_sink(root, checkpoint, {"lines": (lambda b: b.select("line"), "text"),
                             "printed": (lambda b: b, "parquet")})
    writer = lines.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, None).start()


def start_sensor_publish(readings_stream: DataFrame, root: str, checkpoint: str, service: str = "sensor-publisher",
                         available_now: bool = True) -> StreamingQuery:
    """Publish readings as they arrive; outputs ``records`` (topic folder rows), ``spans`` and ``lines``.

    Copies of a tick are collapsed within a micro-batch; copies arriving in
    different micro-batches are each published.
    """
    def publish(batch: DataFrame) -> DataFrame:
        return publish_readings(batch.dropDuplicates(["tick"]), service)

    sink = multi_sink(root, checkpoint, {
        "records": (lambda b: publish(b).select("tick", "topic", F.encode("key", "UTF-8").alias("key"),
                                                F.encode("value", "UTF-8").alias("value"), "timestamp",
                                                F.col("out_headers").alias("headers"), "traceparent"), "parquet"),
        "spans": (lambda b: send_spans(publish(b)), "parquet"),
        "lines": (lambda b: b.dropDuplicates(["tick"]).select(
            F.concat(F.lit("Sent Pressure: "), F.coalesce(F.col("pressure").cast("string"), F.lit("null")),
                     F.lit(" hPa | Sent Temperature: "),
                     F.coalesce(F.col("temperature").cast("string"), F.lit("null")), F.lit(" °C")).alias("line")),
                  "text"),
    })
    writer = readings_stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, None).start()


def start_span_ingest(batches_stream: DataFrame, root: str, checkpoint: str,
                      available_now: bool = True) -> list[StreamingQuery]:
    """Parse span batches as they arrive into ``<root>/spans`` and ``<root>/unparsed``.

    Two append-only file sinks, each exactly once with its own checkpoint; the
    span table can itself be read as a stream by the next stage.
    """
    parsed = otlp.parse_batches(batches_stream)
    spans = otlp.spans_of(parsed, ["batch_id", "received_ts"]).withColumnRenamed("received_ts", "arrival_ts")
    bad = otlp.unparsed(parsed, ["batch_id", "received_ts", "body"])
    out = []
    for name, df in (("spans", spans), ("unparsed", bad)):
        writer = (df.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", f"{checkpoint}/{name}"))
        out.append(_trigger(writer, available_now, None).start(f"{root}/{name}"))
    return out


def start_span_pipeline(batches_stream: DataFrame, root: str, checkpoint: str, watermark: str = "10 seconds",
                        available_now: bool = True, first_arrival_within: str | None = None) -> list[StreamingQuery]:
    """Span batches in, trace fragments out: ingest, then assembly reading the span table as a stream.

    Writes ``<root>/spans`` (every parsed span occurrence), ``<root>/unparsed``
    and ``<root>/fragments``. With ``first_arrival_within`` (a delay such as
    ``"1 hour"``) a span delivered again within that delay is dropped before
    assembly, keeping its first arrival as a trace store does; the state for a
    span is released once the watermark passes. With ``available_now`` the
    stages run one after the other; otherwise all run continuously.
    """
    ingest = start_span_ingest(batches_stream, root, checkpoint, available_now)
    if available_now:
        for q in ingest:
            q.awaitTermination()
    spark = batches_stream.sparkSession
    spans = spark.readStream.schema(spark.read.parquet(f"{root}/spans").schema).parquet(f"{root}/spans")
    if first_arrival_within:
        spans = (spans.withWatermark("arrival_ts", first_arrival_within)
                 .dropDuplicatesWithinWatermark(["trace_id", "span_id"]))
    else:
        spans = spans.withWatermark("arrival_ts", watermark)
    frags = traces.fragments(spans, with_ids=False)
    writer = (frags.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", f"{checkpoint}/fragments"))
    return [*ingest, _trigger(writer, available_now, None).start(f"{root}/fragments")]


def start_trace_assembly(spans_stream: DataFrame, fragments_sink: str, raw_sink: str, checkpoint: str,
                         watermark: str = "10 seconds", available_now: bool = True) -> list[StreamingQuery]:
    """Assemble trace fragments as spans arrive, and keep every raw span in its own table.

    Fragments close ``10 seconds`` after their last arrival, once the arrival-time
    watermark passes; spans later than the watermark miss the fragments output
    but always reach the raw table, which has no watermark.
    """
    raw = (spans_stream.writeStream.format("parquet").outputMode("append")
           .option("checkpointLocation", f"{checkpoint}/raw"))
    frags = traces.fragments(spans_stream.withWatermark("arrival_ts", watermark), with_ids=False)
    out = (frags.writeStream.format("parquet").outputMode("append")
           .option("checkpointLocation", f"{checkpoint}/fragments"))
    return [_trigger(raw, available_now, None).start(raw_sink),
            _trigger(out, available_now, None).start(fragments_sink)]


def start_span_batches(spans_stream: DataFrame, root: str, checkpoint: str, window: str = "1 second",
                       buckets: int = 16, available_now: bool = True) -> StreamingQuery:
    """Batch spans per service and arrival window as JSON lines under ``<root>/batches``.

    Every micro-batch groups the spans it brings and forwards them at once: there is
    no watermark and no state, so a late span only makes one more batch for its
    window. Each line states its window's start. Read back with ``read_span_batches``.
    """
    sink = multi_sink(root, checkpoint, {
        "batches": (lambda b: otlp.batch_spans(b, window, buckets, state_window=True).select("body"), "text")})
    writer = spans_stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, None).start()


def read_span_batches(spark: SparkSession, root: str) -> DataFrame:
    """Span rows of all batches that ``start_span_batches`` wrote, with ``window_start_us``."""
    lines = read_output(spark, root, "batches", "text").select(F.col("value").alias("body"))
    return otlp.spans_of(otlp.parse_batches(lines.withColumn("window_start_us", otlp.window_start())), ["window_start_us"])
