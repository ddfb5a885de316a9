"""Streams give the batch result, and a restart on the same checkpoint adds nothing."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from skein.functions.codec import as_text
from skein.operators import traces
from skein.plans.sensor import sensor_lines
from skein.session import shared_dir
from skein.sources.topics import KAFKA_SCHEMA, stream_log
from skein.streaming import copies, jobs
from skein.streaming.sinks import read_output

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def folder(spark, name):
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:8]}"


def segment(spark, rows, where):
    data = [(None if k is None else bytearray(k.encode()), None if v is None else bytearray(v),
             t, p, o, T0 + dt.timedelta(seconds=o), 0, None) for t, p, o, k, v in rows]
    spark.createDataFrame(data, KAFKA_SCHEMA).coalesce(1).write.mode("append").parquet(where)


def sensor_rows(lo, hi):
    # Readings made up for the test, junk values included.
    junk = [b"", b"abc", b"a|b", b" 1013", b"1013.0", b"\xff", None]
    rows = []
    for o in range(lo, hi):
        rows.append(("pressure-topic", o % 2, o, "pressure", junk[o % 7] if o % 5 == 0 else str(900 + o).encode()))
        rows.append(("temperature-topic", 0, o, "temperature", str(20 + o % 15).encode()))
    rows.append(("input-topic", 0, lo, "user-1", b"ignored"))
    return rows


def test_stream_merge_equals_batch_and_restart_adds_nothing(spark):
    source, sink, ckpt = folder(spark, "src"), folder(spark, "sink"), folder(spark, "ckpt")
    segment(spark, sensor_rows(0, 20), source)
    segment(spark, sensor_rows(20, 40) + sensor_rows(35, 40), source)  # a re-ingested segment repeats records
    jobs.start_sensor_merge(stream_log(spark, source, files_per_trigger=1), sink, ckpt).awaitTermination()
    segment(spark, sensor_rows(40, 60), source)
    for _ in range(2):
        jobs.start_sensor_merge(stream_log(spark, source, files_per_trigger=1), sink, ckpt).awaitTermination()
    streamed = sorted(r.value for r in spark.read.parquet(sink).select(as_text("value").alias("value")).collect())
    batch = sorted(r.value for r in sensor_lines(spark.read.parquet(source)).collect())
    assert streamed == batch
    assert len(batch) == 120


def test_copies_are_dropped_however_late_and_columns_kept(spark):
    # Records made up for the test, on both sides of a block of offsets, with odd headers and times.
    offsets = [0, 1, 7, 8, copies.BLOCK - 1, copies.BLOCK, 5 * copies.BLOCK + 3, 2**60 + 1]
    headers = [None, [], [("traceparent", bytearray(b"\xff\x00")), ("traceparent", None)], [(None, bytearray(b"")), ("ключ \"", bytearray(b"1"))]]
    rows = [(None if i % 3 else bytearray(b"\xfe"), bytearray(b"") if i % 2 else None, topic, p, o, None if i == 5 else T0 + dt.timedelta(microseconds=i + 1), 0, headers[i % 4])
            for topic in ("a", "b") for p in (0, 1) for i, o in enumerate(offsets)]
    source, sink, ckpt = folder(spark, "src"), folder(spark, "sink"), folder(spark, "ckpt")
    for part in (rows[:20], rows[10:] + rows[25:], rows):
        spark.createDataFrame(part, KAFKA_SCHEMA).repartition(2).write.mode("append").parquet(source)
        once = copies.first_copies(stream_log(spark, source, files_per_trigger=1))
        once.writeStream.option("checkpointLocation", ckpt).trigger(availableNow=True).start(sink).awaitTermination()
    kept = spark.read.parquet(sink)
    want = spark.createDataFrame(rows, KAFKA_SCHEMA).select(kept.columns)
    assert kept.schema.simpleString() == want.schema.simpleString()
    assert sorted(map(repr, kept.collect())) == sorted(map(repr, want.collect()))


def test_stream_relay_and_printer_write_each_record_once(spark):
    source, out, ckpt = folder(spark, "src"), folder(spark, "out"), folder(spark, "ckpt")
    rows = [("input-topic", 0, o, None if o == 3 else f"user-{o}", "straße".encode() if o % 2 else None)
            for o in range(10)]
    segment(spark, rows[:5], source)
    segment(spark, rows, source)
    jobs.start_uppercase_relay(stream_log(spark, source, files_per_trigger=1), out, ckpt).awaitTermination()
    jobs.start_uppercase_relay(stream_log(spark, source, files_per_trigger=1), out, ckpt).awaitTermination()
    relayed = read_output(spark, out, "relayed").collect()
    assert sorted(r.source_offset for r in relayed) == list(range(10))
    assert {r.value for r in relayed} == {"STRASSE", None}
    lines = read_output(spark, out, "lines", "text").collect()
    assert sorted(r.value for r in lines).count("Consumed message: null") == 5


def test_stream_trace_assembly_equals_batch_with_sentinel(spark):
    schema = ("trace_id string, span_id string, parent_span_id string, name string, kind string, "
              "service_name string, start_us bigint, end_us bigint, arrival_ts timestamp, "
              "attributes array<struct<key:string,value:string>>")
    arrivals = [0, 3, 10, 20.000001, 21, 40, 41, 55]
    rows = [(f"t{i % 3}", f"s{i}", None, "input-topic process", "CONSUMER", "svc", 0, 0,
             T0 + dt.timedelta(seconds=a), None) for i, a in enumerate(arrivals)]
    source = folder(spark, "spans")
    for chunk in (rows[:3], rows[3:6], rows[6:]):
        spark.createDataFrame(chunk, schema).coalesce(1).write.mode("append").parquet(source)
    # A far-future span closes every window; it is made up for the test.
    sentinel = [("sentinel", "x", None, "s", "CONSUMER", None, 0, 0, T0 + dt.timedelta(days=3650), None)]
    spark.createDataFrame(sentinel, schema).coalesce(1).write.mode("append").parquet(source)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(source)
    frags, raw, ckpt = folder(spark, "frags"), folder(spark, "raw"), folder(spark, "ckpt")
    for q in jobs.start_trace_assembly(stream, frags, raw, ckpt, watermark="0 seconds"):
        q.awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(frags).where(F.col("trace_id") != "sentinel")
                 .select("trace_id", "opened", "closed", "n_spans").collect())
    want = sorted(tuple(r) for r in traces.fragments(spark.createDataFrame(rows, schema), with_ids=False).collect())
    assert got == want
    assert spark.read.parquet(raw).count() == len(rows) + 1


def test_rerunning_sink_jobs_on_their_checkpoint_writes_nothing_twice(spark, data_root):
    import os

    from skein.plans import relay, sensor

    tables = os.path.join(data_root, "sf0.001")
    sink, ckpt = folder(spark, "merge-sink"), folder(spark, "merge-ckpt")
    first = sensor.sensor_merge(spark, tables, sink=sink, checkpoint=ckpt).count()
    again = sensor.sensor_merge(spark, tables, sink=sink, checkpoint=ckpt).count()
    assert first == again > 0
    sink, ckpt = folder(spark, "value-sink"), folder(spark, "value-ckpt")
    first = relay.value_sink(spark, tables, sink=sink, checkpoint=ckpt).count()
    assert relay.value_sink(spark, tables, sink=sink, checkpoint=ckpt).count() == first > 0


def test_span_pipeline_streams_batches_to_fragments(spark, data_root):
    import os

    from skein.plans.spans import ingest

    batches = spark.read.parquet(os.path.join(data_root, "sf0.001", "otlp_batches.parquet"))
    source = folder(spark, "batches")
    cut = batches.approxQuantile("batch_id", [0.5], 0.0)[0]
    batches.where(F.col("batch_id") <= cut).coalesce(1).write.parquet(source)
    batches.where(F.col("batch_id") > cut).coalesce(1).write.mode("append").parquet(source)
    # A far-future batch made up for the test: its span closes every open fragment.
    sentinel = ('{"resourceSpans":[{"resource":{"attributes":[]},"scopeSpans":[{"spans":[{"traceId":"sentinel",'
                '"spanId":"s","name":"n","kind":5,"startTimeUnixNano":"0","endTimeUnixNano":"0"}]}]}]}')
    spark.createDataFrame([(10**9, T0 + dt.timedelta(days=3650), sentinel)], batches.schema) \
        .coalesce(1).write.mode("append").parquet(source)
    stream = spark.readStream.schema(batches.schema).option("maxFilesPerTrigger", "1").parquet(source)
    root, ckpt = folder(spark, "pipeline"), folder(spark, "pipeline-ckpt")
    for q in jobs.start_span_pipeline(stream, root, ckpt, watermark="0 seconds"):
        q.awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(f"{root}/fragments").where(F.col("trace_id") != "sentinel")
                 .select("trace_id", "opened", "closed", "n_spans").collect())
    spans, bad = ingest(batches)
    want = sorted(tuple(r) for r in traces.fragments(spans, with_ids=False).collect())
    assert got == want
    assert spark.read.parquet(f"{root}/unparsed").count() == bad.count()


def test_span_pipeline_with_first_arrivals_equals_trace_store(spark, data_root):
    import os

    from skein.plans.spans import trace_store_ingest

    tables = os.path.join(data_root, "sf0.001")
    batches = spark.read.parquet(os.path.join(tables, "otlp_batches.parquet"))
    source = folder(spark, "batches")
    timed = batches.withColumn("_u", F.unix_micros("received_ts"))
    first, second = timed.approxQuantile("_u", [0.34, 0.67], 0.0)
    # Three segments in arrival order, written one after another like a live feed.
    for cond in [F.col("_u") <= first, (F.col("_u") > first) & (F.col("_u") <= second), F.col("_u") > second]:
        timed.where(cond).drop("_u").coalesce(1).write.mode("append").parquet(source)
    # A far-future batch made up for the test: its span closes every open fragment.
    sentinel = ('{"resourceSpans":[{"resource":{"attributes":[]},"scopeSpans":[{"spans":[{"traceId":"sentinel",'
                '"spanId":"s","name":"n","kind":5,"startTimeUnixNano":"0","endTimeUnixNano":"0"}]}]}]}')
    spark.createDataFrame([(10**9, T0 + dt.timedelta(days=3650), sentinel)], batches.schema) \
        .coalesce(1).write.mode("append").parquet(source)
    stream = spark.readStream.schema(batches.schema).option("maxFilesPerTrigger", "1").parquet(source)
    root, ckpt = folder(spark, "store"), folder(spark, "store-ckpt")
    for q in jobs.start_span_pipeline(stream, root, ckpt, first_arrival_within="6 hours"):
        q.awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(f"{root}/fragments").where(F.col("trace_id") != "sentinel")
                 .select("trace_id", "opened", "closed", "n_spans").collect())
    want = sorted(tuple(r) for r in trace_store_ingest(spark, tables).collect())
    assert got == want


def test_stream_publish_gives_two_traced_records_per_reading(spark):
    readings_schema = "tick bigint, ts timestamp, pressure int, temperature int"
    source = folder(spark, "readings")
    rows = [(i, T0 + dt.timedelta(seconds=i), None if i == 3 else 900 + i, 20 + i % 15) for i in range(12)]
    spark.createDataFrame(rows[:6] + [rows[2]], readings_schema).coalesce(1).write.parquet(source)
    spark.createDataFrame(rows[6:], readings_schema).coalesce(1).write.mode("append").parquet(source)
    stream = spark.readStream.schema(readings_schema).option("maxFilesPerTrigger", "1").parquet(source)
    out, ckpt = folder(spark, "publish"), folder(spark, "publish-ckpt")
    jobs.start_sensor_publish(stream, out, ckpt).awaitTermination()
    recs = read_output(spark, out, "records").collect()
    assert sorted((r.tick, r.topic) for r in recs) == sorted(
        (i, t) for i in range(12) for t in ("pressure-topic", "temperature-topic"))
    assert len({r.traceparent for r in recs}) == len(recs)
    assert [as_text_value(r) for r in recs if r.tick == 3 and r.topic == "pressure-topic"] == [None]
    spans = read_output(spark, out, "spans")
    assert spans.count() == len(recs) and spans.where(F.col("kind") == "PRODUCER").count() == len(recs)
    assert read_output(spark, out, "lines", "text").count() == 12


def as_text_value(row):
    return None if row.value is None else bytes(row.value).decode()


def test_stream_span_batches_forward_every_span_once_late_or_not(spark):
    schema = ("trace_id string, span_id string, parent_span_id string, name string, kind string, "
              "service_name string, start_us bigint, end_us bigint, arrival_ts timestamp, "
              "attributes array<struct<key:string,value:string>>")
    # Every seventh span comes in a later file than spans that arrived an hour after it.
    rows = [(f"t{i % 4}", f"s{i}", None, "input-topic process", "CONSUMER", None if i % 5 == 0 else f"svc{i % 2}",
             i, i + 1, T0 + dt.timedelta(milliseconds=300 * i, hours=i % 7 != 0), None) for i in range(30)]
    source = folder(spark, "spans")
    out, ckpt = folder(spark, "batches"), folder(spark, "batches-ckpt")
    for late in (False, True, True):
        part = [r for i, r in enumerate(rows) if (i % 7 == 0) == late]
        if late not in (True,) or not spark.read.parquet(source).where("span_id = 's0'").count():
            spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(source)
        jobs.start_span_batches(spark.readStream.schema(schema).parquet(source), out, ckpt, buckets=2).awaitTermination()
    got = sorted((r.span_id, r.service_name, r.window_start_us) for r in jobs.read_span_batches(spark, out).collect())
    want = sorted((r[1], r[5], int(r[8].timestamp()) * 1_000_000) for r in rows)
    assert got == want


def test_relay_runs_never_replace_each_other(spark):
    """Two runs of one group relay each record once; another group relays all into the same folder."""
    from skein.plans import relay
    data, out, ckpt = folder(spark, "relay-data"), folder(spark, "relay-out"), folder(spark, "relay-ckpt")
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int, headers array<struct<key:string,value:binary>>"
    for offsets, seen in ((range(3), 3), (range(3, 6), 6)):
        spark.createDataFrame([(b"k", b"v", "input-topic", 0, i, T0, 0, None) for i in offsets], schema).write.mode("append").parquet(f"{data}/topic_records.parquet")
        got = relay.uppercase_relay(spark, data, out=out, checkpoint=ckpt)
        assert sorted(r.source_offset for r in got.collect()) == list(range(seen))
    assert relay.uppercase_relay(spark, data, out=out, checkpoint=f"{ckpt}-other").count() == 12


def test_malformed_span_batches_are_all_quarantined(spark):
    """Bodies made up for the test: only the first three are single documents of the batch shape."""
    from skein.operators import otlp
    good = '{"resourceSpans":[{"scopeSpans":[{"spans":[{"traceId":"a","spanId":"b","kind":4}]}]}]}'
    bodies = [good, f" {good}\n", '{"resourceSpans":[]}', f"{good} tail", good + good, f"{good},{good}", f'{good},"x":1', f"{good}]", good + "}",
              "", "[]", "{}", "null", "abc", good[:-4], '{"resourceSpans":null}', '{"resourceSpans":[{"scopeSpans":"oops"}]}', good.replace("4", '"x"'), None]
    parsed = otlp.parse_batches(spark.createDataFrame(list(enumerate(bodies)), "id int, body string"))
    assert sorted(r.id for r in otlp.unparsed(parsed, ["id"]).collect()) == list(range(3, len(bodies)))
    assert otlp.spans_of(parsed, ["id"]).count() == 2

