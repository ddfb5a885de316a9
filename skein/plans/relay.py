"""Keyed topic jobs: the upper-case relay, console consumers, topic scans and topic sinks.

The relay reads ``input-topic`` as consumer group ``otel-group``, prints a
consumed line per record, upper-cases key and value and republishes them to
``output-topic``. Scans and sinks here are the building blocks it uses, exposed
as queries of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.codec import as_bytes, as_text, is_valid_text
from skein.functions.text import consumed_line
from skein.operators import records as ops
from skein.operators import traced_jobs
from skein.operators.tracing import extract_context, receive_spans, send_spans, trace_receives, trace_sends
from skein.operators.traces import record_span_links as link_records
from skein.operators.traces import span_attribute_checks as check_span_attributes
from skein.plans import sql_text as q
from skein.plans.common import load, stage, workspace, write_lines, write_table
from skein.sources.tables import SPAN_RECORDS, TOPIC_RECORDS, stream_table
from skein.sources.topics import (
    INPUT_TOPIC, KAFKA_SCHEMA, OUTPUT_TOPIC, PRINTER_GROUP, RELAY_GROUP, from_position, keyed, read_records,
    records, to_records, values, write_records)
from skein.streaming import jobs
from skein.streaming.sinks import read_output

RELAY_SERVICE = "uppercase-relay"
SENDER_SERVICE = "input-publisher"


def uppercase_relay(spark: SparkSession, data_dir: str, strict: bool = False, group: str = RELAY_GROUP,
                    out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Relay every input record upper-cased to ``output-topic`` and print its consumed line.

    Runs as consumer ``group``: a checkpointed stream over the topic table whose
    checkpoint is the group's position, writing records, console lines and a
    relay log (source partition and offset with what was sent). A run on an earlier
    ``checkpoint`` relays only what arrived since; fresh folders are used when none
    are given. Returns all that ``out`` holds.
    """
    ws = workspace(spark, "uppercase-relay")
    out = out or f"{ws}/out"
    log = stream_table(spark, data_dir, TOPIC_RECORDS, KAFKA_SCHEMA)
    checkpoint = checkpoint or f"{ws}/checkpoint-{group}"
    jobs.start_uppercase_relay(log, out, checkpoint, strict=strict).awaitTermination()
    return read_output(spark, out, "relayed").select("source_partition", "source_offset", "key", "value", "line")


def uppercase_records(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Upper-case each input record's key and value and retarget it to ``output-topic``."""
    recs = keyed(load(spark, data_dir, TOPIC_RECORDS), INPUT_TOPIC)
    return ops.uppercase(recs, strict=strict).select("partition", "offset", "topic", "key", "value")


def traced_relay(log: DataFrame, service: str = RELAY_SERVICE, group: str = RELAY_GROUP,
                 propagate: bool = False) -> DataFrame:
    """The traced relay over a stored log (see ``operators.traced_jobs.relay``)."""
    return traced_jobs.relay(records(log, [INPUT_TOPIC], ["timestamp", "key", "value", "headers"]), service, group, propagate)


def traced_uppercase_relay(spark: SparkSession, data_dir: str, service: str = RELAY_SERVICE,
                           group: str = RELAY_GROUP) -> DataFrame:
    """Traced relay: records with one traceparent to ``output-topic``, spans, consumed lines."""
    traced = stage(traced_relay(load(spark, data_dir, TOPIC_RECORDS), service, group))
    ws = workspace(spark, "traced-relay")
    write_records(to_records(traced, "topic", "key", "value", headers="out_headers"), f"{ws}/topics")
    write_table(receive_spans(traced).unionByName(send_spans(traced)), f"{ws}/spans")
    write_lines(traced, "line", f"{ws}/lines")
    return traced.select("partition", "offset", F.col("trace_id").alias("receive_trace_id"),
                         F.col("parent_span_id").alias("receive_parent_span_id"),
                         F.col("traceparent").alias("out_traceparent"), "key", "value")


def traced_relay_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The traced relay with propagation on: each republished record continues its received trace.

    The send span is a child of the receive span, so one trace follows a
    record from its producer through the relay to ``output-topic``.
    """
    traced = traced_relay(load(spark, data_dir, TOPIC_RECORDS), propagate=True)
    return traced.select("partition", "offset", F.col("trace_id").alias("receive_trace_id"),
                         F.col("span_id").alias("receive_span_id"), "send_trace_id", "send_span_id",
                         "send_parent_span_id", F.col("traceparent").alias("out_traceparent"))


def topic_printer(spark: SparkSession, data_dir: str, topic: str = INPUT_TOPIC,
                  group: str = PRINTER_GROUP, out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Consume a topic as ``group`` and print one line per record to a text sink.

    A checkpointed stream over the topic table; the checkpoint is the group's
    position, so a run on an earlier ``checkpoint`` prints only what arrived since.
    """
    ws = workspace(spark, "printer")
    log = stream_table(spark, data_dir, TOPIC_RECORDS, KAFKA_SCHEMA)
    out, checkpoint = out or f"{ws}/out", checkpoint or f"{ws}/checkpoint-{group}"
    jobs.start_topic_printer(log, out, checkpoint, topic=topic).awaitTermination()
    return read_output(spark, out, "printed").select("partition", "offset", "line")


def consumed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both console forms per input record: relay ``Consumed message: v`` and printer ``Consumed: v``."""
    vals = values(load(spark, data_dir, TOPIC_RECORDS), INPUT_TOPIC, keep=["partition", "offset"])
    return vals.select("partition", "offset", consumed_line("value", "relay").alias("relay_line"),
                       consumed_line("value", "printer").alias("printer_line"))


def topic_value_scan(spark: SparkSession, data_dir: str, topic: str = INPUT_TOPIC) -> DataFrame:
    """Value-only scan keeping partition, offset and timestamp."""
    return values(load(spark, data_dir, TOPIC_RECORDS), topic, keep=["partition", "offset", "timestamp"])


def topic_keyed_scan(spark: SparkSession, data_dir: str, topic: str = INPUT_TOPIC) -> DataFrame:
    """Keyed scan: decoded key and value with headers as stored."""
    return keyed(load(spark, data_dir, TOPIC_RECORDS), topic)


def topic_scan_from_position(spark: SparkSession, data_dir: str, topic: str = INPUT_TOPIC,
                             start="earliest") -> DataFrame:
    """Scan a topic from ``earliest``, ``latest`` or per-partition offsets."""
    recs = records(load(spark, data_dir, TOPIC_RECORDS), [topic], ["timestamp", "value"])
    return from_position(recs, start).select("partition", "offset", "timestamp", as_text("value").alias("value"))


def value_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode keys and values at the topic boundary, flag invalid UTF-8 and re-encode."""
    recs = records(load(spark, data_dir, TOPIC_RECORDS), columns=["key", "value"])
    return recs.select("topic", "partition", "offset", as_text("key").alias("key_text"),
                       as_text("value").alias("value_text"), is_valid_text("value").alias("valid_value"),
                       as_bytes(as_text("value")).alias("reencoded"))


def value_sink(spark: SparkSession, data_dir: str, target: str = OUTPUT_TOPIC, sink: str | None = None,
               checkpoint: str | None = None) -> DataFrame:
    """Write input values as keyless records to ``target``; return what was written, read back.

    A checkpointed stream: rerunning on the same checkpoint writes nothing twice.
    """
    ws = workspace(spark, "value-sink")
    sink = sink or f"{ws}/{target}"
    log = stream_table(spark, data_dir, TOPIC_RECORDS, KAFKA_SCHEMA)
    jobs.start_value_sink(log, sink, checkpoint or f"{ws}/checkpoint", target=target).awaitTermination()
    return read_records(spark, sink).select("topic", "key", "value")


def record_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write key-value records to ``output-topic`` keeping only the value; return them read back."""
    recs = keyed(load(spark, data_dir, TOPIC_RECORDS), INPUT_TOPIC).where(F.col("value").isNotNull())
    out = workspace(spark, "record-sink")
    write_records(to_records(recs, OUTPUT_TOPIC, None, "value"), out)
    return read_records(spark, out).select("topic", "key", "value")


def keyed_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each record to ``copy-<topic>`` with key, value and headers unchanged; read back."""
    recs = records(load(spark, data_dir, TOPIC_RECORDS), columns=["key", "value", "headers"])
    out = workspace(spark, "keyed-sink")
    write_records(to_records(recs, F.concat(F.lit("copy-"), F.col("topic")), "key", "value", headers="headers"),
                  out)
    return read_records(spark, out).select("topic", "key", "value", "headers")


def custom_output_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Output records whose topic, key and value are row expressions chosen by the caller.

    Here every record of every topic goes to ``<topic>-audit``, keyed by
    ``<partition>:<offset>``, with the decoded value upper-cased; read back.
    """
    recs = records(load(spark, data_dir, TOPIC_RECORDS), columns=["value"])
    out = workspace(spark, "custom-mapping")
    write_records(to_records(recs, F.concat(F.col("topic"), F.lit("-audit")),
                             F.concat_ws(":", F.col("partition").cast("string"), F.col("offset").cast("string")),
                             F.upper(as_text("value"))), out)
    return read_records(spark, out).select("topic", as_text("key").alias("key"), as_text("value").alias("value"))


def trace_sends_job(spark: SparkSession, data_dir: str, service: str = SENDER_SERVICE) -> DataFrame:
    """Send every input record again with a producer span and its traceparent header."""
    recs = records(load(spark, data_dir, TOPIC_RECORDS), [INPUT_TOPIC], ["timestamp", "key", "value", "headers"])
    sent = stage(trace_sends(recs, service, [F.col("topic"), F.col("partition"), F.col("offset")]))
    ws = workspace(spark, "trace-sends")
    write_records(to_records(sent, "topic", "key", "value", headers="out_headers"), f"{ws}/topics")
    write_table(send_spans(sent), f"{ws}/spans")
    return sent.select("partition", "offset", F.col("send_trace_id").alias("trace_id"),
                       F.col("send_span_id").alias("span_id"), F.col("send_kind").alias("kind"),
                       F.col("send_name").alias("name"), F.col("send_service").alias("service_name"),
                       "out_headers")


def trace_receives_job(spark: SparkSession, data_dir: str, service: str = RELAY_SERVICE,
                       group: str = RELAY_GROUP) -> DataFrame:
    """Give every stored record a consumer span and write the spans to a span table."""
    recs = records(load(spark, data_dir, TOPIC_RECORDS), columns=["timestamp", "headers"])
    received = stage(trace_receives(recs, service, group))
    write_table(receive_spans(received), f"{workspace(spark, 'trace-receives')}/spans")
    return received.select("topic", "partition", "offset", "trace_id", "span_id", "parent_span_id", "kind", "name")


def traceparent_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the trace context of every record."""
    recs = records(load(spark, data_dir, TOPIC_RECORDS), columns=["headers"])
    return extract_context(recs).select(
        "topic", "partition", "offset", "n_traceparent", F.col("context_status").alias("status"),
        F.col("context_trace_id").alias("trace_id"), F.col("context_span_id").alias("parent_span_id"))


def record_span_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link records carrying a valid context to the stored span it names."""
    recs = records(load(spark, data_dir, TOPIC_RECORDS), columns=["headers"])
    traced = extract_context(recs).where(F.col("context_status") == "valid")
    return link_records(traced, load(spark, data_dir, SPAN_RECORDS))


def span_attribute_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For records whose context names a stored span, whether the span's attributes describe the record."""
    recs = records(load(spark, data_dir, TOPIC_RECORDS), columns=["key", "headers"])
    traced = extract_context(recs).where(F.col("context_status") == "valid").withColumn("key", as_text("key"))
    return check_span_attributes(traced, load(spark, data_dir, SPAN_RECORDS))


# Reference SQL (DuckDB, tables as views under their names).
_INPUT = q.distinct_records("*", "topic = 'input-topic'")
_HEX = "[0-9a-f]"
_TP_FORM = f"00-{_HEX}{{32}}-{_HEX}{{16}}-[0-9a-fA-F]{{2}}"

CONSUMED_LINES_SQL = f"""
SELECT "partition", "offset", 'Consumed message: ' || {q.shown('v')} AS relay_line,
       'Consumed: ' || {q.shown('v')} AS printer_line
FROM (SELECT "partition", "offset", {q.decoded('value')} AS v FROM {_INPUT})
"""

TOPIC_PRINTER_SQL = f"""
SELECT "partition", "offset", 'Consumed: ' || {q.shown(q.decoded('value'))} AS line FROM {_INPUT}
"""

TOPIC_VALUE_SCAN_SQL = f"""
SELECT "partition", "offset", "timestamp", {q.decoded('value')} AS value FROM {_INPUT}
"""

TOPIC_KEYED_SCAN_SQL = f"""
SELECT "partition", "offset", "timestamp", {q.decoded('key')} AS key, {q.decoded('value')} AS value, headers
FROM {_INPUT}
"""

VALUE_DECODE_SQL = f"""
SELECT topic, "partition", "offset", {q.decoded('key')} AS key_text, {q.decoded('value')} AS value_text,
       CASE WHEN value IS NULL THEN NULL ELSE try(decode(value)) IS NOT NULL END AS valid_value,
       encode({q.decoded('value')}) AS reencoded
FROM {q.distinct_records('*')}
"""

VALUE_SINK_SQL = f"""
SELECT 'output-topic' AS topic, CAST(NULL AS BLOB) AS key, encode({q.decoded('value')}) AS value
FROM {_INPUT} WHERE value IS NOT NULL
"""

RECORD_SINK_SQL = VALUE_SINK_SQL

KEYED_SINK_SQL = f"""
SELECT 'copy-' || topic AS topic, key, value, headers FROM {q.distinct_records('*')}
"""

TRACEPARENT_EXTRACT_SQL = f"""
SELECT topic, "partition", "offset", n_traceparent, status,
       CASE WHEN status = 'valid' THEN substr(tp, 4, 32) END AS trace_id,
       CASE WHEN status = 'valid' THEN substr(tp, 37, 16) END AS parent_span_id
FROM (SELECT *, CASE WHEN n_traceparent = 0 THEN 'none'
                     WHEN tp IS NULL THEN 'malformed'
                     WHEN regexp_full_match(tp, '{_TP_FORM}')
                          AND (substr(tp, 4, 32) = repeat('0', 32) OR substr(tp, 37, 16) = repeat('0', 16))
                          THEN 'zero'
                     WHEN regexp_full_match(tp, '{_TP_FORM}') THEN 'valid'
                     ELSE 'malformed' END AS status
      FROM (SELECT topic, "partition", "offset",
                   CAST(len(list_filter(coalesce(headers, []), lambda h: h.key = 'traceparent')) AS INTEGER)
                       AS n_traceparent,
                   {q.decoded("list_filter(coalesce(headers, []), lambda h: h.key = 'traceparent')[-1].value")}
                       AS tp
            FROM {q.distinct_records('*')}))
"""

RECORD_SPAN_LINKS_SQL = f"""
WITH ctx AS ({TRACEPARENT_EXTRACT_SQL}),
     s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trace_id, span_id ORDER BY arrival_ts) AS rn
                          FROM span_records) WHERE rn = 1)
SELECT c.topic, c."partition", c."offset", c.trace_id, c.parent_span_id AS span_id,
       s.span_id IS NOT NULL AS span_found, s.service_name AS span_service, s.name AS span_name
FROM ctx c LEFT JOIN s ON s.trace_id = c.trace_id AND s.span_id = c.parent_span_id
WHERE c.status = 'valid'
"""

# Full upper-case mappings that DuckDB's upper() lacks: sharp s and the Latin ligatures.
_FULL_UPPER = [("ß", "SS"), ("ﬀ", "FF"), ("ﬁ", "FI"), ("ﬂ", "FL"), ("ﬃ", "FFI"), ("ﬄ", "FFL"), ("ﬅ", "ST"),
               ("ﬆ", "ST")]


def _upper(expr: str) -> str:
    for char, upper in _FULL_UPPER:
        expr = f"replace({expr}, '{char}', '{upper}')"
    return f"upper({expr})"


UPPERCASE_RECORDS_SQL = f"""
SELECT "partition", "offset", 'output-topic' AS topic, {_upper(q.decoded('key'))} AS key,
       {_upper(q.decoded('value'))} AS value
FROM {_INPUT}
"""

UPPERCASE_RELAY_SQL = f"""
SELECT "partition" AS source_partition, "offset" AS source_offset, key, value, line
FROM (SELECT "partition", "offset", {_upper('k')} AS key, {_upper('v')} AS value,
             'Consumed message: ' || {q.shown('v')} AS line
      FROM (SELECT "partition", "offset", {q.decoded('key')} AS k, {q.decoded('value')} AS v FROM {_INPUT}))
"""


def _minted(kind: str, *parts: str) -> str:
    """DuckDB expression for a minted id: MD5 trace ids, 16-hex SHA-256 span ids of the '|'-joined parts."""
    joined = " || '|' || ".join(parts)
    if kind == "trace":
        return f"md5('trace|' || {joined})"
    return f"substr(sha256('span|' || {joined}), 1, 16)"


_IDENT = ["topic", 'CAST("partition" AS VARCHAR)', 'CAST("offset" AS VARCHAR)']

TRACE_RECEIVES_SQL = f"""
SELECT c.topic, c."partition", c."offset",
       coalesce(c.trace_id, {_minted('trace', "'receive'", "'otel-group'", *_IDENT)}) AS trace_id,
       {_minted('span', "'receive'", "'otel-group'", "'uppercase-relay'", *_IDENT)} AS span_id,
       c.parent_span_id, 'CONSUMER' AS kind, c.topic || ' process' AS name
FROM ({TRACEPARENT_EXTRACT_SQL}) c
"""

TRACE_SENDS_SQL = f"""
SELECT "partition", "offset", t AS trace_id, s AS span_id, 'PRODUCER' AS kind, topic || ' publish' AS name,
       'input-publisher' AS service_name,
       list_append(list_filter(coalesce(headers, []), lambda h: h.key IS DISTINCT FROM 'traceparent'),
                   {{'key': 'traceparent', 'value': encode('00-' || t || '-' || s || '-01')}}) AS out_headers
FROM (SELECT *, {_minted('trace', "'send'", "'input-publisher'", *_IDENT)} AS t,
             {_minted('span', "'send'", "'input-publisher'", *_IDENT)} AS s
      FROM {_INPUT})
"""

_RELAY_RECEIVES = f"""
SELECT c.*, {_minted('trace', "'receive'", "'otel-group'", *_IDENT)} AS fresh_trace,
       {_minted('span', "'receive'", "'otel-group'", "'uppercase-relay'", *_IDENT)} AS receive_span,
       {_minted('trace', "'send'", "'uppercase-relay'", *_IDENT)} AS send_trace,
       {_minted('span', "'send'", "'uppercase-relay'", *_IDENT)} AS send_span,
       r.key, r.value
FROM ({TRACEPARENT_EXTRACT_SQL}) c JOIN {_INPUT} r USING (topic, "partition", "offset")
"""

TRACED_UPPERCASE_RELAY_SQL = f"""
SELECT "partition", "offset", coalesce(trace_id, fresh_trace) AS receive_trace_id,
       parent_span_id AS receive_parent_span_id, '00-' || send_trace || '-' || send_span || '-01' AS out_traceparent,
       {_upper(q.decoded('key'))} AS key, {_upper(q.decoded('value'))} AS value
FROM ({_RELAY_RECEIVES})
"""

TRACED_RELAY_PROPAGATION_SQL = f"""
SELECT "partition", "offset", coalesce(trace_id, fresh_trace) AS receive_trace_id, receive_span AS receive_span_id,
       coalesce(trace_id, fresh_trace) AS send_trace_id, send_span AS send_span_id,
       receive_span AS send_parent_span_id,
       '00-' || coalesce(trace_id, fresh_trace) || '-' || send_span || '-01' AS out_traceparent
FROM ({_RELAY_RECEIVES})
"""

CUSTOM_OUTPUT_MAPPING_SQL = f"""
SELECT topic || '-audit' AS topic, CAST("partition" AS VARCHAR) || ':' || CAST("offset" AS VARCHAR) AS key,
       {_upper(q.decoded('value'))} AS value
FROM {q.distinct_records('*')}
"""

SPAN_ATTRIBUTE_CHECKS_SQL = f"""
WITH ctx AS ({TRACEPARENT_EXTRACT_SQL}),
     r AS (SELECT c.*, {q.decoded('d.key')} AS key FROM ctx c JOIN {q.distinct_records('topic, "partition", "offset", key')} d
           USING (topic, "partition", "offset") WHERE c.status = 'valid'),
     s AS (SELECT trace_id, span_id, name,
                  list_filter(attributes, lambda a: a.key = 'messaging.destination.name')[1].value AS a_topic,
                  list_filter(attributes, lambda a: a.key = 'messaging.kafka.destination.partition')[1].value
                      AS a_partition,
                  list_filter(attributes, lambda a: a.key = 'messaging.kafka.message.offset')[1].value AS a_offset,
                  list_filter(attributes, lambda a: a.key = 'messaging.kafka.message.key')[1].value AS a_key
           FROM (SELECT *, row_number() OVER (PARTITION BY trace_id, span_id ORDER BY arrival_ts) AS rn
                 FROM span_records) WHERE rn = 1)
SELECT r.topic, r."partition", r."offset", r.trace_id, s.span_id, s.name AS span_name,
       coalesce(s.a_topic = r.topic, false) AS topic_matches,
       coalesce(s.a_partition = CAST(r."partition" AS VARCHAR), false) AS partition_matches,
       coalesce(s.a_offset = CAST(r."offset" AS VARCHAR), false) AS offset_matches,
       coalesce(s.a_key = r.key, false) AS key_matches
FROM r JOIN s ON s.trace_id = r.trace_id AND s.span_id = r.parent_span_id
"""
