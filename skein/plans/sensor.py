"""Sensor jobs: publish readings to per-sensor topics, and merge the topics into tagged lines.

The merge reads ``pressure-topic`` and ``temperature-topic`` from the earliest
offset, tags each value as ``PRESSURE|v|ms`` or ``TEMPERATURE|v|ms`` and writes the
lines as keyless records to ``output-topic``. It is a map over records: one scan
with the topic filter pushed down, one shuffle to collapse stored copies, no
state.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.clock import record_clock, wall_clock
from skein.functions.codec import as_text
from skein.functions.text import sent_line
from skein.operators import records as ops
from skein.operators import traced_jobs
from skein.operators.publishing import publish_readings
from skein.operators.tracing import receive_spans, send_spans, trace_receives, trace_sends
from skein.plans import sql_text as q
from skein.plans.common import load, stage, workspace, write_lines, write_table
from skein.sources.tables import SENSOR_READINGS, TOPIC_RECORDS, stream_table
from skein.sources.topics import (
    KAFKA_SCHEMA, MERGE_GROUP, OUTPUT_TOPIC, PRESSURE_TOPIC, SENSOR_TOPICS, TEMPERATURE_TOPIC, records,
    to_records, values, write_records)
from skein.streaming import jobs

MERGE_SERVICE = "sensor-merge"


def sensor_lines(log: DataFrame, clock: Column | None = None, keep: list[str] | None = None) -> DataFrame:
    """Tagged line per sensor record (copies collapsed): ``topic``, ``partition``, ``offset``, ``value``.

    ``clock`` defaults to the record timestamp in epoch milliseconds.
    """
    keep = keep or []
    recs = records(log, SENSOR_TOPICS, ["value", "timestamp", *keep])
    clock = clock if clock is not None else record_clock("timestamp")
    return ops.tag_sensor_topics(recs.withColumn("value", as_text("value")), clock).select(
        "topic", "partition", "offset", "value", *keep)


def run_sensor_merge(spark: SparkSession, data_dir: str, sink: str | None = None,
                     checkpoint: str | None = None,
                     clock: Column | None = None, keyed: bool = False) -> str:
    """Run the merge job over the topic table as a checkpointed stream; return the sink folder.

    The job reads both sensor topics from the earliest offset and writes
    keyless tagged records to ``output-topic``. Given the same ``checkpoint``, a
    restart resumes where the last run stopped and writes nothing twice; fresh
    folders are used when none are given.
    """
    ws = workspace(spark, "sensor-merge")
    sink = sink or f"{ws}/{OUTPUT_TOPIC}"
    checkpoint = checkpoint or f"{ws}/checkpoint-{MERGE_GROUP}"
    log = stream_table(spark, data_dir, TOPIC_RECORDS, KAFKA_SCHEMA)
    jobs.start_sensor_merge(log, sink, checkpoint, clock=clock, keyed=keyed).awaitTermination()
    return sink


def sensor_merge(spark: SparkSession, data_dir: str, sink: str | None = None,
                 checkpoint: str | None = None, clock: Column | None = None) -> DataFrame:
    """Merge both sensor topics into keyless tagged records on ``output-topic``; return them read back.

    ``clock`` stamps the lines: each record's own time by default, ``wall_clock()`` for the wall clock.
    """
    out = run_sensor_merge(spark, data_dir, sink, checkpoint, clock)
    return spark.read.parquet(out).select(as_text("value").alias("value"))


def sensor_merge_records(spark: SparkSession, data_dir: str, sink: str | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    """The record-based merge: lines built as keyed records, written by a sink that keeps the value only.

    What reaches ``output-topic`` is the plain merge's output.
    """
    out = run_sensor_merge(spark, data_dir, sink, checkpoint, keyed=True)
    return spark.read.parquet(out).select(as_text("key").alias("key"), as_text("value").alias("value"))


def tag_readings(spark: SparkSession, data_dir: str, topic: str = PRESSURE_TOPIC,
                 label: str = "PRESSURE", clock: Column | None = None) -> DataFrame:
    """Tag one sensor topic's values as ``LABEL|value|ms``, by default with the record's own time."""
    vals = values(load(spark, data_dir, TOPIC_RECORDS), topic, keep=["partition", "offset", "timestamp"])
    return ops.tag(vals, label, record_clock("timestamp") if clock is None else clock).select("partition", "offset", "line")


def tag_readings_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag both sensor topics as keyed records: key ``<sensor>-key``, value the tagged line."""
    lines = sensor_lines(load(spark, data_dir, TOPIC_RECORDS))
    return lines.select("topic", "partition", "offset", ops.sensor_record_key("topic").alias("key"), "value")


def tag_with_processing_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag both sensor topics with the executor's wall clock read per record, as the merge job does live."""
    return sensor_lines(load(spark, data_dir, TOPIC_RECORDS), clock=wall_clock())


def merge_streams(spark: SparkSession, data_dir: str, first: str = PRESSURE_TOPIC,
                  second: str = TEMPERATURE_TOPIC) -> DataFrame:
    """Bag union of two topics' records, values decoded; nothing is paired or awaited."""
    log = load(spark, data_dir, TOPIC_RECORDS)
    keep = ["topic", "partition", "offset"]
    a = values(log, first, keep=keep)
    b = values(log, second, keep=keep)
    return ops.merge(a, b)


def co_flat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two inputs, one function each, one output shape.

    Pressure records give one tagged line each. Temperature records give one
    line per whitespace-separated token of their value, so a blank value gives
    none and a padded or multi-part value gives several.
    """
    log = load(spark, data_dir, TOPIC_RECORDS)
    keep = ["topic", "partition", "offset", "timestamp"]
    pressure = values(log, PRESSURE_TOPIC, keep=keep)
    temperature = values(log, TEMPERATURE_TOPIC, keep=keep)

    def one_line(df: DataFrame) -> DataFrame:
        return ops.tag(df, "PRESSURE", record_clock("timestamp")).select("topic", "partition", "offset", "line")

    def per_token(df: DataFrame) -> DataFrame:
        tokens = df.select("topic", "partition", "offset", "timestamp",
                           F.explode(F.split(F.trim(F.col("value")), r"\s+")).alias("value"))
        tokens = tokens.where(F.col("value") != "")
        return ops.tag(tokens, "TEMPERATURE", record_clock("timestamp")).select(
            "topic", "partition", "offset", "line")

    return ops.co_flat_map(pressure, temperature, one_line, per_token)


def distinct_readings(readings: DataFrame) -> DataFrame:
    """One row per tick; repeated ticks are exact copies."""
    return readings.dropDuplicates(["tick"])


def sensor_fan_out(spark: SparkSession, data_dir: str, sensors: Iterable[str] = ops.SENSORS) -> DataFrame:
    """Each reading as one record per sensor topic, key the sensor, value the reading as text."""
    readings = distinct_readings(load(spark, data_dir, SENSOR_READINGS))
    return ops.fan_out(readings, sensors)


def sensor_sent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The line printed per published reading."""
    readings = distinct_readings(load(spark, data_dir, SENSOR_READINGS))
    return readings.select("tick", sent_line("pressure", "temperature").alias("line"))


def sensor_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every reading to the sensor topics, write send spans and print sent lines."""
    readings = distinct_readings(load(spark, data_dir, SENSOR_READINGS))
    published = stage(publish_readings(readings))
    ws = workspace(spark, "sensor-publish")
    write_records(to_records(published, "topic", "key", "value", headers="out_headers", timestamp="timestamp"),
                  f"{ws}/topics")
    write_table(send_spans(published), f"{ws}/spans")
    write_lines(published.where(F.col("topic") == PRESSURE_TOPIC), "line", f"{ws}/lines")
    return published.select("tick", "topic", "key", "value", "timestamp", "traceparent", "line")


def classify_sensor_values(recs: DataFrame) -> DataFrame:
    """Status per sensor record: ``ok``, ``null``, ``not_integer`` or ``out_of_range``; ``reading`` when ok.

    A value is an integer when its bytes are ASCII digits, optionally after one
    leading ``-``. Pressure must lie in 900..1199 hPa, temperature in 20..34 °C.
    """
    text = as_text("value")
    integer = text.rlike(r"^-?[0-9]+\z")
    number = text.try_cast("bigint")
    low = F.when(F.col("topic") == PRESSURE_TOPIC, 900).otherwise(20)
    high = F.when(F.col("topic") == PRESSURE_TOPIC, 1199).otherwise(34)
    in_range = number.between(low, high)
    status = (F.when(F.col("value").isNull(), "null").when(~integer, "not_integer")
              .when(in_range, "ok").otherwise("out_of_range"))
    return recs.withColumn("status", status).withColumn(
        "reading", F.when(F.col("status") == "ok", number.cast("int")))


def sensor_value_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split sensor records into parsed readings and a quarantine; return both, read back."""
    recs = records(load(spark, data_dir, TOPIC_RECORDS), SENSOR_TOPICS, ["value"])
    checked = stage(classify_sensor_values(recs).select("topic", "partition", "offset", "reading", "status"))
    ws = workspace(spark, "sensor-validation")
    write_table(checked.where(F.col("status") == "ok"), f"{ws}/readings")
    write_table(checked.where(F.col("status") != "ok"), f"{ws}/quarantine")
    return spark.read.parquet(f"{ws}/readings").unionByName(spark.read.parquet(f"{ws}/quarantine"))


def check_readings(readings: DataFrame) -> DataFrame:
    """Per distinct tick: copies, status (``missing``, ``out_of_range``, ``ok``) and lateness.

    ``late`` compares with the preceding tick's time through an equi-join on
    ``tick - 1``, so no global ordering is needed.
    """
    per_tick = readings.groupBy("tick").agg(
        F.count(F.lit(1)).alias("n_copies"), F.min("ts").alias("ts"),
        F.max("pressure").alias("pressure"), F.max("temperature").alias("temperature"))
    previous = per_tick.select((F.col("tick") + 1).alias("tick"), F.col("ts").alias("prev_ts"))
    status = (F.when(F.col("pressure").isNull() | F.col("temperature").isNull(), "missing")
              .when(~F.col("pressure").between(900, 1199) | ~F.col("temperature").between(20, 34),
                    "out_of_range")
              .otherwise("ok"))
    return (per_tick.join(previous, "tick", "left")
            .select("tick", "ts", "pressure", "temperature", status.alias("status"),
                    F.coalesce(F.col("ts") < F.col("prev_ts"), F.lit(False)).alias("late"), "n_copies"))


def readings_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check readings before publishing; good rows and quarantined rows go to separate tables."""
    checked = stage(check_readings(load(spark, data_dir, SENSOR_READINGS)))
    ws = workspace(spark, "readings-check")
    write_table(checked.where(F.col("status") == "ok"), f"{ws}/good")
    write_table(checked.where(F.col("status") != "ok"), f"{ws}/quarantine")
    both = spark.read.parquet(f"{ws}/good").unionByName(spark.read.parquet(f"{ws}/quarantine"))
    return both.select("tick", "status", "late", "n_copies")


def traced_merge(log: DataFrame, service: str = MERGE_SERVICE, group: str = MERGE_GROUP) -> DataFrame:
    """The traced merge over a stored log (see ``operators.traced_jobs.merge``)."""
    return traced_jobs.merge(records(log, SENSOR_TOPICS, ["value", "timestamp", "headers"]), service, group)


def traced_sensor_merge(spark: SparkSession, data_dir: str, service: str = MERGE_SERVICE,
                        group: str = MERGE_GROUP) -> DataFrame:
    """Traced merge: records with a traceparent to ``output-topic``, receive and send spans to a span table."""
    traced = stage(traced_merge(load(spark, data_dir, TOPIC_RECORDS), service, group))
    ws = workspace(spark, "traced-sensor-merge")
    write_records(to_records(traced, OUTPUT_TOPIC, None, "value", headers="out_headers"), f"{ws}/topics")
    write_table(receive_spans(traced).unionByName(send_spans(traced)), f"{ws}/spans")
    return traced.select("topic", "partition", "offset", F.col("trace_id").alias("receive_trace_id"),
                         F.col("parent_span_id").alias("receive_parent_span_id"),
                         F.col("send_trace_id"), "value")


# Reference SQL (DuckDB, tables as views under their names).
SENSOR_LINES_SQL = f"""
SELECT CASE topic WHEN 'pressure-topic' THEN 'PRESSURE' ELSE 'TEMPERATURE' END || '|'
       || {q.shown(q.decoded('value'))} || '|' || {q.epoch_ms('"timestamp"')} AS value
FROM {q.distinct_records('*', "topic IN ('pressure-topic', 'temperature-topic')")}
"""

SENSOR_MERGE_RECORDS_SQL = f"SELECT CAST(NULL AS VARCHAR) AS key, value FROM ({SENSOR_LINES_SQL})"

TAG_READINGS_SQL = f"""
SELECT "partition", "offset",
       'PRESSURE|' || {q.shown(q.decoded('value'))} || '|' || {q.epoch_ms('"timestamp"')} AS line
FROM {q.distinct_records('*', "topic = 'pressure-topic'")}
"""

TAG_READINGS_KEYED_SQL = f"""
SELECT topic, "partition", "offset",
       CASE topic WHEN 'pressure-topic' THEN 'pressure-key' ELSE 'temperature-key' END AS key,
       CASE topic WHEN 'pressure-topic' THEN 'PRESSURE' ELSE 'TEMPERATURE' END || '|'
       || {q.shown(q.decoded('value'))} || '|' || {q.epoch_ms('"timestamp"')} AS value
FROM {q.distinct_records('*', "topic IN ('pressure-topic', 'temperature-topic')")}
"""

MERGE_STREAMS_SQL = f"""
SELECT topic, "partition", "offset", {q.decoded('value')} AS value
FROM {q.distinct_records('*', "topic IN ('pressure-topic', 'temperature-topic')")}
"""

_DISTINCT_READINGS = "(SELECT DISTINCT ON (tick) * FROM sensor_readings)"

SENSOR_FAN_OUT_SQL = f"""
SELECT tick, 'pressure-topic' AS topic, 'pressure' AS key, CAST(pressure AS VARCHAR) AS value, ts AS "timestamp"
FROM {_DISTINCT_READINGS}
UNION ALL
SELECT tick, 'temperature-topic', 'temperature', CAST(temperature AS VARCHAR), ts FROM {_DISTINCT_READINGS}
"""

SENSOR_SENT_LINES_SQL = f"""
SELECT tick, 'Sent Pressure: ' || coalesce(CAST(pressure AS VARCHAR), 'null') || ' hPa | Sent Temperature: '
       || coalesce(CAST(temperature AS VARCHAR), 'null') || ' °C' AS line
FROM {_DISTINCT_READINGS}
"""

SENSOR_VALUE_VALIDATION_SQL = f"""
SELECT topic, "partition", "offset",
       CASE WHEN status = 'ok' THEN CAST(n AS INTEGER) END AS reading, status
FROM (SELECT *, CASE WHEN value IS NULL THEN 'null'
                     WHEN NOT regexp_full_match(txt, '-?[0-9]+') THEN 'not_integer'
                     WHEN n BETWEEN lo AND hi THEN 'ok' ELSE 'out_of_range' END AS status
      FROM (SELECT *, TRY_CAST(txt AS BIGINT) AS n,
                   CASE topic WHEN 'pressure-topic' THEN 900 ELSE 20 END AS lo,
                   CASE topic WHEN 'pressure-topic' THEN 1199 ELSE 34 END AS hi
            FROM (SELECT *, {q.decoded('value')} AS txt
                  FROM {q.distinct_records('*', "topic IN ('pressure-topic', 'temperature-topic')")})))
"""

READINGS_QUARANTINE_SQL = """
WITH t AS (SELECT tick, count(*) AS n_copies, min(ts) AS ts, max(pressure) AS pressure,
                  max(temperature) AS temperature FROM sensor_readings GROUP BY tick)
SELECT t.tick,
       CASE WHEN t.pressure IS NULL OR t.temperature IS NULL THEN 'missing'
            WHEN t.pressure NOT BETWEEN 900 AND 1199 OR t.temperature NOT BETWEEN 20 AND 34 THEN 'out_of_range'
            ELSE 'ok' END AS status,
       coalesce(t.ts < p.ts, false) AS late, t.n_copies
FROM t LEFT JOIN t AS p ON p.tick = t.tick - 1
"""

CO_FLAT_MAP_SQL = f"""
WITH r AS (SELECT topic, "partition", "offset", {q.epoch_ms('"timestamp"')} AS ms, {q.decoded('value')} AS v
           FROM {q.distinct_records('*', "topic IN ('pressure-topic', 'temperature-topic')")})
SELECT topic, "partition", "offset", 'PRESSURE|' || {q.shown('v')} || '|' || ms AS line
FROM r WHERE topic = 'pressure-topic'
UNION ALL
SELECT topic, "partition", "offset", 'TEMPERATURE|' || token || '|' || ms
FROM (SELECT *, unnest(regexp_split_to_array(trim(v, ' '), '[ \\t\\n\\x0B\\f\\r]+')) AS token
      FROM r WHERE topic = 'temperature-topic' AND v IS NOT NULL)
WHERE token <> ''
"""

TRACED_SENSOR_MERGE_SQL = f"""
WITH r AS (SELECT *,
                  {q.decoded("list_filter(coalesce(headers, []), lambda h: h.key = 'traceparent')[-1].value")} AS tp,
                  topic || '|' || CAST("partition" AS VARCHAR) || '|' || CAST("offset" AS VARCHAR) AS ident
           FROM {q.distinct_records('*', "topic IN ('pressure-topic', 'temperature-topic')")}),
     v AS (SELECT *, regexp_full_match(tp, '00-[0-9a-f]{{32}}-[0-9a-f]{{16}}-[0-9a-fA-F]{{2}}')
                     AND substr(tp, 4, 32) <> repeat('0', 32) AND substr(tp, 37, 16) <> repeat('0', 16) AS ok
           FROM r)
SELECT topic, "partition", "offset",
       CASE WHEN ok THEN substr(tp, 4, 32) ELSE md5('trace|receive|flink-group|' || ident) END AS receive_trace_id,
       CASE WHEN ok THEN substr(tp, 37, 16) END AS receive_parent_span_id,
       md5('trace|send|sensor-merge|' || ident) AS send_trace_id,
       CASE topic WHEN 'pressure-topic' THEN 'PRESSURE' ELSE 'TEMPERATURE' END || '|'
       || {q.shown(q.decoded('value'))} || '|' || {q.epoch_ms('"timestamp"')} AS value
FROM v
"""

SENSOR_PUBLISH_SQL = f"""
SELECT tick, topic, key, value, "timestamp",
       '00-' || md5('trace|send|sensor-publisher|' || topic || '|' || CAST(tick AS VARCHAR)) || '-'
       || substr(sha256('span|send|sensor-publisher|' || topic || '|' || CAST(tick AS VARCHAR)), 1, 16) || '-01'
           AS traceparent,
       line
FROM ({SENSOR_FAN_OUT_SQL}) JOIN ({SENSOR_SENT_LINES_SQL}) USING (tick)
"""
