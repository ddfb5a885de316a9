import datetime as dt

import pytest
from pyspark.sql import functions as F

from skein.operators import records as ops
from skein.sources.topics import from_position, records, to_records

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def test_fan_out_one_record_per_sensor(spark):
    readings = spark.createDataFrame([(0, T0, 955, 28), (1, T0, None, -55), (2, T0, 2047, 0)],
                                     "tick bigint, ts timestamp, pressure int, temperature int")
    got = sorted((r.tick, r.topic, r.key, r.value) for r in ops.fan_out(readings).collect())
    assert got == [(0, "pressure-topic", "pressure", "955"), (0, "temperature-topic", "temperature", "28"),
                   (1, "pressure-topic", "pressure", None), (1, "temperature-topic", "temperature", "-55"),
                   (2, "pressure-topic", "pressure", "2047"), (2, "temperature-topic", "temperature", "0")]


def test_merge_keeps_duplicates_and_co_flat_map_emits_any_number(spark):
    a = spark.createDataFrame([("x",), ("x",)], "v string")
    b = spark.createDataFrame([("p q",), ("",), ("r",)], "v string")
    assert ops.merge(a, b).count() == 5
    out = ops.co_flat_map(a, b, lambda d: d, lambda d: d.select(F.explode(F.split("v", " ")).alias("v"))
                          .where(F.col("v") != ""))
    assert sorted(r.v for r in out.collect()) == ["p", "q", "r", "x", "x"]


def test_uppercase_keeps_nulls_or_fails_in_strict_mode(spark):
    df = spark.createDataFrame([("k", "straße"), (None, "v")], "key string, value string")
    got = ops.uppercase(df).collect()
    assert [(r.topic, r.key, r.value) for r in got] == [("output-topic", "K", "STRASSE"), ("output-topic", None, "V")]
    with pytest.raises(Exception):
        ops.uppercase(df, strict=True).collect()


def test_records_collapse_copies_and_start_positions(spark):
    log = spark.createDataFrame(
        [("t", 0, o, bytearray(b"v")) for o in [1, 2, 2, 3]] + [("t", 1, 1, None)],
        "topic string, partition int, offset bigint, value binary")
    recs = records(log, ["t"], ["value"])
    assert recs.count() == 4
    assert from_position(recs, "latest").count() == 0
    assert sorted((r.partition, r.offset) for r in from_position(recs, {0: 2}).collect()) == [(0, 2), (0, 3), (1, 1)]


def test_to_records_encodes_text_and_passes_bytes(spark):
    df = spark.createDataFrame([("é", bytearray(b"\xff"))], "t string, b binary")
    out = to_records(df, "out", "t", "b").collect()[0]
    assert (out.topic, bytes(out.key), bytes(out.value)) == ("out", "é".encode(), b"\xff")


def test_kafka_option_maps():
    import json

    from skein.sources.topics import kafka_options, kafka_sink_options

    opts = kafka_options(["pressure-topic", "temperature-topic"], group="flink-group")
    assert opts["subscribe"] == "pressure-topic,temperature-topic"
    assert opts["startingOffsets"] == "earliest" and opts["includeHeaders"] == "true"
    assert opts["kafka.group.id"] == "flink-group"
    per_partition = kafka_options(["input-topic"], start={("input-topic", 0): 42, ("input-topic", 3): 7})
    assert json.loads(per_partition["startingOffsets"]) == {"input-topic": {"0": 42, "3": 7}}
    assert kafka_sink_options(topic="output-topic") == {
        "kafka.bootstrap.servers": "localhost:9092", "kafka.acks": "all", "topic": "output-topic"}


def test_wall_clock_tags_read_the_executor_clock(spark):
    import time

    from skein.functions.clock import wall_clock

    before = int(time.time() * 1000)
    df = spark.createDataFrame([("955",), ("956",)], "value string")
    lines = [r.line for r in ops.tag(df, "PRESSURE", wall_clock()).collect()]
    after = int(time.time() * 1000)
    for line in lines:
        label, value, ms = line.split("|")
        assert label == "PRESSURE" and before <= int(ms) <= after
