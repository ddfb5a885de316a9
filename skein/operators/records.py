"""Stateless record operators: tagging, fan-out, upper-casing, merging, console lines.

None of these shuffles or keeps state, so they run inside one whole-stage
codegen span per micro-batch and serve streams and tables alike.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.functions.codec import as_text
from skein.functions.text import consumed_line, sent_line, tag_line, upper_text
from skein.functions.util import col_of
from skein.sources.topics import OUTPUT_TOPIC, PRESSURE_TOPIC, TEMPERATURE_TOPIC

# Sensor topics and the labels and record keys of their tagged lines.
SENSOR_LABELS = {PRESSURE_TOPIC: "PRESSURE", TEMPERATURE_TOPIC: "TEMPERATURE"}
SENSOR_RECORD_KEYS = {PRESSURE_TOPIC: "pressure-key", TEMPERATURE_TOPIC: "temperature-key"}
SENSORS = ("pressure", "temperature")


def _by_topic(mapping: dict[str, str], topic: Column) -> Column:
    expr = None
    for name, out in mapping.items():
        expr = (F.when(topic == name, F.lit(out)) if expr is None
                else expr.when(topic == name, F.lit(out)))
    return expr


def tag(df: DataFrame, label, clock: Column, value="value", out: str = "line") -> DataFrame:
    """Add ``LABEL|value|clock``; the value is copied as is and other columns pass through."""
    return df.withColumn(out, tag_line(label, value, clock))


def tag_sensor_topics(df: DataFrame, clock: Column, value="value", out: str = "value") -> DataFrame:
    """Tag records of the sensor topics by their topic's label (``PRESSURE``/``TEMPERATURE``)."""
    return df.withColumn(out, tag_line(_by_topic(SENSOR_LABELS, F.col("topic")), value, clock))


def sensor_record_key(topic="topic") -> Column:
    """``pressure-key`` or ``temperature-key`` for a sensor topic."""
    return _by_topic(SENSOR_RECORD_KEYS, col_of(topic))


def fan_out(readings: DataFrame, sensors: Iterable[str] = SENSORS, ids: Iterable[str] = ("tick",),
            timestamp: str = "ts") -> DataFrame:
    """One record per sensor per reading: topic ``<sensor>-topic``, key the sensor, value as text.

    Null readings stay null values; nothing is range-checked. Works on streams.
    """
    sensors = list(sensors)
    ids = list(ids)
    long = readings.select(*ids, F.col(timestamp).alias("timestamp"),
                           *[F.col(s).cast("bigint").alias(s) for s in sensors]).unpivot(
        [*ids, "timestamp"], sensors, "key", "reading")
    return long.select(*ids, F.concat(F.col("key"), F.lit("-topic")).alias("topic"), "key",
                       F.col("reading").cast("string").alias("value"), "timestamp")


def uppercase(df: DataFrame, key="key", value="value", strict: bool = False,
              topic: str = OUTPUT_TOPIC) -> DataFrame:
    """Upper-case key and value (full Unicode mapping) and retarget rows to ``topic``.

    Nulls stay null; ``strict`` fails the query on a null key or value instead.
    """
    k, v = col_of(key), col_of(value)
    if strict:
        k = F.when(k.isNull(), F.raise_error(F.lit("null record key"))).otherwise(k)
        v = F.when(v.isNull(), F.raise_error(F.lit("null record value"))).otherwise(v)
    return df.withColumns({"topic": F.lit(topic), "key": upper_text(k), "value": upper_text(v)})


def merge(a: DataFrame, b: DataFrame) -> DataFrame:
    """Bag union of two inputs: duplicates stay, nothing is aligned or awaited."""
    return a.unionByName(b)


def co_flat_map(a: DataFrame, b: DataFrame, f: Callable[[DataFrame], DataFrame],
                g: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply one function per input, each giving zero or more rows of a shared shape, and merge.

    ``f`` and ``g`` are DataFrame transformations; use ``F.explode`` or
    ``F.inline`` inside them to emit several rows per input row, or a filter to
    emit none.
    """
    return merge(a.transform(f), b.transform(g))


def consumed_lines(df: DataFrame, value="value", form: str = "printer", out: str = "line") -> DataFrame:
    """Add the console line printed per consumed record."""
    return df.withColumn(out, consumed_line(value, form))


def sent_lines(readings: DataFrame, out: str = "line") -> DataFrame:
    """Add the ``Sent Pressure ... | Sent Temperature ...`` line of each reading."""
    return readings.withColumn(out, sent_line("pressure", "temperature"))


def decode(df: DataFrame, *columns: str) -> DataFrame:
    """Decode binary columns to text in place (invalid UTF-8 becomes U+FFFD)."""
    return df.withColumns({c: as_text(c) for c in columns})
