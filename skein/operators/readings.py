"""Questions about sensor readings in a topic log: pairs of sensors, hourly figures, silent times.

Every function takes the raw log (copies allowed). Questions about time order are answered inside time buckets, with
a carry from all earlier buckets, so no task orders the whole log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.functions.clock import HOUR_US, MINUTE_US, floor_utc
from skein.functions.codec import as_text
from skein.sources.topics import PRESSURE_TOPIC, SENSOR_TOPICS, TEMPERATURE_TOPIC, records

#: Values that a sensor can measure: hPa and degrees Celsius.
PLAUSIBLE = {PRESSURE_TOPIC: (900, 1199), TEMPERATURE_TOPIC: (20, 34)}
PAUSE_US = 10_000_000


def with_reading(recs: DataFrame) -> DataFrame:
    """Add ``reading``: the value as a number if it is written in ASCII digits only and plausible, else null."""
    text = as_text("value")
    number = F.when(text.rlike(r"^[0-9]+\z"), F.ltrim(text, F.lit("0")).try_cast("int"))
    plausible = [(F.col("topic") == topic) & number.between(low, high) for topic, (low, high) in PLAUSIBLE.items()]
    return recs.withColumn("reading", F.when(plausible[0] | plausible[1], number))


def _sensor() -> Column:
    return F.regexp_replace("topic", "-topic$", "").alias("sensor")


def hourly_stats(log: DataFrame) -> DataFrame:
    """Per sensor and UTC hour of the records' own time: readings, rejected records, lowest, highest and mean reading."""
    recs = with_reading(records(log, SENSOR_TOPICS, ["value", "timestamp"]))
    return recs.groupBy(_sensor(), floor_utc("timestamp", HOUR_US).alias("hour")).agg(
        F.count("reading").alias("n_readings"), F.count_if(F.col("reading").isNull()).alias("n_rejected"),
        F.min("reading").alias("min_value"), F.max("reading").alias("max_value"), F.avg("reading").alias("mean_value"))


def with_latest(rows: DataFrame, value: Column, keys: list[str], into: str, before: int = 0, bucket_us: int = MINUTE_US) -> DataFrame:
    """Add the largest ``value`` among rows of the same ``keys`` whose time ``t`` (microseconds) is at most ``t - before``.

    ``value`` is a struct that starts with ``t``, so the largest is the latest; null values are passed over. A window
    per time bucket finds it among the bucket's own rows. Where there is none, the latest of all earlier buckets
    counts, from a running maximum over one row per bucket: that table grows with the time covered, not with the rows.
    """
    rows = rows.withColumns({"_bucket": F.floor(F.col("t") / bucket_us), "_value": value})
    upto = Window.partitionBy(*keys, "_bucket").orderBy("t").rangeBetween(Window.unboundedPreceding, -before)
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = rows.groupBy(*keys, "_bucket").agg(F.max("_value").alias("_carry")).withColumn("_carry", F.max("_carry").over(earlier))
    found = rows.withColumn(into, F.max("_value").over(upto)).join(carry, [*keys, "_bucket"])
    return found.withColumn(into, F.coalesce(into, "_carry")).drop("_bucket", "_value", "_carry")


def pair_readings(log: DataFrame, bucket_us: int = MINUTE_US) -> DataFrame:
    """Every pressure reading with the temperature that was current at its time.

    Current is the latest temperature reading of any partition that is not later, however old; of those with the same
    time the one with the largest partition, then offset. Both columns are null if there is none.
    """
    found = with_reading(records(log, SENSOR_TOPICS, ["value", "timestamp"])).where("reading is not null") \
        .select("topic", "partition", "offset", "timestamp", "reading", F.unix_micros("timestamp").alias("t"), F.lit(0).alias("all"))
    temperature = F.when(F.col("topic") == TEMPERATURE_TOPIC, F.struct("t", "partition", "offset", "reading", "timestamp"))
    paired = with_latest(found, temperature, ["all"], "current", bucket_us=bucket_us)
    return paired.where(F.col("topic") == PRESSURE_TOPIC).select(
        "partition", "offset", "timestamp", F.col("reading").alias("pressure"),
        F.col("current.reading").alias("temperature"), F.col("current.timestamp").alias("temperature_ts"))


def outages(log: DataFrame, pause_us: int = PAUSE_US, bucket_us: int = MINUTE_US) -> DataFrame:
    """Times of more than ``pause_us`` between two readings of a sensor, and how many rejected records fell into them."""
    recs = with_reading(records(log, SENSOR_TOPICS, ["value", "timestamp"])).select(_sensor(), "reading", F.unix_micros("timestamp").alias("t"))
    reading = F.when(F.col("reading").isNotNull(), F.struct("t"))
    # A reading looks for the one before its own instant, a rejected record for the latest up to its instant.
    before = with_latest(recs, reading, ["sensor"], "last", 1, bucket_us).where("reading is not null")
    silent = before.where(F.col("t") - F.col("last.t") > pause_us).select("sensor", F.col("last.t").alias("since"), "t").distinct()
    rejected = with_latest(recs, reading, ["sensor"], "last", 0, bucket_us).where("reading is null") \
        .groupBy("sensor", F.col("last.t").alias("since")).agg(F.count("*").alias("n_rejected"))
    return silent.join(rejected, ["sensor", "since"], "left").select(
        "sensor", F.timestamp_micros("since").alias("silent_from"), F.timestamp_micros("t").alias("silent_to"),
        (F.col("t") - F.col("since")).alias("silent_us"), F.coalesce("n_rejected", F.lit(0)).alias("n_rejected"))
