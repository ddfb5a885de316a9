"""Reports on sensor readings, taken from the topic log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skein.operators import readings as ops
from skein.plans import sql_text as q
from skein.plans.common import load
from skein.sources.tables import TOPIC_RECORDS


def sensor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pressure reading with the temperature that was current when it was taken."""
    return ops.pair_readings(load(spark, data_dir, TOPIC_RECORDS))


def sensor_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and hour: readings, rejected records, lowest, highest and mean value."""
    return ops.hourly_stats(load(spark, data_dir, TOPIC_RECORDS))


def sensor_outages(spark: SparkSession, data_dir: str, pause_us: int = ops.PAUSE_US) -> DataFrame:
    """When each sensor sent no usable reading for longer than ``pause_us``, and how many unusable ones came meanwhile."""
    return ops.outages(load(spark, data_dir, TOPIC_RECORDS), pause_us)


# Reference SQL (DuckDB, tables as views under their names).
_CHECKED = f"""
SELECT topic, replace(topic, '-topic', '') AS sensor, "partition", "offset", timestamp,
       CASE WHEN regexp_full_match(txt, '[0-9]+') AND TRY_CAST(txt AS BIGINT) BETWEEN lo AND hi THEN CAST(txt AS INTEGER) END AS reading
FROM (SELECT *, {q.decoded('value')} AS txt, CASE topic WHEN 'pressure-topic' THEN 900 ELSE 20 END AS lo,
             CASE topic WHEN 'pressure-topic' THEN 1199 ELSE 34 END AS hi
      FROM {q.distinct_records('*', "topic IN ('pressure-topic', 'temperature-topic')")})
"""

SENSOR_HOURLY_STATS_SQL = f"""
SELECT sensor, date_trunc('hour', timestamp) AS hour, count(reading) AS n_readings, count_if(reading IS NULL) AS n_rejected,
       min(reading) AS min_value, max(reading) AS max_value, avg(reading) AS mean_value
FROM ({_CHECKED}) GROUP BY ALL
"""

SENSOR_PAIRS_SQL = f"""
WITH r AS ({_CHECKED}),
     t AS (SELECT timestamp, arg_max(reading, ("partition", "offset")) AS reading FROM r
           WHERE sensor = 'temperature' AND reading IS NOT NULL GROUP BY timestamp)
SELECT p."partition", p."offset", p.timestamp, p.reading AS pressure, t.reading AS temperature, t.timestamp AS temperature_ts
FROM (SELECT * FROM r WHERE sensor = 'pressure' AND reading IS NOT NULL) p ASOF LEFT JOIN t ON p.timestamp >= t.timestamp
"""

SENSOR_OUTAGES_SQL = f"""
WITH r AS ({_CHECKED}),
     g AS (SELECT sensor, lag(timestamp) OVER (PARTITION BY sensor ORDER BY timestamp) AS silent_from, timestamp AS silent_to
           FROM r WHERE reading IS NOT NULL)
SELECT sensor, silent_from, silent_to, epoch_us(silent_to) - epoch_us(silent_from) AS silent_us,
       (SELECT count(*) FROM r WHERE r.sensor = g.sensor AND reading IS NULL AND timestamp >= silent_from AND timestamp < silent_to) AS n_rejected
FROM g WHERE silent_to - silent_from > INTERVAL 10 SECOND
"""
