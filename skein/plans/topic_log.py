"""Checks on a stored topic log and on consumer-group commits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skein.operators import topic_log as ops
from skein.operators.consumer_groups import processing_delay
from skein.plans import sql_text as q
from skein.plans.common import load, workspace
from skein.sources.tables import OFFSET_COMMITS, TOPIC_RECORDS
from skein.sources.topics import PRINTER_GROUP, records


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group and partition: position, end offset, lag and records still unread."""
    return ops.consumer_lag(load(spark, data_dir, TOPIC_RECORDS), load(spark, data_dir, OFFSET_COMMITS))


def resume_from_commits(spark: SparkSession, data_dir: str, group: str = PRINTER_GROUP) -> DataFrame:
    """The records ``group`` has still to read, each partition from its last committed offset."""
    return ops.resume_from_commits(load(spark, data_dir, TOPIC_RECORDS), load(spark, data_dir, OFFSET_COMMITS),
                                   group)


def commit_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits that move a group backwards, with how many offsets will be read again."""
    return ops.commit_regressions(load(spark, data_dir, OFFSET_COMMITS))


def partition_offset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition: records, offset and time ranges, null keys and values, stored copies."""
    return ops.partition_offset_summary(load(spark, data_dir, TOPIC_RECORDS))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of missing offsets inside each partition's stored range."""
    return ops.offset_gaps(load(spark, data_dir, TOPIC_RECORDS))


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records created earlier than some record before them in their partition."""
    return ops.late_records(load(spark, data_dir, TOPIC_RECORDS))


def producer_retries(spark: SparkSession, data_dir: str, window_us: int = 5_000_000) -> DataFrame:
    """Records sent again by a producer: same key and value at a later offset within ``window_us``."""
    return ops.producer_retries(load(spark, data_dir, TOPIC_RECORDS), window_us)


def hot_keys(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each topic's ``k`` busiest keys with their share of its records."""
    return ops.hot_keys(load(spark, data_dir, TOPIC_RECORDS), k)


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unevenly each topic's records spread over its partitions."""
    return ops.partition_skew(load(spark, data_dir, TOPIC_RECORDS))


def topic_minute_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and value bytes per topic per minute of create time."""
    return ops.minute_throughput(load(spark, data_dir, TOPIC_RECORDS))


def key_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and approximate distinct keys per topic per hour."""
    return ops.key_cardinality(load(spark, data_dir, TOPIC_RECORDS))


def commit_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each commit with its partition's end offset at commit time and the lag it left."""
    return ops.commit_lag_history(load(spark, data_dir, TOPIC_RECORDS), load(spark, data_dir, OFFSET_COMMITS))


def replayed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored records each backwards commit makes its group read again."""
    return ops.replayed_records(load(spark, data_dir, TOPIC_RECORDS), load(spark, data_dir, OFFSET_COMMITS))


def processing_delay_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long records wait until a consumer group has dealt with them, per group, topic and hour."""
    return processing_delay(load(spark, data_dir, TOPIC_RECORDS), load(spark, data_dir, OFFSET_COMMITS))


def header_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and header key: records carrying it, entries, and records repeating it."""
    return ops.header_inventory(load(spark, data_dir, TOPIC_RECORDS))


def payload_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: kinds of payload (null, empty, invalid UTF-8, multi-line, JSON-like) and sizes."""
    return ops.payload_profile(load(spark, data_dir, TOPIC_RECORDS))


def dedupe_topic_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a clean copy of the log, one row per record, partitioned by topic; return it read back."""
    clean = records(load(spark, data_dir, TOPIC_RECORDS))
    out = workspace(spark, "clean-topic-log")
    clean.write.mode("errorifexists").partitionBy("topic").parquet(out)
    back = spark.read.schema(clean.schema).parquet(out)  # else a topic named like a number is read as one
    return back.select("key", "value", "topic", "partition", "offset", "timestamp", "timestampType", "headers")


def latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log as a table of current values: the latest record of every key that is not deleted."""
    return ops.latest_by_key(load(spark, data_dir, TOPIC_RECORDS))


# Reference SQL (DuckDB, tables as views under their names).
_POSITIONS = """
SELECT group_id, topic, "partition", max_by(committed_offset, (commit_ts, committed_offset)) AS position,
       max(commit_ts) AS last_commit
FROM offset_commits GROUP BY ALL
"""

CONSUMER_LAG_SQL = f"""
WITH pos AS ({_POSITIONS}),
     recs AS {q.distinct_records('topic, "partition", "offset"')},
     ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM recs GROUP BY ALL)
SELECT p.group_id, p.topic, p."partition", p.position, e.end_offset, e.end_offset - p.position AS lag,
       (SELECT count(*) FROM recs r WHERE r.topic = p.topic AND r."partition" = p."partition"
                                      AND r."offset" >= p.position) AS remaining,
       p.last_commit
FROM pos p LEFT JOIN ends e USING (topic, "partition")
"""

RESUME_FROM_COMMITS_SQL = f"""
WITH pos AS ({_POSITIONS})
SELECT r.topic, r."partition", r."offset", {q.decoded('r.key')} AS key, {q.decoded('r.value')} AS value
FROM {q.distinct_records('*')} r JOIN pos p
  ON p.group_id = 'consumer-group' AND p.topic = r.topic AND p."partition" = r."partition"
WHERE r."offset" >= p.position
"""

COMMIT_REGRESSIONS_SQL = """
SELECT group_id, topic, "partition", commit_ts, committed_offset, previous_offset,
       previous_offset - committed_offset AS replayed
FROM (SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, "partition"
                                            ORDER BY commit_ts, committed_offset) AS previous_offset
      FROM (SELECT DISTINCT group_id, topic, "partition", commit_ts, committed_offset FROM offset_commits))
WHERE committed_offset < previous_offset
"""

PARTITION_OFFSET_SUMMARY_SQL = """
SELECT topic, "partition", count(*) AS n_records, min("offset") AS min_offset, max("offset") AS max_offset,
       min(ts) AS first_ts, max(ts) AS last_ts, sum(null_key) AS null_keys, sum(null_value) AS null_values,
       sum(copies - 1) AS n_repeated_rows
FROM (SELECT topic, "partition", "offset", count(*) AS copies, min("timestamp") AS ts,
             max(CASE WHEN key IS NULL THEN 1 ELSE 0 END) AS null_key,
             max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS null_value
      FROM topic_records GROUP BY ALL)
GROUP BY ALL
"""

OFFSET_GAPS_SQL = """
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev
      FROM (SELECT DISTINCT topic, "partition", "offset" FROM topic_records))
WHERE "offset" > prev + 1
"""

LATE_RECORDS_SQL = f"""
SELECT topic, "partition", "offset", "timestamp", high_ts, epoch_us(high_ts) - epoch_us("timestamp") AS lateness_us
FROM (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_ts
      FROM {q.distinct_records('topic, "partition", "offset", "timestamp"')})
WHERE "timestamp" < high_ts
"""

PRODUCER_RETRIES_SQL = f"""
WITH r AS {q.distinct_records('topic, "partition", "offset", key, value, epoch_us("timestamp") AS ts')}
SELECT a.topic, a."partition", a."offset", max(b."offset") AS original_offset
FROM r a JOIN r b
  ON a.topic = b.topic AND a."partition" = b."partition" AND a.key IS NOT DISTINCT FROM b.key
 AND a.value IS NOT DISTINCT FROM b.value AND b."offset" < a."offset" AND abs(a.ts - b.ts) <= 5000000
GROUP BY ALL
"""

HOT_KEYS_SQL = f"""
WITH c AS (SELECT topic, key, count(*) AS n_records FROM {q.distinct_records('topic, key')} GROUP BY ALL),
     t AS (SELECT topic, sum(n_records) AS total FROM c GROUP BY ALL)
SELECT topic, CAST(rank AS INTEGER) AS rank, {q.decoded('key')} AS key, n_records, n_records / total AS share
FROM (SELECT c.*, t.total, row_number() OVER (PARTITION BY c.topic ORDER BY n_records DESC, key ASC NULLS LAST)
             AS rank
      FROM c JOIN t USING (topic))
WHERE rank <= 10
"""

PARTITION_SKEW_SQL = f"""
SELECT topic, count(*) AS n_partitions, max(n) AS max_records, min(n) AS min_records,
       sum(n) / count(*) AS mean_records, max(n) / (sum(n) / count(*)) AS skew
FROM (SELECT topic, "partition", count(*) AS n FROM {q.distinct_records('topic, "partition"')} GROUP BY ALL)
GROUP BY ALL
"""

TOPIC_MINUTE_THROUGHPUT_SQL = f"""
SELECT topic, to_timestamp(CAST(epoch_us("timestamp") // 60000000 * 60 AS DOUBLE)) AS minute, count(*) AS n_records,
       coalesce(sum(octet_length(value)), 0) AS value_bytes
FROM {q.distinct_records('topic, "timestamp", value')} GROUP BY ALL
"""

DEDUPE_TOPIC_LOG_SQL = q.distinct_records(
    'key, value, topic, "partition", "offset", "timestamp", timestampType, headers')

HEADER_INVENTORY_SQL = f"""
WITH r AS {q.distinct_records('topic, "partition", "offset", headers')},
     e AS (SELECT topic, "partition", "offset", unnest(headers).key AS header_key FROM r),
     k AS (SELECT topic, header_key, count(*) AS records_with_key, sum(n) AS entries,
                  count(*) FILTER (WHERE n > 1) AS records_repeating_key
           FROM (SELECT topic, "partition", "offset", header_key, count(*) AS n FROM e GROUP BY ALL) GROUP BY ALL),
     t AS (SELECT topic, count(*) AS n_records FROM r GROUP BY ALL)
SELECT k.topic, header_key, records_with_key, entries, records_repeating_key, records_with_key / n_records AS share
FROM k JOIN t USING (topic)
"""

PAYLOAD_PROFILE_SQL = f"""
SELECT topic, count(*) AS n_records, count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE octet_length(value) = 0) AS empty_values,
       count(*) FILTER (WHERE value IS NOT NULL AND try(decode(value)) IS NULL) AS invalid_utf8,
       count(*) FILTER (WHERE regexp_matches(txt, '[^\x00-\x7F]')) AS non_ascii,
       count(*) FILTER (WHERE strpos(txt, chr(10)) > 0) AS multi_line,
       count(*) FILTER (WHERE starts_with(ltrim(txt, ' '), '{{')) AS json_like,
       min(octet_length(value)) AS min_bytes, max(octet_length(value)) AS max_bytes,
       avg(octet_length(value)) AS avg_bytes
FROM (SELECT *, {q.decoded('value')} AS txt FROM {q.distinct_records('topic, "partition", "offset", value')})
GROUP BY topic
"""

COMMIT_LAG_HISTORY_SQL = f"""
WITH r AS {q.distinct_records('topic, "partition", "offset", "timestamp"')},
     c AS (SELECT DISTINCT group_id, topic, "partition", commit_ts, committed_offset FROM offset_commits)
SELECT group_id, topic, "partition", commit_ts, committed_offset, end_offset, end_offset - committed_offset AS lag
FROM (SELECT c.*, (SELECT max(r."offset") + 1 FROM r WHERE r.topic = c.topic AND r."partition" = c."partition"
                                                         AND r."timestamp" <= c.commit_ts) AS end_offset
      FROM c)
"""

REPLAYED_RECORDS_SQL = f"""
WITH g AS ({COMMIT_REGRESSIONS_SQL})
SELECT g.group_id, r.topic, r."partition", g.commit_ts, r."offset", {q.decoded('r.key')} AS key
FROM {q.distinct_records('topic, "partition", "offset", key')} r
JOIN g ON g.topic = r.topic AND g."partition" = r."partition"
WHERE r."offset" >= g.committed_offset AND r."offset" < g.previous_offset
"""

LATEST_BY_KEY_SQL = f"""
SELECT topic, "partition", key, "offset", timestamp, value, n_records
FROM (SELECT *, row_number() OVER w AS rn, count(*) OVER (PARTITION BY topic, "partition", key) AS n_records
      FROM {q.distinct_records('*', 'key IS NOT NULL')}
      WINDOW w AS (PARTITION BY topic, "partition", key ORDER BY "offset" DESC))
WHERE rn = 1 AND value IS NOT NULL
"""

PROCESSING_DELAY_BY_GROUP_SQL = f"""
WITH g AS (SELECT DISTINCT group_id, topic, "partition" FROM offset_commits),
     d AS (SELECT g.group_id, r.topic, r.timestamp,
                  (SELECT min(commit_ts) FROM offset_commits c WHERE c.group_id = g.group_id AND c.topic = r.topic
                          AND c."partition" = r."partition" AND c.committed_offset > r."offset") AS done
           FROM {q.distinct_records('*')} r JOIN g ON g.topic = r.topic AND g."partition" = r."partition")
SELECT group_id, topic, date_trunc('hour', timestamp) AS hour, count(done) AS n_done, count_if(done IS NULL) AS n_pending,
       avg(epoch_us(done) - epoch_us(timestamp)) AS mean_delay_us, max(epoch_us(done) - epoch_us(timestamp)) AS max_delay_us
FROM d GROUP BY ALL
"""
