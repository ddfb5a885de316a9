"""Health checks on a topic log and its consumer-group commits.

Every function takes the raw log (copies allowed) and works on distinct
records. Per-partition ordering (gaps, late records) is computed in offset
buckets, so one busy partition is spread over many tasks instead of one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.functions.clock import HOUR_US, MINUTE_US, floor_utc
from skein.functions.codec import as_text
from skein.operators.sizing import broadcast_if_small
from skein.sources.topics import RECORD_ID, records

PARTITION_ID = ["topic", "partition"]
COMMIT_ID = ["group_id", "topic", "partition"]

# Offsets per bucket when a partition's offset order is split over tasks.
OFFSET_BUCKET = 1 << 20


def positions(commits: DataFrame, group: str | None = None) -> DataFrame:
    """Each group's position per partition: its latest commit by time, ties to the largest offset.

    Exact repeated commits count once (they cannot change a maximum). Commits
    that went backwards are honoured when they are the latest.
    """
    df = commits if group is None else commits.where(F.col("group_id") == group)
    latest = F.max(F.struct("commit_ts", "committed_offset"))
    return (df.groupBy(*COMMIT_ID).agg(latest.alias("c"))
            .select(*COMMIT_ID, F.col("c.committed_offset").alias("position"),
                    F.col("c.commit_ts").alias("last_commit")))


def since_cut(log: DataFrame, cuts: DataFrame, columns: list[str], bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Distinct records with the last of their partition's ``cuts`` at or before their offset, as ``cut``; null before the first.

    ``cuts`` has ``topic, partition, cut``. Records and cuts meet in offset buckets, and each bucket starts with the last cut of
    earlier ones, so no record is paired with a cut and a busy partition spreads over many tasks.
    """
    bucket_of = lambda offset: F.floor(F.col(offset) / F.lit(bucket))
    marks = cuts.select(*PARTITION_ID, F.col("cut").alias("offset"), "cut")
    per_bucket = log.select(*PARTITION_ID, "offset", F.lit(None).cast("bigint").alias("cut")).unionByName(marks) \
        .groupBy(*PARTITION_ID, bucket_of("offset").alias("bucket")).agg(F.max("cut").alias("cut"))
    earlier = Window.partitionBy(*PARTITION_ID).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(*PARTITION_ID, (F.col("bucket") * bucket).alias("offset"), F.max("cut").over(earlier).alias("cut"))
    rows = log.select(*RECORD_ID, *columns, F.lit(True).alias("stored")).unionByName(marks.unionByName(carried), allowMissingColumns=True)
    # Copies of a record are equal, so a maximum picks its fields.
    per_offset = rows.withColumn("bucket", bucket_of("offset")).repartition(*PARTITION_ID, "bucket") \
        .groupBy(*PARTITION_ID, "bucket", "offset").agg(*[F.max(c).alias(c) for c in ("cut", "stored", *columns)])
    until = Window.partitionBy(*PARTITION_ID, "bucket").orderBy("offset")
    return per_offset.withColumn("cut", F.max("cut").over(until)).where("stored").select(*RECORD_ID, *columns, "cut")


def consumer_lag(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Unread records per group and partition after the group's latest committed offset.

    Records are counted once between the positions of all groups; each group adds up the counts from its own position on.
    """
    pos = broadcast_if_small(positions(commits))
    cuts = pos.select(*PARTITION_ID, F.col("position").alias("cut")).distinct()
    counted = since_cut(log, cuts, []).groupBy(*PARTITION_ID, "cut").agg(F.count(F.lit(1)).alias("n"))
    onward = Window.partitionBy(*PARTITION_ID).orderBy(F.desc("cut"))
    unread = cuts.join(counted, [*PARTITION_ID, "cut"], "left") \
        .select(*PARTITION_ID, F.col("cut").alias("position"), F.sum("n").over(onward).alias("remaining"))
    ends = log.groupBy(*PARTITION_ID).agg((F.max("offset") + 1).alias("end_offset"))
    return (pos.join(ends, PARTITION_ID, "left").join(unread, [*PARTITION_ID, "position"], "left")
            .select(*COMMIT_ID, "position", "end_offset",
                    (F.col("end_offset") - F.col("position")).alias("lag"),
                    F.coalesce("remaining", F.lit(0)).alias("remaining"), "last_commit"))


def resume_from_commits(log: DataFrame, commits: DataFrame, group: str) -> DataFrame:
    """Records a group still has to read: each committed partition from its position on."""
    pos = broadcast_if_small(positions(commits, group).select(*PARTITION_ID, "position"))
    recs = records(log, columns=["key", "value"])
    return (recs.join(pos, PARTITION_ID).where(F.col("offset") >= F.col("position"))
            .select("topic", "partition", "offset", as_text("key").alias("key"),
                    as_text("value").alias("value")))


def commit_regressions(commits: DataFrame) -> DataFrame:
    """Commits that move a group's position backwards, with the offsets that will be replayed."""
    order = ["commit_ts", "committed_offset"]
    distinct = commits.select(*COMMIT_ID, *order).dropDuplicates()
    w = Window.partitionBy(*COMMIT_ID).orderBy(*order)
    return (distinct.withColumn("previous_offset", F.lag("committed_offset").over(w))
            .where(F.col("committed_offset") < F.col("previous_offset"))
            .select(*COMMIT_ID, *order, "previous_offset",
                    (F.col("previous_offset") - F.col("committed_offset")).alias("replayed")))


def partition_offset_summary(log: DataFrame) -> DataFrame:
    """Per partition: records, offset and time ranges, null keys and values, extra copies."""
    per_record = log.groupBy(*RECORD_ID).agg(
        F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("ts"),
        F.max(F.col("key").isNull().cast("int")).alias("null_key"),
        F.max(F.col("value").isNull().cast("int")).alias("null_value"))
    return per_record.groupBy(*PARTITION_ID).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.sum("null_key").cast("bigint").alias("null_keys"),
        F.sum("null_value").cast("bigint").alias("null_values"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("n_repeated_rows"))


def _bucketed_records(log: DataFrame, columns: list[str], bucket: int) -> DataFrame:
    """Distinct records with their offset bucket, hash-partitioned by (topic, partition, bucket).

    One exchange serves both the de-duplication (its keys include the
    partitioning columns) and the per-bucket windows that follow; a bucket
    bounds how many rows share a partitioning key, so a busy partition spreads.
    """
    cols = list(dict.fromkeys([*RECORD_ID, *columns]))
    return (log.select(*cols).withColumn("bucket", F.floor(F.col("offset") / F.lit(bucket)))
            .repartition(*PARTITION_ID, "bucket").distinct())


def offset_gaps(log: DataFrame, bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Every run of missing offsets inside each partition's stored range.

    Gaps inside an offset bucket come from a window over that bucket; gaps that
    straddle buckets come from the buckets' bounds, a table of one row per bucket.
    """
    offs = _bucketed_records(log, [], bucket)
    inner_w = Window.partitionBy(*PARTITION_ID, "bucket").orderBy("offset")
    inner = (offs.withColumn("prev", F.lag("offset").over(inner_w))
             .select(*PARTITION_ID, "prev", F.col("offset").alias("next")))
    # Bounds ignore copies, so they aggregate the raw log with map-side combining.
    bounds = (log.groupBy(*PARTITION_ID, F.floor(F.col("offset") / F.lit(bucket)).alias("bucket"))
              .agg(F.min("offset").alias("lo"), F.max("offset").alias("hi")))
    outer_w = Window.partitionBy(*PARTITION_ID).orderBy("bucket")
    outer = (bounds.withColumn("prev", F.lag("hi").over(outer_w))
             .select(*PARTITION_ID, "prev", F.col("lo").alias("next")))
    pairs = inner.unionByName(outer).where(F.col("next") > F.col("prev") + 1)
    return pairs.select(*PARTITION_ID, (F.col("prev") + 1).alias("gap_start"),
                        (F.col("next") - 1).alias("gap_end"),
                        (F.col("next") - F.col("prev") - 1).alias("missing"))


def late_records(log: DataFrame, bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Records created earlier than some record before them in the same partition.

    ``high_ts`` is the running maximum of earlier timestamps: within a bucket a
    window gives it, and a carry-in from all earlier buckets comes from a running
    maximum over the per-bucket maxima.
    """
    recs = _bucketed_records(log, ["timestamp"], bucket)
    before = Window.partitionBy(*PARTITION_ID, "bucket").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1)
    local = recs.withColumn("local_high", F.max("timestamp").over(before))
    # A maximum ignores copies, so it aggregates the raw log with map-side combining.
    per_bucket = (log.groupBy(*PARTITION_ID, F.floor(F.col("offset") / F.lit(bucket)).alias("bucket"))
                  .agg(F.max("timestamp").alias("bucket_high")))
    earlier = Window.partitionBy(*PARTITION_ID).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*PARTITION_ID, "bucket", F.max("bucket_high").over(earlier).alias("carry_high"))
    high = F.greatest("local_high", "carry_high")
    return (local.join(carry, [*PARTITION_ID, "bucket"], "left").withColumn("high_ts", high)
            .where(F.col("timestamp") < F.col("high_ts"))
            .select(*RECORD_ID, "timestamp", "high_ts",
                    (F.unix_micros("high_ts") - F.unix_micros("timestamp")).alias("lateness_us")))


RETRY_SCHEMA = "topic string, partition int, offset bigint, original_offset bigint"
_RETRY_GROUP = ["topic", "partition", "group_tb", "k", "v"]


def _whole_groups(batches):
    """Cut sorted batches anew so that each frame ends where a group ends; only the open group is carried over."""
    held, held_key = [], None
    for batch in batches:
        if batch.empty:
            continue
        key = tuple(batch[col].iloc[-1] for col in _RETRY_GROUP)
        in_last = np.ones(len(batch), dtype=bool)
        for col, value in zip(_RETRY_GROUP, key):
            in_last &= batch[col].to_numpy() == value
        start = int(in_last.argmax())
        if held and (start > 0 or key != held_key):
            yield pd.concat([*held, batch.iloc[:start]], ignore_index=True)
            held = []
        elif start > 0:
            yield batch.iloc[:start].reset_index(drop=True)
        held.append(batch.iloc[start:])
        held_key = key
    if held:
        yield pd.concat(held, ignore_index=True)


def _scan_retries(batches, window_us: int):
    """The retries of each frame of whole groups, so that a task holds little more than one group at a time."""
    for frame in _whole_groups(batches):
        yield from _scan_groups(frame, window_us)


def _scan_groups(pdf: pd.DataFrame, window_us: int):
    """Rows sorted by group then offset; find each query's latest earlier offset in range.

    Stored copies of a record sit next to each other after the sort and are
    dropped first. Every row of a group is a candidate; a query looks back one
    row at a time, vectorised over all still unresolved queries, until a
    candidate lies within ``window_us`` or its group ends.
    """
    same = np.ones(len(pdf) - 1, dtype=bool)
    for col in [*_RETRY_GROUP, "offset"]:
        values = pdf[col].to_numpy()
        same &= values[1:] == values[:-1]
    if same.any():
        pdf = pdf[np.concatenate([[True], ~same])].reset_index(drop=True)
    n = len(pdf)
    new_group = np.zeros(n, dtype=bool)
    new_group[0] = True
    for col in _RETRY_GROUP:
        values = pdf[col].to_numpy()
        new_group[1:] |= values[1:] != values[:-1]
    group_start = np.maximum.accumulate(np.where(new_group, np.arange(n), 0))
    offsets = pdf["offset"].to_numpy()
    ts = pdf["ts_us"].to_numpy()
    pending = np.flatnonzero(pdf["is_query"].to_numpy())
    found = np.full(n, -1, dtype=np.int64)
    step = 1
    while pending.size:
        back = pending - step
        pending = pending[back >= group_start[pending]]
        back = pending - step
        if not pending.size:
            break
        hit = np.abs(ts[back] - ts[pending]) <= window_us
        found[pending[hit]] = offsets[back[hit]]
        pending = pending[~hit]
        step += 1
    rows = np.flatnonzero(found >= 0)
    if rows.size:
        yield pd.DataFrame({
            "topic": pd.Series(pdf["topic"].to_numpy()[rows], dtype=object),
            "partition": pd.Series(pdf["partition"].to_numpy()[rows], dtype="int32"),
            "offset": pd.Series(offsets[rows], dtype="int64"),
            "original_offset": pd.Series(found[rows], dtype="int64"),
        })


def _digest(column: str):
    """SHA-256 of the bytes, with a trailing marker byte that tells null from empty."""
    return F.concat(F.coalesce(F.unhex(F.sha2(column, 256)), F.lit(b"").cast("binary")),
                    F.when(F.col(column).isNull(), F.lit(b"n")).otherwise(F.lit(b"v")).cast("binary"))


def producer_retries(log: DataFrame, window_us: int = 5_000_000, bucket_us: int | None = None) -> DataFrame:
    """Records a producer sent again: equal key and value bytes at a later offset, close in time.

    Keys and values are compared through SHA-256 digests taken while scanning,
    so no shuffle ever carries a payload. Only key/value pairs stored more than
    once in a partition can hold retries; their records are grouped by
    partition and time bucket (``bucket_us``, at least ``window_us``), and a
    record within ``window_us`` of its bucket's edge is also sent to the
    neighbouring bucket as a candidate, so every record meets all records it
    can match without any pairing of rows. Each task sorts its rows by group
    and offset, drops stored copies, and scans back from every record,
    vectorised, to its latest earlier match.
    """
    bucket_us = max(bucket_us or 4 * window_us, window_us)
    digests = log.select(*RECORD_ID, _digest("key").alias("k"), _digest("value").alias("v"),
                         F.unix_micros("timestamp").alias("ts_us"))
    pair = [*PARTITION_ID, "k", "v"]
    # Pairs stored at least twice (copies included, which only lets a few more through).
    repeated = digests.groupBy(*pair).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).drop("n")
    cand = digests.join(repeated, pair, "left_semi")
    tb = F.floor(F.col("ts_us") / F.lit(bucket_us))
    into_previous = F.col("ts_us") - tb * F.lit(bucket_us) < F.lit(window_us)
    into_next = (tb + 1) * F.lit(bucket_us) - F.col("ts_us") <= F.lit(window_us)
    shifts = F.filter(F.array(F.lit(0), F.when(into_previous, F.lit(-1)), F.when(into_next, F.lit(1))),
                      lambda x: x.isNotNull())
    spread = cand.select("topic", "partition", "offset", "ts_us", "k", "v", tb.alias("tb"),
                         F.explode(shifts).alias("shift"))
    grouped = spread.select("topic", "partition", "offset", "ts_us", "k", "v",
                            (F.col("tb") + F.col("shift")).alias("group_tb"),
                            (F.col("shift") == 0).alias("is_query"))
    ordered = grouped.repartition("topic", "partition", "group_tb").sortWithinPartitions(*_RETRY_GROUP, "offset")
    return ordered.mapInPandas(lambda it: _scan_retries(it, window_us), RETRY_SCHEMA)


def hot_keys(log: DataFrame, k: int = 10, spread: int = 64) -> DataFrame:
    """Top ``k`` keys by record count per topic, with their share of the topic's records.

    Distributed top-k: each key's count is ranked first within one of
    ``spread`` hash slices of its topic, keeping ``k`` per slice, and only those
    survivors are ranked per topic, so no task sorts all keys of a topic.
    """
    counts = records(log, columns=["key"]).groupBy("topic", "key").agg(F.count(F.lit(1)).alias("n_records"))
    order = [F.col("n_records").desc(), F.col("key").asc_nulls_last()]
    sliced = counts.withColumn("slice", F.pmod(F.xxhash64("key"), F.lit(spread)))
    w_slice = Window.partitionBy("topic", "slice").orderBy(*order)
    survivors = sliced.withColumn("r", F.row_number().over(w_slice)).where(F.col("r") <= k)
    w_topic = Window.partitionBy("topic").orderBy(*order)
    top = survivors.withColumn("rank", F.row_number().over(w_topic)).where(F.col("rank") <= k)
    totals = counts.groupBy("topic").agg(F.sum("n_records").alias("total"))
    return (top.join(totals, "topic")
            .select("topic", F.col("rank").cast("int").alias("rank"), as_text("key").alias("key"), "n_records",
                    (F.col("n_records") / F.col("total")).alias("share")))


def partition_skew(log: DataFrame) -> DataFrame:
    """How unevenly a topic's records spread over its partitions."""
    per_partition = records(log, columns=[]).groupBy(*PARTITION_ID).agg(F.count(F.lit(1)).alias("n"))
    return (per_partition.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_partitions"), F.max("n").alias("max_records"),
        F.min("n").alias("min_records"), (F.sum("n") / F.count(F.lit(1))).alias("mean_records"))
        .withColumn("skew", F.col("max_records") / F.col("mean_records")))


def minute_throughput(log: DataFrame) -> DataFrame:
    """Records and value bytes per topic per minute of create time."""
    # Only sizes travel to the de-duplication, never the values.
    recs = records(log.withColumn("bytes", F.length("value")), columns=["timestamp", "bytes"])
    return (recs.groupBy("topic", floor_utc("timestamp", MINUTE_US).alias("minute"))
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("value_bytes")))


def key_cardinality(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Records (exact) and distinct non-null keys (HyperLogLog++) per topic per hour."""
    recs = records(log, columns=["timestamp", "key"])
    return (recs.groupBy("topic", floor_utc("timestamp", HOUR_US).alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.approx_count_distinct("key", rsd).alias("n_keys_approx")))


def header_inventory(log: DataFrame) -> DataFrame:
    """Per topic and header key: how many records carry it, how often, and how many repeat it.

    Records are distinct; ``share`` is the fraction of the topic's records
    carrying the key. Null and empty header lists carry no key.
    """
    recs = records(log, columns=["headers"])
    per_record = (recs.select("topic", "partition", "offset", F.explode("headers.key").alias("header_key"))
                  .groupBy("topic", "partition", "offset", "header_key").agg(F.count(F.lit(1)).alias("n")))
    per_key = per_record.groupBy("topic", "header_key").agg(
        F.count(F.lit(1)).alias("records_with_key"), F.sum("n").alias("entries"),
        F.count_if(F.col("n") > 1).alias("records_repeating_key"))
    totals = recs.groupBy("topic").agg(F.count(F.lit(1)).alias("n_records"))
    return per_key.join(totals, "topic").select(
        "topic", "header_key", "records_with_key", "entries", "records_repeating_key",
        (F.col("records_with_key") / F.col("n_records")).alias("share"))


def payload_profile(log: DataFrame) -> DataFrame:
    """Per topic: value sizes and the kinds of payload a consumer must cope with.

    Counts null, empty, invalid UTF-8, non-ASCII and multi-line values, values
    that look like JSON objects, and the byte size range of non-null values.
    """
    text = as_text("value")
    flags = {
        "null_values": F.col("value").isNull(),
        "empty_values": F.length("value") == 0,
        "invalid_utf8": ~F.is_valid_utf8(F.col("value").cast("string")),
        "non_ascii": text.rlike("[^\\x00-\\x7F]"),
        "multi_line": F.instr(text, "\n") > 0,
        "json_like": F.ltrim(text).startswith("{"),
    }
    # Only sizes and flags travel to the de-duplication, never the values.
    recs = records(log.withColumns({"bytes": F.length("value"), **flags}), columns=["bytes", *flags])
    return recs.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_records"), *(F.count_if(name).alias(name) for name in flags),
        F.min("bytes").alias("min_bytes"), F.max("bytes").alias("max_bytes"), F.avg("bytes").alias("avg_bytes"))


# Create-time bucket of the as-of join between commits and records.
TIME_BUCKET_US = 60_000_000


def commit_lag_history(log: DataFrame, commits: DataFrame, bucket_us: int = TIME_BUCKET_US) -> DataFrame:
    """Each commit with its partition's end offset at commit time and the lag it left.

    ``end_offset`` is one past the largest offset among records created at or
    before ``commit_ts`` (null when there were none). An as-of join without
    pairing rows: commits and records are interleaved by time inside
    (partition, time bucket) and a running maximum of record offsets is read off
    at each commit; a carry from all earlier buckets comes from a running
    maximum over the small per-bucket table.
    """
    recs = records(log, columns=["timestamp"]).select(
        *PARTITION_ID, F.col("offset").alias("rec_offset"), F.unix_micros("timestamp").alias("t"),
        F.lit(None).cast("string").alias("group_id"), F.lit(None).cast("bigint").alias("committed_offset"),
        F.lit(0).alias("is_commit"))
    cmts = commits.select(*COMMIT_ID, "commit_ts", "committed_offset").dropDuplicates().select(
        *PARTITION_ID, F.lit(None).cast("bigint").alias("rec_offset"), F.unix_micros("commit_ts").alias("t"),
        "group_id", "committed_offset", F.lit(1).alias("is_commit"))
    both = recs.unionByName(cmts).withColumn("bucket", F.floor(F.col("t") / F.lit(bucket_us)))
    # Records at the commit's own instant count as created before it.
    upto = Window.partitionBy(*PARTITION_ID, "bucket").orderBy("t", "is_commit").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = both.withColumn("local_max", F.max("rec_offset").over(upto)).where(F.col("is_commit") == 1)
    # Carry: the largest offset in all buckets before a commit's bucket, from a running
    # maximum over one row per record bucket and one per commit bucket.
    record_buckets = recs.groupBy(*PARTITION_ID, F.floor(F.col("t") / F.lit(bucket_us)).alias("bucket")).agg(
        F.max("rec_offset").alias("bucket_max")).withColumn("kind", F.lit(1))
    commit_buckets = (cmts.select(*PARTITION_ID, F.floor(F.col("t") / F.lit(bucket_us)).alias("bucket")).distinct()
                      .withColumn("bucket_max", F.lit(None).cast("bigint")).withColumn("kind", F.lit(0)))
    preceding = Window.partitionBy(*PARTITION_ID).orderBy("bucket", "kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    carry = (record_buckets.unionByName(commit_buckets)
             .withColumn("before", F.max("bucket_max").over(preceding))
             .where(F.col("kind") == 0).select(*PARTITION_ID, "bucket", "before"))
    end = F.greatest("local_max", "before") + 1
    return (local.join(carry, [*PARTITION_ID, "bucket"], "left")
            .select("group_id", *PARTITION_ID, F.timestamp_micros("t").alias("commit_ts"), "committed_offset",
                    end.alias("end_offset"), (end - F.col("committed_offset")).alias("lag")))


REPLAY_BUCKET = 1 << 14


def replayed_records(log: DataFrame, commits: DataFrame) -> DataFrame:
    """For every commit that moves a group backwards, the stored records the group will read again.

    Those are the records of the partition with offsets from the new position up to (not including) the previous
    one. A regression meets only records of the offset buckets that it reaches into.
    """
    bucket_of = lambda offset: F.floor(offset / F.lit(REPLAY_BUCKET))
    reached = F.sequence(bucket_of(F.col("committed_offset")), bucket_of(F.col("previous_offset") - 1))
    regressions = broadcast_if_small(commit_regressions(commits).select(
        *COMMIT_ID, "commit_ts", "committed_offset", "previous_offset", F.explode(reached).alias("bucket")))
    recs = records(log, columns=["key"]).withColumn("bucket", bucket_of(F.col("offset")))
    return (recs.join(regressions, [*PARTITION_ID, "bucket"])
            .where((F.col("offset") >= F.col("committed_offset")) & (F.col("offset") < F.col("previous_offset")))
            .select("group_id", *PARTITION_ID, "commit_ts", "offset", as_text("key").alias("key")))


def latest_by_key(log: DataFrame) -> DataFrame:
    """Current values: per partition and key the record with the largest offset, unless that deletes the key (null value).

    Keys are exact bytes; records without a key are left out. Offsets are compared first, without values, so a key with very many
    records costs one number per task. Only the winners then fetch their value from the log.
    """
    keyed = log.where(F.col("key").isNotNull())
    winners = keyed.select(*RECORD_ID, "key").distinct().groupBy(*PARTITION_ID, "key").agg(
        F.max("offset").alias("offset"), F.count(F.lit(1)).alias("n_records"))
    values = keyed.where(F.col("value").isNotNull()).select(*RECORD_ID, "timestamp", "value")
    current = values.join(broadcast_if_small(winners), RECORD_ID).dropDuplicates(RECORD_ID)
    return current.select(*PARTITION_ID, "key", "offset", "timestamp", "value", "n_records")
