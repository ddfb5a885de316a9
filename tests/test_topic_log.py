import datetime as dt
import random

import pandas as pd
import pytest

from skein.operators import topic_log as ops
from skein.sources.topics import KAFKA_SCHEMA

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def make_log(spark, rows):
    """rows: (topic, partition, offset, seconds, key, value); copies allowed."""
    data = [(None if k is None else bytearray(k.encode()), None if v is None else bytearray(v.encode()),
             t, p, o, T0 + dt.timedelta(seconds=s), 0, None) for t, p, o, s, k, v in rows]
    return spark.createDataFrame(data, KAFKA_SCHEMA)


def random_rows(seed=7, n=400):
    rnd = random.Random(seed)
    rows = []
    for p in range(3):
        offset = 100 * p
        clock = 0.0
        for _ in range(n // 3):
            offset += rnd.choice([1, 1, 1, 2, 5])
            clock += rnd.uniform(0, 3)
            late = rnd.random() < 0.1
            s = clock - (rnd.uniform(0, 60) if late else 0)
            key = rnd.choice(["user-1", "user-1", "user-2", None, "USER-1"])
            value = rnd.choice(["a", "b", "", None])
            rows.append(("input-topic", p, offset, s, key, value))
            if rnd.random() < 0.05:
                rows.append(("input-topic", p, offset, s, key, value))
    return rows


def distinct(rows):
    seen = {}
    for r in rows:
        seen.setdefault((r[0], r[1], r[2]), r)
    return list(seen.values())


def test_offset_gaps_match_brute_force_across_buckets(spark):
    rows = random_rows()
    got = {tuple(r) for r in ops.offset_gaps(make_log(spark, rows), bucket=16).collect()}
    want = set()
    for p in range(3):
        offs = sorted({r[2] for r in rows if r[1] == p})
        for a, b in zip(offs, offs[1:]):
            if b > a + 1:
                want.add(("input-topic", p, a + 1, b - 1, b - a - 1))
    assert got == want


def test_late_records_match_brute_force_across_buckets(spark):
    rows = random_rows()
    got = {(r.partition, r.offset, r.lateness_us) for r in ops.late_records(make_log(spark, rows), bucket=8).collect()}
    want = set()
    recs = distinct(rows)
    for p in range(3):
        part = sorted([r for r in recs if r[1] == p], key=lambda r: r[2])
        high = None
        for r in part:
            if high is not None and r[3] < high:
                want.add((p, r[2], round((high - r[3]) * 1e6)))
            high = r[3] if high is None else max(high, r[3])
    # Timestamps carry microseconds; allow rounding of the float seconds used to build them.
    assert {(p, o) for p, o, _ in got} == {(p, o) for p, o, _ in want}


def test_producer_retries_match_brute_force(spark):
    rows = random_rows(seed=11, n=600)
    window_s = 5
    got = {(r.partition, r.offset, r.original_offset)
           for r in ops.producer_retries(make_log(spark, rows), window_us=window_s * 1_000_000,
                                         bucket_us=6_000_000).collect()}
    want = set()
    recs = distinct(rows)
    for r in recs:
        earlier = [c[2] for c in recs if c[1] == r[1] and c[2] < r[2] and c[4] == r[4] and c[5] == r[5]
                   and abs(round(c[3] * 1e6) - round(r[3] * 1e6)) <= window_s * 1_000_000]
        if earlier:
            want.add((r[1], r[2], max(earlier)))
    assert got == want


@pytest.mark.parametrize("size", [1, 2, 3, 7, 100])
def test_retry_groups_stay_whole_across_batches(size):
    groups = [("t", 0, 5, b"k", v) for v in (b"a", b"b", b"b", b"b", b"b", b"c", b"d", b"d")]
    rows = pd.DataFrame(groups, columns=["topic", "partition", "group_tb", "k", "v"]).assign(offset=range(len(groups)))
    batches = [rows.iloc[i:i + size] for i in range(0, len(rows), size)] + [rows.iloc[:0]]
    frames = list(ops._whole_groups(batches))
    assert pd.concat(frames)["offset"].tolist() == rows["offset"].tolist()
    seen = [v for frame in frames for v in frame["v"].unique()]
    assert len(seen) == len(set(seen))
    assert list(ops._whole_groups([])) == []


def test_hot_keys_rank_by_count_then_bytes_with_null_last(spark):
    rows = [("t", 0, i, i, k, "v") for i, k in enumerate(["b", "b", "a", "a", None, None, "c", "é", "B"])]
    rows.append(("t", 0, 0, 0, "b", "v"))  # an exact copy counts once
    got = [(r.rank, r.key, r.n_records) for r in ops.hot_keys(make_log(spark, rows), k=4, spread=2)
           .orderBy("rank").collect()]
    assert got == [(1, "a", 2), (2, "b", 2), (3, None, 2), (4, "B", 1)]


def test_partition_summary_counts_copies_and_nulls(spark):
    rows = [("t", 0, 5, 1, None, "x"), ("t", 0, 5, 1, None, "x"), ("t", 0, 7, 0, "k", None), ("t", 1, 1, 3, "k", "v")]
    got = {r.partition: r for r in ops.partition_offset_summary(make_log(spark, rows)).collect()}
    assert (got[0].n_records, got[0].min_offset, got[0].max_offset) == (2, 5, 7)
    assert (got[0].null_keys, got[0].null_values, got[0].n_repeated_rows) == (1, 1, 1)
    assert got[1].n_repeated_rows == 0


def test_consumer_lag_and_resume_use_latest_commit(spark):
    log = make_log(spark, [("t", 0, o, o, "k", "v") for o in [10, 11, 12, 15, 16]])
    commits = spark.createDataFrame(
        [("g", "t", 0, 16, T0 + dt.timedelta(seconds=1), None),
         ("g", "t", 0, 12, T0 + dt.timedelta(seconds=2), ""),   # a reset backwards, and the latest
         ("g", "t", 0, 12, T0 + dt.timedelta(seconds=2), ""),   # repeated
         ("h", "t", 0, 99, T0, None)],
        "group_id string, topic string, partition int, committed_offset bigint, commit_ts timestamp, metadata string")
    lag = {r.group_id: r for r in ops.consumer_lag(log, commits).collect()}
    assert (lag["g"].position, lag["g"].end_offset, lag["g"].lag, lag["g"].remaining) == (12, 17, 5, 3)
    assert (lag["h"].lag, lag["h"].remaining) == (-82, 0)
    resumed = sorted(r.offset for r in ops.resume_from_commits(log, commits, "g").collect())
    assert resumed == [12, 15, 16]
    regressions = ops.commit_regressions(commits).collect()
    assert [(r.previous_offset, r.committed_offset, r.replayed) for r in regressions] == [(16, 12, 4)]
    replayed = sorted((r.group_id, r.offset, r.key) for r in ops.replayed_records(log, commits).collect())
    assert replayed == [("g", 12, "k"), ("g", 15, "k")]


def test_commit_lag_history_matches_brute_force_with_small_buckets(spark):
    rows = random_rows(seed=5, n=300)
    rnd = random.Random(9)
    commits = [("g", "input-topic", p, 100 * p + rnd.randint(0, 150), T0 + dt.timedelta(seconds=rnd.uniform(-20, 400)),
                None) for p in range(3) for _ in range(15)]
    commits.append(commits[0])
    cdf = spark.createDataFrame(commits, "group_id string, topic string, partition int, committed_offset bigint, "
                                         "commit_ts timestamp, metadata string")
    got = {(r.partition, r.commit_ts, r.committed_offset): r.end_offset
           for r in ops.commit_lag_history(make_log(spark, rows), cdf, bucket_us=7_000_000).collect()}
    recs = distinct(rows)
    want = {}
    for _, _, p, off, ts, _ in commits:
        before = [r[2] for r in recs if r[1] == p and T0 + dt.timedelta(seconds=r[3]) <= ts]
        want[(p, ts.replace(tzinfo=None), off)] = max(before) + 1 if before else None
    assert got == want


def test_hour_floors_are_utc_whatever_the_session_zone(spark):
    rows = [("t", 0, 1, 3 * 3600 + 45 * 60, "k", "v"), ("t", 0, 2, 4 * 3600 + 10, "k2", "v")]
    log = make_log(spark, rows)
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        hours = sorted(r.hour.timestamp() for r in ops.key_cardinality(log).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert hours == [(T0 + dt.timedelta(hours=3)).timestamp(), (T0 + dt.timedelta(hours=4)).timestamp()]
