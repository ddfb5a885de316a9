import datetime as dt

import pytest

from pyspark.sql import functions as F

from skein.operators import otlp
from skein.operators import traces as ops

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
SPAN_SCHEMA = ("trace_id string, span_id string, parent_span_id string, name string, kind string, "
               "service_name string, start_us bigint, end_us bigint, arrival_ts timestamp, "
               "attributes array<struct<key:string,value:string>>")


def span(trace, sid, parent, kind="CONSUMER", service="svc", start=0, arrive_s=0.0, name="input-topic process"):
    return (trace, sid, parent, name, kind, service, start, start + 10, T0 + dt.timedelta(seconds=arrive_s),
            [("messaging.system", "kafka")])


def test_fragments_split_only_after_more_than_idle(spark):
    rows = [span("a", "1", None, arrive_s=0), span("a", "2", "1", arrive_s=10),
            span("a", "3", "1", arrive_s=20.000001), span("a", "3", "1", arrive_s=20.000001),
            span("b", "9", None, arrive_s=5)]
    df = spark.createDataFrame(rows, SPAN_SCHEMA)
    got = sorted((r.trace_id, r.n_spans, r.span_ids) for r in ops.fragments(df).collect())
    assert got == [("a", 2, ["1", "2"]), ("a", 2, ["3", "3"]), ("b", 1, ["9"])]
    split = {r.trace_id: (r.n_fragments, r.max_gap_us) for r in ops.split_traces(df).collect()}
    assert split == {"a": (2, 10_000_001)}


def test_depth_follows_chains_and_flags_broken_and_loops(spark):
    rows = [span("t", "r", None), span("t", "a", "r"), span("t", "b", "a"), span("t", "c", "b"),
            span("t", "x", "missing"), span("t", "y", "x"),
            span("t", "l1", "l2"), span("t", "l2", "l1"), span("t", "z", "l1"),
            span("u", "r", ""), span("u", "a", "r")]
    got = {(r.trace_id, r.span_id): (r.depth, r.root_span_id, r.broken)
           for r in ops.depth(spark.createDataFrame(rows, SPAN_SCHEMA)).collect()}
    assert got[("t", "c")] == (3, "r", False)
    assert got[("t", "r")] == (0, "r", False)
    assert got[("t", "y")] == (1, "x", True)
    assert got[("t", "x")] == (0, "x", True)
    assert got[("t", "z")] == (None, None, True)
    assert got[("t", "l1")] == (None, None, True)
    assert got[("u", "a")] == (1, "r", False)


def test_summary_links_and_orphans(spark):
    rows = [span("t", "p", None, kind="PRODUCER", service="pub", start=100, arrive_s=1),
            span("t", "c", "p", service="sub", start=350, arrive_s=2),
            span("t", "c", "p", service="sub", start=350, arrive_s=9),
            span("t", "o", "gone", service=None, start=400, arrive_s=3)]
    df = spark.createDataFrame(rows, SPAN_SCHEMA)
    s = ops.summary(df).collect()[0]
    assert (s.n_spans, s.start_us, s.end_us, s.services, s.has_root, s.n_orphans) == (
        3, 100, 410, ["pub", "sub"], True, 1)
    assert s.last_arrival == (T0 + dt.timedelta(seconds=9)).replace(tzinfo=None)
    link = ops.links(df).collect()
    assert [(r.topic, r.producer_service, r.consumer_service, r.latency_us) for r in link] == [
        ("input-topic", "pub", "sub", 250)]
    assert [r.span_id for r in ops.orphans(df).collect()] == ["o"]
    first = ops.first_arrivals(df, count_copies=True).where(F.col("span_id") == "c").collect()[0]
    assert first.n_copies == 2 and first.arrival_ts == (T0 + dt.timedelta(seconds=2)).replace(tzinfo=None)


@pytest.mark.parametrize("buckets,max_spans", [(4, 1000), (None, 3)])
def test_batches_round_trip_every_span(spark, buckets, max_spans):
    rows = [span("t", str(i), None if i % 3 == 0 else "", kind="PRODUCER" if i % 2 else "CONSUMER",
                 service=None if i % 5 == 0 else f"s{i % 2}", start=1_772_409_600_000_000 + i, arrive_s=i * 700)
            for i in range(40)]
    rows.append(rows[3])
    df = spark.createDataFrame(rows, SPAN_SCHEMA)
    batches = otlp.batch_spans(df, "1 hour", buckets, max_spans=max_spans)
    if buckets is None:
        per_window = batches.groupBy("service_name", "window_start").agg(F.sum("n_spans").alias("n"),
                                                                           F.count("bucket").alias("b"))
        assert all(r.b >= 1 and r.n <= 3 * r.b * 3 for r in per_window.collect())
    docs = batches.select("body")
    back = otlp.spans_of(otlp.parse_batches(docs), []).withColumn("kind", otlp.kind_name(F.col("kind")))
    cols = ["trace_id", "span_id", "parent_span_id", "name", "kind", "service_name", "start_us", "end_us"]
    want = df.withColumn("parent_span_id", ops.parent_of()).select(*cols)
    assert sorted(back.select(*cols).collect()) == sorted(want.collect())


def test_unparsable_batches_are_returned_not_lost(spark):
    # Batch bodies made up for the test, including broken ones.
    bodies = [(1, '{"resourceSpans":[]}'), (2, ""), (3, '{"resourceSpans":[{"scopeSpans":[{"spans":[{"traceId"'),
              (4, "not json"), (5, '{"resourceSpans":[{"resource":{"attributes":[{"key":"service.name","value":'
                                   '{"stringValue":"svc"}}]},"scopeSpans":[{"spans":[{"traceId":"t","spanId":"s",'
                                   '"parentSpanId":"","name":"n","kind":5,"startTimeUnixNano":"1772409600123456789",'
                                   '"endTimeUnixNano":"1772409600123457999"}]}]}]}')]
    df = spark.createDataFrame(bodies, "batch_id bigint, body string")
    parsed = otlp.parse_batches(df)
    assert sorted(r.batch_id for r in otlp.unparsed(parsed, ["batch_id"]).collect()) == [2, 3, 4]
    rows = otlp.spans_of(parsed, ["batch_id"]).collect()
    assert [(r.batch_id, r.parent_span_id, r.kind, r.service_name, r.start_us, r.end_us) for r in rows] == [
        (5, None, 5, "svc", 1772409600123456, 1772409600123457)]


def test_bucketed_fragments_equal_session_windows_across_many_buckets(spark):
    import random
    rnd = random.Random(3)
    rows = []
    for t in range(6):
        clock = 0.0
        for i in range(60):
            clock += rnd.choice([0, 0.5, 3, 9.9, 10, 10.000001, 10.5, 40])
            rows.append(span(f"t{t}", f"s{i}", None, arrive_s=clock))
    rows.extend(rows[:5])
    df = spark.createDataFrame(rows, SPAN_SCHEMA)
    want = sorted(tuple(r) for r in ops.fragments(df).collect())
    for bucket_us in (7_000_000, 25_000_000, 3_600_000_000):
        got = sorted(tuple(r) for r in ops.bucketed_fragments(df, bucket_us=bucket_us).collect())
        assert got == want
        split = {r.trace_id: (r.n_fragments, r.max_gap_us) for r in ops.split_traces(df, bucket_us=bucket_us)
                 .collect()}
        expected = {}
        for trace in {r[0] for r in rows}:
            times = sorted(round(r[8].timestamp() * 1e6) for r in rows if r[0] == trace)
            gaps = [b - a for a, b in zip(times, times[1:])]
            n = 1 + sum(g > 10_000_000 for g in gaps)
            if n >= 2:
                expected[trace] = (n, max(gaps))
        assert split == expected


def test_depth_reference_sql_agrees_on_loops_and_broken_chains(spark, tmp_path):
    from skein.plans.spans import SPAN_DEPTH_SQL
    from tests.reference import bag, sql_rows

    rows = [span("t", "r", None), span("t", "a", "r"), span("t", "b", "a"), span("t", "x", "missing"),
            span("t", "y", "x"), span("t", "l1", "l2"), span("t", "l2", "l1"), span("t", "z", "l1"),
            span("t", "self", "self"), span("u", "r", ""), span("u", "a", "r")]
    df = spark.createDataFrame(rows, SPAN_SCHEMA)
    df.coalesce(1).write.parquet(str(tmp_path / "tmp"))
    part = next(p for p in (tmp_path / "tmp").iterdir() if p.name.endswith(".parquet"))
    part.rename(tmp_path / "span_records.parquet")
    for name in ["topic_records", "offset_commits", "otlp_batches", "sensor_readings"]:
        spark.createDataFrame([], "x int").coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = bag(ops.depth(df).collect())
    assert got == bag(sql_rows(str(tmp_path), SPAN_DEPTH_SQL))
    assert dict(((r[0], r[1]), r[2:]) for r in ops.depth(df).collect())[("t", "self")] == (None, None, True)


def test_critical_path_walks_to_the_top_and_flags_breaks(spark, tmp_path):
    from skein.plans.spans import TRACE_CRITICAL_PATH_SQL
    from tests.reference import bag, sql_rows

    chain = [span("deep", f"c{i}", None if i == 0 else f"c{i - 1}", start=i, arrive_s=i) for i in range(9)]
    rows = chain + [
        span("deep", "side", "c0", start=3), span("b", "x", "missing", start=5), span("b", "y", "x", start=7),
        span("l", "l1", "l2", start=1), span("l", "l2", "l1", start=2), span("l", "z", "l1", start=50),
        span("t", "tie2", None, start=0), span("t", "tie1", None, start=0)]
    df = spark.createDataFrame(rows, SPAN_SCHEMA)
    got = {r.trace_id: (r.path, r.hops, r.root_span_id, r.last_span_id, r.duration_us, r.broken)
           for r in ops.critical_path(df).collect()}
    assert got["deep"] == ([f"c{i}" for i in range(9)], 8, "c0", "c8", 18, False)
    assert got["b"] == (["x", "y"], 1, "x", "y", 12, True)
    assert got["l"][3] == "z" and got["l"][5] is True
    assert got["t"] == (["tie1"], 0, "tie1", "tie1", 10, False)
    df.coalesce(1).write.parquet(str(tmp_path / "tmp"))
    part = next(p for p in (tmp_path / "tmp").iterdir() if p.name.endswith(".parquet"))
    part.rename(tmp_path / "span_records.parquet")
    for name in ["topic_records", "offset_commits", "otlp_batches", "sensor_readings"]:
        spark.createDataFrame([], "x int").coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert bag(ops.critical_path(df).collect()) == bag(sql_rows(str(tmp_path), TRACE_CRITICAL_PATH_SQL))
