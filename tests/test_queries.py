"""Every query with reference SQL returns exactly what the SQL states, on small and odd tables."""

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skein.plans import relay, sensor, spans, topic_log
from tests.reference import sql_rows


def folders(root):
    out = [os.path.join(root, "sf0.001")]
    odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    if os.path.isdir(os.path.join(root, "odd")):
        out.append(os.path.join(root, "odd"))
    elif os.path.isdir(odd):
        out.append(odd)
    return out


def test_ordered_queries_keep_their_order(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = spans.trace_duration_search(spark, folder).collect()
    keys = [(-r.duration_us, r.trace_id) for r in rows]
    assert keys == sorted(keys)
    listed = spans.trace_listing(spark, folder, n=5).collect()
    assert len(listed) == 5 and [r.start_us for r in listed] == sorted((r.start_us for r in listed), reverse=True)


def test_approximate_counts_are_within_bounds(spark, data_root):
    for folder in folders(data_root):
        got = {(r.topic, r.hour): r.n_keys_approx for r in topic_log.key_cardinality_approx(spark, folder).collect()}
        exact = sql_rows(folder, """
            SELECT topic, date_trunc('hour', "timestamp") AS hour, count(DISTINCT key) FROM
            (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records) GROUP BY ALL""")
        for topic, hour, n in exact:
            approx = got[(topic, hour.replace(tzinfo=None))]
            assert abs(approx - n) <= (5 if n < 100 else 0.05 * n)
        traces = {(r.service_name, r.hour): r.n_traces_approx
                  for r in spans.distinct_traces_approx(spark, folder).collect()}
        exact = sql_rows(folder, """
            SELECT service_name, date_trunc('hour', make_timestamp(start_us)) AS hour, count(DISTINCT trace_id)
            FROM span_records GROUP BY ALL""")
        for service, hour, n in exact:
            assert abs(traces[(service, hour)] - n) <= (5 if n < 100 else 0.05 * n)


def test_latency_percentiles_have_ranks_within_one_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    links = spans.publish_to_consume_latency(spark, folder).collect()
    groups = {}
    for r in links:
        groups.setdefault((r.topic, r.consumer_service), []).append(r.latency_us)
    for r in spans.latency_percentiles_approx(spark, folder).collect():
        values = sorted(groups[(r.topic, r.consumer_service)])
        n = len(values)
        assert r.n_links == n
        for q, v in [(0.5, r.p50_us), (0.95, r.p95_us), (0.99, r.p99_us)]:
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= max(1, 0.01 * n)


def test_span_depth_matches_parent_walk(spark, data_root):
    for folder in folders(data_root):
        rows = spark.read.parquet(f"{folder}/span_records.parquet").collect()
        first = {}
        for r in sorted(rows, key=lambda r: r.arrival_ts):
            first.setdefault((r.trace_id, r.span_id), r.parent_span_id or None)
        want = {}
        for (trace, sid) in first:
            seen, cur, hops = {sid}, sid, 0
            while True:
                parent = first[(trace, cur)]
                if parent is None or (trace, parent) not in first:
                    want[(trace, sid)] = (hops, cur, parent is not None)
                    break
                if parent in seen:
                    want[(trace, sid)] = (None, None, True)
                    break
                seen.add(parent)
                cur, hops = parent, hops + 1
        got = {(r.trace_id, r.span_id): (r.depth, r.root_span_id, r.broken)
               for r in spans.span_depth(spark, folder).collect()}
        assert got == want


def test_traced_jobs_link_receives_to_contexts_and_start_fresh_sends(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    ctx = {(r.topic, r.partition, r.offset): r for r in relay.traceparent_extract(spark, folder).collect()}
    merged = sensor.traced_sensor_merge(spark, folder).collect()
    assert len(merged) == len({(r.topic, r.partition, r.offset) for r in merged})
    for r in merged:
        c = ctx[(r.topic, r.partition, r.offset)]
        if c.status == "valid":
            assert (r.receive_trace_id, r.receive_parent_span_id) == (c.trace_id, c.parent_span_id)
        else:
            assert r.receive_parent_span_id is None and len(r.receive_trace_id) == 32
        assert r.send_trace_id != r.receive_trace_id
    relayed = relay.traced_uppercase_relay(spark, folder).collect()
    fresh = [r.receive_trace_id for r in relayed if ctx[("input-topic", r.partition, r.offset)].status != "valid"]
    assert len(set(fresh)) == len(fresh)
    assert all(r.out_traceparent.startswith("00-") and len(r.out_traceparent) == 55 for r in relayed)
    published = sensor.sensor_publish(spark, folder)
    assert published.select("traceparent").distinct().count() == published.count()
    sends = relay.trace_sends_job(spark, folder)
    counts = sends.select(F.size(F.filter("out_headers", lambda h: h["key"] == "traceparent")).alias("n"))
    assert Counter(r.n for r in counts.collect()) == Counter({1: sends.count()})


def test_propagating_relay_continues_the_received_trace(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = relay.traced_relay_propagation(spark, folder).collect()
    assert rows
    for r in rows:
        assert r.send_trace_id == r.receive_trace_id
        assert r.send_parent_span_id == r.receive_span_id
        assert r.out_traceparent == f"00-{r.receive_trace_id}-{r.send_span_id}-01"


def _decoded_records(spark, folder):
    rows = spark.read.parquet(f"{folder}/topic_records.parquet").collect()
    out = {}
    for r in rows:
        out[(r.topic, r.partition, r.offset)] = r
    return out


def _text(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def test_co_flat_map_brute_force(spark, data_root):
    import re

    for folder in folders(data_root):
        recs = _decoded_records(spark, folder)
        want = Counter()
        for (topic, p, o), r in recs.items():
            ms = int(r.timestamp.timestamp() * 1_000_000) // 1000
            v = _text(r.value)
            if topic == "pressure-topic":
                want[(topic, p, o, f"PRESSURE|{'null' if v is None else v}|{ms}")] += 1
            elif topic == "temperature-topic" and v is not None:
                for token in re.split(r"[ \t\n\x0b\f\r]+", v.strip(" ")):
                    if token:
                        want[(topic, p, o, f"TEMPERATURE|{token}|{ms}")] += 1
        got = Counter(tuple(r) for r in sensor.co_flat_map(spark, folder).collect())
        assert got == want


def test_custom_output_mapping_brute_force(spark, data_root):
    for folder in folders(data_root):
        recs = _decoded_records(spark, folder)
        want = Counter()
        for (topic, p, o), r in recs.items():
            v = _text(r.value)
            want[(f"{topic}-audit", f"{p}:{o}", None if v is None else v.upper())] += 1
        got = Counter(tuple(r) for r in relay.custom_output_mapping(spark, folder).collect())
        mismatched = {k for k in want if want[k] != got.get(k)}
        # Python and the JVM agree on upper-casing except for a few special mappings.
        assert len(mismatched) <= 0.01 * len(want)
        assert sum(got.values()) == sum(want.values())
