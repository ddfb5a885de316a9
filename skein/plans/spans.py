"""Span pipeline and trace queries: ingest span batches, forward them, assemble and query traces.

Span batches arrive as OTLP/JSON documents. Ingest parses them with a fixed
schema and keeps the batches that fail to parse; the trace store keeps each
span once (earliest arrival) and groups a trace's spans into fragments closed
by 10 seconds without a new arrival. Forwarding turns span rows back into batch
documents, losing and sampling nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators import otlp
from skein.operators import traces as ops
from skein.plans.common import load, spread, workspace, write_table
from skein.sources.tables import OTLP_BATCHES, SPAN_RECORDS

# Default arrival window of a forwarded batch and the span count a batch aims at.
BATCH_WINDOW = "1 hour"
BATCH_SPANS = 1000


def ingest(batches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Span rows of every parsable batch, and the ids of the batches that did not parse.

    Parsing is the expensive, map-side part, so a scan that yields fewer
    partitions than the cluster has cores is spread round-robin first.
    """
    parsed = otlp.parse_batches(spread(batches))
    spans = otlp.spans_of(parsed, ["batch_id", "received_ts"]).withColumnRenamed("received_ts", "arrival_ts")
    return spans, otlp.unparsed(parsed, ["batch_id", "received_ts", "body"])


SPAN_INGEST_COLUMNS = ["batch_id", "trace_id", "span_id", "parent_span_id", "name", "kind", "service_name",
                       "start_us", "end_us", "arrival_ts"]


def span_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every batch into span rows; unparsed batches go to a quarantine table."""
    spans, bad = ingest(load(spark, data_dir, OTLP_BATCHES))
    write_table(bad, f"{workspace(spark, 'span-ingest')}/unparsed")
    return spans.select(*SPAN_INGEST_COLUMNS)


def trace_store_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse batches, store each span once, and write trace fragments; return the fragments."""
    spans, bad = ingest(load(spark, data_dir, OTLP_BATCHES))
    ws = workspace(spark, "trace-store")
    write_table(bad, f"{ws}/unparsed")
    stored = ops.first_arrivals(spans.drop("batch_id"))
    write_table(stored, f"{ws}/spans")
    frags = ops.bucketed_fragments(spark.read.parquet(f"{ws}/spans"), with_ids=False)
    write_table(frags, f"{ws}/fragments")
    return spark.read.parquet(f"{ws}/fragments").select("trace_id", "opened", "closed", "n_spans")


def forward(spans: DataFrame, location: str, window: str = BATCH_WINDOW, max_spans: int = BATCH_SPANS) -> None:
    """Write span rows as batch documents, one JSON document per line."""
    otlp.batch_spans(spans, window, max_spans=max_spans).select("body").write.mode("errorifexists").text(location)


def read_forwarded(spark: SparkSession, location: str) -> DataFrame:
    """Parse forwarded batch documents back into span rows (kind as a name)."""
    lines = spark.read.text(location).withColumnRenamed("value", "body")
    rows = otlp.spans_of(otlp.parse_batches(lines), [])
    return rows.withColumn("kind", otlp.kind_name(F.col("kind")))


def span_batches(spark: SparkSession, data_dir: str, window: str = BATCH_WINDOW,
                 max_spans: int = BATCH_SPANS) -> DataFrame:
    """Batch spans per service and arrival window, then parse the batches back."""
    out = f"{workspace(spark, 'span-batches')}/batches"
    forward(load(spark, data_dir, SPAN_RECORDS), out, window, max_spans)
    return read_forwarded(spark, out).select("trace_id", "span_id", "parent_span_id", "name", "kind",
                                             "service_name", "start_us", "end_us")


def span_forwarding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward every stored span as batch documents grouped by service; parse them back."""
    out = f"{workspace(spark, 'span-forwarding')}/batches"
    forward(load(spark, data_dir, SPAN_RECORDS), out)
    return read_forwarded(spark, out).select("trace_id", "span_id", "parent_span_id", "service_name", "kind",
                                             "start_us")


def span_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep one row per span, its first arrival, with the count of stored copies; write the table."""
    firsts = ops.first_arrivals(load(spark, data_dir, SPAN_RECORDS), count_copies=True)
    out = f"{workspace(spark, 'span-dedupe')}/spans"
    write_table(firsts, out)
    return spark.read.parquet(out).select("trace_id", "span_id", "parent_span_id", "service_name", "start_us",
                                          "arrival_ts", "n_copies")


def trace_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace fragments over all span rows: a gap of more than 10 s of arrival time starts a new one."""
    return ops.bucketed_fragments(load(spark, data_dir, SPAN_RECORDS))


def split_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traces the 10-second idle period splits into several fragments, with the longest arrival gap."""
    return ops.split_traces(load(spark, data_dir, SPAN_RECORDS))


def trace_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per trace: spans, time range, services, root presence, orphans and arrival range."""
    return ops.summary(load(spark, data_dir, SPAN_RECORDS))


def trace_lookup(spark: SparkSession, data_dir: str, trace_id: str | None = None) -> DataFrame:
    """Spans of one trace in viewer order; without an id, the trace with the smallest id."""
    spans = load(spark, data_dir, SPAN_RECORDS)
    if trace_id is None:
        return ops.lookup(spans, spans.agg(F.min("trace_id").alias("trace_id")))
    return ops.lookup(spans, trace_id)


def trace_listing(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most recently started traces with root service, span count and duration."""
    return ops.listing(load(spark, data_dir, SPAN_RECORDS), n)


def trace_search_by_service(spark: SparkSession, data_dir: str, service: str | None = None,
                            from_us: int | None = None, to_us: int | None = None) -> DataFrame:
    """Traces where ``service`` emitted a span starting in ``[from_us, to_us)``.

    Unset parameters default to the first service name in sort order and the
    six hours from the earliest span start.
    """
    spans = load(spark, data_dir, SPAN_RECORDS)
    if service is None or from_us is None:
        first = spans.agg(F.min("service_name").alias("s"), F.min("start_us").alias("t")).first()
        if first["t"] is None:
            return ops.search_by_service(spans, "", 0, 0)
        service = service if service is not None else first["s"]
        from_us = from_us if from_us is not None else first["t"]
    to_us = to_us if to_us is not None else from_us + 6 * 3600 * 1_000_000
    return ops.search_by_service(spans, service, from_us, to_us)


def trace_duration_search(spark: SparkSession, data_dir: str, min_duration_us: int = 1_000_000) -> DataFrame:
    """Traces lasting at least ``min_duration_us``, longest first."""
    return ops.duration_search(load(spark, data_dir, SPAN_RECORDS), min_duration_us)


def orphan_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans whose parent is missing from their trace, such as receives whose send was never stored."""
    return ops.orphans(load(spark, data_dir, SPAN_RECORDS)).select(
        "trace_id", "span_id", "parent_span_id", "service_name", "name")


def span_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each span's depth and root along its parent links; broken chains and loops are flagged."""
    return ops.depth(load(spark, data_dir, SPAN_RECORDS))


def publish_to_consume_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per receive span, how long after its parent send it started."""
    return ops.links(load(spark, data_dir, SPAN_RECORDS))


def service_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send-to-receive links counted per producer service, consumer service and topic."""
    return ops.service_links(load(spark, data_dir, SPAN_RECORDS))


def latency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p95 and p99 of send-to-receive latency per topic and consumer."""
    return ops.latency_percentiles(load(spark, data_dir, SPAN_RECORDS))


def trace_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trace, the chain from its top span to the span that ends last, with hops and duration."""
    return ops.critical_path(load(spark, data_dir, SPAN_RECORDS))


def trace_hop_latencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hop of each trace's critical path, how long after its parent the span started."""
    spans = load(spark, data_dir, SPAN_RECORDS)
    return ops.hop_latencies(ops.critical_path(spans), spans)


def span_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service: stored rows, distinct spans, repeats, clock faults, roots and orphans."""
    return ops.span_quality(load(spark, data_dir, SPAN_RECORDS))


def distinct_traces_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct traces and exact span rows per service per hour of span start."""
    return ops.distinct_traces(load(spark, data_dir, SPAN_RECORDS))


# Reference SQL (DuckDB, tables as views under their names).
FIRST_ARRIVALS_SQL = """(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY trace_id, span_id
                                                         ORDER BY arrival_ts) AS rn FROM span_records) WHERE rn = 1)"""

FRAGMENT_ROWS_SQL = """
SELECT *, sum(is_new) OVER (PARTITION BY trace_id ORDER BY arrival_ts) AS fragment
FROM (SELECT *, CASE WHEN arrival_ts - lag(arrival_ts) OVER (PARTITION BY trace_id ORDER BY arrival_ts)
                          > INTERVAL 10 SECOND THEN 1 ELSE 0 END AS is_new FROM span_records)
"""

TRACE_ASSEMBLY_SQL = f"""
SELECT trace_id, min(arrival_ts) AS opened, max(arrival_ts) + INTERVAL 10 SECOND AS closed,
       count(*) AS n_spans, list_sort(list(span_id)) AS span_ids
FROM ({FRAGMENT_ROWS_SQL}) GROUP BY trace_id, fragment
"""

SPLIT_TRACES_SQL = """
SELECT trace_id, count_if(gap > 10000000) + 1 AS n_fragments, max(gap) AS max_gap_us
FROM (SELECT trace_id, epoch_us(arrival_ts) - lag(epoch_us(arrival_ts))
             OVER (PARTITION BY trace_id ORDER BY arrival_ts) AS gap FROM span_records)
GROUP BY trace_id HAVING count_if(gap > 10000000) >= 1
"""

_ORPHANS = f"""
SELECT s.* FROM (SELECT * REPLACE (nullif(parent_span_id, '') AS parent_span_id) FROM {FIRST_ARRIVALS_SQL}) s
WHERE s.parent_span_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM span_records p WHERE p.trace_id = s.trace_id AND p.span_id = s.parent_span_id)
"""

ORPHAN_SPANS_SQL = f"SELECT trace_id, span_id, parent_span_id, service_name, name FROM ({_ORPHANS})"

TRACE_SUMMARY_SQL = f"""
WITH f AS (SELECT trace_id, count(*) AS n_spans, min(start_us) AS start_us, max(end_us) AS end_us,
                  list_sort(list(DISTINCT service_name) FILTER (WHERE service_name IS NOT NULL)) AS services,
                  bool_or(parent_span_id IS NULL OR parent_span_id = '') AS has_root
           FROM {FIRST_ARRIVALS_SQL} GROUP BY trace_id),
     a AS (SELECT trace_id, min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
           FROM span_records GROUP BY trace_id),
     o AS (SELECT trace_id, count(*) AS n_orphans FROM ({_ORPHANS}) GROUP BY trace_id)
SELECT f.trace_id, n_spans, start_us, end_us, end_us - start_us AS duration_us, coalesce(services, []) AS services,
       has_root, coalesce(n_orphans, 0) AS n_orphans, first_arrival, last_arrival
FROM f JOIN a USING (trace_id) LEFT JOIN o USING (trace_id)
"""

TRACE_LOOKUP_SQL = f"""
SELECT span_id, nullif(parent_span_id, '') AS parent_span_id, name, kind, service_name, start_us,
       end_us - start_us AS duration_us, arrival_ts
FROM {FIRST_ARRIVALS_SQL} WHERE trace_id = (SELECT min(trace_id) FROM span_records)
ORDER BY start_us, span_id
"""

TRACE_LISTING_SQL = """
SELECT trace_id, min(start_us) AS start_us, max(end_us) AS end_us, count(DISTINCT span_id) AS n_spans,
       arg_min(service_name, (start_us, span_id)) FILTER (WHERE parent_span_id IS NULL OR parent_span_id = '')
           AS root_service
FROM span_records GROUP BY trace_id
ORDER BY start_us DESC, trace_id ASC LIMIT 20
"""

TRACE_SEARCH_BY_SERVICE_SQL = """
WITH p AS (SELECT min(service_name) AS s, min(start_us) AS t FROM span_records)
SELECT trace_id, count(DISTINCT span_id) AS n_matching, min(start_us) AS first_start_us
FROM span_records, p
WHERE service_name = p.s AND start_us >= p.t AND start_us < p.t + 21600000000
GROUP BY trace_id
"""

TRACE_DURATION_SEARCH_SQL = """
SELECT trace_id, max(end_us) - min(start_us) AS duration_us, count(DISTINCT span_id) AS n_spans
FROM span_records GROUP BY trace_id HAVING max(end_us) - min(start_us) >= 1000000
ORDER BY duration_us DESC, trace_id ASC
"""

PUBLISH_TO_CONSUME_LATENCY_SQL = f"""
WITH f AS (SELECT * REPLACE (nullif(parent_span_id, '') AS parent_span_id) FROM {FIRST_ARRIVALS_SQL})
SELECT c.trace_id, c.span_id, regexp_replace(c.name, ' process$', '') AS topic,
       p.service_name AS producer_service, c.service_name AS consumer_service, c.start_us - p.start_us AS latency_us
FROM f c JOIN f p ON c.trace_id = p.trace_id AND c.parent_span_id = p.span_id
WHERE c.kind = 'CONSUMER' AND p.kind = 'PRODUCER'
"""

SERVICE_LINKS_SQL = f"""
SELECT producer_service, consumer_service, topic, count(*) AS n_links, count(DISTINCT trace_id) AS n_traces
FROM ({PUBLISH_TO_CONSUME_LATENCY_SQL}) GROUP BY ALL
"""

SPAN_DEDUPE_SQL = """
SELECT trace_id, span_id, parent_span_id, service_name, start_us, arrival_ts, n_copies
FROM (SELECT *, row_number() OVER (PARTITION BY trace_id, span_id ORDER BY arrival_ts) AS rn,
             count(*) OVER (PARTITION BY trace_id, span_id) AS n_copies FROM span_records)
WHERE rn = 1
"""

SPAN_BATCHES_SQL = """
SELECT trace_id, span_id, nullif(parent_span_id, '') AS parent_span_id, name, kind, service_name, start_us, end_us
FROM span_records
"""

SPAN_FORWARDING_SQL = """
SELECT trace_id, span_id, nullif(parent_span_id, '') AS parent_span_id, service_name, kind, start_us
FROM span_records
"""

SPAN_INGEST_SQL = """
WITH ok AS (SELECT batch_id, received_ts, body FROM otlp_batches
            WHERE json_valid(body) AND json_type(body, '$.resourceSpans') = 'ARRAY'),
     rs AS (SELECT batch_id, received_ts, unnest(json_extract(body, '$.resourceSpans[*]')) AS r FROM ok),
     rs2 AS (SELECT batch_id, received_ts, r,
                    (SELECT json_extract_string(a, '$.value.stringValue')
                     FROM unnest(json_extract(r, '$.resource.attributes[*]')) AS t(a)
                     WHERE json_extract_string(a, '$.key') = 'service.name' LIMIT 1) AS service_name
             FROM rs),
     ss AS (SELECT batch_id, received_ts, service_name, unnest(json_extract(r, '$.scopeSpans[*]')) AS s FROM rs2),
     sp AS (SELECT batch_id, received_ts, service_name, unnest(json_extract(s, '$.spans[*]')) AS x FROM ss)
SELECT batch_id, x->>'$.traceId' AS trace_id, x->>'$.spanId' AS span_id,
       nullif(x->>'$.parentSpanId', '') AS parent_span_id, x->>'$.name' AS name,
       CAST(x->>'$.kind' AS INTEGER) AS kind, service_name,
       CAST(CAST(x->>'$.startTimeUnixNano' AS HUGEINT) // 1000 AS BIGINT) AS start_us,
       CAST(CAST(x->>'$.endTimeUnixNano' AS HUGEINT) // 1000 AS BIGINT) AS end_us,
       received_ts AS arrival_ts
FROM sp
"""

TRACE_STORE_INGEST_SQL = f"""
WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trace_id, span_id ORDER BY arrival_ts) AS rn
                          FROM ({SPAN_INGEST_SQL})) WHERE rn = 1),
     g AS (SELECT *, CASE WHEN arrival_ts - lag(arrival_ts) OVER (PARTITION BY trace_id ORDER BY arrival_ts)
                              > INTERVAL 10 SECOND THEN 1 ELSE 0 END AS is_new FROM s),
     f AS (SELECT *, sum(is_new) OVER (PARTITION BY trace_id ORDER BY arrival_ts) AS fragment FROM g)
SELECT trace_id, min(arrival_ts) AS opened, max(arrival_ts) + INTERVAL 10 SECOND AS closed, count(*) AS n_spans
FROM f GROUP BY trace_id, fragment
"""

SPAN_QUALITY_SQL = f"""
WITH f AS (SELECT * REPLACE (nullif(parent_span_id, '') AS parent_span_id) FROM {FIRST_ARRIVALS_SQL}),
     r AS (SELECT service_name, count(*) AS n_rows FROM span_records GROUP BY ALL),
     s AS (SELECT service_name, count(*) AS n_spans, count(*) FILTER (WHERE end_us < start_us) AS negative_duration,
                  count(*) FILTER (WHERE parent_span_id IS NULL) AS roots FROM f GROUP BY ALL),
     o AS (SELECT service_name, count(*) AS orphans FROM ({_ORPHANS}) GROUP BY ALL)
SELECT r.service_name, n_rows, n_spans, n_rows - n_spans AS repeats, negative_duration, roots,
       coalesce(orphans, 0) AS orphans
FROM r JOIN s ON r.service_name IS NOT DISTINCT FROM s.service_name
LEFT JOIN o ON r.service_name IS NOT DISTINCT FROM o.service_name
"""

SPAN_DEPTH_SQL = f"""
WITH RECURSIVE f AS (SELECT trace_id, span_id, nullif(parent_span_id, '') AS parent FROM {FIRST_ARRIVALS_SQL}),
     walk(trace_id, span_id, cur, hops, path) AS (
       SELECT trace_id, span_id, span_id, 0, [span_id] FROM f
       UNION ALL
       SELECT w.trace_id, w.span_id, p.span_id, w.hops + 1, list_append(w.path, p.span_id)
       FROM walk w JOIN f c ON c.trace_id = w.trace_id AND c.span_id = w.cur
                   JOIN f p ON p.trace_id = c.trace_id AND p.span_id = c.parent
       WHERE NOT list_contains(w.path, p.span_id)),
     last AS (SELECT trace_id, span_id, arg_max(cur, hops) AS top, max(hops) AS hops FROM walk GROUP BY ALL)
SELECT l.trace_id, l.span_id,
       CAST(CASE WHEN t.parent IS NULL OR p.span_id IS NULL THEN l.hops END AS INTEGER) AS depth,
       CASE WHEN t.parent IS NULL OR p.span_id IS NULL THEN l.top END AS root_span_id,
       t.parent IS NOT NULL AS broken
FROM last l JOIN f t ON t.trace_id = l.trace_id AND t.span_id = l.top
LEFT JOIN f p ON p.trace_id = t.trace_id AND p.span_id = t.parent
"""

TRACE_CRITICAL_PATH_SQL = f"""
WITH RECURSIVE f AS (SELECT trace_id, span_id, nullif(parent_span_id, '') AS parent, start_us, end_us FROM {FIRST_ARRIVALS_SQL}),
     leaf AS (SELECT trace_id, arg_min(span_id, (-end_us, span_id)) AS last_span_id, max(end_us) AS last_end_us
              FROM f GROUP BY trace_id),
     walk(trace_id, cur, path, stop) AS (
       SELECT trace_id, last_span_id, [last_span_id], false FROM leaf
       UNION ALL
       SELECT w.trace_id, p.span_id, list_prepend(p.span_id, w.path), false
       FROM walk w JOIN f c ON c.trace_id = w.trace_id AND c.span_id = w.cur
                   JOIN f p ON p.trace_id = c.trace_id AND p.span_id = c.parent
       WHERE NOT list_contains(w.path, p.span_id)),
     top AS (SELECT trace_id, arg_max(cur, len(path)) AS cur, arg_max(path, len(path)) AS path FROM walk GROUP BY ALL)
SELECT t.trace_id, t.path, len(t.path) - 1 AS hops, t.cur AS root_span_id, l.last_span_id,
       l.last_end_us - c.start_us AS duration_us, c.parent IS NOT NULL AS broken
FROM top t JOIN leaf l USING (trace_id) JOIN f c ON c.trace_id = t.trace_id AND c.span_id = t.cur
"""

TRACE_HOP_LATENCIES_SQL = f"""
WITH p AS ({TRACE_CRITICAL_PATH_SQL}),
     f AS (SELECT trace_id, span_id, start_us, service_name FROM {FIRST_ARRIVALS_SQL}),
     h AS (SELECT trace_id, unnest(path) AS span_id, generate_subscripts(path, 1) - 1 AS pos FROM p),
     t AS (SELECT h.trace_id, h.pos, h.span_id, f.start_us, f.service_name,
                  lag(h.span_id) OVER (PARTITION BY h.trace_id ORDER BY h.pos) AS parent_span_id,
                  lag(f.start_us) OVER (PARTITION BY h.trace_id ORDER BY h.pos) AS parent_start_us
           FROM h JOIN f ON f.trace_id = h.trace_id AND f.span_id = h.span_id)
SELECT trace_id, CAST(pos AS INTEGER) AS hop, parent_span_id, span_id, service_name, start_us - parent_start_us AS gap_us
FROM t WHERE pos > 0
"""
