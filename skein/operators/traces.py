"""Queries over stored spans: de-duplication, trace fragments, summaries, links and searches.

A span is identified by ``(trace_id, span_id)``; retried deliveries store it
again with a later ``arrival_ts``, and the earliest arrival is the one kept.
Every query here shuffles by trace (or by span) and aggregates; none collects a
whole table into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.functions.clock import HOUR_US, floor_utc
from skein.session import materialize

SPAN_ID = ["trace_id", "span_id"]

# Idle period after which a trace fragment closes, as the trace store's ingester uses it.
TRACE_IDLE = "10 seconds"
TRACE_IDLE_US = 10_000_000


def parent_of(col: str = "parent_span_id") -> Column:
    """The parent span id, null when absent or empty."""
    return F.when(F.col(col) != "", F.col(col))


def first_arrivals(spans: DataFrame, count_copies: bool = False, last_arrival: bool = False) -> DataFrame:
    """One row per span, from its earliest arrival; ``n_copies`` counts its stored rows.

    A rank-one filter over the span's rows: Spark cuts each partition to its
    local first row before the shuffle, so copies cost little network. The
    optional copy count and latest arrival come from the same window.
    """
    w = Window.partitionBy(*SPAN_ID).orderBy("arrival_ts")
    df = spans.withColumn("_rn", F.row_number().over(w))
    if count_copies:
        df = df.withColumn("n_copies", F.count(F.lit(1)).over(Window.partitionBy(*SPAN_ID)))
    if last_arrival:
        df = df.withColumn("last_arrival", F.max("arrival_ts").over(Window.partitionBy(*SPAN_ID)))
    return df.where(F.col("_rn") == 1).drop("_rn")


# Arrival-time bucket that splits one trace's rows over tasks in batch sessionisation.
SESSION_BUCKET_US = 300_000_000


def fragments(spans: DataFrame, idle: str = TRACE_IDLE, time: str = "arrival_ts",
              with_ids: bool = True) -> DataFrame:
    """Group span rows into trace fragments separated by ``idle`` without a new arrival (streams).

    A gap of exactly ``idle`` stays in the fragment; anything longer starts a new
    one. Each row is one fragment: ``trace_id``, ``opened`` (first arrival),
    ``closed`` (last arrival plus ``idle``), ``n_spans`` and, with ``with_ids``,
    the sorted ``span_ids``. This is Spark's session window, which a stream
    keeps in state once ``time`` has a watermark; ``bucketed_fragments`` gives the
    same rows for tables without sorting a whole trace in one task.
    """
    aggs = [F.count(F.lit(1)).alias("n_spans")]
    if with_ids:
        aggs.append(F.array_sort(F.collect_list("span_id")).alias("span_ids"))
    return (spans.groupBy("trace_id", F.session_window(time, idle).alias("s")).agg(*aggs)
            .select("trace_id", F.col("s.start").alias("opened"), F.col("s.end").alias("closed"),
                    *[a for a in ["n_spans", "span_ids"] if with_ids or a != "span_ids"]))


def _bucketed_gaps(spans: DataFrame, time: str, idle_us: int, bucket_us: int) -> tuple[DataFrame, DataFrame]:
    """Rows with their gap inside (trace, time bucket), and one row per (trace, bucket).

    The per-bucket table carries the gap from the previous non-empty bucket of
    the trace (``cross_gap``) and whether the bucket continues that bucket's last
    fragment (``cont``).
    """
    rows = spans.withColumn("_t", F.unix_micros(time)).withColumn(
        "_b", F.floor(F.col("_t") / F.lit(bucket_us)))
    in_bucket = Window.partitionBy("trace_id", "_b").orderBy("_t")
    rows = rows.withColumn("_gap", F.col("_t") - F.lag("_t").over(in_bucket))
    rows = rows.withColumn("_lf", F.sum((F.col("_gap").isNull() | (F.col("_gap") > idle_us)).cast("int"))
                           .over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    per_bucket = rows.groupBy("trace_id", "_b").agg(
        F.min("_t").alias("_lo"), F.max("_t").alias("_hi"), F.max("_lf").alias("_n"),
        F.max("_gap").alias("_inner_max"), F.count_if(F.col("_gap") > idle_us).alias("_inner_splits"))
    by_bucket = Window.partitionBy("trace_id").orderBy("_b")
    per_bucket = per_bucket.withColumn("cross_gap", F.col("_lo") - F.lag("_hi").over(by_bucket))
    per_bucket = per_bucket.withColumn("cont", F.coalesce(F.col("cross_gap") <= idle_us, F.lit(False)))
    return rows, per_bucket


def arrival_fragments(spans: DataFrame, idle_us: int = TRACE_IDLE_US, time: str = "arrival_ts",
                      bucket_us: int = SESSION_BUCKET_US) -> DataFrame:
    """Add to every row the ``fragment`` of its trace that it arrived in; a wait of more than ``idle_us`` starts a new one.

    Robust to a trace holding a large share of all spans: rows are numbered inside
    (trace, time bucket) with a window; a bucket's first local fragment joins the
    previous bucket's last fragment when the gap between them is at most
    ``idle_us``. Which fragment that is follows from a running maximum over the
    small per-bucket table, so chains across many buckets resolve without another
    pass over the rows.
    """
    rows, per_bucket = _bucketed_gaps(spans, time, idle_us, bucket_us)
    by_bucket = Window.partitionBy("trace_id").orderBy("_b")
    # The id of a bucket's last local fragment: itself, unless the bucket holds one
    # fragment that continues the previous bucket, in which case it inherits.
    owns_last = (F.col("_n") > 1) | ~F.col("cont")
    last_id = F.max(F.when(owns_last, F.struct("_b", "_n"))).over(
        by_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    per_bucket = per_bucket.withColumn("_last", last_id).withColumn(
        "_prev_last", F.lag("_last").over(by_bucket)).select("trace_id", "_b", "cont", "_prev_last")
    joined = rows.join(per_bucket, ["trace_id", "_b"])
    inherit = (F.col("_lf") == 1) & F.col("cont")
    fid = F.when(inherit, F.col("_prev_last")).otherwise(F.struct(F.col("_b"), F.col("_lf").alias("_n")))
    return joined.withColumn("fragment", fid).drop("_b", "_gap", "_lf", "cont", "_prev_last")


def bucketed_fragments(spans: DataFrame, idle_us: int = TRACE_IDLE_US, time: str = "arrival_ts",
                       with_ids: bool = True, bucket_us: int = SESSION_BUCKET_US) -> DataFrame:
    """``fragments`` for tables, robust to a trace holding a large share of all spans (see ``arrival_fragments``)."""
    aggs = [F.min("_t").alias("_open"), F.max("_t").alias("_close"), F.count(F.lit(1)).alias("n_spans")]
    if with_ids:
        aggs.append(F.array_sort(F.collect_list("span_id")).alias("span_ids"))
    out = arrival_fragments(spans, idle_us, time, bucket_us).groupBy("trace_id", "fragment").agg(*aggs)
    return out.select("trace_id", F.timestamp_micros("_open").alias("opened"),
                      F.timestamp_micros(F.col("_close") + F.lit(idle_us)).alias("closed"), "n_spans",
                      *(["span_ids"] if with_ids else []))


def split_traces(spans: DataFrame, idle_us: int = TRACE_IDLE_US, bucket_us: int = SESSION_BUCKET_US) -> DataFrame:
    """Traces that the idle period split into several fragments, with their longest arrival gap.

    Gaps inside time buckets and gaps between consecutive non-empty buckets are
    summed up per trace, so no task orders a whole trace.
    """
    _, per_bucket = _bucketed_gaps(spans, "arrival_ts", idle_us, bucket_us)
    per_trace = per_bucket.groupBy("trace_id").agg(
        (F.sum("_inner_splits") + F.count_if(F.col("cross_gap") > idle_us) + 1).alias("n_fragments"),
        F.greatest(F.max("_inner_max"), F.max("cross_gap")).alias("max_gap_us"))
    return per_trace.where(F.col("n_fragments") >= 2)


def _orphans_of(firsts: DataFrame) -> DataFrame:
    known = firsts.select(F.col("trace_id").alias("p_trace"), F.col("span_id").alias("p_span"))
    cond = (F.col("trace_id") == F.col("p_trace")) & (F.col("parent_span_id") == F.col("p_span"))
    return firsts.where(F.col("parent_span_id").isNotNull()).join(known, cond, "left_anti")


def orphans(spans: DataFrame) -> DataFrame:
    """Spans (earliest arrival) whose non-empty parent names no span of the same trace."""
    return _orphans_of(first_arrivals(spans).withColumn("parent_span_id", parent_of()))


def summary(spans: DataFrame) -> DataFrame:
    """Per trace: span count, time range, services, root presence, orphans and arrival range.

    One scan and three shuffles. Spans are de-duplicated by a rank-one window
    (which also yields each span's latest arrival). Each span then emits a
    ``has`` row under its own id and a ``wants`` row under its parent's id;
    aggregating by (trace, id) tells which wanted parents exist, and carries the
    span's fields for the per-trace aggregate, so no anti-join and no second
    pass over the spans is needed.
    """
    firsts = first_arrivals(spans, last_arrival=True).withColumn("parent_span_id", parent_of())
    facts = F.struct(F.lit(1).alias("has"), F.lit(0).alias("wants"), F.col("start_us"), F.col("end_us"),
                     F.col("service_name"), F.col("parent_span_id").isNull().alias("is_root"),
                     F.col("arrival_ts"), F.col("last_arrival"))
    wants = F.struct(F.lit(0).alias("has"), F.lit(1).alias("wants"), F.lit(None).cast("bigint").alias("start_us"),
                     F.lit(None).cast("bigint").alias("end_us"), F.lit(None).cast("string").alias("service_name"),
                     F.lit(None).cast("boolean").alias("is_root"), F.lit(None).cast("timestamp").alias("arrival_ts"),
                     F.lit(None).cast("timestamp").alias("last_arrival"))
    rows = firsts.select("trace_id", F.inline(F.array(
        F.struct(F.col("span_id").alias("id"), facts.alias("f")),
        F.struct(F.col("parent_span_id").alias("id"), wants.alias("f")))))
    per_id = rows.where(F.col("id").isNotNull()).groupBy("trace_id", "id").agg(
        F.sum("f.has").alias("has"), F.sum("f.wants").alias("wants"),
        F.min("f.start_us").alias("start_us"), F.max("f.end_us").alias("end_us"),
        F.max("f.service_name").alias("service_name"), F.max("f.is_root").alias("is_root"),
        F.min("f.arrival_ts").alias("first_arrival"), F.max("f.last_arrival").alias("last_arrival"))
    per_trace = per_id.groupBy("trace_id").agg(
        F.sum("has").alias("n_spans"), F.min("start_us").alias("start_us"), F.max("end_us").alias("end_us"),
        F.array_sort(F.collect_set("service_name")).alias("services"),
        F.coalesce(F.max("is_root"), F.lit(False)).alias("has_root"),
        F.sum(F.when(F.col("has") == 0, F.col("wants")).otherwise(0)).alias("n_orphans"),
        F.min("first_arrival").alias("first_arrival"), F.max("last_arrival").alias("last_arrival"))
    return per_trace.where(F.col("n_spans") > 0).select(
        "trace_id", "n_spans", "start_us", "end_us", (F.col("end_us") - F.col("start_us")).alias("duration_us"),
        "services", "has_root", "n_orphans", "first_arrival", "last_arrival")


def lookup(spans: DataFrame, trace_id) -> DataFrame:
    """All spans of one trace (earliest arrival each), ordered by start time then span id.

    ``trace_id`` is a string, or a one-row DataFrame with a ``trace_id`` column.
    """
    if isinstance(trace_id, DataFrame):
        picked = spans.join(F.broadcast(trace_id.select("trace_id").limit(1)), "trace_id")
    else:
        picked = spans.where(F.col("trace_id") == F.lit(trace_id))
    return (first_arrivals(picked)
            .select("span_id", parent_of().alias("parent_span_id"), "name", "kind", "service_name", "start_us",
                    (F.col("end_us") - F.col("start_us")).alias("duration_us"), "arrival_ts")
            .orderBy("start_us", "span_id"))


def listing(spans: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most recent traces by start, with root service, span count and duration."""
    is_root = parent_of().isNull()
    traces = spans.groupBy("trace_id").agg(
        F.min("start_us").alias("start_us"), F.max("end_us").alias("end_us"),
        F.count_distinct("span_id").alias("n_spans"),
        F.min_by(F.when(is_root, F.col("service_name")),
                 F.when(is_root, F.struct("start_us", "span_id"))).alias("root_service"))
    return traces.orderBy(F.col("start_us").desc(), F.col("trace_id").asc()).limit(n).select(
        "trace_id", "start_us", "end_us", "n_spans", "root_service")


def search_by_service(spans: DataFrame, service: str, from_us: int, to_us: int) -> DataFrame:
    """Traces in which ``service`` emitted a span starting in ``[from_us, to_us)``."""
    hits = spans.where((F.col("service_name") == F.lit(service)) & (F.col("start_us") >= F.lit(from_us))
                       & (F.col("start_us") < F.lit(to_us)))
    return hits.groupBy("trace_id").agg(F.count_distinct("span_id").alias("n_matching"),
                                        F.min("start_us").alias("first_start_us"))


def duration_search(spans: DataFrame, min_duration_us: int) -> DataFrame:
    """Traces lasting at least ``min_duration_us``, longest first."""
    traces = spans.groupBy("trace_id").agg(
        (F.max("end_us") - F.min("start_us")).alias("duration_us"),
        F.count_distinct("span_id").alias("n_spans"))
    return (traces.where(F.col("duration_us") >= F.lit(min_duration_us))
            .orderBy(F.col("duration_us").desc(), F.col("trace_id").asc()))


def links(spans: DataFrame) -> DataFrame:
    """Send-to-receive links: each consumer span whose parent in its trace is a producer span."""
    firsts = first_arrivals(spans).select("trace_id", "span_id", parent_of().alias("parent_span_id"),
                                          "name", "kind", "service_name", "start_us")
    consumers = firsts.where(F.col("kind") == "CONSUMER").alias("c")
    producers = firsts.where(F.col("kind") == "PRODUCER").alias("p")
    cond = (F.col("c.trace_id") == F.col("p.trace_id")) & (F.col("c.parent_span_id") == F.col("p.span_id"))
    return consumers.join(producers, cond).select(
        F.col("c.trace_id").alias("trace_id"), F.col("c.span_id").alias("span_id"),
        F.regexp_replace(F.col("c.name"), r" process$", "").alias("topic"),
        F.col("p.service_name").alias("producer_service"), F.col("c.service_name").alias("consumer_service"),
        (F.col("c.start_us") - F.col("p.start_us")).alias("latency_us"))


def service_links(spans: DataFrame) -> DataFrame:
    """Links counted per producer service, consumer service and topic."""
    return links(spans).groupBy("producer_service", "consumer_service", "topic").agg(
        F.count(F.lit(1)).alias("n_links"), F.count_distinct("trace_id").alias("n_traces"))


def latency_percentiles(spans: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 of send-to-receive latency per topic and consuming service."""
    pct = F.percentile_approx("latency_us", [0.5, 0.95, 0.99], accuracy)
    return (links(spans).groupBy("topic", "consumer_service")
            .agg(F.count(F.lit(1)).alias("n_links"), pct.alias("p"))
            .select("topic", "consumer_service", "n_links", F.col("p")[0].alias("p50_us"),
                    F.col("p")[1].alias("p95_us"), F.col("p")[2].alias("p99_us")))


def distinct_traces(spans: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct traces (HyperLogLog++) and exact span rows per service per hour."""
    hour = floor_utc(F.timestamp_micros("start_us"), HOUR_US)
    return spans.groupBy("service_name", hour.alias("hour")).agg(
        F.approx_count_distinct("trace_id", rsd).alias("n_traces_approx"),
        F.count(F.lit(1)).alias("n_spans"))


def ancestries(firsts: DataFrame, label: Column) -> DataFrame:
    """For every span whose chain of parents ends: the chain's first span and the ``label`` of each span on the way down.

    Returns ``trace_id, span_id, top, path, dangling``; ``dangling`` is true if the first span names a parent that is
    not stored. Chains that run into a loop are left out.

    Pointer doubling: each round, a span takes over all that its next ancestor has found, which doubles the steps
    climbed, so a chain of 1000 spans takes 10 rounds. A round joins and stores only spans that are still under way;
    when a round finishes none of them, what is left are loops.
    """
    spark = firsts.sparkSession
    spans = firsts.select("trace_id", "span_id", parent_of().alias("parent"), label.alias("label"))
    known = spans.select("trace_id", F.col("span_id").alias("parent"), F.lit(True).alias("stored"))
    state, folder = materialize(spans.join(known, ["trace_id", "parent"], "left").select(
        "trace_id", "span_id", F.when(F.col("stored"), F.col("parent")).alias("up"), F.col("span_id").alias("top"), F.array("label").alias("path"),
        (F.col("parent").isNotNull() & F.col("stored").isNull()).alias("dangling")), "span-chains")
    folders, left = [folder], state.where("up is not null").count()
    while left:
        climbing = state.where("up is not null")
        ahead = spark.read.parquet(*folders).where("up is null").unionByName(climbing).select(
            "trace_id", F.col("span_id").alias("up"), F.col("up").alias("next"), F.col("top").alias("higher"), F.col("path").alias("above"), F.col("dangling").alias("ends"))
        state, folder = materialize(climbing.join(ahead, ["trace_id", "up"]).select(
            "trace_id", "span_id", F.col("next").alias("up"), F.col("higher").alias("top"), F.concat("above", "path").alias("path"),
            F.col("ends").alias("dangling")), "span-chains")
        folders.append(folder)
        before, left = left, state.where("up is not null").count()
        if left == before:
            break
    return spark.read.parquet(*folders).where("up is null").drop("up")


def depth(spans: DataFrame) -> DataFrame:
    """Each span's depth and root, following parent links within its trace.

    A chain whose top names a missing parent is ``broken``; a chain that never
    reaches a top loops, and gets null depth and root.
    """
    firsts, _ = materialize(first_arrivals(spans.select(*SPAN_ID, "parent_span_id", "arrival_ts")), "first-arrivals")
    chains = ancestries(firsts, F.lit(True))
    return firsts.select(*SPAN_ID).join(chains, SPAN_ID, "left").select(
        *SPAN_ID, F.when(F.col("top").isNotNull(), F.size("path") - 1).alias("depth"), F.col("top").alias("root_span_id"),
        F.coalesce("dangling", F.lit(True)).alias("broken"))


def record_span_links(traced_records: DataFrame, spans: DataFrame) -> DataFrame:
    """Join records carrying a valid context to the stored span it names."""
    firsts = first_arrivals(spans).select(
        "trace_id", F.col("span_id").alias("context_span_id"),
        F.col("service_name").alias("span_service"), F.col("name").alias("span_name"))
    recs = traced_records.select("topic", "partition", "offset", F.col("context_trace_id").alias("trace_id"),
                                 "context_span_id")
    return (recs.join(firsts, ["trace_id", "context_span_id"], "left")
            .select("topic", "partition", "offset", "trace_id", F.col("context_span_id").alias("span_id"),
                    F.col("span_name").isNotNull().alias("span_found"), "span_service", "span_name"))


def span_quality(spans: DataFrame) -> DataFrame:
    """Per emitting service: stored rows, distinct spans, repeats, clock faults, roots and orphans.

    ``negative_duration`` counts spans ending before they start; ``orphans``
    counts spans whose parent is missing from their trace. A null service is
    its own group.
    """
    firsts = first_arrivals(spans).withColumn("parent_span_id", parent_of())
    rows = spans.groupBy("service_name").agg(F.count(F.lit(1)).alias("n_rows"))
    per_service = firsts.groupBy("service_name").agg(
        F.count(F.lit(1)).alias("n_spans"),
        F.count_if(F.col("end_us") < F.col("start_us")).alias("negative_duration"),
        F.count_if(F.col("parent_span_id").isNull()).alias("roots"))
    orphan_counts = _orphans_of(firsts).groupBy(F.col("service_name").alias("o_service")).agg(
        F.count(F.lit(1)).alias("orphans"))
    per_service = per_service.withColumnRenamed("service_name", "s_service")
    joined = (rows.join(per_service, rows["service_name"].eqNullSafe(per_service["s_service"]))
              .join(orphan_counts, F.col("service_name").eqNullSafe(F.col("o_service")), "left"))
    return joined.select("service_name", "n_rows", "n_spans", (F.col("n_rows") - F.col("n_spans")).alias("repeats"),
                         "negative_duration", "roots", F.coalesce("orphans", F.lit(0)).alias("orphans"))


def critical_path(spans: DataFrame) -> DataFrame:
    """Per trace, the chain of spans from its top to the span that ends last.

    The last span is the one with the largest ``end_us`` (ties: smallest span
    id, spans taken at their earliest arrival). Returns ``trace_id``, ``path`` (span
    ids from the top down), ``hops``, ``root_span_id``, ``last_span_id``,
    ``duration_us`` (last end minus top start) and ``broken``, which is true if the
    top names a missing parent. In a loop, the path goes up until a span would repeat.
    """
    firsts, _ = materialize(first_arrivals(spans.select(*SPAN_ID, "parent_span_id", "start_us", "end_us", "arrival_ts")), "first-arrivals")
    latest = Window.partitionBy("trace_id").orderBy(F.desc("end_us"), "span_id")
    last = firsts.withColumn("_rn", F.row_number().over(latest)).where("_rn = 1").select(*SPAN_ID, F.col("end_us").alias("last_end_us"))
    found, _ = materialize(last.join(ancestries(firsts, F.col("span_id")), SPAN_ID, "left"), "critical-path")
    looping = _paths_in_loops(found.where("top is null").select(*SPAN_ID, "last_end_us"), firsts)
    paths = found.where("top is not null").select(*SPAN_ID, "last_end_us", "top", "path", F.col("dangling").alias("broken")).unionByName(looping)
    tops = firsts.select("trace_id", F.col("span_id").alias("top"), F.col("start_us").alias("top_start_us"))
    return paths.join(tops, ["trace_id", "top"]).select(
        "trace_id", "path", (F.size("path") - 1).alias("hops"), F.col("top").alias("root_span_id"), F.col("span_id").alias("last_span_id"),
        (F.col("last_end_us") - F.col("top_start_us")).alias("duration_us"), "broken")


def _paths_in_loops(last: DataFrame, firsts: DataFrame) -> DataFrame:
    """Chains of spans that run into a loop, climbed step by step until a span would repeat; such traces are faulty and few."""
    steps = firsts.select("trace_id", F.col("span_id").alias("top"), parent_of().alias("parent"))
    state = last.select("*", F.col("span_id").alias("top"), F.array("span_id").alias("path"), F.lit(True).alias("broken"))
    done = state.limit(0)
    while not state.isEmpty():
        state, _ = materialize(state.join(steps, ["trace_id", "top"]), "looping-paths")
        repeats = F.array_contains("path", F.col("parent"))
        done = done.unionByName(state.where(repeats).drop("parent"))
        state, _ = materialize(state.where(~repeats).withColumns({"path": F.concat(F.array("parent"), "path"), "top": F.col("parent")}).drop("parent"), "looping-paths")
    return done


def hop_latencies(paths: DataFrame, spans: DataFrame) -> DataFrame:
    """Per hop of each critical path (from ``critical_path``): the child's start minus its parent's.

    ``hop`` counts from 1 at the top. Paths are short, so the per-trace
    window over hops stays small.
    """
    hops = paths.select("trace_id", F.posexplode("path").alias("pos", "span_id"))
    starts = first_arrivals(spans).select("trace_id", "span_id", "start_us", "service_name")
    w = Window.partitionBy("trace_id").orderBy("pos")
    timed = hops.join(starts, ["trace_id", "span_id"]).select(
        "trace_id", "pos", "span_id", "start_us", "service_name",
        F.lag("span_id").over(w).alias("parent_span_id"), F.lag("start_us").over(w).alias("parent_start_us"))
    return timed.where(F.col("pos") > 0).select(
        "trace_id", F.col("pos").cast("int").alias("hop"), "parent_span_id", "span_id", "service_name",
        (F.col("start_us") - F.col("parent_start_us")).alias("gap_us"))


def _attribute(name: str) -> Column:
    """The first value of span attribute ``name``, or null."""
    return F.try_element_at(F.filter("attributes", lambda a: a["key"] == F.lit(name)), F.lit(1))["value"]


def _same(a: Column, b: Column) -> Column:
    return F.coalesce(a == b, F.lit(False))


def span_attribute_checks(traced_records: DataFrame, spans: DataFrame) -> DataFrame:
    """For each record whose context names a stored span: do the span's attributes describe the record?

    ``traced_records`` carries ``topic``, ``partition``, ``offset``, the decoded
    ``key`` and ``context_trace_id``/``context_span_id``. The span (earliest
    arrival) is compared on destination topic, partition, offset and key; a
    missing attribute counts as a mismatch.
    """
    firsts = first_arrivals(spans).select(
        "trace_id", F.col("span_id").alias("context_span_id"), F.col("name").alias("span_name"),
        _attribute("messaging.destination.name").alias("a_topic"),
        _attribute("messaging.kafka.destination.partition").alias("a_partition"),
        _attribute("messaging.kafka.message.offset").alias("a_offset"),
        _attribute("messaging.kafka.message.key").alias("a_key"))
    recs = traced_records.select("topic", "partition", "offset", "key",
                                 F.col("context_trace_id").alias("trace_id"), "context_span_id")
    return recs.join(firsts, ["trace_id", "context_span_id"]).select(
        "topic", "partition", "offset", "trace_id", F.col("context_span_id").alias("span_id"), "span_name",
        _same(F.col("a_topic"), F.col("topic")).alias("topic_matches"),
        _same(F.col("a_partition"), F.col("partition").cast("string")).alias("partition_matches"),
        _same(F.col("a_offset"), F.col("offset").cast("string")).alias("offset_matches"),
        _same(F.col("a_key"), F.col("key")).alias("key_matches"))
