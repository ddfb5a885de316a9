"""OTLP/JSON span batches: parse them into span rows, and batch span rows into documents.

A batch is one JSON document ``{"resourceSpans":[{"resource":{"attributes":[...]},
"scopeSpans":[{"spans":[...]}]}]}``. Times are quoted nanosecond integers, kinds are
integers (4 producer, 5 consumer) and the emitting service is the resource
attribute ``service.name``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ATTRS = "array<struct<key:string,value:struct<stringValue:string,intValue:string>>>"
BATCH_SCHEMA = (
    "struct<resourceSpans:array<struct<resource:struct<attributes:" + ATTRS + ">,"
    "scopeSpans:array<struct<spans:array<struct<traceId:string,spanId:string,parentSpanId:string,"
    "name:string,kind:int,startTimeUnixNano:string,endTimeUnixNano:string,attributes:" + ATTRS + ">>>>>>>")

# OTLP span kinds by name, in protocol order.
SPAN_KINDS = ["UNSPECIFIED", "INTERNAL", "SERVER", "CLIENT", "PRODUCER", "CONSUMER"]

SERVICE_NAME = "service.name"


def parse_batches(batches: DataFrame, body: str = "body") -> DataFrame:
    """Parse each body with the fixed batch schema into a ``batch`` column (null when unparsable).

    A body parses when it is one JSON document of the batch shape: an object
    holding a ``resourceSpans`` array, with every field of the expected type.
    Empty, truncated or non-JSON bodies, several documents in one body and text
    after the document get null.
    """
    parsed = F.from_json(F.col(body), f"{BATCH_SCHEMA[:-1]},_corrupt_record:string>", {"mode": "PERMISSIVE"})
    # The parser stops at the end of the first document. As the only item of an array, and as a value
    # inside an object, the body must also be complete and alone.
    alone = [F.json_array_length(F.concat(F.lit(before), F.col(body), F.lit(after))) == 1
             for before, after in (("[", "]"), ('[{"body":', "}]"))]
    whole = parsed["resourceSpans"].isNotNull() & parsed["_corrupt_record"].isNull() & alone[0] & alone[1]
    return batches.withColumn("batch", F.when(whole, parsed))


def unparsed(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """Rows whose body did not parse, with the ``keep`` columns (such as the batch id)."""
    return parsed.where(F.col("batch").isNull()).select(*keep)


def spans_of(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per span occurrence in the parsed batches, with ``keep`` columns of the batch.

    ``parent_span_id`` is null when absent or empty; ``kind`` stays the integer
    given; ``service_name`` comes from the resource's ``service.name``; times
    are nanoseconds divided by 1000, truncated.
    """
    resources = parsed.where(F.col("batch").isNotNull()).select(
        *keep, F.explode("batch.resourceSpans").alias("rs"))
    service = F.try_element_at(
        F.filter("rs.resource.attributes", lambda a: a["key"] == F.lit(SERVICE_NAME)), F.lit(1))
    scoped = resources.select(*keep, service["value"]["stringValue"].alias("service_name"),
                              F.explode("rs.scopeSpans").alias("ss"))
    spans = scoped.select(*keep, "service_name", F.explode("ss.spans").alias("s"))
    return spans.select(
        *keep,
        F.col("s.traceId").alias("trace_id"),
        F.col("s.spanId").alias("span_id"),
        F.when(F.col("s.parentSpanId") != "", F.col("s.parentSpanId")).alias("parent_span_id"),
        F.col("s.name").alias("name"),
        F.col("s.kind").alias("kind"),
        "service_name",
        _micros(F.col("s.startTimeUnixNano")).alias("start_us"),
        _micros(F.col("s.endTimeUnixNano")).alias("end_us"),
        F.transform(F.coalesce("s.attributes", F.array().cast(ATTRS)),
                    lambda a: F.struct(a["key"].alias("key"),
                                       F.coalesce(a["value"]["stringValue"], a["value"]["intValue"]).alias("value"))
                    ).alias("attributes"))


def _micros(nanos_text: Column) -> Column:
    # Quoted 64-bit nanoseconds: parse as decimal, divide, truncate toward zero.
    n = nanos_text.try_cast("decimal(20,0)")
    return F.when(n >= 0, F.floor(n / 1000)).otherwise(F.ceil(n / 1000)).cast("bigint")


def window_start(body: str = "body") -> Column:
    """The window start that a batch document states, in epoch microseconds; null if it states none."""
    return F.get_json_object(body, "$.windowStartUs").cast("bigint")


def kind_name(kind: Column) -> Column:
    """Integer span kind to its name (4 ``PRODUCER``, 5 ``CONSUMER``)."""
    return F.try_element_at(F.array(*[F.lit(k) for k in SPAN_KINDS]), kind + 1)


def kind_number(kind: Column) -> Column:
    """Span kind name to its integer (``PRODUCER`` 4, ``CONSUMER`` 5); unknown names give 0."""
    return F.coalesce(F.array_position(F.array(*[F.lit(k) for k in SPAN_KINDS]), kind).cast("int") - 1, F.lit(0))


def _span_document(df_span_cols: dict[str, Column]) -> Column:
    c = df_span_cols
    return F.struct(
        c["trace_id"].alias("traceId"),
        c["span_id"].alias("spanId"),
        F.when(c["parent_span_id"] != "", c["parent_span_id"]).alias("parentSpanId"),
        c["name"].alias("name"),
        kind_number(c["kind"]).alias("kind"),
        (c["start_us"].cast("decimal(20,0)") * 1000).cast("string").alias("startTimeUnixNano"),
        (c["end_us"].cast("decimal(20,0)") * 1000).cast("string").alias("endTimeUnixNano"),
        F.transform(F.coalesce(c["attributes"], F.array().cast("array<struct<key:string,value:string>>")),
                    lambda a: F.struct(a["key"].alias("key"),
                                       F.struct(a["value"].alias("stringValue")).alias("value"))
                    ).alias("attributes"))


def batch_spans(spans: DataFrame, window: str = "1 hour", buckets: int | None = None,
                time: str = "arrival_ts", max_spans: int = 1000, state_window: bool = False) -> DataFrame:
    """Group span rows into OTLP/JSON batch documents, one service per batch.

    A batch holds the spans of one ``service_name`` (null service in its own
    batches) whose ``time`` falls in one window, split into hash buckets of the
    span. With ``buckets`` unset, each (service, window) gets
    ``ceil(count / max_spans)`` buckets from a small per-window count table, so
    batches stay near ``max_spans`` however busy a service is; a fixed
    ``buckets`` is what a stream uses. Every input row lands in exactly one
    batch; nothing is sampled. ``state_window`` writes the window's start into the
    document as ``windowStartUs``, which ``window_start`` reads back. Returns ``service_name``, ``window_start``,
    ``bucket``, ``n_spans`` and ``body``.
    """
    cols = {c: F.col(c) for c in ["trace_id", "span_id", "parent_span_id", "name", "kind",
                                 "start_us", "end_us", "attributes"]}
    keyed = spans.withColumn("w", F.window(time, window)).withColumn(
        "_h", F.xxhash64("trace_id", "span_id", "start_us", time))
    if buckets is None:
        sizes = keyed.groupBy("service_name", "w").agg(
            F.ceil(F.count(F.lit(1)) / F.lit(max_spans)).cast("bigint").alias("_n"))
        keyed = keyed.join(sizes, [keyed["service_name"].eqNullSafe(sizes["service_name"]),
                                   keyed["w"] == sizes["w"]]).drop(sizes["service_name"]).drop(sizes["w"])
        bucket = F.pmod(F.col("_h"), F.col("_n"))
    else:
        bucket = F.pmod(F.col("_h"), F.lit(buckets))
    grouped = (keyed.withColumn("_doc", _span_document(cols)).withColumn("bucket", bucket)
               .groupBy("service_name", "w", "bucket")
               .agg(F.collect_list("_doc").alias("docs")))
    resource_attrs = F.when(F.col("service_name").isNull(), F.array().cast(ATTRS)).otherwise(F.array(
        F.struct(F.lit(SERVICE_NAME).alias("key"),
                 F.struct(F.col("service_name").alias("stringValue"),
                          F.lit(None).cast("string").alias("intValue")).alias("value"))))
    stated = [F.unix_micros("w.start").alias("windowStartUs")] if state_window else []
    body = F.to_json(F.struct(*stated, F.array(F.struct(
        F.struct(resource_attrs.alias("attributes")).alias("resource"),
        F.array(F.struct(F.col("docs").alias("spans"))).alias("scopeSpans"))).alias("resourceSpans")))
    return grouped.select("service_name", F.col("w.start").alias("window_start"), "bucket",
                          F.size("docs").alias("n_spans"), body.alias("body"))
