"""Property tests with generated inputs, checked against plain-Python statements of the rules."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

HEX = "0123456789abcdef"
VALID_FORM = re.compile(r"00-[0-9a-f]{32}-[0-9a-f]{16}-[0-9a-fA-F]{2}")


def classify(headers):
    """The rule in plain Python: last 'traceparent' entry, full-string form, non-zero ids."""
    entries = [v for k, v in (headers or []) if k == "traceparent"]
    if not entries:
        return 0, "none", None, None
    value = entries[-1].decode("utf-8", "replace")
    if VALID_FORM.fullmatch(value):
        trace, span = value[3:35], value[36:52]
        if trace == "0" * 32 or span == "0" * 16:
            return len(entries), "zero", None, None
        return len(entries), "valid", trace, span
    return len(entries), "malformed", None, None


def hex_id(n):
    return st.text(alphabet=HEX, min_size=n, max_size=n)


# Header values made up for the test: well-formed contexts, zero ids, truncations and noise.
context = st.one_of(
    st.builds(lambda t, s, f: f"00-{t}-{s}-{f}", hex_id(32), hex_id(16), st.sampled_from(["01", "00", "FF", "0g"])),
    st.builds(lambda s: f"00-{'0' * 32}-{s}-01", hex_id(16)),
    st.builds(lambda t: f"00-{t}-{'0' * 16}-01", hex_id(32)),
    st.builds(lambda t, n: f"00-{t}"[:n], hex_id(32), st.integers(0, 40)),
    st.text(max_size=60),
)
entry = st.tuples(st.sampled_from(["traceparent", "tracestate", "Traceparent", "traceparent ", "content-type"]),
                  context.map(lambda v: v.encode("utf-8", "surrogatepass")))
header_lists = st.one_of(st.none(), st.lists(entry, max_size=4))


SPAN_SCHEMA = ("trace_id string, span_id string, parent_span_id string, name string, kind string, "
               "service_name string, start_us bigint, end_us bigint, arrival_ts timestamp, "
               "attributes array<struct<key:string,value:string>>")
# Span fields made up for the test, with quotes, backslashes, control characters and non-ASCII text.
odd_text = st.text(alphabet=st.characters(blacklist_categories=["Cs"]), max_size=12)
span_row = st.tuples(
    hex_id(32), hex_id(16), st.one_of(st.none(), st.just(""), hex_id(16)), odd_text,
    st.sampled_from(["PRODUCER", "CONSUMER"]), st.one_of(st.none(), odd_text),
    st.integers(0, 2**52), st.integers(0, 2**52), st.integers(0, 10**6),
    st.one_of(st.none(), st.lists(st.tuples(odd_text, st.one_of(st.none(), odd_text)), max_size=3)))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(span_row, min_size=1, max_size=30), st.sampled_from([None, 1, 3]))
def test_span_batches_round_trip_any_text(spark, spans, buckets):
    import datetime as dt

    from pyspark.sql import functions as F

    from skein.operators import otlp
    from skein.operators.traces import parent_of

    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(t, s, p, n, k, svc, a, b, t0 + dt.timedelta(seconds=sec), attrs)
            for t, s, p, n, k, svc, a, b, sec, attrs in spans]
    df = spark.createDataFrame(rows, SPAN_SCHEMA)
    docs = otlp.batch_spans(df, "1 hour", buckets, max_spans=4).select("body")
    back = otlp.spans_of(otlp.parse_batches(docs), []).withColumn("kind", otlp.kind_name(F.col("kind")))
    cols = ["trace_id", "span_id", "parent_span_id", "name", "kind", "service_name", "start_us", "end_us"]
    want = df.withColumn("parent_span_id", parent_of()).select(*cols)
    assert sorted(back.select(*cols).collect()) == sorted(want.collect())
    assert back.count() == df.count()
