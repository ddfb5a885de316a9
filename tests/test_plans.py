"""Physical plans: filters reach the scan, only needed columns are read, no Python in stateless jobs."""

import os

from skein.operators import topic_log, traces
from skein.plans.sensor import sensor_lines
from skein.sources.topics import keyed, values


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def log(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.001", "topic_records.parquet"))


def test_sensor_lines_push_the_topic_filter_and_prune_columns(spark, data_root):
    p = plan(sensor_lines(log(spark, data_root)))
    assert "PushedFilters: [In(topic, [pressure-topic,temperature-topic])]" in p
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint,timestamp:timestamp>" in p
    assert p.count("Exchange") == 1
    assert "EvalPython" not in p and "ArrowEvalPython" not in p


def test_value_scan_reads_no_key_or_headers(spark, data_root):
    p = plan(values(log(spark, data_root), "input-topic", keep=["partition", "offset"]))
    assert "headers" not in p.split("ReadSchema:")[1].split("\n")[0]
    assert "key:" not in p.split("ReadSchema:")[1].split("\n")[0]
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,input-topic)]" in p


def test_keyed_scan_and_late_records_use_one_exchange_for_rows(spark, data_root):
    assert plan(keyed(log(spark, data_root), "input-topic")).count("Exchange") == 1
    late = plan(topic_log.late_records(log(spark, data_root)))
    # One exchange over the records; the rest serve the small per-bucket table.
    assert late.count("REPARTITION_BY_COL") == 1


def test_trace_summary_scans_spans_once(spark, data_root):
    spans = spark.read.parquet(os.path.join(data_root, "sf0.001", "span_records.parquet"))
    p = plan(traces.summary(spans))
    assert p.count("FileScan parquet") == 1 or p.count("Scan parquet") == 1
    assert p.count("Exchange") == 3


def test_sizes_and_flags_are_shuffled_instead_of_payloads(spark, data_root):
    for job in (topic_log.minute_throughput, topic_log.payload_profile):
        keys = [line.split("functions=")[0] for line in plan(job(log(spark, data_root))).splitlines() if "HashAggregate" in line]
        assert keys and not any("value#" in line for line in keys)
