import os

from skein.__main__ import jobs, main


def test_jobs_are_found_by_name():
    found = jobs()
    for name in ["sensor_merge", "uppercase_relay", "consumer_lag", "trace_summary", "span_ingest"]:
        assert name in found


def test_main_writes_a_job_result(spark, data_root, tmp_path):
    out = str(tmp_path / "skew")
    main(["partition_skew", os.path.join(data_root, "sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() > 0


def test_main_passes_job_parameters(spark, data_root, tmp_path):
    out = str(tmp_path / "top")
    main(["hot_keys", os.path.join(data_root, "sf0.001"), "--param", "k=2", "--out", out])
    ranks = [r["rank"] for r in spark.read.parquet(out).collect()]
    assert ranks and max(ranks) <= 2
