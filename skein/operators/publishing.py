"""Publishing sensor readings: one traced record per sensor topic per reading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.functions.text import sent_line
from skein.operators import records as ops
from skein.operators.tracing import trace_sends

PUBLISH_SERVICE = "sensor-publisher"


def publish_readings(readings: DataFrame, service: str = PUBLISH_SERVICE) -> DataFrame:
    """Fan readings out to sensor topics with a traced send per record and the sent line per reading."""
    with_line = readings.withColumn("line", sent_line("pressure", "temperature"))
    recs = ops.fan_out(with_line, ids=["tick", "line"])
    return trace_sends(recs, service, record_id=[F.col("topic"), F.col("tick")], headers=None)
