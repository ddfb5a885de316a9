"""Delivery, routes, sensor pairs and consumer groups against hand-written rows. All rows are made up for the tests."""

import datetime as dt
import uuid
from skein.operators.topic_log import latest_by_key
from skein.session import shared_dir
from skein.streaming import sinks

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def temp_folder(spark, name):
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:8]}"


def test_a_replayed_batch_keeps_its_clock(spark):
    root = temp_folder(spark, "clock")
    first = sinks.batch_clock(spark, root, "checkpoint", 3)
    assert sinks.batch_clock(spark, root, "checkpoint", 3) == first
    assert sinks.batch_clock(spark, root, "checkpoint", 4) > first
