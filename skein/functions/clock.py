"""Clocks for tagged readings, in epoch milliseconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skein.functions.util import col_of


def record_clock(timestamp="timestamp") -> Column:
    """The record's own create time, truncated to whole milliseconds."""
    return F.unix_millis(col_of(timestamp))


def query_clock() -> Column:
    """Processing time fixed once per query or micro-batch."""
    return F.unix_millis(F.current_timestamp())


def wall_clock() -> Column:
    """Processing time read per row from the executor's system clock."""
    return F.reflect(F.lit("java.lang.System"), F.lit("currentTimeMillis")).cast("bigint")


def floor_utc(timestamp, unit_us: int) -> Column:
    """A timestamp floored to a whole ``unit_us`` since the epoch (a UTC minute, hour ...).

    Computed on epoch microseconds, so the result does not depend on the
    session time zone.
    """
    micros = F.unix_micros(col_of(timestamp))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(unit_us)))


MINUTE_US = 60_000_000
HOUR_US = 3_600_000_000
