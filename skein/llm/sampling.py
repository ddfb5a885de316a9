"""Bounded, repeatable samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICES = 1_000_000


def bounded_sample(rows: DataFrame, key: str, most: int, seed: int = 7) -> tuple[DataFrame, int]:
    """About ``most`` rows at most, picked by a hash of ``key``, and the number expected.

    All rows are returned when there are no more than ``most``. The same rows are
    picked on every run, whatever their order or partitioning.
    """
    there = rows.count()
    if there <= most:
        return rows, there
    kept = int(SLICES * most / there)
    return rows.where(F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(SLICES)) < kept), most
