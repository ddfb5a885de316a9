"""Small helpers shared by the expression modules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(column) -> Column:
    """Accept a column name or a Column."""
    return F.col(column) if isinstance(column, str) else column
