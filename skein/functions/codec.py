"""UTF-8 at the topic boundary: records carry bytes, operators work on text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skein.functions.util import col_of


def as_text(column) -> Column:
    """Decode bytes as UTF-8; each maximal invalid sequence becomes U+FFFD. Null stays null."""
    return F.make_valid_utf8(col_of(column).cast("string"))


def as_bytes(column) -> Column:
    """Encode text as UTF-8 bytes. Null stays null."""
    return F.encode(col_of(column), "UTF-8")


def is_valid_text(column) -> Column:
    """True when the bytes are valid UTF-8, false when not, null for null."""
    return F.is_valid_utf8(col_of(column).cast("string"))
