"""Rendering of console lines and tagged readings.

Values are copied as they are: no trimming, parsing or escaping. A missing value
renders as the word ``null``, the way string formatting on the JVM prints it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skein.functions.util import col_of

# Console line prefixes: the relay prints "Consumed message: ", the plain
# console consumer prints "Consumed: ".
CONSUMED_PREFIX = {"relay": "Consumed message: ", "printer": "Consumed: "}


def shown(column) -> Column:
    """Text of a value as a line shows it: ``null`` for a missing value."""
    return F.coalesce(col_of(column).cast("string"), F.lit("null"))


def tag_line(label, value, clock_ms) -> Column:
    """``LABEL|value|milliseconds``; label may be a string or a Column."""
    label_col = F.lit(label) if isinstance(label, str) else label
    return F.concat(label_col, F.lit("|"), shown(value), F.lit("|"), shown(clock_ms))


def consumed_line(value, form: str = "printer") -> Column:
    """One console line per consumed record, in the relay or printer form."""
    return F.concat(F.lit(CONSUMED_PREFIX[form]), shown(value))


def sent_line(pressure, temperature) -> Column:
    """``Sent Pressure: p hPa | Sent Temperature: t °C`` for one reading."""
    return F.concat(
        F.lit("Sent Pressure: "), shown(pressure),
        F.lit(" hPa | Sent Temperature: "), shown(temperature), F.lit(" °C"))


def upper_text(column) -> Column:
    """Full Unicode upper-case mapping, independent of locale (``ß`` becomes ``SS``)."""
    return F.upper(col_of(column))
