"""Number parsing and money arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a
# fraction alone) and an optional exponent, surrounded by optional spaces.
# Anything else (``inf``, ``12,50``, ``5d``, ``1.2.3``) is not a number.
NUMBER_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: Column | str) -> Column:
    """Text to double; NULL when the text is not a number.

    The pattern guard matters: Spark's own cast would accept ``5d``, ``inf``
    and ``NaN``.  The cast ignores the spaces around a number.
    """
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def round_cents(c: Column | str) -> Column:
    """Round a double to two places, half to even, in double arithmetic."""
    return F.rint(_col(c) * 100) / 100


def to_cents(c: Column | str) -> Column:
    """Whole cents of an amount already rounded to two places, as a decimal
    that holds every amount of ``decimal(22,2)``."""
    return F.rint(_col(c) * 100).cast("decimal(22,0)")


def truncate_to_int(c: Column | str) -> Column:
    """Truncate a double toward zero to an int (NULL when out of range)."""
    c = _col(c)
    return F.when(c >= 0, F.floor(c)).otherwise(F.ceil(c)).try_cast("int")


def clamp(c: Column | str, low, high) -> Column:
    """Limit to [low, high]; NULL stays NULL."""
    c = _col(c)
    return F.when(c < low, F.lit(low)).when(c > high, F.lit(high)).otherwise(c)
