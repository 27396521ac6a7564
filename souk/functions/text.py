"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values the exports use for "no value".  Together with the empty string they
# read as missing, the same set a pandas CSV reader treats as NA by default.
MISSING_TOKENS = (
    "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None",
    "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Unicode white space (Java's (?U)\s) plus the four information separators
# U+001C-U+001F, which Python's str.strip also removes.
_EDGE_SPACE = r"(?U)^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+$"


_MISSING_SQL = ", ".join("'" + t + "'" for t in ("",) + MISSING_TOKENS)


def null_missing(c: Column | str) -> Column:
    """NULL for NULL, empty text or an exact missing-value token; else the text.

    For a column name the test is one SQL expression (a single call into the
    JVM); for any other column it is built from column functions.
    """
    if isinstance(c, str):
        return F.expr(f"CASE WHEN `{c}` IN ({_MISSING_SQL}) THEN NULL ELSE `{c}` END")
    return F.when((c == "") | c.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def normalize_email(c: Column | str) -> Column:
    """Lower-case by Unicode rules, then strip Unicode white space at both ends."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.lower(c), _EDGE_SPACE, "")


def fill_missing(c: Column | str, value) -> Column:
    """Replace NULL by a constant."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit(value))
