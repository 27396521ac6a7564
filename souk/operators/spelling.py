"""One spelling for values that differ only in case or outer white space."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.functions.text import _EDGE_SPACE, normalize_email
from souk.schema import SPECS

COLUMNS = {
    "vendors": ("city",), "products": ("category",), "customers": ("city",),
    "orders": ("status",), "payments": ("method", "status"),
}


def canonical_spellings(rows: DataFrame, table: str, column: str) -> DataFrame:
    """(table_name, column_name, value, canonical, row_count) of a column's values.

    Variants get the allowed value that they spell, or else the trimmed spelling
    that most rows have, the smaller text among equals.  Rows are counted by value
    first, so a frequent value never gathers its rows in one task.
    """
    allowed = SPECS[table].column(column).allowed or ()
    counts = rows.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("row_count"))
    trimmed = F.regexp_replace("value", _EDGE_SPACE, "")
    values = counts.select("value", "row_count", trimmed.alias("trimmed"), normalize_email("value").alias("key"))
    spelled = values.groupBy("key", "trimmed").agg(F.sum("row_count").alias("n"))
    usual = spelled.groupBy("key").agg(F.min(F.struct((-F.col("n")).alias("less"), "trimmed"))["trimmed"].alias("usual"))
    canonical = F.when(F.col("key").isin(*allowed), F.col("key")).otherwise(F.col("usual")) if allowed else F.col("usual")
    return values.join(usual, "key").select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", canonical.alias("canonical"), "row_count")


def spellings(tables: dict[str, DataFrame]) -> DataFrame:
    """``canonical_spellings`` of all free-text classes of the clean tables."""
    return reduce(DataFrame.unionByName, [canonical_spellings(tables[t], t, c) for t, columns in COLUMNS.items() for c in columns])


def harmonize(rows: DataFrame, table: str, found: DataFrame) -> DataFrame:
    """A clean table with the canonical spellings of ``spellings``."""
    out = rows
    for column in COLUMNS[table]:
        changed = found.filter((F.col("table_name") == table) & (F.col("column_name") == column) & (F.col("value") != F.col("canonical")))
        out = out.join(changed.select(F.col("value").alias(column), "canonical"), column, "left").withColumn(column, F.coalesce("canonical", column)).drop("canonical")
    return out.select(rows.columns)
