"""Headed CSV files: reading with a declared schema, writing without losing
spaces or microseconds, and exporting small sorted reports as one file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.functions import null_missing

# Writer settings that keep values exact: quotes doubled inside quoted
# fields, no trimming of leading or trailing white space, and timestamps with
# all six fraction digits.
WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
}


def read_csv(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True,
             missing_as_null: bool = True) -> DataFrame:
    """Read a headed CSV with a declared schema (never inferred).

    Quoted fields may hold commas, doubled quotes and line breaks.  Empty
    fields and missing-value tokens in text columns become NULL.
    ``multi_line`` is needed for quoted line breaks; it reads each file in
    one task, so large exports should come as many files.
    """
    df = spark.read.schema(schema).options(**READ_OPTIONS).option("multiLine", str(multi_line).lower()).csv(path)
    if not missing_as_null:
        return df
    return df.select(*[
        null_missing(f.name).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in schema.fields
    ])


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as headed CSV, replacing earlier output at ``path``."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def export_report(df: DataFrame, path: str, preview_rows: int = 0) -> None:
    """Save a small, already sorted report as one CSV file with a header.

    Rows are numbered in their order and sorted again by that number in the
    one task that writes them.  ``preview_rows`` prints the first
    rows to the console first.
    """
    if preview_rows:
        df.show(preview_rows, truncate=False)
    numbered = df.withColumn("__order", F.monotonically_increasing_id())
    ordered = numbered.repartition(1).sortWithinPartitions("__order").drop("__order")
    ordered.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)
