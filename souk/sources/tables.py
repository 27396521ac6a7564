"""Reading the raw exports and the stored tables.

A table named ``t`` lives at ``<folder>/t.parquet`` (or ``t.csv``); the path
may be one file or a folder of part files.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.schema import RAW_SCHEMAS

# Name of the column that records where a row sits in its source table:
# the file's rank among the table's files (by path) times 2^40, plus the
# row's index within its file.  Sorting by it gives the table's order, and as
# one long it costs eight bytes per row in a shuffle.
POSITION = "source_position"
_ROWS_PER_FILE = 1 << 40


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def read_raw(spark: SparkSession, folder: str, name: str, fmt: str = "parquet",
             with_position: bool = False) -> DataFrame:
    """Read one raw export with its declared schema (no type inference)."""
    schema = RAW_SCHEMAS[name]
    path = table_path(folder, name, fmt)
    if fmt == "parquet":
        df = spark.read.schema(schema).parquet(path)
        return add_position(df) if with_position else df
    if fmt == "csv":
        from souk.sources.csv import read_csv

        df = read_csv(spark, path, schema)
        return add_csv_position(df) if with_position else df
    raise ValueError(f"unsupported format {fmt!r}")


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet",
               schema: T.StructType | None = None, with_position: bool = False) -> DataFrame:
    """Read a stored table; a CSV table needs its ``schema``."""
    path = table_path(folder, name, fmt)
    if fmt == "parquet":
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.parquet(path)
        return add_position(df) if with_position else df
    from souk.sources.csv import read_csv

    df = read_csv(spark, path, schema, missing_as_null=False)
    return add_csv_position(df) if with_position else df


def _with_file_rank(df: DataFrame, row: Column) -> DataFrame:
    """Add ``POSITION`` from the file's rank by path and ``row``.

    The ranks come from the file list that the session already holds, so the
    planner knows their size and broadcasts them without moving the table.
    A row of a file outside that list is an error, never dropped.
    """
    # a row names local files as file:/..., the list as file:///...
    files = sorted({path.replace(":///", ":/", 1) for path in df.inputFiles()})
    ranks = df.sparkSession.createDataFrame(
        pa.table({"__file": pa.array(files, pa.string()), "__rank": pa.array(range(len(files)), pa.int64())})
    )
    tagged = df.withColumn("__file", F.col("_metadata.file_path")).withColumn("__row", row)
    rank = F.coalesce("__rank", F.raise_error(F.concat(F.lit("not among the table's files: "), "__file")).cast("long"))
    return (
        tagged.join(ranks, "__file", "left")
        .withColumn(POSITION, rank * _ROWS_PER_FILE + F.col("__row"))
        .drop("__file", "__row", "__rank")
    )


def add_position(df: DataFrame) -> DataFrame:
    """Record the table order of a DataFrame read straight from Parquet files."""
    return _with_file_rank(df, F.col("_metadata.row_index"))


def add_csv_position(df: DataFrame) -> DataFrame:
    """Record the table order of a DataFrame read from multi-line CSV files.

    A multi-line CSV file is read whole by one task, so the low bits of the
    partition-ordered id count rows within the file.
    """
    return _with_file_rank(df, F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1))
