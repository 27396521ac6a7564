"""History of the products: every version that a full export ever brought.

Each export is compared with the current versions.  New and changed products
start a version, changed and vanished ones end theirs, and the rest keep theirs.
The history is two tables below one folder: ``current``, with one folder for each
export, and ``closed``, with one folder for each day on which versions ended.
Taking an export in again writes the same folders again.

Run it as ``python -m souk.plans.product_history --source RAW --day 2024-11-01
--history HISTORY --quarantine QUARANTINE``.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.operators.cleaning import clean_products
from souk.schema import CLEAN_SCHEMAS
from souk.session import stored
from souk.sources.tables import read_raw

COLUMNS = CLEAN_SCHEMAS["products"].names
VERSION = T.StructType([*CLEAN_SCHEMAS["products"].fields, T.StructField("valid_from", T.DateType())])


class ExportOutOfOrder(ValueError):
    """An export older than one that was taken in already."""


def _table(spark: SparkSession, history: str, name: str, day: str) -> DataFrame:
    schema = T.StructType([*VERSION.fields, T.StructField(day, T.DateType())])
    spark.createDataFrame([], schema).write.mode("append").partitionBy(day).parquet(f"{history}/{name}")
    return spark.read.schema(schema).parquet(f"{history}/{name}")


def read_history(spark: SparkSession, history: str) -> DataFrame:
    """All versions: the product's columns, valid_from and valid_to (NULL while current)."""
    current = _table(spark, history, "current", "taken")
    newest = current.agg(F.max("taken")).scalar()
    return _table(spark, history, "closed", "valid_to").unionByName(
        current.filter(F.col("taken") == newest).drop("taken").withColumn("valid_to", F.lit(None).cast("date")))


def take_in(spark: SparkSession, export: DataFrame, day: dt.date, history: str, quarantine: str) -> None:
    """Bring the history in line with a full export of clean products.

    Rows of ids that several rows hold are no one product's; they go to the
    quarantine table, and their ids count as missing from the export.
    """
    export = stored(export.select(*COLUMNS), "product-export")
    repeated = export.groupBy("id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("id")
    export.join(repeated, "id", "left_semi").select(*COLUMNS).write.mode("overwrite").parquet(f"{quarantine}/export_day={day}")
    current = _table(spark, history, "current", "taken")
    newest = current.agg(F.max("taken")).first()[0]
    if newest and newest > day:
        raise ExportOutOfOrder(f"an export of {newest} was taken in before that of {day}")
    before = current.filter(F.col("taken") == current.filter(F.col("taken") < F.lit(day)).agg(F.max("taken")).scalar())
    old = before.select(F.struct(*COLUMNS).alias("old"), "valid_from", F.col("id").alias("old_id"))
    new = export.join(repeated, "id", "left_anti").select(F.struct(*COLUMNS).alias("new"), F.col("id").alias("new_id"))
    both = stored(old.join(new, F.col("old_id") == F.col("new_id"), "full").withColumn("same", F.col("old").eqNullSafe(F.col("new"))), "product-versions")
    since = F.when(F.col("same"), F.col("valid_from")).otherwise(F.lit(day)).alias("valid_from")
    both.filter("old is not null and not same").select("old.*", "valid_from").write.mode("overwrite").parquet(f"{history}/closed/valid_to={day}")
    both.filter("new is not null").select("new.*", since).write.mode("overwrite").parquet(f"{history}/current/taken={day}")


def main(argv: list[str] | None = None) -> None:
    from souk.session import build_session

    p = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    p.add_argument("--source", required=True, help="folder with the raw product export")
    p.add_argument("--day", required=True, type=dt.date.fromisoformat, help="date of the export")
    p.add_argument("--history", required=True, help="folder of the history tables")
    p.add_argument("--quarantine", required=True, help="folder of the quarantine table")
    p.add_argument("--master", default=None)
    args = p.parse_args(argv)
    spark = build_session("souk-product-history", args.master)
    take_in(spark, clean_products(read_raw(spark, args.source, "raw_products")), args.day, args.history.rstrip("/"), args.quarantine.rstrip("/"))
    read_history(spark, args.history.rstrip("/")).groupBy("valid_to").count().orderBy("valid_to").show()


if __name__ == "__main__":
    main()
