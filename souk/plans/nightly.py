"""Nightly refresh: ETL, warehouse load, quality report, batch reports and
the daily sales summary, in that order, over one folder of raw exports.

The load puts every valid row into the warehouse and the others into quarantine.
With ``--events`` the orders of the topic join them, each once, and the
reports read the warehouse.

Run it as ``python -m souk.plans.nightly --raw RAW --work WORK [--events EVENTS]``;
the clean tables, warehouse, quarantine, quality report and report files go under WORK.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.operators.cleaning import clean_order_items
from souk.operators.reports import daily_sales_summary, read_daily_sales_summary, save_daily_sales_summary
from souk.plans import warehouse as stock
from souk.plans.etl import run_etl
from souk.plans.quality_job import run_quality
from souk.plans.reporting import run_reports
from souk.schema import CLEAN_SCHEMAS
from souk.sources.events import RecordFolder
from souk.sources.tables import read_raw, read_table


def nightly_refresh(spark: SparkSession, raw_dir: str, work: str, events: RecordFolder | None = None) -> DataFrame:
    """Run the four stages; returns one row per stage item:
    (stage, item, status, rows)."""
    work = work.rstrip("/")
    clean_dir, warehouse = f"{work}/clean", f"{work}/warehouse"
    audit = run_etl(spark, raw_dir, clean_dir)
    frames = {t: read_table(spark, clean_dir, t, schema=CLEAN_SCHEMAS[t], with_position=True) for t in CLEAN_SCHEMAS}
    frames["order_items"] = clean_order_items(read_raw(spark, raw_dir, "raw_order_items", with_position=True))
    loaded = stock.load_valid(spark, frames, warehouse, f"{work}/quarantine")
    if events:
        stock.stream_orders(spark, events, warehouse, f"{work}/stream")
    checks = run_quality(spark, raw_dir, f"{work}/quality_report")
    clean = {t: read_table(spark, clean_dir, t, schema=CLEAN_SCHEMAS[t]) for t in ("orders", "products")}
    reported = run_reports(spark, *[stock.table(spark, warehouse, t) for t in ("orders", "products", "payments")], f"{work}/reports")
    items = read_raw(spark, raw_dir, "raw_order_items")
    save_daily_sales_summary(daily_sales_summary(clean["orders"], items, clean["products"]),
                             f"{warehouse}/daily_sales_summary")
    summary_rows = read_daily_sales_summary(spark, f"{warehouse}/daily_sales_summary").agg(
        F.count(F.lit(1)).alias("rows"))
    return (
        audit.select(F.lit("etl").alias("stage"), F.col("table_name").alias("item"),
                     F.lit("cleaned").alias("status"), F.col("rows_after").alias("rows"))
        .unionByName(loaded.select(F.lit("load").alias("stage"), F.col("table_name").alias("item"),
                                   F.lit("loaded").alias("status"), F.col("rows_inserted").alias("rows")))
        .unionByName(checks.select(F.lit("quality").alias("stage"), F.col("check_name").alias("item"),
                                   "status", F.col("offending_rows").alias("rows")))
        .unionByName(reported.select(F.lit("reports").alias("stage"), F.col("report").alias("item"),
                                     F.lit("exported").alias("status"), "rows"))
        .unionByName(summary_rows.select(F.lit("summary").alias("stage"), F.lit("daily_sales_summary").alias("item"),
                                         F.lit("written").alias("status"), "rows"))
    )


def main(argv: list[str] | None = None) -> None:
    from souk.session import build_session

    p = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    p.add_argument("--raw", required=True)
    p.add_argument("--work", required=True)
    p.add_argument("--events", default=None, help="folder of recorded order-topic files")
    p.add_argument("--events-glob", default=None, help="file-name pattern of the topic files in that folder")
    p.add_argument("--master", default=None)
    args = p.parse_args(argv)
    spark = build_session("souk-nightly", args.master)
    nightly_refresh(spark, args.raw, args.work, RecordFolder(args.events, args.events_glob) if args.events else None).show(100, truncate=False)


if __name__ == "__main__":
    main()
