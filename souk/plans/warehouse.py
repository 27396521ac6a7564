"""A warehouse that holds all valid rows and the streamed orders, and its reports.

``load_valid`` loads the six tables row by row, parents first: bad rows go to a
quarantine table and keep no others out.  ``stream_orders`` appends the order
topic to the warehouse's own orders table, each record once.  ``warehouse_reports``
exports the five standard reports over what the warehouse holds.

Run it as ``python -m souk.plans.warehouse --source RAW --warehouse WAREHOUSE
--quarantine QUARANTINE [--events EVENTS --state STATE] [--reports REPORTS]``.
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.operators.cleaning import CLEANERS, clean_order_items
from souk.operators.loading import ensure_table, load_results_frame, load_valid_rows, read_target
from souk.plans.load import target_path
from souk.plans.reporting import build_reports, run_reports
from souk.schema import SPECS
from souk.sources.events import KafkaTopic, RecordFolder, read_order_events
from souk.sources.tables import read_raw
from souk.streaming.ingest import start_ingestion

TABLES = ("vendors", "products", "customers", "orders", "order_items", "payments")


def clean_frames(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    """The six raw exports, cleaned, with their source position."""
    cleaners = {**CLEANERS, "order_items": clean_order_items}
    return {t: cleaners[t](read_raw(spark, source, f"raw_{t}", with_position=True)) for t in TABLES}


def table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    return read_target(spark, target_path(warehouse, name), SPECS[name])


def load_valid(spark: SparkSession, clean: dict[str, DataFrame], warehouse: str, quarantine: str) -> DataFrame:
    """Load clean tables (with their source position) into the warehouse; returns
    per table the rows attempted, inserted, skipped and quarantined."""
    results, load_id = [], uuid.uuid4().hex
    for t in TABLES:
        ensure_table(spark, target_path(warehouse, t), SPECS[t])
        parents = {fk.parent: table(spark, warehouse, fk.parent) for fk in SPECS[t].foreign_keys}
        results.append(load_valid_rows(clean[t], SPECS[t], target_path(warehouse, t), parents, quarantine, load_id))
    return load_results_frame(spark, results).select(
        "table_name", "rows_attempted", "rows_inserted", "rows_skipped", F.col("rows_violating").alias("rows_quarantined"))


def stream_orders(spark: SparkSession, topic: KafkaTopic | RecordFolder, warehouse: str, state: str, available_now: bool = True) -> None:
    """Append the valid orders of the topic to the warehouse's orders table.

    ``state`` holds the stream's progress and the rejected records.  Started again
    with it, the stream goes on where it stopped and adds no order twice.
    """
    opened = [lambda t=t: table(spark, warehouse, t) for t in ("orders", "customers", "vendors")]
    start_ingestion(read_order_events(spark, topic), *opened, state, f"{state}/checkpoint", available_now,
                    None if available_now else "5 seconds", f"{target_path(warehouse, 'orders')}/streamed").awaitTermination()


def _lines(report: str, rows: DataFrame, key: Column, count: str, value: Column) -> DataFrame:
    return rows.select(F.lit(report).alias("report"), key.cast("string").alias("group_key"), F.col(count).cast("long").alias("row_count"),
                       value.cast("decimal(28,6)").alias("value"))


def warehouse_reports(spark: SparkSession, warehouse: str, out: str) -> DataFrame:
    """Export the five standard reports, one sorted CSV file each, and return all
    their rows as (report, group_key, row_count, value)."""
    orders, products, payments = (table(spark, warehouse, t) for t in ("orders", "products", "payments"))
    run_reports(spark, orders, products, payments, out)
    reports = build_reports(orders, products, payments)
    of_vendor = orders.groupBy("vendor_id").agg(F.count(F.lit(1)).alias("n"))
    month = F.format_string("%04d-%02d", "year", "month")
    lines = [
        _lines("top_vendors_by_revenue", reports["top_vendors_by_revenue"].join(of_vendor, "vendor_id"), F.col("vendor_id"), "n", F.col("total_revenue")),
        _lines("products_per_category", reports["products_per_category"], F.col("category"), "product_count", F.lit(None)),
        _lines("monthly_sales", reports["monthly_sales"], month, "total_orders", F.col("total_revenue")),
        _lines("avg_order_value_by_vendor", reports["avg_order_value_by_vendor"].join(of_vendor, "vendor_id"), F.col("vendor_id"), "n", F.col("avg_order_value")),
        _lines("payment_status_share", reports["payment_status_share"], F.col("status"), "count", F.col("percentage")),
    ]
    out_rows = lines[0]
    for part in lines[1:]:
        out_rows = out_rows.unionByName(part)
    return out_rows


def main(argv: list[str] | None = None) -> None:
    from souk.session import build_session

    p = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    p.add_argument("--source", required=True, help="folder with the six raw exports")
    p.add_argument("--warehouse", required=True, help="folder of the warehouse tables")
    p.add_argument("--quarantine", required=True, help="folder of the quarantine table")
    p.add_argument("--events", default=None, help="folder of recorded order-topic files")
    p.add_argument("--events-glob", default=None, help="file-name pattern of the topic files in that folder")
    p.add_argument("--state", default=None, help="folder for the order stream's progress and rejects")
    p.add_argument("--reports", default=None, help="folder for the report files")
    p.add_argument("--master", default=None)
    args = p.parse_args(argv)
    if args.events and not args.state:
        p.error("--events needs --state")
    spark = build_session("souk-warehouse", args.master)
    load_valid(spark, clean_frames(spark, args.source), args.warehouse, args.quarantine).show(truncate=False)
    if args.events:
        stream_orders(spark, RecordFolder(args.events, args.events_glob), args.warehouse, args.state.rstrip("/"))
    if args.reports:
        warehouse_reports(spark, args.warehouse, args.reports).show(100, truncate=False)


if __name__ == "__main__":
    main()
