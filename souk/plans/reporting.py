"""Batch reporting: the five standard reports over shared inputs, each
exported as one sorted CSV file with a header.

The cleaned orders, products and payments are read once and persisted (only
the columns the reports use) while the five reports run, then released.

Run it as ``python -m souk.plans.reporting --source SRC --out OUT``, or with
``--warehouse`` instead of ``--source`` over loaded tables.  ``--ingested`` adds
the orders that the order stream wrote.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from souk.operators import reports
from souk.plans.inputs import add_input_options, open_tables
from souk.sources.csv import export_report

REPORT_FILES = {
    "top_vendors_by_revenue": "top10_vendors_revenue",
    "products_per_category": "products_per_category",
    "monthly_sales": "monthly_sales",
    "avg_order_value_by_vendor": "avg_order_per_vendor",
    "payment_status_share": "payment_status",
}


def build_reports(orders: DataFrame, products: DataFrame, payments: DataFrame) -> dict[str, DataFrame]:
    return {
        "top_vendors_by_revenue": reports.top_vendors_by_revenue(orders),
        "products_per_category": reports.products_per_category(products),
        "monthly_sales": reports.monthly_sales(orders),
        "avg_order_value_by_vendor": reports.avg_order_value_by_vendor(orders),
        "payment_status_share": reports.payment_status_share(payments),
    }


def run_reports(spark: SparkSession, orders: DataFrame, products: DataFrame, payments: DataFrame,
                out_dir: str, preview_rows: int = 0) -> DataFrame:
    """Compute and export the five reports; returns (report, path, rows)."""
    orders = orders.select("vendor_id", "order_date", "total_amount").persist()
    products = products.select("category").persist()
    payments = payments.select("status").persist()
    written = []
    try:
        for name, df in build_reports(orders, products, payments).items():
            path = f"{out_dir.rstrip('/')}/{REPORT_FILES[name]}"
            export_report(df, path, preview_rows)
            written.append((name, path))
    finally:
        for df in (orders, products, payments):
            df.unpersist()
    counts = [(name, path, spark.read.option("header", True).csv(path).count()) for name, path in written]
    return spark.createDataFrame(counts, "report string, path string, rows bigint")


def main(argv: list[str] | None = None) -> None:
    from souk.session import build_session

    p = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    add_input_options(p)
    p.add_argument("--out", required=True, help="folder for the report files")
    p.add_argument("--master", default=None)
    args = p.parse_args(argv)
    spark = build_session("souk-reports", args.master)
    tables = open_tables(spark, args.source, args.warehouse, args.ingested)
    run_reports(spark, tables["orders"], tables["products"], tables["payments"], args.out,
                preview_rows=20).show(truncate=False)


if __name__ == "__main__":
    main()
