"""Dashboard refresh: every panel of the dashboard page for one date range
and vendor choice, written as small tables a front end can read.

The vendor choice is a name ('All Vendors' for no filter); it resolves to the
lowest vendor id with that name inside the plan, so no value goes through the
Spark driver.  Cleaned inputs are persisted for the duration of the refresh.

Run it as ``python -m souk.plans.dashboard --source SRC --out OUT --start
2024-01-01 --end 2024-06-30 [--vendor NAME]``.  ``--warehouse`` instead of
``--source`` reads loaded tables; ``--ingested`` adds the streamed orders.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.operators import dashboard as panels
from souk.plans.inputs import add_input_options, open_tables


def dashboard_panels(vendors: DataFrame, products: DataFrame, customers: DataFrame, orders: DataFrame,
                     payments: DataFrame, start, end, vendor_name: str | None = None) -> dict[str, DataFrame]:
    """The dashboard's panels as DataFrames."""
    in_range = panels.filter_orders(orders, start, end)
    if vendor_name is None or vendor_name == panels.ALL_VENDORS:
        vendor_orders = in_range
    else:
        chosen = panels.resolve_vendor(vendors, vendor_name)
        vendor_orders = in_range.join(chosen, "vendor_id", "left_semi")
    return {
        "vendor_directory": panels.vendor_directory(vendors),
        "kpi_counts": panels.kpi_counts(vendors, products, customers, vendor_orders),
        "top_vendor_names_by_revenue": panels.top_vendor_names_by_revenue(vendor_orders, vendors),
        "daily_order_volume": panels.daily_order_volume(vendor_orders),
        "payment_status_counts": panels.payment_status_counts(payments),
        "category_counts": panels.category_counts(products),
        "recent_orders": panels.recent_orders(vendor_orders, customers, vendors),
    }


def dashboard_refresh(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str, start, end,
                      vendor_name: str | None = None) -> DataFrame:
    """Write every panel under ``out_dir``; returns (panel, path, rows)."""
    cached = {k: v.persist() for k, v in tables.items()}
    try:
        written = []
        for name, df in dashboard_panels(cached["vendors"], cached["products"], cached["customers"],
                                         cached["orders"], cached["payments"], start, end, vendor_name).items():
            path = f"{out_dir.rstrip('/')}/{name}"
            # Sorted panels keep their order across part files; adaptive
            # execution merges the small partitions of small panels.
            df.write.mode("overwrite").parquet(path)
            written.append((name, path))
    finally:
        for v in cached.values():
            v.unpersist()
    parts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("panel"), F.lit(path).alias("path"), "rows") for name, path in written]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def main(argv: list[str] | None = None) -> None:
    from souk.session import build_session

    p = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    add_input_options(p)
    p.add_argument("--out", required=True)
    p.add_argument("--start", default=None, help="yyyy-MM-dd; default 730 days before today")
    p.add_argument("--end", default=None, help="yyyy-MM-dd; default today")
    p.add_argument("--vendor", default=panels.ALL_VENDORS)
    p.add_argument("--master", default=None)
    args = p.parse_args(argv)
    start, end = panels.date_range(
        dt.date.fromisoformat(args.start) if args.start else None,
        dt.date.fromisoformat(args.end) if args.end else None,
        dt.date.today(),
    )
    spark = build_session("souk-dashboard", args.master)
    tables = open_tables(spark, args.source, args.warehouse, args.ingested)
    dashboard_refresh(spark, tables, args.out, start, end, args.vendor).show(truncate=False)


if __name__ == "__main__":
    main()
