"""Named queries over a folder of raw tables.

Every function here takes a session and the folder that holds the raw
exports (``raw_vendors``, ``raw_products``, ``raw_customers``, ``raw_orders``,
``raw_order_items``, ``raw_payments``, ``order_events``), reads what it
needs, cleans it, and returns the query's result as a DataFrame.  Jobs that
must write (ETL, loading, the stream ingestion) write under a fresh folder in
the session's checkpoint root and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.operators import cleaning, customers, dashboard, loading, products, quality, reports, spelling
from souk.plans import dashboard as dashboard_job
from souk.plans import etl, load, nightly, reporting, warehouse
from souk.schema import CLEAN_SCHEMAS, SPECS
from souk.session import stored, work_dir
from souk.sources.events import RecordFolder, read_order_event_table, read_order_events
from souk.sources.tables import POSITION, read_raw
from souk.streaming import events as stream_events
from souk.streaming import ingest, live_counts, live_revenue, publish

# The dashboard window and vendor the named dashboard queries show: the
# first half of 2024 and the marketplace's largest seller.
DASHBOARD_START = dt.date(2024, 1, 1)
DASHBOARD_END = dt.date(2024, 6, 30)
DASHBOARD_VENDOR = 7

# From this day on the named queries recommend products and forecast sales.
FORECAST_DAY = dt.date(2024, 10, 1)
# Rows that the named query for deletions removes.
DELETED = {"customers": [5, 12], "orders": [15, 20, 32], "products": [3]}

RAW_NAMES = {
    "vendors": "raw_vendors",
    "products": "raw_products",
    "customers": "raw_customers",
    "orders": "raw_orders",
    "payments": "raw_payments",
}


def raw(spark: SparkSession, source: str, table: str, with_position: bool = False) -> DataFrame:
    """A raw export by its short name (vendors, ..., payments, order_items)."""
    return read_raw(spark, source, RAW_NAMES.get(table, f"raw_{table}"), with_position=with_position)


def clean(spark: SparkSession, source: str, table: str, with_position: bool = False) -> DataFrame:
    """A cleaned table by its short name."""
    cleaner = cleaning.clean_order_items if table == "order_items" else cleaning.CLEANERS[table]
    return cleaner(raw(spark, source, table, with_position))


# ------------------------------------------------------------------ cleaning

def clean_vendors(spark: SparkSession, source: str) -> DataFrame:
    return clean(spark, source, "vendors")


def clean_products(spark: SparkSession, source: str) -> DataFrame:
    return clean(spark, source, "products")


def clean_customers(spark: SparkSession, source: str) -> DataFrame:
    return clean(spark, source, "customers")


def clean_orders(spark: SparkSession, source: str) -> DataFrame:
    return clean(spark, source, "orders")


def clean_payments(spark: SparkSession, source: str) -> DataFrame:
    return clean(spark, source, "payments")


def clean_order_items(spark: SparkSession, source: str) -> DataFrame:
    return clean(spark, source, "order_items")


def cleaning_audit(spark: SparkSession, source: str) -> DataFrame:
    return cleaning.cleaning_audit({t: raw(spark, source, t) for t in RAW_NAMES})


# ------------------------------------------------------------------- reports

def top_vendors_by_revenue(spark: SparkSession, source: str) -> DataFrame:
    return reports.top_vendors_by_revenue(clean(spark, source, "orders"))


def products_per_category(spark: SparkSession, source: str) -> DataFrame:
    return reports.products_per_category(clean(spark, source, "products"))


def monthly_sales(spark: SparkSession, source: str) -> DataFrame:
    return reports.monthly_sales(clean(spark, source, "orders"))


def avg_order_value_by_vendor(spark: SparkSession, source: str) -> DataFrame:
    return reports.avg_order_value_by_vendor(clean(spark, source, "orders"))


def payment_status_share(spark: SparkSession, source: str) -> DataFrame:
    return reports.payment_status_share(clean(spark, source, "payments"))


def payment_method_share(spark: SparkSession, source: str) -> DataFrame:
    return reports.payment_method_share(clean(spark, source, "payments"))


def monthly_vendor_revenue(spark: SparkSession, source: str) -> DataFrame:
    return reports.monthly_vendor_revenue(clean(spark, source, "orders"))


def orders_per_category(spark: SparkSession, source: str) -> DataFrame:
    return reports.orders_per_category(raw(spark, source, "order_items"), clean(spark, source, "products"))


def daily_sales_summary(spark: SparkSession, source: str) -> DataFrame:
    """Build the daily sales summary, write it as a table partitioned by day
    and return the stored rows."""
    summary = reports.daily_sales_summary(
        clean(spark, source, "orders"), raw(spark, source, "order_items"), clean(spark, source, "products")
    )
    path = f"{work_dir(spark, 'daily-sales-summary')}"
    reports.save_daily_sales_summary(summary, path)
    return reports.read_daily_sales_summary(spark, path)


def vendor_payment_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    return reports.vendor_payment_reconciliation(clean(spark, source, "orders"), clean(spark, source, "payments"))


# ---------------------------------------------------- customers and products

def merge_customers(spark: SparkSession, source: str) -> DataFrame:
    """Master ids of customers with shared e-mails; writes the orders under them."""
    orders = stored(clean(spark, source, "orders"), "clean-orders")
    masters = stored(customers.merge_customers(clean(spark, source, "customers"), orders), "master-ids")
    customers.orders_of_masters(orders, masters).write.parquet(work_dir(spark, "orders-of-masters"))
    return masters


def customer_retention(spark: SparkSession, source: str) -> DataFrame:
    return customers.customer_retention(clean(spark, source, "orders"), clean(spark, source, "customers"))


def customer_value_scores(spark: SparkSession, source: str) -> DataFrame:
    return customers.customer_value_scores(clean(spark, source, "orders"), clean(spark, source, "customers"))


def bought_together(spark: SparkSession, source: str) -> DataFrame:
    return products.bought_together(clean(spark, source, "order_items"), clean(spark, source, "products"))


def recommend_products(spark: SparkSession, source: str) -> DataFrame:
    """Ten products for every customer, learned from purchases before the forecast day."""
    catalogue = clean(spark, source, "products")
    bought = products.purchases(clean(spark, source, "orders"), clean(spark, source, "order_items"), clean(spark, source, "customers"), catalogue)
    earlier = bought.filter(F.col("bought_at") < F.lit(FORECAST_DAY).cast("timestamp_ntz")).select("customer_id", "product_id")
    return products.recommend_products(stored(earlier, "purchases"), catalogue)


def restock_products(spark: SparkSession, source: str) -> DataFrame:
    return products.restock_products(clean(spark, source, "products"), clean(spark, source, "order_items"), clean(spark, source, "orders"), FORECAST_DAY)


def harmonize_spellings(spark: SparkSession, source: str) -> DataFrame:
    """Canonical spellings of the clean tables; writes the tables with them."""
    tables = {t: clean(spark, source, t) for t in RAW_NAMES}
    found, out = stored(spelling.spellings(tables), "spellings"), work_dir(spark, "harmonized")
    for name, rows in tables.items():
        spelling.harmonize(rows, name, found).write.parquet(f"{out}/{name}")
    return found


# ----------------------------------------------------------------- dashboard

def _orders_in_window(spark: SparkSession, source: str, vendor_id: int | None = None) -> DataFrame:
    return dashboard.filter_orders(clean(spark, source, "orders"), DASHBOARD_START, DASHBOARD_END, vendor_id)


def kpi_counts(spark: SparkSession, source: str) -> DataFrame:
    return dashboard.kpi_counts(
        clean(spark, source, "vendors"), clean(spark, source, "products"),
        clean(spark, source, "customers"), _orders_in_window(spark, source),
    )


def top_vendor_names_by_revenue(spark: SparkSession, source: str) -> DataFrame:
    return dashboard.top_vendor_names_by_revenue(_orders_in_window(spark, source), clean(spark, source, "vendors"))


def daily_order_volume(spark: SparkSession, source: str) -> DataFrame:
    return dashboard.daily_order_volume(_orders_in_window(spark, source, DASHBOARD_VENDOR))


def payment_status_counts(spark: SparkSession, source: str) -> DataFrame:
    return dashboard.payment_status_counts(clean(spark, source, "payments"))


def category_counts(spark: SparkSession, source: str) -> DataFrame:
    return dashboard.category_counts(clean(spark, source, "products"))


def vendor_directory(spark: SparkSession, source: str) -> DataFrame:
    return dashboard.vendor_directory(clean(spark, source, "vendors"))


def resolve_vendor(spark: SparkSession, source: str) -> DataFrame:
    """Resolve the name the picker shows for vendor 7 (its first raw row in
    table order) back to the lowest vendor id carrying that name."""
    chosen = (
        raw(spark, source, "vendors", with_position=True)
        .filter(F.col("id") == DASHBOARD_VENDOR)
        .agg(F.min_by("name", POSITION).alias("name"))
    )
    return dashboard.resolve_vendor_names(clean(spark, source, "vendors"), chosen)


def order_details(spark: SparkSession, source: str) -> DataFrame:
    return dashboard.order_details(
        clean(spark, source, "orders"), clean(spark, source, "customers"), clean(spark, source, "vendors")
    )


def orders_with_vendor(spark: SparkSession, source: str) -> DataFrame:
    return dashboard.orders_with_vendor(clean(spark, source, "orders"), clean(spark, source, "vendors"))


def recent_orders(spark: SparkSession, source: str) -> DataFrame:
    return dashboard.recent_orders(
        _orders_in_window(spark, source), clean(spark, source, "customers"), clean(spark, source, "vendors")
    )


# ------------------------------------------------------------------- quality

def _parsed_orders(spark: SparkSession, source: str) -> DataFrame:
    return cleaning.parse_order_amounts(raw(spark, source, "orders"))


def negative_amount_orders(spark: SparkSession, source: str) -> DataFrame:
    return quality.negative_amount_orders(_parsed_orders(spark, source))


def orders_without_vendor(spark: SparkSession, source: str) -> DataFrame:
    return quality.orders_without_vendor(_parsed_orders(spark, source), raw(spark, source, "vendors"))


def duplicate_order_ids(spark: SparkSession, source: str) -> DataFrame:
    return quality.duplicate_order_ids(_parsed_orders(spark, source))


def payments_without_order(spark: SparkSession, source: str) -> DataFrame:
    return quality.payments_without_order(raw(spark, source, "payments"), raw(spark, source, "orders"))


def amount_outliers(spark: SparkSession, source: str) -> DataFrame:
    return quality.amount_outliers(_parsed_orders(spark, source))


def quality_report(spark: SparkSession, source: str) -> DataFrame:
    return quality.quality_report(
        raw(spark, source, "orders"), raw(spark, source, "vendors"), raw(spark, source, "payments")
    )


# ------------------------------------------------------------------- loading

def _clean_frames(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    return {t: stored(clean(spark, source, t, with_position=True), f"clean-{t}") for t in RAW_NAMES}


def constraint_violations(spark: SparkSession, source: str) -> DataFrame:
    """Broken column rules of every row about to be loaded: the five clean
    tables and the order items as exported."""
    parts = [loading.constraint_violations(clean(spark, source, t), SPECS[t]) for t in RAW_NAMES]
    parts.append(loading.constraint_violations(raw(spark, source, "order_items"), SPECS["order_items"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def foreign_key_violations(spark: SparkSession, source: str) -> DataFrame:
    """Rows whose non-NULL foreign key has no parent among the clean rows."""
    vendors, customers = clean(spark, source, "vendors"), clean(spark, source, "customers")
    products = stored(clean(spark, source, "products").select("id", "vendor_id"), "product-keys")
    orders = stored(clean(spark, source, "orders").select("id", "customer_id", "vendor_id"), "order-keys")
    payments = stored(clean(spark, source, "payments").select("id", "order_id"), "payment-keys")
    items = raw(spark, source, "order_items")
    parts = [
        loading.foreign_key_violations_of(products, "products", [("vendor_id", vendors)]),
        loading.foreign_key_violations_of(orders, "orders", [("customer_id", customers), ("vendor_id", vendors)]),
        loading.foreign_key_violations_of(items, "order_items", [("order_id", orders), ("product_id", products)]),
        loading.foreign_key_violations_of(payments, "payments", [("order_id", orders)]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _insert_ignore(spark: SparkSession, source: str, table: str) -> DataFrame:
    rows = clean(spark, source, table, with_position=True)
    return loading.insert_ignore(None, rows, ("id", "email")).drop(POSITION)


def insert_ignore_vendors(spark: SparkSession, source: str) -> DataFrame:
    """Vendors a row-by-row insert into an empty table would accept, skipping
    rows that repeat an accepted id or e-mail."""
    return _insert_ignore(spark, source, "vendors")


def insert_ignore_customers(spark: SparkSession, source: str) -> DataFrame:
    """Customers a row-by-row insert into an empty table would accept."""
    return _insert_ignore(spark, source, "customers")


def load_all(spark: SparkSession, source: str) -> DataFrame:
    """Clean the exports and load them into a fresh warehouse; returns the
    per-table outcome."""
    return load.load_frames(spark, _clean_frames(spark, source), work_dir(spark, "warehouse"))


def table_row_counts(spark: SparkSession, source: str) -> DataFrame:
    """Rows of the five warehouse tables after a full load from empty."""
    target = work_dir(spark, "warehouse")
    load.load_frames(spark, _clean_frames(spark, source), target).collect()
    return load.warehouse_row_counts(spark, target)


def _written_after_delete(spark: SparkSession, tables: dict[str, DataFrame], remaining: dict[str, DataFrame]) -> DataFrame:
    """Write the remaining rows and return per table the rows removed and left."""
    out, parts = work_dir(spark, "after-delete"), []
    for name, rows in tables.items():
        remaining[name].write.mode("overwrite").parquet(f"{out}/{name}")
        before = rows.agg(F.count(F.lit(1)).alias("n"))
        left = spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias("n")).scalar()
        parts.append(before.select(F.lit(name).alias("table_name"), (F.col("n") - left).alias("rows_removed"), left.alias("rows_left")))
    return reduce(DataFrame.unionByName, parts)


def delete_with_dependents(spark: SparkSession, source: str) -> DataFrame:
    """Delete some customers, orders and products with all rows that depend on them."""
    tables = {t: stored(clean(spark, source, t), f"clean-{t}") for t in ("customers", "products", "orders")}
    tables |= {"order_items": raw(spark, source, "order_items"), "payments": clean(spark, source, "payments")}
    return _written_after_delete(spark, tables, loading.delete_with_dependents(tables, DELETED))


def cascade_delete_vendors(spark: SparkSession, source: str) -> DataFrame:
    """Delete vendor 7 with its products, orders, their items and payments;
    write the six remaining tables and return rows removed and left."""
    tables = {t: clean(spark, source, t) for t in RAW_NAMES}
    tables["order_items"] = raw(spark, source, "order_items")
    summary = spark.createDataFrame([], "summary_date date, vendor_id bigint")
    remaining = loading.cascade_delete_vendors(tables, [DASHBOARD_VENDOR], summary)
    order = ("vendors", "products", "customers", "orders", "order_items", "payments")
    return _written_after_delete(spark, {t: tables[t] for t in order}, remaining)


def assign_order_ids(spark: SparkSession, source: str) -> DataFrame:
    """New order ids for every event record, above the largest clean order id,
    in (partition, offset) order."""
    events = read_order_event_table(spark, _event_source(source)).select("partition", "offset")
    top = clean(spark, source, "orders").agg(F.coalesce(F.max("id"), F.lit(0).cast("long"))).scalar()
    return loading.assign_ids(events, "partition", "offset", start_after=top, id_column="order_id")


# ----------------------------------------------------------------- streaming

def _event_source(source: str) -> RecordFolder:
    """The recorded topic, one file or a folder of part files.

    The pattern in the path makes Spark look it up either way; without one, a
    stream takes only a folder."""
    return RecordFolder(f"{source}/order_events.parque[t]")


def _parsed_table(spark: SparkSession, source: str) -> DataFrame:
    return stream_events.parse_order_events(read_order_event_table(spark, _event_source(source)))


def parse_order_events(spark: SparkSession, source: str) -> DataFrame:
    """Decode the whole topic as a stream from its earliest record."""
    out = work_dir(spark, "parsed-events")
    query = (
        stream_events.parse_order_events(read_order_events(spark, _event_source(source)))
        .writeStream.format("parquet")
        .option("path", f"{out}/data")
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{out}/data")


def encode_order_events(spark: SparkSession, source: str) -> DataFrame:
    return stream_events.encode_order_events(_parsed_table(spark, source))


def events_to_orders(spark: SparkSession, source: str) -> DataFrame:
    return stream_events.events_to_orders(_parsed_table(spark, source))


def rejected_order_events(spark: SparkSession, source: str) -> DataFrame:
    return stream_events.rejected_order_events(
        stream_events.events_to_orders(_parsed_table(spark, source)),
        clean(spark, source, "customers"), clean(spark, source, "vendors"),
    )


def _run_ingestion(spark: SparkSession, source: str) -> str:
    """Stage the clean reference tables, run the ingestion stream over the
    whole topic and return its output folder."""
    out = work_dir(spark, "ingest")
    for t in ("customers", "vendors"):
        clean(spark, source, t).select("id").distinct().write.mode("overwrite").parquet(f"{out}/clean/{t}")
    clean(spark, source, "orders").write.mode("overwrite").parquet(f"{out}/clean/orders")
    ids = {t: spark.read.parquet(f"{out}/clean/{t}") for t in ("customers", "vendors")}
    base = spark.read.schema(CLEAN_SCHEMAS["orders"]).parquet(f"{out}/clean/orders")
    query = ingest.start_ingestion(
        read_order_events(spark, _event_source(source)), base, ids["customers"], ids["vendors"],
        out, f"{out}/checkpoint", available_now=True,
    )
    query.awaitTermination()
    return out


def ingest_order_stream(spark: SparkSession, source: str) -> DataFrame:
    """Orders appended by streaming the whole topic into the orders table."""
    return ingest.ingested_orders(spark, _run_ingestion(spark, source))


def monthly_sales_after_ingest(spark: SparkSession, source: str) -> DataFrame:
    """Monthly sales over the clean orders plus the orders streamed in."""
    out = _run_ingestion(spark, source)
    base = spark.read.schema(CLEAN_SCHEMAS["orders"]).parquet(f"{out}/clean/orders")
    return reports.monthly_sales(ingest.all_orders(base, out))


def live_vendor_status_counts(spark: SparkSession, source: str) -> DataFrame:
    """Running counts per (vendor, status) after streaming the whole topic."""
    out = work_dir(spark, "live-counts")
    counts = live_counts.running_vendor_status_counts(read_order_events(spark, _event_source(source)))
    live_counts.emit_counts_to_folder(counts, f"{out}/counts", f"{out}/checkpoint", available_now=True).awaitTermination()
    return live_counts.latest_counts(spark, f"{out}/counts").orderBy("vendor_id", "status")


def publish_order_events(spark: SparkSession, source: str) -> DataFrame:
    """Re-encode the topic's complete events and publish them to a record
    folder; returns the published records."""
    out = work_dir(spark, "published")
    messages = stream_events.encode_order_events(_parsed_table(spark, source))
    publish.publish_order_events(messages, RecordFolder(out))
    return spark.read.parquet(out).select("topic", F.col("value").cast("string").alias("value"))


def late_event_share(spark: SparkSession, source: str) -> DataFrame:
    """Share of order events per day that arrive more than an hour late."""
    return stream_events.late_event_share(_parsed_table(spark, source))


def _live(spark: SparkSession, source: str, name: str, result: Callable[..., DataFrame]) -> DataFrame:
    """Stream the whole topic through a live result and return its last state."""
    out = work_dir(spark, name)
    for t in ("customers", "vendors"):
        clean(spark, source, t).select("id").distinct().write.parquet(f"{out}/{t}")
    known = [spark.read.schema("id long").parquet(f"{out}/{t}") for t in ("customers", "vendors")]
    live = result(read_order_events(spark, _event_source(source)), *known)
    live_counts.emit_counts_to_folder(live, f"{out}/result", f"{out}/checkpoint", available_now=True).awaitTermination()
    return live_counts.latest_counts(spark, f"{out}/result")


def live_hourly_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Orders and revenue per hour of event time, each message counted once."""
    return _live(spark, source, "live-revenue", live_revenue.hourly_revenue)


def live_order_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Each customer's orders in quick succession, to check bursts for fraud."""
    return _live(spark, source, "live-sessions", live_revenue.order_sessions)


# ---------------------------------------------------------------- whole jobs

def load_valid_rows(spark: SparkSession, source: str) -> DataFrame:
    """Load the valid rows of all six tables into a fresh warehouse."""
    out = work_dir(spark, "warehouse")
    return warehouse.load_valid(spark, warehouse.clean_frames(spark, source), f"{out}/tables", f"{out}/quarantine")


def warehouse_reports(spark: SparkSession, source: str) -> DataFrame:
    """The five standard reports over a fresh warehouse with the streamed orders."""
    out = work_dir(spark, "warehouse")
    warehouse.load_valid(spark, warehouse.clean_frames(spark, source), f"{out}/tables", f"{out}/quarantine")
    warehouse.stream_orders(spark, _event_source(source), f"{out}/tables", f"{out}/stream")
    return warehouse.warehouse_reports(spark, f"{out}/tables", f"{out}/reports")


def run_etl(spark: SparkSession, source: str) -> DataFrame:
    """Clean the five exports into a fresh folder; returns the audit."""
    return etl.run_etl(spark, source, f"{work_dir(spark, 'etl')}/clean")


def run_reports(spark: SparkSession, source: str) -> DataFrame:
    """Compute and export the five standard reports."""
    return reporting.run_reports(spark, clean(spark, source, "orders"), clean(spark, source, "products"),
                                 clean(spark, source, "payments"), f"{work_dir(spark, 'reports')}")


def dashboard_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Refresh every dashboard panel for the first half of 2024, all vendors."""
    tables = {t: clean(spark, source, t) for t in RAW_NAMES}
    return dashboard_job.dashboard_refresh(spark, tables, work_dir(spark, "dashboard"),
                                           DASHBOARD_START, DASHBOARD_END, dashboard.ALL_VENDORS)


def nightly_refresh(spark: SparkSession, source: str) -> DataFrame:
    """ETL, load, quality report and reports over the raw exports."""
    return nightly.nightly_refresh(spark, source, work_dir(spark, "nightly"))
