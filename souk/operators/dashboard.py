"""Dashboard queries: the date-range and vendor filter, headline counts,
rankings, daily volume, the two status and category panels, the vendor
picker and the recent-orders table with its joins.

Revenue per vendor name is aggregated per vendor id *before* the join to
vendors, so the join sees one row per vendor instead of every order, and the
vendor holding a large share of orders never becomes a hot join key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.functions import in_date_range
from souk.operators.reports import cents_to_decimal, products_per_category, revenue_sum

DEFAULT_RANGE_DAYS = 730
ALL_VENDORS = "All Vendors"


def date_range(start=None, end=None, today: dt.date | None = None) -> tuple[dt.date, dt.date]:
    """The dashboard's range: both bounds given, else the last 730 days up to
    ``today`` (also when only one bound is given)."""
    if start is not None and end is not None:
        return start, end
    if today is None:
        raise ValueError("give both bounds or today's date")
    return today - dt.timedelta(days=DEFAULT_RANGE_DAYS), today


def filter_orders(orders: DataFrame, start, end, vendor_id: int | None = None,
                  whole_end_day: bool = False) -> DataFrame:
    """Orders with ``start 00:00 <= order_date <= end 00:00`` (or the whole end
    day) and, when given, one vendor.  NULL dates are out."""
    cond = in_date_range("order_date", start, end, whole_end_day)
    if vendor_id is not None:
        cond = cond & (F.col("vendor_id") == F.lit(vendor_id))
    return orders.filter(cond)


def kpi_counts(vendors: DataFrame, products: DataFrame, customers: DataFrame,
               orders_in_range: DataFrame) -> DataFrame:
    """One row: vendor, product and customer rows, and orders in range.

    The four tables are tagged and unioned into a single global aggregate, so
    the answer is one row (zeros for empty tables) with no join.
    """
    tagged = (
        vendors.select(F.lit(0).alias("t"))
        .unionByName(products.select(F.lit(1).alias("t")))
        .unionByName(customers.select(F.lit(2).alias("t")))
        .unionByName(orders_in_range.select(F.lit(3).alias("t")))
    )
    return tagged.agg(
        F.count_if(F.col("t") == 0).alias("total_vendors"),
        F.count_if(F.col("t") == 1).alias("total_products"),
        F.count_if(F.col("t") == 2).alias("total_customers"),
        F.count_if(F.col("t") == 3).alias("total_orders"),
    )


def orders_with_vendor(orders: DataFrame, vendors: DataFrame) -> DataFrame:
    """Each order paired with every vendor row holding its vendor id."""
    v = vendors.select(F.col("id").alias("vendor_id"), F.col("name").alias("vendor_name"))
    return orders.join(v, "vendor_id").select(
        F.col("id").alias("order_id"), "vendor_id", "vendor_name", "order_date", "status", "total_amount"
    )


def top_vendor_names_by_revenue(orders_in_range: DataFrame, vendors: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` vendor names with the most revenue; vendors sharing a name
    form one row; ties by name."""
    per_vendor = (
        orders_in_range.filter(F.col("vendor_id").isNotNull())
        .groupBy("vendor_id")
        .agg(revenue_sum().alias("cents"))
    )
    names = vendors.filter(F.col("name").isNotNull()).select(F.col("id").alias("vendor_id"), "name")
    return (
        per_vendor.join(names, "vendor_id")
        .groupBy("name")
        .agg(F.sum("cents").alias("cents"))
        .orderBy(F.desc("cents"), F.asc("name"))
        .limit(n)
        .select(F.col("name").alias("vendor"), cents_to_decimal("cents").alias("revenue"))
    )


def daily_order_volume(orders_in_range: DataFrame) -> DataFrame:
    """Orders per calendar day; days without orders are absent."""
    return (
        orders_in_range.groupBy(F.to_date("order_date").alias("order_day"))
        .agg(F.count(F.lit(1)).alias("orders"))
        .orderBy("order_day")
    )


def payment_status_counts(payments: DataFrame) -> DataFrame:
    """Payments per status, most first; NULL status is its own row."""
    return (
        payments.groupBy("status")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc_nulls_last("status"))
    )


def category_counts(products: DataFrame) -> DataFrame:
    """Products per category, most first."""
    return products_per_category(products, count_name="count")


def vendor_directory(vendors: DataFrame) -> DataFrame:
    """Id and name of every vendor row, by name then id."""
    return vendors.select("id", "name").orderBy(F.asc_nulls_last("name"), F.asc("id"))


def resolve_vendor_names(vendors: DataFrame, chosen: DataFrame) -> DataFrame:
    """The lowest vendor id whose name equals the one chosen name exactly.

    ``chosen`` has one column ``name`` with at most one row.  No row comes back
    when nothing matches, the name is NULL, or it is the 'All Vendors' choice.
    """
    wanted = chosen.select("name").filter(F.col("name").isNotNull() & (F.col("name") != ALL_VENDORS))
    return (
        vendors.join(wanted, "name", "left_semi")
        .agg(F.min("id").alias("vendor_id"))
        .filter(F.col("vendor_id").isNotNull())
    )


def resolve_vendor(vendors: DataFrame, name: str | None) -> DataFrame:
    """``resolve_vendor_names`` for a name given as text."""
    spark = vendors.sparkSession
    chosen = spark.createDataFrame([(name,)], "name string")
    return resolve_vendor_names(vendors, chosen)


def order_details(orders: DataFrame, customers: DataFrame, vendors: DataFrame) -> DataFrame:
    """Orders with their customer's and vendor's names (inner joins: an order
    lacking either is left out; one row per matching triple)."""
    c = customers.select(F.col("id").alias("customer_id"), F.col("name").alias("customer"))
    v = vendors.select(F.col("id").alias("vendor_id"), F.col("name").alias("vendor"))
    return (
        orders.join(c, "customer_id")
        .join(v, "vendor_id")
        .select(F.col("id").alias("order_id"), "customer", "vendor", "order_date", "status", "total_amount")
    )


def recent_orders(orders_in_range: DataFrame, customers: DataFrame, vendors: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest orders with names, ties by order id."""
    return (
        order_details(orders_in_range, customers, vendors)
        .orderBy(F.desc("order_date"), F.asc("order_id"))
        .limit(n)
    )
