"""The standard batch reports over cleaned tables.

Money is summed exactly as whole cents in a decimal and shown as ``decimal(22,2)``.  Every ranking has a tie-breaker so
results do not depend on partitioning.  No report filters on status: a
cancelled order still counts as revenue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.functions import to_cents


def cents_to_decimal(cents: Column | str, precision: int = 22) -> Column:
    """A whole number of cents as ``decimal(precision, 2)``, exactly."""
    c = F.col(cents) if isinstance(cents, str) else cents
    return (c.cast(f"decimal({precision},0)") / 100).cast(f"decimal({precision},2)")


def revenue_sum(amount: str = "total_amount") -> Column:
    """Exact sum of a cents-rounded double amount, in cents."""
    return F.sum(to_cents(amount))


def half_up_quotient(numerator: Column, denominator: Column, scale: int) -> Column:
    """``numerator / denominator`` rounded half up to ``scale`` places, for a
    non-negative numerator and positive denominator, computed in integers."""
    factor = 10 ** scale
    n = numerator.cast("decimal(38,0)")
    d = denominator.cast("decimal(38,0)")
    top = n * (2 * factor) + d
    bottom = d * 2
    # (top - top mod bottom) is a multiple of bottom, so this division is exact.
    q = ((top - F.pmod(top, bottom)) / bottom).cast("decimal(38,0)")
    return q / F.lit(factor)


def top_vendors_by_revenue(orders: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` vendor ids with the highest order revenue, highest first."""
    return (
        orders.filter(F.col("vendor_id").isNotNull())
        .groupBy("vendor_id")
        .agg(revenue_sum().alias("cents"))
        .orderBy(F.desc("cents"), F.asc("vendor_id"))
        .limit(n)
        .select("vendor_id", cents_to_decimal("cents").alias("total_revenue"))
    )


def products_per_category(products: DataFrame, count_name: str = "product_count") -> DataFrame:
    """Product rows per category, most first (the report historically titled
    orders per category, which counts products)."""
    return (
        products.groupBy("category")
        .agg(F.count(F.lit(1)).alias(count_name))
        .orderBy(F.desc(count_name), F.asc("category"))
    )


def monthly_sales(orders: DataFrame) -> DataFrame:
    """Orders and revenue per calendar month of ``order_date``; empty months
    are absent and undated orders left out."""
    return (
        orders.filter(F.col("order_date").isNotNull())
        .groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("total_orders"), revenue_sum().alias("cents"))
        .orderBy("year", "month")
        .select("year", "month", "total_orders", cents_to_decimal("cents").alias("total_revenue"))
    )


def avg_order_value_by_vendor(orders: DataFrame) -> DataFrame:
    """Average order amount per vendor as ``decimal(16,6)``, rounded half up
    from the exact quotient, highest first."""
    grouped = (
        orders.filter(F.col("vendor_id").isNotNull())
        .groupBy("vendor_id")
        .agg(revenue_sum().alias("cents"), F.count(F.lit(1)).alias("n"))
    )
    # cents / n / 100 to six places == (cents / n) to four places, shifted.
    avg = half_up_quotient(F.col("cents"), F.col("n"), 4) / 100
    return (
        grouped.select("vendor_id", avg.cast("decimal(16,6)").alias("avg_order_value"))
        .orderBy(F.desc("avg_order_value"), F.asc("vendor_id"))
    )


def payment_status_share(payments: DataFrame) -> DataFrame:
    """Payments per status and their share of all payments in percent,
    rounded half up to two places; NULL status is its own row."""
    counts = payments.groupBy("status").agg(F.count(F.lit(1)).alias("count"))
    # The grand total is taken over the grouped rows (one per status), so the
    # window that spans them all stays tiny.
    total = F.sum("count").over(Window.partitionBy())
    share = half_up_quotient(F.col("count") * 100, total, 2).cast("double")
    return (
        counts.select("status", "count", share.alias("percentage"))
        .orderBy(F.desc("count"), F.asc_nulls_last("status"))
    )


def payment_method_share(payments: DataFrame) -> DataFrame:
    """Payments per method text and their share of all payments in percent
    (half up to two places); NULL method is its own row.  Shows which ways of
    paying customers use, variants such as ``Upi `` included, so the mix of
    clean and unclean method values is visible."""
    counts = payments.groupBy("method").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    share = half_up_quotient(F.col("count") * 100, total, 2).cast("double")
    return (
        counts.select("method", "count", share.alias("percentage"))
        .orderBy(F.desc("count"), F.asc_nulls_last("method"))
    )


def monthly_vendor_revenue(orders: DataFrame) -> DataFrame:
    """Orders and revenue per vendor and calendar month of the order date,
    the series behind a per-vendor trend chart.  Undated orders and orders
    without a vendor are left out; empty months are absent."""
    return (
        orders.filter(F.col("order_date").isNotNull() & F.col("vendor_id").isNotNull())
        .groupBy("vendor_id", F.year("order_date").alias("year"), F.month("order_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("total_orders"), revenue_sum().alias("cents"))
        .orderBy("vendor_id", "year", "month")
        .select("vendor_id", "year", "month", "total_orders", cents_to_decimal("cents").alias("total_revenue"))
    )


def vendor_payment_reconciliation(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per vendor and month of the order date: orders and revenue next to the
    completed payments of those orders, with unpaid and over-paid orders.

    Payments are summed by order id before they meet the orders, and order rows
    with one id are one order in a group, so no payment counts twice there.
    """
    paid = payments.filter("status = 'completed' and order_id is not null").groupBy(F.col("order_id").alias("id")).agg(revenue_sum("amount").alias("paid"))
    by_id = orders.filter(F.col("order_date").isNotNull()).groupBy(
        "id", "vendor_id", F.year("order_date").alias("year"), F.month("order_date").alias("month")
    ).agg(F.count(F.lit(1)).alias("rows"), revenue_sum().alias("cents"))
    return by_id.join(paid, "id", "left").groupBy("vendor_id", "year", "month").agg(
        F.sum("rows").alias("total_orders"), F.sum("cents").alias("cents"), F.coalesce(F.sum("paid"), F.lit(0)).alias("paid"),
        F.count_if(F.col("paid").isNull()).alias("unpaid_orders"), F.count_if(F.col("paid") > F.col("cents")).alias("overpaid_orders"),
    ).select("vendor_id", "year", "month", "total_orders", cents_to_decimal("cents").alias("total_revenue"),
             cents_to_decimal("paid").alias("paid_amount"), "unpaid_orders", "overpaid_orders")


def orders_per_category(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct orders with at least one item in each product category.

    An item belongs to the category of every product row with its id; items
    of unknown products are left out.  The distinct count is planned as an
    aggregate on (category, order_id) first, so a large category spreads
    across many tasks.
    """
    items = order_items.filter(F.col("product_id").isNotNull()).select("order_id", "product_id")
    cats = products.select(F.col("id").alias("product_id"), "category")
    return (
        items.join(cats, "product_id")
        .groupBy("category")
        .agg(F.count_distinct("order_id").alias("order_count"))
        .orderBy(F.desc("order_count"), F.asc("category"))
    )


def daily_sales_summary(orders: DataFrame, order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Per calendar day and vendor: orders, revenue, average order value and
    the category with the largest item subtotal (ties to the smaller name).

    Items are first reduced to one subtotal per (order id, category) and held
    as one short list per order, so the orders are read once, for their amounts
    and their categories alike.  NULL vendor ids form their own group.
    """
    dated = orders.filter(F.col("order_date").isNotNull()).select(
        "id", F.to_date("order_date").alias("summary_date"), "vendor_id", "total_amount"
    )
    item_cats = (
        order_items.filter(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
        .select("order_id", "product_id", "subtotal")
        .join(products.select(F.col("id").alias("product_id"), "category"), "product_id")
        .groupBy("order_id", "category")
        .agg(F.sum(F.coalesce("subtotal", F.lit(0).cast("decimal(12,2)"))).alias("subtotal"))
        .groupBy("order_id")
        .agg(F.collect_list(F.struct("category", "subtotal")).alias("cats"))
    )
    # One row per order and category; an order counts at its first row only.
    rows = dated.join(item_cats, dated.id == item_cats.order_id, "left").select(
        "summary_date", "vendor_id", "total_amount", F.posexplode_outer("cats").alias("at", "cat")
    )
    first = F.coalesce(F.col("at"), F.lit(0)) == 0
    by_category = rows.groupBy("summary_date", "vendor_id", F.col("cat.category").alias("category")).agg(
        F.count_if(first).alias("n"),
        F.sum(F.when(first, to_cents("total_amount"))).alias("cents"),
        F.sum("cat.subtotal").alias("subtotal"),
    )
    # The largest subtotal wins; among equals the smaller category text.
    best = F.when(F.col("subtotal").isNotNull(), F.struct((-F.col("subtotal")).alias("neg"), F.col("category").alias("category")))
    return by_category.groupBy("summary_date", "vendor_id").agg(
        F.sum("n").alias("n"), F.sum("cents").alias("cents"), F.min(best).getField("category").alias("top_category")
    ).select(
        "summary_date", "vendor_id",
        F.col("n").cast("int").alias("total_orders"),
        cents_to_decimal("cents", 14).alias("total_revenue"),
        cents_to_decimal(half_up_quotient(F.col("cents"), F.col("n"), 0).cast("decimal(20,0)"), 10).alias("avg_order_value"),
        "top_category",
    )


DAILY_SUMMARY_COLUMNS = ("summary_date", "vendor_id", "total_orders", "total_revenue", "avg_order_value", "top_category")


def save_daily_sales_summary(summary: DataFrame, path: str) -> None:
    """Write the summary partitioned by day, replacing only the days present
    in ``summary``: a rerun over recomputed days replaces their rows instead
    of adding to them, and other days stay as they are."""
    # One task per day writes that day's rows (at most one row per vendor), so
    # each day folder holds one file instead of one per upstream task.
    (
        summary.select(*DAILY_SUMMARY_COLUMNS)
        .repartition("summary_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("summary_date")
        .parquet(path)
    )


def read_daily_sales_summary(spark, path: str) -> DataFrame:
    """The stored summary in its column order."""
    schema = ("vendor_id bigint, total_orders int, total_revenue decimal(14,2), avg_order_value decimal(10,2), "
              "top_category string, summary_date date")
    return spark.read.schema(schema).parquet(path).select(*DAILY_SUMMARY_COLUMNS)
