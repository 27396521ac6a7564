"""Data-quality checks over the raw order and payment rows.

Each check returns the offending rows; ``quality_report`` grades them.  The
checks read the raw rows (repeats included) with the order amount parsed but
not rounded or filtered, so they see what the cleaners would have to fix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.operators.cleaning import parse_order_amounts

OUTLIER_SIGMAS = 3


def negative_amount_orders(orders: DataFrame) -> DataFrame:
    """Orders whose parsed amount is below zero; NULL is not flagged."""
    return orders.filter(F.col("total_amount") < 0)


def orphans(child: DataFrame, key: str, parent: DataFrame, parent_key: str = "id") -> DataFrame:
    """Child rows whose key is NULL or equals no parent key."""
    parents = parent.select(F.col(parent_key).alias("__parent")).filter(F.col("__parent").isNotNull()).distinct()
    return child.join(parents, child[key] == parents["__parent"], "left_anti")


def orders_without_vendor(orders: DataFrame, vendors: DataFrame) -> DataFrame:
    """Orders whose vendor id is NULL or unknown."""
    return orphans(orders, "vendor_id", vendors)


def payments_without_order(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payments whose order id is NULL or unknown."""
    return orphans(payments, "order_id", orders)


def duplicate_order_ids(orders: DataFrame) -> DataFrame:
    """Every order row whose id is held by two or more rows.

    Ids are counted with a partial aggregate, and only the repeated ids are
    joined back, so a heavily repeated id never lands whole in one task.
    """
    repeated = (
        orders.groupBy("id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).select("id")
    )
    return orders.join(repeated, "id", "left_semi")


def outlier_threshold(orders: DataFrame, sigmas: float = OUTLIER_SIGMAS) -> DataFrame:
    """One row: mean + ``sigmas`` sample standard deviations of the amounts
    (NULL with fewer than two amounts)."""
    return orders.agg(
        (F.avg("total_amount") + F.lit(sigmas) * F.stddev_samp("total_amount")).alias("threshold")
    )


def amount_outliers(orders: DataFrame, sigmas: float = OUTLIER_SIGMAS) -> DataFrame:
    """Orders with an amount strictly above the outlier threshold (upper tail
    only), with the threshold rounded to cents.

    The threshold is a one-row aggregate used as a scalar subquery: Spark
    computes it once and compares each row with the constant.
    """
    threshold = outlier_threshold(orders, sigmas).scalar()
    return orders.filter(F.col("total_amount") > threshold).withColumn("threshold", F.round(threshold, 2))


CHECKS = ("negative_amounts", "orphan_vendor_orders", "duplicate_order_ids", "orphan_payments", "outliers")


def quality_report(raw_orders: DataFrame, raw_vendors: DataFrame, raw_payments: DataFrame) -> DataFrame:
    """Grade the five checks: FAIL for offending rows in the first four, WARN
    for outliers, else PASS; WARN counts as passed.  A FAIL does not stop the
    other checks."""
    orders = parse_order_amounts(raw_orders)
    threshold = outlier_threshold(orders).scalar()
    amount = F.col("total_amount")
    by_vendor = (
        orders.select("vendor_id", (amount < 0).alias("negative"), (amount > threshold).alias("outlier"))
        .groupBy("vendor_id")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("negative").alias("negatives"), F.count_if("outlier").alias("outliers"))
    )
    vendors = raw_vendors.filter(F.col("id").isNotNull()).select(F.col("id").alias("known")).distinct()
    of_vendors = by_vendor.join(vendors, F.col("vendor_id") == F.col("known"), "left").agg(
        F.sum("negatives").alias("negative_amounts"),
        F.sum(F.when(F.col("known").isNull(), F.col("n"))).alias("orphan_vendor_orders"),
        F.sum("outliers").alias("outliers"),
    )
    # Both users of the ids keep their counts, so that Spark computes them once.
    ids = orders.filter(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    repeated = ids.agg(F.sum(F.when(F.col("n") > 1, F.col("n"))).alias("duplicate_order_ids"))
    paid = raw_payments.groupBy("order_id").agg(F.count(F.lit(1)).alias("payments"))
    unpaired = paid.join(ids, F.col("order_id") == F.col("id"), "left").agg(
        F.sum(F.when(F.col("n").isNull(), F.col("payments"))).alias("orphan_payments")
    )

    def counts(found: DataFrame) -> DataFrame:
        """One report row per column of a one-row frame."""
        return found.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("check_name"), F.coalesce(c, F.lit(0)).alias("offending_rows")) for c in found.columns
        ])))

    report = counts(of_vendors).unionByName(counts(repeated)).unionByName(counts(unpaired)).withColumn(
        "threshold", F.when(F.col("check_name") == "outliers", F.round(threshold, 2))
    )
    status = (
        F.when(F.col("offending_rows") == 0, "PASS")
        .when(F.col("check_name") == "outliers", "WARN")
        .otherwise("FAIL")
    )
    # Five rows, so one window over all of them is cheap.
    passed = F.sum(F.when(F.col("status") != "FAIL", 1).otherwise(0)).over(Window.partitionBy())
    return (
        report.withColumn("status", status)
        .withColumn("checks_passed", passed.cast("int"))
        .select("check_name", "status", "offending_rows", "threshold", "checks_passed",
                F.lit(len(CHECKS)).alias("checks_total"))
    )
