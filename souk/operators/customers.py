"""Who the customers are, whether they come back and what they are worth."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.operators.components import components
from souk.operators.reports import cents_to_decimal, half_up_quotient, revenue_sum
from souk.session import stored

CUTS = 200
"""Blocks that the values of a measure are cut into for ranking them."""


def known_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Dated orders of customers that exist."""
    ids = customers.select(F.col("id").alias("customer_id")).distinct()
    return orders.filter(F.col("order_date").isNotNull()).join(ids, "customer_id", "left_semi")


def merge_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """(customer_id, master_id, accounts, person_orders) of every customer id.

    Ids that share an e-mail, directly or through others, are one person, whose
    smallest id is the master.  Each e-mail links its ids to its smallest one, so
    an address that very many accounts share makes no more links than accounts.
    """
    emails = customers.filter("email is not null and email <> ''").select("id", "email").distinct()
    first = emails.groupBy("email").agg(F.min("id").alias("a"))
    same = components(emails.join(first, "email").filter("id <> a").select("a", F.col("id").alias("b")))
    of_customer = orders.groupBy(F.col("customer_id").alias("id")).agg(F.count(F.lit(1)).alias("orders"))
    ids = stored(
        customers.select("id").distinct().join(same, "id", "left").join(of_customer, "id", "left")
        .select(F.col("id").alias("customer_id"), F.coalesce("component", "id").alias("master_id"), F.coalesce("orders", F.lit(0)).alias("orders")),
        "persons",
    )
    persons = ids.groupBy("master_id").agg(F.count(F.lit(1)).alias("accounts"), F.sum("orders").alias("person_orders"))
    return ids.drop("orders").join(persons, "master_id").select("customer_id", "master_id", "accounts", "person_orders")


def orders_of_masters(orders: DataFrame, masters: DataFrame) -> DataFrame:
    """The orders with each customer id replaced by its master; unknown and NULL
    customers stay as they are."""
    moved = masters.filter("customer_id <> master_id").select("customer_id", "master_id")
    joined = orders.join(moved, "customer_id", "left")
    return joined.withColumn("customer_id", F.coalesce("master_id", "customer_id")).select(orders.columns)


def customer_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Monthly cohorts by first order: how many of their customers order in each
    later month, and the share of the cohort in percent (half up)."""
    dated = orders.filter("order_date is not null and customer_id is not null")
    months = dated.select("customer_id", F.trunc(F.col("order_date").cast("date"), "month").alias("day")).distinct()
    # The months of a year are the bits of one number, so that a customer has one row a
    # year to join and sort, however often they order.  Each month is there once, so that
    # the sum sets its bit.  ``first`` counts months from year 0.
    years = months.groupBy("customer_id", F.year("day").alias("year")).agg(
        F.sum(F.expr("shiftleft(1, month(day) - 1)")).alias("months"), F.min(F.year("day") * 12 + F.month("day") - 1).alias("first"))
    ids = customers.select(F.col("id").alias("customer_id")).distinct()
    cohort = F.min("first").over(Window.partitionBy("customer_id"))
    alike = years.join(ids, "customer_id").select(cohort.alias("cohort"), "year", "months").groupBy("cohort", "year", "months").agg(F.count(F.lit(1)).alias("n"))
    active = alike.select("cohort", "n", "year", F.explode(F.expr("filter(sequence(0, 11), m -> getbit(months, m) = 1)")).alias("month"))
    since = F.col("year") * 12 + F.col("month") - F.col("cohort")
    # Every customer orders in the cohort's own month, so its count is the cohort's size.
    counts = active.groupBy(F.expr("make_date(cast(cohort div 12 as int), cohort % 12 + 1, 1)").alias("cohort_month"), since.alias("months_since")).agg(F.sum("n").alias("active_customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    share = half_up_quotient(F.col("active_customers") * 100, F.col("cohort_size"), 2).cast("decimal(5,2)")
    return counts.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active_customers", share.alias("retention_percentage")
    ).orderBy("cohort_month", "months_since")


def _scores(people: DataFrame, measure: str, score: str) -> DataFrame:
    """(measure, score) for each of its values: 1 + floor(5 * the share of people below it).

    Values are counted first and ranked in blocks between approximate quantiles,
    so no task sorts them all and equal values are never apart.
    """
    values = stored(people.groupBy(measure).agg(F.count(F.lit(1)).alias("n")), f"values-{measure}")
    cuts = values.agg(F.percentile_approx(measure, [k / CUTS for k in range(1, CUTS)], 10_000)).scalar()
    placed = values.withColumn("cuts", cuts).withColumn("block", F.expr(f"size(filter(cuts, c -> c < {measure}))")).drop("cuts")
    sizes = placed.groupBy("block").agg(F.sum("n").alias("size"))
    earlier = F.sum("size").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    blocks = sizes.select("block", F.coalesce(earlier, F.lit(0)).alias("before"), F.sum("size").over(Window.partitionBy()).alias("total"))
    within = F.sum("n").over(Window.partitionBy("block").orderBy(measure).rowsBetween(Window.unboundedPreceding, -1))
    ranked = placed.withColumn("within", F.coalesce(within, F.lit(0))).join(blocks, "block")
    return ranked.select(measure, F.expr("cast(1 + 5 * (before + within) div total as int)").alias(score))


def customer_value_scores(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each customer's last order, orders and revenue, and a score from 1 to 5 for
    each of them.  Equal values have equal scores."""
    people = stored(
        known_orders(orders, customers).groupBy("customer_id")
        .agg(F.max("order_date").alias("last_order"), F.count(F.lit(1)).alias("orders"), revenue_sum().alias("cents"))
        .select("customer_id", "last_order", "orders", cents_to_decimal("cents").alias("revenue")),
        "customer-values",
    )
    scored = people
    for measure, score in (("last_order", "recency_score"), ("orders", "frequency_score"), ("revenue", "revenue_score")):
        scored = scored.join(_scores(people, measure, score), measure)
    return scored.select(*people.columns, "recency_score", "frequency_score", "revenue_score")
