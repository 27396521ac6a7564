"""What sells together, what to recommend and how much to reorder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.operators.customers import known_orders
from souk.operators.loading import assign_ids
from souk.session import stored

PERIOD = 28
PERIODS = 13


def bought_together(items: DataFrame, products: DataFrame, support: int = 3) -> DataFrame:
    """Ordered pairs of products that at least ``support`` orders hold together,
    with confidence and lift.

    A product in fewer orders can't be in such a pair, so rare ones go before
    baskets are paired with themselves; that leaves few pairs to a basket.  A product
    in very many orders is only a part of the key of its pairs' counts.
    """
    known = products.select(F.col("id").alias("product_id")).distinct()
    baskets = stored(items.filter("order_id is not null").select("order_id", "product_id").distinct().join(known, "product_id", "left_semi"), "baskets")
    total = baskets.agg(F.count_distinct("order_id")).scalar()
    held = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders")).filter(F.col("orders") >= support)
    common = baskets.join(held, "product_id", "left_semi")
    other = common.select("order_id", F.col("product_id").alias("companion_id"))
    pairs = common.join(other, "order_id").filter("product_id < companion_id").groupBy("product_id", "companion_id").agg(F.count(F.lit(1)).alias("shared_orders"))
    frequent = pairs.filter(F.col("shared_orders") >= support)
    both = frequent.unionByName(frequent.select(F.col("companion_id").alias("product_id"), F.col("product_id").alias("companion_id"), "shared_orders"))
    of_companion = held.select(F.col("product_id").alias("companion_id"), F.col("orders").alias("companion_orders"))
    shared = F.col("shared_orders")
    return both.join(held, "product_id").join(of_companion, "companion_id").select(
        "product_id", "companion_id", "shared_orders", (shared / F.col("orders")).alias("confidence"),
        ((shared * total).cast("double") / (F.col("orders") * F.col("companion_orders"))).alias("lift"),
    )


def purchases(orders: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """(customer_id, product_id, bought_at): when a customer first bought a product."""
    known = products.select(F.col("id").alias("product_id")).distinct()
    sold = items.select("order_id", "product_id").distinct().join(known, "product_id", "left_semi")
    placed = known_orders(orders, customers).select(F.col("id").alias("order_id"), "customer_id", "order_date")
    return placed.join(sold, "order_id").groupBy("customer_id", "product_id").agg(F.min("order_date").alias("bought_at"))


def recommend_products(bought: DataFrame, products: DataFrame, n: int = 10, considered: int = 30, shrinkage: float = 20.0) -> DataFrame:
    """(customer_id, rank, product_id, score): ``n`` products for every customer in
    ``bought`` (distinct customer_id, product_id) that they haven't bought.

    The score is a product's popularity times the customer's taste for its
    category: the category's share in their purchases, drawn towards its share in
    all purchases, over that share.  It is taken over the ``considered`` most popular
    products and one more for each product the customer has, so ``n`` are always
    left if there are so many products.
    """
    counts = bought.groupBy(F.col("product_id").alias("id")).agg(F.count(F.lit(1)).alias("buyers"))
    catalogue = products.groupBy("id").agg(F.min("category").alias("category")).join(counts, "id", "left").withColumn("less", -F.coalesce("buyers", F.lit(0)))
    placed = stored(assign_ids(catalogue, "less", "id", id_column="place"), "popular-products")
    popular = placed.select("place", F.col("id").alias("product_id"), "category", (-F.col("less")).alias("buyers"))
    by_category = bought.join(popular.select("product_id", "category"), "product_id").groupBy("customer_id", "category").agg(F.count(F.lit(1)).alias("own"))
    every = by_category.groupBy("category").agg(F.sum("own").alias("of_category"))
    share = every.select("category", (F.col("of_category") / F.sum("of_category").over(Window.partitionBy())).alias("share"))
    people = bought.groupBy("customer_id").agg(F.count(F.lit(1)).alias("has"))
    seen = people.select("customer_id", "has", F.explode(F.sequence(F.lit(1).cast("long"), F.col("has") + max(considered, n))).alias("place"))
    reach = people.agg(F.max("has") + max(considered, n)).scalar()
    offered = seen.join(popular.filter(F.col("place") <= reach), "place").join(bought, ["customer_id", "product_id"], "left_anti")
    rated = offered.join(share, "category", "left").join(by_category, ["customer_id", "category"], "left")
    taste = (F.coalesce("own", F.lit(0)) / F.coalesce("share", F.lit(1.0)) + shrinkage) / (F.col("has") + shrinkage)
    score = (F.col("buyers") * taste).alias("score")
    best = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc("score"), "place"))
    return rated.select("customer_id", "product_id", "place", score).withColumn("rank", best).filter(F.col("rank") <= n).select(
        "customer_id", "rank", "product_id", "score")


def restock_products(products: DataFrame, items: DataFrame, orders: DataFrame, day: dt.date) -> DataFrame:
    """(product_id, stock, expected_units, reorder_units) for the four weeks from ``day``.

    A product is expected to sell as many units as in the average of the last 13
    periods of four weeks, or of as many as the sales before ``day`` cover.
    """
    dates = orders.filter("order_date is not null").groupBy(F.col("id").alias("order_id")).agg(F.min("order_date").alias("sold_at"))
    start = F.lit(day).cast("timestamp_ntz")
    age = F.datediff(F.lit(day), F.col("sold_at").cast("date"))
    sold = items.select("order_id", "product_id", "quantity").join(dates, "order_id").filter((F.col("sold_at") < start) & (age <= PERIOD * PERIODS))
    units = stored(sold.groupBy("product_id").agg(F.sum("quantity").alias("units"), F.max(age).alias("oldest")), "units-sold")
    periods = units.agg(F.greatest(F.lit(1), F.ceil(F.max("oldest") / PERIOD))).scalar()
    stock = products.groupBy(F.col("id").alias("product_id")).agg(F.min("stock").alias("stock"))
    expected = F.coalesce(F.col("units") / periods, F.lit(0.0)).alias("expected_units")
    return stock.join(units, "product_id", "left").select("product_id", "stock", expected).withColumn(
        "reorder_units", F.greatest(F.lit(0), F.ceil(F.col("expected_units") - F.col("stock"))).cast("long"))
