"""Connected components of links between ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.session import stored

LINKS_A_TASK = 100_000
"""Links that one task takes.  Fewer in all are joined and grouped without a shuffle."""


def components(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b): rows (id, component), the least id.

    Each pass moves every id to the first of those around it, and from there once
    more, and goes on with the links that are left between the places.  These shrink by a share each time,
    since the order of the ids changes from pass to pass, so all passes together
    read about as many rows as the first few, whatever the shape of the groups.
    """
    edges = stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "component-links")
    tasks = 1 + edges.count() // LINKS_A_TASK
    moves: list[DataFrame] = []
    while True:
        def place(name: str) -> Column:
            order = F.xxhash64(name, F.lit(len(moves))) if moves else F.col(name)
            return F.struct(order.alias("order"), F.col(name).alias("id"))

        both = edges.select("a", "b").union(edges.select("b", "a")).coalesce(tasks)
        first = both.groupBy("a").agg(F.min(place("b")).alias("first"))
        step = first.select(F.col("a").alias("id"), F.least("first", place("a"))["id"].alias("to"))
        moved = stored(step.withColumnRenamed("to", "near").join(step.withColumnRenamed("id", "near"), "near").select("id", "to"), "component-moves").coalesce(tasks)
        moves.append(moved)
        of_a, of_b = (moved.select(F.col("id").alias(name), F.col("to").alias(f"to_{name}")) for name in ("a", "b"))
        ends = edges.coalesce(tasks).join(of_a, "a").join(of_b, "b").where("to_a <> to_b")
        edges = stored(ends.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "component-links")
        if edges.isEmpty():
            break
    places = moves.pop()
    for moved in reversed(moves):
        later = places.select(F.col("id").alias("to"), F.col("to").alias("last"))
        places = moved.join(later, "to", "left").select("id", F.coalesce("last", "to").alias("to")).coalesce(tasks)
    places = stored(places, "component-places").coalesce(tasks)
    least = places.groupBy("to").agg(F.min("id").alias("component"))
    return stored(places.join(least, "to").select("id", "component"), "components")
