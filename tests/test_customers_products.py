"""Customer, product, spelling and history operators against plain versions, on
rows made up for the tests and on the sample tables."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from souk.operators import customers, products, spelling
from souk.plans import jobs, product_history
from souk.schema import CLEAN_SCHEMAS
from tests.plans import plan_text

DAY = dt.datetime(2024, 10, 1)
T = dt.datetime(2024, 1, 5)


def _orders(spark, rows):
    """Orders (id, customer_id, order_date, amount) of one vendor."""
    return spark.createDataFrame([(i, c, 1, t, "pending", float(a), 1, 2024) for i, c, t, a in rows], CLEAN_SCHEMAS["orders"])


def _customers(spark, rows):
    return spark.createDataFrame([(i, "n", e, "c", None) for i, e in rows], CLEAN_SCHEMAS["customers"])


def _products(spark, ids, category="c"):
    return spark.createDataFrame([(i, "n", category, 1.0, 1, 5) for i in ids], CLEAN_SCHEMAS["products"])


def test_long_chains_of_shared_emails_are_one_person(spark):
    chain = [(i, f"mail{k}") for i in range(300, 360) for k in (i, i + 1)]
    rows = chain + [(i, "popular") for i in range(1000, 1200)] + [(1, None), (2, None), (3, ""), (4, "")]
    orders = _orders(spark, [(1, 359, T, 1), (2, 300, T, 1), (3, None, T, 1), (4, 77, T, 1), (5, 2, T, 1)])
    masters = customers.merge_customers(_customers(spark, rows), orders)
    found = {r.customer_id: (r.master_id, r.accounts, r.person_orders) for r in masters.collect()}
    expected = {i: (300, 60, 2) for i in range(300, 360)} | {i: (1000, 200, 0) for i in range(1000, 1200)}
    assert found == expected | {1: (1, 1, 0), 2: (2, 1, 1), 3: (3, 1, 0), 4: (4, 1, 0)}
    moved = customers.orders_of_masters(orders, masters)
    assert moved.columns == orders.columns and {r.id: r.customer_id for r in moved.collect()} == {1: 300, 2: 300, 3: None, 4: 77, 5: 2}
    assert customers.merge_customers(_customers(spark, []), orders).count() == 0


def test_scores_follow_ranks_with_many_ties(spark):
    rng = random.Random(1)
    rows = [(k, rng.randrange(400), T + dt.timedelta(hours=rng.randrange(300)), rng.choice([1, 5, rng.randrange(1000)])) for k in range(900)]
    found = customers.customer_value_scores(_orders(spark, rows), _customers(spark, [(i, None) for i in range(390)])).collect()
    for value, score in (("last_order", "recency_score"), ("orders", "frequency_score"), ("revenue", "revenue_score")):
        values = sorted(r[value] for r in found)
        assert all(r[score] == 1 + 5 * values.index(r[value]) // len(values) for r in found)
    assert len(found) == len({c for _, c, _, _ in rows if c < 390})


def test_pairs_with_one_very_frequent_product(spark):
    rng, items = random.Random(2), []
    for order in range(400):
        items += [(order, p) for p in {3, *rng.choices(range(10, 60), k=rng.randint(0, 4))}]
    rows = [(k, o, p, 1, None, None) for k, (o, p) in enumerate(items * 2 + [(None, 3), (None, 10), (1, 999)])]
    found = products.bought_together(spark.createDataFrame(rows, "id long, order_id long, product_id long, quantity int, unit_price decimal(12,2), subtotal decimal(22,2)"),
                                     _products(spark, [3, *range(10, 60)])).collect()
    baskets = defaultdict(set)
    for order, product in items:
        baskets[order].add(product)
    alone, pairs = Counter(p for b in baskets.values() for p in b), Counter((a, b) for x in baskets.values() for a in x for b in x if a != b)
    assert {(r.product_id, r.companion_id): (r.shared_orders, r.confidence) for r in found} == {k: (n, n / alone[k[0]]) for k, n in pairs.items() if n >= 3}
    assert all(r.lift == pytest.approx(r.shared_orders * 400 / alone[r.product_id] / alone[r.companion_id]) for r in found)


def test_recommendations_against_the_popularity_list(spark, medium):
    catalogue = jobs.clean_products(spark, medium)
    every = products.purchases(jobs.clean_orders(spark, medium), jobs.clean_order_items(spark, medium), jobs.clean_customers(spark, medium), catalogue).collect()
    bought, later = defaultdict(set), defaultdict(set)
    for r in every:
        (bought if r.bought_at < DAY else later)[r.customer_id].add(r.product_id)
    ids = {r.id for r in catalogue.select("id").collect()}
    popular = Counter(p for x in bought.values() for p in x)
    ranking = sorted(ids, key=lambda p: (-popular[p], p))
    plain = sum(len(later[c] & set([p for p in ranking if p not in has][:10])) for c, has in bought.items())
    found = defaultdict(list)
    for r in sorted(jobs.recommend_products(spark, medium).collect(), key=lambda r: r.rank):
        found[r.customer_id].append(r)
    assert found.keys() == bought.keys()
    for customer, rows in found.items():
        chosen = [r.product_id for r in rows]
        assert [r.rank for r in rows] == list(range(1, 1 + min(10, len(ids - bought[customer]))))
        assert len(set(chosen)) == len(chosen) and not set(chosen) & bought[customer]
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))
    assert sum(len(later[c] & {r.product_id for r in rows}) for c, rows in found.items()) >= 0.8 * plain > 0


def test_customer_who_has_almost_everything_gets_the_rest(spark):
    bought = spark.createDataFrame([(1, p) for p in range(95)] + [(2, 99)] + [(3, p) for p in range(100)], "customer_id long, product_id long")
    found = products.recommend_products(bought, _products(spark, range(100)))
    assert {r.product_id for r in found.filter("customer_id = 1").collect()} == set(range(95, 100))
    assert {r.customer_id: r["count"] for r in found.groupBy("customer_id").count().collect()} == {1: 5, 2: 10}


def test_forecast_is_nearer_than_repeating_the_last_four_weeks(spark, medium):
    sold_at: dict = {}
    for r in jobs.clean_orders(spark, medium).filter("order_date is not null").collect():
        sold_at[r.id] = min(r.order_date, sold_at.get(r.id, r.order_date))
    before, after, month = Counter(), Counter(), dt.timedelta(days=28)
    for r in jobs.clean_order_items(spark, medium).collect():
        t = sold_at.get(r.order_id)
        if t and DAY - month <= t < DAY + month:
            (before if t < DAY else after)[r.product_id] += r.quantity
    found = jobs.restock_products(spark, medium).collect()
    error = sum(abs(r.expected_units - after[r.product_id]) for r in found)
    assert error <= 0.9 * sum(abs(before[r.product_id] - after[r.product_id]) for r in found)
    assert all(r.expected_units >= 0 <= r.reorder_units and r.stock + r.reorder_units >= r.expected_units for r in found)
    assert all(r.reorder_units == 0 or r.stock + r.reorder_units - 1 < r.expected_units for r in found)


def test_variants_get_one_spelling(spark):
    values = ["Shipped ", "shipped", "SHIPPED", "Lost", "lost", "lost ", " odd ", "Odd", "odd", "ÉTÉ", "été", "été", None]
    rows = spark.createDataFrame([(i, 1, 1, T, v, 1.0, 1, 2024) for i, v in enumerate(values)], CLEAN_SCHEMAS["orders"])
    found = spelling.canonical_spellings(rows, "orders", "status")
    expected = {"Shipped ": "shipped", "shipped": "shipped", "SHIPPED": "shipped", "Lost": "lost", "lost": "lost", "lost ": "lost",
                " odd ": "odd", "Odd": "odd", "odd": "odd", "ÉTÉ": "été", "été": "été"}
    assert {r.value: r.canonical for r in found.collect()} == expected
    once = spelling.harmonize(rows, "orders", found)
    assert once.columns == rows.columns and {r.id: r.status for r in once.collect()} == {i: expected.get(v) for i, v in enumerate(values)}
    assert spelling.canonical_spellings(once, "orders", "status").filter("value <> canonical").isEmpty()


def test_history_keeps_every_version(spark, scratch):
    """Made-up exports: products change, vanish, return unchanged, and one id is held by two rows."""
    rng, days = random.Random(3), [dt.date(2024, m, 1) for m in range(1, 7)]
    expected: dict = {}
    paths = f"{scratch}/history", f"{scratch}/quarantine"
    for day in days:
        export = {i: (i, rng.choice("ab"), rng.choice(["c", None]), 1.0, None, rng.randint(0, 1)) for i in range(40) if rng.random() < 0.7}
        for i in range(40):
            versions = expected.setdefault(i, [])
            current = versions[-1] if versions and versions[-1][2] is None else None
            if current and current[0] != export.get(i):
                current[2] = day
            if i in export and (not current or current[0] != export[i]):
                versions.append([export[i], day, None])
        repeated = [(99, x, None, 1.0, None, 0) for x in "ab"]
        rows = spark.createDataFrame([*export.values(), *repeated], CLEAN_SCHEMAS["products"])
        for _ in range(1 + (day == days[3]) + (day == days[-1])):
            product_history.take_in(spark, rows, day, *paths)
    found = sorted(map(str, ((tuple(r)[:6], r.valid_from, r.valid_to) for r in product_history.read_history(spark, paths[0]).collect())))
    assert found == sorted(map(str, (tuple(v) for versions in expected.values() for v in versions)))
    assert spark.read.parquet(paths[1]).count() == 2 * len(days)
    with pytest.raises(product_history.ExportOutOfOrder):
        product_history.take_in(spark, rows, days[0], *paths)


def test_retention_reads_the_orders_once(spark):
    days = [dt.datetime(2023, m, d) for m in (3, 11, 12) for d in (1, 28)] + [dt.datetime(2025, 1, 31), None]
    rows = [(i, c, day, 1) for i, (c, day) in enumerate((c, day) for c in (1, 2) for day in days)]
    rows += [(100, 3, dt.datetime(2023, 3, 31), 1), (101, 9, days[0], 1), (102, None, days[0], 1)]
    found = customers.customer_retention(_orders(spark, rows), _customers(spark, [(1, "a"), (1, "b"), (2, None), (3, None), (4, None)]))
    assert plan_text(found, "simple").count("Scan ExistingRDD") == 2
    expected = [(dt.date(2023, 3, 1), since, 3, n, share) for since, n, share in ((0, 3, "100.00"), (8, 2, "66.67"), (9, 2, "66.67"), (22, 2, "66.67"))]
    assert [(*r[:4], str(r[4])) for r in found.collect()] == expected
    assert [t for _, t in found.dtypes] == ["date", "int", "bigint", "bigint", "decimal(5,2)"]
