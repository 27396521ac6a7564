"""Loading: column rules, foreign keys, insert-ignore against a row-by-row
model, all-or-nothing tables, id allocation and cascading deletes."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from souk.operators import loading
from souk.plans.load import load_frames, warehouse_row_counts
from souk.schema import CLEAN_SCHEMAS, SPECS
from souk.session import stored
from souk.sources.tables import POSITION
from tests.plans import plan_text


def with_position(df):
    return df.withColumn(POSITION, F.monotonically_increasing_id())


def sequential_insert(rows, keys):
    """Row-by-row ON CONFLICT DO NOTHING."""
    seen = {i: set() for i in range(len(keys))}
    out = []
    for r in rows:
        vals = [r[k] for k in keys]
        if any(v is not None and v in seen[i] for i, v in enumerate(vals)):
            continue
        out.append(r)
        for i, v in enumerate(vals):
            if v is not None:
                seen[i].add(v)
    return out


def test_insert_ignore_two_keys_example(spark):
    df = spark.createDataFrame([(1, "a", 0), (2, "a", 1), (2, "b", 2)], "id long, email string, pos long")
    out = loading.insert_ignore(None, df, ("id", "email"), order="pos").orderBy("pos").collect()
    assert [(r.id, r.email) for r in out] == [(1, "a"), (2, "b")]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_insert_ignore_matches_row_by_row_model(spark, seed):
    rnd = random.Random(seed)
    rows = [(rnd.randint(1, 15), rnd.choice(["a", "b", "c", "d", "e", "f", None]), pos) for pos in range(60)]
    df = spark.createDataFrame(rows, "id long, email string, pos long")
    got = sorted(tuple(r) for r in loading.insert_ignore(None, df, ("id", "email"), order="pos").collect())
    assert got == sorted(sequential_insert(rows, (0, 1)))


def test_rows_stay_in_place_while_few_keys_repeat(spark):
    rows = stored(spark.range(1000).select((F.col("id") % 990).alias("id"), F.col("id").alias(POSITION)), "rows")
    accepted = loading.insert_ignore(None, rows)
    assert "hashpartitioning" not in plan_text(accepted, "simple")
    assert sorted(r[POSITION] for r in accepted.collect()) == list(range(990))


def test_insert_ignore_against_stored_rows_and_rerun(spark):
    stored = spark.createDataFrame([(1, "a", -1)], "id long, email string, pos long")
    df = spark.createDataFrame([(1, "z", 0), (2, "a", 1), (3, None, 2), (4, None, 3)], "id long, email string, pos long")
    out = loading.insert_ignore(stored, df, ("id", "email"), order="pos")
    assert sorted(r.id for r in out.collect()) == [3, 4]
    assert loading.insert_ignore(stored.unionByName(out), df, ("id", "email"), order="pos").count() == 0


def test_constraint_rules_fire(spark):
    df = spark.createDataFrame(
        [(1, 2, 3, None, "lost", -1.0, None, None), (2, 2, 3, None, "x" * 31, 1e11, None, None)],
        CLEAN_SCHEMAS["orders"],
    )
    got = sorted((r.id, r.column_name, r.rule) for r in loading.constraint_violations(df, SPECS["orders"]).collect())
    assert got == [
        (1, "order_date", "not_null"), (1, "status", "allowed"), (1, "total_amount", "range"),
        (2, "order_date", "not_null"), (2, "status", "allowed"), (2, "status", "max_length"),
        (2, "total_amount", "type"),
    ]
    vendors = spark.createDataFrame([(1, "n", "e", None, None, "2024-02-30"), (2, "n", "e", None, 5.0, "2024-01-01")],
                                    CLEAN_SCHEMAS["vendors"])
    got = [(r.id, r.column_name, r.rule) for r in loading.constraint_violations(vendors, SPECS["vendors"]).collect()]
    assert got == [(1, "joined_date", "type")]


def test_conform_fills_defaults_only_for_absent_columns(spark):
    df = spark.createDataFrame([(1, 2, 3, None, 1.0)], "id long, customer_id long, vendor_id long, status string, total_amount double")
    out = loading.conform(df, SPECS["orders"]).first()
    assert out.status is None and out.order_date is not None
    out2 = loading.conform(df.drop("status"), SPECS["orders"]).first()
    assert out2.status == "pending"


def test_foreign_keys_ignore_null(spark):
    child = spark.createDataFrame([(1, None), (2, 5), (3, 6)], "id long, vendor_id long")
    parent = spark.createDataFrame([(5,)], "id long")
    got = [(r.id, r.key_value) for r in loading.foreign_key_violations(child, "products", "vendor_id", parent).collect()]
    assert got == [(3, 6)]


def _clean_frames(spark):
    vendors = spark.createDataFrame([(1, "V", "v@x", None, 4.0, "2024-01-01"), (2, "W", "v@x", None, 4.0, "2024-01-01")],
                                    CLEAN_SCHEMAS["vendors"])
    products = spark.createDataFrame([(1, "P", "Toys", -1.0, 1, 5)], CLEAN_SCHEMAS["products"])
    customers = spark.createDataFrame([(1, "C", "c@x", None, "2024-01-01")], CLEAN_SCHEMAS["customers"])
    orders = spark.createDataFrame([(1, 1, 1, None, "pending", 5.0, None, None)], CLEAN_SCHEMAS["orders"])
    return {"vendors": with_position(vendors), "products": with_position(products),
            "customers": with_position(customers), "orders": with_position(orders), "payments": None}


def test_load_all_or_nothing_and_rerun(spark, scratch):
    frames = _clean_frames(spark)
    status = {r.table_name: r for r in load_frames(spark, frames, scratch).collect()}
    assert (status["vendors"].status, status["vendors"].rows_inserted, status["vendors"].rows_skipped) == ("loaded", 1, 1)
    assert status["products"].status == "rejected" and status["products"].rows_violating == 1
    assert status["customers"].status == "loaded"
    assert status["orders"].status == "rejected"  # order_date NULL breaks a rule
    assert status["payments"].status == "missing"
    counts = {r.table_name: r.row_count for r in warehouse_row_counts(spark, scratch).collect()}
    assert counts == {"vendors": 1, "products": 0, "customers": 1, "orders": 0, "payments": 0}
    again = {r.table_name: r for r in load_frames(spark, frames, scratch).collect()}
    assert again["vendors"].rows_inserted == 0 and again["customers"].rows_inserted == 0


def test_foreign_key_rejects_whole_table(spark, scratch):
    frames = _clean_frames(spark)
    frames["products"] = with_position(spark.createDataFrame([(1, "P", "Toys", 1.0, 9, 5)], CLEAN_SCHEMAS["products"]))
    status = {r.table_name: r.status for r in load_frames(spark, frames, scratch).collect()}
    assert status["products"] == "rejected"


def test_assign_ids_gapless_in_order(spark):
    rows = [(p, o) for p in range(3) for o in range(0, 40, 3)]
    random.Random(4).shuffle(rows)
    df = spark.createDataFrame(rows, "partition int, offset long")
    out = loading.assign_ids(df, "partition", "offset", start_after=10, block_size=4).collect()
    expected = {k: 11 + i for i, k in enumerate(sorted(rows))}
    assert {(r.partition, r.offset): r.id for r in out} == expected


def test_cascade_delete_and_refusal(spark):
    tables = {
        "vendors": spark.createDataFrame([(7,), (8,)], "id long"),
        "products": spark.createDataFrame([(1, 7), (2, 8)], "id long, vendor_id long"),
        "customers": spark.createDataFrame([(1,)], "id long"),
        "orders": spark.createDataFrame([(10, 7), (10, 8), (11, 8), (12, None)], "id long, vendor_id long"),
        "order_items": spark.createDataFrame([(1, 10, 2), (2, 11, 1), (3, 11, 2), (4, None, None)],
                                             "id long, order_id long, product_id long"),
        "payments": spark.createDataFrame([(1, 10), (2, 11), (3, None)], "id long, order_id long"),
    }
    left = loading.cascade_delete_vendors(tables, [7])
    assert sorted(r.id for r in left["vendors"].collect()) == [8]
    assert sorted((r.id, r.vendor_id or 0) for r in left["orders"].collect()) == [(10, 8), (11, 8), (12, 0)]
    assert sorted(r.id for r in left["order_items"].collect()) == [3, 4]
    assert sorted(r.id for r in left["payments"].collect()) == [2, 3]
    summary = spark.createDataFrame([(7,)], "vendor_id long")
    with pytest.raises(loading.DeleteRefused):
        loading.cascade_delete_vendors(tables, [7], summary)


@pytest.mark.parametrize("parent, left", [
    ("customers", {"customers": [2], "vendors": [7], "products": [3], "orders": [11, 12], "order_items": [2, 3], "payments": [2]}),
    ("orders", {"customers": [1, 2], "vendors": [7], "products": [3], "orders": [11, 12], "order_items": [2, 3], "payments": [2]}),
    ("products", {"customers": [1, 2], "vendors": [7], "products": [], "orders": [10, 11, 12], "order_items": [3], "payments": [1, 2]}),
])
def test_cascade_delete_follows_the_foreign_keys(spark, parent, left):
    tables = {
        "vendors": spark.createDataFrame([(7,)], "id long"),
        "products": spark.createDataFrame([(3, 7)], "id long, vendor_id long"),
        "customers": spark.createDataFrame([(1,), (2,)], "id long"),
        "orders": spark.createDataFrame([(10, 1, 7), (11, 2, 7), (12, None, 7)], "id long, customer_id long, vendor_id long"),
        "order_items": spark.createDataFrame([(1, 10, 3), (2, 11, 3), (3, None, None)], "id long, order_id long, product_id long"),
        "payments": spark.createDataFrame([(1, 10), (2, 11)], "id long, order_id long"),
    }
    found = loading.cascade_delete(tables, parent, [{"customers": 1, "orders": 10, "products": 3}[parent]])
    assert {t: sorted(r.id for r in df.collect()) for t, df in found.items()} == left


@pytest.mark.parametrize("table", ["vendors", "customers"])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_insert_ignore_on_the_exports_matches_row_by_row(spark, data_root, table, scale):
    from souk.plans import jobs

    source = f"{data_root}/{scale}"
    rows = sorted(jobs.clean(spark, source, table, with_position=True).collect(), key=lambda r: r[POSITION])
    names = [c for c in rows[0].__fields__ if c != POSITION]
    expected = sorted(tuple(r[c] for c in names) for r in sequential_insert(rows, ("id", "email")))
    got = sorted(tuple(r) for r in getattr(jobs, f"insert_ignore_{table}")(spark, source).collect())
    assert got == expected


def test_several_foreign_keys_in_one_pass(spark):
    child = spark.createDataFrame([(1, 5, 9), (2, None, 1), (3, 6, 2), (3, 6, 2)], "id long, vendor_id long, customer_id long")
    vendors = spark.createDataFrame([(5,), (5,)], "id long")
    customers = spark.createDataFrame([(1,), (2,)], "id long")
    got = sorted(tuple(r) for r in loading.foreign_key_violations_of(
        child, "orders", [("customer_id", customers), ("vendor_id", vendors)]).collect())
    assert got == [("orders", 1, "customer_id", 9), ("orders", 3, "vendor_id", 6), ("orders", 3, "vendor_id", 6)]


def test_rows_of_one_parent_are_not_gathered_to_check_their_keys(spark, monkeypatch):
    """Only the keys that no parent has go back to the rows, each once."""
    sent, stored = [], loading.stored
    monkeypatch.setattr(loading, "stored", lambda frame, name: sent.append(stored(frame, name)) or sent[-1])
    child = spark.createDataFrame([(i, 7 if i % 10 else 8) for i in range(1000)] + [(1000, None)], "id long, vendor_id int")
    parent = spark.createDataFrame([(7,), (7,), (None,)], "id long")
    got = loading.foreign_key_violations_of(child, "orders", [("vendor_id", parent)]).collect()
    assert sorted(tuple(r) for r in got) == [("orders", i, "vendor_id", 8) for i in range(0, 1000, 10)]
    assert [[r[0] for r in keys.collect()] for keys in sent] == [[8]]
