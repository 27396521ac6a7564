"""Reports and dashboard queries: ties, exact money, date bounds, empty input."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from souk.operators import dashboard, reports
from souk.schema import CLEAN_SCHEMAS
from tests.plans import plan_text


def orders(spark, rows):
    """Rows of (id, vendor_id, order_date, total_amount)."""
    full = [(i, 1, v, d, "pending", a, None, None) for i, v, d, a in rows]
    return spark.createDataFrame(full, CLEAN_SCHEMAS["orders"])


def vendors(spark, rows):
    return spark.createDataFrame([(i, n, f"v{i}@x", "c", 1.0, "2024-01-01") for i, n in rows], CLEAN_SCHEMAS["vendors"])


def test_top_vendors_ties_go_to_lower_ids(spark):
    t = dt.datetime(2024, 1, 1)
    df = orders(spark, [(i, 20 - i, t, 10.0) for i in range(11)])
    out = reports.top_vendors_by_revenue(df).collect()
    assert [r.vendor_id for r in out] == list(range(10, 20))
    assert out[0].total_revenue == Decimal("10.00")


def test_average_is_exact_half_up(spark):
    t = dt.datetime(2024, 1, 1)
    out = reports.avg_order_value_by_vendor(orders(spark, [(1, 7, t, 0.01), (2, 7, t, 0.01), (3, 7, t, 0.02)])).first()
    assert out.avg_order_value == Decimal("0.013333")


def test_revenue_sum_is_exact_in_cents(spark):
    t = dt.datetime(2024, 1, 1)
    df = orders(spark, [(i, 1, t, 0.1) for i in range(10)] + [(10, 1, t, 0.2)])
    assert reports.monthly_sales(df).first().total_revenue == Decimal("1.20")


def test_payment_share_rounds_half_up_and_keeps_null_status(spark):
    rows = [(i, 1, "upi", s, 1.0, None) for i, s in enumerate(["a"] * 1 + ["b"] * 7 + [None] * 0)]
    rows += [(100 + i, 1, "upi", None, 1.0, None) for i in range(0)]
    df = spark.createDataFrame(rows, CLEAN_SCHEMAS["payments"])
    out = {r.status: r.percentage for r in reports.payment_status_share(df).collect()}
    assert out == {"a": 12.5, "b": 87.5}
    df2 = spark.createDataFrame([(1, 1, "upi", None, 1.0, None), (2, 1, "upi", "x", 1.0, None),
                                 (3, 1, "upi", "x", 1.0, None)], CLEAN_SCHEMAS["payments"])
    out2 = [(r.status, r["count"], r.percentage) for r in reports.payment_status_share(df2).collect()]
    assert out2 == [("x", 2, 66.67), (None, 1, 33.33)]


def test_vendor_names_group_and_resolve_to_lowest_id(spark):
    t = dt.datetime(2024, 1, 1, 12)
    o = orders(spark, [(1, 1, t, 5.0), (2, 2, t, 7.0), (3, 3, t, 1.0)])
    v = vendors(spark, [(1, "Same"), (2, "Same"), (3, "Other")])
    assert reports.top_vendors_by_revenue(o).count() == 3
    named = dashboard.top_vendor_names_by_revenue(o, v).collect()
    assert [(r.vendor, r.revenue) for r in named] == [("Same", Decimal("12.00")), ("Other", Decimal("1.00"))]
    assert [r.vendor_id for r in dashboard.resolve_vendor(v, "Same").collect()] == [1]
    assert dashboard.resolve_vendor(v, "All Vendors").count() == 0
    assert dashboard.resolve_vendor(v, None).count() == 0
    assert dashboard.resolve_vendor(v, "same").count() == 0


def test_dashboard_range_and_empty_inputs(spark):
    o = orders(spark, [(1, 7, dt.datetime(2024, 1, 2, 0, 0, 0), 1.0), (2, 7, dt.datetime(2024, 1, 2, 0, 0, 1), 1.0)])
    in_range = dashboard.filter_orders(o, dt.date(2024, 1, 1), dt.date(2024, 1, 2), vendor_id=7)
    assert [r.id for r in in_range.collect()] == [1]
    empty_o = orders(spark, [])
    empty_v = vendors(spark, [])
    empty_p = spark.createDataFrame([], CLEAN_SCHEMAS["products"])
    empty_c = spark.createDataFrame([], CLEAN_SCHEMAS["customers"])
    assert tuple(dashboard.kpi_counts(empty_v, empty_p, empty_c, empty_o).first()) == (0, 0, 0, 0)
    assert reports.monthly_sales(empty_o).count() == 0
    assert dashboard.top_vendor_names_by_revenue(empty_o, empty_v).count() == 0
    assert dashboard.recent_orders(empty_o, empty_c, empty_v).count() == 0


def test_name_ranking_aggregates_before_joining(spark):
    t = dt.datetime(2024, 1, 1)
    plan = plan_text(dashboard.top_vendor_names_by_revenue(orders(spark, [(1, 1, t, 1.0)]), vendors(spark, [(1, "A")])))
    # The per-vendor partial aggregate sits below the join.
    join_at = plan.find("Join")
    assert plan.rfind("HashAggregate") > join_at


def test_daily_summary_top_category_and_null_vendor_group(spark):
    t = dt.datetime(2024, 1, 1, 9)
    o = spark.createDataFrame(
        [(1, 1, 5, t, "pending", 10.0, 1, 2024), (2, 1, 5, t, "pending", 20.01, 1, 2024),
         (3, 1, None, t, "pending", 1.0, 1, 2024)],
        CLEAN_SCHEMAS["orders"],
    )
    items = spark.createDataFrame(
        [(1, 1, 10, 1, Decimal("5.00"), Decimal("5.00")), (2, 2, 11, 1, Decimal("5.00"), Decimal("5.00")),
         (3, 2, 12, 1, Decimal("1.00"), None)],
        "id long, order_id long, product_id long, quantity int, unit_price decimal(10,2), subtotal decimal(12,2)",
    )
    products = spark.createDataFrame(
        [(10, "p", "Toys", 1.0, 5, 1), (11, "p", "Books", 1.0, 5, 1), (12, "p", "Art", 1.0, 5, 1)],
        CLEAN_SCHEMAS["products"],
    )
    out = {r.vendor_id: r for r in reports.daily_sales_summary(o, items, products).collect()}
    assert out[5].total_orders == 2 and out[5].total_revenue == Decimal("30.01")
    assert out[5].avg_order_value == Decimal("15.01")
    assert out[5].top_category == "Books"  # tie 5.00 / 5.00 goes to the smaller name
    assert out[None].top_category is None


def test_daily_summary_rerun_replaces_recomputed_days(spark, scratch):
    from souk.operators.reports import read_daily_sales_summary, save_daily_sales_summary

    schema = ("summary_date date, vendor_id long, total_orders int, total_revenue decimal(14,2), "
              "avg_order_value decimal(10,2), top_category string")
    day1, day2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    first = spark.createDataFrame([(day1, 1, 1, Decimal("1.00"), Decimal("1.00"), None),
                                   (day2, 1, 1, Decimal("2.00"), Decimal("2.00"), None)], schema)
    save_daily_sales_summary(first, scratch)
    again = spark.createDataFrame([(day2, 1, 3, Decimal("9.00"), Decimal("3.00"), "Toys")], schema)
    save_daily_sales_summary(again, scratch)
    rows = sorted(tuple(r) for r in read_daily_sales_summary(spark, scratch).collect())
    assert rows == [(day1, 1, 1, Decimal("1.00"), Decimal("1.00"), None), (day2, 1, 3, Decimal("9.00"), Decimal("3.00"), "Toys")]


def test_daily_summary_reads_orders_once(spark, small):
    tables = [spark.read.parquet(f"{small}/{t}.parquet") for t in ("raw_order_items", "raw_products")]
    orders = spark.read.parquet(f"{small}/raw_orders.parquet").selectExpr(
        "cast(id as bigint) id", "cast(vendor_id as bigint) vendor_id", "try_cast(order_date as timestamp_ntz) order_date", "try_cast(total_amount as double) total_amount")
    plan = plan_text(reports.daily_sales_summary(orders, *tables), "simple")
    assert plan.count("raw_orders.parquet") == 1
