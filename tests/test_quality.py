"""Quality checks and their grading."""

from __future__ import annotations

from souk.operators import quality
from souk.operators.cleaning import parse_order_amounts
from souk.plans.quality_job import run_quality
from souk.schema import RAW_SCHEMAS


def raw_orders(spark, rows):
    """Rows of (id, vendor_id, amount text)."""
    full = [(i, 1, v, "2024-01-01 00:00:00", "pending", a) for i, v, a in rows]
    return spark.createDataFrame(full, RAW_SCHEMAS["raw_orders"])


def raw_vendors(spark, ids):
    return spark.createDataFrame([(i, "v", f"v{i}@x", None, "1.00", "2024-01-01") for i in ids], RAW_SCHEMAS["raw_vendors"])


def raw_payments(spark, order_ids):
    return spark.createDataFrame([(n, o, "upi", "pending", "1.00", None) for n, o in enumerate(order_ids)],
                                 RAW_SCHEMAS["raw_payments"])


def test_duplicates_count_every_row(spark):
    df = parse_order_amounts(raw_orders(spark, [(1, 1, "1"), (1, 1, "1"), (2, 1, "1")]))
    assert sorted(r.id for r in quality.duplicate_order_ids(df).collect()) == [1, 1]


def test_orphans_include_null_keys(spark):
    df = parse_order_amounts(raw_orders(spark, [(1, None, "1"), (2, 1, "1"), (3, 99, "1")]))
    assert sorted(r.id for r in quality.orders_without_vendor(df, raw_vendors(spark, [1])).collect()) == [1, 3]
    pay = raw_payments(spark, [None, 1, 5])
    assert sorted(r.order_id or 0 for r in quality.payments_without_order(pay, df).collect()) == [0, 5]


def test_negative_check_ignores_null_and_zero(spark):
    df = parse_order_amounts(raw_orders(spark, [(1, 1, "-0.01"), (2, 1, "0"), (3, 1, "abc"), (4, 1, None)]))
    assert [r.id for r in quality.negative_amount_orders(df).collect()] == [1]


def test_outlier_warns_and_counts_as_passed(spark):
    rows = [(i, 1, "10") for i in range(20)] + [(20, 1, "1000")]
    orders = raw_orders(spark, rows)
    outliers = quality.amount_outliers(parse_order_amounts(orders)).collect()
    assert [r.id for r in outliers] == [20]
    report = {r.check_name: r for r in quality.quality_report(orders, raw_vendors(spark, [1]), raw_payments(spark, [1])).collect()}
    assert report["outliers"].status == "WARN"
    assert report["outliers"].threshold is not None
    assert all(r.checks_passed == 5 and r.checks_total == 5 for r in report.values())
    assert {k: r.status for k, r in report.items() if k != "outliers"} == {
        "negative_amounts": "PASS", "orphan_vendor_orders": "PASS", "duplicate_order_ids": "PASS", "orphan_payments": "PASS"}


def test_fail_does_not_stop_other_checks(spark):
    orders = raw_orders(spark, [(1, 1, "-5"), (1, 9, "5")])
    report = {r.check_name: r for r in quality.quality_report(orders, raw_vendors(spark, [1]), raw_payments(spark, [7])).collect()}
    assert [report[c].status for c in quality.CHECKS] == ["FAIL", "FAIL", "FAIL", "FAIL", "PASS"]
    assert report["outliers"].checks_passed == 1


def test_single_order_has_no_threshold(spark):
    orders = parse_order_amounts(raw_orders(spark, [(1, 1, "5")]))
    assert quality.amount_outliers(orders).count() == 0
    assert quality.outlier_threshold(orders).first().threshold is None


def test_a_saved_report_is_not_computed_again(spark, small, scratch):
    report = run_quality(spark, small, f"{scratch}/report")
    assert report.count() == 5
    assert report.inputFiles() == []
