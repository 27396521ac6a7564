"""Cleaners over small hand-made rows with the defects the exports carry."""

from __future__ import annotations

import datetime as dt

from souk.operators import cleaning
from souk.schema import RAW_SCHEMAS


def raw(spark, name, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[name])


def test_vendor_repeats_before_normalising(spark):
    # Made-up vendors for the test.
    rows = [
        (1, "A Co", "A@x.com", "Pune ", "4.5", "2024-01-01"),
        (1, "A Co", "a@x.com", "Pune ", "4.50", "2024-01-01"),   # differs in e-mail case only
        (1, "A Co", "a@x.com", "Pune ", "4.5", "2024-01-01"),    # rating equal by value
        (2, "B Co", "\t B@Y \n", None, "7.5", "2024-01-02"),
        (3, "C Co", "c@z", "NA", "-1", "2024-01-03"),
        (4, "D Co", "d@z", "n/a", None, "2024-01-04"),
        (5, "E Co", "e@z", "", "abc", "2024-01-05"),
        (6, "F Co", "f@z", "Lyon", "2.675", "2024-01-06"),
    ]
    out = sorted(cleaning.clean_vendors(raw(spark, "raw_vendors", rows)).collect(), key=lambda r: (r.id, r.email))
    assert [(r.id, r.email, r.city, r.rating) for r in out] == [
        (1, "a@x.com", "Pune ", 4.5),
        (1, "a@x.com", "Pune ", 4.5),
        (2, "b@y", "Unknown", 5.0),
        (3, "c@z", "Unknown", 0.0),
        (4, "d@z", "Unknown", None),
        (5, "e@z", "Unknown", None),
        (6, "f@z", "Lyon", 2.68),
    ]


def test_products_parse_price_and_stock(spark):
    rows = [
        (1, "p", "Toys", "12.345", 1, "3.9"),
        (2, "p", None, "-5", 1, "-3.9"),
        (3, "p", "#N/A", "abc", 1, "1e2"),
        (4, "p", "toys ", "NaN", 1, "5d"),
        (5, "p", "Toys", "inf", 1, "1,000"),
        (6, "p", "Toys", None, None, "many"),
    ]
    out = sorted(cleaning.clean_products(raw(spark, "raw_products", rows)).collect(), key=lambda r: r.id)
    assert [(r.category, r.price, r.stock) for r in out] == [
        ("Toys", 12.34, 3), ("Uncategorized", -5.0, -3), ("Uncategorized", 0.0, 100),
        ("toys ", 0.0, 0), ("Toys", 0.0, 0), ("Toys", 0.0, 0),
    ]


def test_orders_drop_missing_and_negative_amounts_and_parse_dates(spark):
    rows = [
        (1, 1, 1, "2024-02-30 00:00:00", "pending", "0"),
        (2, 1, 1, "2024-03-01 10:00:00", "pending", "-0.001"),
        (3, 1, 1, "2024-03-01 10:00:00", "pending", "abc"),
        (4, 1, 1, "2024-03-01T10:00:00.5", "pending", "NaN"),
        (5, 1, 1, "2024-03-01T10:00:00.5", "pending", "10.005"),
        (5, 1, 1, "2024-03-01T10:00:00.5", "pending", "10.0050"),
        (6, None, -1, "03/01/2024 10:00", None, "1e3"),
    ]
    out = sorted(cleaning.clean_orders(raw(spark, "raw_orders", rows)).collect(), key=lambda r: r.id)
    assert [(r.id, r.total_amount, r.order_date, r.order_month, r.order_year) for r in out] == [
        (1, 0.0, None, None, None),
        (5, round(10.005 * 100) / 100, dt.datetime(2024, 3, 1, 10, 0, 0, 500000), 3, 2024),
        (6, 1000.0, None, None, None),
    ]
    audit = cleaning.audit_counts("orders", raw(spark, "raw_orders", rows)).first()
    assert (audit.rows_before, audit.rows_after, audit.rows_dropped, audit.negative_amounts) == (7, 3, 4, 1)


def test_payments_keep_negatives_and_fill_amounts(spark):
    rows = [
        (1, 1, "upi", "completed", "abc", "2024-01-01 00:00:00"),
        (2, 1, "Upi ", "Completed", "-5", "yesterday"),
        (2, 1, "Upi ", "Completed", "-5.00", "yesterday"),
    ]
    out = sorted(cleaning.clean_payments(raw(spark, "raw_payments", rows)).collect(), key=lambda r: r.id)
    assert [(r.method, r.status, r.amount, r.payment_date) for r in out] == [
        ("upi", "completed", 0.0, dt.datetime(2024, 1, 1)),
        ("Upi ", "Completed", -5.0, None),
    ]


def test_customers_keep_names_and_city_spaces(spark):
    rows = [(1, " Ana ", " ANA@X ", "Pune ", "not-a-date"), (1, " Ana ", " ANA@X ", "Pune ", "not-a-date"),
            (2, None, None, None, "01/02/2024")]
    out = sorted(cleaning.clean_customers(raw(spark, "raw_customers", rows)).collect(), key=lambda r: r.id)
    assert [tuple(r) for r in out] == [(1, " Ana ", "ana@x", "Pune ", "not-a-date"), (2, None, None, "Unknown", "01/02/2024")]


def test_cleaning_audit_on_empty_tables_gives_zeros(spark):
    empty = {t: raw(spark, f"raw_{t}", []) for t in cleaning.CLEANERS}
    rows = {r.table_name: tuple(r)[1:] for r in cleaning.cleaning_audit(empty).collect()}
    assert rows["orders"] == (0, 0, 0, 0)
    assert rows["vendors"] == (0, 0, 0, None)
