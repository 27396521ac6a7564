"""The warehouse that holds valid rows and streamed orders: loading against a
row-by-row model, streamed ids while others store orders, and the reports."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from souk.operators.loading import ensure_table, judge_rows, load_valid_rows
from souk.plans import warehouse
from souk.plans.load import target_path
from souk.schema import SPECS
from souk.sources.events import RecordFolder
from souk.sources.tables import POSITION
from souk.streaming.ingest import ingest_batch, ingested_orders, prepare_output
from tests.plans import plan_text
from tests.test_streaming import T0, _reference, _write_records, message, records


def _fits(column, value) -> bool:
    """Whether a clean value passes the rules of its warehouse column."""
    if value is None:
        return column.nullable
    kind = column.type.simpleString()
    if kind.startswith("decimal"):
        if round(abs(Decimal(str(value))), 2) >= Decimal(10) ** (column.type.precision - column.type.scale):
            return False
    if kind == "date":
        try:
            if len(value) != 10:
                return False
            dt.date.fromisoformat(value)
        except ValueError:
            return False
    if column.max_length is not None and len(value) > column.max_length or column.allowed is not None and value not in column.allowed:
        return False
    return (column.minimum is None or value >= column.minimum) and (column.maximum is None or value <= column.maximum)


def _load_one_by_one(tables: dict) -> tuple[dict, dict]:
    """Insert every row by itself; returns the counts and the ids of each table."""
    counts, ids = {}, {}
    for name in warehouse.TABLES:
        spec, seen, result = SPECS[name], {k[0]: set() for k in SPECS[name].unique_keys if len(k) == 1}, Counter()
        for row in tables[name]:
            valid = all(_fits(c, row[c.name]) for c in spec.columns) and all(row[fk.column] in ids[fk.parent] for fk in spec.foreign_keys)
            outcome = "quarantined" if not valid else "skipped" if any(row[k] in s for k, s in seen.items()) else "inserted"
            result[outcome] += 1
            if outcome == "inserted":
                for k, s in seen.items():
                    s.add(row[k])
        counts[name] = (len(tables[name]), result["inserted"], result["skipped"], result["quarantined"])
        ids[name] = seen["id"]
    return counts, ids


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_valid_rows_load_as_if_inserted_one_by_one(spark, data_root, scratch, scale):
    clean = {t: df.persist() for t, df in warehouse.clean_frames(spark, f"{data_root}/{scale}").items()}
    counts, ids = _load_one_by_one({t: df.orderBy(POSITION).collect() for t, df in clean.items()})
    paths = f"{scratch}/warehouse", f"{scratch}/quarantine"
    assert {r[0]: tuple(r)[1:] for r in warehouse.load_valid(spark, clean, *paths).collect()} == counts
    for name in warehouse.TABLES:
        assert {r.id for r in warehouse.table(spark, paths[0], name).select("id").collect()} == ids[name]
    refused = spark.read.parquet(paths[1])
    assert {r.table_name: r["count"] for r in refused.groupBy("table_name").count().collect()} == {t: c[3] for t, c in counts.items() if c[3]}
    assert refused.filter("reason = '' or row not like '{%}'").isEmpty()
    again = warehouse.load_valid(spark, clean, *paths).collect()
    assert all(r.rows_inserted == 0 and r.rows_attempted == r.rows_skipped + r.rows_quarantined for r in again)


PAYMENTS = "id long, order_id long, method string, status string, amount double, payment_date timestamp_ntz, source_position long"


@pytest.mark.parametrize("which, counts", [("true", (5, 2, 1, 2)), ("false", (0, 0, 0, 0)), ("id is null", (1, 0, 0, 1))])
def test_null_repeated_and_no_rows_are_counted(spark, scratch, which, counts):
    rows = [(1, 10, "upi", "completed", 1.0, T0, 0), (1, 10, "upi", "completed", 2.0, T0, 1), (None, 10, "upi", "completed", 1.0, T0, 2),
            (2, 11, "upi", "completed", 1.0, T0, 3), (3, 10, "upi", "completed", 3.0, T0, 4)]
    orders, spec = spark.createDataFrame([(10,), (None,)], "id long"), SPECS["payments"]
    ensure_table(spark, f"{scratch}/payments", spec)
    found = load_valid_rows(spark.createDataFrame(rows, PAYMENTS).filter(which), spec, f"{scratch}/payments", {"orders": orders}, f"{scratch}/bad", "1")
    assert (found.rows_attempted, found.rows_inserted, found.rows_skipped, found.rows_violating) == counts
    assert spark.read.parquet(f"{scratch}/payments").count() == counts[1] and spark.read.parquet(f"{scratch}/bad").count() == counts[3]


def test_rules_are_checked_once_for_all_steps(spark):
    rows = spark.createDataFrame([(1, 10, "upi", "completed", 1.0, T0, 0)], PAYMENTS)
    judged = judge_rows(rows, SPECS["payments"], {"orders": rows})
    assert "not_null" not in plan_text(judged, "simple")


def _small_warehouse(spark, path: str) -> None:
    """A warehouse with one customer, one vendor and order 10."""
    rows = {
        "customers": [(1, "c", "c@x", "x", dt.date(2024, 1, 1))],
        "vendors": [(1, "v", "v@x", "x", Decimal(1), dt.date(2024, 1, 1))],
        "orders": [(10, 1, 1, T0, "pending", Decimal(1), 1, 2024)],
    }
    for name in warehouse.TABLES:
        ensure_table(spark, target_path(path, name), SPECS[name])
        if name in rows:
            _append(spark, path, name, rows[name])


def _append(spark, path: str, name: str, rows: list) -> None:
    spark.createDataFrame(rows, warehouse.table(spark, path, name).schema).write.mode("append").parquet(target_path(path, name))


def test_streamed_orders_join_the_stored_ones_once(spark, scratch):
    path, topic, state = f"{scratch}/warehouse", f"{scratch}/topic", f"{scratch}/state"
    _small_warehouse(spark, path)
    _write_records(spark, topic, [message(), message(vendor_id=9), message()], 0, 0)
    run = lambda: warehouse.stream_orders(spark, RecordFolder(topic), path, state)
    run()
    run()
    assert sorted(r.id for r in warehouse.table(spark, path, "orders").collect()) == [10, 11, 12]
    # Orders 13 and 14 are stored by someone else before the next event comes.
    _append(spark, path, "orders", [(i, 1, 1, T0, "pending", Decimal(2), 1, 2024) for i in (13, 14)])
    _write_records(spark, topic, [message()], 1, 0)
    run()
    assert sorted(r.id for r in warehouse.table(spark, path, "orders").collect()) == [10, 11, 12, 13, 14, 15]
    lines = {(r.report, r.group_key): (r.row_count, r.value) for r in warehouse.warehouse_reports(spark, path, f"{scratch}/reports").collect()}
    assert lines["monthly_sales", "2024-01"] == (6, Decimal("36.5"))
    assert lines["avg_order_value_by_vendor", "1"] == (6, Decimal("6.083333"))


def test_replay_keeps_its_ids_although_orders_were_stored_meanwhile(spark, scratch):
    base, customers, vendors = _reference(spark)
    tables = {"now": base}
    out, batch = f"{scratch}/out", records(spark, [message(), message()])
    prepare_output(spark, out)
    ingest_batch(batch, 0, lambda: tables["now"], customers, vendors, out)
    tables["now"] = base.unionByName(base.withColumn("id", F.lit(40).cast("long")))
    ingest_batch(batch, 0, lambda: tables["now"], customers, vendors, out)
    assert sorted(r.id for r in ingested_orders(spark, out).collect()) == [11, 12]
    ingest_batch(records(spark, [message()], 1, 0), 1, lambda: tables["now"], customers, vendors, out)
    assert sorted(r.id for r in ingested_orders(spark, out).collect()) == [11, 12, 41]
