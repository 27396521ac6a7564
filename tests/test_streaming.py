"""Order-event decoding, encoding, validation, live counts and ingestion,
driven through folder-backed streams that run to completion."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from souk.operators import reports
from souk.plans import jobs
from souk.schema import CLEAN_SCHEMAS, ORDER_EVENT_RECORD
from souk.sources.events import RecordFolder, read_order_events
from souk.streaming import events as ev
from souk.streaming.ingest import all_orders, ingest_batch, ingested_orders, ingestion_rejects, prepare_output, start_ingestion
from souk.streaming.live_counts import emit_counts_to_folder, latest_counts, running_vendor_status_counts
from tests.plans import plan_text

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def message(order_id=1000001, customer_id=1, vendor_id=1, amount=10.5, ts="2024-01-01T11:59:58.123456",
            status="pending", **extra):
    body = {"order_id": order_id, "customer_id": customer_id, "vendor_id": vendor_id, "product_id": 3,
            "amount": amount, "timestamp": ts, "status": status, **extra}
    return json.dumps({k: v for k, v in body.items() if v is not ...})


def records(spark, values, partition=0, first_offset=0):
    rows = [("marketplace-orders", partition, first_offset + i, T0, v.encode() if isinstance(v, str) else v)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ORDER_EVENT_RECORD)


def test_parse_keeps_malformed_records_as_nulls(spark):
    # Made-up event payloads, some deliberately broken, for the test.
    values = [message(), "{oops", '{"order_id": 1', "[]", "{}", "", message(vendor_id=...), message(amount=None),
              message(customer_id="x")]
    out = ev.parse_order_events(records(spark, values)).orderBy("offset").collect()
    assert out[0].order_id == "1000001" and out[0].amount == 10.5 and out[0].event_time == "2024-01-01T11:59:58.123456"
    for r in out[1:6]:
        assert all(r[c] is None for c in ("order_id", "customer_id", "vendor_id", "product_id", "amount", "event_time", "status"))
    assert out[6].vendor_id is None and out[6].status == "pending"
    assert out[7].amount is None and out[7].customer_id == 1
    assert out[8].customer_id is None and out[8].vendor_id == 1


def test_every_record_keeps_one_row(spark):
    # Made-up values without one object in them, for the test.
    values = [None, "null", "[{}]", "[null]", "{}, {}", "7", message()]
    out = ev.parse_order_events(records(spark, values)).orderBy("offset").collect()
    assert [(r.offset, r.order_id, r.status) for r in out] == [*((i, None, None) for i in range(6)), (6, "1000001", "pending")]


def test_conditions_on_decoded_fields_decode_no_value_again(spark):
    _, customers, vendors = _reference(spark)
    plan = plan_text(ev.unique_orders(records(spark, [message()]), customers, vendors), "simple")
    assert plan.count("from_json") == 1


def test_encode_round_trips(spark):
    parsed = ev.parse_order_events(records(spark, [message(amount=44966.474), message(ts="2024-02-30T00:00:00"),
                                                   message(status=None)]))
    encoded = ev.encode_order_events(parsed)
    assert encoded.count() == 1
    back = ev.parse_order_events(
        encoded.select(F.lit("t").alias("topic"), "partition", "offset", F.lit(T0).cast("timestamp_ntz").alias("timestamp"),
                       F.col("value").cast("binary").alias("value"))
    ).first()
    original = parsed.filter(F.col("offset") == 0).first()
    for c in ("order_id", "customer_id", "vendor_id", "product_id", "amount", "status"):
        assert back[c] == original[c]
    assert back.event_time == "2024-01-01T11:59:58.123456"


def test_events_to_orders_rounds_half_away_from_zero(spark):
    parsed = ev.parse_order_events(records(spark, [message(amount=1234.565), message(amount=-2.675), message(amount=1e12)]))
    out = ev.events_to_orders(parsed).orderBy("offset").collect()
    assert [r.total_amount for r in out] == [Decimal("1234.57"), Decimal("-2.68"), None]
    assert out[0].order_date == dt.datetime(2024, 1, 1, 11, 59, 58, 123456)
    assert out[0].order_month is None


def test_reject_reasons(spark):
    customers = spark.createDataFrame([(1, "c", "c@x", "x", "2024-01-01")], CLEAN_SCHEMAS["customers"])
    vendors = spark.createDataFrame([(1, "v", "v@x", "x", 1.0, "2024-01-01")], CLEAN_SCHEMAS["vendors"])
    values = [message(), message(vendor_id=2), "{oops", message(status="lost"), message(amount=-1.0), message(customer_id=9)]
    orders = ev.events_to_orders(ev.parse_order_events(records(spark, values)))
    rejected = {r.offset: r.reason for r in ev.rejected_order_events(orders, customers, vendors).collect()}
    assert sorted(rejected) == [1, 2, 3, 4, 5]


def _write_records(spark, folder, values, partition, first_offset):
    records(spark, values, partition, first_offset).coalesce(1).write.mode("append").parquet(folder)


def test_live_counts_over_two_batches(spark, scratch):
    src = f"{scratch}/topic"
    _write_records(spark, src, [message(vendor_id=5, status="shipped"), "{oops"], 0, 0)
    _write_records(spark, src, [message(vendor_id=5, status="shipped"), "{oops"], 0, 2)
    counts = running_vendor_status_counts(read_order_events(spark, RecordFolder(src, max_files_per_trigger=1)))
    emit_counts_to_folder(counts, f"{scratch}/out", f"{scratch}/cp", available_now=True).awaitTermination()
    got = sorted((r.vendor_id or 0, r.status or "", r["count"]) for r in latest_counts(spark, f"{scratch}/out").collect())
    assert got == [(0, "", 2), (5, "shipped", 2)]


def _reference(spark):
    customers = spark.createDataFrame([(1, "c", "c@x", "x", "2024-01-01")], CLEAN_SCHEMAS["customers"])
    vendors = spark.createDataFrame([(1, "v", "v@x", "x", 1.0, "2024-01-01")], CLEAN_SCHEMAS["vendors"])
    base = spark.createDataFrame([(10, 1, 1, T0, "pending", 1.0, 1, 2024)], CLEAN_SCHEMAS["orders"])
    return base, customers, vendors


def test_ingest_assigns_ids_above_stored_and_survives_restart(spark, scratch):
    base, customers, vendors = _reference(spark)
    src = f"{scratch}/topic"
    _write_records(spark, src, [message(), message(vendor_id=9), "{oops", message()], 0, 0)
    _write_records(spark, src, [message(order_id=1000001)], 1, 0)
    run = lambda: start_ingestion(read_order_events(spark, RecordFolder(src, max_files_per_trigger=1)), base, customers,
                                  vendors, f"{scratch}/out", f"{scratch}/cp", available_now=True).awaitTermination()
    run()
    first = sorted(r.id for r in ingested_orders(spark, f"{scratch}/out").collect())
    assert first == [11, 12, 13]
    assert sorted(r.offset for r in ingestion_rejects(spark, f"{scratch}/out").collect()) == [1, 2]
    # A new file arrives; the restarted query continues from its checkpoint.
    _write_records(spark, src, [message(), message()], 2, 0)
    run()
    got = ingested_orders(spark, f"{scratch}/out").collect()
    assert sorted(r.id for r in got) == [11, 12, 13, 14, 15]
    assert all(r.order_month is None for r in got)


def test_replayed_batch_writes_nothing_twice(spark, scratch):
    base, customers, vendors = _reference(spark)
    batch = records(spark, [message(), message()])
    prepare_output(spark, f"{scratch}/out")
    for _ in range(2):
        ingest_batch(batch, 0, 10, customers, vendors, f"{scratch}/out")
    ingest_batch(records(spark, [message()], 1, 0), 1, 10, customers, vendors, f"{scratch}/out")
    ingest_batch(batch, 0, 10, customers, vendors, f"{scratch}/out")
    assert sorted(r.id for r in ingested_orders(spark, f"{scratch}/out").collect()) == [11, 12, 13]


def test_publish_stream_to_record_folder_round_trips(spark, scratch):
    from souk.streaming.publish import publish_order_stream

    src = f"{scratch}/topic"
    _write_records(spark, src, [message(order_id=1000002), "{oops", message(order_id=1000003)], 0, 0)
    messages = ev.encode_order_events(ev.parse_order_events(read_order_events(spark, RecordFolder(src))))
    query = publish_order_stream(messages, RecordFolder(f"{scratch}/published"), f"{scratch}/cp")
    query.processAllAvailable()
    query.stop()
    published = spark.read.parquet(f"{scratch}/published")
    back = ev.parse_order_events(published.withColumn("partition", F.lit(0)).withColumn("offset", F.lit(0).cast("long")))
    assert sorted(r.order_id for r in back.collect()) == ["1000002", "1000003"]
    assert {r.topic for r in published.collect()} == {"marketplace-orders"}


@pytest.mark.parametrize("name", [
    "parse_order_events", "events_to_orders", "encode_order_events", "rejected_order_events",
    "assign_order_ids", "publish_order_events", "ingest_order_stream", "live_vendor_status_counts",
    "monthly_sales_after_ingest",
])
def test_topic_of_part_files_gives_the_same_rows(spark, small, split_topic, name):
    query = getattr(jobs, name)
    assert query(spark, split_topic).count() == query(spark, small).count() > 0


@pytest.fixture(scope="module")
def split_topic(spark, small):
    folder = tempfile.mkdtemp(prefix="souk-topic-")
    for path in Path(small).iterdir():
        if path.name.startswith("raw_"):
            (Path(folder) / path.name).symlink_to(path)
    spark.read.parquet(f"{small}/order_events.parquet").repartition(3).write.parquet(f"{folder}/order_events.parquet")
    return folder


def test_published_events_are_ingested_exactly_once(spark, scratch):
    from souk.streaming.publish import publish_order_events

    base, customers, vendors = _reference(spark)
    topic = RecordFolder(f"{scratch}/published")
    for order_ids in ((1000001, 1000002), (1000003,)):
        rows = records(spark, [message(order_id=x) for x in order_ids])
        publish_order_events(ev.encode_order_events(ev.parse_order_events(rows)), topic)
    start_ingestion(read_order_events(spark, topic), base, lambda: customers, lambda: vendors,
                    f"{scratch}/out", f"{scratch}/cp", available_now=True).awaitTermination()
    assert sorted(r.id for r in ingested_orders(spark, f"{scratch}/out").collect()) == [11, 12, 13]
    assert ingestion_rejects(spark, f"{scratch}/out").count() == 0
    assert all_orders(base, f"{scratch}/out").count() == 4


def test_record_without_position_is_rejected(spark, scratch):
    base, customers, vendors = _reference(spark)
    batch = records(spark, [message()]).withColumn("offset", F.lit(None).cast("long"))
    prepare_output(spark, f"{scratch}/out")
    ingest_batch(batch, 0, 10, customers, vendors, f"{scratch}/out")
    assert [r.reason for r in ingestion_rejects(spark, f"{scratch}/out").collect()] == ["missing position in the topic"]


def test_replay_after_a_new_customer_moves_the_record(spark, scratch):
    base, customers, vendors = _reference(spark)
    batch = records(spark, [message()])
    prepare_output(spark, f"{scratch}/out")
    ingest_batch(batch, 0, 10, customers.limit(0), vendors, f"{scratch}/out")
    assert ingestion_rejects(spark, f"{scratch}/out").count() == 1
    ingest_batch(batch, 0, 10, customers, vendors, f"{scratch}/out")
    assert ingestion_rejects(spark, f"{scratch}/out").count() == 0
    assert ingested_orders(spark, f"{scratch}/out").count() == 1


def test_only_a_single_json_object_is_read(spark):
    # deliberately malformed values, made up for the test
    bad = ["{'order_id': 1}", '{"order_id": 1} more', '{"order_id": 1}{"order_id": 2}', '{"order_id": 1, "amount": NaN}']
    rows = ev.parse_order_events(records(spark, bad)).collect()
    assert len(rows) == 4 and all(r.order_id is None and r.amount is None for r in rows)


@pytest.mark.parametrize("order_id", ["A-17", "1.5", "007", "1000001"])
def test_order_ids_read_back_unchanged(spark, order_id):
    parsed = ev.parse_order_events(records(spark, [message()])).withColumn("order_id", F.lit(order_id))
    encoded = ev.encode_order_events(parsed).withColumn("timestamp", F.localtimestamp())
    assert ev.parse_order_events(encoded).first().order_id == order_id


def test_very_large_amounts_are_summed_exactly(spark):
    rows = spark.createDataFrame([(1, 1, 1, T0, "pending", 1e17, 1, 2024)] * 2, CLEAN_SCHEMAS["orders"])
    assert int(reports.monthly_sales(rows).first().total_revenue) == 2 * 10**17
