"""Live revenue and sessions: the same result for any order of arrival, any
batches and any restart; and strict reading of event values."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest

from souk.sources.events import RecordFolder, read_order_events
from souk.streaming import events as ev
from souk.streaming.live_counts import emit_counts_to_folder, latest_counts
from souk.streaming.live_revenue import hourly_revenue, order_sessions
from tests.test_streaming import _reference, _write_records, message, records

# Made-up events of one customer: (minute of 1 January 2024, seconds, amount).
TIMES = [(0, "00.000000", 1.0), (30, "00.000000", 2.0), (60, "00.000001", 4.0), (75, "00.000000", 8.0), (200, "00.000000", 16.0)]
MESSAGES = [message(ts=f"2024-01-01T{m // 60:02}:{m % 60:02}:{s}", amount=a) for m, s, a in TIMES] + ["{oops", message(vendor_id=9)]


def _streamed(spark, scratch, result, values: list[str]) -> set:
    """Two values a file and batch, with a stop and restart after every second file."""
    _, customers, vendors = _reference(spark)
    topic = f"{scratch}/topic"
    for i in range(0, len(values), 2):
        _write_records(spark, topic, values[i : i + 2], 0, i)
        if i % 4 == 0:
            live = result(read_order_events(spark, RecordFolder(topic, max_files_per_trigger=1)), customers, vendors)
            emit_counts_to_folder(live, f"{scratch}/out", f"{scratch}/cp", available_now=True).awaitTermination()
    live = result(read_order_events(spark, RecordFolder(topic)), customers, vendors)
    emit_counts_to_folder(live, f"{scratch}/out", f"{scratch}/cp", available_now=True).awaitTermination()
    return {tuple(r) for r in latest_counts(spark, f"{scratch}/out").collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_each_message_counts_once_in_its_hour(spark, scratch, seed):
    values = MESSAGES + MESSAGES[:3]
    random.Random(seed).shuffle(values)
    found = _streamed(spark, scratch, hourly_revenue, values)
    assert {(h.hour, n, r) for h, n, r in found} == {(0, 2, Decimal("3.00")), (1, 2, Decimal("12.00")), (3, 1, Decimal("16.00"))}


@pytest.mark.parametrize("seed", [3, 4])
def test_orders_thirty_minutes_apart_share_a_session(spark, scratch, seed):
    values = MESSAGES + MESSAGES[1:4]
    random.Random(seed).shuffle(values)
    found = _streamed(spark, scratch, order_sessions, values)
    assert {(c, start.hour, end.hour * 60 + end.minute, n, v, r) for c, start, end, n, v, r in found} == {
        (1, 0, 30, 2, 1, Decimal("3.00")), (1, 1, 75, 2, 1, Decimal("12.00")), (1, 3, 200, 1, 1, Decimal("16.00"))}


@pytest.mark.parametrize("rest", ["]junk", "],[1", ', {"order_id": 2}', ', {"order_id": 2}]junk', "]", "],[{}", " x"])
def test_nothing_may_follow_the_object(spark, rest):
    # deliberately malformed values, made up for the test
    row, good = ev.parse_order_events(records(spark, [message() + rest, f" {message()}\n"])).orderBy("offset").collect()
    assert all(row[c] is None for c in ("order_id", "customer_id", "vendor_id", "product_id", "amount", "event_time", "status"))
    assert good.order_id == "1000001"
