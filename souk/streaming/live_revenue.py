"""Live revenue per hour and live order sessions, from the order topic.

Both count each message once and put every order into the hour or session of
its own event time, however late it arrives, so nothing depends on the order of
arrival.  For that the state keeps a digest of every accepted message; keep it in
the RocksDB state store for long-running topics.

Run ``python -m souk.streaming.live_revenue revenue --events EV --clean CLEAN
--out OUT --checkpoint CP``, or ``sessions`` instead of ``revenue``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.streaming.events import unique_orders

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def hourly_revenue(events: DataFrame, customers: DataFrame, vendors: DataFrame) -> DataFrame:
    """(hour_start, orders, revenue) per hour of event time; status is ignored."""
    hour = F.date_format("order_date", "yyyy-MM-dd HH:00:00").cast("timestamp_ntz")
    return unique_orders(events, customers, vendors).groupBy(hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast("decimal(22,2)").alias("revenue")
    )


def order_sessions(events: DataFrame, customers: DataFrame, vendors: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each customer's orders at most ``gap_minutes`` apart, directly or through
    others: (customer_id, session_start, session_end, orders, vendors, revenue)."""
    return unique_orders(events, customers, vendors).groupBy("customer_id", F.session_window("order_date", f"{gap_minutes} minutes")).agg(
        F.min("order_date").alias("session_start"), F.max("order_date").alias("session_end"),
        F.count(F.lit(1)).alias("orders"), F.size(F.collect_set("vendor_id")).cast("long").alias("vendors"),
        F.sum("total_amount").cast("decimal(22,2)").alias("revenue"),
    ).select("customer_id", "session_start", "session_end", "orders", "vendors", "revenue")


def main(argv: list[str] | None = None) -> None:
    from souk.schema import CLEAN_SCHEMAS
    from souk.session import build_session
    from souk.sources.events import KafkaTopic, RecordFolder, read_order_events
    from souk.sources.tables import read_table
    from souk.streaming.live_counts import emit_counts_to_folder

    p = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    p.add_argument("result", choices=("revenue", "sessions"))
    source = p.add_mutually_exclusive_group(required=True)
    source.add_argument("--events", help="folder of recorded order-topic files")
    source.add_argument("--kafka", help="bootstrap servers of the order topic")
    p.add_argument("--events-glob", default=None, help="file-name pattern of the topic files in that folder")
    p.add_argument("--clean", required=True, help="folder of clean customers and vendors")
    p.add_argument("--out", required=True, help="folder for the results, read with live_counts.latest_counts")
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--available-now", action="store_true", help="process what is there, then stop")
    p.add_argument("--master", default=None)
    args = p.parse_args(argv)
    spark = build_session(f"souk-live-{args.result}", args.master)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    topic = KafkaTopic(args.kafka) if args.kafka else RecordFolder(args.events, args.events_glob)
    known = [read_table(spark, args.clean, t, schema=CLEAN_SCHEMAS[t]) for t in ("customers", "vendors")]
    made = {"revenue": hourly_revenue, "sessions": order_sessions}[args.result](read_order_events(spark, topic), *known)
    emit_counts_to_folder(made, args.out.rstrip("/"), args.checkpoint, available_now=args.available_now).awaitTermination()


if __name__ == "__main__":
    main()
