"""The two long-running stream jobs.

``ingest``: read the order topic from the earliest record (then resume from
the checkpoint), append valid events to the orders table with new ids and
quarantine the rest.

``live-counts``: count events per vendor and status since the query began
and print the complete counts every five seconds, or write them below
``--out`` (read them with ``live_counts.latest_counts``).

Run ``python -m souk.plans.streams ingest --events EV --clean CLEAN --out OUT
--checkpoint CP`` or ``python -m souk.plans.streams live-counts --events EV
--checkpoint CP``.  ``--events`` is a folder of recorded topic files, or use
``--kafka HOST:PORT`` to read the topic itself.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame

from souk.schema import CLEAN_SCHEMAS
from souk.sources.events import ORDER_TOPIC, KafkaTopic, RecordFolder, read_order_events
from souk.sources.tables import read_table
from souk.streaming.ingest import start_ingestion
from souk.streaming.live_counts import emit_counts_to_console, emit_counts_to_folder, running_vendor_status_counts


def main(argv: list[str] | None = None) -> None:
    from souk.session import build_session

    p = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    p.add_argument("job", choices=("ingest", "live-counts"))
    p.add_argument("--events", default=None, help="folder of recorded order-topic files")
    p.add_argument("--events-glob", default=None, help="file-name pattern of the topic files in that folder")
    p.add_argument("--kafka", default=None, help="bootstrap servers of the order topic")
    p.add_argument("--topic", default=ORDER_TOPIC)
    p.add_argument("--clean", default=None, help="folder of clean customers, vendors and orders (ingest)")
    p.add_argument("--out", default=None, help="folder for ingested orders and rejects, or for the live counts")
    p.add_argument("--max-files", type=int, default=None, help="recorded topic files in one micro-batch at most")
    p.add_argument("--max-records", type=int, default=None, help="Kafka records in one micro-batch at most")
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--available-now", action="store_true", help="process what is there, then stop")
    p.add_argument("--master", default=None)
    args = p.parse_args(argv)
    spark = build_session(f"souk-{args.job}", args.master)
    if args.kafka:
        source = KafkaTopic(args.kafka, args.topic, {"maxOffsetsPerTrigger": str(args.max_records)} if args.max_records else {})
    else:
        source = RecordFolder(args.events, args.events_glob, args.max_files)
    if args.job == "live-counts":
        events = read_order_events(spark, source, starting="latest")
        counts = running_vendor_status_counts(events)
        if args.out:
            query = emit_counts_to_folder(counts, args.out.rstrip("/"), args.checkpoint, available_now=args.available_now)
        else:
            query = emit_counts_to_console(counts, args.checkpoint)
    else:
        events = read_order_events(spark, source, starting="earliest")

        def table(name: str) -> DataFrame:
            return read_table(spark, args.clean, name, schema=CLEAN_SCHEMAS[name])

        query = start_ingestion(events, lambda: table("orders"), lambda: table("customers"), lambda: table("vendors"),
                                args.out.rstrip("/"), args.checkpoint,
                                available_now=args.available_now, interval=None if args.available_now else "5 seconds")
    query.awaitTermination()


if __name__ == "__main__":
    main()
