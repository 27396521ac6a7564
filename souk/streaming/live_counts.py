"""Live running counts of order events per vendor and status.

The counts are cumulative since the query began (no watermark, no
deduplication: late events and re-delivered copies count).  Malformed
records count under (NULL, NULL).  State lives in the checkpoint, so a
restarted query continues its counts.  The state holds one row per
(vendor, status) pair seen, which stays small while the input is valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from souk.streaming.events import parse_order_events

TRIGGER_INTERVAL = "5 seconds"
CONSOLE_ROWS = 20
SLOTS = 8


def running_vendor_status_counts(events: DataFrame) -> DataFrame:
    """(vendor_id, status, count) over every record seen, by vendor."""
    return (
        parse_order_events(events)
        .groupBy("vendor_id", "status")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("vendor_id")
    )


def emit_counts_to_console(counts: DataFrame, checkpoint: str, interval: str = TRIGGER_INTERVAL) -> StreamingQuery:
    """Print the complete counts every ``interval``: 20 rows, untruncated."""
    return (
        counts.writeStream.outputMode("complete")
        .format("console")
        .option("numRows", CONSOLE_ROWS)
        .option("truncate", "false")
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=interval)
        .start()
    )


def emit_counts_to_folder(counts: DataFrame, folder: str, checkpoint: str, available_now: bool = False,
                          interval: str = TRIGGER_INTERVAL) -> StreamingQuery:
    """Write the complete counts after every trigger below ``folder``, for
    dashboards that poll a table with ``latest_counts``.

    Snapshots take turns in ``SLOTS`` subfolders, so the latest ones stay
    readable while the oldest is replaced.
    """

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        numbered = batch.withColumn("snapshot", F.lit(batch_id).cast("long"))
        numbered.write.mode("overwrite").parquet(f"{folder}/slot={batch_id % SLOTS}")

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write_snapshot)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def latest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The newest snapshot below ``folder``, in the columns that were written."""
    snapshots = spark.read.parquet(folder)
    newest = snapshots.agg(F.max("snapshot")).first()[0]
    return snapshots.where(F.col("snapshot").eqNullSafe(F.lit(newest))).drop("snapshot", "slot")
