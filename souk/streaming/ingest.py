"""Streaming ingestion of order events into the orders table.

Each micro-batch is decoded, mapped onto order rows and validated record by
record against the stored customers and vendors.  Valid events become new
orders with ids above the largest stored id; the rest go to a rejects table
with a reason.  Both are written to one folder per micro-batch, replaced as a
whole, so a replayed micro-batch (the sink is at-least-once) writes the same
rows again instead of adding them, and a restarted query resumes from its
checkpoint.  Ids are numbered without a global sort (``assign_ids``).  Every
micro-batch looks up the largest stored id, so orders that others store
meanwhile keep theirs, and records where its own ids begin before it writes, so
a replay gives the same ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from souk.operators.loading import assign_ids
from souk.streaming.events import events_to_orders, parse_order_events, with_reject_reason

ORDER_COLUMNS = ("id", "customer_id", "vendor_id", "order_date", "status", "total_amount",
                 "order_month", "order_year")
BATCH = "batch_id"

INGESTED_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("vendor_id", T.LongType()),
    T.StructField("order_date", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("total_amount", T.DecimalType(12, 2)),
    T.StructField("order_month", T.IntegerType()),
    T.StructField("order_year", T.IntegerType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField(BATCH, T.LongType()),
])


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


MARK_SCHEMA = T.StructType([T.StructField("floor", T.LongType()), T.StructField("last_id", T.LongType()),
                            T.StructField(BATCH, T.LongType())])
REJECT_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("reason", T.StringType()), T.StructField(BATCH, T.LongType()),
])


def prepare_output(spark: SparkSession, out: str, orders: str | None = None) -> None:
    """Create the three output tables (empty) so every read finds them; an
    append of no rows leaves earlier batches alone."""
    for path, schema in ((orders or f"{out}/orders", INGESTED_SCHEMA), (f"{out}/rejects", REJECT_SCHEMA),
                         (f"{out}/marks", MARK_SCHEMA)):
        spark.createDataFrame([], schema).write.mode("append").partitionBy(BATCH).parquet(path)


Table = DataFrame | Callable[[], DataFrame]


def _opened(table: Table) -> DataFrame:
    return table if isinstance(table, DataFrame) else table()


def _id_floor(spark: SparkSession, out: str, orders: str, batch_id: int, base: int | Table) -> int:
    """The id after which the orders of ``batch_id`` are numbered.

    A batch that already wrote orders keeps the number it recorded.  Any other
    takes the largest id that earlier batches or the stored orders hold now.
    Only ids above the previous batch's are looked for, so Parquet's statistics
    rule out most of a large table.
    """
    marks = _read(spark, f"{out}/marks", MARK_SCHEMA)
    own = marks.filter(F.col(BATCH) == batch_id).agg(F.max("floor")).first()[0]
    if own is not None and not _read(spark, orders, INGESTED_SCHEMA).filter(F.col(BATCH) == batch_id).isEmpty():
        return own
    known = marks.filter(F.col(BATCH) == batch_id - 1).agg(F.max("last_id")).first()[0]
    if known is None:
        known = marks.filter(F.col(BATCH) < batch_id).agg(F.max("last_id")).first()[0] or 0
    if isinstance(base, int):
        return max(base, known)
    return _opened(base).filter(F.col("id") > known).agg(F.coalesce(F.max("id"), F.lit(known).cast("long"))).first()[0]


def _replace_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Write a micro-batch's folder; an empty result replaces earlier rows as well."""
    df.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")


def ingest_batch(batch: DataFrame, batch_id: int, base: int | Table, customers: DataFrame, vendors: DataFrame,
                 out: str, orders: str | None = None) -> None:
    """Process one micro-batch (idempotent for a given ``batch_id``).

    ``base`` is the stored orders table or its largest id; ``out`` holds
    the rejects, the per-batch id marks and, unless ``orders`` names another
    folder, the appended orders.
    """
    spark, orders = batch.sparkSession, orders or f"{out}/orders"
    judged = with_reject_reason(events_to_orders(parse_order_events(batch)), customers, vendors).persist()
    try:
        floor = _id_floor(spark, out, orders, batch_id, base)
        accepted = judged.filter(F.col("reason").isNull()).drop("reason")
        numbered = assign_ids(accepted, "partition", "offset", start_after=floor).persist()
        try:
            last = numbered.agg(F.lit(floor).alias("floor"), F.coalesce(F.max("id"), F.lit(floor)).alias("last_id"))
            _replace_batch(last, batch_id, f"{out}/marks")
            _replace_batch(numbered.select(*ORDER_COLUMNS, "partition", "offset"), batch_id, orders)
            _replace_batch(judged.filter(F.col("reason").isNotNull()).select("partition", "offset", "reason"),
                           batch_id, f"{out}/rejects")
        finally:
            numbered.unpersist()
    finally:
        judged.unpersist()


def start_ingestion(events: DataFrame, base_orders: Table, customers: Table, vendors: Table,
                    out: str, checkpoint: str, available_now: bool = False,
                    interval: str | None = None, orders: str | None = None) -> StreamingQuery:
    """Start the ingestion query over a stream of order-event records.

    The new orders go under ``out``, and ``all_orders`` is the table of both; or
    they go to the folder ``orders`` below the stored table's own folder, and every
    reader of that table sees them.

    The tables may be functions that open them.  They are then opened for every
    micro-batch, so a query that runs for weeks accepts new customers, never gives
    an id that was stored meanwhile, and goes on after a table was replaced.
    """
    prepare_output(events.sparkSession, out, orders)
    writer = (
        events.writeStream.foreachBatch(
            lambda batch, batch_id: ingest_batch(batch, batch_id, base_orders, _opened(customers), _opened(vendors), out, orders)
        )
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def ingested_orders(spark: SparkSession, out: str) -> DataFrame:
    """The orders the ingestion appended, in the orders table's columns."""
    return _read(spark, f"{out}/orders", INGESTED_SCHEMA).select(*ORDER_COLUMNS)


def all_orders(stored: DataFrame, out: str) -> DataFrame:
    """The stored orders together with those ingested under ``out``, in the
    stored table's columns and types; what every report should read."""
    new = ingested_orders(stored.sparkSession, out)
    return stored.unionByName(new.select(*[F.col(f.name).cast(f.dataType) for f in stored.schema]))


def ingestion_rejects(spark: SparkSession, out: str) -> DataFrame:
    return _read(spark, f"{out}/rejects", REJECT_SCHEMA).select("partition", "offset", "reason")
