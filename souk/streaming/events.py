"""Decoding, encoding and validating order-event records.

All of it is built-in expressions, so the same functions serve a streaming
micro-batch and a batch read of the topic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.functions import parse_iso_timestamp
from souk.operators.reports import half_up_quotient
from souk.schema import ORDER_EVENT_PAYLOAD, ORDER_STATUSES

PARSED_COLUMNS = ("partition", "offset", "broker_time", "order_id", "customer_id", "vendor_id",
                  "product_id", "amount", "event_time", "status")


def parse_order_events(records: DataFrame, *keep: str) -> DataFrame:
    """Records -> (partition, offset, broker_time) and the seven payload
    fields.  A field that is missing, JSON null or of the wrong type is NULL;
    a value that is not one JSON object gives NULL in all seven.  Columns named in
    ``keep`` pass unchanged."""
    # Read as an element of an array, text after or beside the object shows: as
    # more elements, or because the array ends before an element that follows.
    options = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    wrapped = F.concat(F.lit("["), F.col("value").cast("string"), F.lit("]"))
    payloads = F.from_json(wrapped, T.ArrayType(ORDER_EVENT_PAYLOAD), options)
    elements = F.json_array_length(F.concat(F.lit("["), F.col("value").cast("string"), F.lit(",0]")))
    # Unpacked into columns, each value is decoded once; the optimizer would copy the
    # decoding of a struct into every condition that later steps put on its fields.
    return records.select(
        "partition", "offset", F.col("timestamp").alias("broker_time"), payloads.alias("ps"), elements.alias("n"), *keep
    ).select(
        *keep, "partition", "offset", "broker_time", F.inline_outer(F.when((F.size("ps") == 1) & (F.col("n") == 2), F.col("ps")))
    ).withColumnRenamed("timestamp", "event_time")


def encode_order_events(parsed: DataFrame) -> DataFrame:
    """Complete, well-timed parsed events -> (partition, offset, value) where
    value is one JSON object with the seven fields; ids and amount are JSON
    numbers and the time keeps its microseconds.  An order id that isn't a plain
    integer (``A-17``, ``007``) stays text, so every id reads back unchanged."""
    ts = parse_iso_timestamp("event_time")
    complete = parsed.filter(
        F.col("order_id").isNotNull() & F.col("customer_id").isNotNull() & F.col("vendor_id").isNotNull()
        & F.col("product_id").isNotNull() & F.col("amount").isNotNull() & F.col("status").isNotNull()
        & ts.isNotNull()
    )
    message = F.struct(
        "order_id", "customer_id", "vendor_id", "product_id", "amount",
        F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("timestamp"),
        "status",
    )
    plain_id = F.regexp_replace(F.to_json(message), r'^\{"order_id":"(0|-?[1-9][0-9]*)"', '{"order_id":$1')
    return complete.select("partition", "offset", plain_id.alias("value"))


def events_to_orders(parsed: DataFrame, *keep: str) -> DataFrame:
    """Parsed events as order rows: event time -> ``order_date``, amount ->
    ``total_amount`` (its shortest decimal text rounded half away from zero
    to cents; NULL when it does not fit ``decimal(12,2)``).  Month and year
    stay NULL; ``order_id`` and ``product_id`` are dropped.  Columns named in
    ``keep`` pass unchanged."""
    return parsed.select(
        *keep,
        "partition", "offset", "customer_id", "vendor_id",
        parse_iso_timestamp("event_time").alias("order_date"),
        "status",
        F.col("amount").cast("string").try_cast("decimal(12,2)").alias("total_amount"),
        F.lit(None).cast("int").alias("order_month"),
        F.lit(None).cast("int").alias("order_year"),
    )


def _known(orders: DataFrame, column: str, dimension: DataFrame, marker: str) -> DataFrame:
    """The ids among ``orders[column]`` that the dimension holds.

    The records' distinct keys (few per micro-batch) are semi-joined against
    the dimension's ids, so the dimension is only scanned, never shuffled,
    once adaptive execution sees how small the key set is; the result is at
    most one row per key in the records.
    """
    wanted = orders.select(F.col(column).alias("__k")).filter(F.col("__k").isNotNull()).distinct()
    return (
        dimension.select(F.col("id").alias("__k"))
        .join(wanted, "__k", "left_semi")
        .distinct()
        .select(F.col("__k").alias(marker))
    )


def broken_event_rule() -> Column:
    """The first rule that an event order breaks by itself, NULL if none."""
    return F.coalesce(
        F.when(F.col("partition").isNull() | F.col("offset").isNull(), F.lit("missing position in the topic")),
        F.when(F.col("customer_id").isNull() & F.col("vendor_id").isNull() & F.col("status").isNull()
               & F.col("order_date").isNull() & F.col("total_amount").isNull(), F.lit("malformed or empty payload")),
        F.when(F.col("customer_id").isNull(), F.lit("missing customer_id")),
        F.when(F.col("vendor_id").isNull(), F.lit("missing vendor_id")),
        F.when(F.col("order_date").isNull(), F.lit("missing or unreadable timestamp")),
        F.when(F.col("status").isNull(), F.lit("missing status")),
        F.when(F.col("total_amount").isNull(), F.lit("missing or oversized amount")),
        F.when(~F.col("status").isin(*ORDER_STATUSES), F.lit("status not allowed")),
        F.when(F.col("total_amount") < 0, F.lit("negative amount")),
    )


def unique_orders(events: DataFrame, customers: DataFrame, vendors: DataFrame) -> DataFrame:
    """Valid orders of a stream (or table) of records, one for each message.

    Records with the same value bytes are copies of one message, however late they
    come, so a stream remembers a 32-byte digest of every message it has accepted.
    """
    digest = F.unhex(F.sha2("value", 256))
    orders = events_to_orders(parse_order_events(events.withColumn("message", digest), "message"), "message")
    valid = orders.filter(broken_event_rule().isNull())
    for column, known in (("customer_id", customers), ("vendor_id", vendors)):
        ids = known.select(F.col("id").alias(column)).distinct()
        valid = valid.join(ids, column, "left_semi")
    return valid.dropDuplicates(["message"]).drop("message")


def late_event_share(parsed: DataFrame, tolerance: str = "1 hour") -> DataFrame:
    """Per day of broker time: events with a readable time, how many of them came
    more than ``tolerance`` after it, and their share in percent (half up)."""
    event_time = parse_iso_timestamp("event_time")
    late = F.col("broker_time") > event_time + F.expr(f"INTERVAL {tolerance}")
    days = parsed.filter(event_time.isNotNull() & F.col("broker_time").isNotNull()).groupBy(F.to_date("broker_time").alias("broker_day"))
    return days.agg(F.count(F.lit(1)).alias("events"), F.count_if(late).alias("late_events")).withColumn(
        "late_percentage", half_up_quotient(F.col("late_events") * 100, F.col("events"), 2).cast("decimal(5,2)")
    ).orderBy("broker_day")


def with_reject_reason(orders: DataFrame, customers: DataFrame, vendors: DataFrame) -> DataFrame:
    """Event orders plus ``reason``: NULL for a valid event, else the first
    broken rule.  Each record is judged on its own."""
    cust = _known(orders, "customer_id", customers, "__cust")
    vend = _known(orders, "vendor_id", vendors, "__vend")
    joined = (
        orders.join(cust, orders["customer_id"] == cust["__cust"], "left")
        .join(vend, F.col("vendor_id") == vend["__vend"], "left")
    )
    reason = F.coalesce(
        broken_event_rule(),
        F.when(F.col("__cust").isNull(), F.lit("unknown customer")),
        F.when(F.col("__vend").isNull(), F.lit("unknown vendor")),
    )
    return joined.withColumn("reason", reason).drop("__cust", "__vend")


def rejected_order_events(orders: DataFrame, customers: DataFrame, vendors: DataFrame) -> DataFrame:
    """(partition, offset, reason) of every record the ingestion refuses."""
    return with_reject_reason(orders, customers, vendors).filter(F.col("reason").isNotNull()).select(
        "partition", "offset", "reason"
    )
