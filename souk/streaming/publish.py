"""Publishing order-event messages to the order topic.

Messages are unkeyed.  To Kafka they go with full acknowledgement
(``acks=all``) and three retries; to a record folder they are appended as
Parquet records with the topic name, the layout the folder source reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from souk.sources.events import ORDER_TOPIC, KafkaTopic, RecordFolder

PRODUCER_OPTIONS = {"kafka.acks": "all", "kafka.retries": "3"}


def _as_records(messages: DataFrame, topic: str) -> DataFrame:
    """Messages as topic records with a position.

    A record's partition is the task that writes it.  Its offset is the time of
    the append in milliseconds, times 2**21, plus its row in the task, so later
    appends get larger offsets.
    """
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return messages.select(
        F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("partition"),
        (F.shiftleft(F.unix_millis(F.current_timestamp()), 21) + row).alias("offset"),
        F.localtimestamp().alias("timestamp"),
        F.col("value").cast("binary").alias("value"),
    )


def publish_order_events(messages: DataFrame, sink: KafkaTopic | RecordFolder) -> None:
    """Publish a batch of messages (a ``value`` text column)."""
    if isinstance(sink, KafkaTopic):
        writer = messages.select(F.col("value").cast("binary").alias("value")).write.format("kafka")
        writer = writer.option("kafka.bootstrap.servers", sink.bootstrap_servers).option("topic", sink.topic)
        for k, v in {**PRODUCER_OPTIONS, **sink.options}.items():
            writer = writer.option(k, v)
        writer.save()
        return
    _as_records(messages, ORDER_TOPIC).write.mode("append").parquet(sink.path)


def publish_order_stream(messages: DataFrame, sink: KafkaTopic | RecordFolder, checkpoint: str) -> StreamingQuery:
    """Publish a stream of messages continuously, each at least once: a
    micro-batch that is repeated after a failure is appended again."""
    if isinstance(sink, KafkaTopic):
        writer = messages.select(F.col("value").cast("binary").alias("value")).writeStream.format("kafka")
        writer = writer.option("kafka.bootstrap.servers", sink.bootstrap_servers).option("topic", sink.topic)
        for k, v in {**PRODUCER_OPTIONS, **sink.options}.items():
            writer = writer.option(k, v)
        return writer.option("checkpointLocation", checkpoint).start()
    return (
        messages.writeStream.foreachBatch(lambda batch, _: publish_order_events(batch, sink))
        .option("checkpointLocation", checkpoint).start()
    )
