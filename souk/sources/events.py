"""The order topic as a stream (or a table) of Kafka-shaped records.

Records carry ``topic``, ``partition``, ``offset``, ``timestamp`` (broker
time, no zone) and ``value`` (UTF-8 JSON bytes).  A source is either a Kafka
topic (``KafkaTopic``) or a folder of Parquet files holding such records
(``RecordFolder``), which is how recorded topics are replayed and tested.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.schema import ORDER_EVENT_RECORD

ORDER_TOPIC = "marketplace-orders"


@dataclass(frozen=True)
class KafkaTopic:
    bootstrap_servers: str
    topic: str = ORDER_TOPIC
    options: dict = field(default_factory=dict)


@dataclass(frozen=True)
class RecordFolder:
    path: str
    file_glob: str | None = None  # e.g. "order_events*.parquet"
    max_files_per_trigger: int | None = None


def _kafka_records(df: DataFrame) -> DataFrame:
    return df.select(
        "topic", "partition", "offset",
        F.col("timestamp").cast("timestamp_ntz").alias("timestamp"),
        "value",
    )


def read_order_events(spark: SparkSession, source: KafkaTopic | RecordFolder,
                      starting: str = "earliest") -> DataFrame:
    """Subscribe to the order topic as a streaming DataFrame.

    ``starting`` is Kafka's ``startingOffsets`` (``earliest`` for ingestion,
    ``latest`` for live counting); it applies to a fresh query only, since a
    restarted query resumes from its checkpoint.  A record folder is always
    read from its first file.
    """
    if isinstance(source, KafkaTopic):
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", source.bootstrap_servers)
            .option("subscribe", source.topic)
            .option("startingOffsets", starting)
        )
        for k, v in source.options.items():
            reader = reader.option(k, v)
        return _kafka_records(reader.load())
    reader = spark.readStream.schema(ORDER_EVENT_RECORD)
    if source.file_glob:
        reader = reader.option("pathGlobFilter", source.file_glob)
    if source.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", source.max_files_per_trigger)
    return reader.parquet(source.path)


def read_order_event_table(spark: SparkSession, source: KafkaTopic | RecordFolder) -> DataFrame:
    """The same records as a bounded batch DataFrame (earliest to latest)."""
    if isinstance(source, KafkaTopic):
        reader = (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", source.bootstrap_servers)
            .option("subscribe", source.topic)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
        )
        return _kafka_records(reader.load())
    reader = spark.read.schema(ORDER_EVENT_RECORD)
    if source.file_glob:
        reader = reader.option("pathGlobFilter", source.file_glob)
    return reader.parquet(source.path)
