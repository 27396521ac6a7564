"""Relational database tables over JDBC.

Reads are split into ``num_partitions`` range scans on a numeric column, so
a large table is not pulled through one connection; writes append in
batches.  The database's JDBC driver must be on the classpath.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Connection:
    url: str
    properties: dict = field(default_factory=dict)  # user, password, driver, ...


@dataclass(frozen=True)
class Partitioning:
    column: str
    lower_bound: int
    upper_bound: int
    num_partitions: int


def read_jdbc(spark: SparkSession, conn: Connection, table: str,
              partitioning: Partitioning | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Scan a whole database table, in parallel when ``partitioning`` is given."""
    props = {"fetchsize": str(fetch_size), **conn.properties}
    if partitioning is None:
        return spark.read.jdbc(conn.url, table, properties=props)
    return spark.read.jdbc(
        conn.url, table,
        column=partitioning.column,
        lowerBound=partitioning.lower_bound,
        upperBound=partitioning.upper_bound,
        numPartitions=partitioning.num_partitions,
        properties=props,
    )


def write_jdbc(df: DataFrame, conn: Connection, table: str, batch_size: int = 10_000) -> None:
    """Append rows to a database table in batches (one transaction per task)."""
    props = {"batchsize": str(batch_size), **conn.properties}
    df.write.jdbc(conn.url, table, mode="append", properties=props)
