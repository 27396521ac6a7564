"""Parameterised SQL over named DataFrames, as the dashboard's statements are
written: values are bound as named parameters, never pasted into the text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def run_query(spark: SparkSession, sql: str, tables: dict[str, DataFrame], params: dict | None = None) -> DataFrame:
    """Register ``tables`` as temporary views and run ``sql`` with ``params``
    bound to its ``:name`` markers."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=params or {})
