"""Reports over the exports or the warehouse, with and without streamed orders."""

from __future__ import annotations

from pyspark.sql import functions as F

from souk.operators.loading import table_schema
from souk.operators.reports import monthly_sales
from souk.plans.inputs import open_tables
from souk.plans.load import load_frames
from souk.schema import SPECS
from souk.streaming.ingest import INGESTED_SCHEMA, prepare_output


def test_streamed_orders_are_in_reports_over_the_warehouse(spark, small, scratch):
    stored = spark.sql("SELECT 5L AS id, 1L AS customer_id, 1L AS vendor_id, TIMESTAMP_NTZ'2024-03-01 10:00:00' AS order_date, "
                       "'pending' AS status, 10.25 AS total_amount, 3 AS order_month, 2024 AS order_year")
    load_frames(spark, {}, f"{scratch}/warehouse")
    stored.select(*[F.col(f.name).cast(f.dataType) for f in table_schema(SPECS["orders"])]).write.mode("append").parquet(f"{scratch}/warehouse/orders")
    prepare_output(spark, f"{scratch}/stream")
    new = stored.withColumn("id", F.lit(6)).withColumn("partition", F.lit(0)).withColumn("offset", F.lit(0)).withColumn("batch_id", F.lit(0))
    new.select(*[F.col(f.name).cast(f.dataType) for f in INGESTED_SCHEMA]).write.mode("append").partitionBy("batch_id").parquet(f"{scratch}/stream/orders")

    def sales(**inputs):
        return [(r.year, r.month, r.total_orders, str(r.total_revenue)) for r in monthly_sales(open_tables(spark, **inputs)["orders"]).collect()]

    assert sales(warehouse=f"{scratch}/warehouse") == [(2024, 3, 1, "10.25")]
    assert sales(warehouse=f"{scratch}/warehouse", ingested=f"{scratch}/stream") == [(2024, 3, 2, "20.50")]
    exports = open_tables(spark, source=small)["orders"].count()
    assert open_tables(spark, source=small, ingested=f"{scratch}/stream")["orders"].count() == exports + 1
