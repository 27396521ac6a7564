"""What the report and dashboard jobs read: the raw exports, cleaned on the
way, or a loaded warehouse; with the orders that the order stream added."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from souk.operators.loading import read_target
from souk.plans.load import target_path
from souk.schema import LOAD_ORDER, SPECS
from souk.streaming.ingest import all_orders


def add_input_options(parser: argparse.ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--source", default=None, help="folder with the raw exports")
    source.add_argument("--warehouse", default=None, help="folder of the loaded warehouse tables, instead of --source")
    parser.add_argument("--ingested", default=None, help="output folder of the order stream, whose orders are added")


def open_tables(spark: SparkSession, source: str | None = None, warehouse: str | None = None,
                ingested: str | None = None) -> dict[str, DataFrame]:
    """Vendors, products, customers, orders and payments by name."""
    from souk.plans.jobs import clean

    if warehouse:
        tables = {t: read_target(spark, target_path(warehouse, t), SPECS[t]) for t in LOAD_ORDER}
    else:
        tables = {t: clean(spark, source, t) for t in LOAD_ORDER}
    if ingested:
        tables["orders"] = all_orders(tables["orders"], ingested.rstrip("/"))
    return tables
