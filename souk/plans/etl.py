"""Batch ETL: read the five raw exports, clean each, write the clean tables
and return per-table row counts.

The clean rows are written in the order of their first appearance in the
export (a range-partitioned sort on the source position), which the loader
relies on for its insert order.  Row counts come from the Parquet footers of
the input and the written output.  Rows are cleaned once and persisted while
they are sorted, written and, for orders, counted by their amounts.

Run it as ``python -m souk.plans.etl --raw RAW --clean CLEAN``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from souk.operators import cleaning
from souk.sources.csv import write_csv
from souk.schema import CLEAN_SCHEMAS
from souk.sources.tables import POSITION, read_raw, read_table, table_path

TABLES = ("vendors", "products", "customers", "orders", "payments")
AUDIT_SCHEMA = ("table_name string, rows_before bigint, rows_after bigint, rows_dropped bigint, "
                "negative_amounts bigint")


class MissingInput(FileNotFoundError):
    """A raw export the ETL needs is absent."""


def check_inputs(spark: SparkSession, raw_dir: str, fmt: str = "parquet") -> None:
    """Fail before any write when one of the five exports is missing."""
    missing = []
    for t in TABLES:
        try:
            read_raw(spark, raw_dir, f"raw_{t}", fmt)
        except AnalysisException:
            missing.append(f"raw_{t}")
    if missing:
        raise MissingInput(f"missing raw exports: {', '.join(missing)}")


def _write(df: DataFrame, path: str, fmt: str) -> None:
    ordered = df.orderBy(POSITION).drop(POSITION)
    if fmt == "csv":
        write_csv(ordered, path)
    else:
        ordered.write.mode("overwrite").parquet(path)


def run_etl(spark: SparkSession, raw_dir: str, clean_dir: str, raw_format: str = "parquet",
            clean_format: str = "parquet") -> DataFrame:
    """Clean the five exports from ``raw_dir`` into ``clean_dir`` (replacing
    earlier output) and return the cleaning audit."""
    check_inputs(spark, raw_dir, raw_format)
    rows = []
    for t in TABLES:
        raw = read_raw(spark, raw_dir, f"raw_{t}", raw_format, with_position=True)
        path = table_path(clean_dir, t, clean_format)
        negatives = None
        rows_once = (cleaning.distinct_orders(raw) if t == "orders" else cleaning.CLEANERS[t](raw)).persist()
        try:
            _write(cleaning.finish_orders(rows_once) if t == "orders" else rows_once, path, clean_format)
            if t == "orders":
                negatives = rows_once.filter(cleaning.negative_amount(rows_once)).count()
        finally:
            rows_once.unpersist()
        # Parquet answers both counts from file footers; the written table is
        # the truth for rows_after.
        n_before = read_raw(spark, raw_dir, f"raw_{t}", raw_format).count()
        n_after = read_table(spark, clean_dir, t, clean_format, CLEAN_SCHEMAS[t]).count()
        rows.append((t, n_before, n_after, n_before - n_after, negatives))
    return spark.createDataFrame(rows, AUDIT_SCHEMA)


def main(argv: list[str] | None = None) -> None:
    from souk.session import build_session

    p = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    p.add_argument("--raw", required=True, help="folder with raw_<table>.<format> exports")
    p.add_argument("--clean", required=True, help="folder for the clean tables")
    p.add_argument("--raw-format", default="parquet", choices=("parquet", "csv"))
    p.add_argument("--clean-format", default="parquet", choices=("parquet", "csv"))
    p.add_argument("--master", default=None)
    args = p.parse_args(argv)
    spark = build_session("souk-etl", args.master)
    run_etl(spark, args.raw, args.clean, args.raw_format, args.clean_format).show(truncate=False)


if __name__ == "__main__":
    main()
