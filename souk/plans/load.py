"""Warehouse load: the five clean tables, parents first, each all-or-nothing.

A table is rejected (nothing written) when any row breaks a column rule or
an accepted row's foreign key has no parent among the rows already loaded;
otherwise the rows an insert-ignore accepts are appended in one write.  A
rejected or missing table does not stop the next one, and a rerun over
loaded targets inserts nothing.

Run it as ``python -m souk.plans.load --clean CLEAN --warehouse WAREHOUSE``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from souk.operators.loading import (
    LoadResult,
    ensure_table,
    load_results_frame,
    load_table,
    read_target,
    table_row_counts,
)
from souk.schema import CLEAN_SCHEMAS, LOAD_ORDER, SPECS
from souk.sources.tables import read_table


def target_path(warehouse: str, table: str) -> str:
    return f"{warehouse.rstrip('/')}/{table}"


def load_frames(spark: SparkSession, clean: dict[str, DataFrame | None], warehouse: str) -> DataFrame:
    """Load clean DataFrames (carrying their source position) in order."""
    for t in LOAD_ORDER:
        ensure_table(spark, target_path(warehouse, t), SPECS[t])
    results = []
    for t in LOAD_ORDER:
        df = clean.get(t)
        if df is None:
            results.append(LoadResult(t, "missing"))
            continue
        parents = {fk.parent: read_target(spark, target_path(warehouse, fk.parent), SPECS[fk.parent])
                   for fk in SPECS[t].foreign_keys}
        results.append(load_table(df, SPECS[t], target_path(warehouse, t), parents))
    return load_results_frame(spark, results)


def load_all(spark: SparkSession, clean_dir: str, warehouse: str, clean_format: str = "parquet") -> DataFrame:
    """Load the clean tables stored in ``clean_dir`` into ``warehouse``."""
    frames: dict[str, DataFrame | None] = {}
    for t in LOAD_ORDER:
        try:
            df = read_table(spark, clean_dir, t, clean_format, CLEAN_SCHEMAS[t], with_position=True)
            frames[t] = df
        except AnalysisException:
            frames[t] = None
    return load_frames(spark, frames, warehouse)


def warehouse_row_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rows of each of the five loaded tables (an unloaded table counts 0)."""
    return table_row_counts({t: read_target(spark, target_path(warehouse, t), SPECS[t]) for t in LOAD_ORDER})


def main(argv: list[str] | None = None) -> None:
    from souk.session import build_session

    p = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    p.add_argument("--clean", required=True, help="folder with the clean tables")
    p.add_argument("--warehouse", required=True, help="folder of the warehouse tables")
    p.add_argument("--clean-format", default="parquet", choices=("parquet", "csv"))
    p.add_argument("--master", default=None)
    args = p.parse_args(argv)
    spark = build_session("souk-load", args.master)
    load_all(spark, args.clean, args.warehouse, args.clean_format).show(truncate=False)
    warehouse_row_counts(spark, args.warehouse).show(truncate=False)


if __name__ == "__main__":
    main()
