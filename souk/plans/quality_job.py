"""Quality job: run the five order and payment checks, grade them, and save
the report (a FAIL does not stop the other checks).

Run it as ``python -m souk.plans.quality_job --source SRC --out OUT``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from souk.operators.quality import quality_report
from souk.sources.csv import export_report
from souk.sources.tables import read_raw


def run_quality(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    report = quality_report(read_raw(spark, source, "raw_orders"), read_raw(spark, source, "raw_vendors"),
                            read_raw(spark, source, "raw_payments"))
    if out:
        # Five rows, kept so that whoever reads the report doesn't run the checks again.
        report = spark.createDataFrame(report.collect(), report.schema)
        export_report(report.orderBy("check_name"), out)
    return report


def main(argv: list[str] | None = None) -> None:
    from souk.session import build_session

    p = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    p.add_argument("--source", required=True)
    p.add_argument("--out", default=None)
    p.add_argument("--master", default=None)
    args = p.parse_args(argv)
    spark = build_session("souk-quality", args.master)
    run_quality(spark, args.source, args.out).show(truncate=False)


if __name__ == "__main__":
    main()
