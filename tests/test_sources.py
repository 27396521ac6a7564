"""CSV reading and writing keep values exact."""

from __future__ import annotations

import datetime as dt

from souk.schema import RAW_SCHEMAS
from souk.sources.csv import export_report, read_csv, write_csv
from souk.sources.tables import POSITION, read_table
from tests.plans import plan_text


def test_csv_round_trip_keeps_spaces_quotes_and_microseconds(spark, scratch):
    # Made-up customers for the test.
    rows = [(1, 'x "y", z', "\t A@B \n", "Pune ", "2024-01-01"), (2, "NA", "", None, "Žibi "),
            (3, "line\nbreak", "a@b", "Ñowick", None)]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["raw_customers"])
    path = f"{scratch}/customers.csv"
    write_csv(df, path, single_file=True)
    back = sorted(read_csv(spark, path, RAW_SCHEMAS["raw_customers"]).collect(), key=lambda r: r.id)
    assert [tuple(r) for r in back] == [
        (1, 'x "y", z', "\t A@B \n", "Pune ", "2024-01-01"),
        (2, None, None, None, "Žibi "),
        (3, "line\nbreak", "a@b", "Ñowick", None),
    ]
    ts = spark.createDataFrame([(dt.datetime(2024, 1, 2, 3, 4, 5, 123456),)], "t timestamp_ntz")
    write_csv(ts, f"{scratch}/ts.csv", single_file=True)
    text = spark.read.text(f"{scratch}/ts.csv").collect()
    assert text[1].value == "2024-01-02 03:04:05.123456"


def test_export_report_is_one_sorted_file(spark, scratch):
    df = spark.range(1000).selectExpr("id % 7 as k").groupBy("k").count().orderBy("k")
    export_report(df, f"{scratch}/report")
    lines = spark.read.text(f"{scratch}/report").collect()
    assert lines[0].value == "k,count"
    assert [int(r.value.split(",")[0]) for r in lines[1:]] == list(range(7))
    assert len(spark.read.csv(f"{scratch}/report").inputFiles()) == 1


def test_run_query_binds_parameters(spark):
    import datetime

    from souk.sources.sql import run_query

    orders = spark.createDataFrame(
        [(1, 7, datetime.datetime(2024, 1, 1, 5)), (2, 7, datetime.datetime(2024, 3, 1)), (3, 8, datetime.datetime(2024, 1, 2))],
        "id long, vendor_id long, order_date timestamp_ntz",
    )
    out = run_query(
        spark,
        "SELECT id FROM dash_orders WHERE order_date BETWEEN :start AND :end AND vendor_id = :vendor ORDER BY id",
        {"dash_orders": orders},
        {"start": datetime.date(2024, 1, 1), "end": datetime.date(2024, 2, 1), "vendor": 7},
    )
    assert [r.id for r in out.collect()] == [1]


def test_positions_follow_the_file_list_without_moving_the_table(spark, scratch):
    folder = f"{scratch}/with space"
    spark.range(90, numPartitions=9).selectExpr("id", "cast(id as string) name").write.parquet(f"{folder}/numbers.parquet")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "2k")
    try:
        table = read_table(spark, folder, "numbers", with_position=True)
        assert "hashpartitioning" not in plan_text(table, "simple")
        found = table.orderBy(POSITION).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert [r.id for r in found] == list(range(90))
    assert [r[POSITION] for r in found] == [(i // 10 << 40) + i % 10 for i in range(90)]


def test_positions_of_csv_files(spark, scratch):
    schema = RAW_SCHEMAS["raw_customers"]
    spark.range(30, numPartitions=3).selectExpr("id", "'a' name").write.option("header", True).csv(f"{scratch}/raw_customers.csv")
    found = read_table(spark, scratch, "raw_customers", "csv", schema, with_position=True).orderBy(POSITION).collect()
    assert len(found) == 30 and len({r[POSITION] for r in found}) == 30
