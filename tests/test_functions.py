"""Scalar expressions: missing tokens, numbers, rounding, e-mails, times."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.plans import plan_text
from souk.functions import (
    MISSING_TOKENS,
    clamp,
    in_date_range,
    normalize_email,
    null_missing,
    parse_iso_timestamp,
    parse_number,
    round_cents,
    truncate_to_int,
)


def one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_missing_tokens_become_null_and_other_text_stays(spark):
    values = list(MISSING_TOKENS) + ["", None, " NA", "na", "Pune ", "x"]
    out = [r[0] for r in one_column(spark, values).select(null_missing("v")).collect()]
    assert out[: len(MISSING_TOKENS) + 2] == [None] * (len(MISSING_TOKENS) + 2)
    assert out[-4:] == [" NA", "na", "Pune ", "x"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("12.5", 12.5), (" 7 ", 7.0), ("-3", -3.0), ("+4", 4.0), (".5", 0.5), ("5.", 5.0), ("1e2", 100.0),
        ("1E-2", 0.01), ("abc", None), ("12,50", None), ("5d", None), ("inf", None), ("-inf", None),
        ("1.2.3", None), ("--", None), ("", None), (None, None), ("ten", None),
    ],
)
def test_parse_number(spark, text, expected):
    assert one_column(spark, [text]).select(parse_number("v")).first()[0] == expected


def test_round_cents_is_half_even_on_scaled_doubles(spark):
    values = [0.125, 1.005, 1.015, 2.665, 2.675]
    out = [r[0] for r in one_column(spark, values, "double").select(round_cents("v")).collect()]
    assert out == [0.12, 1.0, 1.01, 2.66, 2.68]


def test_truncate_and_clamp(spark):
    df = one_column(spark, [3.9, -3.9, 100.0, None], "double")
    assert [r[0] for r in df.select(truncate_to_int("v")).collect()] == [3, -3, 100, None]
    ratings = one_column(spark, [None, -1.0, 7.0, 4.5], "double")
    assert [r[0] for r in ratings.select(clamp("v", 0.0, 5.0)).collect()] == [None, 0.0, 5.0, 4.5]


def test_normalize_email_strips_unicode_space_and_lowers(spark):
    # Made-up addresses for the test.
    values = ["\t A@B \n", " X@Y.COM ", "\x1cq@w\x1f", "Çavio@Mail.Example ", None, "in side@x"]
    out = [r[0] for r in one_column(spark, values).select(normalize_email("v")).collect()]
    assert out == ["a@b", "x@y.com", "q@w", "çavio@mail.example", None, "in side@x"]


def test_parse_iso_timestamp_accepts_iso_forms_only(spark):
    values = ["2024-01-02 03:04:05", "2024-01-02T03:04:05.123456", " 2024-01-02 ", "2024-02-30 00:00:00",
              "12/06/2023 12:12", "not-a-date", "2024-01-02 03:04", "2024-01-02 03:04:05.1234567", None]
    out = [r[0] for r in one_column(spark, values).select(parse_iso_timestamp("v")).collect()]
    assert out == [
        dt.datetime(2024, 1, 2, 3, 4, 5), dt.datetime(2024, 1, 2, 3, 4, 5, 123456), dt.datetime(2024, 1, 2),
        None, None, None, None, None, None,
    ]


def test_date_range_end_day_counts_only_its_midnight(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 2, 0, 0, 0),), (dt.datetime(2024, 1, 2, 0, 0, 1),), (dt.datetime(2023, 12, 31, 23, 59),),
         (None,)],
        "t timestamp_ntz",
    )
    kept = df.filter(in_date_range("t", dt.date(2024, 1, 1), dt.date(2024, 1, 2))).collect()
    assert [r[0] for r in kept] == [dt.datetime(2024, 1, 2)]
    whole = df.filter(in_date_range("t", dt.date(2024, 1, 1), dt.date(2024, 1, 2), whole_end_day=True)).count()
    assert whole == 2


def test_no_python_evaluation_in_scalar_plans(spark):
    df = one_column(spark, ["1"]).select(parse_number("v"), normalize_email("v"), parse_iso_timestamp("v"))
    plan = plan_text(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
