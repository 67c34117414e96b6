"""Cleaning rules on hand-made cells, including malformed ones."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from fundflow.functions import clean


# Every cell value below is made up for the test.


def apply(spark, rule, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(rule(F.col("v"))).collect()]


def test_clean_text(spark):
    values = ["", "nan", "NaN", "NAN", " ", " nan", "None", "null", "N/A", None, "x"]
    assert apply(spark, clean.clean_text, values) == [
        None, None, None, None, " ", " nan", "None", "null", "N/A", None, "x"
    ]


def test_clean_fund_id(spark):
    values = ["123", "456.00", "007", "1.5", "1.", "-1", "1e3", " 1", "١٢", "123\n", "nan", "fund-123", "12.0.0"]
    assert apply(spark, clean.clean_fund_id, values) == [
        "123", "456", "007", None, None, None, None, None, None, None, None, None, None
    ]


def test_clean_bool(spark):
    values = ["True", "TRUE", "False", "false", "1", "t", "yes", " true", None]
    assert apply(spark, clean.clean_bool, values) == [True, True, False, False, None, None, None, None, None]


def test_parse_double(spark):
    values = ["25.5", "", "$5", "1,000", "1d", "0x1p3", "-25.0", "1e3", ".5", "nan", "NaN", None, "12."]
    got = apply(spark, clean.parse_double, values)
    assert got[:4] == [25.5, None, None, None]
    assert got[4:8] == [None, None, -25.0, 1000.0]
    assert got[8] == 0.5
    assert math.isnan(got[9]) and math.isnan(got[10])
    assert got[11] is None and got[12] == 12.0


def test_parse_whole_number(spark):
    values = ["12", "12.0", "12.5", "-12.5", "13.49", "nan", "9223372036854775808", "1.2k", "1e3", None]
    assert apply(spark, clean.parse_whole_number, values) == [12, 12, 13, -13, 13, None, None, None, None, None]


def test_date_prefix(spark):
    values = ["2019-09-01T23:30:00-05:00", "2019-02-30", "nan", "2019", "2019-09", "2018-13-01", "2019-09-01 08:00:00"]
    assert apply(spark, clean.date_prefix, values) == [
        dt.date(2019, 9, 1), None, None, None, None, None, dt.date(2019, 9, 1)
    ]


def test_offset_timestamp(spark):
    utc = dt.datetime(2019, 9, 2, 4, 30)
    values = [
        "2019-09-01T23:30:00-05:00",
        "2019-09-01 23:30:00-05:00",
        "2019-09-01T23:30:00-0500",
        "2019-09-01T23:30:00-05",
        "2019-09-01T23:30:00",
        "2019-09-01T23:30:00.250-05:00",
        "2019-09-01T23:30:00Z",
        "2019-09-01",
        "2019-02-30T10:00:00-05:00",
        "nan",
    ]
    assert apply(spark, clean.offset_timestamp, values) == [utc, utc, utc, utc] + [None] * 6


def test_local_date_follows_zone_not_session(spark):
    df = spark.createDataFrame([("2019-09-01T23:30:00-05:00",)], "v string")
    ts = clean.offset_timestamp("v")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for session_zone in ("UTC", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", session_zone)
            row = df.select(clean.utc_date(ts), clean.local_date(ts, "America/Chicago")).first()
            assert tuple(row) == (dt.date(2019, 9, 2), dt.date(2019, 9, 1))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


@pytest.mark.parametrize("rule", [clean.clean_text, clean.clean_fund_id])
def test_rules_are_idempotent(spark, rule):
    values = ["123", "123.0", "nan", "", " 5", "007", None]
    once = apply(spark, rule, values)
    assert apply(spark, rule, once) == once
