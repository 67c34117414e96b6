"""Event file names and record parsing on hand-made files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fundflow.functions import event_records as er
from fundflow.operators import events


def names(spark, rule, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(rule(F.col("v"))).collect()]


@pytest.mark.parametrize("event", ["Hail", "Lake_Storm", "_", "all_", "x.csv"])
@pytest.mark.parametrize("suffix", ["", ".csv"])
def test_event_id_lies_between_prefix_and_ending(spark, event, suffix):
    assert names(spark, er.event_id_from_file_name, [f"all_{event}_fund_ids{suffix}"]) == [event]


def test_event_id_of_names_without_all_parts(spark):
    assert names(spark, er.event_id_from_file_name, ["all_fund_ids", "all_Hailfund_ids"]) == ["fund_ids", "Hailfund_ids"]


def test_strict_and_loose_selection(spark):
    values = ["all_X_fund_ids", "all_X_fund_ids.csv", "all_X_fund_ids.bak", "all_X_fund_ids_old.csv",
              "readme.txt", "ALL_X_fund_ids", " all_X_fund_ids", "all_fund_ids"]
    assert names(spark, er.is_strict_event_file, values) == [True, True, False, False, False, False, False, True]
    assert names(spark, er.is_loose_event_file, values) == [True, True, True, True, False, False, False, True]


def parse(spark, file_name, lines):
    df = spark.createDataFrame(
        [(file_name, i + 1, line) for i, line in enumerate(lines)], "source_file string, line_no long, line string"
    )
    return df


@pytest.mark.parametrize(
    "record, number, reason",
    [(" , ", 1, "blank"), ("", 2, "blank"), ("a,0", 1, "header"), ("a,0", 2, None), ("4 4", 2, "not_id"), ("4.01", 1, "not_id")],
)
def test_reason_of_each_record(spark, record, number, reason):
    lines = ["1"] * (number - 1) + [record]
    found = {r.line_no: r.reason for r in events.event_records(parse(spark, "all_Hail_fund_ids", lines)).collect()}
    assert found[number] == reason


def test_quoted_notes_may_span_lines(spark):
    records = ['"see\n2020",77', '78,"list, 5\n"', '79,"never closed, 6\n7']
    assert [r.fund_id for r in events.raw_event_fund_ids(parse(spark, "all_Hail_fund_ids", records)).collect()] == ["77"]


# Made-up event file lines for the test, malformed ones included.
@pytest.mark.parametrize(
    "lines, expected",
    [
        (["0"], []),
        (["x", "0"], ["0"]),
        (["0.0"], ["0"]),
        (["5,,"], ["5"]),
        ([" 5 "], ["5"]),
        (["5,abc"], []),
        (['0,"77"'], ["77"]),
        (['0,"1,2"'], []),
        (["3,"], ["3"]),
        (["١٢"], ["١٢"]),
        (["", ",0"], ["0"]),
        (["\ufeff12"], []),
        (["fund_ids", "12\r", "13.00\r"], ["12", "13"]),
        (["12.5", "1e3", "-4"], []),
        (['"a""b",9'], ["9"]),
    ],
)
def test_record_rules(spark, lines, expected):
    df = parse(spark, "all_A_fund_ids", lines)
    assert [r.fund_id for r in events.raw_event_fund_ids(df).collect()] == expected


def test_rejection_reasons_cover_every_record(spark):
    lines = [",0", "", "  ,  ", "5", "x", "5", "7.0"]
    df = parse(spark, "all_A_fund_ids", lines)
    reasons = {(r.reason, r.records) for r in events.event_line_rejections(df).collect()}
    assert reasons == {("header", 1), ("blank", 2), ("not_id", 1)}
    assert events.raw_event_fund_ids(df).count() + sum(n for _, n in reasons) == len(lines)


def test_non_strict_files_are_ignored(spark):
    df = parse(spark, "all_A_fund_ids.bak", ["1", "2"])
    assert events.raw_event_fund_ids(df).count() == 0


def test_membership_merges_files_of_one_event(spark):
    rows = [("all_A_b_fund_ids", "1"), ("all_A_b_fund_ids", "1"), ("all_A_b_fund_ids.csv", "1"),
            ("all_A_b_fund_ids.csv", "10"), ("all_A_b_fund_ids", "9")]
    raw = spark.createDataFrame(rows, "source_file string, fund_id string")
    got = [tuple(r) for r in events.event_membership(raw).collect()]
    assert got == [
        ("A_b", "A b", "1", "all_A_b_fund_ids;all_A_b_fund_ids.csv"),
        ("A_b", "A b", "10", "all_A_b_fund_ids.csv"),
        ("A_b", "A b", "9", "all_A_b_fund_ids"),
    ]
