"""Results worked out by hand on small made-up tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fundflow.functions.clean import offset_timestamp
from fundflow.operators import curate, donations, event_analysis, fundraisers, quality
from fundflow.plans import layout, stages, upsert
from fundflow.schemas import DONATION_COLUMNS, FUNDRAISER_COLUMNS, all_strings


def table(spark, columns, rows):
    """Rows given as dicts, with NULL in every column not named."""
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], all_strings(columns))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_all_checks_count_what_is_bad(spark):
    fact = spark.createDataFrame(
        [("1", 5.0, None), ("1", None, None), (None, 2.0, None), ("9", 1.0, None), ("9", 1.0, None)],
        "fund_id string, amount double, created_at timestamp",
    )
    dim = spark.createDataFrame([("1",), ("1",), ("1",), (None,), ("2",), ("2",)], "fund_id string")
    text = spark.createDataFrame([("1",), ("2",)], "fund_id string")
    members = spark.createDataFrame([("a", "1"), ("a", "1"), ("b", "1")], "event_id string, fund_id string")
    found = {r.check_name: r.value for r in quality.validation_checks(fact, dim, text, members).collect()}
    assert sorted(found.values()) == sorted([5, 6, 2, 3, 1, 1, 1, 5, 1, 2, 1])
    assert found["fact_donations_rows"] == 5
    assert found["dim_fundraisers_rows"] == 6
    assert found["fundraiser_text_rows"] == 2
    assert found["duplicate_event_memberships"] == 1
    assert found["fundraiser_ids_with_duplicates"] == 2


def test_half_written_offsets_are_no_timestamps(spark):
    texts = ["2019-09-01T23:30:00-05:", "2019-09-01T23:30:00-05", "2019-9-1 23:30:00-0530"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    shown = df.select(F.date_format(offset_timestamp("t"), "yyyy-MM-dd HH:mm")).collect()
    assert [r[0] for r in shown] == [None, "2019-09-02 04:30", "2019-09-02 05:00"]


def test_tied_lines_keep_one_line_in_both_tables(spark):
    tied = [{"__index_0": "1", "fund_id": "7", "tag": t, "title": t} for t in ("a", "b", "c", "d")]
    lines = table(spark, FUNDRAISER_COLUMNS, [*tied, {"__index_0": "2", "fund_id": "7.0", "tag": "z", "title": "z"}])
    assert curate.dim_fundraisers(lines).first().tag == curate.fundraiser_text(lines).first().title


def test_late_lines_with_indexes_of_any_length(spark):
    times = {"5": "03", "0006": "09", "7": "04", "999999": "10", "1000000": "05", "9" * 45: "01", "1" + "0" * 45: "12"}
    raw = table(
        spark,
        DONATION_COLUMNS,
        [{"__index_0": i, "donation_id": i[:9], "created_at": f"2019-09-{d}T00:00:00+00:00"} for i, d in times.items()],
    )
    late = {r["__index_0"]: r.lag_seconds // 86_400 for r in donations.late_donation_lines(raw).collect()}
    assert late == {"7": 5, "1000000": 5, "9" * 45: 9}


def test_repeats_are_counted_from_their_rows_alone(spark):
    line = {"__index_0": "1", "donation_id": "10", "amount": "5"}
    raw = table(spark, DONATION_COLUMNS, [line, line, {**line, "amount": None}, {"__index_0": "2"}, {"__index_0": "2"}])
    assert rows(quality.exact_repeats(raw)) == [(5, 3, 2)]
    assert rows(quality.exact_repeats(raw.limit(0))) == [(0, 0, 0)]
    assert rows(donations.repeated_donation_ids(curate.fact_donations(raw))) == [("10", 3, 2)]
    funds = [{"__index_0": "1", "fund_id": "7"}, {"__index_0": "1", "fund_id": "7"}, {"fund_id": "7.0"}, {"fund_id": "8"}]
    assert rows(fundraisers.raw_fundraiser_versions(table(spark, FUNDRAISER_COLUMNS, funds))) == [("7", 3, 2, 2)]


def test_donor_estimates_of_small_and_large_funds(spark):
    few = [("1", "a"), ("1", "a"), ("1", "b"), ("2", "a"), (None, "a"), ("3", None)]
    many = spark.range(20_000).select(F.lit("4").alias("fund_id"), F.col("id").cast("string").alias("profile_url"))
    fact = spark.createDataFrame(few, "fund_id string, profile_url string").union(many)
    found = {r.fund_id: r.donors_estimate for r in donations.approx_distinct_donors_per_fund(fact).collect()}
    assert {k: round(v) for k, v in found.items() if k != "4"} == {"1": 2, "2": 1}
    assert found["4"] == pytest.approx(20_000, rel=0.05)


def test_file_names_with_semicolons_stay_whole(spark):
    name = "all_B;A_fund_ids"
    batch = spark.createDataFrame([(name, "1"), (name, "2")], "source_file string, fund_id string")
    none = spark.createDataFrame([], "event_id string, event_name string, fund_id string, source_files string")
    members = upsert.merge_membership(none, batch)
    again = upsert.merge_membership(members, batch)
    assert [r.source_files for r in again.collect()] == [name, name]
    dim = spark.createDataFrame([("1",)], "fund_id string")
    summary = event_analysis.event_summary(again, dim, dim).first()
    assert (summary.files, summary.funds, summary.funds_with_record, summary.multi_file_funds) == (1, 2, 1, 0)


def test_latest_run_is_the_last_committed(spark, scratch):
    for run in ("z-first", "a-second"):
        layout.commit(spark, scratch, "raw", run)
    assert layout.latest_run(spark, scratch, "raw") == "a-second"
