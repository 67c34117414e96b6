"""Delivered exports, merged deliveries and donation analyses, with results worked out by hand on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fundflow.operators import curate, deliveries, donations, events
from fundflow.plans import layout, stages
from fundflow.schemas import DONATION_COLUMNS, FUNDRAISER_COLUMNS
from tests.test_worked_examples import rows, table


def gifts(spark, *given):
    """Donation lines numbered from 0; each is a dict of the cells that matter."""
    return table(spark, DONATION_COLUMNS, [{"__index_0": str(i), **g} for i, g in enumerate(given)])


def test_header_cells_and_positions(spark):
    right = "," + ",".join(DONATION_COLUMNS[1:])
    swapped = right.replace("donation_id,amount", "amount,donation_id")
    headers = [
        ("donations", "right", right + "\n1,2,3"),
        ("donations", "quoted", '""' + right.replace("amount", '"amount"')),
        ("donations", "swapped", swapped),
        ("donations", "extra", right + ',"a ""b"", c\nd"e'),
        ("donations", "open", right + ',"a,b""'),
        ("donations", "short", right.rsplit(",", 1)[0] + "\r\n,x"),
        ("other", "ignored", "x"),
        ("donations", "none", None),
        ("fundraisers", "blank", "\n,fund_id"),
    ]
    df = spark.createDataFrame(headers, "export_name string, file_name string, header string")
    found = rows(deliveries.header_mismatches(df))
    assert [r for r in found if r[0] not in ("none", "blank")] == [
        ("extra", 14, None, 'a "b", c\nde', None),
        ("open", 14, None, 'a,b"', None),
        ("short", 13, "date_created", None, None),
        ("swapped", 2, "donation_id", "amount", 3),
        ("swapped", 3, "amount", "donation_id", 2),
    ]
    assert sum(r[0] == "none" for r in found) == 13 and sum(r[0] == "blank" for r in found) == 15


def test_outliers_against_the_median_of_each_currency(spark):
    amounts = {"USD": [1, 4, 10, 20, 375, 375.5, 0, -3, "nan", None], None: [2, 50, 51], "XXX": [-1]}
    lines = [{"currencycode": c, "amount": None if a is None else str(a)} for c, given in amounts.items() for a in given]
    found = rows(deliveries.amount_outliers(gifts(spark, *lines)).select("currencycode", "amount", "usual_amount"))
    # The USD median lies between 10 and 20; 375 is exactly 25 times 15.
    # Without a currency, 2 is exactly a 25th of 50.
    expected = [("USD", 375.5, 15.0), ("USD", 0.0, 15.0), ("USD", -3.0, 15.0), ("XXX", -1.0, None)]
    assert found == sorted(expected, key=repr)


def test_medians_equal_sorting(spark):
    amounts = [((i * 7919) % 1009) / 100 for i in range(1, 600)]
    df = spark.createDataFrame([("a", x) for x in amounts] + [("b", x) for x in amounts[1:]], "currencycode string, amount double")
    middle = [sorted(amounts)[299], sum(sorted(amounts[1:])[298:300]) / 2]
    assert [x[1] for x in rows(deliveries.usual_amounts(df))] == pytest.approx(middle)


def test_each_donation_counts_once(spark, scratch):
    one = {"donation_id": "1", "fund_id": "7"}
    raw = gifts(
        spark,
        {**one, "__index_0": "12", "amount": "5"},
        {**one, "__index_0": "9", "fund_id": "7.0", "amount": "6"},
        {**one, "__index_0": "9", "fund_id": "7.0", "amount": "6"},
        {**one, "__index_0": "x"},
        {"donation_id": "1", "fund_id": "8"},
        {"donation_id": "2", "__index_0": "20"},
        {"donation_id": "2", "__index_0": "20"},
        {"donation_id": "2", "__index_0": "21"},
    )
    kept = stages.count_donations_once(raw, scratch)
    assert kept.columns == ["__index_0", *curate.fact_donations(raw).columns]
    assert sorted(r["__index_0"] for r in kept.collect()) == ["20", "21", "4", "9"]
    review = spark.read.parquet(f"{scratch}/passed_over").select("__index_0", "times", "kept_index")
    assert rows(review) == [("12", 1, "9"), ("20", 1, "20"), ("9", 1, "9"), ("x", 1, "9")]
    again = raw.join(kept.select("__index_0"), "__index_0", "left_semi").select(*DONATION_COLUMNS).distinct()
    assert deliveries.counted_once(again).count() == 4


def test_milestones_are_reached_once_and_per_currency(spark):
    def gift(day, amount, currency=None, fund="1"):
        return {"fund_id": fund, "amount": amount, "currencycode": currency, "created_at": f"2019-09-{day}+00:00"}

    raw = gifts(
        spark,
        gift("01T10:00:00", "30"),
        gift("01T11:00:00", "-10"),
        gift("02T10:00:00", "20"),
        gift("02T10:00:00", "15"),
        gift("03T10:00:00", "500", "USD"),
        gift("03T10:00:00", "nan"),
        gift("03T10:00:00", "50", fund="2"),
    )
    dim = spark.createDataFrame([("1", 100.0), ("2", 0.0)], "fund_id string, goal double")
    found = rows(donations.goal_milestones(raw.union(raw.where("amount = '30'")), dim))
    usd = [("1", "USD", p, dt.datetime(2019, 9, 3, 10), 1) for p in (25, 50, 75, 100)]
    first = [("1", None, 25, dt.datetime(2019, 9, 1, 10), 1), ("1", None, 50, dt.datetime(2019, 9, 2, 10), 4)]
    assert found == sorted(first + usd, key=repr)


def test_donors_who_come_back(spark):
    given = [("a", "2019-11-30"), ("a", "2019-11-01"), ("a", "2020-01-02"), ("b", "2019-11-05"), ("c", "2020-01-09"), (None, "2020-01-01")]
    fact = spark.createDataFrame(given, "profile_url string, day string").withColumn("donation_date", F.to_date("day"))
    november, january = dt.date(2019, 11, 1), dt.date(2020, 1, 1)
    assert rows(donations.donor_retention_cohorts(fact)) == sorted(
        [(november, 0, 2, 2), (november, 2, 1, 2), (january, 0, 1, 1)], key=repr
    )


def test_shared_donations_link_gifts_but_name_nobody(spark):
    given = [{"profile_url": "u/1"}, {"profile_url": "u/1", "is_anonymous": "false"}, {"profile_url": "u/2"}]
    fact = curate.fact_donations(gifts(spark, *given, {"profile_url": "u/1", "is_anonymous": "true"}, {"name": "N"}))
    shared = donations.shareable_donations(fact, b"one")
    keys = [r.donor_key for r in shared.collect()]
    assert keys[0] == keys[1] != keys[2] and keys[3:] == [None, None] and None not in keys[:3]
    assert keys[0] != donations.shareable_donations(fact, b"two").first().donor_key
    assert not {"name", "profile_url", "donation_id", "checkout_id", "created_at"} & set(shared.columns)
    with pytest.raises(ValueError):
        donations.shareable_donations(fact, b"")


def test_looser_rule_adds_files(spark):
    given = [("all_A_fund_ids", 1, "5"), ("all_A_fund_ids.bak", 1, "6"), ("readme", 1, "7")]
    lines = spark.createDataFrame(given, "source_file string, line_no long, line string")
    found = rows(events.event_membership(events.raw_event_fund_ids(lines, loose=True)).select("event_id", "fund_id"))
    assert found == [("A", "5"), ("A_fund_ids.bak", "6")]
    assert events.raw_event_fund_ids(lines).count() == 1


def deliver(spark, root, run, donation_lines, fundraiser_lines, ids):
    tables = {
        "donations": table(spark, DONATION_COLUMNS, donation_lines),
        "fundraisers": table(spark, FUNDRAISER_COLUMNS, fundraiser_lines),
        "event_fund_ids": spark.createDataFrame(ids, "source_file string, fund_id string"),
    }
    for name, df in tables.items():
        stages.write_parquet(df, layout.table_location(root, stages.RAW, run, name))
    layout.commit(spark, root, stages.RAW, run)


def test_merged_deliveries_equal_one_build(spark, scratch):
    first = (
        [{"__index_0": "1", "fund_id": "7"}],
        [{"__index_0": "5", "fund_id": "7", "tag": "late", "title": "late"}],
        [("all_A_fund_ids", "7")],
    )
    second = (
        [{"__index_0": "1", "fund_id": "7"}, {"__index_0": "2", "fund_id": "8"}],
        [{"__index_0": "2", "fund_id": "7.0", "tag": "early", "title": "early"}, {"__index_0": "9", "fund_id": "8"}],
        [("all_A_fund_ids.csv", "7"), ("all_B_fund_ids", "8")],
    )
    merged, whole = f"{scratch}/merged", f"{scratch}/whole"
    deliver(spark, merged, "one", *first)
    stages.curated_stage_from_raw_run(spark, merged, "c1")
    deliver(spark, merged, "two", *second)
    before = {name: rows(df) for name, df in stages.read_curated(spark, merged).items()}
    # A merge that stops before its commit leaves the earlier tables in place.
    stages.write_parquet(spark.range(3), layout.table_location(merged, stages.CURATED, "stopped", "fact_donations"))
    assert {name: rows(df) for name, df in stages.read_curated(spark, merged).items()} == before
    stages.merge_stage(spark, merged, "c2")
    assert stages.merge_stage(spark, merged, "c3").count() == 0
    deliver(spark, whole, "all", *(a + b for a, b in zip(first, second, strict=True)))
    stages.curated_stage_from_raw_run(spark, whole, "c1")
    expected = stages.read_curated(spark, whole)
    for name, df in stages.read_curated(spark, merged).items():
        assert rows(df) == rows(expected[name]), name
    overview = rows(stages.fundraiser_overview(spark, merged))
    assert overview == [("7", 2, 2, None, None, 1), ("8", 1, 9, None, None, 1)]


def test_a_new_copy_of_an_export_replaces_the_earlier_one(spark, scratch):
    for run, lines in (("z", ["1", "2"]), ("a", ["3"])):
        table(spark, DONATION_COLUMNS, [{"__index_0": i} for i in lines]).write.option("header", True).csv(f"{scratch}/{run}")
        copied = stages.export_stage(spark, "donations", f"{scratch}/{run}", f"{scratch}/out", run)
        assert sorted(r["__index_0"] for r in copied.collect()) == lines
        log = spark.read.json(layout.table_location(f"{scratch}/out", stages.LOGS, run, "raw_donations")).first()
        assert log.row_count == len(lines) and log.created_at.endswith("Z")
