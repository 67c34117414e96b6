"""Versions of the curated tables compared, and delivered files loaded by name; all rows are made up for the test."""

from __future__ import annotations

import pytest

from fundflow.plans import layout, review, stages
from fundflow.schemas import DONATION_COLUMNS
from tests.test_growing_layer import deliver
from tests.test_worked_examples import rows


@pytest.mark.parametrize("rebuilt", [False, True])
def test_versions_differ_where_rows_do(spark, scratch, rebuilt):
    root = f"{scratch}/out"
    gifts = [{"fund_id": "1", "amount": "5"}, {"fund_id": "1", "amount": "nan"}, {"fund_id": None}]
    more = [{"fund_id": "1", "amount": "5"}, {"fund_id": "2", "amount": "5"}, {"fund_id": None}]
    funds = [{"__index_0": "3", "fund_id": "1", "goal": "1"}, {"__index_0": "3", "fund_id": "7", "goal": "nan"}]
    earlier = [{"__index_0": "1", "fund_id": "1", "goal": "2", "title": "a"}]
    first, second = "all_a_fund_ids", "all_b_fund_ids"
    deliver(spark, root, "d1", gifts, funds, [(first, "1"), (first, "2")])
    stages.curated_stage_from_raw_run(spark, root, "c1")
    if rebuilt:
        deliver(spark, root, "d2", gifts + more, funds + earlier, [(first, "1"), (first, "2"), (second, "1")])
        # Other parts than in the first version.
        stages.curated_stage_from_raw_run(spark, root, "c2", part_funds=1)
    else:
        deliver(spark, root, "d2", more, earlier, [(second, "1")])
        stages.merge_stage(spark, root, "c2")
    found = rows(review.compare_versions(spark, root, "c1", "c2", f"{scratch}/review"))
    assert found == [
        ("dim_fundraisers", "1", 1, 1, 1, 1),
        ("event_membership", "1", 1, 2, 0, 1),
        ("fact_donations", "1", 2, 3, 0, 1),
        ("fact_donations", "2", 0, 1, 0, 1),
        ("fact_donations", None, 1, 2, 0, 1),
        ("fundraiser_text", "1", 1, 1, 1, 1),
    ]
    goals = spark.read.parquet(f"{scratch}/review/dim_fundraisers").select("change", "goal", "times")
    assert rows(goals) == [("added", 2.0, 1), ("removed", 1.0, 1)]
    assert rows(review.compare_versions(spark, root, "c2", "c2", f"{scratch}/nothing")) == []


def _write(folder, name, *lines):
    with open(f"{folder}/{name}", "w", newline="") as file:
        file.write("".join(f"{line}\n" for line in lines))


def test_files_are_loaded_by_column_name(spark, tmp_path):
    folder = tmp_path / "delivered"
    folder.mkdir()
    names = ["", *DONATION_COLUMNS[1:]]
    cells = [f"c{i}" for i in range(13)]
    _write(folder, "usual.csv", ",".join(names), ",".join(cells), ',"",' + '"a ""b"", c\nd"' + "," * 10)
    _write(folder, "turned +1.csv", ",".join(["new", *reversed(names)]) + "\r", ",".join(["x", *reversed(cells)]) + "\r")
    _write(folder, "short.csv", ",".join(names[:-1]), ",".join(cells))
    _write(folder, "twice.csv", ",".join([*names, "amount"]))
    _write(folder, "empty.csv")
    root = f"{tmp_path}/out"
    found = rows(stages.delivered_files_stage(spark, "donations", str(folder), root, "r1"))
    assert found == [
        ("turned +1.csv", *cells),
        ("usual.csv", *cells),
        ("usual.csv", None, "", 'a "b", c\nd', *[None] * 10),
    ]
    aside = rows(spark.read.parquet(layout.table_location(root, stages.RAW, "r1", "donations_set_aside")))
    assert aside == [("empty.csv", DONATION_COLUMNS, []), ("short.csv", ["date_created"], []), ("twice.csv", [], ["amount"])]


def test_ragged_records_fail_the_load(spark, tmp_path):
    folder = tmp_path / "delivered"
    folder.mkdir()
    _write(folder, "a.csv", ",".join(DONATION_COLUMNS), "1,2")
    with pytest.raises(Exception, match="does not fit the header of a.csv"):
        stages.delivered_files_stage(spark, "donations", str(folder), f"{tmp_path}/out", "r1")
