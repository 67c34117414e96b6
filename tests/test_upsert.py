"""Merging later batches gives the same tables as one build over everything."""

from __future__ import annotations

import pytest

from fundflow.operators import events
from fundflow.plans import upsert
from fundflow.schemas import FUNDRAISER_COLUMNS
from tests.conftest import assert_same_rows


def line(index, fund_id, title, n_donors="1"):
    values = dict.fromkeys(FUNDRAISER_COLUMNS)
    values.update({"__index_0": index, "fund_id": fund_id, "title": title, "N_donors": n_donors})
    return tuple(values[c] for c in FUNDRAISER_COLUMNS)


# Made-up export lines for the test: ids written two ways, a tie on index 5
# between two different lines, a non-numeric index and an exact repeat.
LINES = [
    line("10", "7", "late version"),
    line("5", "7.0", "early version"),
    line("5", "8", "tie a", "2"),
    line("5", "8", "tie b", "3"),
    line("x", "9", "no index"),
    line("3", "9", "numbered"),
    line("4", "nan", "no id"),
    line("6", "10", "repeat"),
    line("6", "10", "repeat"),
]


def frame(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in FUNDRAISER_COLUMNS))


@pytest.mark.parametrize("split", [0, 1, 3, 5, 8])
def test_fundraiser_merge_equals_full_build(spark, split):
    full = upsert.build_fundraiser_tables(frame(spark, LINES))
    first = upsert.build_fundraiser_tables(frame(spark, LINES[:split] or LINES[:1]))
    merged = upsert.merge_fundraisers(first, frame(spark, LINES[split:] or LINES[:1]))
    assert_same_rows(merged.dim.collect(), full.dim.collect(), f"dim at {split}")
    assert_same_rows(merged.text.collect(), full.text.collect(), f"text at {split}")
    kept = {r.fund_id: r.title for r in merged.text.collect()}
    assert kept["7"] == "early version" and kept["9"] == "numbered" and "nan" not in kept


def test_membership_merge_equals_full_build(spark):
    rows = [
        ("all_A_fund_ids", "1"), ("all_A_fund_ids", "2"), ("all_A_fund_ids.csv", "1"),
        ("all_B_fund_ids.csv", "2"), ("all_B_fund_ids.csv", "2"), ("all_A_fund_ids.csv", "10"),
    ]
    ids = spark.createDataFrame(rows, "source_file string, fund_id string")
    first = ids.where(ids.source_file == "all_A_fund_ids")
    later = ids.where(ids.source_file != "all_A_fund_ids")
    merged = upsert.merge_membership(events.event_membership(first), later).collect()
    assert merged == events.event_membership(ids).collect()
    assert [tuple(r) for r in merged][0] == ("A", "A", "1", "all_A_fund_ids;all_A_fund_ids.csv")
