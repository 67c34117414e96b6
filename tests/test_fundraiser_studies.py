"""Fundraiser histories, shared donors, comparison groups and shareable text against plain loops over made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction

import pytest

from fundflow.operators import history
from fundflow.operators.comparison_funds import ambiguous_funds, comparison_funds
from fundflow.operators.shareable_text import shareable_fundraiser_text
from fundflow.operators.shared_donors import funds_with_shared_donors
from fundflow.schemas import FUNDRAISER_COLUMNS
from tests.test_worked_examples import rows, table


@pytest.mark.parametrize("stretch", [3, 1_000])
def test_versions_follow_the_export(spark, stretch):
    goals = [(0, "5"), (1, "5"), (4, "nan"), (5, "nan"), (9, None), (9, "5"), (9, "5"), (12, "5"), (13, "7"), (20, "5")]
    lines = [{"__index_0": str(i), "fund_id": "1", "goal": g} for i, g in goals]
    lines += [{"__index_0": "3", "fund_id": "2.0", "tag": "a"}, {"__index_0": "x", "fund_id": "2"}, {"__index_0": "1", "fund_id": "?"}]
    raw = table(spark, FUNDRAISER_COLUMNS, lines)
    found = history.fundraiser_versions(raw, stretch).selectExpr("fund_id", "version", "from_index", "to_index", "string(goal)", "tag")
    assert rows(found) == [
        ("1", 1, 0, 4, "5.0", None),
        ("1", 2, 4, 9, "NaN", None),
        ("1", 3, 9, 9, None, None),
        ("1", 4, 9, 13, "5.0", None),
        ("1", 5, 13, 20, "7.0", None),
        ("1", 6, 20, None, "5.0", None),
        ("2", 1, 3, None, None, "a"),
    ]
    assert [r["__index_0"] for r in history.unnumbered_lines(raw).collect()] == ["x"]
    assert history.fundraiser_versions(raw.limit(0)).count() == 0


@pytest.mark.parametrize("paired_funds", [1, 4, 200])
def test_shared_donors_by_definition(spark, paired_funds):
    rng = random.Random(5)
    gifts = {(str(int(rng.random() ** 2 * 25)), f"d{int(rng.random() ** 3 * 60)}") for _ in range(260)}
    gifts |= {(str(f), "everywhere") for f in range(0, 25, 2)} | {("alone", "only")}
    given = [*gifts, *list(gifts)[:40], (None, "d1"), ("3", None)]
    donors: dict[str, set] = {}
    for fund, donor in gifts:
        donors.setdefault(fund, set()).add(donor)
    expected = []
    for one, mine in donors.items():
        others = [(-Fraction(len(mine & d), len(mine | d)), o, len(mine & d)) for o, d in donors.items() if o != one and mine & d]
        expected += [(one, i + 1, o, n, float(-x)) for i, (x, o, n) in enumerate(sorted(others)[:3])]
    fact = spark.createDataFrame(given, "fund_id string, profile_url string")
    assert rows(funds_with_shared_donors(fact, 3, paired_funds)) == sorted(expected, key=repr)


def test_many_pairs_of_funds_are_dealt_to_many_tasks(spark, capsys):
    gifts = [(str(f), f"d{d}") for f in range(12) for d in range(6) if (f + d) % 3]
    fact = spark.createDataFrame(gifts, "fund_id string, profile_url string")
    found = funds_with_shared_donors(fact, 3, task_pairs=10)
    found.explain()
    # Six donors of eight fundraisers each make 336 pairs.
    assert "hashpartitioning(fund_id" in (plan := capsys.readouterr().out) and ", 34), REPARTITION_BY_NUM" in plan
    assert rows(found) == rows(funds_with_shared_donors(fact, 3))


def test_comparison_funds_by_definition(spark):
    rng = random.Random(8)
    first = dt.date(2020, 1, 1)
    funds = [(str(i), rng.choice("ab"), rng.choice(["X", "Y", None]), first + dt.timedelta(rng.choice([0, 1, 2, 5, 6, 9]))) for i in range(90)]
    funds += [("lone", "c", "X", first), ("undated", "a", "X", None)]
    members = {(event, rng.choice(funds)[0]) for event in "pqr" for _ in range(25)}
    # All fundraisers of the first days belong to one event, and all of one kind to another.
    members |= {("s", f) for f, _, _, day in funds if day and day < first + dt.timedelta(5)}
    members |= {("t", f) for f, tag, _, _ in funds if tag == "a"} | {("p", "lone"), ("p", "missing"), ("p", "undated")}
    usable = {f: (tag, state, day) for f, tag, state, day in funds if state and day}
    expected = []
    for event, fund in members:
        if fund in usable:
            tag, state, day = usable[fund]
            others = [(abs((d - day).days), o) for o, (t, s, d) in usable.items() if (t, s) == (tag, state) and (event, o) not in members]
            apart, other = min(others, default=(None, None))
            expected.append((event, fund, other, apart))
    membership = spark.createDataFrame(sorted(members), "event_id string, fund_id string")
    dim = spark.createDataFrame(funds, "fund_id string, tag string, state string, date_created date")
    assert rows(comparison_funds(membership, dim)) == sorted(expected, key=repr)


def test_ids_whose_first_lines_differ(spark):
    lines = [("1", "0", "a"), ("1", "0.0", "a"), ("2", "5", "a"), ("2", "5", "a"), ("2", "6", "b")]
    lines += [("3", None, "a"), ("3", None, None), ("4", None, "a"), ("4", "1", "b"), ("5", "2", "a"), ("5.0", "2", "a"), (None, "1", "a")]
    raw = table(spark, FUNDRAISER_COLUMNS, [{"fund_id": f, "__index_0": i, "tag": t} for f, i, t in lines])
    assert rows(ambiguous_funds(raw)) == [("1",), ("3",), ("5",)]


def test_shared_text_names_nobody(spark):
    # Names and links are made up for the test.
    given = [
        ("BRINMAN's banana", "Ana Brinman", "[name]'s banana"),
        ("Ana (see WWW.x.org/Ana), or\u00a0mail\u2003a@b.c\nAna_Ana", "Ana", "[name] (see [link] or\u00a0mail\u2003[link]\n[name]_[name]"),
        (" [link]  x://y Link ", "Link", " [[name]]  [link] [name] "),
        ("J und Jo\u0301 JO\u0301 Jo", "J Jo\u0301", "J und [name] [name] Jo"),
        ("5@ 12,3 \U0001f600Ana", "ana", "[link] 12,3 \U0001f600[name]"),
        ("Ana", None, "Ana"),
        ("", "Ana", ""),
        (None, "Ana", None),
        ("-" * 50_000 + " Ana", "ANA", "-" * 50_000 + " [name]"),
    ]
    text = spark.createDataFrame([(str(i), t, t, n) for i, (t, n, _) in enumerate(given)], "fund_id string, title string, description string, organizer_name string")
    found = rows(shareable_fundraiser_text(text))
    assert found == [(str(i), e, e) for i, (_, _, e) in enumerate(given)]
