"""The curated layer as deliveries and streams add to it."""

from __future__ import annotations

import os

import pytest

from fundflow.plans import layout, stages
from fundflow.plans.facts import STREAMED
from fundflow.schemas import DONATION_COLUMNS, FUNDRAISER_COLUMNS
from fundflow.streaming.donations import arrived_lines, start_donation_append
from fundflow.streaming.event_totals import read_event_totals, start_event_totals


def frame(spark, columns, rows):
    """Raw lines with the given cells, all others NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], ", ".join(f"`{c}` string" for c in columns))


def deliver(spark, root, run_id, donations, fundraisers, links=()):
    """A committed raw run."""
    for name, df in (
        ("donations", frame(spark, DONATION_COLUMNS, donations)),
        ("fundraisers", frame(spark, FUNDRAISER_COLUMNS, fundraisers)),
        ("event_fund_ids", spark.createDataFrame(list(links), "source_file string, fund_id string")),
    ):
        stages.write_parquet(df, layout.table_location(root, stages.RAW, run_id, name))
    layout.commit(spark, root, stages.RAW, run_id)


def arrive(folder, name, lines):
    """A made-up donation export file that carries an old modification time."""
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w") as file:
        file.write("\n".join([",".join(["", *DONATION_COLUMNS[1:]]), *lines, ""]))
    os.utime(f"{folder}/{name}", (1_000_000_000 - len(name), 1_000_000_000 - len(name)))


def line(index, fund_id, amount="5.0", currency="USD"):
    cells = {"__index_0": index, "fund_id": fund_id, "amount": amount, "currencycode": currency}
    return ",".join(cells.get(c, "") for c in DONATION_COLUMNS)


def funds(spark, root):
    return sorted(r.fund_id for r in stages.read_curated(spark, root)["fact_donations"].collect())


def test_streamed_donations_outlive_rebuilds(spark, scratch):
    root, watched = f"{scratch}/out", f"{scratch}/arriving"
    deliver(spark, root, "r1", [{"__index_0": "1", "fund_id": "1"}], [{"__index_0": "1", "fund_id": "1"}])
    stages.curated_stage_from_raw_run(spark, root, layout.new_run_id())
    for i in ("2", "33"):
        arrive(watched, f"{i}.csv", [line(i, i)])
        start_donation_append(spark, watched, root, f"{scratch}/progress").awaitTermination()
    assert funds(spark, root) == ["1", "2", "33"]
    stages.curated_stage_from_raw_run(spark, root, layout.new_run_id())
    assert funds(spark, root) == ["1", "2", "33"]
    report = {r.check_name: r.value for r in stages.validation_stage(spark, root, layout.new_run_id()).collect()}
    assert (report["fact_donations_rows"], report["donation_funds_without_fundraiser"]) == (3, 2)


def test_a_batch_seen_again_is_not_added_again(spark, scratch):
    root, watched, progress = f"{scratch}/out", f"{scratch}/arriving", f"{scratch}/progress"
    arrive(watched, "a.csv", [line("1", "7")])
    start_donation_append(spark, watched, root, progress).awaitTermination()
    # As after a stop between the part's commit and the stream's own record.
    os.remove(f"{progress}/commits/0")
    os.remove(f"{progress}/commits/.0.crc")
    start_donation_append(spark, watched, root, progress).awaitTermination()
    assert len(layout.committed_parts(spark, root, STREAMED)) == 1


def test_merge_rewrites_only_changed_parts(spark, scratch):
    root = f"{scratch}/out"
    lines = [{"__index_0": str(i), "fund_id": str(i), "title": f"t{i}"} for i in range(10, 60)]
    deliver(spark, root, "r1", [{"fund_id": "10", "amount": "1.0"}, {"fund_id": "999"}], lines, [("all_A_fund_ids", "10")])
    first, second = layout.new_run_id(), layout.new_run_id()
    stages.curated_stage_from_raw_run(spark, root, first, part_funds=10)
    later = [{"__index_0": "1", "fund_id": "20", "title": "earlier"}]
    deliver(spark, root, "r2", [{"fund_id": "998"}, {"fund_id": None}], later)
    counts = {r.table_name: r.row_count for r in stages.merge_stage(spark, root, second).collect()}
    run = layout.committed_run(spark, root, stages.CURATED, second)
    assert sorted(run.fund_parts) == [first] * 5 + [second]
    assert 0 < counts["fundraiser_text"] < 25
    tables = stages.read_curated(spark, root)
    titles = {r.fund_id: r.title for r in tables["fundraiser_text"].collect()}
    assert titles == {x["fund_id"]: x["title"] for x in lines} | {"20": "earlier"}
    assert tables["dim_fundraisers"].count() == 50
    report = {r.check_name: r.value for r in stages.validation_stage(spark, root, layout.new_run_id()).collect()}
    assert report == {
        "fact_donations_rows": 4, "dim_fundraisers_rows": 50, "fundraiser_text_rows": 50, "event_membership_rows": 1,
        "duplicate_event_memberships": 0, "donations_missing_fund_id": 1, "donations_missing_amount": 3,
        "donations_missing_created_at": 4, "fundraisers_missing_fund_id": 0, "fundraiser_ids_with_duplicates": 0,
        "donation_funds_without_fundraiser": 2,
    }


@pytest.mark.parametrize("lines", [[], [{"fund_id": "nan"}]])
def test_merge_without_fundraisers(spark, scratch, lines):
    root = f"{scratch}/out"
    deliver(spark, root, "r1", [], lines)
    stages.curated_stage_from_raw_run(spark, root, layout.new_run_id())
    deliver(spark, root, "r2", [{"fund_id": "3"}], lines)
    stages.merge_stage(spark, root, layout.new_run_id())
    assert {name: df.count() for name, df in stages.read_curated(spark, root).items()} == {
        "fact_donations": 1, "dim_fundraisers": 0, "fundraiser_text": 0, "event_membership": 0
    }


def test_event_totals_count_repeated_lines_once(spark, scratch):
    members = spark.createDataFrame([("A", "1"), ("B", "1"), ("A", "2")], "event_id string, fund_id string")
    files = {"a.csv": [line("1", "1"), line("2", "2", "nan"), line("3", "9")], "bb.csv": [line("1", "1"), line("4", "1", "2.5", "")]}
    for name, lines in files.items():
        arrive(f"{scratch}/arriving", name, lines)
        start_event_totals(spark, f"{scratch}/arriving", members, f"{scratch}/out", f"{scratch}/progress").awaitTermination()
    found = {tuple(r)[:5] for r in read_event_totals(spark, f"{scratch}/out").collect()}
    assert found == {("A", "USD", 2, 1, 5.0), ("A", None, 1, 1, 2.5), ("B", "USD", 1, 1, 5.0), ("B", None, 1, 1, 2.5)}


def test_lines_that_another_stream_reads_again_count_once(spark, scratch):
    members = spark.createDataFrame([("A", "1")], "event_id string, fund_id string")
    # Equal but for a cell that is quoted and empty in one and missing in the other.
    arrive(f"{scratch}/arriving", "a [1].csv", [line("1", "1"), line("1", "1"), line("1", "1") + '""'])
    for progress in ("first", "second"):
        start_event_totals(spark, f"{scratch}/arriving", members, f"{scratch}/out", f"{scratch}/{progress}").awaitTermination()
    assert [tuple(r)[:5] for r in read_event_totals(spark, f"{scratch}/out").collect()] == [("A", "USD", 2, 2, 10.0)]


def test_a_large_arriving_file_is_read_by_many_tasks(spark, scratch):
    # Made-up names with a line break inside.
    lines = [line(str(i), str(i)) for i in range(2000)]
    lines = [",".join([*cells[:6], '"A\nB"', *cells[7:]]) for cells in (x.split(",") for x in lines)]
    arrive(f"{scratch}/arriving", "a [1].csv", lines)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        found = arrived_lines(spark.read.format("binaryFile").load(f"{scratch}/arriving").select("path"))
        assert found.where("name = 'A\nB'").count() == found.select("fund_id").distinct().count() == 2000
        assert len(found.inputFiles()) > 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_a_part_of_the_fundraisers_is_written_by_many_tasks(spark, scratch):
    root, run = f"{scratch}/out", layout.new_run_id()
    deliver(spark, root, "r1", [], [{"__index_0": str(i), "fund_id": str(i)} for i in range(10, 90)])
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, False)
    try:
        stages.curated_stage_from_raw_run(spark, root, run)
    finally:
        spark.conf.unset(setting)
    text = spark.read.parquet(f"{layout.table_location(root, stages.CURATED, run, 'fundraiser_text')}/part=0")
    assert text.count() == 80
    assert len(text.inputFiles()) > 1
