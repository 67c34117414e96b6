"""Stages over small hand-made input files: outputs, logs, reruns and failures."""

from __future__ import annotations

import os

import pytest

from fundflow.plans import layout, stages
from fundflow.schemas import DONATION_COLUMNS, FUNDRAISER_COLUMNS

# Made-up export rows for the test: quoted text with commas, quotes and a line break.
DONATIONS_CSV = (
    "," + ",".join(DONATION_COLUMNS[1:]) + "\n"
    '0,1001,25.0,False,True,2019-09-01T23:30:00-05:00,"Doe, ""Jo""",,true,USD,7,9.0,2019-08-01\n'
    '1,1002,nan,FALSE,false,2019-09-02 10:00:00+0000,"",nan,False,EUR,7.0,10,2019\n'
    '2,1003,$5,1,x,nan,A,B,C,USD,99,11,\n'
)
FUNDRAISERS_CSV = (
    "," + ",".join(FUNDRAISER_COLUMNS[1:]) + "\n"
    '5,7,"Help ""us""",medical,"line one\nline two, with comma",2019-08-01,Org,"City, ST",3,10.5,100,u,City,ST,33\n'
    '4,7.0,Older,medical,short,2019-08-02,Org,,4.0,1,2,u,City,st,5\n'
    'x,8,Other,nan,,2019-13-01,Org,,nan,,,u,,,\n'
)
EVENT_FILES = {
    "all_Storm_A_fund_ids.csv": ",0\n0,7\n1,8.0\n2,bad\n",
    "all_Storm_A_fund_ids": "fund_ids\n7\n",
    "all_Empty_fund_ids": "",
    "all_Storm_A_fund_ids.bak": "7\n",
    "readme.txt": "not an event list\n",
}


def make_inputs(folder: str) -> stages.RawInputs:
    os.makedirs(f"{folder}/events")
    with open(f"{folder}/donations.csv", "w", encoding="utf-8") as f:
        f.write(DONATIONS_CSV)
    with open(f"{folder}/fundraisers.csv", "w", encoding="utf-8") as f:
        f.write(FUNDRAISERS_CSV)
    for name, text in EVENT_FILES.items():
        with open(f"{folder}/events/{name}", "w", encoding="utf-8") as f:
            f.write(text)
    return stages.RawInputs(f"{folder}/donations.csv", f"{folder}/fundraisers.csv", f"{folder}/events")


def test_full_rebuild_outputs_and_rerun(spark, scratch):
    inputs = make_inputs(f"{scratch}/in")
    root = f"{scratch}/out"
    first = {r.check_name: r.value for r in stages.full_rebuild(spark, inputs, root).collect()}
    assert first["fact_donations_rows"] == 3
    assert first["dim_fundraisers_rows"] == 2 and first["fundraiser_text_rows"] == 2
    assert first["event_membership_rows"] == 2
    assert first["donations_missing_fund_id"] == 0
    assert first["donations_missing_amount"] == 1  # 'nan' is NaN, '$5' is NULL
    assert first["donation_funds_without_fundraiser"] == 1  # '99'

    run1 = layout.latest_run(spark, root, stages.CURATED)
    second = {r.check_name: r.value for r in stages.full_rebuild(spark, inputs, root).collect()}
    run2 = layout.latest_run(spark, root, stages.CURATED)
    assert second == first and run2 > run1

    assert {n: df.count() for n, df in stages.read_curated(spark, root).items()} == {
        "fact_donations": 3, "dim_fundraisers": 2, "fundraiser_text": 2, "event_membership": 2
    }
    text = spark.read.parquet(layout.table_location(root, stages.CURATED, run2, "fundraiser_text"))
    kept = {r.fund_id: (r.title, r.description, r.length) for r in text.collect()}
    assert kept["7"] == ("Older", "short", 5)  # index 4 sorts before index 5
    raw = spark.read.parquet(layout.table_location(root, stages.RAW, run2, "fundraisers"))
    assert "line one\nline two, with comma" in {r.description for r in raw.collect()}
    names = {r.name for r in spark.read.parquet(layout.table_location(root, stages.RAW, run2, "donations")).collect()}
    assert names == {'Doe, "Jo"', "", "A"}


def test_raw_log_lists_every_strict_file(spark, scratch):
    inputs = make_inputs(f"{scratch}/in")
    log = {(r.table_name, r.source_name): r.row_count
           for r in stages.raw_stage(spark, inputs, f"{scratch}/out", layout.new_run_id()).collect()}
    assert log == {
        ("donations", "donations"): 3,
        ("fundraisers", "fundraisers"): 3,
        ("event_fund_ids_raw", "all_Storm_A_fund_ids.csv"): 2,
        ("event_fund_ids_raw", "all_Storm_A_fund_ids"): 1,
        ("event_fund_ids_raw", "all_Empty_fund_ids"): 0,
    }


def test_missing_export_fails_the_raw_stage(spark, scratch):
    inputs = make_inputs(f"{scratch}/in")
    broken = stages.RawInputs(f"{scratch}/in/missing.csv", inputs.fundraisers_csv, inputs.event_folder)
    with pytest.raises(Exception):
        stages.raw_stage(spark, broken, f"{scratch}/out", layout.new_run_id())


def test_curated_stage_needs_a_committed_raw_run(spark, scratch):
    with pytest.raises(FileNotFoundError):
        stages.curated_stage_from_raw_run(spark, f"{scratch}/out", layout.new_run_id())


def test_uncommitted_run_is_never_read(spark, scratch):
    inputs = make_inputs(f"{scratch}/in")
    root = f"{scratch}/out"
    done = layout.new_run_id()
    stages.raw_stage(spark, inputs, root, done)
    partial = layout.new_run_id()
    stages.ingest_export(spark, "donations", inputs.donations_csv, root, partial)  # stopped before commit
    assert layout.latest_run(spark, root, stages.RAW) == done


def test_lenient_raw_ingest_quarantines_ragged_records(spark, scratch):
    folder = f"{scratch}/in"
    os.makedirs(folder)
    with open(f"{folder}/donations.csv", "w", encoding="utf-8") as f:
        # Made-up rows for the test: the appended line lacks its last cell.
        f.write(DONATIONS_CSV + "3,1004,5.0,False,False,2019-09-03T10:00:00-05:00,B,,true,USD,8,12\n")
    root, run = f"{scratch}/out", layout.new_run_id()
    with pytest.raises(Exception):
        stages.ingest_export(spark, "donations", f"{folder}/donations.csv", root, run)
    rows = stages.ingest_export(spark, "donations", f"{folder}/donations.csv", root, layout.new_run_id(), lenient=True)
    assert rows == 3


def test_command_line_runs_all_stages(spark, scratch):
    from fundflow.__main__ import main

    inputs = make_inputs(f"{scratch}/in")
    root = f"{scratch}/out"
    main(["all", "--donations", inputs.donations_csv, "--fundraisers", inputs.fundraisers_csv,
          "--events", inputs.event_folder, "--root", root])
    main(["validate", "--root", root])
    assert layout.latest_run(spark, root, stages.REPORTS) > layout.latest_run(spark, root, stages.CURATED)


def test_validation_fails_when_a_curated_table_is_missing(spark, scratch):
    inputs = make_inputs(f"{scratch}/in")
    root = f"{scratch}/out"
    stages.raw_stage(spark, inputs, root, layout.new_run_id())
    with pytest.raises(Exception):
        stages.validation_stage(spark, root, layout.new_run_id(), curated_run="no-such-run")


def test_reading_curated_tables_needs_a_committed_run(spark, scratch):
    with pytest.raises(FileNotFoundError):
        stages.read_curated(spark, f"{scratch}/empty")
