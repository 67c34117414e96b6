"""Event id files read in place: line splitting, first lines, byte-order marks, empty folders."""

from __future__ import annotations

import os

from fundflow.operators import events
from fundflow.sources.event_files import list_folder, read_event_records

# Made-up event files for the test.
FILES = {
    # A byte-order mark before a lone id on line 1: the id cell is not digits, so it is dropped.
    "all_Bom_fund_ids.csv": "\ufeff12\n13\n",
    # The same mark before a header cell: it is no longer a header token.
    "all_BomHeader_fund_ids": "\ufefffund_id\n14\n",
    # CR LF line ends, no final line feed.
    "all_Crlf_fund_ids.csv": ",0\r\n0,15\r\n1,16.0\r\n2,17",
    # A blank first line: ',0' on line 2 is an id, not a header.
    "all_Blank_fund_ids": "\n,0\n",
    "all_Empty_fund_ids.csv": "",
    "all_Crlf_fund_ids.bak": "99\n",
}


def write(folder: str, files: dict[str, str]) -> str:
    os.makedirs(folder)
    for name, text in files.items():
        with open(os.path.join(folder, name), "wb") as f:
            f.write(text.encode("utf-8"))
    return folder


def test_ids_from_files(spark, scratch):
    folder = write(f"{scratch}/events", FILES)
    got = sorted((r.source_file, r.fund_id) for r in events.raw_event_fund_ids(read_event_records(spark, folder)).collect())
    assert got == [
        ("all_Blank_fund_ids", "0"),
        ("all_BomHeader_fund_ids", "14"),
        ("all_Bom_fund_ids.csv", "13"),
        ("all_Crlf_fund_ids.csv", "15"),
        ("all_Crlf_fund_ids.csv", "16"),
        ("all_Crlf_fund_ids.csv", "17"),
    ]


def test_rejections_from_files(spark, scratch):
    folder = write(f"{scratch}/events", FILES)
    got = {(r.source_file, r.reason): r.records for r in events.event_line_rejections(read_event_records(spark, folder)).collect()}
    assert got == {
        ("all_Bom_fund_ids.csv", "not_id"): 1,
        ("all_BomHeader_fund_ids", "not_id"): 1,
        ("all_Crlf_fund_ids.csv", "header"): 1,
        ("all_Blank_fund_ids", "blank"): 1,
    }


def test_listing_includes_empty_files(spark, scratch):
    folder = write(f"{scratch}/events", FILES)
    sizes = {r.file_name: r.size_bytes for r in list_folder(spark, folder).collect()}
    assert sizes == {name: len(text.encode("utf-8")) for name, text in FILES.items()}


def test_folder_without_event_files(spark, scratch):
    folder = write(f"{scratch}/events", {"readme.txt": "nothing here\n", "all_X_fund_ids.bak": "1\n"})
    assert read_event_records(spark, folder).count() == 0
    files = list_folder(spark, folder)
    assert events.raw_ids_per_file(files, events.raw_event_fund_ids(read_event_records(spark, folder))).count() == 0


def test_file_names_with_spaces_and_signs(spark, scratch):
    folder = write(f"{scratch}/events", {"all_San Juan+Co_fund_ids.csv": "5\n", "all_50%_fund_ids": "6\n"})
    got = sorted((r.source_file, r.fund_id) for r in events.raw_event_fund_ids(read_event_records(spark, folder)).collect())
    assert got == [("all_50%_fund_ids", "6"), ("all_San Juan+Co_fund_ids.csv", "5")]
    names = {r.file_name for r in list_folder(spark, folder).collect()}
    assert names == {"all_San Juan+Co_fund_ids.csv", "all_50%_fund_ids"}


def test_the_last_cell_of_a_record_is_looked_for_once(spark):
    from fundflow.operators.events import raw_event_fund_ids

    lines = spark.createDataFrame([("all_A_fund_ids", 1, "x,5")], "source_file string, line_no long, line string")
    ids = raw_event_fund_ids(lines)
    assert [tuple(r) for r in ids.collect()] == [("all_A_fund_ids", "5")]
    assert ids._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") == 1
