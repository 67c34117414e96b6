"""Records of CSV files read in parts, against a scanner that goes through each file once."""

from __future__ import annotations

import os
import random

import pytest

from fundflow.sources import csv_records
from fundflow.sources.csv_exports import read_export, read_export_with_quarantine, record_positions
from fundflow.sources.csv_records import read_csv_records


def records_by_hand(data: bytes) -> list[tuple]:
    """(byte_start, byte_length, first_line, line_count, record) of every record."""
    found, start, line, first = [], 0, 1, 1
    quoted, reopens, cell_start = False, False, True
    for i, char in enumerate(data):
        if quoted:
            # A doubled quote closes the cell and opens it again.
            quoted = char != ord('"')
            reopens = not quoted and data[i + 1 : i + 2] == b'"'
        elif char == ord('"') and (cell_start or reopens):
            quoted, reopens = True, False
        cell_start = not quoted and char in b",\n"
        if char == ord("\n"):
            line += 1
            if not quoted:
                found.append((start, i + 1 - start, first, line - first, data[start:i].decode()))
                start, first = i + 1, line
    if start < len(data):
        rest = data[start:].decode()
        found.append((start, len(data) - start, first, rest.removesuffix("\n").count("\n") + 1, rest.removesuffix("\n")))
    return found


def made_up_record(draw: random.Random) -> str:
    """Quoted cells with line breaks, commas and quotes, beside odd unquoted ones."""
    cells = []
    for _ in range(draw.randint(1, 4)):
        inner = "".join(draw.choices(["a", "b,", "\n", '""', "é", " ", "\r\n"], k=draw.randint(0, 12)))
        cells.append(draw.choice([f'"{inner}"', f'"{inner}"', "", "12", 'a"b"c', '"q"x"y']))
    return ",".join(cells)


@pytest.mark.parametrize("split_bytes", ["134217728", "700"])
def test_records_by_definition(spark, scratch, split_bytes):
    draw = random.Random(4)
    texts = ["".join(made_up_record(draw) + draw.choice(["\n", "\r\n"]) for _ in range(n)) for n in (0, 3, 150, 400, 90)]
    texts[2] = "﻿" + texts[2]
    texts[3] = texts[3].rstrip("\r\n")
    texts[4] += '1,"never closed\n\nx,y\n' * 3
    expected = {}
    for i, text in enumerate(texts):
        folder = f"{scratch}/a b/{i % 2}"
        os.makedirs(folder, exist_ok=True)
        with open(f"{folder}/x{i // 2}.csv", "wb") as file:
            file.write(text.encode())
        expected[f"{i % 2}/x{i // 2}.csv"] = records_by_hand(text.encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        rows = read_csv_records(spark, f"{scratch}/a b/*").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    found = {name: [] for name in expected}
    for r in sorted(rows, key=lambda r: r.record_no):
        name = "/".join(r.path.split("/")[-2:])
        found[name].append((r.byte_start, r.byte_length, r.first_line, r.line_count, r.record))
        assert r.record_no == len(found[name])
    assert found == expected


# Made-up export for the test, with a ragged record on line 4 and a blank line.
EXPORT = ',a,b\n"1","x\ny",\n"2","only two"\n\n"3","","z"\n'


def test_quarantine_says_where_records_lie(spark, scratch):
    for folder in ("one", "two"):
        os.makedirs(f"{scratch}/{folder}")
        with open(f"{scratch}/{folder}/my file+.csv", "w") as file:
            file.write(EXPORT)
    rows, quarantine = read_export_with_quarantine(spark, f"{scratch}/*", ["__index_0", "a", "b"])
    assert rows.count() == 4
    assert sorted(tuple(r) for r in rows.distinct().collect()) == [("1", "x\ny", None), ("3", "", "z")]
    bad = sorted(quarantine.collect())
    assert [r.source_file.endswith(f"/{f}/my file+.csv") for r, f in zip(bad, ("one", "two"), strict=True)] == [True, True]
    assert {(r.record_no, r.first_line, r.byte_start, r.first_cell, r.record) for r in bad} == {(2, 4, 16, "2", '"2","only two"')}
    with pytest.raises(Exception, match="MALFORMED"):
        read_export(spark, scratch + "/one", ["__index_0", "a", "b"]).collect()


def test_positions_of_records(spark, scratch):
    with open(f"{scratch}/x.csv", "w") as file:
        file.write(EXPORT)
    rows = sorted(tuple(r) for r in record_positions(spark, scratch, ["__index_0", "a", "b"], ["__index_0", "b"]).collect())
    assert rows == [(5, 11, 2, 2, "1", None), (16, 15, 4, 1, "2", None), (32, 11, 6, 1, "3", "z")]


def test_files_of_one_split_are_not_chained(spark, scratch, monkeypatch):
    def fail(splits):
        raise AssertionError("a file of one split was chained")

    monkeypatch.setattr(csv_records, "_chain", fail)
    os.makedirs(f"{scratch}/small")
    for i, end in enumerate(["\n", ""]):
        with open(f"{scratch}/small/{i}.csv", "w") as file:
            file.write(f'a,b\n{i},"x\ny"{end}')
    found = csv_records.read_csv_records(spark, f"{scratch}/small")
    assert sorted((r.record_no, r.record) for r in found.collect()) == [(1, "a,b"), (1, "a,b"), (2, '0,"x\ny"'), (2, '1,"x\ny"')]
