"""Archives: round trip, layout of the files, and revisit records."""

from __future__ import annotations

import base64
import glob
import hashlib
import struct

import pytest
import zstandard

from fundflow.llm import warc_archive as warc

# Made-up pages: nulls, an empty page, copies, a blank line inside and a url with a line break.
PAGES = [
    (1, "http://a.example/x y\r\nX: 1", "<p>one</p>\r\n\r\nWARC/1.1"),
    (2, None, None),
    (3, "http://a.example/", ""),
    (4, "http://b.example/", "<p>é漢</p>" * 500),
    (5, "http://c.example/", "<p>é漢</p>" * 500),
    (5, "http://c.example/", "<p>é漢</p>" * 500),
]


@pytest.fixture()
def pages(spark):
    return spark.createDataFrame([(*p, "extra") for p in PAGES], "page_id long, url string, html string, digest string")


@pytest.mark.parametrize("least", [0, 10])
def test_round_trip(pages, scratch, least):
    files = warc.write_archives(pages, scratch, min_revisit_bytes=least)
    assert files.agg({"records": "sum"}).first()[0] == len(PAGES)
    rows = warc.read_archives(files, scratch).collect()
    assert sorted(r.page_id for r in rows) == [1, 2, 3, 4, 5, 5]
    html = {i: (h or "").encode() for i, _, h in PAGES}
    for row in rows:
        assert row.payload_bytes == len(html[row.page_id])
        assert row.payload_digest == base64.b32encode(hashlib.sha1(html[row.page_id]).digest()).decode()
        target = {4: 5, 2: 3 if least == 0 else None}.get(row.page_id)
        assert (row.refers_to, row.record_type) == (target, "revisit" if target else "response")
        assert row.payload is None if target else bytes(row.payload) == html[row.page_id]


def test_files_lead_with_their_dictionary(pages, scratch):
    warc.write_archives(pages.coalesce(1), scratch)
    for path in glob.glob(f"{scratch}/*.warc.zst"):
        with open(path, "rb") as file:
            data = file.read()
        mark, size = struct.unpack("<II", data[:8])
        assert mark == 0x184D2A5D
        plain = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8 : 8 + size]))
        assert plain.decompressobj().decompress(data[8 + size :]).startswith(b"WARC/1.1\r\nWARC-Type: ")


def test_no_pages_no_files(spark, scratch):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    files = warc.write_archives(none, scratch)
    assert files.count() == 0
    assert warc.read_archives(files, scratch).count() == 0


def test_large_ids_beside_pages_without(spark, scratch):
    first = 1 << 60
    rows = [(first + 1, "same"), (first + 3, "same"), (None, "same"), (None, "alone"), (first + 2, "other")]
    pages = spark.createDataFrame([(i, None, h) for i, h in rows], "page_id long, url string, html string").coalesce(1)
    found = warc.read_archives(warc.write_archives(pages, scratch), scratch).collect()
    assert {(r.page_id, r.payload_bytes, r.refers_to) for r in found} == {
        (first + 1, 4, first + 3), (first + 3, 4, None), (None, 4, first + 3), (None, 5, None), (first + 2, 5, None)
    }
