"""CSV files cut into records by many tasks at once, however large a file is.

A quoted cell may hold line breaks, so whether a line begins a record depends
on all text before it.  The files are therefore scanned twice.  The first scan
notes for every split (the part of a file that one task reads) where it would
end, inside a quoted cell or not, for both ways in which it could begin, and
how many bytes, lines and records it holds.  These few rows are chained, file
by file, so that the second scan knows how each split really begins.  It joins
lines to records; those that reach over splits are put together at the end.

A cell that starts with a double quote runs to its closing quote, or to the
end of the file; doubled quotes inside stand for one.  Outside quotes a line
feed ends the record, and a carriage return before it is left to the reader.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.session import new_work_folder

QUOTE, COMMA = b'",'
BYTE_ORDER_MARK = "\ufeff".encode()
#: Bytes of lines that a Python worker receives at once.
BATCH_BYTES = 16 * 1024 * 1024

_INNER = rb'[^"]*+(?:""[^"]*+)*+'
_LEFT_OPEN = rb'(?:(?:"' + _INNER + rb'"[^,]*+|[^",][^,]*+)?+,)*+"' + _INNER
#: A line from the start of a record, or from within a quoted cell, that ends inside a quoted cell.
OPENS = re.compile(_LEFT_OPEN + rb"\Z")
STAYS_OPEN = re.compile(_INNER + rb'(?:"[^,]*+,' + _LEFT_OPEN + rb")?+\Z")

SURVEY = "path string, block long, file_size long, bytes long, lines long, ends array<long>, left_open array<boolean>"
PLACES = "path string, block long, marked boolean, is_open boolean, byte_start long, first_line long, record_no long"
RECORDS = (
    "path string, record_no long, byte_start long, byte_length long, first_line long, line_count long, record binary, whole boolean"
)


def _opened_by(lines: pa.BinaryArray) -> np.ndarray:
    """Whether each line, as the start of a record, ends inside a quoted cell."""
    ends = np.frombuffer(lines.buffers()[1], dtype=np.int32)[lines.offset : lines.offset + len(lines) + 1]
    data = np.frombuffer(lines.buffers()[2] or b"", dtype=np.uint8)
    at = np.flatnonzero(data[ends[0] : ends[-1]] == QUOTE) + ends[0]
    first = np.searchsorted(at, ends)
    line = np.repeat(np.arange(len(lines)), np.diff(first))
    opening = at[(np.arange(len(at)) - first[line]) % 2 == 0]
    before = data[opening - 1]
    # Quotes take turns, unless one stands within an unquoted cell or after a closing quote.
    start = np.isin(opening, ends)
    odd = opening[~start & (before != COMMA) & (before != QUOTE)]
    opened = np.diff(first) % 2 == 1
    for i in np.unique(np.searchsorted(ends, odd, "right") - 1):
        opened[i] = OPENS.match(lines[i].as_py()) is not None
    return opened


def _open_after(lines: pa.BinaryArray, opened: np.ndarray, is_open: bool, other: np.ndarray | None = None) -> np.ndarray:
    """Whether a quoted cell is open after each line, if one is (or is not) before the first.

    ``other`` is the same for the other way to begin; both agree from the
    first line on after which they are equal.
    """
    found, i = opened.copy(), 0
    starts = np.flatnonzero(opened)
    while i < len(lines):
        if not is_open:
            if other is not None and i and not other[i - 1]:
                found[i:] = other[i:]
                break
            following = np.searchsorted(starts, i)
            if following == len(starts):
                break
            i, is_open = int(starts[following]) + 1, True
            continue
        is_open = found[i] = STAYS_OPEN.match(lines[i].as_py()) is not None
        i += 1
    return found


@dataclass
class Split:
    """Consecutive lines of one split, as they reach a Python worker."""

    path: str
    block: int
    file_size: int
    lines: pa.BinaryArray


def _splits(batches: Iterator[pa.RecordBatch]) -> Iterator[Split]:
    for batch in batches:
        path, block = batch["path"].dictionary_encode(), batch["block"].to_numpy()
        codes = path.indices.to_numpy()
        changes = np.flatnonzero((np.diff(codes) != 0) | (np.diff(block) != 0)) + 1
        edges = [0, *changes.tolist(), batch.num_rows] if batch.num_rows else []
        for i, j in zip(edges, edges[1:], strict=False):
            lines = batch["line"].slice(i, j - i)
            yield Split(path[i].as_py(), int(block[i]), batch["file_size"][i].as_py(), lines)


def _survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SURVEY row for each stretch of lines; a split may come in several, in order."""
    rows = []
    for part in _splits(batches):
        opened = _opened_by(part.lines)
        closed_first = _open_after(part.lines, opened, False)
        open_first = _open_after(part.lines, opened, True, closed_first)
        size = pc.sum(pc.binary_length(part.lines)).as_py() + len(part.lines)
        ways = (closed_first, open_first)
        ends, last = [int((~w).sum()) for w in ways], [bool(w[-1]) for w in ways]
        if rows and (rows[-1]["path"], rows[-1]["block"]) == (part.path, part.block):
            row = rows[-1]
            row["ends"] = [n + ends[was] for n, was in zip(row["ends"], row["left_open"], strict=True)]
            row["left_open"] = [last[was] for was in row["left_open"]]
            row["bytes"] += size
            row["lines"] += len(part.lines)
        else:
            rows.append(
                {"path": part.path, "block": part.block, "file_size": part.file_size, "bytes": size, "lines": len(part.lines)}
                | {"ends": ends, "left_open": last}
            )
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _chain(splits: pd.DataFrame) -> pd.DataFrame:
    """Where each split of one file begins, from the SURVEY rows of that file."""
    splits = splits.sort_values("block")
    # The line reader drops a byte-order mark; the file's size shows that there was one.
    marked = bool(splits["file_size"].iloc[0] - splits["bytes"].sum() >= len(BYTE_ORDER_MARK) - 1)
    rows, is_open, byte_start, line, record = [], False, 0, 1, 1
    for s in splits.itertuples(index=False):
        rows.append((s.path, s.block, marked and s.block == 0, is_open, byte_start, line, record))
        byte_start += s.bytes + (len(BYTE_ORDER_MARK) if marked and s.block == 0 else 0)
        way = int(is_open)
        line, record, is_open = line + s.lines, record + s.ends[way], bool(s.left_open[way])
    return pd.DataFrame(rows, columns=[c.split()[0] for c in PLACES.split(", ")])


@dataclass
class _Joined:
    """Joins the lines of one split to records."""

    split: Split
    is_open: bool
    byte_start: int
    first_line: int
    record_no: int
    #: Lines of a record that goes on, and whether it began in an earlier split.
    rest: pa.BinaryArray | None = None
    headless: bool = False

    def add(self, lines: pa.BinaryArray) -> pa.RecordBatch:
        after = _open_after(lines, _opened_by(lines), self.is_open)
        self.is_open = bool(after[-1])
        kept = 0 if self.rest is None else len(self.rest)
        joined = lines if not kept else pa.concat_arrays([self.rest, lines])
        edges = np.concatenate([[0], np.flatnonzero(~after) + kept + 1])
        self.rest = joined.slice(int(edges[-1])) if edges[-1] < len(joined) else None
        return self._batch(joined, edges, ended=True)

    def close(self) -> pa.RecordBatch:
        """What is left at the end of the split."""
        return self._batch(self.rest, np.array([0, len(self.rest)]), ended=False)

    def _batch(self, lines: pa.BinaryArray, edges: np.ndarray, ended: bool) -> pa.RecordBatch:
        n = len(edges) - 1
        sizes = np.concatenate([[0], np.cumsum(pc.binary_length(lines).to_numpy(zero_copy_only=False).astype(np.int64) + 1)])[edges]
        records = pc.binary_join(pa.ListArray.from_arrays(pa.array(edges, pa.int32()), lines), b"\n")
        whole = np.full(n, ended)
        if n and self.headless:
            whole[0], self.headless = False, False
        start = self.byte_start + sizes[:-1]
        # The last line may lack its line feed.
        length = np.minimum(self.byte_start + sizes[1:], self.split.file_size) - start
        columns = [
            pa.array([self.split.path] * n, pa.string()),
            pa.array(self.record_no + np.arange(n)),
            pa.array(start),
            pa.array(length),
            pa.array(self.first_line + edges[:-1]),
            pa.array(np.diff(edges).astype(np.int64)),
            records,
            pa.array(whole),
        ]
        self.byte_start, self.first_line, self.record_no = self.byte_start + int(sizes[-1]), self.first_line + int(edges[-1]), self.record_no + n
        return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in RECORDS.split(", ")])


def read_csv_records(spark: SparkSession, path: str | list[str], name_pattern: str | None = None) -> DataFrame:
    """Every record of the CSV files at ``path``, headers and blank lines included.

    Columns: path (a URI), record_no (from 1 in each file), byte_start and
    byte_length (the final line feed included), first_line and line_count, and
    record (the text without its final line feed).  ``name_pattern`` is a glob
    that file names must match.  Empty files have no records.

    The driver holds one short row per split of the files that are split.
    """
    setting = "spark.sql.files.minPartitionNum"
    before = spark.conf.get(setting, None)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    # Both scans must cut the files alike, even if executors come or go in between.
    spark.conf.set(setting, before or spark.sparkContext.defaultParallelism)
    try:
        folder = new_work_folder(spark, "csv-records")
        _read(spark, path, name_pattern).write.partitionBy("whole").parquet(folder)
    finally:
        if before is None:
            spark.conf.unset(setting)
    found = spark.read.option("basePath", folder).schema(RECORDS).parquet(folder)
    pieces = F.array_sort(F.collect_list(F.struct("byte_start", "record")))
    over_splits = (
        found.where("NOT whole")
        .groupBy("path", "record_no")
        .agg(
            F.min("byte_start").alias("byte_start"),
            F.sum("byte_length").alias("byte_length"),
            F.min("first_line").alias("first_line"),
            F.sum("line_count").alias("line_count"),
            F.array_join(F.transform(pieces, lambda p: p["record"].cast("string")), "\n").alias("record"),
        )
    )
    return found.where("whole").drop("whole").withColumn("record", F.col("record").cast("string")).unionByName(over_splits)


def _read(spark: SparkSession, path: str | list[str], name_pattern: str | None) -> DataFrame:
    reader = spark.read.option("lineSep", "\n")
    if name_pattern:
        reader = reader.option("pathGlobFilter", name_pattern)
    lines = reader.text(path).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("value").cast("binary").alias("line"),
    )
    # Most files are a single split, which begins where it must; there may be very many of them.
    splits = lines.mapInArrow(_survey, SURVEY).where("block > 0 OR bytes < file_size")
    places = splits.groupBy("path").applyInPandas(_chain, PLACES)
    known = {(r.path, r.block): r for r in places.where("block > 0 OR marked").collect()}

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for part in _splits(batches):
            lines = part.lines
            if current is None or (current.split.path, current.split.block) != (part.path, part.block):
                if current and current.rest is not None:
                    yield current.close()
                place = known.get((part.path, part.block))
                if place is None and part.block:
                    raise RuntimeError(f"{part.path} was split differently when it was read again")
                begin = (place.is_open, place.byte_start, place.first_line, place.record_no) if place else (False, 0, 1, 1)
                current = _Joined(part, *begin, headless=begin[0])
                if place and place.marked:
                    first = pa.array([BYTE_ORDER_MARK + lines[0].as_py()], pa.binary())
                    lines = pa.concat_arrays([first, lines.slice(1)])
            yield current.add(lines)
        if current and current.rest is not None:
            yield current.close()

    return lines.mapInArrow(join, RECORDS)
