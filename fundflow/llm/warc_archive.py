"""WARC archives of web pages, compressed record by record with a shared dictionary.

An archive file starts with a Zstandard dictionary built from its own first
records, inside a skippable frame.  Every record follows as a frame of its own,
so a reader can begin at any record once it has the dictionary.  Pages whose
payload is equal to another's are written as short revisit records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.llm.texts import BATCH_BYTES
from fundflow.session import new_work_folder, stored

#: Marks the skippable frame that holds the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 * 1024
#: Bytes of records that a dictionary is built from, and of records after which a new file begins.
SAMPLE_BYTES = 4 * 1024 * 1024
FILE_BYTES = 1024 * 1024 * 1024
LEVEL = 3

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID_PREFIX = "urn:page:"


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One uncompressed WARC record: a response, or a revisit of page ``refers_to`` without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    name = f"urn:uuid:{uuid.uuid4()}" if page_id is None else f"{ID_PREFIX}{page_id}"
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{name}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or name, safe=':/?#[]@!$&()*+,;=%~', errors='replace')}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        headers += [f"WARC-Refers-To: <{ID_PREFIX}{refers_to}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes], size: int = DICTIONARY_BYTES) -> zstandard.ZstdCompressionDict:
    """A dictionary learned from ``records``; with too few to learn from, their own last bytes."""
    try:
        return zstandard.train_dictionary(size, records)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(records)[-size:], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and inner path of a folder that all machines share."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path) if ":" in path else f"file://{path}")


class ArchiveWriter:
    """Writes records to files of bounded size; each gets a name of its own, so a repeated task disturbs nothing."""

    def __init__(self, folder: str):
        self.store, self.folder = open_folder(folder)
        self.store.create_dir(self.folder)
        self.waiting: list[bytes] = []
        self.waiting_bytes = 0
        self.out = None
        self.files: list[tuple[str, int, int]] = []

    def add(self, data: bytes) -> None:
        if self.out is not None:
            self._put(data)
            return
        self.waiting.append(data)
        self.waiting_bytes += len(data)
        if self.waiting_bytes >= SAMPLE_BYTES:
            self._begin()

    def close(self) -> list[tuple[str, int, int]]:
        """Finish the last file; returns each file's name, records and bytes."""
        if self.waiting:
            self._begin()
        self._end()
        return self.files

    def _begin(self) -> None:
        words = build_dictionary(self.waiting)
        self.compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=words, write_checksum=True)
        self.name, self.records = f"pages-{uuid.uuid4().hex}.warc.zst", 0
        self.out = self.store.open_output_stream(f"{self.folder}/{self.name}", compression=None)
        self.out.write(struct.pack("<II", DICTIONARY_FRAME, len(words.as_bytes())) + words.as_bytes())
        waiting, self.waiting, self.waiting_bytes = self.waiting, [], 0
        for data in waiting:
            self.out.write(self.compressor.compress(data))
            self.records += 1

    def _put(self, data: bytes) -> None:
        self.out.write(self.compressor.compress(data))
        self.records += 1
        if self.out.tell() >= FILE_BYTES:
            self._end()

    def _end(self) -> None:
        if self.out is not None:
            self.files.append((self.name, self.records, self.out.tell()))
            self.out.close()
            self.out = None


@dataclass
class Record:
    """One record as read back."""

    headers: dict[str, str]
    block: bytes

    @property
    def page_id(self) -> int | None:
        name = self.headers["warc-record-id"].strip("<>")
        return int(name.removeprefix(ID_PREFIX)) if name.startswith(ID_PREFIX) else None

    @property
    def refers_to(self) -> int | None:
        target = self.headers.get("warc-refers-to")
        return None if target is None else int(target.strip("<>").removeprefix(ID_PREFIX))

    @property
    def payload(self) -> bytes:
        return self.block.partition(b"\r\n\r\n")[2]

    @property
    def payload_bytes(self) -> int:
        """Length of the full payload, which a revisit states in its HTTP headers."""
        return int(re.search(rb"\r\nContent-Length: (\d+)", self.block)[1])


def read_records(store: fs.FileSystem, path: str) -> Iterator[Record]:
    """The records of one archive, in order, without holding more than one."""
    with store.open_input_stream(path, compression=None, buffer_size=1 << 20) as source:
        mark, size = struct.unpack("<II", source.read(8))
        if mark != DICTIONARY_FRAME:
            raise ValueError(f"{path} does not begin with a dictionary")
        words = zstandard.ZstdCompressionDict(source.read(size))
        plain = zstandard.ZstdDecompressor(dict_data=words).stream_reader(source, read_across_frames=True)
        rest = b""

        def take(n: int) -> bytes:
            nonlocal rest
            parts, have = [rest], len(rest)
            while have < n and (more := plain.read(max(1 << 16, n - have))):
                parts.append(more)
                have += len(more)
            rest = b"".join(parts)
            if have < n:
                raise ValueError(f"{path} ends within a record")
            out, rest = rest[:n], rest[n:]
            return out

        while rest or (rest := plain.read(1 << 16)):
            while (end := rest.find(b"\r\n\r\n")) < 0:
                if not (more := plain.read(1 << 16)):
                    raise ValueError(f"{path} ends within a record")
                rest += more
            lines = take(end + 4).decode().split("\r\n")
            headers = {k.lower(): v for k, v in (x.split(": ", 1) for x in lines[1:] if x)}
            yield Record(headers, take(int(headers["content-length"]) + 4)[:-4])


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, date: datetime | None = None) -> DataFrame:
    """Write a record per row of ``pages`` to archives in ``folder``; returns file, records, bytes.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one
    with the greatest page_id is written in full and the others revisit it.
    A null html is an empty payload and a null url becomes the page's own
    identifier.  A page without page_id is written in full unless another with
    an equal payload has one, and is read back without.  Rows that repeat page_id and html are all written in full if
    theirs is the greatest id.  An empty table writes no file.  Other columns
    are not read.  Only files in the returned table belong to the archive.
    """
    pages.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    when = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    rows = pages.select("page_id", "url", payload.alias("payload"))
    digest = F.sha2("payload", 256)
    sizable = rows.where(F.octet_length("payload") >= min_revisit_bytes).select("page_id", digest.alias("digest"))
    copied = sizable.groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    # A stored table, so that adaptive execution can split the rows of a much copied payload in the join.
    copied = stored(copied.drop("n"), "copied-payloads")
    planned = rows.withColumn("digest", digest).join(copied, "digest", "left")
    target = F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))
    # Ids travel as text: pandas would round large numbers that stand beside nulls.
    planned = planned.select(F.col("page_id").cast("string"), "url", "payload", target.cast("string").alias("refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        writer = None
        for batch in batches:
            for page_id, url, html, target in batch.itertuples(index=False):
                writer = writer or ArchiveWriter(folder)
                writer.add(record(_number(page_id), url, bytes(html), _number(target), when))
        if writer:
            yield pd.DataFrame(writer.close(), columns=["file", "records", "bytes"])

    return stored(planned.mapInPandas(write, "file string, records long, bytes long"), "archive-files")


def _number(text: str | None) -> int | None:
    return None if text is None else int(text)


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """Every record of the archives: page_id, payload_bytes, payload_digest, record_type, refers_to, payload.

    ``payload`` is null for revisits.  A payload that does not match its
    digest stops the job.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, inner = open_folder(folder)
        for batch in batches:
            for name in batch["file"]:
                rows, size = [], 0
                for found in read_records(store, f"{inner}/{name}"):
                    kind, digest = found.headers["warc-type"], found.headers["warc-payload-digest"].removeprefix("sha1:")
                    payload = found.payload if kind == "response" else None
                    if payload is not None and payload_digest(payload) != digest:
                        raise ValueError(f"page {found.page_id} in {name} does not match its digest")
                    rows.append((found.page_id, found.payload_bytes, digest, kind, found.refers_to, payload))
                    size += len(found.block)
                    if size >= SAMPLE_BYTES:
                        yield _records(rows)
                        rows, size = [], 0
                yield _records(rows)

    # A fixed number of partitions: the list is short, but what it names is not.
    return files.select("file").repartition(max(files.count(), 1)).mapInPandas(read, RECORDS)


RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def _records(rows: list[tuple]) -> pd.DataFrame:
    found = pd.DataFrame(rows, columns=[c.split()[0] for c in RECORDS.split(", ")], dtype=object)
    return found.astype({"page_id": "Int64", "payload_bytes": "int64", "refers_to": "Int64"})


def archive_folder(spark: SparkSession) -> str:
    """A new folder for archives in the cluster's shared folder."""
    return new_work_folder(spark, "archives")
