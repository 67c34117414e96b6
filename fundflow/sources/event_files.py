"""Event id folders, read in place with Spark.

``list_folder`` lists the files of a folder (names, sizes, modification
times) without reading their content.  ``read_event_records`` reads the strict
event id files record by record: files are split across tasks like any text
input, so one huge file never has to fit in a single row or task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.functions.event_records import is_strict_event_file
from fundflow.sources.csv_records import read_csv_records


def file_name(path: Column) -> Column:
    """The last segment of a plain path (as in the ``path`` column of binary file scans)."""
    return F.substring_index(path, "/", -1)


def decoded_file_name(uri: Column) -> Column:
    """The last segment of a percent-encoded URI (``_metadata.file_path``, ``inputFiles()``), decoded.

    A '+' in such a URI is a literal plus sign, so it is protected from the
    form decoding that would turn it into a space.
    """
    return F.url_decode(F.regexp_replace(file_name(uri), r"\+", "%2B"))


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level files of ``folder``: file_name, path, size_bytes, modified_at (content is not read).

    Spark's scans skip zero-byte files, so the file list comes from the
    source's file index (``inputFiles``) and the scanned sizes and times are
    joined onto it; an empty file gets size 0 and no modification time.
    """
    source = spark.read.format("binaryFile").option("recursiveFileLookup", "false").load(folder)
    files = spark.createDataFrame([(p,) for p in source.inputFiles()], "path string").select(
        decoded_file_name(F.col("path")).alias("file_name"), "path"
    )
    scanned = source.select(
        file_name(F.col("path")).alias("file_name"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )
    # Names are unique within one folder; the two path spellings may differ.
    return files.join(scanned, "file_name", "left").select(
        "file_name",
        "path",
        F.coalesce(F.col("size_bytes"), F.lit(0)).cast("bigint").alias("size_bytes"),
        F.col("modified_at"),
    )


def read_event_records(spark: SparkSession, folder: str, *, strict_only: bool = True) -> DataFrame:
    """CSV records of the event id files in ``folder``: source_file, line_no (counts records, from 1), line.

    ``line`` is the record's text without its line feed (a CR before it is
    kept); a quoted cell in it may hold line breaks.
    """
    found = read_csv_records(spark, folder, "all_*fund_ids*").select(
        decoded_file_name(F.col("path")).alias("source_file"), F.col("record_no").alias("line_no"), F.col("record").alias("line")
    )
    return found.where(is_strict_event_file("source_file")) if strict_only else found
