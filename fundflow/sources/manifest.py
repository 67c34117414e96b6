"""Input manifest: what the job read, recorded before anything is converted.

For each CSV export file: path, name, size, UTC modification time and its
header record (a blank header cell is recorded as ``__index_0``).  For each
strict event id file: path, name and size.  Sizes and times come from the file
listing; file content is never loaded, except the first line of each export,
which is found with a line scan that keeps only the first line of every file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.functions.event_records import is_strict_event_file, record_cells, record_text
from fundflow.sources.event_files import decoded_file_name, file_name, list_folder

BLANK_HEADER = "__index_0"


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Files at ``path`` (a file or a folder of files): file_name, path, size_bytes, modified_at."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select(
            file_name(F.col("path")).alias("file_name"),
            F.col("path"),
            F.col("length").alias("size_bytes"),
            F.col("modificationTime").alias("modified_at"),
        )
    )


def export_headers(spark: SparkSession, path: str) -> DataFrame:
    """The header record of every file at ``path``: file_name, header (array of cell texts)."""
    scan = (
        spark.read.option("lineSep", "\n")
        .text(path)
        .select(
            decoded_file_name(F.col("_metadata.file_path")).alias("file_name"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_seq"),
            F.col("value").alias("line"),
        )
        .where(F.col("_block") == 0)
    )
    first = scan.groupBy("file_name").agg(F.min(F.struct("_seq", "line")).alias("_first"))
    cells = record_cells(record_text(F.col("_first.line")), strip=False)
    return first.select(
        "file_name",
        F.transform(cells, lambda c: F.when(c == "", F.lit(BLANK_HEADER)).otherwise(c)).alias("header"),
    )


def export_manifest(spark: SparkSession, kind: str, path: str) -> DataFrame:
    files = list_files(spark, path)
    return files.join(export_headers(spark, path), "file_name", "left").select(
        F.lit(kind).alias("input"), "path", "file_name", "size_bytes", "modified_at", "header"
    )


def event_file_manifest(spark: SparkSession, event_folder: str) -> DataFrame:
    """Strict event id files with their sizes in bytes; empty files included."""
    return (
        list_folder(spark, event_folder)
        .where(is_strict_event_file("file_name"))
        .select(
            F.lit("event_file").alias("input"),
            "path",
            "file_name",
            "size_bytes",
            F.lit(None).cast("timestamp").alias("modified_at"),
            F.lit(None).cast("array<string>").alias("header"),
        )
    )


def input_manifest(
    spark: SparkSession, donations_path: str, fundraisers_path: str, event_folder: str
) -> DataFrame:
    """One row per input file: input, path, file_name, size_bytes, modified_at, header."""
    return (
        export_manifest(spark, "donations", donations_path)
        .unionByName(export_manifest(spark, "fundraisers", fundraisers_path))
        .unionByName(event_file_manifest(spark, event_folder))
    )
