"""CSV exports read as all-string tables bound by position.

The header line is skipped and never compared with the schema, so a blank
first header cell simply becomes ``__index_0``.  Cells keep their exact text:
no trimming, multi-line quoted cells survive, a quoted empty cell is ``''`` and
an unquoted empty cell is NULL.

``csv_records`` cuts files into records, so that one huge file with line breaks
in its cells is read by many tasks.  Callers that know no cell holds a line
break can turn ``multi_line`` off: one scan is then enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundflow.functions.event_records import record_text
from fundflow.schemas import all_strings
from fundflow.sources.csv_records import read_csv_records

# Spark would read a quoted empty cell as NULL when nullValue is ''.  An
# unquoted empty cell is passed to Spark as this marker instead, so the two
# stay apart: marker -> NULL, quoted empty -> ''.
UNQUOTED_EMPTY = "\u0000"

CORRUPT = "_corrupt_record"

CELL_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "sep": ",",
    "nullValue": UNQUOTED_EMPTY,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_reader(reader, schema: T.StructType, mode: str, multi_line: bool):
    """``reader`` (``spark.read`` or ``spark.readStream``) set up for export files."""
    return reader.schema(schema).options(
        header=True, enforceSchema=True, multiLine=multi_line, encoding="UTF-8", mode=mode, **CELL_OPTIONS
    )


def _cells(record: Column, schema: T.StructType, mode: str) -> Column:
    options = {**CELL_OPTIONS, "multiLine": "true", "mode": mode, "columnNameOfCorruptRecord": CORRUPT}
    return F.from_csv(record, ", ".join(f"`{name}` string" for name in schema.names), options)


def export_records(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The data records of export files, as ``read_csv_records`` finds them; record_no does not count the header."""
    found = read_csv_records(spark, path).withColumn("record", record_text("record"))
    return found.where("record_no > 1 AND record != ''").withColumn("record_no", F.col("record_no") - 1)


def read_export(
    spark: SparkSession, path: str | list[str], columns: list[str], *, multi_line: bool = True
) -> DataFrame:
    """Read an export file or folder, or several, with the fixed all-string schema; an unparseable record fails the read."""
    schema = all_strings(columns)
    if not multi_line:
        return export_reader(spark.read, schema, "FAILFAST", False).csv(path)
    return export_records(spark, path).select(_cells(F.col("record"), schema, "FAILFAST").alias("cells")).select("cells.*")


def read_export_with_quarantine(spark: SparkSession, path: str, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Read an export without failing: good records, and ragged or unparseable ones set aside.

    Returns ``(rows, quarantine)``.  ``rows`` has the fixed columns.
    ``quarantine`` has ``source_file`` (the decoded path), ``record_no`` (the
    data record's position in the file, from 1), ``first_line`` and
    ``byte_start`` (where it begins), ``first_cell`` (as far as it could be
    parsed) and ``record`` (the raw text).
    """
    schema = T.StructType(all_strings(columns).fields + [T.StructField(CORRUPT, T.StringType())])
    parsed = export_records(spark, path).withColumn("cells", _cells(F.col("record"), schema, "PERMISSIVE"))
    bad = F.col("cells")[CORRUPT].isNotNull()
    quarantine = parsed.where(bad).select(
        F.url_decode(F.regexp_replace("path", r"\+", "%2B")).alias("source_file"),
        "record_no",
        "first_line",
        "byte_start",
        F.col("cells")[columns[0]].alias("first_cell"),
        "record",
    )
    return parsed.where(~bad).select(*(F.col("cells")[c].alias(c) for c in columns)), quarantine


def record_positions(spark: SparkSession, path: str, columns: list[str], shown: list[str]) -> DataFrame:
    """Where each data record of an export lies, by bytes and lines, with its cells in the ``shown`` columns.

    Cells of a record that cannot be parsed are NULL as far as they are missing.
    """
    cells = _cells(F.col("record"), all_strings(columns), "PERMISSIVE")
    found = export_records(spark, path).withColumn("cells", cells)
    return found.select("byte_start", "byte_length", "first_line", "line_count", *(F.col("cells")[c].alias(c) for c in shown))
