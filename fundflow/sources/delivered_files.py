"""Export files whose headers differ, loaded by column name.

A file is loaded when its header has every expected column exactly once, in
any order and among any others.  All other files are set aside whole, with
what is wrong with their headers, and do not stop the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.functions.event_records import raw_cells, record_text, unquoted
from fundflow.operators.deliveries import header_names
from fundflow.session import stored
from fundflow.sources.csv_records import read_csv_records
from fundflow.sources.event_files import decoded_file_name, list_folder


def read_delivered_files(spark: SparkSession, folder: str, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """The rows of fitting files in ``folder`` and the list of files set aside.

    Rows have file_name and ``columns``, all text; an unquoted empty cell is
    NULL.  The list has file_name, missing and repeated (names).  A record with
    more or fewer cells than its file's header fails the read.
    """
    records = read_csv_records(spark, folder).withColumn("file_name", decoded_file_name(F.col("path")))
    headers = records.where("record_no = 1").select("file_name", header_names(F.col("record")).alias("names"))
    expected = F.array(*map(F.lit, columns))
    files = list_folder(spark, folder).select("file_name").join(headers, "file_name", "left")
    names = F.coalesce("names", F.array().cast("array<string>"))
    times = F.transform(expected, lambda c: F.struct(c.alias("name"), F.size(F.filter(names, lambda n: n == c)).alias("n")))
    judged = files.select(
        "file_name",
        F.size(names).alias("width"),
        F.transform(expected, lambda c: F.array_position(names, c).cast("int")).alias("places"),
        F.transform(F.filter(times, lambda t: t["n"] == 0), lambda t: t["name"]).alias("missing"),
        F.transform(F.filter(times, lambda t: t["n"] > 1), lambda t: t["name"]).alias("repeated"),
    )
    # A stored table is seen to be small, one row per file, and sent to the records.
    judged = stored(judged, "judged-files")
    fits = (F.size("missing") == 0) & (F.size("repeated") == 0)

    text = record_text("record")
    lines = records.where((F.col("record_no") > 1) & (text != "")).select("file_name", raw_cells(text).alias("cells"))
    loaded = lines.join(judged.where(fits).select("file_name", "width", "places"), "file_name")
    ragged = F.raise_error(F.concat(F.lit("a record does not fit the header of "), F.col("file_name")))
    cells = F.when(F.size("cells") == F.col("width"), F.col("cells")).otherwise(ragged.cast("array<string>"))
    loaded = loaded.select("file_name", "places", cells.alias("cells"))

    def value(i: int):
        cell = F.element_at("cells", F.col("places")[i])
        return F.when(cell != "", unquoted(cell))

    rows = loaded.select("file_name", *(value(i).alias(c) for i, c in enumerate(columns)))
    return rows, judged.where(~fits).select("file_name", "missing", "repeated")
