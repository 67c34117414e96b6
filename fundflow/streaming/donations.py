"""Append donation export files to the curated facts as they arrive.

The stream only finds the files landing in a folder.  Each batch of them is
read like any export, by many tasks however large a file is, with the fixed
13-column all-string schema and the fact cleaning rules, and committed as a
part of the facts beside those of the curated runs, so its rows stay when the
curated tables are merged or built again.  The checkpoint and the commit
markers make every file's rows land exactly once across stops and restarts.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fundflow.operators.curate import fact_donations
from fundflow.plans.facts import STREAMED, once_per_batch, write_part
from fundflow.schemas import DONATION_COLUMNS, RAW_DONATIONS
from fundflow.session import prepare
from fundflow.sources.csv_exports import read_export

# Spark's file source skips files older than maxFileAge (relative to the
# newest file seen) after its first batch; a file that arrives with an old
# modification time must still be read, so the age limit is effectively off.
# The source then remembers every file name it has read: one entry per file.
KEEP_EVERY_FILE = "36500d"
FILES = "path string, modificationTime timestamp, length long, content binary"


def arriving_files(spark: SparkSession, folder: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming ``path`` of the files arriving in ``folder``; their content is not read."""
    limit = {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}
    reader = spark.readStream.format("binaryFile").schema(FILES).options(maxFileAge=KEEP_EVERY_FILE, **limit)
    return reader.load(folder).select("path")


def arrived_lines(files: DataFrame, *, multi_line: bool = True) -> DataFrame:
    """The raw lines of one batch of ``arriving_files``, read by many tasks however large a file is."""
    # A path is read as a pattern, in which these characters are special.
    paths = [re.sub(r"([\\*?\[\]{}])", r"\\\1", f.path) for f in files.collect()]
    spark = files.sparkSession
    return read_export(spark, paths, DONATION_COLUMNS, multi_line=multi_line) if paths else spark.createDataFrame([], RAW_DONATIONS)


def start_donation_append(
    spark: SparkSession,
    folder: str,
    root: str,
    checkpoint: str,
    *,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
    multi_line: bool = True,
) -> StreamingQuery:
    """Start appending to the facts under ``root``; progress is kept at ``checkpoint``.

    All waiting files are read and the stream stops, unless it is given a
    ``processing_time`` to go on with.  Files read here must not be delivered
    to the raw stage as well.
    """
    prepare(spark)

    def write(files: DataFrame, run_id: str) -> None:
        write_part(fact_donations(arrived_lines(files, multi_line=multi_line)), root, STREAMED, run_id)

    files = arriving_files(spark, folder, max_files_per_trigger=max_files_per_trigger)
    append = once_per_batch(root, STREAMED, checkpoint, write)
    writer = files.writeStream.option("checkpointLocation", checkpoint).foreachBatch(append)
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()
