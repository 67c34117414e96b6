"""Stream event id files from a folder into the raw event id table as they arrive.

The folder is read with Spark's file stream source: each new file is picked
up once, whole (an event id file is a short list of ids), split into records
with their numbers, and parsed with the same rules as the batch job.  The
query is stateless and writes with the Parquet file sink, whose commit log
together with the checkpoint makes the output exactly-once: after a stop and
a restart with the same checkpoint no file's ids are lost or repeated.
Files whose names fail the strict rule are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundflow.functions.event_records import RECORD, is_strict_event_file
from fundflow.operators.events import raw_event_fund_ids
from fundflow.session import prepare
from fundflow.sources.event_files import decoded_file_name

# Spark's file source skips files older than maxFileAge (relative to the
# newest file seen) after its first batch; a file that arrives with an old
# modification time must still be read, so the age limit is effectively off.
# The source then remembers every file name it has read: one entry per file.
KEEP_EVERY_FILE = "36500d"


def file_records(files: DataFrame) -> DataFrame:
    """CSV records of whole-file rows (``source_file``, ``text``) with their numbers from 1."""
    records = F.regexp_extract_all("text", F.lit(RECORD), 1)
    return files.select("source_file", F.posexplode(records).alias("_pos", "line")).select(
        "source_file", (F.col("_pos") + 1).alias("line_no"), "line"
    )


def event_id_stream(spark: SparkSession, folder: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming (source_file, fund_id) rows of the strict event files arriving in ``folder``."""
    limit = {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}
    files = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("pathGlobFilter", "all_*fund_ids*")
        .options(**limit)
        .option("maxFileAge", KEEP_EVERY_FILE)
        .load(folder)
        .select(decoded_file_name(F.col("_metadata.file_path")).alias("source_file"), F.col("value").alias("text"))
        .where(is_strict_event_file("source_file"))
    )
    return raw_event_fund_ids(file_records(files))


def start_event_id_ingest(
    spark: SparkSession,
    folder: str,
    output: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the ingest into Parquet at ``output``; progress is kept at ``checkpoint``."""
    prepare(spark)
    writer = (
        event_id_stream(spark, folder, max_files_per_trigger=max_files_per_trigger)
        .writeStream.format("parquet")
        .option("compression", "zstd")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(
        availableNow=available_now
    )
    return writer.start(output)
