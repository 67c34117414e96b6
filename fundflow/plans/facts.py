"""The donation facts as parts that deliveries and streams add, each with a summary.

A part is never rewritten.  Beside its rows lies one summary row per
fundraiser id, so that counts over all facts need no scan of the facts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.operators.quality import fund_summary
from fundflow.plans import layout
from fundflow.schemas import FACT_DONATIONS

FACTS, SUMMARY = "fact_donations", "fact_summary"
SUMMARY_COLUMNS = "fund_id string, rows bigint, missing_amount bigint, missing_created_at bigint"
#: Facts that streams have appended; they belong to every curated run.
STREAMED = "streamed_donations"


def write_part(facts: DataFrame, root: str, stage: str, run_id: str) -> str:
    """Write a part and its summary; returns where its rows are."""
    spark, place = facts.sparkSession, layout.table_location(root, stage, run_id, FACTS)
    facts.write.option("compression", "zstd").parquet(place)
    fund_summary(spark.read.parquet(place)).write.parquet(layout.table_location(root, stage, run_id, SUMMARY))
    return place


def read_parts(spark: SparkSession, root: str, curated_parts: list[str], table: str = FACTS) -> DataFrame:
    """The facts (or the summary rows) of curated runs and of all that streams have appended."""
    streamed = layout.committed_parts(spark, root, STREAMED)
    places = [("curated", part) for part in curated_parts] + [(STREAMED, part) for part in streamed]
    schema = FACT_DONATIONS if table == FACTS else SUMMARY_COLUMNS
    if not places:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(layout.table_location(root, stage, part, table) for stage, part in places))


def once_per_batch(
    root: str, stage: str, checkpoint: str, write: Callable[[DataFrame, str], object]
) -> Callable[[DataFrame, int], None]:
    """A function for ``foreachBatch`` that commits what ``write(batch, run_id)`` stores, once per batch.

    A stream that stopped between a commit and its own progress record sees
    the batch again; its commit marker, named by the stream's id and the
    batch's number, is there then and nothing is written.
    """

    def commit(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        # Structured Streaming keeps a stream's id in its checkpoint.
        stream = spark.read.json(f"{checkpoint}/metadata").first()["id"]
        marker = f"{stream}-{number}"
        if not layout.is_committed(spark, root, stage, marker):
            run_id = layout.new_run_id()
            write(batch, run_id)
            layout.commit(spark, root, stage, marker, parts=[run_id])

    return commit
