"""What the fundraisers of each event have received, kept up to date while donation files arrive.

Every batch adds a part with the lines that are new in it, each under a digest
of all its columns, and their totals.  Lines whose digest an earlier part holds,
however long ago it was written, are left out.  Readers add the parts' totals
up, so totals can be read at any time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundflow.operators.curate import fact_columns
from fundflow.plans import layout
from fundflow.plans.facts import once_per_batch
from fundflow.schemas import DONATION_COLUMNS
from fundflow.session import prepare
from fundflow.streaming.donations import arrived_lines, arriving_files

TOTALS, LINES = "event_totals", "counted_lines"
COLUMNS = (
    "event_id string, currencycode string, donations bigint, amounted bigint, amount_total double, last_created_at timestamp"
)
LINE_COLUMNS = "line_id binary, fund_id string, currencycode string, amount double, created_at timestamp"


def line_id() -> Column:
    """SHA-256 of a raw line: the same for lines that are equal in all columns, NULL being unlike any text."""
    cells = (F.concat(F.octet_length(c).cast("string"), F.lit(":"), F.col(c)) for c in DONATION_COLUMNS)
    return F.unhex(F.sha2(F.concat(*(F.coalesce(cell, F.lit("-")) for cell in cells)), 256))


def _read_parts(spark: SparkSession, root: str, table: str, columns: str) -> DataFrame:
    places = [layout.table_location(root, TOTALS, part, table) for part in layout.committed_parts(spark, root, TOTALS)]
    return spark.read.schema(columns).parquet(*places) if places else spark.createDataFrame([], columns)


def totals_by_event(facts: DataFrame, membership: DataFrame) -> DataFrame:
    """Donations and finite amounts per event and currency; a donation counts in each event of its fundraiser."""
    members = membership.select("event_id", "fund_id").distinct()
    finite = F.when(F.abs("amount") < float("inf"), F.col("amount"))
    return (
        facts.join(members, "fund_id")
        .groupBy("event_id", "currencycode")
        .agg(
            F.count("*").alias("donations"),
            F.count(finite).alias("amounted"),
            F.coalesce(F.sum(finite), F.lit(0.0)).alias("amount_total"),
            F.max("created_at").alias("last_created_at"),
        )
    )


def start_event_totals(
    spark: SparkSession,
    folder: str,
    membership: DataFrame,
    root: str,
    checkpoint: str,
    *,
    processing_time: str | None = None,
    multi_line: bool = True,
) -> StreamingQuery:
    """Start adding the donation files arriving in ``folder`` to the totals under ``root``."""
    prepare(spark)

    def write(files: DataFrame, run_id: str) -> None:
        session, place = files.sparkSession, layout.table_location(root, TOTALS, run_id, LINES)
        lines = arrived_lines(files, multi_line=multi_line).select(line_id().alias("line_id"), *fact_columns())
        seen = _read_parts(session, root, LINES, "line_id binary")
        new = lines.select("line_id", "fund_id", "currencycode", "amount", "created_at").dropDuplicates(["line_id"])
        new.join(seen, "line_id", "left_anti").write.parquet(place)
        totals = totals_by_event(session.read.schema(LINE_COLUMNS).parquet(place), membership)
        totals.write.parquet(layout.table_location(root, TOTALS, run_id, TOTALS))

    add = once_per_batch(root, TOTALS, checkpoint, write)
    writer = arriving_files(spark, folder).writeStream.option("checkpointLocation", checkpoint).foreachBatch(add)
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()


def read_event_totals(spark: SparkSession, root: str) -> DataFrame:
    """The totals so far: one row per event and currency code (NULL being one of its own)."""
    return _read_parts(spark, root, TOTALS, COLUMNS).groupBy("event_id", "currencycode").agg(
        *(F.sum(c).alias(c) for c in ("donations", "amounted", "amount_total")), F.max("last_created_at").alias("last_created_at")
    )
