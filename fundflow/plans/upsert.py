"""Merge a later batch into existing curated tables, giving what a full rebuild gives.

Fundraisers: the dimension and text tables are accompanied by a narrow
``line order`` table (fund_id and the order key of the kept export line).  A
batch is reduced to its first line per id, compared with the kept line's key,
and only ids where the batch wins are replaced.  Because keep-first takes the
minimum of a total order, merging batches in any grouping gives the same
tables as one build over all lines.

Memberships: a batch's links are merged by (event_id, fund_id); new pairs are
inserted and the file lists of existing pairs are united, sorted and
deduplicated, so a pair is never duplicated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.functions.event_records import listed_files
from fundflow.operators import curate, events
from fundflow.schemas import FUNDRAISER_COLUMNS, all_strings
from fundflow.session import stored

DIM_NAMES = ["date_created", "n_donors", "progress", "goal", "tag", "organizer_city", "city", "state"]
TEXT_NAMES = ["title", "description", "length", "url", "organizer_name"]


@dataclass(frozen=True)
class FundraiserTables:
    """Dimension, text table and the order key of each kept line, all keyed by fund_id."""

    dim: DataFrame
    text: DataFrame
    line_order: DataFrame


def build_fundraiser_tables(raw_fundraisers: DataFrame) -> FundraiserTables:
    """Dimension, text and line-order tables of a set of export lines, from one keep-first pass."""
    kept = curate.keep_first(raw_fundraisers, curate.dim_columns() + curate.text_columns())
    return _split(stored(kept, "kept-fundraisers"))


def empty_fundraiser_tables(spark: SparkSession) -> FundraiserTables:
    """Tables without rows, for their schemas."""
    none = spark.createDataFrame([], all_strings(FUNDRAISER_COLUMNS))
    return _split(curate.keep_first(none, curate.dim_columns() + curate.text_columns()))


def _split(kept: DataFrame) -> FundraiserTables:
    return FundraiserTables(
        dim=kept.select("fund_id", *DIM_NAMES),
        text=kept.select("fund_id", *TEXT_NAMES),
        line_order=kept.select("fund_id", curate.ORDER),
    )


def winning_lines(line_order: DataFrame, batch_lines: DataFrame) -> DataFrame:
    """The lines of a later batch that belong in the tables: first of a new id, or before the line now kept."""
    candidates = curate.keep_first(batch_lines, curate.dim_columns() + curate.text_columns())
    old = line_order.withColumnRenamed(curate.ORDER, "_old_order")
    winners = (
        candidates.join(old, "fund_id", "left")
        .where(F.col("_old_order").isNull() | (F.col(curate.ORDER) < F.col("_old_order")))
        .drop("_old_order")
    )
    # Read several times from here on.
    return stored(winners, "replaced-fundraisers")


def with_winners(existing: FundraiserTables, winners: DataFrame) -> FundraiserTables:
    """The tables with each winning line in place of the one kept before."""
    won, replaced = _split(winners), winners.select("fund_id")

    def replace(old: DataFrame, new: DataFrame) -> DataFrame:
        return old.join(replaced, "fund_id", "left_anti").unionByName(new)

    return FundraiserTables(
        dim=replace(existing.dim, won.dim),
        text=replace(existing.text, won.text),
        line_order=replace(existing.line_order, won.line_order),
    )


def merge_fundraisers(existing: FundraiserTables, batch_lines: DataFrame) -> FundraiserTables:
    """Merge later export lines: new ids are inserted; an id is replaced only when the batch line sorts first."""
    return with_winners(existing, winning_lines(existing.line_order, batch_lines))


def merge_membership(existing: DataFrame, batch_ids: DataFrame) -> DataFrame:
    """Merge raw ids of later event files into a membership table; rows ordered by event_id, fund_id."""
    new = events.membership_links(batch_ids).select(
        "event_id", "fund_id", F.col("event_name").alias("_new_name"), F.col("source_files").alias("_new_files")
    )
    merged = existing.join(new, ["event_id", "fund_id"], "full")
    files = F.array_join(
        F.array_sort(
            F.array_distinct(
                F.concat(
                    F.coalesce(listed_files(F.col("source_files")), F.array().cast("array<string>")),
                    F.coalesce(listed_files(F.col("_new_files")), F.array().cast("array<string>")),
                )
            )
        ),
        ";",
    )
    return merged.select(
        "event_id",
        F.coalesce("event_name", "_new_name").alias("event_name"),
        "fund_id",
        files.alias("source_files"),
    ).orderBy("event_id", "fund_id")
