"""Every exported version of a fundraiser, in the order of the export."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundflow.functions.clean import clean_fund_id, parse_whole_number
from fundflow.operators.curate import dim_columns
from fundflow.session import stored

#: Index numbers per stretch.  A fundraiser's lines are put in order stretch by stretch, so that one
#: with a large share of all lines is spread over many tasks.
STRETCH = 1_000_000


def unnumbered_lines(raw_fundraisers: DataFrame) -> DataFrame:
    """Export lines with a fundraiser id but without a whole-number __index_0: their place in the history is unknown."""
    return raw_fundraisers.where(clean_fund_id("fund_id").isNotNull() & parse_whole_number("__index_0").isNull())


def fundraiser_versions(raw_fundraisers: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """One row per version of each fundraiser: neighbouring export lines with equal attributes.

    Lines are ordered by __index_0, equal ones by their attributes.  from_index
    is that of a version's first line, to_index that of the next version's
    (NULL for the latest).  A return to earlier values is a new version.
    """
    at = parse_whole_number("__index_0")
    lines = (
        raw_fundraisers.select(clean_fund_id("fund_id").alias("fund_id"), at.alias("at"), F.struct(*dim_columns()).alias("held"))
        .where("fund_id IS NOT NULL AND at IS NOT NULL")
        .distinct()
        .withColumn("stretch", F.floor(F.col("at") / stretch))
    )
    lines = stored(lines, "fundraiser-lines")
    fund = Window.partitionBy("fund_id").orderBy("stretch")
    inside = Window.partitionBy("fund_id", "stretch").orderBy("at", "held")

    ends = lines.groupBy("fund_id", "stretch").agg(F.max(F.struct("at", "held")).alias("last"))
    carried = ends.select("fund_id", "stretch", F.lag("last.held").over(fund).alias("carried"))
    leads = F.row_number().over(inside) == 1
    before = F.when(leads, F.col("carried")).otherwise(F.lag("held").over(inside))
    changes = lines.join(carried, ["fund_id", "stretch"]).withColumn("before", before)
    changes = stored(changes.where(~F.col("held").eqNullSafe(F.col("before"))).drop("carried", "before"), "fundraiser-changes")

    counts = changes.groupBy("fund_id", "stretch").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    offsets = counts.select(
        "fund_id",
        "stretch",
        (F.sum("n").over(fund) - F.col("n")).alias("earlier"),
        F.lead("first").over(fund).alias("following"),
    )
    return changes.join(offsets, ["fund_id", "stretch"]).select(
        "fund_id",
        (F.col("earlier") + F.row_number().over(inside)).cast("int").alias("version"),
        F.col("at").alias("from_index"),
        F.coalesce(F.lead("at").over(inside), "following").alias("to_index"),
        "held.*",
    )
