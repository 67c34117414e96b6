"""Analyses over the fundraiser export and the curated fundraiser tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundflow.functions.clean import clean_fund_id
from fundflow.schemas import FUNDRAISER_COLUMNS


def row_count():
    """Row count aggregate."""
    return F.count(F.lit(1))


def raw_fundraiser_versions(raw_fundraisers: DataFrame) -> DataFrame:
    """Cleaned ids on several export lines: lines, distinct whole lines, distinct raw id spellings.

    Ids on several lines are found first, and only their lines are compared.
    """
    keyed = raw_fundraisers.select(
        clean_fund_id("fund_id").alias("_id"), *[F.col(c) for c in FUNDRAISER_COLUMNS]
    ).where(F.col("_id").isNotNull())
    lines = keyed.groupBy("_id").agg(row_count().alias("lines")).where(F.col("lines") > 1)
    keyed = keyed.join(lines.select("_id"), "_id", "left_semi")
    distinct_lines = keyed.distinct().groupBy("_id").agg(row_count().alias("distinct_lines"))
    spellings = (
        keyed.select("_id", "fund_id").distinct().groupBy("_id").agg(row_count().alias("spellings"))
    )
    return (
        lines.join(distinct_lines, "_id")
        .join(spellings, "_id")
        .select(F.col("_id").alias("fund_id"), "lines", "distinct_lines", "spellings")
    )


def fundraiser_length_mismatch(text: DataFrame) -> DataFrame:
    """Fundraisers whose exported length differs from the code points of the kept description."""
    chars = F.char_length("description").cast("bigint")
    return text.where(
        F.col("length").isNotNull() & F.col("description").isNotNull() & (F.col("length") != chars)
    ).select("fund_id", "length", chars.alias("chars"))


def fundraisers_by_tag_state(dim: DataFrame) -> DataFrame:
    """Dimension rows per (tag, state), NULL forming its own group, with rows that have a real goal."""
    return dim.groupBy("tag", "state").agg(
        row_count().alias("fundraisers"),
        F.count_if(F.col("goal").isNotNull() & ~F.isnan("goal")).alias("with_goal"),
    )


def fund_id_spellings(raw_donations: DataFrame, raw_fundraisers: DataFrame) -> DataFrame:
    """Cleaned ids written in two or more raw ways across both exports, with rows in each export."""
    ids = raw_donations.select(
        F.col("fund_id").alias("_raw"), F.lit(1).alias("_d"), F.lit(0).alias("_f")
    ).unionByName(
        raw_fundraisers.select(F.col("fund_id").alias("_raw"), F.lit(0).alias("_d"), F.lit(1).alias("_f"))
    )
    per_spelling = (
        ids.select(clean_fund_id("_raw").alias("fund_id"), "_raw", "_d", "_f")
        .where(F.col("fund_id").isNotNull())
        .groupBy("fund_id", "_raw")
        .agg(F.sum("_d").alias("_d"), F.sum("_f").alias("_f"))
    )
    return (
        per_spelling.groupBy("fund_id")
        .agg(
            row_count().alias("spellings"),
            F.sum("_d").cast("bigint").alias("donation_rows"),
            F.sum("_f").cast("bigint").alias("fundraiser_rows"),
        )
        .where(F.col("spellings") >= 2)
    )
