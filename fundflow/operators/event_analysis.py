"""Analyses that relate events, fundraisers and donations.

Donations are always aggregated per fund_id (or per fund_id and period)
before they meet the membership table, so the join works on one small row per
fundraiser instead of every donation, and a fundraiser in several events
multiplies only that small row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundflow.functions.event_records import listed_files


def row_count():
    """Row count aggregate."""
    return F.count(F.lit(1))


def _known_ids(dim: DataFrame) -> DataFrame:
    return dim.select("fund_id").where(F.col("fund_id").isNotNull()).distinct()


def repeated_event_ids_in_files(raw_ids: DataFrame) -> DataFrame:
    """(source_file, fund_id) pairs extracted more than once, with their number of rows."""
    return (
        raw_ids.groupBy("source_file", "fund_id")
        .agg(row_count().alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def event_members_without_fundraiser(membership: DataFrame, dim: DataFrame) -> DataFrame:
    """Memberships whose fund_id is not a dimension fund_id (text compare)."""
    return membership.join(_known_ids(dim), "fund_id", "left_anti").select(
        "event_id", "fund_id", "source_files"
    )


def fundraisers_without_event(dim: DataFrame, membership: DataFrame) -> DataFrame:
    """Dimension rows, how many are event members, and how many are not."""
    members = membership.select("fund_id").distinct().withColumn("_member", F.lit(True))
    flagged = dim.select("fund_id").join(members, "fund_id", "left")
    return flagged.agg(
        row_count().alias("fundraisers"),
        F.count_if(F.col("_member").isNotNull()).alias("in_events"),
    ).select(
        "fundraisers", "in_events", (F.col("fundraisers") - F.col("in_events")).alias("not_in_events")
    )


def funds_in_multiple_events(membership: DataFrame) -> DataFrame:
    """Fundraisers in two or more events, with the sorted ';'-joined event ids.

    The collected list per fundraiser holds at most one entry per event.
    """
    return (
        membership.groupBy("fund_id")
        .agg(F.count_distinct("event_id").alias("events"), F.collect_set("event_id").alias("_ids"))
        .where(F.col("events") >= 2)
        .select("fund_id", "events", F.array_join(F.array_sort("_ids"), ";").alias("event_ids"))
    )


def event_overlap_pairs(membership: DataFrame) -> DataFrame:
    """Pairs of events sharing fundraisers: shared fund count and each event's membership count.

    Fundraisers are first reduced to their distinct sorted event sets with a
    weight (how many fundraisers have exactly that set), so the work grows
    with the number of distinct event combinations, not with the number of
    fundraisers.  Each set is then exploded into one row per member event and
    redistributed before that row emits its pairs with the later events of
    the set, so even a very large set is expanded across many tasks.
    """
    sets = (
        membership.groupBy("fund_id")
        .agg(F.array_sort(F.collect_set("event_id")).alias("_events"))
        .where(F.size("_events") >= 2)
        .groupBy("_events")
        .agg(row_count().alias("_weight"))
    )
    firsts = (
        sets.select("_events", "_weight", F.posexplode("_events").alias("_pos", "event_a"))
        .where(F.col("_pos") < F.size("_events") - 1)
        .repartition("event_a", "_pos")
    )
    pairs = firsts.select(
        "event_a",
        "_weight",
        F.explode(F.slice("_events", F.col("_pos") + 2, F.size("_events"))).alias("event_b"),
    )
    shared = pairs.groupBy("event_a", "event_b").agg(F.sum("_weight").cast("bigint").alias("shared"))
    sizes = membership.groupBy("event_id").agg(row_count().alias("_n"))
    return (
        shared.join(sizes.withColumnRenamed("event_id", "event_a").withColumnRenamed("_n", "funds_a"), "event_a")
        .join(sizes.withColumnRenamed("event_id", "event_b").withColumnRenamed("_n", "funds_b"), "event_b")
        .select("event_a", "event_b", "shared", "funds_a", "funds_b")
    )


def event_summary(membership: DataFrame, dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Per event: files, member fundraisers, members with a record, members in several files, donations."""
    known = _known_ids(dim).withColumn("_known", F.lit(True))
    per_fund_donations = (
        fact.where(F.col("fund_id").isNotNull()).groupBy("fund_id").agg(row_count().alias("_donations"))
    )
    members = (
        membership.select("event_id", "fund_id", listed_files(F.col("source_files")).alias("_files"))
        .join(known, "fund_id", "left")
        .join(per_fund_donations, "fund_id", "left")
    )
    per_event = members.groupBy("event_id").agg(
        row_count().alias("funds"),
        F.count_if(F.col("_known").isNotNull()).alias("funds_with_record"),
        F.count_if(F.size("_files") > 1).alias("multi_file_funds"),
        F.coalesce(F.sum("_donations"), F.lit(0)).cast("bigint").alias("donations"),
    )
    files = (
        membership.select("event_id", F.explode(listed_files(F.col("source_files"))).alias("_file"))
        .distinct()
        .groupBy("event_id")
        .agg(row_count().alias("files"))
    )
    return per_event.join(files, "event_id").select(
        "event_id", "files", "funds", "funds_with_record", "multi_file_funds", "donations"
    )


def event_monthly_donations(membership: DataFrame, fact: DataFrame) -> DataFrame:
    """Donations per event and UTC month (first day of donation_date's month)."""
    per_fund_month = (
        fact.where(F.col("fund_id").isNotNull() & F.col("donation_date").isNotNull())
        .groupBy("fund_id", F.trunc("donation_date", "month").alias("month"))
        .agg(row_count().alias("_n"))
    )
    return (
        membership.select("event_id", "fund_id")
        .join(per_fund_month, "fund_id")
        .groupBy("event_id", "month")
        .agg(F.sum("_n").cast("bigint").alias("donations"))
    )
