"""Analyses over the donations fact table.

All are grouped aggregates with map-side partial aggregation, so a fundraiser
receiving a large share of all donations is pre-aggregated in every task
before the shuffle.  Exact distinct counts are computed by first reducing to
distinct (group, value) pairs, which Spark also combines map-side.
"""

from __future__ import annotations

import hmac

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundflow.functions.clean import local_date, offset_timestamp
from fundflow.operators.curate import fact_columns
from fundflow.session import stored


def row_count():
    """Row count aggregate."""
    return F.count(F.lit(1))


def _not_nan(c: str):
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def has_record(ids: DataFrame, dim: DataFrame, name: str = "has_record") -> DataFrame:
    """``ids`` with a boolean telling whether its fund_id is a dimension fund_id (left semi test by join)."""
    known = dim.select("fund_id").where(F.col("fund_id").isNotNull()).distinct().withColumn("_known", F.lit(True))
    return ids.join(known, "fund_id", "left").withColumn(
        name, F.coalesce(F.col("_known"), F.lit(False))
    ).drop("_known")


def fund_donation_summary(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Per non-null fund_id: rows, distinct donors and currencies, created_at span, and has_record.

    One aggregation: Spark expands the two distinct counts and first
    aggregates over (fund_id, donor) and (fund_id, currency) pairs, combined
    map-side, so a fundraiser with a huge share of donations is reduced
    before any shuffle.
    """
    summary = (
        fact.where(F.col("fund_id").isNotNull())
        .groupBy("fund_id")
        .agg(
            row_count().alias("donations"),
            F.count_distinct("profile_url").alias("donors"),
            F.count_distinct("currencycode").alias("currencies"),
            F.min("created_at").alias("first_created_at"),
            F.max("created_at").alias("last_created_at"),
        )
    )
    return has_record(summary, dim)


def repeat_donors(fact: DataFrame) -> DataFrame:
    """Donor profiles with at least two distinct non-null fund_ids: funds and all their donation rows."""
    donors = fact.where(F.col("profile_url").isNotNull())
    funds = (
        donors.where(F.col("fund_id").isNotNull())
        .select("profile_url", "fund_id").distinct()
        .groupBy("profile_url").agg(row_count().alias("funds"))
        .where(F.col("funds") >= 2)
    )
    rows = donors.groupBy("profile_url").agg(row_count().alias("donations"))
    return funds.join(rows, "profile_url").select("profile_url", "funds", "donations")


def currency_mix_per_fund(fact: DataFrame) -> DataFrame:
    """Fundraisers whose donations carry two or more distinct currency codes, with the sorted codes."""
    pairs = (
        fact.where(F.col("fund_id").isNotNull() & F.col("currencycode").isNotNull())
        .select("fund_id", "currencycode").distinct()
    )
    return (
        pairs.groupBy("fund_id")
        .agg(row_count().alias("currencies"), F.array_sort(F.collect_list("currencycode")).alias("_codes"))
        .where(F.col("currencies") >= 2)
        .select("fund_id", "currencies", F.array_join("_codes", ",").alias("codes"))
    )


def approx_distinct_donors_per_fund(fact: DataFrame, lg_registers: int = 14) -> DataFrame:
    """Distinct donors per fund_id, estimated from one HyperLogLog sketch per fundraiser.

    A sketch has 2^``lg_registers`` registers at most, whatever the number of
    donors, and small sets are kept as they are.  With the default the
    standard error is below 1%.  Sketches are built and merged map-side.
    """
    donors = fact.where(F.col("fund_id").isNotNull() & F.col("profile_url").isNotNull())
    sketch = F.hll_sketch_agg("profile_url", F.lit(lg_registers))
    return donors.groupBy("fund_id").agg(F.hll_sketch_estimate(sketch).cast("double").alias("donors_estimate"))


def fund_currency_totals(fact: DataFrame) -> DataFrame:
    """Per (fund_id, currencycode): rows, rows with a real amount, their sum and maximum; never converted."""
    amounted = _not_nan("amount")
    return (
        fact.where(F.col("fund_id").isNotNull())
        .groupBy("fund_id", "currencycode")
        .agg(
            row_count().alias("donations"),
            F.count_if(amounted).alias("amounted"),
            F.coalesce(F.sum(F.when(amounted, F.col("amount"))), F.lit(0.0)).alias("amount_total"),
            F.max(F.when(amounted, F.col("amount"))).alias("amount_max"),
        )
    )


def donations_per_day(fact: DataFrame) -> DataFrame:
    """Per UTC donation_date: rows, distinct non-null fund_ids, rows with a real amount.

    One aggregation: Spark plans the distinct count in two phases, first over
    (day, fund_id) pairs combined map-side, so no day's rows meet in one task.
    """
    return (
        fact.where(F.col("donation_date").isNotNull())
        .groupBy("donation_date")
        .agg(
            row_count().alias("donations"),
            F.count_distinct("fund_id").alias("funds"),
            F.count_if(_not_nan("amount")).alias("with_amount"),
        )
    )


def donations_per_local_day(raw_donations: DataFrame, tz: str = "UTC") -> DataFrame:
    """Donations per calendar day of created_at in time zone ``tz``."""
    ts = offset_timestamp("created_at")
    return (
        raw_donations.select(local_date(ts, tz).alias("local_date"))
        .where(F.col("local_date").isNotNull())
        .groupBy("local_date")
        .agg(row_count().alias("donations"))
    )


def donations_per_currency(fact: DataFrame) -> DataFrame:
    """Per currency code (NULL its own group): rows, anonymous rows, offline rows."""
    return fact.groupBy("currencycode").agg(
        row_count().alias("donations"),
        F.count_if(F.col("is_anonymous")).alias("anonymous"),
        F.count_if(F.col("is_offline")).alias("offline"),
    )


def top_funds_by_donations(fact: DataFrame, dim: DataFrame, k: int = 10) -> DataFrame:
    """The k fund_ids with the most rows, ranked by count desc then fund_id, with has_record.

    Counts are aggregated first (one row per fund), then a global top-k is
    taken, which Spark runs as a per-partition top-k and a final merge.
    """
    counts = fact.where(F.col("fund_id").isNotNull()).groupBy("fund_id").agg(row_count().alias("donations"))
    top = counts.orderBy(F.col("donations").desc(), F.col("fund_id").asc()).limit(k)
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("donations").desc(), F.col("fund_id").asc())).cast("int"),
    )
    return has_record(ranked, dim).select("rank", "fund_id", "donations", "has_record").orderBy("rank")


def donations_before_fundraiser_created(fact: DataFrame) -> DataFrame:
    """Fundraisers with donations dated before the fundraiser's creation date: count and first such date."""
    early = fact.where(
        F.col("fund_id").isNotNull()
        & F.col("donation_date").isNotNull()
        & F.col("fundraiser_date_created").isNotNull()
        & (F.col("donation_date") < F.col("fundraiser_date_created"))
    )
    return early.groupBy("fund_id").agg(
        row_count().alias("early"), F.min("donation_date").alias("first_date")
    )


def donations_enriched(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Every fact row with tag, state, city and goal of its fundraiser (NULL when it has none)."""
    attrs = dim.select("fund_id", "tag", "state", "city", "goal")
    return fact.select("donation_id", "fund_id", "amount", "currencycode", "donation_date").join(
        attrs, "fund_id", "left"
    ).select("donation_id", "fund_id", "amount", "currencycode", "donation_date", "tag", "state", "city", "goal")


def anonymous_donations_with_names(fact: DataFrame) -> DataFrame:
    """Anonymous rows, and those that still carry a donor name (other than 'Anonymous') or a profile link."""
    anon = F.col("is_anonymous") == F.lit(True)
    named = F.col("name").isNotNull() & (F.col("name") != F.lit("Anonymous"))
    return fact.agg(
        F.count_if(anon).alias("anonymous"),
        F.count_if(anon & named).alias("with_name"),
        F.count_if(anon & F.col("profile_url").isNotNull()).alias("with_profile"),
    )


def orphan_funds(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Donated-to fund_ids without a fundraiser record, with row count and created_at span."""
    known = dim.select("fund_id").where(F.col("fund_id").isNotNull())
    return (
        fact.where(F.col("fund_id").isNotNull())
        .groupBy("fund_id")
        .agg(
            row_count().alias("donations"),
            F.min("created_at").alias("first_created_at"),
            F.max("created_at").alias("last_created_at"),
        )
        .join(known, "fund_id", "left_anti")
    )


def repeated_donation_ids(fact: DataFrame) -> DataFrame:
    """donation_ids on several fact rows: rows, and distinct whole rows (NULL = NULL, NaN = NaN).

    Repeated ids are found from the ids alone; only their rows are compared.
    """
    ided = fact.where(F.col("donation_id").isNotNull())
    rows = ided.groupBy("donation_id").agg(row_count().alias("rows")).where(F.col("rows") > 1)
    candidates = ided.join(rows.select("donation_id"), "donation_id", "left_semi")
    distinct_rows = candidates.distinct().groupBy("donation_id").agg(row_count().alias("distinct_rows"))
    return rows.join(distinct_rows, "donation_id").select("donation_id", "rows", "distinct_rows")


def late_donation_lines(raw_donations: DataFrame, max_lag_seconds: int = 86_400) -> DataFrame:
    """Export lines whose time is more than ``max_lag_seconds`` before the latest earlier line's time.

    "Earlier" means a smaller ``__index_0``, read as a number of any length;
    lines sharing an index do not precede each other.  A running maximum over
    one global order is computed without sending the table through one task:

    1. a line's bucket is its index without leading zeros and the last six
       digits, so a bucket spans a million numbers wherever it lies;
    2. a window partitioned by bucket, ordered by the last six digits, with a
       range frame ending one below the current line's, gives the latest time
       of strictly smaller indexes inside the bucket;
    3. a window over the one-row-per-bucket maxima carries the latest time
       of all earlier buckets, shorter ones first, then by their digits;
    4. each line takes the greater of the two and is kept when late.
    """
    index = F.regexp_replace("__index_0", r"\A0+(?=[0-9])", "")
    lines = raw_donations.where(F.col("__index_0").rlike(r"\A[0-9]+\z")).select(
        "__index_0",
        "donation_id",
        offset_timestamp("created_at").alias("created_at"),
        F.regexp_replace(index, r"[0-9]{1,6}\z", "").alias("_bucket"),
        F.regexp_extract(index, r"([0-9]{1,6})\z", 1).cast("int").alias("_within"),
    )
    # Lines without a time neither count towards a maximum nor can be late.
    lines = lines.withColumn("_secs", F.unix_seconds("created_at")).where(F.col("_secs").isNotNull())
    earlier_in_bucket = Window.partitionBy("_bucket").orderBy("_within").rangeBetween(Window.unboundedPreceding, -1)
    within = lines.withColumn("_before_in_bucket", F.max("_secs").over(earlier_in_bucket))
    earlier_buckets = Window.orderBy(F.length("_bucket"), "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    maxima = lines.groupBy("_bucket").agg(F.max("_secs").alias("_bucket_max"))
    carried = maxima.select("_bucket", F.max("_bucket_max").over(earlier_buckets).alias("_before_bucket"))
    lag = F.greatest("_before_in_bucket", "_before_bucket") - F.col("_secs")
    return (
        within.join(carried, "_bucket")
        .where(lag > F.lit(max_lag_seconds))
        .select("__index_0", "donation_id", "created_at", lag.cast("bigint").alias("lag_seconds"))
    )


def fundraiser_reconciliation(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Compare each fundraiser's exported totals with what its donation lines show.

    One row per dimension fund_id: the exported ``n_donors`` against
    ``donors_seen`` (distinct non-null profile_url among its donations), and
    the exported ``progress`` against ``donated`` (the sum of real amounts).
    Amounts are never converted, so ``donated`` is given only when all of the
    fundraiser's coded donations share one currency (``currency``); with
    several currencies both are NULL.  ``progress_gap`` is progress minus
    donated.  Donation lines are aggregated per fundraiser before the join.
    """
    real = F.col("amount").isNotNull() & ~F.isnan("amount")
    funded = fact.where(F.col("fund_id").isNotNull())
    per_fund = funded.groupBy("fund_id").agg(
        row_count().alias("donations"),
        F.count_distinct("profile_url").alias("donors_seen"),
        F.count_distinct("currencycode").alias("_currencies"),
        F.min("currencycode").alias("_currency"),
        F.sum(F.when(real, F.col("amount"))).alias("_donated"),
    )
    single = F.col("_currencies") == 1
    joined = dim.select("fund_id", "n_donors", "progress").join(per_fund, "fund_id", "left")
    donated = F.when(single, F.coalesce(F.col("_donated"), F.lit(0.0)))
    return joined.select(
        "fund_id",
        "n_donors",
        F.coalesce("donors_seen", F.lit(0)).cast("bigint").alias("donors_seen"),
        F.coalesce("donations", F.lit(0)).cast("bigint").alias("donations"),
        "progress",
        F.when(single, F.col("_currency")).alias("currency"),
        donated.alias("donated"),
        (F.col("progress") - donated).alias("progress_gap"),
    )


def goal_milestones(raw_donations: DataFrame, dim: DataFrame, percents: tuple[int, ...] = (25, 50, 75, 100)) -> DataFrame:
    """When each fundraiser's donations in one currency first reached a share of its goal.

    Repeated export lines count once, and rows without a fund_id, time or
    finite amount do not count.  Totals are carried from day to day and then
    followed within each day, so a fundraiser with very many donations is
    spread over its days.
    """
    lines = raw_donations.select("__index_0", *fact_columns()).select(
        "__index_0", "fund_id", "currencycode", "created_at", "amount"
    )
    day = F.to_date("created_at").alias("day")
    instants = (
        lines.where(F.col("fund_id").isNotNull() & F.col("created_at").isNotNull() & (F.abs("amount") < float("inf")))
        .distinct()
        .groupBy("fund_id", "currencycode", day, "created_at")
        .agg(F.sum("amount").alias("amount"), row_count().alias("donations"))
    )
    instants = stored(instants, "donation-instants")
    goals = dim.where((F.col("goal") > 0) & (F.col("goal") < float("inf"))).select("fund_id", "goal")
    earlier = Window.partitionBy("fund_id", "currencycode").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (
        instants.groupBy("fund_id", "currencycode", "day")
        .agg(F.sum("amount").alias("amount"), F.sum("donations").alias("donations"))
        .withColumn("amount_before", F.coalesce(F.sum("amount").over(earlier), F.lit(0.0)))
        .withColumn("donations_before", F.coalesce(F.sum("donations").over(earlier), F.lit(0)))
        .join(goals, "fund_id")
        .select("fund_id", F.col("currencycode").alias("code"), "day", "amount_before", "donations_before", "goal")
    )
    so_far = Window.partitionBy("fund_id", "currencycode", "day").orderBy("created_at")
    followed = instants.withColumn("amount", F.sum("amount").over(so_far)).withColumn(
        "donations", F.sum("donations").over(so_far)
    )
    totals = followed.join(days.withColumnsRenamed({"fund_id": "fund", "day": "on"}), (
        (F.col("fund_id") == F.col("fund")) & (F.col("day") == F.col("on")) & F.col("currencycode").eqNullSafe(F.col("code"))
    ))
    total = F.round(F.col("amount_before") + F.col("amount"), 2)
    reached = F.filter(F.array(*map(F.lit, percents)), lambda percent: total >= F.col("goal") * percent / 100)
    moment = F.struct("created_at", (F.col("donations_before") + F.col("donations")).alias("donations"))
    return (
        totals.select("fund_id", "currencycode", F.explode(reached).alias("milestone"), moment.alias("moment"))
        .groupBy("fund_id", "currencycode", "milestone")
        .agg(F.min("moment").alias("first"))
        .select("fund_id", "currencycode", "milestone", F.col("first.created_at").alias("reached_at"), "first.donations")
    )


def donor_retention_cohorts(fact: DataFrame) -> DataFrame:
    """Donors by the month of their first gift, and how many of them gave in each month from then on."""
    month = F.trunc("donation_date", "month").alias("month")
    months = fact.where("profile_url IS NOT NULL AND donation_date IS NOT NULL").select("profile_url", month).distinct()
    # A donor has at most one row a month here, so no donor's rows grow with the donations.
    cohort = F.min("month").over(Window.partitionBy("profile_url")).alias("cohort_month")
    later = F.months_between("month", "cohort_month").cast("int").alias("months_later")
    counts = months.select("month", cohort).groupBy("cohort_month", later).agg(row_count().alias("donors"))
    first = F.when(F.col("months_later") == 0, F.col("donors"))
    return counts.withColumn("cohort_donors", F.max(first).over(Window.partitionBy("cohort_month")))


def shareable_donations(fact: DataFrame, secret: bytes) -> DataFrame:
    """Donation facts without anything that names a donor; ``donor_key`` links one donor's gifts.

    The key is a keyed hash (HMAC-SHA-256) of the profile link, NULL for
    anonymous gifts and those without a link.  The secret travels inside the
    function, not as a value in the query, so no plan or event log shows it.
    """
    if not secret:
        raise ValueError("a secret is needed to make donor keys")

    @F.pandas_udf("string")
    def donor_key(links: pd.Series) -> pd.Series:
        return links.map(lambda link: hmac.digest(secret, link.encode(), "sha256").hex(), na_action="ignore")

    named = F.when(~F.coalesce("is_anonymous", F.lit(False)), F.col("profile_url"))
    shared = ["fund_id", "amount", "currencycode", "donation_date", "is_offline", "is_anonymous", "verified"]
    return fact.select(donor_key(named).alias("donor_key"), *shared)
