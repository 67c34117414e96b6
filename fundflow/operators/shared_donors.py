"""Fundraisers whose donors overlap most.

Pairs of fundraisers are counted donor by donor, which takes a number of pairs
that grows with the square of what a donor supports.  Donors of very many
fundraisers are therefore treated apart.  Fundraisers are put into classes by
which of these donors they have.  Seen from any fundraiser, all members of a
class share equally many of them, so the members with the fewest donors
overlap most, and only the first few of each class need to be compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundflow.session import stored

#: Fundraisers that a donor may support and still be counted pair by pair.
PAIRED_FUNDS = 200
#: Pairs that one task compares, on average.
TASK_PAIRS = 250_000


def funds_with_shared_donors(
    fact: DataFrame, top: int = 10, paired_funds: int = PAIRED_FUNDS, task_pairs: int = TASK_PAIRS
) -> DataFrame:
    """For each fundraiser the ``top`` others by overlap: donors of both, divided by donors of either.

    Ties go to the smaller id.  Fundraisers that share no donor are never
    ranked.  ``paired_funds`` and ``task_pairs`` change how the work is done, not the result.
    """
    gifts = fact.where("fund_id IS NOT NULL AND profile_url IS NOT NULL").select("fund_id", F.col("profile_url").alias("donor"))
    gifts = stored(gifts.distinct(), "supporters")
    supported = stored(gifts.groupBy("donor").count(), "supported-by-donor")
    active = stored(supported.where(F.col("count") > paired_funds).select("donor"), "active-donors")

    # A class is named by its smallest fund_id.
    sets = stored(
        gifts.join(active, "donor", "left_semi").groupBy("fund_id").agg(F.array_sort(F.collect_list("donor")).alias("donors_held")),
        "active-donor-sets",
    )
    classes = stored(sets.groupBy("donors_held").agg(F.min("fund_id").alias("class")), "active-donor-classes")
    member_of = sets.join(classes, "donors_held").select("fund_id", "class")
    sizes = gifts.groupBy("fund_id").agg(F.count("*").alias("donors"))
    funds = stored(sizes.join(member_of, "fund_id", "left"), "supported-funds")
    held = classes.select("class", F.explode("donors_held").alias("donor"))
    in_common = held.join(held.withColumnRenamed("class", "other_class"), "donor").groupBy("class", "other_class")
    in_common = stored(in_common.agg(F.count("*").alias("active_shared")), "shared-active-donors")

    # One more than is asked for, as a fundraiser may be among the first of its own class.
    place = F.row_number().over(Window.partitionBy("class").orderBy("donors", "fund_id"))
    first = funds.where("class IS NOT NULL").withColumn("place", place).where(F.col("place") <= top + 1)
    first = first.select(F.col("fund_id").alias("other_fund_id"), F.col("class").alias("other_class"))
    by_class = funds.select("fund_id", "class").join(in_common, "class").join(first, "other_class")
    by_class = by_class.where("fund_id != other_fund_id").select("fund_id", "other_fund_id", F.lit(0).cast("long").alias("n"))

    # Pairs are short, so Spark would put very many into one task; their number tells how many tasks they need.
    paired = supported.where(F.col("count") <= paired_funds).agg(F.sum(F.col("count") * (F.col("count") - 1))).first()[0] or 0
    tasks = 1 + (paired + by_class.count()) // task_pairs
    few = gifts.join(active, "donor", "left_anti").repartition(tasks, "donor")
    pairs = few.join(few.withColumnRenamed("fund_id", "other_fund_id"), "donor").where("fund_id != other_fund_id")
    pairs = pairs.select("fund_id", "other_fund_id", F.lit(1).cast("long").alias("n")).unionByName(by_class)
    pairs = pairs.repartition(tasks, "fund_id").groupBy("fund_id", "other_fund_id").agg(F.sum("n").alias("n"))

    others = funds.toDF("other_fund_id", "other_donors", "other_class")
    shared = F.col("n") + F.coalesce("active_shared", F.lit(0))
    compared = (
        pairs.join(funds, "fund_id")
        .join(others, "other_fund_id")
        .join(in_common, ["class", "other_class"], "left")
        .withColumn("shared_donors", shared)
        .withColumn("overlap", F.col("shared_donors") / (F.col("donors") + F.col("other_donors") - F.col("shared_donors")))
    )
    rank = F.row_number().over(Window.partitionBy("fund_id").orderBy(F.desc("overlap"), "other_fund_id"))
    ranked = compared.withColumn("rank", rank).where(F.col("rank") <= top)
    return ranked.select("fund_id", "rank", "other_fund_id", "shared_donors", "overlap")
