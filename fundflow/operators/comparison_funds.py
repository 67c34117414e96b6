"""A comparison group for events: the most similar fundraiser outside the event for each one inside."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundflow.functions.clean import clean_fund_id, parse_whole_number
from fundflow.session import stored

KIND = ["tag", "state"]
DAY = [*KIND, "date_created"]


def ambiguous_funds(raw_fundraisers: DataFrame) -> DataFrame:
    """Ids for which different export lines tie for first, so that their attributes are a matter of chance."""
    index = parse_whole_number("__index_0")
    cells = [F.col(c) for c in raw_fundraisers.columns]
    line = F.xxhash64(*cells, *(c.isNull() for c in cells))
    lines = raw_fundraisers.select(
        clean_fund_id("fund_id").alias("fund_id"), index.isNull().alias("unnumbered"), index.alias("index"), line.alias("line")
    ).where("fund_id IS NOT NULL")
    # The smallest and the greatest line hash among the lines that come first.
    low = F.min(F.struct("unnumbered", "index", "line"))["line"]
    high = F.min(F.struct("unnumbered", "index", F.bitwise_not("line").alias("line")))["line"]
    return lines.groupBy("fund_id").agg(low.alias("low"), F.bitwise_not(high).alias("high")).where("low != high").select("fund_id")


def comparison_funds(membership: DataFrame, funds: DataFrame) -> DataFrame:
    """For each member of an event, the fundraiser outside it with the same tag and state that began nearest in time.

    ``funds`` has fund_id, tag, state and date_created, without repeated ids;
    rows that lack any of these take no part.  Among equally near fundraisers
    the smallest id is taken.  Both result columns are NULL where no fundraiser
    qualifies.

    No event is compared with all fundraisers of a kind: most days have one
    outside the event, and days whose fundraisers all belong to it are passed
    over in one step.  A task puts in order the days of one kind, or the
    fundraisers of one kind and day.
    """
    usable = funds.select("fund_id", *DAY).dropna()
    place = F.row_number().over(Window.partitionBy(*DAY).orderBy("fund_id"))
    usable = stored(usable.withColumn("place", place), "comparable-funds")
    days = usable.groupBy(*DAY).agg(F.count("*").alias("funds"))
    days = stored(days.withColumn("day_no", F.row_number().over(Window.partitionBy(*KIND).orderBy("date_created"))), "comparable-days")
    members = stored(membership.select("event_id", "fund_id").distinct().join(usable, "fund_id"), "comparable-members")

    # The first place of a day that no member takes: members take the places before it without a gap.
    nth = F.row_number().over(Window.partitionBy("event_id", *DAY).orderBy("place"))
    taken = members.withColumn("nth", nth).groupBy("event_id", *DAY).agg((F.count_if(F.col("place") == F.col("nth")) + 1).alias("free"))
    taken = stored(taken.join(days, DAY).withColumn("full", F.col("free") > F.col("funds")), "event-days")

    row = F.row_number().over(Window.partitionBy("event_id", *KIND).orderBy("day_no"))
    full = taken.where("full").withColumn("stretch", F.col("day_no") - row)
    stretch = Window.partitionBy("event_id", *KIND, "stretch")
    edges = full.select("event_id", *DAY, (F.min("day_no").over(stretch) - 1).alias("low"), (F.max("day_no").over(stretch) + 1).alias("high"))
    beside = edges.select("event_id", *DAY, F.explode(F.array("low", "high")).alias("day_no"))
    wanted = taken.where("NOT full").select("event_id", *DAY, "day_no").unionByName(beside)

    near = days.select(*KIND, "day_no", F.col("date_created").alias("near_day"))
    free = taken.select("event_id", *KIND, "day_no", "free")
    outside = usable.select(*KIND, F.col("date_created").alias("near_day"), F.col("place").alias("free"), F.col("fund_id").alias("other"))
    found = (
        wanted.join(near, [*KIND, "day_no"])
        .join(free, ["event_id", *KIND, "day_no"], "left")
        .withColumn("free", F.coalesce("free", F.lit(1)).cast("int"))
        .join(outside, [*KIND, "near_day", "free"])
        .withColumn("apart", F.abs(F.datediff("near_day", "date_created")))
        .groupBy("event_id", *DAY)
        .agg(F.min(F.struct("apart", "other")).alias("best"))
    )
    return members.join(found, ["event_id", *DAY], "left").select(
        "event_id", "fund_id", F.col("best.other").alias("comparison_fund_id"), F.col("best.apart").alias("days_apart")
    )
