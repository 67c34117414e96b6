"""What differs between two versions of the curated tables, for review before one replaces the other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.plans import layout, stages
from fundflow.plans.facts import FACTS, SUMMARY, read_parts
from fundflow.schemas import FACT_DONATIONS


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each distinct row that the two tables do not hold equally often, with ``change`` and ``times``.

    ``change`` is 'removed' or 'added'.  NULLs are equal, and so are NaNs.
    """
    both = before.withColumn("_held", F.lit(1)).unionByName(after.withColumn("_held", F.lit(-1)))
    surplus = both.groupBy(*before.columns).agg(F.sum("_held").alias("_held")).where("_held != 0")
    change = F.when(F.col("_held") > 0, "removed").otherwise("added")
    return surplus.withColumn("change", change).withColumn("times", F.abs("_held")).drop("_held")


def _rows_per_fund(df: DataFrame) -> DataFrame:
    return df.groupBy("fund_id").agg(F.count("*").alias("rows"))


def _per_fund(name: str, before: DataFrame, after: DataFrame, changes: DataFrame) -> DataFrame:
    """Rows in each version, and removed and added rows, of every fund_id whose rows differ.

    ``before`` and ``after`` have fund_id and rows.
    """
    none, times = F.lit(0).cast("long"), F.col("times")
    counts = (
        before.select("fund_id", F.col("rows").alias("rows_before"), none.alias("rows_after"), none.alias("removed"), none.alias("added"))
        .union(after.select("fund_id", none, "rows", none, none))
        .union(changes.select("fund_id", none, none, F.when(F.col("change") == "removed", times), F.when(F.col("change") == "added", times)))
    )
    measures = ["rows_before", "rows_after", "removed", "added"]
    summed = counts.groupBy("fund_id").agg(*(F.coalesce(F.sum(m), none).alias(m) for m in measures))
    return summed.where("removed > 0 OR added > 0").select(F.lit(name).alias("table_name"), "fund_id", *measures)


def compare_versions(spark: SparkSession, root: str, before_run: str, after_run: str, folder: str) -> DataFrame:
    """Every table and fund_id (NULL being one of its own) whose rows differ between two curated runs.

    Removed and added rows go to ``folder``/<table>/change=removed and
    change=added, each distinct row once with ``times``.  Neither run is
    changed.  Parts that both runs are made of are not compared: a merge shares
    most of its rows with the run before it.
    """
    runs = [layout.committed_run(spark, root, stages.CURATED, run) for run in (before_run, after_run)]
    facts = []
    for run, other in (runs, reversed(runs)):
        own = [layout.table_location(root, stages.CURATED, part, FACTS) for part in run.parts if part not in other.parts]
        facts.append(spark.read.schema(FACT_DONATIONS).parquet(*own) if own else spark.createDataFrame([], FACT_DONATIONS))
    summaries = [
        read_parts(spark, root, run.parts, SUMMARY).groupBy("fund_id").agg(F.sum("rows").alias("rows")) for run in runs
    ]
    fund_parts = [run.fund_parts for run in runs]
    # With as many parts, each fundraiser is in the same part of both.
    alike = len(fund_parts[0]) == len(fund_parts[1])
    changed = [i for i, (a, b) in enumerate(zip(*fund_parts, strict=True)) if a != b] if alike else None
    funds = [stages.read_fundraisers(spark, root, parts, only=changed) for parts in fund_parts]
    places = [layout.table_location(root, stages.CURATED, run.run_id, "event_membership") for run in runs]
    pairs = {
        "dim_fundraisers": [f.dim for f in funds],
        "fundraiser_text": [f.text for f in funds],
        "event_membership": [spark.read.parquet(place) for place in places],
    }
    compared = {FACTS: (facts, summaries)} | {name: (pair, [_rows_per_fund(df) for df in pair]) for name, pair in pairs.items()}
    found = []
    for name, (tables, counts) in compared.items():
        changes = changed_rows(*tables)
        stages.write_parquet(changes, f"{folder}/{name}", partition_by=["change"])
        written = spark.read.schema(changes.schema).parquet(f"{folder}/{name}")
        found.append(_per_fund(name, *counts, written))
    return reduce(DataFrame.union, found)
