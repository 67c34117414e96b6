"""Properties that must hold whatever the data: row preservation, key parity,
independence from partitioning and session time zone, and brute-force checks
for the queries that have no reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fundflow.operators import curate, donations
from fundflow.operators import reference_sql as ref
from fundflow.plans import table_queries as tq
from tests.conftest import assert_same_rows, duckdb_rows, table_folder

SETS = ["sf0.001", "odd"]


@pytest.mark.parametrize("table_set", SETS)
def test_fact_keeps_every_raw_row(spark, table_set):
    d = table_folder(table_set)
    assert tq.fact_donations(spark, d).count() == spark.read.parquet(f"{d}/donations.parquet").count()


@pytest.mark.parametrize("table_set", SETS)
def test_dim_and_text_keep_the_same_line(spark, table_set):
    """Also on tied ids: both tables must take their values from one export line."""
    d = table_folder(table_set)
    raw = spark.read.parquet(f"{d}/fundraisers.parquet")
    both = curate.keep_first(raw, [F.col("N_donors").alias("n"), F.col("title").alias("t")])
    dim = curate.keep_first(raw, [F.col("N_donors").alias("n")])
    text = curate.keep_first(raw, [F.col("title").alias("t")])
    joined = dim.join(text, ["fund_id", curate.ORDER]).select("fund_id", "n", "t")
    assert_same_rows(joined.collect(), both.select("fund_id", "n", "t").collect(), table_set)


@pytest.mark.parametrize("partitions", ["1", "3", "17"])
def test_results_do_not_depend_on_partitioning(spark, partitions):
    d = table_folder("odd")
    baseline = {n: getattr(tq, n)(spark, d).collect() for n in ("dim_fundraisers", "validation_report", "late_donation_lines")}
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        for name, rows in baseline.items():
            assert_same_rows(getattr(tq, name)(spark, d).collect(), rows, f"{name} at {partitions}")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def test_approx_distinct_donors_within_five_percent(spark):
    for table_set in ("sf0.1", "odd"):
        d = table_folder(table_set)
        fact = tq.fact_donations(spark, d)
        exact = {
            r.fund_id: r.n
            for r in fact.where(F.col("fund_id").isNotNull() & F.col("profile_url").isNotNull())
            .groupBy("fund_id").agg(F.count_distinct("profile_url").alias("n")).collect()
        }
        est = {r.fund_id: r.donors_estimate for r in donations.approx_distinct_donors_per_fund(fact).collect()}
        assert set(est) == set(exact)
        worst = max(abs(est[k] - exact[k]) / exact[k] for k in exact)
        assert worst <= 0.05, worst


LATE_LINES_BRUTE_FORCE = """
WITH typed AS (
  SELECT row_number() OVER () AS rid, __index_0, donation_id,
         CAST(__index_0 AS DECIMAL(38,0)) AS idx, """ + ref._ts("created_at") + """ AS ts
  FROM donations WHERE regexp_full_match(__index_0, '[0-9]+')
)
SELECT a.__index_0, a.donation_id, a.ts AS created_at,
       CAST(epoch(max(b.ts)) - epoch(a.ts) AS BIGINT) AS lag_seconds
FROM typed a JOIN typed b ON b.idx < a.idx AND b.ts IS NOT NULL
WHERE a.ts IS NOT NULL
GROUP BY a.rid, a.__index_0, a.donation_id, a.ts
HAVING epoch(max(b.ts)) - epoch(a.ts) > 86400
"""


@pytest.mark.parametrize("table_set", SETS)
def test_late_lines_match_brute_force(spark, table_set):
    """Every pair of lines compared directly, on the small table sets only."""
    d = table_folder(table_set)
    expected = duckdb_rows(d, LATE_LINES_BRUTE_FORCE)
    actual = tq.late_donation_lines(spark, d).collect()
    assert_same_rows(actual, expected, table_set)


def test_fact_does_not_depend_on_session_time_zone(spark):
    """Instants (as epoch seconds) and dates of the fact table are the same in any session zone."""
    raw = spark.read.parquet(f"{table_folder('odd')}/donations.parquet")
    previous = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "America/Chicago", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            fact = curate.fact_donations(raw)
            results.append(
                fact.select(
                    F.unix_seconds("created_at").alias("s"),
                    F.date_format("donation_date", "yyyy-MM-dd").alias("d"),
                    F.date_format("fundraiser_date_created", "yyyy-MM-dd").alias("f"),
                ).collect()
            )
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert_same_rows(results[1], results[0], "Chicago")
    assert_same_rows(results[2], results[0], "Kolkata")
