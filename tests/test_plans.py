"""Physical plans: work stays in the JVM, the fact table needs no shuffle,
keep-first aggregates map-side before shuffling, and scans read only the
columns a query needs."""

from __future__ import annotations

import inspect

import pytest

from fundflow.plans import table_queries as tq
from tests.conftest import table_folder

RUNNERS = {
    name: fn
    for name, fn in inspect.getmembers(tq, inspect.isfunction)
    if fn.__module__ == tq.__name__ and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
}


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(RUNNERS))
def test_no_python_evaluation(spark, name):
    text = plan(RUNNERS[name](spark, table_folder("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in text, (name, node)


def test_fact_cleaning_adds_no_shuffle(spark):
    from fundflow.operators import curate

    raw = spark.read.parquet(f"{table_folder('sf0.001')}/donations.parquet")
    assert "Exchange" not in plan(curate.fact_donations(raw))


def test_table_scans_are_not_shuffled(spark):
    assert "Exchange" not in plan(tq.fact_donations(spark, table_folder("sf0.001")))


def test_dimension_does_not_read_long_text(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    text = plan(tq.dim_fundraisers(spark, table_folder("sf0.001")))
    read_schema = text[text.index("ReadSchema: "):].split("\n")[0]
    assert "goal" in read_schema
    assert "title" not in read_schema and "description" not in read_schema


def test_keep_first_aggregates_before_the_shuffle(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(tq.dim_fundraisers(spark, table_folder("sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    exchange = text.index("Exchange hashpartitioning(fund_id")
    partial = text.rindex("partial_min", 0, len(text))
    assert partial > exchange  # the partial aggregate sits below (after, in text) the exchange


def test_scan_reads_only_needed_columns(spark):
    text = plan(tq.donations_per_currency(spark, table_folder("sf0.001")))
    read_schema = text[text.index("ReadSchema: "):].split("\n")[0]
    assert "currencycode" in read_schema and "is_anonymous" in read_schema
    assert "name" not in read_schema and "profile_url" not in read_schema
