"""Data-quality counts over raw and curated tables.

Every check is an aggregate that Spark combines map-side; each table is
scanned once per group of checks that share it, and the results are unpivoted
into ``(name, value)`` rows.  Checks report counts and never fail a job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundflow.functions.clean import clean_fund_id, is_real_text
from fundflow.operators.curate import dim_columns, fact_columns, keep_first, text_columns

def _rows(n: str) -> Column:
    return F.count(F.lit(1)).alias(n)


def _unpivot(one_row: DataFrame, name_col: str = "check_name", value_col: str = "value") -> DataFrame:
    """Turn a one-row aggregate into (name, value) rows, one per column."""
    cols = one_row.columns
    return one_row.unpivot([], cols, name_col, value_col).select(
        F.col(name_col), F.col(value_col).cast("bigint").alias(value_col)
    )


def _count_of(df: DataFrame, name: str) -> DataFrame:
    return df.agg(_rows(name))


def duplicate_keys(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Number of key values (NULL forming a group) on more than one row, as a one-row table."""
    repeated = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return _count_of(repeated, name)


def orphan_fund_ids(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Distinct non-null fact fund_ids that are not dimension fund_ids."""
    donated = fact.select("fund_id").where(F.col("fund_id").isNotNull()).distinct()
    known = dim.select("fund_id").where(F.col("fund_id").isNotNull())
    return donated.join(known, "fund_id", "left_anti")


def fund_summary(fact: DataFrame) -> DataFrame:
    """Rows, and rows without amount or time, of each fund_id (NULL being one of its own).

    Summaries of several parts of the facts can be put one after another.
    """
    return fact.groupBy("fund_id").agg(
        _rows("rows"),
        F.count_if(F.col("amount").isNull()).alias("missing_amount"),
        F.count_if(F.col("created_at").isNull()).alias("missing_created_at"),
    )


def validation_checks(
    fact: DataFrame, dim: DataFrame, text: DataFrame, membership: DataFrame
) -> DataFrame:
    """The eleven quality counts as (check_name, value) rows; 0 on empty tables, never NULL."""
    return summary_checks(fund_summary(fact), dim, text, membership)


def summary_checks(summary: DataFrame, dim: DataFrame, text: DataFrame, membership: DataFrame) -> DataFrame:
    """``validation_checks`` from the ``fund_summary`` rows of all facts."""

    def total(column: str | Column, name: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).alias(name)

    fact_counts = summary.agg(
        total("rows", "fact_donations_rows"),
        total(F.when(F.col("fund_id").isNull(), F.col("rows")), "donations_missing_fund_id"),
        total("missing_amount", "donations_missing_amount"),
        total("missing_created_at", "donations_missing_created_at"),
    )
    dim_counts = dim.agg(
        _rows("dim_fundraisers_rows"),
        F.count_if(F.col("fund_id").isNull()).alias("fundraisers_missing_fund_id"),
    )
    parts = [
        fact_counts,
        dim_counts,
        _count_of(text, "fundraiser_text_rows"),
        _count_of(membership, "event_membership_rows"),
        duplicate_keys(membership, ["event_id", "fund_id"], "duplicate_event_memberships"),
        duplicate_keys(dim, ["fund_id"], "fundraiser_ids_with_duplicates"),
        _count_of(orphan_fund_ids(summary, dim), "donation_funds_without_fundraiser"),
    ]
    report = _unpivot(parts[0])
    for part in parts[1:]:
        report = report.unionByName(_unpivot(part))
    return report


def unreduced_checks(raw_fundraisers: DataFrame, raw_links: DataFrame) -> DataFrame:
    """The duplicate and missing-key checks on tables that were neither filtered nor deduplicated.

    ``raw_fundraisers`` gives one dimension row per export line with its id
    cleaned; ``raw_links`` is one (event_id, fund_id) row per extracted id.
    """
    dim = raw_fundraisers.select(clean_fund_id("fund_id").alias("fund_id"))
    parts = [
        dim.agg(F.count_if(F.col("fund_id").isNull()).alias("fundraisers_missing_fund_id")),
        duplicate_keys(dim, ["fund_id"], "fundraiser_ids_with_duplicates"),
        duplicate_keys(raw_links, ["event_id", "fund_id"], "duplicate_event_memberships"),
    ]
    report = _unpivot(parts[0])
    for part in parts[1:]:
        report = report.unionByName(_unpivot(part))
    return report


def key_parity(dim: DataFrame, text: DataFrame) -> DataFrame:
    """Distinct non-null fund_ids only in the dimension, only in the text table, and in both."""
    d = dim.select("fund_id").where(F.col("fund_id").isNotNull()).distinct().withColumn("_d", F.lit(1))
    t = text.select("fund_id").where(F.col("fund_id").isNotNull()).distinct().withColumn("_t", F.lit(1))
    both = d.join(t, "fund_id", "full")
    return both.agg(
        F.count_if(F.col("_t").isNull()).alias("dim_only"),
        F.count_if(F.col("_d").isNull()).alias("text_only"),
        F.count_if(F.col("_d").isNotNull() & F.col("_t").isNotNull()).alias("both"),
    )


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and NULL cells per column of each table: table_name, column_name, rows, nulls.

    One aggregate per table; NaN is not NULL.
    """
    out = None
    for name, df in tables.items():
        counts = df.agg(
            _rows("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]
        )
        part = counts.unpivot(["_rows"], df.columns, "column_name", "nulls").select(
            F.lit(name).alias("table_name"),
            "column_name",
            F.col("_rows").cast("bigint").alias("rows"),
            F.col("nulls").cast("bigint").alias("nulls"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def raw_token_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per raw column: cells, NULLs, empty cells, 'nan' tokens and cells of spaces only."""
    out = None
    for name, df in tables.items():
        aggs = [_rows("_cells")]
        for i, c in enumerate(df.columns):
            col = F.col(c)
            aggs += [
                F.count_if(col.isNull()).alias(f"n{i}"),
                F.count_if(col == "").alias(f"e{i}"),
                F.count_if(F.lower(col) == "nan").alias(f"t{i}"),
                F.count_if(col.rlike(r"\A +\z")).alias(f"s{i}"),
            ]
        counts = df.agg(*aggs)
        stacked = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"n{i}").alias("nulls"),
                        F.col(f"e{i}").alias("empties"),
                        F.col(f"t{i}").alias("nan_tokens"),
                        F.col(f"s{i}").alias("spaces_only"),
                    )
                    for i, c in enumerate(df.columns)
                ]
            )
        )
        part = counts.select(F.col("_cells"), stacked.alias("_c")).select(
            F.lit(name).alias("table_name"),
            F.col("_c.column_name"),
            F.col("_cells").cast("bigint").alias("cells"),
            F.col("_c.nulls").cast("bigint").alias("nulls"),
            F.col("_c.empties").cast("bigint").alias("empties"),
            F.col("_c.nan_tokens").cast("bigint").alias("nan_tokens"),
            F.col("_c.spaces_only").cast("bigint").alias("spaces_only"),
        )
        out = part if out is None else out.unionByName(part)
    return out


# Raw source column of each cleaned column, where the names differ.
FACT_SOURCES = {"donation_date": "created_at", "fundraiser_date_created": "date_created"}
DIM_SOURCES = {"n_donors": "N_donors"}


def _rejections(typed: DataFrame, table: str, columns: list[str]) -> DataFrame:
    aggs = [
        F.count_if(is_real_text(F.col(f"raw_{c}")) & F.col(c).isNull()).alias(c) for c in columns
    ]
    return typed.agg(*aggs).unpivot([], columns, "column_name", "rejected").select(
        F.lit(table).alias("table_name"), "column_name", F.col("rejected").cast("bigint")
    )


def cleaning_rejections(raw_donations: DataFrame, raw_fundraisers: DataFrame) -> DataFrame:
    """Per cleaned column: rows whose raw text was real (not NULL, '' or 'nan') but came out NULL.

    Facts count over every donation line; the dimension and text table over
    their kept lines only.
    """
    fact_names = [
        "donation_id", "fund_id", "amount", "created_at", "donation_date",
        "fundraiser_date_created", "is_offline", "is_anonymous", "verified",
        "currencycode", "profile_url", "name", "checkout_id",
    ]
    fact = raw_donations.select(
        *fact_columns(),
        *[F.col(FACT_SOURCES.get(c, c)).alias(f"raw_{c}") for c in fact_names],
    )
    dim_names = ["date_created", "n_donors", "progress", "goal", "tag", "organizer_city", "city", "state"]
    text_names = ["title", "description", "length", "url", "organizer_name"]
    dim = keep_first(
        raw_fundraisers,
        dim_columns() + [F.col(DIM_SOURCES.get(c, c)).alias(f"raw_{c}") for c in dim_names],
    )
    text = keep_first(
        raw_fundraisers, text_columns() + [F.col(c).alias(f"raw_{c}") for c in text_names]
    )
    return (
        _rejections(fact, "fact_donations", fact_names)
        .unionByName(_rejections(dim, "dim_fundraisers", dim_names))
        .unionByName(_rejections(text, "fundraiser_text", text_names))
    )


# Raw donation columns whose cleaning can reject text, with the cleaned column fed by each.
REJECTABLE_DONATION_COLUMNS = {
    "fund_id": "fund_id",
    "amount": "amount",
    "created_at": "created_at",
    "date_created": "fundraiser_date_created",
    "is_offline": "is_offline",
    "is_anonymous": "is_anonymous",
    "verified": "verified",
}


def rejected_values(raw_donations: DataFrame) -> DataFrame:
    """Distinct raw donation texts that cleaning turned into NULL, per column, with their row counts."""
    typed = raw_donations.select(
        *fact_columns(), *[F.col(r).alias(f"raw_{r}") for r in REJECTABLE_DONATION_COLUMNS]
    )
    pairs = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(raw).alias("column_name"),
                    F.when(is_real_text(F.col(f"raw_{raw}")) & F.col(clean).isNull(), F.col(f"raw_{raw}")).alias("raw_value"),
                )
                for raw, clean in REJECTABLE_DONATION_COLUMNS.items()
            ]
        )
    )
    return (
        typed.select(pairs.alias("_p"))
        .where(F.col("_p.raw_value").isNotNull())
        .groupBy(F.col("_p.column_name").alias("column_name"), F.col("_p.raw_value").alias("raw_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def exact_repeats(raw: DataFrame) -> DataFrame:
    """Lines, distinct lines (all columns, NULL equal to NULL) and surplus repeated lines.

    Only lines that share a 64-bit hash with another are compared in full.
    """
    hashed = raw.withColumn("_hash", F.xxhash64(*raw.columns))
    groups = hashed.groupBy("_hash").agg(_rows("_rows"))
    shared = groups.where("_rows > 1")
    compared = hashed.join(shared.select("_hash"), "_hash", "left_semi").distinct().agg(_rows("distinct_lines"))
    counted = groups.agg(F.sum("_rows").alias("lines"), F.count_if(F.col("_rows") == 1).alias("distinct_lines"))
    return (
        counted.unionByName(compared, allowMissingColumns=True)
        .agg(*(F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("lines", "distinct_lines")))
        .select("lines", "distinct_lines", (F.col("lines") - F.col("distinct_lines")).alias("surplus_lines"))
    )

