"""The curated tables: donation facts, the fundraiser dimension and fundraiser text.

``fact_donations`` is one projection of the raw donations, with no filter and
no shuffle.  ``dim_fundraisers`` and ``fundraiser_text`` keep one raw line per
cleaned fundraiser id: the line with the smallest numeric ``__index_0``, lines
without a numeric index last.  Keep-first is an aggregation of
``min(struct(order key, values))``, which Spark combines map-side before the
shuffle, so a fundraiser exported many times never piles its lines into one
task.  Ties are broken by a hash of the narrow columns and then, only where
text is kept, by hashes of the long ones.  Lines still tied for the dimension
are equal in all it holds, so both tables agree on one line, and the dimension
never reads the long text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundflow.functions.clean import (
    clean_bool,
    clean_fund_id,
    clean_text,
    date_prefix,
    offset_timestamp,
    parse_double,
    parse_whole_number,
    utc_date,
)
from fundflow.schemas import FUNDRAISER_COLUMNS

ORDER = "_order"


def fact_columns() -> list[Column]:
    """The typed fact columns, in output order, over raw donation columns."""
    created_at = offset_timestamp("created_at")
    return [
        clean_text("donation_id").alias("donation_id"),
        clean_fund_id("fund_id").alias("fund_id"),
        parse_double("amount").alias("amount"),
        created_at.alias("created_at"),
        utc_date(created_at).alias("donation_date"),
        date_prefix("date_created").alias("fundraiser_date_created"),
        clean_bool("is_offline").alias("is_offline"),
        clean_bool("is_anonymous").alias("is_anonymous"),
        clean_bool("verified").alias("verified"),
        clean_text("currencycode").alias("currencycode"),
        clean_text("profile_url").alias("profile_url"),
        clean_text("name").alias("name"),
        clean_text("checkout_id").alias("checkout_id"),
    ]


def fact_donations(raw_donations: DataFrame) -> DataFrame:
    """One typed, cleaned row per raw donation line; repeats and rows without a valid id are kept."""
    return raw_donations.select(*fact_columns())


def dim_columns() -> list[Column]:
    """Typed attribute columns of the fundraiser dimension, without the id."""
    return [
        date_prefix("date_created").alias("date_created"),
        parse_whole_number("N_donors").alias("n_donors"),
        parse_double("progress").alias("progress"),
        parse_double("goal").alias("goal"),
        clean_text("tag").alias("tag"),
        clean_text("organizer_city").alias("organizer_city"),
        clean_text("city").alias("city"),
        clean_text("state").alias("state"),
    ]


def text_columns() -> list[Column]:
    """Long and sensitive text columns of a fundraiser, without the id."""
    return [
        clean_text("title").alias("title"),
        clean_text("description").alias("description"),
        parse_whole_number("length").alias("length"),
        clean_text("url").alias("url"),
        clean_text("organizer_name").alias("organizer_name"),
    ]


#: Columns that only the text table holds.
TEXT_SOURCES = ("title", "description", "length", "url", "organizer_name")


def line_order(with_text: bool = False) -> Column:
    """Sort key of a raw fundraiser line: numeric __index_0 first (NULL and text last), then hashes of the line."""
    idx = parse_whole_number("__index_0")
    narrow = [F.col(c) for c in FUNDRAISER_COLUMNS if c not in TEXT_SOURCES]
    key = [
        idx.isNull().alias("index_missing"),
        idx.alias("index"),
        F.xxhash64(*narrow).alias("line_hash"),
        F.xxhash64(*reversed(narrow)).alias("line_hash2"),
    ]
    return F.struct(*key, F.xxhash64(*TEXT_SOURCES).alias("text_hash")) if with_text else F.struct(*key)


def keep_first(raw_fundraisers: DataFrame, columns: list[Column], with_text: bool = True) -> DataFrame:
    """For each non-null cleaned fund_id, the given columns of its first export line.

    Returns ``fund_id``, the kept line's order key as ``_order``, then ``columns``.
    """
    keyed = raw_fundraisers.select(
        clean_fund_id("fund_id").alias("fund_id"),
        F.struct(line_order(with_text).alias(ORDER), *columns).alias("_line"),
    ).where(F.col("fund_id").isNotNull())
    kept = keyed.groupBy("fund_id").agg(F.min("_line").alias("_line"))
    return kept.select("fund_id", "_line.*")


def dim_fundraisers(raw_fundraisers: DataFrame) -> DataFrame:
    """One row per cleaned fundraiser id with typed attributes, from its first export line."""
    return keep_first(raw_fundraisers, dim_columns(), with_text=False).drop(ORDER)


def fundraiser_text(raw_fundraisers: DataFrame) -> DataFrame:
    """One row per cleaned fundraiser id with its text, from the same line as the dimension."""
    return keep_first(raw_fundraisers, text_columns()).drop(ORDER)


def kept_fundraiser_lines(raw_fundraisers: DataFrame) -> DataFrame:
    """For ids exported more than once: lines, lines with a numeric index, and the kept line's raw index."""
    order = line_order()
    keyed = raw_fundraisers.select(
        clean_fund_id("fund_id").alias("fund_id"),
        order.alias(ORDER),
        F.col("__index_0"),
    ).where(F.col("fund_id").isNotNull())
    per_id = keyed.groupBy("fund_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.col(f"{ORDER}.index_missing")).alias("numbered_lines"),
        F.min(F.struct(F.col(ORDER), F.col("__index_0"))).alias("_kept"),
    )
    return per_id.where(F.col("lines") > 1).select(
        "fund_id",
        "lines",
        "numbered_lines",
        F.col("_kept.__index_0").alias("kept_index"),
    )
