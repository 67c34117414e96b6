"""Checks of delivered export files and reviews of the lines in them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundflow.functions.clean import clean_text, parse_double, parse_whole_number
from fundflow.operators.curate import fact_columns
from fundflow.schemas import DONATION_COLUMNS, FUNDRAISER_COLUMNS
from fundflow.session import stored

# One header cell behind its comma, directly after the cell before it: an optional
# quoted part, which may lack its closing quote at the end, then plain text.
HEADER_CELL = r',((?:"[^"]*+(?:""[^"]*+)*+(?:"|\z))?[^,\r\n]*+)'
QUOTED_HEADER_CELL = r'(?s)\A"([^"]*+(?:""[^"]*+)*+)(?:"|\z)(.*)\z'

#: Steps per doubling of the amount that the search for a median counts in.
MEDIAN_STEPS = 64


def header_names(header: Column) -> Column:
    """Column names in the first CSV record of ``header``; an empty cell is the index column."""

    def name(cell: Column) -> Column:
        inner = F.replace(F.regexp_extract(cell, QUOTED_HEADER_CELL, 1), F.lit('""'), F.lit('"'))
        rest = F.regexp_extract(cell, QUOTED_HEADER_CELL, 2)
        plain = F.when(cell.startswith('"'), F.concat(inner, rest)).otherwise(cell)
        return F.when(plain == "", F.lit("__index_0")).otherwise(plain)

    cells = F.regexp_extract_all(F.concat(F.lit(","), header), F.lit(r"\G" + HEADER_CELL), 1)
    return F.when(header.rlike(r"\A[^\r\n]"), F.transform(cells, name)).otherwise(F.array().cast("array<string>"))


def header_mismatches(headers: DataFrame) -> DataFrame:
    """Positions at which an export file's header departs from the fixed column list.

    ``headers`` has export_name (donations or fundraisers; others are left
    out), file_name and header.  Exports are bound to columns by position, so
    a file with any row here would fill columns with another column's values.
    """
    lists = {"donations": DONATION_COLUMNS, "fundraisers": FUNDRAISER_COLUMNS}
    columns = F.lit(None).cast("array<string>")
    for export, names in lists.items():
        columns = F.when(F.col("export_name") == export, F.array(*map(F.lit, names))).otherwise(columns)
    files = headers.where(F.col("export_name").isin(*lists)).select(
        "file_name", columns.alias("columns"), header_names(F.col("header")).alias("names")
    )
    cells = files.select("file_name", "columns", F.posexplode(F.arrays_zip("columns", "names")).alias("at", "cell"))
    expected, found = F.col("cell.columns"), F.col("cell.names")
    return cells.where(~expected.eqNullSafe(found)).select(
        "file_name",
        (F.col("at") + 1).alias("position"),
        expected.alias("expected"),
        found.alias("found"),
        F.nullif(F.array_position("columns", found), F.lit(0)).cast("int").alias("expected_position"),
    )


def usual_amounts(amounts: DataFrame) -> DataFrame:
    """Exact median of the amounts above zero per currencycode, as usual_amount.

    Most amounts may be in one currency, so they are never gathered in one
    place: counts per step of a logarithmic scale tell in which steps the
    middle amounts lie, and only the distinct amounts of those are put in order.
    """
    step = F.floor(F.log2("amount") * MEDIAN_STEPS).alias("step")
    values = amounts.where("amount > 0").groupBy("currencycode", step, "amount").agg(F.count("*").alias("n"))
    values = stored(values, "distinct-amounts")
    currency = Window.partitionBy("currencycode")
    steps = (
        values.groupBy("currencycode", "step")
        .agg(F.sum("n").alias("n"))
        .withColumn("upto", F.sum("n").over(currency.orderBy("step")))
        .withColumn("all", F.sum("n").over(currency))
        .select("currencycode", "step", (F.col("upto") - F.col("n")).alias("before"), "upto", "all")
        .withColumns({"low": F.expr("(all + 1) div 2"), "high": F.expr("all div 2 + 1")})
        .where("low > before AND low <= upto OR high > before AND high <= upto")
        .withColumnsRenamed({"currencycode": "code", "step": "middle"})
    )
    inside = values.join(steps, F.col("currencycode").eqNullSafe(F.col("code")) & (F.col("step") == F.col("middle")))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("currencycode", "step").orderBy("amount"))
    placed = inside.withColumn("last", upto).withColumn("first", F.col("last") - F.col("n") + 1)

    def at(place: str) -> Column:
        return F.max(F.when(F.col(place).between(F.col("first"), F.col("last")), F.col("amount")))

    return placed.groupBy("currencycode").agg(((at("low") + at("high")) / 2).alias("usual_amount"))


def amount_outliers(raw_donations: DataFrame, factor: float = 25.0) -> DataFrame:
    """Donation lines of zero or less, or over ``factor`` times above or below their currency's median.

    Lines without a finite amount are left out.  Amounts are never converted;
    lines without a currency are a currency of their own.
    """
    lines = raw_donations.select(
        "__index_0", "donation_id", clean_text("currencycode").alias("currencycode"), parse_double("amount").alias("amount")
    ).where(F.abs("amount") < float("inf"))
    # A stored table is seen to be small, one row per currency, and sent to the lines.
    usual = stored(usual_amounts(lines), "usual-amounts").withColumnRenamed("currencycode", "code")
    amount, middle = F.col("amount"), F.col("usual_amount")
    return (
        lines.join(usual, F.col("currencycode").eqNullSafe(F.col("code")), "left")
        .where((amount <= 0) | (amount > factor * middle) | (amount < middle / factor))
        .select("__index_0", "donation_id", "currencycode", "amount", "usual_amount")
    )


def counted_once(raw_donations: DataFrame) -> DataFrame:
    """One row per real donation: __index_0 and facts of its first export line, and ``lines``, its number of lines.

    Lines with the same donation and fundraiser id are one donation.  A line
    that lacks either id only matches its exact repeats (``unmatched`` holds it).
    """
    return (
        _by_donation(raw_donations)
        .groupBy("donation_id", "fund_id", "unmatched")
        .agg(F.min("first").alias("first"), F.count("*").alias("lines"))
        .select("first.__index_0", "first.fact.*", "unmatched", "lines")
    )


def _by_donation(raw_donations: DataFrame) -> DataFrame:
    facts = raw_donations.select(
        F.struct(*DONATION_COLUMNS).alias("line"), F.struct(*fact_columns()).alias("fact")
    )
    index = parse_whole_number("line.__index_0")
    no_match = F.col("fact.donation_id").isNull() | F.col("fact.fund_id").isNull()
    return facts.select(
        "fact.donation_id",
        "fact.fund_id",
        F.when(no_match, F.col("line")).alias("unmatched"),
        F.struct(index.isNull().alias("unnumbered"), index.alias("index"), "line.__index_0", "fact").alias("first"),
        "line",
    )


def passed_over(raw_donations: DataFrame, kept: DataFrame) -> DataFrame:
    """The export lines that ``kept`` (a result of ``counted_once``) leaves out.

    Each distinct line comes with ``times``, how often it was passed over, and
    ``kept_index``, the __index_0 of the line kept instead.
    """
    repeated = kept.where("lines > 1").withColumnRenamed("__index_0", "kept_index")
    copies = repeated.where("unmatched IS NOT NULL").select("unmatched.*", (F.col("lines") - 1).alias("times"), "kept_index")
    matched = repeated.where("unmatched IS NULL").select("donation_id", "fund_id", "kept_index")
    lines = _by_donation(raw_donations).where("unmatched IS NULL").join(matched, ["donation_id", "fund_id"])
    itself = F.col("line.__index_0").eqNullSafe(F.col("kept_index")).cast("int")
    counted = lines.groupBy("line", "kept_index").agg(F.count("*").alias("n"))
    others = counted.select("line.*", (F.col("n") - itself).alias("times"), "kept_index")
    return others.where("times > 0").unionByName(copies)
