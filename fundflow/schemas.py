"""Column lists and schemas of the raw and curated tables.

Raw exports are bound by position to fixed all-string schemas: the CSV header
is skipped, so a blank first header cell becomes ``__index_0``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Column order of the donation export (13 columns).
DONATION_COLUMNS = [
    "__index_0",
    "donation_id",
    "amount",
    "is_offline",
    "is_anonymous",
    "created_at",
    "name",
    "profile_url",
    "verified",
    "currencycode",
    "fund_id",
    "checkout_id",
    "date_created",
]

# Column order of the fundraiser export (15 columns; note the capital in N_donors).
FUNDRAISER_COLUMNS = [
    "__index_0",
    "fund_id",
    "title",
    "tag",
    "description",
    "date_created",
    "organizer_name",
    "organizer_city",
    "N_donors",
    "progress",
    "goal",
    "url",
    "city",
    "state",
    "length",
]


def all_strings(columns: list[str]) -> T.StructType:
    """A schema of nullable string columns, in the given order."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


RAW_DONATIONS = all_strings(DONATION_COLUMNS)
RAW_FUNDRAISERS = all_strings(FUNDRAISER_COLUMNS)
RAW_EVENT_FUND_IDS = all_strings(["source_file", "fund_id"])

FACT_DONATIONS = T.StructType(
    [
        T.StructField("donation_id", T.StringType()),
        T.StructField("fund_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("donation_date", T.DateType()),
        T.StructField("fundraiser_date_created", T.DateType()),
        T.StructField("is_offline", T.BooleanType()),
        T.StructField("is_anonymous", T.BooleanType()),
        T.StructField("verified", T.BooleanType()),
        T.StructField("currencycode", T.StringType()),
        T.StructField("profile_url", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("checkout_id", T.StringType()),
    ]
)

DIM_FUNDRAISERS = T.StructType(
    [
        T.StructField("fund_id", T.StringType()),
        T.StructField("date_created", T.DateType()),
        T.StructField("n_donors", T.LongType()),
        T.StructField("progress", T.DoubleType()),
        T.StructField("goal", T.DoubleType()),
        T.StructField("tag", T.StringType()),
        T.StructField("organizer_city", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
    ]
)

FUNDRAISER_TEXT = T.StructType(
    [
        T.StructField("fund_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("length", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("organizer_name", T.StringType()),
    ]
)

EVENT_MEMBERSHIP = all_strings(["event_id", "event_name", "fund_id", "source_files"])

# Curated table names, in the order the stages build and report them.
CURATED_TABLES = ["fact_donations", "dim_fundraisers", "fundraiser_text", "event_membership"]

CURATED_SCHEMAS = {
    "fact_donations": FACT_DONATIONS,
    "dim_fundraisers": DIM_FUNDRAISERS,
    "fundraiser_text": FUNDRAISER_TEXT,
    "event_membership": EVENT_MEMBERSHIP,
}
