"""One runner per query over a folder of input tables: ``run(spark, folder) -> DataFrame``.

The folder holds the raw tables as Parquet (``donations``, ``fundraisers``,
``event_id_lines``, ``event_folder``).  ``donations`` and ``fundraisers`` are
the all-string raw layer; ``event_id_lines`` is the text of every file in the
event id folder, one row per line; ``event_folder`` lists those files.  Each
runner derives the curated tables it needs as DataFrames and returns its
result lazily, so Catalyst sees and optimizes the whole plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.functions.event_records import event_id_from_file_name
from fundflow.operators import curate, deliveries, donations, event_analysis, events, fundraisers, quality
from fundflow.operators.comparison_funds import ambiguous_funds, comparison_funds
from fundflow.operators.shared_donors import funds_with_shared_donors as shared_donors
from fundflow.plans import stages
from fundflow.session import new_work_folder, prepare, stored
from fundflow.sources.tables import read_table


class Inputs:
    """Lazily read input tables and the curated tables derived from them."""

    def __init__(self, spark: SparkSession, folder: str):
        prepare(spark)
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def raw_donations(self) -> DataFrame:
        return self.table("donations")

    @property
    def raw_fundraisers(self) -> DataFrame:
        return self.table("fundraisers")

    @property
    def event_lines(self) -> DataFrame:
        return self.table("event_id_lines")

    @property
    def event_folder(self) -> DataFrame:
        return self.table("event_folder")

    @property
    def fact(self) -> DataFrame:
        return curate.fact_donations(self.raw_donations)

    @property
    def dim(self) -> DataFrame:
        return curate.dim_fundraisers(self.raw_fundraisers)

    @property
    def text(self) -> DataFrame:
        return curate.fundraiser_text(self.raw_fundraisers)

    @property
    def raw_ids(self) -> DataFrame:
        return events.raw_event_fund_ids(self.event_lines)

    @property
    def membership(self) -> DataFrame:
        return events.membership_links(self.raw_ids)


# Curated tables -------------------------------------------------------------


def fact_donations(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, cleaned donation facts, every raw line kept."""
    return Inputs(spark, folder).fact


def dim_fundraisers(spark: SparkSession, folder: str) -> DataFrame:
    """One row per cleaned fundraiser id from its first export line."""
    return Inputs(spark, folder).dim


def fundraiser_text(spark: SparkSession, folder: str) -> DataFrame:
    """Long text of the same kept line, same key set as the dimension."""
    return Inputs(spark, folder).text


def event_membership(spark: SparkSession, folder: str) -> DataFrame:
    """Event to fundraiser links with the files listing them, ordered."""
    return events.event_membership(Inputs(spark, folder).raw_ids)


def validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """The eleven quality counts over the curated tables."""
    i = Inputs(spark, folder)
    return quality.validation_checks(i.fact, i.dim, i.text, i.membership)


def donation_funds_without_fundraiser(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct donated-to ids without a fundraiser record."""
    i = Inputs(spark, folder)
    return quality.orphan_fund_ids(i.fact, i.dim).agg(F.count(F.lit(1)).alias("orphan_funds"))


# Event files ----------------------------------------------------------------


def event_file_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Strict and loose verdicts for every folder file."""
    return events.event_file_selection(Inputs(spark, folder).event_folder)


def event_names(spark: SparkSession, folder: str) -> DataFrame:
    """Event id and display name per strict file."""
    return events.event_names(Inputs(spark, folder).event_folder)


def raw_event_fund_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids extracted from each strict event file, repeats kept."""
    return Inputs(spark, folder).raw_ids


def event_file_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of every strict event file with its candidate cell and its id or rejection reason."""
    return events.event_records(Inputs(spark, folder).event_lines)


def event_line_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """Dropped event records per file and reason."""
    return events.event_line_rejections(Inputs(spark, folder).event_lines)


def repeated_event_ids_in_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ids listed more than once in one event file."""
    return event_analysis.repeated_event_ids_in_files(Inputs(spark, folder).raw_ids)


def event_members_without_fundraiser(spark: SparkSession, folder: str) -> DataFrame:
    """Memberships whose fundraiser has no record."""
    i = Inputs(spark, folder)
    return event_analysis.event_members_without_fundraiser(i.membership, i.dim)


def fundraisers_without_event(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension rows linked or not linked to events."""
    i = Inputs(spark, folder)
    return event_analysis.fundraisers_without_event(i.dim, i.membership)


def funds_in_multiple_events(spark: SparkSession, folder: str) -> DataFrame:
    """Fundraisers linked to two or more events."""
    return event_analysis.funds_in_multiple_events(Inputs(spark, folder).membership)


def event_overlap_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Shared fundraisers per pair of events."""
    return event_analysis.event_overlap_pairs(Inputs(spark, folder).membership)


def event_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Files, members, members with records and donations per event."""
    i = Inputs(spark, folder)
    return event_analysis.event_summary(i.membership, i.dim, i.fact)


def event_monthly_donations(spark: SparkSession, folder: str) -> DataFrame:
    """Donations per event and UTC month."""
    i = Inputs(spark, folder)
    return event_analysis.event_monthly_donations(i.membership, i.fact)


# Quality --------------------------------------------------------------------


def checks_on_unreduced_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate and missing-key checks on unreduced tables."""
    i = Inputs(spark, folder)
    links = i.raw_ids.select(event_id_from_file_name("source_file").alias("event_id"), "fund_id")
    return quality.unreduced_checks(i.raw_fundraisers, links)


def dim_text_key_parity(spark: SparkSession, folder: str) -> DataFrame:
    """Key-set comparison of dimension and text tables."""
    i = Inputs(spark, folder)
    return quality.key_parity(i.dim, i.text)


def curated_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts per curated column."""
    i = Inputs(spark, folder)
    return quality.null_profile(
        {
            "fact_donations": i.fact,
            "dim_fundraisers": i.dim,
            "fundraiser_text": i.text,
            "event_membership": i.membership,
        }
    )


def raw_null_token_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, empty, nan and blank cells per raw column."""
    i = Inputs(spark, folder)
    return quality.raw_token_profile({"donations": i.raw_donations, "fundraisers": i.raw_fundraisers})


def cleaning_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """Real raw text that cleaning turned into NULL, per column."""
    i = Inputs(spark, folder)
    return quality.cleaning_rejections(i.raw_donations, i.raw_fundraisers)


def rejected_values(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct rejected raw donation texts with counts."""
    return quality.rejected_values(Inputs(spark, folder).raw_donations)


def exact_repeated_donation_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Surplus exactly repeated donation lines."""
    return quality.exact_repeats(Inputs(spark, folder).raw_donations)


# Fundraisers ----------------------------------------------------------------


def kept_fundraiser_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Which export line keep-first kept per repeated fundraiser."""
    return curate.kept_fundraiser_lines(Inputs(spark, folder).raw_fundraisers)


def raw_fundraiser_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, distinct lines and id spellings per repeated fundraiser."""
    return fundraisers.raw_fundraiser_versions(Inputs(spark, folder).raw_fundraisers)


def fundraiser_length_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Exported length versus kept description length."""
    return fundraisers.fundraiser_length_mismatch(Inputs(spark, folder).text)


def fundraisers_by_tag_state(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension rows per category and state."""
    return fundraisers.fundraisers_by_tag_state(Inputs(spark, folder).dim)


def fund_id_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned ids written several ways across both exports."""
    i = Inputs(spark, folder)
    return fundraisers.fund_id_spellings(i.raw_donations, i.raw_fundraisers)


# Donations ------------------------------------------------------------------


def anonymous_donations_with_names(spark: SparkSession, folder: str) -> DataFrame:
    """Anonymous donations still carrying names or links."""
    return donations.anonymous_donations_with_names(Inputs(spark, folder).fact)


def fund_donation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, donors, currencies and time span per fundraiser id."""
    i = Inputs(spark, folder)
    return donations.fund_donation_summary(i.fact, i.dim)


def repeat_donors(spark: SparkSession, folder: str) -> DataFrame:
    """Donor profiles giving to several fundraisers."""
    return donations.repeat_donors(Inputs(spark, folder).fact)


def late_donation_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines more than a day earlier than an earlier-exported line."""
    return donations.late_donation_lines(Inputs(spark, folder).raw_donations)


def currency_mix_per_fund(spark: SparkSession, folder: str) -> DataFrame:
    """Fundraisers receiving several currency codes."""
    return donations.currency_mix_per_fund(Inputs(spark, folder).fact)


def approx_distinct_donors_per_fund(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of donors per fundraiser."""
    return donations.approx_distinct_donors_per_fund(Inputs(spark, folder).fact)


def fund_currency_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Amounts per fundraiser and currency, never converted."""
    return donations.fund_currency_totals(Inputs(spark, folder).fact)


def donations_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Donations, funds and amounted rows per UTC day."""
    return donations.donations_per_day(Inputs(spark, folder).fact)


def donations_per_local_day(spark: SparkSession, folder: str, tz: str = "America/Chicago") -> DataFrame:
    """Donations per calendar day in a chosen time zone."""
    return donations.donations_per_local_day(Inputs(spark, folder).raw_donations, tz)


def donations_per_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Donations, anonymous and offline rows per currency."""
    return donations.donations_per_currency(Inputs(spark, folder).fact)


def top_funds_by_donations(spark: SparkSession, folder: str) -> DataFrame:
    """The ten fundraisers with most donation rows."""
    i = Inputs(spark, folder)
    return donations.top_funds_by_donations(i.fact, i.dim)


def donations_before_fundraiser_created(spark: SparkSession, folder: str) -> DataFrame:
    """Fundraisers with donations dated before creation."""
    return donations.donations_before_fundraiser_created(Inputs(spark, folder).fact)


def donations_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Every donation with its fundraiser's attributes."""
    i = Inputs(spark, folder)
    # One fundraiser may hold a tenth of all donations: a stored dimension lets Spark split its rows in the join.
    return donations.donations_enriched(i.fact, stored(i.dim, "dimension"))


def orphan_funds(spark: SparkSession, folder: str) -> DataFrame:
    """Each orphan fundraiser id with its donation count and time range."""
    i = Inputs(spark, folder)
    return donations.orphan_funds(i.fact, i.dim)


def repeated_donation_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated donation ids, exact repeats versus conflicts."""
    return donations.repeated_donation_ids(Inputs(spark, folder).fact)


def fundraiser_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Exported donor counts and progress against what each fundraiser's donation lines show."""
    i = Inputs(spark, folder)
    return donations.fundraiser_reconciliation(i.fact, i.dim)


def event_membership_loose(spark: SparkSession, folder: str) -> DataFrame:
    """Event membership from every file that passes the looser read rule, for folders filled by hand."""
    return events.event_membership(events.raw_event_fund_ids(Inputs(spark, folder).event_lines, loose=True))


def goal_milestones(spark: SparkSession, folder: str) -> DataFrame:
    """When each fundraiser reached a quarter, half, three quarters and all of its goal."""
    i = Inputs(spark, folder)
    return donations.goal_milestones(i.raw_donations, i.dim)


def donor_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """How many donors of each first-gift month gave in each later month."""
    return donations.donor_retention_cohorts(Inputs(spark, folder).fact)


def donation_amount_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Donation lines whose amount lies far outside what is usual in their currency."""
    return deliveries.amount_outliers(Inputs(spark, folder).raw_donations)


def export_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Reordered, missing and extra columns in the headers of delivered export files."""
    return deliveries.header_mismatches(Inputs(spark, folder).table("export_headers"))


def donations_counted_once(spark: SparkSession, folder: str) -> DataFrame:
    """One row per real donation; the lines passed over are written to a review table beside it."""
    return stages.count_donations_once(Inputs(spark, folder).raw_donations, new_work_folder(spark, "counted-once"))


def fundraiser_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every exported version of each fundraiser, written beside the lines that have no place in it."""
    return stages.write_history(Inputs(spark, folder).raw_fundraisers, new_work_folder(spark, "fundraiser-history"))


def funds_with_shared_donors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten fundraisers whose donors overlap most with those of each fundraiser."""
    return shared_donors(Inputs(spark, folder).fact)


def event_comparison_funds(spark: SparkSession, folder: str) -> DataFrame:
    """The most similar fundraiser outside the event for each event member whose attributes are certain."""
    i = Inputs(spark, folder)
    certain = i.dim.join(ambiguous_funds(i.raw_fundraisers), "fund_id", "left_anti")
    return comparison_funds(events.membership_links(events.raw_event_fund_ids(i.event_lines)), certain)


def shareable_fundraiser_text(spark: SparkSession, folder: str) -> DataFrame:
    """A copy of titles and stories without links, addresses and organizers' names, written as a table of its own."""
    return stages.share_text(Inputs(spark, folder).text, new_work_folder(spark, "shareable-text"))
