"""Each query against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from fundflow.operators import reference_sql as ref
from fundflow.plans import table_queries as tq
from tests.conftest import assert_same_rows, duckdb_rows, table_folder

PAIRS = {
    "fact_donations": (tq.fact_donations, ref.FACT_DONATIONS_SQL),
    "dim_fundraisers": (tq.dim_fundraisers, ref.DIM_FUNDRAISERS_SQL),
    "fundraiser_text": (tq.fundraiser_text, ref.FUNDRAISER_TEXT_SQL),
    "kept_fundraiser_lines": (tq.kept_fundraiser_lines, ref.KEPT_FUNDRAISER_LINES_SQL),
    "raw_event_fund_ids": (tq.raw_event_fund_ids, ref.RAW_EVENT_FUND_IDS_SQL),
    "event_membership": (tq.event_membership, ref.EVENT_MEMBERSHIP_SQL),
    "event_line_rejections": (tq.event_line_rejections, ref.EVENT_LINE_REJECTIONS_SQL),
    "event_file_selection": (tq.event_file_selection, ref.EVENT_FILE_SELECTION_SQL),
    "event_names": (tq.event_names, ref.EVENT_NAMES_SQL),
    "validation_report": (tq.validation_report, ref.VALIDATION_REPORT_SQL),
    "donation_funds_without_fundraiser": (
        tq.donation_funds_without_fundraiser,
        ref.DONATION_FUNDS_WITHOUT_FUNDRAISER_SQL,
    ),
    "orphan_funds": (tq.orphan_funds, ref.ORPHAN_FUNDS_SQL),
    "anonymous_donations_with_names": (
        tq.anonymous_donations_with_names,
        ref.ANONYMOUS_DONATIONS_WITH_NAMES_SQL,
    ),
    "fund_donation_summary": (tq.fund_donation_summary, ref.FUND_DONATION_SUMMARY_SQL),
    "repeat_donors": (tq.repeat_donors, ref.REPEAT_DONORS_SQL),
    "currency_mix_per_fund": (tq.currency_mix_per_fund, ref.CURRENCY_MIX_PER_FUND_SQL),
    "fund_currency_totals": (tq.fund_currency_totals, ref.FUND_CURRENCY_TOTALS_SQL),
    "donations_per_day": (tq.donations_per_day, ref.DONATIONS_PER_DAY_SQL),
    "donations_per_local_day": (tq.donations_per_local_day, ref.DONATIONS_PER_LOCAL_DAY_SQL),
    "donations_per_currency": (tq.donations_per_currency, ref.DONATIONS_PER_CURRENCY_SQL),
    "top_funds_by_donations": (tq.top_funds_by_donations, ref.TOP_FUNDS_BY_DONATIONS_SQL),
    "donations_before_fundraiser_created": (
        tq.donations_before_fundraiser_created,
        ref.DONATIONS_BEFORE_FUNDRAISER_CREATED_SQL,
    ),
    "donations_enriched": (tq.donations_enriched, ref.DONATIONS_ENRICHED_SQL),
    "fundraisers_by_tag_state": (tq.fundraisers_by_tag_state, ref.FUNDRAISERS_BY_TAG_STATE_SQL),
    "fundraiser_length_mismatch": (tq.fundraiser_length_mismatch, ref.FUNDRAISER_LENGTH_MISMATCH_SQL),
    "dim_text_key_parity": (tq.dim_text_key_parity, ref.DIM_TEXT_KEY_PARITY_SQL),
    "raw_fundraiser_versions": (tq.raw_fundraiser_versions, ref.RAW_FUNDRAISER_VERSIONS_SQL),
    "exact_repeated_donation_lines": (
        tq.exact_repeated_donation_lines,
        ref.EXACT_REPEATED_DONATION_LINES_SQL,
    ),
    "repeated_donation_ids": (tq.repeated_donation_ids, ref.REPEATED_DONATION_IDS_SQL),
    "fund_id_spellings": (tq.fund_id_spellings, ref.FUND_ID_SPELLINGS_SQL),
    "repeated_event_ids_in_files": (tq.repeated_event_ids_in_files, ref.REPEATED_EVENT_IDS_IN_FILES_SQL),
    "event_members_without_fundraiser": (
        tq.event_members_without_fundraiser,
        ref.EVENT_MEMBERS_WITHOUT_FUNDRAISER_SQL,
    ),
    "fundraisers_without_event": (tq.fundraisers_without_event, ref.FUNDRAISERS_WITHOUT_EVENT_SQL),
    "funds_in_multiple_events": (tq.funds_in_multiple_events, ref.FUNDS_IN_MULTIPLE_EVENTS_SQL),
    "event_overlap_pairs": (tq.event_overlap_pairs, ref.EVENT_OVERLAP_PAIRS_SQL),
    "event_summary": (tq.event_summary, ref.EVENT_SUMMARY_SQL),
    "event_monthly_donations": (tq.event_monthly_donations, ref.EVENT_MONTHLY_DONATIONS_SQL),
    "checks_on_unreduced_tables": (tq.checks_on_unreduced_tables, ref.CHECKS_ON_UNREDUCED_TABLES_SQL),
    "raw_null_token_profile": (tq.raw_null_token_profile, ref.RAW_NULL_TOKEN_PROFILE_SQL),
    "curated_null_profile": (tq.curated_null_profile, ref.CURATED_NULL_PROFILE_SQL),
    "cleaning_rejections": (tq.cleaning_rejections, ref.CLEANING_REJECTIONS_SQL),
    "rejected_values": (tq.rejected_values, ref.REJECTED_VALUES_SQL),
    "event_file_records": (tq.event_file_records, ref.EVENT_FILE_RECORDS_SQL),
    "fundraiser_reconciliation": (tq.fundraiser_reconciliation, ref.FUNDRAISER_RECONCILIATION_SQL),
}


# Ids whose first export line is tied between distinct lines: either line may
# be kept, so exact comparison leaves them out (their consistency is tested
# elsewhere).
TIED_IDS_SQL = ref.KEPT_FUNDRAISERS_CTE.join(["WITH ", """
, firsts AS (
  SELECT r.* FROM ranked_fundraisers r
  JOIN (SELECT clean_id, min(idx) AS mi FROM ranked_fundraisers GROUP BY clean_id) m
    ON r.clean_id = m.clean_id AND (r.idx = m.mi OR (m.mi IS NULL AND r.idx IS NULL))
  WHERE r.clean_id IS NOT NULL
)
SELECT clean_id FROM (SELECT DISTINCT * EXCLUDE (rn, idx) FROM firsts) GROUP BY clean_id HAVING count(*) > 1
"""])
KEEP_FIRST = {"dim_fundraisers", "fundraiser_text", "kept_fundraiser_lines", "fundraiser_reconciliation"}
# Counts over kept lines: a tied id may count either line, so these are
# compared only where no id is tied.
TIE_SENSITIVE = {"cleaning_rejections", "curated_null_profile"}


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_reference_sql(spark, name, table_set):
    run, sql = PAIRS[name]
    folder = table_folder(table_set)
    actual = run(spark, folder).collect()
    expected = duckdb_rows(folder, sql)
    if name in KEEP_FIRST:
        tied = {r[0] for r in duckdb_rows(folder, TIED_IDS_SQL)}
        actual = [r for r in actual if r[0] not in tied]
        expected = [r for r in expected if r[0] not in tied]
    if name in TIE_SENSITIVE and duckdb_rows(folder, TIED_IDS_SQL):
        pytest.skip("a fundraiser id is tied between distinct lines")
    assert_same_rows(actual, expected, f"{name} on {table_set}")
