"""Reference SQL (DuckDB dialect) for queries whose result can be stated exactly.

Each constant is one self-contained statement over views named like the
input tables (``donations``, ``fundraisers``, ``event_id_lines``,
``event_folder``).  They restate the cleaning rules independently of the
Spark code and serve as its test: the tests run both and compare results.
Timestamps are returned as UTC wall-clock ``TIMESTAMP`` values.
"""

from __future__ import annotations

from fundflow.schemas import CURATED_SCHEMAS, DONATION_COLUMNS, FUNDRAISER_COLUMNS

# --- Cleaning rules as DuckDB expressions over a column name -----------------

_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"
_TS = (
    r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})"
    r"([+-])([0-9]{2})(?::?([0-9]{2}))?"
)


def _text(c: str) -> str:
    return f"CASE WHEN {c} = '' OR lower({c}) = 'nan' THEN NULL ELSE {c} END"


def _fund_id(c: str) -> str:
    return rf"CASE WHEN regexp_full_match({c}, '[0-9]+(\.0+)?') THEN regexp_extract({c}, '^([0-9]+)', 1) END"


def _double(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '{_NUMBER}([eE][+-]?[0-9]+)?') THEN CAST({c} AS DOUBLE) "
        f"WHEN lower({c}) = 'nan' THEN CAST('NaN' AS DOUBLE) END"
    )


def _whole(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '{_NUMBER}') "
        f"THEN TRY_CAST(TRY_CAST({c} AS DECIMAL(38,0)) AS BIGINT) END"
    )


def _date10(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(substr({c}, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN TRY_CAST(substr({c}, 1, 10) AS DATE) END"
    )


def _bool(c: str) -> str:
    return f"CASE lower({c}) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END"


def _ts(c: str) -> str:
    def g(i: int) -> str:
        return f"regexp_extract({c}, '^{_TS}$', {i})"

    def two(i: int) -> str:
        return f"lpad({g(i)}, 2, '0')"

    text = (
        f"{g(1)} || '-' || {two(2)} || '-' || {two(3)} || ' ' || {two(4)} || ':' || {two(5)} || ':' "
        f"|| {two(6)} || {g(7)} || {g(8)} || ':' || CASE WHEN {g(9)} = '' THEN '00' ELSE {g(9)} END"
    )
    return (
        f"CASE WHEN regexp_full_match({c}, '{_TS}') "
        f"THEN timezone('UTC', TRY_CAST({text} AS TIMESTAMPTZ)) END"
    )


# --- Shared building blocks ----------------------------------------------------

FACT_DONATIONS_CTE = f"""
fact_donations AS (
  SELECT
    {_text('donation_id')} AS donation_id,
    {_fund_id('fund_id')} AS fund_id,
    {_double('amount')} AS amount,
    {_ts('created_at')} AS created_at,
    CAST({_ts('created_at')} AS DATE) AS donation_date,
    {_date10('date_created')} AS fundraiser_date_created,
    {_bool('is_offline')} AS is_offline,
    {_bool('is_anonymous')} AS is_anonymous,
    {_bool('verified')} AS verified,
    {_text('currencycode')} AS currencycode,
    {_text('profile_url')} AS profile_url,
    {_text('name')} AS name,
    {_text('checkout_id')} AS checkout_id
  FROM donations
)"""

KEPT_FUNDRAISERS_CTE = f"""
ranked_fundraisers AS (
  SELECT *,
    {_fund_id('fund_id')} AS clean_id,
    {_whole('__index_0')} AS idx,
    row_number() OVER (
      PARTITION BY {_fund_id('fund_id')}
      ORDER BY {_whole('__index_0')} ASC NULLS LAST
    ) AS rn
  FROM fundraisers
),
kept_fundraisers AS (
  SELECT * FROM ranked_fundraisers WHERE clean_id IS NOT NULL AND rn = 1
),
dim_fundraisers AS (
  SELECT
    clean_id AS fund_id,
    {_date10('date_created')} AS date_created,
    {_whole('N_donors')} AS n_donors,
    {_double('progress')} AS progress,
    {_double('goal')} AS goal,
    {_text('tag')} AS tag,
    {_text('organizer_city')} AS organizer_city,
    {_text('city')} AS city,
    {_text('state')} AS state
  FROM kept_fundraisers
),
fundraiser_text AS (
  SELECT
    clean_id AS fund_id,
    {_text('title')} AS title,
    {_text('description')} AS description,
    {_whole('length')} AS length,
    {_text('url')} AS url,
    {_text('organizer_name')} AS organizer_name
  FROM kept_fundraisers
)"""

_WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_CELL_RE = r""",((?:"(?:[^"]|"")*")?[^,]*)"""
_QUOTED_RE = r"""^"((?:[^"]|"")*)"(.*)$"""

RAW_EVENT_IDS_CTE = f"""
strict_lines AS (
  SELECT source_file, line_no, regexp_replace(line, '\\r$', '') AS record
  FROM event_id_lines
  WHERE regexp_full_match(source_file, 'all_.*fund_ids(\\.csv)?')
),
record_cells AS (
  SELECT source_file, line_no,
    list_filter(
      list_transform(
        regexp_extract_all(',' || record, '{_CELL_RE}', 1),
        lambda c: regexp_replace(
          CASE WHEN regexp_matches(c, '{_QUOTED_RE}')
               THEN replace(regexp_extract(c, '{_QUOTED_RE}', 1), '""', '"') || regexp_extract(c, '{_QUOTED_RE}', 2)
               ELSE c END,
          '^{_WS}+|{_WS}+$', '', 'g')),
      lambda c: c <> '') AS cells
  FROM strict_lines
),
event_records AS (
  SELECT source_file, line_no,
    CASE WHEN len(cells) > 0 THEN cells[len(cells)] END AS candidate
  FROM record_cells
),
classified_records AS (
  SELECT source_file, line_no, candidate,
    CASE WHEN candidate IS NULL THEN 'blank'
         WHEN line_no = 1 AND candidate IN ('0', 'fund_id', 'fund_ids') THEN 'header'
         WHEN NOT regexp_full_match(candidate, '\\p{{Nd}}+(\\.0+)?') THEN 'not_id'
    END AS reason,
    regexp_extract(candidate, '^(\\p{{Nd}}+)', 1) AS fund_id
  FROM event_records
),
raw_event_fund_ids AS (
  SELECT source_file, fund_id FROM classified_records WHERE reason IS NULL
),
event_membership AS (
  SELECT event_id, replace(event_id, '_', ' ') AS event_name, fund_id,
         array_to_string(list_sort(list_distinct(list(source_file))), ';') AS source_files
  FROM (
    SELECT regexp_replace(regexp_replace(regexp_replace(source_file, '\\.csv$', ''), '^all_', ''), '_fund_ids$', '')
             AS event_id, fund_id, source_file
    FROM raw_event_fund_ids
  )
  GROUP BY event_id, fund_id
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


# --- Queries -------------------------------------------------------------------

FACT_DONATIONS_SQL = _with(FACT_DONATIONS_CTE) + "SELECT * FROM fact_donations"

DIM_FUNDRAISERS_SQL = _with(KEPT_FUNDRAISERS_CTE) + "SELECT * FROM dim_fundraisers"

FUNDRAISER_TEXT_SQL = _with(KEPT_FUNDRAISERS_CTE) + "SELECT * FROM fundraiser_text"

KEPT_FUNDRAISER_LINES_SQL = _with(KEPT_FUNDRAISERS_CTE) + """
SELECT clean_id AS fund_id, count(*) AS lines, count(idx) AS numbered_lines,
       max(CASE WHEN rn = 1 THEN __index_0 END) AS kept_index
FROM ranked_fundraisers
WHERE clean_id IS NOT NULL
GROUP BY clean_id
HAVING count(*) > 1"""

RAW_EVENT_FUND_IDS_SQL = _with(RAW_EVENT_IDS_CTE) + "SELECT * FROM raw_event_fund_ids"

EVENT_MEMBERSHIP_SQL = _with(RAW_EVENT_IDS_CTE) + "SELECT * FROM event_membership ORDER BY event_id, fund_id"

EVENT_LINE_REJECTIONS_SQL = _with(RAW_EVENT_IDS_CTE) + """
SELECT source_file, reason, count(*) AS records
FROM classified_records WHERE reason IS NOT NULL
GROUP BY source_file, reason"""

EVENT_FILE_SELECTION_SQL = r"""
SELECT file_name,
       regexp_full_match(file_name, 'all_.*fund_ids(\.csv)?') AS strict,
       starts_with(file_name, 'all_') AND strpos(substr(file_name, 5), 'fund_ids') > 0 AS loose
FROM event_folder"""

EVENT_NAMES_SQL = r"""
SELECT file_name, event_id, replace(event_id, '_', ' ') AS event_name
FROM (
  SELECT file_name,
         regexp_replace(regexp_replace(regexp_replace(file_name, '\.csv$', ''), '^all_', ''), '_fund_ids$', '')
           AS event_id
  FROM event_folder
  WHERE regexp_full_match(file_name, 'all_.*fund_ids(\.csv)?')
)"""

VALIDATION_REPORT_SQL = _with(FACT_DONATIONS_CTE, KEPT_FUNDRAISERS_CTE, RAW_EVENT_IDS_CTE) + """
SELECT 'fact_donations_rows' AS check_name, (SELECT count(*) FROM fact_donations) AS value
UNION ALL SELECT 'dim_fundraisers_rows', (SELECT count(*) FROM dim_fundraisers)
UNION ALL SELECT 'fundraiser_text_rows', (SELECT count(*) FROM fundraiser_text)
UNION ALL SELECT 'event_membership_rows', (SELECT count(*) FROM event_membership)
UNION ALL SELECT 'duplicate_event_memberships',
  (SELECT count(*) FROM (SELECT event_id, fund_id FROM event_membership GROUP BY ALL HAVING count(*) > 1))
UNION ALL SELECT 'donations_missing_fund_id', (SELECT count(*) FROM fact_donations WHERE fund_id IS NULL)
UNION ALL SELECT 'donations_missing_amount', (SELECT count(*) FROM fact_donations WHERE amount IS NULL)
UNION ALL SELECT 'donations_missing_created_at', (SELECT count(*) FROM fact_donations WHERE created_at IS NULL)
UNION ALL SELECT 'fundraisers_missing_fund_id', (SELECT count(*) FROM dim_fundraisers WHERE fund_id IS NULL)
UNION ALL SELECT 'fundraiser_ids_with_duplicates',
  (SELECT count(*) FROM (SELECT fund_id FROM dim_fundraisers GROUP BY fund_id HAVING count(*) > 1))
UNION ALL SELECT 'donation_funds_without_fundraiser',
  (SELECT count(*) FROM (SELECT DISTINCT fund_id FROM fact_donations WHERE fund_id IS NOT NULL
                         EXCEPT SELECT fund_id FROM dim_fundraisers))"""

DONATION_FUNDS_WITHOUT_FUNDRAISER_SQL = _with(FACT_DONATIONS_CTE, KEPT_FUNDRAISERS_CTE) + """
SELECT count(*) AS orphan_funds FROM (
  SELECT DISTINCT fund_id FROM fact_donations WHERE fund_id IS NOT NULL
  EXCEPT SELECT fund_id FROM dim_fundraisers)"""

ORPHAN_FUNDS_SQL = _with(FACT_DONATIONS_CTE, KEPT_FUNDRAISERS_CTE) + """
SELECT fund_id, count(*) AS donations, min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM fact_donations
WHERE fund_id IS NOT NULL AND fund_id NOT IN (SELECT fund_id FROM dim_fundraisers)
GROUP BY fund_id"""

ANONYMOUS_DONATIONS_WITH_NAMES_SQL = _with(FACT_DONATIONS_CTE) + """
SELECT count(*) FILTER (WHERE is_anonymous) AS anonymous,
       count(*) FILTER (WHERE is_anonymous AND name IS NOT NULL AND name <> 'Anonymous') AS with_name,
       count(*) FILTER (WHERE is_anonymous AND profile_url IS NOT NULL) AS with_profile
FROM fact_donations"""

FUND_DONATION_SUMMARY_SQL = _with(FACT_DONATIONS_CTE, KEPT_FUNDRAISERS_CTE) + """
SELECT fund_id, count(*) AS donations, count(DISTINCT profile_url) AS donors,
       count(DISTINCT currencycode) AS currencies,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at,
       fund_id IN (SELECT fund_id FROM dim_fundraisers) AS has_record
FROM fact_donations WHERE fund_id IS NOT NULL
GROUP BY fund_id"""

REPEAT_DONORS_SQL = _with(FACT_DONATIONS_CTE) + """
SELECT profile_url, count(DISTINCT fund_id) AS funds, count(*) AS donations
FROM fact_donations WHERE profile_url IS NOT NULL
GROUP BY profile_url HAVING count(DISTINCT fund_id) >= 2"""

CURRENCY_MIX_PER_FUND_SQL = _with(FACT_DONATIONS_CTE) + """
SELECT fund_id, count(DISTINCT currencycode) AS currencies,
       array_to_string(list_sort(list_distinct(list(currencycode))), ',') AS codes
FROM fact_donations WHERE fund_id IS NOT NULL AND currencycode IS NOT NULL
GROUP BY fund_id HAVING count(DISTINCT currencycode) >= 2"""

FUND_CURRENCY_TOTALS_SQL = _with(FACT_DONATIONS_CTE) + """
SELECT fund_id, currencycode, count(*) AS donations,
       count(*) FILTER (WHERE amount IS NOT NULL AND NOT isnan(amount)) AS amounted,
       coalesce(sum(amount) FILTER (WHERE amount IS NOT NULL AND NOT isnan(amount)), 0.0) AS amount_total,
       max(amount) FILTER (WHERE amount IS NOT NULL AND NOT isnan(amount)) AS amount_max
FROM fact_donations WHERE fund_id IS NOT NULL
GROUP BY fund_id, currencycode"""

DONATIONS_PER_DAY_SQL = _with(FACT_DONATIONS_CTE) + """
SELECT donation_date, count(*) AS donations, count(DISTINCT fund_id) AS funds,
       count(*) FILTER (WHERE amount IS NOT NULL AND NOT isnan(amount)) AS with_amount
FROM fact_donations WHERE donation_date IS NOT NULL
GROUP BY donation_date"""

DONATIONS_PER_LOCAL_DAY_SQL = _with(FACT_DONATIONS_CTE) + """
SELECT CAST(timezone('America/Chicago', timezone('UTC', created_at)) AS DATE) AS local_date,
       count(*) AS donations
FROM fact_donations WHERE created_at IS NOT NULL
GROUP BY 1"""

DONATIONS_PER_CURRENCY_SQL = _with(FACT_DONATIONS_CTE) + """
SELECT currencycode, count(*) AS donations,
       count(*) FILTER (WHERE is_anonymous) AS anonymous,
       count(*) FILTER (WHERE is_offline) AS offline
FROM fact_donations GROUP BY currencycode"""

TOP_FUNDS_BY_DONATIONS_SQL = _with(FACT_DONATIONS_CTE, KEPT_FUNDRAISERS_CTE) + """
SELECT CAST(row_number() OVER (ORDER BY donations DESC, fund_id ASC) AS INTEGER) AS rank,
       fund_id, donations, fund_id IN (SELECT fund_id FROM dim_fundraisers) AS has_record
FROM (SELECT fund_id, count(*) AS donations FROM fact_donations WHERE fund_id IS NOT NULL GROUP BY fund_id)
ORDER BY rank LIMIT 10"""

DONATIONS_BEFORE_FUNDRAISER_CREATED_SQL = _with(FACT_DONATIONS_CTE) + """
SELECT fund_id, count(*) AS early, min(donation_date) AS first_date
FROM fact_donations
WHERE fund_id IS NOT NULL AND donation_date < fundraiser_date_created
GROUP BY fund_id"""

DONATIONS_ENRICHED_SQL = _with(FACT_DONATIONS_CTE, KEPT_FUNDRAISERS_CTE) + """
SELECT f.donation_id, f.fund_id, f.amount, f.currencycode, f.donation_date, d.tag, d.state, d.city, d.goal
FROM fact_donations f LEFT JOIN dim_fundraisers d ON f.fund_id = d.fund_id"""

FUNDRAISERS_BY_TAG_STATE_SQL = _with(KEPT_FUNDRAISERS_CTE) + """
SELECT tag, state, count(*) AS fundraisers,
       count(*) FILTER (WHERE goal IS NOT NULL AND NOT isnan(goal)) AS with_goal
FROM dim_fundraisers GROUP BY tag, state"""

FUNDRAISER_LENGTH_MISMATCH_SQL = _with(KEPT_FUNDRAISERS_CTE) + """
SELECT fund_id, length, CAST(length(description) AS BIGINT) AS chars
FROM fundraiser_text
WHERE length IS NOT NULL AND description IS NOT NULL AND length <> length(description)"""

DIM_TEXT_KEY_PARITY_SQL = _with(KEPT_FUNDRAISERS_CTE) + """
SELECT (SELECT count(*) FROM (SELECT fund_id FROM dim_fundraisers EXCEPT SELECT fund_id FROM fundraiser_text)) AS dim_only,
       (SELECT count(*) FROM (SELECT fund_id FROM fundraiser_text EXCEPT SELECT fund_id FROM dim_fundraisers)) AS text_only,
       (SELECT count(*) FROM (SELECT fund_id FROM dim_fundraisers INTERSECT SELECT fund_id FROM fundraiser_text)) AS both"""

RAW_FUNDRAISER_VERSIONS_SQL = _with(KEPT_FUNDRAISERS_CTE) + """
SELECT clean_id AS fund_id, count(*) AS lines,
       count(DISTINCT (__index_0, fund_id, title, tag, description, date_created, organizer_name,
                       organizer_city, N_donors, progress, goal, url, city, state, length)) AS distinct_lines,
       count(DISTINCT fund_id) AS spellings
FROM ranked_fundraisers WHERE clean_id IS NOT NULL
GROUP BY clean_id HAVING count(*) > 1"""

EXACT_REPEATED_DONATION_LINES_SQL = """
SELECT lines, distinct_lines, lines - distinct_lines AS surplus_lines
FROM (SELECT (SELECT count(*) FROM donations) AS lines,
             (SELECT count(*) FROM (SELECT DISTINCT * FROM donations)) AS distinct_lines)"""

REPEATED_DONATION_IDS_SQL = _with(FACT_DONATIONS_CTE) + """
SELECT donation_id, count(*) AS rows, count(DISTINCT fact_donations) AS distinct_rows
FROM fact_donations WHERE donation_id IS NOT NULL
GROUP BY donation_id HAVING count(*) > 1"""

FUND_ID_SPELLINGS_SQL = """
WITH ids AS (
  SELECT fund_id AS raw, 1 AS d, 0 AS f FROM donations
  UNION ALL SELECT fund_id, 0, 1 FROM fundraisers
), cleaned AS (
  SELECT """ + _fund_id("raw") + """ AS fund_id, raw, d, f FROM ids
)
SELECT fund_id, count(DISTINCT raw) AS spellings, sum(d) AS donation_rows, sum(f) AS fundraiser_rows
FROM cleaned WHERE fund_id IS NOT NULL
GROUP BY fund_id HAVING count(DISTINCT raw) >= 2"""

REPEATED_EVENT_IDS_IN_FILES_SQL = _with(RAW_EVENT_IDS_CTE) + """
SELECT source_file, fund_id, count(*) AS occurrences
FROM raw_event_fund_ids GROUP BY source_file, fund_id HAVING count(*) > 1"""

EVENT_MEMBERS_WITHOUT_FUNDRAISER_SQL = _with(KEPT_FUNDRAISERS_CTE, RAW_EVENT_IDS_CTE) + """
SELECT event_id, fund_id, source_files FROM event_membership
WHERE fund_id NOT IN (SELECT fund_id FROM dim_fundraisers)"""

FUNDRAISERS_WITHOUT_EVENT_SQL = _with(KEPT_FUNDRAISERS_CTE, RAW_EVENT_IDS_CTE) + """
SELECT count(*) AS fundraisers,
       count(*) FILTER (WHERE fund_id IN (SELECT fund_id FROM event_membership)) AS in_events,
       count(*) FILTER (WHERE fund_id NOT IN (SELECT fund_id FROM event_membership)) AS not_in_events
FROM dim_fundraisers"""

FUNDS_IN_MULTIPLE_EVENTS_SQL = _with(RAW_EVENT_IDS_CTE) + """
SELECT fund_id, count(DISTINCT event_id) AS events,
       array_to_string(list_sort(list_distinct(list(event_id))), ';') AS event_ids
FROM event_membership GROUP BY fund_id HAVING count(DISTINCT event_id) >= 2"""

EVENT_OVERLAP_PAIRS_SQL = _with(RAW_EVENT_IDS_CTE) + """
SELECT a.event_id AS event_a, b.event_id AS event_b, count(*) AS shared,
       (SELECT count(*) FROM event_membership m WHERE m.event_id = a.event_id) AS funds_a,
       (SELECT count(*) FROM event_membership m WHERE m.event_id = b.event_id) AS funds_b
FROM event_membership a JOIN event_membership b ON a.fund_id = b.fund_id AND a.event_id < b.event_id
GROUP BY a.event_id, b.event_id"""

EVENT_SUMMARY_SQL = _with(FACT_DONATIONS_CTE, KEPT_FUNDRAISERS_CTE, RAW_EVENT_IDS_CTE) + """
SELECT m.event_id,
       (SELECT count(DISTINCT f) FROM (SELECT unnest(string_split(source_files, ';')) AS f
                                       FROM event_membership x WHERE x.event_id = m.event_id)) AS files,
       count(*) AS funds,
       count(*) FILTER (WHERE m.fund_id IN (SELECT fund_id FROM dim_fundraisers)) AS funds_with_record,
       count(*) FILTER (WHERE strpos(source_files, ';') > 0) AS multi_file_funds,
       coalesce(sum((SELECT count(*) FROM fact_donations d WHERE d.fund_id = m.fund_id)), 0) AS donations
FROM event_membership m GROUP BY m.event_id"""

EVENT_MONTHLY_DONATIONS_SQL = _with(FACT_DONATIONS_CTE, RAW_EVENT_IDS_CTE) + """
SELECT m.event_id, CAST(date_trunc('month', d.donation_date) AS DATE) AS month, count(*) AS donations
FROM event_membership m JOIN fact_donations d ON m.fund_id = d.fund_id
WHERE d.donation_date IS NOT NULL
GROUP BY 1, 2"""

CHECKS_ON_UNREDUCED_TABLES_SQL = _with(RAW_EVENT_IDS_CTE) + """,
unreduced_dim AS (SELECT """ + _fund_id("fund_id") + """ AS fund_id FROM fundraisers),
unreduced_links AS (
  SELECT regexp_replace(regexp_replace(regexp_replace(source_file, '\\.csv$', ''), '^all_', ''), '_fund_ids$', '')
           AS event_id, fund_id
  FROM raw_event_fund_ids)
SELECT 'fundraisers_missing_fund_id' AS check_name,
       (SELECT count(*) FROM unreduced_dim WHERE fund_id IS NULL) AS value
UNION ALL SELECT 'fundraiser_ids_with_duplicates',
  (SELECT count(*) FROM (SELECT fund_id FROM unreduced_dim GROUP BY fund_id HAVING count(*) > 1))
UNION ALL SELECT 'duplicate_event_memberships',
  (SELECT count(*) FROM (SELECT event_id, fund_id FROM unreduced_links GROUP BY ALL HAVING count(*) > 1))"""


# --- Profiles and rejections, generated from the column lists -------------------

def _real(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} <> '' AND lower({c}) <> 'nan')"


def _q(c: str) -> str:
    return f'"{c}"'


_RAW_COLUMNS = {"donations": DONATION_COLUMNS, "fundraisers": FUNDRAISER_COLUMNS}

RAW_NULL_TOKEN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS cells, "
    f"count(*) FILTER (WHERE {_q(c)} IS NULL) AS nulls, "
    f"count(*) FILTER (WHERE {_q(c)} = '') AS empties, "
    f"count(*) FILTER (WHERE lower({_q(c)}) = 'nan') AS nan_tokens, "
    f"count(*) FILTER (WHERE regexp_full_match({_q(c)}, ' +')) AS spaces_only FROM {t}"
    for t, cols in _RAW_COLUMNS.items()
    for c in cols
)

_CURATED_COLUMNS = {name: schema.fieldNames() for name, schema in CURATED_SCHEMAS.items()}

CURATED_NULL_PROFILE_SQL = _with(FACT_DONATIONS_CTE, KEPT_FUNDRAISERS_CTE, RAW_EVENT_IDS_CTE) + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM {t}"
    for t, cols in _CURATED_COLUMNS.items()
    for c in cols
)

# (cleaned column, raw source column, cleaning rule) per table.
_FACT_RULES = [
    ("donation_id", "donation_id", _text), ("fund_id", "fund_id", _fund_id), ("amount", "amount", _double),
    ("created_at", "created_at", _ts), ("donation_date", "created_at", _ts),
    ("fundraiser_date_created", "date_created", _date10), ("is_offline", "is_offline", _bool),
    ("is_anonymous", "is_anonymous", _bool), ("verified", "verified", _bool),
    ("currencycode", "currencycode", _text), ("profile_url", "profile_url", _text), ("name", "name", _text),
    ("checkout_id", "checkout_id", _text),
]
_DIM_RULES = [
    ("date_created", "date_created", _date10), ("n_donors", "N_donors", _whole), ("progress", "progress", _double),
    ("goal", "goal", _double), ("tag", "tag", _text), ("organizer_city", "organizer_city", _text),
    ("city", "city", _text), ("state", "state", _text),
]
_TEXT_RULES = [
    ("title", "title", _text), ("description", "description", _text), ("length", "length", _whole),
    ("url", "url", _text), ("organizer_name", "organizer_name", _text),
]


def _rejection_rows(table: str, source: str, rules) -> list[str]:
    return [
        f"SELECT '{table}' AS table_name, '{name}' AS column_name, "
        f"count(*) FILTER (WHERE {_real(raw)} AND ({rule(raw)}) IS NULL) AS rejected FROM {source}"
        for name, raw, rule in rules
    ]


CLEANING_REJECTIONS_SQL = _with(KEPT_FUNDRAISERS_CTE) + "\nUNION ALL\n".join(
    _rejection_rows("fact_donations", "donations", _FACT_RULES)
    + _rejection_rows("dim_fundraisers", "kept_fundraisers", _DIM_RULES)
    + _rejection_rows("fundraiser_text", "kept_fundraisers", _TEXT_RULES)
)

_REJECTABLE = [
    ("fund_id", _fund_id), ("amount", _double), ("created_at", _ts), ("date_created", _date10),
    ("is_offline", _bool), ("is_anonymous", _bool), ("verified", _bool),
]

REJECTED_VALUES_SQL = "SELECT column_name, raw_value, count(*) AS rows FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS raw_value FROM donations WHERE {_real(c)} AND ({rule(c)}) IS NULL"
    for c, rule in _REJECTABLE
) + "\n) GROUP BY column_name, raw_value"


EVENT_FILE_RECORDS_SQL = _with(RAW_EVENT_IDS_CTE) + """
SELECT source_file, line_no, line_no = 1 AS first_line, candidate,
       CASE WHEN reason IS NULL THEN fund_id END AS fund_id, reason
FROM classified_records"""

FUNDRAISER_RECONCILIATION_SQL = _with(FACT_DONATIONS_CTE, KEPT_FUNDRAISERS_CTE) + """
SELECT d.fund_id, d.n_donors,
       coalesce(a.donors_seen, 0) AS donors_seen,
       coalesce(a.donations, 0) AS donations,
       d.progress,
       CASE WHEN a.currencies = 1 THEN a.currency END AS currency,
       CASE WHEN a.currencies = 1 THEN coalesce(a.donated, 0.0) END AS donated,
       d.progress - CASE WHEN a.currencies = 1 THEN coalesce(a.donated, 0.0) END AS progress_gap
FROM dim_fundraisers d
LEFT JOIN (
  SELECT fund_id, count(*) AS donations, count(DISTINCT profile_url) AS donors_seen,
         count(DISTINCT currencycode) AS currencies, min(currencycode) AS currency,
         sum(amount) FILTER (WHERE amount IS NOT NULL AND NOT isnan(amount)) AS donated
  FROM fact_donations WHERE fund_id IS NOT NULL GROUP BY fund_id
) a USING (fund_id)"""
