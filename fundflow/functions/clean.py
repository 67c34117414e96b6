"""Cleaning rules for raw export cells, as Column -> Column functions.

All rules are built-in expressions, so they run inside whole-stage codegen and
never send rows to Python.  Each takes a column (or column name) holding the
raw text of one CSV cell and returns the cleaned, typed value or NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Whole-string patterns (Java regex): \A and \z anchor the full text, because
# Java's $ would also match before a final line break.
TABLE_ID = r"\A([0-9]+)(?:\.0+)?\z"
DECIMAL_NUMBER = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
WHOLE_OR_DECIMAL = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)\z"
ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
OFFSET_TIMESTAMP = (
    r"\A([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})"
    r"([+-])([0-9]{2})(?::?([0-9]{2}))?\z"
)
# The common shape of OFFSET_TIMESTAMP (two-digit fields), rewritten to
# 'YYYY-MM-DD HH:MM:SS+HH:MM' with one replacement.
TWO_DIGIT_TIMESTAMP = (
    r"\A([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})([+-][0-9]{2})(?::?([0-9]{2}))?\z"
)
NAN_TOKEN = r"(?i)\Anan\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_null_token(c: ColumnOrName) -> Column:
    """True when the cell is NULL, empty, or 'nan' in any case."""
    c = _col(c)
    return c.isNull() | (c == F.lit("")) | (F.lower(c) == F.lit("nan"))


def clean_text(c: ColumnOrName) -> Column:
    """'' and 'nan' in any case become NULL; any other text is kept unchanged (nothing trimmed)."""
    c = _col(c)
    return F.when(~is_null_token(c), c)


def clean_fund_id(c: ColumnOrName) -> Column:
    """ASCII digits, optionally followed by '.' and one or more '0', give the digits; else NULL.

    Leading zeros stay, so '00123' and '123' are different ids, while '123'
    and '123.000' are the same id.  Ids are never cast to numbers.
    """
    return F.nullif(F.regexp_extract(_col(c), TABLE_ID, 1), F.lit(""))


def clean_bool(c: ColumnOrName) -> Column:
    """'true' or 'false' in any case; anything else is NULL."""
    low = F.lower(_col(c))
    return F.when(low == F.lit("true"), F.lit(True)).when(low == F.lit("false"), F.lit(False))


def parse_double(c: ColumnOrName) -> Column:
    """A decimal number (sign, fraction and exponent allowed) as double.

    'nan' in any case is NaN, not NULL; any other text ('$5', '1,000', '1d',
    '0x1p3', '') is NULL.
    """
    c = _col(c)
    return (
        F.when(c.rlike(DECIMAL_NUMBER), c.try_cast("double"))
        .when(c.rlike(NAN_TOKEN), F.lit(float("nan")))
        .cast("double")
    )


def parse_whole_number(c: ColumnOrName) -> Column:
    """Digits, or decimal text rounded half away from zero ('12.0' is 12, '12.5' is 13), as bigint.

    Any other text, or a value outside the bigint range, is NULL.
    """
    c = _col(c)
    return F.when(
        c.rlike(WHOLE_OR_DECIMAL), c.try_cast("decimal(38,0)").try_cast("bigint")
    ).cast("bigint")


def date_prefix(c: ColumnOrName) -> Column:
    """The first 10 characters as a date when they form a valid YYYY-MM-DD date, else NULL.

    Time and offset after the date are ignored; impossible dates such as
    2019-02-30 and partial dates such as 2019-09 are NULL.
    """
    head = F.substring(_col(c), 1, 10)
    return F.when(head.rlike(ISO_DATE), head.try_cast("date")).cast("date")


def offset_timestamp(c: ColumnOrName) -> Column:
    """Date, 'T' or space, time, then a UTC offset (+HH, +HHMM or +HH:MM), read as that instant.

    Text without an offset, with fractional seconds, with 'Z', or naming an
    impossible date or time is NULL.
    """
    c = _col(c)
    # Fast path: one match and one rewrite; a missing offset minute group is
    # empty, so '+05' becomes '+05:' and gets its '00' appended.
    canonical = F.regexp_replace(c, TWO_DIGIT_TIMESTAMP, "$1 $2$3:$4")
    canonical = F.when(canonical.endswith(":"), F.concat(canonical, F.lit("00"))).otherwise(canonical)

    def part(i: int) -> Column:
        return F.regexp_extract(c, OFFSET_TIMESTAMP, i)

    def two(i: int) -> Column:
        return F.lpad(part(i), 2, "0")

    minutes = F.regexp_extract(c, OFFSET_TIMESTAMP, 9)
    text = F.concat(
        part(1), F.lit("-"), two(2), F.lit("-"), two(3), F.lit(" "),
        two(4), F.lit(":"), two(5), F.lit(":"), two(6),
        part(7), part(8), F.lit(":"), F.when(minutes == "", F.lit("00")).otherwise(minutes),
    )
    return (
        F.when(c.rlike(TWO_DIGIT_TIMESTAMP), canonical.try_cast("timestamp"))
        .when(c.rlike(OFFSET_TIMESTAMP), text.try_cast("timestamp"))
        .cast("timestamp")
    )


def local_date(ts: ColumnOrName, tz: str = "UTC") -> Column:
    """Calendar date of an instant in time zone ``tz`` (daylight saving applied).

    Computed from epoch seconds, so the result does not depend on the
    session time zone.
    """
    shifted = F.from_utc_timestamp(_col(ts), tz) if tz != "UTC" else _col(ts)
    return F.date_from_unix_date(F.floor(F.unix_seconds(shifted) / F.lit(86400)).cast("int"))


def utc_date(ts: ColumnOrName) -> Column:
    """Calendar date of an instant in UTC."""
    return local_date(ts, "UTC")


def is_real_text(c: ColumnOrName) -> Column:
    """True when a raw cell holds text other than NULL, '' or 'nan' in any case."""
    return ~is_null_token(c)
