"""Column -> Column rules: cell cleaning and event id file parsing."""

from fundflow.functions.clean import (
    clean_bool,
    clean_fund_id,
    clean_text,
    date_prefix,
    is_null_token,
    is_real_text,
    local_date,
    offset_timestamp,
    parse_double,
    parse_whole_number,
    utc_date,
)
from fundflow.functions.event_records import (
    event_id_from_file_name,
    event_name,
    is_loose_event_file,
    is_strict_event_file,
    last_nonblank_cell,
    list_id,
    record_cells,
    record_text,
)

__all__ = [
    "clean_bool",
    "clean_fund_id",
    "clean_text",
    "date_prefix",
    "event_id_from_file_name",
    "event_name",
    "is_loose_event_file",
    "is_null_token",
    "is_real_text",
    "is_strict_event_file",
    "last_nonblank_cell",
    "list_id",
    "local_date",
    "offset_timestamp",
    "parse_double",
    "parse_whole_number",
    "record_cells",
    "record_text",
    "utc_date",
]
