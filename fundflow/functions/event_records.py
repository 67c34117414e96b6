"""Rules for event id files: file names, CSV records and the id in each record.

An event id file is named ``all_<event>_fund_ids`` (with or without ``.csv``)
and lists one fundraiser id per CSV record; the id is the last non-blank cell.
Each record is parsed on its own with built-in array and regex functions, so a
file never has to fit in one row or one task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# The strict import rule: the whole name is 'all_', any characters, 'fund_ids',
# then optionally '.csv'.  Case-sensitive, no trimming.
STRICT_EVENT_FILE = r"(?s)\Aall_.*fund_ids(?:\.csv)?\z"

# One CSV cell, preceded by its comma: an optional double-quoted part (inner
# quotes doubled), then unquoted text up to the next comma.  A quoted part that
# is never closed runs to the end.
CELL = r',((?:"[^"]*+(?:""[^"]*+)*+(?:"|\z))?[^,]*+)'
QUOTED_CELL = r'(?s)\A"([^"]*+(?:""[^"]*+)*+)(?:"(.*))?\z'

# One record of a file's text with its line feed: cells as above, split at commas.
_CELL_IN_FILE = r'(?:"[^"]*+(?:""[^"]*+)*+(?:"|\z))?[^,\n]*+'
RECORD = rf"(?!\z)({_CELL_IN_FILE}(?:,{_CELL_IN_FILE})*+)(?:\n|\z)"

# Unicode white space as str.strip() treats it: the White_Space property plus
# the four information-separator controls U+001C to U+001F.
WHITE_SPACE = r"[\s\x{1C}-\x{1F}]"
STRIP_EDGES = r"(?U)\A" + WHITE_SPACE + r"+|" + WHITE_SPACE + r"+\z"

# A fundraiser id in an event file: decimal digits of any script, optionally
# followed by '.' and one or more '0'.
LIST_ID = r"(?U)\A(\d+)(?:\.0+)?\z"

# Candidates that mark record 1 as a header line.
HEADER_TOKENS = ["0", "fund_id", "fund_ids"]


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_strict_event_file(name: ColumnOrName) -> Column:
    """True for names the import accepts as event id lists."""
    return _col(name).rlike(STRICT_EVENT_FILE)


def is_loose_event_file(name: ColumnOrName) -> Column:
    """True when the name starts with 'all_' and 'fund_ids' occurs after that prefix."""
    n = _col(name)
    return n.startswith("all_") & (F.locate("fund_ids", n, 5) > 0)


def event_id_from_file_name(name: ColumnOrName) -> Column:
    """Strip a final '.csv', then a leading 'all_', then a final '_fund_ids', each at most once."""
    n = F.regexp_replace(_col(name), r"\.csv\z", "")
    n = F.regexp_replace(n, r"\Aall_", "")
    return F.regexp_replace(n, r"_fund_ids\z", "")


def listed_files(source_files: Column) -> Column:
    """The file names that a membership row's ``source_files`` joins with semicolons.

    Names may hold semicolons themselves, so a name ends only where its
    ending is followed by the beginning of another.
    """
    return F.split(source_files, r"(?:(?<=fund_ids)|(?<=fund_ids\.csv));(?=all_)")


def event_name(event_id: ColumnOrName) -> Column:
    """The event id with every '_' turned into a space."""
    return F.translate(_col(event_id), "_", " ")


def record_text(line: ColumnOrName) -> Column:
    """A line without the CR of a CR LF record end."""
    return F.regexp_replace(_col(line), r"\r\z", "")


def raw_cells(record: ColumnOrName) -> Column:
    """The cells of one CSV record as they are written, quotes included."""
    return F.regexp_extract_all(F.concat(F.lit(","), _col(record)), F.lit(CELL), 1)


def unquoted(cell: Column) -> Column:
    """The text of a cell: without its quotes, inner quotes undoubled."""
    inner = F.regexp_extract(cell, QUOTED_CELL, 1)
    rest = F.regexp_extract(cell, QUOTED_CELL, 2)
    # Most cells have no quotes but those around them, and need no pattern.
    plain = cell.startswith('"') & (F.locate('"', cell, 2) == F.length(cell))
    return (
        F.when(~cell.startswith('"'), cell)
        .when(plain, F.substring(cell, F.lit(2), F.length(cell) - 2))
        .when(cell.rlike(QUOTED_CELL), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest))
        .otherwise(cell)
    )


def record_cells(record: ColumnOrName, strip: bool = True) -> Column:
    """The cells of one CSV record: unquoted, inner quotes undoubled, then (by default) stripped."""
    if not strip:
        return F.transform(raw_cells(record), unquoted)
    return F.transform(raw_cells(record), lambda cell: F.regexp_replace(unquoted(cell), STRIP_EDGES, ""))


def last_nonblank_cell(record: ColumnOrName) -> Column:
    """The last cell that is not empty after stripping, or NULL when every cell is blank."""
    cells = F.filter(record_cells(record), lambda cell: cell != F.lit(""))
    return F.try_element_at(cells, F.lit(-1))


def list_id(candidate: ColumnOrName) -> Column:
    """The id in a candidate cell ('123' and '123.0' give '123'), or NULL when it is not an id."""
    return F.nullif(F.regexp_extract(_col(candidate), LIST_ID, 1), F.lit(""))
