"""Event id files: selection, names, id extraction, rejections and membership.

Inputs are DataFrames, so the same code serves files read from a folder
(``fundflow.sources.event_files``) and line tables that are already loaded:

* a folder listing with ``file_name`` (and optionally ``modified_at``);
* event records with ``source_file``, ``line`` (the record's text without its
  final line feed) and either ``line_no`` (from 1) or a ``first_line`` flag.

Records are parsed independently with built-in functions; only record 1 of a
file is special (a header may be skipped).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundflow.functions.event_records import (
    HEADER_TOKENS,
    event_id_from_file_name,
    event_name,
    is_loose_event_file,
    is_strict_event_file,
    last_nonblank_cell,
    list_id,
    record_text,
)

# Reasons a record yields no id.
BLANK = "blank"
HEADER = "header"
NOT_ID = "not_id"


def event_file_selection(folder: DataFrame) -> DataFrame:
    """Every folder file with its strict (import) and loose (read) verdicts."""
    return folder.select(
        "file_name",
        is_strict_event_file("file_name").alias("strict"),
        is_loose_event_file("file_name").alias("loose"),
    )


def strict_files(folder: DataFrame) -> DataFrame:
    """Folder rows whose names pass the strict rule; only these are event id lists."""
    return folder.where(is_strict_event_file("file_name"))


def event_names(folder: DataFrame) -> DataFrame:
    """Event id and display name of every strict file, empty files included."""
    return strict_files(folder).select(
        "file_name",
        event_id_from_file_name("file_name").alias("event_id"),
        event_name(event_id_from_file_name("file_name")).alias("event_name"),
    )


def event_records(lines: DataFrame, loose: bool = False) -> DataFrame:
    """Each record of a strict file: where it is, its candidate cell, and its id or the reason it has none.

    With ``loose``, files that only pass the looser read rule count too.

    Columns: source_file, line_no (NULL when the lines carry only a
    first-line flag), first_line, candidate, fund_id, reason.
    """
    has_numbers = "line_no" in lines.columns
    first = F.col("first_line") if "first_line" in lines.columns else F.col("line_no") == 1
    line_no = F.col("line_no") if has_numbers else F.lit(None).cast("bigint")
    candidate = last_nonblank_cell(record_text("line"))
    accepted = is_loose_event_file if loose else is_strict_event_file
    # Taken out of an array, the cell is looked for once; else it would be for each use below and in later filters.
    records = lines.where(accepted("source_file")).select(
        "source_file", line_no.alias("line_no"), first.alias("first_line"), F.explode(F.array(candidate)).alias("candidate")
    )
    cand = F.col("candidate")
    fund_id = list_id(cand)
    reason = (
        F.when(cand.isNull(), F.lit(BLANK))
        .when(F.col("first_line") & cand.isin(HEADER_TOKENS), F.lit(HEADER))
        .when(fund_id.isNull(), F.lit(NOT_ID))
    )
    return records.select(
        "source_file",
        "line_no",
        "first_line",
        "candidate",
        F.when(reason.isNull(), fund_id).alias("fund_id"),
        reason.alias("reason"),
    )


def raw_event_fund_ids(lines: DataFrame, loose: bool = False) -> DataFrame:
    """One (source_file, fund_id) row per accepted record of a strict (or loose) file; repeats kept."""
    return event_records(lines, loose).where(F.col("reason").isNull()).select("source_file", "fund_id")


def event_line_rejections(lines: DataFrame) -> DataFrame:
    """Records of strict files that yield no id, counted per file and reason."""
    return (
        event_records(lines)
        .where(F.col("reason").isNotNull())
        .groupBy("source_file", "reason")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def raw_ids_per_file(folder: DataFrame, raw_ids: DataFrame) -> DataFrame:
    """Rows of the raw event id table per strict file, 0 for files without ids (empty files included)."""
    counts = raw_ids.groupBy("source_file").agg(F.count(F.lit(1)).alias("row_count"))
    files = strict_files(folder).select(F.col("file_name").alias("source_file"))
    return files.join(counts, "source_file", "left").select(
        "source_file", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")
    )


def membership_links(raw_ids: DataFrame) -> DataFrame:
    """Distinct (event_id, fund_id) links with the sorted, ';'-joined names of the files listing them.

    ``collect_set`` is combined map-side, so a link repeated many times costs
    one set per partition; the set holds at most the files of one event.
    """
    return (
        raw_ids.select(
            event_id_from_file_name("source_file").alias("event_id"), "fund_id", "source_file"
        )
        .groupBy("event_id", "fund_id")
        .agg(F.array_join(F.array_sort(F.collect_set("source_file")), ";").alias("source_files"))
        .select("event_id", event_name("event_id").alias("event_name"), "fund_id", "source_files")
    )


def event_membership(raw_ids: DataFrame) -> DataFrame:
    """Membership rows ordered by event_id, then fund_id, both by code point."""
    return membership_links(raw_ids).orderBy("event_id", "fund_id")
