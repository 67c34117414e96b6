"""The job's stages, each writing its outputs as a new committed run.

* ``manifest_stage``: records every input file (see ``sources.manifest``).
* ``raw_stage``: both CSV exports to all-string Parquet, and the strict event
  id files to a raw id table partitioned by source file, with a row-count log.
* ``curated_stage``: the four curated tables from the raw layer, with a
  row-count log.
* ``merge_stage``: a later delivery merged into the curated tables.
* ``validation_stage``: the eleven quality counts over the curated tables.
* ``full_rebuild``: manifest, raw, curated and validation stages in order, under one run id.

Outputs are ZSTD Parquet; logs and reports are JSON rows carrying a UTC run
time.  Row counts are taken with ``Observation`` while the data is written,
so no table is read twice just to be counted.  Nothing is overwritten or
deleted: see ``plans.layout``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fundflow.operators import curate, deliveries, events, history, quality
from fundflow.operators.shareable_text import shareable_fundraiser_text
from fundflow.plans import layout, upsert
from fundflow.plans.facts import SUMMARY, read_parts, write_part
from fundflow.schemas import CURATED_TABLES, DONATION_COLUMNS, FUNDRAISER_COLUMNS
from fundflow.session import prepare, stored
from fundflow.sources import manifest
from fundflow.sources.csv_exports import read_export, read_export_with_quarantine
from fundflow.sources.delivered_files import read_delivered_files
from fundflow.sources.event_files import list_folder, read_event_records

RAW = "raw"
CURATED = "curated"
LOGS = "logs"
REPORTS = "reports"
MANIFEST = "manifest"


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Write ``df`` as ZSTD Parquet to a new folder and return the number of rows written."""
    obs = Observation()
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
    writer = writer.option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def write_json_rows(df: DataFrame, path: str) -> DataFrame:
    """Save small log or report rows as JSON with the UTC run time; returns the rows without it."""
    df.withColumn("created_at", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")) \
        .coalesce(1).write.mode("errorifexists").json(path)
    return df


@dataclass(frozen=True)
class RawInputs:
    """Where the job's input files are."""

    donations_csv: str
    fundraisers_csv: str
    event_folder: str


def manifest_stage(spark: SparkSession, inputs: RawInputs, root: str, run_id: str) -> DataFrame:
    rows = manifest.input_manifest(spark, inputs.donations_csv, inputs.fundraisers_csv, inputs.event_folder)
    out = layout.table_location(root, LOGS, run_id, "input_manifest")
    write_json_rows(rows, out)
    layout.commit(spark, root, MANIFEST, run_id)
    return spark.read.schema(rows.schema).json(out)


def raw_event_ids_table(spark: SparkSession, event_folder: str, path: str) -> DataFrame:
    """Extract ids from the strict event files and write them partitioned by source file.

    Returns per-file row counts, with 0 for strict files that yield no id
    (empty and header-only files included).
    """
    ids = events.raw_event_fund_ids(read_event_records(spark, event_folder))
    ids.write.mode("errorifexists").option("compression", "zstd").partitionBy("source_file").parquet(path)
    written = read_raw_event_ids(spark, path)
    return events.raw_ids_per_file(list_folder(spark, event_folder), written)


def read_raw_event_ids(spark: SparkSession, path: str) -> DataFrame:
    """The raw event id table with its columns in their stated order."""
    return (
        spark.read.option("basePath", path)
        .schema("fund_id string, source_file string")
        .parquet(path)
        .select("source_file", "fund_id")
    )


EXPORT_COLUMNS = {"donations": DONATION_COLUMNS, "fundraisers": FUNDRAISER_COLUMNS}


def ingest_export(
    spark: SparkSession, name: str, csv_path: str, root: str, run_id: str, *, lenient: bool = False, multi_line: bool = True
) -> int:
    """Copy one CSV export (``donations`` or ``fundraisers``) to all-string Parquet; returns its rows.

    A missing file fails the job.  An unparseable or ragged record fails it
    too, unless ``lenient``: then such records go to a ``<name>_quarantine``
    table (file, place in it, raw text) and the rest is kept.  Turn
    ``multi_line`` off when no cell holds a line break: one scan is then enough.
    """
    prepare(spark)
    target = layout.table_location(root, RAW, run_id, name)
    if not lenient:
        return write_parquet(read_export(spark, csv_path, EXPORT_COLUMNS[name], multi_line=multi_line), target)
    rows, quarantine = read_export_with_quarantine(spark, csv_path, EXPORT_COLUMNS[name])
    write_parquet(quarantine, layout.table_location(root, RAW, run_id, f"{name}_quarantine"))
    return write_parquet(rows, target)


def delivered_files_stage(spark: SparkSession, name: str, folder: str, root: str, run_id: str) -> DataFrame:
    """Load export files with differing headers by column name, as a committed run of stage ``raw_<name>``.

    Files whose header does not fit are listed in the table
    ``<name>_set_aside``.  Returns the rows loaded, each with its file_name.
    """
    prepare(spark)
    rows, set_aside = read_delivered_files(spark, folder, EXPORT_COLUMNS[name])
    write_parquet(rows, layout.table_location(root, RAW, run_id, name))
    write_parquet(set_aside, layout.table_location(root, RAW, run_id, f"{name}_set_aside"))
    layout.commit(spark, root, f"{RAW}_{name}", run_id)
    return read_export_run(spark, name, root)


def export_stage(spark: SparkSession, name: str, csv_path: str, root: str, run_id: str, *, multi_line: bool = True) -> DataFrame:
    """Copy one export alone, with its row-count log, as a committed run of stage ``raw_<name>``; returns its rows.

    ``read_export_run`` gives the newest copy, so a new run replaces the earlier one for readers.
    """
    rows = ingest_export(spark, name, csv_path, root, run_id, multi_line=multi_line)
    target = layout.table_location(root, RAW, run_id, name)
    log = spark.createDataFrame([(name, rows, target)], "table_name string, row_count bigint, target string")
    write_json_rows(log, layout.table_location(root, LOGS, run_id, f"raw_{name}"))
    layout.commit(spark, root, f"{RAW}_{name}", run_id)
    return read_export_run(spark, name, root)


def read_export_run(spark: SparkSession, name: str, root: str) -> DataFrame:
    """The newest committed copy of an export that ``export_stage`` made."""
    run_id = layout.latest_run(spark, root, f"{RAW}_{name}")
    return spark.read.parquet(layout.table_location(root, RAW, run_id, name))


def raw_stage(
    spark: SparkSession, inputs: RawInputs, root: str, run_id: str, *, lenient: bool = False, multi_line: bool = True
) -> DataFrame:
    """Convert both exports and the strict event files to raw Parquet; returns the row-count log."""
    prepare(spark)
    counts = [
        (name, name, ingest_export(spark, name, path, root, run_id, lenient=lenient, multi_line=multi_line))
        for name, path in (("donations", inputs.donations_csv), ("fundraisers", inputs.fundraisers_csv))
    ]
    per_file = raw_event_ids_table(
        spark, inputs.event_folder, layout.table_location(root, RAW, run_id, "event_fund_ids")
    )
    events_target = layout.table_location(root, RAW, run_id, "event_fund_ids")
    log = spark.createDataFrame(
        [(name, source, rows, layout.table_location(root, RAW, run_id, name)) for name, source, rows in counts],
        "table_name string, source_name string, row_count bigint, target string",
    ).unionByName(
        per_file.select(
            F.lit("event_fund_ids_raw").alias("table_name"),
            F.col("source_file").alias("source_name"),
            "row_count",
            F.concat(F.lit(f"{events_target}/source_file="), F.col("source_file")).alias("target"),
        )
    )
    write_json_rows(log, layout.table_location(root, LOGS, run_id, "raw_parquet"))
    layout.commit(spark, root, RAW, run_id)
    return log.drop("target")


#: Export order of the line that each fundraiser's rows come from; merges of later deliveries need it.
LINE_ORDER = "fundraiser_line_order"
#: Fundraisers in each part of their tables.  A merge rewrites only the parts that it changes.
PART_FUNDS = 250_000
#: Shares of a part that different tasks can write.
PART_SLICES = 16


def fund_part(parts: int) -> Column:
    """The part of the fundraiser tables that a fund_id belongs to."""
    return F.pmod(F.xxhash64("fund_id"), F.lit(parts)).cast("int")


def read_fundraisers(
    spark: SparkSession, root: str, fund_parts: Sequence[str], only: Sequence[int] | None = None
) -> upsert.FundraiserTables:
    """The fundraiser tables made of parts that several runs hold, or ``only`` some of the parts."""
    empty = upsert.empty_fundraiser_tables(spark)

    def read(table: str, like: DataFrame) -> DataFrame:
        held = [(i, run) for i, run in enumerate(fund_parts) if run and (only is None or i in only)]
        places = [f"{layout.table_location(root, CURATED, run, table)}/part={i}" for i, run in held]
        return spark.read.schema(like.schema).parquet(*places) if places else like

    return upsert.FundraiserTables(
        read("dim_fundraisers", empty.dim), read("fundraiser_text", empty.text), read(LINE_ORDER, empty.line_order)
    )


def _write_curated(
    spark: SparkSession,
    root: str,
    run_id: str,
    facts: DataFrame,
    fundraisers: upsert.FundraiserTables,
    membership: DataFrame,
    parts: list[str],
    raw_runs: list[str],
    fund_parts: list[str],
    changed: Sequence[int],
) -> DataFrame:
    """Write and commit the curated tables of one run; returns (table_name, row_count) of what was written.

    ``fundraisers`` holds the ``changed`` parts of the fundraiser tables;
    ``fund_parts`` names the runs that hold the others.
    """
    place = {name: layout.table_location(root, CURATED, run_id, name) for name in [*CURATED_TABLES, LINE_ORDER]}
    write_part(facts, root, CURATED, run_id)
    # Parts hold much text, so several tasks write each.
    part_slice = F.pmod(F.crc32("fund_id"), F.lit(PART_SLICES))
    counts = [("fact_donations", spark.read.parquet(place["fact_donations"]).count())]
    for name, df in (
        ("dim_fundraisers", fundraisers.dim),
        ("fundraiser_text", fundraisers.text),
        (LINE_ORDER, fundraisers.line_order),
    ):
        dealt = df.withColumn("part", fund_part(len(fund_parts))).repartition("part", part_slice)
        counts.append((name, write_parquet(dealt, place[name], partition_by=["part"])))
    counts.append(("event_membership", write_parquet(membership, place["event_membership"])))
    filled = {r.part for r in fundraisers.line_order.select(fund_part(len(fund_parts)).alias("part")).distinct().collect()}
    fund_parts = [(run_id if i in filled else "") if i in changed else run for i, run in enumerate(fund_parts)]
    rows = [(name, count, place[name]) for name, count in counts if name != LINE_ORDER]
    log = spark.createDataFrame(rows, "table_name string, row_count bigint, path string")
    write_json_rows(log, layout.table_location(root, LOGS, run_id, "curated"))
    layout.commit(spark, root, CURATED, run_id, parts=parts, raw_runs=raw_runs, fund_parts=fund_parts)
    return log.drop("path")


def curated_stage(
    spark: SparkSession,
    root: str,
    run_id: str,
    *,
    raw_donations: str,
    raw_fundraisers: str,
    raw_event_ids: str,
    raw_run: str | None = None,
    part_funds: int = PART_FUNDS,
) -> DataFrame:
    """Build and write the four curated tables; returns (table_name, row_count). Missing raw input fails.

    ``raw_run`` names the raw run that the inputs belong to, if they are one.
    """
    prepare(spark)
    fundraisers = upsert.build_fundraiser_tables(spark.read.parquet(raw_fundraisers))
    fund_parts = 1 + fundraisers.line_order.count() // part_funds
    return _write_curated(
        spark,
        root,
        run_id,
        curate.fact_donations(spark.read.parquet(raw_donations)),
        fundraisers,
        events.event_membership(read_raw_event_ids(spark, raw_event_ids)),
        parts=[run_id],
        raw_runs=[raw_run] if raw_run else [],
        fund_parts=[run_id] * fund_parts,
        changed=range(fund_parts),
    )


def _raw_tables(root: str, raw_run: str) -> dict[str, str]:
    return {
        "raw_donations": layout.table_location(root, RAW, raw_run, "donations"),
        "raw_fundraisers": layout.table_location(root, RAW, raw_run, "fundraisers"),
        "raw_event_ids": layout.table_location(root, RAW, raw_run, "event_fund_ids"),
    }


def curated_stage_from_raw_run(
    spark: SparkSession, root: str, run_id: str, raw_run: str | None = None, part_funds: int = PART_FUNDS
) -> DataFrame:
    """``curated_stage`` over the newest committed raw run (or ``raw_run``)."""
    raw_run = raw_run or layout.latest_run(spark, root, RAW)
    return curated_stage(spark, root, run_id, **_raw_tables(root, raw_run), raw_run=raw_run, part_funds=part_funds)


def merge_stage(spark: SparkSession, root: str, run_id: str, raw_run: str | None = None) -> DataFrame:
    """Merge a later delivery, the newest committed raw run (or ``raw_run``), into the newest curated run.

    The result is a new curated run that equals a build from all deliveries at
    once.  Earlier exports are not read again, and earlier facts stay where
    they are, as do the parts of the fundraiser tables that the delivery does
    not change: the new run holds what is new and names the runs that hold the
    rest.  Until it is committed, readers see the earlier run.  A
    delivery that is in the curated tables already is not merged again.
    Returns (table_name, row_count) of what was written.
    """
    prepare(spark)
    raw_run = raw_run or layout.latest_run(spark, root, RAW)
    base = layout.committed_run(spark, root, CURATED, layout.latest_run(spark, root, CURATED))
    if raw_run in base.raw_runs:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    places = _raw_tables(root, raw_run)
    membership = spark.read.parquet(layout.table_location(root, CURATED, base.run_id, "event_membership"))
    order = read_fundraisers(spark, root, base.fund_parts).line_order
    winners = upsert.winning_lines(order, spark.read.parquet(places["raw_fundraisers"]))
    changed = [r.part for r in winners.select(fund_part(len(base.fund_parts)).alias("part")).distinct().collect()]
    # ``only`` an empty list reads no part at all.
    touched = read_fundraisers(spark, root, base.fund_parts, only=changed)
    return _write_curated(
        spark,
        root,
        run_id,
        curate.fact_donations(spark.read.parquet(places["raw_donations"])),
        upsert.with_winners(touched, winners),
        upsert.merge_membership(membership, read_raw_event_ids(spark, places["raw_event_ids"])),
        parts=[*base.parts, run_id],
        raw_runs=[*base.raw_runs, raw_run],
        fund_parts=base.fund_parts,
        changed=changed,
    )


def count_donations_once(raw_donations: DataFrame, folder: str) -> DataFrame:
    """Write one row per real donation to ``folder``/donations and the lines left out to ``folder``/passed_over.

    Returns the donations as written.
    """
    kept = stored(deliveries.counted_once(raw_donations), "counted-donations")
    write_parquet(kept.drop("unmatched", "lines"), f"{folder}/donations")
    write_parquet(deliveries.passed_over(raw_donations, kept), f"{folder}/passed_over")
    return raw_donations.sparkSession.read.parquet(f"{folder}/donations")


def write_history(raw_fundraisers: DataFrame, folder: str) -> DataFrame:
    """Write every version of each fundraiser to ``folder``/versions and the lines without a place to ``folder``/unnumbered.

    Returns the versions as written.
    """
    write_parquet(history.fundraiser_versions(raw_fundraisers), f"{folder}/versions")
    write_parquet(history.unnumbered_lines(raw_fundraisers), f"{folder}/unnumbered")
    return raw_fundraisers.sparkSession.read.parquet(f"{folder}/versions")


def share_text(text: DataFrame, path: str) -> DataFrame:
    """Write a copy of the fundraiser text table that can be shared to ``path``; returns it as written."""
    write_parquet(shareable_fundraiser_text(text), path)
    return text.sparkSession.read.parquet(path)


def validation_stage(spark: SparkSession, root: str, run_id: str, curated_run: str | None = None) -> DataFrame:
    """Compute and save the eleven quality counts over the newest committed curated run.

    The facts are not scanned: the summaries of their parts are added up.
    """
    prepare(spark)
    run = layout.committed_run(spark, root, CURATED, curated_run or layout.latest_run(spark, root, CURATED))
    t = read_curated(spark, root, run.run_id)
    summary = read_parts(spark, root, run.parts, SUMMARY)
    report = quality.summary_checks(summary, t["dim_fundraisers"], t["fundraiser_text"], t["event_membership"])
    out = layout.table_location(root, REPORTS, run_id, "validation_report")
    write_json_rows(report, out)
    layout.commit(spark, root, REPORTS, run_id)
    return spark.read.schema("check_name string, value bigint, created_at string").json(out).select(
        "check_name", "value"
    )


def full_rebuild(
    spark: SparkSession, inputs: RawInputs, root: str, run_id: str | None = None, *, multi_line: bool = True
) -> DataFrame:
    """Manifest, raw, curated and validation stages in order, under one new run id; returns the report."""
    run_id = run_id or layout.new_run_id()
    manifest_stage(spark, inputs, root, run_id)
    raw_stage(spark, inputs, root, run_id, multi_line=multi_line)
    curated_stage_from_raw_run(spark, root, run_id, raw_run=run_id)
    return validation_stage(spark, root, run_id, curated_run=run_id)


def read_curated(spark: SparkSession, root: str, run_id: str | None = None) -> dict[str, DataFrame]:
    """The four curated tables of the newest committed curated run (or ``run_id``), by name.

    Analyses in ``fundflow.operators`` take these DataFrames directly, so in
    production they run over the materialized curated layer instead of
    re-deriving it from the raw exports.
    """
    run = layout.committed_run(spark, root, CURATED, run_id or layout.latest_run(spark, root, CURATED))
    fundraisers = read_fundraisers(spark, root, run.fund_parts)
    return {
        "fact_donations": read_parts(spark, root, run.parts),
        "dim_fundraisers": fundraisers.dim,
        "fundraiser_text": fundraisers.text,
        "event_membership": spark.read.parquet(layout.table_location(root, CURATED, run.run_id, "event_membership")),
    }


def fundraiser_overview(spark: SparkSession, root: str) -> DataFrame:
    """Every fundraiser id of the newest curated run, with what each table holds of it.

    donations and events count its rows; kept_index, goal and length are those
    of the export line that its two fundraiser tables come from.
    """
    run = layout.committed_run(spark, root, CURATED, layout.latest_run(spark, root, CURATED))
    t = read_curated(spark, root, run.run_id)
    order = read_fundraisers(spark, root, run.fund_parts).line_order

    def rows(name: str, count: str) -> DataFrame:
        return t[name].where("fund_id IS NOT NULL").groupBy("fund_id").agg(F.count("*").alias(count))

    found = rows("fact_donations", "donations").join(rows("event_membership", "events"), "fund_id", "full")
    for df in (
        order.select("fund_id", F.col(f"{curate.ORDER}.index").alias("kept_index")),
        t["dim_fundraisers"].select("fund_id", "goal"),
        t["fundraiser_text"].select("fund_id", "length"),
    ):
        found = found.join(df, "fund_id", "full")
    return found.fillna(0, ["donations", "events"]).select("fund_id", "donations", "kept_index", "goal", "length", "events")
