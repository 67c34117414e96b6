"""Output layout: immutable versioned runs with commit markers.

Every stage run writes its tables to a new folder,
``<root>/<stage>/<run_id>/<table>``, and never overwrites or deletes
anything.  When all of a stage's outputs are written, a one-row commit marker
is appended under ``<root>/_commits/<stage>/run_id=<run_id>/``.  Readers take
the newest committed run, so a new run replaces the previous one atomically,
and a run stopped part-way is never seen: its folders are simply never
committed.  Old runs stay until an operator's retention policy removes them;
that policy must spare the runs which a newer run's marker lists as its parts.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"
MARKER = "stage string, committed_at timestamp, parts array<string>, raw_runs array<string>, fund_parts array<string>"


def new_run_id() -> str:
    """A run id that sorts by start time (UTC), made unique by a random suffix."""
    now = dt.datetime.now(dt.timezone.utc)
    return now.strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def stage_folder(root: str, stage: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/{stage}/{run_id}"


def table_location(root: str, stage: str, run_id: str, table: str) -> str:
    return f"{stage_folder(root, stage, run_id)}/{table}"


def commit(
    spark: SparkSession, root: str, stage: str, run_id: str, *, parts: Sequence[str] = (), raw_runs: Sequence[str] = (),
    fund_parts: Sequence[str] = (),
) -> None:
    """Publish a finished stage run; the marker is the last thing the run writes.

    ``parts`` are the runs whose rows a growing table is made of, when it goes
    on from earlier runs; ``raw_runs`` are the deliveries that went into it.
    ``fund_parts`` names, for each part of the fundraiser tables, the run that
    holds it (empty for a part without rows).
    """
    marker = spark.range(1).select(
        F.lit(stage).alias("stage"),
        F.current_timestamp().alias("committed_at"),
        F.array(*map(F.lit, parts or [run_id])).alias("parts"),
        F.array(*map(F.lit, raw_runs)).cast("array<string>").alias("raw_runs"),
        F.array(*map(F.lit, fund_parts)).cast("array<string>").alias("fund_parts"),
    )
    marker.coalesce(1).write.mode("errorifexists").json(
        f"{root.rstrip('/')}/{COMMITS}/{stage}/run_id={run_id}"
    )


def committed_runs(spark: SparkSession, root: str, stage: str) -> DataFrame | None:
    """Committed runs of a stage (``run_id``, ``committed_at``), or None when there are none."""
    try:
        return (
            spark.read.option("basePath", f"{root.rstrip('/')}/{COMMITS}/{stage}")
            .schema(f"{MARKER}, run_id string")
            .json(f"{root.rstrip('/')}/{COMMITS}/{stage}")
        )
    except AnalysisException:
        return None


def is_committed(spark: SparkSession, root: str, stage: str, run_id: str) -> bool:
    """Whether a run is committed; no other marker is read."""
    try:
        place = f"{root.rstrip('/')}/{COMMITS}/{stage}/run_id={run_id}"
        return spark.read.schema(MARKER).json(place).first() is not None
    except AnalysisException:
        return False


def committed_parts(spark: SparkSession, root: str, stage: str) -> list[str]:
    """The parts of all committed runs of a stage; none if it never committed."""
    runs = committed_runs(spark, root, stage)
    return [] if runs is None else [r.part for r in runs.select(F.explode("parts").alias("part")).collect()]


def latest_run(spark: SparkSession, root: str, stage: str) -> str:
    """The run of a stage that was committed last, whatever its id; a stage that never committed is an error."""
    runs = committed_runs(spark, root, stage)
    latest = None if runs is None else runs.agg(F.max_by("run_id", F.struct("committed_at", "run_id"))).first()[0]
    if latest is None:
        raise FileNotFoundError(f"no committed {stage} run under {root}")
    return latest


def committed_run(spark: SparkSession, root: str, stage: str, run_id: str) -> Row:
    """The commit marker of a run; a run that was never committed is an error."""
    runs = committed_runs(spark, root, stage)
    found = None if runs is None else runs.where(F.col("run_id") == run_id).first()
    if found is None:
        raise FileNotFoundError(f"no committed {stage} run {run_id} under {root}")
    return found
