"""Run the job's stages from the command line (for spark-submit or ``python -m fundflow``).

    python -m fundflow all --donations D --fundraisers F --events E --root R
    python -m fundflow raw|curated|merge|validate|manifest ... --root R

Each stage writes a new committed run under ``--root``; ``curated`` reads the
newest committed raw run and ``validate`` the newest committed curated run.
For a later delivery, run ``raw`` on the new files alone, then ``merge``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from fundflow.plans import layout, stages


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fundflow", description=__doc__.splitlines()[0])
    parser.add_argument("stage", choices=["all", "manifest", "raw", "curated", "merge", "validate"])
    parser.add_argument("--donations", help="donation CSV export: a file or a folder of files")
    parser.add_argument("--fundraisers", help="fundraiser CSV export: a file or a folder of files")
    parser.add_argument("--events", help="folder of event id files")
    parser.add_argument("--root", required=True, help="output root")
    parser.add_argument("--lenient", action="store_true", help="quarantine ragged CSV records instead of failing")
    parser.add_argument("--single-line", action="store_true", help="no cell of the exports holds a line break: read them once")
    args = parser.parse_args(argv)

    needs_inputs = args.stage in ("all", "manifest", "raw")
    if needs_inputs and not (args.donations and args.fundraisers and args.events):
        parser.error("--donations, --fundraisers and --events are required for this stage")

    spark = SparkSession.builder.appName(f"fundflow-{args.stage}").getOrCreate()
    run_id = layout.new_run_id()
    inputs = stages.RawInputs(args.donations, args.fundraisers, args.events)

    if args.stage == "all":
        result = stages.full_rebuild(spark, inputs, args.root, run_id, multi_line=not args.single_line)
    elif args.stage == "manifest":
        result = stages.manifest_stage(spark, inputs, args.root, run_id)
    elif args.stage == "raw":
        result = stages.raw_stage(spark, inputs, args.root, run_id, lenient=args.lenient, multi_line=not args.single_line)
    elif args.stage == "curated":
        result = stages.curated_stage_from_raw_run(spark, args.root, run_id)
    elif args.stage == "merge":
        result = stages.merge_stage(spark, args.root, run_id)
    else:
        result = stages.validation_stage(spark, args.root, run_id)
    result.show(truncate=False)
    print(f"run {run_id} committed under {args.root}")


if __name__ == "__main__":
    main()
