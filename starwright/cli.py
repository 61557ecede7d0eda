"""Command-line interface: ``starwright list``, ``run``, ``build`` and ``versions``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from starwright.catalog import JOBS
from starwright.plans.end_to_end import STAGES, run_stages
from starwright.plans.refresh import open_warehouse
from starwright.plans.tuning import TuningConfig
from starwright.plans.version_changes import compare_versions
from starwright.session import build_session
from starwright.sources.parquet import write_table
from starwright.sources.snapshots import DamagedVersionError
from starwright.sources.workspace import discard_scratch


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starwright", description="Assess, clean and model raw tables on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show every job with its purpose")

    run_parser = subparsers.add_parser(
        "run", help="run one job and save its result in OUTPUT/result"
    )
    run_parser.add_argument(
        "job", choices=JOBS, metavar="job", help="a name from 'starwright list'"
    )
    run_parser.add_argument(
        "--show",
        type=int,
        default=25,
        metavar="ROWS",
        help="how many result rows to print",
    )
    run_parser.add_argument(
        "--max-record-lines",
        type=int,
        help="for import_csv_exports and csv_faults; no limit by default",
    )
    run_parser.set_defaults(action=_run_job)

    build_parser = subparsers.add_parser(
        "build", help="go from raw exports to the warehouse, skipping finished stages"
    )
    build_parser.add_argument(
        "--stage",
        action="append",
        choices=STAGES,
        help="run only this stage; may be repeated",
    )
    build_parser.add_argument(
        "--force", action="store_true", help="run finished stages again"
    )
    build_parser.set_defaults(action=_run_build)

    versions_parser = subparsers.add_parser(
        "versions", help="list a warehouse's versions, after comparing or changing them"
    )
    versions_parser.add_argument(
        "output", metavar="warehouse", help="the folder in which the star was published"
    )
    action_group = versions_parser.add_mutually_exclusive_group()
    action_group.add_argument(
        "--compare",
        type=int,
        nargs=2,
        metavar=("OLD", "NEW"),
        help="count the rows that differ",
    )
    action_group.add_argument(
        "--verify",
        action="store_true",
        help="fail if a readable version has lost or resized files",
    )
    action_group.add_argument(
        "--roll-back",
        type=int,
        metavar="VERSION",
        help="publish an earlier version again",
    )
    action_group.add_argument(
        "--compact",
        action="store_true",
        help="merge the segments of the current version",
    )
    action_group.add_argument(
        "--buckets",
        type=int,
        metavar="COUNT",
        help="deal the stored sources into so many buckets",
    )
    versions_parser.set_defaults(action=_versions)

    for subparser in (run_parser, build_parser):
        subparser.add_argument("source", help="the folder of input tables")
        subparser.add_argument(
            "output", help="the folder for everything that is written"
        )
        threshold_group = subparser.add_argument_group(
            "thresholds", "each affects the jobs that depend on it"
        )
        for field in fields(TuningConfig):
            flag = f"--{field.name.replace('_', '-')}"
            help_text = f"{field.metadata['meaning']} (%(default)s)"
            value_type = type(field.default)
            arg_kwargs = (
                {"action": "store_true"}
                if value_type is bool
                else {"type": value_type, "metavar": "VALUE"}
            )
            threshold_group.add_argument(
                flag, default=field.default, help=help_text, **arg_kwargs
            )
    return parser


def _tuning_from_options(options: argparse.Namespace) -> TuningConfig:
    return TuningConfig(
        **{field.name: getattr(options, field.name) for field in fields(TuningConfig)}
    )


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    available_kwargs = {
        "output": options.output,
        "tuning": _tuning_from_options(options),
        "max_record_lines": options.max_record_lines,
    }
    job_kwargs = {
        name: value
        for name, value in available_kwargs.items()
        if name in inspect.signature(job).parameters
    }
    write_table(
        job(spark, options.source, **job_kwargs), f"{options.output}/result"
    ).show(options.show, truncate=60)


def _run_build(spark: SparkSession, options: argparse.Namespace) -> None:
    stages = options.stage or tuple(STAGES)
    stage_results = run_stages(
        spark,
        options.source,
        options.output,
        stages,
        options.force,
        _tuning_from_options(options),
    )
    for stage, was_executed in stage_results.items():
        print(f"{stage}: {'done' if was_executed else 'already finished'}")


def _versions(spark: SparkSession, options: argparse.Namespace) -> None:
    store = open_warehouse(spark, options.output)
    if not store.versions():
        raise SystemExit(f"No star has been published in {options.output}")
    if unknown_versions := {*(options.compare or ()), options.roll_back} - {
        *store.versions(),
        None,
    }:
        raise SystemExit(f"{options.output} has no version {min(unknown_versions)}")
    if options.compare:
        compare_versions(*map(store.snapshot, options.compare)).orderBy(
            "table_name", "change"
        ).show(truncate=False)
    elif options.verify:
        for version in reversed(store.versions()):
            store.snapshot(version).verify()
    elif options.roll_back:
        store.roll_back(options.roll_back)
    elif options.compact:
        store.compact()
    elif options.buckets is not None:
        store.rebucket(options.buckets)
    readable_versions = store.versions()
    status_by_version = dict.fromkeys(readable_versions, "readable") | {
        readable_versions[-1]: "current"
    }
    for manifest in store.history():
        status = status_by_version.get(manifest.version, "given up")
        print(
            f"{manifest.version:>5}  {manifest.published_at}  {status:8}  {manifest.action}"
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Spark configuration, such as the master, comes from ``spark-submit`` or its defaults."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in JOBS.items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = build_session(f"starwright {options.command}")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{options.output}/_scratch")
    try:
        options.action(spark, options)
    except DamagedVersionError as exc:
        raise SystemExit(str(exc)) from exc
    finally:
        discard_scratch(spark)
