"""Command-line interface to list the built-in jobs, run a job, or run a workflow file."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
import tomllib
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from ledgerdock.errors import ConfigurationError, LedgerdockError
from ledgerdock.plans.catalog import TOPICS, all_jobs, jobs_of
from ledgerdock.scripting.workflow_file import WorkflowFile
from ledgerdock.session import build_session
from ledgerdock.sources.files import write_csv
from ledgerdock.storage import discard_intermediates


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.command(options)
    except (LedgerdockError, AnalysisException) as error:
        print(f"ledgerdock: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--output", help="a new folder for the results; else they are previewed"
    )
    common.add_argument("--format", choices=["parquet", "csv"], default="parquet")

    parser = argparse.ArgumentParser(prog="ledgerdock", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser("jobs", help="list the ready-made jobs").set_defaults(
        command=_list_jobs
    )

    run = commands.add_parser("run", parents=[common], help="run a ready-made job")
    run.add_argument("job", choices=list(all_jobs()), metavar="job")
    run.add_argument("data_dir", help="the folder that holds the input tables")
    run.add_argument(
        "parameters", nargs="*", help="the job's parameters in TOML, as in year=1999"
    )
    run.set_defaults(command=_run_job)

    workflow = commands.add_parser(
        "workflow", parents=[common], help="run a workflow file"
    )
    workflow.add_argument(
        "file", help="a TOML file that names the tables and the script"
    )
    workflow.add_argument(
        "--start-at", help="skip the import and go on from this statement"
    )
    workflow.set_defaults(command=_run_workflow)
    return parser


def _list_jobs(_: argparse.Namespace) -> None:
    for topic in TOPICS:
        print(topic)
        for name, job in jobs_of(topic).items():
            print(f"  {name:31}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    job = all_jobs()[options.job]
    try:
        parameters = tomllib.loads("\n".join(options.parameters))
        inspect.signature(job).bind(None, options.data_dir, **parameters)
    except (tomllib.TOMLDecodeError, TypeError) as error:
        raise ConfigurationError(
            f"bad parameters for {options.job}: {error}"
        ) from error
    spark = build_session(options.job)
    try:
        result = job(spark, options.data_dir, **parameters)
        _output_result(options.job, result, options.output, options.format)
    finally:
        discard_intermediates(spark)


def _run_workflow(options: argparse.Namespace) -> None:
    workflow = WorkflowFile.read(options.file)

    # Output each result immediately so that later statements cannot change it.
    def on_result(name: str, result: DataFrame) -> None:
        if result.columns:
            _output_result(
                name,
                result,
                options.output and f"{options.output}/{name}",
                options.format,
            )

    workflow.run(build_session(workflow.database), options.start_at, on_result)


def _output_result(name: str, result: DataFrame, path: str | None, format: str) -> None:
    if path is None:
        print(name)
        result.show(truncate=60)
    elif format == "csv":
        write_csv(result, path)
    else:
        result.write.parquet(path)
