"""Command-line interface for listing, describing and running jobs."""

from __future__ import annotations

import argparse
import ast
import inspect
import logging
from collections.abc import Sequence

from shoalmark.registry import UnknownJobError, get_all_jobs, find_job
from shoalmark.session import build_session
from shoalmark.sources import (
    MissingColumnsError,
    MissingTableError,
    StatementError,
    Workspace,
)

# Parameters kept as strings even when they look numeric. List items must be quoted individually.
STRING_PARAMETERS = ("species", "target")


def parse_parameter(assignment: str) -> tuple[str, object]:
    """Parse ``name=value``, reading the value as a Python literal and falling back to a string."""
    name, separator, raw_value = assignment.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected name=value, not {assignment!r}")
    if name in STRING_PARAMETERS and not raw_value.startswith(("[", "(")):
        return name, raw_value
    try:
        return name, ast.literal_eval(raw_value)
    except (ValueError, SyntaxError):
        return name, raw_value


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for the ``list``, ``describe`` and ``run`` subcommands."""
    parser = argparse.ArgumentParser(
        prog="shoalmark", description="Groundfish analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    subparsers.add_parser(
        "describe", help="show a job's purpose and parameters"
    ).add_argument("job")
    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument("job")
    run_parser.add_argument("source", help="a folder of tables, or catalog:DATABASE")
    run_parser.add_argument(
        "--out", help="the folder for the result and the job's other tables and reports"
    )
    run_parser.add_argument(
        "--set",
        dest="parameters",
        action="append",
        default=[],
        type=parse_parameter,
        metavar="NAME=VALUE",
    )
    run_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit supplies it"
    )
    run_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the requested subcommand."""
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        if args.command == "list":
            for name, job in get_all_jobs().items():
                print(f"{name:33}{inspect.getdoc(job).splitlines()[0]}")
        elif args.command == "describe":
            _describe_job(args.job)
        else:
            _run_job(args)
    except (
        UnknownJobError,
        MissingTableError,
        MissingColumnsError,
        StatementError,
        FileNotFoundError,
    ) as error:
        parser.exit(2, f"{parser.prog}: {error}\n")


def _describe_job(name: str) -> None:
    job = find_job(name)
    print(inspect.getdoc(job), end="\n\n")
    for parameter in inspect.signature(job).parameters.values():
        if parameter.default is not parameter.empty:
            print(f"  {parameter.name} = {parameter.default!r}")


def _run_job(args: argparse.Namespace) -> None:
    job = find_job(args.job)
    parameters = dict(args.parameters)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("shoalmark").setLevel(logging.INFO)
    if "out" in inspect.signature(job).parameters:
        parameters["out"] = args.out
    spark = build_session(args.master)
    result_df = job(spark, args.source, **parameters)
    if args.out:
        settings = {"job": args.job, "source": args.source, **parameters}
        result_df = (
            Workspace(spark, args.out)
            .child("results")
            .save(args.job, result_df, settings)
        )
    if args.show:
        result_df.show(args.show, truncate=60)
