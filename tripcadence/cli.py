"""Run a job on a directory of tables. Each job's keyword-only arguments are exposed as command-line options."""

from __future__ import annotations

import argparse
import datetime
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame

from tripcadence.jobs import JOBS
from tripcadence.schemas import TABLES
from tripcadence.session import build_session
from tripcadence.sources.stored import overwrite_table
from tripcadence.sources.tables import OTHER_TABLES

JobRegistry = Mapping[str, Callable[..., DataFrame]]


def build_parser(jobs: JobRegistry = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="tripcadence", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        _add_arguments(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: JobRegistry = JOBS) -> int:
    """Run one job and return the exit code. If the job has no `output` parameter, write its result as a table."""
    options = vars(build_parser(jobs).parse_args(argv))
    name, input_dir, output_dir, show_rows = (
        options.pop(key) for key in ("job", "input", "output", "show")
    )
    source = dict(options.pop("table")) | (
        {OTHER_TABLES: input_dir} if input_dir else {}
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tripcadence").setLevel(logging.INFO)

    job, spark = jobs[name], build_session()
    try:
        if "output" in inspect.signature(job).parameters:
            result_df = job(spark, source, output_dir, **options)
        else:
            result_df = overwrite_table(job(spark, source, **options), output_dir, name)
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        print(f"{name}: {error}", file=sys.stderr)
        return 1
    if show_rows:
        result_df.show(show_rows, truncate=40)
    return 0


def _add_arguments(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    parser.add_argument(
        "--input",
        metavar="FOLDER",
        help="holds each table as NAME.parquet, NAME.csv or NAME/",
    )
    parser.add_argument(
        "--table",
        metavar="NAME=PATH",
        type=_parse_named_path,
        action="append",
        default=[],
        help="a table kept elsewhere",
    )
    parser.add_argument(
        "--output",
        metavar="FOLDER",
        required=True,
        help="where tables, CSV files and reports go",
    )
    parser.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=10,
        help="result rows to print (default: 10)",
    )
    type_hints = typing.get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY:
            flag = f"--{name.replace('_', '-')}"
            parser.add_argument(
                flag,
                default=parameter.default,
                help="default: %(default)s",
                **_get_argument_options(type_hints[name]),
            )


def _get_argument_options(annotation: Any) -> dict[str, Any]:
    """Return the `add_argument` keyword arguments for a type annotation."""
    if annotation is bool:
        return {"action": "store_true"}
    if annotation is datetime.date:
        return {"type": datetime.date.fromisoformat}
    if typing.get_origin(annotation) is Sequence:
        return {"type": typing.get_args(annotation)[0], "nargs": "+"}
    return {"type": next(iter(typing.get_args(annotation)), annotation)}


def _parse_named_path(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if name not in TABLES or not path:
        raise argparse.ArgumentTypeError(
            f"expected NAME=PATH, with NAME one of {', '.join(TABLES)}"
        )
    return name, path
