"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime

from tablewright.jobs import JOBS
from tablewright.session import build_session

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def main(argv: Sequence[str] | None = None, jobs: Sequence[Callable] = JOBS) -> None:
    """Run a job, then print the first rows of its result or save the full result as Parquet."""
    options = vars(build_parser(jobs).parse_args(argv))
    job, master, output_path, num_rows = map(
        options.pop, ("job", "master", "save_to", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tablewright").setLevel(logging.INFO)
    spark = build_session(master)
    result_df = job(spark, **options)
    if output_path:
        result_df.write.mode("errorifexists").parquet(output_path)
    else:
        result_df.show(num_rows, truncate=60)


def build_parser(jobs: Sequence[Callable] = JOBS) -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    common.add_argument(
        "--save-to", help="write the whole result to this new Parquet folder"
    )
    common.add_argument(
        "--show", type=int, default=20, help="rows to print if it is not saved"
    )

    parser = argparse.ArgumentParser(prog="tablewright")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            job.__name__, parents=[common], help=summary, description=description
        )
        subparser.set_defaults(job=job)
        _add_parameters(subparser, job)
    return parser


def _add_parameters(parser: argparse.ArgumentParser, job: Callable) -> None:
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        param_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
        if param_type is bool:
            kwargs = {"action": argparse.BooleanOptionalAction}
        else:
            kwargs = {"type": _PARSERS.get(param_type, param_type)}
        if typing.get_origin(parameter.annotation) is Sequence:
            kwargs["nargs"] = "+"
        if parameter.default is parameter.empty:
            kwargs["required"] = True
        else:
            kwargs |= {"default": parameter.default, "help": "default: %(default)s"}
        parser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)
