"""Command-line interface for running jobs: ``python -m tillhouse <job> <folder> [options]``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from types import NoneType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from tillhouse import plans, streaming
from tillhouse.errors import TillhouseError
from tillhouse.session import build_session

Job = Callable[..., DataFrame]


def find_jobs() -> dict[str, Job]:
    """Find public functions in the job packages that take a session, a directory and options, and return a DataFrame."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), _is_job
            ):
                if function.__module__ == module_info.name and not name.startswith("_"):
                    jobs[name] = function
    return jobs


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and arguments derived from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Run a job of the retail lakehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in sorted(find_jobs().items()):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        _, dir_param, *options = inspect.signature(job).parameters.values()
        subparser.add_argument("folder", metavar=dir_param.name)
        for option in options:
            _add_option(subparser, option)
        subparser.add_argument(
            "--master", help="such as local[*]; leave it out under spark-submit"
        )
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and show its result or write it to Parquet."""
    options = vars(build_parser().parse_args(argv))
    job, data_dir, master, output = (
        options.pop(name) for name in ("job", "folder", "master", "output")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        result_df = job(build_session(master), data_dir, **options)
    except TillhouseError as error:
        sys.exit(f"tillhouse: {error}")
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=40)


def _is_job(member: object) -> bool:
    if (
        not inspect.isfunction(member)
        or member.__annotations__.get("return") is not DataFrame
    ):
        return False
    positional = inspect.getfullargspec(member).args
    return (
        len(positional) == 2
        and positional[0] == "spark"
        and positional[1].endswith("_dir")
    )


def _add_option(parser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    arg_type = next(
        (member for member in get_args(option.annotation) if member is not NoneType),
        option.annotation,
    )
    # A fixed default date is convenient in a notebook, but a scheduled job would silently keep using it.
    is_required = option.default is inspect.Parameter.empty or isinstance(
        option.default, date
    )
    parser.add_argument(
        f"--{option.name.replace('_', '-')}",
        type=(
            partial(_from_iso_text, arg_type)
            if arg_type in (date, datetime)
            else arg_type
        ),
        nargs="+" if get_origin(option.annotation) is Sequence else None,
        required=is_required,
        default=None if is_required else option.default,
        help=None if is_required else "default: %(default)s",
    )


def _from_iso_text(kind: type[date], text: str) -> date:
    try:
        return kind.fromisoformat(text)
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not an ISO {kind.__name__}, such as 2025-06-30"
        ) from None
