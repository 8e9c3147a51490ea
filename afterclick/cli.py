"""Command-line interface: ``python -m afterclick <job> <data folders> [options]``.

Each entry point is exposed as a subcommand, with its keyword-only parameters as options.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import replace
from datetime import datetime
from types import UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import SparkSession

from afterclick.catalog import entry_points
from afterclick.days import DayRange
from afterclick.plans.config import FeedConfig
from afterclick.session import build_session
from afterclick.sources.workspace import releasing_workspaces


def day_range(text: str) -> DayRange:
    """Parse a date range such as ``20240410-20240416``, or a single day."""
    first, _, last = text.partition("-")
    return DayRange(first, last or first)


def _argparse_kwargs(annotation: Any) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments for an option's type annotation."""
    if annotation is bool:
        return {"action": "store_true"}
    if get_origin(annotation) is UnionType:
        return _argparse_kwargs(get_args(annotation)[0])
    if get_origin(annotation) in (tuple, Sequence):
        return _argparse_kwargs(get_args(annotation)[0]) | {"nargs": "+"}
    parsers = {
        DayRange: day_range,
        datetime: datetime.fromisoformat,
        FeedConfig: FeedConfig.read,
    }
    return {"type": parsers.get(annotation, annotation)}


def _add_command(subparsers: Any, name: str, job: Callable) -> None:
    description = inspect.getdoc(job).replace("``", "")
    command = subparsers.add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
    )
    command.add_argument(
        "data_dir",
        nargs="+",
        help="folders of input tables; each is read from the first that has it",
    )
    command.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to a new Parquet folder, not to the screen",
    )
    hints = get_type_hints(job)
    for parameter, default in (job.__kwdefaults__ or {}).items():
        flag = f"--{parameter.replace('_', '-')}"
        command.add_argument(
            flag,
            default=default,
            help="default: %(default)s",
            **_argparse_kwargs(hints[parameter]),
        )
    if "config" in hints:
        command.add_argument(
            "--env",
            dest="config_env",
            help="the environment, in place of the configuration's",
        )
    command.set_defaults(job=job)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one of the library's entry points."""
    parser = argparse.ArgumentParser(
        prog="afterclick", description="Conversion feeds and activation analytics."
    )
    run_command(parser, entry_points(), argv)


def run_command(
    parser: argparse.ArgumentParser,
    jobs: Mapping[str, Callable],
    argv: Sequence[str] | None,
) -> None:
    """Run the job selected by ``argv`` and show or save its result."""
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in jobs.items():
        _add_command(subparsers, name, job)
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    if env := options.pop("config_env", None):
        options["config"] = replace(options["config"], env=env)
    with ExitStack() as stack:
        spark = SparkSession.getActiveSession() or stack.enter_context(build_session())
        stack.enter_context(releasing_workspaces())
        result_df = job(spark, **options)
        if output_path:
            result_df.write.parquet(output_path)
        else:
            result_df.show(truncate=60)
