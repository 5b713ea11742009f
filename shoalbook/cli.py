"""Command-line interface: ``python -m shoalbook JOB INPUT_DIR [OUTPUT_DIR] [options]``."""

import argparse
import importlib
import inspect
import typing
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from shoalbook.session import build_session
from shoalbook.sources.exports import write_csv

JOB_PACKAGES = (
    "loads",
    "species",
    "audits",
    "upkeep",
    "reports",
    "plans",
    "analysis",
    "models",
    "streaming",
)

_OPTION_TYPES = {int: int, float: float, str: str, datetime: datetime.fromisoformat}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: functions in ``jobs`` modules that take ``spark, input_dir`` first."""
    modules = (
        importlib.import_module(f"shoalbook.{package}.jobs") for package in JOB_PACKAGES
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and list(inspect.signature(member).parameters)[:2] == ["spark", "input_dir"]
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per keyword argument."""
    parser = argparse.ArgumentParser(
        prog="shoalbook", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        _, _, output_param, *keyword_params = inspect.signature(job).parameters.values()
        subparser.add_argument(
            "input_dir", help="stored tables and deliveries; never changed"
        )
        subparser.add_argument(
            "output_dir",
            nargs=None if output_param.default is output_param.empty else "?",
            help="the changes that jobs have made, and their exports",
        )
        for param in keyword_params:
            _add_option(subparser, param)
        export_group = subparser.add_mutually_exclusive_group()
        export_group.add_argument(
            "--to-csv", metavar="DIR", help="save the result instead of showing it"
        )
        export_group.add_argument(
            "--to-parquet", metavar="DIR", help="likewise, as Parquet"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then save its result or show the first rows."""
    options = vars(build_parser().parse_args(argv))
    job, to_csv, to_parquet = (
        options.pop(name) for name in ("job", "to_csv", "to_parquet")
    )
    result = job(build_session(), **options)
    if to_csv:
        write_csv(result, to_csv)
    elif to_parquet:
        result.write.parquet(to_parquet)
    else:
        result.show(truncate=40)


def _add_option(subparser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    """Add an option for a job parameter. Complex types (e.g. correction lists) are Python-only."""
    flag = "--" + param.name.replace("_", "-")
    value_type = (typing.get_args(param.annotation) or [param.annotation])[0]
    common_kwargs = {"default": param.default, "help": f"default: {param.default}"}
    if value_type is bool:
        subparser.add_argument(
            flag, action=argparse.BooleanOptionalAction, **common_kwargs
        )
    elif value_type in _OPTION_TYPES:
        nargs = "+" if typing.get_origin(param.annotation) is Sequence else None
        subparser.add_argument(
            flag, type=_OPTION_TYPES[value_type], nargs=nargs, **common_kwargs
        )
