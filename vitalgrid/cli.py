"""Run any job from the command line. Each job's options are derived from its function signature."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Iterable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from vitalgrid import plans, streaming
from vitalgrid.session import build_session
from vitalgrid.streaming.runner import Pace

Job = Callable[..., DataFrame]


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    has_source_params = list(signature.parameters)[:2] in (
        ["spark", "source_dir"],
        ["spark", "train_dir"],
    )
    return (
        has_source_params
        and signature.return_annotation == "DataFrame"
        and not function.__name__.startswith("_")
    )


def find_jobs_in_modules(modules: Iterable[ModuleType]) -> dict[str, Job]:
    """Find the public functions in ``modules`` that take a SparkSession and source folders and return a DataFrame."""
    functions = (
        member
        for module in modules
        for member in inspect.getmembers(module, inspect.isfunction)
    )
    return {name: function for name, function in functions if _is_job(function)}


def find_jobs() -> dict[str, Job]:
    """Find all jobs in the ``plans`` and ``streaming`` packages."""
    return find_jobs_in_modules(
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    )


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    if default is parameter.empty:
        parser.add_argument(parameter.name)
    elif isinstance(default, Pace):
        for field in inspect.signature(Pace).parameters.values():
            _add_parameter(parser, field)
    elif isinstance(default, bool):
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif isinstance(default, tuple):
        parser.add_argument(
            flag,
            type=type(default[0]),
            nargs="+",
            default=default,
            help="default: %(default)s",
        )
    elif default is None:
        parser.add_argument(flag)
    else:
        parser.add_argument(
            flag, type=type(default), default=default, help="default: %(default)s"
        )


def build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="vitalgrid", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new Parquet folder"
        )
        subparser.add_argument(
            "--conf",
            metavar="NAME=VALUE",
            type=_setting,
            action="append",
            help="a Spark setting",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the selected job, then save its result or show the first rows."""
    arguments = vars(build_parser(jobs or find_jobs()).parse_args(argv))
    job, save_path, spark_conf = (
        arguments.pop(name) for name in ("job", "save", "conf")
    )
    if "pace" in inspect.signature(job).parameters:
        arguments["pace"] = Pace(
            **{name: arguments.pop(name) for name in inspect.signature(Pace).parameters}
        )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("vitalgrid").setLevel(logging.INFO)

    result_df = job(build_session(dict(spark_conf or [])), **arguments)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show()
