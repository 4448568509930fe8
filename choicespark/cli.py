"""Run one job from the command line."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from choicespark import plans
from choicespark.session import build_session

_DIR_OPTION_HELP = {
    "out_dir": "folder for what the job stores",
    "model_dir": "output folder of a fit whose coefficients to use, instead of the supplied table",
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: the public functions of the non-SQL modules in ``choicespark.plans``."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if not module_info.name.endswith("_sql"):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in a module, keyed by name."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: job
        for name, job in functions
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def main(
    argv: Sequence[str] | None = None,
    offered: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> None:
    """Parse the arguments and run the selected job from ``offered``, which defaults to ``discover_jobs()``."""
    arguments = vars(_build_parser(offered or discover_jobs()).parse_args(argv))
    job, master, save_path, show_rows = (
        arguments.pop(name) for name in ("job", "master", "save", "show")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("choicespark").setLevel(logging.INFO)

    spark = build_session(master)
    result = job(spark, **arguments)
    if save_path:
        result.write.parquet(save_path)
        result = spark.read.parquet(save_path)
    result.show(show_rows, truncate=40)


def _build_parser(
    offered: Mapping[str, Callable[..., DataFrame]],
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each job parameter that has a default."""
    parser = argparse.ArgumentParser(
        prog="choicespark", description="Run one job on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in offered.items():
        description = inspect.getdoc(job).replace("``", "")
        command = commands.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="folder that holds the input tables")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            default = parameter.default
            command.add_argument(
                "--" + parameter.name.replace("_", "-"),
                type=str if default is None else type(default),
                default=default,
                help=_DIR_OPTION_HELP.get(parameter.name, f"default: {default}"),
            )
        command.add_argument(
            "--master",
            help="Spark master; by default the one that Spark is configured with",
        )
        command.add_argument(
            "--save",
            metavar="PATH",
            help="also write the returned table to this new Parquet folder",
        )
        command.add_argument(
            "--show",
            metavar="N",
            type=int,
            default=20,
            help="rows to print (default: 20)",
        )
    return parser
