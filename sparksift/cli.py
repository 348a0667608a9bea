"""Command-line interface: `python -m sparksift JOB DATA_DIR` runs a built-in job."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from sparksift import jobs
from sparksift.session import start_session

JobRegistry = dict[str, Callable[..., DataFrame]]


def get_module_jobs(module: ModuleType) -> JobRegistry:
    """Return the module's public functions whose first two parameters are `spark` and `data_dir`."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def discover_jobs() -> JobRegistry:
    """Return all jobs in `sparksift.jobs`, sorted by name."""
    registry = {}
    for module in pkgutil.walk_packages(jobs.__path__, f"{jobs.__name__}."):
        registry |= get_module_jobs(importlib.import_module(module.name))
    return dict(sorted(registry.items()))


def _build_parser(ready: JobRegistry) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sparksift", description="Run a job over a folder of Parquet tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in ready.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.set_defaults(job=job, destination=None)
        subparser.add_argument("data_dir", help="the folder of the tables")
        subparser.add_argument(
            "--output",
            help="a new folder for the result; without it, the first rows are shown",
        )
        subparser.add_argument(
            "--master", help="the Spark master, if spark-submit does not set it"
        )
        if "destination" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--destination",
                help="the folder in which the job keeps its tables and progress",
            )
    return parser


def main(argv: Sequence[str] | None = None, ready: JobRegistry | None = None) -> None:
    args = _build_parser(ready or discover_jobs()).parse_args(argv)
    job_kwargs = {"destination": args.destination} if args.destination else {}
    result = args.job(start_session(args.master), args.data_dir, **job_kwargs)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)
