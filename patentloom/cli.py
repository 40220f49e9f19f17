"""Command-line interface: ``python -m patentloom JOB LOCATION [options]``. Options are derived from job signatures."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from types import ModuleType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from patentloom.errors import PatentloomError
from patentloom.learning import fields, gaps, prior_art
from patentloom.plans import (
    catalog,
    collaboration,
    companies,
    countries,
    dashboard,
    estimates,
    inventors,
    publishing,
    quality,
    report,
)
from patentloom.session import build_session
from patentloom.sources import intake
from patentloom.storage.delimited import write_delimited
from patentloom.storage.scratch import scratch_scope
from patentloom.storage.store import Store
from patentloom.streaming import links, updates
from patentloom.warehouse import (
    build,
    deliveries,
    extracts,
    history,
    lookups,
    merges,
    releases,
    sql_access,
    tables,
    upkeep,
)

_JOB_MODULES = (
    intake,
    deliveries,
    build,
    tables,
    extracts,
    merges,
    releases,
    upkeep,
    history,
    lookups,
    sql_access,
    catalog,
    report,
    publishing,
    dashboard,
    quality,
    countries,
    companies,
    inventors,
    collaboration,
    estimates,
    gaps,
    fields,
    prior_art,
    links,
    updates,
)


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``modules`` that take a session and return a DataFrame, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in function.__annotations__
        and function.__annotations__["return"] is DataFrame
    }


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type = (
        get_args(parameter.annotation)[0]
        if isinstance(parameter.annotation, UnionType)
        else parameter.annotation
    )
    option = "--" + parameter.name.replace("_", "-")
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name)
    elif param_type is bool:
        parser.add_argument(option, action="store_true")
    elif get_origin(param_type) is tuple:
        parser.add_argument(
            option,
            type=int,
            nargs=2,
            metavar=("FIRST", "LAST"),
            default=parameter.default,
        )
    elif parameter.name.endswith("_dir"):
        parser.add_argument(
            option, metavar="FOLDER", help="where to keep what the job writes"
        )
    else:
        parser.add_argument(
            option,
            type=param_type,
            default=parameter.default,
            help="default: %(default)s",
        )


def _build_parser(jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="patentloom", description="Patent analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        output_group = subparser.add_mutually_exclusive_group()
        output_group.add_argument(
            "--show",
            type=int,
            default=50,
            metavar="ROWS",
            help="print this many rows (default: 50)",
        )
        output_group.add_argument(
            "--parquet",
            metavar="FOLDER",
            help="write the result to a new folder as Parquet",
        )
        output_group.add_argument(
            "--csv", metavar="FOLDER", help="write the result to a new folder as CSV"
        )
    return parser


def _print_outputs(spark: SparkSession, options: dict) -> None:
    for option, output_dir in options.items():
        if output_dir and option.endswith("_dir") and option != "source_dir":
            for name, path in sorted(Store(spark, output_dir).paths().items()):
                print(f"{name}: {path}")


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> int:
    """Run one job, clean up its scratch space and return the exit code."""
    jobs = discover_jobs(modules)
    options = vars(_build_parser(jobs).parse_args(argv))
    job_name, num_rows, parquet_dir, csv_dir = (
        options.pop(option) for option in ("job", "show", "parquet", "csv")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        with scratch_scope():
            result_df = jobs[job_name](build_session(), **options)
            if parquet_dir:
                result_df.write.parquet(parquet_dir)
            elif csv_dir:
                write_delimited(result_df, csv_dir)
            else:
                result_df.show(num_rows, truncate=False)
            _print_outputs(result_df.sparkSession, options)
    except PatentloomError as error:
        print(f"patentloom: {error}", file=sys.stderr)
        return 1
    return 0
