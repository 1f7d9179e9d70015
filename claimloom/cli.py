"""Run a job on Spark.

A location is a folder of Parquet tables on any file system that Spark supports, `json:<folder>` for JSON
Lines tables, `catalog:<database>` for tables in the session's catalog, or `database:<file>` for a
relational database whose JDBC options are in that JSON file, which keeps passwords off the command line.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, is_dataclass, replace
from functools import partial
from pathlib import Path

from pyspark.sql import SparkSession

from claimloom.jobs import JOBS
from claimloom.session import build_session, tune_shuffle_partitions
from claimloom.sinks.folders import size_in_bytes
from claimloom.sources.database import JdbcStore
from claimloom.sources.stores import CatalogStore, FolderStore, JsonStore, Store

_LOCATIONS = ("source", "target", "warehouse", "save_in")


def parse_location(spark: SparkSession, text: str) -> Store:
    """Return the store for a command-line location string."""
    scheme, _, location = text.partition(":")
    if scheme == "json":
        return JsonStore(spark, location)
    if scheme == "catalog":
        return CatalogStore(spark, location)
    if scheme == "database":
        return JdbcStore(spark, json.loads(Path(location).read_text(encoding="utf-8")))
    return FolderStore(spark, text)


def _parse_settings_group(kind: type, text: str):
    """Parse integer settings such as `depth=8,bins=32` into the dataclass `kind`."""
    return kind(
        **{
            name: int(value)
            for name, value in (pair.split("=") for pair in text.split(","))
        }
    )


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    """Add a flag for a keyword argument, or one flag per field if its default is a dataclass."""
    if is_dataclass(default):
        for field, value in asdict(default).items():
            _add_option(parser, field, value)
        return
    kwargs = {"help": None if default is None else "default: %(default)s"}
    if isinstance(default, bool):
        kwargs |= {"action": argparse.BooleanOptionalAction}
    elif isinstance(default, tuple) and is_dataclass(default[0]):
        kwargs = {
            "nargs": "+",
            "type": partial(_parse_settings_group, type(default[0])),
            "metavar": "NAME=N,NAME=N",
        }
    elif isinstance(default, tuple):
        kwargs |= {"nargs": "+"}
    else:
        kwargs |= {"type": str if default is None else type(default)}
    parser.add_argument(f"--{name.replace('_', '-')}", default=default, **kwargs)


def _group_settings_options(job: Callable, options: dict) -> None:
    """Regroup flattened options into the job's settings dataclasses, modifying `options` in place."""
    for name, parameter in inspect.signature(job).parameters.items():
        if is_dataclass(defaults := parameter.default):
            options[name] = replace(
                defaults, **{field: options.pop(field) for field in asdict(defaults)}
            )


def _add_job_command(subparsers, name: str, job: Callable) -> None:
    description = inspect.getdoc(job)
    parser = subparsers.add_parser(
        name,
        help=description.partition("\n")[0].replace("%", "%%"),
        description=description,
    )
    parser.add_argument("source", help="the location of the source tables")
    for parameter in inspect.signature(job).parameters.values():
        if parameter.name == "target":
            parser.add_argument(
                "target", help="the location of the tables that the job writes"
            )
        elif parameter.kind is parameter.KEYWORD_ONLY:
            _add_option(parser, parameter.name, parameter.default)
    parser.add_argument(
        "--save-in",
        metavar="LOCATION",
        help="store the result there, as a table named after the job",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="result rows to print; default: 20",
    )


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the job's keyword arguments as options."""
    parser = argparse.ArgumentParser(prog="claimloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        _add_job_command(subparsers, name, job)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run the job named on the command line. Exceptions propagate, so a failure exits with a non-zero status."""
    options = vars(build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    rows_to_show = options.pop("show")
    _group_settings_options(jobs[job_name], options)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("claimloom").setLevel(logging.INFO)

    spark = build_session(f"claimloom {job_name}")
    options |= {
        key: parse_location(spark, options[key])
        for key in _LOCATIONS
        if options.get(key)
    }
    if isinstance(options["source"], FolderStore):
        tune_shuffle_partitions(spark, size_in_bytes(spark, options["source"].folder))
    result_store = options.pop("save_in")
    result = jobs[job_name](spark, **options)
    if result_store:
        result = result_store.replace(job_name, result)
    if rows_to_show:
        result.show(rows_to_show, truncate=60)
