"""Command-line interface: ``python -m tabwright JOB --source FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tabwright import plans
from tabwright.operators.columns import normalize_column_names
from tabwright.operators.missing import nan_to_null
from tabwright.options import add_options, get_job_kwargs, has_parameter
from tabwright.plans.registry import JOBS, SELF_WRITING_JOBS
from tabwright.session import build_session
from tabwright.sources.catalog import SCHEMAS, Catalog
from tabwright.sources.csv import read_csv
from tabwright.sources.database import Database
from tabwright.sources.output import JobOutput
from tabwright.sources.snapshot import take_snapshot
from tabwright.streaming import parcels, sales
from tabwright.streaming.runtime import Feed, RunningJob

PASSWORD_ENV_VAR = "TABWRIGHT_DATABASE_PASSWORD"

STREAMS = (
    sales.extend_analysis_table,
    sales.track_latest_sales,
    sales.monitor_zip_errors,
    sales.prepare_sales,
    sales.label_regions,
    parcels.profile_parcels,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its tables and reports to the output directory."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tabwright").setLevel(logging.INFO)
    arguments.run(build_session(arguments.master), arguments)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subcommand for each batch job, streaming job and loader."""
    parser = argparse.ArgumentParser(
        prog="tabwright", description="Prepare, test and cluster large tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB", dest="job")

    def add_command(
        name: str, doc_source: Callable[..., Any], handler: Callable[..., None]
    ) -> argparse.ArgumentParser:
        description = inspect.getdoc(doc_source)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--output", required=True, help="folder for tables, reports and state"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit names one"
        )
        subparser.set_defaults(run=handler)
        return subparser

    for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        importlib.import_module(module.name)
    for name, job in sorted(JOBS.items()):
        _add_job_arguments(add_command(name, job, partial(_run_job, job)), job)
    for stream in STREAMS:
        _add_stream_arguments(
            add_command(stream.__name__, stream, partial(_run_stream, stream)), stream
        )
    _add_snapshot_arguments(add_command("load_tables", _load_tables, _load_tables))
    _add_query_arguments(add_command("load_query", _load_query, _load_query))
    _add_csv_arguments(add_command("load_csv", _load_csv, _load_csv))
    return parser


def _add_job_arguments(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    parser.add_argument("--source", required=True, help="folder of the source tables")
    add_options(parser, job)


def _run_job(
    job: Callable[..., DataFrame], spark: SparkSession, arguments: argparse.Namespace
) -> None:
    result_df = job(spark, arguments.source, **get_job_kwargs(job, arguments))
    if job.__name__ not in SELF_WRITING_JOBS:
        JobOutput(spark, arguments.output).write(job.__name__, result_df)


def _add_stream_arguments(
    parser: argparse.ArgumentParser, stream: Callable[..., RunningJob]
) -> None:
    parser.add_argument(
        "--feed", required=True, help="folder in which Parquet files arrive"
    )
    if has_parameter(stream, "catalog"):
        parser.add_argument(
            "--source", required=True, help="folder of the tables that stand still"
        )
    parser.add_argument(
        "--files-per-batch", type=int, help="default: all that are waiting"
    )
    parser.add_argument(
        "--interval",
        help="keep watching, such as '1 minute'; default: catch up and end",
    )


def _run_stream(
    stream: Callable[..., RunningJob],
    spark: SparkSession,
    arguments: argparse.Namespace,
) -> None:
    feed = Feed(spark, arguments.feed, arguments.files_per_batch, arguments.interval)
    catalog_args = (
        [Catalog(spark, arguments.source)] if has_parameter(stream, "catalog") else []
    )
    stream(feed, JobOutput(spark, arguments.output), *catalog_args).finish()


def _add_database_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--url", required=True, help="JDBC address of the database")
    parser.add_argument("--user", help=f"the password is read from ${PASSWORD_ENV_VAR}")
    parser.add_argument("--connections", type=int, default=8, help="default: 8")


def _database_from_args(
    spark: SparkSession,
    arguments: argparse.Namespace,
    partition_column: str | None = None,
) -> Database:
    password = os.environ.get(PASSWORD_ENV_VAR)
    return Database(
        spark,
        arguments.url,
        arguments.user,
        password,
        partition_column,
        arguments.connections,
    )


def _add_snapshot_arguments(parser: argparse.ArgumentParser) -> None:
    _add_database_arguments(parser)
    parser.add_argument(
        "--tables",
        required=True,
        nargs="+",
        choices=SCHEMAS,
        metavar="TABLE",
        help="%(choices)s",
    )


def _load_tables(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Snapshot tables from a SQL database into a directory that jobs can use as their source."""
    take_snapshot(
        _database_from_args(spark, arguments), arguments.tables, arguments.output
    )


def _add_query_arguments(parser: argparse.ArgumentParser) -> None:
    _add_database_arguments(parser)
    parser.add_argument(
        "--query", required=True, help="SQL for the database to evaluate"
    )
    parser.add_argument(
        "--partition-column",
        help="number or date column to divide the read by; default: automatic",
    )
    parser.add_argument("--table", required=True, help="name to store the result under")


def _load_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a query on a SQL database and save the result as a table."""
    result_df = _database_from_args(spark, arguments, arguments.partition_column).query(
        arguments.query
    )
    JobOutput(spark, arguments.output).write(arguments.table, result_df)


def _add_csv_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--files", required=True, help="CSV file, or folder of them, with a header"
    )
    parser.add_argument(
        "--single-line",
        action="store_true",
        help="no field spans lines, so files can be divided",
    )
    parser.add_argument("--table", required=True, help="name to store the result under")


def _load_csv(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Load CSV files into a table, with an inferred schema and normalized column names."""
    df = nan_to_null(
        normalize_column_names(
            read_csv(spark, arguments.files, multiline=not arguments.single_line)
        )
    )
    JobOutput(spark, arguments.output).write(arguments.table, df)
