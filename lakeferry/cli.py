"""The command line: load tables, audit, recover or checkpoint a lake, or run one of the ready-made jobs."""

from __future__ import annotations

import argparse
import logging
import os
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import SparkSession

from lakeferry.definitions import discover_jobs
from lakeferry.ingest.deadlines import DEFAULT_TIME_LIMIT
from lakeferry.ingest.table_list import Retries, ingest_tables
from lakeferry.model import SUCCESS, TableName
from lakeferry.monitoring.lake_files import audit_lake
from lakeferry.plans.config import read_table_list
from lakeferry.session import build_session
from lakeferry.sources.base import Source
from lakeferry.sources.database import Connection, LiveSource
from lakeferry.sources.file_index import IndexedSource
from lakeferry.storage.folder_ledger import FolderLedger
from lakeferry.storage.lake import Lake
from lakeferry.storage.ledger import CatalogLedger
from lakeferry.storage.location import Location

# Read the password from the environment: a CLI argument would be exposed in process lists and job logs.
PASSWORD_ENV_VAR = "LAKEFERRY_JDBC_PASSWORD"

ENTRY_FIELDS = {
    "source_catalog": "the source's catalog",
    "source_schema": "the source's schema",
    "source_table": "the one table to load",
    "pk_columns": "its key columns, separated by commas",
    "load_type": "full or incr",
    "watermark_column": "its change stamp, which incr needs",
    "num_partitions": "the number of slices to read a database in",
    "balance_slices": "true to measure a skewed key and even out those slices",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code, which is 0 on success."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lakeferry").setLevel(logging.INFO)
    return arguments.run(spark or build_session(), arguments)


def _ingest(spark: SparkSession, arguments: argparse.Namespace) -> int:
    cli_defaults = {
        name: value
        for name in ENTRY_FIELDS
        if (value := getattr(arguments, name)) is not None
    }
    entries = (
        read_table_list(Location(spark, arguments.tables)) if arguments.tables else [{}]
    )
    outcomes = ingest_tables(
        _lake(spark, arguments),
        _source(spark, arguments),
        [cli_defaults | entry for entry in entries],
        concurrency=arguments.concurrency,
        retries=Retries(arguments.retries, timedelta(seconds=arguments.retry_seconds)),
        time_limit=timedelta(seconds=arguments.time_limit_seconds),
    )
    for outcome in outcomes:
        detail = (
            f"{outcome.result.rows_loaded} rows" if outcome.result else outcome.error
        )
        print(f"{outcome.entry_no}\t{outcome.table}\t{outcome.status}\t{detail}")
    return int(any(outcome.status != SUCCESS for outcome in outcomes))


def _audit(spark: SparkSession, arguments: argparse.Namespace) -> int:
    grace_cutoff = datetime.now(UTC) - timedelta(hours=arguments.grace_hours)
    problems_df = audit_lake(_lake(spark, arguments), grace_cutoff).where(
        "finding <> 'ok'"
    )
    problems_df.show(truncate=False)
    return int(not problems_df.isEmpty())


def _recover(spark: SparkSession, arguments: argparse.Namespace) -> int:
    for table in _lake(spark, arguments).recover():
        print(f"{table}\trecovered")
    return 0


def _checkpoint(spark: SparkSession, arguments: argparse.Namespace) -> int:
    FolderLedger(Location(spark, arguments.ledger)).checkpoint()
    return 0


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> int:
    result_df = discover_jobs()[arguments.name](spark, arguments.data_dir)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(truncate=60)
    return 0


def _source(spark: SparkSession, arguments: argparse.Namespace) -> Source:
    if arguments.files:
        return IndexedSource(*(Location(spark, folder) for folder in arguments.files))
    if arguments.jdbc_url:
        password = os.environ.get(PASSWORD_ENV_VAR)
        return LiveSource(
            spark,
            Connection(
                arguments.jdbc_url, arguments.jdbc_driver, arguments.jdbc_user, password
            ),
        )
    return LiveSource(spark)


def _lake(spark: SparkSession, arguments: argparse.Namespace) -> Lake:
    if arguments.ledger_table:
        ledger = CatalogLedger(spark, TableName(*arguments.ledger_table))
    else:
        ledger = FolderLedger(Location(spark, arguments.ledger))
    return Lake(Location(spark, arguments.landing_root), ledger)


def _build_parser() -> argparse.ArgumentParser:
    lake_parser = argparse.ArgumentParser(add_help=False)
    lake_parser.add_argument(
        "--landing-root", required=True, help="the folder below which batches land"
    )
    ledger_group = lake_parser.add_mutually_exclusive_group(required=True)
    ledger_group.add_argument("--ledger", help="a folder for the run ledger")
    ledger_group.add_argument(
        "--ledger-table",
        nargs=3,
        metavar=("CATALOG", "SCHEMA", "TABLE"),
        help="or a catalog table",
    )

    parser = argparse.ArgumentParser(prog="lakeferry", description=__doc__)
    commands = parser.add_subparsers(required=True)

    ingest = commands.add_parser(
        "ingest", parents=[lake_parser], help="load one table or a list of tables"
    )
    ingest.set_defaults(run=_ingest)
    ingest.add_argument(
        "--tables",
        help="a JSON or YAML table list; the options below fill in what its entries lack",
    )
    for name, help_text in ENTRY_FIELDS.items():
        ingest.add_argument(f"--{name.replace('_', '-')}", help=help_text)
    source_group = ingest.add_mutually_exclusive_group()
    source_group.add_argument(
        "--files",
        nargs=2,
        metavar=("TABLES", "INDEXES"),
        help="read TABLES/<schema>/<table> through a file index",
    )
    source_group.add_argument(
        "--jdbc-url",
        help=f"the database for sliced reads; its password is taken from ${PASSWORD_ENV_VAR}",
    )
    ingest.add_argument("--jdbc-driver", help="the JDBC class to connect with")
    ingest.add_argument("--jdbc-user")
    ingest.add_argument("--concurrency", type=int, default=2, help="tables at a time")
    ingest.add_argument(
        "--retries",
        type=int,
        default=Retries.count,
        help="further attempts after a failure",
    )
    ingest.add_argument(
        "--retry-seconds",
        type=float,
        default=Retries.pause.total_seconds(),
        help="the pause before each",
    )
    ingest.add_argument(
        "--time-limit-seconds",
        type=float,
        default=DEFAULT_TIME_LIMIT.total_seconds(),
        help="for each attempt",
    )

    recover = commands.add_parser(
        "recover", parents=[lake_parser], help="finish or undo interrupted full loads"
    )
    recover.set_defaults(run=_recover)

    checkpoint = commands.add_parser(
        "checkpoint", help="fold a ledger's entries, so that lookups open few files"
    )
    checkpoint.set_defaults(run=_checkpoint)
    checkpoint.add_argument("--ledger", required=True, help="the ledger's folder")

    audit = commands.add_parser(
        "audit",
        parents=[lake_parser],
        help="compare a lake's folders and manifests with its ledger",
    )
    audit.set_defaults(run=_audit)
    audit.add_argument(
        "--grace-hours",
        type=float,
        default=24,
        help="younger folders may belong to running loads",
    )

    job = commands.add_parser(
        "job", help="run a ready-made job on a folder of the ERP's tables"
    )
    job.set_defaults(run=_run_job)
    job.add_argument(
        "name",
        choices=sorted(discover_jobs()),
        metavar="name",
        help="one of: %(choices)s",
    )
    job.add_argument(
        "--data-dir", required=True, help="the folder that holds <table>.parquet"
    )
    job.add_argument(
        "--output",
        help="a new folder for the result; without it the first rows are shown",
    )
    return parser
