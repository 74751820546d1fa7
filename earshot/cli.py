"""Command-line interface with one subcommand per scheduled or manually run warehouse job."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from earshot.plans.analyses import ANALYSES, store_analysis
from earshot.plans.answers import compute_control_totals, run_report
from earshot.plans.erasure import erase_users, list_stale_folders
from earshot.plans.incremental import incremental_load, load_dimensions
from earshot.plans.journal import Journal
from earshot.plans.refresh import full_refresh, land_csv, land_json_lines, land_table
from earshot.plans.repair import (
    backfill,
    compact_dates,
    reprocess_quarantine,
    find_unreconciled_dates,
)
from earshot.plans.stages import stage
from earshot.plans.upkeep import create_gold_marts
from earshot.schemas import SILVER_EVENTS
from earshot.sources.landing import list_files, read_csv
from earshot.sources.warehouse import Layers, Warehouse
from earshot.streaming.ingest import follow_source
from earshot.transforms.events import Cleaning
from earshot.transforms.reports import count_table_rows

_MAX_DISPLAY_ROWS = 1_000


def _refresh(
    args: argparse.Namespace, warehouse: Warehouse, cleaning: Cleaning
) -> DataFrame:
    """Run a full refresh of all tables from a source folder."""
    return full_refresh(args.source, warehouse, cleaning)


def _load(
    args: argparse.Namespace, warehouse: Warehouse, cleaning: Cleaning
) -> DataFrame:
    """Incrementally load new or modified files from a source folder."""
    return incremental_load(args.source, warehouse, cleaning)


def _stream(
    args: argparse.Namespace, warehouse: Warehouse, cleaning: Cleaning
) -> DataFrame:
    """Stream new event log files from a source folder to keep all tables up to date."""
    with stage("stream"):
        follow_source(args.source, warehouse, cleaning, args.every)
    return run_report(warehouse)


def _land(
    args: argparse.Namespace, warehouse: Warehouse, cleaning: Cleaning
) -> DataFrame:
    """Ingest arbitrary files into a bronze table as string columns with lineage metadata."""
    with stage("land"):
        if args.kind == "csv":
            table = land_csv(args.path, warehouse, args.table)
        elif args.kind == "json":
            table = land_json_lines(args.path, warehouse, args.table)
        else:
            table = land_table(
                warehouse.spark.read.load(args.path, args.kind), warehouse, args.table
            )
    return count_table_rows({table.spec.name: table.read()})


def _backfill(
    args: argparse.Namespace, warehouse: Warehouse, cleaning: Cleaning
) -> DataFrame:
    """Backfill a range of event dates from bronze and update the marts."""
    with stage("backfill"):
        backfill(warehouse, args.first, args.last, cleaning)
    return compute_control_totals(warehouse)


def _reprocess(
    args: argparse.Namespace, warehouse: Warehouse, cleaning: Cleaning
) -> DataFrame:
    """Recover quarantined events that were rejected only for formatting errors."""
    with stage("reprocess"):
        dimensions = load_dimensions(warehouse, cleaning.strict)
        recovered = reprocess_quarantine(
            warehouse, dimensions, create_gold_marts(warehouse), cleaning
        )
    return recovered.groupBy("is_new").agg(
        count("*").alias("events"), F.sum("rejected_rows").alias("rejected_rows")
    )


def _erase(
    args: argparse.Namespace, warehouse: Warehouse, cleaning: Cleaning
) -> DataFrame:
    """Delete the listed users from every table, and restate the marts without them."""
    summary = erase_users(
        warehouse, read_csv(warehouse.spark, list_files(warehouse.spark, args.users))
    )
    for folder in list_stale_folders(warehouse):
        logging.getLogger(__name__).warning(
            "Delete %s to complete the erasure; an earlier run made it", folder
        )
    return summary


def _compact(
    args: argparse.Namespace, warehouse: Warehouse, cleaning: Cleaning
) -> DataFrame:
    """Compact date partitions of the silver events table that appends have fragmented into small files."""
    with stage("compact"):
        return compact_dates(Journal(warehouse.table(SILVER_EVENTS))).orderBy(
            "event_date"
        )


def _reconcile(
    args: argparse.Namespace, warehouse: Warehouse, cleaning: Cleaning
) -> DataFrame:
    """List the event dates that fail reconciliation across warehouse layers."""
    return find_unreconciled_dates(warehouse, cleaning).orderBy("event_date")


def _report(
    args: argparse.Namespace, warehouse: Warehouse, cleaning: Cleaning
) -> DataFrame:
    """Show the row counts and the results of the three business queries."""
    return run_report(warehouse)


def _analyse(
    args: argparse.Namespace, warehouse: Warehouse, cleaning: Cleaning
) -> DataFrame:
    """Run an analysis, quality report or model, and store its result as the gold table report_<name>."""
    with stage(args.name):
        return store_analysis(warehouse, args.name, cleaning).read()


def _build_parser() -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument(
        "--warehouse", help="folder of the tables; by default spark.sql.warehouse.dir"
    )
    for layer in Layers._fields:
        shared.add_argument(
            f"--{layer}", default=layer, help=f"database name of the {layer} layer"
        )
    shared.add_argument(
        "--format",
        choices=("parquet", "orc"),
        default="parquet",
        help="file format of the tables",
    )
    shared.add_argument(
        "--time-pattern",
        help="datetime pattern of the event times, if not yyyy-MM-dd'T'HH:mm:ss",
    )
    shared.add_argument(
        "--strict", action="store_true", help="fail on a malformed duration or date"
    )

    parser = argparse.ArgumentParser(
        prog="earshot", description="A warehouse for podcast listening data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    commands = {}
    jobs = (
        _refresh,
        _load,
        _stream,
        _land,
        _backfill,
        _reprocess,
        _erase,
        _compact,
        _reconcile,
        _report,
        _analyse,
    )
    for job in jobs:
        name = job.__name__.lstrip("_")
        commands[name] = subparsers.add_parser(
            name, parents=[shared], help=job.__doc__, description=job.__doc__
        )
        commands[name].set_defaults(job=job)
    for name in ("refresh", "load", "stream"):
        commands[name].add_argument(
            "source", help="folder with users*, episodes* and event_logs*"
        )
    commands["stream"].add_argument(
        "--every", help="interval such as '10 minutes'; by default catch up and stop"
    )
    commands["backfill"].add_argument(
        "first", type=date.fromisoformat, help="first event date, as yyyy-MM-dd"
    )
    commands["backfill"].add_argument(
        "last", type=date.fromisoformat, help="last event date, included"
    )
    commands["erase"].add_argument(
        "users", help="CSV file or folder with a column user_id"
    )
    commands["land"].add_argument(
        "kind", choices=("csv", "json", "parquet", "orc"), help="format of the files"
    )
    commands["land"].add_argument("path", help="file, folder or glob")
    commands["land"].add_argument(
        "table", help="name of the bronze table to create or replace"
    )
    commands["analyse"].add_argument(
        "name", choices=ANALYSES, metavar="name", help="one of the names below"
    )
    commands["analyse"].epilog = "\n".join(
        f"{name}: {analysis.purpose}" for name, analysis in ANALYSES.items()
    )
    commands["analyse"].formatter_class = argparse.RawDescriptionHelpFormatter
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print its summary. A failed job raises, so the process exits with a non-zero status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("earshot").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("earshot").getOrCreate()
    layers = Layers(args.bronze, args.silver, args.gold)
    warehouse = Warehouse(spark, args.warehouse, layers, args.format)
    cleaning = Cleaning(time_pattern=args.time_pattern, strict=args.strict)
    args.job(args, warehouse, cleaning).show(_MAX_DISPLAY_ROWS, truncate=False)
