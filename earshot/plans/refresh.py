"""Full refresh: rebuild all eight tables from raw files and report the results."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from earshot.plans.answers import run_report
from earshot.plans.journal import Journal
from earshot.plans.loads import FilesByFeed, LoadBatch, LoadLedger
from earshot.plans.stages import stage
from earshot.runtime import run_concurrently
from earshot.schemas import (
    GOLD_COUNTRY_LTR,
    GOLD_EPISODE_DAILY,
    GOLD_USER_ENGAGEMENT,
    SILVER_EPISODES,
    SILVER_EVENTS,
    SILVER_REJECTED,
    SILVER_RESCUED,
    SILVER_USERS,
    TableSpec,
)
from earshot.sources.feeds import FEEDS, Feed
from earshot.sources.landing import (
    Lineage,
    to_bronze_rows,
    list_files,
    read_csv,
    read_json_lines,
)
from earshot.sources.tables import Table
from earshot.sources.warehouse import BronzeInputs, Warehouse
from earshot.transforms.dimensions import conform
from earshot.transforms.events import (
    DEFAULT_CLEANING,
    Cleaning,
    filter_invalid_events,
    build_wide_events_by_date,
)
from earshot.transforms.marts import (
    country_listen_through,
    episode_daily,
    user_engagement,
)


def full_refresh(
    source_folder: str, warehouse: Warehouse, cleaning: Cleaning = DEFAULT_CLEANING
) -> DataFrame:
    """Rebuild all bronze, silver and gold tables from the files in ``source_folder`` and return the run report.

    Raises `StageFailed` on the first failure, leaving each table either fully replaced or unchanged. Safe to rerun
    without cleanup.
    """
    with stage("prepare"):
        load = LoadBatch(
            source_folder, list_source_files(warehouse.spark, source_folder, FEEDS)
        )
        warehouse.declare()
        ledger = LoadLedger(warehouse)
        ledger.close()
    with stage("bronze"):
        tasks = [
            partial(ledger.start_over, load),
            partial(_overwrite_bronze_tables, load, warehouse, FEEDS),
        ]
        run_concurrently(warehouse.spark, tasks)
        warehouse.declare([SILVER_USERS, SILVER_EPISODES], replace=True)
    refresh_from_bronze(warehouse, cleaning=cleaning)
    ledger.reopen()
    return run_report(warehouse)


def refresh_from_bronze(
    warehouse: Warehouse,
    bronze: BronzeInputs | None = None,
    cleaning: Cleaning = DEFAULT_CLEANING,
) -> None:
    """Rebuild both silver tables, then rebuild the gold tables once silver is complete."""
    with stage("silver"):
        build_silver(warehouse, bronze, cleaning)
    with stage("gold"):
        build_gold(warehouse)


def list_source_files(
    spark: SparkSession, source_folder: str, feeds: Sequence[Feed]
) -> FilesByFeed:
    listings = run_concurrently(
        spark, [partial(feed.files, spark, source_folder) for feed in feeds]
    )
    return {feed.name: files for feed, files in zip(feeds, listings)}


def land_feeds(
    source_folder: str, warehouse: Warehouse, feeds: Sequence[Feed] = FEEDS
) -> None:
    """Overwrite the feeds' bronze tables. Fails before writing any table if an input is missing."""
    _overwrite_bronze_tables(
        LoadBatch(
            source_folder, list_source_files(warehouse.spark, source_folder, feeds)
        ),
        warehouse,
        feeds,
    )


def _overwrite_bronze_tables(
    load: LoadBatch, warehouse: Warehouse, feeds: Sequence[Feed]
) -> None:
    def ingest_feed(feed: Feed) -> None:
        raw_df = feed.read(
            warehouse.spark, load.source_folder, load.files[feed.name], load.loaded_at
        )
        warehouse.table(feed.table).replace(raw_df)

    run_concurrently(warehouse.spark, [partial(ingest_feed, feed) for feed in feeds])


def land_csv(path: str, warehouse: Warehouse, table_name: str) -> Table:
    """Create or overwrite a bronze table from CSV files with headers, storing all source columns as strings."""
    files = list_files(warehouse.spark, path)
    lineage = Lineage.below(warehouse.spark, path)
    return _write_bronze_table(
        read_csv(warehouse.spark, files, lineage=lineage), warehouse, table_name
    )


def land_json_lines(path: str, warehouse: Warehouse, table_name: str) -> Table:
    """Create or overwrite a bronze table from JSON Lines files, with one string column per top-level key."""
    files = list_files(warehouse.spark, path)
    lineage = Lineage.below(warehouse.spark, path)
    return _write_bronze_table(
        read_json_lines(warehouse.spark, files, lineage=lineage), warehouse, table_name
    )


def land_table(df: DataFrame, warehouse: Warehouse, table_name: str) -> Table:
    """Create or overwrite a bronze table from a typed DataFrame, storing all source columns as strings."""
    return _write_bronze_table(to_bronze_rows(df), warehouse, table_name)


def _write_bronze_table(
    raw_df: DataFrame, warehouse: Warehouse, table_name: str
) -> Table:
    table = warehouse.table(
        TableSpec(
            "bronze",
            table_name,
            "Rows as delivered, all text, with lineage",
            dict(raw_df.dtypes),
        )
    )
    table.replace(raw_df)
    return table


def build_quarantine(
    warehouse: Warehouse, raw_events: DataFrame, cleaning: Cleaning = DEFAULT_CLEANING
) -> None:
    """Rebuild the quarantine table. Previously rescued rows are quarantined again, so the rescued table is cleared."""
    # Each scan task rejects only a few rows, so rebalance to avoid writing many small files.
    warehouse.table(SILVER_REJECTED).replace(
        filter_invalid_events(raw_events, cleaning).hint("rebalance")
    )
    if warehouse.table(SILVER_RESCUED).versions():
        warehouse.table(SILVER_RESCUED).clear()


def build_wide_events(
    warehouse: Warehouse, bronze: BronzeInputs, cleaning: Cleaning = DEFAULT_CLEANING
) -> None:
    dimensions = conform(bronze.users, bronze.episodes, cleaning.strict)
    warehouse.table(SILVER_EVENTS).replace(
        build_wide_events_by_date(bronze.events, dimensions, cleaning), gathered=True
    )


def build_silver(
    warehouse: Warehouse,
    bronze: BronzeInputs | None = None,
    cleaning: Cleaning = DEFAULT_CLEANING,
) -> None:
    """Rebuild the quarantine and wide event tables from ``bronze``, which defaults to the warehouse's bronze layer."""
    bronze = bronze or warehouse.bronze()
    tasks = [
        partial(build_quarantine, warehouse, bronze.events, cleaning),
        partial(build_wide_events, warehouse, bronze, cleaning),
    ]
    run_concurrently(warehouse.spark, tasks)


def build_gold(
    warehouse: Warehouse,
    marts: Sequence[TableSpec] = (
        GOLD_EPISODE_DAILY,
        GOLD_USER_ENGAGEMENT,
        GOLD_COUNTRY_LTR,
    ),
) -> None:
    """Recover any interrupted write to the silver event table, then rebuild the given marts from it."""
    silver_table = warehouse.table(SILVER_EVENTS)
    if silver_table.location() is not None:
        Journal(silver_table)
    events_df = silver_table.read()
    revision = silver_table.revision()
    # The engagement mart built here cannot be updated incrementally, so it does not inherit the silver revision
    # and the first merge rebuilds it.
    mart_configs = {
        GOLD_EPISODE_DAILY.name: (episode_daily, revision),
        GOLD_USER_ENGAGEMENT.name: (user_engagement, None),
        GOLD_COUNTRY_LTR.name: (country_listen_through, revision),
    }

    def build_mart(table: Table) -> None:
        aggregate, mart_revision = mart_configs[table.spec.name]
        table.replace(aggregate(events_df), mart_revision)

    run_concurrently(
        warehouse.spark, [partial(build_mart, warehouse.table(spec)) for spec in marts]
    )
