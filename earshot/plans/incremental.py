"""Incrementally load new files into an existing warehouse."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit, when

from earshot.operators.upsert import (
    CHANGE_TYPE,
    Precedence,
    is_inserted,
    is_updated,
    upsert,
)
from earshot.plans.answers import run_report
from earshot.plans.journal import DerivedTable, Journal
from earshot.plans.loads import FilesByFeed, LoadBatch, LoadLedger
from earshot.plans.merge import lasts_longer, merge_events
from earshot.plans.refresh import list_source_files
from earshot.plans.stages import stage
from earshot.plans.upkeep import create_gold_marts
from earshot.runtime import cached, run_concurrently, materialize
from earshot.schemas import (
    SILVER_EPISODES,
    SILVER_EVENTS,
    SILVER_REJECTED,
    SILVER_USERS,
    TableSpec,
)
from earshot.sources.feeds import EPISODES, EVENT_LOGS, FEEDS, USERS, Feed
from earshot.sources.warehouse import Warehouse
from earshot.transforms.dimensions import Dimensions, conform_episodes, conform_users
from earshot.transforms.events import (
    DEFAULT_CLEANING,
    Cleaning,
    filter_invalid_events,
    build_typed_events,
)

_CHANGED_AT = "_changed_at"


@dataclass(frozen=True)
class StoredDimension:
    """A dimension table, keyed by its first column, and its source feed."""

    spec: TableSpec
    feed: Feed
    conform: Callable[[DataFrame, bool], DataFrame]

    def build(
        self, warehouse: Warehouse, raw_df: DataFrame, strict: bool = False
    ) -> None:
        """Conform the raw rows and overwrite the dimension table."""
        warehouse.table(self.spec).replace(self._with_ids(raw_df, strict))

    def upsert(
        self,
        warehouse: Warehouse,
        export_df: DataFrame,
        loaded_at: datetime | None = None,
        strict: bool = False,
    ) -> DataFrame:
        """Upsert a raw export by ID. Matched rows are replaced in full and nothing is deleted.

        Returns the updated dimension with ``change_type``: inserted, updated, unchanged or absent. The table also
        stores the timestamp of the load that last changed each row, which is preserved if the upsert is repeated.
        """
        table = warehouse.table(self.spec).declare()
        key_col = self.spec.columns[0]
        stored_df = table.read()
        if _CHANGED_AT not in stored_df.columns:
            stored_df = stored_df.withColumn(_CHANGED_AT, lit(None).cast("timestamp"))
        merged_df = upsert(
            stored_df.drop(CHANGE_TYPE), self._with_ids(export_df, strict), [key_col]
        )
        load_ts = current_timestamp() if loaded_at is None else lit(loaded_at)
        changed_at = when(is_inserted() | is_updated(), load_ts).otherwise(
            col(_CHANGED_AT)
        )
        table.replace(merged_df.withColumn(_CHANGED_AT, changed_at))
        return table.read().drop(_CHANGED_AT)

    def read(self, warehouse: Warehouse) -> DataFrame:
        return warehouse.read(self.spec).select(self.spec.columns)

    def changed_ids(self, warehouse: Warehouse, loaded_at: datetime) -> DataFrame:
        """Return the IDs that a load's `upsert` inserted or updated, materialized so Spark has accurate size stats."""
        changed_df = warehouse.read(self.spec).filter(col(_CHANGED_AT) == loaded_at)
        return materialize(changed_df.select(self.spec.columns[0]))

    def _with_ids(self, raw_df: DataFrame, strict: bool) -> DataFrame:
        return self.conform(raw_df, strict).filter(
            col(self.spec.columns[0]).isNotNull()
        )


USER_DIMENSION = StoredDimension(SILVER_USERS, USERS, conform_users)
EPISODE_DIMENSION = StoredDimension(SILVER_EPISODES, EPISODES, conform_episodes)
DIMENSIONS = (USER_DIMENSION, EPISODE_DIMENSION)


def load_dimensions(warehouse: Warehouse, strict: bool = False) -> Dimensions:
    """Return the current user and episode dimensions, building any empty one from its bronze table first."""

    def read_or_build(dimension: StoredDimension) -> DataFrame:
        table = warehouse.table(dimension.spec).declare()
        if table.read().isEmpty():
            dimension.build(
                warehouse,
                warehouse.table(dimension.feed.table).declare().read(),
                strict,
            )
        return dimension.read(warehouse)

    return Dimensions(
        *run_concurrently(
            warehouse.spark,
            [partial(read_or_build, dimension) for dimension in DIMENSIONS],
        )
    )


def incremental_load(
    source_folder: str, warehouse: Warehouse, cleaning: Cleaning = DEFAULT_CLEANING
) -> DataFrame:
    """Load new files from ``source_folder`` into the bronze, silver and gold layers and return the run report.

    Previously loaded files are skipped unless their contents have changed. Safe to rerun after a failure: no rows
    are lost or duplicated.
    """
    with stage("declare"):
        warehouse.declare()
    load_new_files(
        source_folder, warehouse, create_gold_marts(warehouse), cleaning=cleaning
    )
    return run_report(warehouse)


def load_new_files(
    source_folder: str,
    warehouse: Warehouse,
    derived_tables: Sequence[DerivedTable],
    feeds: Sequence[Feed] = FEEDS,
    cleaning: Cleaning = DEFAULT_CLEANING,
) -> None:
    """Append the feeds' new and changed files to bronze, merge them into silver, and update ``derived_tables``."""
    with stage("prepare"):
        source_files = list_source_files(warehouse.spark, source_folder, feeds)
        loader = IncrementalLoader(warehouse, derived_tables, cleaning)
    loader.load(source_folder, source_files)


class IncrementalLoader:
    """Loads files into all three layers. ``precedence`` decides when a duplicate replaces the stored event."""

    def __init__(
        self,
        warehouse: Warehouse,
        derived_tables: Sequence[DerivedTable],
        cleaning: Cleaning = DEFAULT_CLEANING,
        precedence: Precedence = lasts_longer,
    ):
        self._warehouse = warehouse
        self._cleaning = cleaning
        self._replaces = precedence
        self._journal = Journal(warehouse.table(SILVER_EVENTS), derived_tables)
        # Dimensions must be initialized from historical data only, before any new export is appended to bronze.
        load_dimensions(warehouse, cleaning.strict)
        self.ledger = LoadLedger(warehouse)

    def load(self, source_folder: str, source_files: FilesByFeed) -> None:
        """Resume any interrupted load, then load the new or changed files in ``source_files``."""
        for batch in self.ledger.pending(source_folder, source_files):
            self._run(batch)

    def _run(self, batch: LoadBatch) -> None:
        warehouse = self._warehouse
        spark = self._warehouse.spark
        cleaning = self._cleaning
        batch_dimensions = [
            dimension for dimension in DIMENSIONS if dimension.feed.name in batch.files
        ]

        def read_feed(feed: Feed) -> DataFrame:
            return feed.read(
                spark,
                batch.source_folder,
                batch.files.get(feed.name, []),
                batch.loaded_at,
            )

        def append(spec: TableSpec, df: DataFrame) -> None:
            batch.append(warehouse.table(spec).declare(), df)

        def ingest_dimension(dimension: StoredDimension) -> DataFrame:
            export_df = read_feed(dimension.feed)
            append(dimension.feed.table, export_df)
            dimension.upsert(warehouse, export_df, batch.loaded_at, cleaning.strict)
            return dimension.changed_ids(warehouse, batch.loaded_at)

        with cached(read_feed(EVENT_LOGS)) as raw_df:
            with stage("bronze and dimensions"):
                dimension_tasks = [
                    partial(ingest_dimension, dimension)
                    for dimension in batch_dimensions
                ]
                _, *changed_ids = run_concurrently(
                    spark, [partial(append, EVENT_LOGS.table, raw_df), *dimension_tasks]
                )
            with stage("silver and gold"):
                dimensions = Dimensions(
                    *(dimension.read(warehouse) for dimension in DIMENSIONS)
                )
                merge = partial(
                    merge_events,
                    self._journal,
                    build_typed_events(raw_df, cleaning),
                    has_repeats=True,
                )
                update_tasks = [
                    partial(
                        append,
                        SILVER_REJECTED,
                        filter_invalid_events(raw_df, cleaning).hint("rebalance"),
                    ),
                    partial(merge, dimensions, self._replaces, changed_ids),
                ]
                run_concurrently(spark, update_tasks)
