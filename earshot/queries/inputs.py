"""Load silver data from a snapshot with only the attributes a job or analysis needs."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from earshot.schemas import SILVER_EVENTS, build_narrow_events_spec
from earshot.sources.snapshot import Snapshot
from earshot.sources.tables import Table
from earshot.sources.warehouse import Warehouse
from earshot.transforms.dimensions import (
    EPISODE_ATTRIBUTES,
    USER_ATTRIBUTES,
    Dimensions,
    conform_episodes,
    conform_users,
    enrich,
)
from earshot.transforms.events import (
    clean_events,
    build_typed_events,
    build_wide_events_by_date,
)


def load_users(spark: SparkSession, folder: str) -> DataFrame:
    return conform_users(Snapshot(spark, folder).raw_users)


def load_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return conform_episodes(Snapshot(spark, folder).raw_episodes)


def load_dimensions(
    spark: SparkSession, folder: str, users: bool = False, episodes: bool = False
) -> Dimensions:
    """Load the requested conformed dimensions."""
    return Dimensions(
        load_users(spark, folder) if users else None,
        load_episodes(spark, folder) if episodes else None,
    )


def load_dimensions_for_columns(
    spark: SparkSession, folder: str, columns: Collection[str]
) -> Dimensions:
    """Load the conformed dimensions that supply any of the given wide table ``columns``."""
    needs_users, needs_episodes = (
        not set(columns).isdisjoint(attrs)
        for attrs in (USER_ATTRIBUTES, EPISODE_ATTRIBUTES)
    )
    return load_dimensions(spark, folder, needs_users, needs_episodes)


def load_events(
    spark: SparkSession, folder: str, users: bool = False, episodes: bool = False
) -> DataFrame:
    """Load valid, deduplicated events enriched with the requested dimensions."""
    return enrich(
        clean_events(Snapshot(spark, folder).raw_events),
        load_dimensions(spark, folder, users, episodes),
    )


def load_events_with_duplicates(
    spark: SparkSession, folder: str, users: bool = False, episodes: bool = False
) -> DataFrame:
    """Like `load_events`, but skip deduplication to save a shuffle when duplicates cannot affect the result."""
    return enrich(
        build_typed_events(Snapshot(spark, folder).raw_events),
        load_dimensions(spark, folder, users, episodes),
    )


def store_events(warehouse: Warehouse, folder: str, columns: Collection[str]) -> Table:
    """Write the silver events partitioned by date, keeping only the event key and the given ``columns``."""
    spark = warehouse.spark
    table = warehouse.table(
        build_narrow_events_spec(
            SILVER_EVENTS.name, "One row per valid event, typed", *columns
        )
    )
    events = build_wide_events_by_date(
        Snapshot(spark, folder).raw_events,
        load_dimensions_for_columns(spark, folder, columns),
    )
    table.replace(events.select(table.spec.columns), gathered=True)
    return table
