"""Two synthetic input batches, small enough to verify by hand, and helpers for inspecting a warehouse."""

from __future__ import annotations

import json
from pathlib import Path

from earshot import Warehouse
from earshot.schemas import CORE_TABLES
from earshot.sources.feeds import EVENT_FIELDS
from earshot.sources.tables import Table
from tests.support import collect_rows


def make_event_log(*events: tuple) -> str:
    """Build JSON Lines from (event type, user, episode, day and time in March 2025, duration) tuples."""
    records = (
        (event_type, user, episode, f"2025-03-{time}", duration)
        for event_type, user, episode, time, duration in events
    )
    return "".join(
        json.dumps(dict(zip(EVENT_FIELDS, record))) + "\n" for record in records
    )


FIRST_DELIVERY = {
    "users.csv": "user_id,signup_date,country\nu1,2025-01-01,UK\nu2,2025-01-02,DE\n",
    "episodes.csv": "episode_id,podcast_id,title,release_date,duration_seconds\ne1,p1,One,,100\ne2,p1,Two,,200\n",
    "event_logs/1.json": make_event_log(
        ("play", "u1", "e1", "01T10:00:00", 10),
        ("complete", "u1", "e1", "02T10:00:00", 50),
        ("complete", "u1", "e1", "02T10:00:00", 50),
        ("complete", "u2", "e2", "03T10:00:00", None),
        ("complete", "u3", "e2", "04T10:00:00", 100),
        (" Play", "u1", "e2", "02T11:00:00", 5),
        ("play", "u1", "e1", "01 10:00:00", 99),
        ("play", None, "e1", "02T12:00:00", 5),
    )
    + "cut off {\n",
}

# The second batch has duplicates of existing events with longer, newly non-null and shorter durations,
# late-arriving and new events, and a previously unknown user.
LATER_LOGS = {
    "event_logs/2.json": make_event_log(
        ("complete", "u1", "e1", "02T10:00:00", 80),
        ("complete", "u2", "e2", "03T10:00:00", 300),
        ("play", "u1", "e1", "01T10:00:00", 9),
        ("play", "u1", "e2", "02T13:00:00", 20),
        ("play", "u1", "e3", "02T14:00:00", 30),
        ("complete", "u4", "e1", "05T10:00:00", 100),
        ("skip", "u1", "e1", "05T11:00:00", 1),
        ("skip", "u1", "e1", "05T11:00:00", 1),
    )
}
SECOND_DELIVERY = {**LATER_LOGS, "users_2.csv": "country,user_id\nFR,u3\n"}


def read_core_tables(warehouse: Warehouse) -> dict[str, list[tuple]]:
    """Collect the declared columns of the eight core tables, excluding the ingestion timestamp."""
    return {
        spec.name: collect_rows(
            warehouse.read(spec).select(spec.columns).drop("_ingest_ts")
        )
        for spec in CORE_TABLES
    }


def list_partition_files(table: Table, event_date: str) -> set[str]:
    return {
        path.name
        for path in Path(table.location(), f"event_date={event_date}").glob("*.parquet")
    }


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Drop the catalog tables and reopen the same storage, simulating a new process without a metastore."""
    for database in filter(warehouse.spark.catalog.databaseExists, warehouse.layers):
        for table in warehouse.spark.catalog.listTables(database):
            warehouse.spark.sql(f"DROP TABLE {database}.{table.name}")
    return Warehouse(
        warehouse.spark, warehouse.root, warehouse.layers, warehouse.file_format
    )
