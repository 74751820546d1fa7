"""Warehouse table definitions: layer, schema, partitioning and comment."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

EVENT_TYPES = ("play", "pause", "seek", "complete")
LISTEN_TYPES = ("play", "complete")
EVENT_KEY = ("user_id", "episode_id", "event_type", "event_ts")
# Join and grouping key for stored events. The timestamp comes first because it resolves most sort comparisons.
DATED_EVENT_KEY = ("event_ts", "user_id", "episode_id", "event_type", "event_date")
# The same key in storage sort order. Clustering by episode and user gives runs of repeated attributes that compress well.
STORED_EVENT_KEY = ("event_date", "episode_id", "user_id", "event_ts", "event_type")
LINEAGE_COLUMNS = ("_source_file", "_ingest_ts")


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and metadata. ``partition_by`` names a date column."""

    layer: str
    name: str
    comment: str
    types: Mapping[str, str]
    partition_by: str | None = None

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w+", self.name, re.ASCII):
            raise ValueError(
                f"A table name may hold only letters, digits and underscores, not {self.name!r}"
            )

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.types.items()
        )


def _build_bronze_schema(*columns: str) -> dict[str, str]:
    return {
        **dict.fromkeys(columns, "string"),
        "_source_file": "string",
        "_ingest_ts": "timestamp",
    }


BRONZE_USERS = TableSpec(
    "bronze",
    "bronze_users",
    "User records as delivered, all text, with lineage",
    _build_bronze_schema("user_id", "signup_date", "country"),
)

BRONZE_EPISODES = TableSpec(
    "bronze",
    "bronze_episodes",
    "Episode records as delivered, all text, with lineage",
    _build_bronze_schema(
        "episode_id", "podcast_id", "title", "release_date", "duration_seconds"
    ),
)

BRONZE_EVENTS = TableSpec(
    "bronze",
    "bronze_events",
    "Player events as delivered, all text, with lineage",
    _build_bronze_schema(
        "event_type", "user_id", "episode_id", "timestamp_text", "duration"
    ),
)

SILVER_EVENTS = TableSpec(
    "silver",
    "silver_events",
    "One row per valid event, typed, with the attributes of its user and episode",
    {
        "user_id": "string",
        "episode_id": "string",
        "podcast_id": "string",
        "event_type": "string",
        "event_ts": "timestamp",
        "event_date": "date",
        "duration": "int",
        "country": "string",
        "signup_date": "date",
        "episode_title": "string",
        "release_date": "date",
        "episode_duration_seconds": "int",
        "_ingest_ts": "timestamp",
        "_source_file": "string",
    },
    partition_by="event_date",
)

SILVER_REJECTED = TableSpec(
    "silver",
    "silver_events_rejected",
    "Quarantine: every raw event that breaks a validation rule, unedited",
    {
        "event_type": "string",
        "user_id": "string",
        "episode_id": "string",
        "timestamp_text": "string",
        "duration": "string",
        "event_ts": "timestamp",
        "_ingest_ts": "timestamp",
        "_source_file": "string",
    },
)

GOLD_EPISODE_DAILY = TableSpec(
    "gold",
    "gold_episode_daily",
    "Plays, completions and mean duration for each episode and day",
    {
        "episode_id": "string",
        "episode_title": "string",
        "event_date": "date",
        "play_count": "bigint",
        "complete_count": "bigint",
        "avg_duration_seconds": "double",
    },
    partition_by="event_date",
)

GOLD_USER_ENGAGEMENT = TableSpec(
    "gold",
    "gold_user_engagement",
    "Listens, mean duration and estimated number of episodes for each user",
    {
        "user_id": "string",
        "country": "string",
        "listen_events": "bigint",
        "avg_session_duration_seconds": "double",
        "distinct_episodes": "bigint",
    },
)

GOLD_COUNTRY_LTR = TableSpec(
    "gold",
    "gold_country_ltr",
    "Mean listen-through rate and number of completions for each country",
    {"country": "string", "avg_listen_through_rate": "double", "completions": "bigint"},
)

CORE_TABLES = (
    BRONZE_USERS,
    BRONZE_EPISODES,
    BRONZE_EVENTS,
    SILVER_EVENTS,
    SILVER_REJECTED,
    GOLD_EPISODE_DAILY,
    GOLD_USER_ENGAGEMENT,
    GOLD_COUNTRY_LTR,
)

# A full refresh derives both dimensions on the fly. Incremental loads persist them so that exports can be upserted.
SILVER_USERS = TableSpec(
    "silver",
    "silver_users",
    "The current attributes of each user",
    {"user_id": "string", "signup_date": "date", "country": "string"},
)

SILVER_EPISODES = TableSpec(
    "silver",
    "silver_episodes",
    "The current attributes of each episode",
    {
        "episode_id": "string",
        "podcast_id": "string",
        "episode_title": "string",
        "release_date": "date",
        "episode_duration_seconds": "int",
    },
)

SILVER_RESCUED = TableSpec(
    "silver",
    "silver_events_rescued",
    "The quarantined rows that reprocessing could repair, unedited, and whether their event was new",
    {**SILVER_REJECTED.types, "is_new": "boolean"},
)

GOLD_PODCAST_DAILY_REACH = TableSpec(
    "gold",
    "gold_podcast_daily_reach",
    "Listens and a mergeable sketch of the listeners for each podcast and day",
    {
        "podcast_id": "string",
        "event_date": "date",
        "listen_count": "bigint",
        "listeners_sketch": "binary",
    },
    partition_by="event_date",
)


def build_narrow_events_spec(name: str, comment: str, *extra_columns: str) -> TableSpec:
    """Build a date-partitioned table spec with only the event key and the given columns of the wide events table."""
    selected_columns = {*EVENT_KEY, "event_date", *extra_columns}
    column_types = {
        column: data_type
        for column, data_type in SILVER_EVENTS.types.items()
        if column in selected_columns
    }
    return TableSpec("silver", name, comment, column_types, partition_by="event_date")


CLEAN_EVENTS = build_narrow_events_spec(
    "silver_clean_events",
    "One row per valid event, typed, without attributes",
    "duration",
)
