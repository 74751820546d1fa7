"""Source feed definitions for users, episodes and event logs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from earshot.schemas import (
    BRONZE_EPISODES,
    BRONZE_EVENTS,
    BRONZE_USERS,
    LINEAGE_COLUMNS,
    TableSpec,
)
from earshot.sources.landing import Lineage, list_files, read_csv, read_json_lines

# Maps each JSON key in an event log line to its bronze column.
EVENT_FIELDS = {
    "event_type": "event_type",
    "user_id": "user_id",
    "episode_id": "episode_id",
    "timestamp": "timestamp_text",
    "duration": "duration",
}


@dataclass(frozen=True)
class Feed:
    """Source files for one bronze table: JSON Lines if ``json_fields`` is set, otherwise CSV with a header.

    A feed includes every file and subdirectory of the source directory whose name starts with the feed's name,
    such as ``users.csv`` or ``event_logs/``.
    """

    name: str
    table: TableSpec
    json_fields: Mapping[str, str] | None = None

    def glob(self, source_dir: str) -> str:
        return f"{source_dir.rstrip('/')}/{self.name}*"

    def files(self, spark: SparkSession, source_dir: str) -> list[str]:
        """List the feed's files. Raises an error if nothing in the source directory matches the feed."""
        return list_files(spark, self.glob(source_dir))

    def read(
        self,
        spark: SparkSession,
        source_dir: str,
        files: Sequence[str],
        loaded_at: datetime | None = None,
    ) -> DataFrame:
        """Read the given files. Lineage paths are relative to the feed's subdirectory, or otherwise to ``source_dir``."""
        lineage = Lineage.below(spark, source_dir, self.name, loaded_at)
        if self.json_fields is not None:
            return read_json_lines(spark, files, self.json_fields, lineage)
        return read_csv(
            spark,
            files,
            [column for column in self.table.columns if column not in LINEAGE_COLUMNS],
            lineage,
        )

    def read_all(self, spark: SparkSession, source_dir: str) -> DataFrame:
        return self.read(spark, source_dir, self.files(spark, source_dir))


USERS = Feed("users", BRONZE_USERS)
EPISODES = Feed("episodes", BRONZE_EPISODES)
EVENT_LOGS = Feed("event_logs", BRONZE_EVENTS, EVENT_FIELDS)
FEEDS = (USERS, EPISODES, EVENT_LOGS)
