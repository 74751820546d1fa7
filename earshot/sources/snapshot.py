"""A folder of Parquet exports that jobs and analyses can run against without a live warehouse."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from earshot.runtime import run_concurrently, scratch_folder
from earshot.schemas import BRONZE_EPISODES, BRONZE_EVENTS, BRONZE_USERS, TableSpec
from earshot.sources.archive import unpack_archive
from earshot.sources.feeds import EPISODES, EVENT_LOGS, FEEDS, USERS, Feed
from earshot.sources.tables import quote_name
from earshot.sources.warehouse import BronzeInputs, Warehouse

_HISTORY_TABLES = {
    BRONZE_EVENTS.name: "raw_events",
    BRONZE_USERS.name: "raw_users",
    BRONZE_EPISODES.name: "raw_episodes",
}
_ARCHIVE_TABLES = {
    EVENT_LOGS.name: "event_log_lines",
    USERS.name: "user_csv_lines",
    EPISODES.name: "episode_csv_lines",
}


class Snapshot:
    """A read-only snapshot with one ``<name>.parquet`` per table.

    ``raw_events``, ``raw_users`` and ``raw_episodes`` hold the bronze history. ``event_log_lines``,
    ``user_csv_lines`` and ``episode_csv_lines`` archive source files that are not yet ingested, one row per line.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def history(self, spec: TableSpec) -> DataFrame:
        """Read the exported rows of a bronze table."""
        return self.spark.read.schema(spec.ddl).parquet(
            self.path(_HISTORY_TABLES[spec.name])
        )

    def check_history(self) -> None:
        """Validate that each raw table has every column of its bronze schema, with the declared type."""
        for feed in FEEDS:
            path = self.path(_HISTORY_TABLES[feed.table.name])
            actual_types = {
                name: data_type.removesuffix("_ntz")
                for name, data_type in self.spark.read.parquet(path).dtypes
            }
            if missing_columns := sorted(
                feed.table.types.items() - actual_types.items()
            ):
                raise ValueError(f"{path} lacks the columns {missing_columns}")

    @property
    def raw_events(self) -> DataFrame:
        return self.history(BRONZE_EVENTS)

    @property
    def raw_users(self) -> DataFrame:
        return self.history(BRONZE_USERS)

    @property
    def raw_episodes(self) -> DataFrame:
        return self.history(BRONZE_EPISODES)

    def bronze(self) -> BronzeInputs:
        return BronzeInputs(self.raw_events, self.raw_users, self.raw_episodes)

    def archive(self, feed: Feed) -> DataFrame:
        """Read the archived source file lines of one feed."""
        schema = "file_name string, line_no bigint, line_text string"
        return self.spark.read.schema(schema).parquet(
            self.path(_ARCHIVE_TABLES[feed.name])
        )

    def deliver(self, feeds: Iterable[Feed] = FEEDS) -> str:
        """Unpack the archived files into a new scratch folder and return its path for use as a source folder."""
        source_folder = scratch_folder(self.spark, "delivery")

        def unpack_feed(feed: Feed) -> None:
            unpack_archive(
                self.archive(feed),
                f"{source_folder}/{feed.name}",
                has_header=feed.json_fields is None,
            )

        run_concurrently(self.spark, [partial(unpack_feed, feed) for feed in feeds])
        return source_folder

    def warehouse(self) -> Warehouse:
        """Create a scratch warehouse whose bronze layer consists of read-only views of the history."""
        warehouse = Warehouse.scratch(self.spark)
        for feed in FEEDS:
            quoted_path = quote_name(self.path(_HISTORY_TABLES[feed.table.name]))
            self.spark.sql(
                f"CREATE VIEW {warehouse.table(feed.table).name} AS SELECT * FROM parquet.{quoted_path}"
            )
        return warehouse

    def restore(self, warehouse: Warehouse) -> None:
        """Overwrite a warehouse's bronze tables with a copy of the history, so later loads can append to it."""
        copy_tasks = [
            partial(warehouse.table(feed.table).replace, self.history(feed.table))
            for feed in FEEDS
        ]
        run_concurrently(self.spark, copy_tasks)
