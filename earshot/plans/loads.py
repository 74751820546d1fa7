"""Track ingested files so that each version of a file is loaded exactly once."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    isnotnull,
    lit,
    regexp_replace,
    unix_micros,
    when,
)

from earshot.operators.reshape import union_by_name
from earshot.runtime import materialize, generate_unique_token
from earshot.schemas import TableSpec
from earshot.sources.landing import compute_file_digests, read_file_metadata
from earshot.sources.tables import Table
from earshot.sources.warehouse import Warehouse

LANDED_FILES = TableSpec(
    "bronze",
    "landed_files",
    "The latest version of every delivered file that a load has taken on, and whether that load has finished",
    {
        "feed": "string",
        "uri": "string",
        "length": "bigint",
        "modified": "timestamp",
        "digest": "string",
        "source_folder": "string",
        "_ingest_ts": "timestamp",
        "finished": "boolean",
    },
)

_REFRESHING = "refreshing"

FilesByFeed = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class LoadBatch:
    """A batch of files loaded together. All rows share the ``loaded_at`` timestamp, even if the load is resumed."""

    source_folder: str
    files: FilesByFeed
    loaded_at: datetime = field(default_factory=lambda: datetime.now(timezone.utc))
    is_resumed: bool = False

    def append(self, table: Table, df: DataFrame) -> None:
        """Append the batch's rows, skipping any already written by an interrupted attempt."""
        if self.is_resumed:
            df = table.align(df)
            df = df.exceptAll(
                table.align(table.read().filter(col("_ingest_ts") == self.loaded_at))
            )
        table.append(df)


class LoadLedger:
    """Tracks ingested files. Only file names are collected to the driver, where Spark's file listing already has them.

    Files with unchanged size and modification time are not opened. Other files are loaded unless their content
    digest is unchanged. Parts of one file that arrive together are loaded together, unless all are unchanged.
    """

    def __init__(self, warehouse: Warehouse):
        self._table = warehouse.table(LANDED_FILES).declare()
        self._spark = warehouse.spark

    def close(self) -> None:
        """Mark a full refresh as in progress, blocking further loads until `reopen` is called."""
        self._table.set_revision(_REFRESHING)

    def start_over(self, batch: LoadBatch) -> None:
        """Reset the ledger to contain only the files of the full refresh."""
        self._table.replace(
            self._entries(batch, self._stamps(batch.files), finished=True), _REFRESHING
        )

    def reopen(self) -> None:
        self._table.set_revision(generate_unique_token())

    def known(self, source_files: FilesByFeed) -> FilesByFeed:
        """Return the files in ``source_files`` that have any version recorded in the ledger."""
        return _group_by_feed(
            self._stamps(source_files).join(self._table.read(), "uri", "semi")
        )

    def pending(
        self, source_folder: str, source_files: FilesByFeed
    ) -> Iterator[LoadBatch]:
        """Yield any interrupted batch, then a batch of the new or changed ``source_files``, if there are any.

        Each batch is recorded before it is yielded and marked as finished when the caller advances the iterator.
        """
        if self._table.revision() == _REFRESHING:
            raise RuntimeError(
                "A full refresh has not finished; run it again before loading more files"
            )
        if interrupted := self._unfinished():
            # Refresh the entries: the files may have been redelivered, and the resumed load reads the current versions.
            self._record(
                self._entries(
                    interrupted, self._stamps(interrupted.files), finished=False
                )
            )
            yield replace(interrupted, is_resumed=True)
            self._finish()

        ledger_df = self._table.read()
        modified_df = materialize(
            self._stamps(source_files).join(
                ledger_df, ["uri", "length", "modified"], "anti"
            )
        )
        if files := _group_by_feed(modified_df):
            entries_df = self._entries(
                LoadBatch(source_folder, files), modified_df, finished=False
            )
            previous_df = ledger_df.select(
                "uri", "length", "digest", col("_ingest_ts").alias("earlier")
            )
            file_window = Window.partitionBy(
                regexp_replace("uri", "(/file_name=[^/]*)/part[=-].*", "$1")
            )
            previous_ingest_ts = when(
                bool_and(isnotnull("earlier")).over(file_window), col("earlier")
            )
            state_cols = {
                "_ingest_ts": coalesce(previous_ingest_ts, "_ingest_ts"),
                "finished": isnotnull(previous_ingest_ts),
            }
            self._record(
                entries_df.join(previous_df, ["uri", "length", "digest"], "left")
                .withColumns(state_cols)
                .drop("earlier")
            )
            if batch := self._unfinished():
                yield batch
                self._finish()

    def _unfinished(self) -> LoadBatch | None:
        unfinished_df = self._table.read().filter(~col("finished"))
        if (
            entry := unfinished_df.select(
                "source_folder", unix_micros("_ingest_ts").alias("micros")
            ).first()
        ) is None:
            return None
        loaded_at = datetime.fromtimestamp(0, timezone.utc) + timedelta(
            microseconds=entry.micros
        )
        return LoadBatch(entry.source_folder, _group_by_feed(unfinished_df), loaded_at)

    def _record(self, entries_df: DataFrame) -> None:
        self._table.replace(
            self._table.read()
            .join(entries_df, "uri", "anti")
            .unionByName(entries_df)
            .hint("rebalance")
        )

    def _finish(self) -> None:
        self._table.replace(self._table.read().withColumn("finished", lit(True)))

    def _stamps(self, files: FilesByFeed) -> DataFrame:
        return union_by_name(
            read_file_metadata(self._spark, uris).withColumn("feed", lit(feed))
            for feed, uris in files.items()
        )

    def _entries(
        self, batch: LoadBatch, metadata_df: DataFrame, finished: bool
    ) -> DataFrame:
        digests_df = compute_file_digests(
            self._spark, [uri for uris in batch.files.values() for uri in uris]
        )
        state = {
            "source_folder": batch.source_folder,
            "_ingest_ts": batch.loaded_at,
            "finished": finished,
        }
        entries_df = metadata_df.join(digests_df, "uri", "left").withColumns(
            {name: lit(value) for name, value in state.items()}
        )
        return entries_df.select(LANDED_FILES.columns)


def _group_by_feed(entries_df: DataFrame) -> FilesByFeed:
    files = defaultdict(list)
    for feed, uri in sorted(entries_df.select("feed", "uri").collect()):
        files[feed].append(uri)
    return dict(files)
