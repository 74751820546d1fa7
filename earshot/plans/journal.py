"""Write-ahead journal for recoverable updates to a date-partitioned table and its derived tables.

Partition overwrites on plain files are not atomic, and a merge reads the same rows that it replaces. Output rows
are therefore staged first and retained until the table and all its derived tables are updated. If a job is
interrupted, the next job replays the staged change.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import date
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, lit, struct

from earshot.functions.times import is_in_dates
from earshot.operators.reshape import union_by_name
from earshot.operators.sieve import prefilter_by_keys
from earshot.operators.slices import SLICE, DateSlices
from earshot.operators.upsert import (
    CHANGE_TYPE,
    PREVIOUS,
    is_inserted,
    is_unchanged,
    is_updated,
)
from earshot.runtime import (
    run_concurrently,
    get_compression_codec,
    limit_scan_partition_size,
    parallelize_small_writes,
    generate_unique_token,
)
from earshot.schemas import DATED_EVENT_KEY, TableSpec
from earshot.sources.folders import Folder, WorkFolder
from earshot.sources.tables import Table
from earshot.sources.warehouse import Warehouse

_ENTRY_FILE = "entry.json"
_FINISHED = "finished"
_CHANGED = "changed"
_KEPT = "kept"
_SUPERSEDES = "_supersedes"

RowSelector = Callable[[DataFrame], DataFrame]
"""An event filter. It must be deterministic and depend only on the event key."""


def collect_distinct_dates(df: DataFrame, column: str = "event_date") -> list[date]:
    """Collect the sorted distinct values of a date column. Dates have low cardinality, so the result is small."""
    return sorted(day for (day,) in df.select(column).distinct().collect())


def _anti_join_keys(events_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the events whose key is not in ``keys_df``. Only candidate matches are shuffled."""
    if keys_df.isEmpty():
        return events_df
    # Events for the same user and episode tend to change together, so prefiltering on that pair needs fewer keys.
    candidates_df, unmatched_df = prefilter_by_keys(
        events_df, keys_df.select("user_id", "episode_id")
    )
    return unmatched_df.unionByName(
        DateSlices(candidates_df).without(keys_df).drop(SLICE)
    )


@dataclass(frozen=True)
class ChangeSet:
    """Changes just written to an event table, to be propagated to its derived tables.

    ``changed`` holds the inserted and updated events, with ``change_type`` and the old values in ``_previous``.
    ``dates`` lists the affected partitions. ``events_on`` reads all of the table's current events for any given dates.
    """

    revision: str
    dates: Sequence[date]
    changed: DataFrame
    events_on: Callable[[Iterable[date]], DataFrame]


class DerivedTable(ABC):
    """A table that is computed from an event table and can be updated incrementally.

    It depends on the event key, the event date and the columns in ``reads``, restricted to ``event_types`` if set.
    """

    spec: ClassVar[TableSpec]
    event_types: ClassVar[tuple[str, ...] | None] = None
    reads: ClassVar[tuple[str, ...]] = ()

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table(self.spec)

    @abstractmethod
    def rebuild(self, events_df: DataFrame, revision: str | None) -> None:
        """Rebuild the table from the full set of events and tag it with ``revision``."""

    @abstractmethod
    def update(self, change: ChangeSet) -> None:
        """Apply ``change``, advancing the table from the preceding revision. Must be atomic or idempotent."""


@dataclass(frozen=True)
class _JournalEntry:
    """The date partitions to overwrite, append to or truncate to move the table from ``base`` to ``revision``."""

    base: str
    revision: str
    rewritten: Sequence[date] = ()
    appended: Sequence[date] = ()
    emptied: Sequence[date] = ()

    def save(self, work_folder: Folder) -> None:
        work_folder.write_text(
            _ENTRY_FILE, json.dumps(asdict(self), default=date.isoformat)
        )

    @classmethod
    def load(cls, work_folder: Folder) -> _JournalEntry | None:
        """Load the entry. Return None if it was only partially saved, in which case the table was not modified."""
        try:
            base, revision, *date_lists = json.loads(
                work_folder.read_text(_ENTRY_FILE)
            ).values()
        except json.JSONDecodeError:
            return None
        return cls(
            base,
            revision,
            *(list(map(date.fromisoformat, dates)) for dates in date_lists),
        )


class Journal:
    """Journaled writer for a date-partitioned table.

    On initialization it creates missing tables, replays any interrupted change, and rebuilds derived tables whose
    revision differs from the source table's, for example because they are new or a job ran without them.
    """

    _rewrites_updates: ClassVar[bool] = True

    def __init__(self, table: Table, derived_tables: Sequence[DerivedTable] = ()):
        self.table = table.declare()
        self._derived = derived_tables
        # Entries are scoped to one table version, so a full overwrite invalidates them.
        self._folder = table.folder.child(
            f"journal/{table.own_location().rpartition('/')[2]}"
        )
        for derived in derived_tables:
            Journal(derived.table)
        self._complete_interrupted()
        self._rebuild_stale()

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read the current rows, optionally restricted to ``dates``."""
        return self.table.read(dates)

    def read_some(self, dates: Iterable[date], row_filter: RowSelector) -> DataFrame:
        """Read the current rows for ``dates`` that pass ``row_filter``."""
        return row_filter(self.read(dates))

    def apply(
        self,
        changes_df: DataFrame,
        gathered: bool = False,
        rest: RowSelector = lambda df: df,
    ) -> None:
        """Write the inserts and updates labeled by `with_change_type`, then update the derived tables.

        Only date partitions with updates are rewritten; those with only inserts get a new file appended.
        Unchanged events need no shuffle. Set ``gathered`` if the changes are already clustered by date to skip
        their shuffle too.

        A caller that has already scanned a subset of the table should include all of its events in ``changes_df``,
        even unchanged ones, and pass a ``rest`` filter that selects the remainder. The subset is then not searched
        again for rows to retain.
        """
        with self._work_folder() as work_folder:
            changes_df = self._stage(
                changes_df if gathered else changes_df.hint("rebalance", "event_date"),
                work_folder.child(_CHANGED),
            )
            has_update_by_date = dict(
                changes_df.filter(~is_unchanged())
                .groupBy("event_date")
                .agg(bool_or(is_updated()))
                .collect()
            )
            rewrite_dates = sorted(
                day
                for day in has_update_by_date
                if has_update_by_date[day] and self._rewrites_updates
            )
            retained_df = None
            if rewrite_dates:
                existing_keys_df = changes_df.filter(~is_inserted()).select(
                    *DATED_EVENT_KEY
                )
                retained_df = self._stage(
                    _anti_join_keys(
                        rest(self.read(rewrite_dates)), rest(existing_keys_df)
                    ),
                    work_folder.child(_KEPT),
                )
            if has_update_by_date:
                entry = _JournalEntry(
                    self.table.revision(),
                    generate_unique_token(),
                    rewrite_dates,
                    sorted(has_update_by_date.keys() - rewrite_dates),
                )
                entry.save(work_folder)
                self._write(entry, retained_df, changes_df, gathered=True)
                self._pass_on(entry, changes_df)

    def replace_dates(
        self,
        df: DataFrame,
        dates: Iterable[date],
        revision: str | None = None,
        gathered: bool = False,
    ) -> None:
        """Overwrite the ``dates`` partitions with ``df``. Derived tables are rebuilt because this may delete rows."""
        with self._work_folder() as work_folder:
            staged_df = self._stage(df, work_folder.child(_KEPT))
            rewrite_dates = collect_distinct_dates(
                staged_df, self.table.spec.partition_by
            )
            empty_dates = sorted(set(dates).difference(rewrite_dates))
            entry = _JournalEntry(
                self.table.revision(),
                revision or generate_unique_token(),
                rewrite_dates,
                emptied=empty_dates,
            )
            entry.save(work_folder)
            self._write(entry, staged_df, None, gathered)
        self._rebuild_stale()

    def work_folders(self) -> list[str]:
        """List the staging folders left by interrupted jobs, across all table versions."""
        root = self.table.folder.child("journal")
        return [
            f"{version.path}/{name}"
            for version in map(root.child, root.children())
            for name in version.children()
        ]

    @contextmanager
    def _work_folder(self) -> Iterator[Folder]:
        """Yield a staging folder that is removed on exit, unless the block fails after saving a journal entry."""
        work_folder = WorkFolder(self._folder, generate_unique_token())
        try:
            yield work_folder
        except Exception:
            if not work_folder.has(_ENTRY_FILE):
                work_folder.remove()
            raise
        work_folder.write_text(_FINISHED)
        work_folder.remove()

    def _stage(self, df: DataFrame, folder: Folder) -> DataFrame:
        with limit_scan_partition_size(df.sparkSession), parallelize_small_writes(
            df.sparkSession
        ):
            df.write.parquet(
                folder.path, compression=get_compression_codec(df.sparkSession)
            )
        return self.table.spark.read.schema(df.schema).parquet(folder.path)

    def _write(
        self,
        entry: _JournalEntry,
        retained_df: DataFrame | None,
        changes_df: DataFrame | None,
        gathered: bool = False,
        is_retry: bool = False,
    ) -> None:
        """Apply a journal entry. The table's revision only advances once all writes have completed."""
        table = self.table

        def union_for_dates(dates: Sequence[date], *dfs: DataFrame | None) -> DataFrame:
            combined_df = union_by_name(
                df.drop(CHANGE_TYPE, PREVIOUS) for df in dfs if df is not None
            )
            return combined_df.filter(is_in_dates(table.spec.partition_by, dates))

        if entry.emptied:
            table.empty_partitions(entry.emptied)
        with limit_scan_partition_size(table.spark):
            if entry.rewritten:
                table.overwrite_partitions(
                    union_for_dates(entry.rewritten, retained_df, changes_df),
                    entry.base,
                    gathered,
                )
            if entry.appended:
                append_df = union_for_dates(
                    entry.appended, changes_df.filter(~is_unchanged())
                )
                if is_retry:
                    append_df = table.align(append_df).exceptAll(
                        table.align(table.read(entry.appended))
                    )
                table.append(append_df, entry.base, gathered)
        table.set_revision(entry.revision)

    def _pass_on(self, entry: _JournalEntry, changes_df: DataFrame) -> None:
        dates = sorted([*entry.rewritten, *entry.appended])
        change = ChangeSet(
            entry.revision, dates, changes_df.filter(~is_unchanged()), self.read
        )
        pending_tables = [
            derived
            for derived in self._derived
            if derived.table.revision() == entry.base
        ]
        run_concurrently(
            self.table.spark,
            [partial(derived.update, change) for derived in pending_tables],
        )

    def _complete_interrupted(self) -> None:
        for name in set(self._folder.children_with(_ENTRY_FILE)).difference(
            self._folder.children_with(_FINISHED)
        ):
            work_folder = self._folder.child(name)
            if entry := _JournalEntry.load(work_folder):
                self.table.recover()
                retained_df, changes_df = (
                    self._staged(work_folder, subfolder)
                    for subfolder in (_KEPT, _CHANGED)
                )
                self._write(entry, retained_df, changes_df, is_retry=True)
                if changes_df is not None:
                    self._pass_on(entry, changes_df)
            work_folder.write_text(_FINISHED)

    def _staged(self, work_folder: Folder, subfolder: str) -> DataFrame | None:
        return (
            self.table.spark.read.parquet(work_folder.child(subfolder).path)
            if work_folder.has(subfolder)
            else None
        )

    def _rebuild_stale(self) -> None:
        if not self._derived:
            return
        revision = self.table.revision()
        stale_tables = [
            derived for derived in self._derived if derived.table.revision() != revision
        ]
        run_concurrently(
            self.table.spark,
            [
                partial(derived.rebuild, self.read(), revision)
                for derived in stale_tables
            ],
        )


class AppendOnlyJournal(Journal):
    """Append-only writer for an event table read only by its derived tables. Only changed events are written.

    When an event's duration increases, a new row is appended, and reads deduplicate by keeping the longest duration.
    The new row is flagged so that reads only need to shuffle events with multiple versions.
    """

    _rewrites_updates = False

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        df = self.table.read(dates)
        if _SUPERSEDES not in df.columns:
            return self._longest(df)
        # Rows written without the flag may also supersede an earlier row, so treat null as true.
        duplicate_keys_df = df.filter(coalesce(_SUPERSEDES, lit(True))).select(
            *DATED_EVENT_KEY
        )
        candidates_df, unmatched_df = prefilter_by_keys(
            df.drop(_SUPERSEDES), duplicate_keys_df
        )
        return self._longest(candidates_df).unionByName(unmatched_df)

    def read_some(self, dates: Iterable[date], row_filter: RowSelector) -> DataFrame:
        return self._longest(row_filter(self.table.read(dates).drop(_SUPERSEDES)))

    def apply(
        self,
        changes_df: DataFrame,
        gathered: bool = False,
        rest: RowSelector = lambda df: df,
    ) -> None:
        flagged_df = (
            changes_df.withColumn(_SUPERSEDES, is_updated())
            if "duration" in changes_df.columns
            else changes_df
        )
        super().apply(flagged_df, gathered, rest)

    @staticmethod
    def _longest(df: DataFrame) -> DataFrame:
        if "duration" not in df.columns:
            return df
        key_cols = [
            column for column in (*DATED_EVENT_KEY, SLICE) if column in df.columns
        ]
        attribute_cols = [
            column for column in df.columns if column not in (*key_cols, "duration")
        ]
        longest_df = df.groupBy(*key_cols).agg(
            F.max(struct("duration", *attribute_cols)).alias("longest")
        )
        return longest_df.select(*key_cols, "longest.*")
