"""Merge events into a date-partitioned event table.

The event key includes the timestamp, so duplicates always fall in the same date partition. A merge therefore reads
only the partitions of the incoming events and detects duplicates however late they arrive. Merges are idempotent.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from earshot.operators.sieve import prefilter_by_keys, prefilter_by_date
from earshot.operators.slices import (
    MAX_SLICE_ROWS,
    SLICE,
    DateSlices,
    count_rows_by_date,
)
from earshot.operators.upsert import (
    PREVIOUS,
    Precedence,
    snapshot_values,
    select_upserts,
    with_change_type,
)
from earshot.plans.journal import Journal
from earshot.runtime import cached, materialize, release_materialized
from earshot.schemas import DATED_EVENT_KEY, LINEAGE_COLUMNS, STORED_EVENT_KEY
from earshot.transforms.dimensions import Dimensions, enrich
from earshot.transforms.events import dedup_sort_key, drop_duplicate_events

_SLICED_KEY = (*STORED_EVENT_KEY, SLICE)


def lasts_longer(incoming: Column, stored: Column) -> Column:
    """Prefer the incoming event if its duration is non-null and the stored duration is shorter or null."""
    incoming_duration = incoming["duration"]
    stored_duration = stored["duration"]
    return incoming_duration.isNotNull() & (
        stored_duration.isNull() | (incoming_duration > stored_duration)
    )


def ranks_first(incoming: Column, stored: Column) -> Column:
    """Prefer the duplicate that a full refresh would keep, so even lineage is independent of arrival order."""
    return dedup_sort_key(incoming) < dedup_sort_key(stored)


def merge_events(
    journal: Journal,
    incoming_df: DataFrame,
    dimensions: Dimensions,
    precedence: Precedence = lasts_longer,
    changed_ids: Sequence[DataFrame] = (),
    has_repeats: bool = False,
) -> None:
    """Upsert cleaned events, enriching inserted and updated rows with dimension attributes. Nothing is deleted.

    Stored events matching ``changed_ids`` are restated in the same write, as in `restate_events`. Set ``has_repeats``
    if ``incoming_df`` holds typed events that still need deduplication, which then reuses the merge's shuffle.
    """
    with cached(
        _stored_columns(incoming_df, journal)
    ) as incoming_df, _materialize_changed_ids(changed_ids) as changed_ids:
        counts_by_date = count_rows_by_date(incoming_df)
        slices = DateSlices(incoming_df, counts_by_date)

        def select_candidates(stored_df: DataFrame) -> DataFrame:
            return slices.alike(
                prefilter_by_date(
                    stored_df,
                    incoming_df.select(*DATED_EVENT_KEY),
                    key_counts=counts_by_date,
                ).candidates
            )

        source_df = _deduplicate_by_rank(slices.rows) if has_repeats else slices.rows
        upserts_df = select_upserts(
            journal.read_some(sorted(counts_by_date), select_candidates),
            source_df,
            _SLICED_KEY,
            precedence,
        )
        enriched_df = enrich(
            upserts_df, dimensions, slices.lookup
        ).sortWithinPartitions(*STORED_EVENT_KEY)
        changes_df = with_change_type(_stored_columns(enriched_df, journal))
        replaced_df = (
            upserts_df.filter(isnotnull(PREVIOUS))
            if PREVIOUS in upserts_df.columns
            else None
        )
        if changed_ids:
            changes_df = changes_df.unionByName(
                _build_restated_events(journal, dimensions, changed_ids, replaced_df)
            )
        journal.apply(
            changes_df,
            gathered=True,
            rest=lambda df: prefilter_by_keys(df, *changed_ids).others,
        )


def restate_events(
    journal: Journal, dimensions: Dimensions, changed_ids: Sequence[DataFrame]
) -> None:
    """Update the stored events of the given users or episodes with the current attributes from ``dimensions``.

    Each DataFrame in ``changed_ids`` has one column of distinct IDs, named after the matching event column. If there
    are no IDs, the table is not read. Otherwise only matching events are joined to the dimensions, and only date
    partitions with changes are rewritten.
    """
    with _materialize_changed_ids(changed_ids) as changed_ids:
        if changed_ids:
            restated_df = _build_restated_events(journal, dimensions, changed_ids)
            journal.apply(
                restated_df,
                gathered=True,
                rest=lambda df: prefilter_by_keys(df, *changed_ids).others,
            )


@contextmanager
def _materialize_changed_ids(
    changed_ids: Sequence[DataFrame],
) -> Iterator[list[DataFrame]]:
    """Yield the non-empty ID DataFrames, materialized so that every table scan is prefiltered by the same IDs."""
    materialized_ids = [
        materialize(ids_df) for ids_df in changed_ids if not ids_df.isEmpty()
    ]
    try:
        yield materialized_ids
    finally:
        release_materialized(*materialized_ids)


def _build_restated_events(
    journal: Journal,
    dimensions: Dimensions,
    changed_ids: Sequence[DataFrame],
    replaced_df: DataFrame | None = None,
) -> DataFrame:
    """Return all `prefilter_by_keys` candidates not in ``replaced_df``, restated and labeled updated or unchanged."""
    ids_by_flag = {
        f"_changed_{index}": ids_df for index, ids_df in enumerate(changed_ids)
    }
    slices = DateSlices(
        prefilter_by_keys(journal.read(), *changed_ids).candidates,
        most_rows=MAX_SLICE_ROWS,
    )
    events_df = (
        slices.rows
        if replaced_df is None
        else slices.without(replaced_df.select(*STORED_EVENT_KEY))
    )
    events_df = snapshot_values(events_df, _SLICED_KEY)
    for flag_col, ids_df in ids_by_flag.items():
        events_df = slices.lookup(
            events_df,
            ids_df.distinct().withColumn(flag_col, lit(True)),
            *ids_df.columns,
        )
    restated_cols = {
        column: when(coalesce(*ids_by_flag), col(column)).otherwise(
            col(PREVIOUS)[column]
        )
        for column in events_df.schema[PREVIOUS].dataType.fieldNames()
    }
    return with_change_type(
        _stored_columns(
            enrich(events_df, dimensions, slices.lookup).withColumns(restated_cols),
            journal,
        )
    )


def _deduplicate_by_rank(events_df: DataFrame) -> DataFrame:
    """Apply `drop_duplicate_events` to events that may lack the duration or lineage columns."""
    placeholder_cols = {
        column: lit(0)
        for column in ("duration", *LINEAGE_COLUMNS)
        if column not in events_df.columns
    }
    return drop_duplicate_events(events_df.withColumns(placeholder_cols)).select(
        events_df.columns
    )


def _stored_columns(events_df: DataFrame, journal: Journal) -> DataFrame:
    return events_df.select(
        [
            column
            for column in (*journal.table.spec.columns, PREVIOUS)
            if column in events_df.columns
        ]
    )
