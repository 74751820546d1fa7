"""Reconcile and backfill event partitions, reprocess quarantined rows, and compact small files."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, struct

from earshot.operators.joins import lookup
from earshot.operators.reshape import union_by_name
from earshot.operators.sieve import prefilter_by_keys
from earshot.operators.upsert import mark_inserted
from earshot.operators.validation import filter_valid_rows, filter_invalid_rows
from earshot.plans.incremental import load_dimensions
from earshot.plans.journal import DerivedTable, Journal, collect_distinct_dates
from earshot.plans.upkeep import create_gold_marts
from earshot.quality.events import layer_reconciliation
from earshot.runtime import cached, materialize
from earshot.schemas import (
    BRONZE_EVENTS,
    DATED_EVENT_KEY,
    EVENT_KEY,
    GOLD_EPISODE_DAILY,
    SILVER_EVENTS,
    SILVER_REJECTED,
    SILVER_RESCUED,
)
from earshot.sources.warehouse import Warehouse
from earshot.transforms.dimensions import Dimensions, enrich
from earshot.transforms.events import (
    DEFAULT_CLEANING,
    Cleaning,
    build_typed_events,
    build_wide_events,
    with_event_time,
    repair_event_formatting,
    drop_duplicate_events,
)


def backfill_dates(
    journal: Journal,
    raw_df: DataFrame,
    dimensions: Dimensions,
    start: date,
    end: date,
    cleaning: Cleaning = DEFAULT_CLEANING,
) -> None:
    """Rebuild the partitions from ``start`` to ``end`` (inclusive) from raw rows. Other partitions are unchanged."""
    if start > end:
        raise ValueError(f"The range starts on {start}, after its end on {end}")
    if cleaning.time_pattern is None:
        # ISO timestamps sort lexicographically, so this filter is pushed down and skips files outside the range.
        raw_df = raw_df.filter(
            col("timestamp_text").between(f"{start}T00:00:00", f"{end}T23:59:59")
        )
    in_range = col("event_date").between(
        lit(str(start)).cast("date"), lit(str(end)).cast("date")
    )
    rebuilt_df = (
        build_wide_events(raw_df, dimensions, cleaning)
        .filter(in_range)
        .select(journal.table.spec.columns)
    )
    journal.replace_dates(
        rebuilt_df, map(date.fromordinal, range(start.toordinal(), end.toordinal() + 1))
    )


def backfill(
    warehouse: Warehouse, start: date, end: date, cleaning: Cleaning = DEFAULT_CLEANING
) -> None:
    """Backfill a date range of the wide table from bronze and rescued events, and update the gold marts."""
    journal = Journal(warehouse.table(SILVER_EVENTS), create_gold_marts(warehouse))
    raw_df = _union_bronze_with_rescued(
        warehouse, _read_rescued_rows(warehouse).filter("is_new")
    )
    backfill_dates(
        journal,
        raw_df,
        load_dimensions(warehouse, cleaning.strict),
        start,
        end,
        cleaning,
    )


def find_unreconciled_dates(
    warehouse: Warehouse, cleaning: Cleaning = DEFAULT_CLEANING
) -> DataFrame:
    """Return the `layer_reconciliation` rows for dates that have mismatched counts and need a backfill.

    A rescued row is counted as if it had been rejected and then redelivered in its repaired form.
    """
    rescued_df = _read_rescued_rows(warehouse).drop("is_new")
    all_rejected_df = (
        warehouse.read(SILVER_REJECTED).exceptAll(rescued_df).unionByName(rescued_df)
    )
    silver_df = warehouse.read(SILVER_EVENTS)
    daily_df = warehouse.read(GOLD_EPISODE_DAILY)
    counts_df = layer_reconciliation(
        _union_bronze_with_rescued(warehouse, rescued_df),
        all_rejected_df,
        silver_df,
        daily_df,
        cleaning,
    )
    has_mismatch = "bronze_rows != rejected_rows + duplicate_rows + silver_rows OR silver_listens != gold_listens"
    return counts_df.filter(has_mismatch)


def reprocess_quarantine(
    warehouse: Warehouse,
    dimensions: Dimensions,
    derived_tables: Sequence[DerivedTable] = (),
    cleaning: Cleaning = DEFAULT_CLEANING,
) -> DataFrame:
    """Repair quarantined events whose type or timestamp is only misformatted, and load them into the wide table.

    Only keys missing from the wide table are inserted. Their source rows are moved to ``silver_events_rescued``,
    or copied if a stream writes to the quarantine. Rows that are still invalid remain unchanged. Returns one
    row per repaired event, with its ``rejected_rows`` count and an ``is_new`` flag.
    """
    journal = Journal(warehouse.table(SILVER_EVENTS), derived_tables)
    quarantine = warehouse.table(SILVER_REJECTED)
    quarantined_df = quarantine.read()
    original_df = quarantined_df.withColumn(
        "_original", struct(*quarantined_df.columns)
    ).drop("event_ts")
    repaired_df = with_event_time(repair_event_formatting(original_df), cleaning)

    rejected_count = count("*").alias("rejected_rows")
    with cached(
        drop_duplicate_events(
            build_typed_events(repair_event_formatting(original_df), cleaning),
            rejected_count,
        )
    ) as rescued_df:
        # Prefilter by the small set of rescued keys to avoid shuffling the much larger events table.
        candidate_keys_df = prefilter_by_keys(
            journal.read(collect_distinct_dates(rescued_df)).select(*EVENT_KEY),
            rescued_df.select(*EVENT_KEY),
        ).candidates
        existing_keys_df = candidate_keys_df.join(
            rescued_df, list(EVENT_KEY), "semi"
        ).withColumn("is_new", lit(False))
        result_df = materialize(
            rescued_df.join(existing_keys_df, list(EVENT_KEY), "left").fillna(
                {"is_new": True}
            )
        )

    # Write both other tables before removing rows from the quarantine, so a failure in between loses no data.
    valid_df = lookup(
        filter_valid_rows(repaired_df, cleaning.rules),
        result_df.select(*EVENT_KEY, "is_new"),
        *EVENT_KEY,
    )
    recorded_df = (
        _read_rescued_rows(warehouse)
        .select(struct(*quarantined_df.columns).alias("_original"))
        .distinct()
    )
    unrecorded_df = lookup(valid_df, recorded_df, "_original", how="anti")
    warehouse.table(SILVER_RESCUED).append(
        unrecorded_df.select("_original.*", "is_new")
    )
    new_events_df = enrich(result_df.filter("is_new"), dimensions).select(
        SILVER_EVENTS.columns
    )
    journal.apply(mark_inserted(new_events_df, DATED_EVENT_KEY))
    if not quarantine.is_fed_by_stream():
        quarantine.replace(
            filter_invalid_rows(repaired_df, cleaning.rules).select("_original.*")
        )
    return result_df.select(*EVENT_KEY, "duration", "rejected_rows", "is_new")


def compact_dates(journal: Journal, small_file_bytes: int = 8 * 2**20) -> DataFrame:
    """Compact multi-file partitions averaging under ``small_file_bytes`` per file; return before/after file counts.

    The data and the table revision are unchanged, so derived tables do not become stale.
    """
    table = journal.table
    partition_col = table.spec.partition_by
    needs_compaction = (col("files") > 1) & (
        col("bytes") < col("files") * small_file_bytes
    )
    before_df = materialize(
        table.file_sizes()
        .filter(needs_compaction)
        .select(partition_col, col("files").alias("files_before"))
    )
    if dates := collect_distinct_dates(before_df, partition_col):
        journal.replace_dates(table.read(dates), dates, table.revision())
    return before_df.join(
        table.file_sizes().select(partition_col, col("files").alias("files_after")),
        partition_col,
    )


def _read_rescued_rows(warehouse: Warehouse) -> DataFrame:
    return warehouse.table(SILVER_RESCUED).declare().read()


def _union_bronze_with_rescued(
    warehouse: Warehouse, rescued_df: DataFrame
) -> DataFrame:
    """Union the bronze events with the repaired rows of ``rescued_df``."""
    return union_by_name(
        [warehouse.read(BRONZE_EVENTS), repair_event_formatting(rescued_df)]
    ).select(BRONZE_EVENTS.columns)
