"""Transform raw player events into silver events: validate, cast, deduplicate and enrich."""

from __future__ import annotations

import string
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_replace,
    struct,
    translate,
    trim,
)

from earshot.functions.casts import parse_int, parse_time
from earshot.functions.times import utc_date
from earshot.operators.reshape import with_column_no_pushdown
from earshot.operators.slices import MAX_SLICE_ROWS, SLICE, DateSlices
from earshot.operators.validation import (
    OnUnknown,
    Rules,
    filter_valid_rows,
    filter_invalid_rows,
)
from earshot.schemas import (
    DATED_EVENT_KEY,
    EVENT_KEY,
    EVENT_TYPES,
    LINEAGE_COLUMNS,
    LISTEN_TYPES,
    SILVER_EVENTS,
    SILVER_REJECTED,
    STORED_EVENT_KEY,
)
from earshot.transforms.dimensions import Dimensions, enrich

# Rules are case-sensitive and do not trim values. Empty IDs, unknown IDs and malformed durations pass validation.
EVENT_RULES: Rules = {
    "null_user": "user_id IS NOT NULL",
    "null_episode": "episode_id IS NOT NULL",
    "bad_type": f"event_type IN {EVENT_TYPES}",
    "bad_time": "event_ts IS NOT NULL",
}


@dataclass(frozen=True)
class Cleaning:
    """Validation and parsing options for raw rows.

    ``rules`` can reference the raw columns and ``event_ts``. ``time_pattern`` overrides the default timestamp format.
    ``strict`` fails the job on a malformed duration or date instead of setting it to null. ``on_unknown`` controls
    whether rows are quarantined when their only failure is a rule that evaluates to null.
    """

    rules: Rules = field(default_factory=EVENT_RULES.copy)
    time_pattern: str | None = None
    strict: bool = False
    on_unknown: OnUnknown = "reject"


DEFAULT_CLEANING = Cleaning()


def is_play() -> Column:
    return col("event_type") == "play"


def is_complete() -> Column:
    return col("event_type") == "complete"


def is_listen() -> Column:
    """Match play and complete events. Pauses and seeks do not count as listens."""
    return col("event_type").isin(*LISTEN_TYPES)


def with_event_time(
    raw_df: DataFrame, cleaning: Cleaning = DEFAULT_CLEANING
) -> DataFrame:
    """Add ``event_ts``, which is null where ``timestamp_text`` is malformed."""
    return with_column_no_pushdown(
        raw_df, "event_ts", parse_time("timestamp_text", cleaning.time_pattern)
    )


def filter_valid_events(
    raw_df: DataFrame, cleaning: Cleaning = DEFAULT_CLEANING
) -> DataFrame:
    """Return the raw rows that pass every validation rule, with ``event_ts`` added."""
    return filter_valid_rows(with_event_time(raw_df, cleaning), cleaning.rules)


def filter_invalid_events(
    raw_df: DataFrame, cleaning: Cleaning = DEFAULT_CLEANING
) -> DataFrame:
    """Return the rows that fail validation, including duplicates, with their raw values and lineage unchanged."""
    return filter_invalid_rows(
        with_event_time(raw_df, cleaning), cleaning.rules, cleaning.on_unknown
    ).select(SILVER_REJECTED.columns)


def build_typed_events(
    raw_df: DataFrame, cleaning: Cleaning = DEFAULT_CLEANING
) -> DataFrame:
    """Return valid events, including duplicates, with a UTC date and integer duration. Supports streaming input."""
    duration = parse_int("duration", cleaning.strict).alias("duration")
    return filter_valid_events(raw_df, cleaning).select(
        *EVENT_KEY, utc_date("event_ts").alias("event_date"), duration, *LINEAGE_COLUMNS
    )


def dedup_sort_key(event: Column) -> Column:
    """Build a sort key for duplicates: duration descending with nulls last, then file and load time ascending."""
    negated_duration = coalesce(-event["duration"].cast("bigint"), lit(2**32))
    return struct(
        negated_duration.alias("shortness"),
        *[event[column].alias(column) for column in LINEAGE_COLUMNS],
    )


def drop_duplicate_events(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Deduplicate by user, episode, type and timestamp, keeping the first row by `dedup_sort_key`.

    ``extra_aggs`` are computed over all rows for each key. Duration is aggregated separately so that, when lineage
    is unused downstream, Catalyst prunes the ranking and leaves a plain hash aggregate. Input from `DateSlices`
    keeps its partitioning and is grouped in storage order, so the aggregation and the write share one sort.
    """
    key_columns, slice_columns = (
        (STORED_EVENT_KEY, [SLICE])
        if SLICE in events.columns
        else (DATED_EVENT_KEY, [])
    )
    deduped_df = events.groupBy(*key_columns, *slice_columns).agg(
        F.max("duration").alias("duration"),
        F.min(dedup_sort_key(struct("duration", *LINEAGE_COLUMNS))).alias("best"),
        *extra_aggs,
    )
    lineage_columns = [f"best.{column}" for column in LINEAGE_COLUMNS]
    extra_columns = deduped_df.columns[deduped_df.columns.index("best") + 1 :]
    return deduped_df.select(
        *EVENT_KEY,
        "event_date",
        "duration",
        *lineage_columns,
        *extra_columns,
        *slice_columns,
    )


def clean_events(raw_df: DataFrame, cleaning: Cleaning = DEFAULT_CLEANING) -> DataFrame:
    """Validate, cast and deduplicate raw events."""
    return drop_duplicate_events(build_typed_events(raw_df, cleaning))


def build_wide_events(
    raw_df: DataFrame, dimensions: Dimensions, cleaning: Cleaning = DEFAULT_CLEANING
) -> DataFrame:
    """Return cleaned events enriched with dimension attributes, in the silver table's column order."""
    return _select_silver_columns(enrich(clean_events(raw_df, cleaning), dimensions))


def build_wide_events_by_date(
    raw_df: DataFrame, dimensions: Dimensions, cleaning: Cleaning = DEFAULT_CLEANING
) -> DataFrame:
    """Like `build_wide_events`, but partitioned by date for writing. Shuffles and sorts once, before enrichment."""
    slices = DateSlices(build_typed_events(raw_df, cleaning), most_rows=MAX_SLICE_ROWS)
    enriched_df = enrich(drop_duplicate_events(slices.rows), dimensions, slices.lookup)
    return _select_silver_columns(enriched_df).sortWithinPartitions(*STORED_EVENT_KEY)


def _select_silver_columns(enriched_df: DataFrame) -> DataFrame:
    return enriched_df.select(
        [column for column in SILVER_EVENTS.columns if column in enriched_df.columns]
    )


def repair_event_formatting(raw_df: DataFrame) -> DataFrame:
    """Trim and lowercase event types. Trim timestamps, strip fractional seconds and Z, and use T as the separator."""
    event_type = translate(
        trim("event_type"), string.ascii_uppercase, string.ascii_lowercase
    )
    truncated_timestamp = regexp_replace(trim("timestamp_text"), r"(\.[0-9]+)?Z?\z", "")
    timestamp_text = regexp_replace(truncated_timestamp, r"\A(.{10}) ", "$1T")
    return raw_df.withColumns(
        {"event_type": event_type, "timestamp_text": timestamp_text}
    )
