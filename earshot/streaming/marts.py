"""Streaming jobs that each maintain one mart, chart or monitor independently of the silver events table.

To maintain that table and several marts in one job, pass the marts as ``derived_tables`` to
`start_silver_events_stream` instead.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from earshot.functions.times import is_in_dates, expand_dates
from earshot.operators.ranking import top_k
from earshot.operators.upsert import select_upserts
from earshot.plans.journal import (
    AppendOnlyJournal,
    DerivedTable,
    collect_distinct_dates,
)
from earshot.plans.merge import lasts_longer, merge_events
from earshot.quality.events import quality_by_load_date
from earshot.schemas import DATED_EVENT_KEY, TableSpec, build_narrow_events_spec
from earshot.sources.warehouse import Warehouse
from earshot.streaming.job import start, start_foreach_batch
from earshot.transforms.dimensions import Dimensions, enrich
from earshot.transforms.events import DEFAULT_CLEANING, Cleaning, build_typed_events
from earshot.transforms.reports import chart_sort_order, chart_aggregates

CHART_WINDOW = build_narrow_events_spec(
    "silver_chart_window", "The events inside the window of the live chart"
)

CHART_DAYS = TableSpec(
    "gold",
    "gold_chart_days",
    "Completions and plays for each episode and day inside the window of the live chart",
    {
        "episode_id": "string",
        "event_date": "date",
        "total_completions": "bigint",
        "total_plays": "bigint",
    },
    partition_by="event_date",
)

LIVE_CHART = TableSpec(
    "gold",
    "gold_top_episodes",
    "The most completed episodes of the trailing days",
    {
        "episode_id": "string",
        "episode_title": "string",
        "total_completions": "bigint",
        "total_plays": "bigint",
        "rank_no": "int",
    },
)

QUALITY_MONITOR = TableSpec(
    "gold",
    "gold_load_quality",
    "Invalid and late rows for each day of arrival",
    {
        "load_date": "date",
        "row_count": "bigint",
        "rejected_rows": "bigint",
        "late_rows": "bigint",
        "rejected_share": "double",
        "is_alert": "boolean",
    },
)


def start_derived_table_stream(
    raw_events: DataFrame,
    warehouse: Warehouse,
    derived_table: DerivedTable,
    dimensions: Dimensions | None = None,
    cleaning: Cleaning = DEFAULT_CLEANING,
    every: str | None = None,
) -> StreamingQuery:
    """Update one derived table after each micro-batch of a raw event stream.

    For deduplication, the job keeps a state table with only the events and columns that ``derived_table`` needs.
    The state table is append-only, so a batch writes at most its own events to it, however late they arrive.
    """
    name = derived_table.spec.name
    state_spec = build_narrow_events_spec(
        f"events_of_{name}", f"The events that {name} has counted", *derived_table.reads
    )
    journal = AppendOnlyJournal(warehouse.table(state_spec), [derived_table])

    def process_batch(batch_df: DataFrame) -> None:
        merge_events(journal, batch_df, dimensions or Dimensions(), has_repeats=True)

    events = build_typed_events(raw_events, cleaning)
    if derived_table.event_types is not None:
        events = events.filter(col("event_type").isin(*derived_table.event_types))
    return start_foreach_batch(events, process_batch, warehouse, name, every)


def start_top_episodes_stream(
    raw_events: DataFrame,
    warehouse: Warehouse,
    episodes: DataFrame,
    k: int = 10,
    lookback_days: int = 7,
    cleaning: Cleaning = DEFAULT_CLEANING,
    every: str | None = None,
) -> StreamingQuery:
    """Overwrite the top episodes chart after each micro-batch of a raw event stream.

    The job stores the events in the lookback window and their counts per episode, both partitioned by date. Each
    batch appends its new events, re-aggregates only the affected dates and ranks the chart from the counts.
    Partitions that leave the window can never count again and are truncated. Every step is idempotent.
    """
    window_table, counts_table, chart_table = (
        warehouse.table(spec).declare()
        for spec in (CHART_WINDOW, CHART_DAYS, LIVE_CHART)
    )

    def get_window_dates(dates: Iterable[date | None]) -> set[date]:
        return expand_dates(
            sorted(filter(None, dates))[-1:], before=lookback_days, after=0
        )

    def process_batch(batch_df: DataFrame) -> None:
        previous_window = get_window_dates([window_table.latest_date()])
        batch_dates = collect_distinct_dates(batch_df)
        current_window = get_window_dates([*previous_window, *batch_dates])
        for table in (counts_table, window_table):
            if previous_window and previous_window.isdisjoint(current_window):
                table.clear()
            elif expired_dates := previous_window - current_window:
                table.empty_partitions(expired_dates)

        affected_dates = current_window.intersection(batch_dates)
        incoming_events = batch_df.filter(
            is_in_dates("event_date", affected_dates)
        ).distinct()
        existing_events = window_table.read(affected_dates).join(
            incoming_events, [*DATED_EVENT_KEY], "semi"
        )
        window_table.append(
            select_upserts(
                existing_events, incoming_events, DATED_EVENT_KEY, lasts_longer
            )
        )
        counts_table.overwrite_partitions(
            window_table.read(affected_dates)
            .groupBy("episode_id", "event_date")
            .agg(*chart_aggregates())
        )
        sums = [
            F.sum(metric).alias(metric)
            for metric in ("total_completions", "total_plays")
        ]
        top_episodes = top_k(
            counts_table.read(current_window).groupBy("episode_id").agg(*sums),
            k,
            chart_sort_order(),
        )
        chart_table.replace(
            enrich(top_episodes, Dimensions(episodes=episodes)).select(
                LIVE_CHART.columns
            )
        )

    # A previous run may have been killed after writing a new partition but before registering it in the catalog.
    window_table.recover()
    events = build_typed_events(raw_events, cleaning).select(CHART_WINDOW.columns)
    return start_foreach_batch(events, process_batch, warehouse, LIVE_CHART.name, every)


def start_quality_monitor_stream(
    raw_events: DataFrame,
    warehouse: Warehouse,
    cleaning: Cleaning = DEFAULT_CLEANING,
    every: str | None = None,
) -> StreamingQuery:
    """Overwrite the quality monitor table after each micro-batch. Running daily counts live in Spark's state store."""
    monitor_table = warehouse.table(QUALITY_MONITOR).declare()
    writer = quality_by_load_date(raw_events, cleaning).writeStream.outputMode(
        "complete"
    )
    single_file_writer = writer.foreachBatch(
        lambda batch_df, _: monitor_table.replace(batch_df.repartition(1))
    )
    return start(single_file_writer, warehouse, QUALITY_MONITOR.name, every)
