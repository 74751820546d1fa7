"""Streaming queries over a snapshot. Input is replayed in batches, and each job is resumed for every batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from earshot.operators.joins import lookup
from earshot.operators.ranking import with_global_row_number
from earshot.operators.reshape import union_by_name
from earshot.plans.answers import compute_control_totals, run_report
from earshot.plans.journal import DerivedTable
from earshot.plans.refresh import full_refresh
from earshot.plans.upkeep import (
    CountryListenThroughMart,
    EpisodeDailyMart,
    UserEngagementMart,
)
from earshot.queries.bronze import LANDED_EVENT_COLUMNS
from earshot.queries.gold import HEAVY_LISTENING_DAYS_SQL
from earshot.queries.inputs import (
    load_dimensions,
    load_dimensions_for_columns,
    load_episodes,
)
from earshot.queries.loads import (
    CONTROL_TOTALS_FROM_EVENTS_SQL,
    FULL_REFRESH_REPORT_SQL,
)
from earshot.queries.silver import IS_VALID_SQL, TIMESTAMPED_EVENTS_SQL, WITH_EVENTS_SQL
from earshot.runtime import materialize, scratch_folder
from earshot.schemas import BRONZE_EVENTS, SILVER_EVENTS
from earshot.sources.archive import unpack_archive
from earshot.sources.feeds import EPISODES, EVENT_LOGS, USERS
from earshot.sources.snapshot import Snapshot
from earshot.sources.warehouse import Warehouse
from earshot.streaming import ingest, marts
from earshot.streaming.behaviour import (
    HeavyListeningAlerts,
    ListeningSessions,
    PlayCompleteMatches,
)
from earshot.streaming.job import await_queries
from earshot.streaming.replay import split_into_batches, replay


def _stream_derived_table(
    spark: SparkSession, snapshot_dir: str, table_cls: type[DerivedTable]
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    dimensions = load_dimensions_for_columns(spark, snapshot_dir, table_cls.reads)
    for raw_stream in replay(Snapshot(spark, snapshot_dir).raw_events):
        await_queries(
            marts.start_derived_table_stream(
                raw_stream, warehouse, table_cls(warehouse), dimensions
            )
        )
    return warehouse.read(table_cls.spec).select(table_cls.spec.columns)


def stream_full_pipeline(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Run a full refresh on the dimension exports and the first event logs, then stream the rest as they arrive.

    Returns the run report, with the control totals in its ``totals`` section.
    """
    snapshot = Snapshot(spark, snapshot_dir)
    warehouse = Warehouse.scratch(spark)
    source_dir = snapshot.deliver([USERS, EPISODES])
    archive_df = snapshot.archive(EVENT_LOGS)
    files_df = with_global_row_number(
        archive_df.select("file_name").distinct(), [col("file_name")]
    )
    file_batches_df = materialize(
        files_df.select(
            "file_name", expr(f"3 * (position - 1) DIV {files_df.count() or 1} AS wave")
        )
    )
    for batch_index, job in enumerate(
        [full_refresh, ingest.follow_source, ingest.follow_source]
    ):
        unpack_archive(
            lookup(archive_df, file_batches_df, "file_name").filter(
                col("wave") == batch_index
            ),
            f"{source_dir}/{EVENT_LOGS.name}",
        )
        job(source_dir, warehouse)
    totals_df = compute_control_totals(warehouse).selectExpr(
        "'totals' AS section", "table_name AS item", "control_total amount"
    )
    return union_by_name([run_report(warehouse), totals_df])


STREAMED_REPORT_SQL = f"""{FULL_REFRESH_REPORT_SQL}
UNION ALL SELECT 'totals', table_name, control_total, NULL, NULL FROM ({CONTROL_TOTALS_FROM_EVENTS_SQL})
"""


def stream_land_events(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Ingest each event log exactly once as it arrives in a landing directory, and return the bronze table."""
    warehouse = Warehouse.scratch(spark)
    landing_dir = scratch_folder(spark, "inbox")
    for batch_df in split_into_batches(
        Snapshot(spark, snapshot_dir).archive(EVENT_LOGS), F.hash("file_name"), waves=3
    ):
        unpack_archive(batch_df, landing_dir)
        await_queries(ingest.land_event_logs(landing_dir, warehouse))
    return warehouse.read(BRONZE_EVENTS).select(LANDED_EVENT_COLUMNS)


def stream_silver_events(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Quarantine invalid events from the stream, upsert valid ones into the wide events table and return that table."""
    warehouse = Warehouse.scratch(spark)
    dimensions = load_dimensions(spark, snapshot_dir, users=True, episodes=True)
    for raw_stream in replay(Snapshot(spark, snapshot_dir).raw_events):
        await_queries(
            ingest.start_silver_events_stream(raw_stream, warehouse, dimensions),
            ingest.start_quarantine_stream(raw_stream, warehouse),
        )
    return warehouse.read(SILVER_EVENTS)


def stream_episode_daily(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the daily episode mart, updated incrementally from the event stream."""
    return _stream_derived_table(spark, snapshot_dir, EpisodeDailyMart)


def stream_user_engagement(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the user engagement mart, updated incrementally from the event stream."""
    return _stream_derived_table(spark, snapshot_dir, UserEngagementMart)


def stream_country_ltr(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the country listen-through mart, updated incrementally from the event stream."""
    return _stream_derived_table(spark, snapshot_dir, CountryListenThroughMart)


def stream_top_episodes(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the live top ten episodes over a rolling window anchored on the latest event."""
    warehouse = Warehouse.scratch(spark)
    episodes_df = load_episodes(spark, snapshot_dir)
    for raw_stream in replay(Snapshot(spark, snapshot_dir).raw_events):
        await_queries(
            marts.start_top_episodes_stream(raw_stream, warehouse, episodes_df)
        )
    return warehouse.read(marts.LIVE_CHART)


def stream_heavy_listening_alerts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return alerts from the event stream, each raised as soon as a user listens to a third episode in one day."""
    return _stream_derived_table(spark, snapshot_dir, HeavyListeningAlerts)


HEAVY_LISTENING_ALERTS_SQL = (
    f"SELECT user_id, event_date FROM ({HEAVY_LISTENING_DAYS_SQL})"
)


def stream_listening_sessions(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return listening sessions, extended and merged as late events arrive."""
    return _stream_derived_table(spark, snapshot_dir, ListeningSessions).drop(
        "filed_under"
    )


def stream_play_complete_match(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Match each completion to its preceding play event, regardless of arrival order."""
    return _stream_derived_table(spark, snapshot_dir, PlayCompleteMatches).drop(
        "event_date"
    )


PLAY_COMPLETE_MATCHES_SQL = f"""{WITH_EVENTS_SQL}
SELECT events.user_id, events.episode_id, events.event_ts AS complete_ts, max(plays.event_ts) AS play_ts,
       epoch(complete_ts - play_ts)::BIGINT AS elapsed_seconds
FROM events LEFT JOIN plays ON plays.user_id = events.user_id AND plays.episode_id = events.episode_id
                           AND plays.event_ts BETWEEN events.event_ts - INTERVAL 6 HOURS AND events.event_ts
WHERE events.event_type = 'complete' GROUP BY 1, 2, 3
"""


def stream_quality_windows(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count invalid and late rows in the event stream per load date, flagging dates where over 5% are invalid."""
    warehouse = Warehouse.scratch(spark)
    for raw_stream in replay(Snapshot(spark, snapshot_dir).raw_events):
        await_queries(marts.start_quality_monitor_stream(raw_stream, warehouse))
    return warehouse.read(marts.QUALITY_MONITOR)


QUALITY_BY_LOAD_DATE_SQL = f"""
SELECT loaded::DATE AS load_date, count(*) AS row_count, row_count - count(*) FILTER {IS_VALID_SQL} AS rejected_rows,
       count(*) FILTER ({IS_VALID_SQL} AND loaded > event_ts + INTERVAL 48 HOURS) AS late_rows,
       rejected_rows / row_count AS rejected_share, rejected_rows * 20 > row_count AS is_alert
FROM (SELECT *, make_timestamp(epoch_us(_ingest_ts)) AS loaded FROM ({TIMESTAMPED_EVENTS_SQL})) GROUP BY load_date
"""
