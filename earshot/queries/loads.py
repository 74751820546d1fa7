"""Run the production jobs in a scratch warehouse, loading a snapshot's delivery as a full refresh or incrementally."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, struct

from earshot.operators.reshape import union_by_name
from earshot.operators.sieve import prefilter_by_date
from earshot.operators.upsert import CHANGE_TYPE, PREVIOUS
from earshot.plans import erasure, incremental, refresh
from earshot.plans.incremental import (
    DIMENSIONS,
    EPISODE_DIMENSION,
    USER_DIMENSION,
    StoredDimension,
)
from earshot.plans.journal import DerivedTable, Journal
from earshot.plans.merge import merge_events, restate_events
from earshot.plans.repair import reprocess_quarantine
from earshot.plans.upkeep import (
    CountryListenThroughMart,
    EpisodeDailyMart,
    LatestChangeFeed,
    UserEngagementMart,
)
from earshot.queries import gold
from earshot.queries.bronze import (
    LANDED_EPISODES_SQL,
    LANDED_EVENTS_SQL,
    LANDED_USERS_SQL,
)
from earshot.queries.inputs import (
    load_dimensions,
    load_dimensions_for_columns,
    load_events,
    store_events,
)
from earshot.queries.silver import (
    CLEAN_EVENTS_SQL,
    EPISODES_SQL,
    QUARANTINE_SQL,
    REPAIRED_FIELDS_SQL,
    TYPED_EVENTS_SQL,
    USERS_SQL,
    WIDE_EVENTS_SQL,
    WITH_EVENTS_SQL,
    wide_events_sql,
)
from earshot.runtime import run_concurrently
from earshot.schemas import (
    CLEAN_EVENTS,
    DATED_EVENT_KEY,
    LINEAGE_COLUMNS,
    SILVER_EVENTS,
)
from earshot.sources.feeds import EPISODES, EVENT_LOGS, FEEDS, USERS, Feed
from earshot.sources.snapshot import Snapshot
from earshot.sources.warehouse import Warehouse
from earshot.transforms.dimensions import (
    EPISODE_ATTRIBUTES,
    USER_ATTRIBUTES,
    Dimensions,
)
from earshot.transforms.events import clean_events
from earshot.transforms.reports import totals_by_date

# Queries in this module shadow the raw table names with CTEs, so each layer's SQL can be reused on different input.
INCOMING_EVENTS_SQL = f"SELECT * EXCLUDE (_corrupt_record), now() AS _ingest_ts FROM ({LANDED_EVENTS_SQL})"
ALL_EVENTS_SQL = f"FROM main.raw_events UNION ALL BY NAME {INCOMING_EVENTS_SQL}"
WITH_MERGED_EVENTS_SQL = (
    f"WITH events AS (WITH raw_events AS ({ALL_EVENTS_SQL}) {WIDE_EVENTS_SQL})"
)


def _prepare_incremental_load(
    snapshot: Snapshot,
    feeds: Sequence[Feed],
    *extra_builds: Callable[[Warehouse], None],
) -> tuple[Warehouse, str]:
    """Return a scratch warehouse with the historical wide table and dimensions, and a directory of the feeds' files."""
    warehouse = Warehouse.scratch(snapshot.spark)
    tasks = [
        partial(snapshot.deliver, feeds),
        partial(refresh.build_wide_events, warehouse, snapshot.bronze()),
        *[
            partial(dimension.build, warehouse, snapshot.history(dimension.feed.table))
            for dimension in DIMENSIONS
        ],
        *[partial(build, warehouse) for build in extra_builds],
    ]
    return warehouse, run_concurrently(snapshot.spark, tasks)[0]


CONTROL_TOTALS_FROM_EVENTS_SQL = f"""
SELECT table_name, row_count, coalesce(total, 0)::BIGINT AS control_total FROM (
    SELECT 'silver_events' AS table_name, count(*) AS row_count, sum(duration) AS total FROM events
    UNION ALL SELECT 'silver_events_rejected', count(*), count(event_ts) FROM ({QUARANTINE_SQL})
    UNION ALL SELECT 'gold_episode_daily', count(*), sum(play_count + complete_count)
              FROM ({gold.EPISODE_DAILY_FROM_EVENTS_SQL})
    UNION ALL SELECT 'gold_user_engagement', count(*), sum(listen_events) FROM ({gold.USER_ENGAGEMENT_FROM_EVENTS_SQL})
    UNION ALL SELECT 'gold_country_ltr', count(*), sum(completions) FROM ({gold.COUNTRY_LISTEN_THROUGH_FROM_EVENTS_SQL}))
"""


def run_report_sql(users_sql: str, episodes_sql: str) -> str:
    table_queries = {
        "bronze_users": users_sql,
        "bronze_episodes": episodes_sql,
        "bronze_events": "FROM raw_events",
        "silver_events": "FROM events",
        "silver_events_rejected": QUARANTINE_SQL,
        "gold_episode_daily": gold.EPISODE_DAILY_FROM_EVENTS_SQL,
        "gold_user_engagement": gold.USER_ENGAGEMENT_FROM_EVENTS_SQL,
        "gold_country_ltr": gold.COUNTRY_LISTEN_THROUGH_FROM_EVENTS_SQL,
    }
    count_queries = (
        f"SELECT 'rows', '{name}', count(*), NULL, NULL FROM ({sql})"
        for name, sql in table_queries.items()
    )
    return f"""
SELECT 'top_episodes' AS section, episode_id AS item, total_completions AS amount, total_plays AS plays,
       NULL::DOUBLE AS percentage
FROM ({gold.TOP_EPISODES_FROM_EVENTS_SQL})
UNION ALL SELECT 'country_ranking', country, total_completed_episodes, NULL, avg_ltr_percentage
          FROM ({gold.COUNTRY_RANKING_FROM_EVENTS_SQL})
UNION ALL SELECT 'super_listeners', 'all', count(DISTINCT user_id), NULL, NULL FROM ({gold.HEAVY_LISTENING_DAYS_FROM_EVENTS_SQL})
UNION ALL {" UNION ALL ".join(count_queries)}
"""


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build all eight tables from the incoming files only and return the run report."""
    return refresh.full_refresh(
        Snapshot(spark, folder).deliver(), Warehouse.scratch(spark)
    )


FULL_REFRESH_REPORT_SQL = f"""
WITH raw_events AS ({INCOMING_EVENTS_SQL}), raw_users AS ({LANDED_USERS_SQL}), raw_episodes AS ({LANDED_EPISODES_SQL}),
events AS ({WIDE_EVENTS_SQL})
{run_report_sql("FROM raw_users", "FROM raw_episodes")}
"""


def refresh_replaces_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write historical events, overwrite them with incoming events (minus lineage columns) and return daily totals."""
    table = Warehouse.scratch(spark).table(CLEAN_EVENTS)
    tasks = [
        partial(Snapshot(spark, folder).deliver, [EVENT_LOGS]),
        partial(table.replace, load_events(spark, folder)),
    ]
    source_dir, _ = run_concurrently(spark, tasks)
    table.replace(
        clean_events(EVENT_LOGS.read_all(spark, source_dir)).drop(*LINEAGE_COLUMNS)
    )
    return totals_by_date(table.read())


DELIVERY_TOTALS_SQL = f"""
WITH raw_events AS ({INCOMING_EVENTS_SQL})
SELECT event_date, count(*) AS event_count, sum(duration)::BIGINT AS total_duration
FROM ({CLEAN_EVENTS_SQL}) GROUP BY ALL
"""


def _run_dimension_upsert(
    spark: SparkSession, folder: str, dimension: StoredDimension
) -> DataFrame:
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse.scratch(spark)
    tasks = [
        partial(snapshot.deliver, [dimension.feed]),
        partial(dimension.build, warehouse, snapshot.history(dimension.feed.table)),
    ]
    source_dir, _ = run_concurrently(spark, tasks)
    return dimension.upsert(warehouse, dimension.feed.read_all(spark, source_dir))


def _upsert_sql(conformed_sql: str, raw_table: str, export_sql: str, key: str) -> str:
    return f"""
WITH stored AS (FROM ({conformed_sql}) WHERE {key} IS NOT NULL),
exported AS (WITH {raw_table} AS ({export_sql}) FROM ({conformed_sql}) WHERE {key} IS NOT NULL)
SELECT exported.*,
       CASE WHEN stored.{key} IS NULL THEN 'inserted' WHEN stored IS DISTINCT FROM exported THEN 'updated'
            ELSE 'unchanged' END AS change_type
FROM exported LEFT JOIN stored ON stored.{key} = exported.{key}
UNION ALL SELECT *, 'absent' FROM stored ANTI JOIN exported USING ({key})
"""


def users_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the incoming export into the user dimension and return every row with its change type."""
    return _run_dimension_upsert(spark, folder, USER_DIMENSION)


UPSERTED_USERS_SQL = _upsert_sql(USERS_SQL, "raw_users", LANDED_USERS_SQL, "user_id")


def episodes_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the incoming export into the episode dimension and return every row with its change type."""
    return _run_dimension_upsert(spark, folder, EPISODE_DIMENSION)


UPSERTED_EPISODES_SQL = _upsert_sql(
    EPISODES_SQL, "raw_episodes", LANDED_EPISODES_SQL, "episode_id"
)

CURRENT_WIDE_EVENTS_SQL = wide_events_sql(
    f"SELECT * EXCLUDE (change_type) FROM ({UPSERTED_USERS_SQL})",
    f"SELECT * EXCLUDE (change_type) FROM ({UPSERTED_EPISODES_SQL})",
)


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Build a warehouse from historical data, load all incoming files into it and return the run report.

    The marts do not exist yet, so the load backfills them from historical data before ingesting any files.
    """
    snapshot = Snapshot(spark, folder)
    build_quarantine = partial(refresh.build_quarantine, raw_events=snapshot.raw_events)
    warehouse, source_dir = _prepare_incremental_load(
        snapshot, FEEDS, snapshot.restore, build_quarantine
    )
    return incremental.incremental_load(source_dir, warehouse)


_ALL_USER_ROWS_SQL = f"FROM raw_users UNION ALL BY NAME {LANDED_USERS_SQL}"
_ALL_EPISODE_ROWS_SQL = f"FROM raw_episodes UNION ALL BY NAME {LANDED_EPISODES_SQL}"

INCREMENTAL_LOAD_REPORT_SQL = f"""
WITH raw_events AS ({ALL_EVENTS_SQL}), events AS ({CURRENT_WIDE_EVENTS_SQL})
{run_report_sql(_ALL_USER_ROWS_SQL, _ALL_EPISODE_ROWS_SQL)}
"""


def silver_merge_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the incoming event logs into the wide table and return every row with its change type."""
    warehouse, source_dir = _prepare_incremental_load(
        Snapshot(spark, folder), [EVENT_LOGS]
    )
    incremental.load_new_files(
        source_dir, warehouse, [LatestChangeFeed(warehouse)], [EVENT_LOGS]
    )
    merged = warehouse.read(SILVER_EVENTS).drop(*LINEAGE_COLUMNS)
    changes = warehouse.read(LatestChangeFeed.spec).select(
        *DATED_EVENT_KEY, CHANGE_TYPE
    )
    candidates, unaffected = prefilter_by_date(merged, changes.drop(CHANGE_TYPE))
    labelled = union_by_name(
        [candidates.join(changes, [*DATED_EVENT_KEY], "left"), unaffected]
    )
    return labelled.select(
        *merged.columns, coalesce(CHANGE_TYPE, lit("unchanged")).alias(CHANGE_TYPE)
    )


MERGED_EVENTS_SQL = f"""{WITH_MERGED_EVENTS_SQL}
SELECT events.* EXCLUDE (_source_file, _ingest_ts),
       CASE WHEN stored.event_date IS NULL THEN 'inserted'
            WHEN stored.duration IS DISTINCT FROM events.duration THEN 'updated' ELSE 'unchanged' END AS change_type
FROM events LEFT JOIN ({CLEAN_EVENTS_SQL}) stored USING (user_id, episode_id, event_type, event_ts)
"""


def _merge_and_read_mart(
    spark: SparkSession, folder: str, mart_cls: type[DerivedTable]
) -> DataFrame:
    """Write the historical events and the mart, merge the incoming event logs into both and return the mart."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse.scratch(spark)
    tasks = [
        partial(snapshot.deliver, [EVENT_LOGS]),
        partial(store_events, warehouse, folder, mart_cls.reads),
    ]
    source_dir, events_table = run_concurrently(spark, tasks)
    journal = Journal(events_table, [mart_cls(warehouse)])
    merge_events(
        journal,
        clean_events(EVENT_LOGS.read_all(spark, source_dir)),
        load_dimensions_for_columns(spark, folder, mart_cls.reads),
    )
    return warehouse.read(mart_cls.spec).select(mart_cls.spec.columns)


def episode_daily_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily episode mart after updating the dates affected by the incoming event logs."""
    return _merge_and_read_mart(spark, folder, EpisodeDailyMart)


MERGED_EPISODE_DAILY_SQL = WITH_MERGED_EVENTS_SQL + gold.EPISODE_DAILY_FROM_EVENTS_SQL


def user_engagement_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Return the engagement mart after merging the incoming event logs into the affected users' rows."""
    return _merge_and_read_mart(spark, folder, UserEngagementMart)


MERGED_EXACT_ENGAGEMENT_SQL = (
    WITH_MERGED_EVENTS_SQL + gold.USER_ENGAGEMENT_FROM_EVENTS_SQL
)


def country_ltr_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Return the country mart after merging the incoming completions and duration corrections."""
    return _merge_and_read_mart(spark, folder, CountryListenThroughMart)


MERGED_COUNTRY_LISTEN_THROUGH_SQL = (
    WITH_MERGED_EVENTS_SQL + gold.COUNTRY_LISTEN_THROUGH_FROM_EVENTS_SQL
)


def silver_reenrich(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the dimension exports and re-enrich stored events; return updated rows, flagged by changed dimension."""
    warehouse, source_dir = _prepare_incremental_load(
        Snapshot(spark, folder), [USERS, EPISODES]
    )
    loaded_at = datetime.now(timezone.utc)

    def upsert_dimension(dimension: StoredDimension) -> DataFrame:
        dimension.upsert(
            warehouse, dimension.feed.read_all(spark, source_dir), loaded_at
        )
        return dimension.changed_ids(warehouse, loaded_at)

    def has_changed(attributes: Sequence[str]) -> Column:
        return struct(*attributes) != struct(
            *[f"{PREVIOUS}.{attribute}" for attribute in attributes]
        )

    changed_ids = run_concurrently(
        spark, [partial(upsert_dimension, dimension) for dimension in DIMENSIONS]
    )
    current_dims = Dimensions(*(dimension.read(warehouse) for dimension in DIMENSIONS))
    restate_events(
        Journal(warehouse.table(SILVER_EVENTS), [LatestChangeFeed(warehouse)]),
        current_dims,
        changed_ids,
    )
    change_flags = {
        "user_changed": has_changed(USER_ATTRIBUTES),
        "episode_changed": has_changed(EPISODE_ATTRIBUTES),
    }
    return (
        warehouse.read(LatestChangeFeed.spec)
        .withColumns(change_flags)
        .drop(*LINEAGE_COLUMNS, CHANGE_TYPE, PREVIOUS)
    )


RESTATED_EVENTS_SQL = f"""
SELECT now.* EXCLUDE (_source_file, _ingest_ts),
       (now.country, now.signup_date) IS DISTINCT FROM (was.country, was.signup_date) AS user_changed,
       (now.podcast_id, now.episode_title, now.release_date, now.episode_duration_seconds) IS DISTINCT FROM
       (was.podcast_id, was.episode_title, was.release_date, was.episode_duration_seconds) AS episode_changed
FROM ({CURRENT_WIDE_EVENTS_SQL}) now JOIN ({WIDE_EVENTS_SQL}) was USING (user_id, episode_id, event_type, event_ts)
WHERE user_changed OR episode_changed
"""


def quarantine_reprocess(spark: SparkSession, folder: str) -> DataFrame:
    """Build the silver layer, then recover and return the quarantined events that only have formatting errors."""
    warehouse = Warehouse.scratch(spark)
    refresh.build_silver(warehouse, Snapshot(spark, folder).bronze())
    return reprocess_quarantine(
        warehouse, load_dimensions(spark, folder, users=True, episodes=True)
    )


RESCUED_EVENTS_SQL = f"""
WITH stored AS ({CLEAN_EVENTS_SQL}), quarantine AS ({QUARANTINE_SQL}),
rescued AS (
    WITH raw_events AS (SELECT * EXCLUDE (event_ts) REPLACE ({REPAIRED_FIELDS_SQL}) FROM quarantine)
    {TYPED_EVENTS_SQL})
SELECT user_id, episode_id, event_type, event_ts, max(rescued.duration) AS duration, count(*) AS rejected_rows,
       count(stored.event_date) = 0 AS is_new
FROM rescued LEFT JOIN stored USING (user_id, episode_id, event_type, event_ts) GROUP BY ALL
"""


def erase_users(spark: SparkSession, folder: str) -> DataFrame:
    """Build a warehouse from historical data, erase users missing from the incoming export and return the metrics."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse.scratch(spark)
    tasks = [
        partial(snapshot.deliver, [USERS]),
        partial(snapshot.restore, warehouse),
        partial(refresh.refresh_from_bronze, warehouse, snapshot.bronze()),
    ]
    users_export = USERS.read_all(spark, run_concurrently(spark, tasks)[0])
    return erasure.erase_users(
        warehouse, erasure.find_missing_users(users_export, warehouse)
    )


_TABLE_METRICS_SQL = f"""{WITH_EVENTS_SQL} {CONTROL_TOTALS_FROM_EVENTS_SQL}
UNION ALL SELECT 'bronze_users', count(*), NULL FROM raw_users
UNION ALL SELECT 'bronze_episodes', count(*), NULL FROM raw_episodes
UNION ALL SELECT 'bronze_events', count(*), NULL FROM raw_events
"""

ERASURE_METRICS_SQL = f"""
WITH erased AS (FROM ({UPSERTED_USERS_SQL}) WHERE change_type = 'absent'),
remaining AS (
    WITH raw_users AS (FROM main.raw_users ANTI JOIN erased USING (user_id)),
         raw_events AS (FROM main.raw_events ANTI JOIN erased USING (user_id))
    FROM ({_TABLE_METRICS_SQL}))
SELECT table_name, whole.row_count AS rows_before, remaining.row_count AS rows_after,
       whole.control_total AS total_before, remaining.control_total AS total_after
FROM ({_TABLE_METRICS_SQL}) whole JOIN remaining USING (table_name)
"""
