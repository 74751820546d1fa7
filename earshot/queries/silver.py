"""Silver layer queries over a snapshot: the full build and each individual step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.plans.refresh import build_quarantine, build_silver
from earshot.queries.inputs import load_events_with_duplicates, load_events
from earshot.schemas import (
    BRONZE_EPISODES,
    BRONZE_EVENTS,
    BRONZE_USERS,
    CLEAN_EVENTS,
    LINEAGE_COLUMNS,
    SILVER_EVENTS,
    SILVER_REJECTED,
)
from earshot.sources.snapshot import Snapshot
from earshot.sources.warehouse import Warehouse
from earshot.transforms import dimensions, events
from earshot.transforms.reports import count_table_rows, filter_trailing_days


def parse_int_sql(expr: str) -> str:
    return rf"try_cast(regexp_extract({expr}, '^[\s\v]*([+-]?[0-9]+)[\s\v]*$', 1) AS INTEGER)"


def _strict_parse_time_sql(expr: str, time_format: str) -> str:
    parsed = f"try_strptime({expr}, '{time_format}')"
    return f"if(year({parsed}) > 0 AND strftime({parsed}, '{time_format}') = {expr}, {parsed}, NULL)"


def parse_date_sql(expr: str) -> str:
    return _strict_parse_time_sql(expr, "%Y-%m-%d") + "::DATE"


def parse_timestamp_sql(expr: str) -> str:
    return _strict_parse_time_sql(expr, "%Y-%m-%dT%H:%M:%S")


def conform_users(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the user dimension, with one typed row per user ID."""
    return dimensions.conform_users(Snapshot(spark, snapshot_dir).raw_users)


USERS_SQL = f"""
SELECT DISTINCT ON (user_id) *
FROM (SELECT user_id, {parse_date_sql("signup_date")} AS signup_date, country FROM raw_users)
ORDER BY user_id, signup_date, country
"""


def conform_episodes(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the episode dimension, with one typed row per episode ID."""
    return dimensions.conform_episodes(Snapshot(spark, snapshot_dir).raw_episodes)


EPISODES_SQL = f"""
SELECT DISTINCT ON (episode_id) *
FROM (SELECT episode_id, podcast_id, title AS episode_title, {parse_date_sql("release_date")} AS release_date,
             {parse_int_sql("duration_seconds")} AS episode_duration_seconds
      FROM raw_episodes)
ORDER BY episode_id, podcast_id, episode_title, release_date, episode_duration_seconds
"""


def parse_event_time(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return all raw events with a parsed timestamp, which is null if malformed."""
    return events.with_event_time(Snapshot(spark, snapshot_dir).raw_events)


TIMESTAMPED_EVENTS_SQL = (
    f"SELECT *, {parse_timestamp_sql('timestamp_text')} AS event_ts FROM raw_events"
)

IS_VALID_SQL = """(user_id IS NOT NULL AND episode_id IS NOT NULL AND event_ts IS NOT NULL
    AND event_type IN ('play', 'pause', 'seek', 'complete'))"""


def valid_events(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the raw events that pass every validation rule."""
    return events.filter_valid_events(Snapshot(spark, snapshot_dir).raw_events)


VALID_EVENTS_SQL = f"SELECT * FROM ({TIMESTAMPED_EVENTS_SQL}) WHERE {IS_VALID_SQL}"


def quarantine_events(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Write invalid raw events, unmodified and with lineage, to the quarantine table and return it."""
    warehouse = Warehouse.scratch(spark)
    build_quarantine(warehouse, Snapshot(spark, snapshot_dir).raw_events)
    return warehouse.read(SILVER_REJECTED)


QUARANTINE_SQL = (
    f"SELECT * FROM ({TIMESTAMPED_EVENTS_SQL}) WHERE {IS_VALID_SQL} IS NOT TRUE"
)

REPAIRED_FIELDS_SQL = r"""
lower(regexp_extract(event_type, '^ *([A-Za-z]+) *$', 1)) AS event_type,
regexp_replace(timestamp_text, '^ *(\S+)[T ]([0-9:]+)(\.[0-9]+)?Z? *$', '\1T\2') AS timestamp_text
"""


def quarantine_events_drop_unknown(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return invalid events under three-valued logic, which omits rows whose only violation is a null event type."""
    return events.filter_invalid_events(
        Snapshot(spark, snapshot_dir).raw_events, events.Cleaning(on_unknown="drop")
    )


PROVEN_INVALID_SQL = (
    f"SELECT * FROM ({TIMESTAMPED_EVENTS_SQL}) WHERE NOT {IS_VALID_SQL}"
)


def typed_events(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return valid events, including duplicates, with the event date and an integer duration."""
    return load_events_with_duplicates(spark, snapshot_dir)


TYPED_EVENTS_SQL = f"""
SELECT user_id, episode_id, event_type, event_ts, event_ts::DATE AS event_date,
       {parse_int_sql("duration")} AS duration, _source_file, _ingest_ts
FROM ({VALID_EVENTS_SQL})
"""


def dedup_events(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return deduplicated valid events with their lineage columns."""
    return load_events(spark, snapshot_dir)


CLEAN_EVENTS_SQL = f"""
SELECT * FROM ({TYPED_EVENTS_SQL})
QUALIFY row_number() OVER (
    PARTITION BY user_id, episode_id, event_type, event_ts ORDER BY duration DESC, _source_file, _ingest_ts) = 1
"""


def enrich_users(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Enrich each event with the user's country and signup date."""
    return load_events(spark, snapshot_dir, users=True).drop(*LINEAGE_COLUMNS)


EVENTS_WITH_USERS_SQL = f"""
SELECT * EXCLUDE (_source_file, _ingest_ts) FROM ({CLEAN_EVENTS_SQL}) LEFT JOIN ({USERS_SQL}) USING (user_id)
"""


def enrich_episodes(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Enrich each event with the episode's podcast ID, title, release date and duration."""
    return load_events(spark, snapshot_dir, episodes=True).drop(*LINEAGE_COLUMNS)


EVENTS_WITH_EPISODES_SQL = f"""
SELECT * EXCLUDE (_source_file, _ingest_ts) FROM ({CLEAN_EVENTS_SQL}) LEFT JOIN ({EPISODES_SQL}) USING (episode_id)
"""


def silver_events_build(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Build both silver tables from the bronze layer and return the stored wide events table."""
    warehouse = Snapshot(spark, snapshot_dir).warehouse()
    build_silver(warehouse)
    return warehouse.read(SILVER_EVENTS)


def wide_events_sql(
    users_sql: str = USERS_SQL, episodes_sql: str = EPISODES_SQL
) -> str:
    return f"FROM ({CLEAN_EVENTS_SQL}) LEFT JOIN ({users_sql}) USING (user_id) LEFT JOIN ({episodes_sql}) USING (episode_id)"


WIDE_EVENTS_SQL = wide_events_sql()

# Shared CTEs that prefix every query over the silver events.
WITH_EVENTS_SQL = f"""
WITH RECURSIVE events AS ({WIDE_EVENTS_SQL}),
listens AS (FROM events WHERE event_type IN ('play', 'complete')),
plays AS (FROM events WHERE event_type = 'play'),
rates AS (
    SELECT *, duration / episode_duration_seconds AS listen_through_rate FROM events
    WHERE event_type = 'complete' AND duration IS NOT NULL AND episode_duration_seconds > 0)
"""


def trailing_days_events(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Write events partitioned by date, then read the latest date and the seven days before it with partition pruning."""
    table = Warehouse.scratch(spark).table(CLEAN_EVENTS)
    table.replace(load_events(spark, snapshot_dir).select(CLEAN_EVENTS.columns))
    return filter_trailing_days(table.read(), latest=table.latest_date())


TRAILING_DAYS_SQL = f"""{WITH_EVENTS_SQL}
SELECT user_id, episode_id, event_type, event_ts, event_date, duration
FROM events WHERE event_date >= (SELECT max(event_date) - 7 FROM events)
"""


def layer_row_counts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return row counts for the three bronze tables and the two silver tables built from them."""
    bronze = Snapshot(spark, snapshot_dir).bronze()
    return count_table_rows(
        {
            BRONZE_USERS.name: bronze.users,
            BRONZE_EPISODES.name: bronze.episodes,
            BRONZE_EVENTS.name: bronze.events,
            SILVER_EVENTS.name: events.clean_events(bronze.events),
            SILVER_REJECTED.name: events.filter_invalid_events(bronze.events),
        }
    )


LAYER_ROW_COUNTS_SQL = f"""
SELECT 'bronze_users' AS table_name, count(*) AS row_count FROM raw_users
UNION ALL SELECT 'bronze_episodes', count(*) FROM raw_episodes
UNION ALL SELECT 'bronze_events', count(*) FROM raw_events
UNION ALL SELECT 'silver_events', count(*) FROM ({WIDE_EVENTS_SQL})
UNION ALL SELECT 'silver_events_rejected', count(*) FROM ({QUARANTINE_SQL})
"""
