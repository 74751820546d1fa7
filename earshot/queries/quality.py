"""Data quality reports on a snapshot."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from earshot.plans.refresh import build_quarantine
from earshot.quality import events as event_reports
from earshot.quality import profile
from earshot.queries.bronze import LOG_OBJECTS_SQL
from earshot.queries.gold import EPISODE_DAILY_FROM_EVENTS_SQL
from earshot.queries.inputs import (
    load_events_with_duplicates,
    load_episodes,
    load_events,
    store_events,
)
from earshot.queries.silver import (
    IS_VALID_SQL,
    QUARANTINE_SQL,
    REPAIRED_FIELDS_SQL,
    TIMESTAMPED_EVENTS_SQL,
    TYPED_EVENTS_SQL,
    WITH_EVENTS_SQL,
    parse_date_sql,
    parse_int_sql,
    parse_timestamp_sql,
)
from earshot.runtime import run_concurrently
from earshot.schemas import GOLD_EPISODE_DAILY, SILVER_REJECTED
from earshot.sources.feeds import EVENT_FIELDS, EVENT_LOGS
from earshot.sources.snapshot import Snapshot
from earshot.sources.warehouse import Warehouse
from earshot.transforms.events import filter_invalid_events
from earshot.transforms.marts import episode_daily


def _load_raw_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    bronze = Snapshot(spark, folder).bronze()
    return {
        "raw_events": bronze.events,
        "raw_users": bronze.users,
        "raw_episodes": bronze.episodes,
    }


UNPIVOTED_RAW_SQL = """
SELECT 'raw_events' AS table_name, NULL AS record_id, column_name, value FROM raw_events
UNPIVOT INCLUDE NULLS (value FOR column_name IN (event_type, user_id, episode_id, timestamp_text, duration))
UNION ALL
SELECT 'raw_users', record_id, column_name, value FROM (SELECT *, user_id AS record_id FROM raw_users)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (user_id, signup_date, country))
UNION ALL
SELECT 'raw_episodes', record_id, column_name, value FROM (SELECT *, episode_id AS record_id FROM raw_episodes)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (episode_id, podcast_id, title, release_date, duration_seconds))
"""


def quality_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Count validation failures by rule for each ingested event file."""
    return event_reports.quality_by_file(Snapshot(spark, folder).raw_events)


QUALITY_BY_FILE_SQL = f"""
SELECT _source_file, count(*) AS row_count, row_count - count(user_id) AS null_user,
       row_count - count(episode_id) AS null_episode,
       row_count - count(*) FILTER (event_type IN ('play', 'pause', 'seek', 'complete')) AS bad_type,
       row_count - count(event_ts) AS bad_time, row_count - count(*) FILTER {IS_VALID_SQL} AS rejected_rows,
       rejected_rows / row_count AS rejected_share
FROM ({TIMESTAMPED_EVENTS_SQL}) GROUP BY _source_file
"""


def quarantine_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Count quarantined rows, and those recoverable by reprocessing, for each combination of failed rules."""
    return event_reports.quarantine_reasons(
        filter_invalid_events(Snapshot(spark, folder).raw_events)
    )


QUARANTINE_REASONS_SQL = f"""
WITH diagnosed AS (
    SELECT * EXCLUDE (event_ts) REPLACE ({REPAIRED_FIELDS_SQL}),
           concat_ws(',', if(user_id IS NULL, 'null_user', NULL), if(episode_id IS NULL, 'null_episode', NULL),
                     if(held.event_type IN ('play', 'pause', 'seek', 'complete'), NULL, 'bad_type'),
                     if(event_ts IS NULL, 'bad_time', NULL)) AS faults
    FROM ({QUARANTINE_SQL}) held)
SELECT faults, count(*) AS row_count, count(*) FILTER {IS_VALID_SQL} AS repairable_rows,
       count(DISTINCT _source_file) AS file_count, max(_ingest_ts) AS last_ingest_ts
FROM (SELECT *, {parse_timestamp_sql("timestamp_text")} AS event_ts FROM diagnosed) GROUP BY faults
"""


def load_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily ingested row counts, flagging those under half or over twice the previous seven days' mean."""
    return event_reports.load_volume_anomalies(Snapshot(spark, folder).raw_events)


LOAD_VOLUMES_SQL = """
WITH loaded AS (SELECT make_timestamp(epoch_us(_ingest_ts))::DATE AS day FROM raw_events),
calendar AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS load_date FROM loaded)
SELECT load_date, count(day) AS row_count,
       avg(row_count) OVER (ORDER BY load_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS usual_rows,
       (row_count NOT BETWEEN usual_rows / 2 AND usual_rows * 2) IS TRUE AS is_anomaly
FROM calendar LEFT JOIN loaded ON day = load_date GROUP BY load_date
"""


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Write the layers and reconcile daily counts: bronze vs. rejected + duplicates + silver, and silver vs. gold."""
    raw_events = Snapshot(spark, folder).raw_events
    warehouse = Warehouse.scratch(spark)
    tasks = [
        partial(store_events, warehouse, folder, ["duration"]),
        partial(build_quarantine, warehouse, raw_events),
    ]
    silver_events = run_concurrently(spark, tasks)[0].read()
    daily_table = warehouse.table(GOLD_EPISODE_DAILY)
    daily_table.replace(episode_daily(silver_events, load_episodes(spark, folder)))
    return event_reports.layer_reconciliation(
        raw_events, warehouse.read(SILVER_REJECTED), silver_events, daily_table.read()
    )


LAYER_RECONCILIATION_SQL = f"""{WITH_EVENTS_SQL},
bronze AS (
    SELECT event_ts::DATE AS event_date, count(*) AS bronze_rows, count(*) FILTER {IS_VALID_SQL} AS valid_rows
    FROM ({TIMESTAMPED_EVENTS_SQL}) GROUP BY ALL),
silver AS (
    SELECT event_date, count(*) AS events, count(*) FILTER (event_type IN ('play', 'complete')) AS listens
    FROM events GROUP BY ALL),
gold AS (
    SELECT event_date, sum(play_count + complete_count)::BIGINT AS listens
    FROM ({EPISODE_DAILY_FROM_EVENTS_SQL}) GROUP BY ALL)
SELECT event_date, bronze_rows, bronze_rows - valid_rows AS rejected_rows,
       valid_rows - coalesce(silver.events, 0) AS duplicate_rows, coalesce(silver.events, 0) AS silver_rows,
       coalesce(silver.listens, 0) AS silver_listens, coalesce(gold.listens, 0) AS gold_listens
FROM bronze LEFT JOIN silver USING (event_date) LEFT JOIN gold USING (event_date)
"""


def duplicate_event_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate events and whether their values conflict."""
    return event_reports.duplicate_event_audit(Snapshot(spark, folder).raw_events)


DUPLICATE_EVENTS_SQL = f"""
SELECT user_id, episode_id, event_type, event_ts, count(*) AS copies, count(DISTINCT _source_file) AS file_count,
       count(DISTINCT [duration]) AS distinct_durations, max(duration) AS kept_duration,
       min(_ingest_ts) AS first_ingest_ts, max(_ingest_ts) AS last_ingest_ts
FROM ({TYPED_EVENTS_SQL}) GROUP BY ALL HAVING copies > 1
"""


def arrival_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distribution of ingestion lag in days, to size the lookback window for incremental loads."""
    return event_reports.arrival_lateness(Snapshot(spark, folder).raw_events)


ARRIVAL_LATENESS_SQL = f"""
SELECT lag_days, count(*) AS event_count,
       sum(event_count) OVER (ORDER BY lag_days) / sum(event_count) OVER () AS cumulative_share
FROM (SELECT (make_timestamp(epoch_us(min(_ingest_ts)))::DATE - event_date)::INTEGER AS lag_days
      FROM ({TYPED_EVENTS_SQL}) GROUP BY user_id, episode_id, event_type, event_ts, event_date)
GROUP BY lag_days
"""


def implausible_events(spark: SparkSession, folder: str) -> DataFrame:
    """Find valid events that are inconsistent with their user or episode, e.g. a listen-through rate above 100%."""
    return event_reports.implausible_events(
        load_events(spark, folder, users=True, episodes=True)
    )


IMPLAUSIBLE_EVENTS_SQL = f"""{WITH_EVENTS_SQL}
SELECT user_id, episode_id, event_type, event_ts, reason FROM (
    SELECT *, 'before_signup' AS reason FROM events WHERE event_date < signup_date
    UNION ALL SELECT *, 'before_release' FROM events WHERE event_date < release_date
    UNION ALL SELECT *, 'negative_duration' FROM events WHERE duration < 0
    UNION ALL SELECT *, 'longer_than_episode' FROM events
              WHERE duration > episode_duration_seconds AND episode_duration_seconds > 0)
"""


def _load_orphan_candidates_and_dimensions(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    snapshot = Snapshot(spark, folder)
    users = snapshot.raw_users
    episodes = snapshot.raw_episodes
    return (
        event_reports.find_orphan_candidates(
            load_events_with_duplicates(spark, folder), users, episodes
        ),
        users,
        episodes,
    )


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find user and episode IDs that are referenced by events but missing from the dimensions."""
    return event_reports.orphan_references(
        *_load_orphan_candidates_and_dimensions(spark, folder)
    )


ORPHAN_IDS_SQL = f"""{WITH_EVENTS_SQL}
SELECT id_kind, missing_id, count(*) AS event_count, min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
FROM (SELECT 'user' AS id_kind, user_id AS missing_id, event_ts FROM events ANTI JOIN raw_users USING (user_id)
      UNION ALL SELECT 'episode', episode_id, event_ts FROM events ANTI JOIN raw_episodes USING (episode_id))
GROUP BY ALL
"""


def orphan_id_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Find orphan IDs that match a dimension key after trimming spaces and ignoring case."""
    return event_reports.orphan_id_matches(
        *_load_orphan_candidates_and_dimensions(spark, folder)
    )


MISSPELT_IDS_SQL = f"""
SELECT id_kind, missing_id, first(id ORDER BY id <> lower(trim(id, ' ')), id) AS suggested_id, count(*) AS spellings,
       event_count
FROM ({ORPHAN_IDS_SQL})
JOIN (SELECT 'user' AS kind, user_id AS id FROM raw_users UNION SELECT 'episode', episode_id FROM raw_episodes)
    ON kind = id_kind AND lower(trim(id, ' ')) = lower(trim(missing_id, ' '))
GROUP BY id_kind, missing_id, event_count
"""


def dimension_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find users and episodes with conflicting raw rows, where conforming the dimension has to discard a value."""
    snapshot = Snapshot(spark, folder)
    user_conflicts = profile.find_record_conflicts(
        "raw_users", snapshot.raw_users, "user_id"
    )
    return user_conflicts.unionByName(
        profile.find_record_conflicts(
            "raw_episodes", snapshot.raw_episodes, "episode_id"
        )
    )


DIMENSION_CONFLICTS_SQL = f"""
SELECT table_name, record_id, column_name, count(DISTINCT [value]) AS distinct_values, count(*) AS row_count
FROM ({UNPIVOTED_RAW_SQL}) WHERE record_id IS NOT NULL GROUP BY ALL HAVING distinct_values > 1
"""


def untypable_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find raw durations and dates that would fail a strict cast and become null under lenient parsing."""
    return profile.untypable_values(_load_raw_tables(spark, folder))


UNTYPABLE_VALUES_SQL = f"""
SELECT table_name, column_name, value AS raw_value, count(*) AS row_count FROM ({UNPIVOTED_RAW_SQL})
WHERE value IS NOT NULL AND (column_name IN ('duration', 'duration_seconds') AND {parse_int_sql("value")} IS NULL
                             OR column_name IN ('signup_date', 'release_date') AND {parse_date_sql("value")} IS NULL)
GROUP BY ALL
"""


def bronze_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each raw column: null, empty and distinct counts, value range and maximum length."""
    return profile.column_profile(_load_raw_tables(spark, folder))


COLUMN_PROFILE_SQL = f"""
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(*) FILTER (value = '') AS empty_count, count(DISTINCT value) AS distinct_count,
       min(value) AS min_value, max(value) AS max_value, max(length(value))::INTEGER AS max_length
FROM ({UNPIVOTED_RAW_SQL}) GROUP BY ALL
"""


def event_log_schema(spark: SparkSession, folder: str) -> DataFrame:
    """List the fields and JSON types in the incoming event logs to detect schema drift before ingestion."""
    return profile.profile_json_fields(
        Snapshot(spark, folder).archive(EVENT_LOGS), EVENT_FIELDS
    )


EVENT_LOG_FIELDS_SQL = f"""
SELECT field_name,
       CASE json_type(object, '/' || replace(replace(field_name, '~', '~0'), '/', '~1'))
            WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
            WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       count(*) AS line_count, count(DISTINCT file_name) AS file_count, min(file_name) AS first_file,
       field_name IN ('event_type', 'user_id', 'episode_id', 'timestamp', 'duration') AS is_declared
FROM (SELECT *, unnest(list_distinct(json_keys(object))) AS field_name FROM ({LOG_OBJECTS_SQL})) GROUP BY ALL
"""
