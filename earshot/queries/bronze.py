"""Ingest a snapshot's source data into the bronze layer and create the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.plans.refresh import land_feeds, land_table
from earshot.schemas import LINEAGE_COLUMNS
from earshot.sources.feeds import EPISODES, EVENT_FIELDS, EVENT_LOGS, USERS, Feed
from earshot.sources.landing import CORRUPT_RECORD
from earshot.sources.snapshot import Snapshot
from earshot.sources.warehouse import Warehouse

LANDED_EVENT_COLUMNS = [*EVENT_FIELDS.values(), CORRUPT_RECORD, "_source_file"]


def _land_and_read_feed(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    land_feeds(Snapshot(spark, folder).deliver([feed]), warehouse, [feed])
    return warehouse.read(feed.table)


def _csv_rows_sql(lines_table: str, *columns: str) -> str:
    select_list = ", ".join(
        f"fields[list_position(header, '{column}')] AS {column}" for column in columns
    )
    return rf"""
SELECT {select_list}, file_name AS _source_file
FROM (
    SELECT file_name, fields, first(fields) OVER in_file AS header
    FROM (
        SELECT file_name, line_no,
               [nullif(if(field[1] = '"', replace(field[2:-2], '\"', '"'), field), '')
                FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1)] AS fields
        FROM {lines_table} WHERE regexp_matches(line_text, '\S'))
    WINDOW in_file AS (PARTITION BY file_name ORDER BY line_no)
    QUALIFY row_number() OVER in_file > 1)
"""


def land_users_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the user CSV exports into ``bronze_users``; return each row's raw values and source file."""
    return (
        _land_and_read_feed(spark, folder, USERS)
        .select(USERS.table.columns)
        .drop("_ingest_ts")
    )


LANDED_USERS_SQL = _csv_rows_sql("user_csv_lines", "user_id", "signup_date", "country")


def land_episodes_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the episode CSV exports into ``bronze_episodes``; return each row's raw values and source file."""
    return (
        _land_and_read_feed(spark, folder, EPISODES)
        .select(EPISODES.table.columns)
        .drop("_ingest_ts")
    )


LANDED_EPISODES_SQL = _csv_rows_sql(
    "episode_csv_lines",
    "episode_id",
    "podcast_id",
    "title",
    "release_date",
    "duration_seconds",
)


def land_events_json(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the event logs into ``bronze_events``; return each line's fields (raw text if corrupt) and source file."""
    return _land_and_read_feed(spark, folder, EVENT_LOGS).select(LANDED_EVENT_COLUMNS)


LOG_OBJECTS_SQL = r"""
SELECT *, if(json_valid(line_text) AND regexp_matches(line_text, '^\s*\{'), line_text, NULL)::JSON AS object
FROM event_log_lines WHERE regexp_matches(line_text, '\S')
"""

LANDED_EVENTS_SQL = f"""
SELECT object ->> 'event_type' AS event_type, object ->> 'user_id' AS user_id, object ->> 'episode_id' AS episode_id,
       object ->> 'timestamp' AS timestamp_text, object ->> 'duration' AS duration,
       if(object IS NULL, line_text, NULL) AS _corrupt_record, file_name AS _source_file
FROM ({LOG_OBJECTS_SQL})
"""


def land_typed_table(
    spark: SparkSession, folder: str, table_name: str = "orders"
) -> DataFrame:
    """Ingest a typed snapshot table into bronze with all columns as strings; return it without lineage columns."""
    source_df = spark.read.parquet(Snapshot(spark, folder).path(table_name))
    return (
        land_table(source_df, Warehouse.scratch(spark), f"bronze_{table_name}")
        .read()
        .drop(*LINEAGE_COLUMNS)
    )


ORDERS_AS_TEXT_SQL = "SELECT COLUMNS(*)::VARCHAR FROM orders"


def declared_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create the three layers and their eight empty tables; return the column metadata from the catalog.

    The snapshot's raw tables must be compatible with the bronze schemas, since later jobs use them in place of bronze.
    """
    Snapshot(spark, folder).check_history()
    warehouse = Warehouse.scratch(spark)
    warehouse.declare(replace=True)
    return warehouse.describe()
