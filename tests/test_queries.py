"""Check that each query returns the same columns, types and rows as its reference SQL in DuckDB."""

from __future__ import annotations

import pytest

from earshot.queries import (
    bronze,
    content,
    gold,
    listeners,
    loads,
    quality,
    silver,
    streams,
)
from tests.support import assert_matches_sql

ANALYSIS_QUERIES = {
    silver.conform_users: silver.USERS_SQL,
    silver.conform_episodes: silver.EPISODES_SQL,
    silver.parse_event_time: silver.TIMESTAMPED_EVENTS_SQL,
    silver.valid_events: silver.VALID_EVENTS_SQL,
    silver.quarantine_events_drop_unknown: silver.PROVEN_INVALID_SQL,
    silver.typed_events: silver.TYPED_EVENTS_SQL,
    silver.dedup_events: silver.CLEAN_EVENTS_SQL,
    silver.enrich_users: silver.EVENTS_WITH_USERS_SQL,
    silver.enrich_episodes: silver.EVENTS_WITH_EPISODES_SQL,
    silver.layer_row_counts: silver.LAYER_ROW_COUNTS_SQL,
    gold.exact_user_engagement: gold.EXACT_USER_ENGAGEMENT_SQL,
    gold.event_listen_through: gold.EVENT_LISTEN_THROUGH_SQL,
    gold.heavy_listening_days: gold.HEAVY_LISTENING_DAYS_SQL,
    gold.super_listeners: gold.SUPER_LISTENERS_SQL,
    quality.quality_by_file: quality.QUALITY_BY_FILE_SQL,
    quality.quarantine_reasons: quality.QUARANTINE_REASONS_SQL,
    quality.load_volume_anomalies: quality.LOAD_VOLUMES_SQL,
    quality.layer_reconciliation: quality.LAYER_RECONCILIATION_SQL,
    quality.duplicate_event_audit: quality.DUPLICATE_EVENTS_SQL,
    quality.arrival_lateness: quality.ARRIVAL_LATENESS_SQL,
    quality.implausible_events: quality.IMPLAUSIBLE_EVENTS_SQL,
    quality.orphan_references: quality.ORPHAN_IDS_SQL,
    quality.orphan_id_matches: quality.MISSPELT_IDS_SQL,
    quality.dimension_conflicts: quality.DIMENSION_CONFLICTS_SQL,
    quality.untypable_values: quality.UNTYPABLE_VALUES_SQL,
    quality.bronze_column_profile: quality.COLUMN_PROFILE_SQL,
    quality.event_log_schema: quality.EVENT_LOG_FIELDS_SQL,
    content.top_episodes_by_country: content.TOP_EPISODES_BY_COUNTRY_SQL,
    content.daily_episode_chart: content.DAILY_EPISODE_CHART_SQL,
    content.trending_episodes: content.TRENDING_EPISODES_SQL,
    content.episode_listen_through: content.EPISODE_LISTEN_THROUGH_SQL,
    content.episode_dropoff_curve: content.EPISODE_DROPOFF_SQL,
    content.play_to_complete_funnel: content.PLAY_TO_COMPLETE_FUNNEL_SQL,
    content.podcast_monthly_rollup: content.PODCAST_MONTHLY_ROLLUP_SQL,
    content.release_decay_curve: content.RELEASE_DECAY_SQL,
    content.podcast_loyalty: content.PODCAST_LOYALTY_SQL,
    content.approx_hot_episodes: content.HOT_EPISODES_SQL,
    content.next_episode_flows: content.NEXT_EPISODE_FLOWS_SQL,
    content.podcast_audience_overlap: content.AUDIENCE_OVERLAP_SQL,
    content.podcast_communities: content.PODCAST_COMMUNITIES_SQL,
    listeners.active_listeners: listeners.ACTIVE_LISTENERS_SQL,
    listeners.signup_cohort_retention: listeners.COHORT_RETENTION_SQL,
    listeners.weekly_listener_lifecycle: listeners.LISTENER_LIFECYCLE_SQL,
    listeners.listening_streaks: listeners.LISTENING_STREAKS_SQL,
    listeners.listening_sessions: listeners.LISTENING_SESSIONS_SQL,
    listeners.peak_concurrent_plays: listeners.PEAK_CONCURRENT_PLAYS_SQL,
    listeners.play_burst_users: listeners.PLAY_BURST_USERS_SQL,
    listeners.user_country_history: listeners.USER_COUNTRY_HISTORY_SQL,
    listeners.country_ltr_as_of: listeners.COUNTRY_LISTEN_THROUGH_AS_OF_SQL,
}

JOB_QUERIES = {
    bronze.land_users_csv: bronze.LANDED_USERS_SQL,
    bronze.land_episodes_csv: bronze.LANDED_EPISODES_SQL,
    bronze.land_events_json: bronze.LANDED_EVENTS_SQL,
    silver.quarantine_events: silver.QUARANTINE_SQL,
    silver.silver_events_build: silver.WIDE_EVENTS_SQL,
    silver.trailing_days_events: silver.TRAILING_DAYS_SQL,
    gold.gold_episode_daily: gold.EPISODE_DAILY_SQL,
    gold.gold_country_ltr: gold.COUNTRY_LISTEN_THROUGH_SQL,
    gold.top_episodes: gold.TOP_EPISODES_SQL,
    gold.country_ranking: gold.COUNTRY_RANKING_SQL,
    loads.full_refresh: loads.FULL_REFRESH_REPORT_SQL,
    loads.refresh_replaces_table: loads.DELIVERY_TOTALS_SQL,
    loads.users_upsert: loads.UPSERTED_USERS_SQL,
    loads.episodes_upsert: loads.UPSERTED_EPISODES_SQL,
    loads.incremental_load: loads.INCREMENTAL_LOAD_REPORT_SQL,
    loads.silver_merge_delivery: loads.MERGED_EVENTS_SQL,
    loads.episode_daily_merge: loads.MERGED_EPISODE_DAILY_SQL,
    loads.country_ltr_merge: loads.MERGED_COUNTRY_LISTEN_THROUGH_SQL,
    loads.silver_reenrich: loads.RESTATED_EVENTS_SQL,
    loads.quarantine_reprocess: loads.RESCUED_EVENTS_SQL,
    loads.erase_users: loads.ERASURE_METRICS_SQL,
    streams.stream_full_pipeline: streams.STREAMED_REPORT_SQL,
    streams.stream_land_events: bronze.LANDED_EVENTS_SQL,
    streams.stream_silver_events: silver.WIDE_EVENTS_SQL,
    streams.stream_episode_daily: gold.EPISODE_DAILY_SQL,
    streams.stream_country_ltr: gold.COUNTRY_LISTEN_THROUGH_SQL,
    streams.stream_top_episodes: gold.TOP_EPISODES_SQL,
    streams.stream_heavy_listening_alerts: streams.HEAVY_LISTENING_ALERTS_SQL,
    streams.stream_listening_sessions: listeners.LISTENING_SESSIONS_SQL,
    streams.stream_play_complete_match: streams.PLAY_COMPLETE_MATCHES_SQL,
    streams.stream_quality_windows: streams.QUALITY_BY_LOAD_DATE_SQL,
}

SQL_BY_QUERY = ANALYSIS_QUERIES | JOB_QUERIES


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_matches_sql_on_edge_case_rows(spark, sample, query):
    assert_matches_sql(query(spark, sample), SQL_BY_QUERY[query], sample)


@pytest.mark.parametrize(
    "query",
    [
        bronze.land_episodes_csv,
        silver.silver_events_build,
        gold.country_ranking,
        gold.super_listeners,
        listeners.play_burst_users,
        content.podcast_communities,
    ],
)
def test_matches_sql_on_generated_data(spark, data, query):
    assert_matches_sql(
        query(spark, str(data / "sf0.001")), SQL_BY_QUERY[query], data / "sf0.001"
    )


@pytest.mark.parametrize(
    "query",
    [
        silver.layer_row_counts,
        gold.top_episodes,
        gold.super_listeners,
        content.podcast_monthly_rollup,
        content.podcast_communities,
        loads.full_refresh,
        loads.country_ltr_merge,
        loads.erase_users,
        streams.stream_full_pipeline,
        streams.stream_top_episodes,
    ],
)
def test_matches_sql_on_empty_tables(spark, empty, query):
    assert_matches_sql(query(spark, empty), SQL_BY_QUERY[query], empty)


def test_typed_table_is_ingested_as_strings(spark, data):
    folder = data / "sf0.001"
    assert_matches_sql(
        bronze.land_typed_table(spark, str(folder)), bronze.ORDERS_AS_TEXT_SQL, folder
    )
