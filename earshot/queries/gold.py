"""Gold marts built from a snapshot, and the business reports derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.plans import answers
from earshot.plans.journal import DerivedTable
from earshot.plans.refresh import build_gold
from earshot.plans.upkeep import (
    CountryListenThroughMart,
    EpisodeDailyMart,
    UserEngagementMart,
)
from earshot.queries.inputs import (
    load_events_with_duplicates,
    load_episodes,
    load_events,
    store_events,
    load_users,
)
from earshot.queries.silver import WITH_EVENTS_SQL
from earshot.schemas import GOLD_COUNTRY_LTR, GOLD_EPISODE_DAILY
from earshot.sources.warehouse import Warehouse
from earshot.transforms import marts, reports

# Each query defines a mart or report and expects a relation named `events`.
EPISODE_DAILY_FROM_EVENTS_SQL = """
SELECT episode_id, episode_title, event_date, count(*) FILTER (event_type = 'play') AS play_count,
       count(*) FILTER (event_type = 'complete') AS complete_count, avg(duration) AS avg_duration_seconds
FROM events GROUP BY ALL
"""

USER_ENGAGEMENT_FROM_EVENTS_SQL = """
SELECT user_id, country, count(*) FILTER (event_type IN ('play', 'complete')) AS listen_events,
       avg(duration) AS avg_session_duration_seconds, count(DISTINCT episode_id) AS distinct_episodes
FROM events GROUP BY ALL
"""

COUNTRY_LISTEN_THROUGH_FROM_EVENTS_SQL = """
SELECT country, avg(duration / episode_duration_seconds) AS avg_listen_through_rate, count(*) AS completions
FROM events WHERE event_type = 'complete' AND duration IS NOT NULL AND episode_duration_seconds > 0 GROUP BY ALL
"""

TOP_EPISODES_FROM_EVENTS_SQL = """
SELECT episode_id, episode_title, count(*) FILTER (event_type = 'complete') AS total_completions,
       count(*) FILTER (event_type = 'play') AS total_plays,
       row_number() OVER (ORDER BY total_completions DESC, episode_id)::INTEGER AS rank_no
FROM events WHERE event_date >= (SELECT max(event_date) - 7 FROM events)
GROUP BY episode_id, episode_title QUALIFY rank_no <= 10
"""

COUNTRY_RANKING_FROM_EVENTS_SQL = f"""
SELECT country, round((100 * avg_listen_through_rate)::DECIMAL(30, 12), 2)::DOUBLE AS avg_ltr_percentage,
       completions AS total_completed_episodes,
       row_number() OVER (ORDER BY avg_ltr_percentage DESC, country)::INTEGER AS rank_no
FROM ({COUNTRY_LISTEN_THROUGH_FROM_EVENTS_SQL})
"""

HEAVY_LISTENING_DAYS_FROM_EVENTS_SQL = """
SELECT user_id, event_date, count(*) AS distinct_episodes_listened
FROM (SELECT DISTINCT user_id, event_date, episode_id FROM events WHERE event_type IN ('play', 'complete'))
GROUP BY ALL HAVING count(*) >= 3
"""


def _build_mart_from_silver(
    spark: SparkSession, folder: str, mart_cls: type[DerivedTable]
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    store_events(warehouse, folder, mart_cls.reads)
    build_gold(warehouse, [mart_cls.spec])
    return warehouse.read(mart_cls.spec)


def gold_episode_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Write the silver events, then build the mart of daily plays, completions and mean duration per episode."""
    return _build_mart_from_silver(spark, folder, EpisodeDailyMart)


EPISODE_DAILY_SQL = WITH_EVENTS_SQL + EPISODE_DAILY_FROM_EVENTS_SQL


def gold_user_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Write the silver events, then build the mart of listens, mean duration and approximate episode count per user."""
    return _build_mart_from_silver(spark, folder, UserEngagementMart)


def exact_user_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the engagement mart with an exact distinct episode count per user."""
    return marts.user_engagement(
        load_events(spark, folder), exact=True, users=load_users(spark, folder)
    )


EXACT_USER_ENGAGEMENT_SQL = WITH_EVENTS_SQL + USER_ENGAGEMENT_FROM_EVENTS_SQL


def gold_country_ltr(spark: SparkSession, folder: str) -> DataFrame:
    """Write the silver events, then build the mart of mean listen-through rate and completions per country."""
    return _build_mart_from_silver(spark, folder, CountryListenThroughMart)


COUNTRY_LISTEN_THROUGH_SQL = WITH_EVENTS_SQL + COUNTRY_LISTEN_THROUGH_FROM_EVENTS_SQL


def event_listen_through(spark: SparkSession, folder: str) -> DataFrame:
    """Return the listen-through rate of each completion event for which it can be computed."""
    return marts.compute_listen_through_rates(
        load_events(spark, folder, users=True, episodes=True)
    ).select(
        "user_id",
        "episode_id",
        "event_ts",
        "country",
        "duration",
        "episode_duration_seconds",
        "listen_through_rate",
    )


EVENT_LISTEN_THROUGH_SQL = f"""{WITH_EVENTS_SQL}
SELECT user_id, episode_id, event_ts, country, duration, episode_duration_seconds, listen_through_rate FROM rates
"""


def top_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Write the daily episode mart and query it for the ten most completed episodes of the past week."""
    warehouse = Warehouse.scratch(spark)
    daily_metrics = marts.episode_daily(
        load_events(spark, folder), load_episodes(spark, folder)
    )
    warehouse.table(GOLD_EPISODE_DAILY).replace(daily_metrics)
    return answers.top_episodes(warehouse)


TOP_EPISODES_SQL = WITH_EVENTS_SQL + TOP_EPISODES_FROM_EVENTS_SQL


def country_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Write the country mart and query it to rank all countries by listen-through rate."""
    warehouse = Warehouse.scratch(spark)
    events = load_events(spark, folder, users=True, episodes=True)
    warehouse.table(GOLD_COUNTRY_LTR).replace(marts.country_listen_through(events))
    return answers.country_ranking(warehouse)


COUNTRY_RANKING_SQL = WITH_EVENTS_SQL + COUNTRY_RANKING_FROM_EVENTS_SQL


def heavy_listening_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the (user, date) pairs with listens to at least three distinct episodes."""
    return reports.heavy_listening_days(load_events_with_duplicates(spark, folder))


HEAVY_LISTENING_DAYS_SQL = WITH_EVENTS_SQL + HEAVY_LISTENING_DAYS_FROM_EVENTS_SQL


def super_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Count the users who listened to at least three distinct episodes in a single day."""
    return reports.super_listeners(load_events_with_duplicates(spark, folder))


SUPER_LISTENERS_SQL = f"SELECT count(DISTINCT user_id) AS super_users_count FROM ({HEAVY_LISTENING_DAYS_SQL})"
