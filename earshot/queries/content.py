"""Analyses of a snapshot's episodes and podcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.analytics import affinity, charts, episodes, podcasts, traffic
from earshot.queries.inputs import (
    load_events_with_duplicates,
    load_dimensions,
    load_episodes,
    load_events,
)
from earshot.queries.silver import WITH_EVENTS_SQL
from earshot.schemas import GOLD_PODCAST_DAILY_REACH
from earshot.sources.snapshot import Snapshot
from earshot.sources.warehouse import Warehouse
from earshot.transforms.dimensions import enrich
from earshot.transforms.events import drop_duplicate_events
from earshot.transforms.reports import filter_trailing_days


def top_episodes_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return each country's top ten episodes by completions over the past week."""
    # Duplicates share an event date, so filter before deduplicating to shuffle only the recent rows.
    recent_df = drop_duplicate_events(
        filter_trailing_days(load_events_with_duplicates(spark, folder))
    )
    enriched_df = enrich(recent_df, load_dimensions(spark, folder, users=True))
    return charts.top_episodes_by_country(enriched_df, load_episodes(spark, folder))


TOP_EPISODES_BY_COUNTRY_SQL = f"""{WITH_EVENTS_SQL}
SELECT country, episode_id, episode_title, count(*) FILTER (event_type = 'complete') AS total_completions,
       count(*) FILTER (event_type = 'play') AS total_plays,
       row_number() OVER (PARTITION BY country ORDER BY total_completions DESC, episode_id)::INTEGER AS rank_no
FROM events WHERE event_date >= (SELECT max(event_date) - 7 FROM events)
GROUP BY country, episode_id, episode_title QUALIFY rank_no <= 10
"""


def daily_episode_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten episodes as of each date, with each episode's rank on the previous day."""
    return charts.daily_episode_chart(load_events(spark, folder))


DAILY_EPISODE_CHART_SQL = f"""{WITH_EVENTS_SQL},
charts AS (
    SELECT chart_date, episode_id, count(*) FILTER (event_type = 'complete') AS total_completions,
           count(*) FILTER (event_type = 'play') AS total_plays,
           row_number() OVER (PARTITION BY chart_date ORDER BY total_completions DESC, episode_id)::INTEGER AS rank_no
    FROM (SELECT DISTINCT event_date AS chart_date FROM events)
    JOIN events ON event_date BETWEEN chart_date - 7 AND chart_date
    GROUP BY chart_date, episode_id QUALIFY rank_no <= 10)
SELECT today.*, yesterday.rank_no AS previous_rank_no
FROM charts today
LEFT JOIN charts yesterday ON yesterday.episode_id = today.episode_id AND yesterday.chart_date = today.chart_date - 1
"""


def trending_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten episodes by listener growth in the last seven days versus the previous seven."""
    return charts.trending_episodes(load_events_with_duplicates(spark, folder))


TRENDING_EPISODES_SQL = f"""{WITH_EVENTS_SQL}
SELECT episode_id, count(DISTINCT user_id) FILTER (age < 7) AS listeners,
       count(DISTINCT user_id) FILTER (age BETWEEN 7 AND 13) AS previous_listeners,
       listeners - previous_listeners AS gain, row_number() OVER (ORDER BY gain DESC, episode_id)::INTEGER AS rank_no
FROM (SELECT *, (SELECT max(event_date) FROM listens) - event_date AS age FROM listens)
GROUP BY episode_id HAVING gain > 0 QUALIFY rank_no <= 10
"""


def episode_listen_through(spark: SparkSession, folder: str) -> DataFrame:
    """Return each episode's listen-through rate, with a capped mean and a median that are robust to outliers."""
    return episodes.episode_listen_through(load_events(spark, folder, episodes=True))


EPISODE_LISTEN_THROUGH_SQL = f"""{WITH_EVENTS_SQL}
SELECT episode_id, podcast_id, count(*) AS completions, avg(listen_through_rate) AS avg_listen_through_rate,
       avg(least(greatest(listen_through_rate, 0), 1)) AS avg_capped_rate, median(listen_through_rate) AS median_rate
FROM rates GROUP BY ALL
"""


def episode_dropoff_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of each episode's listeners who reach each 10% mark of its duration."""
    return episodes.episode_dropoff_curve(
        load_events_with_duplicates(spark, folder, episodes=True)
    )


EPISODE_DROPOFF_SQL = f"""{WITH_EVENTS_SQL}
SELECT episode_id, tenth::INTEGER AS tenth, count(*) AS listeners,
       count(*) FILTER (reach * 10 >= tenth * episode_duration_seconds) AS listeners_reached,
       listeners_reached / listeners AS reached_share
FROM (SELECT episode_id, episode_duration_seconds, max(duration)::BIGINT AS reach, unnest(range(1, 11)) AS tenth
      FROM listens WHERE duration IS NOT NULL AND episode_duration_seconds > 0
      GROUP BY episode_id, episode_duration_seconds, user_id)
GROUP BY episode_id, tenth
"""


def play_to_complete_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the users who start each episode and complete it within a day, with their average time to complete."""
    return episodes.play_to_complete_funnel(load_events_with_duplicates(spark, folder))


FIRST_STARTS_SQL = """
SELECT starts.*, min(epoch(event_ts - start_ts)) AS seconds_to_finish
FROM (SELECT user_id, episode_id, min(event_ts) AS start_ts FROM plays GROUP BY ALL) starts
LEFT JOIN events ON events.user_id = starts.user_id AND events.episode_id = starts.episode_id
                AND event_type = 'complete' AND event_ts BETWEEN start_ts AND start_ts + INTERVAL 24 HOURS
GROUP BY ALL
"""

PLAY_TO_COMPLETE_FUNNEL_SQL = f"""{WITH_EVENTS_SQL}
SELECT episode_id, count(*) AS starters, count(seconds_to_finish) AS finishers, finishers / starters AS finish_share,
       avg(seconds_to_finish) AS avg_seconds_to_finish
FROM ({FIRST_STARTS_SQL}) GROUP BY episode_id
"""


def podcast_monthly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Count plays, completions and exact distinct listeners per podcast and month, with subtotals and a grand total."""
    return podcasts.podcast_monthly_rollup(load_events(spark, folder, episodes=True))


PODCAST_MONTHLY_ROLLUP_SQL = f"""{WITH_EVENTS_SQL}
SELECT ['podcast_month', 'podcast', 'total'][1 + grouping(podcast_id) + grouping(month_start)] AS grain,
       podcast_id, month_start, count(*) FILTER (event_type = 'play') AS play_count,
       count(*) FILTER (event_type = 'complete') AS complete_count,
       count(DISTINCT user_id) AS listeners, count(DISTINCT episode_id) AS episodes
FROM (SELECT *, date_trunc('month', event_date)::DATE AS month_start FROM listens)
GROUP BY ROLLUP (podcast_id, month_start) HAVING count(*) > 0
"""


def release_decay_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of each podcast's plays by weeks since episode release."""
    return podcasts.release_decay_curve(load_events(spark, folder, episodes=True))


RELEASE_DECAY_SQL = f"""{WITH_EVENTS_SQL}
SELECT podcast_id, ((event_date - release_date) // 7)::INTEGER AS age_weeks, count(*) AS play_count,
       count(DISTINCT episode_id) AS episodes,
       sum(play_count) OVER (PARTITION BY podcast_id ORDER BY age_weeks)
       / sum(play_count) OVER (PARTITION BY podcast_id) AS cumulative_share
FROM plays WHERE podcast_id IS NOT NULL AND event_date >= release_date GROUP BY podcast_id, age_weeks
"""


def podcast_loyalty(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each podcast's listeners who return on a later day for another episode."""
    return podcasts.podcast_loyalty(
        load_events_with_duplicates(spark, folder, episodes=True)
    )


PODCAST_LOYALTY_SQL = f"""{WITH_EVENTS_SQL}
SELECT podcast_id, count(*) AS listeners, count(*) FILTER (episodes > on_first_day) AS returning_listeners,
       returning_listeners / listeners AS returning_share, avg(episodes) AS episodes_per_listener
FROM (SELECT podcast_id, count(DISTINCT episode_id) AS episodes,
             count(DISTINCT episode_id) FILTER (event_date = first_day) AS on_first_day
      FROM (SELECT *, min(event_date) OVER (PARTITION BY podcast_id, user_id) AS first_day FROM listens)
      WHERE podcast_id IS NOT NULL GROUP BY podcast_id, user_id)
GROUP BY podcast_id
"""


def approx_podcast_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Write a sketch per podcast and day, then merge them to estimate weekly, monthly and all-time listeners."""
    sketch_table = Warehouse.scratch(spark).table(GOLD_PODCAST_DAILY_REACH)
    sketch_table.replace(
        podcasts.build_daily_reach_sketches(load_events(spark, folder, episodes=True))
    )
    return podcasts.estimate_podcast_reach(sketch_table.read())


EXACT_PODCAST_REACH_SQL = f"""{WITH_EVENTS_SQL}
SELECT podcast_id, grain, date_trunc(nullif(grain, 'all'), event_date)::DATE AS period_start,
       count(*) AS listen_count, count(DISTINCT user_id) AS listeners_estimate
FROM (SELECT *, unnest(['week', 'month', 'all']) AS grain FROM listens WHERE podcast_id IS NOT NULL) GROUP BY ALL
"""


def approx_hot_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find episode ids with at least 0.02% of raw events, before cleaning, to detect popular episodes and data skew."""
    return traffic.hot_episodes(Snapshot(spark, folder).raw_events)


HOT_EPISODES_SQL = """
SELECT episode_id, count(*) AS rows_estimate, (sum(rows_estimate) OVER ())::BIGINT AS total_rows
FROM raw_events WHERE episode_id IS NOT NULL GROUP BY episode_id QUALIFY rows_estimate * 5000 >= total_rows
"""


def next_episode_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Count listener transitions from each episode to the next one played."""
    return affinity.next_episode_flows(load_events_with_duplicates(spark, folder))


NEXT_EPISODE_FLOWS_SQL = f"""{WITH_EVENTS_SQL}
SELECT from_episode_id, to_episode_id, count(*) AS move_count, count(DISTINCT user_id) AS listeners,
       move_count / sum(move_count) OVER (PARTITION BY from_episode_id) AS move_share
FROM (SELECT user_id, lag(episode_id) OVER history AS from_episode_id, episode_id AS to_episode_id,
             epoch(event_ts - lag(event_ts) OVER history) AS pause
      FROM plays WINDOW history AS (PARTITION BY user_id ORDER BY event_ts, episode_id))
WHERE from_episode_id <> to_episode_id AND pause <= 86400 GROUP BY from_episode_id, to_episode_id
"""


def episode_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank episodes by their centrality in the graph of listener transitions between episodes."""
    return affinity.episode_flow_rank(load_events_with_duplicates(spark, folder))


def podcast_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return podcast pairs with high audience overlap, for cross-promotion."""
    return affinity.podcast_audience_overlap(
        load_events_with_duplicates(spark, folder, episodes=True)
    )


_WITH_OVERLAPS_SQL = f"""{WITH_EVENTS_SQL},
audiences AS (
    SELECT *, count(*) OVER (PARTITION BY podcast_id) AS listeners
    FROM (SELECT DISTINCT podcast_id, user_id FROM listens WHERE podcast_id IS NOT NULL)),
pairs AS (
    SELECT a.podcast_id AS podcast_a, b.podcast_id AS podcast_b, a.listeners AS listeners_a, b.listeners AS listeners_b,
           count(*) AS shared_listeners, shared_listeners / (listeners_a + listeners_b - shared_listeners) AS jaccard
    FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.podcast_id < b.podcast_id
    GROUP BY 1, 2, 3, 4 HAVING shared_listeners >= 5 AND 11 * shared_listeners >= listeners_a + listeners_b)
"""

AUDIENCE_OVERLAP_SQL = f"{_WITH_OVERLAPS_SQL} FROM pairs"


def podcast_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Group podcasts into communities: the connected components of the audience overlap graph."""
    return affinity.podcast_communities(
        load_events_with_duplicates(spark, folder, episodes=True)
    )


PODCAST_COMMUNITIES_SQL = f"""{_WITH_OVERLAPS_SQL},
links AS (SELECT podcast_a AS near, podcast_b AS far FROM pairs UNION ALL SELECT podcast_b, podcast_a FROM pairs),
reachable(podcast_id, near) AS (
    SELECT podcast_id, podcast_id FROM audiences UNION SELECT podcast_id, far FROM reachable JOIN links USING (near))
SELECT podcast_id, min(near) AS community_id, count(DISTINCT near) AS community_size FROM reachable GROUP BY ALL
"""
