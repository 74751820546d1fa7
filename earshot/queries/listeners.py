"""Listener analytics for a snapshot: activity, sessions, traffic and countries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.analytics import audience, countries, sessions, traffic
from earshot.queries.inputs import load_events_with_duplicates, load_events, load_users
from earshot.queries.silver import USERS_SQL, WITH_EVENTS_SQL
from earshot.sources.snapshot import Snapshot


def active_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact rolling 1-, 7- and 28-day active listener counts for each date."""
    return audience.active_listeners(load_events_with_duplicates(spark, folder))


ACTIVE_LISTENERS_SQL = f"""{WITH_EVENTS_SQL}
SELECT day AS event_date, count(DISTINCT user_id) FILTER (listens.event_date = day) AS listeners_1d,
       count(DISTINCT user_id) FILTER (listens.event_date > day - 7) AS listeners_7d,
       count(DISTINCT user_id) AS listeners_28d, listeners_1d / listeners_28d AS stickiness
FROM (SELECT DISTINCT event_date AS day FROM listens) JOIN listens ON listens.event_date BETWEEN day - 27 AND day
GROUP BY day
"""


def signup_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly listener retention for each signup-week cohort."""
    return audience.signup_cohort_retention(
        load_events_with_duplicates(spark, folder), load_users(spark, folder)
    )


COHORT_RETENTION_SQL = f"""{WITH_EVENTS_SQL},
members AS (
    SELECT user_id, date_trunc('week', signup_date)::DATE AS cohort_week,
           count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM ({USERS_SQL}) WHERE user_id IS NOT NULL)
SELECT cohort_week, ((date_trunc('week', event_date)::DATE - cohort_week) // 7)::INTEGER AS week_no, cohort_size,
       count(DISTINCT user_id) AS listeners, listeners / cohort_size AS retention
FROM listens JOIN members USING (user_id) WHERE event_date >= signup_date GROUP BY 1, 2, 3
"""


def weekly_listener_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Break down weekly audience growth into new, retained, returning and lapsed listeners."""
    return audience.weekly_listener_lifecycle(
        load_events_with_duplicates(spark, folder)
    )


LISTENER_LIFECYCLE_SQL = f"""{WITH_EVENTS_SQL},
active AS (
    SELECT user_id, date_trunc('week', event_date)::DATE AS week_start,
           week_start = min(week_start) OVER (PARTITION BY user_id) AS is_first
    FROM listens GROUP BY 1, 2),
week_before AS (SELECT user_id, week_start + 7 AS week_start, true AS was_active FROM active)
SELECT week_start, count(*) FILTER (is_first) AS new_listeners,
       count(*) FILTER (NOT is_first AND was_active) AS retained_listeners,
       count(*) FILTER (NOT is_first AND was_active IS NULL) AS returning_listeners,
       count(*) FILTER (is_first IS NULL) AS lapsed_listeners
FROM active FULL JOIN week_before USING (user_id, week_start)
WHERE week_start <= (SELECT max(week_start) FROM active) GROUP BY ALL
"""


def listening_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each listener's longest and current streak of consecutive listening days."""
    return audience.listening_streaks(load_events_with_duplicates(spark, folder))


LISTENING_STREAKS_SQL = f"""{WITH_EVENTS_SQL},
streaks AS (
    SELECT user_id, min(event_date) AS first_day, max(event_date) AS last_day,
           count(DISTINCT event_date)::INTEGER AS days
    FROM (SELECT *, event_date - dense_rank() OVER (PARTITION BY user_id ORDER BY event_date)::INTEGER AS streak
          FROM listens)
    GROUP BY user_id, streak)
SELECT user_id, sum(days)::INTEGER AS active_days, max(days) AS longest_days,
       first(first_day ORDER BY days DESC, first_day) AS longest_start,
       max(if(last_day = (SELECT max(event_date) FROM listens), days, 0)) AS current_days
FROM streaks GROUP BY user_id
"""


def listening_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each user's events, starting a new session after more than 30 minutes of inactivity."""
    return sessions.listening_sessions(load_events(spark, folder))


LISTENING_SESSIONS_SQL = f"""{WITH_EVENTS_SQL},
paused AS (
    SELECT *, epoch(event_ts - lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts)) AS pause FROM events),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY event_ts) AS session FROM paused)
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end,
       epoch(session_end - session_start)::BIGINT AS length_seconds, count(*) AS event_count,
       count(*) FILTER (event_type = 'complete') AS completions
FROM numbered GROUP BY user_id, session
"""


def peak_concurrent_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the peak number of concurrent plays per day, for capacity planning."""
    return traffic.peak_concurrent_plays(load_events(spark, folder))


PEAK_CONCURRENT_PLAYS_SQL = f"""{WITH_EVENTS_SQL},
steps AS (
    SELECT event_ts AS moment, 1 AS step FROM plays WHERE duration > 0
    UNION ALL SELECT event_ts + to_seconds(duration), -1 FROM plays WHERE duration > 0)
SELECT moment::DATE AS event_date, count(*) AS plays_started, max(running)::BIGINT AS peak_plays,
       first(moment ORDER BY running DESC, moment) AS peak_ts
FROM (SELECT *, sum(step) OVER (ORDER BY moment) AS running FROM steps) WHERE step = 1 GROUP BY ALL
"""


def play_burst_users(spark: SparkSession, folder: str) -> DataFrame:
    """Find users who start ten or more plays within an hour and may be inflating the rankings."""
    return traffic.play_burst_users(load_events(spark, folder))


PLAY_BURST_USERS_SQL = f"""{WITH_EVENTS_SQL}
SELECT user_id, max(held) AS peak_plays, first(event_ts ORDER BY held DESC, event_ts) AS peak_start,
       count(*) AS total_plays
FROM (SELECT *, count(*) OVER (PARTITION BY user_id ORDER BY event_ts
                               RANGE BETWEEN CURRENT ROW AND INTERVAL 3599 SECONDS FOLLOWING) AS held FROM plays)
GROUP BY user_id HAVING peak_plays >= 10
"""


def user_country_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build an SCD Type 2 history of each user's country from successive user loads."""
    return countries.user_country_history(Snapshot(spark, folder).raw_users)


USER_COUNTRY_HISTORY_SQL = """
SELECT user_id, (row_number() OVER versions)::INTEGER AS version_no, country, valid_from,
       lead(valid_from) OVER versions AS valid_to
FROM (FROM (SELECT user_id, _ingest_ts AS valid_from, min(country) AS country
            FROM raw_users WHERE user_id IS NOT NULL GROUP BY ALL)
      QUALIFY [country] IS DISTINCT FROM lag([country]) OVER (PARTITION BY user_id ORDER BY valid_from))
WINDOW versions AS (PARTITION BY user_id ORDER BY valid_from)
"""


def country_ltr_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Compute listen-through rate by country, using the user's country as of each completion."""
    events = load_events(spark, folder, episodes=True)
    return countries.country_listen_through_as_of(
        events, user_country_history(spark, folder)
    )


COUNTRY_LISTEN_THROUGH_AS_OF_SQL = f"""{WITH_EVENTS_SQL}
SELECT history.country, avg(listen_through_rate) AS avg_listen_through_rate, count(*) AS completions
FROM rates LEFT JOIN ({USER_COUNTRY_HISTORY_SQL}) history
    ON history.user_id = rates.user_id AND (version_no = 1 OR epoch_us(valid_from) <= epoch_us(event_ts))
    AND (valid_to IS NULL OR epoch_us(event_ts) < epoch_us(valid_to))
GROUP BY ALL
"""


def approx_ltr_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the approximate 10th, 50th and 90th percentiles of listen-through rate per country."""
    return countries.listen_through_quantiles(
        load_events(spark, folder, users=True, episodes=True)
    )
