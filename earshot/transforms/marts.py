"""Build the three gold marts. Each reads only the columns it needs from the wide events table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    try_divide,
)

from earshot.schemas import GOLD_EPISODE_DAILY, GOLD_USER_ENGAGEMENT
from earshot.transforms.dimensions import Dimensions, enrich
from earshot.transforms.events import is_complete, is_listen, is_play


def episode_daily(events: DataFrame, episodes: DataFrame | None = None) -> DataFrame:
    """Count plays and completions per episode and day. The average duration covers all event types.

    For unenriched events, pass the conformed ``episodes`` dimension to join it after aggregation.
    """
    attribute_columns = ["episode_title"] if episodes is None else []
    daily_df = events.groupBy("episode_id", *attribute_columns, "event_date").agg(
        count_if(is_play()).alias("play_count"),
        count_if(is_complete()).alias("complete_count"),
        avg("duration").alias("avg_duration_seconds"),
    )
    return enrich(daily_df, Dimensions(episodes=episodes)).select(
        GOLD_EPISODE_DAILY.columns
    )


def user_engagement(
    events: DataFrame, exact: bool = False, users: DataFrame | None = None
) -> DataFrame:
    """Count listens per user, with the average duration and distinct episode count over all event types.

    The episode count is approximate (5% standard error) unless ``exact`` is set, which costs a second shuffle.
    For unenriched events, pass the conformed ``users`` dimension to join it after aggregation.
    """
    attribute_columns = ["country"] if users is None else []
    episode_count = (
        count_distinct("episode_id")
        if exact
        else approx_count_distinct("episode_id", rsd=0.05)
    )
    totals_df = events.groupBy("user_id", *attribute_columns).agg(
        count_if(is_listen()).alias("listen_events"),
        avg("duration").alias("avg_session_duration_seconds"),
        episode_count.alias("distinct_episodes"),
    )
    return enrich(totals_df, Dimensions(users=users)).select(
        GOLD_USER_ENGAGEMENT.columns
    )


def filter_measurable_completions(events: DataFrame) -> DataFrame:
    """Return completion events with a non-null duration and a positive episode duration."""
    return events.filter(
        is_complete()
        & col("duration").isNotNull()
        & (col("episode_duration_seconds") > 0)
    )


def compute_listen_through_rates(events: DataFrame) -> DataFrame:
    """Return measurable completions with ``listen_through_rate``: duration / episode duration, not capped at 1."""
    rate = try_divide("duration", "episode_duration_seconds")
    return filter_measurable_completions(events).withColumn("listen_through_rate", rate)


def country_listen_through(events: DataFrame) -> DataFrame:
    """Average the listen-through rates by country (not a ratio of sums). Unknown countries are grouped under null."""
    return (
        compute_listen_through_rates(events)
        .groupBy("country")
        .agg(
            avg("listen_through_rate").alias("avg_listen_through_rate"),
            count("*").alias("completions"),
        )
    )
