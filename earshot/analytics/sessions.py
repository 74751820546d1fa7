"""Sessionization of user events and matching of completions to plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, unix_seconds, when

from earshot.functions.times import DAY, HOUR, seconds_between, time_bucket
from earshot.operators.sequences import merge_intervals, explode_time_buckets
from earshot.transforms.events import is_complete, is_listen, is_play

SESSION_GAP_SECONDS = 1_800
MATCH_WINDOW_SECONDS = 6 * HOUR


def build_partial_sessions(
    events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Pre-aggregate each user's events into time buckets short enough that no bucket spans two sessions.

    With the default gap, even a bot account produces at most 48 rows per day.
    """
    return (
        events.groupBy(
            "user_id", time_bucket("event_ts", gap_seconds + 1).alias("slot")
        )
        .agg(
            F.min("event_ts").alias("session_start"),
            F.max("event_ts").alias("session_end"),
            count("*").alias("event_count"),
            count_if(is_complete()).alias("completions"),
        )
        .drop("slot")
    )


def merge_partial_sessions(
    partial_sessions: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge partial or complete sessions at most ``gap_seconds`` apart. Input rows must not share any events."""
    sum_cols = ["event_count", "completions"]
    sessions = merge_intervals(
        partial_sessions,
        ["user_id"],
        "session_start",
        "session_end",
        gap_seconds,
        sum_cols,
    )
    length = seconds_between("session_start", "session_end").alias("length_seconds")
    return sessions.select("user_id", "session_start", "session_end", length, *sum_cols)


def listening_sessions(
    events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize each user's events of all types, splitting on inactivity gaps longer than ``gap_seconds``."""
    return merge_partial_sessions(
        build_partial_sessions(events, gap_seconds), gap_seconds
    )


def match_completes_to_plays(
    events: DataFrame, window_seconds: int = MATCH_WINDOW_SECONDS
) -> DataFrame:
    """Match each completion to the user's latest play of that episode in the preceding ``window_seconds``, or null.

    The window is partitioned by user, episode and day, so plays late in a day are replicated to the next day.
    """
    epoch_second = unix_seconds("event_ts")
    match_window_end = when(is_play(), epoch_second + window_seconds).otherwise(
        epoch_second
    )
    as_of_window = (
        Window.partitionBy("user_id", "episode_id", "day")
        .orderBy("event_ts", is_complete())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    completes = (
        events.filter(is_listen())
        .withColumn("day", explode_time_buckets(epoch_second, match_window_end, DAY))
        .withColumn(
            "latest_play", F.max(when(is_play(), col("event_ts"))).over(as_of_window)
        )
        .filter(is_complete())
    )
    play_ts = when(
        seconds_between("latest_play", "event_ts") <= window_seconds, col("latest_play")
    )
    return completes.select(
        "user_id",
        "episode_id",
        col("event_ts").alias("complete_ts"),
        play_ts.alias("play_ts"),
        seconds_between(play_ts, "event_ts").alias("elapsed_seconds"),
    )
