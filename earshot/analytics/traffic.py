"""Load and abuse metrics: concurrent plays, per-user bursts and hot keys in raw traffic."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_from_unix_date,
    floor,
    inline,
    lit,
    min_by,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from earshot.functions.times import DAY, HOUR
from earshot.operators.sequences import explode_time_buckets
from earshot.transforms.events import is_play


def peak_concurrent_plays(events: DataFrame) -> DataFrame:
    """Compute each day's peak concurrent plays and the earliest play start that reaches the peak.

    A play covers [start, start + duration). A sweep line nets starts and ends per second and keeps a running total
    within each day, so carrying over plays that cross midnight needs only one row per day.
    """
    start = unix_seconds("event_ts")
    endpoints = array(
        struct(start.alias("second"), lit(1).alias("step")),
        struct((start + col("duration")).alias("second"), lit(-1).alias("step")),
    )
    per_second = (
        events.filter(is_play() & (col("duration") > 0))
        .select(inline(endpoints))
        .groupBy("second")
        .agg(F.sum("step").alias("net"), count_if(col("step") > 0).alias("started"))
        .withColumn("day", floor(col("second") / DAY))
        .withColumn(
            "level", F.sum("net").over(Window.partitionBy("day").orderBy("second"))
        )
    )
    peak_sort_key = struct((-col("level")).alias("depth"), "second")
    daily_stats = per_second.groupBy("day").agg(
        F.sum("net").alias("net"),
        F.sum("started").alias("plays_started"),
        F.min(when(col("started") > 0, peak_sort_key)).alias("peak"),
    )
    carryover_plays = F.sum("net").over(Window.orderBy("day")) - col("net")
    return daily_stats.select(
        date_from_unix_date(col("day").cast("int")).alias("event_date"),
        "plays_started",
        (carryover_plays - col("peak.depth")).alias("peak_plays"),
        timestamp_seconds("peak.second").alias("peak_ts"),
    ).filter(col("plays_started") > 0)


def play_burst_users(
    events: DataFrame, min_plays: int = 10, window_seconds: int = HOUR
) -> DataFrame:
    """Return users with at least ``min_plays`` plays in a sliding window of ``window_seconds``, and their peak window.

    Plays are counted per second and partitioned by user and day, with the start of the next day replicated into each
    partition. A window's count is the difference of two running totals, so its cost does not grow with its row count.
    """
    second = col("second")
    per_second = (
        events.filter(is_play())
        .groupBy("user_id", unix_seconds("event_ts").alias("second"))
        .agg(count("*").alias("plays"))
        .withColumn(
            "day", explode_time_buckets(second - window_seconds + 1, second, DAY)
        )
    )
    user_day_window = Window.partitionBy("user_id", "day").orderBy(second)
    sum_to_end = F.sum("plays").over(
        user_day_window.rangeBetween(Window.unboundedPreceding, window_seconds - 1)
    )
    sum_before_start = F.sum("plays").over(user_day_window) - col("plays")
    counts = per_second.withColumn("held", sum_to_end - sum_before_start).filter(
        col("day") == floor(second / DAY)
    )
    return (
        counts.groupBy("user_id")
        .agg(
            F.max("held").alias("peak_plays"),
            timestamp_seconds(min_by(second, struct(-col("held"), second))).alias(
                "peak_start"
            ),
            F.sum("plays").alias("total_plays"),
        )
        .filter(col("peak_plays") >= min_plays)
    )


def hot_episodes(
    raw_events: DataFrame, min_share: Fraction = Fraction(1, 5_000)
) -> DataFrame:
    """Return the episode ids that account for at least ``min_share`` of raw rows with a non-null episode id.

    Invalid and duplicate rows are included. Map-side aggregation shuffles only one row per task and id, which is
    cheap enough for ``rows_estimate`` to be an exact count.
    """
    events_with_id = raw_events.filter(col("episode_id").isNotNull())
    counts = events_with_id.groupBy("episode_id").agg(count("*").alias("rows_estimate"))
    return counts.withColumn(
        "total_rows", events_with_id.agg(count("*")).scalar()
    ).filter(
        col("rows_estimate") * min_share.denominator
        >= col("total_rows") * min_share.numerator
    )
