"""Episode engagement: listen-through rates, drop-off curves and the completion funnel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    posexplode,
    try_divide,
    when,
)

from earshot.functions.times import DAY, seconds_between
from earshot.operators.joins import lookup
from earshot.operators.reshape import union_by_name
from earshot.transforms.events import is_complete, is_listen, is_play
from earshot.transforms.marts import compute_listen_through_rates


def episode_listen_through(events: DataFrame) -> DataFrame:
    """Compute each episode's mean listen-through rate, mean of rates clamped to [0, 1], and exact median.

    Durations are whole seconds, so an episode's completions reduce to a small histogram regardless of volume.
    All metrics are computed from that histogram.
    """
    rate = col("listen_through_rate")
    weight = col("count")
    window = Window.partitionBy("episode_id")
    histogram = (
        compute_listen_through_rates(events)
        .groupBy("episode_id", "podcast_id", rate)
        .count()
        .withColumns(
            {
                "up_to": F.sum(weight).over(window.orderBy(rate)),
                "total": F.sum(weight).over(window),
            }
        )
    )

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * weight) / F.sum(weight)

    lower_median = F.min(when(2 * col("up_to") >= col("total"), rate))
    upper_median = F.min(when(2 * col("up_to") > col("total"), rate))
    return histogram.groupBy("episode_id", "podcast_id").agg(
        F.sum(weight).alias("completions"),
        weighted_mean(rate).alias("avg_listen_through_rate"),
        weighted_mean(least(greatest(rate, lit(0.0)), lit(1.0))).alias(
            "avg_capped_rate"
        ),
        ((lower_median + upper_median) / 2).alias("median_rate"),
    )


def episode_dropoff_curve(events: DataFrame) -> DataFrame:
    """Return ten rows per episode with the share of listeners whose longest listen reaches each 10% of its length."""
    length = col("episode_duration_seconds")
    progress = (
        events.filter(is_listen() & col("duration").isNotNull() & (length > 0))
        .groupBy("episode_id", length, "user_id")
        .agg(F.max("duration").cast("bigint").alias("reach"))
    )
    counts = [
        count_if(col("reach") * 10 >= length.cast("bigint") * decile)
        for decile in range(1, 11)
    ]
    curves = progress.groupBy("episode_id").agg(
        count("*").alias("listeners"), array(*counts).alias("curve")
    )
    return curves.select(
        "episode_id",
        "listeners",
        posexplode("curve").alias("index", "listeners_reached"),
    ).select(
        "episode_id",
        (col("index") + 1).alias("tenth"),
        "listeners",
        "listeners_reached",
        try_divide("listeners_reached", "listeners").alias("reached_share"),
    )


def get_first_plays(events: DataFrame, window_seconds: int = DAY) -> DataFrame:
    """Return the first play (``start_ts``) per user and episode, with the first completion at or after it.

    ``finish_ts`` is null unless that completion occurs within ``window_seconds``. Duplicate events have no effect.
    """
    keys = ["user_id", "episode_id"]
    starts = (
        events.filter(is_play()).groupBy(keys).agg(F.min("event_ts").alias("start_ts"))
    )
    completes = events.filter(is_complete()).select(
        *keys, col("event_ts").alias("finish_ts")
    )
    in_window = seconds_between("start_ts", "finish_ts").between(0, window_seconds)
    finishes = lookup(completes, starts, *keys).select(
        *keys, when(in_window, col("finish_ts")).alias("finish_ts")
    )
    return (
        union_by_name([starts, finishes])
        .groupBy(keys)
        .agg(F.min("start_ts").alias("start_ts"), F.min("finish_ts").alias("finish_ts"))
        .filter(col("start_ts").isNotNull())
    )


def play_to_complete_funnel(events: DataFrame, window_seconds: int = DAY) -> DataFrame:
    """Compute each episode's play-to-complete conversion within ``window_seconds`` and mean time to complete."""
    return (
        get_first_plays(events, window_seconds)
        .groupBy("episode_id")
        .agg(
            count("*").alias("starters"),
            count("finish_ts").alias("finishers"),
            (count("finish_ts") / count("*")).alias("finish_share"),
            avg(seconds_between("start_ts", "finish_ts")).alias(
                "avg_seconds_to_finish"
            ),
        )
    )
