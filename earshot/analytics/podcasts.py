"""Plays and audience per podcast over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    floor,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    stack,
    struct,
    trunc,
    when,
    xxhash64,
)

from earshot.functions.times import week_start
from earshot.transforms.events import is_complete, is_listen, is_play


def podcast_monthly_rollup(events: DataFrame) -> DataFrame:
    """Roll up plays, completions and exact distinct listeners and episodes by podcast-month, podcast and grand total.

    Listens are pre-aggregated to one row per podcast, month and user or episode. Only those rows are expanded to
    the three grains, whereas a direct rollup with two distinct counts would expand every listen into nine rows.
    """
    stacked_ids = stack(lit(2), lit(True), "user_id", lit(False), "episode_id").alias(
        "is_user", "id"
    )
    monthly_counts = (
        events.filter(is_listen())
        .select(
            "podcast_id",
            trunc("event_date", "month").alias("month_start"),
            "event_type",
            stacked_ids,
        )
        .groupBy("is_user", "id", "podcast_id", "month_start")
        .agg(
            count_if(is_play()).alias("plays"),
            count_if(is_complete()).alias("completes"),
        )
    )
    group_cols = ["is_user", "id", "podcast_id", "month_start"]
    grain = when(grouping("podcast_id") == 1, "total").when(
        grouping("month_start") == 1, "podcast"
    )
    counts_by_id = monthly_counts.groupingSets(
        [group_cols, group_cols[:3], group_cols[:2]], *group_cols
    ).agg(
        grain.otherwise("podcast_month").alias("grain"),
        F.sum("plays").alias("plays"),
        F.sum("completes").alias("completes"),
    )
    is_user = col("is_user")
    return counts_by_id.groupBy("grain", "podcast_id", "month_start").agg(
        F.sum(when(is_user, col("plays"))).alias("play_count"),
        F.sum(when(is_user, col("completes"))).alias("complete_count"),
        count_if(is_user).alias("listeners"),
        count_if(~is_user).alias("episodes"),
    )


def release_decay_curve(events: DataFrame) -> DataFrame:
    """Compute each podcast's play distribution by whole weeks since episode release. Gaps are not filled."""
    age_days = datediff("event_date", "release_date")
    weekly_counts = (
        events.filter(is_play() & col("podcast_id").isNotNull() & (age_days >= 0))
        .groupBy("podcast_id", floor(age_days / 7).cast("int").alias("age_weeks"))
        .agg(
            count("*").alias("play_count"),
            count_distinct("episode_id").alias("episodes"),
        )
    )
    window = Window.partitionBy("podcast_id")
    plays = F.sum("play_count")
    return weekly_counts.withColumn(
        "cumulative_share", plays.over(window.orderBy("age_weeks")) / plays.over(window)
    )


def podcast_loyalty(events: DataFrame) -> DataFrame:
    """Compute the share of each podcast's listeners who start another of its episodes after their first day.

    Replaying an episode or starting several on the same day does not count as returning. Duplicates have no effect.
    """
    first_listens = (
        events.filter(is_listen() & col("podcast_id").isNotNull())
        .groupBy("podcast_id", "user_id", "episode_id")
        .agg(F.min("event_date").alias("day"))
    )
    listener_stats = first_listens.groupBy("podcast_id", "user_id").agg(
        count("*").alias("episodes"), (F.max("day") > F.min("day")).alias("came_back")
    )
    return listener_stats.groupBy("podcast_id").agg(
        count("*").alias("listeners"),
        count_if("came_back").alias("returning_listeners"),
        avg(col("came_back").cast("int")).alias("returning_share"),
        avg("episodes").alias("episodes_per_listener"),
    )


def build_daily_reach_sketches(events: DataFrame) -> DataFrame:
    """Build a listen count and HyperLogLog listener sketch (at most 8 KB, about 1% error) per podcast and day."""
    return (
        events.filter(is_listen() & col("podcast_id").isNotNull()).groupBy(
            "podcast_id", "event_date"
        )
        # Hash the id first: the sketch skips empty strings, but an empty id is a valid listener.
        .agg(
            count("*").alias("listen_count"),
            hll_sketch_agg(xxhash64("user_id"), 13).alias("listeners_sketch"),
        )
    )


def estimate_podcast_reach(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into weekly, monthly and all-time listen counts and listener estimates per podcast."""

    def build_period(grain: str, start: Column) -> Column:
        return struct(
            lit(grain).alias("grain"), start.cast("date").alias("period_start")
        )

    periods = array(
        build_period("week", week_start("event_date")),
        build_period("month", trunc("event_date", "month")),
        build_period("all", lit(None)),
    )
    listeners_estimate = hll_sketch_estimate(hll_union_agg("listeners_sketch"))
    return (
        daily_sketches.select("*", inline(periods))
        .groupBy("podcast_id", "grain", "period_start")
        .agg(
            F.sum("listen_count").alias("listen_count"),
            listeners_estimate.alias("listeners_estimate"),
        )
    )
