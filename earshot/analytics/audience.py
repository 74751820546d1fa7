"""Audience metrics: active listeners, cohort retention, lifecycle and streaks.

Every metric starts from distinct users per day or week, so duplicate events have no effect and even the most
active user contributes at most one row per date to a window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    floor,
    lag,
    lead,
    least,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
    try_divide,
    unix_date,
    when,
)

from earshot.functions.times import week_start
from earshot.transforms.events import is_listen
from earshot.transforms.reports import latest_date


def get_user_active_days(events: DataFrame) -> DataFrame:
    """Return the distinct (``user_id``, ``event_date``) pairs from listens."""
    return events.filter(is_listen()).select("user_id", "event_date").distinct()


def active_listeners(events: DataFrame, windows: Sequence[int] = (7, 28)) -> DataFrame:
    """Compute exact daily and trailing-window distinct listener counts for each date with a listen.

    ``stickiness`` is the daily count divided by the longest window's count. On any date, only a user's most recent
    active day is counted, which reduces the rolling distinct counts to sums.
    """
    window_sizes = sorted({1, *windows})
    user_window = Window.partitionBy("user_id").orderBy("event_date")
    days_until_next = datediff(lead("event_date").over(user_window), "event_date")
    exploded_counts = (
        get_user_active_days(events)
        .withColumn("days_as_latest", least(days_until_next, lit(window_sizes[-1])))
        .groupBy("event_date", "days_as_latest")
        .agg(count("*").alias("users"))
        .withColumn("age", explode(sequence(lit(0), col("days_as_latest") - 1)))
    )
    aggs = [
        F.sum(when(col("age") < days, col("users"))).alias(f"listeners_{days}d")
        for days in window_sizes
    ]
    return (
        exploded_counts.groupBy(date_add("event_date", "age").alias("event_date"))
        .agg(*aggs)
        .filter(col("listeners_1d") > 0)
        .withColumn(
            "stickiness", try_divide("listeners_1d", f"listeners_{window_sizes[-1]}d")
        )
    )


def signup_cohort_retention(events: DataFrame, users: DataFrame) -> DataFrame:
    """Compute weekly retention for each signup-week cohort of ``users``. Listens before signup are ignored."""
    cohort_week = week_start("signup_date").alias("cohort_week")
    sizes = (
        users.filter(col("user_id").isNotNull())
        .groupBy(cohort_week)
        .agg(count("*").alias("cohort_size"))
    )
    week_no = floor(datediff("event_date", week_start("signup_date")) / 7).cast("int")
    listeners = (
        events.filter(is_listen())
        .groupBy("user_id", week_start("event_date"))
        .agg(F.max("event_date").alias("event_date"))
        .join(users, "user_id")
        .filter(col("event_date") >= col("signup_date"))
        .groupBy(cohort_week, week_no.alias("week_no"))
        .agg(count("*").alias("listeners"))
    )
    retention = try_divide("listeners", "cohort_size").alias("retention")
    return listeners.join(sizes, "cohort_week").select(
        "cohort_week", "week_no", "cohort_size", "listeners", retention
    )


def weekly_listener_lifecycle(events: DataFrame) -> DataFrame:
    """Count new, retained and returning listeners per week, and those who lapsed since the previous week.

    An inactive week directly after an active one also gets a row, up to the latest week with a listen.
    """
    week = col("week_start")
    user_window = Window.partitionBy("user_id").orderBy(week)
    user_weeks = (
        events.filter(is_listen())
        .select("user_id", week_start("event_date").alias("week_start"))
        .distinct()
    )
    gap_days = col("days_away")
    weekly_counts = (
        user_weeks.withColumn("days_away", datediff(week, lag(week).over(user_window)))
        .groupBy(week)
        .agg(
            count_if(gap_days.isNull()).alias("new"),
            count_if(gap_days == 7).alias("retained"),
            count_if(gap_days > 7).alias("returning"),
            count("*").alias("active"),
        )
    )
    # Copy each week's counts to the next week, which needs the previous active count to compute lapsed listeners.
    is_current_week = col("shift") == 0
    status_aggs = [
        F.sum(when(is_current_week, col(status)).otherwise(0)).alias(
            f"{status}_listeners"
        )
        for status in ("new", "retained", "returning")
    ]
    lapsed_agg = F.sum(
        when(is_current_week, -col("retained")).otherwise(col("active"))
    ).alias("lapsed_listeners")
    lifecycle = (
        weekly_counts.withColumn("shift", explode(array(lit(0), lit(7))))
        .groupBy(date_add(week, "shift").alias("week_start"))
        .agg(*status_aggs, lapsed_agg)
    )
    # Drop the last row, which is the week after the data ends. The unpartitioned window has only one row per week.
    has_next_week = lead(week).over(Window.orderBy(week)).isNotNull()
    return (
        lifecycle.withColumn("has_begun", has_next_week)
        .filter("has_begun")
        .drop("has_begun")
    )


def listening_streaks(events: DataFrame) -> DataFrame:
    """Compute each user's longest daily listening streak and their current streak as of the last date with a listen."""
    day_no = row_number().over(Window.partitionBy("user_id").orderBy("event_date"))
    streaks = (
        get_user_active_days(events)
        .withColumn("streak", unix_date("event_date") - day_no)
        .groupBy("user_id", "streak")
        .agg(F.min("event_date").alias("start"), F.max("event_date").alias("end"))
        .withColumn("days", datediff("end", "start") + 1)
    )
    user_stats = streaks.groupBy("user_id").agg(
        F.sum("days").cast("int").alias("active_days"),
        F.max("days").alias("longest_days"),
        min_by("start", struct(-col("days"), "start")).alias("longest_start"),
        F.max(struct("end", "days")).alias("last"),
    )
    is_current = col("last.end") == latest_date(events.filter(is_listen()))
    return user_stats.withColumn(
        "current_days", when(is_current, col("last.days")).otherwise(0)
    ).drop("last")
