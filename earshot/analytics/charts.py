"""Episode rankings by country, by date and by listener growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    lag,
    lit,
    sequence,
    when,
)

from earshot.operators.joins import lookup
from earshot.operators.ranking import top_k
from earshot.transforms.events import is_listen
from earshot.transforms.reports import chart_sort_order, chart_aggregates, latest_date


def top_episodes_by_country(
    events: DataFrame, episodes: DataFrame, k: int = 10
) -> DataFrame:
    """Return each country's top ``k`` episodes by completions over all input events, e.g. from `filter_trailing_days`.

    Titles are joined from ``episodes`` after ranking, so only the top rows are looked up.
    """
    totals = events.groupBy("country", "episode_id").agg(*chart_aggregates())
    charts = lookup(
        top_k(totals, k, chart_sort_order(), per=["country"]), episodes, "episode_id"
    )
    return charts.select(
        "country",
        "episode_id",
        "episode_title",
        "total_completions",
        "total_plays",
        "rank_no",
    )


def daily_episode_chart(
    events: DataFrame, k: int = 10, lookback_days: int = 7
) -> DataFrame:
    """Return the top ``k`` episodes as of each event date, with their rank on the previous calendar day."""
    daily_totals = events.groupBy("episode_id", "event_date").agg(*chart_aggregates())
    rolling_totals = (
        daily_totals.withColumn("age", explode(sequence(lit(0), lit(lookback_days))))
        .groupBy(date_add("event_date", "age").alias("chart_date"), "episode_id")
        .agg(
            F.sum("total_completions").alias("total_completions"),
            F.sum("total_plays").alias("total_plays"),
        )
    )
    chart_dates = events.select(col("event_date").alias("chart_date")).distinct()
    charts = top_k(rolling_totals, k, chart_sort_order(), per=["chart_date"]).join(
        chart_dates, "chart_date", "semi"
    )
    episode_window = Window.partitionBy("episode_id").orderBy("chart_date")
    ranked_previous_day = (
        datediff("chart_date", lag("chart_date").over(episode_window)) == 1
    )
    previous_rank = when(
        ranked_previous_day, lag("rank_no").over(episode_window)
    ).alias("previous_rank_no")
    return charts.select(
        "chart_date",
        "episode_id",
        "rank_no",
        "total_completions",
        "total_plays",
        previous_rank,
    )


def trending_episodes(
    events: DataFrame, k: int = 10, period_days: int = 7
) -> DataFrame:
    """Return the top ``k`` episodes by listener gain in the last ``period_days`` versus the previous period.

    Counts distinct users rather than plays, so a bot account cannot create a trend. Duplicate events have no effect.
    """
    listens = events.filter(is_listen())
    age_days = col("age")
    period_listeners = (
        listens.withColumn("age", datediff(latest_date(listens), "event_date"))
        .filter(age_days < 2 * period_days)
        .select("episode_id", "user_id", (age_days < period_days).alias("is_recent"))
        .distinct()
    )
    counts = period_listeners.groupBy("episode_id").agg(
        count_if("is_recent").alias("listeners"),
        count_if(~col("is_recent")).alias("previous_listeners"),
    )
    gains = counts.withColumn(
        "gain", col("listeners") - col("previous_listeners")
    ).filter(col("gain") > 0)
    return top_k(gains, k, [desc("gain"), asc("episode_id")])
