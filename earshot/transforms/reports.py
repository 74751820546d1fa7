"""Business queries and the summary report produced by each run."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    desc,
    lit,
    row_number,
)

from earshot.operators.ranking import top_k
from earshot.operators.reshape import union_by_name
from earshot.transforms.events import is_complete, is_listen, is_play


def latest_date(df: DataFrame) -> Column:
    """Return the latest ``event_date`` in ``df`` as a scalar subquery."""
    return df.agg(F.max("event_date")).scalar()


def filter_trailing_days(
    df: DataFrame, lookback_days: int = 7, latest: date | None = None
) -> DataFrame:
    """Filter to the latest date and the preceding ``lookback_days`` days (eight dates by default).

    The range is anchored on the data, not the current date. Pass ``latest`` if known to avoid an extra scan.
    """
    anchor_date = (
        latest_date(df) if latest is None else lit(latest.isoformat()).cast("date")
    )
    return df.filter(col("event_date") >= date_sub(anchor_date, lookback_days))


def chart_aggregates() -> list[Column]:
    """Return aggregate expressions that count completion and play events for an episode ranking."""
    return [
        count_if(is_complete()).alias("total_completions"),
        count_if(is_play()).alias("total_plays"),
    ]


def chart_sort_order() -> list[Column]:
    """Return the sort order for episode rankings: completions descending, with ties broken by episode ID."""
    return [desc("total_completions"), asc("episode_id")]


def top_episodes(
    daily_df: DataFrame, k: int = 10, lookback_days: int = 7, latest: date | None = None
) -> DataFrame:
    """Return the top ``k`` episodes by completions over the trailing days of the daily episode mart."""
    totals_df = (
        filter_trailing_days(daily_df, lookback_days, latest)
        .groupBy("episode_id", "episode_title")
        .agg(
            F.sum("complete_count").alias("total_completions"),
            F.sum("play_count").alias("total_plays"),
        )
    )
    return top_k(totals_df, k, chart_sort_order())


def country_ranking(country_mart: DataFrame) -> DataFrame:
    """Rank all countries in the listen-through mart by their rate, as a percentage rounded to two decimals."""
    percentages_df = country_mart.filter(col("completions") > 0).select(
        "country",
        F.round(col("avg_listen_through_rate") * 100, 2).alias("avg_ltr_percentage"),
        col("completions").alias("total_completed_episodes"),
    )
    # An unpartitioned window is safe here because there is only one row per country.
    rank_window = Window.orderBy(desc("avg_ltr_percentage"), asc_nulls_last("country"))
    return percentages_df.withColumn("rank_no", row_number().over(rank_window))


def heavy_listening_days(events: DataFrame, min_episodes: int = 3) -> DataFrame:
    """Return the user-date pairs with listens to at least ``min_episodes`` distinct episodes, ignoring duplicates."""
    return (
        events.filter(is_listen())
        .groupBy("user_id", "event_date")
        .agg(count_distinct("episode_id").alias("distinct_episodes_listened"))
        .filter(col("distinct_episodes_listened") >= min_episodes)
    )


def super_listeners(events: DataFrame, min_episodes: int = 3) -> DataFrame:
    """Return a single row with the number of users who have at least one heavy listening day."""
    return heavy_listening_days(events, min_episodes).agg(
        count_distinct("user_id").alias("super_users_count")
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table in a single query."""
    return union_by_name(
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )


def totals_by_date(events: DataFrame) -> DataFrame:
    """Compute the event count and total duration per date, for reconciling a table's contents."""
    aggs = [count("*").alias("event_count"), F.sum("duration").alias("total_duration")]
    return events.groupBy("event_date").agg(*aggs)


def build_run_report(
    tables: Mapping[str, DataFrame],
    top_episodes_df: DataFrame,
    ranking_df: DataFrame,
    super_count_df: DataFrame,
) -> DataFrame:
    """Union the row counts and three query results into ``section``, ``item`` and metric columns, in report order."""
    counts_df = count_table_rows(tables).withColumn(
        "rank_no", array_position(lit(list(tables)), col("table_name"))
    )
    sections = {
        "rows": counts_df.selectExpr(
            "table_name AS item", "row_count AS amount", "rank_no"
        ),
        "top_episodes": top_episodes_df.selectExpr(
            "episode_id AS item",
            "total_completions AS amount",
            "total_plays AS plays",
            "rank_no",
        ),
        "country_ranking": ranking_df.selectExpr(
            "country AS item",
            "total_completed_episodes AS amount",
            "avg_ltr_percentage AS percentage",
            "rank_no",
        ),
        "super_listeners": super_count_df.selectExpr(
            "'all' AS item", "super_users_count AS amount"
        ),
    }
    report_df = union_by_name(
        df.select(
            lit(section_no).alias("section_no"), lit(section).alias("section"), "*"
        )
        for section_no, (section, df) in enumerate(sections.items())
    )
    return report_df.orderBy("section_no", "rank_no", "item").drop(
        "section_no", "rank_no"
    )
