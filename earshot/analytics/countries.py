"""Listen-through rates by country: quantiles and point-in-time country attribution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lag,
    last,
    lead,
    percentile_approx,
    row_number,
    struct,
    when,
)

from earshot.functions.times import utc_date, utc_midnight
from earshot.operators.reshape import union_by_name
from earshot.transforms.marts import compute_listen_through_rates


def listen_through_quantiles(
    events: DataFrame, percents: Sequence[int] = (10, 50, 90), accuracy: int = 2_000
) -> DataFrame:
    """Estimate rate quantiles per country. Each is an observed rate with a rank error of at most ``1 / accuracy``."""
    approx_quantiles = percentile_approx(
        "listen_through_rate", [percent / 100 for percent in percents], accuracy
    )
    by_country = compute_listen_through_rates(events).groupBy("country")
    country_stats = by_country.agg(
        count("*").alias("completions"), approx_quantiles.alias("q")
    )
    quantile_cols = [
        col("q")[index].alias(f"p{percent}") for index, percent in enumerate(percents)
    ]
    return country_stats.select("country", "completions", *quantile_cols)


def user_country_history(raw_users: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each user's country from ingestion times, treating null as a distinct value.

    Conflicts within a load resolve to the minimum country, so the windows process at most one row per user and load.
    """
    user_loads = (
        raw_users.filter(col("user_id").isNotNull())
        .groupBy("user_id", col("_ingest_ts").alias("valid_from"))
        .agg(F.min("country").alias("country"))
    )
    window = Window.partitionBy("user_id").orderBy("valid_from")
    is_new_version = (row_number().over(window) == 1) | ~col("country").eqNullSafe(
        lag("country").over(window)
    )
    versions = user_loads.withColumn("is_new", is_new_version).filter("is_new")
    return versions.select(
        "user_id",
        row_number().over(window).alias("version_no"),
        "country",
        "valid_from",
        lead("valid_from").over(window).alias("valid_to"),
    )


def country_listen_through_as_of(events: DataFrame, history: DataFrame) -> DataFrame:
    """Compute the mean rate by the user's country as of each completion, according to `user_country_history`.

    Completions before a user's first version use that version. Completions are pre-aggregated per user and
    interval, where an interval starts at midnight or at a version change. The country is then forward-filled over
    each user's few intervals and versions, which avoids comparing every completion with all of the user's versions.
    """
    rates = compute_listen_through_rates(events).select(
        "user_id", "event_ts", "event_date", "listen_through_rate"
    )
    changes = history.select(
        col("user_id").alias("changed_user"), "valid_from", "valid_to"
    )
    matches_same_day_version = (
        (col("user_id") == col("changed_user"))
        & (col("event_date") == utc_date("valid_from"))
        & (col("valid_from") <= col("event_ts"))
        & (col("valid_to").isNull() | (col("event_ts") < col("valid_to")))
    )
    interval_totals = (
        rates.join(changes, matches_same_day_version, "left")
        .groupBy(
            "user_id", coalesce("valid_from", utc_midnight("event_date")).alias("since")
        )
        .agg(
            F.sum("listen_through_rate").alias("rate_sum"),
            count("*").alias("completions"),
        )
    )
    # A null start sorts first, so the first version also applies to earlier completions.
    effective_from = when(col("version_no") > 1, col("valid_from")).alias("since")
    versions = history.select(
        "user_id", effective_from, struct("country").alias("version")
    )
    forward_fill_window = (
        Window.partitionBy("user_id")
        .orderBy("since", isnull("version"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        union_by_name([versions, interval_totals])
        .withColumn(
            "country",
            last("version", ignorenulls=True).over(forward_fill_window)["country"],
        )
        .filter(col("completions").isNotNull())
        .groupBy("country")
        .agg(
            (F.sum("rate_sum") / F.sum("completions")).alias("avg_listen_through_rate"),
            F.sum("completions").alias("completions"),
        )
    )
