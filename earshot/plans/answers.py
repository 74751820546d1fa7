"""Query business metrics and control totals from warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, expr, lit

from earshot.operators.reshape import union_by_name
from earshot.schemas import (
    CORE_TABLES,
    GOLD_COUNTRY_LTR,
    GOLD_EPISODE_DAILY,
    GOLD_USER_ENGAGEMENT,
    SILVER_EVENTS,
    SILVER_REJECTED,
)
from earshot.sources.warehouse import Warehouse
from earshot.transforms import reports

_CONTROL_TOTALS = (
    (SILVER_EVENTS, "sum(duration)"),
    (SILVER_REJECTED, "count(event_ts)"),
    (GOLD_EPISODE_DAILY, "sum(play_count + complete_count)"),
    (GOLD_USER_ENGAGEMENT, "sum(listen_events)"),
    (GOLD_COUNTRY_LTR, "sum(completions)"),
)


def top_episodes(
    warehouse: Warehouse, k: int = 10, lookback_days: int = 7
) -> DataFrame:
    """Return the most completed episodes in the lookback window, reading only the mart partitions for those dates."""
    daily_table = warehouse.table(GOLD_EPISODE_DAILY)
    return reports.top_episodes(
        daily_table.read(), k, lookback_days, daily_table.latest_date()
    )


def country_ranking(warehouse: Warehouse) -> DataFrame:
    return reports.country_ranking(warehouse.read(GOLD_COUNTRY_LTR))


def super_listeners(warehouse: Warehouse, min_episodes: int = 3) -> DataFrame:
    return reports.super_listeners(warehouse.read(SILVER_EVENTS), min_episodes)


def run_report(warehouse: Warehouse) -> DataFrame:
    """Return the row counts of the eight core tables and the results of the three business queries."""
    tables = {spec.name: warehouse.read(spec) for spec in CORE_TABLES}
    return reports.build_run_report(
        tables,
        top_episodes(warehouse),
        country_ranking(warehouse),
        super_listeners(warehouse),
    )


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Compute a row count and a checksum for each silver and gold table, for reconciliation between runs."""
    return union_by_name(
        warehouse.read(spec).agg(
            lit(spec.name).alias("table_name"),
            count("*").alias("row_count"),
            coalesce(expr(total_expr), lit(0)).alias("control_total"),
        )
        for spec, total_expr in _CONTROL_TOTALS
    )
