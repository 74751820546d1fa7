"""Run analyses, data quality reports and models on warehouse tables, and persist the results."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from earshot.analytics import (
    affinity,
    audience,
    charts,
    countries,
    episodes,
    podcasts,
    sessions,
    traffic,
)
from earshot.models import churn, completion, forecast, recommender, segments
from earshot.models.evaluation import Backtest
from earshot.plans.incremental import load_dimensions
from earshot.quality import events as event_reports
from earshot.quality import profile
from earshot.schemas import (
    BRONZE_EVENTS,
    BRONZE_USERS,
    SILVER_EVENTS,
    SILVER_REJECTED,
    TableSpec,
)
from earshot.sources.feeds import FEEDS
from earshot.sources.tables import Table
from earshot.sources.warehouse import Warehouse
from earshot.transforms.events import DEFAULT_CLEANING, Cleaning
from earshot.transforms.reports import heavy_listening_days, filter_trailing_days

log = logging.getLogger(__name__)


class Analysis:
    """An analysis function and the names of the `_Inputs` attributes passed as its arguments."""

    def __init__(self, compute: Callable[..., DataFrame | Backtest], *input_names: str):
        self.purpose = compute.__doc__.partition("\n")[0].replace("`", "")
        self._compute = compute
        self._inputs = input_names

    def run(
        self, warehouse: Warehouse, cleaning: Cleaning = DEFAULT_CLEANING
    ) -> DataFrame | Backtest:
        inputs = _Inputs(warehouse, cleaning)
        return self._compute(*(getattr(inputs, name) for name in self._inputs))


@dataclass(frozen=True)
class _Inputs:
    """The inputs available to analyses. Each table is loaded lazily on access."""

    warehouse: Warehouse
    cleaning: Cleaning

    @property
    def events(self) -> DataFrame:
        return self.warehouse.read(SILVER_EVENTS)

    @property
    def recent_events(self) -> DataFrame:
        return filter_trailing_days(
            self.events, latest=self.warehouse.table(SILVER_EVENTS).latest_date()
        )

    @property
    def users(self) -> DataFrame:
        return load_dimensions(self.warehouse, self.cleaning.strict).users

    @property
    def episodes(self) -> DataFrame:
        return load_dimensions(self.warehouse, self.cleaning.strict).episodes

    @property
    def quarantine(self) -> DataFrame:
        return self.warehouse.read(SILVER_REJECTED)

    @property
    def raw_events(self) -> DataFrame:
        return self.warehouse.read(BRONZE_EVENTS)

    @property
    def raw_users(self) -> DataFrame:
        return self.warehouse.read(BRONZE_USERS)

    @property
    def raw_tables(self) -> dict[str, DataFrame]:
        return {feed.table.name: self.warehouse.read(feed.table) for feed in FEEDS}

    @property
    def country_history(self) -> DataFrame:
        return countries.user_country_history(self.raw_users)


ANALYSES = {
    # Episodes and podcasts
    "top_episodes_by_country": Analysis(
        charts.top_episodes_by_country, "recent_events", "episodes"
    ),
    "daily_episode_chart": Analysis(charts.daily_episode_chart, "events"),
    "trending_episodes": Analysis(charts.trending_episodes, "events"),
    "episode_listen_through": Analysis(episodes.episode_listen_through, "events"),
    "episode_dropoff_curve": Analysis(episodes.episode_dropoff_curve, "events"),
    "play_to_complete_funnel": Analysis(episodes.play_to_complete_funnel, "events"),
    "podcast_monthly_rollup": Analysis(podcasts.podcast_monthly_rollup, "events"),
    "release_decay_curve": Analysis(podcasts.release_decay_curve, "events"),
    "podcast_loyalty": Analysis(podcasts.podcast_loyalty, "events"),
    "next_episode_flows": Analysis(affinity.next_episode_flows, "events"),
    "episode_flow_rank": Analysis(affinity.episode_flow_rank, "events"),
    "podcast_audience_overlap": Analysis(affinity.podcast_audience_overlap, "events"),
    "podcast_communities": Analysis(affinity.podcast_communities, "events"),
    # Listeners
    "heavy_listening_days": Analysis(heavy_listening_days, "events"),
    "active_listeners": Analysis(audience.active_listeners, "events"),
    "signup_cohort_retention": Analysis(
        audience.signup_cohort_retention, "events", "users"
    ),
    "weekly_listener_lifecycle": Analysis(audience.weekly_listener_lifecycle, "events"),
    "listening_streaks": Analysis(audience.listening_streaks, "events"),
    "listening_sessions": Analysis(sessions.listening_sessions, "events"),
    "peak_concurrent_plays": Analysis(traffic.peak_concurrent_plays, "events"),
    "play_burst_users": Analysis(traffic.play_burst_users, "events"),
    "user_country_history": Analysis(countries.user_country_history, "raw_users"),
    "country_ltr_as_of": Analysis(
        countries.country_listen_through_as_of, "events", "country_history"
    ),
    "approx_ltr_quantiles": Analysis(countries.listen_through_quantiles, "events"),
    # Data quality
    "quality_by_file": Analysis(
        event_reports.quality_by_file, "raw_events", "cleaning"
    ),
    "quarantine_reasons": Analysis(
        event_reports.quarantine_reasons, "quarantine", "cleaning"
    ),
    "load_volume_anomalies": Analysis(
        event_reports.load_volume_anomalies, "raw_events"
    ),
    "duplicate_event_audit": Analysis(
        event_reports.duplicate_event_audit, "raw_events", "cleaning"
    ),
    "arrival_lateness": Analysis(
        event_reports.arrival_lateness, "raw_events", "cleaning"
    ),
    "approx_hot_episodes": Analysis(traffic.hot_episodes, "raw_events"),
    "implausible_events": Analysis(event_reports.implausible_events, "events"),
    "orphan_references": Analysis(
        event_reports.orphan_references, "events", "users", "episodes"
    ),
    "orphan_id_matches": Analysis(
        event_reports.orphan_id_matches, "events", "users", "episodes"
    ),
    "untypable_values": Analysis(profile.untypable_values, "raw_tables"),
    "bronze_column_profile": Analysis(profile.column_profile, "raw_tables"),
    # Models
    "podcast_recommendations": Analysis(recommender.recommend_podcasts, "events"),
    "completion_model": Analysis(completion.predict_completions, "events", "episodes"),
    "listener_churn_model": Analysis(churn.predict_churn, "events", "users"),
    "listener_segments": Analysis(segments.listener_segments, "events"),
    "podcast_plays_forecast": Analysis(forecast.forecast_podcast_plays, "events"),
}


def model_metrics_table(name: str) -> TableSpec:
    """Return the spec of the single-row gold table that holds a model's holdout metrics."""
    columns = {"metric": "string", "model": "double", "baseline": "double"}
    return TableSpec(
        "gold",
        f"report_{name}_quality",
        f"The held-out figure of {name} and of its baseline",
        columns,
    )


def record_model_metrics(
    warehouse: Warehouse, name: str, backtest: Backtest
) -> DataFrame:
    """Write the model and baseline metrics to the `model_metrics_table`, log them, and return the predictions."""
    spec = model_metrics_table(name)
    metrics = (backtest.metric, backtest.model, backtest.baseline)
    metric_cols = [
        lit(value).cast(dtype).alias(column)
        for value, (column, dtype) in zip(metrics, spec.types.items())
    ]
    warehouse.table(spec).replace(
        warehouse.spark.range(1, numPartitions=1).select(metric_cols)
    )
    log.info("%s: held-out %s %s, baseline %s", name, *metrics)
    return backtest.predictions


def store_analysis(
    warehouse: Warehouse, name: str, cleaning: Cleaning = DEFAULT_CLEANING
) -> Table:
    """Run one of the `ANALYSES` and overwrite the gold table ``report_<name>`` with its result.

    For a predictive model, also overwrite its `model_metrics_table`.
    """
    analysis = ANALYSES[name]
    result = analysis.run(warehouse, cleaning)
    df = (
        record_model_metrics(warehouse, name, result)
        if isinstance(result, Backtest)
        else result
    )
    table = warehouse.table(
        TableSpec("gold", f"report_{name}", analysis.purpose, dict(df.dtypes))
    )
    table.replace(df)
    return table
