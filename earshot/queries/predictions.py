"""Train the models on a snapshot.

Each predictive query returns its predictions and writes the model and baseline holdout metrics to the gold table
``report_<name>_quality`` in the given ``warehouse``, which defaults to a scratch warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.models import churn, completion, forecast, recommender, segments
from earshot.plans.analyses import record_model_metrics
from earshot.queries.content import FIRST_STARTS_SQL
from earshot.queries.inputs import (
    load_events_with_duplicates,
    load_episodes,
    load_events,
    load_users,
)
from earshot.queries.silver import WITH_EVENTS_SQL
from earshot.sources.warehouse import Warehouse


def podcast_recommendations(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Recommend five unheard podcasts per listener, holding out the last two weeks from training."""
    backtest = recommender.recommend_podcasts(
        load_events_with_duplicates(spark, folder, episodes=True)
    )
    return record_model_metrics(
        warehouse or Warehouse.scratch(spark), "podcast_recommendations", backtest
    )


LISTENED_PODCASTS_SQL = f"""{WITH_EVENTS_SQL}, known AS (FROM listens WHERE podcast_id IS NOT NULL)
SELECT user_id, podcast_id, min(event_date) <= (SELECT max(event_date) - 14 FROM known) AS in_training
FROM known GROUP BY user_id, podcast_id
"""


def completion_model(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Predict the probability that each first play in the last two weeks is completed within a day."""
    backtest = completion.predict_completions(
        load_events_with_duplicates(spark, folder), load_episodes(spark, folder)
    )
    return record_model_metrics(
        warehouse or Warehouse.scratch(spark), "completion_model", backtest
    )


START_OUTCOMES_SQL = f"""{WITH_EVENTS_SQL}
SELECT user_id, episode_id, start_ts, seconds_to_finish IS NOT NULL AS completed,
       start_ts::DATE > (SELECT max(event_date) - 14 FROM events) AS is_held_out
FROM ({FIRST_STARTS_SQL})
"""


def listener_churn_model(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Predict the probability of churn (no listens in the last two weeks) for listeners active shortly before then."""
    backtest = churn.predict_churn(
        load_events_with_duplicates(spark, folder), load_users(spark, folder)
    )
    return record_model_metrics(
        warehouse or Warehouse.scratch(spark), "listener_churn_model", backtest
    )


CHURN_OUTCOMES_SQL = f"""{WITH_EVENTS_SQL}
SELECT user_id, (min(age) FILTER (age >= 0))::INTEGER AS idle_days, min(age) >= 0 AS churned
FROM (SELECT user_id, (SELECT max(event_date) - 14 FROM listens) - event_date AS age FROM listens)
GROUP BY user_id HAVING idle_days < 28
"""


def listener_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster listeners into five segments by listen count, distinct episodes and share of completions."""
    return segments.listener_segments(load_events(spark, folder))


LISTENER_HABITS_SQL = f"""{WITH_EVENTS_SQL}
SELECT user_id, count(*) AS listen_events, count(DISTINCT episode_id) AS episodes,
       count(*) FILTER (event_type = 'complete') / count(*) AS complete_share
FROM listens GROUP BY user_id
"""


def podcast_plays_forecast(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Forecast each podcast's plays for the last week from earlier weeks; return the forecasts and actuals."""
    backtest = forecast.forecast_podcast_plays(
        load_events(spark, folder, episodes=True)
    )
    return record_model_metrics(
        warehouse or Warehouse.scratch(spark), "podcast_plays_forecast", backtest
    )


WEEKLY_PLAYS_SQL = f"""{WITH_EVENTS_SQL}
SELECT podcast_id, count(*) FILTER (age BETWEEN 0 AND 6) AS previous_plays, count(*) FILTER (age < 0) AS actual_plays
FROM (SELECT podcast_id, (SELECT max(event_date) - 7 FROM events) - event_date AS age FROM plays)
WHERE podcast_id IS NOT NULL GROUP BY podcast_id HAVING max(age) >= 0
"""
