"""Forecast next week's play count for each podcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    datediff,
    explode,
    floor,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from earshot.models.evaluation import Backtest, get_training_cutoff
from earshot.runtime import materialize
from earshot.transforms.events import is_play

# A decay of 0 repeats the previous week, so the baseline is itself one of the candidates.
_DECAYS = (0.0, 0.3, 0.5, 0.6, 0.7, 0.8, 0.9)
_TUNING_WEEKS = (1, 2, 3)


def forecast_podcast_plays(events: DataFrame) -> Backtest:
    """Forecast each podcast's plays in the last seven days of the data from the preceding weeks.

    The forecast is an exponentially weighted mean of the podcast's weekly plays since its first play. The decay is
    tuned to minimise mean absolute error on the last weeks before the cutoff. The baseline repeats the previous week.
    """
    daily = materialize(
        events.groupBy("podcast_id", "event_date").agg(
            count_if(is_play()).alias("plays")
        )
    )
    # Weeks are numbered backwards: 0 is the holdout week and 1 is the week ending on the cutoff.
    week = floor(datediff(get_training_cutoff(daily, 7), "event_date") / 7) + 1
    weekly = (
        daily.filter(col("podcast_id").isNotNull() & (col("plays") > 0))
        .groupBy("podcast_id", week.alias("week"))
        .agg(F.sum("plays").alias("plays"))
    )
    mae_exprs = [
        avg(F.abs(col(name) - col("actual_plays")))
        for name in ("forecast_plays", "previous_plays")
    ]
    trials = (
        _forecast_with_smoothing(weekly, _TUNING_WEEKS, _DECAYS)
        .groupBy("decay")
        .agg(mae_exprs[0].alias("error"))
        .collect()
    )
    _, best_decay = min(
        ((trial.error, trial.decay) for trial in trials), default=(None, 0.0)
    )
    forecasts = materialize(
        _forecast_with_smoothing(weekly, [0], [best_decay]).drop("target", "decay")
    )
    return Backtest(
        forecasts, "mean absolute error", *forecasts.agg(*mae_exprs).first()
    )


def _forecast_with_smoothing(
    weekly: DataFrame, target_weeks: Sequence[int], decays: Sequence[float]
) -> DataFrame:
    """Forecast plays per target week and decay for every podcast with plays before that week."""
    decay, plays = col("decay"), col("plays")
    lag = col("week") - col("target")
    weighted_plays = F.sum(when(lag > 0, plays * F.pow(decay, lag - 1)))
    total_weight = (1 - F.pow(decay, F.max(lag))) / (1 - decay)
    return (
        weekly.withColumn("target", explode(lit(list(target_weeks))))
        .filter(lag >= 0)
        .withColumn("decay", explode(lit(list(decays))))
        .groupBy("podcast_id", "target", "decay")
        .agg(
            F.sum(when(lag == 1, plays).otherwise(0)).alias("previous_plays"),
            F.sum(when(lag == 0, plays).otherwise(0)).alias("actual_plays"),
            zeroifnull(try_divide(weighted_plays, total_weight)).alias(
                "forecast_plays"
            ),
            F.max(lag).alias("history_weeks"),
        )
        .filter(col("history_weeks") > 0)
        .drop("history_weeks")
    )
