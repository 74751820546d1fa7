"""Predict whether a user will complete an episode within a day of starting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    ln,
    when,
    zeroifnull,
)

from earshot.analytics.episodes import get_first_plays
from earshot.functions.times import HOUR, utc_date
from earshot.models.classifier import fit_classifier
from earshot.models.evaluation import Backtest, get_training_cutoff, compute_roc_auc
from earshot.operators.joins import lookup
from earshot.runtime import materialize

# Pseudo-counts at the overall completion rate, added to each ID's starts to smooth rates with little history.
_PRIOR_STARTS = {"user_id": 5, "episode_id": 20, "podcast_id": 20}
_START_COLUMNS = ("user_id", "episode_id", "start_ts", "completed")


def predict_completions(
    events: DataFrame, episodes: DataFrame, holdout_days: int = 14
) -> Backtest:
    """Predict the ``probability`` that each first play in the last ``holdout_days`` is ``completed``.

    Features are the historical completion rates of the user, episode and podcast, plus the episode duration. The
    baseline is the user's completion rate up to the cutoff, or the overall rate for users with no history.
    """
    cutoff = get_training_cutoff(events, holdout_days)
    attributes = episodes.select("episode_id", "podcast_id", "episode_duration_seconds")
    starts = (
        get_first_plays(events)
        .withColumn("completed", col("finish_ts").isNotNull())
        .select(*_START_COLUMNS)
    )
    starts = materialize(lookup(starts, attributes, "episode_id"))
    # A start on the cutoff date may be completed after it, so only earlier starts have a final label.
    is_training = utc_date("start_ts") < cutoff
    train_starts = starts.filter(is_training)
    overall_rate = train_starts.agg(
        (count_if("completed") + 1) / (count("*") + 2)
    ).first()[0]

    examples, features = starts, {}
    for key, prior in _PRIOR_STARTS.items():
        key_counts = train_starts.groupBy(key).agg(count("*"), count_if("completed"))
        examples = lookup(
            examples, key_counts.toDF(key, f"{key}_starts", f"{key}_hits"), key
        )
        # Leave-one-out encoding: exclude each training row's own label to avoid target leakage.
        num_starts = zeroifnull(f"{key}_starts") - is_training.cast("int")
        num_completed = zeroifnull(f"{key}_hits") - (
            is_training & col("completed")
        ).cast("int")
        features[f"{key}_log_odds"] = ln(
            (num_completed + prior * overall_rate)
            / (num_starts - num_completed + prior * (1 - overall_rate))
        )
    duration = col("episode_duration_seconds")
    features["log_length"] = when(duration > 0, ln(duration / (HOUR / 2))).otherwise(
        0.0
    )
    features["length_unknown"] = when(duration > 0, 0.0).otherwise(1.0)
    examples = materialize(
        examples.withColumns(features).select(*_START_COLUMNS, *features)
    )

    probability = fit_classifier(
        examples.filter(is_training), list(features), "completed"
    )
    scored = examples.filter(utc_date("start_ts") > cutoff).withColumn(
        "probability", probability
    )
    history = starts.filter(utc_date("start_ts") <= cutoff)
    completion_rate = avg(col("completed").cast("int"))
    with_user_rates = lookup(
        scored,
        history.groupBy("user_id").agg(completion_rate.alias("own_share")),
        "user_id",
    )
    baseline = coalesce("own_share", lit(history.agg(completion_rate).first()[0]))
    auc_scores = compute_roc_auc(
        with_user_rates, "completed", col("probability"), baseline
    )
    return Backtest(
        scored.select(*_START_COLUMNS, "probability"), "ROC area", *auc_scores
    )
