"""Churn prediction for recently active listeners."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_sub,
    datediff,
    explode,
    lit,
    log1p,
    when,
)

from earshot.analytics.audience import get_user_active_days
from earshot.models.classifier import fit_classifier
from earshot.models.evaluation import Backtest, get_training_cutoff, compute_roc_auc
from earshot.runtime import materialize

_ACTIVITY_WINDOWS = (7, 14, 28, 56, 84)
_TRAINING_WEEKS = 3
_OUTCOME_COLUMNS = ("user_id", "idle_days", "churned")


def predict_churn(
    events: DataFrame, users: DataFrame, horizon_days: int = 14, recent_days: int = 28
) -> Backtest:
    """Predict the probability of no listens after the cutoff for each user active in the ``recent_days`` up to it.

    The cutoff is ``horizon_days`` before the latest listen. The model is trained on earlier snapshots whose labels
    were all known by the cutoff. The baseline ranks by ``idle_days`` alone.
    """
    active_days = materialize(get_user_active_days(events))
    snapshot_offsets = [
        0,
        *(horizon_days + 7 * week for week in range(_TRAINING_WEEKS)),
    ]
    as_of = date_sub(get_training_cutoff(active_days, horizon_days), col("shift"))
    days_ago = datediff(as_of, "event_date")
    lookback_days = when(days_ago >= 0, days_ago)
    snapshots = (
        active_days.withColumn("shift", explode(lit(snapshot_offsets)))
        .groupBy("user_id", "shift")
        .agg(
            F.min(lookback_days).alias("idle_days"),
            F.max(lookback_days).alias("listener_days"),
            (count_if(days_ago.between(-horizon_days, -1)) == 0).alias("churned"),
            *[
                count_if(lookback_days < window).alias(f"active_{window}d")
                for window in _ACTIVITY_WINDOWS
            ],
        )
        .filter(col("idle_days") < recent_days)
        .join(users.select("user_id", "signup_date"), "user_id", "left")
    )

    count_cols = [
        "idle_days",
        "listener_days",
        *(f"active_{window}d" for window in _ACTIVITY_WINDOWS),
    ]
    features = {f"log_{name}": log1p(name) for name in count_cols}
    # If the signup date is missing or after the snapshot date, measure tenure from the first listen.
    tenure_days = datediff(as_of, "signup_date")
    features["log_member_days"] = log1p(
        when(tenure_days >= 0, tenure_days).otherwise(col("listener_days"))
    )
    features["idle_share"] = col("idle_days") / recent_days
    examples = materialize(
        snapshots.withColumns(features).select("shift", *_OUTCOME_COLUMNS, *features)
    )

    probability = fit_classifier(
        examples.filter(col("shift") > 0), list(features), "churned"
    )
    scored = examples.filter(col("shift") == 0).withColumn("probability", probability)
    auc_scores = compute_roc_auc(
        scored, "churned", col("probability"), col("idle_share")
    )
    return Backtest(
        scored.select(*_OUTCOME_COLUMNS, "probability"), "ROC area", *auc_scores
    )
