"""Time-based holdout splits and evaluation metrics."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_sub,
    lit,
    posexplode,
    try_divide,
    xxhash64,
)

from earshot.operators.ranking import with_global_row_number


@dataclass(frozen=True)
class Backtest:
    """Holdout predictions, with metric values for the model and a naive baseline (None where undefined)."""

    predictions: DataFrame
    metric: str
    model: float | None
    baseline: float | None


def get_training_cutoff(events: DataFrame, holdout_days: int) -> Column:
    """Return the last training date as a literal: the latest ``event_date`` minus ``holdout_days``."""
    latest_date = events.agg(F.max("event_date").cast("string")).first()[0]
    return date_sub(lit(latest_date).cast("date"), holdout_days)


def compute_roc_auc(
    df: DataFrame, label_col: str, *scores: Column
) -> list[float | None]:
    """Compute the exact ROC AUC of each score from the rank sum of the positive rows.

    Tied rows get their average rank. All scores are ranked in one distributed sort.
    """
    # Use the row hash as a tiebreaker to spread a very common score across tasks and avoid skew.
    scored = df.select(
        label_col,
        xxhash64("*").alias("tie"),
        posexplode(array(*scores)).alias("which", "score"),
    )
    tie_groups = (
        with_global_row_number(scored, [col("which"), col("score"), col("tie")])
        .groupBy("which", "score")
        .agg(
            count_if(label_col).alias("hits"),
            F.min("position").alias("first"),
            F.max("position").alias("last"),
        )
    )
    offset = F.min("first") - 1
    positives = F.sum("hits").cast("double")
    rank_sum = (
        F.sum(col("hits") * ((col("first") + col("last")) / 2)) - positives * offset
    )
    auc = try_divide(
        rank_sum - positives * (positives + 1) / 2,
        positives * (F.max("last") - offset - positives),
    )
    auc_by_score = dict(tie_groups.groupBy("which").agg(auc).collect())
    return [auc_by_score.get(score_idx) for score_idx in range(len(scores))]
