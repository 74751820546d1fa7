"""Toxicity classification with a convolutional network and per-language thresholds."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    min_by,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from earshot.llm.convnet import TextCnn, Tokens
from earshot.llm.frames import (
    with_batch_columns,
    left_join_values,
    broadcast_if_small,
    text_column,
    sample_training_data,
)
from earshot.llm.texts import Texts
from earshot.llm.training import sigmoid
from earshot.operators.joins import lookup
from earshot.runtime import materialize

DEFAULT_THRESHOLD = 0.3

_THRESHOLD_STEPS = 100


def _clean_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 ``toxic`` label per ``doc_id``. Null labels are dropped, and conflicts resolve to toxic."""
    binary_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).cast("int").alias("toxic")
    ).dropna()
    return binary_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    steps: int = 300,
    max_documents: int = 10_000,
    max_bytes: int = 24 << 20,
    seed: int = 0,
) -> TextCnn:
    """Train on ``labels`` (``doc_id``, ``toxic``) using a sample capped at ``max_documents`` and ``max_bytes`` of text.

    Null texts are skipped and duplicates count once. With no labels, the model gives every text a low score.
    """
    sampled_labels = materialize(
        _clean_labels(labels).orderBy(xxhash64("doc_id")).limit(max_documents)
    )
    texts = documents.select("doc_id", text_column().alias("text"))
    examples = lookup(
        texts, broadcast_if_small(sampled_labels), "doc_id", how="inner"
    ).drop("doc_id")
    sample = sample_training_data(examples, max_documents, max_bytes)
    tokens = Tokens.joined(
        [
            Tokens.of(Texts.of(batch["text"]))
            for batch in sample.to_batches(max_chunksize=256)
        ]
    )
    return TextCnn.fit(
        tokens, sample["toxic"].to_numpy(), steps, np.random.default_rng(seed)
    )


def score_toxicity(documents: DataFrame, model: TextCnn) -> DataFrame:
    """Add ``score``, the probability that the whole text is toxic.

    The score depends only on the text, so duplicate rows get the same score. Null texts and texts without words
    are scored as if no convolutional filter had activated.
    """

    def score_batch(column: pa.Array) -> list[np.ndarray]:
        return [sigmoid(model.logits(Tokens.of(Texts.of(column))).astype(np.float64))]

    return with_batch_columns(documents, score_batch, "score double")


def calibrate_thresholds(
    scored: DataFrame, labels: DataFrame, default: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the ``threshold``, in steps of 0.01, that minimises total misclassification cost per labelled ``lang``.

    A false positive costs ``default`` and a false negative ``1 - default``, so ``default`` is optimal for perfectly
    calibrated scores. Ties go to the threshold closest to ``default``. Held-out labels give the best estimate of
    the model's errors.
    """
    labelled = lookup(
        scored.select("doc_id", "lang", "score").dropna(),
        _clean_labels(labels),
        "doc_id",
        how="inner",
    )
    score_bin = least(
        floor(col("score") * _THRESHOLD_STEPS), lit(_THRESHOLD_STEPS - 1)
    ).alias("step")
    counts = labelled.groupBy("lang", score_bin).agg(
        F.sum("toxic").alias("toxic"), count("*").alias("documents")
    )
    all_bins = explode(sequence(lit(0), lit(_THRESHOLD_STEPS - 1))).alias("step")
    grid = (
        counts.select("lang")
        .distinct()
        .select("lang", all_bins)
        .join(counts, ["lang", "step"], "left")
    )

    # Cost of leaving the documents below a threshold unflagged, relative to flagging them.
    lower_bins = (
        Window.partitionBy("lang")
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cost = zeroifnull(
        F.round(
            F.sum("toxic").over(lower_bins)
            - default * F.sum("documents").over(lower_bins),
            9,
        )
    )
    threshold = col("step") / _THRESHOLD_STEPS
    candidates = grid.withColumn("cost", cost).filter("step > 0").groupBy("lang")
    return candidates.agg(
        min_by(threshold, struct("cost", F.abs(threshold - default), "step")).alias(
            "threshold"
        )
    )


def flag_toxic(
    scored: DataFrame, thresholds: DataFrame, default: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add the per-language ``threshold`` and a ``flagged`` column. A null or unmatched ``lang`` uses ``default``."""
    df = left_join_values(
        scored, col("lang"), thresholds, col("lang"), {"threshold": col("threshold")}
    )
    df = df.withColumn("threshold", coalesce("threshold", lit(default)))
    return df.withColumn("flagged", col("score") >= col("threshold"))
