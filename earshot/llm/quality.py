"""A weakly supervised quality classifier that needs no manual labels.

Heuristic labelling functions vote on every document. Expectation-maximisation estimates their accuracies from their
agreement (Dawid and Skene, 1979), giving each document a posterior label. These labels train a linear model over
hashed features, which can also score documents on which the heuristics abstain or disagree.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from earshot.llm.arrays import offsets_to_row_indices, segment_reduce, mix64
from earshot.llm.frames import (
    with_batch_columns,
    flat_map_batches,
    text_column,
    sample_training_data,
)
from earshot.llm.heuristics import (
    BAD,
    GOOD,
    LABELLING_FUNCTIONS,
    LabellingFunction,
    Tokens,
    apply_labelling_functions,
)
from earshot.llm.texts import Texts
from earshot.llm.training import Adam, sigmoid

NUM_BUCKETS = 1 << 16

# Prior pseudo-counts of correct and incorrect votes, per labelling function and class.
_PRIOR_RIGHT, _PRIOR_WRONG = 4, 1
_STEPS, _BATCH_TEXTS, _PENALTY = 300, 256, 1e-5


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents and each labelling function's accuracy on bad and good documents."""

    good_share: float
    accuracies: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit by EM on the distinct vote patterns and their document counts. Abstentions are ignored."""
        vote_masks = np.stack([votes == BAD, votes == GOOD])
        # Initialise the posterior so that each BAD vote lowers the probability that a document is good.
        prob_good = 0.25 ** vote_masks[BAD].sum(axis=1)
        for _ in range(1000):
            class_counts = np.stack([1 - prob_good, prob_good]) * counts
            correct_votes = np.einsum("cp,cpl->cl", class_counts, vote_masks)
            total_votes = class_counts @ vote_masks.any(axis=0)
            accuracies = (correct_votes + _PRIOR_RIGHT) / (
                total_votes + _PRIOR_RIGHT + _PRIOR_WRONG
            )
            model = cls((class_counts[GOOD].sum() + 1) / (counts.sum() + 2), accuracies)
            prob_good, prev_prob_good = model.posterior(votes), prob_good
            if np.allclose(prob_good, prev_prob_good, rtol=0, atol=1e-8):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each document is good, given its votes."""
        accuracy_bad, accuracy_good = self.accuracies
        log_likelihood_ratio = (votes == GOOD) @ np.log(
            accuracy_good / (1 - accuracy_bad)
        ) + (votes == BAD) @ np.log((1 - accuracy_good) / accuracy_bad)
        return sigmoid(
            log_likelihood_ratio + np.log(self.good_share / (1 - self.good_share))
        )


def _hash_features(tokens: Tokens) -> list[np.ndarray]:
    """Hash three features per token into buckets: the token, its shape, and its byte-class bigram."""
    byte_classes = tokens.all_kinds.astype(np.int64) << 1 | tokens.is_repeat
    shape = (
        (byte_classes << 8 | tokens.first_kind) << 8 | tokens.last_kind
    ) << 8 | np.minimum(tokens.words.lengths // 4, 5)
    bigram = ~(tokens.previous(byte_classes) << 8 | byte_classes)
    return [
        hashes.view(np.int64) & (NUM_BUCKETS - 1)
        for hashes in (tokens.hashes, mix64(shape), mix64(bigram))
    ]


def _compute_feature_frequencies(
    tokens: Tokens,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return feature counts normalised by token count as a sparse matrix (rows, buckets, values) in compact dtypes."""
    token_rows = offsets_to_row_indices(tokens.words.bounds)
    flat_indices, counts = np.unique(
        [token_rows * NUM_BUCKETS + buckets for buckets in _hash_features(tokens)],
        return_counts=True,
    )
    rows, buckets = np.divmod(flat_indices, NUM_BUCKETS)
    return (
        rows.astype(np.uint16),
        buckets.astype(np.uint16),
        (counts / tokens.words.counts[rows]).astype(np.float32),
    )


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression on the relative frequencies of hashed features, plus the label model used to train it."""

    labels: LabelModel
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        label_model: LabelModel,
        texts: pa.ChunkedArray,
        labelling_functions: Sequence[LabellingFunction],
    ) -> QualityModel:
        """Minimise cross-entropy against the posterior labels, using mini-batches in input order."""
        batches, weights = [], np.zeros(NUM_BUCKETS)
        for start in range(0, len(texts), _BATCH_TEXTS):
            tokens = Tokens(Texts.of(texts[start : start + _BATCH_TEXTS]))
            batches.append(
                (
                    label_model.posterior(
                        apply_labelling_functions(tokens, labelling_functions)
                    ),
                    *_compute_feature_frequencies(tokens),
                )
            )
        optimiser = Adam([weights], 0.5, _STEPS)
        for targets, rows, buckets, frequencies in islice(cycle(batches), _STEPS):
            errors = (
                sigmoid(np.bincount(rows, weights[buckets] * frequencies, len(targets)))
                - targets
            )
            gradient = np.bincount(
                buckets, errors[rows] * frequencies, NUM_BUCKETS
            ) / min(len(texts), _BATCH_TEXTS)
            optimiser.step([gradient + _PENALTY * weights])
        return cls(label_model, weights)

    def scores(self, tokens: Tokens) -> np.ndarray:
        token_weights = sum(self.weights[buckets] for buckets in _hash_features(tokens))
        counts = tokens.words.counts
        return sigmoid(
            segment_reduce(np.add, token_weights, tokens.words.bounds)
            / np.maximum(counts, 1)
        ) * (counts > 0)


def train_quality_model(
    documents: DataFrame,
    labelling_functions: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    max_documents: int = 10_000,
    max_bytes: int = 8 << 20,
) -> QualityModel:
    """Fit the label model on the votes for all documents, then train the classifier on a sample that it labels.

    The sample is capped at ``max_documents`` distinct texts and ``max_bytes``. Votes are collected to the driver only
    as one count per vote pattern, so at most ``3 ** len(labelling_functions)`` rows.
    """

    def count_vote_patterns(column: pa.Array) -> list:
        votes, counts = np.unique(
            apply_labelling_functions(Tokens(Texts.of(column)), labelling_functions),
            axis=0,
            return_counts=True,
        )
        return [votes.tolist(), counts]

    texts = documents.select(text_column().alias("text"))
    pattern_counts = sorted(
        flat_map_batches(
            texts, count_vote_patterns, "votes array<tinyint>, documents bigint"
        )
        .groupBy("votes")
        .sum()
        .collect()
    )
    votes = np.array([row[0] for row in pattern_counts]).reshape(
        -1, len(labelling_functions)
    )
    label_model = LabelModel.fit(votes, np.array([row[1] for row in pattern_counts]))
    sample = sample_training_data(texts, max_documents, max_bytes)
    return QualityModel.fit(label_model, sample["text"], labelling_functions)


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score``, the probability that the full text is good, and ``kept``, true if it is at least ``threshold``.

    Null or blank text scores 0. A model trained on an empty table scores all other texts 0.5, which passes the
    default threshold. Scores depend only on the text, so duplicate rows get the same result.
    """

    def score_batch(column: pa.Array) -> list[np.ndarray]:
        scores = model.scores(Tokens(Texts.of(column)))
        return [scores, scores >= threshold]

    return with_batch_columns(documents, score_batch, "score double, kept boolean")


def filter_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that `score_quality` marks as ``kept``, with only their original columns."""
    scored = score_quality(
        documents.select("text", struct("*").alias("row")), model, threshold
    )
    return scored.filter("kept").select("row.*")
