"""A convolutional text classifier (Kim, 2014): hashed word embeddings, filters of several widths, max pooling."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from earshot.llm.arrays import (
    lengths_to_offsets,
    segment_unique,
    offsets_to_row_indices,
    concat_ranges,
)
from earshot.llm.texts import ALPHANUMERIC, Texts, hash_spans
from earshot.llm.training import Adam, sigmoid, scatter_add

KERNEL_WIDTHS = (1, 2, 3)
NUM_FILTERS = 8
EMBEDDING_DIM = 8
NUM_BUCKETS = 1 << 19
# k-max pooling (Kalchbrenner et al., 2014) keeps each filter's top activations to distinguish one match from many.
POOL_TOP_K = 3

# A word's embedding is the sum of a whole-word row and a prefix row, so that inflected forms share the prefix row.
_STEM_BYTES = 6
_PADDING = max(KERNEL_WIDTHS) - 1
_BATCH_TEXTS, _EMBEDDING_RATE = 32, 0.1
_PRIOR_TEXTS, _BLAME_PASSES = 8, 15


class Tokens(NamedTuple):
    """The two embedding indices of each word. Texts are right-padded with index 0 so that no filter spans two texts."""

    rows: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> Tokens:
        words = texts.lowered().words(ALPHANUMERIC)
        offsets = lengths_to_offsets(words.counts + _PADDING)
        rows = np.zeros((2, offsets[-1]), np.int32)
        positions = concat_ranges(offsets[:-1], words.counts)
        for i, lengths in enumerate(
            [words.lengths, np.minimum(words.lengths, _STEM_BYTES)]
        ):
            rows[i, positions] = (
                hash_spans(words.data, words.starts, lengths)
                & np.uint64(NUM_BUCKETS - 1)
            ) + 1
        return cls(rows, offsets)

    @classmethod
    def joined(cls, batches: list[Tokens]) -> Tokens:
        batches = batches or [cls(np.zeros((2, 0), np.int32), np.zeros(1, np.int64))]
        lengths = np.concatenate([np.diff(batch.bounds) for batch in batches])
        return cls(
            np.concatenate([batch.rows for batch in batches], axis=1),
            lengths_to_offsets(lengths),
        )

    def take(self, text_indices: np.ndarray) -> Tokens:
        lengths = np.diff(self.bounds)[text_indices]
        return Tokens(
            self.rows[:, concat_ranges(self.bounds[text_indices], lengths)],
            lengths_to_offsets(lengths),
        )


def _fit_noisy_or(tokens: Tokens, labels: np.ndarray) -> np.ndarray:
    """Fit a regularised noisy-OR model and return the probability that each bucket alone gives a text label 1.

    Buckets compete to explain a positive text, so neutral words get little weight even if it is heavily duplicated.
    """
    buckets, offsets = segment_unique(tokens.rows.T.ravel(), 2 * tokens.bounds)
    smoothed_counts = np.bincount(buckets, minlength=NUM_BUCKETS + 1) + _PRIOR_TEXTS
    text_indices = offsets_to_row_indices(offsets)
    is_positive = (labels[text_indices] == 1) & (buckets > 0)
    text_indices, (active_buckets, bucket_indices) = text_indices[
        is_positive
    ], np.unique(buckets[is_positive], return_inverse=True)
    hazards = np.full(len(active_buckets), 0.01)
    for _ in range(_BLAME_PASSES):
        positive_probs = -np.expm1(-np.bincount(text_indices, hazards[bucket_indices]))
        hazards *= (
            np.bincount(bucket_indices, 1 / positive_probs[text_indices])
            / smoothed_counts[active_buckets]
        )
    return -np.expm1(-np.bincount(active_buckets, hazards, NUM_BUCKETS + 1))


class TextCnn(NamedTuple):
    """Model weights. Filters narrower than the maximum width leave their trailing kernel offsets unused."""

    embeddings: np.ndarray  # (1 + bucket, dimension)
    kernels: np.ndarray  # (width, offset, filter, dimension)
    biases: np.ndarray  # (width, filter)
    outputs: np.ndarray  # (top_k, width, filter)
    intercept: np.ndarray  # (1,)

    @classmethod
    def initial(
        cls, tokens: Tokens, labels: np.ndarray, rng: np.random.Generator
    ) -> TextCnn:
        """Initialise small random filters, and seed embedding dimension 0 with each bucket's association with label 1.

        Pooling propagates gradients to only a few positions per filter. Without this warm start it would mostly
        select a text's rarest words, and the model would overfit the training set.
        """
        embeddings = np.zeros((NUM_BUCKETS + 1, EMBEDDING_DIM), np.float32)
        embeddings[:, 0] = 2 * np.sqrt(_fit_noisy_or(tokens, labels))
        kernels = rng.normal(
            0, 0.1, (len(KERNEL_WIDTHS), max(KERNEL_WIDTHS), NUM_FILTERS, EMBEDDING_DIM)
        ).astype(np.float32)
        kernels[..., 0] += 1 / np.square(KERNEL_WIDTHS)[:, None, None]
        biases = np.zeros((len(KERNEL_WIDTHS), NUM_FILTERS))
        output_weights = np.full((POOL_TOP_K, len(KERNEL_WIDTHS), NUM_FILTERS), 0.1)
        return cls(
            embeddings,
            kernels,
            *(
                np.array(values, np.float32)
                for values in (biases, output_weights, [-3])
            ),
        )

    @classmethod
    def fit(
        cls, tokens: Tokens, labels: np.ndarray, steps: int, rng: np.random.Generator
    ) -> TextCnn:
        """Minimise cross-entropy on mini-batches of whole texts: Adam for dense weights, SGD for sparse embeddings."""
        model = cls.initial(tokens, labels, rng)
        optimiser = Adam(model[1:], 0.01, steps)
        for _ in range(steps if len(labels) else 0):
            batch = rng.integers(len(labels), size=_BATCH_TEXTS)
            rows, gradients = model.gradients(tokens.take(batch), labels[batch])
            model.embeddings[rows] -= _EMBEDDING_RATE * gradients.embeddings
            optimiser.step(gradients[1:])
        return model

    def logits(self, tokens: Tokens) -> np.ndarray:
        return self._forward(tokens)[-1]

    def gradients(
        self, tokens: Tokens, labels: np.ndarray
    ) -> tuple[np.ndarray, TextCnn]:
        """Return the active embedding rows and the mean cross-entropy gradients (for embeddings, only those rows)."""
        vectors, top_positions, features, logits = self._forward(tokens)
        d_logits = ((sigmoid(logits) - labels) / len(labels)).astype(logits.dtype)
        d_pooled = d_logits[:, None, None, None] * self.outputs * (features > 0)

        offsets = np.arange(max(KERNEL_WIDTHS))[:, None]
        positions = top_positions[..., None, :] + offsets
        d_windows = d_pooled[..., None, :] * (
            offsets < np.array(KERNEL_WIDTHS)[:, None, None]
        )
        d_kernels = np.einsum("tpwof,tpwofd->wofd", d_windows, vectors[positions])
        d_vectors = d_windows[..., None] * self.kernels
        rows, inverse = np.unique(
            tokens.rows.take(positions, axis=1, mode="clip"), return_inverse=True
        )
        d_embeddings = scatter_add(inverse, np.stack([d_vectors, d_vectors]), len(rows))
        d_outputs = np.tensordot(d_logits, features, 1)
        return rows, TextCnn(
            d_embeddings,
            d_kernels,
            d_pooled.sum(axis=(0, 1)),
            d_outputs,
            d_logits.sum(keepdims=True),
        )

    def _forward(self, tokens: Tokens) -> tuple[np.ndarray, ...]:
        """Return word vectors, pooled positions and ReLU features (both (text, top_k, width, filter)), and logits."""
        num_tokens = tokens.bounds[-1]
        vectors = np.zeros(
            (num_tokens + _PADDING, EMBEDDING_DIM), self.embeddings.dtype
        )
        for rows in tokens.rows:
            vectors[:num_tokens] += self.embeddings.take(rows, axis=0)
        feature_maps = np.zeros(
            (len(KERNEL_WIDTHS), NUM_FILTERS, num_tokens), vectors.dtype
        )
        for feature_map, kernel, width in zip(
            feature_maps, self.kernels, KERNEL_WIDTHS
        ):
            for offset in range(width):
                feature_map += kernel[offset] @ vectors[offset : offset + num_tokens].T
        feature_maps[..., np.flatnonzero(tokens.rows[0] == 0)] = -np.inf

        spans = list(pairwise(tokens.bounds.tolist()))
        filter_indices = tuple(np.indices(self.biases.shape))
        top_positions, top_values = [], []
        for _ in range(POOL_TOP_K):
            top_positions.append(
                np.stack(
                    [
                        start + feature_maps[..., start:end].argmax(axis=2)
                        for start, end in spans
                    ]
                )
            )
            top_values.append(feature_maps[(*filter_indices, top_positions[-1])])
            feature_maps[(*filter_indices, top_positions[-1])] = -np.inf
        features = np.maximum(np.stack(top_values, axis=1) + self.biases, 0)
        return (
            vectors,
            np.stack(top_positions, axis=1),
            features,
            np.tensordot(features, self.outputs, 3) + self.intercept,
        )
