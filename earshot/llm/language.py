"""Language identification using a GRU's per-byte probabilities, mean-pooled over each document."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from earshot.llm.arrays import is_run_start, concat_ranges, to_struct_list_array
from earshot.llm.frames import with_batch_columns, text_column, sample_training_data
from earshot.llm.gru import PAD_TOKEN, ByteGru
from earshot.llm.texts import Texts
from earshot.llm.training import Adam

UNDETERMINED = "und"

# Texts are split into overlapping windows so that a long text is processed in parallel and does not stall its batch.
_WINDOW_BYTES = 224
_MARGIN_BYTES = 16
_WINDOWS_AT_ONCE = 512
_TRAINING_BYTES, _TRAINING_WINDOWS = 64, 96


def _extract_windows(
    texts: Texts, rows: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return padded token windows for the given rows and start offsets, with shape (time, window)."""
    offsets = starts + np.arange(length)[:, None]
    tokens = texts.data.take(offsets + texts.bounds[rows], mode="clip").astype(np.int16)
    tokens[(offsets < 0) | (offsets >= texts.lengths[rows])] = PAD_TOKEN
    return tokens


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. ``languages`` is in the order of the network's labels."""

    languages: tuple[str, ...]
    network: ByteGru

    @classmethod
    def fit(
        cls, texts: Texts, languages: list[str], units: int, steps: int, seed: int
    ) -> LanguageModel:
        """Train on random windows of the texts, which must all be non-empty. Each byte takes its text's label.

        A third of the windows are spliced with another text partway, so the network learns to detect language changes.
        """
        rng = np.random.default_rng(seed)
        classes, labels = np.unique(np.array(languages, object), return_inverse=True)
        network = ByteGru.random(units, len(classes), rng)
        optimiser = Adam(network, 0.04, steps)
        for _ in range(steps if len(classes) > 1 else 0):
            rows = rng.integers(len(texts), size=_TRAINING_WINDOWS)
            max_starts = np.maximum(
                texts.lengths[rows] + _MARGIN_BYTES - _TRAINING_BYTES, 0
            )
            tokens = _extract_windows(
                texts,
                rows,
                rng.integers(-_MARGIN_BYTES, max_starts + 1),
                _TRAINING_BYTES,
            )
            is_spliced = np.arange(_TRAINING_BYTES)[:, None] > rng.integers(
                3 * _TRAINING_BYTES, size=len(rows)
            )
            source_windows = np.arange(len(rows)) - is_spliced
            tokens = np.take_along_axis(tokens, source_windows, axis=1)
            mask = tokens != PAD_TOKEN
            optimiser.step(
                network.gradients(
                    tokens, labels[rows[source_windows]], mask / mask.sum()
                )
            )
        return cls(tuple(classes), network)

    def _read(
        self, texts: Texts
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (row indices, probabilities, non-padding mask) for batches of windows that cover every byte once."""
        counts = -(-texts.lengths // _WINDOW_BYTES)
        rows = np.repeat(np.arange(len(texts)), counts)
        starts = concat_ranges(0, counts) * _WINDOW_BYTES - _MARGIN_BYTES
        without_margins = slice(_MARGIN_BYTES, -_MARGIN_BYTES)
        for batch_start in range(0, len(rows), _WINDOWS_AT_ONCE):
            batch = slice(batch_start, batch_start + _WINDOWS_AT_ONCE)
            tokens = _extract_windows(
                texts, rows[batch], starts[batch], _WINDOW_BYTES + 2 * _MARGIN_BYTES
            )
            yield rows[batch], self.network.probabilities(tokens)[
                without_margins
            ], tokens[without_margins] != PAD_TOKEN

    def pooled(self, texts: Texts) -> np.ndarray:
        """Return each text's language probabilities, averaged over all its bytes."""
        totals = np.zeros((len(texts), len(self.languages)))
        for rows, probabilities, mask in self._read(texts):
            np.add.at(
                totals,
                rows,
                np.einsum("tlw,tw->wl", probabilities, mask.astype(np.float32)),
            )
        return totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-9)

    def byte_labels(self, texts: Texts) -> np.ndarray:
        """Return the index of the most likely language for each byte."""
        labels = [
            probabilities.argmax(axis=1).T[mask.T]
            for _, probabilities, mask in self._read(texts)
        ]
        return np.concatenate([np.zeros(0, np.int64), *labels])


def train_language_model(
    labelled_df: DataFrame,
    units: int = 8,
    steps: int = 400,
    max_documents: int = 10_000,
    max_bytes: int = 16 << 20,
    seed: int = 0,
) -> LanguageModel:
    """Train on ``text`` and ``lang`` from a sample of at most ``max_documents`` rows and ``max_bytes`` of text.

    Rows without a language or text are skipped, and the sample is deduplicated. Eight ``units`` per direction are
    enough for a handful of languages; increase ``units`` and ``steps`` for more.
    """
    examples_df = (
        labelled_df.select(text_column().alias("text"), col("lang").cast("string"))
        .dropna()
        .filter("text != ''")
    )
    sample = sample_training_data(examples_df, max_documents, max_bytes)
    return LanguageModel.fit(
        Texts.of(sample["text"]), sample["lang"].to_pylist(), units, steps, seed
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each document's most likely language as ``lang_pred`` and its mean-pooled probability as ``score``.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties go to the first language by name. Predictions depend only on the text, so duplicates get the same result.
    """

    def identify_batch(column: pa.Array) -> list[np.ndarray]:
        scores = np.zeros((len(column), 1 + len(model.languages)))
        if model.languages:
            has_letter = (
                pc.match_substring_regex(column, r"\pL")
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            scores[:, 1:] = model.pooled(Texts.of(column)) * has_letter[:, None]
        return [
            np.array([UNDETERMINED, *model.languages], object)[scores.argmax(axis=1)],
            scores.max(axis=1),
        ]

    return with_batch_columns(
        documents, identify_batch, "lang_pred string, score double", batch_bytes=4 << 20
    )


def segment_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``segments``, the byte spans (``start``, exclusive ``end``) of a single ``lang``; empty if there is no text."""
    if not model.languages:
        raise ValueError("The model has learned no language")

    def segment_batch(column: pa.Array) -> list[pa.Array]:
        texts = Texts.of(column)
        labels = model.byte_labels(texts)
        starts = np.union1d(
            np.flatnonzero(is_run_start(labels)),
            texts.bounds[texts.bounds < len(labels)],
        )
        rows = texts.owners(starts)
        languages = pa.array(model.languages).take(labels[starts])
        ends = np.append(starts, len(labels))[1:] - texts.bounds[rows]
        return [
            to_struct_list_array(
                rows,
                len(texts),
                start=starts - texts.bounds[rows],
                end=ends,
                lang=languages,
            )
        ]

    return with_batch_columns(
        documents,
        segment_batch,
        "segments array<struct<start: bigint, end: bigint, lang: string>>",
    )
