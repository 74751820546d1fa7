"""Heuristic labelling functions for text quality. They are noisy, correlated and language-agnostic."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np

from earshot.llm.arrays import segment_unique, segment_reduce, mix64
from earshot.llm.texts import NOT_SPACE, Texts

BAD, GOOD, ABSTAIN = range(3)

# Bit flags for the byte classes. Non-ASCII characters count as lowercase letters.
_LOWER, _UPPER, _DIGIT, _STOP, _PUNCTUATION, _SYMBOL = (1 << bit for bit in range(6))
_BYTE_CLASS_PATTERNS = {
    rb"\s": 0,
    rb"[a-z\x80-\xFF]": _LOWER,
    rb"[A-Z]": _UPPER,
    rb"[0-9]": _DIGIT,
    rb"[.?]": _STOP,
    rb"""[,;:'"()-]""": _PUNCTUATION,
    rb".": _SYMBOL,
}
_BYTE_CLASS_TABLE = bytes(
    next(
        flag
        for pattern, flag in _BYTE_CLASS_PATTERNS.items()
        if re.match(pattern, bytes([value]))
    )
    for value in range(256)
)


class Tokens:
    """Whitespace-separated tokens of a batch of texts, with the features used by the heuristics and the scorer."""

    def __init__(self, texts: Texts):
        self.words = words = texts.words(NOT_SPACE)
        byte_classes = texts.translated(_BYTE_CLASS_TABLE)
        self.hashes = words.hashes()
        self.first_kind = byte_classes[words.starts]
        self.last_kind = byte_classes[words.ends - 1]
        self.all_kinds = np.bitwise_or.reduceat(byte_classes, words.starts)

    def previous(self, values: np.ndarray) -> np.ndarray:
        """Lag ``values`` by one token, filling with 0 at the start of each text."""
        shifted = np.roll(values, 1)
        bounds = self.words.bounds
        shifted[bounds[bounds < len(values)]] = 0
        return shifted

    def share(self, mask: np.ndarray) -> np.ndarray:
        """Return the fraction of tokens in each text for which ``mask`` is true."""
        return segment_reduce(np.add, mask, self.words.bounds, np.int64) / np.maximum(
            self.words.counts, 1
        )

    @cached_property
    def is_repeat(self) -> np.ndarray:
        return self.hashes == self.previous(self.hashes)

    @cached_property
    def is_fresh_word(self) -> np.ndarray:
        """Whether each token has a lowercase letter, has no digit or symbol, and differs from the previous token."""
        return (
            self.all_kinds & (_LOWER | _DIGIT | _SYMBOL) == _LOWER
        ) & ~self.is_repeat


class LabellingFunction(NamedTuple):
    """Votes bad or good when a text's metric is at or beyond the corresponding threshold, and abstains in between."""

    name: str
    measure: Callable[[Tokens], np.ndarray]
    bad: float
    good: float
    min_tokens: int = 1

    def vote(self, tokens: Tokens) -> np.ndarray:
        scaled_score = (self.measure(tokens) - self.bad) / (self.good - self.bad)
        too_short = tokens.words.counts < self.min_tokens
        return np.select(
            [too_short, scaled_score <= 0, scaled_score >= 1],
            [ABSTAIN, BAD, GOOD],
            ABSTAIN,
        )


def _ordinary_word_ratio(tokens: Tokens) -> np.ndarray:
    return tokens.share(tokens.is_fresh_word)


def _short_word_ratio(tokens: Tokens) -> np.ndarray:
    """Return the fraction of short words. Short function words are common in prose but rare in lists and spam."""
    return tokens.share(tokens.is_fresh_word & (tokens.words.lengths <= 3))


def _consecutive_word_ratio(tokens: Tokens) -> np.ndarray:
    return tokens.share(tokens.is_fresh_word & tokens.previous(tokens.is_fresh_word))


def _distinct_bigram_ratio(tokens: Tokens) -> np.ndarray:
    bigram_hashes = mix64(tokens.previous(tokens.hashes)) + tokens.hashes
    return np.diff(segment_unique(bigram_hashes, tokens.words.bounds)[1]) / np.maximum(
        tokens.words.counts, 1
    )


def _repeated_token_ratio(tokens: Tokens) -> np.ndarray:
    return tokens.share(tokens.is_repeat)


def _symbol_ratio(tokens: Tokens) -> np.ndarray:
    return tokens.share(tokens.all_kinds & _SYMBOL > 0)


def _all_caps_ratio(tokens: Tokens) -> np.ndarray:
    return tokens.share(
        (tokens.all_kinds & (_LOWER | _UPPER) == _UPPER) & (tokens.words.lengths > 2)
    )


def _non_alphabetic_ratio(tokens: Tokens) -> np.ndarray:
    return tokens.share(tokens.all_kinds & (_LOWER | _UPPER) == 0)


LABELLING_FUNCTIONS = (
    LabellingFunction("ordinary words", _ordinary_word_ratio, bad=0.6, good=0.8),
    LabellingFunction(
        "short words", _short_word_ratio, bad=0.08, good=0.15, min_tokens=25
    ),
    LabellingFunction(
        "running text", _consecutive_word_ratio, bad=0.45, good=0.7, min_tokens=4
    ),
    LabellingFunction(
        "distinct pairs", _distinct_bigram_ratio, bad=0.3, good=0.6, min_tokens=10
    ),
    LabellingFunction(
        "stutter", _repeated_token_ratio, bad=0.3, good=0.1, min_tokens=5
    ),
    LabellingFunction("symbols", _symbol_ratio, bad=0.25, good=0.1),
    LabellingFunction("capitals", _all_caps_ratio, bad=0.3, good=0.1),
    LabellingFunction("letterless tokens", _non_alphabetic_ratio, bad=0.3, good=0.15),
)


def apply_labelling_functions(
    tokens: Tokens, labellers: Sequence[LabellingFunction]
) -> np.ndarray:
    """Return the label matrix, with one row per text and one column per labelling function."""
    return np.stack([labeller.vote(tokens) for labeller in labellers], axis=1)
