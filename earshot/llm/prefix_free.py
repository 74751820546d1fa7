"""Suffix sorting via prefix-free parsing (Boucher, Gagie, Kuhnle, Langmead, Manzini and Mun, 2019).

A rolling hash marks some windows of the text as triggers, and a phrase runs from one trigger through the next. The
distinct phrases form the dictionary, and their sequence is the parse. Each suffix of the text starts with a phrase
suffix, and no such phrase suffix is a prefix of another. Text suffixes therefore sort by the dictionary's suffix
array, with ties broken by the suffix array of the remaining parse. A repeated phrase is sorted only once.

Suffixes are ordered by their first ``depth`` bytes only, which is enough to find duplicate substrings of that length.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from earshot.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
)
from earshot.llm.texts import Texts, hash_spans, sliding_integer_view

_HASHED_BYTES = 4
_HASH_FACTOR = 0x9E3779B1


class ParseResult(NamedTuple):
    """Phrases in text order. Each covers ``suffixes`` text suffixes from ``start`` whose first trigger is ``trigger``."""

    start: np.ndarray
    suffixes: np.ndarray
    trigger: np.ndarray
    row: np.ndarray

    def take(self, selection: np.ndarray) -> ParseResult:
        return ParseResult(*(column[selection] for column in self))

    def split(self, mask: np.ndarray) -> tuple[ParseResult, np.ndarray]:
        """Explode the selected phrases into one entry per suffix. Also return each entry's source phrase index."""
        entry_counts = np.where(mask, self.suffixes, 1)
        phrase_indices = np.repeat(np.arange(len(entry_counts)), entry_counts)
        suffix_counts = np.where(mask, 1, self.suffixes)[phrase_indices]
        return (
            ParseResult(
                concat_ranges(self.start, entry_counts),
                suffix_counts,
                self.trigger[phrase_indices],
                self.row[phrase_indices],
            ),
            phrase_indices,
        )


@dataclass(frozen=True)
class PrefixFreeParser:
    """Splits texts into phrases such that every substring of ``depth`` bytes contains a complete trigger.

    A window is a trigger if its minimum rolling hash occurs at either end (a closed syncmer; Edgar, 2021). Like the
    usual ``hash % p == 0`` test, this depends only on the window's contents, but it also bounds the phrase length.
    """

    depth: int

    @property
    def trigger_bytes(self) -> int:
        return (self.depth + _HASHED_BYTES + 1) // 2

    @property
    def context_bytes(self) -> int:
        """Maximum number of bytes spanned by one phrase's suffixes, each taken to ``depth`` bytes."""
        return 2 * self.depth - self.trigger_bytes

    def triggers(self, data: np.ndarray) -> np.ndarray:
        if len(data) < self.trigger_bytes:
            return np.zeros(0, np.int64)
        # Karp-Rabin hash modulo 2^32: read each four-byte window as a base-256 integer and multiply by an odd constant.
        hashes = sliding_integer_view(data, "<u4")[:-_HASHED_BYTES] * np.uint32(
            _HASH_FACTOR
        )
        hashes_per_window = self.trigger_bytes - _HASHED_BYTES + 1
        window_min, width = hashes, 1
        while step := min(width, hashes_per_window - width):
            window_min = np.minimum(window_min[:-step], window_min[step:])
            width = width + step
        return np.flatnonzero(
            (hashes[: len(window_min)] == window_min)
            | (hashes[hashes_per_window - 1 :] == window_min)
        )

    def parse(self, texts: Texts) -> ParseResult:
        """Parse texts into phrases, keeping only suffixes with at least ``depth`` bytes left in their text."""
        triggers = self.triggers(texts.data)
        rows = texts.owners(triggers)
        starts = np.maximum(np.append(0, triggers + 1)[:-1], texts.bounds[rows])
        suffix_counts = (
            np.minimum(triggers, texts.bounds[rows + 1] - self.depth) + 1 - starts
        )
        return ParseResult(starts, suffix_counts, triggers, rows).take(
            suffix_counts > 0
        )

    def trigger_hashes(self, texts: Texts, parse: ParseResult) -> np.ndarray:
        return hash_spans(
            texts.data, parse.trigger, np.full(len(parse.trigger), self.trigger_bytes)
        )

    def contexts(self, texts: Texts, parse: ParseResult) -> np.ndarray:
        """Return one zero-padded byte row per phrase, extended to cover ``depth`` bytes of its last suffix."""
        width = self.context_bytes
        rows = sliding_window_view(
            np.append(texts.data, np.zeros(width, np.uint8)), width
        )[parse.start]
        rows *= np.tri(width + 1, width, -1, np.uint8)[parse.suffixes - 1 + self.depth]
        return rows

    def suffix_order(
        self,
        contexts: np.ndarray,
        phrase_lengths: np.ndarray,
        suffix_counts: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build the suffix array for the given phrases, with suffixes numbered phrase by phrase.

        Also return a mask of the entries whose first ``depth`` bytes differ from those of the previous entry.
        """
        data, width = contexts.ravel(), contexts.shape[1]
        row_starts = width * np.arange(len(contexts))

        phrase_ids, first_rows = factorise_rows(
            contexts * np.tri(width + 1, width, -1, np.uint8)[phrase_lengths]
        )
        dictionary_suffix_counts = phrase_lengths[first_rows] - self.trigger_bytes + 1
        starts = concat_ranges(row_starts[first_rows], dictionary_suffix_counts)
        ends = np.repeat(
            row_starts[first_rows] + phrase_lengths[first_rows],
            dictionary_suffix_counts,
        )
        dictionary_ranks = rank_strings(data, starts, ends - starts)

        lookahead_lengths = suffix_counts - 1 + self.depth - phrase_lengths
        parse_ranks = _prefix_ranks(
            data,
            row_starts + phrase_lengths,
            lookahead_lengths,
            self.depth - self.trigger_bytes,
        )

        dictionary_indices = concat_ranges(
            lengths_to_offsets(dictionary_suffix_counts)[phrase_ids], suffix_counts
        )
        parse_indices = concat_ranges(
            parse_ranks.shape[1] * np.arange(len(contexts))
            + self.depth
            - phrase_lengths,
            suffix_counts,
        )
        keys = (
            dictionary_ranks[dictionary_indices] * len(contexts)
            + parse_ranks.ravel()[parse_indices]
        )
        order = np.argsort(keys)
        return order, is_run_start(keys[order])


def factorise_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode byte rows, returning each row's code and the index of each code's first occurrence."""
    column = to_binary_array(rows.ravel(), rows.shape[1] * np.arange(len(rows) + 1))
    codes = column.dictionary_encode().indices.to_numpy()
    return codes, np.flatnonzero(is_run_start(np.maximum.accumulate(codes)))


def rank_strings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Rank each span of ``data`` by the number of spans that sort before it, refining ties four bytes at a time."""
    blocks = sliding_integer_view(data, ">u4")
    prefix_masks = np.array(
        [2**32 - (1 << 8 * (4 - num_bytes)) for num_bytes in range(5)]
    )
    ranks = np.zeros(len(starts), np.int64)
    spans = np.arange(len(starts))
    positions = np.arange(len(starts))
    offset = 0
    while len(spans):
        block_lengths = np.minimum(lengths[spans] - offset, 4)
        keys = (
            ranks[spans] << 35
            | (blocks[starts[spans] + offset] & prefix_masks[block_lengths]) << 3
            | block_lengths
        )
        order = np.argsort(keys)
        spans, keys = spans[order], keys[order]
        is_group_start = is_run_start(keys)
        ranks[spans] = np.maximum.accumulate(positions * is_group_start)
        is_tied = ~(is_group_start & np.roll(is_group_start, -1)) & (keys & 7 == 4)
        spans = spans[is_tied]
        positions = positions[is_tied]
        offset = offset + 4
    return ranks


def _prefix_ranks(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, max_length: int
) -> np.ndarray:
    """Return a matrix where ``[i, n]`` ranks span i by its first n bytes, using the sort order and its LCP array."""
    order = np.argsort(rank_strings(data, starts, lengths))
    rows = sliding_window_view(
        np.append(data, np.zeros(max_length + 1, np.uint8)), max_length + 1
    )[starts[order]]
    mismatches = rows[1:] != rows[:-1]
    mismatches[
        np.arange(len(mismatches)), np.minimum(lengths[order][1:], lengths[order][:-1])
    ] = True
    ranks = np.zeros((len(starts), max_length + 1), np.int32)
    ranks[order[1:]] = np.cumsum(
        mismatches.argmax(axis=1)[:, None] < np.arange(max_length + 1),
        axis=0,
        dtype=np.int32,
    )
    return ranks
