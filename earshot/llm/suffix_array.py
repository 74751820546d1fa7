"""A word-level suffix array for one shard of documents, with batched pattern search."""

from __future__ import annotations

import numpy as np

from earshot.llm.arrays import is_run_start

SENTINEL = 0
"""Token for the end of a text or a word that occurs in no pattern. It never matches; real tokens are greater."""


class SuffixArray:
    """Suffix array whose ``order`` holds the real tokens' positions, sorted by suffix up to the next `SENTINEL`."""

    def __init__(self, tokens: np.ndarray):
        """Build by prefix doubling, re-sorting only the suffixes still tied. The last token must be `SENTINEL`."""
        self.tokens = tokens
        sentinel_idx = np.flatnonzero(tokens == SENTINEL)
        self.order = np.flatnonzero(tokens)
        # Each sentinel gets a unique rank, so no comparison runs past one.
        ranks = np.zeros(len(tokens), np.int64)
        ranks[sentinel_idx] = np.arange(len(sentinel_idx))
        active_idx = np.arange(len(self.order))
        keys = tokens[self.order].astype(np.int64)
        depth = 1
        while len(active_idx):
            sort_idx = np.argsort(keys)
            self.order[active_idx] = suffixes = self.order[active_idx][sort_idx]
            run_start_mask = is_run_start(keys[sort_idx])
            ranks[suffixes] = len(sentinel_idx) + np.maximum.accumulate(
                active_idx * run_start_mask
            )
            is_tied = ~(run_start_mask & np.roll(run_start_mask, -1))
            active_idx = active_idx[is_tied]
            suffixes = suffixes[is_tied]
            keys = ranks[suffixes] * len(tokens) + ranks[suffixes + depth]
            depth = 2 * depth

    def longest_matches(
        self, patterns: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the length and one position of the longest matching prefix of each slice of ``patterns``."""
        if not len(self.order):
            return np.zeros_like(starts), np.zeros_like(starts)
        insert_idx, lcp_low, lcp_high = self._bisect(
            patterns, starts, lengths, past_matches=False
        )
        best_idx = np.clip(
            np.where(lcp_low > lcp_high, insert_idx - 1, insert_idx),
            0,
            len(self.order) - 1,
        )
        return np.maximum(lcp_low, lcp_high), self.order[best_idx]

    def occurrences(
        self, patterns: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the first matching index in ``order`` and the match count for each slice of ``patterns``."""
        first_idx = self._bisect(patterns, starts, lengths, past_matches=False)[0]
        return (
            first_idx,
            self._bisect(patterns, starts, lengths, past_matches=True)[0] - first_idx,
        )

    def _bisect(
        self,
        patterns: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        past_matches: bool,
    ) -> tuple[np.ndarray, ...]:
        """Return each pattern's insertion point in ``order`` and its LCP lengths with the suffixes before and at it.

        Comparisons skip the longest common prefix (LCP) of the pattern and both ends of the search interval (Manber
        and Myers, 1993). Each pattern must be followed by another token and must not contain `SENTINEL`.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.order))
        lcp_low = np.zeros_like(low)
        lcp_high = np.zeros_like(low)
        while len(active_idx := np.flatnonzero(low < high)):
            mid = (low[active_idx] + high[active_idx]) // 2
            suffix = self.order[mid]
            start = starts[active_idx]
            length = lengths[active_idx]
            lcp = np.minimum(lcp_low[active_idx], lcp_high[active_idx])
            matching_idx = np.arange(len(active_idx))
            while len(matching_idx):
                offset = lcp[matching_idx]
                is_match = (
                    self.tokens[suffix[matching_idx] + offset]
                    == patterns[start[matching_idx] + offset]
                )
                matching_idx = matching_idx[is_match & (offset < length[matching_idx])]
                lcp[matching_idx] += 1
            go_right = np.where(
                lcp == length,
                past_matches,
                self.tokens[suffix + lcp] < patterns[start + lcp],
            )
            low[active_idx[go_right]], lcp_low[active_idx[go_right]] = (
                mid[go_right] + 1,
                lcp[go_right],
            )
            high[active_idx[~go_right]], lcp_high[active_idx[~go_right]] = (
                mid[~go_right],
                lcp[~go_right],
            )
        return low, lcp_low, lcp_high
