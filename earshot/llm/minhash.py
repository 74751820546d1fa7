"""Word shingle sets as sorted 64-bit hashes, with MinHash signatures (Broder, 1997) and exact intersection sizes."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from earshot.llm.arrays import (
    lengths_to_offsets,
    segment_unique,
    offsets_to_row_indices,
    concat_ranges,
    mix64,
)
from earshot.llm.texts import NOT_SPACE, Texts

_COLUMN_BATCH_SIZE = 2048


def meets_jaccard_threshold(
    intersection_sizes: np.ndarray,
    sizes_a: np.ndarray,
    sizes_b: np.ndarray,
    min_percent: int,
) -> np.ndarray:
    """Return whether the Jaccard similarity is at least ``min_percent``, using exact integer arithmetic."""
    return 100 * intersection_sizes >= min_percent * (
        sizes_a + sizes_b - intersection_sizes
    )


class ShingleSets(NamedTuple):
    """A batch of shingle sets in one flat array, where set i is ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, shingle_words: int) -> ShingleSets:
        """Build each text's shingle set. A text with too few words has one shingle, and one with no words has none."""
        words = Texts.of(column).lowered().words(NOT_SPACE)
        pad_width = shingle_words - 1
        padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], pad_width), 0)
        counts = np.maximum(words.counts - pad_width, words.counts > 0)
        starts = concat_ranges(
            words.bounds[:-1] + pad_width * np.arange(len(counts)), counts
        )
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(shingle_words):
            hashes = mix64(hashes + padded[starts + offset])
        return cls(*segment_unique(hashes, lengths_to_offsets(counts)))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def each(self) -> list[np.ndarray]:
        return [self.hashes[start:end] for start, end in pairwise(self.bounds.tolist())]

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each set. Equal sets have equal digests."""
        return [blake2b(hashes, digest_size=16).digest() for hashes in self.each()]

    def signatures(self, num_permutations: int) -> np.ndarray:
        """Return each set's MinHash signature, with one 16-bit value per permutation. Empty sets get all zeros."""
        hashes = self.hashes.astype(np.uint32)
        non_empty = np.flatnonzero(self.sizes)
        starts = self.bounds[non_empty]
        permuted = np.empty_like(hashes)
        min_hashes = np.zeros((num_permutations, len(self.sizes)), np.uint32)
        for row, multiplier in zip(
            min_hashes,
            mix64(np.arange(1, num_permutations + 1)).astype(np.uint32) | np.uint32(1),
        ):
            row[non_empty] = np.minimum.reduceat(
                np.multiply(hashes, multiplier, out=permuted), starts
            )
        # Odd multipliers preserve a hash's lowest bit, so without mixing it would be the same in every permutation.
        return mix64(min_hashes).T.astype(np.uint16)

    def overlaps(self, other: ShingleSets) -> np.ndarray:
        """Return the size of each set's intersection with the set at the same index in ``other``."""
        pairs = zip(self.each(), other.each(), strict=True)
        return np.array(
            [
                len(np.intersect1d(left, right, assume_unique=True))
                for left, right in pairs
            ]
        )

    def overlap_table(self, other: ShingleSets) -> np.ndarray:
        """Return all pairwise intersection sizes with ``other``, computed as a product of incidence matrices."""
        common_shingles = np.intersect1d(self.hashes, other.hashes)
        intersection_sizes = np.zeros((len(self.sizes), len(other.sizes)), np.int64)
        for left, right in zip(
            self._incidence(common_shingles), other._incidence(common_shingles)
        ):
            intersection_sizes += (left @ right.T).astype(np.int64)
        return intersection_sizes

    def _incidence(self, shingles: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the set-by-shingle incidence matrix in batches of columns. ``shingles`` must be sorted."""
        columns = np.searchsorted(shingles, self.hashes)
        is_present = np.searchsorted(shingles, self.hashes, "right") > columns
        rows, (batch_ids, columns) = offsets_to_row_indices(self.bounds)[
            is_present
        ], np.divmod(columns[is_present], _COLUMN_BATCH_SIZE)
        for batch_id in range(-(-len(shingles) // _COLUMN_BATCH_SIZE)):
            matrix = np.zeros((len(self.sizes), _COLUMN_BATCH_SIZE), np.float32)
            matrix[rows[batch_ids == batch_id], columns[batch_ids == batch_id]] = 1
            yield matrix
