"""Batches of texts and their words, backed by a single UTF-8 byte array for vectorised processing."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from earshot.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges, mix64


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
# All non-ASCII characters are treated as letters.
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def sliding_integer_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the integer starting at each byte offset, including ``len(data)``, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(data) + 1, dtype, padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span."""
    blocks = sliding_integer_view(data, "<u8")
    hashes = mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    num_tail_blocks = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, num_tail_blocks)
    offset = 8 * concat_ranges(1, num_tail_blocks)
    tail_hashes = mix64(
        blocks[starts[span_idx] + offset]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - offset, 8)]
    )
    np.add.at(hashes, span_idx, mix64(tail_hashes + offset.astype(np.uint64)))
    return mix64(hashes + lengths.astype(np.uint64))


@dataclass(frozen=True)
class Words:
    """Words stored as spans of ``data``. Text i contains the words ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def ends(self) -> np.ndarray:
        return self.starts + self.lengths

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.lengths)

    def column(self) -> pa.Array:
        return to_binary_array(
            self.data[concat_ranges(self.starts, self.lengths)],
            lengths_to_offsets(self.lengths),
        )


@dataclass(frozen=True)
class Texts:
    """A batch of texts in one byte array. Text i is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        """Build a batch from a string or binary column. Nulls become empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, content = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def translated(self, table: bytes) -> np.ndarray:
        return np.frombuffer(self.data.tobytes().translate(table), np.uint8)

    def lowered(self) -> Texts:
        """Return a copy with ASCII letters lowercased."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.bounds)

    def words(self, alphabet: bytes) -> Words:
        """Tokenise each text into maximal runs of bytes in ``alphabet``, a `byte_class` table."""
        is_word_byte = self.translated(alphabet).view(bool)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(is_word_byte > continues_word[:-1])
        last_idx = np.flatnonzero(is_word_byte > continues_word[1:])
        return Words(
            self.data,
            starts,
            last_idx + 1 - starts,
            np.searchsorted(starts, self.bounds),
        )
