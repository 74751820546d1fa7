"""Detect and remove training documents that overlap a benchmark, using suffix arrays of the training text.

Each task splits its documents into shards, builds a suffix array over a shard's words, and binary-searches it for
every suffix of every benchmark item. The corpus is never shuffled, so duplicates and frequent passages cause no skew.
Words are runs of digits, letters and non-ASCII characters, and are compared exactly after ASCII lowercasing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_union,
    col,
    concat_ws,
    greatest,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from earshot.llm.arrays import (
    merge_spans,
    offsets_to_row_indices,
    concat_ranges,
    to_struct_list_array,
)
from earshot.llm.frames import with_batch_columns, flat_map_batches, text_column
from earshot.llm.suffix_array import SENTINEL, SuffixArray
from earshot.llm.texts import ALPHANUMERIC, Texts
from earshot.runtime import materialize, generate_unique_token

WINDOW_WORDS = 13
SHARD_BYTES = 4 << 20
BLOCK_BYTES = 4 << 20


class _BenchmarkBlock(NamedTuple):
    """A block of benchmark items. ``tokens`` holds one-based indices into ``vocabulary``, terminated by `SENTINEL`."""

    ids: pa.Array
    vocabulary: pa.Array
    tokens: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> _BenchmarkBlock:
        words = Texts.of(table["text"]).lowered().words(ALPHANUMERIC)
        encoded = words.column().dictionary_encode()
        tokens = np.append(encoded.indices.to_numpy() + 1, SENTINEL)
        return cls(
            table["item_id"].combine_chunks(), encoded.dictionary, tokens, words.bounds
        )


class _ShardMatcher:
    """The length and position of the longest match in one document shard, for every suffix of the benchmark items."""

    def __init__(self, texts: pa.Array, block: Broadcast):
        self.items = items = _BenchmarkBlock(*block.value)
        words = Texts.of(texts).lowered().words(ALPHANUMERIC)
        tokens = (
            pc.index_in(words.column(), items.vocabulary)
            .fill_null(SENTINEL - 1)
            .to_numpy()
            + 1
        )
        self.index = SuffixArray(np.insert(tokens, words.bounds[1:], SENTINEL))
        self.word_counts = words.counts
        self._firsts = words.bounds + np.arange(len(words.bounds))
        self.item_of = offsets_to_row_indices(items.bounds)
        suffixes = np.arange(len(self.item_of))
        lengths = items.bounds[self.item_of + 1] - suffixes
        self.longest, self.places = self.index.longest_matches(
            items.tokens, suffixes, lengths
        )

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert shard positions to row indices and word offsets within those rows."""
        rows = np.searchsorted(self._firsts, positions, "right") - 1
        return rows, positions - self._firsts[rows]


def _find_contaminated_spans(block: Broadcast, window: int, texts: pa.Array) -> list:
    matcher = _ShardMatcher(texts, block)
    window_sizes = np.minimum(np.diff(matcher.items.bounds), window)
    matched_suffixes = np.flatnonzero(matcher.longest >= window_sizes[matcher.item_of])
    item_indices = matcher.item_of[matched_suffixes]
    start_ranks, counts = matcher.index.occurrences(
        matcher.items.tokens, matched_suffixes, window_sizes[item_indices]
    )
    # Deduplicate so that an n-gram repeated within an item has its occurrences listed only once.
    item_indices, start_ranks, counts = np.unique(
        [item_indices, start_ranks, counts], axis=1
    )
    item_indices = np.repeat(item_indices, counts)
    positions = matcher.index.order[concat_ranges(start_ranks, counts)]
    rows, starts = matcher.locate(positions)
    order = np.lexsort([starts, item_indices, rows])
    rows = rows[order]
    item_indices = item_indices[order]
    starts = starts[order]
    first, ends = merge_spans(
        rows * len(window_sizes) + item_indices,
        starts,
        starts + window_sizes[item_indices],
    )
    ids = matcher.items.ids.take(item_indices[first])
    return [
        matcher.word_counts,
        to_struct_list_array(
            rows[first], len(texts), start=starts[first], end=ends, item_id=ids
        ),
    ]


def _find_longest_match_per_item(
    block: Broadcast, texts: pa.Array, doc_ids: pa.Array
) -> list:
    matcher = _ShardMatcher(texts, block)
    order = np.lexsort([-matcher.longest, matcher.item_of])
    best = order[matcher.items.bounds[np.flatnonzero(np.diff(matcher.items.bounds))]]
    best = best[matcher.longest[best] > 0]
    item_indices, (rows, starts) = matcher.item_of[best], matcher.locate(
        matcher.places[best]
    )
    item_starts = best - matcher.items.bounds[item_indices]
    return [
        matcher.items.ids.take(item_indices),
        matcher.longest[best],
        item_starts,
        doc_ids.take(rows),
        starts,
    ]


def _broadcast_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[Broadcast]:
    """Broadcast the items in one or more blocks, each at most ``block_bytes`` excluding its longest item."""
    items = benchmark.select(
        col("item_id").cast("string"), text_column().alias("text")
    ).dropna(subset="text")
    items = items.distinct()
    size = octet_length(concat_ws(" ", "item_id", "text"))
    for hash_bits in count():
        block = pmod(xxhash64("item_id", "text"), lit(2**hash_bits))
        if (
            items.groupBy(block)
            .agg((F.sum(size) - F.max(size) > block_bytes).alias("over"))
            .filter("over")
            .isEmpty()
        ):
            break
    for block_index in range(2**hash_bits):
        yield benchmark.sparkSession.sparkContext.broadcast(
            tuple(_BenchmarkBlock.of(items.filter(block == block_index).toArrow()))
        )


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by the union of ``spans``, which must be sorted by start."""

    def add_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        word_count = acc["words"] + max_end - greatest(acc["reach"], span["start"])
        return struct(word_count.alias("words"), max_end.alias("reach"))

    zero = lit(0).cast("bigint")
    return aggregate(spans, struct(zero.alias("words"), zero.alias("reach")), add_span)[
        "words"
    ]


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_percent: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with its full text's overlap with the items (``item_id``, ``text``) of ``benchmark``.

    A match is ``window`` consecutive words of an item, or all words of a shorter item. Adds ``n_words``;
    ``matches``, the maximal word spans (``start``, ``end`` exclusive) covered by the matches of one ``item_id``;
    ``n_hit``, the number of words in any span; ``item_ids``, sorted as strings; and ``contaminated``, true if
    ``n_hit`` is positive and at least ``min_percent`` of ``n_words``.

    Null and empty texts have no words in either input, and an empty benchmark matches nothing. Items that share an
    id count as one; an item with a null id counts towards ``n_hit`` but is omitted from ``item_ids``. Rows are
    evaluated independently, so duplicates get the same result. A benchmark larger than ``block_bytes`` is searched
    in blocks, with one pass per block.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    spans_type = "array<struct<start: bigint, end: bigint, item_id: string>>"
    temp_col = f"_{generate_unique_token()}"
    documents = documents.withColumn("matches", array().cast(spans_type))
    for block_index, block in enumerate(
        _broadcast_benchmark_blocks(benchmark, block_bytes)
    ):
        current = materialize(documents) if block_index else documents
        find_spans = partial(_find_contaminated_spans, block, window)
        with_spans = with_batch_columns(
            current,
            find_spans,
            f"n_words bigint, {temp_col} {spans_type}",
            batch_bytes=SHARD_BYTES,
        )
        documents = with_spans.withColumn(
            "matches", sort_array(array_union("matches", temp_col))
        ).drop(temp_col)
    item_ids = sort_array(array_distinct(array_compact(col("matches")["item_id"])))
    annotated = documents.withColumns(
        {"n_hit": _count_covered_words(col("matches")), "item_ids": item_ids}
    )
    hit_col = "n_hit"
    return annotated.withColumn(
        "contaminated",
        (col(hit_col) > 0) & (100 * col(hit_col) >= min_percent * col("n_words")),
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_percent: int = 5,
) -> DataFrame:
    """Drop the documents that `find_contamination` flags as contaminated, keeping only the input columns."""
    annotated = find_contamination(
        documents.select("text", struct("*").alias("row")),
        benchmark,
        window,
        min_percent,
    )
    return annotated.filter(~col("contaminated")).select("row.*")


def longest_matches(
    documents: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Find each item's longest verbatim match in any shard, with no minimum length, to measure benchmark leakage.

    Returns ``item_id``, ``n_words`` and one match location: ``item_start``, ``doc_id`` and ``doc_start``. Starts are
    zero-based word offsets. Items that share no word with the documents are omitted.
    """
    ddl = "item_id string, n_words bigint, item_start bigint, doc_id bigint, doc_start bigint"
    texts = documents.select(text_column(), col("doc_id").cast("bigint"))
    blocks = _broadcast_benchmark_blocks(benchmark, block_bytes)
    block_matches = [
        materialize(
            flat_map_batches(
                texts, partial(_find_longest_match_per_item, block), ddl, SHARD_BYTES
            )
        )
        for block in blocks
    ]
    best = F.max(struct("n_words", "item_start", "doc_id", "doc_start")).alias("best")
    return (
        reduce(DataFrame.union, block_matches)
        .groupBy("item_id")
        .agg(best)
        .select("item_id", "best.*")
    )
