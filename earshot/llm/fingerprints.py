"""Document fingerprints as bottom-k sketches (Broder, 1997), using only Spark built-in functions.

A sketch is the ascending array of the k smallest distinct 64-bit hashes of a text's word shingles. A sketch with fewer
than k hashes contains the entire set. Sketches that are merged or compared must have been built with the same k.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    get,
    greatest,
    lit,
    lower,
    lpad,
    sequence,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
)

from earshot.llm.frames import text_column
from earshot.operators.ranking import top_k

SKETCH_SIZE = 128
SHINGLE_WORDS = 5

_MAX_HASH = 2**63 - 1


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]


def _bottom_k(hashes: Column, k: int) -> Column:
    return F.slice(sort_array(array_distinct(hashes)), 1, k)


def sketch(
    text: Column, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Build the sketch of a full text, lowercased and split into words on ASCII whitespace.

    A text shorter than ``shingle_words`` counts as one shingle. Null or blank text gives an empty sketch.
    """
    if k < 2 or shingle_words < 1:
        raise ValueError("k must be at least 2 and shingle_words at least 1")

    def hash_shingles(words: Column) -> Column:
        starts = sequence(lit(0), greatest(size(words) - shingle_words, lit(0)))
        hashes = transform(
            starts,
            lambda start: xxhash64(
                *[get(words, start + n) for n in range(shingle_words)]
            ),
        )
        return when(size(words) > 0, hashes).otherwise(array())

    return _bottom_k(
        _evaluate_once(array_remove(split(lower(text), r"\s"), ""), hash_shingles), k
    )


def merge_sketches(*sketches: Column, k: int = SKETCH_SIZE) -> Column:
    """Return the sketch of the union. Chunks overlapping by ``shingle_words - 1`` words give the full text's sketch."""
    return _bottom_k(concat(*sketches), k)


def merge_sketches_by_key(
    sketches: DataFrame, key: str, k: int = SKETCH_SIZE
) -> DataFrame:
    """Return one merged ``sketch`` per value of ``key`` (including null), e.g. per source or across a book's chapters.

    Hashes are ranked rather than all collected into a list, so each task emits at most k per group.
    """
    hashes = sketches.select(
        col(key).alias("key"), explode_outer("sketch").alias("hash")
    ).distinct()
    smallest = top_k(hashes, k, [asc_nulls_last("hash")], per=["key"])
    return (
        smallest.groupBy("key")
        .agg(sort_array(collect_list("hash")))
        .toDF(key, "sketch")
    )


def distinct_shingles(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the set's cardinality: exact below k, and otherwise unbiased with a relative error near 1/sqrt(k)."""
    range_fraction = (get(hashes, k - 1).cast("double") + 2.0**63) / 2.0**64
    return when(size(hashes) < k, size(hashes).cast("double")).otherwise(
        try_divide(lit(k - 1), range_fraction)
    )


def _count_comparable_hashes(hashes: Column, other: Column, k: int) -> Column:
    """Count the hashes that fall within the hash range fully covered by the ``other`` sketch."""
    upper_bound = coalesce(get(other, k - 1), lit(_MAX_HASH))
    return _evaluate_once(
        upper_bound, lambda bound: size(F.filter(hashes, lambda value: value <= bound))
    )


def estimate_jaccard(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard index as the fraction of the union's sketch present in both sets. Two empty sets give 1."""

    def compute_overlap_ratio(union: Column) -> Column:
        intersection_size = size(array_intersect(union, array_intersect(a, b)))
        return when(size(union) == 0, 1.0).otherwise(intersection_size / size(union))

    return _evaluate_once(merge_sketches(a, b, k=k), compute_overlap_ratio)


def estimate_containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the fraction of shingles in ``a`` that are also in ``b``, or 1 if ``a`` is empty.

    Returns null if ``b`` is so much larger that no hash of ``a`` falls within the range its sketch covers.
    """
    return when(size(a) == 0, 1.0).otherwise(
        try_divide(size(array_intersect(a, b)), _count_comparable_hashes(a, b, k))
    )


def sketch_to_hex(hashes: Column) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return lower(
        array_join(transform(hashes, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def with_fingerprints(
    documents: DataFrame, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add each full text's ``sketch``, its hex encoding ``fingerprint`` and the estimated ``distinct_shingles``.

    Results depend only on the row's text, so identical texts get identical fingerprints. A null or blank text
    has an empty fingerprint and 0 shingles. A sketch has at most k hashes regardless of text length.
    """
    hashes = col("sketch")
    sketched = documents.withColumn("sketch", sketch(text_column(), k, shingle_words))
    return sketched.withColumns(
        {
            "fingerprint": sketch_to_hex(hashes),
            "distinct_shingles": distinct_shingles(hashes, k),
        }
    )
