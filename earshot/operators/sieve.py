"""Bloom filter prefiltering, to avoid shuffling rows that cannot match a join.

The filter is a table of at most 2**20 64-bit words, so it can be broadcast regardless of the number of keys. There are
no false negatives: a row with a matching key is always a *candidate*. False positives do occur, and become more common
as the key count grows to tens of millions, so an exact join must follow.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    isnotnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from earshot.functions.times import is_in_dates
from earshot.operators.slices import count_rows_by_date

_WORDS = 2**20


class PrefilterResult(NamedTuple):
    """Rows split into ``candidates``, which may match a key, and ``others``, which definitely do not."""

    candidates: DataFrame
    others: DataFrame


def prefilter_by_keys(rows: DataFrame, *key_tables: DataFrame) -> PrefilterResult:
    """Split ``rows`` into candidates and non-matches without shuffling them.

    All columns of a key table form its key, and must have the same names as in ``rows``.
    """
    probed, is_candidate = rows, lit(False)
    word_cols = [f"_sieve_word_{i}" for i in range(len(key_tables))]
    for word_col, keys in zip(word_cols, key_tables):
        # Equal values of different types hash differently, so cast both sides to a common type before hashing.
        common_schema = rows.select(keys.columns).union(keys).schema
        key_hash = xxhash64(
            *[col(field.name).cast(field.dataType) for field in common_schema]
        )
        word_idx = pmod(key_hash, lit(_WORDS))
        first_bit, second_bit, third_bit = (
            call_function(
                "shiftleft",
                lit(1).cast("bigint"),
                shiftright(key_hash, shift).bitwiseAND(63).cast("int"),
            )
            for shift in (40, 46, 52)
        )
        bitmask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
        bloom_filter = keys.groupBy(word_idx.alias("_sieve_place")).agg(
            bit_or(bitmask).alias(word_col)
        )
        probed = probed.withColumn("_sieve_place", word_idx).join(
            broadcast(bloom_filter), "_sieve_place", "left"
        )
        is_candidate |= zeroifnull(word_col).bitwiseAND(bitmask) == bitmask
    return PrefilterResult(
        *(
            probed.filter(condition).drop("_sieve_place", *word_cols)
            for condition in (is_candidate, ~is_candidate)
        )
    )


def prefilter_by_date(
    rows: DataFrame,
    keys: DataFrame,
    date_col: str = "event_date",
    key_counts: Mapping[date, int] | None = None,
) -> PrefilterResult:
    """Apply `prefilter_by_keys` for keys that include a date.

    Pass the keys' `count_rows_by_date` result as ``key_counts`` if it is already available.

    Dates with at least half as many keys as rows gain little from filtering. All their rows are candidates, and their
    keys are excluded to avoid saturating the Bloom filter.
    """
    key_counts = (
        count_rows_by_date(keys, date_col) if key_counts is None else key_counts
    )
    sparse_dates = [
        day
        for day, count in count_rows_by_date(rows, date_col).items()
        if count > 2 * key_counts.get(day, 0)
    ]
    is_sparse = isnotnull(date_col) & is_in_dates(date_col, filter(None, sparse_dates))
    candidates, others = prefilter_by_keys(
        rows.filter(is_sparse), keys.filter(is_sparse)
    )
    return PrefilterResult(candidates.unionByName(rows.filter(~is_sparse)), others)
