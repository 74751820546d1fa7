"""Exact set similarity self-join."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from earshot.operators.joins import lookup
from earshot.operators.ranking import with_global_row_number
from earshot.runtime import materialize

_PAIR_COLUMNS = ("set_a", "set_b", "size_a", "size_b")


def find_similar_sets(
    memberships: DataFrame,
    min_shared: int,
    min_jaccard: Fraction,
    degree_threshold: int = 128,
) -> DataFrame:
    """Find all set pairs with at least ``min_shared`` common members and a Jaccard index of at least ``min_jaccard``.

    ``memberships`` has two columns, set and member, and no duplicate rows. It is read several times, so it should be
    materialized. The result has ``set_a < set_b``, ``size_a``, ``size_b`` and ``shared``.

    A very frequent member would generate a quadratic number of pairs. Prefix filtering (Xiao, Wang, Lin and Yu, 2008)
    avoids that: a set that needs n common members can exclude up to n - 1 of its own (the suffix), because any true
    match still shares one of the rest (the prefix). As the smaller set of a pair it needs almost twice as many, so
    its suffix can be longer. Members of more than ``degree_threshold`` sets go into the suffix, most frequent first.
    Prefixes generate candidate pairs of compatible size, and suffix members are then looked up for the candidates
    that can still qualify. ``degree_threshold`` affects only performance, not the result.
    """
    numerator = min_jaccard.numerator
    denominator = min_jaccard.denominator

    def meets_thresholds(shared: Column, union_size: Column) -> Column:
        return (shared >= min_shared) & (shared * denominator >= union_size * numerator)

    def is_similar(shared: Column) -> Column:
        return meets_thresholds(shared, col("size_a") + col("size_b") - shared)

    # Until pairs are canonicalised, set a is the smaller of the two.
    entries = _with_sizes_and_degrees(memberships, min_shared)
    frequent_entries = entries.filter(col("degree") > degree_threshold)
    size_filter = is_similar(col("size_a"))
    if frequent_entries.isEmpty():
        return _canonicalise_pairs(
            _count_proposals(entries, entries, size_filter, degree_threshold).filter(
                is_similar(col("shared"))
            )
        )

    # All sets use the same global member order. A set's suffix is its members ranked at or before its cutoff.
    rank = struct((-col("degree")).alias("rarity"), "member")
    numbered = with_global_row_number(
        frequent_entries, [col("set"), desc("degree"), col("member")]
    )
    numbered = lookup(
        numbered, numbered.groupBy("set").agg(F.min("position").alias("first")), "set"
    )
    suffix_size = col("position") - col("first") + 1
    size = col("size")
    cutoff = struct(rank.alias("rank"), suffix_size.alias("held"))
    cutoffs = numbered.groupBy("set").agg(
        F.max(
            when(~meets_thresholds(suffix_size, 2 * size - suffix_size), cutoff)
        ).alias("as_smaller"),
        F.max(when(~meets_thresholds(suffix_size, size), cutoff)).alias("as_larger"),
    )
    with_cutoffs = materialize(lookup(entries, cutoffs, "set"))
    in_suffix = coalesce(rank <= col("cut.rank"), lit(False))
    sides = [
        with_cutoffs.select(*entries.columns, col(side).alias("cut"))
        for side in ("as_smaller", "as_larger")
    ]
    prefix_pairs = _count_proposals(
        *(side.filter(~in_suffix) for side in sides), size_filter, degree_threshold
    )

    # Any common member not yet counted is in the suffix of the set with the later cutoff.
    def pick_by_later_cutoff(col_a: str, col_b: str) -> Column:
        a_is_later = isnull("cut_b") | (col("cut_a.rank") >= col("cut_b.rank"))
        return when(a_is_later, col(col_a)).otherwise(col(col_b))

    probe_cols = {
        "set": pick_by_later_cutoff("set_a", "set_b"),
        "partner": pick_by_later_cutoff("set_b", "set_a"),
    }
    prefix_pairs = prefix_pairs.withColumns(
        {**probe_cols, "cut": pick_by_later_cutoff("cut_a", "cut_b")}
    )
    candidates = materialize(
        prefix_pairs.filter(is_similar(col("shared") + zeroifnull("cut.held")))
    )
    probes = (
        lookup(candidates, frequent_entries, "set", how="inner")
        .filter(in_suffix)
        .withColumn("set", col("partner"))
    )
    matches = lookup(probes, frequent_entries, "set", "member", how="semi")
    counts = candidates.select(*_PAIR_COLUMNS, "shared").unionByName(
        matches.select(*_PAIR_COLUMNS, lit(1).alias("shared"))
    )
    return _canonicalise_pairs(
        counts.groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("shared").alias("shared"))
        .filter(is_similar(col("shared")))
    )


def _with_sizes_and_degrees(memberships: DataFrame, min_size: int) -> DataFrame:
    """Add set size and member degree (number of sets), dropping memberships that cannot contribute to a pair."""
    entries = memberships.toDF("set", "member")
    sizes = (
        entries.groupBy("set")
        .agg(count("*").alias("size"))
        .filter(col("size") >= min_size)
    )
    degrees = (
        entries.groupBy("member")
        .agg(count("*").alias("degree"))
        .filter(col("degree") > 1)
    )
    return materialize(
        lookup(
            lookup(entries, sizes, "set", how="inner"), degrees, "member", how="inner"
        )
    )


def _count_proposals(
    smaller: DataFrame, larger: DataFrame, size_filter: Column, block_size: int
) -> DataFrame:
    """Count common members per size-compatible pair, splitting each member's sets into blocks to avoid skew."""
    num_blocks = ceil(col("degree") / block_size)
    own_block = pmod(xxhash64("set"), num_blocks)
    all_blocks = explode(sequence(lit(0).cast("bigint"), num_blocks - 1))
    set_cols = [
        column for column in smaller.columns if column not in ("member", "degree")
    ]

    def build_join_side(entries: DataFrame, side: str, other_side: str) -> DataFrame:
        renamed = [col(column).alias(f"{column}_{side}") for column in set_cols]
        return entries.select(
            "member",
            own_block.alias(f"block_{side}"),
            all_blocks.alias(f"block_{other_side}"),
            *renamed,
        )

    is_ordered = expr("size_a < size_b OR size_a = size_b AND set_a < set_b")
    return (
        build_join_side(smaller, "a", "b")
        .join(build_join_side(larger, "b", "a"), ["member", "block_a", "block_b"])
        .filter(is_ordered & size_filter)
        .groupBy(*[f"{column}_{side}" for column in set_cols for side in "ab"])
        .agg(count("*").alias("shared"))
    )


def _canonicalise_pairs(pairs: DataFrame) -> DataFrame:
    """Reorder each pair so that ``set_a < set_b``."""
    sides = [
        struct(col(f"set_{side}").alias("set"), col(f"size_{side}").alias("size"))
        for side in "ab"
    ]
    a, b = least(*sides), greatest(*sides)
    return pairs.select(a["set"], b["set"], a["size"], b["size"], "shared").toDF(
        *_PAIR_COLUMNS, "shared"
    )
