"""Source mixing: upsample or downsample each source's documents to match target weights."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    explode_outer,
    floor,
    least,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from earshot.llm.frames import left_join_values, broadcast_if_small, text_column
from earshot.operators.joins import lookup
from earshot.operators.ranking import with_global_row_number
from earshot.runtime import materialize, release_materialized

_SOURCE_STAT_COLUMNS = ("source_size", "target", "rate")

Weighting = Callable[[DataFrame], DataFrame]
"""Takes one row per ``source`` with its ``source_size`` and adds a non-negative ``weight`` column."""


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Return a weighting that looks up sources by name, using ``default`` for unlisted and null sources."""
    weight_map = create_map(
        *[
            lit(item)
            for name, weight in weights.items()
            for item in (name, float(weight))
        ]
    )
    weight = coalesce(
        weight_map.cast("map<string, double>")[col("source")], lit(float(default))
    )
    return lambda sources_df: sources_df.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns ``weights`` round-robin to sources in code point order, nulls last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        weight = lit([float(weight) for weight in weights])[
            ((col("position") - 1) % len(weights)).cast("int")
        ]
        return with_global_row_number(
            sources_df, [asc_nulls_last("source")]
        ).withColumn("weight", weight)

    return assign_weights


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "bigint"
    )


def compute_source_targets(
    documents: DataFrame, weighting: Weighting, volume: float, max_rate: float
) -> DataFrame:
    """Return the word count (``source_size``), ``weight``, ``target`` words and sampling ``rate`` per ``source``.

    A budget of ``volume`` times the total word count is allocated by weight. Each target is capped at ``max_rate``
    times its source's word count, and the excess is redistributed by weight until no source exceeds its cap.
    """
    return _compute_targets(_get_document_sizes(documents), weighting, volume, max_rate)


def _sampling_key() -> Column:
    return xxhash64(coalesce(col("doc_id").cast("string"), text_column()))


def _get_document_sizes(documents: DataFrame) -> DataFrame:
    size = word_count(text_column()).alias("size")
    return documents.select(
        col("source").cast("string"), _sampling_key().alias("lot"), size
    )


def _sample_copy_count(sampling_key: Column, seed: int, draw: Column) -> Column:
    uniform = shiftrightunsigned(xxhash64(sampling_key, lit(seed), draw), 11) / 2**53
    base_copies = floor("rate")
    return (base_copies + (uniform < col("rate") - base_copies).cast("int")).cast("int")


def _compute_targets(
    sizes_df: DataFrame, weighting: Weighting, volume: float, max_rate: float
) -> DataFrame:
    if volume < 0 or max_rate <= 0:
        raise ValueError("volume must not be negative and max_rate must be positive")
    sources_df = weighting(
        materialize(sizes_df.groupBy("source").agg(F.sum("size").alias("source_size")))
    )
    size = col("source_size")
    weight = col("weight")
    cap = size * float(max_rate)

    # Water-filling: words per unit of weight only increases, and each further increase means more sources are capped.
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        remaining_budget = F.sum(size) * float(volume) - F.sum(
            when(is_capped, size).otherwise(0)
        ) * float(max_rate)
        next_words_per_weight = sources_df.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    target = least(cap, weight * words_per_weight)
    rate = coalesce(try_divide(target, size), lit(0.0))
    return sources_df.select(
        "source", size, weight, target.alias("target"), rate.alias("rate")
    )


def mix_sources(
    documents: DataFrame,
    weighting: Weighting,
    volume: float = 1.0,
    max_rate: float = 2.0,
    seed: int = 0,
    draws: int = 16,
    keep_unused: bool = False,
) -> DataFrame:
    """Emit floor(rate) copies of each document, plus one more with probability equal to the rate's fractional part.

    Rates match `compute_source_targets`. Sampling hashes ``doc_id`` and ``seed``, so it is deterministic across reruns
    and task retries. A few long documents can skew a small source, so each source evaluates ``draws`` candidate
    samples and uses the one closest to its target. With ``draws=1``, all documents are sampled independently.

    Adds the document's ``size`` in words, its source's ``source_size``, ``target``, ``rate`` and ``draw``, its number
    of ``copies``, and a 1-based ``copy_no``. With ``keep_unused``, each unsampled document is kept once, with a null
    ``copy_no``.

    Null is treated as a separate source, and a source with no words has rate 0. A null or empty text has size 0 and is
    sampled normally. Duplicate rows are all counted and sampled together; a row without an id is hashed by its text.
    Empty input produces empty output. Texts are shuffled only if there are too many sources to broadcast.
    """
    source = col("source").cast("string")
    join_key = coalesce(concat(lit("="), source), lit("null"))
    sizes_df = materialize(_get_document_sizes(documents))
    targets_df = materialize(
        _compute_targets(sizes_df, weighting, volume, max_rate).withColumn(
            "source", join_key
        )
    )
    sampled_words = [
        F.sum(col("size") * _sample_copy_count(col("lot"), seed, lit(draw)))
        for draw in range(draws)
    ]
    draw_errors = [
        struct(F.abs(words - col("target")), lit(draw).alias("draw"))
        for draw, words in enumerate(sampled_words)
    ]
    joined_df = lookup(
        sizes_df.withColumn("source", join_key),
        broadcast_if_small(targets_df),
        "source",
    )
    best_draws_df = joined_df.groupBy("source", *_SOURCE_STAT_COLUMNS).agg(
        array_min(array(*draw_errors))["draw"].alias("draw")
    )
    with_rates_df = left_join_values(
        documents,
        join_key,
        best_draws_df,
        col("source"),
        {name: col(name) for name in (*_SOURCE_STAT_COLUMNS, "draw")},
    )
    release_materialized(sizes_df, targets_df)

    with_copies_df = with_rates_df.withColumns(
        {
            "size": word_count(text_column()),
            "copies": _sample_copy_count(_sampling_key(), seed, col("draw")),
        }
    )
    copy_numbers = when(col("copies") > 0, sequence(lit(1), "copies"))
    return with_copies_df.withColumn(
        "copy_no", explode_outer(copy_numbers) if keep_unused else explode(copy_numbers)
    )
