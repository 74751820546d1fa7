"""Tests for bottom-k fingerprints against exact shingle sets."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit

from earshot.llm.fingerprints import (
    estimate_containment,
    merge_sketches,
    merge_sketches_by_key,
    estimate_jaccard,
    sketch,
    with_fingerprints,
)
from tests.llm.corpus import make_documents, with_conflicting_columns, words
from tests.support import make_df


def shingles(tokens):
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


def estimate_similarities(spark, pairs, k):
    pairs_df = make_df(
        spark, "a string, b string", [(" ".join(a), " ".join(b)) for a, b in pairs]
    )
    a, b = col("a"), col("b")
    sketches_df = pairs_df.select(sketch(a, k).alias("a"), sketch(b, k).alias("b"))
    return sketches_df.select(
        estimate_jaccard(a, b, k), estimate_containment(a, b, k)
    ).collect()


@pytest.mark.parametrize("length, k, tolerance", [(50, 128, 1e-12), (4000, 512, 0.08)])
def test_estimates_are_exact_for_small_sets_and_approximate_for_large_sets(
    spark, length, k, tolerance
):
    tokens = words(0, length)
    pairs = [
        (tokens, tokens[: length * tenths // 10] + words(tenths, length // 2))
        for tenths in range(11)
    ]
    for (a, b), estimates in zip(pairs, estimate_similarities(spark, pairs, k)):
        a, b = shingles(a), shingles(b)
        assert tuple(estimates) == pytest.approx(
            (len(a & b) / len(a | b), len(a & b) / len(a)), abs=tolerance
        )


def test_estimates_for_empty_and_highly_imbalanced_sets(spark):
    pairs = [([], []), ([], ["a"]), (["a"], []), (["a"], words(0, 20_000))]
    assert list(map(tuple, estimate_similarities(spark, pairs, 8))) == [
        (1, 1),
        (0, 1),
        (0, 0),
        (0, None),
    ]


def test_merged_chunk_sketches_equal_full_text_sketch(spark):
    tokens = words(0, 3000)
    chunks = [" ".join(tokens[start : start + 504]) for start in range(0, 3000, 500)]
    full_sketch, merged_sketch = (
        spark.range(1)
        .select(
            sketch(lit(" ".join(tokens))),
            merge_sketches(*map(sketch, map(lit, chunks))),
        )
        .first()
    )
    assert (
        merged_sketch == full_sketch == sorted(set(full_sketch))
        and len(full_sketch) == 128
    )
    rows = [(n, chunk, "en", None) for n, chunk in enumerate(chunks * 2)] + [
        (99, None, "en", "mute")
    ]
    merged_df = merge_sketches_by_key(
        with_fingerprints(make_documents(spark, rows)), "source"
    )
    assert dict(merged_df.collect()) == {None: full_sketch, "mute": []}


def test_fingerprints_handle_edge_cases_and_count_shingles_without_python_udfs(spark):
    rows = [
        (1, None),
        (2, " \n"),
        (3, "Two words"),
        (3, "two\t WORDS "),
        (None, "words two"),
        (4, "a b " * 999),
    ]
    corpus = with_conflicting_columns(
        make_documents(spark, [*rows, (5, " ".join(words(0, 200_000)))]),
        "sketch",
        "fingerprint",
    )
    result_df = with_fingerprints(corpus)
    rows_by_text = {row.text: row for row in result_df.collect()}
    assert [rows_by_text[text].distinct_shingles for _, text in rows] == [
        0,
        0,
        1,
        1,
        1,
        2,
    ]
    assert rows_by_text[None].fingerprint == rows_by_text[" \n"].fingerprint == ""
    assert (
        rows_by_text["Two words"].fingerprint
        == rows_by_text["two\t WORDS "].fingerprint
        != rows_by_text["words two"].fingerprint
    )
    (long_doc,) = [row for row in rows_by_text.values() if row.doc_id == 5]
    assert (
        long_doc.distinct_shingles == pytest.approx(200_000, rel=0.25)
        and len(long_doc.fingerprint) == 16 * 128
    )
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
    assert with_fingerprints(make_documents(spark, [])).collect() == []
