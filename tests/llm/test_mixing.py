"""Tests for source mixing, checked against hand-computed targets."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql.functions import count

from earshot.llm import frames, queries
from earshot.llm.mixing import (
    cyclic_weights,
    mix_sources,
    named_weights,
    compute_source_targets,
)
from tests.llm.corpus import make_documents, read_table_rows, with_conflicting_columns
from tests.support import assert_rows, settings


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # Split 1,500 words 3:1:2:3. "B" is capped first; null would get 740 of the remaining 1,480, so it is capped next.
    sizes = {"B": 10, "a": 340, "é": 350, None: 300}
    rows = [
        (n, "w " * size, "en", source) for n, (source, size) in enumerate(sizes.items())
    ]
    targets = compute_source_targets(
        make_documents(spark, rows), cyclic_weights([3, 1, 2]), volume=1.5, max_rate=2
    )
    expected = [
        ("B", 3.0, 20.0),
        ("a", 1.0, 880 / 3),
        ("é", 2.0, 1760 / 3),
        (None, 3.0, 600.0),
    ]
    assert_rows(targets.select("source", "weight", "target"), expected)


def test_copy_counts_are_stochastically_rounded_sampling_rates(spark):
    corpus = make_documents(
        spark, [(n, "one two", "en", "abc"[n % 3]) for n in range(9000)]
    )
    weighting = named_weights({"a": 9, "b": 1})
    mixed_df = mix_sources(corpus, weighting, max_rate=4)
    copies = Counter((row.source, row.doc_id) for row in mixed_df.collect())
    for source, rate in {"a": 2.7, "b": 0.3, "c": 0}.items():
        counts = [copies[source, n] for n in range("abc".index(source), 9000, 3)]
        assert set(counts) == {math.floor(rate), math.ceil(rate)}
        assert sum(counts) / 3000 == pytest.approx(rate, abs=0.03)
    assert_rows(mix_sources(corpus.repartition(7), weighting, max_rate=4), mixed_df)
    assert (
        not mix_sources(corpus, weighting, max_rate=4, seed=1)
        .exceptAll(mixed_df)
        .isEmpty()
    )


def test_multiple_draws_reduce_sampling_error_for_small_sources(spark):
    corpus = make_documents(
        spark, [(n, "w " * (n * n % 97), "en", str(n % 30)) for n in range(600)]
    )

    def max_relative_error(draws):
        totals_df = (
            mix_sources(corpus, cyclic_weights([1]), 1.5, draws=draws)
            .groupBy("source", "target")
            .sum("size")
        )
        return max(
            abs(word_count / target - 1)
            for _, target, word_count in totals_df.collect()
        )

    assert max_relative_error(16) < 0.05 < max_relative_error(1)


@pytest.mark.parametrize("broadcast_bytes", [frames.BROADCAST_BYTES, 0])
def test_handles_edge_case_rows_with_and_without_broadcast(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    rows = [
        (1, None, None, "mute"),
        (2, "", None, None),
        (None, "a b\tc", None, None),
        (3, "w " * 200_000),
    ]
    corpus = with_conflicting_columns(
        make_documents(spark, [*rows, (4, "x", "en", "null"), (4, "x", "en", "null")]),
        "rate",
        "weight",
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        mixed_df = mix_sources(corpus, cyclic_weights([1]), volume=5)
        actual = mixed_df.groupBy("doc_id", "size", "source_size", "weight").agg(
            count("*")
        )
        expected = [
            (2, 0, 2, 2),
            (None, 2, 2, 2),
            (3, 200_000, 200_000, 2),
            (4, 1, 2, 4),
        ]
        assert_rows(actual, [(*row[:3], "extra", row[3]) for row in expected])
    assert set(corpus.columns) <= set(mixed_df.columns)
    assert mix_sources(make_documents(spark, []), cyclic_weights([1])).collect() == []


def test_report_covers_every_document_and_meets_word_budget(spark, data):
    report = queries.source_mix(spark, data / "sf0.01").collect()
    texts = read_table_rows(data / "sf0.01", "documents", "doc_id", "text")
    assert sorted((row.doc_id, row.size) for row in report) == [
        (n, len(text.encode().split())) for n, text in texts
    ]
    assert all(row.taken in (0, row.size, 2 * row.size) for row in report)
    budget = 1.5 * sum(row.size for row in report)
    assert sum(
        row.target * row.size / row.source_size for row in report
    ) == pytest.approx(budget)
    assert sum(row.taken for row in report) == pytest.approx(budget, rel=0.05)


def test_report_does_not_merge_duplicate_or_null_id_rows(spark, tmp_path):
    rows = [(1, "a b", "en", "a")] * 2 + [
        (None, "c d", "en", "a"),
        (None, "e f", "en", "a"),
        (2, None, "en", "c"),
    ]
    make_documents(spark, [*rows, (3, "w " * 8, "en", "b")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report = queries.source_mix(spark, tmp_path).select("doc_id", "size", "taken")
    assert_rows(
        report, [(1, 2, 4), (1, 2, 4), (None, 2, 4), (None, 2, 4), (2, 0, 0), (3, 8, 8)]
    )
