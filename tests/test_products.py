"""Compare maximum inner product search with brute-force results on synthetic vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.recommendation import ALSModel

from earshot.operators.products import top_k_inner_products
from earshot.queries.predictions import podcast_recommendations
from tests.support import make_df, collect_rows


def collect_top_items(spark, queries, k_values, items, block_items):
    query_rows = zip(range(len(queries)), k_values, queries.tolist())
    result_df = top_k_inner_products(
        make_df(spark, "query int, needed int, features array<float>", query_rows),
        make_df(spark, "item int, features array<float>", enumerate(items.tolist())),
        block_items,
    )
    rows = collect_rows(result_df)
    return [
        sorted((-score, item) for query, item, score in rows if query == index)
        for index in range(len(queries))
    ]


@pytest.mark.parametrize("block_items", [600, 5_000])
def test_top_k_matches_brute_force_with_ties_and_large_k(spark, block_items):
    rng = np.random.default_rng(0)
    items = (rng.integers(-3, 4, (1_500, 4)) * rng.integers(1, 4, (1_500, 1))).astype(
        float
    )
    queries = np.vstack([np.zeros(4), rng.integers(-3, 4, (59, 4))])
    k_values = [3, 1, 6, 7, 700, 2_000] * 10
    for query, k, top_items in zip(
        queries,
        k_values,
        collect_top_items(spark, queries, k_values, items, block_items),
    ):
        assert top_items[:k] == sorted(zip(-(items @ query), range(len(items))))[:k]


def test_low_norm_blocks_are_pruned(spark, monkeypatch):
    probe_counts = []
    cogroup = type(spark.range(0).groupBy()).cogroup
    monkeypatch.setattr(
        "pyspark.sql.GroupedData.cogroup",
        lambda left, right: probe_counts.append(left._df.count())
        or cogroup(left, right),
    )
    items = np.arange(100.0).reshape(100, 1)
    positive_top, negative_top = collect_top_items(
        spark, np.array([[1.0], [-1.0]]), [1, 1], items, block_items=10
    )
    assert (positive_top[0], negative_top[0], probe_counts) == ((-99, 99), (0, 0), [9])


def test_recommendations_do_not_score_every_user_against_every_podcast(
    spark, sample, monkeypatch
):
    monkeypatch.setattr(
        ALSModel,
        "recommendForUserSubset",
        lambda *_: pytest.fail("All pairs were scored"),
    )
    assert collect_rows(podcast_recommendations(spark, sample))
