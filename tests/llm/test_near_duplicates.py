"""Tests for near-duplicate detection, checked against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from earshot.llm import components, crowds, near_duplicates, queries
from earshot.llm.forest import LshForest
from earshot.llm.minhash import ShingleSets
from earshot.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.llm.corpus import (
    make_documents,
    read_table_rows,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows, make_df


def shingles(text, width):
    tokens = (text or "").encode().lower().split()
    return {
        b" ".join(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_near_duplicates(rows, width):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        min_size, max_size = sorted([len(shingle_sets[a]), len(shingle_sets[b])])
        if (
            min_size
            and 5 * min_size >= 4 * max_size
            and b not in groups[a]
            and 9 * len(shingle_sets[a] & shingle_sets[b]) >= 4 * (min_size + max_size)
        ):
            groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            min(groups[doc_id]),
            doc_id == min(groups[doc_id]),
        )
        for doc_id in shingle_sets
    ]


def apply_random_edits(tokens, num_edits, seed):
    edited = list(tokens)
    for edit_index, position in enumerate(
        random.Random(seed).sample(range(len(tokens)), num_edits)
    ):
        edited[position] = f"edit{seed}x{edit_index}"
    return " ".join(edited)


@pytest.fixture
def comparisons(monkeypatch):
    """Record how many candidate pairs each step verifies against their full shingle sets."""
    counts = []
    original_confirmed = near_duplicates._DuplicateSearch._confirmed

    def confirmed_spy(search, candidates, texts):
        counts.append(candidates.select("a", "b").distinct().count())
        return original_confirmed(search, candidates, texts)

    monkeypatch.setattr(near_duplicates._DuplicateSearch, "_confirmed", confirmed_spy)
    return counts


def test_minhash_collisions_match_jaccard_similarity_and_are_independent():
    tokens = [[f"{pair}w{n}" for n in range(100)] for pair in range(400)]
    a, b = (
        pa.array([" ".join(text[part]) for text in tokens])
        for part in (slice(90), slice(10, None))
    )
    collisions = ShingleSets.of(a, 1).signatures(250) == ShingleSets.of(
        b, 1
    ).signatures(250)
    assert collisions.mean() == pytest.approx(0.8, abs=0.005)
    assert collisions.reshape(-1, 5).all(axis=1).mean() == pytest.approx(
        0.8**5, abs=0.015
    )
    assert collisions.mean(axis=1).std() == pytest.approx(
        np.sqrt(0.8 * 0.2 / 250), rel=0.15
    )
    assert LshForest.for_similarity(0.8) == LshForest()


def test_short_texts_at_threshold_reach_exact_verification(spark):
    texts = [
        " ".join(f"{pair}w{n}" for n in range(size))
        for pair in range(10_000)
        for size in (4, 5)
    ]
    parities = LshForest().sign(ShingleSets.of(pa.array(texts), 1))[1]
    nodes = spark.createDataFrame(
        pa.table({"node": np.arange(len(texts)), "parities": parities})
    )
    region_exprs = [
        "node div 2 AS region",
        "node AS component",
        "node | 1 AS largest",
        "array(node) AS earlier",
    ]
    regions = nodes.selectExpr("*", "4 + node % 2 AS n_shingles", *region_exprs)
    assert LshForest().crossing_pairs(regions, 80).count() == 10_000


def test_threshold_pairs_chains_and_star_cluster_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(crowds, "PACK_TEXTS", 100)
    texts = []
    for pair in range(60):
        tokens = [f"{pair}w{n}" for n in range(102)]
        texts += [" ".join(tokens[:91]), " ".join(tokens[10 : 101 + pair % 2])]
    chain = words("chain", 500)
    hub = words("hub", 120)
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 400, 10)]
    texts += [
        *(apply_random_edits(hub, 5 + spoke % 4, spoke) for spoke in range(400)),
        " ".join(hub),
    ]
    # These texts share a small pool of edits, so they have no unique shingles and few are near duplicates.
    template = words("form", 120)
    rng = random.Random(0)
    texts += [
        " ".join(
            word + "!" * (n % 2 and rng.random() < 0.2)
            for n, word in enumerate(template)
        )
        for _ in range(400)
    ]
    rows = list(enumerate(texts))
    expected = brute_force_near_duplicates(rows, 2)
    assert [row[2] for row in expected[:4]] == [0, 0, 2, 3]
    assert_rows(
        group_near_duplicates(make_documents(spark, rows), shingle_words=2), expected
    )


def test_skewed_groups_and_shared_template_need_few_comparisons(spark, comparisons):
    original = words("original", 200)
    template = " ".join(words("template", 150))
    texts = [apply_random_edits(original, 1, n) for n in range(1500)] + [
        "an exact copy"
    ] * 1500
    texts += [
        template + "".join(f" own{n}x{k}" for k in range(40)) for n in range(1500)
    ]
    groups = group_near_duplicates(make_documents(spark, enumerate(texts))).select(
        "doc_id", "component_id"
    )
    assert_rows(groups, [(n, n // 1500 * 1500 if n < 3000 else n) for n in range(4500)])
    assert sum(comparisons) < 15 * len(texts)


def test_handles_edge_case_rows(spark):
    long_tokens = words(0, 80_000)
    rows = [
        (1, None),
        (2, None),
        (3, " "),
        (4, "Few words"),
        (4, "Few words"),
        (4, "few\nWORDS"),
        (None, "few words"),
    ]
    rows += [
        (None, "no id"),
        (6, " ".join(long_tokens)),
        (5, apply_random_edits(long_tokens, 50, 0)),
        (5, "same id"),
    ]
    corpus = with_conflicting_columns(
        make_documents(spark, rows), "node", "kept", "signature", "first"
    )
    component_ids = [1, 2, 3, 4, 4, 4, 4, None, 5, 5, 5]
    actual = group_near_duplicates(corpus).drop("n_shingles")
    assert_rows(
        actual,
        [
            (row[0], component_id, row[0] == component_id)
            for row, component_id in zip(rows, component_ids)
        ],
    )
    deduplicated_df = drop_near_duplicates(corpus)
    assert deduplicated_df.columns == corpus.columns
    assert_rows(
        deduplicated_df.select("doc_id", "kept"),
        [(doc_id, "extra") for doc_id in (1, 2, 3, 4, None, 5, 5)],
    )


def test_connected_components_are_independent_of_task_count(spark, monkeypatch):
    path = random.Random(0).sample(range(300), 300)
    edges = make_df(spark, "a bigint, b bigint", [*zip(path, path[1:]), (500, 400)])
    for edges_per_task in (1000, 100):
        monkeypatch.setattr(components, "LINKS_PER_TASK", edges_per_task)
        assert_rows(
            components.components(edges),
            [*((vertex, 0) for vertex in path), (400, 400), (500, 400)],
        )


def test_report_matches_brute_force(spark, data):
    rows = read_table_rows(data / "sf0.01", "documents", "doc_id", "text")
    assert_rows(
        queries.near_duplicate_groups(spark, data / "sf0.01"),
        brute_force_near_duplicates(rows, 2),
    )
