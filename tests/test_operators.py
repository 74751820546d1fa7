"""Compare the generic operators with brute-force results on small random inputs with skewed keys."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta
from fractions import Fraction
from itertools import combinations, pairwise
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import desc

from earshot.operators import overlap
from earshot.operators.graph import connected_components, page_rank
from earshot.operators.joins import lookup
from earshot.operators.overlap import find_similar_sets
from earshot.operators.ranking import top_k, with_global_row_number
from earshot.operators.sequences import merge_intervals, with_previous
from earshot.operators.upsert import upsert
from tests.support import assert_rows, utc_datetime, exact_page_rank, make_df, settings

START = utc_datetime("2025-03-09T00:00:00")


def test_lookup_keeps_unmatched_facts_and_never_matches_null(spark):
    facts = make_df(
        spark, "id string, n int", [("a", 1), ("a", 2), ("b", 3), (None, 4)]
    )
    dimension = make_df(
        spark, "id string, name string", [("a", "A"), (None, "none"), ("c", "C")]
    )
    assert_rows(
        lookup(facts, dimension, "id"),
        [("a", 1, "A"), ("a", 2, "A"), ("b", 3, None), (None, 4, None)],
    )


@pytest.mark.parametrize(
    "types", [("int", "bigint"), ("bigint", "smallint"), ("int", "double")]
)
def test_lookup_matches_equal_keys_of_different_types(spark, types):
    facts, dimension = (
        make_df(spark, f"id {key_type}", [(1,), (2,), (3,)]) for key_type in types
    )
    assert_rows(lookup(facts, dimension, "id", how="semi"), [(1,), (2,), (3,)])


def test_upsert_replaces_entire_rows_and_sets_change_type(spark):
    target_df = make_df(
        spark, "id int, a string, b int", [(1, "x", None), (2, "x", 2), (3, "x", 3)]
    )
    source_df = make_df(
        spark,
        "id int, a string, b int",
        [(1, "x", None), (2, None, None), (4, None, None)],
    )
    assert_rows(
        upsert(target_df, source_df, ["id"]),
        [
            (1, "x", None, "unchanged"),
            (2, None, None, "updated"),
            (3, "x", 3, "absent"),
            (4, None, None, "inserted"),
        ],
    )


def test_top_k_overall_and_per_group(spark):
    df = make_df(spark, "kind string, n int", [("a", 1), ("a", 5), ("a", 3), (None, 4)])
    assert_rows(top_k(df, 2, [desc("n")]), [("a", 5, 1), (None, 4, 2)])
    assert_rows(
        top_k(df, 2, [desc("n")], per=["kind"]),
        [("a", 5, 1), ("a", 3, 2), (None, 4, 1)],
    )


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    numbers = Random(1).sample(range(10_000), 500)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = with_global_row_number(
            make_df(spark, "n int", [(number,) for number in numbers]), [desc("n")]
        )
    assert_rows(
        numbered_df,
        [
            (number, rank)
            for rank, number in enumerate(sorted(numbers, reverse=True), 1)
        ],
    )


@pytest.mark.parametrize("ranges", ["1", "40"])
def test_with_previous_finds_rows_across_range_partitions(spark, ranges):
    rng = Random(2)
    samples = {
        (rng.choice("aaab"), rng.randrange(-40, 40) ** 3, rng.choice("xy"))
        for _ in range(200)
    }
    rows = sorted(
        (key, START + timedelta(seconds=offset), tiebreaker)
        for key, offset, tiebreaker in samples
    )
    expected = [
        (*row, *(prev[1:] if prev[0] == row[0] else (None, None)))
        for prev, row in pairwise([(None,), *rows])
    ]
    conf = {
        "spark.sql.shuffle.partitions": ranges,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf):
        result_df = with_previous(
            make_df(spark, "key string, time timestamp, tie string", rows),
            ["key"],
            "time",
            ["tie"],
        )
    assert_rows(result_df.select("key", "time", "tie", "previous.*"), expected)


def test_intervals_merge_when_nested_or_exactly_max_gap_apart(spark):
    def to_timestamp_rows(*intervals):
        return [
            (key, START + timedelta(seconds=a), START + timedelta(seconds=b), n)
            for key, a, b, n in intervals
        ]

    rows = to_timestamp_rows(
        ("a", 0, 100, 1),
        ("a", 5, 6, 2),
        ("a", 110, 110, 4),
        ("a", 121, 130, 8),
        ("b", 100, 120, 16),
    )
    intervals = make_df(
        spark, "key string, first timestamp, last timestamp, n bigint", rows
    )
    merged_df = merge_intervals(intervals, ["key"], "first", "last", 10, ["n"])
    assert_rows(
        merged_df,
        to_timestamp_rows(("a", 0, 110, 7), ("a", 121, 130, 8), ("b", 100, 120, 16)),
    )


@pytest.mark.parametrize("busy_degree", [2, 12, 1_000])
def test_find_similar_sets_returns_all_matches_for_any_degree_threshold(
    spark, busy_degree
):
    rng = Random(3)
    sets = {
        f"s{number}": {
            0,
            1,
            *(
                int(rng.paretovariate(0.4)) % 90
                for _ in range(rng.choice((1, 6, 20, 150)))
            ),
        }
        for number in range(40)
    }
    expected = [
        (a, b, len(sets[a]), len(sets[b]), len(sets[a] & sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if len(sets[a] & sets[b]) >= 4
        and 4 * len(sets[a] & sets[b]) >= len(sets[a] | sets[b])
    ]
    assert 20 < len(expected) < 600
    memberships = make_df(
        spark,
        "name string, member int",
        [(name, member) for name in sets for member in sets[name]],
    )
    pairs = find_similar_sets(memberships, 4, Fraction(1, 4), busy_degree)
    assert_rows(pairs.select("set_a", "set_b", "size_a", "size_b", "shared"), expected)


def test_a_few_members_shared_by_all_sets_add_no_candidate_pairs(spark, monkeypatch):
    candidate_dfs = []
    count_candidates = overlap._count_proposals

    def count_candidates_spy(*args):
        candidate_dfs.append(count_candidates(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(overlap, "_count_proposals", count_candidates_spy)
    # All sets share five members. Each set also shares 20 of its other 40 members with the next set.
    rows = [
        (name, member)
        for name in range(500)
        for member in (*range(-5, 0), *range(20 * name, 20 * name + 40))
    ]
    pairs = find_similar_sets(
        make_df(spark, "name int, member int", rows), 5, Fraction(1, 10)
    )
    assert_rows(pairs, [(name, name + 1, 45, 45, 25) for name in range(499)])
    assert candidate_dfs[0].count() == 499


def test_connected_components_on_long_chain_star_and_self_loop(spark):
    chain = Random(4).sample(range(100, 300), 120)
    edges = [
        *pairwise(chain),
        *((leaf, 50) for leaf in range(10, 40)),
        (7, 7),
        (2, 1),
        (1, 2),
    ]
    expected = (
        dict.fromkeys(chain, min(chain))
        | dict.fromkeys([*range(10, 40), 50], 10)
        | {7: 7, 1: 1, 2: 1}
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.iterdir())
    assert_rows(
        connected_components(make_df(spark, "a int, b int", edges)), expected.items()
    )
    assert len(set(checkpoint_dir.iterdir()) - existing_checkpoints) == 1


def test_page_rank_is_within_one_percent_of_exact_solution(spark):
    rng = Random(5)
    weights = defaultdict(int, {(38, 39): 1, (39, 38): 1, (5, 38): 1})
    for _ in range(120):
        weights[rng.randrange(30), rng.choice((0, rng.randrange(38)))] += rng.randint(
            1, 9
        )
    edges = make_df(
        spark,
        "a int, b int, weight bigint",
        [(*edge, weight) for edge, weight in weights.items()],
    )
    scores = dict(page_rank(edges).collect())
    assert scores == pytest.approx(exact_page_rank(weights), rel=0.01)
    assert sum(scores.values()) == pytest.approx(1)
    assert page_rank(edges.limit(0)).isEmpty()
