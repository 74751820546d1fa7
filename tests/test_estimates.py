"""Compare sketch-based and iterative approximations with exact results."""

from __future__ import annotations

from collections import defaultdict

import pytest

from earshot.queries import content, gold, listeners, loads, streams
from tests.support import assert_rows, exact_page_rank, collect_rows, collect_sql_rows


def assert_estimates(actual_df, expected_rows, rel_tolerance):
    """Assert that the last column is within tolerance and all other columns match exactly.

    Every estimate must be at least 1, and 99% must be within ``rel_tolerance`` or an absolute error of 2.
    """
    estimates, exact_values = (
        {row[:-1]: row[-1] for row in rows}
        for rows in (collect_rows(actual_df), expected_rows)
    )
    assert_rows(actual_df.drop(actual_df.columns[-1]), exact_values)
    outliers = [
        key
        for key, exact in exact_values.items()
        if abs(estimates[key] - exact) > max(2, rel_tolerance * exact)
    ]
    assert min(estimates.values()) >= 1 and len(outliers) <= len(exact_values) / 100


@pytest.mark.parametrize(
    "query, sql",
    [
        (gold.gold_user_engagement, gold.EXACT_USER_ENGAGEMENT_SQL),
        (loads.user_engagement_merge, loads.MERGED_EXACT_ENGAGEMENT_SQL),
        (streams.stream_user_engagement, gold.EXACT_USER_ENGAGEMENT_SQL),
    ],
    ids=["built", "merged", "streamed"],
)
def test_episodes_per_user(spark, sample, query, sql):
    assert_estimates(query(spark, sample), collect_sql_rows(sql, sample), 0.2)


def test_listeners_per_podcast_and_period(spark, sample):
    expected_rows = collect_sql_rows(content.EXACT_PODCAST_REACH_SQL, sample)
    assert_estimates(content.approx_podcast_reach(spark, sample), expected_rows, 0.05)


def test_flow_ranks_are_within_one_percent_of_exact_page_rank(spark, sample):
    transitions = {
        (src, dst): count
        for src, dst, count, *_ in collect_sql_rows(
            content.NEXT_EPISODE_FLOWS_SQL, sample
        )
    }
    assert dict(
        collect_rows(content.episode_flow_rank(spark, sample))
    ) == pytest.approx(exact_page_rank(transitions), rel=0.01)


@pytest.mark.parametrize("snapshot", ["odd", "generated"])
def test_approx_quantiles_are_observed_rates_within_rank_tolerance(
    spark, data, sample, snapshot
):
    data_dir = sample if snapshot == "odd" else str(data / "sf0.01")
    rates = defaultdict(list)
    for row in collect_sql_rows(gold.EVENT_LISTEN_THROUGH_SQL, data_dir):
        rates[row[3]].append(row[-1])
    actual_rows = collect_rows(listeners.approx_ltr_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in actual_rows} == {
        country: len(country_rates) for country, country_rates in rates.items()
    }
    for country, count, *quantiles in actual_rows:
        for probability, value in zip((0.1, 0.5, 0.9), quantiles):
            assert value in rates[country]
            assert (
                sum(rate < value for rate in rates[country]) / count
                <= probability + 0.01
            )
            assert (
                sum(rate <= value for rate in rates[country]) / count
                >= probability - 0.01
            )
