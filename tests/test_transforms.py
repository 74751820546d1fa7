"""Tests for silver and gold transformations, using synthetic data with hand-computed expected results."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.errors import PySparkException

from earshot import Cleaning
from earshot.schemas import GOLD_COUNTRY_LTR, GOLD_EPISODE_DAILY, SILVER_EVENTS
from earshot.transforms import marts, reports
from earshot.transforms.dimensions import conform, conform_episodes, conform_users
from earshot.transforms.events import (
    EVENT_RULES,
    clean_events,
    filter_invalid_events,
    filter_valid_events,
    build_wide_events,
)
from tests.support import (
    INGEST_TS,
    assert_rows,
    utc_datetime,
    events,
    make_df,
    raw_episodes,
    raw_events,
    raw_users,
)

NOON = "2025-03-03T12:00:00"
DAY = date(2025, 3, 3)


def make_wide_events(spark, *rows):
    users_df = raw_users(
        spark,
        ("u1", "2025-01-01", "UK"),
        ("u1", "2025-01-01", "US"),
        ("u2", None, "NA"),
        (None, None, "X"),
    )
    episodes_df = raw_episodes(
        spark, ("e1", "p1", "One", "2025-02-01", "100"), ("e2", "p1", "Two", "?", "400")
    )
    return build_wide_events(raw_events(spark, *rows), conform(users_df, episodes_df))


def test_wide_events_match_schema_and_include_dimension_attributes(spark):
    wide_df = make_wide_events(
        spark,
        *[("play", "u1", "e1", NOON, "50")] * 2,
        ("seek", "U1", "e1 ", NOON, "12.0"),
    )
    assert (
        dict(wide_df.dtypes) == SILVER_EVENTS.types
        and wide_df.columns == SILVER_EVENTS.columns
    )
    attributes = ("UK", date(2025, 1, 1), "One", date(2025, 2, 1), 100)
    matched_row = (
        "u1",
        "e1",
        "p1",
        "play",
        utc_datetime(NOON),
        DAY,
        50,
        *attributes,
        INGEST_TS,
        "file",
    )
    assert_rows(
        wide_df,
        [
            matched_row,
            (
                "U1",
                "e1 ",
                None,
                "seek",
                utc_datetime(NOON),
                DAY,
                *(None,) * 6,
                INGEST_TS,
                "file",
            ),
        ],
    )


def test_every_row_is_either_valid_or_quarantined(spark):
    valid_rows = [("play", "", "", NOON, "nonsense")]
    invalid_rows = [("PLAY", "u", "e", NOON, "1")] * 2 + [
        ("play", None, "e", NOON, "2"),
        ("play", "u", "e", f"{NOON}Z", "3"),
    ]
    unknown_validity_rows = [(None, "u", "e", NOON, "4")]
    raw_df = raw_events(spark, *valid_rows, *invalid_rows, *unknown_validity_rows)
    event_columns = raw_df.columns[:5]
    assert_rows(filter_valid_events(raw_df).select(event_columns), valid_rows)
    assert_rows(
        filter_invalid_events(raw_df).select(event_columns),
        invalid_rows + unknown_validity_rows,
    )
    assert_rows(
        filter_invalid_events(raw_df, Cleaning(on_unknown="drop")).select(
            event_columns
        ),
        invalid_rows,
    )


def test_cleaning_supports_custom_rules_and_strict_casting(spark):
    raw_df = raw_events(
        spark, ("play", "", "e", NOON, "1"), ("play", "u", "e", NOON, "12.0")
    )
    cleaning = Cleaning(rules={**EVENT_RULES, "empty_user": "user_id != ''"})
    assert_rows(filter_invalid_events(raw_df, cleaning).select("user_id"), [("",)])
    with pytest.raises(PySparkException, match="12.0"):
        clean_events(raw_df, Cleaning(strict=True)).collect()


@pytest.mark.parametrize(
    "copies, survivor",
    [
        ([("9", "a", 1), ("10", "c", 3), (None, "a", 1)], (10, "c", 3)),
        ([("-2147483648", "b", 2), ("x", "a", 1)], (-(2**31), "b", 2)),
        ([("7", "b", 1), ("007", "a", 3), ("7", "a", 2)], (7, "a", 2)),
        ([(None, "b", 1), ("", "a", 2)], (None, "a", 2)),
    ],
)
def test_deduplication_keeps_duration_and_lineage_from_same_row(
    spark, copies, survivor
):
    rows = [
        ("play", "u", "e", NOON, duration, source_file, INGEST_TS.replace(day=day))
        for duration, source_file, day in copies
    ]
    deduplicated_df = events(spark, *rows).select(
        "duration", "_source_file", "_ingest_ts"
    )
    assert_rows(deduplicated_df, [(*survivor[:2], INGEST_TS.replace(day=survivor[2]))])


def test_dimension_deduplication_keeps_whole_row_and_sorts_nulls_last(spark):
    users_df = raw_users(
        spark,
        ("u", "bad", "AA"),
        ("u", "2025-02-01", "DE"),
        ("u", "2025-01-01", None),
        (None, None, "B"),
    )
    assert_rows(
        conform_users(users_df), [("u", date(2025, 1, 1), None), (None, None, "B")]
    )
    episodes_df = raw_episodes(
        spark,
        ("e", None, "A", None, "1"),
        ("e", "p", "b", None, "10"),
        ("e", "p", "b", None, "9"),
    )
    assert_rows(conform_episodes(episodes_df), [("e", "p", "b", None, 9)])


def test_averages_include_all_event_types_and_counts_include_only_listens(spark):
    wide_df = make_wide_events(
        spark,
        ("play", "u1", "e1", NOON, "50"),
        ("complete", "u1", "e1", NOON, "100"),
        ("seek", "u1", "e1", NOON, "0"),
        ("pause", "u2", "e9", NOON, None),
    )
    assert_rows(
        marts.episode_daily(wide_df),
        [("e1", "One", DAY, 1, 1, 50.0), ("e9", None, DAY, 0, 0, None)],
    )
    for exact in (False, True):
        assert_rows(
            marts.user_engagement(wide_df, exact),
            [("u1", "UK", 2, 50.0, 1), ("u2", "NA", 0, None, 1)],
        )


def test_listen_through_rate_is_uncapped_mean_of_ratios(spark):
    completions = [
        ("u1", "e1", "200"),
        ("u1", "e2", "100"),
        ("u9", "e1", "-50"),
        ("u2", "e1", None),
        ("u2", "e9", "5"),
    ]
    wide_df = make_wide_events(
        spark,
        *[
            ("complete", user_id, episode_id, NOON, duration)
            for user_id, episode_id, duration in completions
        ],
    )
    assert_rows(
        marts.country_listen_through(wide_df), [("UK", 1.125, 2), (None, -0.5, 1)]
    )


def test_top_episodes_covers_eight_dates_and_breaks_ties_by_id(spark):
    tied_rows = [(f"e{i}", "Same", date(2025, 3, 10), 1, 0, None) for i in range(1, 12)]
    boundary_rows = [
        ("e9", "Same", date(2025, 3, 3), 2, 1, None),
        ("e8", "Same", date(2025, 3, 2), 0, 99, None),
    ]
    chart_df = reports.top_episodes(
        make_df(spark, GOLD_EPISODE_DAILY.ddl, tied_rows + boundary_rows)
    )
    expected_ties = [
        (f"e{i}", "Same", 0, 1, rank)
        for rank, i in enumerate((1, 10, 11, 2, 3, 4, 5, 6, 7), 2)
    ]
    assert_rows(chart_df, [("e9", "Same", 1, 3, 1), *expected_ties])


def test_country_ranking_orders_by_rounded_rate_with_nulls_last(spark):
    rates = [(None, 1.50004, 1), ("b", 1.50001, 2), ("a", 1.5, 3), ("c", -0.03125, 4)]
    mart_df = make_df(spark, GOLD_COUNTRY_LTR.ddl, rates)
    expected = [
        ("a", 150.0, 3, 1),
        ("b", 150.0, 2, 2),
        (None, 150.0, 1, 3),
        ("c", -3.13, 4, 4),
    ]
    assert_rows(reports.country_ranking(mart_df), expected)


def test_heavy_listening_requires_three_distinct_episodes_per_utc_date(spark):
    events_by_user = {
        "heavy": [
            ("play", "a", "03T00:00:00"),
            ("complete", "b", "03T12:00:00"),
            ("play", "", "03T23:59:59"),
        ],
        "midnight": [
            ("play", "a", "03T23:59:58"),
            ("play", "b", "03T23:59:59"),
            ("play", "c", "04T00:00:00"),
        ],
        "again": [
            ("play", "a", "03T01:00:00"),
            ("play", "a", "03T02:00:00"),
            ("complete", "a", "03T03:00:00"),
        ],
        "paused": [
            ("play", "a", "03T01:00:00"),
            ("play", "b", "03T02:00:00"),
            ("pause", "c", "03T03:00:00"),
        ],
    }
    rows = [
        (event_type, user_id, episode_id, f"2025-03-{day_time}", None)
        for user_id in events_by_user
        for event_type, episode_id, day_time in events_by_user[user_id]
    ]
    assert_rows(reports.heavy_listening_days(events(spark, *rows)), [("heavy", DAY, 3)])
    assert_rows(reports.super_listeners(events(spark, *rows)), [(1,)])
