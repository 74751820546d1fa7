"""Boundary tests for analytics and data quality reports, using synthetic rows and hand-computed expected results."""

from __future__ import annotations

from datetime import date

from pyspark.sql.functions import col

from earshot.analytics import (
    affinity,
    audience,
    charts,
    countries,
    episodes,
    podcasts,
    sessions,
    traffic,
)
from earshot.quality import events as reports
from earshot.transforms.dimensions import conform
from earshot.transforms.events import filter_invalid_events, build_wide_events
from earshot.transforms.marts import episode_daily
from tests.support import assert_rows, utc_datetime, raw_episodes, raw_events, raw_users


def march_date(day):
    """Return the given day in March 2025. March 3 is a Monday."""
    return date(2025, 3, day)


def march_timestamp(time):
    return utc_datetime(f"2025-03-{time}")


def make_event(event_type, user, time, episode="e", duration=None, *lineage):
    return (
        event_type,
        user,
        episode,
        march_timestamp(time).isoformat(),
        None if duration is None else str(duration),
        *lineage,
    )


def make_dimensions(spark):
    """Build users a and b (signed up March 5) and episodes e and f (podcast p, 100 seconds, released March 3)."""
    users = raw_users(spark, *[(user, "2025-03-05", "DE") for user in "ab"])
    return conform(
        users,
        raw_episodes(
            spark, *[(episode, "p", "Title", "2025-03-03", "100") for episode in "ef"]
        ),
    )


def make_wide_events(spark, *rows):
    return build_wide_events(raw_events(spark, *rows), make_dimensions(spark))


def test_funnel_counts_completions_within_24_hours_of_first_play_inclusive(spark):
    plays = [
        *(make_event("play", user, "03T10:00") for user in "abcd"),
        make_event("play", "b", "04T09:00"),
    ]
    completion_times = {
        "a": "04T10:00:00",
        "b": "04T10:00:01",
        "c": "03T10:00:00",
        "d": "03T09:59:59",
    }
    events_df = make_wide_events(
        spark,
        *plays,
        *(
            make_event("complete", user, time)
            for user, time in completion_times.items()
        ),
    )
    assert_rows(
        episodes.play_to_complete_funnel(events_df), [("e", 4, 2, 0.5, 43_200.0)]
    )


def test_burst_window_excludes_play_at_exactly_3600_seconds(spark):
    initial_plays = [
        make_event("play", user, "03T23:30", str(episode))
        for user in "ab"
        for episode in range(9)
    ]
    events_df = make_wide_events(
        spark,
        *initial_plays,
        make_event("play", "a", "04T00:29:59"),
        make_event("play", "b", "04T00:30:00"),
    )
    assert_rows(
        traffic.play_burst_users(events_df),
        [("a", 10, march_timestamp("03T23:30"), 10)],
    )


def test_median_averages_middle_two_values_for_even_count(spark):
    durations = {"e": (-20, 40, 60, 300), "f": (10, 10, 70)}
    rows = [
        make_event("complete", str(n), "03", episode, seconds)
        for episode in durations
        for n, seconds in enumerate(durations[episode])
    ]
    expected = [("e", "p", 4, 0.95, 0.5, 0.5), ("f", "p", 3, 0.3, 0.3, 0.1)]
    assert_rows(
        episodes.episode_listen_through(make_wide_events(spark, *rows)), expected
    )


def test_lifecycle_includes_inactive_week_only_directly_after_active_week(spark):
    listens = [("a", "03"), ("b", "09T23:59:59"), ("b", "10"), ("a", "31"), ("c", "31")]
    events_df = make_wide_events(
        spark,
        *(make_event("play", *listen) for listen in listens),
        make_event("pause", "a", "17"),
    )
    expected = [
        (march_date(3), 2, 0, 0, 0),
        (march_date(10), 0, 1, 0, 1),
        (march_date(17), 0, 0, 0, 1),
        (march_date(31), 1, 0, 1, 0),
    ]
    assert_rows(audience.weekly_listener_lifecycle(events_df), expected)


def test_reverted_country_creates_new_version_with_inclusive_start(spark):
    loads = [
        ("DE", "05T12"),
        ("DE", "06T12"),
        ("US", "07T12"),
        ("FR", "07T12"),
        ("DE", "08T12"),
    ]
    history = countries.user_country_history(
        raw_users(spark, *[("a", None, c, "f", march_timestamp(t)) for c, t in loads])
    )
    v1_start = march_timestamp("05T12")
    v2_start = march_timestamp("07T12")
    v3_start = march_timestamp("08T12")
    assert_rows(
        history,
        [
            ("a", 1, "DE", v1_start, v2_start),
            ("a", 2, "FR", v2_start, v3_start),
            ("a", 3, "DE", v3_start, None),
        ],
    )
    durations = {
        "01": 10,
        "07T11:59:59": 20,
        "07T12": 50,
        "08T11:59:59": 70,
        "08T12": 30,
    }
    events_df = make_wide_events(
        spark,
        *(
            make_event("complete", "a", time, "e", seconds)
            for time, seconds in durations.items()
        ),
    )
    assert_rows(
        countries.country_listen_through_as_of(events_df, history),
        [("DE", 0.2, 3), ("FR", 0.6, 2)],
    )


def test_gap_of_exactly_30_minutes_does_not_split_session(spark):
    rows = [
        make_event("play", "a", "03T23:45"),
        make_event("complete", "a", "04T00:15"),
        make_event("seek", "a", "04T00:45:01"),
    ]
    seek_ts = march_timestamp("04T00:45:01")
    expected = [
        ("a", march_timestamp("03T23:45"), march_timestamp("04T00:15"), 1800, 2, 1),
        ("a", seek_ts, seek_ts, 0, 1, 0),
    ]
    assert_rows(sessions.listening_sessions(make_wide_events(spark, *rows)), expected)


def test_longest_streak_breaks_ties_by_earliest_start(spark):
    play_times = {"a": ("01", "02", "04", "05"), "b": ("03", "05", "06", "06T01")}
    events_df = make_wide_events(
        spark,
        *(
            make_event("play", user, time)
            for user in play_times
            for time in play_times[user]
        ),
    )
    assert_rows(
        audience.listening_streaks(events_df),
        [("a", 4, 2, march_date(1), 0), ("b", 3, 2, march_date(5), 2)],
    )


def test_listener_expires_from_rolling_windows_after_7_and_28_days(spark):
    events_df = make_wide_events(
        spark,
        make_event("play", "a", "01"),
        *(make_event("play", "b", time) for time in ("07", "08", "28", "29")),
    )
    expected_by_day = {
        1: (1, 1, 1),
        7: (1, 2, 2),
        8: (1, 1, 2),
        28: (1, 1, 2),
        29: (1, 1, 1),
    }
    assert_rows(
        audience.active_listeners(events_df),
        [
            (march_date(day), *counts, 1 / counts[2])
            for day, counts in expected_by_day.items()
        ],
    )


def test_cohort_includes_inactive_users_and_ignores_listens_before_signup(spark):
    events_df = make_wide_events(
        spark,
        make_event("play", "a", "04"),
        *(make_event("play", "b", time) for time in ("05", "09", "17")),
    )
    retention = audience.signup_cohort_retention(
        events_df, make_dimensions(spark).users
    )
    assert_rows(
        retention, [(march_date(3), 0, 2, 1, 0.5), (march_date(3), 2, 2, 1, 0.5)]
    )


def test_concurrent_plays_span_midnight_with_exclusive_end(spark):
    plays = {
        "a": ("03T23:59:00", 120),
        "b": ("04T00:00:30", 60),
        "c": ("04T00:01:00", 5),
        "d": ("04T00:00:40", 0),
    }
    events_df = make_wide_events(
        spark,
        *(
            make_event("play", user, time, "e", seconds)
            for user, (time, seconds) in plays.items()
        ),
    )
    expected = [
        (march_date(3), 1, 1, march_timestamp("03T23:59")),
        (march_date(4), 2, 2, march_timestamp("04T00:00:30")),
    ]
    assert_rows(traffic.peak_concurrent_plays(events_df), expected)


def test_dropoff_curve_uses_max_duration_per_listener_not_sum(spark):
    listens = [
        ("a", "03", 30),
        ("a", "04", 25),
        ("b", "03", 29),
        ("c", "03", -5),
        ("d", "03", None),
    ]
    curve = episodes.episode_dropoff_curve(
        make_wide_events(
            spark, *(make_event("play", u, time, "e", s) for u, time, s in listens)
        )
    )
    expected_counts = [2, 2, 1, 0, 0, 0, 0, 0, 0, 0]
    assert_rows(
        curve,
        [
            ("e", decile, 3, count, count / 3)
            for decile, count in enumerate(expected_counts, 1)
        ],
    )


def test_release_decay_week_one_starts_seven_days_after_release(spark):
    plays = [("02", "e"), ("03", "e"), ("09", "f"), ("10", "e"), ("24", "e")]
    curve = podcasts.release_decay_curve(
        make_wide_events(spark, *(make_event("play", "a", *play) for play in plays))
    )
    assert_rows(curve, [("p", 0, 2, 2, 0.5), ("p", 1, 1, 1, 0.75), ("p", 3, 1, 1, 1.0)])


def test_rollup_counts_distinct_listeners_at_every_grain(spark):
    april_event = ("complete", "a", "e", "2025-04-01T00:00:00", None)
    events_df = make_wide_events(
        spark,
        make_event("play", "a", "31"),
        april_event,
        make_event("play", "a", "03", "?"),
    )
    rollup = podcasts.podcast_monthly_rollup(events_df)
    monthly_rows = [
        ("p", march_date(1), 1, 0, 1, 1),
        ("p", date(2025, 4, 1), 0, 1, 1, 1),
        (None, march_date(1), 1, 0, 1, 1),
    ]
    subtotals = [
        ("podcast", "p", None, 1, 1, 1, 1),
        ("podcast", None, None, 1, 0, 1, 1),
    ]
    assert_rows(
        rollup,
        [
            *(("podcast_month", *row) for row in monthly_rows),
            *subtotals,
            ("total", None, None, 2, 1, 1, 2),
        ],
    )


def test_episode_transition_allows_gap_of_exactly_24_hours(spark):
    plays = [
        ("03T10", "e"),
        ("04T10", "f"),
        ("05T10:00:01", "e"),
        ("05T11", "g"),
        ("05T11", "e"),
    ]
    flows = affinity.next_episode_flows(
        make_wide_events(spark, *(make_event("play", "a", *play) for play in plays))
    )
    assert_rows(flows, [("e", "f", 1, 1, 0.5), ("e", "g", 1, 1, 0.5)])


def test_chart_window_spans_eight_dates_and_previous_rank_uses_prior_calendar_day(
    spark,
):
    events_df = make_wide_events(
        spark,
        *(make_event("complete", user, "01", "f") for user in "ab"),
        make_event("complete", "a", "08"),
    )
    chart = charts.daily_episode_chart(
        events_df.union(make_wide_events(spark, make_event("pause", "a", "09")))
    )
    expected = [
        (march_date(1), "f", 1, None),
        (march_date(8), "f", 1, None),
        (march_date(8), "e", 2, None),
        (march_date(9), "e", 1, 2),
    ]
    assert_rows(
        chart.select("chart_date", "episode_id", "rank_no", "previous_rank_no"),
        expected,
    )


def test_duplicates_compare_parsed_durations_and_use_first_arrival_for_lateness(spark):
    duplicates = [("7", "x", "04"), ("007", "x", "09"), ("soon", "y", "06")]
    rows = [
        make_event(
            "play",
            "a",
            "03T23:59:59",
            "e",
            duration,
            source_file,
            march_timestamp(ingest_time),
        )
        for duration, source_file, ingest_time in duplicates
    ]
    raw_df = raw_events(
        spark,
        *rows,
        make_event("play", "b", "05", "e", 1, "x", march_timestamp("04T23:59:59")),
    )
    expected_audit_row = (
        "a",
        "e",
        "play",
        march_timestamp("03T23:59:59"),
        3,
        2,
        2,
        7,
        march_timestamp("04"),
        march_timestamp("09"),
    )
    assert_rows(reports.duplicate_event_audit(raw_df), [expected_audit_row])
    assert_rows(reports.arrival_lateness(raw_df), [(-1, 1, 0.5), (1, 1, 1.0)])


def test_implausible_events_excludes_boundary_values(spark):
    cases = [
        ("a", "05", "e", 100),
        ("z", "03", "e", 0),
        ("z", "01", "?", 999),
        ("a", "02T23:59:59", "e", 101),
    ]
    cases.append(("b", "05", "e", -1))
    flagged_df = reports.implausible_events(
        make_wide_events(spark, *(make_event("seek", *case) for case in cases))
    )
    reasons = [
        ("a", "before_signup"),
        ("a", "before_release"),
        ("a", "longer_than_episode"),
    ]
    assert_rows(
        flagged_df.select("user_id", "reason"), [*reasons, ("b", "negative_duration")]
    )


def test_orphan_check_is_case_and_whitespace_sensitive(spark):
    events_df = make_wide_events(
        spark,
        make_event("play", "a", "03"),
        make_event("seek", "A", "04"),
        make_event("play", "A", "05", "e "),
    )
    expected = [
        ("user", "A", 2, march_timestamp("04"), march_timestamp("05")),
        ("episode", "e ", 1, march_timestamp("05"), march_timestamp("05")),
    ]
    assert_rows(reports.orphan_references(events_df, *make_dimensions(spark)), expected)


def test_reconciliation_detects_row_missing_from_silver(spark):
    rows = [
        *[make_event("play", "a", "03")] * 3,
        *[make_event("skip", "a", "03")] * 2,
        make_event("complete", "lost", "03"),
    ]
    raw_df = raw_events(spark, *rows, ("play", "a", "e", "never", None))
    silver_df = make_wide_events(spark, *rows)
    incomplete_df = silver_df.filter(col("user_id") != "lost")
    reconciliation = reports.layer_reconciliation(
        raw_df, filter_invalid_events(raw_df), incomplete_df, episode_daily(silver_df)
    )
    assert_rows(
        reconciliation, [(march_date(3), 6, 2, 2, 1, 1, 2), (None, 1, 1, 0, 0, 0, 0)]
    )
