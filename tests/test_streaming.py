"""Tests that streaming results match batch results regardless of arrival order or restarts."""

from __future__ import annotations

import os
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from earshot import Warehouse, full_refresh
from earshot.analytics.sessions import listening_sessions
from earshot.plans.upkeep import CountryListenThroughMart
from earshot.schemas import BRONZE_EVENTS, SILVER_EVENTS
from earshot.streaming.behaviour import (
    HeavyListeningAlerts,
    ListeningSessions,
    PlayCompleteMatches,
)
from earshot.streaming.ingest import (
    follow_source,
    start_silver_events_stream,
    land_event_logs,
)
from earshot.streaming.job import await_queries
from earshot.streaming.marts import (
    CHART_DAYS,
    CHART_WINDOW,
    LIVE_CHART,
    start_derived_table_stream,
    start_top_episodes_stream,
)
from earshot.transforms.dimensions import conform, conform_episodes
from tests.delivery import (
    FIRST_DELIVERY,
    LATER_LOGS,
    read_core_tables,
    list_partition_files,
    reopen_warehouse,
)
from tests.support import (
    assert_rows,
    utc_datetime,
    events,
    raw_episodes,
    raw_events,
    raw_users,
    write_files,
)


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that appends raw test events to a directory and returns a streaming DataFrame over it."""

    def append_events(*rows):
        raw_events(spark, *rows).write.mode("append").parquet(str(tmp_path / "inbox"))
        return spark.readStream.schema(BRONZE_EVENTS.ddl).parquet(
            str(tmp_path / "inbox")
        )

    return append_events


def make_event(event_type, day_time, episode_id="e", duration=None, *lineage):
    return (event_type, "u", episode_id, f"2025-03-{day_time}", duration, *lineage)


@pytest.mark.parametrize("first_job", [follow_source, full_refresh])
def test_follow_source_matches_full_refresh_after_restart(
    spark, warehouse, tmp_path, first_job
):
    first_job(write_files(tmp_path, FIRST_DELIVERY), warehouse)
    warehouse = reopen_warehouse(warehouse)
    follow_source(
        write_files(tmp_path, LATER_LOGS | {"users_2.csv": "user_id,country\nu3,FR\n"}),
        warehouse,
    )
    batch_warehouse = Warehouse.scratch(spark)
    full_refresh(str(tmp_path), batch_warehouse)
    assert read_core_tables(warehouse) == read_core_tables(batch_warehouse)


def test_files_are_ingested_exactly_once_regardless_of_mtime(warehouse, tmp_path):
    write_files(tmp_path, {"a.json": '{"user_id": "a"}\n' * 2, "b.json": "broken\n"})
    await_queries(land_event_logs(str(tmp_path), warehouse, files_per_batch=1))
    write_files(tmp_path, {"old.json": '{"user_id": "old"}\n'})
    os.utime(tmp_path / "old.json", (1e9, 1e9))
    for _ in range(2):
        await_queries(land_event_logs(str(tmp_path), warehouse))
    assert_rows(
        warehouse.read(BRONZE_EVENTS).select(
            "user_id", "_corrupt_record", "_source_file"
        ),
        [
            ("a", None, "a.json"),
            ("a", None, "a.json"),
            (None, "broken", "b.json"),
            ("old", None, "old.json"),
        ],
    )


def test_stream_stopped_before_first_batch_can_restart(warehouse, tmp_path):
    await_queries(land_event_logs(str(tmp_path), warehouse))
    warehouse = reopen_warehouse(warehouse)
    await_queries(
        land_event_logs(
            write_files(tmp_path, {"a.json": '{"user_id": "a"}\n'}), warehouse
        )
    )
    assert_rows(warehouse.read(BRONZE_EVENTS).select("user_id"), [("a",)])


def test_batch_retry_after_post_write_failure_is_idempotent(
    spark, warehouse, arrive, monkeypatch
):
    dimensions = conform(
        raw_users(spark, ("u", None, "DE")),
        raw_episodes(spark, ("e", "p", "E", None, "100")),
    )
    mart = CountryListenThroughMart(warehouse)
    original_update = CountryListenThroughMart.update

    def update_and_fail(self, change):
        original_update(self, change)
        raise OSError("stopped")

    first_batch = [
        make_event("complete", "03T10:00:00", "e", "20"),
        make_event("complete", "04T10:00:00", "e", "60", "z"),
    ]
    await_queries(
        start_silver_events_stream(arrive(*first_batch), warehouse, dimensions, [mart])
    )
    raw_stream = arrive(
        make_event("complete", "03T10:00:00", "e", "40"),
        make_event("complete", "04T10:00:00", "e", "60", "a"),
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(CountryListenThroughMart, "update", update_and_fail)
        await_queries(
            start_silver_events_stream(raw_stream, warehouse, dimensions, [mart])
        )
    await_queries(start_silver_events_stream(raw_stream, warehouse, dimensions, [mart]))
    assert_rows(mart.table.read(), [("DE", 0.5, 2)])
    assert_rows(
        warehouse.read(SILVER_EVENTS).select("duration", "_source_file"),
        [(40, "file"), (60, "a")],
    )


def test_mart_reflects_increased_durations_without_rewriting_event_files(
    spark, warehouse, arrive
):
    dimensions = conform(
        raw_users(spark, ("u", None, "DE")),
        raw_episodes(spark, ("e", "p", "E", None, "100")),
    )
    mart = CountryListenThroughMart(warehouse)
    files = set()
    for duration, expected in (
        (None, []),
        ("20", [("DE", 0.2, 1)]),
        ("50", [("DE", 0.5, 1)]),
    ):
        raw_stream = arrive(make_event("complete", "03T10:00:00", "e", duration))
        await_queries(
            start_derived_table_stream(raw_stream, warehouse, mart, dimensions)
        )
        assert_rows(mart.table.read(), expected)
        previous_files = files
        files = set(Path(warehouse.root, warehouse.layers.silver).rglob("*.parquet"))
        assert files > previous_files

    # A cleared mart is rebuilt from the stored events; a duplicate with a shorter duration has no effect.
    mart.table.clear()
    await_queries(
        start_derived_table_stream(
            arrive(make_event("complete", "03T10:00:00", "e", "30")),
            warehouse,
            mart,
            dimensions,
        )
    )
    assert_rows(mart.table.read(), [("DE", 0.5, 1)])


def test_late_events_merge_sessions_across_midnight_and_extend_multi_day_sessions(
    spark, warehouse, arrive
):
    long_session_times = [
        (utc_datetime("2025-03-10") + timedelta(minutes=30 * step)).isoformat()[8:]
        for step in range(150)
    ]
    batches = [
        ["03T23:30:00", "04T00:30:00", *long_session_times],
        ["04T00:00:00", "04T00:30:00", "13T03:00:00"],
        ["09T23:30:00", "04T01:00:01"],
    ]
    sessions = ListeningSessions(warehouse)
    for batch in batches:
        await_queries(
            start_derived_table_stream(
                arrive(*[make_event("play", day_time) for day_time in batch]),
                warehouse,
                sessions,
            )
        )
    expected_df = listening_sessions(
        events(
            spark,
            *[make_event("play", day_time) for batch in batches for day_time in batch],
        )
    )
    assert sorted(row.event_count for row in expected_df.collect()) == [1, 3, 152]
    assert_rows(sessions.table.read().drop("filed_under"), expected_df)


def test_late_play_event_matches_next_day_complete_events(warehouse, arrive):
    matches = PlayCompleteMatches(warehouse)
    complete_events = [
        make_event("complete", "04T05:00:00"),
        make_event("complete", "04T05:00:01"),
    ]
    for batch in (
        complete_events,
        [make_event("play", "03T23:00:00"), make_event("play", "03T22:00:00")],
    ):
        await_queries(start_derived_table_stream(arrive(*batch), warehouse, matches))
    assert_rows(
        matches.table.read().select("complete_ts", "play_ts", "elapsed_seconds"),
        [
            (
                utc_datetime("2025-03-04T05:00:00"),
                utc_datetime("2025-03-03T23:00:00"),
                21_600,
            ),
            (utc_datetime("2025-03-04T05:00:01"), None, None),
        ],
    )


def test_alert_is_emitted_once_when_threshold_is_reached(warehouse, arrive):
    alerts = HeavyListeningAlerts(warehouse)
    for episode_ids, expected in (
        ("ab", []),
        ("bc", [("u", date(2025, 3, 3))]),
        ("cd", [("u", date(2025, 3, 3))]),
    ):
        raw_stream = arrive(
            *[
                make_event("play", "03T10:00:00", episode_id)
                for episode_id in episode_ids
            ]
        )
        await_queries(start_derived_table_stream(raw_stream, warehouse, alerts))
        assert_rows(alerts.table.read(), expected)


def test_live_chart_evicts_dates_outside_window(spark, warehouse, arrive):
    episodes_df = conform_episodes(raw_episodes(spark, ("old", "p", "Old", None, None)))
    await_queries(
        start_top_episodes_stream(
            arrive(make_event("complete", "02T10:00:00", "old")), warehouse, episodes_df
        )
    )
    assert_rows(warehouse.read(LIVE_CHART), [("old", "Old", 1, 0, 1)])
    raw_stream = arrive(
        make_event("pause", "10T10:00:00", "new"),
        *[make_event("complete", "03T00:00:00", "late")] * 2,
    )
    await_queries(start_top_episodes_stream(raw_stream, warehouse, episodes_df))
    assert_rows(
        warehouse.read(LIVE_CHART), [("late", None, 1, 0, 1), ("new", None, 0, 0, 2)]
    )
    raw_stream = arrive(
        *[
            make_event("complete", day_time, "late")
            for day_time in ("02T23:59:59", "03T00:00:00", "04T00:00:00")
        ]
        * 2
    )
    await_queries(start_top_episodes_stream(raw_stream, warehouse, episodes_df))
    assert_rows(
        warehouse.read(LIVE_CHART), [("late", None, 2, 0, 1), ("new", None, 0, 0, 2)]
    )


def test_live_chart_window_advances_without_rewriting_other_partitions(
    spark, warehouse, arrive
):
    episodes_df = conform_episodes(raw_episodes(spark))
    tables = list(map(warehouse.table, (CHART_WINDOW, CHART_DAYS)))
    await_queries(
        start_top_episodes_stream(
            arrive(*[make_event("complete", f"0{day}T10:00:00") for day in "128"]),
            warehouse,
            episodes_df,
        )
    )
    original_files = [
        list_partition_files(table, f"2025-03-0{day}")
        for table in tables
        for day in "28"
    ]
    await_queries(
        start_top_episodes_stream(
            arrive(make_event("play", "09T10:00:00")), warehouse, episodes_df
        )
    )
    assert (
        all(original_files)
        and [
            list_partition_files(table, f"2025-03-0{day}")
            for table in tables
            for day in "28"
        ]
        == original_files
    )
    assert_rows(warehouse.read(LIVE_CHART), [("e", None, 2, 1, 1)])
    assert [table.read().count() for table in tables] == [3, 3]
