"""Check how many rows each job shuffles when broadcast joins are disabled."""

from __future__ import annotations

import io
import re
import threading
from contextlib import redirect_stdout
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from earshot.analytics.sessions import listening_sessions
from earshot.operators.upsert import mark_inserted
from earshot.plans.incremental import load_new_files
from earshot.plans.journal import ChangeSet, Journal
from earshot.plans.merge import restate_events
from earshot.queries import gold, loads, quality, silver, streams
from earshot.queries.inputs import store_events
from earshot.schemas import DATED_EVENT_KEY, SILVER_EVENTS
from earshot.sources.feeds import EVENT_LOGS
from earshot.streaming.behaviour import ListeningSessions
from earshot.transforms.dimensions import Dimensions, conform_users
from tests.delivery import make_event_log
from tests.support import (
    assert_matches_sql,
    assert_rows,
    events,
    make_df,
    raw_episodes,
    raw_events,
    raw_users,
    settings,
    write_files,
)

NUM_EVENTS = 3_000
# Synthetic play events for 100 users and 50 episodes across three dates.
PLAYS = [
    (
        "play",
        f"u{n % 100}",
        f"e{n % 50}",
        f"2025-03-0{n % 3 + 1}T{n // 300 * 2:02}:00:00",
        "5",
    )
    for n in range(NUM_EVENTS)
]


@pytest.fixture(scope="module")
def snapshot(spark, tmp_path_factory):
    """Write PLAYS as history, plus a delivery that corrects one play per day, relocates one user and omits another."""
    folder = tmp_path_factory.mktemp("plays")

    def make_lines_df(*lines):
        rows = [("file", line_no, line) for line_no, line in enumerate(lines, start=1)]
        return make_df(
            spark, "file_name string, line_no bigint, line_text string", rows
        )

    corrections = make_event_log(
        *[("play", f"u{n}", f"e{n}", f"0{n + 1}T00:00:00", 9) for n in range(3)]
    )
    miscased_events = [
        ("PLAY", "u1", "e1", f"2025-03-0{day}T23:00:00", "5") for day in "123"
    ]
    user_lines = [f"u{n},2025-01-01,DE" for n in range(2, 100)]
    tables = {
        "raw_events": raw_events(
            spark,
            *PLAYS,
            *miscased_events,
            ("play", "U1", "e1", "2025-03-01T23:30:00", "5"),
        ),
        "raw_users": raw_users(
            spark, *[(f"u{n}", "2025-01-01", "DE") for n in range(100)]
        ),
        "raw_episodes": raw_episodes(
            spark, *[(f"e{n}", "p", "Title", "2025-01-01", "60") for n in range(50)]
        ),
        "event_log_lines": make_lines_df(*corrections.splitlines()),
        "user_csv_lines": make_lines_df(
            "user_id,signup_date,country", "u1,2025-01-01,FR", *user_lines
        ),
        "episode_csv_lines": make_lines_df(
            "episode_id,podcast_id,title,release_date,duration_seconds"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.fixture
def shuffled(spark, monkeypatch):
    """Yield a function that counts the rows shuffled by all writes so far, in stages that output a given column."""
    stages, lock = [], threading.Lock()

    def track_shuffles(write):
        def wrapper(writer, *args, **kwargs):
            df = writer._df.select("*")
            df.toArrow()
            with lock, redirect_stdout(io.StringIO()) as stdout:
                df.explain("formatted")
            plan = stdout.getvalue()
            for node, count in set(
                re.findall(
                    r"ShuffleQueryStage \((\d+)\), Statistics\(.*rowCount=(.*?)\)", plan
                )
            ):
                stages.append(
                    (
                        float(count),
                        re.search(rf"\({node}\) ShuffleQueryStage.*\n(.*)", plan)[1],
                    )
                )
            return write(writer, *args, **kwargs)

        return wrapper

    for method in ("save", "parquet", "insertInto"):
        monkeypatch.setattr(
            DataFrameWriter, method, track_shuffles(getattr(DataFrameWriter, method))
        )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield lambda column: sum(
            count for count, columns in stages if f"{column}#" in columns
        )


@pytest.fixture
def shuffles_per_event(spark, snapshot, shuffled):
    """Return a function that runs a query, checks it against its SQL and returns the mean shuffles per event."""

    def measure_shuffles(query, sql):
        result_df = query(spark, snapshot)
        result_df.write.save(format="noop", mode="overwrite")
        assert_matches_sql(result_df, sql, snapshot)
        return shuffled("event_ts") / NUM_EVENTS

    return measure_shuffles


def test_build_and_incremental_load_shuffle_history_once(shuffles_per_event):
    assert (
        1
        <= shuffles_per_event(loads.incremental_load, loads.INCREMENTAL_LOAD_REPORT_SQL)
        < 1.2
    )


def test_merge_change_detection_does_not_shuffle_unchanged_events(shuffles_per_event):
    assert (
        1
        <= shuffles_per_event(loads.silver_merge_delivery, loads.MERGED_EVENTS_SQL)
        < 1.2
    )


def test_wide_events_stream_shuffles_each_batch_once(shuffles_per_event):
    assert (
        1
        <= shuffles_per_event(streams.stream_silver_events, silver.WIDE_EVENTS_SQL)
        < 1.2
    )


def test_restatement_shuffles_only_events_of_changed_ids(shuffles_per_event):
    assert (
        1 <= shuffles_per_event(loads.silver_reenrich, loads.RESTATED_EVENTS_SQL) < 1.2
    )


def test_restatement_shuffles_events_of_changed_ids_once(
    spark, warehouse, snapshot, shuffled
):
    table = store_events(warehouse, snapshot, ["country"])
    changed_users = conform_users(
        raw_users(spark, *[(f"u{n}", "2025-01-01", "FR") for n in range(50)])
    )
    shuffled_before = shuffled("event_ts")
    restate_events(
        Journal(table),
        Dimensions(users=changed_users),
        [changed_users.select("user_id")],
    )
    assert shuffled("event_ts") - shuffled_before == NUM_EVENTS / 2
    assert_rows(
        table.read().groupBy("country").count(),
        [("DE", NUM_EVENTS // 2), ("FR", NUM_EVENTS // 2), (None, 1)],
    )


def test_erasure_does_not_shuffle_events_of_other_users(shuffles_per_event):
    assert 1 <= shuffles_per_event(loads.erase_users, loads.ERASURE_METRICS_SQL) < 1.2


def test_streaming_mart_reads_stored_events_without_shuffle(shuffles_per_event):
    assert (
        1
        <= shuffles_per_event(streams.stream_episode_daily, gold.EPISODE_DAILY_SQL)
        < 1.2
    )


def test_mart_merge_shuffles_history_once(shuffles_per_event):
    assert (
        1
        <= shuffles_per_event(loads.episode_daily_merge, loads.MERGED_EPISODE_DAILY_SQL)
        < 1.2
    )


def test_wide_table_is_built_with_one_shuffle(shuffles_per_event):
    assert (
        1
        <= shuffles_per_event(silver.silver_events_build, silver.WIDE_EVENTS_SQL)
        < 1.2
    )


def test_quarantine_reprocessing_does_not_shuffle_stored_events(shuffles_per_event):
    assert (
        1
        <= shuffles_per_event(loads.quarantine_reprocess, loads.RESCUED_EVENTS_SQL)
        < 1.2
    )


def test_incremental_load_shuffles_incoming_events_once(warehouse, tmp_path, shuffled):
    lines = make_event_log(
        *[("play", f"u{n % 200}", "e1", "01T10:00:00", n) for n in range(300)]
    )
    load_new_files(
        write_files(tmp_path, {"event_logs/1.json": lines}), warehouse, [], [EVENT_LOGS]
    )
    assert shuffled("event_ts") == 300
    assert_rows(
        warehouse.read(SILVER_EVENTS).select("duration"),
        [(n,) for n in range(100, 300)],
    )


def test_orphan_id_matching_shuffles_only_orphan_events(shuffles_per_event):
    assert (
        0
        < shuffles_per_event(quality.orphan_id_matches, quality.MISSPELT_IDS_SQL)
        < 0.01
    )


def test_late_event_shuffles_only_sessions_of_affected_user(spark, warehouse, shuffled):
    sessions = ListeningSessions(warehouse)
    late_event = ("play", "u1", "e1", "2025-03-01T23:50:00", "5")
    sessions.rebuild(events(spark, *PLAYS), "first")
    shuffled_before = shuffled("session_end")
    inserted_df = mark_inserted(events(spark, late_event), DATED_EVENT_KEY)
    sessions.update(
        ChangeSet("next", [date(2025, 3, 1)], inserted_df, lambda _: inserted_df)
    )
    assert 0 < shuffled("session_end") - shuffled_before < NUM_EVENTS / 10
    assert_rows(
        sessions.table.read().drop("filed_under"),
        listening_sessions(events(spark, *PLAYS, late_event)),
    )
