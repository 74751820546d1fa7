"""End-to-end tests for batch jobs: reruns, failure recovery and repairs."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from earshot import Cleaning, StageFailed, Warehouse, full_refresh, incremental_load
from earshot.cli import main
from earshot.plans.analyses import store_analysis
from earshot.plans.erasure import erase_users, list_stale_folders, find_missing_users
from earshot.plans.incremental import load_new_files, load_dimensions
from earshot.plans.journal import Journal
from earshot.plans.merge import merge_events
from earshot.plans.repair import backfill_dates, compact_dates, reprocess_quarantine
from earshot.plans.upkeep import (
    CountryListenThroughMart,
    EpisodeDailyMart,
    create_gold_marts,
)
from earshot.schemas import (
    CLEAN_EVENTS,
    GOLD_EPISODE_DAILY,
    LINEAGE_COLUMNS,
    SILVER_EVENTS,
    SILVER_REJECTED,
)
from earshot.sources.tables import Table
from earshot.transforms.dimensions import Dimensions
from earshot.transforms.reports import totals_by_date
from tests.delivery import (
    FIRST_DELIVERY,
    SECOND_DELIVERY,
    read_core_tables,
    list_partition_files,
    make_event_log,
    reopen_warehouse,
)
from tests.support import (
    assert_rows,
    utc_datetime,
    events,
    raw_events,
    raw_users,
    collect_rows,
    write_files,
)

FIRST_REPORT = [
    ("rows", "bronze_users", 2, None, None),
    ("rows", "bronze_episodes", 2, None, None),
    ("rows", "bronze_events", 9, None, None),
    ("rows", "silver_events", 4, None, None),
    ("rows", "silver_events_rejected", 4, None, None),
    ("rows", "gold_episode_daily", 4, None, None),
    ("rows", "gold_user_engagement", 3, None, None),
    ("rows", "gold_country_ltr", 2, None, None),
    ("top_episodes", "e2", 2, 0, None),
    ("top_episodes", "e1", 1, 1, None),
    ("country_ranking", "UK", 1, None, 50.0),
    ("country_ranking", None, 1, None, 50.0),
    ("super_listeners", "all", 0, None, None),
]


@pytest.fixture(scope="module")
def after_both(spark, tmp_path_factory):
    """Return the core tables after a full refresh of both deliveries."""
    warehouse = Warehouse.scratch(spark)
    full_refresh(
        write_files(tmp_path_factory.mktemp("both"), FIRST_DELIVERY | SECOND_DELIVERY),
        warehouse,
    )
    return read_core_tables(warehouse)


def fail_once(monkeypatch, method, table_name, after_write=lambda table: None):
    """Simulate a crash: complete the next matching write, call ``after_write`` on the table, then raise."""
    original_write = getattr(Table, method)

    def write_then_fail(table, *args):
        original_write(table, *args)
        if table.spec.name == table_name:
            monkeypatch.setattr(Table, method, original_write)
            after_write(table)
            raise OSError("stopped")

    monkeypatch.setattr(Table, method, write_then_fail)


def test_failed_refresh_stops_before_gold_and_rerun_overwrites_all_tables(
    warehouse, tmp_path
):
    invalid_delivery = (
        FIRST_DELIVERY
        | SECOND_DELIVERY
        | {
            "event_logs/3.json": make_event_log(
                ("play", "u1", "e1", "09T10:00:00", "12.0")
            )
        }
    )
    with pytest.raises(StageFailed) as exc_info:
        full_refresh(
            write_files(tmp_path / "spoilt", invalid_delivery),
            warehouse,
            Cleaning(strict=True),
        )
    assert exc_info.value.stage == "silver"
    assert warehouse.read(SILVER_REJECTED).count() == 6
    assert (
        warehouse.read(SILVER_EVENTS).isEmpty()
        and warehouse.read(GOLD_EPISODE_DAILY).isEmpty()
    )
    with pytest.raises(RuntimeError, match="refresh has not finished"):
        incremental_load(str(tmp_path / "spoilt"), warehouse)
    assert (
        full_refresh(
            write_files(tmp_path / "sound", FIRST_DELIVERY), reopen_warehouse(warehouse)
        ).collect()
        == FIRST_REPORT
    )


def test_incremental_load_matches_full_refresh_and_skips_unaffected_partitions(
    warehouse, tmp_path, after_both, monkeypatch
):
    full_refresh(write_files(tmp_path, FIRST_DELIVERY), warehouse)
    tables = [warehouse.table(SILVER_EVENTS), warehouse.table(GOLD_EPISODE_DAILY)]
    unaffected_files = [list_partition_files(table, "2025-03-01") for table in tables]
    for mart in (EpisodeDailyMart, CountryListenThroughMart):
        monkeypatch.setattr(
            mart, "rebuild", lambda *_: pytest.fail("A current mart was rebuilt")
        )

    warehouse = reopen_warehouse(warehouse)
    report = collect_rows(
        incremental_load(write_files(tmp_path, SECOND_DELIVERY), warehouse)
    )
    assert read_core_tables(warehouse) == after_both
    assert (
        all(unaffected_files)
        and [list_partition_files(table, "2025-03-01") for table in tables]
        == unaffected_files
    )

    revision = tables[0].revision()
    assert_rows(incremental_load(str(tmp_path), warehouse), report)
    assert tables[0].revision() == revision


def lose_a_date(table):
    table.empty_partitions([date(2025, 3, 2)])


@pytest.mark.parametrize(
    "stop",
    [
        ("append", "bronze_events"),
        ("replace", "silver_users"),
        ("overwrite_partitions", "silver_events", lose_a_date),
        ("append", "silver_events"),
        ("replace", "gold_country_ltr"),
    ],
    ids=lambda failure_point: "-".join(failure_point[:2]),
)
def test_interrupted_load_resumes_without_data_loss_or_duplicates(
    warehouse, tmp_path, after_both, monkeypatch, stop
):
    full_refresh(write_files(tmp_path, FIRST_DELIVERY), warehouse)
    load_dimensions(warehouse)
    fail_once(monkeypatch, *stop)
    with pytest.raises(StageFailed):
        incremental_load(write_files(tmp_path, SECOND_DELIVERY), warehouse)
    warehouse = reopen_warehouse(warehouse)
    incremental_load(str(tmp_path), warehouse)
    assert read_core_tables(warehouse) == after_both


def test_redelivered_file_is_loaded_once_per_version(warehouse, tmp_path):
    full_refresh(write_files(tmp_path, FIRST_DELIVERY), warehouse)
    # The users export changes content but not size; the episodes file is rewritten unchanged.
    redelivery = FIRST_DELIVERY | {
        "users.csv": FIRST_DELIVERY["users.csv"].replace("UK", "IE")
    }
    redelivery["event_logs/1.json"] = make_event_log(
        ("play", "u1", "e2", "09T10:00:00", 7)
    )
    for _ in range(2):
        incremental_load(write_files(tmp_path, redelivery), warehouse)
        assert [df.count() for df in warehouse.bronze()] == [10, 4, 2]
        user_events_df = warehouse.read(SILVER_EVENTS).filter("user_id = 'u1'")
        assert_rows(
            user_events_df.select("duration", "country"),
            [(10, "IE"), (50, "IE"), (7, "IE")],
        )


def test_unchanged_users_export_reads_no_event_partitions(
    warehouse, tmp_path, monkeypatch
):
    full_refresh(write_files(tmp_path, FIRST_DELIVERY), warehouse)
    dates_read, original_read = [], Journal.read
    monkeypatch.setattr(
        Journal,
        "read",
        lambda journal, dates=None: dates_read.append(dates)
        or original_read(journal, dates),
    )
    load_new_files(
        write_files(tmp_path, {"users_2.csv": FIRST_DELIVERY["users.csv"]}),
        warehouse,
        [],
    )
    assert dates_read == [[]] and warehouse.bronze().users.count() == 4


def test_interrupted_erasure_resumes_and_purges_user_data(
    spark, warehouse, tmp_path, monkeypatch
):
    def remove_u1_lines(text):
        return "".join(
            line for line in text.splitlines(keepends=True) if "u1" not in line
        )

    def run_erasure():
        return erase_users(
            warehouse,
            find_missing_users(raw_users(spark, ("u2", None, None)), warehouse),
        )

    expected = Warehouse.scratch(spark)
    full_refresh(
        write_files(
            tmp_path / "rest",
            {name: remove_u1_lines(text) for name, text in FIRST_DELIVERY.items()},
        ),
        expected,
    )
    full_refresh(write_files(tmp_path / "all", FIRST_DELIVERY), warehouse)
    store_analysis(
        Warehouse(spark, warehouse.root, warehouse.layers), "listening_streaks"
    )
    fail_once(monkeypatch, "replace", "bronze_events")
    with pytest.raises(StageFailed):
        run_erasure()
    assert ("gold_episode_daily", 4, 2, 4, 2) in collect_rows(run_erasure())
    assert read_core_tables(warehouse) == read_core_tables(expected)

    # Only the report's first version, written by another run, is left for the owner to delete.
    (stale_dir,) = list_stale_folders(warehouse)
    files = Path(warehouse.root).rglob("*.parquet")
    dirs_with_user = {
        str(path.parent)
        for path in files
        if "u1" in pq.ParquetFile(path).read().to_pydict().get("user_id", [])
    }
    assert dirs_with_user == {stale_dir} and "report_listening_streaks" in stale_dir

    revisions = [table.revision() for table in warehouse.stored_tables()]
    erase_users(warehouse, raw_users(spark, ("u1", None, None), (None, None, None)))
    assert [table.revision() for table in warehouse.stored_tables()] == revisions


def test_reprocessing_inserts_only_new_events_and_keeps_invalid_rows_in_quarantine(
    warehouse, tmp_path
):
    full_refresh(write_files(tmp_path, FIRST_DELIVERY), warehouse)
    dimensions = load_dimensions(warehouse)
    marts = create_gold_marts(warehouse)
    assert_rows(
        reprocess_quarantine(warehouse, dimensions, marts),
        [
            ("u1", "e2", "play", utc_datetime("2025-03-02T11:00"), 5, 1, True),
            ("u1", "e1", "play", utc_datetime("2025-03-01T10:00"), 99, 1, False),
        ],
    )
    tables = read_core_tables(warehouse)
    plays_df = warehouse.read(SILVER_EVENTS).filter("event_type = 'play'")
    assert_rows(plays_df.select("episode_title", "duration"), [("One", 10), ("Two", 5)])
    assert_rows(
        warehouse.read(SILVER_REJECTED).select("event_type", "user_id"),
        [("play", None), (None, None)],
    )
    assert ("u1", "UK", 3, 65 / 3, 2) in tables["gold_user_engagement"]

    assert reprocess_quarantine(warehouse, dimensions, marts).isEmpty()
    assert read_core_tables(warehouse) == tables


def make_plays(*times):
    return [("play", "u", "e", f"2025-03-{time}", "1") for time in times]


def test_merge_rewrites_only_partitions_with_updated_events(spark, warehouse):
    table = warehouse.table(CLEAN_EVENTS)
    table.replace(
        events(
            spark,
            *make_plays("01T10:00:00", "02T10:00:00", "03T10:00:00", "03T11:00:00"),
        ).drop(*LINEAGE_COLUMNS)
    )
    duplicate_day_files, insert_day_files, update_day_files = (
        list_partition_files(table, f"2025-03-0{day}") for day in "123"
    )
    incoming = [
        *make_plays("01T10:00:00", "02T11:00:00", "03T12:00:00"),
        ("play", "u", "e", "2025-03-03T10:00:00", "2"),
    ]
    merge_events(Journal(table), events(spark, *incoming), Dimensions())
    expected_totals = [
        (date(2025, 3, 1), 1, 1),
        (date(2025, 3, 2), 2, 2),
        (date(2025, 3, 3), 3, 4),
    ]
    assert_rows(totals_by_date(table.read()), expected_totals)
    assert list_partition_files(table, "2025-03-01") == duplicate_day_files
    assert list_partition_files(table, "2025-03-02") > insert_day_files
    assert list_partition_files(table, "2025-03-03").isdisjoint(update_day_files)


def test_merge_retry_is_idempotent_after_failure_before_partition_registration(
    spark, warehouse, monkeypatch
):
    def drop_catalog_partition(table):
        spark.sql(
            f"ALTER TABLE {table.name} DROP PARTITION (event_date = '2025-03-02')"
        )

    table = warehouse.table(CLEAN_EVENTS)
    incoming = events(spark, *make_plays("02T10:00:00"))
    fail_once(monkeypatch, "append", CLEAN_EVENTS.name, drop_catalog_partition)
    with pytest.raises(OSError, match="stopped"):
        merge_events(Journal(table), incoming, Dimensions())
    merge_events(Journal(table), incoming, Dimensions())
    assert table.read().count() == 1


def test_backfill_overwrites_only_requested_date_range(spark, warehouse):
    table = warehouse.table(CLEAN_EVENTS)
    table.replace(
        events(spark, *make_plays("01T10:00:00", "02T10:00:00", "03T10:00:00")).select(
            CLEAN_EVENTS.columns
        )
    )
    unaffected_files = list_partition_files(table, "2025-03-01")
    raw_df = raw_events(
        spark, *make_plays("01T23:59:59", "02T00:00:00", "04T23:59:59", "05T00:00:00")
    )
    for _ in range(2):
        backfill_dates(
            Journal(table), raw_df, Dimensions(), date(2025, 3, 2), date(2025, 3, 4)
        )
        expected = [
            (utc_datetime(f"2025-03-{time}"),)
            for time in ("01T10:00:00", "02T00:00:00", "04T23:59:59")
        ]
        assert_rows(table.read().select("event_ts"), expected)
    assert list_partition_files(table, "2025-03-01") == unaffected_files


def test_compaction_preserves_rows_and_revision_even_if_interrupted(
    spark, warehouse, monkeypatch
):
    table = warehouse.table(CLEAN_EVENTS).declare()

    def append_small_files():
        for time in ("02T10:00:00", "02T11:00:00"):
            table.append(events(spark, *make_plays(time)).select(CLEAN_EVENTS.columns))
        return collect_rows(table.read()), table.revision()

    table.append(events(spark, *make_plays("01T10:00:00")).select(CLEAN_EVENTS.columns))
    state_before = append_small_files()
    assert_rows(compact_dates(Journal(table)), [(date(2025, 3, 2), 2, 1)])
    assert (collect_rows(table.read()), table.revision()) == state_before

    state_before = append_small_files()
    fail_once(monkeypatch, "overwrite_partitions", CLEAN_EVENTS.name, lose_a_date)
    with pytest.raises(OSError, match="stopped"):
        compact_dates(Journal(table))
    assert compact_dates(Journal(table)).isEmpty()
    assert (collect_rows(table.read()), table.revision()) == state_before


@pytest.fixture
def output_of(warehouse, capsys):
    """Return a function that runs a CLI command against the warehouse and parses the printed rows into cells."""

    def run_cli(*args):
        layer_args = [
            f"--{layer}={database}"
            for layer, database in warehouse.layers._asdict().items()
        ]
        main([*args, "--warehouse", warehouse.root, *layer_args])
        lines = capsys.readouterr().out.replace(" ", "").splitlines()
        return [line.strip("|").split("|") for line in lines if line.startswith("|")][
            1:
        ]

    return run_cli


@pytest.mark.parametrize("build", ["refresh", "stream"])
def test_reprocessed_events_reconcile_and_are_preserved_by_backfill(
    output_of, tmp_path, build
):
    output_of(build, write_files(tmp_path, FIRST_DELIVERY))
    assert ["true", "1", "1"] in output_of("reprocess")
    assert output_of("reconcile") == []
    assert ["silver_events", "5", "165"] in output_of(
        "backfill", "2025-03-01", "2025-03-02"
    )


def test_cli_runs_jobs_on_named_layers(warehouse, tmp_path, output_of):
    assert ["top_episodes", "e2", "2", "0", "NULL"] in output_of(
        "load", write_files(tmp_path, FIRST_DELIVERY)
    )
    assert output_of("reconcile") == []
    lose_a_date(warehouse.table(SILVER_EVENTS))
    assert [row[0] for row in output_of("reconcile")] == ["2025-03-02"]
    assert ["silver_events", "4", "160"] in output_of(
        "backfill", "2025-03-02", "2025-03-02"
    )
    assert Path(warehouse.root, warehouse.layers.gold, GOLD_EPISODE_DAILY.name).is_dir()
    assert ["1.json", "9", "2", "1", "2", "2", "4"] in [
        row[:7] for row in output_of("analyse", "quality_by_file")
    ]
    assert output_of("land", "csv", str(tmp_path / "users.csv"), "members") == [
        ["members", "2"]
    ]
    assert ["silver_events", "4", "1", "160", "100"] in output_of(
        "erase", str(tmp_path / "users.csv")
    )
