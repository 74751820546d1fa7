"""Tests for declaring, replacing and appending to warehouse tables."""

from __future__ import annotations

import os
import shutil
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import ExitStack
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, lit, raise_error, when

from earshot import Warehouse
from earshot.queries.bronze import declared_tables
from earshot.runtime import scratch_folder, parallelize_small_writes
from earshot.schemas import TableSpec
from tests.support import assert_rows, make_df, settings

SPEC = TableSpec(
    "gold",
    "numbers",
    "It's a comment",
    {"event_date": "date", "n": "int"},
    partition_by="event_date",
)
MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)


def make_numbers_df(spark, *rows):
    return make_df(spark, SPEC.ddl, rows)


def test_catalog_lists_declared_tables(spark, sample):
    lineage_columns = "_source_file _ingest_ts:timestamp"
    raw_event_columns = "event_type user_id episode_id timestamp_text duration"
    table_schemas = {
        "bronze_users": f"user_id signup_date country {lineage_columns}",
        "bronze_episodes": f"episode_id podcast_id title release_date duration_seconds {lineage_columns}",
        "bronze_events": f"{raw_event_columns} {lineage_columns}",
        "silver_events": "user_id episode_id podcast_id event_type event_ts:timestamp event_date:date duration:int "
        f"country signup_date:date episode_title release_date:date episode_duration_seconds:int {lineage_columns}",
        "silver_events_rejected": f"{raw_event_columns} event_ts:timestamp {lineage_columns}",
        "gold_episode_daily": "episode_id episode_title event_date:date play_count:bigint complete_count:bigint "
        "avg_duration_seconds:double",
        "gold_user_engagement": "user_id country listen_events:bigint avg_session_duration_seconds:double "
        "distinct_episodes:bigint",
        "gold_country_ltr": "country avg_listen_through_rate:double completions:bigint",
    }
    expected = [
        (
            table_name.partition("_")[0],
            table_name,
            column,
            data_type or "string",
            column == "event_date",
        )
        for table_name, columns in table_schemas.items()
        for column, _, data_type in (
            column_spec.partition(":") for column_spec in columns.split()
        )
    ]
    assert_rows(declared_tables(spark, sample), expected)


def test_declare_preserves_rows_unless_replace_is_set(spark, warehouse):
    warehouse.table(SPEC).replace(make_numbers_df(spark, (MONDAY, 1)))
    warehouse.declare([SPEC])
    assert warehouse.read(SPEC).count() == 1
    assert (
        spark.catalog.getTable(warehouse.table(SPEC).name).description == SPEC.comment
    )
    warehouse.declare([SPEC], replace=True)
    assert warehouse.read(SPEC).isEmpty()


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_replace_drops_old_rows_partitions_and_columns(spark, warehouse, file_format):
    table = Warehouse(spark, warehouse.root, warehouse.layers, file_format).table(SPEC)
    table.replace(
        make_numbers_df(spark, (MONDAY, 1), (TUESDAY, 2)).withColumn("old", lit("x"))
    )
    table.replace(table.read([TUESDAY]).select("event_date", (col("n") + 1).alias("n")))
    assert_rows(table.read(), [(TUESDAY, 3)])
    assert table.partitions() == [TUESDAY]


def test_replace_drops_column_added_by_append(spark, warehouse):
    table = warehouse.table(replace(SPEC, partition_by=None)).declare()
    table.append(make_numbers_df(spark, (MONDAY, 1)).withColumn("note", lit("x")))
    table.replace(make_numbers_df(spark, (TUESDAY, 2)))
    assert_rows(table.read(), [(TUESDAY, 2)])


def test_failed_replace_preserves_table_and_leaves_no_orphan_files(spark, warehouse):
    table = warehouse.table(SPEC)
    table.replace(make_numbers_df(spark, (MONDAY, 1)))
    revision = table.revision()
    with pytest.raises(PySparkException, match="no good"):
        table.replace(
            table.read().withColumn(
                "n", when(col("n") == 1, raise_error("no good")).otherwise(0)
            )
        )
    assert_rows(table.read(), [(MONDAY, 1)])
    assert table.revision() == revision
    assert [str(path) for path in Path(table.folder.path).iterdir()] == table.versions()


def test_unpartitioned_table_stays_visible_during_concurrent_replace(spark, warehouse):
    table = warehouse.table(replace(SPEC, partition_by=None))
    table.replace(make_numbers_df(spark, (MONDAY, 0), (TUESDAY, 0)))

    def replace_repeatedly():
        for i in range(1, 6):
            table.replace(make_numbers_df(spark, (MONDAY, i), (TUESDAY, i)))

    with ThreadPoolExecutor(1) as pool:
        replace_future = pool.submit(replace_repeatedly)
        while not replace_future.done():
            assert spark.catalog.tableExists(table.name)
        replace_future.result()
    assert_rows(spark.table(table.name), [(MONDAY, 5), (TUESDAY, 5)])


def test_failed_rename_preserves_original_table(spark, warehouse, monkeypatch):
    table = warehouse.table(SPEC)
    original_sql = spark.sql
    table.replace(make_numbers_df(spark, (MONDAY, 1)))

    def fail_on_rename(statement):
        if statement.endswith(f"RENAME TO {table.name}"):
            monkeypatch.undo()
            raise OSError("no catalog")
        return original_sql(statement)

    monkeypatch.setattr(spark, "sql", fail_on_rename)
    with pytest.raises(OSError, match="no catalog"):
        table.replace(make_numbers_df(spark, (TUESDAY, 2)))
    assert_rows(spark.table(table.name).select("n"), [(1,)])
    assert [
        entry.name for entry in spark.catalog.listTables(warehouse.layers.gold)
    ] == [SPEC.name]


def test_in_place_writes_affect_only_target_partitions(spark, warehouse):
    table = warehouse.table(SPEC)
    table.replace(make_numbers_df(spark, (MONDAY, 1), (TUESDAY, 2)))
    table.overwrite_partitions(make_numbers_df(spark, (TUESDAY, 3)))
    table.append(make_numbers_df(spark, (TUESDAY, 4)).withColumn("note", lit("new")))
    assert_rows(
        table.read(), [(MONDAY, 1, None), (TUESDAY, 3, None), (TUESDAY, 4, "new")]
    )
    table.empty_partitions([TUESDAY])
    assert_rows(table.read(), [(MONDAY, 1, None)])
    assert table.latest_date() == MONDAY


def test_append_does_not_commit_orphan_files_from_killed_append(
    spark, warehouse, tmp_path
):
    table = warehouse.table(SPEC).declare()
    staging_dir = Path(table.location(), "_temporary")
    blocking_expr = (
        "if(id = 0, 1, length(reflect('java.lang.Thread', 'sleep', 60000L)))"
    )
    df = spark.range(2, numPartitions=2).select(
        lit(MONDAY).alias("event_date"), expr(blocking_expr).alias("n")
    )

    def append_until_cancelled():
        spark.sparkContext.setJobGroup("doomed", "", interruptOnCancel=True)
        df.select("n", "event_date").write.insertInto(table.name)

    # A cancelled job cleans up, but a killed process cannot. Restore the completed task's files to simulate a kill.
    with ThreadPoolExecutor(1) as pool:
        append_future = pool.submit(append_until_cancelled)
        while not (completed_task_dirs := list(staging_dir.glob("*/task_*"))):
            assert not wait([append_future], timeout=0.1).done
        shutil.copytree(completed_task_dirs[0], tmp_path / "task")
        spark.sparkContext.cancelJobGroup("doomed")
    shutil.copytree(tmp_path / "task", completed_task_dirs[0])

    table.append(make_numbers_df(spark, (MONDAY, 1), (MONDAY, 2)))
    assert_rows(table.read(), [(MONDAY, 1), (MONDAY, 2)])


def test_recovers_rows_and_revision_without_catalog_entry(spark, warehouse):
    table = warehouse.table(SPEC)
    table.replace(make_numbers_df(spark, (MONDAY, 1)))
    table.append(make_numbers_df(spark, (TUESDAY, 2)), "second")
    spark.sql(f"DROP TABLE {table.name}")
    recovered_table = Warehouse(spark, warehouse.root, warehouse.layers).table(SPEC)
    assert_rows(recovered_table.read(), [(MONDAY, 1), (TUESDAY, 2)])
    assert recovered_table.revision() == "second"


def test_warehouse_supports_relative_root_path(spark, warehouse, tmp_path):
    table = Warehouse(
        spark, os.path.relpath(tmp_path / "my tables"), warehouse.layers
    ).table(SPEC)
    table.replace(make_numbers_df(spark, (MONDAY, 1)))
    table.append(make_numbers_df(spark, (TUESDAY, 2)))
    assert_rows(table.read(), [(MONDAY, 1), (TUESDAY, 2)])
    assert len(list((tmp_path / "my tables").rglob("*.parquet"))) == 2


def test_writer_removes_only_its_own_outdated_versions(spark, warehouse):
    warehouse.table(SPEC).clear()
    (other_writer_version,) = warehouse.table(SPEC).versions()
    table = Warehouse(spark, warehouse.root, warehouse.layers).table(SPEC)
    for _ in range(5):
        table.clear()
    assert len(table.versions()) == 4 and other_writer_version in table.versions()


def test_table_created_by_another_tool_is_readable_but_not_replaceable(
    spark, warehouse
):
    table = warehouse.table(SPEC)
    make_numbers_df(spark, (MONDAY, 1)).write.saveAsTable(table.name)
    with pytest.raises(ValueError, match="another tool"):
        table.replace(make_numbers_df(spark, (TUESDAY, 2)))
    assert_rows(table.read(), [(MONDAY, 1)])


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert scratch_folder(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/"
    )


def test_overlapping_writes_restore_session_config(spark):
    original_conf = spark.conf.getAll
    with ExitStack() as first_write, ExitStack() as second_write:
        first_write.enter_context(parallelize_small_writes(spark))
        second_write.enter_context(parallelize_small_writes(spark))
        first_write.close()
        assert spark.conf.getAll != original_conf
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    "file_format, chosen", [("parquet", None), ("orc", None), ("parquet", "snappy")]
)
def test_writes_use_zstd_unless_session_sets_codec(
    spark, warehouse, file_format, chosen
):
    table = Warehouse(spark, warehouse.root, warehouse.layers, file_format).table(SPEC)
    with settings(
        spark, {"spark.sql.parquet.compression.codec": chosen} if chosen else {}
    ):
        table.replace(make_numbers_df(spark, (MONDAY, 1)))
        table.append(make_numbers_df(spark, (MONDAY, 2)))
        table.overwrite_partitions(make_numbers_df(spark, (TUESDAY, 3)))
    assert [path.split(".")[-2] for path in table.read().inputFiles()] == [
        chosen or "zstd"
    ] * 3
    assert_rows(table.read(), [(MONDAY, 1), (MONDAY, 2), (TUESDAY, 3)])
