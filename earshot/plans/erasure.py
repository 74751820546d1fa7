"""Delete user data from every layer, for closed accounts and right-to-be-forgotten requests."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from earshot.operators.joins import lookup
from earshot.operators.reshape import union_by_name
from earshot.operators.sieve import prefilter_by_keys
from earshot.plans.answers import compute_control_totals
from earshot.plans.journal import Journal, collect_distinct_dates
from earshot.plans.refresh import build_gold
from earshot.plans.stages import stage
from earshot.runtime import run_concurrently, materialize
from earshot.schemas import (
    BRONZE_USERS,
    GOLD_COUNTRY_LTR,
    GOLD_EPISODE_DAILY,
    SILVER_EVENTS,
)
from earshot.sources.feeds import FEEDS
from earshot.sources.tables import Table
from earshot.sources.warehouse import Warehouse
from earshot.transforms.reports import count_table_rows


def find_missing_users(export_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the user IDs in ``bronze_users`` that are missing from a raw full export."""
    return (
        warehouse.read(BRONZE_USERS)
        .select("user_id")
        .dropna()
        .distinct()
        .join(export_df, "user_id", "anti")
    )


def erase_users(warehouse: Warehouse, users_df: DataFrame) -> DataFrame:
    """Delete rows whose ``user_id`` is in ``users_df`` from all stored tables and rebuild the affected marts.

    IDs are matched exactly and null IDs are ignored. Other rows keep their values and lineage, and tables and date
    partitions with no matches are not rewritten. Safe to rerun after an interruption. Returns each core table's row
    count and control total before and after deletion. Folders left by earlier runs may still contain the users'
    data; see `list_stale_folders`.
    """
    with stage("prepare"):
        ids = materialize(users_df.select("user_id").dropna().distinct())
        warehouse.declare()
        tables = _find_tables_with_user_id(warehouse)
        users_table = warehouse.table(BRONZE_USERS)
        if streaming_tables := [
            table.name for table in tables if table.is_fed_by_stream()
        ]:
            raise ValueError(
                f"Rows cannot be deleted behind the commit log of a stream: {streaming_tables}"
            )
        before_df = materialize(
            _collect_table_totals(warehouse).toDF(
                "table_name", "rows_before", "total_before"
            )
        )
    with stage("erase"):
        run_concurrently(
            warehouse.spark,
            [
                partial(_delete_user_rows, table, ids)
                for table in tables
                if table is not users_table
            ],
        )
        revision = warehouse.table(SILVER_EVENTS).revision()
        marts = (GOLD_EPISODE_DAILY, GOLD_COUNTRY_LTR)
        build_gold(
            warehouse,
            [spec for spec in marts if warehouse.table(spec).revision() != revision],
        )
        # Delete from bronze_users last, so a rerun can still use it to identify the users to erase.
        _delete_user_rows(users_table, ids)
    after_df = _collect_table_totals(warehouse).toDF(
        "table_name", "rows_after", "total_after"
    )
    return before_df.join(after_df, "table_name").select(
        "table_name", "rows_before", "rows_after", "total_before", "total_after"
    )


def list_stale_folders(warehouse: Warehouse) -> list[str]:
    """List the outdated version folders and staging folders of tables that contain user IDs.

    The library only removes folders created in the same run, so these must be deleted manually to complete an erasure.
    """
    return [
        folder
        for table in _find_tables_with_user_id(warehouse)
        for folder in (*table.unused_folders(), *Journal(table).work_folders())
    ]


def _find_tables_with_user_id(warehouse: Warehouse) -> list[Table]:
    return [
        table
        for table in warehouse.stored_tables()
        if "user_id" in table.read().columns
    ]


def _delete_user_rows(table: Table, ids: DataFrame) -> None:
    partition_col = table.spec.partition_by

    def select_user_rows(df: DataFrame) -> DataFrame:
        return lookup(prefilter_by_keys(df, ids).candidates, ids, "user_id", how="semi")

    def exclude_user_rows(df: DataFrame) -> DataFrame:
        candidates_df, unmatched_df = prefilter_by_keys(df, ids)
        retained_df = lookup(candidates_df, ids, "user_id", how="anti")
        return unmatched_df.unionByName(
            retained_df
            if partition_col is None
            else retained_df.hint("rebalance", partition_col)
        ).to(df.schema)

    if partition_col is None:
        if not select_user_rows(table.read()).isEmpty():
            table.replace(exclude_user_rows(table.read()))
    else:
        journal = Journal(table)
        if dates := collect_distinct_dates(
            select_user_rows(journal.read()), partition_col
        ):
            journal.replace_dates(
                exclude_user_rows(journal.read(dates)), dates, gathered=True
            )
    table.remove_own_outdated_versions()


def _collect_table_totals(warehouse: Warehouse) -> DataFrame:
    bronze_counts_df = count_table_rows(
        {feed.table.name: warehouse.read(feed.table) for feed in FEEDS}
    )
    return union_by_name([bronze_counts_df, compute_control_totals(warehouse)])
