"""Check physical plans for pruning, predicate pushdown, and skew handling when broadcast joins are disabled."""

from __future__ import annotations

import re
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import (
    col,
    concat,
    input_file_name,
    lit,
    spark_partition_id,
    when,
)

from earshot.analytics.countries import (
    country_listen_through_as_of,
    user_country_history,
)
from earshot.analytics.podcasts import podcast_loyalty, release_decay_curve
from earshot.operators.upsert import mark_inserted
from earshot.plans import answers
from earshot.plans.journal import ChangeSet
from earshot.plans.upkeep import UserEngagementMart
from earshot.queries import gold, quality
from earshot.runtime import materialize
from earshot.schemas import CLEAN_EVENTS, DATED_EVENT_KEY, GOLD_EPISODE_DAILY
from earshot.streaming.behaviour import HeavyListeningAlerts
from earshot.transforms.dimensions import Dimensions, conform
from earshot.transforms.events import (
    clean_events,
    build_wide_events,
    build_wide_events_by_date,
)
from tests.support import events, make_df, raw_users, settings

# Lower Spark's size thresholds so that thousands of rows are planned like billions.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
}
NUM_ROWS = 90_000


@pytest.fixture
def final_plan(capsys):
    """Return a function that executes a DataFrame and returns its final adaptive (AQE) plan."""

    def execute_and_explain(df):
        df.toArrow()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return execute_and_explain


@pytest.fixture
def skewed(spark):
    """Return synthetic raw events where one user, one episode and one date each account for a third of the rows."""
    return spark.range(NUM_ROWS, numPartitions=8).selectExpr(
        "'play' AS event_type",
        "concat('u', if(id % 3 = 0, 0, id % 5000)) AS user_id",
        "concat('e', if(id % 3 = 1, 0, id % 5000)) AS episode_id",
        "date_format(timestamp_seconds(86400 * if(id % 3 = 2, 0, id % 50) + 20000 + id DIV 3), "
        "\"yyyy-MM-dd'T'HH:mm:ss\") AS timestamp_text",
        "string(id) AS duration",
        "'file' AS _source_file",
        "timestamp_seconds(0) AS _ingest_ts",
    )


@pytest.fixture
def dimensions(spark):
    ids = spark.range(5_000)
    users = ids.selectExpr(
        "concat('u', id) AS user_id", "'' AS signup_date", "'DE' AS country"
    )
    episodes = ids.selectExpr(
        "concat('e', id) AS episode_id",
        "concat('p', id % 9) AS podcast_id",
        "'' AS title",
    )
    return conform(
        users,
        episodes.withColumns({"release_date": lit(""), "duration_seconds": lit("60")}),
    )


def test_wide_table_uses_skew_joins_for_hot_user_and_episode(
    spark, skewed, dimensions, final_plan
):
    with settings(spark, LARGE_DATA_CONF):
        plan = final_plan(build_wide_events(skewed, dimensions))
    assert plan.count("SortMergeJoin(skew=true)") == 2


def test_wide_table_reuses_one_sort_for_deduplication_joins_and_write(
    spark, skewed, dimensions, final_plan
):
    with settings(spark, LARGE_DATA_CONF):
        wide_df = build_wide_events_by_date(materialize(skewed), dimensions)
        last_stage = final_plan(wide_df).partition("ShuffleQueryStage")[0]
        keys = wide_df.select(
            spark_partition_id(), "event_date", "episode_id", "user_id", "_source_file"
        ).collect()
    assert last_stage.count("Sort [") == 1
    assert len(keys) == NUM_ROWS and keys == sorted(keys)


def test_skew_join_also_applies_before_aggregation(
    spark, skewed, dimensions, final_plan
):
    with settings(spark, LARGE_DATA_CONF):
        plan = final_plan(
            podcast_loyalty(build_wide_events(skewed, dimensions._replace(users=None)))
        )
    assert plan.count("SortMergeJoin(skew=true)") == 1


def test_release_decay_curve_uses_skew_join_for_hot_episode(
    spark, skewed, dimensions, final_plan
):
    episodes = dimensions.episodes.withColumn(
        "release_date", lit("1969-12-01").cast("date")
    )
    with settings(spark, LARGE_DATA_CONF):
        plan = final_plan(
            release_decay_curve(
                build_wide_events(skewed, Dimensions(episodes=episodes))
            )
        )
    assert plan.count("SortMergeJoin(skew=true)") == 1


@pytest.fixture
def busy_day(skewed):
    """Return synthetic completion events, a third of which belong to one user on one date."""
    user_id = when(col("duration") % 3 == 2, "u0").otherwise(
        concat(lit("u"), "duration")
    )
    return clean_events(
        skewed.withColumns({"event_type": lit("complete"), "user_id": user_id})
    )


def test_as_of_country_lookup_uses_skew_join_for_hot_user(spark, busy_day, final_plan):
    history = user_country_history(
        raw_users(spark, *[(f"u{number}", None, "DE") for number in range(100)])
    )
    with settings(spark, LARGE_DATA_CONF):
        rates = country_listen_through_as_of(
            busy_day.withColumn("episode_duration_seconds", lit(60)), history
        )
        assert final_plan(rates).count("SortMergeJoin(skew=true)") == 1


def test_alerts_use_skew_join_for_hot_user(
    spark, warehouse, busy_day, final_plan, monkeypatch
):
    alerts = HeavyListeningAlerts(warehouse)
    plans = []
    monkeypatch.setattr(
        alerts.table.declare(), "append", lambda df, _: plans.append(final_plan(df))
    )
    with settings(spark, LARGE_DATA_CONF):
        alerts.update(
            ChangeSet("next", [date(1970, 1, 1)], busy_day, lambda _: busy_day)
        )
    assert plans[0].count("SortMergeJoin(skew=true)") == 1


def test_single_event_update_does_not_shuffle_engagement_mart(
    spark, warehouse, skewed, final_plan, monkeypatch
):
    mart, plans = UserEngagementMart(warehouse), []
    mart.rebuild(clean_events(skewed).withColumn("country", lit("DE")), "first")
    monkeypatch.setattr(
        mart.table, "replace", lambda df, _: plans.append(final_plan(df))
    )
    event = events(spark, ("play", "u1", "e1", "2025-03-01T10:00:00", "5")).withColumn(
        "country", lit("DE")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        mart.update(
            ChangeSet(
                "next", [], mark_inserted(event, DATED_EVENT_KEY), lambda _: event
            )
        )
    unchanged_rows_plan = plans[0].partition("FileScan")[0]
    assert "LeftAnti" in unchanged_rows_plan and "Exchange" not in unchanged_rows_plan
    assert re.search("BroadcastHashJoin .* LeftSemi", plans[0])


def test_skewed_date_partition_is_written_by_multiple_tasks(spark, warehouse, skewed):
    table = warehouse.table(CLEAN_EVENTS)
    with settings(spark, LARGE_DATA_CONF):
        table.replace(clean_events(skewed).select(CLEAN_EVENTS.columns))
    rows_per_file = [
        count for _, count in table.read().groupBy(input_file_name()).count().collect()
    ]
    assert sum(rows_per_file) == NUM_ROWS and max(rows_per_file) < NUM_ROWS / 10


def test_super_listeners_prunes_columns_and_pushes_down_filters(
    spark, sample, final_plan
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = final_plan(gold.super_listeners(spark, sample))
    assert (
        "ReadSchema: struct<event_type:string,user_id:string,episode_id:string,timestamp_text:string>"
        in plan
    )
    assert re.search(r"PushedFilters: \[.*In\(event_type, \[complete,play]\)", plan)
    assert plan.count("RLIKE(timestamp_text") == 1 and "Python" not in plan


def test_top_episodes_prunes_to_eight_partitions_and_avoids_full_sort(
    spark, warehouse, final_plan
):
    days = [date(2025, 3, 1) + timedelta(days=offset) for offset in range(20)]
    daily_df = make_df(
        spark, GOLD_EPISODE_DAILY.ddl, [("e", "E", day, 1, 1, None) for day in days]
    )
    warehouse.table(GOLD_EPISODE_DAILY).replace(daily_df)
    plan = final_plan(answers.top_episodes(warehouse))
    assert re.search(r"PartitionFilters: \[.*event_date#\d+ >= 2025-03-13", plan)
    assert "TakeOrderedAndProject(limit=10" in plan


def test_reconciliation_scans_each_stored_layer_once(spark, sample, final_plan):
    plan = final_plan(quality.layer_reconciliation(spark, sample))
    tables = re.findall(r"FileScan parquet (?:\S*\.)?(\w*)\[", plan)
    assert sorted(tables) == [
        "",
        "gold_episode_daily",
        "silver_events",
        "silver_events_rejected",
    ]
