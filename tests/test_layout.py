"""Tests for prefiltering rows by key and partitioning events into date slices, using synthetic rows."""

from __future__ import annotations

from pyspark.sql.functions import spark_partition_id

from earshot.operators import sieve
from earshot.operators.slices import SLICE, DateSlices
from tests.support import assert_rows, collect_rows, settings


def test_undersized_prefilter_preserves_all_rows_and_has_no_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(sieve, "_WORDS", 4)
    df = spark.range(1_000).selectExpr("nullif(int(id % 500), 1) AS key")
    candidates_df, unmatched_df = sieve.prefilter_by_keys(
        df, spark.range(0, 500, 10).toDF("key")
    )
    assert_rows(candidates_df.union(unmatched_df), df)
    unmatched_keys = [key for (key,) in collect_rows(unmatched_df)]
    assert 500 < len(unmatched_keys) < 900 and all(
        key is None or key % 10 for key in unmatched_keys
    )


def test_slices_split_skewed_date_and_lookup_matches_left_join(spark):
    events_df = spark.range(3_000).selectExpr(
        "concat('u', id % 700) AS user_id",
        "concat('e', if(id % 2 = 0, 0, id % 30)) AS episode_id",
        "date_from_unix_date(int(if(id % 3 = 0, id % 20, 7))) AS event_date",
    )
    titles_df = spark.range(20).selectExpr(
        "concat('e', id) AS episode_id", "string(id) AS title"
    )
    slices = DateSlices(events_df, most_rows=300)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = slices.lookup(slices.rows, titles_df, "episode_id")
        expected_df = events_df.join(titles_df, "episode_id", "left")
        assert_rows(joined_df.select(expected_df.columns), expected_df)
        partition_sizes = collect_rows(
            joined_df.groupBy(SLICE, spark_partition_id()).count()
        )
    assert all(
        slice_id == partition_id and row_count < 400
        for slice_id, partition_id, row_count in partition_sizes
    )
