"""Operators over ordered rows per key. Long histories are partitioned so that no task sorts one in full."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_if,
    explode,
    floor,
    isnull,
    lag,
    lead,
    lit,
    sequence,
    spark_partition_id,
    struct,
)

from earshot.functions.times import seconds_between
from earshot.operators.reshape import union_by_name
from earshot.runtime import materialize


def with_previous(
    df: DataFrame, keys: Sequence[str], time_col: str, ties: Sequence[str] = ()
) -> DataFrame:
    """Add a ``previous`` struct with ``time_col`` and ``ties`` from the key's preceding row, or null if there is none.

    Rows are ordered by ``time_col``, then by the tie-breakers in ``ties``, and must be unique on these within a key.
    Range partitioning keeps partitions balanced even when keys or timestamps are skewed. Each partition gets a copy
    of the preceding partition's last row, so that the lag works across boundaries.
    """
    sort_cols = [*keys, time_col, *ties]
    # Range boundaries are sampled, so materialize to give both consumers the same partitioning.
    partitioned = materialize(
        df.repartitionByRange(*sort_cols).withColumn("_range", spark_partition_id())
    )
    last_rows = partitioned.groupBy("_range").agg(
        F.max(struct(*sort_cols)).alias("last")
    )
    next_range = lead("_range").over(Window.orderBy("_range"))
    boundary_rows = last_rows.select(
        "last.*", next_range.alias("_range"), lit(True).alias("_is_copy")
    )
    previous = lag(struct(time_col, *ties)).over(
        Window.partitionBy(*keys, "_range").orderBy(time_col, *ties)
    )
    lagged = union_by_name([partitioned, boundary_rows]).withColumn(
        "previous", previous
    )
    return lagged.filter(isnull("_is_copy")).select(*df.columns, "previous")


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    gap_seconds: int,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``gap_seconds`` apart, summing ``sum_cols``.

    One task processes all of a key's intervals, so pre-aggregate events to a few intervals per time bucket first.
    """
    window = Window.partitionBy(*keys).orderBy(start, end)
    previous_max_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn(
        "_opens", seconds_between(previous_max_end, start) > gap_seconds
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        flagged.withColumn("_run", count_if("_opens").over(cumulative_window))
        .groupBy(*keys, "_run")
        .agg(
            F.min(start).alias(start),
            F.max(end).alias(end),
            *[F.sum(column).alias(column) for column in sum_cols],
        )
        .drop("_run")
    )


def explode_time_buckets(
    first_second: Column, last_second: Column, bucket_seconds: int
) -> Column:
    """Generate one row per time bucket between ``first_second`` and ``last_second``, inclusive.

    Replicating a row to every bucket it can affect lets a window be partitioned by key and bucket, not by key alone.
    """
    return explode(
        sequence(
            floor(first_second / bucket_seconds), floor(last_second / bucket_seconds)
        )
    )
