"""Replay stored rows through a streaming job, for backfills and testing."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import percentile_approx, unix_seconds

from earshot.runtime import scratch_folder


def split_into_batches(
    df: DataFrame, sort_key: Column, waves: int
) -> Iterator[DataFrame]:
    """Split ``df`` into at most ``waves`` similarly sized, consecutive ranges of a non-null integer ``sort_key``."""
    quantiles = [i / waves for i in range(1, waves)]
    boundaries = (
        df.agg(percentile_approx(sort_key, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    for boundary in sorted(set(boundaries or [])):
        yield df.filter(sort_key <= boundary)
        df = df.filter(sort_key > boundary)
    yield df


def replay(raw_df: DataFrame, waves: int = 3) -> Iterator[DataFrame]:
    """Write raw rows to a file source in up to ``waves`` batches, in ingestion order, yielding the stream after each.

    Running a job to completion on every yield processes one micro-batch each time, with a restart in between.
    """
    spark = raw_df.sparkSession
    source_folder = scratch_folder(spark, "inbox")
    for batch_df in split_into_batches(raw_df, unix_seconds("_ingest_ts"), waves):
        batch_df.write.mode("append").parquet(source_folder)
        yield spark.readStream.schema(raw_df.schema).parquet(source_folder)
