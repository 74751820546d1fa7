"""Helpers for starting streaming queries and awaiting their termination."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from earshot.sources.warehouse import Warehouse


def start(
    writer: DataStreamWriter, warehouse: Warehouse, job_name: str, every: str | None
) -> StreamingQuery:
    """Start a query with the trigger interval ``every``, e.g. ``"10 minutes"``, or with ``availableNow`` if None."""
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    return (
        writer.trigger(**trigger)
        .option("checkpointLocation", warehouse.checkpoint_folder(job_name))
        .start()
    )


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    warehouse: Warehouse,
    job_name: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch. The last batch may be replayed on restart."""
    return start(
        stream_df.writeStream.foreachBatch(lambda batch_df, _: process_batch(batch_df)),
        warehouse,
        job_name,
        every,
    )


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others."""
    try:
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
