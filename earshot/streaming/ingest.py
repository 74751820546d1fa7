"""Streaming ingestion of event log files into the warehouse tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import input_file_name
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from earshot.plans.incremental import IncrementalLoader
from earshot.plans.journal import DerivedTable, Journal
from earshot.plans.merge import merge_events, ranks_first
from earshot.plans.refresh import list_source_files
from earshot.plans.stages import stage
from earshot.plans.upkeep import create_gold_marts
from earshot.schemas import BRONZE_EVENTS, SILVER_EVENTS, SILVER_REJECTED
from earshot.sources.feeds import EVENT_FIELDS, EVENT_LOGS, FEEDS
from earshot.sources.landing import Lineage, parse_json_lines
from earshot.sources.warehouse import Warehouse
from earshot.streaming.job import await_queries, start, start_foreach_batch
from earshot.transforms.dimensions import Dimensions
from earshot.transforms.events import (
    DEFAULT_CLEANING,
    Cleaning,
    filter_invalid_events,
    build_typed_events,
)

# By default Spark skips a file that is a week older than the newest one that it has seen.
_MAX_FILE_AGE = "36500d"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def follow_source(
    source_folder: str,
    warehouse: Warehouse,
    cleaning: Cleaning = DEFAULT_CLEANING,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Keep all eight tables up to date as event logs arrive in a source folder.

    The job streams file paths and runs an incremental load per micro-batch. It shares the ledger of ingested files
    with the batch jobs, so it can resume after a refresh or load, or start from an empty warehouse. User and episode
    exports, and logs redelivered under a known name, are picked up at each startup. The call blocks until all
    available files are processed or, if ``every`` sets a trigger interval, until the job fails.
    """
    with stage("prepare"):
        files_by_feed = dict(list_source_files(warehouse.spark, source_folder, FEEDS))
        warehouse.declare()
        loader = IncrementalLoader(
            warehouse, create_gold_marts(warehouse), cleaning, ranks_first
        )
    known_logs = loader.ledger.known(
        {EVENT_LOGS.name: files_by_feed.pop(EVENT_LOGS.name)}
    )
    loader.load(source_folder, {**files_by_feed, **known_logs})

    def load_batch(batch_df: DataFrame) -> None:
        loader.load(
            source_folder, {EVENT_LOGS.name: [uri for (uri,) in batch_df.collect()]}
        )

    files = _create_file_stream_reader(warehouse, files_per_batch).load(
        EVENT_LOGS.glob(source_folder), "binaryFile", _BINARY_FILE_SCHEMA
    )
    await_queries(
        start_foreach_batch(
            files.select(input_file_name()),
            load_batch,
            warehouse,
            EVENT_LOGS.name,
            every,
        )
    )


def land_event_logs(
    folder: str,
    warehouse: Warehouse,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append each JSON Lines file that appears in ``folder`` to ``bronze_events``, exactly once."""
    lines = _create_file_stream_reader(warehouse, files_per_batch).text(
        folder, lineSep="\n"
    )
    raw_events = parse_json_lines(
        lines, EVENT_FIELDS, Lineage.below(warehouse.spark, folder)
    )
    return start(
        warehouse.table(BRONZE_EVENTS).stream_writer(raw_events),
        warehouse,
        BRONZE_EVENTS.name,
        every,
    )


def _create_file_stream_reader(
    warehouse: Warehouse, files_per_batch: int | None
) -> DataStreamReader:
    reader = warehouse.spark.readStream.options(
        maxFileAge=_MAX_FILE_AGE, recursiveFileLookup=True
    )
    return (
        reader
        if files_per_batch is None
        else reader.option("maxFilesPerTrigger", files_per_batch)
    )


def start_quarantine_stream(
    raw_events: DataFrame,
    warehouse: Warehouse,
    cleaning: Cleaning = DEFAULT_CLEANING,
    every: str | None = None,
) -> StreamingQuery:
    """Append invalid rows from a raw event stream to the quarantine table, exactly once."""
    writer = warehouse.table(SILVER_REJECTED).stream_writer(
        filter_invalid_events(raw_events, cleaning)
    )
    return start(writer, warehouse, SILVER_REJECTED.name, every)


def start_silver_events_stream(
    raw_events: DataFrame,
    warehouse: Warehouse,
    dimensions: Dimensions,
    derived_tables: Sequence[DerivedTable] = (),
    cleaning: Cleaning = DEFAULT_CLEANING,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert valid rows from a raw event stream into the silver events table, and update ``derived_tables``."""
    journal = Journal(warehouse.table(SILVER_EVENTS), derived_tables)

    def upsert_batch(batch_df: DataFrame) -> None:
        merge_events(journal, batch_df, dimensions, ranks_first, has_repeats=True)

    return start_foreach_batch(
        build_typed_events(raw_events, cleaning),
        upsert_batch,
        warehouse,
        SILVER_EVENTS.name,
        every,
    )
