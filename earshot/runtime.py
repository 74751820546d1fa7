"""Runtime helpers for shared scratch storage, lineage truncation, caching and concurrent actions."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from earshot.sources.folders import Folder, WorkFolder

T = TypeVar("T")

_materialized_folders: WeakKeyDictionary[DataFrame, WorkFolder] = WeakKeyDictionary()
# Directories that the innermost `intermediate_results` block must delete on exit.
_intermediate_folders: ContextVar[set[WorkFolder]] = ContextVar("intermediate")

# One (session, config key) entry per active `_use_conf_default` block. The last block to exit unsets the key.
_active_conf_defaults: list[tuple[SparkSession, str]] = []
_conf_defaults_lock = threading.Lock()


def generate_unique_token() -> str:
    """Return a short random token that is safe to use in directory and table names."""
    return uuid.uuid4().hex[:16]


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all tasks can access the driver's file system."""
    return re.fullmatch(r"local(\[.*])?", spark.sparkContext.master) is not None


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A path that does not exist yet, inside the shared folder that ``spark.checkpoint.dir`` names.

    Only a single-machine session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_single_machine(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="earshot-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/earshot-{purpose}-{generate_unique_token()}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back.

    The result has no lineage, survives executor loss and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    parent_dir, _, name = scratch_folder(spark, "rows").rpartition("/")
    folder = WorkFolder(Folder(spark, parent_dir), name)
    _intermediate_folders.get(set()).add(folder)
    df.write.parquet(folder.path, mode="append")
    materialized_df = spark.read.schema(df.schema).parquet(folder.path)
    _materialized_folders[materialized_df] = folder
    return materialized_df


def release_materialized(*materialized_dfs: DataFrame) -> None:
    """Delete the files backing results of `materialize`. DataFrames derived from them must not be evaluated afterwards."""
    for df in materialized_dfs:
        _materialized_folders.pop(df).remove()


@contextmanager
def intermediate_results() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit or failure, delete the results this thread wrote with `materialize` inside the block.

    Yields a function that exempts one result from cleanup and returns it. Ownership passes to the enclosing block, if any.
    """
    outer_folders = _intermediate_folders.get(set())
    owned_folders = set()

    def retain(materialized_df: DataFrame) -> DataFrame:
        owned_folders.remove(_materialized_folders[materialized_df])
        outer_folders.add(_materialized_folders[materialized_df])
        return materialized_df

    token = _intermediate_folders.set(owned_folders)
    try:
        yield retain
    finally:
        _intermediate_folders.reset(token)
        for folder in owned_folders:
            folder.remove()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within the context, letting AQE coalesce its partitions. Lost blocks are recomputed."""
    with _use_conf_default(
        df.sparkSession,
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning",
        "true",
    ):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def parallelize_small_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Prevent AQE from coalescing a small write with many output directories into a single task.

    The cost of opening the files is far higher than the data size suggests.
    """
    return _use_conf_default(
        spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k"
    )


def limit_scan_partition_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit the scan partition size so that per-task sorts, such as in a date-partitioned write, fit in memory."""
    return _use_conf_default(spark, "spark.sql.files.maxPartitionBytes", "16m")


def get_compression_codec(spark: SparkSession, file_format: str = "parquet") -> str:
    """Return the configured compression codec for table files, defaulting to Zstandard."""
    return spark.conf.get(f"spark.sql.{file_format}.compression.codec", None) or "zstd"


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, wait for all of them, and raise the first failure."""
    actions = list(actions)
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def _use_conf_default(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a Spark config value for the block, unless the application has already set it. Blocks may overlap."""
    entry = (spark, key)
    with _conf_defaults_lock:
        uses_default = (
            entry in _active_conf_defaults or spark.conf.get(key, None) is None
        )
        if uses_default:
            _active_conf_defaults.append(entry)
            spark.conf.set(key, value)
    try:
        yield
    finally:
        if uses_default:
            with _conf_defaults_lock:
                _active_conf_defaults.remove(entry)
                if entry not in _active_conf_defaults:
                    spark.conf.unset(key)
