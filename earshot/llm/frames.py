"""Spark helpers for applying Arrow batch functions to text, joining results back and sampling training data."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    octet_length,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earshot.llm.arrays import lengths_to_offsets, is_run_start
from earshot.operators.joins import lookup
from earshot.runtime import materialize, generate_unique_token

# Bytes of text per batch function call. Small batches keep NumPy's temporary arrays in the CPU cache.
BATCH_BYTES = 1 << 20
BROADCAST_BYTES = 32 << 20

_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 2_000_000

BatchFunction = Callable[..., Sequence]
"""Takes one Arrow array per input column and returns one array or list per output column."""


class OutputSchema:
    """The output schema of a Python task, in both Spark and Arrow form."""

    def __init__(self, ddl: str):
        self.schema = StructType.fromDDL(ddl)
        self._arrow = to_arrow_schema(self.schema)

    def batch(self, columns: Sequence) -> pa.RecordBatch:
        arrays = [
            (
                column.cast(dtype)
                if isinstance(column, pa.Array)
                else pa.array(column, dtype)
            )
            for column, dtype in zip(columns, self._arrow.types, strict=True)
        ]
        return pa.RecordBatch.from_arrays(arrays, schema=self._arrow)

    def table(self, columns: Sequence) -> pa.Table:
        return pa.Table.from_batches([self.batch(columns)])


def text_column() -> Column:
    """Return the ``text`` column cast to string, since a source with no values may leave it untyped."""
    return col("text").cast("string")


def row_key() -> Column:
    """Return a non-null document key shared only by exact duplicates, even when ids are null or not unique."""
    return struct(col("doc_id"), xxhash64(text_column()).alias("text_hash"))


def _configure_arrow_batch_size(rows: DataFrame) -> None:
    """Set the session's Arrow batch size, unless the application has already configured it.

    Spark's default suits short rows. With whole documents, every task fills several 64 MB buffers, both off-heap
    and in Python. The setting cannot be restored afterwards because the operators' results are evaluated lazily.
    """
    if rows.sparkSession.conf.get(_TRANSFER_SETTING, None) is None:
        rows.sparkSession.conf.set(_TRANSFER_SETTING, _TRANSFER_BYTES)


def _iter_batches(
    columns: Sequence[pa.Array], batch_bytes: int
) -> Iterator[list[pa.Array]]:
    """Yield batches of whole rows, each with about ``batch_bytes`` of data in the first column."""
    sizes = pc.binary_length(columns[0]).fill_null(0).to_numpy()
    batch_offsets = [
        *np.flatnonzero(is_run_start(lengths_to_offsets(sizes)[:-1] // batch_bytes)),
        len(sizes),
    ]
    for start, end in zip(batch_offsets, batch_offsets[1:]):
        yield [column[start:end] for column in columns]
    # Workers are reused across tasks and would otherwise retain the peak memory of any earlier operator.
    pa.default_memory_pool().release_unused()


def _flatten_struct(rows: DataFrame, name: str) -> DataFrame:
    """Replace a struct column with its fields."""
    return rows.withColumns(
        {field: col(name)[field] for field in rows.schema[name].dataType.names}
    ).drop(name)


def with_batch_columns(
    rows: DataFrame,
    batch_fn: BatchFunction,
    ddl: str,
    *extra_columns: Column,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns that ``batch_fn`` computes for each row from ``text`` and any ``extra_columns``.

    No shuffle is needed, and the other columns stay in the JVM.
    """
    _configure_arrow_batch_size(rows)
    output_schema = OutputSchema(ddl)

    def apply_batches(*columns: pa.Array) -> pa.Array:
        results = [
            output_schema.batch(batch_fn(*batch)).to_struct_array()
            for batch in _iter_batches(columns, batch_bytes)
        ]
        return pa.concat_arrays(results)

    # Mark the UDF nondeterministic so Spark does not evaluate it a second time for a filter on its output.
    udf = arrow_udf(apply_batches, output_schema.schema).asNondeterministic()
    struct_name = f"_{generate_unique_token()}"
    return _flatten_struct(
        rows.withColumn(struct_name, udf(text_column(), *extra_columns)), struct_name
    )


def flat_map_batches(
    rows: DataFrame, batch_fn: BatchFunction, ddl: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Apply ``batch_fn`` to each batch, producing any number of rows. The first input column must be the text."""
    _configure_arrow_batch_size(rows)
    output_schema = OutputSchema(ddl)

    def apply_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            for batch in _iter_batches(record_batch.columns, batch_bytes):
                yield output_schema.batch(batch_fn(*batch))

    return rows.mapInArrow(apply_batches, output_schema.schema)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame of at most `BROADCAST_BYTES`; joins shuffle larger ones."""
    row_bytes = lit(16 + 8 * len(df.columns))
    if variable_width_columns := [
        name
        for name, dtype in df.dtypes
        if dtype not in ("bigint", "int", "double", "boolean")
    ]:
        row_bytes += octet_length(to_json(struct(*variable_width_columns)))
    estimated_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return broadcast(df) if estimated_bytes <= BROADCAST_BYTES else df


def left_join_values(
    rows: DataFrame,
    key: Column,
    right_df: DataFrame,
    right_key: Column,
    values: Mapping[str, Column],
) -> DataFrame:
    """Left join ``values`` from ``right_df`` on its unique key, using temporary column names to avoid collisions."""
    join_key = f"_{generate_unique_token()}"
    struct_name = f"_{generate_unique_token()}"
    values_struct = struct(*[value.alias(name) for name, value in values.items()])
    lookup_df = materialize(
        right_df.select(right_key.alias(join_key), values_struct.alias(struct_name))
    )
    return _flatten_struct(
        lookup(
            rows.withColumn(join_key, key), broadcast_if_small(lookup_df), join_key
        ).drop(join_key),
        struct_name,
    )


def sample_training_data(rows: DataFrame, max_rows: int, max_bytes: int) -> pa.Table:
    """Sample distinct rows with non-null ``text`` in hash order, up to ``max_rows`` rows and ``max_bytes`` of text.

    Texts are never truncated. Any text larger than an eighth of ``max_bytes`` is excluded.
    """
    size = octet_length(text_column())
    eligible_df = rows.where(size <= max_bytes // 8).withColumn(
        "lot", xxhash64(*rows.columns)
    )
    candidates = (
        eligible_df.groupBy("lot")
        .agg(F.max(size).alias("size"))
        .orderBy("lot")
        .limit(max_rows)
        .toArrow()
    )
    num_sampled = np.searchsorted(
        np.cumsum(candidates["size"].to_numpy(), dtype=np.int64), max_bytes, "right"
    )
    is_sampled = (
        col("lot") <= candidates["lot"][num_sampled - 1].as_py()
        if num_sampled
        else lit(False)
    )
    return (
        eligible_df.where(is_sampled)
        .distinct()
        .toArrow()
        .sort_by("lot")
        .drop_columns("lot")
        .combine_chunks()
    )
