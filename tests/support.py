"""Test helpers for comparing DataFrames with expected rows and building small inputs."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earshot.schemas import BRONZE_EPISODES, BRONZE_EVENTS, BRONZE_USERS
from earshot.transforms.events import clean_events


def connect_duckdb(snapshot_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the snapshot directory."""
    connection = duckdb.connect()
    for path in Path(snapshot_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def _normalize_timestamps(table: pa.Table) -> pa.Table:
    """Cast timestamps to naive UTC so that Spark and DuckDB return equal Python values."""
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type
        for field in table.schema
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        return [repr(value) for value in row if not isinstance(value, float)], repr(row)

    return sorted(map(tuple, rows), key=sort_key)


def collect_rows(df: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order, with timestamps as naive UTC."""
    table = _normalize_timestamps(df if isinstance(df, pa.Table) else df.toArrow())
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match, ignoring row order and floating-point rounding."""
    expected_rows = (
        collect_rows(expected)
        if isinstance(expected, DataFrame)
        else _sort_rows(expected)
    )
    actual_rows = collect_rows(actual)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, snapshot_dir: str | Path) -> None:
    """Assert that the columns, types and rows match the result of running ``sql`` on the snapshot in DuckDB."""
    connection = connect_duckdb(snapshot_dir)
    actual_table = _normalize_timestamps(actual.toArrow())
    expected_table = _normalize_timestamps(pa.table(connection.sql(sql)))
    assert dict(zip(actual_table.column_names, actual_table.schema.types)) == dict(
        zip(expected_table.column_names, expected_table.schema.types)
    )
    assert_rows(
        actual_table, collect_rows(expected_table.select(actual_table.column_names))
    )


def collect_sql_rows(sql: str, snapshot_dir: str | Path) -> list[tuple]:
    return collect_rows(pa.table(connect_duckdb(snapshot_dir).sql(sql)))


def exact_page_rank(weights: Mapping[tuple, int]) -> dict:
    """Compute the exact weighted PageRank of each vertex by solving the linear system."""
    vertices = sorted({vertex for edge in weights for vertex in edge})
    transitions = np.array(
        [[weights.get((a, b), 0) for b in vertices] for a in vertices], dtype=float
    )
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    teleport = np.full(len(vertices), 0.15 / len(vertices))
    return dict(
        zip(
            vertices,
            np.linalg.solve(np.eye(len(vertices)) - 0.85 * transitions.T, teleport),
        )
    )


def utc_datetime(text: str) -> datetime:
    """Parse an ISO timestamp into the naive UTC form that `make_df` accepts and `collect_rows` returns."""
    return datetime.fromisoformat(text)


def make_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


INGEST_TS = utc_datetime("2025-03-10T00:05:00")


def _make_bronze_df(
    spark: SparkSession, ddl: str, num_fields: int, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a bronze DataFrame, using defaults when a row omits both lineage columns or just the ingest timestamp."""
    return make_df(
        spark,
        ddl,
        [(*row, *("file", INGEST_TS)[len(row) - num_fields :]) for row in rows],
    )


def raw_events(spark: SparkSession, *rows: Sequence) -> DataFrame:
    """Build bronze events from (event type, user ID, episode ID, timestamp, duration) rows."""
    return _make_bronze_df(spark, BRONZE_EVENTS.ddl, 5, rows)


def raw_users(spark: SparkSession, *rows: Sequence) -> DataFrame:
    """Build bronze users from (user ID, signup date, country) rows."""
    return _make_bronze_df(spark, BRONZE_USERS.ddl, 3, rows)


def raw_episodes(spark: SparkSession, *rows: Sequence) -> DataFrame:
    """Build bronze episodes from (episode ID, podcast ID, title, release date, duration) rows."""
    return _make_bronze_df(spark, BRONZE_EPISODES.ddl, 5, rows)


def events(spark: SparkSession, *rows: Sequence) -> DataFrame:
    """Build cleaned events from raw rows."""
    return clean_events(raw_events(spark, *rows))


def write_files(directory: Path, files: Mapping[str, str]) -> str:
    for name, text in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode())
    return str(directory)


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configs, restoring the previous values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
