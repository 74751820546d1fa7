"""Deterministic deduplication by key, independent of input row order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per key, ordered by the non-key columns from left to right, ascending with nulls last.

    Uses an aggregate, so partial aggregation reduces each key to one row per task before the shuffle.
    """
    value_cols = [column for column in df.columns if column not in keys]
    sort_key = [
        expr
        for column in value_cols
        for expr in (isnull(column).alias(f"_no_{column}"), col(column))
    ]
    first_rows = df.groupBy(*keys).agg(F.min(struct(*sort_key)).alias("_first"))
    return first_rows.withColumns(
        {column: col("_first")[column] for column in value_cols}
    ).select(df.columns)
