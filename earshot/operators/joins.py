"""Joins that handle skewed keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def lookup(
    facts: DataFrame, dimension: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join a large fact table to a dimension that has few rows per key.

    No join hint is used: Spark broadcasts the dimension if it is small enough, and otherwise adaptive query
    execution (AQE) splits skewed partitions. AQE only does so when the join reads directly from two shuffles and no
    downstream operator relies on its partitioning, which rules out a dimension that was just grouped by the key, or
    facts that are about to be. Adding the key's hash as an extra join key gives the join its own partitioning.
    """
    # Equal values of different types hash differently, so cast both sides to a common type before hashing.
    common_schema = facts.select(*keys).union(dimension.select(*keys)).schema
    key_hash = F.hash(
        *[col(key).cast(field.dataType) for key, field in zip(keys, common_schema)]
    )
    hash_col = "_key_hash"
    existing_cols = {column.lower() for column in (*facts.columns, *dimension.columns)}
    while hash_col in existing_cols:
        hash_col += "_"
    return (
        facts.withColumn(hash_col, key_hash)
        .join(dimension.withColumn(hash_col, key_hash), [*keys, hash_col], how)
        .drop(hash_col)
    )
