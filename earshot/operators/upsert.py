"""Upsert source rows into a target, tracking the change type of each row.

Keys must be unique and non-null on both sides.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

CHANGE_TYPE = "change_type"
PREVIOUS = "_previous"

Precedence = Callable[[Column, Column], Column]
"""A predicate on the (source, target) value structs that is true when the source should replace the target."""


def is_inserted() -> Column:
    return col(CHANGE_TYPE) == "inserted"


def is_updated() -> Column:
    return col(CHANGE_TYPE) == "updated"


def is_unchanged() -> Column:
    return col(CHANGE_TYPE) == "unchanged"


def _get_value_columns(df: DataFrame, keys: Sequence[str]) -> list[str]:
    return [column for column in df.columns if column not in keys]


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ``source`` into ``target``, returning one row per key. Source rows replace matching target rows.

    ``change_type`` is ``inserted``, ``updated``, ``unchanged``, or ``absent`` for keys found only in the target.
    Target-only columns are passed through and not compared.
    """
    values = struct(*_get_value_columns(source, keys))
    old = col("old")
    new = col("new")
    passthrough_cols = [*keys, *_get_value_columns(target, source.columns)]
    source_values = source.select(*keys, values.alias("new"))
    joined = target.select(*passthrough_cols, values.alias("old")).join(
        source_values, [*keys], "full"
    )
    change_type = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "absent")
        .when(old == new, "unchanged")
    )
    merged = joined.select(
        *passthrough_cols,
        coalesce(new, old).alias("kept"),
        change_type.otherwise("updated").alias(CHANGE_TYPE),
    )
    return merged.select(*passthrough_cols, "kept.*", CHANGE_TYPE).select(
        *target.columns, CHANGE_TYPE
    )


def snapshot_values(target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Copy each row's non-key values into the ``_previous`` struct, so that `with_change_type` can detect changes."""
    return target.withColumn(PREVIOUS, struct(*_get_value_columns(target, keys)))


def select_upserts(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    should_replace: Precedence,
) -> DataFrame:
    """Return the source rows that are new or replace a target row, with the replaced values in ``_previous``.

    Target rows with no matching source key are ignored, so callers can filter them out to avoid shuffling them.
    """
    if not _get_value_columns(target, keys):
        return source.join(target, [*keys], "anti")
    previous = col(PREVIOUS)
    joined = source.join(
        snapshot_values(target, keys).select(*keys, PREVIOUS), [*keys], "left"
    )
    return joined.filter(
        previous.isNull()
        | should_replace(struct(*_get_value_columns(source, keys)), previous)
    )


def with_change_type(df: DataFrame) -> DataFrame:
    """Add ``change_type``: updated or unchanged compared with ``_previous``, or inserted if that is null or missing."""
    if PREVIOUS not in df.columns:
        return df.withColumn(CHANGE_TYPE, lit("inserted"))
    previous = col(PREVIOUS)
    current = struct(*df.schema[PREVIOUS].dataType.fieldNames())
    change_type = when(previous.isNull(), "inserted").when(
        previous == current, "unchanged"
    )
    return df.withColumn(CHANGE_TYPE, change_type.otherwise("updated"))


def mark_inserted(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mark rows that are known to be new as inserted, matching the output of `with_change_type`."""
    null_struct = when(lit(False), struct(*_get_value_columns(df, keys)))
    return df.withColumns({PREVIOUS: null_struct, CHANGE_TYPE: lit("inserted")})
