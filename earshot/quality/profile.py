"""Raw data profiling: column statistics, cast failures, conflicting records and JSON log fields."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    length,
    lit,
    map_keys,
    posexplode,
    when,
)

from earshot.functions.casts import parse_date, parse_int
from earshot.functions.json_text import (
    last_index_of,
    infer_member_types,
    parse_json_object,
)
from earshot.operators.reshape import union_by_name, with_column_no_pushdown
from earshot.schemas import LINEAGE_COLUMNS
from earshot.sources.tables import quote_name

# Raw columns that are cast in the silver layer without being validated.
COLUMN_PARSERS: Mapping[str, Callable[[str], Column]] = {
    "duration": parse_int,
    "duration_seconds": parse_int,
    "signup_date": parse_date,
    "release_date": parse_date,
}


def _get_data_columns(df: DataFrame, *excluded_columns: str) -> list[str]:
    return [
        column
        for column in df.columns
        if column not in (*LINEAGE_COLUMNS, *excluded_columns)
    ]


def _unpivot_columns(table_name: str, df: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot the data columns to long format: ``table_name``, the ``id_columns``, ``column_name`` and ``value``."""
    unpivoted_df = df.unpivot(
        list(id_columns),
        list(map(quote_name, _get_data_columns(df, *id_columns))),
        "column_name",
        "value",
    )
    return unpivoted_df.select(lit(table_name).alias("table_name"), "*")


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each table's raw columns: null, empty and exact distinct counts, string min/max, and max length."""

    def unpivot_with_weights(name: str, df: DataFrame) -> DataFrame:
        # Add a zero-weight row so that the columns of an empty table still appear in the profile.
        placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
            lit(0).alias("_weight")
        )
        return _unpivot_columns(
            name,
            union_by_name([df.withColumn("_weight", lit(1)), placeholder_df]),
            "_weight",
        )

    value, row_count = col("value"), col("rows")
    value_counts_df = (
        union_by_name(unpivot_with_weights(name, df) for name, df in tables.items())
        .groupBy("table_name", "column_name", value)
        .agg(F.sum("_weight").alias("rows"))
    )
    return value_counts_df.groupBy("table_name", "column_name").agg(
        F.sum(row_count).alias("row_count"),
        F.sum(when(value.isNull(), row_count).otherwise(0)).alias("null_count"),
        F.sum(when(value == "", row_count).otherwise(0)).alias("empty_count"),
        count(value).alias("distinct_count"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.max(length(value)).alias("max_length"),
    )


def untypable_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each raw duration or date value that fails to cast (an error in strict mode, null otherwise)."""
    failures_df = union_by_name(
        df.filter(col(column).isNotNull() & parse(column).isNull()).select(
            lit(name).alias("table_name"),
            lit(column).alias("column_name"),
            col(column).alias("raw_value"),
        )
        for name, df in tables.items()
        for column, parse in COLUMN_PARSERS.items()
        if column in df.columns
    )
    return failures_df.groupBy(failures_df.columns).agg(count("*").alias("row_count"))


def find_record_conflicts(
    table_name: str, raw_df: DataFrame, id_column: str
) -> DataFrame:
    """Return each id and column with conflicting values across the id's raw rows. Null counts as a distinct value."""
    unpivoted_df = _unpivot_columns(
        table_name, raw_df.filter(col(id_column).isNotNull()), id_column
    )
    group_columns = ["table_name", "record_id", "column_name"]
    return (
        unpivoted_df.withColumnRenamed(id_column, "record_id")
        .groupBy(*group_columns, "value")
        .count()
        .groupBy(group_columns)
        .agg(count("*").alias("distinct_values"), F.sum("count").alias("row_count"))
        .filter(col("distinct_values") > 1)
    )


def profile_json_fields(
    lines_df: DataFrame, declared_fields: Collection[str]
) -> DataFrame:
    """Count lines and files per top-level key and JSON type to detect schema drift.

    ``lines_df`` must have ``file_name`` and ``line_text`` columns. Lines that are not JSON objects are ignored.
    If an object has duplicate keys, the last value is used.
    """
    line = col("line_text")
    members = col("members")
    objects_df = with_column_no_pushdown(
        lines_df, "members", parse_json_object(line)
    ).filter(members.isNotNull())
    fields_df = (
        objects_df.withColumn("keys", map_keys(members))
        .select(
            "file_name",
            "keys",
            posexplode(infer_member_types(line, members)).alias("index", "json_type"),
        )
        .withColumn("field_name", get("keys", "index"))
        .filter(col("index") == last_index_of(col("keys"), col("field_name")))
    )
    return (
        fields_df.groupBy("field_name", "json_type", "file_name")
        .count()
        .groupBy("field_name", "json_type")
        .agg(
            F.sum("count").alias("line_count"),
            count("*").alias("file_count"),
            F.min("file_name").alias("first_file"),
        )
        .withColumn("is_declared", col("field_name").isin(*declared_fields))
    )
