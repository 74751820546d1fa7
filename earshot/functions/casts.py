"""Conversions between raw strings and typed values.

Spark's casts are lenient, accepting padding, missing fields and time zone suffixes. These parsers validate the
exact format with a regex first and rely on the cast only for range checks. Invalid values become null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    raise_error,
    timestamp_add,
    timestamp_seconds,
    to_json,
    try_to_timestamp,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StructType,
    TimestampType,
)

_DATE_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r"T\d\d:\d\d:\d\d"
_INTEGER_PATTERN = r"\s*[+-]?\d+\s*"


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def _parse(column: str, regex: str, data_type: str, strict: bool = False) -> Column:
    raw_value = col(column)
    parsed_value = when(raw_value.rlike(rf"\A{regex}\z"), raw_value.try_cast(data_type))
    if not strict:
        return parsed_value
    error_message = concat(lit(f"{column} is not a valid {data_type}: "), raw_value)
    return coalesce(
        parsed_value, when(raw_value.isNotNull(), raise_error(error_message))
    )


def parse_int(column: str, strict: bool = False) -> Column:
    """Parse a signed 32-bit integer, ignoring surrounding ASCII whitespace. If ``strict``, raise on invalid input."""
    return _parse(column, _INTEGER_PATTERN, "int", strict)


def parse_date(column: str, strict: bool = False) -> Column:
    """Parse a valid date formatted exactly as ``yyyy-MM-dd``. If ``strict``, raise on invalid input."""
    return _parse(column, _DATE_PATTERN, "date", strict)


def parse_time(column: str, pattern: str | None = None) -> Column:
    """Parse a valid UTC timestamp formatted exactly as ``yyyy-MM-ddTHH:mm:ss``, or a custom zone-less ``pattern``."""
    if pattern is not None:
        return try_to_timestamp(concat(col(column), lit(" Z")), lit(f"{pattern} X"))
    timestamp_ntz = _parse(column, _TIMESTAMP_PATTERN, "timestamp_ntz")
    return timestamp_seconds((timestamp_ntz - _epoch()).cast("bigint"))


def cast_to_string(value: Column, data_type: DataType) -> Column:
    """Serialize a value to a round-trippable string: timestamps in UTC, binary as hex and nested types as JSON."""
    if isinstance(data_type, TimestampType):
        return timestamp_add("MICROSECOND", unix_micros(value), _epoch()).cast("string")
    if isinstance(data_type, BinaryType):
        return F.hex(value)
    if isinstance(data_type, (StructType, ArrayType, MapType)):
        ts_fmt = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
        return to_json(
            value,
            {
                "timeZone": "UTC",
                "timestampFormat": f"{ts_fmt}X",
                "timestampNTZFormat": ts_fmt,
            },
        )
    return value.cast("string")
