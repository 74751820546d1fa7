"""Extract the top-level members of a JSON line while preserving their source text.

``from_json`` validates the line and unescapes keys and strings. It also reserialises everything else, so that
``1.50`` becomes ``1.5`` and nested values lose their whitespace. Those values are sliced from the raw line instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_size,
    btrim,
    concat,
    from_json,
    get,
    length,
    lit,
    map_contains_key,
    map_values,
    regexp_extract_all,
    regexp_replace,
    reverse,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "end of the enclosed line"

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Everything through the next bracket or comma that is not inside a string.
_TOKEN_PATTERN = rf'(?:{_STRING_PATTERN}|[^\[\]{{}},"]++)*+[\[\]{{}},]'
_KEY_PATTERN = rf"\A{_STRING_PATTERN}\s*+:\s*+"
_RESERIALISED_VALUE_PATTERN = r'"\s*+:\s*+(?:[\[{]|-0|-?[0-9]++[.eE])'


def parse_json_object(line: Column) -> Column:
    """Parse a line into a string map, keeping member order and duplicate keys; null unless it is a single object.

    ``from_json`` ignores anything after the first value. Wrapping the line in an array, followed by a sentinel,
    turns trailing content into a parse error.
    """
    wrapped = concat(lit("["), line, lit(f',{{"{_END_SENTINEL}":""}}]'))
    parsed = from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS)

    def unwrap_object(objects: Column) -> Column:
        return when(map_contains_key(get(objects, 1), _END_SENTINEL), get(objects, 0))

    return get(transform(array(parsed), unwrap_object), 0)


def extract_raw_members(line: Column) -> Column:
    """Return the raw ``"key": value`` text of each top-level member of a valid object. Values may nest to any depth."""

    def make_state(depth: Column, position: Column, split_positions: Column) -> Column:
        return struct(
            depth.alias("depth"),
            position.alias("position"),
            split_positions.alias("cuts"),
        )

    def consume_token(state: Column, token: Column) -> Column:
        """Track the nesting depth and record the positions of top-level braces and commas."""
        is_open, is_close = (
            token.endswith(square) | token.endswith(curly)
            for square, curly in ("[{", "]}")
        )
        depth = state["depth"] + is_open.cast("int")
        position = state["position"] + length(token)
        split_positions = when(
            depth == 1, concat(state["cuts"], array(position))
        ).otherwise(state["cuts"])
        return make_state(depth - is_close.cast("int"), position, split_positions)

    def split_members(state: Column) -> Column:
        def slice_member(pos: Column, index: Column) -> Column:
            return btrim(
                substring(line, pos + 1, get(state["cuts"], index + 1) - pos - 1),
                lit(" \t\r\n"),
            )

        return F.filter(transform(state["cuts"], slice_member), lambda text: text != "")

    initial = make_state(lit(0), lit(0), array().cast("array<int>"))
    return aggregate(
        regexp_extract_all(line, lit(rf"\G{_TOKEN_PATTERN}"), 0),
        initial,
        consume_token,
        split_members,
    )


def _extract_raw_values(line: Column) -> Column:
    return transform(
        extract_raw_members(line),
        lambda member: regexp_replace(member, _KEY_PATTERN, ""),
    )


def extract_member_values(line: Column, members: Column) -> Column:
    """Return each member's value: strings unescaped, JSON null as null, and anything else as raw source text."""

    def select_value(parsed: Column, raw: Column) -> Column:
        return when(parsed.isNotNull() & ~raw.startswith('"'), raw).otherwise(parsed)

    values = map_values(members)
    return when(
        line.rlike(_RESERIALISED_VALUE_PATTERN),
        zip_with(values, _extract_raw_values(line), select_value),
    ).otherwise(values)


def infer_member_types(line: Column, members: Column) -> Column:
    """Return each member's JSON type name: "string", "number", "boolean", "object", "array" or "null"."""

    def infer_type(parsed: Column, raw: Column) -> Column:
        first_char = substring(raw, 1, 1)
        return (
            when(parsed.isNull(), "null")
            .when(first_char == '"', "string")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )

    return zip_with(map_values(members), _extract_raw_values(line), infer_type)


def last_index_of(keys: Column, key: Column) -> Column:
    """Return the zero-based index of the last occurrence of ``key``, or the size of ``keys`` if it is absent."""
    return (array_size(keys) - array_position(reverse(keys), key)).cast("int")
