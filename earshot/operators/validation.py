"""Split rows into valid and invalid using named validation rules."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat_ws, count_if, expr, lit, when

Rules = Mapping[str, str]
"""Maps each violation name to the SQL condition that a valid row must satisfy."""

OnUnknown = Literal["reject", "drop"]


def is_violated(condition: Column) -> Column:
    """Return true where the condition is false or null."""
    return ~coalesce(condition, lit(False))


def passes_all_rules(rules: Rules) -> Column:
    """Return true where every rule is true, false where any is false, and null otherwise."""
    return reduce(operator.and_, map(expr, rules.values()), lit(True))


def filter_valid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that pass every rule."""
    return df.filter(passes_all_rules(rules))


def filter_invalid_rows(
    df: DataFrame, rules: Rules, on_unknown: OnUnknown = "reject"
) -> DataFrame:
    """Return the rows that fail validation.

    A rule can evaluate to null. By default such rows are rejected, so that valid and invalid rows add up to the input.
    With ``on_unknown="drop"``, only rows where a rule is false are returned, as with a plain SQL ``NOT``.
    """
    if on_unknown not in ("reject", "drop"):
        raise ValueError(f"on_unknown must be 'reject' or 'drop', not {on_unknown!r}")
    is_valid = passes_all_rules(rules)
    return df.filter(is_violated(is_valid) if on_unknown == "reject" else ~is_valid)


def violation_counts(rules: Rules) -> list[Column]:
    """Return one aggregate expression per rule, counting the rows that violate it."""
    return [
        count_if(is_violated(expr(condition))).alias(name)
        for name, condition in rules.items()
    ]


def violated_rule_names(rules: Rules) -> Column:
    """Return the comma-separated names of the rules that a row violates, in rule order."""
    return concat_ws(
        ",",
        *[
            when(is_violated(expr(condition)), name)
            for name, condition in rules.items()
        ],
    )
