"""Cast and deduplicate the user and episode dimensions, and join them to events."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from earshot.functions.casts import parse_date, parse_int
from earshot.operators.dedup import deduplicate_by_key
from earshot.operators.joins import lookup
from earshot.schemas import SILVER_EPISODES, SILVER_USERS

USER_ATTRIBUTES = tuple(SILVER_USERS.columns[1:])
EPISODE_ATTRIBUTES = tuple(SILVER_EPISODES.columns[1:])


class Dimensions(NamedTuple):
    """Conformed dimensions used to enrich events. Omit any that a job does not need."""

    users: DataFrame | None = None
    episodes: DataFrame | None = None


def conform_users(raw_df: DataFrame, strict: bool = False) -> DataFrame:
    """Cast and deduplicate users by ID, keeping the first row ordered by signup date, then country."""
    typed_df = raw_df.select(
        "user_id", parse_date("signup_date", strict).alias("signup_date"), "country"
    )
    return deduplicate_by_key(typed_df, ["user_id"])


def conform_episodes(raw_df: DataFrame, strict: bool = False) -> DataFrame:
    """Cast and deduplicate episodes by ID, keeping the first row by podcast, title, release date and duration."""
    typed_df = raw_df.select(
        "episode_id",
        "podcast_id",
        col("title").alias("episode_title"),
        parse_date("release_date", strict).alias("release_date"),
        parse_int("duration_seconds", strict).alias("episode_duration_seconds"),
    )
    return deduplicate_by_key(typed_df, ["episode_id"])


def conform(
    raw_users: DataFrame, raw_episodes: DataFrame, strict: bool = False
) -> Dimensions:
    return Dimensions(
        conform_users(raw_users, strict), conform_episodes(raw_episodes, strict)
    )


def enrich(
    events: DataFrame,
    dimensions: Dimensions,
    join_fn: Callable[[DataFrame, DataFrame, str], DataFrame] = lookup,
) -> DataFrame:
    """Add or replace user and episode attributes. Unmatched events are kept with null attributes."""
    if dimensions.users is not None:
        events = join_fn(events.drop(*USER_ATTRIBUTES), dimensions.users, "user_id")
    if dimensions.episodes is not None:
        events = join_fn(
            events.drop(*EPISODE_ATTRIBUTES), dimensions.episodes, "episode_id"
        )
    return events
