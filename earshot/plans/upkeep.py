"""Keeping the gold marts in step with the silver events, at a cost that follows the change and not the history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    try_divide,
    xxhash64,
    zeroifnull,
)

from earshot.operators.reshape import union_by_name
from earshot.operators.upsert import (
    CHANGE_TYPE,
    PREVIOUS,
    mark_inserted,
    is_inserted,
    is_updated,
)
from earshot.plans.journal import ChangeSet, DerivedTable
from earshot.runtime import materialize
from earshot.schemas import (
    DATED_EVENT_KEY,
    GOLD_COUNTRY_LTR,
    GOLD_EPISODE_DAILY,
    GOLD_USER_ENGAGEMENT,
    SILVER_EVENTS,
    TableSpec,
)
from earshot.sources.warehouse import Warehouse
from earshot.transforms.events import is_listen
from earshot.transforms.marts import (
    country_listen_through,
    episode_daily,
    compute_listen_through_rates,
)


class EpisodeDailyMart(DerivedTable):
    """Recomputes the dates that changed and leaves the other partitions untouched."""

    spec = GOLD_EPISODE_DAILY
    reads = ("duration", "episode_title")

    def rebuild(self, events: DataFrame, revision: str | None) -> None:
        self.table.replace(episode_daily(events), revision)

    def update(self, change: ChangeSet) -> None:
        self.table.overwrite_partitions(
            episode_daily(change.events_on(change.dates)), change.revision
        )


class CountryListenThroughMart(DerivedTable):
    """Adds the rates of new and corrected completions to the stored means, and takes the superseded rates out."""

    spec = GOLD_COUNTRY_LTR
    event_types = ("complete",)
    reads = ("duration", "country", "episode_duration_seconds")

    def rebuild(self, events: DataFrame, revision: str | None) -> None:
        self.table.replace(country_listen_through(events), revision)

    def update(self, change: ChangeSet) -> None:
        superseded = change.changed.filter(is_updated()).select(
            "event_type", f"{PREVIOUS}.*"
        )
        weighted = [
            self.table.read().selectExpr(
                "country", "avg_listen_through_rate AS rate", "completions AS weight"
            ),
            compute_listen_through_rates(change.changed).selectExpr(
                "country", "listen_through_rate AS rate", "1 AS weight"
            ),
            compute_listen_through_rates(superseded).selectExpr(
                "country", "listen_through_rate AS rate", "-1 AS weight"
            ),
        ]
        mean = try_divide(F.sum(col("rate") * col("weight")), F.sum("weight"))
        mart = (
            union_by_name(weighted)
            .groupBy("country")
            .agg(mean, F.sum("weight"))
            .toDF(*self.spec.columns)
        )
        self.table.replace(mart.filter(col("completions") > 0), change.revision)


class UserEngagementMart(DerivedTable):
    """Folds changes into each touched user's row and keeps the other rows.

    To make that possible the stored mart gains three columns: the sum and the number of the user's durations,
    and a HyperLogLog sketch of their episodes, at most 1 KB with a standard error below 3%.
    """

    spec = GOLD_USER_ENGAGEMENT
    reads = ("duration", "country")
    _SUMS = ("listen_events", "_duration_sum", "_duration_count")

    def rebuild(self, events: DataFrame, revision: str | None) -> None:
        self._store(self._increments(mark_inserted(events, DATED_EVENT_KEY)), revision)

    def update(self, change: ChangeSet) -> None:
        # Stored, their size is known: if it allows a broadcast, the other users' rows are copied without a shuffle.
        increments = materialize(self._increments(change.changed))
        # A mart that is merely declared lacks the three columns.
        stored = union_by_name([increments.limit(0), self.table.read()]).select(
            increments.columns
        )
        touched, others = (
            stored.join(increments.select("user_id"), "user_id", how)
            for how in ("semi", "anti")
        )

        def summed(column: str) -> Column:
            return (zeroifnull(f"old.{column}") + col(f"new.{column}")).alias(column)

        episodes = coalesce(
            hll_union("old._episodes", "new._episodes"), "new._episodes"
        ).alias("_episodes")
        both = increments.alias("new").join(touched.alias("old"), "user_id", "left")
        totals = both.select(
            "user_id", "new.country", *map(summed, self._SUMS), episodes
        )
        self._store(others.unionByName(totals), change.revision)

    @staticmethod
    def _increments(changed: DataFrame) -> DataFrame:
        former = col(PREVIOUS)["duration"]
        return changed.groupBy("user_id", "country").agg(
            count_if(is_listen() & is_inserted()).alias("listen_events"),
            (zeroifnull(F.sum("duration")) - zeroifnull(F.sum(former))).alias(
                "_duration_sum"
            ),
            (count("duration") - count(former)).alias("_duration_count"),
            # The sketch would skip an empty id, which is an episode like any other; its hash is counted instead.
            hll_sketch_agg(xxhash64("episode_id"), 11).alias("_episodes"),
        )

    def _store(self, totals: DataFrame, revision: str | None) -> None:
        figures = {
            "avg_session_duration_seconds": try_divide(
                "_duration_sum", "_duration_count"
            ),
            "distinct_episodes": hll_sketch_estimate("_episodes"),
        }
        mart = totals.withColumns(figures).select(
            *self.spec.columns, "_duration_sum", "_duration_count", "_episodes"
        )
        self.table.replace(mart, revision)


class LatestChangeFeed(DerivedTable):
    """Shows what the latest merge or restatement did, for audits and for consumers that copy only changes."""

    spec = TableSpec(
        "silver",
        "silver_events_last_change",
        "The silver events that the latest change inserted or updated, with their former values",
        {**SILVER_EVENTS.types, CHANGE_TYPE: "string"},
    )
    reads = tuple(SILVER_EVENTS.columns)

    def rebuild(self, events: DataFrame, revision: str | None) -> None:
        self.table.replace(mark_inserted(events.limit(0), DATED_EVENT_KEY), revision)

    def update(self, change: ChangeSet) -> None:
        self.table.replace(change.changed, change.revision)


def create_gold_marts(warehouse: Warehouse) -> list[DerivedTable]:
    return [
        EpisodeDailyMart(warehouse),
        UserEngagementMart(warehouse),
        CountryListenThroughMart(warehouse),
    ]
