"""Incrementally maintained tables of listener behaviour: alerts, sessions and play-to-complete matches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, date_add, explode, lit, when

from earshot.analytics.audience import get_user_active_days
from earshot.analytics.sessions import (
    SESSION_GAP_SECONDS,
    merge_partial_sessions,
    listening_sessions,
    match_completes_to_plays,
    build_partial_sessions,
)
from earshot.functions.times import DAY, is_in_dates, utc_date, expand_dates
from earshot.operators.joins import lookup
from earshot.operators.sieve import prefilter_by_date
from earshot.operators.upsert import is_inserted
from earshot.plans.journal import ChangeSet, DerivedTable, Journal
from earshot.schemas import LISTEN_TYPES, TableSpec
from earshot.transforms.reports import heavy_listening_days


class HeavyListeningAlerts(DerivedTable):
    """Appends one alert when a user reaches three distinct episodes in a day. Alerts are never retracted."""

    spec = TableSpec(
        "gold",
        "gold_heavy_listening_alerts",
        "One alert for each day on which a user listened to three or more episodes",
        {"user_id": "string", "event_date": "date"},
        partition_by="event_date",
    )
    event_types = LISTEN_TYPES

    def rebuild(self, events: DataFrame, revision: str | None) -> None:
        self._raise_missing(events, self.table.read(), revision)

    def update(self, change: ChangeSet) -> None:
        existing_alerts = self.table.read(change.dates)
        user_days = get_user_active_days(change.changed)
        affected_events = lookup(
            change.events_on(change.dates), user_days, *user_days.columns, how="semi"
        )
        self._raise_missing(affected_events, existing_alerts, change.revision)

    def _raise_missing(
        self, events: DataFrame, existing_alerts: DataFrame, revision: str | None
    ) -> None:
        candidate_alerts = heavy_listening_days(events).select(self.spec.columns)
        self.table.append(
            candidate_alerts.join(existing_alerts, self.spec.columns, "anti"), revision
        )


class ListeningSessions(DerivedTable):
    """Sessionizes new events incrementally, starting new sessions or extending and merging existing ones.

    Sessions are partitioned by start date, so an event can only affect its own date's partition and the two
    adjacent ones. This does not hold for the rare sessions that last almost a day or longer, so those are stored
    in a sentinel ``date.max`` partition that every update reads.
    """

    spec = TableSpec(
        "gold",
        "gold_listening_sessions",
        "Each user's events, cut wherever they pause for more than half an hour",
        {
            "user_id": "string",
            "session_start": "timestamp",
            "session_end": "timestamp",
            "length_seconds": "bigint",
            "event_count": "bigint",
            "completions": "bigint",
            "filed_under": "date",
        },
        partition_by="filed_under",
    )

    def rebuild(self, events: DataFrame, revision: str | None) -> None:
        self.table.replace(self._filed(listening_sessions(events)), revision)

    def update(self, change: ChangeSet) -> None:
        affected_dates = expand_dates(change.dates, before=1, after=1) | {date.max}
        new_events = change.changed.filter(is_inserted())
        candidate_dates = array(
            *[date_add("event_date", offset) for offset in (-1, 0, 1)],
            lit(str(date.max)).cast("date"),
        )
        lookup_keys = new_events.select(
            "user_id", explode(candidate_dates).alias("filed_under")
        )
        existing = self.table.read(affected_dates)
        partial_sessions = build_partial_sessions(new_events)
        candidates, unaffected = prefilter_by_date(
            existing,
            lookup_keys.filter(is_in_dates("filed_under", affected_dates)),
            "filed_under",
        )
        merged = self._filed(
            merge_partial_sessions(
                partial_sessions.unionByName(
                    candidates.select(partial_sessions.columns)
                )
            )
        )
        sessions = merged.hint("rebalance", "filed_under").unionByName(
            unaffected.select(merged.columns)
        )
        Journal(self.table).replace_dates(
            sessions, affected_dates, change.revision, gathered=True
        )

    @staticmethod
    def _filed(sessions: DataFrame) -> DataFrame:
        is_short = col("length_seconds") + SESSION_GAP_SECONDS <= DAY
        partition_date = when(is_short, utc_date("session_start")).otherwise(
            lit(str(date.max)).cast("date")
        )
        return sessions.withColumn("filed_under", partition_date)


class PlayCompleteMatches(DerivedTable):
    """Recomputes matches for each changed date and the day after, since a new play can match a next-day completion."""

    spec = TableSpec(
        "gold",
        "gold_play_complete_matches",
        "Each completion with the play that led to it, if there was one in the six hours before",
        {
            "user_id": "string",
            "episode_id": "string",
            "complete_ts": "timestamp",
            "play_ts": "timestamp",
            "elapsed_seconds": "bigint",
            "event_date": "date",
        },
        partition_by="event_date",
    )
    event_types = LISTEN_TYPES

    def rebuild(self, events: DataFrame, revision: str | None) -> None:
        self.table.replace(self._dated_matches(events), revision)

    def update(self, change: ChangeSet) -> None:
        matches = self._dated_matches(
            change.events_on(expand_dates(change.dates, before=1, after=1))
        )
        is_affected = is_in_dates(
            "event_date", expand_dates(change.dates, before=0, after=1)
        )
        self.table.overwrite_partitions(matches.filter(is_affected), change.revision)

    @staticmethod
    def _dated_matches(events: DataFrame) -> DataFrame:
        return match_completes_to_plays(events).withColumn(
            "event_date", utc_date("complete_ts")
        )
