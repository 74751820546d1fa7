"""Test restating synthetic events with a saturated prefilter that gives false positives for unchanged users."""

from __future__ import annotations

from datetime import date

import pytest

from earshot.operators import sieve
from earshot.operators.upsert import CHANGE_TYPE
from earshot.plans.journal import Journal
from earshot.plans.merge import merge_events, restate_events
from earshot.plans.upkeep import LatestChangeFeed
from earshot.schemas import build_narrow_events_spec
from earshot.transforms.dimensions import Dimensions, conform_users, enrich
from tests.support import assert_rows, events, make_df, raw_users

FIRST, SECOND = date(2025, 3, 1), date(2025, 3, 2)
USERS, MOVED = 200, 30
STORED_USER_DAYS = [(n, FIRST) for n in range(USERS)] + [
    (n, SECOND) for n in range(MOVED, USERS)
]


def make_plays(spark, user_days, duration):
    return events(
        spark,
        *[("play", f"u{n}", "e1", f"{day}T10:00:00", duration) for n, day in user_days],
    )


def make_single_country_dimensions(spark, country):
    return Dimensions(
        conform_users(
            raw_users(spark, *[(f"u{n}", None, country) for n in range(USERS)])
        )
    )


@pytest.fixture
def journal(spark, warehouse, monkeypatch):
    monkeypatch.setattr(sieve, "_WORDS", 1)
    table = warehouse.table(
        build_narrow_events_spec("plays", "Made-up plays", "duration", "country")
    )
    table.replace(
        enrich(
            make_plays(spark, STORED_USER_DAYS, "5"),
            make_single_country_dimensions(spark, "DE"),
        ).select(table.spec.columns)
    )
    return Journal(table, [LatestChangeFeed(warehouse)])


@pytest.fixture
def moved(spark):
    return [make_df(spark, "user_id string", [(f"u{n}",) for n in range(MOVED)])]


def test_interrupted_restatement_recovers_and_updates_only_listed_users(
    spark, warehouse, journal, moved, monkeypatch
):
    def fail_mid_write(*_):
        journal.table.empty_partitions([FIRST])
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(journal.table, "overwrite_partitions", fail_mid_write)
        restate_events(journal, make_single_country_dimensions(spark, "FR"), moved)
    recovered_journal = Journal(journal.table, [LatestChangeFeed(warehouse)])
    expected = [
        (f"u{n}", day, "FR" if n < MOVED else "DE") for n, day in STORED_USER_DAYS
    ]
    assert_rows(
        recovered_journal.read().select("user_id", "event_date", "country"), expected
    )
    assert_rows(warehouse.read(LatestChangeFeed.spec).select("user_id"), moved[0])

    revision = recovered_journal.table.revision()
    restate_events(
        recovered_journal, make_single_country_dimensions(spark, "FR"), moved
    )
    assert recovered_journal.table.revision() == revision


def test_merge_with_restatement_does_not_drop_or_duplicate_rows(
    spark, warehouse, journal, moved
):
    updates = [(n, FIRST) for n in range(0, USERS, 2)]
    inserts = [(0, SECOND)]
    merge_events(
        journal,
        make_plays(spark, updates + inserts, "9"),
        make_single_country_dimensions(spark, "FR"),
        changed_ids=moved,
    )
    expected = {
        (f"u{n}", day): (5, "FR" if n < MOVED else "DE") for n, day in STORED_USER_DAYS
    }
    expected |= {(f"u{n}", day): (9, "FR") for n, day in updates + inserts}
    stored_df = journal.read().select("user_id", "event_date", "duration", "country")
    assert_rows(stored_df, [key + values for key, values in expected.items()])
    change_counts = warehouse.read(LatestChangeFeed.spec).groupBy(CHANGE_TYPE).count()
    assert_rows(change_counts, [("inserted", 1), ("updated", (USERS + MOVED) // 2)])
