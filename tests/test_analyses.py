"""Tests that analyses on stored warehouse tables match their reference SQL on the raw data."""

from __future__ import annotations

import pytest

from earshot import Snapshot
from earshot.plans.analyses import ANALYSES, store_analysis
from earshot.plans.refresh import build_silver
from earshot.queries import predictions
from tests.support import assert_matches_sql, assert_rows, collect_sql_rows
from tests.test_queries import SQL_BY_QUERY

SQL_BY_NAME = {
    query.__name__: sql
    for query, sql in SQL_BY_QUERY.items()
    if query.__name__ in ANALYSES
}


@pytest.fixture(scope="module")
def built(spark, sample):
    warehouse = Snapshot(spark, sample).warehouse()
    build_silver(warehouse)
    return warehouse


@pytest.mark.parametrize("name", SQL_BY_NAME)
def test_analysis_on_stored_tables_matches_sql(built, sample, name):
    # Profile output includes the table name, which has a bronze_ prefix in the warehouse instead of raw_.
    sql = SQL_BY_NAME[name].replace("'raw_", "'bronze_")
    assert_matches_sql(ANALYSES[name].run(built), sql, sample)


def test_model_predictions_are_stored(built, sample):
    stored_df = store_analysis(built, "podcast_plays_forecast").read()
    assert_rows(
        stored_df.drop("forecast_plays"),
        collect_sql_rows(predictions.WEEKLY_PLAYS_SQL, sample),
    )
