"""Test cleanup of materialized intermediate results in shared storage."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from earshot.runtime import intermediate_results, materialize, release_materialized
from tests.support import assert_rows


@pytest.fixture
def shared(tmp_path, monkeypatch):
    folder_ids = iter(range(100))
    monkeypatch.setattr(
        "earshot.runtime.scratch_folder",
        lambda spark, purpose: f"{tmp_path}/{next(folder_ids)}",
    )
    return lambda: sorted(int(folder.name) for folder in tmp_path.iterdir())


def test_scope_cleans_up_only_its_own_results_and_passes_retained_ones_to_parent(
    spark, shared
):
    existing_df = materialize(spark.range(4))
    with intermediate_results() as keep_outer:
        with intermediate_results() as keep_inner:
            odd_df = keep_inner(
                materialize(
                    materialize(existing_df.filter("id > 0")).filter("id % 2 = 1")
                )
            )
            release_materialized(materialize(odd_df))
        assert shared() == [0, 2]
        doubled_df = keep_outer(materialize(odd_df.selectExpr("2 * id AS id")))
    assert shared() == [0, 4]
    assert_rows(doubled_df, [(2,), (6,)])


def test_scope_cleans_up_after_failed_write(spark, shared):
    with pytest.raises(PySparkException), intermediate_results():
        materialize(materialize(spark.range(4)).filter("assert_true(id < 3) IS NULL"))
    assert shared() == []
