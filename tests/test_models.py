"""Evaluate the models on holdout data against naive baselines computed in the tests."""

from __future__ import annotations

import sys
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from earshot.models import churn, completion, forecast, recommender
from earshot.models.evaluation import get_training_cutoff, compute_roc_auc
from earshot.plans.analyses import model_metrics_table
from earshot.queries import content, predictions
from earshot.queries.inputs import load_dimensions, load_events
from earshot.runtime import materialize
from tests.support import assert_rows, make_df, collect_rows, collect_sql_rows


@pytest.fixture(scope="module")
def folder(data):
    return str(data / "sf0.1")


def roc_auc(labels, scores):
    labels = np.array(labels)
    ranks = pd.Series(scores).rank().to_numpy()
    positives = labels.sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def assert_metric_reported(warehouse, model_name, metric, model_score, baseline_score):
    assert_rows(
        warehouse.read(model_metrics_table(model_name)),
        [(metric, float(model_score), float(baseline_score))],
    )


def test_roc_auc_gives_ties_half_credit(spark):
    df = make_df(
        spark,
        "hit boolean, score double",
        [(True, 0.9), (True, 0.5), (False, 0.5), (False, 0.1)],
    )
    assert compute_roc_auc(df, "hit", col("score"), 1 - col("score")) == [0.875, 0.125]
    assert compute_roc_auc(df, "hit", col("score") / 1e9) == [0.875]
    assert compute_roc_auc(df.where("hit"), "hit", col("score")) == [None]


def test_completion_model_beats_user_completion_rate_baseline(spark, folder, warehouse):
    starts = collect_sql_rows(predictions.START_OUTCOMES_SQL, folder)
    train_pdf = pd.DataFrame(
        [(start[0], start[3]) for start in starts if not start[4]],
        columns=["user", "completed"],
    )
    user_rates = defaultdict(
        train_pdf.completed.mean, train_pdf.groupby("user").completed.mean().to_dict()
    )
    result_rows = collect_rows(predictions.completion_model(spark, folder, warehouse))
    assert sorted(row[:4] for row in result_rows) == sorted(
        start[:4] for start in starts if start[4]
    )
    users, _, _, labels, probabilities = zip(*result_rows)
    assert 0 <= min(probabilities) and max(probabilities) <= 1
    model_auc = roc_auc(labels, probabilities)
    baseline_auc = roc_auc(labels, [user_rates[user] for user in users])
    assert model_auc > baseline_auc
    assert_metric_reported(
        warehouse, "completion_model", "ROC area", model_auc, baseline_auc
    )


def test_churn_model_beats_idle_days_baseline(spark, folder, warehouse):
    result_df = predictions.listener_churn_model(spark, folder, warehouse)
    assert_rows(
        result_df.drop("probability"),
        collect_sql_rows(predictions.CHURN_OUTCOMES_SQL, folder),
    )
    _, idle_days, labels, probabilities = zip(*collect_rows(result_df))
    model_auc = roc_auc(labels, probabilities)
    baseline_auc = roc_auc(labels, idle_days)
    assert model_auc > baseline_auc
    assert_metric_reported(
        warehouse, "listener_churn_model", "ROC area", model_auc, baseline_auc
    )


def test_forecast_beats_previous_week_baseline(spark, folder, warehouse):
    result_df = predictions.podcast_plays_forecast(spark, folder, warehouse)
    assert_rows(
        result_df.drop("forecast_plays"),
        collect_sql_rows(predictions.WEEKLY_PLAYS_SQL, folder),
    )
    previous, actual, forecasts = np.array(
        [row[1:] for row in collect_rows(result_df)]
    ).T
    model_mae = np.abs(forecasts - actual).mean()
    baseline_mae = np.abs(previous - actual).mean()
    assert forecasts.min() >= 0 and model_mae < baseline_mae
    assert_metric_reported(
        warehouse,
        "podcast_plays_forecast",
        "mean absolute error",
        model_mae,
        baseline_mae,
    )


def check_and_score_recommendations(spark, folder, warehouse):
    """Check that each user gets up to five ranked, unheard podcasts; return model and popularity baseline hits."""
    train_items = defaultdict(set)
    holdout_items = defaultdict(set)
    recommended = defaultdict(list)
    for user, podcast, in_training in collect_sql_rows(
        predictions.LISTENED_PODCASTS_SQL, folder
    ):
        (train_items if in_training else holdout_items)[user].add(podcast)
    listener_counts = Counter(
        podcast for podcasts in train_items.values() for podcast in podcasts
    )
    popular = sorted(
        listener_counts, key=lambda podcast: (-listener_counts[podcast], podcast)
    )
    result_df = predictions.podcast_recommendations(spark, folder, warehouse)
    for user, rank_no, podcast, score in sorted(collect_rows(result_df)):
        assert (
            rank_no == len(recommended[user]) + 1
            and podcast in listener_counts
            and podcast not in train_items[user]
        )
        recommended[user].append((-score, podcast))

    baseline = {
        user: [podcast for podcast in popular if podcast not in seen][:5]
        for user, seen in train_items.items()
    }
    for user in train_items:
        assert len(recommended[user]) == len(baseline[user]) and recommended[
            user
        ] == sorted(recommended[user])
    hits = sum(
        any(podcast in holdout_items[user] for _, podcast in recommended[user])
        for user in train_items
    )
    baseline_hits = sum(
        not holdout_items[user].isdisjoint(baseline[user]) for user in train_items
    )
    num_evaluated = sum(
        not holdout_items[user].isdisjoint(listener_counts) for user in train_items
    )
    assert_metric_reported(
        warehouse,
        "podcast_recommendations",
        "hit rate",
        hits / num_evaluated,
        baseline_hits / num_evaluated,
    )
    return hits, baseline_hits


def test_recommendations_are_unheard_and_beat_popularity_baseline(
    spark, folder, warehouse
):
    hits, baseline_hits = check_and_score_recommendations(spark, folder, warehouse)
    assert hits > baseline_hits


def test_recommendations_handle_unusual_ids_and_user_with_no_candidates(
    spark, sample, warehouse
):
    check_and_score_recommendations(spark, sample, warehouse)


def test_edge_case_rows_get_correct_labels_and_in_range_predictions(spark, sample):
    starts = [
        start[:4]
        for start in collect_sql_rows(predictions.START_OUTCOMES_SQL, sample)
        if start[4]
    ]
    cases = [
        (predictions.completion_model, starts, 1),
        (
            predictions.listener_churn_model,
            collect_sql_rows(predictions.CHURN_OUTCOMES_SQL, sample),
            1,
        ),
        (
            predictions.podcast_plays_forecast,
            collect_sql_rows(predictions.WEEKLY_PLAYS_SQL, sample),
            sys.float_info.max,
        ),
    ]
    for query, expected, upper_bound in cases:
        result_df = query(spark, sample)
        assert_rows(result_df.drop(result_df.columns[-1]), expected)
        assert expected and all(
            0 <= row[-1] <= upper_bound for row in collect_rows(result_df)
        )


def reference_kmeans_cost(points, centroids):
    for _ in range(100):
        assignments = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array(
            [
                points[assignments == label].mean(axis=0)
                for label in np.unique(assignments)
            ]
        )
    return ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1).sum()


@pytest.mark.parametrize("snapshot", ["odd", "generated"])
def test_segmentation_cost_is_close_to_best_of_ten_kmeans_runs(
    spark, data, sample, snapshot
):
    folder = sample if snapshot == "odd" else str(data / "sf0.01")
    result_df = predictions.listener_segments(spark, folder)
    assert_rows(
        result_df.drop("segment"),
        collect_sql_rows(predictions.LISTENER_HABITS_SQL, folder),
    )
    listens, episodes, shares, segments = np.array(
        [row[1:] for row in collect_rows(result_df)]
    ).T
    points = np.column_stack([np.log1p(listens), np.log1p(episodes), shares])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(segments) == {0, 1, 2, 3, 4}
    distances = (
        (
            points[:, None]
            - [points[segments == label].mean(axis=0) for label in range(5)]
        )
        ** 2
    ).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.98
    best_cost = min(
        reference_kmeans_cost(
            points, np.random.default_rng(seed).choice(points, 5, replace=False)
        )
        for seed in range(10)
    )
    assert (
        distances[np.arange(len(points)), segments.astype(int)].sum()
        <= 1.25 * best_cost
    )


@pytest.mark.parametrize(
    "predict, holdout_days, answers",
    [
        (
            lambda df, dimensions: completion.predict_completions(
                df, dimensions.episodes
            ),
            14,
            ["completed"],
        ),
        (
            lambda df, dimensions: churn.predict_churn(df, dimensions.users),
            14,
            ["churned"],
        ),
        (
            lambda df, dimensions: forecast.forecast_podcast_plays(df),
            7,
            ["actual_plays"],
        ),
        (lambda df, dimensions: recommender.recommend_podcasts(df), 14, []),
    ],
    ids=["completion", "churn", "forecast", "recommendations"],
)
def test_holdout_data_does_not_leak_into_predictions(
    spark, data, predict, holdout_days, answers
):
    folder = str(data / "sf0.001")
    df = materialize(load_events(spark, folder, episodes=True))
    dimensions = load_dimensions(spark, folder, True, True)
    is_train_or_play = (col("event_date") <= get_training_cutoff(df, holdout_days)) | (
        col("event_type") == "play"
    )
    # After the training cutoff, keep only play events and duplicate each one.
    perturbed_df = df.where(is_train_or_play).union(
        df.where(
            is_train_or_play
            & (col("event_date") > get_training_cutoff(df, holdout_days))
        )
    )
    assert_rows(
        *(
            predict(input_df, dimensions).predictions.drop(*answers)
            for input_df in (perturbed_df, df)
        )
    )


@pytest.mark.parametrize(
    "query",
    [
        predictions.completion_model,
        predictions.listener_churn_model,
        predictions.podcast_plays_forecast,
        predictions.podcast_recommendations,
        predictions.listener_segments,
        content.episode_flow_rank,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, query):
    assert query(spark, empty).isEmpty()
