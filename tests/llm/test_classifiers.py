"""Tests for the classifiers: finite-difference gradient checks and accuracy on held-out documents."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from earshot.llm import queries, toxicity
from earshot.llm.convnet import TextCnn, Tokens
from earshot.llm.frames import sample_training_data
from earshot.llm.gru import ByteGru
from earshot.llm.heuristics import ABSTAIN
from earshot.llm.language import (
    identify_languages,
    segment_languages,
    train_language_model,
)
from earshot.llm.quality import (
    LabelModel,
    filter_quality,
    score_quality,
    train_quality_model,
)
from earshot.llm.texts import Texts
from tests.llm.corpus import (
    make_documents,
    generate_prose,
    read_table_rows,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows, make_df

SYLLABLES_BY_LANGUAGE = {
    "open": "ba de ki lo mu".split(),
    "closed": "ab ed ik ol um".split(),
    "greek": "κα λο μη νυ".split(),
}


def generate_language_text(seed, count, language):
    return " ".join(words(seed, count, SYLLABLES_BY_LANGUAGE[language]))


def assert_gradients(weights, gradients, loss_fn):
    rng = np.random.default_rng(0)
    for param, gradient in zip(weights, gradients, strict=True):
        perturbation = 1e-7 * rng.normal(size=param.shape)
        losses = []
        for step in (1, -2, 1):
            param += step * perturbation
            losses.append(loss_fn())
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3, abs=1e-14
        )


def test_gru_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = ByteGru(*(4 * param.astype(float) for param in ByteGru.random(3, 4, rng)))
    symbols = rng.integers(250, 257, (9, 5))
    labels = rng.integers(4, size=(9, 5))
    weights = rng.random((9, 5))

    def compute_loss():
        return -(
            np.log(
                network.probabilities(symbols)[
                    np.arange(9)[:, None], labels, np.arange(5)
                ]
            )
            * weights
        ).sum()

    assert_gradients(network, network.gradients(symbols, labels, weights), compute_loss)


def test_cnn_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    labels = np.array([1, 0, 1, 0])
    tokens = Tokens.of(
        Texts.of(pa.array([generate_prose(0, 30), "", "one", generate_prose(1, 8)]))
    )
    network = TextCnn(
        *(
            rng.normal(0, 0.3, param.shape)
            for param in TextCnn.initial(tokens, labels, rng)
        )
    )
    embedding_indices, gradients = network.gradients(tokens, labels)
    dense_gradient = np.zeros_like(network.embeddings)
    dense_gradient[embedding_indices] = gradients.embeddings

    def compute_loss():
        return np.logaddexp(0, (1 - 2 * labels) * network.logits(tokens)).mean()

    assert_gradients(network, [dense_gradient, *gradients[1:]], compute_loss)


def test_training_sample_is_bounded_distinct_and_independent_of_partitioning(spark):
    texts = (
        [f"{n:0100}" for n in range(500)] + ["c" * 100] * 2000 + [None, "x" * 10_000]
    )
    df = make_documents(spark, enumerate(texts)).select("text")
    assert len(sample_training_data(df, 30, 8000)) == 30
    assert (
        len(sample := sample_training_data(df, 1000, 8000))
        == len(set(sample["text"].to_pylist()))
        == 80
    )
    assert sample_training_data(df.repartition(5), 1000, 8000) == sample


@pytest.fixture(scope="module")
def language_model(spark):
    rows = [
        (0, generate_language_text(n, 30, language), language)
        for n in range(40)
        for language in SYLLABLES_BY_LANGUAGE
    ]
    invalid_rows = [(1, None, "lost"), (2, "", "lost"), (3, "no language", None)]
    return train_language_model(
        with_conflicting_columns(make_documents(spark, rows + invalid_rows)), steps=150
    )


def test_distinguishes_languages_with_same_alphabet_using_full_text(
    spark, language_model
):
    cases = [
        (generate_language_text(f"new{n}", 4, language), language)
        for n in range(10)
        for language in SYLLABLES_BY_LANGUAGE
    ] * 2
    cases += [(None, "und"), ("", "und"), ("12 + 3 €", "und")]
    cases += [
        (
            f"{generate_language_text(1, 10_000, 'open')} {generate_language_text(2, 30_000, 'closed')}",
            "closed",
        )
    ]
    corpus = with_conflicting_columns(
        make_documents(spark, [(None, text, None, None) for text, _ in cases]),
        "score",
        "lang_pred",
    )
    result_df = identify_languages(corpus, language_model)
    assert language_model.languages == ("closed", "greek", "open")
    assert_rows(result_df.select("text", "lang_pred"), cases)
    assert result_df.filter("n_chars > 1000").first().score == pytest.approx(
        0.75, abs=0.03
    )


def test_language_segments_cover_entire_text(spark, language_model):
    first_text = generate_language_text(1, 100, "open")
    second_text = generate_language_text(2, 100, "greek")
    result_df = segment_languages(
        make_documents(spark, [(1, f"{first_text} {second_text}"), (2, None)]),
        language_model,
    )
    (first, second), null_text_segments = (
        row.segments for row in result_df.orderBy("doc_id").collect()
    )
    assert (first.start, first.lang, second.lang, second.end) == (
        0,
        "open",
        "greek",
        len(f"{first_text} {second_text}".encode()),
    )
    assert (
        first.end == second.start == pytest.approx(len(first_text), abs=16)
        and null_text_segments == []
    )


def test_models_trained_on_empty_data_return_defaults(spark):
    empty_df = make_documents(spark, [])
    single_doc_df = make_documents(spark, [(1, "Some text.")])
    lang_model = train_language_model(empty_df)
    quality_model = train_quality_model(empty_df)
    toxicity_model = toxicity.train_toxicity_model(
        empty_df, make_df(spark, "doc_id bigint, toxic int", [])
    )
    assert_rows(
        identify_languages(single_doc_df, lang_model).select("lang_pred", "score"),
        [("und", 0.0)],
    )
    assert_rows(
        score_quality(single_doc_df, quality_model).select("score", "kept"),
        [(0.5, True)],
    )
    assert toxicity.score_toxicity(single_doc_df, toxicity_model).first().score < 0.1
    assert (
        identify_languages(empty_df, lang_model).collect()
        == toxicity.score_toxicity(empty_df, toxicity_model).collect()
        == []
    )


def test_detects_toxicity_anywhere_in_text(spark):
    # "Grobnik" is a placeholder for a toxic word.
    rows = [
        (
            n,
            generate_prose(n, 40)
            + " grobnik " * (n % 5 == 0) * 2
            + generate_prose(-n, 9),
        )
        for n in range(300)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(301)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    corpus = with_conflicting_columns(
        make_documents(spark, [*rows, rows[0], (300, None)]), "toxic"
    )
    model = toxicity.train_toxicity_model(
        corpus, make_df(spark, "doc_id bigint, toxic int", labels)
    )
    long_text = generate_prose("long", 100_000)
    cases = [
        (long_text, False),
        (f"{long_text} Grobnik, GROBNIKS!", True),
        (None, False),
        ("", False),
        ("", False),
    ]
    scored_df = toxicity.score_toxicity(
        with_conflicting_columns(
            make_documents(spark, [(None, t) for t, _ in cases]), "score"
        ),
        model,
    )
    assert_rows(scored_df.select("text", col("score") >= 0.3), cases)


def test_calibration_picks_lowest_cost_threshold_nearest_default_per_language(spark):
    cases = [
        ("shy", 0.05, 0),
        ("shy", 0.125, 1),
        ("loud", 0.605, 0),
        ("loud", 1.0, 1),
        ("fair", 0.1, 0),
    ]
    cases += [("fair", 0.9, 1), (None, 0.2, 1), ("new", 0.4, None)]
    scored_df = make_df(
        spark,
        "doc_id bigint, lang string, score double",
        [(n, *row[:2]) for n, row in enumerate(cases)],
    )
    labels = make_df(
        spark, "doc_id bigint, toxic int", [(n, row[2]) for n, row in enumerate(cases)]
    )
    thresholds = toxicity.calibrate_thresholds(scored_df, labels)
    assert_rows(thresholds, [("shy", 0.12), ("loud", 0.61), ("fair", 0.3)])
    flagged_df = toxicity.flag_toxic(
        with_conflicting_columns(scored_df, "threshold"), thresholds
    ).filter("flagged")
    assert_rows(flagged_df.select("doc_id"), [(1,), (3,), (5,), (7,)])


def test_expectation_maximisation_recovers_labelling_function_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([[0.9, 0.7, 0.55, 0.8, 0.95], [0.95, 0.85, 0.9, 0.6, 0.75]])
    true_labels = (rng.random((100_000, 1)) < 0.7).astype(int)
    votes = np.where(
        rng.random((100_000, 5)) < accuracies[true_labels[:, 0]],
        true_labels,
        1 - true_labels,
    )
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.015)
    assert model.good_share == pytest.approx(0.7, abs=0.01)


def test_quality_filter_drops_corrupted_and_keeps_clean_documents(spark):
    clean_rows = [(n, generate_prose(n, 5 + 3 * n)) for n in range(150)] + [
        (None, generate_prose("long", 100_000)),
        (7, generate_prose(7, 26)),
    ]
    # Generate deliberately corrupted synthetic texts.
    corruption_fns = [
        " | ".join,
        "### ".join,
        lambda tokens: "!! ".join(tokens).upper(),
        lambda tokens: f"{tokens[0]} " * 80,
    ]
    corrupted_rows = [
        (1000 + n, corruption_fns[n % 4](words(n, 60))) for n in range(32)
    ] + [(2000, None, None, None), (2001, " \n")]
    expected_df = with_conflicting_columns(
        make_documents(spark, clean_rows), "score", "kept"
    )
    for corpus in (
        with_conflicting_columns(
            make_documents(spark, clean_rows + corrupted_rows), "score", "kept"
        ),
        expected_df,
    ):
        assert_rows(filter_quality(corpus, train_quality_model(corpus)), expected_df)


def test_language_accuracy_on_held_out_documents(spark, data):
    true_labels = dict(read_table_rows(data / "sf0.01", "documents", "doc_id", "lang"))
    report = queries.document_languages(spark, data / "sf0.01").collect()
    assert {row.doc_id: row.held_out for row in report} == {
        n: zlib.crc32(b"%d" % n) % 4 == 2 for n in true_labels
    }
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in report if row.held_out]
        )
        >= 0.98
    )


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(spark, data):
    true_labels = dict(read_table_rows(data / "sf0.1", "labels", "doc_id", "toxic"))
    report = (
        queries.document_toxicity(spark, data / "sf0.1").filter("held_out").collect()
    )
    for prediction_column in ("predicted", "flagged"):
        assert (
            np.mean(
                [
                    row[prediction_column]
                    for row in report
                    if true_labels.get(row.doc_id) == 1
                ]
            )
            >= 0.9
        )
        assert (
            np.mean(
                [
                    row[prediction_column]
                    for row in report
                    if true_labels.get(row.doc_id) == 0
                ]
            )
            <= 0.01
        )


def test_weak_labels_agree_with_manual_labels(spark, data):
    true_labels = dict(read_table_rows(data / "sf0.01", "labels", "doc_id", "quality"))
    report = queries.document_quality(spark, data / "sf0.01").collect()
    assert (
        np.mean([row.kept for row in report if true_labels.get(row.doc_id) == 1])
        >= 0.99
    )
    assert (
        np.mean([row.kept for row in report if true_labels.get(row.doc_id) == 0]) <= 0.1
    )
