"""Tests for PII detection and masking. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import math
import random
import re
import time
from collections import Counter
from itertools import product

import pytest

from earshot.llm import frames, privacy, queries
from earshot.llm.identifiers import find_mentions, build_dictionary_detector
from earshot.llm.privacy import PrivacyPolicy, find_personal_data, sanitise
from tests.llm.corpus import make_documents, read_table_rows, with_conflicting_columns
from tests.support import assert_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, matched_text):
    digits = [int(digit) for digit in re.findall("[0-9]", matched_text)]
    if kind == "ip":
        return max(map(int, matched_text.split("."))) <= 255
    if kind == "card":
        doubled = "".join(str(2 * digit) for digit in digits[-2::-2])
        return (
            12 <= len(digits) <= 19
            and (sum(digits[::-2]) + sum(map(int, doubled))) % 10 == 0
        )
    return kind == "email" or 9 <= len(digits) <= 15


def reference_pii_search(text):
    matches = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return sorted(
        ((*match.span(), kind) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda s: s[0],
    )


def test_linear_time_patterns_match_reference_regexes():
    fragments = [
        *"a@._-+ ()7",
        "b.c",
        "@d.e",
        "1.2",
        ".255",
        ".256",
        ".0007",
        "4111 1111",
        "11111111",
        "+1 555",
        "0",
    ]
    rng, kinds = random.Random(0), set()
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randint(1, 12)))
        assert (mentions := find_mentions(text.encode())) == reference_pii_search(
            text
        ), text
        kinds.update(mention.kind for mention in mentions)
    assert kinds == set(PATTERNS)


@pytest.mark.parametrize("piece", [b"a", b"1", b"1 ", b"+1", b"a@", b"1."])
def test_long_repetitive_input_takes_linear_time(piece):
    start_time = time.process_time()
    find_mentions(piece * 300_000 + b" @")
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize("broadcast_bytes", [frames.BROADCAST_BYTES, 0])
def test_terms_are_generalised_or_removed_by_disclosure_risk(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    # The email occurs in 4 of 400 documents, so it carries 6.64 bits, all of which "Zelda" discloses. The town and
    # the job also occur in a fifth document and disclose 6.32 bits (95%). "Tuesday" occurs in 16 documents and
    # discloses 4.64 bits (70%). "once" is below the minimum document count.
    letter = "Zelda the oboist of Quillby writes on Tuesday from z@example.org"
    texts = (
        [letter] * 3
        + [f"{letter} once{' the' * 60} ZELDA", "An oboist left Quillby"]
        + ["Tuesday"] * 12
    )
    texts += ["the poet of Rome writes on paper from Ulm"] * 383
    policy = PrivacyPolicy(broader_terms={"oboist": "musician"})
    masked = " the musician of [name] writes on Tuesday from [email]"
    expected = [masked] * 3 + [f"{masked} once{' the' * 60} ", *texts[4:]]
    assert_rows(
        sanitise(make_documents(spark, enumerate(texts)), policy).select(
            "doc_id", "text"
        ),
        enumerate(expected),
    )


def test_cooccurrence_ignores_distance_between_term_and_entity(spark):
    # "Zelda" is always far from the email address; "Quillby" is far from it in two of the four documents.
    filler = " the" * 5000
    texts = [
        f"Zelda Quillby{filler} z@example.org",
        f"Zelda{filler} Quillby z@example.org",
    ] * 2 + ["the"] * 396
    expected = [f" {filler} [email]", f"{filler}  [email]"] * 2 + texts[4:]
    assert_rows(
        sanitise(make_documents(spark, enumerate(texts))).select("doc_id", "text"),
        enumerate(expected),
    )


def test_cooccurrence_includes_terms_inside_or_attached_to_a_mention(spark):
    texts = ["Zelda zelda@example.org", "zelda@example.org", "Quillby10.0.0.1"] * 2 + [
        "the"
    ] * 394
    expected = [" [email]", "[email]", "[ip]"] * 2 + texts[6:]
    assert_rows(
        sanitise(make_documents(spark, enumerate(texts))).select("doc_id", "text"),
        enumerate(expected),
    )


@pytest.mark.parametrize(
    "policy",
    [
        PrivacyPolicy(),
        PrivacyPolicy(generalise_at=0.6, remove_at=0.85, min_documents=1),
    ],
)
def test_spans_match_brute_force_cooccurrence_counts(spark, policy):
    rng, texts = random.Random(0), []
    for num_people in [150] * 3 + [0, 1, 2, 3] * 60:
        people = rng.sample(range(200), num_people)
        names = [
            f"name{person}"
            for person in [*people, rng.randrange(200)]
            if rng.random() < 0.9
        ]
        filler = [f"word{int(rng.paretovariate(0.5))}" for _ in range(60)]
        texts.append(
            " ".join(
                [*names, *filler, *(f"p{person}@example.org" for person in people)]
            )
        )
    rows = [*enumerate(texts), *enumerate(texts[:20])]
    doc_freq = Counter(token for _, text in rows for token in set(text.split()))
    emails_by_text = {
        text: {token for token in text.split() if "@" in token} for text in texts
    }
    cooccurrences = Counter(
        pair
        for _, text in rows
        for pair in product(emails_by_text[text], set(text.split()))
    )

    def classify_term(text, term):
        freqs = [
            (cooccurrences[entity, term], doc_freq[entity])
            for entity in emails_by_text[text]
        ]
        supported = [
            (joint_freq, entity_freq)
            for joint_freq, entity_freq in freqs
            if joint_freq >= policy.min_documents
        ]
        max_risk = max(
            (
                1 + math.log(joint_freq / doc_freq[term], len(rows) / entity_freq)
                for joint_freq, entity_freq in supported
            ),
            default=0,
        )
        return (
            "removed"
            if max_risk >= policy.remove_at
            else "generalised" if max_risk >= policy.generalise_at else None
        )

    actual = find_personal_data(make_documents(spark, rows), policy).collect()
    assert len(actual) == len(rows)
    assert {span.kind for row in actual for span in row.spans} == {
        "email",
        "generalised",
        "removed",
    }
    for row in actual:
        tokens = re.finditer(r"\S+", row.text)
        expected = [
            (
                "email" if "@" in token[0] else classify_term(row.text, token[0]),
                *token.span(),
            )
            for token in tokens
        ]
        assert [tuple(span) for span in row.spans] == [
            span for span in expected if span[0]
        ]


def test_duplicated_address_list_is_fully_masked_without_pair_explosion(
    spark, monkeypatch
):
    counts, original_pairs = [], privacy._pairs

    def pairs_spy(*args):
        counts.append((pairs := original_pairs(*args)).count())
        return pairs

    monkeypatch.setattr(privacy, "_pairs", pairs_spy)
    address_list = " ".join(
        [
            *(f"name{n}" for n in range(3000)),
            *(f"p{n}@example.org" for n in range(3000)),
        ]
    )
    masked_df = sanitise(
        make_documents(spark, enumerate([address_list] * 2 + ["the"] * 98))
    )
    assert_rows(
        masked_df.select("text"),
        [(" " * 2999 + " [email]" * 3000,)] * 2 + [("the",)] * 98,
    )
    assert sum(counts) < 5 * 3000


def test_dictionary_detector_matches_whole_words_case_insensitively():
    detectors = [build_dictionary_detector("illness", ["flu", "flu B"])]
    assert find_mentions(b"FLU b, fluent, Flu", detectors) == [
        (0, 5, "illness"),
        (15, 18, "illness"),
    ]


def test_handles_edge_case_rows_overlapping_spans_and_code_point_offsets(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "é😀 a@b.c"),
        (3, "x@10.0.0.1!"),
        (3, "x@10.0.0.1!"),
        (3, "clean"),
    ]
    corpus = with_conflicting_columns(
        make_documents(spark, [*rows, (4, "word " * 100_000 + "+1 555 010 9999")]),
        "spans",
        "terms",
    )
    spans_by_text = {
        row.text: [tuple(span) for span in row.spans]
        for row in find_personal_data(corpus).collect()
    }
    assert spans_by_text[None] == spans_by_text[""] == spans_by_text["clean"] == []
    assert spans_by_text["é😀 a@b.c"] == [("email", 3, 8)] and spans_by_text[
        "x@10.0.0.1!"
    ] == [("email", 0, 10), ("ip", 2, 10)]
    masked_df = sanitise(corpus)
    expected_texts = [
        None,
        "",
        "é😀 [email]",
        "[email]!",
        "[email]!",
        "clean",
        "word " * 100_000 + "[phone]",
    ]
    assert masked_df.columns == corpus.columns
    assert_rows(
        masked_df.select("text", "spans"), [(text, "extra") for text in expected_texts]
    )


def test_entity_in_every_document_is_masked_and_other_terms_are_kept(spark):
    corpus = make_documents(spark, [(n, "mail help@example.org") for n in range(5)])
    assert_rows(sanitise(corpus).select("text"), [("mail [email]",)] * 5)


def test_report_includes_every_reference_match(spark, data):
    report = {
        row.doc_id: row
        for row in queries.personal_data(spark, data / "sf0.01").collect()
    }
    assert any("removed" in row.spans for row in report.values())
    for doc_id, text in read_table_rows(data / "sf0.01", "documents", "doc_id", "text"):
        row, spans = report.pop(doc_id), reference_pii_search(text)
        formatted_spans = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in PATTERNS] == [
            sum(span[2] == kind for span in spans) for kind in PATTERNS
        ]
        assert set(formatted_spans) <= set(row.spans.split(",")) and bool(
            row.spans
        ) == bool(spans)
    assert not report
