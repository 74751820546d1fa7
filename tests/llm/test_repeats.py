"""Tests for substring deduplication, checked against a brute-force substring index and a naive suffix sort."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from earshot.llm import queries
from earshot.llm.arrays import concat_ranges
from earshot.llm.prefix_free import PrefixFreeParser
from earshot.llm.repeats import remove_duplicate_substrings
from earshot.llm.texts import Texts
from tests.llm.corpus import (
    make_documents,
    generate_prose,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, settings


def brute_force_remove_repeats(rows, length=50):
    encoded = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_rank = {}
    for _, rank, data in sorted(encoded, key=lambda row: row[1]):
        for offset in range(len(data) - length + 1):
            first_rank.setdefault(data[offset : offset + length], rank)
    for doc_id, rank, data in encoded:
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - length + 1):
            if first_rank[data[offset : offset + length]] < rank:
                removal_mask[offset : offset + length] = b"\1" * length
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        yield doc_id, len(data), spans, bytes(
            value for value, is_removed in zip(data, removal_mask) if not is_removed
        )


def results(df):
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), row.kept)
        for row in df.collect()
    )


def generate_overlapping_texts(seed, count):
    """Build texts from slices of a few shared passages, some periodic, to produce repeats of every length."""
    rng = random.Random(seed)
    passages = [
        generate_prose(1, 60),
        generate_prose(2, 60),
        "é€😀" * 30,
        "a" * 200,
        "ab" * 90,
        "\0" * 120,
        "the " * 50,
    ]

    def sample_substring():
        passage = rng.choice(passages)
        start = rng.randrange(len(passage))
        return passage[start : start + rng.randint(1, 130)]

    return [
        "".join(sample_substring() for _ in range(rng.randint(0, 6)))
        * rng.choice([1, 1, 3])
        for _ in range(count)
    ]


@pytest.mark.parametrize("depth", [8, 9, 21, 50])
def test_prefix_free_parse_sorts_all_suffixes(depth):
    texts = Texts.of(pa.array(generate_overlapping_texts(depth, 40)))
    parser = PrefixFreeParser(depth)
    parse = parser.parse(texts)
    data = texts.data.tobytes()
    starts = concat_ranges(parse.start, parse.suffixes)
    expected_starts = [
        offset
        for start, end in zip(texts.bounds, texts.bounds[1:])
        for offset in range(start, end - depth + 1)
    ]
    assert starts.tolist() == expected_starts

    phrase_bytes = parse.trigger + parser.trigger_bytes - parse.start
    order, differs_from_previous = parser.suffix_order(
        parser.contexts(texts, parse), phrase_bytes, parse.suffixes
    )
    substrings = [data[offset : offset + depth] for offset in starts[order]]
    assert substrings == sorted(substrings)
    assert differs_from_previous.tolist() == [
        current != previous
        for previous, current in zip([None, *substrings], substrings)
    ]


def test_phrase_suffixes_are_prefix_free():
    texts = Texts.of(pa.array(generate_overlapping_texts(0, 40)))
    parser = PrefixFreeParser(50)
    parse = parser.parse(texts)
    data = texts.data.tobytes()
    ends = np.repeat(parse.trigger + parser.trigger_bytes, parse.suffixes)
    suffixes = sorted(
        {
            data[start:end]
            for start, end in zip(concat_ranges(parse.start, parse.suffixes), ends)
        }
    )
    assert not any(
        current.startswith(previous)
        for previous, current in zip(suffixes, suffixes[1:])
    )


@pytest.mark.parametrize(
    "length, options",
    [
        (50, {}),
        (50, {"block_bytes": 2000, "crowded_documents": 3}),
        (13, {"crowded_documents": 1}),
    ],
)
def test_removal_matches_brute_force_regardless_of_partitioning(spark, length, options):
    rows = list(
        zip(
            random.Random(0).sample(range(-500, 500), 150),
            generate_overlapping_texts(length, 150),
        )
    )
    with settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "1000"}):
        actual = results(
            remove_duplicate_substrings(make_documents(spark, rows), length, **options)
        )
    assert actual == Counter(brute_force_remove_repeats(rows, length))


def test_removes_50_byte_repeats_but_keeps_49_byte_repeats(spark):
    passage = generate_prose(0, 30)[:50]
    rows = [
        (1, f"<{passage}>"),
        (2, f"[{passage}]"),
        (3, f"({passage[:49]})"),
        (4, passage[:25]),
        (5, passage[25:]),
    ]
    actual = {
        row.doc_id: row.kept.decode()
        for row in remove_duplicate_substrings(make_documents(spark, rows)).collect()
    }
    assert actual == {**dict(rows), 2: "[]"}


def test_handles_edge_case_rows_and_skewed_duplicate_group(spark):
    text = generate_prose(1, 40)
    long_text = generate_prose(2, 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, text),
        (3, text),
        (None, text),
        (None, generate_prose(3, 40)),
        (4, long_text),
        (5, long_text[999:]),
    ]
    rows += [(2**62 + i, text) for i in range(1500)]
    actual = remove_duplicate_substrings(
        with_conflicting_columns(make_documents(spark, rows), "kept", "receiver")
    )
    assert results(actual) == Counter(brute_force_remove_repeats(rows))
    assert remove_duplicate_substrings(make_documents(spark, [])).collect() == []
    assert results(
        remove_duplicate_substrings(make_documents(spark, [(1, None)]))
    ) == Counter([(1, 0, (), b"")])


def test_texts_are_shuffled_once(spark, data):
    report = queries.repeated_passages(spark, data / "sf0.001")
    report.collect()
    final_plan = (
        report._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert final_plan.count("FileScan") == 1


def test_report_matches_brute_force(spark, data):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_remove_repeats(
            read_table_rows(data / "sf0.001", "documents", "doc_id", "text")
        )
    ]
    assert_rows(queries.repeated_passages(spark, data / "sf0.001"), expected)
