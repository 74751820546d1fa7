"""Tests for benchmark decontamination against a brute-force n-gram index."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from earshot.llm import queries
from earshot.llm.decontamination import (
    decontaminate,
    find_contamination,
    longest_matches,
)
from earshot.llm.suffix_array import SENTINEL, SuffixArray
from tests.llm.corpus import (
    make_documents,
    read_table_rows,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows, make_df

COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def tokenize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(rows, items, window=13):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        tokens = tokenize_words(text)
        for start in range(max(len(tokens) - window, 0) + bool(tokens)):
            ngram_index[tuple(tokens[start : start + window])].add(item_id)
    for doc_id, text in rows:
        tokens = tokenize_words(text)
        hit_positions = set()
        item_ids = set()
        for size in {len(ngram) for ngram in ngram_index}:
            for start in range(len(tokens) - size + 1):
                if matched_ids := ngram_index.get(tuple(tokens[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    item_ids |= matched_ids
        yield doc_id, len(tokens), len(hit_positions), sorted(
            map(str, item_ids - {None})
        ), bool(hit_positions) and 20 * len(hit_positions) >= len(tokens)


def make_benchmark(spark, items):
    return make_df(spark, "item_id bigint, text string", items)


def test_suffixes_are_sorted_up_to_next_sentinel():
    tokens = np.append(
        np.random.default_rng(0).choice(3, 3000, p=[0.02, 0.9, 0.08]), SENTINEL
    )
    suffixes = [
        bytes(tokens[start:].tolist()).split(b"\0")[0]
        for start in SuffixArray(tokens).order
    ]
    assert suffixes == sorted(suffixes) and len(suffixes) == np.count_nonzero(tokens)


@pytest.mark.parametrize("block_bytes", [1 << 20, 150])
def test_dense_overlaps_match_brute_force_for_single_and_multiple_blocks(
    spark, block_bytes
):
    rng = random.Random(1)

    def generate_text(max_tokens):
        tokens = rng.choices(["a", "B", "b", "É", "é"], k=rng.randint(0, max_tokens))
        return "".join(token + rng.choice([" ", ", ", "_\n"]) for token in tokens)

    rows = [(n, generate_text(80)) for n in range(60)]
    items = [(n, generate_text(14)) for n in range(20)]
    result_df = find_contamination(
        make_documents(spark, rows),
        make_benchmark(spark, items),
        window=5,
        block_bytes=block_bytes,
    )
    assert_rows(
        result_df.select(*COLUMNS), brute_force_contamination(rows, items, window=5)
    )


def test_contamination_requires_five_percent_overlap_and_full_ngram_match(spark):
    item_tokens = words("item", 20)
    doc_tokens = [
        words(1, 247) + item_tokens[:13],
        words(2, 248) + item_tokens[:13],
        item_tokens[:12],
        item_tokens[12:] + words(3, 5),
    ]
    corpus = with_conflicting_columns(
        make_documents(spark, enumerate(map(" ".join, doc_tokens))),
        "matches",
        "contaminated",
    )
    benchmark = make_benchmark(spark, [(7, " ".join(item_tokens))])
    rows_by_id = {
        row.doc_id: row for row in find_contamination(corpus, benchmark).collect()
    }
    assert [tuple(match) for match in rows_by_id[0].matches] == [(247, 260, "7")]
    assert [(rows_by_id[n].n_hit, rows_by_id[n].contaminated) for n in range(3)] == [
        (13, True),
        (13, False),
        (0, False),
    ]
    assert_rows(decontaminate(corpus, benchmark), corpus.filter("doc_id > 0"))


def test_handles_edge_cases_in_corpus_and_benchmark(spark):
    item_text = " ".join(words(0, 30))
    long_text = " ".join(words(1, 100_000))
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, item_text),
        (4, item_text),
        (None, f"{long_text} {item_text}"),
        (5, "no " * 50_000),
    ]
    items = [
        (1, None),
        (2, "..."),
        (10, item_text),
        (10, item_text),
        (9, item_text[:60]),
        (None, "no " * 500),
        (9, long_text[-200:]),
    ]
    corpus = make_documents(spark, rows)
    assert_rows(
        find_contamination(corpus, make_benchmark(spark, items)).select(*COLUMNS),
        brute_force_contamination(rows, items),
    )
    assert_rows(
        find_contamination(corpus, make_benchmark(spark, [])).select(*COLUMNS),
        brute_force_contamination(rows, []),
    )
    assert (
        find_contamination(
            make_documents(spark, []), make_benchmark(spark, items)
        ).collect()
        == []
    )


def test_finds_longest_match_per_item_across_shards(spark):
    item_tokens = [f"w{n}" for n in range(30)]
    rows = [
        (1, " ".join(item_tokens[:4])),
        (2, " ".join(words(0, 9) + item_tokens[10:27])),
        (3, " ".join(item_tokens[20:])),
        (4, None),
    ]
    result_df = longest_matches(
        make_documents(spark, rows),
        make_benchmark(spark, [(0, ""), (1, " ".join(item_tokens)), (2, "unseen")]),
    )
    assert_rows(result_df, [("1", 17, 10, 2, 9)])


def test_benchmark_overlap_matches_brute_force(spark, data):
    data_dir = data / "sf0.01"
    rows = read_table_rows(data_dir, "documents", "doc_id", "text")
    items = read_table_rows(data_dir, "benchmark", "item_id", "text")
    expected = [
        (
            *doc_stats,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for *doc_stats, item_ids, contaminated in brute_force_contamination(rows, items)
    ]
    assert any(row[-1] for row in expected)
    assert_rows(queries.benchmark_overlap(spark, data_dir), expected)
