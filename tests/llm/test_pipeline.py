"""End-to-end tests for the corpus pipeline."""

from __future__ import annotations

from pathlib import Path

import corpus_pipeline
from earshot.runtime import materialize
from tests.llm.corpus import (
    make_documents,
    generate_prose,
    with_conflicting_columns,
    words,
)
from tests.support import make_df


def write_corpus_tables(spark, data_dir, corpus):
    corpus.write.parquet(str(data_dir / "documents.parquet"))
    benchmark_df = make_df(
        spark, "item_id bigint, text string", [(1, generate_prose("item", 30))]
    )
    benchmark_df.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean_rows = [
        (n, generate_prose(n, 200), None, [None, "a", "b"][n % 3]) for n in range(60)
    ] + [(None, generate_prose("long", 40_000))]
    # The low-quality text and the email address are synthetic.
    low_quality_rows = [(100 + n, " | ".join(words(n, 50))) for n in range(10)] + [
        (110, None),
        (111, ""),
    ]
    overlapping_rows = [
        (200, generate_prose(1, 200) + " More."),
        clean_rows[2],
        (300, f"{generate_prose('own', 50)} {generate_prose('item', 30)}"),
    ]
    pii_row = (
        400,
        f"{generate_prose('letter', 80)} Write to ada@example.org today.",
        "en",
        "a",
    )
    corpus = with_conflicting_columns(
        make_documents(
            spark, [*clean_rows, *low_quality_rows, *overlapping_rows, pii_row]
        ),
        "score",
        "kept",
        "spans",
        "matches",
    )
    data_dir, docs = write_corpus_tables(spark, tmp_path, corpus), corpus

    extra_ids_by_stage = [[2, 200, 300, 400], [300, 400], [400], [400]]
    for (name, stage), extra_ids in zip(corpus_pipeline.STAGES, extra_ids_by_stage):
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == corpus.dtypes, name
        assert sorted((row.doc_id for row in docs.collect()), key=str) == sorted(
            [*range(60), None, *extra_ids], key=str
        )
    masked_rows = (
        corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
        .filter("doc_id = 400")
        .collect()
    )
    assert sorted(row.copy_no for row in masked_rows) == [1, 2]
    assert masked_rows[0].text.endswith("Write to [email] today.") and masked_rows[
        0
    ].n_chars == len(masked_rows[0].text)


def test_run_keeps_only_final_mix_in_checkpoint_dir(spark, tmp_path):
    rows = [
        *((n, generate_prose(n, 200)) for n in range(20)),
        (20, generate_prose(1, 200) + " More."),
    ]
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("earshot-*"))
    mixed_df = corpus_pipeline.run(
        spark, write_corpus_tables(spark, tmp_path, make_documents(spark, rows))
    )
    assert len(set(checkpoint_dir.glob("earshot-*")) - existing_paths) == 1
    assert {row.doc_id for row in mixed_df.collect()} == set(range(20))


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus_tables(spark, tmp_path, make_documents(spark, []))
        ).collect()
        == []
    )
