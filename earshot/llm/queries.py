"""Queries that run each operator on a full table, given a SparkSession and a directory of ``<table>.parquet`` files.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html). Long results are reported as SHA-256 digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    octet_length,
    sha2,
    size,
    transform,
)

from earshot.llm import toxicity
from earshot.llm.decontamination import find_contamination
from earshot.llm.identifiers import DETECTORS
from earshot.llm.language import identify_languages, train_language_model
from earshot.llm.main_text import extract_main_text
from earshot.llm.mixing import cyclic_weights, mix_sources
from earshot.llm.near_duplicates import group_near_duplicates
from earshot.llm.privacy import find_personal_data
from earshot.llm.quality import score_quality, train_quality_model
from earshot.llm.repeats import remove_duplicate_substrings
from earshot.runtime import materialize

# Default mix: assign these weights to sources round-robin and target 1.5x the corpus word count.
MIX_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(sf_dir).rstrip('/')}/{name}.parquet")


def _count(array_col: Column | str) -> Column:
    return size(array_col).cast("bigint")


def is_held_out() -> Column:
    """Flag a deterministic 25% holdout set, which is excluded from supervised training and used for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents outside the holdout set."""
    documents = read_table(spark, sf_dir, "documents")
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity. ``predicted`` uses the default threshold and ``flagged`` a per-language one."""
    documents = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    model = toxicity.train_toxicity_model(documents, labels)
    scored = materialize(
        toxicity.score_toxicity(documents, model).select("doc_id", "lang", "score")
    )
    flagged = toxicity.flag_toxic(scored, toxicity.calibrate_thresholds(scored, labels))
    predicted = (
        (col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted")
    )
    return flagged.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted,
        "threshold",
        "flagged",
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality ``score`` and ``kept`` flag, from a model trained only on weak heuristic labels."""
    documents = read_table(spark, sf_dir, "documents")
    return score_quality(documents, train_quality_model(documents)).select(
        "doc_id", "score", "kept"
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's identifiers by kind and list all spans, including those of disclosive terms."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    kinds = [detector.kind for detector in DETECTORS]
    return find_personal_data(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *[_count(filter_spans(kind)).alias(f"n_{kind}") for kind in kinds],
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using two-word shingles and an 80% Jaccard similarity threshold."""
    return group_near_duplicates(
        read_table(spark, sf_dir, "documents"), shingle_words=2
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words each row contributes to the default mix across all copies, with its source's size and target."""
    documents = read_table(spark, sf_dir, "documents")
    mixed = mix_sources(
        documents, cyclic_weights(MIX_WEIGHTS), MIX_VOLUME, keep_unused=True
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mixed.filter("copy_no = 1 OR copies = 0").select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, sf_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's word overlap with the benchmark, the matched items, and whether it is contaminated."""
    contamination = find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    digest = sha2(array_join("item_ids", ","), 256).alias("items_sha256")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        _count("item_ids").alias("n_items"),
        digest,
        "contaminated",
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise, per document, the removal of substrings of at least 50 bytes that appear in an earlier document."""
    return remove_duplicate_substrings(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        _count("removed").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
