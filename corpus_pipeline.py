"""Build a training mix from raw documents: quality filtering, deduplication, decontamination, PII masking, mixing.

Each stage takes the Spark session, the previous stage's output and the table directory. Every stage except the last
preserves its input columns. See each operator for how it handles nulls, duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from earshot.llm.decontamination import decontaminate
from earshot.llm.mixing import cyclic_weights, mix_sources
from earshot.llm.near_duplicates import drop_near_duplicates
from earshot.llm.privacy import sanitise
from earshot.llm.quality import filter_quality, train_quality_model
from earshot.llm.queries import MIX_VOLUME, MIX_WEIGHTS, read_table
from earshot.runtime import intermediate_results, materialize, release_materialized


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on their weak labels. Null and blank texts are dropped."""
    return filter_quality(docs, train_quality_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates (at least 80% similarity on five-word shingles), keeping the smallest id per cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_quotations(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents, where at least 5% of the words are quoted from the ``benchmark`` table."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal identifiers and terms that could reveal them, then recompute ``n_chars``."""
    return sanitise(docs).withColumn("n_chars", length("text").cast("bigint"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its standard mix weight, with one row per document and ``copy_no``."""
    return mix_sources(docs, cyclic_weights(MIX_WEIGHTS), MIX_VOLUME)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_quotations),
    ("personal_data", mask_personal_data),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table.

    Each stage's output is materialized as Parquet on shared storage and deleted once the next output is written.
    A stage's intermediate results are deleted too, so a completed run leaves only the final mix and no unmasked text.
    """
    docs = read_table(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        with intermediate_results() as keep:
            previous_docs, docs = docs, keep(materialize(stage(spark, docs, sf_dir)))
        if stage_index:
            release_materialized(previous_docs)
    return docs
