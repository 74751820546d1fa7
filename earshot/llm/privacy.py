"""Information-theoretic sanitisation of personal data (Sánchez and Batet, 2016).

Masking an email address is not enough if a nearby term, such as a rare name, re-identifies its owner. The information
content of a protected entity c is IC(c) = -log p(c), of which a term t discloses PMI(c; t) = log p(c, t) / (p(c) p(t)).
Probabilities are relative document frequencies. A term's *disclosure* is PMI / IC, where 1 fully identifies the entity.

Terms are ASCII-lowercased words. A term co-occurs with an entity if both appear anywhere in the same document.
Only pairs that cannot reach a threshold are pruned, and entities with identical document sets are scored once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    exp,
    floor,
    inline,
    lit,
    log,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
)

from earshot.llm.arrays import (
    lengths_to_offsets,
    segment_unique,
    offsets_to_row_indices,
)
from earshot.llm.frames import (
    with_batch_columns,
    left_join_values,
    broadcast_if_small,
    row_key,
    flat_map_batches,
    text_column,
)
from earshot.llm.identifiers import DETECTORS, EntityDetector, Mention, find_mentions
from earshot.llm.texts import ALPHANUMERIC, Texts, Words
from earshot.operators.joins import lookup
from earshot.runtime import materialize, generate_unique_token

GENERALISED, REMOVED = "generalised", "removed"

# Entities per block when pairing a document's entities with its terms, so a long address list is spread across tasks.
_BLOCK_ENTITIES = 64


@dataclass(frozen=True)
class PrivacyPolicy:
    """Entity detectors and disclosure thresholds used for sanitisation.

    A term whose disclosure reaches ``generalise_at`` is replaced with its entry in ``broader_terms``, falling back to
    its class (number, name or term). One that reaches ``remove_at`` is deleted. The term must co-occur with the entity
    in at least ``min_documents`` documents: a single co-occurrence is not evidence, as any rare word would qualify.
    """

    detectors: Sequence[EntityDetector] = DETECTORS
    generalise_at: float = 0.9
    remove_at: float = 0.99
    min_documents: int = 2
    broader_terms: Mapping[str, str] = field(default_factory=dict)


def _to_byte_strings(column: pa.Array) -> list[bytes]:
    return column.cast(pa.large_binary()).fill_null(b"").to_pylist()


def _tokenise_outside_mentions(text: bytes, mentions: Sequence[Mention]) -> Words:
    data = np.frombuffer(text.lower(), np.uint8).copy()
    for mention in mentions:
        data[mention.start : mention.end] = 0
    return Texts(data, np.array([0, len(data)])).words(ALPHANUMERIC)


def _extract_entity_hashes(
    policy: PrivacyPolicy, column: pa.Array, keys: pa.Array
) -> list:
    """Return a document key and entity hash for each distinct entity in each document."""
    rows, hashes = [], []
    for row, text in enumerate(_to_byte_strings(column)):
        for entity in {
            text[start:end].lower()
            for start, end, _ in find_mentions(text, policy.detectors)
        }:
            rows.append(row)
            hashes.append(blake2b(entity, digest_size=8).digest())
    return [
        keys.take(np.array(rows, np.int64)),
        np.frombuffer(b"".join(hashes), np.int64),
    ]


def _extract_term_hashes(
    policy: PrivacyPolicy, column: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each full text's distinct term hashes and their row offsets. Mention boundaries also split words."""
    texts = Texts.of(column).lowered()
    boundaries = texts.bounds.tolist()
    for offset, text in zip(texts.bounds.tolist(), _to_byte_strings(column)):
        boundaries += [
            offset + boundary
            for start, end, _ in find_mentions(text, policy.detectors)
            for boundary in (start, end)
        ]
    words = Texts(texts.data, np.unique(boundaries)).words(ALPHANUMERIC)
    return segment_unique(
        words.hashes().view(np.int64), np.searchsorted(words.starts, texts.bounds)
    )


def _explode_document_terms(
    policy: PrivacyPolicy, column: pa.Array, keys: pa.Array
) -> list:
    terms, offsets = _extract_term_hashes(policy, column)
    return [keys.take(offsets_to_row_indices(offsets)), terms]


def _document_frequencies(
    policy: PrivacyPolicy, column: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(_extract_term_hashes(policy, column)[0], return_counts=True)


def _find_frequent_entities(texts: DataFrame, policy: PrivacyPolicy) -> DataFrame:
    """Return one row per document ``key`` and ``entity``, for entities in at least ``min_documents`` documents.

    ``with_entity`` is the entity's document frequency and ``copies`` is the number of rows with that key. Entities
    with identical document sets have identical disclosure scores, so only one representative is kept.
    """
    extracted = flat_map_batches(
        texts,
        partial(_extract_entity_hashes, policy),
        f"key {dict(texts.dtypes)['key']}, entity bigint",
    )
    document_entities = materialize(
        extracted.groupBy("key", "entity").agg(count("*").alias("copies"))
    )
    digest = F.sum(xxhash64("key").cast("decimal(28)")).alias("digest")
    entity_counts = document_entities.groupBy("entity").agg(
        F.sum("copies").alias("with_entity"), digest
    )
    frequent_entities = entity_counts.filter(col("with_entity") >= policy.min_documents)
    representatives = frequent_entities.groupBy("with_entity", "digest").agg(
        F.min("entity").alias("entity")
    )
    return lookup(
        document_entities, representatives.drop("digest"), "entity", how="inner"
    )


def _pairs(texts: DataFrame, entities: DataFrame, policy: PrivacyPolicy) -> DataFrame:
    """Pair each entity row with its document's terms whose ``with_term`` is between ``min_documents`` and ``most``."""
    partial_counts = flat_map_batches(
        texts.select("text"),
        partial(_document_frequencies, policy),
        "term bigint, count bigint",
        4 << 20,
    )
    term_counts = partial_counts.groupBy("term").agg(F.sum("count").alias("with_term"))
    document_limits = materialize(
        entities.groupBy("key").agg(F.max("most").alias("most"))
    )
    max_frequency = document_limits.agg(F.max("most")).first()[0] or 0
    term_counts = materialize(
        term_counts.filter(
            col("with_term").between(policy.min_documents, max_frequency)
        )
    )

    document_limits = broadcast_if_small(document_limits)
    schema = f"key {dict(texts.dtypes)['key']}, term bigint"
    texts_with_entities = lookup(texts, document_limits, "key", how="semi").select(
        "text", "key"
    )
    terms = flat_map_batches(
        texts_with_entities, partial(_explode_document_terms, policy), schema
    )
    terms = lookup(
        lookup(terms, broadcast_if_small(term_counts), "term", how="inner"),
        document_limits,
        "key",
        how="inner",
    )
    is_within_limit = col("with_term") <= col("most")
    document_terms = (
        terms.filter(is_within_limit)
        .groupBy("key")
        .agg(collect_set(struct("term", "with_term")).alias("terms"))
    )

    entity_index = row_number().over(Window.partitionBy("key").orderBy("entity")) - 1
    entities_with_block = entities.withColumn(
        "block", floor(entity_index / _BLOCK_ENTITIES)
    )
    entity_list = collect_list(struct(*entities.drop("key").columns)).alias("entities")
    blocks = lookup(
        entities_with_block.groupBy("key", "block").agg(entity_list),
        document_terms,
        "key",
        how="inner",
    )
    # An explicit partition count stops AQE from coalescing blocks that are small only until they are exploded.
    blocks = blocks.repartition(
        int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), "key", "block"
    )
    exploded_terms = blocks.select("key", "entities", inline("terms"))
    return exploded_terms.select("key", "term", "with_term", inline("entities")).filter(
        is_within_limit
    )


def _find_disclosive_terms(documents: DataFrame, policy: PrivacyPolicy) -> DataFrame:
    """Return, per document ``key``, any ``terms`` that reach a disclosure threshold for one of its entities."""
    texts = documents.select(text_column().alias("text"), row_key().alias("key"))
    threshold = min(policy.generalise_at, policy.remove_at)
    information_content = log(lit(documents.count()) / col("with_entity"))
    # A more frequent term misses the threshold even if it is in all of the entity's documents. Add 1 for rounding.
    max_frequency = col("with_entity") * exp((1 - threshold) * information_content) + 1
    pairs = _pairs(
        texts,
        materialize(
            _find_frequent_entities(texts, policy).withColumn("most", max_frequency)
        ),
        policy,
    )
    pairs = materialize(pairs.drop("most"))

    cooccurrences = pairs.groupBy("entity", "term", "with_entity", "with_term").agg(
        F.sum("copies").alias("with_both")
    )
    frequent_pairs = cooccurrences.filter(col("with_both") >= policy.min_documents)
    pmi = information_content + log(col("with_both") / col("with_term"))
    scored = frequent_pairs.select(
        "entity", "term", try_divide(pmi, information_content).alias("disclosure")
    )
    disclosive_pairs = scored.filter(col("disclosure") >= threshold)
    max_disclosures = (
        lookup(pairs, disclosive_pairs, "entity", "term", how="inner")
        .groupBy("key", "term")
        .agg(F.max("disclosure"))
    )
    entry = struct("term", "disclosure")
    return (
        max_disclosures.toDF("key", "term", "disclosure")
        .groupBy("key")
        .agg(collect_list(entry).alias("terms"))
    )


def _find_term_spans(
    policy: PrivacyPolicy, terms: Words, disclosures: Mapping[int, float]
) -> list[Mention]:
    return [
        Mention(
            start,
            end,
            REMOVED if disclosures[term] >= policy.remove_at else GENERALISED,
        )
        for start, end, term in zip(
            terms.starts.tolist(),
            terms.ends.tolist(),
            terms.hashes().view(np.int64).tolist(),
        )
        if term in disclosures
    ]


def _get_replacement(policy: PrivacyPolicy, kind: str, original: str) -> str:
    if kind != GENERALISED:
        return "" if kind == REMOVED else f"[{kind}]"
    word_class = (
        "number" if original.isdigit() else "name" if original[0].isupper() else "term"
    )
    return policy.broader_terms.get(original.lower(), f"[{word_class}]")


def _redact_spans(
    policy: PrivacyPolicy, text: bytes, spans: Sequence[Mention]
) -> bytes:
    """Redact each span. Overlapping spans are merged and use the first span's replacement."""
    parts, cursor = [], 0
    for start, end, kind in spans:
        if start >= cursor:
            parts += [
                text[cursor:start],
                _get_replacement(
                    policy, kind, text[start:end].decode(errors="replace")
                ).encode(),
            ]
        cursor = max(cursor, end)
    return b"".join([*parts, text[cursor:]])


def _to_code_point_spans(text: bytes, spans: Sequence[Mention]) -> list[tuple]:
    offsets = (
        lengths_to_offsets(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
        if spans
        else None
    )
    return [(kind, offsets[start], offsets[end]) for start, end, kind in spans]


def _sanitise_batch(
    policy: PrivacyPolicy, column: pa.Array, disclosive_terms: pa.Array
) -> list[list]:
    all_spans, sanitised_texts = [], []
    for text, entries in zip(_to_byte_strings(column), disclosive_terms.to_pylist()):
        spans = find_mentions(text, policy.detectors)
        if entries:
            disclosures = {entry["term"]: entry["disclosure"] for entry in entries}
            spans += _find_term_spans(
                policy, _tokenise_outside_mentions(text, spans), disclosures
            )
            spans.sort(key=lambda span: span.start)
        all_spans.append(_to_code_point_spans(text, spans))
        sanitised_texts.append(
            _redact_spans(policy, text, spans).decode(errors="replace")
        )
    return [all_spans, sanitised_texts]


def find_personal_data(
    documents: DataFrame, policy: PrivacyPolicy | None = None
) -> DataFrame:
    """Add ``spans`` (``kind``, ``start`` and exclusive ``end``, in code points) and the full ``sanitised`` text.

    A span is either a mention of a protected entity, which is replaced with its kind in brackets, or any occurrence
    of a term that discloses one of the document's entities, with kind ``generalised`` or ``removed``. Documents with
    no entities are unchanged. Statistics cover all rows, including duplicates, and are pre-aggregated in each task.

    Null text is treated as empty, and ids may be null or duplicated. An entity that appears in every document has
    zero information content, so it is masked but no term discloses it.
    """
    policy = policy or PrivacyPolicy()
    terms_col = f"_{generate_unique_token()}"
    documents_with_terms = left_join_values(
        documents,
        row_key(),
        _find_disclosive_terms(documents, policy),
        col("key"),
        {terms_col: col("terms")},
    )
    schema = "spans array<struct<kind: string, start: bigint, end: bigint>>, sanitised string"
    return with_batch_columns(
        documents_with_terms, partial(_sanitise_batch, policy), schema, col(terms_col)
    ).drop(terms_col)


def sanitise(documents: DataFrame, policy: PrivacyPolicy | None = None) -> DataFrame:
    """Replace ``text`` with the sanitised text from `find_personal_data`, preserving nulls and adding no columns."""
    annotated = find_personal_data(
        documents.select("doc_id", "text", struct("*").alias("row")), policy
    )
    sanitised_text = when(col("text").isNotNull(), col("sanitised"))
    return annotated.select(
        col("row").withField("text", sanitised_text).alias("row")
    ).select("row.*")
