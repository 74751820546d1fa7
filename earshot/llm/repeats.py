"""Substring deduplication across documents, using a suffix array built from a prefix-free parse.

Documents are partitioned into blocks, and the suffix array is partitioned into the same number of shards, keyed by
the trigger that ends each suffix's phrase. Equal strings have the same first trigger, so they go to the same shard.
Blocks and shards have a fixed expected size, and their number grows with the corpus. They exchange packed records
in two rounds:

1. Each block sends its triggers, and the shards report which ones occur in more than one document. Phrases that end
   in any other trigger cannot start a duplicate and are not shuffled.
2. Each block deduplicates and sends its remaining phrases. A shard sorts their suffixes and reports which ones
   fall in a run of equal strings that includes an earlier document. Bytes are compared, not hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from earshot.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    merge_spans,
    is_run_start,
    concat_ranges,
    to_struct_list_array,
)
from earshot.llm.frames import OutputSchema, broadcast_if_small, text_column
from earshot.llm.parcels import (
    MESSAGE_SCHEMA,
    as_records,
    assign_shards,
    unpack_messages,
    pack_messages,
)
from earshot.llm.prefix_free import ParseResult, PrefixFreeParser, factorise_rows
from earshot.llm.texts import Texts, hash_spans
from earshot.operators.joins import lookup
from earshot.runtime import materialize

MIN_BYTES = 50
BLOCK_BYTES = 2 << 20
HOT_TRIGGER_DOCUMENTS = 10_000

_UNIQUE, _SHARED, _CROWDED = range(3)
_MAX_DOC_ID = 2**63 - 1
_SATURATED_COUNT = 255
# Sender ID for matches that a block resolves locally and addresses to itself. Shards forward them unchanged.
_RESOLVED = -1

_TRIGGER_COUNT_DTYPE = np.dtype([("trigger", "<u4"), ("documents", "u1")])
# Suffixes from ``start`` inherit the duplicate flags of those from ``like``. If the two are equal, all are duplicates.
_MATCH_DTYPE = np.dtype([("start", "<u4"), ("like", "<u4"), ("suffixes", "<u2")])


class _DocumentBlock:
    """A block's documents, sorted so that their order is independent of the input row order."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["block"][0].as_py()
        self.doc_ids = rows["doc_id"].combine_chunks()
        self.ranks = self.doc_ids.fill_null(_MAX_DOC_ID).to_numpy()
        self.texts = Texts.of(rows["text"])


class _DedupStages:
    """The alternating per-block and per-shard stages of substring deduplication."""

    def __init__(
        self, parser: PrefixFreeParser, num_shards: int, crowded_documents: int
    ):
        self.parser = parser
        self.shards = num_shards
        self.crowded_documents = crowded_documents
        self.parcels = OutputSchema(MESSAGE_SCHEMA)
        self.results = OutputSchema(
            "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"
        )
        header = [
            ("rank", "<i8"),
            ("start", "<u4"),
            ("suffixes", "<u2"),
            ("phrase_bytes", "<u2"),
        ]
        self.phrase = np.dtype([*header, ("context", "u1", parser.context_bytes)])

    def _send(
        self, records: np.ndarray, receivers: np.ndarray, sender: int
    ) -> pa.Table:
        return self.parcels.table(pack_messages(records, receivers, sender))

    def list_triggers(self, rows: pa.Table) -> pa.Table:
        block = _DocumentBlock(rows)
        parse = self.parser.parse(block.texts)
        triggers, trigger_idx = np.unique(
            self.parser.trigger_hashes(block.texts, parse), return_inverse=True
        )
        pair_keys = np.sort(trigger_idx * len(rows) + parse.row)
        doc_counts = np.minimum(
            np.bincount(pair_keys[is_run_start(pair_keys)] // len(rows)),
            _SATURATED_COUNT,
        )
        return self._send(
            as_records(_TRIGGER_COUNT_DTYPE, triggers, doc_counts),
            assign_shards(triggers, self.shards),
            block.number,
        )

    def judge_triggers(self, messages: pa.Table) -> pa.Table:
        records, block_ids = unpack_messages(messages, _TRIGGER_COUNT_DTYPE)
        trigger_idx = np.unique(records["trigger"], return_inverse=True)[1]
        partial_counts = np.where(
            records["documents"] == _SATURATED_COUNT, np.inf, records["documents"]
        )
        doc_counts = np.bincount(trigger_idx, partial_counts)[trigger_idx]
        statuses = np.select(
            [doc_counts == 1, doc_counts <= self.crowded_documents],
            [_UNIQUE, _SHARED],
            _CROWDED,
        )
        return self._send(
            statuses.astype(np.uint8), block_ids, messages["receiver"][0].as_py()
        )

    def send_phrases(self, rows: pa.Table, messages: pa.Table) -> pa.Table:
        block = _DocumentBlock(rows)
        parse = self.parser.parse(block.texts)
        keys = self.parser.trigger_hashes(block.texts, parse)
        statuses = unpack_messages(messages, np.dtype("u1"))[0][
            np.unique(keys, return_inverse=True)[1]
        ]
        shared_idx = np.flatnonzero(statuses != _UNIQUE)
        _, first_idx, phrase_matches = self._settle_copies(
            block, parse.take(shared_idx)
        )
        shared_idx = shared_idx[first_idx]

        # A hot trigger would skew its shard, so partition its suffixes by a hash of all the bytes that must match.
        is_hot = statuses[shared_idx] == _CROWDED
        parse, source_idx = parse.take(shared_idx).split(is_hot)
        keys = keys[shared_idx][source_idx]
        hot_idx = np.flatnonzero(is_hot[source_idx])
        keys[hot_idx] = hash_spans(
            block.texts.data,
            parse.start[hot_idx],
            np.full(len(hot_idx), self.parser.depth),
        )
        contexts, first_idx, suffix_matches = self._settle_copies(block, parse)

        parse = parse.take(first_idx)
        matches = np.concatenate([phrase_matches, suffix_matches])
        sizes = parse.trigger + self.parser.trigger_bytes - parse.start
        phrases = as_records(
            self.phrase,
            block.ranks[parse.row],
            parse.start,
            parse.suffixes,
            sizes,
            contexts[first_idx],
        )
        shard_messages = self._send(
            phrases, assign_shards(keys[first_idx], self.shards), block.number
        )
        return pa.concat_tables(
            [
                shard_messages,
                self._send(matches, np.full(len(matches), block.number), _RESOLVED),
            ]
        )

    def _settle_copies(
        self, block: _DocumentBlock, parse: ParseResult
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the phrase contexts, the first phrase index per context, and block-local matches for the rest."""
        contexts = self.parser.contexts(block.texts, parse)
        context_ids, first_idx = factorise_rows(contexts)
        canonical_idx = first_idx[context_ids]
        ranks = block.ranks[parse.row]
        ref_starts = np.where(
            ranks > ranks[canonical_idx], parse.start, parse.start[canonical_idx]
        )
        return (
            contexts,
            first_idx,
            np.delete(
                as_records(_MATCH_DTYPE, parse.start, ref_starts, parse.suffixes),
                first_idx,
            ),
        )

    def find_repeats(self, messages: pa.Table) -> pa.Table:
        is_resolved = pc.equal(messages["sender"], _RESOLVED)
        phrases, block_ids = unpack_messages(
            messages.filter(pc.invert(is_resolved)), self.phrase
        )
        suffix_counts = phrases["suffixes"].astype(np.int64)
        sizes = phrases["phrase_bytes"].astype(np.int64)
        order, run_start_mask = self.parser.suffix_order(
            np.ascontiguousarray(phrases["context"]), sizes, suffix_counts
        )
        suffix_to_phrase = np.repeat(np.arange(len(phrases)), suffix_counts)
        ranks = np.repeat(phrases["rank"], suffix_counts)[order]
        run_starts = np.flatnonzero(run_start_mask)
        min_ranks = np.repeat(
            np.minimum.reduceat(ranks, run_starts),
            np.diff(run_starts, append=len(order)),
        )
        duplicates = np.sort(order[ranks > min_ranks])

        first_idx, ends = merge_spans(
            suffix_to_phrase[duplicates], duplicates, duplicates + 1
        )
        phrase_idx = suffix_to_phrase[duplicates[first_idx]]
        starts = (
            phrases["start"][phrase_idx]
            + duplicates[first_idx]
            - lengths_to_offsets(suffix_counts)[phrase_idx]
        )
        matches = as_records(_MATCH_DTYPE, starts, starts, ends - duplicates[first_idx])
        replies = self._send(
            matches, block_ids[phrase_idx], messages["receiver"][0].as_py()
        )
        return pa.concat_tables(
            [replies, messages.filter(is_resolved).cast(replies.schema)]
        )

    def cut(self, rows: pa.Table, messages: pa.Table) -> pa.Table:
        block = _DocumentBlock(rows)
        matches = unpack_messages(messages, _MATCH_DTYPE)[0]
        texts = block.texts
        is_confirmed = matches["start"] == matches["like"]
        is_duplicate = np.zeros(len(texts.data), bool)
        is_duplicate[
            concat_ranges(
                matches["start"][is_confirmed], matches["suffixes"][is_confirmed]
            )
        ] = True
        copy_idx, ref_idx = (
            concat_ranges(
                matches[field][~is_confirmed], matches["suffixes"][~is_confirmed]
            )
            for field in ("start", "like")
        )
        # Propagate twice: a phrase can reference another whose hot-trigger suffixes in turn reference others.
        for _ in range(2):
            is_duplicate[copy_idx] = is_duplicate[ref_idx]

        starts = np.flatnonzero(is_duplicate)
        first_idx, ends = merge_spans(
            texts.owners(starts), starts, starts + self.parser.depth
        )
        starts = starts[first_idx]
        doc_idx = texts.owners(starts)
        removed_idx = concat_ranges(starts, ends - starts)
        removed_spans = to_struct_list_array(
            doc_idx,
            len(texts),
            start=starts - texts.bounds[doc_idx],
            end=ends - texts.bounds[doc_idx],
        )
        deduped_texts = to_binary_array(
            np.delete(texts.data, removed_idx),
            texts.bounds - np.searchsorted(removed_idx, texts.bounds),
        )
        return self.results.table(
            [block.doc_ids, texts.lengths, removed_spans, deduped_texts]
        )


def _deal(rows: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Return the rows repartitioned by a new ``block`` column, and the number of blocks.

    Identical texts go to the same block, so their phrases are sent only once. A group of duplicates larger than a
    quarter of a block is salted into slices of that size.
    """
    rows = rows.withColumn("content", xxhash64("text"))
    group_sizes = materialize(
        rows.groupBy("content").agg(
            F.sum(zeroifnull(octet_length("text")) + 8).alias("bytes")
        )
    )
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_blocks = max(
        num_partitions,
        (group_sizes.agg(F.sum("bytes")).first()[0] or 0) // block_bytes + 1,
    )
    skewed_groups = group_sizes.select(
        "content", ceil(col("bytes") * 4 / block_bytes).alias("slices")
    ).filter("slices > 1")
    block_id = pmod(
        xxhash64("content", pmod(xxhash64("doc_id"), "slices")), lit(num_blocks)
    ).alias("block")
    partitioned = lookup(rows, broadcast_if_small(skewed_groups), "content").select(
        "doc_id", "text", block_id
    )
    return partitioned.repartition("block"), num_blocks


def remove_duplicate_substrings(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    block_bytes: int = BLOCK_BYTES,
    crowded_documents: int = HOT_TRIGGER_DOCUMENTS,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs in a document with a smaller ``doc_id``.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal ``removed`` byte spans (``start``, ``end``
    exclusive) and the ``kept`` bytes. ``kept`` is binary because a span may split a UTF-8 character. Substrings
    never cross document boundaries and are matched against the original input.

    Null text is treated as empty. Rows with the same ID are not deduplicated against each other, and null IDs sort
    last. Other columns are ignored, and empty input returns no rows. ``crowded_documents`` is the document count
    above which a trigger's suffixes are distributed across all shards. It and ``block_bytes`` affect only performance.
    """
    if not 8 <= min_bytes <= 1024:
        raise ValueError("min_bytes must lie between 8 and 1024")
    texts = documents.select(
        col("doc_id").cast("bigint"), text_column().cast("binary").alias("text")
    )
    partitioned, num_blocks = _deal(texts, block_bytes)
    stages = _DedupStages(PrefixFreeParser(min_bytes), num_blocks, crowded_documents)
    message_schema = stages.parcels.schema

    # All three per-block stages reuse a single shuffle of the texts.
    trigger_counts = partitioned.groupBy("block").applyInArrow(
        lambda block: stages.list_triggers(block), message_schema
    )
    statuses = trigger_counts.groupBy("receiver").applyInArrow(
        lambda shard: stages.judge_triggers(shard), message_schema
    )
    with_statuses = partitioned.groupBy("block").cogroup(statuses.groupBy("receiver"))
    phrases = with_statuses.applyInArrow(
        lambda block, replies: stages.send_phrases(block, replies), message_schema
    )
    matches = phrases.groupBy("receiver").applyInArrow(
        lambda shard: stages.find_repeats(shard), message_schema
    )
    with_matches = partitioned.groupBy("block").cogroup(matches.groupBy("receiver"))
    return with_matches.applyInArrow(
        lambda block, replies: stages.cut(block, replies), stages.results.schema
    )
