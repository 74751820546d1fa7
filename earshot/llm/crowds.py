"""Exact similarity search in skewed LSH forest buckets, which are too large to enumerate their candidate pairs.

Texts that only share a template are pruned first, based on the shingles unique to them among these buckets' texts.
The rest are hashed into blocks (``pack``) of bounded size. A block with nodes outside a bucket's largest component is
compared with every block of that bucket, using one matrix product per pair. Each pair emits at most one edge per text.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    explode,
    expr,
    greatest,
    lit,
    octet_length,
    struct,
    xxhash64,
    zeroifnull,
)

from earshot.llm.arrays import mix64
from earshot.llm.components import stars
from earshot.llm.frames import OutputSchema, flat_map_batches
from earshot.llm.minhash import ShingleSets, meets_jaccard_threshold
from earshot.llm.parcels import (
    MESSAGE_SCHEMA,
    as_records,
    assign_shards,
    unpack_messages,
    pack_messages,
)
from earshot.operators.joins import lookup
from earshot.runtime import materialize

PACK_BYTES = 1 << 20
PACK_TEXTS = 256

_SHINGLES_PER_SHARD = 1 << 20
_MULTIPLE_NODES = -1
_SHINGLE_NODE_DTYPE = np.dtype([("shingle", "<u8"), ("node", "<i8")])


def link_skewed_buckets(
    leaves: DataFrame, texts: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Return edges with the same connectivity as comparing all cross-component pairs in each root bucket.

    ``leaves`` is materialized output of `find_multi_component_buckets`; ``texts`` has the ``text`` of each ``node``.
    """
    # Block nodes by the largest component of their largest bucket, which co-locates the nodes of a skewed bucket.
    anchor = F.max(struct("leaves", "largest"))["largest"].alias("anchor")
    nodes = leaves.groupBy("node", "component", "n_shingles").agg(anchor)
    nodes = materialize(
        _filter_candidate_nodes(
            materialize(lookup(nodes, texts, "node")), shingle_words, min_percent
        )
    )
    nodes = nodes.withColumn(
        "family", xxhash64("anchor", col("component") == col("anchor"))
    )
    block_fraction = greatest(octet_length("text") / PACK_BYTES, lit(1 / PACK_TEXTS))
    nodes = lookup(
        nodes,
        nodes.groupBy("family").agg(ceil(F.sum(block_fraction)).alias("packs")),
        "family",
    )
    blocks = materialize(
        nodes.select(
            expr("xxhash64(family, pmod(xxhash64(node), packs)) AS pack"),
            "node",
            "text",
        )
    )

    grouped_leaves = lookup(leaves, blocks.drop("text"), "node", how="inner").groupBy(
        "root", "pack"
    )
    bucket_blocks = materialize(
        grouped_leaves.agg(expr("bool_or(component != largest) AS has_outsider"))
    )
    probe_blocks = bucket_blocks.filter("has_outsider").selectExpr(
        "root", "pack AS visitor"
    )
    block_pairs = lookup(bucket_blocks, probe_blocks, "root", how="inner").selectExpr(
        "sort_array(array(pack, visitor)) AS meeting"
    )
    pair_members = block_pairs.distinct().withColumn(
        "pack", explode(array_distinct("meeting"))
    )
    output = OutputSchema("a bigint, b bigint")

    def compare_blocks(rows: pa.Table) -> pa.Table:
        sides = [
            rows.filter(pc.equal(rows["pack"], block_id))
            for block_id in rows["meeting"][0]
        ]
        left, right = (ShingleSets.of(side["text"], shingle_words) for side in sides)
        matches = np.nonzero(
            meets_jaccard_threshold(
                left.overlap_table(right), left.sizes[:, None], right.sizes, min_percent
            )
        )
        a, b = stars(
            *(side["node"].to_numpy()[indices] for side, indices in zip(sides, matches))
        )
        return output.table([a[a != b], b[a != b]])

    return (
        lookup(pair_members, blocks, "pack", how="inner")
        .groupBy("meeting")
        .applyInArrow(compare_blocks, output.schema)
    )


def _filter_candidate_nodes(
    nodes: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Keep nodes that share at least ``min_percent`` of their shingles with the union of all other nodes."""
    num_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_shards = max(
        num_partitions, nodes.agg(F.sum("n_shingles")).first()[0] // _SHINGLES_PER_SHARD
    )
    message_output = OutputSchema(MESSAGE_SCHEMA)
    count_output = OutputSchema("node bigint, private bigint")

    def find_unshared_shingles(messages: pa.Table) -> pa.Table:
        node_ids = _deduplicate_shingles(
            unpack_messages(messages, _SHINGLE_NODE_DTYPE)[0]
        )["node"]
        node_ids = node_ids[node_ids != _MULTIPLE_NODES]
        return message_output.table(
            pack_messages(node_ids, assign_shards(mix64(node_ids), num_shards))
        )

    def count_unshared_shingles(messages: pa.Table) -> pa.Table:
        return count_output.table(
            np.unique(unpack_messages(messages, np.dtype("<i8"))[0], return_counts=True)
        )

    shingles = flat_map_batches(
        nodes.select("text", "node"),
        partial(_shard_shingles, shingle_words, num_shards),
        MESSAGE_SCHEMA,
    )
    unshared = shingles.groupBy("receiver").applyInArrow(
        find_unshared_shingles, message_output.schema
    )
    with_counts = lookup(
        nodes,
        unshared.groupBy("receiver").applyInArrow(
            count_unshared_shingles, count_output.schema
        ),
        "node",
    )
    return with_counts.filter(
        100 * (col("n_shingles") - zeroifnull("private"))
        >= min_percent * col("n_shingles")
    )


def _shard_shingles(
    shingle_words: int, num_shards: int, column: pa.Array, ids: pa.Array
) -> list:
    sets = ShingleSets.of(column, shingle_words)
    records = _deduplicate_shingles(
        as_records(
            _SHINGLE_NODE_DTYPE, sets.hashes, np.repeat(ids.to_numpy(), sets.sizes)
        )
    )
    return pack_messages(records, assign_shards(records["shingle"], num_shards))


def _deduplicate_shingles(records: np.ndarray) -> np.ndarray:
    """Return one record per shingle, with its node id, or `_MULTIPLE_NODES` if several nodes share it."""
    shingles, first_indices, counts = np.unique(
        records["shingle"], return_index=True, return_counts=True
    )
    return as_records(
        _SHINGLE_NODE_DTYPE,
        shingles,
        np.where(counts > 1, _MULTIPLE_NODES, records["node"][first_indices]),
    )
