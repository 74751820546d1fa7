"""An LSH forest (Bawa, Condie and Ganesan, 2005) that generates candidate pairs of similar shingle sets.

Each tree labels a set with a few digits of its MinHash signature, and is represented by sorting those labels.
Two sets with Jaccard index s share a prefix of d digits with probability s^d. A *bucket* (``region``) is all leaves
of a tree under one prefix, and a *root bucket* (``root``) is a bucket at the minimum search depth.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    bit_count,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    log2,
    struct,
    substring,
    transform,
    xxhash64,
)

from earshot.llm.arrays import to_binary_array
from earshot.llm.frames import flat_map_batches
from earshot.llm.minhash import ShingleSets
from earshot.llm.texts import Texts
from earshot.operators.joins import lookup


@dataclass(frozen=True)
class LshForest:
    """LSH forest parameters. By default, two sets with Jaccard index 0.8 share no root bucket with probability 3e-6."""

    trees: int = 32
    min_depth: int = 5
    max_depth: int = 8

    @classmethod
    def for_similarity(cls, similarity: float, miss_rate: float = 4e-6) -> LshForest:
        """Build a forest with a false negative rate of at most ``miss_rate`` for pairs with this Jaccard index."""
        depth = max(
            (depth for depth in range(1, 9) if similarity**depth >= 0.3), default=1
        )
        num_trees = math.log(miss_rate) / math.log1p(-min(similarity**depth, 0.99))
        return cls(math.ceil(num_trees), depth, depth + 3)

    @property
    def _parity_words(self) -> int:
        return self.trees * self.max_depth // 64

    def sign(self, sets: ShingleSets) -> list[pa.Array]:
        """Return each set's concatenated labels (tree index, then digits) and the packed lowest bits of its digits."""
        digits = sets.signatures(self.trees * self.max_depth)
        rows = np.arange(len(sets.bounds), dtype=np.int32)
        labels = np.insert(
            digits.reshape(-1, self.trees, self.max_depth),
            0,
            np.arange(self.trees),
            axis=2,
        )
        parities = np.packbits(digits[:, : 64 * self._parity_words] & 1).view(np.int64)
        signatures = to_binary_array(
            labels.ravel(), rows * self.trees * (1 + self.max_depth)
        )
        return [
            signatures,
            pa.ListArray.from_arrays(rows * self._parity_words, parities),
        ]

    def _label(self, tree: Column, depth: int) -> Column:
        return substring(
            "signature", 1 + tree * 2 * (1 + self.max_depth), 2 * (1 + depth)
        )

    def leaves(self, nodes: DataFrame) -> DataFrame:
        """Explode ``signature`` to one row per tree, with ``label``, ``root`` and hashed roots of ``earlier`` trees."""
        tree = col("tree")
        tree_ids = lit(list(range(self.trees)))
        earlier_roots = transform(
            F.slice(tree_ids, 1, tree),
            lambda other: xxhash64(self._label(other, self.min_depth)),
        )
        label_cols = {
            "label": self._label(tree, self.max_depth),
            "root": self._label(tree, self.min_depth),
        }
        exploded = nodes.withColumn("tree", explode(tree_ids)).withColumns(
            {**label_cols, "earlier": earlier_roots}
        )
        return exploded.drop("signature", "tree")

    def neighbours(self, nodes: DataFrame) -> DataFrame:
        """Pair each node ``a`` with its neighbours ``b`` in root buckets; ``weight`` sums their common prefix lengths.

        Leaves are range-partitioned and sorted, which also splits skewed buckets. A node at a batch boundary has a
        neighbour outside the batch; it is paired with itself, so every node that shares a bucket is in the result.
        """

        def pair_adjacent(labels: pa.Array, ids: pa.Array) -> list[np.ndarray]:
            digits = Texts.of(labels).data.view(np.uint16).reshape(len(labels), -1)
            ids = ids.to_numpy()
            depths = (
                np.logical_and.accumulate(digits[1:] == digits[:-1], axis=1).sum(axis=1)
                - 1
            )
            matches = np.flatnonzero(depths >= self.min_depth)
            boundaries = [0, -1]
            a = np.concatenate([matches, matches + 1, boundaries])
            b = np.concatenate([matches + 1, matches, boundaries])
            return [
                ids[a],
                ids[b],
                np.concatenate([depths[matches], depths[matches], [0, 0]]),
            ]

        # Break ties between equal labels with a hash that varies by tree, so each tree yields different neighbours.
        sort_keys = ["label", xxhash64("label", "node")]
        sorted_leaves = (
            self.leaves(nodes)
            .select("label", "node")
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        pairs = flat_map_batches(
            sorted_leaves, pair_adjacent, "a bigint, b bigint, depth bigint"
        )
        return pairs.groupBy("a", "b").agg(F.sum("depth").alias("weight"))

    def descend(self, root_leaves: DataFrame, pairs_per_leaf: int) -> DataFrame:
        """Assign each leaf a ``region`` bucket, using a longer prefix the more skewed its root bucket is.

        ``root_leaves`` is the output of `find_multi_component_buckets` for root buckets. Each extra digit at least
        halves the pairs with similarity below 0.5, so one is added per doubling over the ``pairs_per_leaf`` budget.
        """
        extra_depth = ceil(
            log2(greatest(col("pairs_per_leaf") / pairs_per_leaf, lit(1.0)))
        )
        depth = least(self.min_depth + extra_depth, lit(self.max_depth)).cast("int")
        return root_leaves.withColumn("region", substring("label", 1, 2 * (1 + depth)))

    def crossing_pairs(self, buckets: DataFrame, min_percent: int) -> DataFrame:
        """Return cross-component candidate pairs ``a < b`` that share a bucket and may be ``min_percent`` similar.

        ``buckets`` is the output of `find_multi_component_buckets`. Only leaves outside a bucket's largest component
        probe for matches, so a duplicate cluster is never joined with itself. A pair is emitted only by the first
        tree in which it shares a root bucket.
        """
        probes = buckets.filter("component != largest").select(
            "region", struct("*").alias("x")
        )
        x, y = col("x"), col("y")
        max_overlap = least(x["n_shingles"], y["n_shingles"])
        num_bits = 64 * self._parity_words
        hamming_distance = sum(
            bit_count(x["parities"][n].bitwiseXOR(y["parities"][n]))
            for n in range(self._parity_words)
        )
        # b-bit MinHash (Li and Koenig, 2010): half of unequal digits differ in their lowest bit. Allow six sigma.
        flip_rate = (1 - min_percent / 100) / 2
        is_candidate = (
            ((y["component"] == y["largest"]) | (x["component"] < y["component"]))
            & (
                100 * max_overlap
                >= min_percent * greatest(x["n_shingles"], y["n_shingles"])
            )
            & (
                lit(hamming_distance)
                <= num_bits * flip_rate
                + 6 * math.sqrt(num_bits * flip_rate * (1 - flip_rate))
            )
            & ~arrays_overlap(x["earlier"], y["earlier"])
        )
        pairs = probes.join(
            buckets.select("region", struct("*").alias("y")), "region"
        ).filter(is_candidate)
        return pairs.select(
            least(x["node"], y["node"]).alias("a"),
            greatest(x["node"], y["node"]).alias("b"),
        )


def find_multi_component_buckets(leaves: DataFrame, bucket_col: str) -> DataFrame:
    """Return the leaves whose bucket, keyed by ``bucket_col``, contains more than one ``component``.

    Adds the bucket's ``largest`` component, its number of ``leaves`` and its cross-component ``pairs_per_leaf``.
    """
    size = col("count").cast("double")
    component_counts = (
        leaves.groupBy(bucket_col, "component").count().groupBy(bucket_col)
    )
    bucket_stats = component_counts.agg(
        F.max(struct("count", "component"))["component"].alias("largest"),
        F.sum("count").alias("leaves"),
        ((F.sum(size) - F.sum(size * size) / F.sum(size)) / 2).alias("pairs_per_leaf"),
        count("*").alias("components"),
    )
    multi_component = bucket_stats.filter("components > 1").drop("components")
    return lookup(
        leaves.drop(*multi_component.columns[1:]),
        multi_component,
        bucket_col,
        how="inner",
    )
