"""Near-duplicate detection with an LSH forest. Every edge is verified against the two full shingle sets.

Documents with identical shingle sets collapse into one *node*. Each node is first compared with its nearest
neighbours in the trees, which connects most of a group at a cost linear in its size. Root buckets that still span
multiple components are then searched for cross-component pairs: sparse buckets exhaustively, and skewed buckets by
descending deeper and checking the remaining neighbours. Anything still unresolved in a skewed bucket goes through an
exact blockwise search. No candidate is dropped.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    first,
    isnull,
    min_by,
    monotonically_increasing_id,
    struct,
    to_json,
    xxhash64,
)

from earshot.llm.components import components
from earshot.llm.crowds import link_skewed_buckets
from earshot.llm.forest import LshForest, find_multi_component_buckets
from earshot.llm.frames import (
    with_batch_columns,
    broadcast_if_small,
    row_key,
    flat_map_batches,
    text_column,
)
from earshot.llm.minhash import ShingleSets, meets_jaccard_threshold
from earshot.operators.joins import lookup
from earshot.operators.ranking import top_k
from earshot.runtime import intermediate_results, materialize

SHINGLE_WORDS = 5
MIN_PERCENT = 80

_NUM_NEAREST_NEIGHBOURS = 3
_PAIRS_PER_LEAF = 8


def _compute_signatures(
    shingle_words: int, forest: LshForest, column: pa.Array
) -> list:
    shingle_sets = ShingleSets.of(column, shingle_words)
    return [shingle_sets.sizes, shingle_sets.digests(), *forest.sign(shingle_sets)]


def _verify_candidate_pairs(
    shingle_words: int,
    min_percent: int,
    texts_a: pa.Array,
    texts_b: pa.Array,
    a: pa.Array,
    b: pa.Array,
) -> list[pa.Array]:
    sets_a, sets_b = (
        ShingleSets.of(column, shingle_words) for column in (texts_a, texts_b)
    )
    is_match = meets_jaccard_threshold(
        sets_a.overlaps(sets_b), sets_a.sizes, sets_b.sizes, min_percent
    )
    return [a.filter(is_match), b.filter(is_match)]


@dataclass(frozen=True)
class _DuplicateSearch:
    shingle_words: int
    min_percent: int

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "shingle_words must be at least 1, and min_percent between 1 and 100"
            )

    @property
    def forest(self) -> LshForest:
        return LshForest.for_similarity(self.min_percent / 100)

    def classify(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``key`` and ``n_shingles``, plus the key of its group's canonical row as ``first``."""
        schema = (
            "n_shingles bigint, digest binary, signature binary, parities array<bigint>"
        )
        texts = documents.select(text_column().alias("text"), row_key().alias("key"))
        signatures = materialize(
            with_batch_columns(
                texts,
                partial(_compute_signatures, self.shingle_words, self.forest),
                schema,
            ).drop("text")
        )

        canonical_key = F.min(struct(isnull("key.doc_id"), "key"))["key"]
        signature_aggs = [
            first(name).alias(name) for name in ("n_shingles", "signature", "parities")
        ]
        distinct_sets = (
            signatures.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(canonical_key.alias("key"), *signature_aggs)
        )
        nodes = materialize(
            distinct_sets.withColumn("node", monotonically_increasing_id())
        )

        with intermediate_results() as keep:
            node_components = self._link(nodes.drop("digest"), texts)
            members = keep(
                materialize(
                    lookup(
                        nodes.select("node", "digest", "key"),
                        node_components,
                        "node",
                        how="inner",
                    )
                )
            )
        canonical_by_member = lookup(
            members,
            members.groupBy("component").agg(canonical_key.alias("first")),
            "component",
        )
        canonical_by_digest = lookup(
            nodes.select("digest", "key"),
            canonical_by_member.select("digest", "first"),
            "digest",
        )
        canonical_by_row = lookup(
            signatures,
            canonical_by_digest.select(
                "digest", coalesce("first", "key").alias("first")
            ),
            "digest",
        )
        return canonical_by_row.select(
            "key", "n_shingles", coalesce("first", "key").alias("first")
        )

    def _link(self, nodes: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the connected ``component`` of each ``node`` that has at least one edge."""
        neighbours = materialize(self.forest.neighbours(nodes))
        candidate_nodes = neighbours.select(col("a").alias("node")).distinct()
        nodes = materialize(
            lookup(
                nodes,
                broadcast_if_small(materialize(candidate_nodes)),
                "node",
                how="semi",
            )
        )
        texts = lookup(
            texts, broadcast_if_small(nodes.select("key", "node")), "key", how="inner"
        )
        texts = materialize(texts.groupBy("node").agg(first("text").alias("text")))

        weight_order = [desc("weight"), xxhash64("a", "b")]
        nearest_pairs = top_k(
            neighbours.filter("a != b"),
            _NUM_NEAREST_NEIGHBOURS,
            weight_order,
            per=["a"],
        )
        node_components = components(self._confirmed(nearest_pairs, texts)).toDF(
            "node", "component"
        )

        roots = _filter_multi_component_roots(
            self.forest.leaves(nodes.drop("key")), node_components
        )
        leaves = materialize(self.forest.descend(roots, _PAIRS_PER_LEAF))
        is_sparse = col("pairs_per_leaf") <= _PAIRS_PER_LEAF
        pairs = self.forest.crossing_pairs(
            find_multi_component_buckets(leaves, "region").filter(is_sparse),
            self.min_percent,
        )
        edges = self._confirmed(
            pairs.union(
                _filter_cross_component_pairs(
                    neighbours.filter("a < b"), node_components
                )
            ),
            texts,
        )
        node_components = components(node_components.union(edges)).toDF(
            "node", "component"
        )

        skewed_buckets = materialize(
            _filter_multi_component_roots(
                leaves.filter(~is_sparse).select("root", "node", "n_shingles"),
                node_components,
            )
        )
        if skewed_buckets.isEmpty():
            return node_components
        edges = link_skewed_buckets(
            skewed_buckets, texts, self.shingle_words, self.min_percent
        )
        return components(node_components.union(edges)).toDF("node", "component")

    def _confirmed(self, candidates: DataFrame, texts: DataFrame) -> DataFrame:
        pairs = candidates.selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        ).distinct()
        for side in "ab":
            pairs = lookup(pairs, texts.toDF(side, f"text_{side}"), side, how="inner")
        verify_pairs = partial(
            _verify_candidate_pairs, self.shingle_words, self.min_percent
        )
        return flat_map_batches(
            pairs.select("text_a", "text_b", "a", "b"),
            verify_pairs,
            "a bigint, b bigint",
        )


def _with_component(
    df: DataFrame, node_components: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    return lookup(df, node_components.toDF(node_col, output_col), node_col).withColumn(
        output_col, coalesce(output_col, node_col)
    )


def _filter_multi_component_roots(
    leaves: DataFrame, node_components: DataFrame
) -> DataFrame:
    """Add ``component`` to the leaves and keep those whose root bucket spans multiple components."""
    return find_multi_component_buckets(
        _with_component(
            leaves, broadcast_if_small(node_components), "node", "component"
        ),
        "root",
    )


def _filter_cross_component_pairs(
    pairs: DataFrame, node_components: DataFrame
) -> DataFrame:
    node_components = broadcast_if_small(node_components)
    labelled_pairs = _with_component(
        _with_component(pairs, node_components, "a", "of_a"),
        node_components,
        "b",
        "of_b",
    )
    return labelled_pairs.filter("of_a != of_b").select("a", "b")


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """Group near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Text is split on ASCII whitespace and ASCII-lowercased. Two full texts share an edge if the Jaccard similarity of
    their shingle sets is at least ``min_percent``, and groups are the connected components. A text shorter than
    ``shingle_words`` words yields one shingle; a null or blank text yields none and forms a singleton group.

    ``component_id`` is the smallest id in the group, and ``kept`` is true for rows with that id. Rows with duplicate
    ids are each grouped by their own text. A group's id is null only if all of its ids are null. Other columns are
    ignored, and empty input returns no rows.
    """
    classified = _DuplicateSearch(shingle_words, min_percent).classify(documents)
    doc_id = col("key.doc_id")
    component_id = col("first.doc_id")
    is_kept = doc_id.eqNullSafe(component_id).alias("kept")
    return classified.select(
        doc_id, "n_shingles", component_id.alias("component_id"), is_kept
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """Deduplicate to exactly one row per `group_near_duplicates` group, keeping a row with the smallest id.

    All columns are preserved. Among rows with the same id and text, the one that sorts first as JSON is kept.
    """
    with intermediate_results() as keep:
        grouped = (
            _DuplicateSearch(shingle_words, min_percent)
            .classify(documents)
            .groupBy("key")
        )
        key_counts = grouped.agg(
            count("*").alias("rows"), expr("bool_and(key = first) AS is_first")
        )
        duplicate_keys = keep(
            materialize(key_counts.filter("rows > 1 OR NOT is_first"))
        )
    keyed_rows = documents.select(row_key().alias("key"), struct("*").alias("row"))
    deduplicated = lookup(
        keyed_rows, broadcast_if_small(duplicate_keys.select("key")), "key", how="anti"
    )
    if not (tied_keys := duplicate_keys.filter("is_first").select("key")).isEmpty():
        tied_rows = lookup(keyed_rows, broadcast_if_small(tied_keys), "key", how="semi")
        deduplicated = deduplicated.union(
            tied_rows.groupBy("key").agg(min_by("row", to_json("row")))
        )
    return deduplicated.select("row.*")
