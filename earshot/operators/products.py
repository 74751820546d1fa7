"""Exact top-k maximum inner product search (MIPS) with norm-based pruning.

An inner product is bounded by the product of the two norms. Items are therefore scanned in descending norm order, and
a query terminates once that bound falls below its k-th best score (Teflioudi, Gemulla and Mykytiuk, 2015).
If all items have the same norm, every pair is still scored, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    asc,
    col,
    desc,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    size,
    sqrt,
    when,
)

from earshot.operators.ranking import with_global_row_number
from earshot.runtime import materialize

_CANDIDATES_SCHEMA = "query bigint, needed bigint, features array<float>, bar float, items array<bigint>, scores array<float>"
_QUERIES_PER_GROUP = 50_000
_QUERY_BATCH_SIZE = 2_048
_ITEM_BATCH_SIZE = 512
# Keeps the upper bound valid when a score is rounded up to single precision.
_TOLERANCE_FACTOR = 1 + 1e-6


def top_k_inner_products(
    queries: DataFrame, items: DataFrame, block_size: int = 32_768
) -> DataFrame:
    """Return ``query``, ``item`` and ``score`` for at least the top ``needed`` items of each query.

    ``queries`` has ``query``, ``needed`` and ``features``; ``items`` has ``item`` and ``features``. Both ids are
    unique integers, and ties are broken by lowest item id. The first item block is broadcast; each later block is
    cogrouped with only the queries that have not pruned it.
    """
    ranked = with_global_row_number(
        items.withColumn("length", _l2_norm()), [desc("length"), asc("item")]
    )
    blocks = materialize(
        ranked.withColumn("block", expr(f"int((position - 1) DIV {block_size})"))
    )
    max_norms = [
        norm
        for _, norm in sorted(blocks.groupBy("block").agg(F.max("length")).collect())
    ]
    first_block = queries.sparkSession.sparkContext.broadcast(
        blocks.filter("block = 0").toArrow()
    )
    search_block = _make_block_searcher()

    def search_first_block(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from search_block(pa.table(batch), first_block.value).to_batches()

    initial_queries = queries.selectExpr(
        "bigint(query)", "bigint(needed)", "features", "float('-inf') AS bar"
    )
    candidates = initial_queries.filter(lit(bool(max_norms))).mapInArrow(
        search_first_block, _CANDIDATES_SCHEMA
    )
    if len(max_norms) > 1:
        unpruned_norms = F.filter(
            lit(max_norms[1:]),
            lambda norm: norm * col("length") * _TOLERANCE_FACTOR >= col("bar"),
        )
        candidates = candidates.withColumn("length", _l2_norm()).withColumn(
            "open_blocks", size(unpruned_norms)
        )
        candidates = materialize(
            candidates.withColumn(
                "features", when(col("open_blocks") > 0, col("features"))
            )
        )
        active_queries = candidates.filter("open_blocks > 0").drop("items", "scores")
        group_id = pmod(
            F.hash("query"), lit(active_queries.count() // _QUERIES_PER_GROUP + 1)
        )
        block_queries = active_queries.withColumn(
            "block", explode(sequence(lit(1), "open_blocks"))
        )
        block_queries = block_queries.withColumn("group", group_id)
        replicated_blocks = blocks.join(
            materialize(block_queries.select("block", "group").distinct()), "block"
        )
        cogrouped = block_queries.groupBy("block", "group").cogroup(
            replicated_blocks.groupBy("block", "group")
        )
        candidates = candidates.drop("length", "open_blocks").unionByName(
            cogrouped.applyInArrow(search_block, _CANDIDATES_SCHEMA)
        )
    scored_pairs = candidates.select(
        "query", inline(arrays_zip("items", "scores")).alias("item", "score")
    )
    return scored_pairs.filter(col("score") > float("-inf"))


def _l2_norm() -> Column:
    return sqrt(
        aggregate("features", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def _make_block_searcher() -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build a function that finds each query's top items in one block. It is nested so that it is pickled by value."""

    def to_feature_matrix(table: pa.Table) -> np.ndarray:
        return (
            table["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), -1)
            .astype(np.float64)
        )

    def search_block(queries: pa.Table, block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        item_ids = block["item"].to_numpy()
        item_norms = block["length"].to_numpy()
        item_vectors = to_feature_matrix(block)

        def search_batch(batch: pa.Table) -> pa.Table:
            query_vectors = to_feature_matrix(batch)
            k_values = batch["needed"].to_numpy()
            thresholds = batch["bar"].to_numpy().copy()
            query_norms = np.linalg.norm(query_vectors, axis=1) * _TOLERANCE_FACTOR
            max_k = min(k_values.max(), len(item_ids) + 1)
            kth_idx = np.minimum(k_values, max_k) - 1
            top_scores = np.full((len(batch), max_k), -np.inf, np.float32)
            top_ids = np.zeros((len(batch), max_k), np.int64)
            step = max(_ITEM_BATCH_SIZE, max_k)
            for start in range(0, len(item_ids), step):
                active_idx = np.flatnonzero(
                    query_norms * item_norms[start] >= thresholds
                )
                if not len(active_idx):
                    break
                scores = (
                    query_vectors[active_idx] @ item_vectors[start : start + step].T
                ).astype(np.float32)
                min_scores = thresholds[active_idx]
                if start == 0 and max_k <= scores.shape[1]:
                    min_scores = np.maximum(
                        min_scores, np.partition(scores, -max_k, axis=1)[:, -max_k]
                    )
                row, column = np.nonzero(scores >= min_scores[:, None])
                updated_idx = np.unique(active_idx[row])
                query_idx = np.concatenate([updated_idx.repeat(max_k), active_idx[row]])
                candidate_scores = np.concatenate(
                    [top_scores[updated_idx].ravel(), scores[row, column]]
                )
                candidate_ids = np.concatenate(
                    [top_ids[updated_idx].ravel(), item_ids[start + column]]
                )
                order = np.lexsort((candidate_ids, -candidate_scores, query_idx))
                selected_idx = order[
                    np.searchsorted(query_idx[order], updated_idx)[:, None]
                    + np.arange(max_k)
                ]
                top_scores[updated_idx], top_ids[updated_idx] = (
                    candidate_scores[selected_idx],
                    candidate_ids[selected_idx],
                )
                thresholds[updated_idx] = np.maximum(
                    thresholds[updated_idx],
                    top_scores[updated_idx, kth_idx[updated_idx]],
                )
            top_k_mask = np.arange(max_k) <= kth_idx[:, None]
            offsets = np.append(0, np.cumsum(kth_idx + 1))
            list_arrays = [
                pa.ListArray.from_arrays(offsets, values[top_k_mask])
                for values in (top_ids, top_scores)
            ]
            input_cols = ["query", "needed", "features"]
            return pa.table(
                [*batch.select(input_cols).columns, pa.array(thresholds), *list_arrays],
                [*input_cols, "bar", "items", "scores"],
            )

        # Batch queries with similar k together, so that one large k does not inflate the buffers of all the others.
        k_buckets = np.ceil(np.log2(queries["needed"].to_numpy())).astype(int)
        results = []
        for bucket in np.unique(k_buckets):
            bucket_queries = queries.filter(pa.array(k_buckets == bucket))
            batch_size = int(
                np.clip(
                    _QUERY_BATCH_SIZE * _ITEM_BATCH_SIZE >> bucket, 1, _QUERY_BATCH_SIZE
                )
            )
            results += [
                search_batch(bucket_queries.slice(start, batch_size))
                for start in range(0, len(bucket_queries), batch_size)
            ]
        return pa.concat_tables(results)

    return search_block
