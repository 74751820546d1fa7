"""Connected components of similarity graphs, which mostly consist of small, dense clusters."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from earshot.llm.frames import OutputSchema
from earshot.operators.graph import connected_components
from earshot.runtime import materialize

LINKS_PER_TASK = 1_000_000


def stars(a: np.ndarray, b: np.ndarray) -> list[np.ndarray]:
    """Map each vertex of the edges (a, b) to the minimum vertex of its component, by hooking and pointer jumping."""
    vertices, edges = np.unique([a, b], return_inverse=True)
    parents = np.arange(len(vertices))
    edges = edges.reshape(2, -1)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        edges = parents[edges]
    return [vertices, vertices[parents]]


def components(edges: DataFrame) -> DataFrame:
    """Return materialized rows of ``vertex`` and ``component`` (its minimum vertex) for a two-column edge list.

    Edges are hash-partitioned into groups of about `LINKS_PER_TASK`, and each partition is reduced to star graphs.
    If there are several partitions, distributed contraction merges their results.
    """
    edges = materialize(edges.toDF("a", "b"))
    output = OutputSchema("vertex bigint, component bigint")
    num_partitions = edges.count() // LINKS_PER_TASK + 1

    def reduce_partition(partition: pa.Table) -> pa.Table:
        return output.table(stars(partition["a"].to_numpy(), partition["b"].to_numpy()))

    partitioned = edges.withColumn(
        "part", pmod(xxhash64("a", "b"), lit(num_partitions))
    )
    reduced = partitioned.groupBy("part").applyInArrow(reduce_partition, output.schema)
    return materialize(connected_components(reduced) if num_partitions > 1 else reduced)
