"""Iterative graph algorithms over edge tables.

Each iteration is materialized to shared storage to truncate the lineage, and released once the next is written.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from earshot.operators.joins import lookup
from earshot.operators.reshape import union_by_name
from earshot.runtime import materialize, release_materialized

_STEPS_PER_PASS = 4


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``vertex``.

    ``edges`` has three columns: source, target and a positive weight. Dangling vertices always teleport.
    Scores sum to 1, and each has a relative error of at most ``tolerance``.

    Scores are proportional to the solution of ``visits = 1 + damping * inflow``. If one step of that equation
    changes no value by more than r, each has a relative error of at most r, which gives the convergence criterion.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must lie in [0, 1) and tolerance must be positive")
    edges = materialize(edges.toDF("source", "target", "weight"))
    endpoints = [
        edges.select(col("source").alias("vertex"), col("weight").alias("outgoing")),
        edges.select(col("target").alias("vertex"), col("weight").alias("visits")),
    ]
    agg_exprs = [
        F.sum("outgoing").alias("outgoing"),
        coalesce(F.sum("visits"), lit(0.0)).alias("visits"),
    ]
    state = materialize(
        union_by_name(endpoints)
        .groupBy("vertex")
        .agg(*agg_exprs, lit(float("inf")).alias("before"))
    )
    while True:
        visits = col("visits")
        num_vertices, total_visits, teleport_mass, max_delta = state.agg(
            F.count("*"),
            F.sum(visits),
            F.sum(
                when(col("outgoing").isNull(), visits).otherwise((1 - damping) * visits)
            ),
            F.max(F.abs(visits - col("before"))),
        ).first()
        if not num_vertices or max_delta <= tolerance / (2 + tolerance):
            return state.select(
                "vertex", try_divide(visits, lit(total_visits)).alias("score")
            )
        # At convergence the teleport mass equals the vertex count. Rescaling to match it speeds up convergence.
        previous_state = state
        state = state.withColumn("visits", visits * (num_vertices / teleport_mass))
        teleports = state.select("vertex", "outgoing", lit(1.0).alias("visits"))
        for step in range(1, _STEPS_PER_PASS + 1):
            contribs = [teleports, _propagate_visits(edges, state, damping)]
            if step < _STEPS_PER_PASS:
                state = union_by_name(contribs).groupBy("vertex").agg(*agg_exprs)
            else:
                contribs.append(state.select("vertex", visits.alias("before")))
                state = materialize(
                    union_by_name(contribs)
                    .groupBy("vertex")
                    .agg(*agg_exprs, F.sum("before").alias("before"))
                )
        release_materialized(previous_state)


def _propagate_visits(edges: DataFrame, state: DataFrame, damping: float) -> DataFrame:
    rate = try_divide(damping * col("visits"), "outgoing")
    flows = lookup(
        edges, state.select(col("vertex").alias("source"), rate.alias("rate")), "source"
    )
    return flows.select(
        col("target").alias("vertex"), (col("weight") * col("rate")).alias("visits")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``vertex`` with its connected ``component``, identified by the component's smallest vertex.

    ``edges`` has two columns and is treated as undirected. Uses randomised contraction (Bögeholz, Brand and
    Todor, 2020): each iteration merges every vertex into its neighbour with the lowest hash, which shrinks any
    graph by a constant factor. Long chains therefore take a logarithmic number of iterations.
    """
    remaining_edges = materialize(edges.toDF("a", "b"))
    mappings = []
    for seed in count():
        symmetric_edges = remaining_edges.unionByName(remaining_edges.toDF("b", "a"))
        min_hash = least(
            *[
                struct(xxhash64(side, lit(seed)).alias("h"), col(side).alias("v"))
                for side in "ab"
            ]
        )
        mapping = materialize(
            symmetric_edges.groupBy(col("a").alias("vertex")).agg(
                F.min(min_hash)["v"].alias("root")
            )
        )
        mappings.append(mapping)
        mapped_edges = lookup(
            lookup(remaining_edges, mapping.toDF("a", "root_a"), "a"),
            mapping.toDF("b", "root_b"),
            "b",
        )
        previous_edges = remaining_edges
        remaining_edges = materialize(
            mapped_edges.filter(col("root_a") != col("root_b"))
            .select(
                least("root_a", "root_b").alias("a"),
                greatest("root_a", "root_b").alias("b"),
            )
            .distinct()
        )
        release_materialized(previous_edges)
        if remaining_edges.isEmpty():
            break

    roots = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        resolved = lookup(mapping, roots.toDF("root", "final_root"), "root")
        roots = resolved.select("vertex", coalesce("final_root", "root").alias("root"))
    roots = materialize(roots)
    release_materialized(remaining_edges, *mappings)
    component_ids = roots.groupBy("root").agg(F.min("vertex").alias("component"))
    return lookup(roots, component_ids, "root").select("vertex", "component")
