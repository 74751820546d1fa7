"""Listener affinity: transitions between episodes and audience overlap between podcasts."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, try_divide

from earshot.functions.times import DAY, seconds_between
from earshot.operators.graph import connected_components, page_rank
from earshot.operators.joins import lookup
from earshot.operators.overlap import find_similar_sets
from earshot.operators.sequences import with_previous
from earshot.runtime import materialize
from earshot.transforms.events import is_listen, is_play

MIN_SHARED_LISTENERS = 5
MIN_JACCARD = Fraction(1, 10)


def get_episode_transitions(events: DataFrame, max_gap_seconds: int = DAY) -> DataFrame:
    """Pair each user's consecutive plays of different episodes within ``max_gap_seconds``, ignoring duplicates."""
    plays = (
        events.filter(is_play()).select("user_id", "event_ts", "episode_id").distinct()
    )
    is_within_gap = seconds_between("previous.event_ts", "event_ts") <= max_gap_seconds
    return (
        with_previous(plays, ["user_id"], "event_ts", ties=["episode_id"])
        .filter(is_within_gap & (col("previous.episode_id") != col("episode_id")))
        .selectExpr(
            "user_id",
            "previous.episode_id AS from_episode_id",
            "episode_id AS to_episode_id",
        )
    )


def next_episode_flows(events: DataFrame, max_gap_seconds: int = DAY) -> DataFrame:
    """Count transitions and distinct users per episode pair, with the pair's share of outgoing transitions."""
    transitions = get_episode_transitions(events, max_gap_seconds)
    flows = transitions.groupBy("from_episode_id", "to_episode_id").agg(
        count("*").alias("move_count"), count_distinct("user_id").alias("listeners")
    )
    exit_counts = transitions.groupBy("from_episode_id").agg(count("*").alias("exits"))
    flows_with_exits = lookup(flows, exit_counts, "from_episode_id")
    return flows_with_exits.withColumn(
        "move_share", try_divide("move_count", "exits")
    ).drop("exits")


def episode_flow_rank(
    events: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute each episode's PageRank in the transition graph, with edges weighted by transition count."""
    edges = (
        get_episode_transitions(events)
        .groupBy("from_episode_id", "to_episode_id")
        .count()
    )
    return page_rank(edges, damping, tolerance).toDF("episode_id", "score")


def get_podcast_listeners(events: DataFrame) -> DataFrame:
    """Return the distinct (``podcast_id``, ``user_id``) pairs from listens with a non-null ``podcast_id``."""
    return (
        events.filter(is_listen() & col("podcast_id").isNotNull())
        .select("podcast_id", "user_id")
        .distinct()
    )


def podcast_audience_overlap(
    events: DataFrame,
    min_shared: int = MIN_SHARED_LISTENERS,
    min_jaccard: Fraction = MIN_JACCARD,
) -> DataFrame:
    """Return podcast pairs with at least ``min_shared`` common listeners and ``min_jaccard`` Jaccard similarity."""
    pairs = find_similar_sets(
        materialize(get_podcast_listeners(events)), min_shared, min_jaccard
    )
    return pairs.selectExpr(
        "set_a AS podcast_a",
        "set_b AS podcast_b",
        "size_a AS listeners_a",
        "size_b AS listeners_b",
        "shared AS shared_listeners",
        "shared / (size_a + size_b - shared) AS jaccard",
    )


def podcast_communities(
    events: DataFrame,
    min_shared: int = MIN_SHARED_LISTENERS,
    min_jaccard: Fraction = MIN_JACCARD,
) -> DataFrame:
    """Assign each podcast to a connected component of the audience overlap graph, identified by its lowest id."""
    podcast_listeners = materialize(get_podcast_listeners(events))
    edges = find_similar_sets(podcast_listeners, min_shared, min_jaccard).select(
        "set_a", "set_b"
    )
    components = connected_components(edges).toDF("podcast_id", "community_id")
    community_sizes = components.groupBy("community_id").agg(
        count("*").alias("community_size")
    )
    podcasts = podcast_listeners.select("podcast_id").distinct()
    return podcasts.join(
        lookup(components, community_sizes, "community_id"), "podcast_id", "left"
    ).select(
        "podcast_id",
        coalesce("community_id", "podcast_id").alias("community_id"),
        coalesce("community_size", lit(1)).alias("community_size"),
    )
