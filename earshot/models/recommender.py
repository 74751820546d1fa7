"""Personalised podcast recommendations using collaborative filtering."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    sequence,
)

from earshot.models.evaluation import Backtest, get_training_cutoff
from earshot.operators.joins import lookup
from earshot.operators.products import top_k_inner_products
from earshot.operators.ranking import top_k, with_global_row_number
from earshot.operators.reshape import union_by_name
from earshot.runtime import materialize
from earshot.transforms.events import is_listen

_USER_ITEM_KEY = ("user_id", "podcast_id")


def recommend_podcasts(
    events: DataFrame, k: int = 5, holdout_days: int = 14, num_factors: int = 64
) -> Backtest:
    """Recommend ``k`` unheard podcasts to each user who listened before the last ``holdout_days``.

    The model is a matrix factorisation for implicit feedback (Hu, Koren and Volinsky, 2008). It is trained on all
    user-podcast pairs, with confidence increasing with the days listened. The hit rate is the fraction of users with
    a new podcast in the holdout who tried a recommended one. The baseline recommends the most popular unheard podcasts.
    """
    listens = events.filter(is_listen() & col("podcast_id").isNotNull())
    listen_days = materialize(listens.select(*_USER_ITEM_KEY, "event_date").distinct())
    is_training = col("event_date") <= get_training_cutoff(listen_days, holdout_days)
    pairs = materialize(
        listen_days.groupBy(*_USER_ITEM_KEY).agg(count_if(is_training).alias("days"))
    )
    train_pairs = pairs.filter(col("days") > 0)
    holdout_pairs = pairs.filter(col("days") == 0)

    listener_counts = train_pairs.groupBy("podcast_id").count()
    podcasts = materialize(
        with_global_row_number(
            listener_counts, [desc("count"), asc("podcast_id")]
        ).drop("count")
    )
    # For a user who has heard n podcasts, the top n + k candidates always include the top k unheard ones.
    users = train_pairs.groupBy("user_id").agg((count("*") + k).alias("needed"))
    users = materialize(with_global_row_number(users, [col("user_id")], "user_no"))

    def select_top_unheard(candidates: DataFrame) -> DataFrame:
        unheard = lookup(
            lookup(candidates, podcasts, "position", how="inner"),
            train_pairs,
            *_USER_ITEM_KEY,
            how="anti",
        )
        return top_k(unheard, k, [desc("score"), asc("podcast_id")], per=["user_id"])

    popularity_ranks = users.select(
        "user_id", explode(sequence(lit(1), "needed")).alias("position")
    )
    baseline_recs = select_top_unheard(
        popularity_ranks.withColumn("score", 1 / col("position"))
    )
    ratings = lookup(lookup(train_pairs, users, "user_id"), podcasts, "podcast_id")
    model_recs = (
        baseline_recs
        if users.isEmpty()
        else materialize(
            select_top_unheard(_recommend_by_factorisation(ratings, users, num_factors))
        )
    )
    hit_rates = _compute_hit_rates(
        lookup(holdout_pairs, podcasts, "podcast_id", how="semi"),
        model_recs,
        baseline_recs,
    )
    return Backtest(
        model_recs.select("user_id", "rank_no", "podcast_id", "score"),
        "hit rate",
        *hit_rates,
    )


def _recommend_by_factorisation(
    ratings: DataFrame, users: DataFrame, num_factors: int
) -> DataFrame:
    """Fit ALS and return the ``position`` and ``score`` of at least the top ``needed`` podcasts per user."""
    num_blocks = ratings.sparkSession.sparkContext.defaultParallelism
    examples = ratings.selectExpr("user_no", "position", "log1p(days) AS rating")
    # Floating-point sums depend on row order, so sort to keep results deterministic.
    examples = examples.repartition(num_blocks, "user_no").sortWithinPartitions(
        "user_no", "position"
    )
    als = ALS(
        rank=num_factors,
        implicitPrefs=True,
        alpha=10,
        regParam=1.0,
        userCol="user_no",
        itemCol="position",
        seed=0,
    )
    model = als.setNumBlocks(num_blocks).fit(examples)

    user_factors = model.userFactors.toDF("query", "features").join(
        users.selectExpr("user_no AS query", "needed"), "query"
    )
    top_items = top_k_inner_products(
        user_factors, model.itemFactors.toDF("item", "features")
    ).toDF("user_no", "position", "score")
    return lookup(top_items, users, "user_no").select("user_id", "position", "score")


def _compute_hit_rates(
    holdout_pairs: DataFrame, model_recs: DataFrame, baseline_recs: DataFrame
) -> tuple[float | None, float | None]:
    """Return the model and baseline hit rates over users who have both recommendations and holdout listens."""
    sources = {"tried": holdout_pairs, "model": model_recs, "baseline": baseline_recs}
    source_flags = union_by_name(
        df.select("user_id", "podcast_id", lit(1).alias(name))
        for name, df in sources.items()
    )
    pairs = (
        source_flags.fillna(0)
        .groupBy("user_id", "podcast_id")
        .agg(*[F.max(name).alias(name) for name in sources])
    )
    user_hits = pairs.groupBy("user_id").agg(
        expr("max(tried) * max(model) = 1 AS is_tested"),
        expr("max(tried * model) AS model_hit"),
        expr("max(tried * baseline) AS baseline_hit"),
    )
    return tuple(
        user_hits.filter("is_tested").agg(avg("model_hit"), avg("baseline_hit")).first()
    )
