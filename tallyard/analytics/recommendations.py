"""Product recommendations based on co-occurrence, with offline evaluation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.analytics.baskets import get_first_review_times
from tallyard.operators.pairs import Baskets, symmetrize_pairs
from tallyard.operators.ranking import add_global_rank, top_k
from tallyard.workspace import materialize


def recommend(
    baskets: Baskets, k: int = 5, neighbours_per_product: int = 20
) -> DataFrame:
    """Recommend the top ``k`` unseen products for each user.

    Each product in a user's basket contributes its most frequent neighbours as candidates, and
    ``strength`` sums their pair counts. The user's own products are unioned into the same
    aggregation with a null count, which flags them for exclusion.
    """
    pairs = symmetrize_pairs(baskets.pair_counts(), "item", "partner")
    neighbours = top_k(
        pairs, [F.desc("n"), "partner"], neighbours_per_product, ["item"]
    )
    contributions = baskets.hot_items.join(baskets.members, neighbours, ["item"])
    combined = contributions.select(
        "basket", F.col("partner").alias("item"), "n"
    ).unionByName(baskets.members, allowMissingColumns=True)
    candidates = (
        combined.groupBy(
            F.col("basket").alias("user_id"), F.col("item").alias("product_id")
        )
        .agg(F.sum("n").alias("strength"), F.bool_or(F.isnull("n")).alias("owned"))
        .filter(~F.col("owned"))
        .drop("owned")
    )
    return top_k(candidates, [F.desc("strength"), "product_id"], k, ["user_id"])


def evaluate_hit_rates(reviews: DataFrame, k: int = 5) -> DataFrame:
    """Compute the hit rate at ``k`` per ``method`` using a leave-last-out split.

    The latest product is held out for each user with at least two, with ties broken by highest id.
    ``pairs`` runs :func:`recommend` on the training set. ``best_sellers`` is the popularity baseline,
    which ranks products by user count. Both exclude products in the user's training basket.
    """
    first_reviews = materialize(get_first_review_times(reviews))
    users = first_reviews.groupBy("basket").agg(
        F.count("*").alias("n"), F.max(F.struct("t", "item"))["item"].alias("item")
    )
    holdout = materialize(users.filter(F.col("n") > 1).drop("n"))
    train = Baskets(first_reviews.drop("t").join(holdout, ["basket", "item"], "anti"))

    recommendations = recommend(train, k).select("user_id", "product_id", "rank")
    holdout_ranks = holdout.join(
        recommendations.toDF("basket", "item", "rank"), ["basket", "item"], "left"
    )
    holdout_ranks = holdout_ranks.join(
        _best_seller_ranks(train, holdout), "basket", "left"
    )
    hit_conditions = {
        "pairs": F.col("rank").isNotNull(),
        "best_sellers": F.col("place") <= k,
    }
    return (
        holdout_ranks.withColumns(hit_conditions)
        .unpivot([], list(hit_conditions), "method", "hit")
        .groupBy("method")
        .agg(F.count("*").alias("n_users"), F.count_if("hit").alias("n_hits"))
        .withColumn("hit_rate", F.col("n_hits") / F.col("n_users"))
    )


def _best_seller_ranks(train: Baskets, holdout: DataFrame) -> DataFrame:
    """Return each held-out product's popularity rank (``place``) among its user's unseen products."""
    ranks = add_global_rank(train.supports(), [F.desc("support"), "item"]).select(
        "item", "rank"
    )
    holdout_ranks = train.hot_items.join(
        holdout, ranks.toDF("item", "wanted"), ["item"]
    ).drop("item")
    train_ranks = train.hot_items.join(train.members, ranks, ["item"])
    adjusted_rank = F.col("wanted") - F.count_if(F.col("rank") < F.col("wanted"))
    joined = train.groups.hot.join(train_ranks, holdout_ranks, ["basket"])
    return joined.groupBy("basket", "wanted").agg(adjusted_rank.alias("place"))
