"""Product pair analytics: association rules, related products, trends and preferences."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.analytics.baskets import (
    get_first_review_times,
    get_latest_per_basket_item,
    to_timestamped_basket_items,
)
from tallyard.analytics.review_texts import is_rated
from tallyard.functions import clock
from tallyard.operators.itemsets import mine_frequent_itemsets
from tallyard.operators.pairs import PAIR_COLUMNS, Baskets, symmetrize_pairs
from tallyard.operators.ranking import top_k
from tallyard.operators.tiles import suffix_pair_columns
from tallyard.workspace import materialize


def _directed_pairs_with_support(baskets: Baskets) -> DataFrame:
    """Return co-occurring pairs in both directions, with item ``support_a`` and ``support_b``."""
    pairs = symmetrize_pairs(baskets.pair_counts(), *PAIR_COLUMNS)
    for side in "ab":
        supports = suffix_pair_columns(baskets.supports(), side)
        pairs = baskets.hot_items.join(pairs, supports, [f"item_{side}"])
    return pairs


def association_rules(baskets: Baskets, min_confidence_percent: int = 10) -> DataFrame:
    """Return ``antecedent`` -> ``consequent`` rules with their support, confidence and lift."""
    n = F.col("n")
    n_baskets = float(max(baskets.n_baskets, 1))
    meets_min_confidence = n * 100 >= F.col("support_a") * min_confidence_percent
    return (
        _directed_pairs_with_support(baskets)
        .filter(meets_min_confidence)
        .select(
            F.col("item_a").alias("antecedent"),
            F.col("item_b").alias("consequent"),
            n,
            (n / n_baskets).alias("support"),
            (n / F.col("support_a")).alias("confidence"),
            (n * n_baskets / F.expr("DOUBLE(support_a) * support_b")).alias("lift"),
        )
    )


def top_partners(baskets: Baskets, k: int = 10) -> DataFrame:
    """Return each product's top ``k`` neighbours by Jaccard, which discounts best sellers."""
    scored = _directed_pairs_with_support(baskets).select(
        F.col("item_a").alias("product_id"),
        F.col("item_b").alias("partner_id"),
        "n",
        F.expr("n / (support_a + support_b - n)").alias("similarity"),
    )
    return top_k(
        scored, [F.desc("similarity"), F.desc("n"), "partner_id"], k, ["product_id"]
    )


def top_pairs_by_year(reviews: DataFrame, k: int = 100) -> DataFrame:
    """Return the ``k`` most frequent pairs per year, with their unthresholded prior-year counts."""
    year = F.year(clock.utc_date(F.col("review_time"))).alias("review_year")
    basket_items = (
        to_timestamped_basket_items(reviews).select(year, "basket", "item").distinct()
    )
    baskets = Baskets(basket_items, scope=["review_year"])
    top_pairs = materialize(baskets.top_pairs(k))

    lookup_keys = top_pairs.select(
        F.col("review_year") - 1, F.explode(F.array(*PAIR_COLUMNS))
    )
    prior_counts = baskets.restricted_to(
        lookup_keys.toDF("review_year", "item")
    ).pair_counts(min_count=1)
    lagged_counts = prior_counts.select(
        (F.col("review_year") + 1).alias("review_year"),
        *PAIR_COLUMNS,
        F.col("n").alias("previous_n"),
    )
    joined = top_pairs.join(
        lagged_counts, ["review_year", *PAIR_COLUMNS], "left"
    ).fillna({"previous_n": 0})
    return joined.select(*top_pairs.columns, "previous_n")


def count_sequential_pairs(
    reviews: DataFrame, within_days: int = 90, min_count: int = 2
) -> DataFrame:
    """Count users who first review ``next_item`` soon after ``first_item``, with the mean delay."""
    delay = F.abs(F.col("t_b") - F.col("t_a"))
    is_in_window = delay.between(1, within_days * clock.DAY)
    time_bucket = F.floor(F.col("t") / (max(within_days, 1) * clock.DAY))
    occurrences = Baskets(get_first_review_times(reviews)).occurrences(
        min_count, where=is_in_window, band=time_bucket
    )
    return (
        occurrences.groupBy(
            F.expr("IF(t_a < t_b, item_a, item_b)").alias("first_item"),
            F.expr("IF(t_a < t_b, item_b, item_a)").alias("next_item"),
        )
        .agg(
            F.count("*").alias("n"),
            (F.sum(delay) / F.count("*") / clock.DAY).alias("mean_days"),
        )
        .filter(F.col("n") >= min_count)
    )


def get_latest_ratings(reviews: DataFrame) -> DataFrame:
    """Return the time, id and ``score`` of the latest rated review per ``basket`` and ``item``."""
    return get_latest_per_basket_item(reviews.filter(is_rated()), "score")


def pair_preferences(reviews: DataFrame, min_count: int = 2) -> DataFrame:
    """Return preference counts and the mean score difference per pair, for users who rated both."""
    ratings = Baskets(get_latest_ratings(reviews).select("basket", "item", "score"))
    score_diff = F.col("score_a") - F.col("score_b")
    return (
        ratings.occurrences(min_count)
        .groupBy(*PAIR_COLUMNS)
        .agg(
            F.count("*").alias("n"),
            F.count_if(score_diff > 0).alias("prefer_a"),
            F.count_if(score_diff < 0).alias("prefer_b"),
            F.count_if(score_diff == 0).alias("n_equal"),
            F.avg(score_diff).alias("mean_difference"),
        )
        .filter(F.col("n") >= min_count)
    )


def find_frequent_itemsets(
    baskets: Baskets, max_size: int = 4, min_count: int = 5, one_in: int = 10_000
) -> DataFrame:
    """Find itemsets with at least ``min_count`` users and support of at least ``1 / one_in``."""
    min_support_count = max(min_count, ceil(baskets.n_baskets / one_in))
    return mine_frequent_itemsets(baskets, min_support_count, max_size).select(
        "items",
        F.size("items").alias("n_items"),
        "n",
        (F.col("n") / max(baskets.n_baskets, 1)).alias("support"),
    )


def find_frequent_pairs(baskets: Baskets, one_in: int = 1_000) -> DataFrame:
    """Find pairs with a user count ``n`` of at least 2 and support of at least ``1 / one_in``.

    Only products that meet the support threshold are paired. There are at most ``one_in`` times
    the mean basket size of these, regardless of the user count, so exact counting is affordable.
    """
    return baskets.pair_counts(max(2, ceil(baskets.n_baskets / one_in)))
