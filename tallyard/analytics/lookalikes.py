"""Find accounts with similar baskets, and products with overlapping users or duplicate reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.analytics.baskets import get_latest_per_basket_item, to_basket_items
from tallyard.operators.components import compute_component_labels, canonicalize_labels
from tallyard.operators.copies import map_to_canonical_baskets
from tallyard.operators.pairs import PAIR_COLUMNS, Baskets
from tallyard.operators.similarity import find_similar_baskets
from tallyard.workspace import materialize


def find_similar_users(
    baskets: Baskets, min_similarity: float = 0.5, min_shared: int = 5
) -> DataFrame:
    """Find user pairs with at least ``min_shared`` common products and ``min_similarity`` (Jaccard)."""
    similar_pairs = find_similar_baskets(baskets, min_similarity, min_shared=min_shared)
    return similar_pairs.withColumnsRenamed(
        {"basket_a": "user_a", "basket_b": "user_b"}
    )


def find_account_rings(
    baskets: Baskets, min_similarity: float = 0.5, min_shared: int = 5
) -> DataFrame:
    """Group similar users into rings, the connected components of the similar-user pairs.

    ``ring`` is the component's smallest user id and ``n_accounts`` is its size. A user with a
    duplicate basket is linked only to the canonical user, so duplicates add no similarity pairs.
    """
    canonical_map = materialize(map_to_canonical_baskets(baskets.members, min_shared))
    is_canonical = F.col("basket") == F.col("original")
    canonical_items = baskets.groups.hot.join(
        baskets.members, canonical_map.filter(is_canonical), ["basket"], "semi"
    )
    similar_pairs = find_similar_users(
        Baskets(canonical_items), min_similarity, min_shared
    )
    edges = similar_pairs.select("user_a", "user_b").union(
        canonical_map.filter(~is_canonical)
    )
    rings = canonicalize_labels(compute_component_labels(edges.toDF(*PAIR_COLUMNS)))
    return rings.select("vertex", "label", "n_members").toDF(
        "user_id", "ring", "n_accounts"
    )


def find_similar_products(
    reviews: DataFrame, min_similarity: float = 0.5, min_users: int = 5
) -> DataFrame:
    """Find product pairs whose user sets, each of size ``min_users`` or more, are Jaccard-similar."""
    users_by_product = Baskets(
        to_basket_items(reviews).distinct().toDF("item", "basket")
    )
    similar_pairs = find_similar_baskets(
        users_by_product, min_similarity, min_size=min_users
    )
    return similar_pairs.select("basket_a", "basket_b", "similarity").toDF(
        *PAIR_COLUMNS, "similarity"
    )


def find_copied_review_pairs(reviews: DataFrame, min_count: int = 2) -> DataFrame:
    """Find product pairs whose co-occurrence count ``n`` includes reviews duplicated across both.

    ``n_copied`` counts users whose latest reviews of the two products have the same time and the
    same non-empty text. A high ``copied_share`` indicates variants of one product rather than
    related products. Texts are compared by 64-bit hash to avoid shuffling them.
    """
    fingerprint = F.when(
        F.col("review_text") != "", F.xxhash64("review_time", "review_text")
    )
    latest = get_latest_per_basket_item(
        reviews.withColumn("fingerprint", fingerprint), "fingerprint"
    )
    is_duplicate = F.col("fingerprint_a") == F.col("fingerprint_b")
    return (
        Baskets(latest.select("basket", "item", "fingerprint"))
        .occurrences(min_count)
        .groupBy(*PAIR_COLUMNS)
        .agg(F.count("*").alias("n"), F.count_if(is_duplicate).alias("n_copied"))
        .filter((F.col("n") >= min_count) & (F.col("n_copied") > 0))
        .withColumn("copied_share", F.col("n_copied") / F.col("n"))
    )
