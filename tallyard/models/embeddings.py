"""Product embeddings that place products with similar users close together.

Product vectors are initialized randomly. Each iteration sets every basket to the mean of its
products, then every product to the mean of its baskets. After a few iterations the vectors are a
random projection of each product's short random-walk distribution (Chen et al., "Fast and accurate
network embeddings via very sparse random projection", 2019), so two products can be similar without
sharing a user. No pairs are generated: cost is linear in the memberships, even for huge baskets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.functions.shares import hash_draw
from tallyard.operators.pairs import Baskets
from tallyard.operators.ranking import top_k
from tallyard.workspace import materialize

# Distances from the global mean below this tolerance are floating-point noise.
NOISE_LEVEL = 1e-12


def compute_product_embeddings(
    baskets: Baskets, n_dims: int = 32, steps: int = 4, seed: int = 0
) -> DataFrame:
    """Return ``product_id``, ``n_users`` and an L2-normalized ``vector`` for each product.

    The vector is null if the product shares no basket with another. The dot product of two vectors
    is their cosine similarity. Vectors are mean-centred, because the global mean only reflects the
    best sellers that every random walk visits.
    """
    hot_baskets = baskets.groups.hot
    hot_items = baskets.hot_items
    multi_item_baskets = baskets.groups.sizes.filter(F.col("_size") > 1)
    members = materialize(
        hot_baskets.join(baskets.members, multi_item_baskets, ["basket"], "semi")
    )

    axes = [f"axis_{index}" for index in range(n_dims)]
    mean_aggs = [(F.sum(axis) / F.count("*")).alias(axis) for axis in axes]
    random_init = {
        axis: hash_draw(F.lit(f"{seed} {axis}"), "item") - 0.5 for axis in axes
    }
    member_vectors = members.withColumns(random_init)
    # Averaging preserves the global mean, so it can be computed up front.
    global_mean = F.lit(
        [value or 0.0 for value in member_vectors.agg(*mean_aggs).first()]
    )
    for _ in range(steps):
        centroids = member_vectors.groupBy("basket").agg(*mean_aggs)
        products = (
            hot_baskets.join(members, centroids, ["basket"])
            .groupBy("item")
            .agg(*mean_aggs)
        )
        member_vectors = hot_items.join(members, products, ["item"])

    raw_vector = F.array(*axes)
    centred = F.zip_with(raw_vector, global_mean, lambda value, mean: value - mean)
    direction = F.when(_l2_norm(centred) > NOISE_LEVEL, centred).otherwise(raw_vector)
    vectors = (
        products.select("item", direction.alias("direction"))
        .withColumn("length", _l2_norm(F.col("direction")))
        .select("item", F.transform("direction", lambda value: value / F.col("length")))
    )
    return (
        baskets.supports()
        .join(vectors, "item", "left")
        .toDF("product_id", "n_users", "vector")
    )


def find_related_products(
    vectors: DataFrame, product_id: str | int, k: int = 10
) -> DataFrame:
    """Return a product's ``k`` nearest neighbours by cosine ``similarity``, in a single scan.

    Excludes the product itself. The result is empty if the product has no vector.
    """
    is_query = F.col("product_id") == product_id
    query_vector = vectors.filter(is_query).select("vector").scalar()
    candidates = vectors.filter(~is_query).withColumn("given", query_vector)
    scored = candidates.select(
        "product_id", _dot(F.col("vector"), F.col("given")).alias("similarity")
    )
    return top_k(scored, [F.desc("similarity"), "product_id"], k).dropna()


def _dot(left: Column, right: Column) -> Column:
    products = F.zip_with(left, right, lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def _l2_norm(vector: Column) -> Column:
    return F.sqrt(_dot(vector, vector))
