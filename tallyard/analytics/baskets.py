"""Market baskets: distinct products per user, or distinct parts per customer or order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.functions import clock
from tallyard.operators.pairs import Baskets
from tallyard.operators.skew import HotKeys


def has_keys() -> Column:
    """Check that a review has non-empty user and product ids. Ids are not normalized."""
    return (F.col("user_id") != "") & (F.col("product_id") != "")


def filter_reviews_with_keys(reviews: DataFrame) -> DataFrame:
    return reviews.filter(has_keys())


def to_basket_items(reviews: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return one row per review with both keys, as ``basket`` (user) and ``item`` (product)."""
    return filter_reviews_with_keys(reviews).select(
        F.col("user_id").alias("basket"), F.col("product_id").alias("item"), *extra_cols
    )


def to_timestamped_basket_items(reviews: DataFrame) -> DataFrame:
    """Return the basket items that have a valid ``review_time``."""
    return to_basket_items(
        reviews.filter(clock.is_valid_epoch_seconds(F.col("review_time"))),
        "review_time",
    )


def get_first_review_times(reviews: DataFrame) -> DataFrame:
    """Return the earliest review time ``t`` per ``basket`` and ``item``."""
    return (
        to_timestamped_basket_items(reviews)
        .groupBy("basket", "item")
        .agg(F.min("review_time").alias("t"))
    )


def get_latest_per_basket_item(reviews: DataFrame, value_col: str) -> DataFrame:
    """Return the time, id and ``value_col`` of the latest review per ``basket`` and ``item``.

    Null times sort earliest, and ties are broken by the highest review id.
    """
    review = F.struct("review_time", "review_id", value_col).alias("review")
    latest = (
        to_basket_items(reviews, review)
        .groupBy("basket", "item")
        .agg(F.max("review").alias("r"))
    )
    return latest.select("basket", "item", "r.*")


def build_product_baskets(reviews: DataFrame) -> Baskets:
    return Baskets(to_basket_items(reviews).distinct())


def _select_order_lines(lineitem: DataFrame) -> DataFrame:
    return lineitem.select("l_orderkey", "l_partkey").toDF("order", "item").dropna()


def build_order_baskets(lineitem: DataFrame) -> Baskets:
    return Baskets(_select_order_lines(lineitem).toDF("basket", "item").distinct())


def build_customer_baskets(orders: DataFrame, lineitem: DataFrame) -> Baskets:
    order_customers = (
        orders.select("o_orderkey", "o_custkey").toDF("order", "basket").dropna()
    )
    order_lines = _select_order_lines(lineitem)
    hot_keys = HotKeys.of(order_lines, ["order"])
    # Deduplicate before salting, since identical rows would all get the same salt.
    purchases = hot_keys.join(
        order_lines.distinct() if hot_keys else order_lines, order_customers, ["order"]
    )
    return Baskets(purchases.select("basket", "item").distinct())


def list_baskets(reviews: DataFrame, min_items: int = 2) -> DataFrame:
    """Return each user's ``items`` in ascending order, with item and review counts.

    Rows are pre-aggregated by user and product, so a user's task receives one row per item.
    """
    review_counts = (
        filter_reviews_with_keys(reviews).groupBy("user_id", "product_id").count()
    )
    baskets = review_counts.groupBy("user_id").agg(
        F.sort_array(F.collect_list("product_id")).alias("items"),
        F.count("*").alias("n_items"),
        F.sum("count").alias("n_reviews"),
    )
    return baskets.filter(F.col("n_items") >= min_items)


def size_distribution(reviews: DataFrame) -> DataFrame:
    """Count users and pairs per basket size, with the share of all pairs at that size or larger.

    N basket items yield fewer than sqrt(2 N) distinct sizes, so the unpartitioned window is cheap.
    """
    sizes = (
        to_basket_items(reviews)
        .distinct()
        .groupBy("basket")
        .agg(F.count("*").alias("n_items"))
    )
    histogram = sizes.groupBy("n_items").agg(F.count("*").alias("n_users"))
    running_window = Window.orderBy(F.desc("n_items"))
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = F.try_divide(
        F.sum("n_pairs").over(running_window), F.sum("n_pairs").over(total_window)
    )
    with_pairs = histogram.withColumn(
        "n_pairs", F.expr("n_items * (n_items - 1) DIV 2 * n_users")
    )
    return with_pairs.withColumn("pair_share_from_here", share)


def count_id_character_pairs(reviews: DataFrame, min_count: int = 2) -> DataFrame:
    """Count unordered character pairs within product ids, weighted by distinct users per product.

    "X77" yields (7, X) twice and (7, 7) once. Each product is processed once, and counts are
    derived from character frequencies rather than by enumerating pairs of positions.
    """
    products = (
        to_basket_items(reviews)
        .distinct()
        .groupBy("item")
        .agg(F.count("*").alias("n_users"))
    )

    def count_char(char: Column) -> Column:
        frequency = F.length("item") - F.length(F.replace("item", char))
        return F.struct(
            char.alias("character"), frequency.cast("bigint").alias("times")
        )

    char_counts = F.transform(
        F.sort_array(F.array_distinct(F.split("item", ""))), count_char
    )
    pairs = (
        products.select("n_users", char_counts.alias("tallies"))
        .select("*", F.posexplode("tallies").alias("place", "a"))
        .withColumn(
            "b", F.explode(F.slice("tallies", F.col("place") + 1, F.size("tallies")))
        )
    )
    n_combinations = F.expr(
        "IF(a = b, a.times * (a.times - 1) DIV 2, a.times * b.times)"
    )
    counts = pairs.groupBy(
        F.col("a.character").alias("item_a"), F.col("b.character").alias("item_b")
    ).agg(F.sum(n_combinations * F.col("n_users")).alias("n"))
    return counts.filter(F.col("n") >= max(min_count, 1))
