"""Data quality metrics for review exports, and review helpfulness rankings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.analytics.baskets import has_keys, filter_reviews_with_keys
from tallyard.analytics.review_texts import is_rated
from tallyard.functions.clock import is_valid_epoch_seconds
from tallyard.functions.shares import wilson_interval
from tallyard.operators.ranking import top_k
from tallyard.operators.skew import salted_join
from tallyard.workspace import materialize_with_count


def has_valid_votes() -> Column:
    """Check that both vote counts are non-null and helpful votes are between 0 and total votes."""
    return F.col("helpfulness_numerator").between(0, F.col("helpfulness_denominator"))


def quality_metrics_by_export(reviews: DataFrame) -> DataFrame:
    """Count rows with a missing or invalid key, score, vote count or time, per export.

    ``repeated_rows`` counts duplicates of a (user, product) key already seen in the same or an
    earlier export, which add nothing to a basket. A row can count towards multiple metrics.
    """
    checks = {
        "no_key_rows": has_keys(),
        "bad_score_rows": is_rated(),
        "bad_vote_rows": has_valid_votes(),
        "bad_time_rows": is_valid_epoch_seconds(F.col("review_time")),
    }
    counts_by_key = reviews.groupBy("user_id", "product_id", "load_date").agg(
        F.count("*").alias("total_rows"),
        *(
            (F.count("*") - F.count_if(is_valid)).alias(name)
            for name, is_valid in checks.items()
        ),
    )
    key_window = Window.partitionBy("user_id", "product_id").orderBy("load_date")
    new_rows = (F.row_number().over(key_window) == 1).cast("int")
    repeated_rows = F.when(has_keys(), F.col("total_rows") - new_rows).otherwise(0)
    return (
        counts_by_key.withColumn("repeated_rows", repeated_rows)
        .groupBy("load_date")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("total_rows", *checks, "repeated_rows")
            )
        )
    )


def find_product_id_variants(reviews: DataFrame) -> DataFrame:
    """Find product ids that differ from the canonical ``usual_id`` only in case or space padding.

    Pair counts do not normalize ids, so each variant's ``n_users`` are not attributed to the
    canonical product. The canonical id is the variant with the most users, with ties broken by
    the smallest id.
    """
    variants, n_variants = materialize_with_count(
        filter_reviews_with_keys(reviews)
        .groupBy("product_id")
        .agg(F.count_distinct("user_id").alias("n_users"))
        .withColumn("code", F.upper(F.trim("product_id")))
    )
    canonical_ids = top_k(
        variants, [F.desc("n_users"), "product_id"], 1, per=["code"]
    ).select(
        "code",
        F.col("product_id").alias("usual_id"),
        F.col("n_users").alias("usual_n_users"),
    )
    joined = salted_join(variants, canonical_ids, ["code"], max_rows=n_variants)
    return joined.filter(F.col("product_id") != F.col("usual_id")).drop("code")


def top_helpful_reviews(reviews: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` most helpful reviews per product, among those with any helpful votes.

    ``helpfulness`` is the lower bound of the 95% Wilson interval for the helpful vote ratio, so 40
    of 50 ranks above 1 of 1. It is compared to nine decimals, with ties broken by the lowest id.
    """
    helpful_votes = F.col("helpfulness_numerator")
    total_votes = F.col("helpfulness_denominator")
    helpfulness, _ = wilson_interval(helpful_votes, total_votes)
    candidates = reviews.filter(
        (F.col("product_id") != "") & has_valid_votes() & (helpful_votes > 0)
    )
    scored = candidates.select(
        "product_id",
        "review_id",
        helpful_votes.alias("n_helped"),
        total_votes.alias("n_votes"),
        helpfulness.alias("helpfulness"),
    )
    return top_k(
        scored, [F.round("helpfulness", 9).desc(), "review_id"], k, per=["product_id"]
    )
