"""Baseline rating prediction from user and product biases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.analytics.product_pairs import get_latest_ratings
from tallyard.analytics.review_texts import STAR_RATINGS
from tallyard.operators.skew import HotKeys
from tallyard.workspace import materialize, materialize_with_metrics

# Regularization strength: the pseudo-count of average ratings added to each user and product.
PRIOR_RATINGS = 2.0


def predict_latest_ratings(
    reviews: DataFrame, min_ratings: int = 3, n_iterations: int = 2
) -> DataFrame:
    """Hold out and predict the latest rating of each user with at least ``min_ratings`` ratings.

    A rating is modelled as the global mean plus a product bias (``appeal``) and a user bias
    (``generosity``). The biases are fitted on the remaining ratings by regularized alternating
    least squares, with one aggregation per update.
    """
    ratings = materialize(get_latest_ratings(reviews))
    users = ratings.groupBy("basket").agg(
        F.count("*").alias("n"),
        F.max_by(F.struct("item", "score"), F.struct("review_time", "review_id")).alias(
            "latest"
        ),
    )
    held_out = materialize(
        users.filter(F.col("n") >= min_ratings).select("basket", "latest.*")
    )
    training, metrics = materialize_with_metrics(
        ratings.select("basket", "item", "score").join(
            held_out, ["basket", "item"], "anti"
        ),
        n=F.count("*"),
        mean=F.avg("score"),
    )
    global_mean = metrics["mean"] or sum(STAR_RATINGS) / len(STAR_RATINGS)
    hot_users = HotKeys.of(training, ["basket"], metrics["n"])
    hot_products = HotKeys.of(training, ["item"], metrics["n"])

    def fit_bias(df: DataFrame, key: str, output_col: str, fixed_col: str) -> DataFrame:
        residual = F.col("score") - global_mean - F.col(fixed_col)
        return df.groupBy(key).agg(
            (F.sum(residual) / (F.count("*") + PRIOR_RATINGS)).alias(output_col)
        )

    with_user_bias = training.withColumn("generosity", F.lit(0.0))
    for _ in range(n_iterations):
        product_bias = materialize(
            fit_bias(with_user_bias, "item", "appeal", fixed_col="generosity")
        )
        with_product_bias = hot_products.join(training, product_bias, ["item"])
        user_bias = fit_bias(
            with_product_bias, "basket", "generosity", fixed_col="appeal"
        )
        with_user_bias = hot_users.join(training, user_bias, ["basket"])

    test_samples = hot_products.join(
        held_out.join(user_bias, "basket", "left"), product_bias, ["item"], "left"
    )
    estimate = global_mean + F.col("appeal") + F.col("generosity")
    return test_samples.fillna({"appeal": 0.0, "generosity": 0.0}).select(
        F.col("basket").alias("user_id"),
        F.col("item").alias("product_id"),
        "score",
        F.greatest(
            F.lit(STAR_RATINGS[0]), F.least(F.lit(STAR_RATINGS[-1]), estimate)
        ).alias("predicted"),
    )
