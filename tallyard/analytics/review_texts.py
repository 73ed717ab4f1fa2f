"""What reviews say: by rating, by quarter and by product. Copied reviews all count."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.analytics.words import (
    count_words,
    filter_by_min_length,
    split_words,
    word_sort_order,
)
from tallyard.functions import clock
from tallyard.operators.ranking import top_k

STAR_RATINGS = (1, 2, 3, 4, 5)


def is_rated() -> Column:
    return F.col("score").between(STAR_RATINGS[0], STAR_RATINGS[-1])


def distinctive_words_by_score(
    reviews: DataFrame, k: int = 100, min_total: int = 20
) -> DataFrame:
    """Per ``score`` the ``k`` words with the greatest ``share`` of their uses under that score."""
    occurrences = split_words(reviews.filter(is_rated()), "review_text", keep=["score"])
    by_score = [
        F.struct(
            F.lit(stars).alias("score"), F.count_if(F.col("score") == stars).alias("n")
        )
        for stars in STAR_RATINGS
    ]
    shares = (
        occurrences.groupBy("word")
        .agg(F.array(*by_score).alias("by_score"), F.count("*").alias("total_n"))
        .filter(F.col("total_n") >= min_total)
        .select("word", F.inline("by_score"), "total_n")
        .filter(F.col("n") > 0)
        .withColumn("share", F.col("n") / F.col("total_n"))
    )
    return top_k(shares, [F.desc("share"), *word_sort_order()], k, per=["score"])


def trending_words(reviews: DataFrame, k: int = 20, min_count: int = 5) -> DataFrame:
    """Per quarter the ``k`` words of the greatest ``growth``, which is n / (previous_n + 1).

    A quarter that follows one without any words is left out, since all its words would rise.
    """
    quarter = F.trunc(clock.utc_date(F.col("review_time")), "quarter")
    dated = reviews.filter(clock.is_valid_epoch_seconds(F.col("review_time")))
    dated = dated.withColumn("quarter_start", quarter)
    counts = count_words(
        split_words(dated, "review_text", ["quarter_start"]), ["quarter_start"]
    )

    history = Window.partitionBy("word").orderBy("quarter_start")
    quarter_before = F.add_months("quarter_start", -3)
    adjacent = F.lag("quarter_start").over(history) == quarter_before
    previous_n = F.when(adjacent, F.lag("n").over(history)).otherwise(0)
    # The calendar bounds this list. Summing n lets it share the shuffle of the counts.
    totals = counts.groupBy("quarter_start").agg(F.sum("n").alias("n"))
    quarters = (
        totals.filter(F.col("n") > 0).agg(F.collect_list("quarter_start")).scalar()
    )
    compared = (
        counts.withColumn("previous_n", previous_n)
        .filter((F.col("n") >= min_count) & F.array_contains(quarters, quarter_before))
        .withColumn("growth", F.col("n") / (F.col("previous_n") + 1))
    )
    return top_k(
        compared, [F.desc("growth"), *word_sort_order()], k, per=["quarter_start"]
    )


def summarize_products(reviews: DataFrame, min_length: int = 4) -> DataFrame:
    """Per product its numbers of reviews and users, its mean score and its top headline word."""
    known = reviews.filter(F.col("product_id") != "")
    figures = known.groupBy("product_id").agg(
        F.count("*").alias("n_reviews"),
        F.count_distinct(F.nullif("user_id", F.lit(""))).alias("n_users"),
        F.avg(F.when(is_rated(), F.col("score"))).alias("mean_score"),
    )
    headline_words = filter_by_min_length(
        split_words(known, "summary", ["product_id"]), min_length
    )
    leaders = top_k(
        count_words(headline_words, ["product_id"]),
        word_sort_order(),
        1,
        ["product_id"],
    )
    return figures.join(leaders, "product_id", "left").select(
        *figures.columns,
        F.col("word").alias("top_word"),
        F.coalesce("n", F.lit(0)).alias("top_word_n"),
    )
