"""Queries on review text and ratings."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.analytics import review_quality, review_texts
from tallyard.incremental.reviews import LatestReviews
from tallyard.jobs import ingest
from tallyard.models.ratings import predict_latest_ratings
from tallyard.models.sentiment import score_reviews
from tallyard.models.topics import fit_topic_model
from tallyard.plans.backfill import backfill_table
from tallyard.sources.tables import read_table, read_text_table, export_lines_to_files
from tallyard.workspace import new_scratch_path


def reviews_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest review exports into a typed table and return it with the quarantined lines."""
    output_dir = new_scratch_path(spark, "review-ingest")
    files = export_lines_to_files(spark, data_dir, "review_csv_lines")
    return ingest.run(
        spark, "reviews", files, f"{output_dir}/table", f"{output_dir}/quarantine"
    )


def review_export_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invalid and duplicate rows in each export."""
    return review_quality.quality_metrics_by_export(
        read_table(spark, data_dir, "reviews")
    )


def product_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find case and whitespace variants of a canonical product ID that split its counts."""
    return review_quality.find_product_id_variants(
        read_table(spark, data_dir, "reviews")
    )


def product_helpful_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's three most helpful reviews, adjusting for low vote counts."""
    return review_quality.top_helpful_reviews(read_table(spark, data_dir, "reviews"))


def review_words_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most distinctive words for each star rating."""
    reviews_df = read_text_table(spark, data_dir, "reviews", "score", "review_text")
    return review_texts.distinctive_words_by_score(reviews_df)


def review_rising_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quarter's top 20 words by quarter-over-quarter growth in usage."""
    reviews_df = read_text_table(
        spark, data_dir, "reviews", "review_time", "review_text"
    )
    return review_texts.trending_words(reviews_df)


def product_review_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's review count, user count, mean rating and top summary word."""
    return review_texts.summarize_products(read_table(spark, data_dir, "reviews"))


def reviews_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest review per user and product after upserting the most recent export."""
    return backfill_table(
        LatestReviews, read_table(spark, data_dir, "reviews"), "load_date"
    )


def review_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each review's probability of being positive, training on earlier review text."""
    columns = ("review_id", "score", "load_date", "summary", "review_text")
    return score_reviews(read_text_table(spark, data_dir, "reviews", *columns))


def product_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each frequent reviewer's latest rating from all other ratings."""
    return predict_latest_ratings(read_table(spark, data_dir, "reviews"))


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ten-topic model and return each topic's top words and per-review weights."""
    reviews_df = read_text_table(
        spark, data_dir, "reviews", "review_id", "summary", "review_text"
    )
    return fit_topic_model(reviews_df).per_review_and_topic()
