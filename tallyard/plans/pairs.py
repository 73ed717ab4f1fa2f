"""Queries on baskets, product pairs and the product co-occurrence graph."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.analytics import (
    baskets,
    lookalikes,
    product_network,
    product_pairs,
    recommendations,
)
from tallyard.incremental.pairs import ProductPairCounts
from tallyard.jobs import product_pairs as pair_job
from tallyard.models.embeddings import compute_product_embeddings
from tallyard.operators.pairs import Baskets, pair_order
from tallyard.operators.ranking import add_global_rank
from tallyard.plans.backfill import backfill_stream, backfill_table
from tallyard.sources.tables import read_table, export_lines_to_files
from tallyard.streaming.reviews import FirstReviewFeed, ProductPairStream
from tallyard.workspace import new_scratch_path


def _load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def _load_baskets(spark: SparkSession, data_dir: str) -> Baskets:
    return baskets.build_product_baskets(_load_reviews(spark, data_dir))


def product_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pair job on review exports and save the top 100 product pairs by shared users."""
    files = export_lines_to_files(spark, data_dir, "review_csv_lines")
    return pair_job.run(spark, files, new_scratch_path(spark, "pairs"))


def product_id_char_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pair job on the characters within product IDs."""
    files = export_lines_to_files(spark, data_dir, "review_csv_lines")
    return pair_job.run(
        spark, files, new_scratch_path(spark, "pairs"), id_characters=True
    )


def user_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct products of each user who has reviewed at least two."""
    return baskets.list_baskets(_load_reviews(spark, data_dir))


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the basket size distribution and the share of pairs from large baskets."""
    return baskets.size_distribution(_load_reviews(spark, data_dir))


def product_pair_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all product pairs shared by more than one user."""
    return add_global_rank(_load_baskets(spark, data_dir).pair_counts(), pair_order())


def order_part_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 part pairs by number of orders containing both."""
    return baskets.build_order_baskets(
        read_table(spark, data_dir, "lineitem")
    ).top_pairs(100)


def customer_part_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 part pairs by number of customers who bought both."""
    orders_df, lineitem_df = (
        read_table(spark, data_dir, name) for name in ("orders", "lineitem")
    )
    return baskets.build_customer_baskets(orders_df, lineitem_df).top_pairs(100)


def product_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product-to-product association rules with at least 10% confidence."""
    return product_pairs.association_rules(_load_baskets(spark, data_dir))


def product_top_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top ten co-occurring products by Jaccard similarity of their users."""
    return product_pairs.top_partners(_load_baskets(spark, data_dir))


def user_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to five new products per user by co-occurrence with those in their basket."""
    return recommendations.recommend(_load_baskets(spark, data_dir))


def recommendation_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the recommender's hit rate on users' latest products with a best-seller baseline."""
    return recommendations.evaluate_hit_rates(_load_reviews(spark, data_dir))


def product_pairs_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top 100 product pairs by shared users, with prior-year counts."""
    return product_pairs.top_pairs_by_year(_load_reviews(spark, data_dir))


def product_follow_ups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count product pairs that users review in sequence within 90 days, with the mean interval."""
    return product_pairs.count_sequential_pairs(_load_reviews(spark, data_dir))


def product_pair_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ratings within each product pair among users who rated both."""
    return product_pairs.pair_preferences(_load_reviews(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four products."""
    return product_pairs.find_frequent_itemsets(_load_baskets(spark, data_dir))


def approx_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs with at least 0.1% support. ``estimate`` holds exact counts."""
    pairs_df = product_pairs.find_frequent_pairs(_load_baskets(spark, data_dir))
    return pairs_df.withColumnRenamed("n", "estimate")


def similar_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs with at least five shared products and Jaccard similarity >= 0.5."""
    return lookalikes.find_similar_users(_load_baskets(spark, data_dir))


def account_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of accounts linked by similar baskets."""
    return lookalikes.find_account_rings(_load_baskets(spark, data_dir))


def approx_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs, such as variants, with 5+ users each and Jaccard similarity >= 0.5."""
    return lookalikes.find_similar_products(_load_reviews(spark, data_dir))


def product_copied_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs whose count is inflated by reviews duplicated across both products."""
    return lookalikes.find_copied_review_pairs(_load_reviews(spark, data_dir))


def product_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of products linked by shared users."""
    return product_network.find_product_components(_load_baskets(spark, data_dir))


def product_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the co-occurrence graph."""
    return product_network.centrality(_load_baskets(spark, data_dir))


def product_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's k-core number in the co-occurrence graph."""
    return product_network.cores(_load_baskets(spark, data_dir))


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of products that share users mostly with each other."""
    return product_network.detect_product_communities(_load_baskets(spark, data_dir))


def product_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unit-length embeddings; related products are close even without shared users."""
    return compute_product_embeddings(_load_baskets(spark, data_dir))


def product_pairs_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored pair counts before and after merging the latest review export."""
    return backfill_table(
        ProductPairCounts, _load_reviews(spark, data_dir), "load_date"
    )


def stream_distinct_user_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all reviews and return the deduplicated user-product pairs."""
    return backfill_stream(FirstReviewFeed, spark, data_dir)


def stream_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all reviews and return the running product pair counts."""
    return backfill_stream(ProductPairStream, spark, data_dir)
