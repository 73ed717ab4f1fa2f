"""Test review and text reports on small synthetic inputs with hand-computed expected results."""

from datetime import date

import pytest

from tallyard.analytics import (
    lookalikes,
    phrases,
    recommendations,
    review_quality,
    review_texts,
)
from tallyard.analytics.baskets import build_product_baskets
from tallyard.analytics.product_pairs import count_sequential_pairs
from tallyard.functions.clock import DAY
from tests.building import create_df
from tests.comparing import to_sorted_rows

REVIEW_KEYS_SCHEMA = "user_id string, product_id string"
VOTES_SCHEMA = "helpfulness_numerator int, helpfulness_denominator int"


def create_reviews_df(spark, **baskets: str):
    """Create reviews from each user's string of single-letter product IDs, in review order."""
    rows = [
        (user, item, t)
        for user, items in baskets.items()
        for t, item in enumerate(items)
    ]
    return create_df(spark, f"{REVIEW_KEYS_SCHEMA}, review_time bigint", rows)


def test_recommendations_sum_pair_counts_and_exclude_reviewed_products(spark):
    baskets = build_product_baskets(
        create_reviews_df(spark, u="ABC", v="ABC", w="AB", x="C")
    )
    assert to_sorted_rows(recommendations.recommend(baskets)) == [
        ("w", 1, "C", 4),
        ("x", 1, "A", 2),
        ("x", 2, "B", 2),
    ]


def test_best_seller_baseline_excludes_reviewed_products(spark):
    # With the latest products held out, A ranks first and B second. Only user w's B is a hit.
    reviews = create_reviews_df(spark, u="ABC", v="ABD", w="AB", x="A")
    assert to_sorted_rows(recommendations.evaluate_hit_rates(reviews, k=1)) == [
        ("best_sellers", 3, 1, 1 / 3),
        ("pairs", 3, 1, 1 / 3),
    ]


def test_sequential_pairs_include_90_day_boundary(spark):
    delays = {"u": 90 * DAY, "v": 30 * DAY, "late": 90 * DAY + 1, "at once": 0}
    rows = [
        row
        for user, t in delays.items()
        for row in ((user, "B", 5), (user, "A", 5 + t))
    ]
    reviews = create_df(spark, f"{REVIEW_KEYS_SCHEMA}, review_time bigint", rows)
    assert to_sorted_rows(count_sequential_pairs(reviews)) == [("B", "A", 2, 60.0)]


def test_similar_users_meet_min_overlap_and_jaccard_threshold(spark):
    reviews = create_reviews_df(
        spark, a="ABCDE", b="ABCDE", c="ABCDEFGHIJ", d="FGHIJK", e="XY", f="XY"
    )
    assert to_sorted_rows(
        lookalikes.find_similar_users(build_product_baskets(reviews))
    ) == [
        ("a", "b", 5, 5, 1.0),
        ("a", "c", 5, 10, 0.5),
        ("b", "c", 5, 10, 0.5),
    ]


def test_account_rings_include_transitively_connected_users(spark):
    reviews = create_reviews_df(spark, a="ABCDE", b="ABCDEFGHIJ", c="FGHIJ", d="ABCDXY")
    rings = lookalikes.find_account_rings(build_product_baskets(reviews))
    assert to_sorted_rows(rings) == [("a", "a", 3), ("b", "a", 3), ("c", "a", 3)]


def test_similar_products_require_five_users_each(spark):
    reviews = create_reviews_df(spark, a="PQR", b="PQR", c="PQR", d="PQR", e="P", f="Q")
    assert to_sorted_rows(lookalikes.find_similar_products(reviews)) == [
        ("P", "Q", 4 / 6)
    ]


def test_copied_reviews_require_same_timestamp_and_non_empty_text(spark):
    rows = [
        ("u", "A", 1, "ok"),
        ("u", "B", 1, "ok"),
        ("v", "A", 1, "ok"),
        ("v", "B", 2, "ok"),
    ]
    rows += [("w", "A", 1, ""), ("w", "B", 1, "")]
    schema = (
        f"review_id int, {REVIEW_KEYS_SCHEMA}, review_time bigint, review_text string"
    )
    reviews = create_df(
        spark, schema, [(review_id, *row) for review_id, row in enumerate(rows)]
    )
    assert to_sorted_rows(lookalikes.find_copied_review_pairs(reviews)) == [
        ("A", "B", 3, 1, 1 / 3)
    ]


def test_distinctive_words_rank_by_share_and_ignore_invalid_scores(spark):
    rows = [(5, "Good good tea rare"), (1, "tea tea good bad bad"), (9, "good good")]
    reviews = create_df(spark, "score int, review_text string", rows)
    assert to_sorted_rows(
        review_texts.distinctive_words_by_score(reviews, k=1, min_total=2)
    ) == [
        (1, 1, "bad", 2, 2, 1.0),
        (5, 1, "good", 2, 3, 2 / 3),
    ]


def test_trending_words_compare_only_consecutive_quarters(spark):
    rows = [
        (90 * DAY - 1, "old"),
        (90 * DAY, "old old old new new"),
        (300 * DAY, "new new"),
    ]
    reviews = create_df(spark, "review_time bigint, review_text string", rows)
    assert to_sorted_rows(review_texts.trending_words(reviews, min_count=2)) == [
        (date(1970, 4, 1), 1, "new", 2, 0, 2.0),
        (date(1970, 4, 1), 2, "old", 3, 1, 1.5),
    ]


def test_product_summary_breaks_top_word_ties_alphabetically(spark):
    rows = [
        ("u", "A", 5, "so nice"),
        ("u", "A", 2, "so fine"),
        ("", "A", 9, ""),
        ("v", "B", 0, ""),
    ]
    reviews = create_df(spark, f"{REVIEW_KEYS_SCHEMA}, score int, summary string", rows)
    assert to_sorted_rows(review_texts.summarize_products(reviews)) == [
        ("A", 3, 1, 3.5, "fine", 1),
        ("B", 1, 1, None, None, 0),
    ]


def test_quality_metrics_count_duplicates_across_exports(spark):
    may, june = date(2024, 5, 1), date(2024, 6, 1)
    rows = [
        ("u", "A", 1, 1, 5, 0, may),
        ("u", "A", 2, 1, 6, 0, june),
        ("", "A", 0, 0, 1, -1, june),
    ]
    schema = f"{REVIEW_KEYS_SCHEMA}, {VOTES_SCHEMA}, score int, review_time bigint, load_date date"
    assert to_sorted_rows(
        review_quality.quality_metrics_by_export(create_df(spark, schema, rows))
    ) == [
        (may, 1, 0, 0, 0, 0, 0),
        (june, 2, 1, 1, 1, 1, 1),
    ]


def test_canonical_product_id_is_variant_with_most_users(spark):
    rows = [
        ("u", "b1"),
        ("v", "b1"),
        ("u", "B1 "),
        ("u", "B1 "),
        ("u", "c"),
        ("v", "C"),
    ]
    variants = review_quality.find_product_id_variants(
        create_df(spark, REVIEW_KEYS_SCHEMA, rows)
    )
    assert to_sorted_rows(variants) == [("B1 ", 1, "b1", 2), ("c", 1, "C", 1)]


def test_helpful_reviews_rank_by_wilson_lower_bound(spark):
    rows = [
        ("A", 1, 1, 1),
        ("A", 2, 40, 50),
        ("A", 3, 1, 1),
        ("A", 4, 9, 5),
        ("B", 5, 0, 7),
    ]
    reviews = create_df(
        spark, f"product_id string, review_id int, {VOTES_SCHEMA}", rows
    )
    assert to_sorted_rows(review_quality.top_helpful_reviews(reviews, k=2)) == [
        ("A", 1, 2, 40, 50, pytest.approx(0.670, abs=0.001)),
        ("A", 2, 1, 1, 1, pytest.approx(0.207, abs=0.001)),
    ]


def test_collocations_do_not_span_lines(spark):
    lines = create_df(
        spark, "line string", [("Green tea, green tea",), ("black tea",), ("tea",)]
    )
    assert to_sorted_rows(phrases.find_collocations(lines, min_count=2)) == [
        ("green", "tea", 2, 4 / 3)
    ]


def test_cooccurrence_counts_long_word_pairs_once_per_line(spark):
    rows = [("milk or rice, rice",), ("Rice or milk",), ("rice cake",)]
    lines = create_df(spark, "line string", rows)
    assert to_sorted_rows(phrases.top_cooccurring_words(lines)) == [
        (1, "milk", "rice", 2)
    ]
