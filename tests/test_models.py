"""Test that models beat baselines on holdout data, avoid leakage and recover synthetic patterns."""

from datetime import date, datetime, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.analytics.baskets import to_basket_items
from tallyard.analytics.readings import is_busy, filter_readings_with_keys
from tallyard.models import forecasts
from tallyard.models.embeddings import compute_product_embeddings, find_related_products
from tallyard.models.ratings import predict_latest_ratings
from tallyard.models.sentiment import score_reviews
from tallyard.models.station_types import cluster_stations, build_daily_profiles
from tallyard.models.topics import fit_topic_model
from tallyard.operators.pairs import Baskets
from tallyard.plans import reviews as review_queries
from tallyard.plans import stations as station_queries
from tallyard.session import session_options
from tallyard.sources.tables import read_table
from tests.building import READINGS_SCHEMA, create_df
from tests.comparing import assert_same_rows, get_max_partition_rows, to_sorted_rows

MONDAY = datetime(2024, 2, 26)
RATINGS_SCHEMA = (
    "review_id bigint, user_id string, product_id string, score int, review_time bigint"
)
REVIEW_TEXTS_SCHEMA = (
    "review_id bigint, score int, load_date date, summary string, review_text string"
)


def as_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def root_mean_square(errors: pd.Series) -> float:
    return np.sqrt((errors**2).mean())


def test_sentiment_ranks_favourable_reviews_higher(spark, medium_tables):
    scored = as_pandas(review_queries.review_sentiment_model(spark, medium_tables))
    holdout = scored[scored["held_out"]].dropna(subset="favourable")
    positive, negative = (
        holdout["probability"][holdout["favourable"] == label].to_numpy()
        for label in (True, False)
    )
    assert len(holdout) >= 500
    assert np.greater.outer(positive, negative).mean() >= 0.85


def test_sentiment_excludes_holdout_reviews_from_training(spark):
    max_date = date(2024, 12, 1)
    train_date, holdout_date = (max_date - timedelta(days=days) for days in (180, 179))
    rows = [
        (5, train_date, "fine", None),
        (1, train_date, None, "awful"),
        (3, train_date, "so", "so"),
    ] * 5
    rows += [
        (1, holdout_date, "fine", None),
        (5, max_date, None, "awful"),
        (None, max_date, None, None),
    ] * 20
    scored = as_pandas(
        score_reviews(
            create_df(spark, REVIEW_TEXTS_SCHEMA, [(n, *r) for n, r in enumerate(rows)])
        )
    )

    scored = scored.set_index("review_id").sort_index()
    assert scored["held_out"].tolist() == [False] * 15 + [True] * 60
    assert scored["favourable"].tolist()[:3] == [True, False, None]
    assert scored["probability"][15] == scored["probability"][0] > 0.9
    assert scored["probability"][16] == scored["probability"][1] < 0.1


def test_rating_model_beats_mean_baseline(spark, medium_tables):
    predictions = as_pandas(review_queries.product_rating_model(spark, medium_tables))
    assert len(predictions) >= 300 and predictions["predicted"].between(1, 5).all()
    baseline_rmse = root_mean_square(predictions["score"] - predictions["score"].mean())
    assert (
        root_mean_square(predictions["score"] - predictions["predicted"])
        <= 0.9 * baseline_rmse
    )


def test_rating_model_excludes_latest_rating_from_training(spark):
    def predict(latest_score: int) -> list[tuple]:
        rows = [
            ("U", "A", 5, 1),
            ("U", "B", 4, None),
            ("U", "new", 2, 8),
            ("U", "C", 9, 99),
        ]
        rows += [("U", "new", latest_score, 8), ("V", "A", 3, 1), ("V", "B", 1, 2)]
        reviews = create_df(
            spark, RATINGS_SCHEMA, [(n, *row) for n, row in enumerate(rows)]
        )
        return to_sorted_rows(predict_latest_ratings(reviews))

    (low,), (high,) = predict(1), predict(5)
    assert (low[:3], high[:3]) == (("U", "new", 1), ("U", "new", 5))
    assert low[3] == pytest.approx(high[3])


def test_busy_forecast_beats_base_rate(spark, medium_tables):
    predictions = as_pandas(station_queries.station_busy_forecast(spark, medium_tables))
    readings = filter_readings_with_keys(
        read_table(spark, medium_tables, "station_readings")
    )
    train_df = readings.where(F.to_date("ts") < predictions["hour_start"].min().date())
    base_rate = train_df.agg(F.avg(is_busy().cast("int"))).first()[0]

    def sum_squared_errors(probability) -> float:
        non_busy_rows = predictions["total_rows"] - predictions["busy_rows"]
        return (
            predictions["busy_rows"] * (1 - probability) ** 2
            + non_busy_rows * probability**2
        ).sum()

    assert sum_squared_errors(predictions["probability"]) <= 0.9 * sum_squared_errors(
        base_rate
    )


def test_free_slots_forecast_beats_previous_hour_baseline(spark, medium_tables):
    predictions = as_pandas(
        station_queries.station_free_slots_forecast(spark, medium_tables)
    )
    assert (predictions["predicted"] >= 0).all()
    baseline_rmse = root_mean_square(predictions["actual"] - predictions["previous"])
    assert (
        root_mean_square(predictions["actual"] - predictions["predicted"])
        <= 0.92 * baseline_rmse
    )


def create_two_week_readings(spark, full_from: datetime) -> DataFrame:
    """Create two weeks of half-hourly readings, with zero free slots from `full_from` onward.

    Station 2 only starts reporting in the second week.
    """
    rng = Random(0)
    timestamps = [MONDAY + timedelta(minutes=30 * step) for step in range(14 * 48)]
    rows = [
        (station, "5", str((ts.hour // 6 + rng.randrange(3)) * (ts < full_from)), ts)
        for station, history in ((1, timestamps), (2, timestamps[-100:]))
        for ts in history
    ]
    return create_df(spark, READINGS_SCHEMA, rows)


def test_busy_forecast_does_not_leak_test_week_values(spark):
    original, modified = (
        forecasts.busy_forecast(create_two_week_readings(spark, start)).drop(
            "busy_rows"
        )
        for start in (datetime.max, MONDAY + timedelta(days=7))
    )
    assert original.count() == 7 * 24 + 50
    assert_same_rows(original, modified)


def test_free_slots_forecast_does_not_leak_current_or_future_hours(spark):
    cutoff = MONDAY + timedelta(days=12, hours=15)
    up_to_cutoff = F.col("hour_start") <= F.lit(str(cutoff)).cast("timestamp_ntz")
    original, modified = (
        forecasts.free_slots_forecast(create_two_week_readings(spark, start))
        .where(up_to_cutoff)
        .drop("actual")
        for start in (datetime.max, cutoff)
    )
    assert_same_rows(original, modified)


@pytest.mark.parametrize(
    "forecast", [forecasts.busy_forecast, forecasts.free_slots_forecast]
)
def test_forecast_partition_size_is_bounded_with_many_stations(spark, forecast):
    n_hours = 14 * 24
    readings = spark.range(400 * n_hours).selectExpr(
        f"id DIV {n_hours} AS station",
        "'5' AS used_slots",
        "STRING(nullif(pmod(hash(id), 4), 0)) AS free_slots",
        f"TIMESTAMP_NTZ '{MONDAY}' + id % {n_hours} * INTERVAL '1' HOUR AS ts",
    )
    expected = forecast(readings).toArrow()
    with session_options(spark, {"spark.tallyard.rows_per_task": str(10 * n_hours)}):
        actual = forecast(readings)
    assert get_max_partition_rows(actual) <= 25 * 7 * 24
    assert_same_rows(actual, expected)


def test_recovers_synthetic_clusters_numbered_by_min_station_id(spark):
    rng = Random(0)
    rows = [
        (station, str(rng.randrange(2) + 8 * (hour // 6 == station % 4)), "5", ts)
        for station in range(2, 22)
        for hour in range(24)
        for ts in [MONDAY + timedelta(hours=hour)]
    ]
    incomplete_profile_rows = [(1, "1", "1", MONDAY)]
    assignments = to_sorted_rows(
        cluster_stations(
            create_df(spark, READINGS_SCHEMA, rows + incomplete_profile_rows)
        )
    )
    assert {row[0]: row[1] for row in assignments} == {
        n: (n - 2) % 4 for n in range(2, 22)
    }
    assert all(0 < distance < 0.6 for *_, distance in assignments)


def test_four_station_clusters_explain_most_variance(spark, medium_tables):
    readings = read_table(spark, medium_tables, "station_readings")
    assignments = as_pandas(cluster_stations(readings))
    profiles = np.stack(as_pandas(build_daily_profiles(readings))["profile"])
    assert set(assignments["cluster"]) == {0, 1, 2, 3}
    assert (assignments["distance"] ** 2).sum() <= 0.5 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_topic_model_recovers_synthetic_topics(spark):
    rng = Random(0)
    vocabularies = [[f"{name}{n}" for n in range(40)] for name in ("tea", "dog")]
    rows = [
        (n, None, "the " + " ".join(rng.sample(vocabularies[n % 2], 6)))
        for n in range(400)
    ]
    rows.append((400, "", ""))
    reviews = create_df(
        spark, "review_id int, summary string, review_text string", rows
    )

    topics = fit_topic_model(reviews, n_topics=2, steps=15)
    topic_names = [
        "".join({word[:3] for word in words}) for words in topics.leading_words
    ]
    assert sorted(topic_names) == ["dog", "tea"]
    distributions = dict(to_sorted_rows(topics.mixes))
    assert distributions.pop(400) == [0.5, 0.5]
    assert all(
        weights[topic_names.index(("tea", "dog")[n % 2])] > 0.5
        for n, weights in distributions.items()
    )


def test_topic_model_finds_rare_word_topic_in_large_vocabulary(spark):
    rng = Random(0)
    common_words = [f"usual{n}" for n in range(5_200)] * 25
    rare_words = [f"rare{n}" for n in range(300)] * 20
    texts = []
    for words in (common_words, rare_words):
        rng.shuffle(words)
        texts += [
            " ".join(words[start : start + 60]) for start in range(0, len(words), 60)
        ]
    rows = [(n, None, text) for n, text in enumerate(texts)]
    reviews = create_df(
        spark, "review_id int, summary string, review_text string", rows
    )
    top_words = fit_topic_model(reviews, steps=15).leading_words
    assert any(all(word.startswith("rare") for word in words) for words in top_words)


def test_same_category_products_have_similar_embeddings_without_shared_users(spark):
    rng = Random(0)
    categories = [range(start, start + 20) for start in (100, 200, 300)]
    baskets = [{0, *rng.sample(categories[n % 3], 3)} for n in range(240)]
    baskets = [basket for basket in baskets if not {100, 101} <= basket] + [{999}]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]

    embeddings = compute_product_embeddings(
        Baskets(create_df(spark, "basket int, item int", rows))
    )
    vectors = {
        item: np.array(vector)
        for item, _, vector in to_sorted_rows(embeddings.dropna())
    }
    assert to_sorted_rows(embeddings.where("vector IS NULL")) == [(999, 1, None)]
    assert all(
        np.linalg.norm(vector) == pytest.approx(1) for vector in vectors.values()
    )
    cross_category_scores = [
        vectors[100] @ vectors[item] for category in categories[1:] for item in category
    ]
    assert vectors[100] @ vectors[101] > max(cross_category_scores) + 0.3
    assert {
        item // 100
        for _, item, _ in to_sorted_rows(find_related_products(embeddings, 100))
    } == {1}
    assert find_related_products(embeddings, 999).isEmpty()


def test_embeddings_rank_users_own_holdout_product_above_others(spark, medium_tables):
    basket_items = as_pandas(
        to_basket_items(read_table(spark, medium_tables, "reviews")).distinct()
    )
    basket_items = basket_items.sort_values(["basket", "item"]).sample(
        frac=1, random_state=0
    )
    is_holdout = basket_items.groupby("basket").cumcount() == 2
    train = basket_items[~is_holdout]
    holdout = basket_items[is_holdout]
    baskets = Baskets(
        create_df(spark, "basket string, item string", train.itertuples(index=False))
    )

    vectors = as_pandas(compute_product_embeddings(baskets).dropna()).set_index(
        "product_id"
    )["vector"]
    user_vectors = (
        train.join(vectors, "item", "inner").groupby("basket")["vector"].sum()
    )
    holdout = holdout.join(vectors, "item", "inner")
    scores = np.stack(user_vectors[holdout["basket"]]) @ np.stack(holdout["vector"]).T
    assert (scores.diagonal()[:, None] > scores).mean() >= 0.7
