"""Tests for boosted trees and the quality classifier, evaluated by held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest

from tallyard.llm.arrays import Ragged
from tallyard.llm.boosting import BoostingParams, Forest
from tallyard.llm.quality import fit_quality_model, filter_by_quality, quality_score
from tallyard.llm.queries import is_held_out, quality_scores
from tallyard.llm.text_statistics import compute_text_statistics
from tests.building import create_df
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_predict_traverses_flattened_trees_by_split_threshold():
    thresholds = np.array([[0.5, 2.0, np.inf]])
    forest = Forest(
        1.0, np.array([[0, 1, 0]]), thresholds, np.array([[-3.0, -1.0, 1.0, 9.0]])
    )
    predicted = forest.predict(np.array([[0.5, 2.0], [0.0, 2.5], [0.6, 0.0]]))
    assert predicted == pytest.approx(1 / (1 + np.exp([2.0, 0.0, -2.0])))


def test_boosting_learns_nonlinear_boundary_despite_label_noise():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(6_000, 4))
    true_labels = features[:, 0] ** 2 + features[:, 1] ** 2 < 1.4
    noisy_labels = true_labels ^ (rng.random(6_000) < 0.1)
    forest = BoostingParams().fit(features[:4_000], noisy_labels[:4_000].astype(float))
    assert (
        np.mean((forest.predict(features[4_000:]) > 0.5) == true_labels[4_000:]) > 0.95
    )


def test_text_statistics_match_hand_computed_values():
    texts = pa.array(["", "The cat cat\nThe cat cat", None, "cat"])
    stats = compute_text_statistics(Ragged.of_bytes(texts))
    assert all(values[0] == values[2] == 0 for values in stats.values())
    expected = {
        "upper_case_share": 2 / 23,
        "mean_word_bytes": 3,
        "stop_word_share": 2 / 6,
        "echoed_word_share": 2 / 6,
        "top_word_share": 4 / 6,
        "repeated_phrase_share": 1 / 4,
        "repeated_line_share": 1 / 2,
    }
    assert {name: stats[name][1] for name in expected} == pytest.approx(expected)
    assert stats["echoed_word_share"][3] == 0


def test_quality_filter_drops_corrupted_text_and_keeps_prose(spark):
    # Deliberately corrupt every third text.
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "### "),
        lambda text: text[:9] * 40,
    ]
    texts = [
        (
            corruptions[n // 3 % 3](generate_prose(n, 80))
            if n % 3 == 0
            else generate_prose(n, 80)
        )
        for n in range(400)
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(300)] + [
        (1, 1),
        (301, None),
        (None, 0),
        (999, 0),
    ]
    docs_df = documents(spark, list(enumerate(texts)) + [(1, texts[1])])
    model = fit_quality_model(
        docs_df, create_df(spark, LABELS_SCHEMA, labels), max_rows=250
    )
    filtered_df = filter_by_quality(docs_df.filter("doc_id >= 300"), model)
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        n for n in range(300, 400) if n % 3
    ]

    edge_case_df = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(None, text) for text in [*EDGE_CASE_TEXTS, generate_prose(0, 200_000)]],
    )
    scores = [row[0] for row in edge_case_df.select(quality_score(model)).collect()]
    assert scores[0] == scores[1] and all(0 <= score <= 1 for score in scores)


def test_score_defaults_to_one_half_without_labels(spark):
    empty_df = create_df(spark, DOCUMENTS_SCHEMA, [])
    model = fit_quality_model(empty_df, create_df(spark, LABELS_SCHEMA, []))
    assert (
        create_df(spark, DOCUMENTS_SCHEMA, [(1, "a")])
        .select(quality_score(model))
        .first()[0]
        == 0.5
    )
    assert filter_by_quality(empty_df, model).collect() == []


def test_quality_scores_query_is_accurate_without_label_leakage(
    spark, medium_tables, tmp_path
):
    labels_df = spark.read.parquet(f"{medium_tables}/labels.parquet")
    scores_df = quality_scores(spark, medium_tables)
    held_out = scores_df.filter("held_out").join(labels_df, "doc_id").collect()
    assert np.mean([row.predicted == row.quality for row in held_out]) >= 0.95

    labels_df.filter(~is_held_out()).write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{medium_tables}/documents.parquet")
    assert sorted(quality_scores(spark, str(tmp_path)).collect()) == sorted(
        scores_df.collect()
    )
