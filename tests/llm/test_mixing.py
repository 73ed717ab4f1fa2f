"""Tests for source mixing: target sizes, guaranteed copies and Pareto sampling."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyard.llm.mixing import mix_documents, plan_mix, assign_round_robin_weights
from tallyard.llm.queries import source_mix
from tests.building import create_df
from tests.llm.corpora import documents

SOURCED_DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def generate_sourced_documents(
    sizes_by_source: dict[str | None, list[int]],
) -> list[tuple]:
    rows = [
        ("w " * size, source)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    return [(doc_id, *row) for doc_id, row in enumerate(rows)]


def test_assigns_weights_round_robin_in_code_point_order(spark):
    docs_df = create_df(
        spark, "source string", [(name,) for name in ("é", None, "a", "B", "", "a")]
    )
    weights = dict(assign_round_robin_weights(docs_df, (3, 1, 2)).collect())
    assert weights == {"": 3, "B": 1, "a": 2, "é": 3, None: 1}


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark, tiny_thresholds):
    sizes = {
        "tiny": [10] * 10,
        "small": [10] * 55,
        "large": [10] * 100,
        None: [10] * 135,
    }
    weights_df = create_df(
        spark,
        WEIGHTS_SCHEMA,
        [("tiny", 3.0), ("small", 1.0), ("large", 1.0), (None, 1.0)],
    )
    plan_df = plan_mix(
        documents(spark, generate_sourced_documents(sizes), SOURCED_DOCUMENTS_SCHEMA),
        weights_df,
        share=1.5,
    )
    totals_df = plan_df.groupBy("source", "source_size", "target").agg(
        F.sum("taken"), F.min("copies")
    )
    # With a 4,500-word budget, "small" exceeds its cap only after receiving excess from "tiny".
    assert {row[0]: row[1:] for row in totals_df.collect()} == {
        "tiny": (100, 200, 200, 2),
        "small": (550, 1_100, 1_100, 2),
        "large": (1_000, 1_600, 1_600, 1),
        None: (1_350, 1_600, 1_600, 1),
    }


def test_pareto_sampling_selects_lowest_odds_ratios(spark):
    sizes = random.Random(0).choices(range(64, 77), k=200)
    docs_df = documents(
        spark, generate_sourced_documents({"a": sizes}), SOURCED_DOCUMENTS_SCHEMA
    )
    sample_size = round(0.4 * sum(sizes) ** 2 / sum(size**2 for size in sizes))
    odds_ratios = {}
    for doc_id, id_hash in docs_df.select(
        "doc_id", F.xxhash64(F.lit(5), "doc_id")
    ).collect():
        uniform = id_hash % 2**64 / 2**64
        inclusion_prob = sample_size * sizes[doc_id] / sum(sizes)
        odds_ratios[doc_id] = (uniform / (1 - uniform)) / (
            inclusion_prob / (1 - inclusion_prob)
        )
    plan_df = plan_mix(
        docs_df, create_df(spark, WEIGHTS_SCHEMA, [("a", 1.0)]), share=0.4, seed=5
    )
    sampled_ids = {row.doc_id for row in plan_df.filter("copies = 1").collect()}
    assert sampled_ids == set(sorted(odds_ratios, key=odds_ratios.get)[:sample_size])


def test_mix_upsamples_rows_and_handles_edge_cases(spark):
    rows = [
        (1, "a\u00a0b\vc", "x"),
        (2, None, "x"),
        (3, " ", "blank"),
        (4, "w " * 90_000, None),
    ]
    edge_case_rows = [rows[0], (None, "no id", "x"), (5, "not weighed", "y")]
    docs_df = documents(spark, rows + edge_case_rows, SOURCED_DOCUMENTS_SCHEMA)
    weights_df = create_df(
        spark, WEIGHTS_SCHEMA, [("x", 1.0), ("blank", 1.0), (None, 1.0), ("y", None)]
    )
    mixed_df = mix_documents(docs_df, weights_df, share=9.0, max_copies=3)
    assert mixed_df.columns == docs_df.columns
    assert Counter(row[:3] for row in mixed_df.collect()) == {rows[0]: 3, rows[3]: 3}


def test_empty_input_returns_no_rows(spark):
    empty_df = create_df(spark, SOURCED_DOCUMENTS_SCHEMA, [])
    assert plan_mix(empty_df, assign_round_robin_weights(empty_df, [1])).collect() == []


def test_source_mix_query_approximates_targets_and_is_deterministic(
    spark, medium_tables
):
    rows = sorted(source_mix(spark, medium_tables).collect())
    assert rows == sorted(source_mix(spark, medium_tables).collect())
    by_source = defaultdict(list)
    for row in rows:
        assert row.taken in (0, row.size, 2 * row.size)
        by_source[row.source, row.source_size, row.target].append(row)
    assert sum(key[2] for key in by_source) == pytest.approx(
        1.5 * sum(row.size for row in rows)
    )
    for (_, source_size, target), source_rows in by_source.items():
        assert sum(row.size for row in source_rows) == source_size
        assert sum(row.taken for row in source_rows) == pytest.approx(target, rel=0.02)
