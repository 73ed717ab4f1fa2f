"""Tests for near-duplicate document grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from tallyard.llm.jaccard import drop_near_duplicates, find_near_duplicate_groups
from tallyard.llm.overlap_join import SUBSET_COST, choose_size_boundary
from tallyard.llm.queries import shingle_duplicates
from tallyard.llm.queries_sql import SHINGLE_DUPLICATES
from tests.building import create_df
from tests.comparing import assert_same_table, run_sql
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_prose,
)


def groups_by_brute_force(
    texts: list[str | None], n_words: int, percent: int
) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - n_words + 1, bool(words)))
        shingle_sets.append({tuple(words[start : start + n_words]) for start in starts})
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged_labels = {labels[a], labels[b]}
            labels = [
                min(merged_labels) if label in merged_labels else label
                for label in labels
            ]
    return list(zip(range(len(texts)), map(len, shingle_sets), labels))


def varied_texts() -> list[str | None]:
    rng = random.Random(0)
    base_text = generate_prose(1, 150)
    unique_words = [f"w{i}" for i in range(400)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "two words",
        "É is not lowered",
        "é is not lowered",
        *[base_text] * 30,
        *(replace_random_words(base_text, seed, 1 + seed % 5) for seed in range(60)),
        # A transitive chain where only neighbours are similar, then sets at the 0.9 Jaccard threshold.
        *(" ".join(unique_words[start : start + 100]) for start in range(0, 60, 5)),
        *(" ".join(unique_words[200:end]) for end in (212, 211, 209)),
        *(
            replace_random_words(generate_prose(seed // 3, 90), seed, seed % 3)
            for seed in range(300, 360)
        ),
        *(" ".join(rng.choices("ab", k=rng.randint(3, 30))) for _ in range(40)),
        *(
            replace_random_words(generate_prose(2, 20_000), seed, 100)
            for seed in (500, 501)
        ),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "n_words, percent, boundary", [(3, 90, None), (3, 90, 12), (5, 80, 0), (2, 60, 100)]
)
def test_groups_match_brute_force(request, spark, n_words, percent, boundary):
    if boundary == 12:
        request.getfixturevalue("tiny_thresholds")
    texts = varied_texts()
    docs_df = documents(spark, list(enumerate(texts)))
    groups_df = find_near_duplicate_groups(docs_df, n_words, percent, boundary)
    assert sorted(map(tuple, groups_df.collect())) == groups_by_brute_force(
        texts, n_words, percent
    )


def test_size_boundary_is_at_subset_cost_crossover(spark):
    scan_cost_by_size = {2: 50, 4: 5, 6: 400, 50: 60, 5_000: 9}
    rows = [
        (size, SUBSET_COST * cost_in_subsets)
        for size, cost_in_subsets in scan_cost_by_size.items()
    ]
    sizes_df = create_df(spark, "size long, n_met long", rows)
    assert choose_size_boundary(sizes_df) == 6
    assert choose_size_boundary(sizes_df.filter("size = 50")) == 0


def test_deduplication_keeps_lowest_id_per_group_and_preserves_columns(spark):
    text = generate_prose(1, 200)
    rows = [
        (7, text),
        (7, text),
        (3, replace_random_words(text, 1, 1)),
        (None, text),
        (8, None),
        (9, None),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [3, 8, 9]


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_groups(create_df(spark, DOCUMENTS_SCHEMA, [])).collect()
        == []
    )


def test_shingle_duplicates_query_matches_reference_sql(spark, medium_tables):
    groups = shingle_duplicates(spark, medium_tables).toArrow()
    assert_same_table(groups, run_sql(SHINGLE_DUPLICATES, medium_tables))
