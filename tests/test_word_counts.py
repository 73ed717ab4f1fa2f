"""Tests for word counts and their filters, using hand-calculated expected counts."""

import pytest

from tallyard.analytics import words
from tests.building import create_df

TEXT = """
    lorem ipsum dolor sit amet lorem lorem dolor lorem sit lorem ipsum ipsum ipsum dolor
"""
EXPECTED_COUNTS = {"lorem": 5, "ipsum": 4, "dolor": 3, "sit": 2, "amet": 1}


def collect_word_counts(spark, text: str, **filters) -> dict[str, int]:
    return dict(
        words.word_counts(
            create_df(spark, "line string", [(text,)]), **filters
        ).collect()
    )


def test_split_words_preserves_order(spark):
    rows = words.split_words(create_df(spark, "line string", [(TEXT,)])).collect()
    assert [row["word"] for row in rows] == TEXT.split()


@pytest.mark.parametrize(
    ("filters", "kept"),
    [
        ({}, "lorem ipsum dolor sit amet"),
        ({"min_length": 4}, "lorem ipsum dolor amet"),
        ({"prefix": "Si"}, "sit"),
        ({"prefix": ""}, "lorem ipsum dolor sit amet"),
        ({"prefix": "%"}, ""),
        ({"percent_of_max": 0}, "lorem ipsum dolor sit amet"),
        ({"percent_of_max": 60}, "lorem ipsum"),
        ({"percent_of_max": 100}, ""),
    ],
)
def test_filters_keep_matching_words(spark, filters, kept):
    assert collect_word_counts(spark, TEXT, **filters) == {
        word: EXPECTED_COUNTS[word] for word in kept.split()
    }


def test_max_count_is_computed_after_prefix_filter(spark):
    assert collect_word_counts(spark, TEXT, prefix="s", percent_of_max=60) == {"sit": 2}


def test_percent_of_max_keeps_all_words_when_none_repeat(spark):
    assert collect_word_counts(spark, "one two", percent_of_max=100) == {
        "one": 1,
        "two": 1,
    }


def test_min_length_counts_code_points(spark):
    assert collect_word_counts(spark, "𝐀𝐀a 𝐀𝐀ab", min_length=4) == {"𝐀𝐀ab": 1}
