"""Tests for suffix sorting and repeated passage removal against brute-force references."""

import hashlib
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyard.llm import repeats
from tallyard.llm.arrays import Ragged
from tallyard.llm.queries import repeated_passages
from tallyard.llm.repeats import find_repeats, remove_repeats
from tallyard.llm.suffix_sort import suffix_array
from tests.building import create_df
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_prose,
)


def spans_by_brute_force(
    texts: dict[int, str | None], min_length: int
) -> dict[int, list[tuple]]:
    seen, spans = set(), {}
    for doc_id in sorted(texts):
        text_bytes = (texts[doc_id] or "").encode()
        repeat_mask = bytearray(len(text_bytes))
        for start in range(len(text_bytes) - min_length + 1):
            window = text_bytes[start : start + min_length]
            if window in seen:
                repeat_mask[start : start + min_length] = b"x" * min_length
            seen.add(window)
        spans[doc_id] = [match.span() for match in re.finditer(b"x+", repeat_mask)]
    return spans


def collect_spans(repeats_df) -> dict[int, list[tuple]]:
    return {row.doc_id: list(map(tuple, row.spans)) for row in repeats_df.collect()}


def assert_sorts_suffixes(texts: list[bytes]) -> None:
    suffixes = [
        (text[start:], text_index)
        for text_index, text in enumerate(texts)
        for start in range(len(text))
    ]
    order = suffix_array(Ragged.of_bytes(pa.array(texts, pa.binary())))
    assert [suffixes[position] for position in order] == sorted(suffixes)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.lists(st.sampled_from(b"\0ab\xff")), st.integers(1, 9)), max_size=5
    )
)
def test_suffixes_of_periodic_texts_are_sorted(periods):
    assert_sorts_suffixes([bytes(period) * n_repeats for period, n_repeats in periods])


def test_suffixes_of_long_and_self_similar_texts_are_sorted():
    previous, fibonacci = b"a", b"ab"
    while len(fibonacci) < 2_000:
        previous, fibonacci = fibonacci, fibonacci + previous
    assert_sorts_suffixes(
        [
            fibonacci,
            generate_prose(1, 600).encode(),
            b"",
            generate_prose(1, 300).encode(),
        ]
    )


@pytest.mark.parametrize("length, max_group", [(100, 1_000), (100, 2), (9, 3)])
def test_spans_match_brute_force(spark, tiny_thresholds, length, max_group):
    base_text = generate_prose(1, 300)
    passage = generate_prose(2, 60)
    line = generate_prose(3, 10)
    texts = [
        *EDGE_CASE_TEXTS,
        *[base_text] * 4,
        *(replace_random_words(base_text, seed, 4) for seed in range(6)),
        *(
            f"{generate_prose(seed, 30)} {passage} {generate_prose(-seed - 99, 30)}"
            for seed in range(10, 40)
        ),
        *(
            f"{generate_prose(seed, 20)} {line} {generate_prose(seed + 50, 20)}"
            for seed in range(200, 230)
        ),
        "la " * 200 + "lu " * 200,
        generate_prose(4, 20_000) + passage,
    ]
    doc_ids = random.Random(0).sample(range(-50, 2**40), len(texts))
    repeats_df = find_repeats(
        documents(spark, list(zip(doc_ids, texts))), length, max_group
    )
    assert collect_spans(repeats_df) == spans_by_brute_force(
        dict(zip(doc_ids, texts)), length
    )


def test_splits_skewed_key_without_one_row_per_window(spark, monkeypatch):
    line = generate_prose(3, 14)
    texts = {
        seed: f"{generate_prose(seed, 25)} {line} {generate_prose(seed + 500, 25)}"
        for seed in range(10, 310)
    }
    original_first_runs = repeats._first_runs
    group_stats = []

    def spy_first_runs(segments, *args):
        group_sizes_df = segments.groupBy("key").count()
        group_stats.append(
            group_sizes_df.selectExpr("sum(count)", "max(count)").first()
        )
        return original_first_runs(segments, *args)

    monkeypatch.setattr(repeats, "_first_runs", spy_first_runs)
    for max_group in (1_000, 30):
        repeats_df = find_repeats(documents(spark, list(texts.items())), 100, max_group)
        assert collect_spans(repeats_df) == spans_by_brute_force(texts, 100)
    (n_unsplit_rows, max_unsplit_size), (n_split_rows, max_split_size) = group_stats
    assert max_split_size <= 30 < max_unsplit_size
    assert n_split_rows <= 5 * n_unsplit_rows


def test_repeat_must_reach_min_length_within_one_document(spark):
    a, b, c = (generate_prose(seed, 40).replace("é", "e")[:100] for seed in range(3))
    texts = [a, f"<{a}>", b[:99], f"{b[:99]}!", c[:50], c[50:], c, "z" * 100, "y" * 101]
    actual = collect_spans(find_repeats(documents(spark, list(enumerate(texts)))))
    assert {doc_id: spans for doc_id, spans in actual.items() if spans} == {
        1: [(1, 101)],
        8: [(1, 101)],
    }


def test_removal_preserves_columns_and_utf8_boundaries(spark):
    shared = generate_prose(1, 40)
    # é and è share their first UTF-8 byte, so the repeat ends mid-character.
    rows = [(1, f"{shared}é", 0), (2, f"[{shared}è]", 0), (3, None, 0), (4, shared, 0)]
    invalid_id_rows = [
        (4, shared, 0),
        (2, "~ a later text under the same id", 0),
        (None, shared, 0),
    ]
    docs_df = documents(
        spark, rows + invalid_id_rows, f"{DOCUMENTS_SCHEMA}, n_chars long"
    )
    result_df = remove_repeats(docs_df)
    assert result_df.columns == docs_df.columns
    assert sorted(
        map(tuple, result_df.select("doc_id", "text", "n_chars", "spans").collect())
    ) == [
        (1, f"{shared}é", len(shared) + 1, "unrelated"),
        (2, "[]", 2, "unrelated"),
        (3, None, None, "unrelated"),
        (4, "", 0, "unrelated"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(create_df(spark, DOCUMENTS_SCHEMA, [])).collect() == []


def test_repeated_passages_query_hashes_remaining_text(spark, small_tables):
    table = pq.read_table(f"{small_tables}/documents.parquet").to_pydict()
    texts = dict(zip(table["doc_id"], table["text"]))
    expected = []
    for doc_id, spans in spans_by_brute_force(texts, 100).items():
        text_bytes = texts[doc_id].encode()
        remaining = bytearray(text_bytes)
        for start, end in reversed(spans):
            del remaining[start:end]
        digest = hashlib.sha256(remaining).hexdigest()
        expected.append(
            (
                doc_id,
                len(text_bytes),
                len(text_bytes) - len(remaining),
                len(spans),
                digest,
            )
        )
    assert (
        sorted(map(tuple, repeated_passages(spark, small_tables).collect())) == expected
    )
