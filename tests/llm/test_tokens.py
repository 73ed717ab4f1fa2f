"""Exact round-trip tests for encoding, packing and storing token IDs."""

import random
import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer, normalizers

from tallyard.llm.arrays import Ragged
from tallyard.llm.packing import (
    assemble_sequences,
    attention_cost,
    pack_balanced,
    pack_documents,
)
from tallyard.llm.queries import balanced_packing, token_files
from tallyard.llm.token_store import read_tokens, write_tokens
from tallyard.llm.tokens import Encoder, Vocabulary
from tests.building import create_df
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
)

BYTES = ("byte_bpe_50k.json", 0)
WORDS = ("word_bpe_49k.json", 1)

# Text fragments that could break word splitting during pre-tokenization.
EDGE_CASE_CHARS = [*"aZs'.,|<> \n\t09é×÷ÿÀßİΣ\u0301\u0338\u00a0\u2003\x85\x1c😀"]
EDGE_CASE_CHARS += ["'ll", "the", "<|endoftext|>"]

load_cached_vocabulary = cache(Vocabulary.load)
get_cached_encoder = cache(Encoder)
get_cached_tokenizer = cache(Tokenizer.from_str)


def get_reference_token_ids(text: str | None, vocabulary: Vocabulary) -> list[int]:
    encoding = get_cached_tokenizer(vocabulary.definition).encode(
        text or "", add_special_tokens=False
    )
    return [*encoding.ids, vocabulary.end_id]


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def read_document_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    return dict(zip(table["doc_id"], table["text"]))


def assert_encodes_like_the_tokenizer(
    texts: list[str | None], vocabulary: Vocabulary
) -> None:
    encoded = get_cached_encoder(vocabulary).encode(
        Ragged.of_bytes(pa.array(texts, pa.string()))
    )
    assert [ids.tolist() for ids in encoded] == [
        get_reference_token_ids(text, vocabulary) for text in texts
    ]


def assert_gapless(stretches: list[tuple[int, int]]) -> int:
    """Assert that (start, length) spans are non-empty and contiguous from 0; return the end offset."""
    starts, lengths = zip(*sorted(stretches))
    assert list(starts) == [0, *accumulate(lengths)][:-1] and min(lengths) > 0
    return sum(lengths)


@pytest.mark.parametrize("source", [BYTES, WORDS])
@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_CHARS), max_size=30).map("".join), max_size=6
    )
)
def test_per_word_encoding_matches_reference_tokenizer(source, texts):
    assert_encodes_like_the_tokenizer(texts, load_cached_vocabulary(*source))


def test_unknown_tokenizer_type_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_str(load_cached_vocabulary(*BYTES).definition)
    tokenizer.normalizer = normalizers.Replace("new york", "ny")
    vocabulary = Vocabulary(tokenizer.to_str(), 70_000, "<u4")
    assert_encodes_like_the_tokenizer(
        ["in new york today", *EDGE_CASE_TEXTS], vocabulary
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 100), max_size=40))
def test_balanced_packing_fits_all_tokens_in_fewest_sequences(lengths):
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for piece in pack_balanced(lengths, 32, 16):
        by_document[piece.document].append((piece.start, piece.length))
        by_sequence[piece.sequence].append((piece.offset, piece.length))
    assert [
        assert_gapless(by_document[doc_index]) for doc_index in range(len(lengths))
    ] == lengths
    assert all(assert_gapless(pieces) <= 32 for pieces in by_sequence.values())
    assert len(by_sequence) == -(-sum(lengths) // 32)


def test_packing_prefers_lowest_attention_cost_over_fewest_tokens():
    # Before the last document, one sequence has 6 tokens (cost 42) and the other has 7 (cost 32).
    assert (
        attention_cost(6, 1) == 42 and attention_cost(4, 1) + attention_cost(3, 1) == 32
    )
    pieces = pack_balanced([3, 6, 2, 4], capacity=10, break_even=1)
    placements = [(piece.length, piece.sequence, piece.offset) for piece in pieces]
    assert placements == [(6, 0, 0), (4, 1, 0), (3, 1, 4), (2, 1, 7)]


def test_packed_sequences_round_trip_every_row(spark):
    vocabulary = load_cached_vocabulary(*WORDS)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_prose(0, 9_000),
                *(generate_prose(n, n) for n in range(1, 90)),
            ]
        )
    )
    docs_df = documents(spark, [*rows, rows[20], rows[20], (None, "no id")])
    pieces_df = pack_documents(docs_df, vocabulary, capacity=128, shard_bytes=20_000)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(pieces_df, 128, 7).collect()
    }
    sorted_pieces = sorted(
        pieces_df.collect(), key=lambda piece: (piece.start, repr(piece))
    )

    restored = defaultdict(bytes)
    for piece in sorted_pieces:
        ids = sequences[piece.sequence_id].ids[4 * piece.offset :][: 4 * piece.length]
        restored[piece.doc_id, piece.copy] += ids
    texts = {(doc_id, 0): text for doc_id, text in [*rows, (None, "no id")]}
    texts |= {(20, copy): rows[20][1] for copy in (1, 2)}
    assert restored == {
        key: as_bytes(get_reference_token_ids(text, vocabulary))
        for key, text in texts.items()
    }
    for row in sequences.values():
        assert row.ids[4 * sum(row.lengths) :] == as_bytes(
            [7] * (128 - sum(row.lengths))
        )
    repacked_df = pack_documents(
        docs_df.repartition(2), vocabulary, capacity=128, shard_bytes=20_000
    )
    assert set(repacked_df.collect()) == set(sorted_pieces)


def test_packing_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(
            create_df(spark, DOCUMENTS_SCHEMA, []), load_cached_vocabulary(*WORDS)
        ).collect()
        == []
    )


def test_balanced_packing_query_minimizes_padding(spark, small_tables):
    vocabulary = load_cached_vocabulary(*WORDS)
    tokens_by_doc = {
        doc_id: get_reference_token_ids(text, vocabulary)
        for doc_id, text in read_document_texts(small_tables).items()
    }
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for piece in balanced_packing(spark, small_tables).collect():
        token_ids = tokens_by_doc[piece.doc_id]
        assert piece.doc_tokens == len(token_ids)
        assert piece.ids_crc32 == zlib.crc32(
            as_bytes(token_ids[piece.start :][: piece.length])
        )
        by_document[piece.doc_id].append((piece.start, piece.length))
        by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    assert all(
        assert_gapless(by_document[doc_id]) == len(token_ids)
        for doc_id, token_ids in tokens_by_doc.items()
    )
    sequence_lengths = list(map(assert_gapless, by_sequence.values()))
    assert max(sequence_lengths) == 2_048 and sum(sequence_lengths) > 2_048 * (
        len(sequence_lengths) - 1
    )


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """Write a token store and return its directory and source texts keyed by document ID."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 9_000),
        *(generate_prose(seed, 25) for seed in range(1, 400)),
    ]
    rows = list(zip(random.Random(0).sample(range(-99, 10_000), len(texts)), texts))
    store_dir = tmp_path_factory.mktemp("ids") / "a store"
    docs_df = documents(spark, [*rows, rows[9], (None, "no id")])
    write_tokens(
        docs_df,
        str(store_dir),
        load_cached_vocabulary(*BYTES),
        sample_docs=200,
        dictionary_bytes=4_096,
    )
    return store_dir, dict(sorted(rows))


def test_stored_token_ids_round_trip_in_order(spark, store):
    store_dir, texts = store
    ids = [
        get_reference_token_ids(text, load_cached_vocabulary(*BYTES))
        for text in texts.values()
    ]
    starts = accumulate(map(len, ids), initial=0)
    stored_rows = sorted(read_tokens(spark, str(store_dir)).collect())
    actual = [(row.doc_id, row.start, row.n_tokens, row.ids) for row in stored_rows]
    assert actual == list(zip(texts, starts, map(len, ids), map(as_bytes, ids)))
    short_docs = [row for row in stored_rows if 20 < row.n_tokens < 200]
    assert sum(row.n_bytes for row in short_docs) < sum(
        2 * row.n_tokens for row in short_docs
    )
    target_row = stored_rows[77]
    assert read_tokens(
        spark, str(store_dir), f"doc_id = {target_row.doc_id}"
    ).collect() == [target_row]


def test_write_tokens_raises_if_store_exists(spark, store):
    with pytest.raises(FileExistsError):
        write_tokens(
            create_df(spark, DOCUMENTS_SCHEMA, []),
            str(store[0]),
            load_cached_vocabulary(*BYTES),
        )


def test_read_tokens_detects_corruption(spark, tmp_path):
    store_dir = tmp_path / "ids"
    write_tokens(
        create_df(spark, DOCUMENTS_SCHEMA, [(1, "one text")]),
        str(store_dir),
        load_cached_vocabulary(*BYTES),
    )
    # Deliberately corrupt the frames file, then the dictionary.
    (frames_path,) = (store_dir / "frames").glob("*.bin")
    frames_path.write_bytes(frames_path.read_bytes()[:-4] + b"oops")
    with pytest.raises(PythonException, match="checksum"):
        read_tokens(spark, str(store_dir)).collect()
    (store_dir / "dictionary.bin").write_bytes(b"another dictionary")
    with pytest.raises(ValueError, match="another dictionary"):
        read_tokens(spark, str(store_dir))


def test_empty_input_writes_empty_store(spark, tmp_path):
    write_tokens(
        create_df(spark, DOCUMENTS_SCHEMA, []),
        str(tmp_path / "ids"),
        load_cached_vocabulary(*BYTES),
    )
    assert read_tokens(spark, str(tmp_path / "ids")).collect() == []


def test_token_files_query_returns_token_id_checksums(spark, small_tables):
    texts = read_document_texts(small_tables)
    ids = [
        get_reference_token_ids(text, load_cached_vocabulary(*BYTES))
        for text in texts.values()
    ]
    starts = accumulate(map(len, ids), initial=0)
    checksums = map(zlib.crc32, map(as_bytes, ids))
    actual = sorted(
        map(tuple, token_files(spark, small_tables).drop("n_bytes").collect())
    )
    assert actual == list(zip(texts, starts, map(len, ids), checksums))
