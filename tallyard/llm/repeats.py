"""Exact substring deduplication: remove passages seen earlier in the corpus using suffix arrays.

A suffix array over the whole corpus does not fit on one machine, but suffixes only need comparing
if their first ``min_length`` bytes (their window) match. Windows are therefore partitioned by a key
derived only from their content (see :mod:`tallyard.llm.windows`), and each task sorts the suffixes
in its own partition:

1. Shuffle only the keys to find duplicates. Windows with a unique key cannot repeat.
2. Shuffle the text around the remaining windows by key, after map-side deduplication.
3. Use suffix arrays to find first occurrences. All other windows form the spans to remove.

Hashes only determine where bytes are compared, so the result is exact.
"""

from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.functions.names import quoted_columns
from tallyard.llm import windows
from tallyard.llm.arrays import Ragged, run_bounds
from tallyard.llm.batches import (
    PACKET_SCHEMA,
    Batches,
    rebatch_by_size,
    map_buckets,
    to_packets,
)
from tallyard.llm.inputs import deduplicate_by_id, total_text_bytes
from tallyard.llm.windows import LOCATION_DTYPE, RUN_SCHEMA, SEGMENT_SCHEMA
from tallyard.operators.skew import join_lookup
from tallyard.settings import estimate_tasks_for_bytes
from tallyard.workspace import Scratch, materialize_as_parquet

SPANS = "array<struct<start: int, end: int>>"

# Bytes of document text per batch for map-side deduplication before the shuffle.
COMBINE_BYTES = 1 << 23


def find_repeats(
    docs: DataFrame, min_length: int = 100, max_group_size: int = 1_000
) -> DataFrame:
    """Add a ``spans`` column holding the byte ranges that duplicate earlier text.

    A byte is in a span if it lies in a window of ``min_length`` UTF-8 bytes that also occurs
    earlier: in a document with a lower ``doc_id``, or at a lower offset in the same document, where
    the two may overlap. Matches never cross document boundaries. Spans are maximal and sorted in
    ascending order, and their ``end`` is exclusive.

    Null, empty and short texts have no spans. Rows with a null ``doc_id`` are dropped, and the rest
    are deduplicated by ``doc_id``, keeping the minimum text. Other columns pass through, but an
    existing ``spans`` column is replaced. Keys with more than ``max_group_size`` segments are
    split, which does not affect the result.
    """
    if not windows.MIN_LENGTH <= min_length <= windows.MAX_LENGTH:
        raise ValueError(
            f"min_length must be from {windows.MIN_LENGTH} to {windows.MAX_LENGTH}"
        )
    docs = deduplicate_by_id(docs, "doc_id", "text").withColumn(
        "doc_id", F.col("doc_id").cast("long")
    )
    texts = docs.select("doc_id", F.col("text").cast("binary"))
    n_tasks = estimate_tasks_for_bytes(docs.sparkSession, total_text_bytes(docs))

    def join_on_doc_id(df: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
        """Use a shuffle hash join to avoid sorting the texts, since partition sizes are known."""
        lookup = lookup.repartition(n_tasks, "doc_id").hint("shuffle_hash")
        return df.repartition(n_tasks, "doc_id").join(lookup, "doc_id", how)

    with Scratch(docs.sparkSession) as scratch:
        locations = scratch.store(
            _find_shared_key_locations(texts, min_length, n_tasks)
        )
        segments = scratch.store(
            _extract_segments(join_on_doc_id(texts, locations, "inner"), min_length)
        )
        segments = _split_hot_keys(segments, min_length, max_group_size, scratch)
        first_runs = _first_runs(segments, min_length, n_tasks)
        spans = materialize_as_parquet(
            _compute_repeat_spans(
                join_on_doc_id(locations, first_runs, "left"), min_length
            )
        )

    docs_with_spans = join_on_doc_id(docs.drop("spans"), spans, "left")
    return docs_with_spans.withColumn(
        "spans", F.coalesce("spans", F.array().cast(SPANS))
    )


def remove_repeats(docs: DataFrame, min_length: int = 100) -> DataFrame:
    """Remove the spans found by :func:`find_repeats`, updating ``n_chars`` if present.

    A fully duplicated document is kept with empty text.
    """
    rows = docs.select(
        "doc_id", "text", F.struct(*quoted_columns(docs.drop("text"))).alias("row")
    )
    deduplicated = find_repeats(rows, min_length).withColumn(
        "text", text_outside_spans("text", "spans")
    )
    deduplicated = deduplicated.select("text", "row.*")
    return deduplicated.withColumn("n_chars", F.length("text").cast("long")).select(
        quoted_columns(docs)
    )


def bytes_outside_spans(text: str, spans: str) -> Column:
    """Return the bytes of ``text`` not covered by any span. Null text yields empty bytes."""

    @F.arrow_udf("binary")
    def remaining_bytes(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            (b"".join(parts) for parts in _slices_outside_spans(texts, span_lists)),
            pa.binary(),
        )

    has_spans = F.size(spans) > 0
    text_bytes = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    # Texts without spans are not sent to Python.
    return F.when(
        has_spans, remaining_bytes(F.when(has_spans, text_bytes), spans)
    ).otherwise(text_bytes)


def text_outside_spans(text: str, spans: str) -> Column:
    """Return the text outside all spans, dropping partially covered characters. Null stays null."""

    @F.arrow_udf("string")
    def remaining_text(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        decoded = (
            (str(part, "utf-8", "ignore") for part in parts)
            for parts in _slices_outside_spans(texts, span_lists)
        )
        return pa.array(map("".join, decoded), pa.string())

    has_spans = F.size(spans) > 0
    remaining = remaining_text(F.when(has_spans, F.col(text)).cast("binary"), spans)
    return F.when(has_spans, remaining).otherwise(F.col(text))


def _slices_outside_spans(texts: pa.Array, spans: pa.Array) -> list[list[np.ndarray]]:
    """Return views of each text's bytes before, between and after its spans."""
    bounds = np.column_stack([field.to_numpy() for field in spans.flatten().flatten()])
    bounds = Ragged.of_lengths(bounds, spans.value_lengths().to_numpy())
    return [
        [
            text[start:end]
            for start, end in list(pairwise([0, *doc_bounds.flat, len(text)]))[::2]
        ]
        for text, doc_bounds in zip(Ragged.of_bytes(texts), bounds)
    ]


def _find_shared_key_locations(
    texts: DataFrame, length: int, n_tasks: int
) -> DataFrame:
    """Return the locations (``places``) of segments with a duplicate key, per ``doc_id``.

    When locations in a batch share a key, only one is sent to that key's bucket, flagged as shared.
    The rest are partitioned by document to avoid skew, so a key found in every document adds at
    most one record per batch to its bucket. Documents are sorted to make task retries deterministic.
    """

    def partition_by_key(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, "text", COMBINE_BYTES):
            text_bytes = Ragged.of_bytes(batch["text"])
            locations = windows.locate_segments(
                batch["doc_id"].to_numpy(), text_bytes, length
            )
            locations["shared"], is_redundant = windows.flag_duplicate_keys(
                locations["key"].copy()
            )
            yield to_packets(
                locations,
                np.where(is_redundant, locations["doc_id"], locations["key"]),
                n_tasks,
            )

    def filter_shared_keys(locations: np.ndarray) -> pa.RecordBatch:
        has_duplicate, _ = windows.flag_duplicate_keys(locations["key"].copy())
        locations = locations.compress(has_duplicate | (locations["shared"] > 0))
        return to_packets(locations, locations["doc_id"], n_tasks)

    def group_by_document(locations: np.ndarray) -> pa.RecordBatch:
        locations = locations.take(
            np.lexsort((locations["start"], locations["doc_id"]))
        )
        grouped = Ragged(locations, run_bounds(locations["doc_id"]))
        doc_ids = locations["doc_id"][grouped.starts]
        return pa.record_batch({"doc_id": doc_ids, "places": grouped.to_binary()})

    packets = texts.sortWithinPartitions("doc_id").mapInArrow(
        partition_by_key, PACKET_SCHEMA
    )
    shared = map_buckets(
        packets, n_tasks, LOCATION_DTYPE, filter_shared_keys, PACKET_SCHEMA
    )
    return map_buckets(
        shared, n_tasks, LOCATION_DTYPE, group_by_document, "doc_id long, places binary"
    )


def _unpack_locations(batch: pa.RecordBatch) -> Ragged:
    packed = Ragged.of_bytes(batch["places"])
    return Ragged(
        packed.values.view(LOCATION_DTYPE), packed.offsets // LOCATION_DTYPE.itemsize
    )


def _extract_segments(texts_with_locations: DataFrame, length: int) -> DataFrame:
    def extract_and_deduplicate(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, "text", COMBINE_BYTES):
            parts = windows.extract_segments(
                Ragged.of_bytes(batch["text"]), _unpack_locations(batch), length
            )
            yield from windows.deduplicate_segments(
                pa.concat_tables(parts)
            ).to_batches()

    return texts_with_locations.mapInArrow(extract_and_deduplicate, SEGMENT_SCHEMA)


def _split_hot_keys(
    segments: DataFrame, length: int, max_group_size: int, scratch: Scratch
) -> DataFrame:
    """Reduce skew by rekeying the windows around very common phrases on more of their bytes.

    Each hot segment is split into a few parts, and only parts whose key is still hot are split again.
    """
    cold_segments = []
    for part_size in windows.part_sizes(length):
        key_counts = segments.groupBy("key").count()
        hot_keys = scratch.store(
            key_counts.filter(F.col("count") > max_group_size).select("key")
        )
        if hot_keys.isEmpty():
            break
        cold_segments.append(join_lookup(segments, hot_keys, ["key"], "left_anti"))
        hot_segments = join_lookup(segments, hot_keys, ["key"], "left_semi")
        segments = scratch.store(_split_segments(hot_segments, length, part_size))
    return reduce(DataFrame.unionByName, cold_segments, segments)


def _split_segments(segments: DataFrame, length: int, part_size: int) -> DataFrame:
    def split(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, "text"):
            yield from windows.split_segments(batch, length, part_size).to_batches()

    return segments.mapInArrow(split, SEGMENT_SCHEMA)


def _first_runs(segments: DataFrame, length: int, n_tasks: int) -> DataFrame:
    """Collect the starts and ends of first-occurrence runs into a ``firsts`` list per ``doc_id``."""

    def find_runs(batches: Batches) -> Batches:
        return windows.find_first_occurrences(rebatch_by_size(batches, "text"), length)

    runs = (
        segments.repartition(n_tasks, "key")
        .sortWithinPartitions("key")
        .mapInArrow(find_runs, RUN_SCHEMA)
    )
    bounds = F.flatten(F.collect_list(F.array("start", "end")))
    return (
        runs.repartition(n_tasks, "doc_id")
        .groupBy("doc_id")
        .agg(bounds.alias("firsts"))
    )


def _compute_repeat_spans(locations_with_runs: DataFrame, length: int) -> DataFrame:
    def subtract_first_runs(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, "places"):
            n_runs = batch["firsts"].value_lengths().fill_null(0).to_numpy() // 2
            runs = Ragged.of_lengths(
                batch["firsts"].flatten().to_numpy().reshape(-1, 2), n_runs
            )
            spans = [
                windows.find_duplicate_spans(*pair, length)
                for pair in zip(_unpack_locations(batch), runs)
            ]
            bounds = np.concatenate(spans).T.astype(np.int32, order="C")
            structs = pa.StructArray.from_arrays(list(bounds), ["start", "end"])
            span_lists = Ragged.of_lengths(
                structs, [len(doc_spans) for doc_spans in spans]
            ).to_list()
            yield pa.record_batch({"doc_id": batch["doc_id"], "spans": span_lists})

    return locations_with_runs.mapInArrow(
        subtract_first_runs, f"doc_id long, spans {SPANS}"
    )
