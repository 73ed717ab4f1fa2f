"""Count each document's singleton shingles: those that appear in no other document."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyard.llm.arrays import Ragged, run_bounds
from tallyard.llm.batches import (
    PACKET_SCHEMA,
    Batches,
    rebatch_by_size,
    map_buckets,
    to_packets,
)
from tallyard.settings import estimate_tasks_for_bytes

ENTRY_DTYPE = np.dtype([("shingle", "<u8"), ("doc_id", "<i8")])
COUNT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_lone", "<i4")])

# Batch size, in bytes of hashes, for the map-side combine that trims duplicates before the shuffle.
COMBINE_BYTES = 1 << 22


def count_singleton_shingles(sets: DataFrame, n_entries: int) -> DataFrame:
    """Return the singleton count ``n_lone`` for each ``doc_id`` that has at least one.

    ``shingles`` holds each document's distinct 64-bit hashes, about ``n_entries`` in total. Two
    occurrences prove that a shingle is not a singleton, so each batch shuffles at most two entries
    per shingle, however frequent it is.
    """
    n_buckets = estimate_tasks_for_bytes(
        sets.sparkSession, n_entries * ENTRY_DTYPE.itemsize
    )

    def partition_by_shingle(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, "shingles", COMBINE_BYTES):
            packed = Ragged.of_bytes(batch["shingles"])
            shingles = packed.values.view(np.uint64)
            doc_ids = (
                batch["doc_id"].to_numpy().repeat(packed.lengths // shingles.itemsize)
            )
            order = shingles.argsort()
            sorted_shingles = shingles[order]
            keep_mask = np.ones(len(order), bool)
            keep_mask[order[2:][sorted_shingles[2:] == sorted_shingles[:-2]]] = False
            entries = np.rec.fromarrays(
                (shingles[keep_mask], doc_ids[keep_mask]), ENTRY_DTYPE
            )
            yield to_packets(entries, entries["shingle"], n_buckets)

    def emit_partial_counts(entries: np.ndarray) -> pa.RecordBatch:
        order = entries["shingle"].argsort()
        runs = Ragged(order, run_bounds(entries["shingle"][order]))
        singleton_doc_ids = entries["doc_id"][order[runs.starts[runs.lengths == 1]]]
        partial_counts = np.rec.fromarrays(
            np.unique(singleton_doc_ids, return_counts=True), COUNT_DTYPE
        )
        return to_packets(partial_counts, partial_counts["doc_id"], n_buckets)

    def merge_counts(partial_counts: np.ndarray) -> pa.RecordBatch:
        doc_ids, doc_indices = np.unique(partial_counts["doc_id"], return_inverse=True)
        n_singletons = np.bincount(doc_indices, partial_counts["n_lone"]).astype(
            np.int64
        )
        return pa.record_batch({"doc_id": doc_ids, "n_lone": n_singletons})

    entries = sets.select("doc_id", "shingles").mapInArrow(
        partition_by_shingle, PACKET_SCHEMA
    )
    partial_counts = map_buckets(
        entries, n_buckets, ENTRY_DTYPE, emit_partial_counts, PACKET_SCHEMA
    )
    return map_buckets(
        partial_counts, n_buckets, COUNT_DTYPE, merge_counts, "doc_id long, n_lone long"
    )
