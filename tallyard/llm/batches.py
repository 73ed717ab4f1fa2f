"""Utilities for passing rows to NumPy code in batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyard.llm.arrays import Ragged, run_bounds, mix64

Batches = Iterator[pa.RecordBatch]

# NumPy needs tens of bytes of working memory per byte of text, and is fastest within the CPU cache.
CHUNK_BYTES = 1 << 19

PACKET_SCHEMA = "bucket int, records binary"


def iter_chunk_slices(column: pa.Array, n_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices that split a string or binary column into chunks of about ``n_bytes``.

    A chunk may exceed the target by up to the size of its last row.
    """
    lengths = pc.binary_length(column).fill_null(0).to_numpy()
    offsets = lengths.cumsum(dtype=np.int64) - lengths
    return (
        slice(*bounds) for bounds in pairwise(run_bounds(offsets // n_bytes).tolist())
    )


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, n_bytes: int = CHUNK_BYTES
) -> Batches:
    """Split the input into non-empty batches holding about ``n_bytes`` of ``column`` each."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_chunk_slices(batch[column], n_bytes)
    )


def to_packets(records: np.ndarray, keys: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """Hash-partition fixed-width records by 64-bit key into one packed row per non-empty bucket.

    Shuffling a tiny record as its own row costs many times more than computing it.
    """
    buckets = mix64(keys.astype(np.uint64)) % np.uint64(n_buckets)
    buckets = buckets.astype(np.min_scalar_type(n_buckets))
    order = buckets.argsort(kind="stable")
    packets = Ragged(records.take(order), run_bounds(buckets[order]))
    bucket_ids = buckets[order[packets.starts]].astype(np.int32)
    return pa.record_batch({"bucket": bucket_ids, "records": packets.to_binary()})


def map_buckets(
    packets: DataFrame,
    n_buckets: int,
    record_dtype: np.dtype,
    func: Callable[[np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to all records of each bucket at once. The input must not have hot keys."""

    def process_bucket(batches: Batches) -> Batches:
        buffers = [Ragged.of_bytes(batch["records"]).values for batch in batches]
        if buffers:
            records = np.concatenate(buffers).view(record_dtype)
            buffers.clear()
            yield func(records)

    return packets.repartitionById(n_buckets, "bucket").mapInArrow(
        process_bucket, schema
    )
