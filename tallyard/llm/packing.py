"""Pack documents into full training sequences with balanced compute cost.

Attention cost is quadratic in document length, so equally full sequences can take very different
times, and a training step waits for its slowest sequence. Documents are therefore placed longest
first, each in the lowest-cost sequence that has enough remaining capacity.
"""

from collections.abc import Sequence
from heapq import heapify, heappop, heappush
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.llm.arrays import Ragged, concat_ranges
from tallyard.llm.batches import Batches, rebatch_by_size
from tallyard.llm.inputs import has_duplicate_ids
from tallyard.llm.tokens import ENCODE_CHUNK_BYTES, Encoder, Vocabulary

PIECE_SCHEMA = (
    "doc_id long, copy long, doc_tokens long, start long, length long, "
    "sequence_id long, offset long, ids binary"
)


class Placement(NamedTuple):
    """A piece of the document at index ``document``, and its position in a sequence."""

    document: int
    start: int
    length: int
    sequence: int
    offset: int


def attention_cost(length: int, break_even: float) -> float:
    """Return a piece's linear plus quadratic cost. The terms are equal at length ``break_even``."""
    return length + length * length / break_even


def pack_balanced(
    lengths: Sequence[int], capacity: int, break_even: float
) -> list[Placement]:
    """Pack documents into the minimum number of sequences, balancing their cost.

    A long document first fills whole sequences of its own. A document that fits in no sequence is
    split: it fills the emptiest one and the remainder is requeued. Ties go to the earlier document
    and the earlier sequence.
    """
    placements, pending = [], []
    for doc_index, length in enumerate(lengths):
        remainder = length % capacity
        for start in range(0, length - remainder, capacity):
            placements.append(Placement(doc_index, start, capacity, len(placements), 0))
        if remainder:
            pending.append((-remainder, doc_index, length - remainder))
    heapify(pending)

    # Two heaps: available sequences by cost, and deferred ones by tokens used until a piece fits.
    available = [
        (0.0, seq_index, 0)
        for seq_index in range(len(placements), -(-sum(lengths) // capacity))
    ]
    deferred = []
    while pending:
        neg_length, doc_index, start = heappop(pending)
        length = -neg_length
        while deferred and deferred[0][0] + length <= capacity:
            heappush(available, heappop(deferred)[::-1])
        while available and available[0][2] + length > capacity:
            heappush(deferred, heappop(available)[::-1])
        cost, seq_index, n_used = (
            heappop(available) if available else heappop(deferred)[::-1]
        )
        n_placed = min(length, capacity - n_used)
        placements.append(Placement(doc_index, start, n_placed, seq_index, n_used))
        if n_placed < length:
            heappush(pending, (n_placed - length, doc_index, start + n_placed))
        if n_used + n_placed < capacity:
            heappush(
                available,
                (
                    cost + attention_cost(n_placed, break_even),
                    seq_index,
                    n_used + n_placed,
                ),
            )
    return placements


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 2_048,
    break_even: float = 6_144,
    shard_bytes: int = 1 << 22,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per piece. A piece covers ``length`` of the ``doc_tokens`` tokens of ``doc_id``,
    beginning at ``start``, and is placed at ``offset`` in ``sequence_id``. ``ids`` holds its token
    ids as little-endian uint32. ``break_even`` is about six times the model's hidden size.

    Packing is balanced within hash shards of about ``shard_bytes`` of text, each of which wastes
    less than one sequence. The result does not depend on input partitioning. Sequence ids are
    unique but not consecutive.

    Every row is packed: null or empty text is encoded as just the end token, and a null ``doc_id``
    is preserved. Duplicate rows, such as those in a mix, are distinguished by a zero-based ``copy``
    index. Other columns are ignored.
    """
    if min(capacity, break_even, shard_bytes) <= 0:
        raise ValueError("capacity, break_even and shard_bytes must be positive")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    # The constant accounts for per-row overhead.
    n_bytes = (
        texts.agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 32)).first()[0] or 1
    )
    n_shards = ceil(n_bytes / shard_bytes)

    def encode_batches(batches: Batches) -> Batches:
        encoder = None
        for batch in rebatch_by_size(batches, "text", ENCODE_CHUNK_BYTES):
            encoder = encoder or Encoder(vocabulary)
            ids = encoder.encode(Ragged.of_bytes(batch["text"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids.to_binary()})

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [(name, "ascending") for name in ("draw", "doc_id", "copy")]
        )
        id_bytes = Ragged.of_bytes(shard["ids"])
        values = id_bytes.values.view(vocabulary.id_type)
        ids = Ragged(values, id_bytes.offsets // values.itemsize)
        plan = Placement(
            *np.array(
                pack_balanced(ids.lengths.tolist(), capacity, break_even)
            ).T.copy()
        )
        pieces = values[
            concat_ranges(ids.starts[plan.document] + plan.start, plan.length)
        ]
        return pa.table(
            {
                "doc_id": shard["doc_id"].take(plan.document),
                "copy": shard["copy"].take(plan.document),
                "doc_tokens": ids.lengths[plan.document],
                "start": plan.start,
                "length": plan.length,
                "sequence_id": plan.sequence * n_shards + shard["shard"][0].as_py(),
                "offset": plan.offset,
                "ids": Ragged.of_lengths(pieces.astype("<u4"), plan.length).to_binary(),
            }
        )

    encoded = texts.mapInArrow(encode_batches, "doc_id long, ids binary")
    if has_duplicate_ids(texts, "doc_id"):
        copy_index = F.explode(F.sequence(F.lit(0), F.col("count") - 1)).alias("copy")
        encoded = (
            encoded.groupBy("doc_id", "ids").count().select("doc_id", "ids", copy_index)
        )
    else:
        encoded = encoded.withColumn("copy", F.lit(0).cast("long"))
    hashed = encoded.withColumn("draw", F.xxhash64("doc_id", "copy", "ids"))
    shards = hashed.withColumn("shard", F.pmod("draw", F.lit(n_shards))).groupBy(
        "shard"
    )
    return shards.applyInArrow(pack_shard, PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2_048, pad_id: int = 0
) -> DataFrame:
    """Build padded ``ids`` per ``sequence_id``, with piece ``lengths`` for the attention mask."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("pieces")
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(concatenated, 4 * capacity, F.lit(pad_id.to_bytes(4, "little")))
    columns = [
        "sequence_id",
        padded.alias("ids"),
        F.col("pieces.length").alias("lengths"),
    ]
    return pieces.groupBy("sequence_id").agg(sorted_pieces).select(columns)
