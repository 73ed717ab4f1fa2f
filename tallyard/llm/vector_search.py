"""Exact top-k maximum inner product search with term-at-a-time scoring.

Vectors are sparse: ``terms`` holds the non-zero indices and ``weights`` their integer values.
Candidates are partitioned into shards and queries into blocks, both of bounded size. For each
(block, shard) tile, a task builds an inverted index of the shard. Each query accumulates its
terms' weighted postings into a dense score array, and the per-shard top-k results are merged.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.llm.arrays import Ragged, run_bounds
from tallyard.llm.batches import Batches
from tallyard.llm.inputs import filter_finite_vectors
from tallyard.operators.ranking import top_k
from tallyard.settings import get_task_slots

INT, LONG = np.iinfo(np.int32), np.iinfo(np.int64)

# Terms in at least this fraction of a shard's rows are stored densely to avoid per-row indexing.
DENSE_LIST_THRESHOLD = 0.25

# Approximate cap on non-zero entries per block or shard, regardless of vector dimension.
BUNDLE_ENTRIES = 1 << 21

# The indices of the shard rows that contain a term, and the corresponding weights.
PostingList = tuple[np.ndarray | slice, np.ndarray]


def quantize(embeddings: DataFrame, scale: float = 1_024) -> DataFrame:
    """Quantize embeddings to sparse vectors of ``floor(scale * x)``, clamped to the long range.

    Drops rows with a null ``vec_id``, a null embedding, or null or non-finite components. Rows are
    deduplicated by ``vec_id``, keeping the embedding that sorts first. Other columns are ignored.
    """
    entries = F.transform(
        "vector",
        lambda x, i: F.struct(i.alias("term"), F.floor(x * scale).alias("weight")),
    )
    nonzero = F.filter(entries, lambda entry: entry["weight"] != 0).alias("present")
    sparse = filter_finite_vectors(embeddings).select("vec_id", nonzero)
    return sparse.selectExpr(
        "vec_id", "present.term AS terms", "present.weight AS weights"
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    skip_own: bool = True,
    block_rows: int = 8_192,
) -> DataFrame:
    """Return the ``rank``, ``vec_id`` and ``score`` of the top ``k`` candidates per ``query_id``.

    Both inputs are sparse vectors with unique ids and terms, as produced by :func:`quantize`. Ties
    are broken by ascending ``vec_id``, and ``skip_own`` excludes self-matches by id. If there are
    fewer than ``k`` candidates, all are returned, including those that share no term with the query
    and score 0. Scores are exact, but clamped to the long range.
    """
    if k < 1:
        raise ValueError("k must be positive")
    n_blocks = _count_bundles(queries, block_rows)
    slots_per_block = get_task_slots(queries.sparkSession) / n_blocks
    n_shards = max(ceil(slots_per_block), _count_bundles(candidates, block_rows))

    def search_tiles(batches: Batches) -> Batches:
        for batch in batches:
            for block, shard in zip(batch["in_block"], batch["in_shard"]):
                matches = _top_k_in_shard(block.values, shard.values, k, skip_own)
                columns = [np.concatenate(parts) for parts in zip(*matches)]
                yield pa.record_batch(columns, ["query_id", "vec_id", "score"])

    blocks = _replicate_bundles(queries, "block", n_blocks, "shard", n_shards)
    tiles = blocks.join(
        _replicate_bundles(candidates, "shard", n_shards, "block", n_blocks), "tile"
    )
    shard_top_k = tiles.mapInArrow(
        search_tiles, "query_id long, vec_id long, score long"
    )
    return top_k(shard_top_k, [F.desc("score"), "vec_id"], k, per=["query_id"])


def _count_bundles(vectors: DataFrame, block_rows: int) -> int:
    n_rows, n_entries = vectors.agg(F.count("*"), F.sum(F.size("terms"))).first()
    return ceil(max(n_rows / block_rows, (n_entries or 1) / BUNDLE_ENTRIES))


def _replicate_bundles(
    vectors: DataFrame,
    bundle_col: str,
    n_bundles: int,
    replica_col: str,
    n_replicas: int,
) -> DataFrame:
    """Hash vectors into ``n_bundles`` lists sorted by id, and replicate each across its tiles."""
    sorted_vectors = F.sort_array(
        F.collect_list(F.struct("vec_id", "terms", "weights"))
    ).alias(f"in_{bundle_col}")
    bucketed = vectors.withColumn(
        bundle_col, F.pmod(F.xxhash64("vec_id"), F.lit(n_bundles))
    )
    # Repartition first: a map-side collect_list would hold a task's entire input in memory.
    bundles = (
        bucketed.repartition(n_bundles, bundle_col)
        .groupBy(bundle_col)
        .agg(sorted_vectors)
    )
    replicated = bundles.withColumn(
        replica_col, F.expr(f"explode(sequence(0L, {n_replicas - 1}L))")
    )
    # Tiles are small but compute-heavy, so AQE must not coalesce their partitions by size.
    n_tasks = min(n_bundles * n_replicas, 16 * get_task_slots(vectors.sparkSession))
    tiles = replicated.select(
        F.struct("block", "shard").alias("tile"), f"in_{bundle_col}"
    )
    return tiles.repartition(n_tasks, "tile")


def _top_k_in_shard(
    block: pa.StructArray, shard: pa.StructArray, k: int, skip_own: bool
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield query id, candidate id and score arrays for each query's top ``k`` in the shard."""
    query_ids, block_terms, block_weights = _unpack_vectors(block)
    vec_ids, shard_terms, shard_weights = _unpack_vectors(shard)
    score_bound = (
        _max_abs_weight(shard_weights)
        * _max_abs_weight(block_weights)
        * int(block_terms.lengths.max(initial=1))
    )
    # Use the narrowest dtype that cannot overflow. Beyond 64 bits, fall back to Python integers.
    dtype = (
        np.int32
        if score_bound <= INT.max
        else np.int64 if score_bound <= LONG.max else object
    )
    postings = _build_inverted_index(shard_terms, shard_weights.values.astype(dtype))

    for query_id, query_terms, query_weights in zip(
        query_ids, block_terms, block_weights
    ):
        scores = np.zeros(len(vec_ids), dtype)
        for term, weight in zip(query_terms.tolist(), query_weights.tolist()):
            if term in postings:
                rows, values = postings[term]
                scores[rows] += weight * values
        if dtype is object:
            scores = scores.clip(LONG.min, LONG.max).astype(np.int64)
        top_rows = _top_k_indices(scores, k + skip_own)
        if skip_own:
            top_rows = top_rows[vec_ids[top_rows] != query_id][:k]
        yield np.full(len(top_rows), query_id), vec_ids[top_rows], scores[
            top_rows
        ].astype(np.int64)


def _build_inverted_index(terms: Ragged, weights: np.ndarray) -> dict[int, PostingList]:
    n_rows = len(terms.lengths)

    def build_posting_list(rows: np.ndarray, values: np.ndarray) -> PostingList:
        if len(rows) < DENSE_LIST_THRESHOLD * n_rows:
            return rows, values
        dense_values = np.zeros(n_rows, values.dtype)
        dense_values[rows] = values
        return slice(None), dense_values

    order = terms.values.argsort(kind="stable")
    bounds = run_bounds(terms.values[order])
    grouped = (Ragged(x[order], bounds) for x in (terms.owners(), weights))
    return dict(
        zip(
            terms.values[order[bounds[:-1]]].tolist(), map(build_posting_list, *grouped)
        )
    )


def _unpack_vectors(vectors: pa.StructArray) -> tuple[np.ndarray, Ragged, Ragged]:
    ids, terms, weights = vectors.flatten()
    return ids.to_numpy(), Ragged.of_lists(terms), Ragged.of_lists(weights)


def _max_abs_weight(weights: Ragged) -> int:
    return max(int(weights.values.max(initial=1)), -int(weights.values.min(initial=0)))


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top ``k`` scores, lowest score last. Ties favour lower indices."""
    k = min(k, len(scores))
    cutoff = np.partition(scores, -k)[-k]
    return np.concatenate(
        ((scores > cutoff).nonzero()[0], (scores == cutoff).nonzero()[0])
    )[:k]
