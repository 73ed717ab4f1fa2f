"""Cluster near-duplicate embeddings using an epsilon grid order join.

Based on Böhm et al., "Epsilon Grid Order" (2001). Unit vectors with high enough cosine similarity
lie within a distance epsilon of each other, as do their projections onto the leading principal
axes. Vectors are sorted by their cell in a grid of that width, and the sorted sequence is
self-joined recursively: a pair of intervals is split further unless their bounding boxes are too
far apart. Spark joins recurse down to task-sized blocks, and each task continues on its block pair.

The join is exact. Pruning depends on how much variance the leading axes capture; for isotropic
vectors little is pruned and the cost is quadratic.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.llm.batches import Batches
from tallyard.llm.grid_order import Grid, to_scaled_matrix
from tallyard.llm.inputs import filter_finite_vectors
from tallyard.operators.components import compute_component_labels, canonicalize_labels
from tallyard.operators.ranking import add_global_rank
from tallyard.operators.skew import salted_join
from tallyard.settings import get_task_slots
from tallyard.workspace import Scratch, materialize_as_parquet

# Number of subintervals that an interval of blocks is split into at each level of Spark joins.
FAN_OUT = 16

# Maximum number of values per block at any vector width. A block always fits at least one vector.
BLOCK_CELLS = 1 << 21

# Subspace dimension and number of iterations used to estimate the principal axes.
N_DIRECTIONS = 64
N_PASSES = 3


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    n_axes: int = 8,
    block_rows: int = 4_096,
    leaf_rows: int = 256,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and a ``kept`` flag for each ``vec_id``.

    Vectors are linked if their cosine similarity, in double precision, is at least ``min_cosine``.
    Each connected component is labelled with its minimum id, and that vector is kept. Identical
    vectors are compared only once, and links are counted and merged within each task, never fully
    materialized. The other arguments only affect how the work is partitioned.

    Embeddings that are null, zero or contain null or non-finite values have no links. Shorter ones
    are treated as zero-padded. Rows with a null ``vec_id`` are dropped, and the rest are
    deduplicated by ``vec_id``, keeping the minimum embedding. Other columns are ignored.
    """
    if not 0 < min_cosine < 1:
        raise ValueError("min_cosine must lie between 0 and 1")
    vectors = filter_finite_vectors(embeddings).filter(
        F.exists("vector", lambda x: x != 0)
    )
    all_ids = embeddings.select(F.col("vec_id").cast("long")).dropna().distinct()

    with Scratch(embeddings.sparkSession) as scratch:
        vector_counts = vectors.groupBy("vector").agg(F.min("vec_id"), F.count("*"))
        distinct_vectors = scratch.store(
            vector_counts.toDF("vector", "original", "n_copies")
        )
        sizes = distinct_vectors.agg(
            F.count("*"), F.sum("n_copies"), F.max(F.size("vector"))
        ).first()
        n_distinct, n_vectors, width = (size or 1 for size in sizes)
        grid = Grid(
            principal_axes(distinct_vectors, width, n_axes), min_cosine, leaf_rows
        )
        # Cap the block size so that small inputs still use all cores.
        parallel_block_rows = ceil(
            n_distinct / (2 * get_task_slots(embeddings.sparkSession))
        )
        block_rows = min(block_rows, _max_block_rows(width), parallel_block_rows)
        blocks = scratch.store(_build_sorted_blocks(distinct_vectors, grid, block_rows))
        matches = scratch.store(
            _join_blocks(blocks, grid, ceil(n_distinct / block_rows))
        )

        links = (
            matches.filter("original != root")
            .select("original", "root")
            .toDF("item_a", "item_b")
        )
        components = canonicalize_labels(
            compute_component_labels(links.distinct(), max_links=matches.count())
        )
        link_counts = matches.groupBy("original").agg(
            F.sum("n_others").alias("n_others")
        )
        link_counts = link_counts.join(
            components.withColumnRenamed("vertex", "original"), "original"
        )
        vector_labels = distinct_vectors.join(link_counts, "original", "left").select(
            "vector",
            (F.col("n_copies") - 1 + F.coalesce("n_others", F.lit(0))).alias("n_links"),
            F.coalesce("label", "original").alias("label"),
        )
        labelled = salted_join(
            vectors, scratch.store(vector_labels), ["vector"], max_rows=n_vectors
        )
        result = all_ids.join(labelled, "vec_id", "left").select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("label", "vec_id").alias("component_id"),
        )
        return materialize_as_parquet(
            result.withColumn("kept", F.col("vec_id") == F.col("component_id"))
        )


def _max_block_rows(width: int) -> int:
    return max(BLOCK_CELLS // width, 1)


def principal_axes(vectors: DataFrame, width: int, n_axes: int) -> np.ndarray:
    """Return the leading principal axes of the normalized vectors as orthonormal columns.

    Uses subspace iteration over all vectors, so memory is linear rather than quadratic in the
    width. If the subspace dimension equals the width, a single pass is exact.
    """
    n_directions = min(width, max(N_DIRECTIONS, n_axes))
    axes, _ = np.linalg.qr(np.random.default_rng(0).normal(size=(width, n_directions)))
    for _ in range(1 if n_directions == width else N_PASSES):
        axes = np.linalg.svd(
            _multiply_by_scatter_matrix(vectors, axes), full_matrices=False
        )[0]
    return axes[:, :n_axes]


def _multiply_by_scatter_matrix(vectors: DataFrame, axes: np.ndarray) -> np.ndarray:
    """Multiply the normalized vectors' scatter matrix by ``axes`` without materializing it."""
    width, n_directions = axes.shape

    def sum_products(batches: Batches) -> Batches:
        # Appending a column of ones to both operands also yields the sums and the row count.
        products = np.zeros((width + 1, n_directions + 1))
        for batch in batches:
            for start in range(0, len(batch), _max_block_rows(width)):
                chunk = batch["vector"].slice(start, _max_block_rows(width))
                matrix, norms = to_scaled_matrix(chunk, width)
                left, right = (
                    np.hstack((x, norms)) / norms for x in (matrix, matrix @ axes)
                )
                products += left.T @ right
        cells = np.flatnonzero(products)
        yield pa.record_batch({"cell": cells, "value": products.flat[cells]})

    partial_sums = vectors.select("vector").mapInArrow(
        sum_products, "cell long, value double"
    )
    cells, values = partial_sums.groupBy("cell").sum("value").toArrow().columns
    products = np.zeros((width + 1, n_directions + 1))
    products.flat[cells.to_numpy()] = values.to_numpy()
    n_rows = max(products[-1, -1], 1)
    return products[:-1, :-1] - np.outer(products[:-1, -1], products[-1, :-1]) / n_rows


def _build_sorted_blocks(
    distinct_vectors: DataFrame, grid: Grid, block_rows: int
) -> DataFrame:
    """Group vectors in grid order into blocks with ``members`` and ``low``/``high`` bounds."""

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        return pa.array(grid.project(vectors).tolist())

    cell = F.transform("point", lambda x: F.floor(x / grid.epsilon))
    projected = distinct_vectors.withColumn("point", project("vector")).withColumn(
        "cell", cell
    )
    ranked = add_global_rank(projected, ["cell", "point", "original"])
    coordinates = [F.col("point")[axis] for axis in grid.axis_numbers]
    member = F.struct("rank", "original", "n_copies", "vector")
    return ranked.groupBy(F.expr(f"(rank - 1) DIV {block_rows}").alias("block")).agg(
        F.array(*map(F.min, coordinates)).alias("low"),
        F.array(*map(F.max, coordinates)).alias("high"),
        F.sort_array(F.collect_list(member)).alias("members"),
    )


def _join_blocks(blocks: DataFrame, grid: Grid, n_blocks: int) -> DataFrame:
    def join_block_pairs(batches: Batches) -> Batches:
        for batch in batches:
            for a, b in zip(batch["members_a"], batch["members_b"]):
                yield grid.links_between(a.values, b.values)

    pairs = _find_candidate_interval_pairs(blocks, grid, n_blocks)
    for side in "ab":
        pairs = pairs.join(
            blocks.select("block", "members").toDF(side, f"members_{side}"), side
        )
    return pairs.mapInArrow(join_block_pairs, "original long, n_others long, root long")


def _find_candidate_interval_pairs(
    blocks: DataFrame, grid: Grid, n_blocks: int, span: int = 1
) -> DataFrame:
    """Return pairs ``a <= b`` of ``span``-block intervals with bounding boxes within epsilon."""
    if span >= n_blocks:
        return blocks.sparkSession.range(1).select("id", "id").toDF("a", "b")
    axes = grid.axis_numbers
    bounding_boxes = blocks.groupBy(F.expr(f"block DIV {span}")).agg(
        F.array(*(F.min(F.col("low")[axis]) for axis in axes)),
        F.array(*(F.max(F.col("high")[axis]) for axis in axes)),
    )
    pairs = _find_candidate_interval_pairs(blocks, grid, n_blocks, span * FAN_OUT)
    for side in "ab":
        subintervals = F.sequence(
            F.col(side) * FAN_OUT, (F.col(side) + 1) * FAN_OUT - 1
        )
        pairs = pairs.withColumn(side, F.explode(subintervals))
        pairs = pairs.join(
            bounding_boxes.toDF(side, f"low_{side}", f"high_{side}"), side
        )
    gaps = (
        f"greatest(low_a[{i}] - high_b[{i}], low_b[{i}] - high_a[{i}], 0)" for i in axes
    )
    within_epsilon = sum(F.expr(gap) ** 2 for gap in gaps) <= grid.epsilon**2
    return pairs.filter((F.col("a") <= F.col("b")) & within_epsilon).select("a", "b")
