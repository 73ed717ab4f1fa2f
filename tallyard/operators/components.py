"""Connected components by repeated local contraction.

In each step, every task merges the vertices connected by the edges in its partition (Lattanzi et
al., "Filtering: a method for solving graph problems in MapReduce", 2011). A vertex assigned
different roots by different tasks connects those roots in the next step. Edges are partitioned by
the endpoint with the lower seeded hash, so the graph shrinks by a constant fraction per step and
even a long chain needs only a logarithmic number of steps. Any partitioning of the edges is
correct, so a hub's edges can be split across tasks.
"""

from collections.abc import Callable, Iterator, Sequence
from math import inf

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.operators.pairs import PAIR_COLUMNS
from tallyard.operators.skew import join_lookup, salted_join
from tallyard.settings import Settings
from tallyard.workspace import materialize, materialize_with_metrics

Chunks = Iterator[pd.DataFrame]


def connected_components(
    vertices: DataFrame, edges: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Assign each ``vertex`` its component's minimum vertex as ``label`` and size as ``n_members``.

    ``edges`` has columns ``item_a`` and ``item_b``. Each combination of ``scope`` values is treated
    as a separate graph. Isolated vertices form singleton components.
    """
    labelled = vertices.join(
        compute_component_labels(edges, scope), [*scope, "vertex"], "left"
    )
    return canonicalize_labels(
        labelled.withColumn("label", F.coalesce("label", "vertex")), scope
    )


def compute_component_labels(
    edges: DataFrame, scope: Sequence[str] = (), max_links: float = inf
) -> DataFrame:
    """Return each ``vertex`` in ``edges`` with its component's representative as ``label``.

    ``max_links`` is a known upper bound on the edge count, which can save iterations.
    """
    contractions = []
    while True:
        # Use each seed twice: the second step contracts the stars left by the first.
        roots, metrics = materialize_with_metrics(
            _find_local_roots(edges, scope, max_links, seed=len(contractions) // 2),
            n_vertices=F.count("*"),
            n_links=F.sum(F.size("roots") - 1),
        )
        first_root = F.col("roots")[0]
        contractions.append(
            (
                roots.select(*scope, "vertex", first_root.alias("label")),
                metrics["n_vertices"],
            )
        )
        if not (max_links := metrics["n_links"]):
            break
        other_roots = F.explode(F.slice("roots", 2, F.size("roots")))
        edges = roots.select(
            *scope, first_root.alias("item_a"), other_roots.alias("item_b")
        ).distinct()

    labels, _ = contractions.pop()
    for earlier_labels, n_vertices in reversed(contractions):
        final_labels = labels.toDF(*scope, "label", "final")
        joined = salted_join(
            earlier_labels, final_labels, [*scope, "label"], "left", n_vertices
        )
        labels = joined.select(
            *scope, "vertex", F.coalesce("final", "label").alias("label")
        )
    return labels


def canonicalize_labels(labelled: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Replace each ``label`` with the minimum ``vertex`` in its group, and add ``n_members``."""
    labelled = materialize(labelled)
    groups = labelled.groupBy(*scope, "label").agg(
        F.min("vertex").alias("least"), F.count("*").alias("n_members")
    )
    joined = join_lookup(labelled, materialize(groups), [*scope, "label"])
    return joined.drop("label").withColumnRenamed("least", "label")


def _find_local_roots(
    edges: DataFrame, scope: Sequence[str], max_links: float, seed: int
) -> DataFrame:
    """Return each ``vertex`` with its partition-local ``roots``, sorted by their seeded hash.

    Edges are sorted within partitions so that task retries produce the same roots. Once the
    remaining edges fit in one chunk, a single task processes them all.
    """

    def hash_vertex(vertex_column: str) -> Column:
        return F.xxhash64(F.lit(seed), vertex_column)

    min_endpoint_hash = F.least(*map(hash_vertex, PAIR_COLUMNS)).alias("first_end")
    chunk_size = Settings.of(edges.sparkSession).pairs_per_task
    partitioned = edges.select(*scope, *PAIR_COLUMNS, min_endpoint_hash)
    if max_links <= chunk_size:
        partitioned = partitioned.repartition(1)
    else:
        partitioned = partitioned.hint("rebalance", *scope, "first_end")
    hashed = partitioned.sortWithinPartitions(
        *scope, "first_end", *PAIR_COLUMNS
    ).select(
        *scope,
        *PAIR_COLUMNS,
        hash_vertex("item_a").alias("draw_a"),
        hash_vertex("item_b").alias("draw_b"),
    )
    schema = edges.select(*scope, *PAIR_COLUMNS).toDF(*scope, "vertex", "root").schema
    local_roots = hashed.mapInPandas(
        _make_root_finder(list(scope), chunk_size), schema.simpleString()
    )
    sorted_roots = F.sort_array(
        F.collect_set(F.struct(hash_vertex("root").alias("draw"), "root"))
    )
    return local_roots.groupBy(*scope, "vertex").agg(
        sorted_roots["root"].alias("roots")
    )


def _make_root_finder(scope: list[str], chunk_size: int) -> Callable[[Chunks], Chunks]:
    """Build a function that maps each vertex to its lowest-hash connected vertex per bounded chunk.

    The functions are nested so that they are pickled by value and executors need not import them.
    """

    def union_find(a: np.ndarray, b: np.ndarray, n_vertices: int) -> np.ndarray:
        """Return the minimum index in each vertex's component, given edges from ``a`` to ``b``."""
        parent = np.arange(n_vertices)
        while (a != b).any():
            # Attach each root to its smallest adjacent root, then apply path compression.
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while (parent[parent] != parent).any():
                parent = parent[parent]
            a, b = parent[a], parent[b]
        return parent

    def find_chunk_roots(edges: pd.DataFrame) -> pd.DataFrame:
        columns = ["draw", *scope, "vertex"]
        sides = [
            edges[[f"draw_{s}", *scope, f"item_{s}"]].set_axis(columns, axis=1)
            for s in "ab"
        ]
        endpoints = pd.concat(sides, ignore_index=True)
        # Assign vertex indices in hash order.
        indices = endpoints.groupby(columns).ngroup().to_numpy()
        vertices = endpoints.iloc[np.unique(indices, return_index=True)[1]].drop(
            columns="draw"
        )
        roots = union_find(*indices.reshape(2, -1), len(vertices))
        return vertices.assign(root=vertices["vertex"].to_numpy()[roots])

    def find_roots(batches: Chunks) -> Chunks:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= chunk_size:
                yield find_chunk_roots(pd.concat(buffer))
                buffer = []
        if buffer:
            yield find_chunk_roots(pd.concat(buffer))

    return find_roots
