"""K-core decomposition of a graph.

Each vertex starts from its degree and repeatedly takes the h-index of its neighbours' values. The
values never increase and converge to the core numbers (Lü et al., "The H-index of a network node
and its relation to degree and coreness", 2016).
"""

from math import isqrt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.operators.adjacency import Adjacency, Messages
from tallyard.operators.components import compute_component_labels
from tallyard.operators.graph import STEPS_PER_CHECKPOINT, Graph
from tallyard.operators.pairs import PAIR_COLUMNS
from tallyard.operators.skew import salted_join
from tallyard.workspace import materialize_as_parquet

# Steps between searches for long chains. Most graphs converge before the first search.
STEPS_PER_CHAIN_SEARCH = 10 * STEPS_PER_CHECKPOINT


def core_numbers(arcs: DataFrame) -> DataFrame:
    """Return ``n_links`` and ``core`` per ``vertex``: the largest k whose k-core contains it."""
    graph = Graph(arcs)
    # A k-core has at least k * k arcs.
    upper_bound = F.least("n_links", F.lit(isqrt(graph.n_arcs))).cast("int")
    state = graph.degrees.select("vertex", upper_bound.alias("value"))
    has_converged, n_steps = not graph.n_vertices, 0
    with Adjacency(
        graph.arcs.select("vertex", "neighbour"), graph.n_arcs, graph.hubs
    ) as adjacency:
        while not has_converged:
            if n_steps >= STEPS_PER_CHAIN_SEARCH:
                with graph:
                    lowered = _lower_cascading_cores(
                        graph, state.toDF("vertex", "core")
                    )
                state, n_steps = lowered.toDF("vertex", "value"), 0
            updated = materialize_as_parquet(
                _iterate_h_indexes(adjacency, state, STEPS_PER_CHECKPOINT)
            )
            state, n_steps = updated.drop("changed"), n_steps + STEPS_PER_CHECKPOINT
            has_converged = not updated.filter("changed").count()
    core = F.col("value").cast("bigint").alias("core")
    return graph.degrees.join(state, "vertex").select("vertex", "n_links", core)


def _iterate_h_indexes(adjacency: Adjacency, state: DataFrame, steps: int) -> DataFrame:
    """Repeatedly set each vertex to the largest k such that k neighbours have a value >= k.

    Neighbour values are capped at the vertex's own and counted in a histogram to avoid sorting. The
    functions are nested so that they are pickled by value and executors need not import them.
    """

    def compute_h_indexes(cores: np.ndarray, messages: Messages) -> np.ndarray:
        ends = (cores + 1).cumsum(dtype=np.int64)
        starts = ends - cores - 1
        bins = starts[messages.receivers] + np.minimum(
            messages.values, cores[messages.receivers]
        )
        n_below = np.concatenate(
            ([0], np.bincount(bins, messages.weights, ends[-1]).cumsum())
        )
        n_at_least = n_below[ends].repeat(cores + 1) - n_below[:-1]
        has_support = n_at_least >= np.arange(ends[-1]) - starts.repeat(cores + 1)
        return np.add.reduceat(has_support, starts, dtype=np.int64) - 1

    def count_by_value(messages: Messages) -> Messages:
        keys = messages.receivers.astype(np.int64) << 32 | messages.values
        keys, counts = np.unique(keys, return_counts=True)
        return Messages(keys >> 32, keys & 0xFFFFFFFF, counts)

    return adjacency.iterate(state, compute_h_indexes, count_by_value, steps)


def _lower_cascading_cores(graph: Graph, cores: DataFrame) -> DataFrame:
    """Apply in one pass the decrements that would otherwise cascade over many iterations.

    A vertex with value k is *critical* if at most k neighbours have a value of at least k, and is
    flagged ``falls`` if fewer than k do. The decrement of a flagged vertex propagates to its whole
    connected component of critical vertices with the same value.
    """
    core = F.col("core")

    def join_neighbour_cores(values: DataFrame) -> DataFrame:
        messages = values.select(
            "vertex", F.col("vertex").alias("sender"), core.alias("heard")
        )
        return graph.hubs.join(graph.send(messages), graph.lookup(values), ["vertex"])

    by_vertex = join_neighbour_cores(cores).groupBy("vertex", "core")
    slack = by_vertex.agg((F.count_if(F.col("heard") >= core) - core).alias("spare"))
    critical = materialize_as_parquet(
        slack.filter("spare <= 0").withColumn("falls", F.col("spare") < 0)
    )
    edges = join_neighbour_cores(critical).filter("heard = core AND vertex < sender")
    components = materialize_as_parquet(
        compute_component_labels(edges.select("vertex", "sender").toDF(*PAIR_COLUMNS))
    )

    affected_labels = (
        components.join(critical.filter("falls"), "vertex").select("label").distinct()
    )
    affected_vertices = salted_join(
        components, affected_labels, ["label"], "semi", graph.n_vertices
    )
    lowered = core - F.col("label").isNotNull().cast("int")
    marked = cores.join(affected_vertices, "vertex", "left")
    return materialize_as_parquet(marked.select("vertex", lowered.alias("core")))
