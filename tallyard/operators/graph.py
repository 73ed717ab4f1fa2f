"""An undirected graph representation for iterative algorithms, and weighted PageRank."""

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.operators.adjacency import Adjacency, Messages
from tallyard.operators.skew import HotKeys
from tallyard.settings import Settings, get_shuffle_partitions
from tallyard.workspace import (
    materialize,
    materialize_with_metrics,
    materialize_as_parquet,
)

ARCS_PER_TASK = 15_000
STEPS_PER_CHECKPOINT = 5


class Graph:
    """A graph with two ``arcs`` (``vertex``, ``neighbour``, ``weight``) per edge, one each way.

    ``degrees`` holds each vertex's degree (``n_links``) and weighted degree (``strength``).

    As a context manager, it caches the partitioned and sorted arcs so that each step shuffles only
    vertex values. A hub's arcs are salted across all partitions. The cache is backed by a
    materialized table, from which lost partitions are recomputed.
    """

    def __init__(self, arcs: DataFrame):
        settings = Settings.of(arcs.sparkSession)
        self.arcs = materialize_as_parquet(arcs)
        self.degrees, metrics = materialize_with_metrics(
            self.arcs.groupBy("vertex").agg(
                F.count("*").alias("n_links"), F.sum("weight").alias("strength")
            ),
            n_vertices=F.count("*"),
            n_arcs=F.sum("n_links"),
            weight=F.sum("strength"),
            most_links=F.max("n_links"),
        )
        self.n_vertices = metrics["n_vertices"]
        self.n_arcs = metrics["n_arcs"] or 0
        self.total_weight = metrics["weight"] or 0
        self.hubs = HotKeys.from_sizes(
            self.degrees, ["vertex"], "n_links", metrics["most_links"] or 0
        )
        self.has_few_vertices = self.n_vertices <= settings.broadcast_rows

        self._keys = ["vertex", "_salt"] if self.hubs else ["vertex"]
        salted_arcs = (
            self.hubs.scatter(self.arcs, ["vertex"]) if self.hubs else self.arcs
        )
        n_partitions = min(
            self.n_arcs // ARCS_PER_TASK + 1, get_shuffle_partitions(arcs.sparkSession)
        )
        self._placed = salted_arcs.repartition(
            n_partitions, *self._keys
        ).sortWithinPartitions(*self._keys)

    def __enter__(self) -> "Graph":
        self._placed.persist(StorageLevel.MEMORY_AND_DISK).count()
        return self

    def __exit__(self, *error) -> None:
        self._placed.unpersist()

    def lookup(self, values: DataFrame) -> DataFrame:
        """Broadcast ``values`` (at most one row per vertex) if the graph is small and hub-free."""
        return (
            F.broadcast(values) if self.has_few_vertices and not self.hubs else values
        )

    def send(self, values: DataFrame) -> DataFrame:
        """Send each vertex's row to its neighbours.

        Returns one row per arc with the receiving ``vertex``, the ``weight`` and the sender's other
        columns. For small graphs, values are broadcast, so grouping by receiver needs no shuffle.
        """
        value_columns = [name for name in values.columns if name != "vertex"]
        if self.has_few_vertices:
            senders = F.broadcast(values.withColumnRenamed("vertex", "neighbour"))
            return self._placed.join(senders, "neighbour").select(
                "vertex", "weight", *value_columns
            )
        senders = self.hubs.replicate(values, ["vertex"]) if self.hubs else values
        messages = self._placed.join(senders.hint("merge"), self._keys)
        return messages.select(
            F.col("neighbour").alias("vertex"), "weight", *value_columns
        )


def pagerank(arcs: DataFrame, steps: int = 20, damping: float = 0.85) -> DataFrame:
    """Return ``n_links`` and weighted PageRank (``centrality``) after exactly ``steps`` iterations.

    Messages carry a vertex's *contribution*: its centrality per unit of edge weight.
    """
    graph = Graph(arcs)
    uniform_rank = 1 / max(graph.n_vertices, 1)

    def update_contribs(contribs: np.ndarray, messages: Messages) -> np.ndarray:
        received = np.bincount(
            messages.receivers, messages.values * messages.weights, len(contribs)
        )
        strengths = np.bincount(messages.receivers, messages.weights, len(contribs))
        return ((1 - damping) * uniform_rank + damping * received) / strengths

    def average_contribs(messages: Messages) -> Messages:
        receivers, indices = np.unique(messages.receivers, return_inverse=True)
        sums = np.bincount(indices, messages.values * messages.weights)
        weights = np.bincount(indices, messages.weights)
        return Messages(receivers, sums / np.where(weights == 0, 1, weights), weights)

    contribs = graph.degrees.select(
        "vertex", (uniform_rank / F.col("strength")).alias("value")
    )
    weighted_arcs = graph.arcs.select(
        "vertex", "neighbour", F.col("weight").cast("double")
    )
    with Adjacency(weighted_arcs, graph.n_arcs, graph.hubs) as adjacency:
        for completed_steps in range(0, steps, STEPS_PER_CHECKPOINT):
            n_steps = min(STEPS_PER_CHECKPOINT, steps - completed_steps)
            contribs = materialize(
                adjacency.iterate(contribs, update_contribs, average_contribs, n_steps)
            )
    centrality = (F.col("value") * F.col("strength")).alias("centrality")
    return graph.degrees.join(contribs, "vertex").select(
        "vertex", "n_links", centrality
    )
