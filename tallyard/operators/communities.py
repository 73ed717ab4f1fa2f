"""Communities of high modularity, by the Louvain method with synchronous moves.

See Blondel et al., "Fast unfolding of communities in large networks", 2008, and Hamann et al.,
"Distributed graph clustering using modularity and map equation", 2018. Plain label propagation
would let a few hubs pull everything into one community; modularity discounts links to hubs.

The *state* of a graph has each ``vertex`` with its ``strength`` and its community's ``label``.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.operators.components import canonicalize_labels
from tallyard.operators.graph import Graph
from tallyard.operators.skew import HotKeys, salted_join
from tallyard.workspace import Scratch, materialize_as_parquet

# The share of vertices that may move in one step. If all did, neighbours would swap for ever.
MOVING_PERCENT = 70

# Moving ends once modularity has risen by no more than this within so many steps.
MIN_RISE = 0.001
PATIENCE = 2

StateWithGain = tuple[DataFrame, float]


def detect_communities(arcs: DataFrame) -> DataFrame:
    """Give each ``vertex`` its community's least vertex as ``label``, its size as ``n_members``,
    and the ``inside_share`` of the vertex's link weight that stays in the community.

    Each vertex moves to the neighbouring community that suits it best, for as long as modularity
    rises. Then whole communities do the same. The two take turns until merging brings nothing.
    """
    with Graph(arcs) as network:
        state = network.degrees.select(
            "vertex", "strength", F.col("vertex").alias("label")
        )
        for turn in count():
            state, _ = _optimize_modularity(
                network, state, network.total_weight, seed=2 * turn
            )
            state, rise = _merge_communities(network, state, seed=2 * turn + 1)
            if rise <= MIN_RISE:
                break

        inside = F.sum(
            F.when(F.col("label") == F.col("other"), F.col("weight")).otherwise(0)
        )
        members = _join_endpoint_labels(network, state).groupBy("vertex", "label")
        return canonicalize_labels(
            members.agg((inside / F.sum("weight")).alias("inside_share"))
        )


def _merge_communities(network: Graph, state: DataFrame, seed: int) -> StateWithGain:
    """Improve the graph whose vertices are the communities, and let their members follow."""
    between = _join_endpoint_labels(network, state).filter(
        F.col("label") != F.col("other")
    )
    arcs = (
        between.groupBy("label", "other")
        .sum("weight")
        .toDF("vertex", "neighbour", "weight")
    )
    alone = (
        _compute_community_volumes(state)
        .toDF("vertex", "strength")
        .withColumn("label", F.col("vertex"))
    )
    with Graph(arcs) as graph:
        merged, rise = _optimize_modularity(graph, alone, network.total_weight, seed)
    moves = merged.select("vertex", "label").toDF("label", "moved_to")
    moved = salted_join(state, moves, ["label"], max_rows=network.n_vertices)
    return (
        materialize_as_parquet(
            moved.selectExpr("vertex", "strength", "moved_to AS label")
        ),
        rise,
    )


def _join_endpoint_labels(graph: Graph, state: DataFrame) -> DataFrame:
    """The arcs with the ``label`` of their vertex and that of their neighbour as ``other``."""
    labels = state.select("vertex", "label")
    return graph.hubs.join(
        graph.send(labels.toDF("vertex", "other")), labels, ["vertex"]
    )


def _compute_community_volumes(state: DataFrame) -> DataFrame:
    """Per ``label`` the summed strength of its vertices."""
    return state.groupBy("label").agg(F.sum("strength").alias("volume"))


def _optimize_modularity(
    graph: Graph, state: DataFrame, total_weight: int, seed: int
) -> StateWithGain:
    """The best state before no vertex wants to move or modularity stalls, and by how much it rose.

    A checkpoint inherits its plan's size estimate, and every join multiplies estimates. So states
    are written as tables, whose sizes are known.
    """
    states, fits = [], []
    with Scratch(state.sparkSession) as scratch:
        for step in count():
            moved = scratch.store(_move(graph, state, total_weight, seed=[seed, step]))
            fit, n_restless = moved.agg(F.sum("fit"), F.count_if("restless")).first()
            states.append(state)
            fits.append((fit or 0) / max(total_weight, 1))
            stalls = step >= PATIENCE and max(fits) <= max(fits[:-PATIENCE]) + MIN_RISE
            if stalls or not n_restless:
                return (
                    materialize_as_parquet(states[fits.index(max(fits))]),
                    max(fits) - fits[0],
                )
            state = moved.select(state.columns)


def _move(
    graph: Graph, state: DataFrame, total_weight: int, seed: list[int]
) -> DataFrame:
    """One step: some vertices take the ``label`` that raises modularity most.

    Before the step, a ``restless`` vertex had a better place, and the sum of ``fit`` was the total
    weight times the modularity, but for a constant.
    """
    offers = graph.send(state.select("vertex", "label"))
    staying = state.select("vertex", "label", F.lit(0).alias("weight"))
    choices = offers.unionByName(staying)
    pulls = choices.groupBy("vertex", "label").agg(F.sum("weight").alias("pull"))

    # A community's volume bounds the number of vertices that it pulls at.
    volumes = _compute_community_volumes(state)
    current = state.withColumnRenamed("label", "current")
    large = HotKeys.from_sizes(volumes, ["label"], "volume", graph.n_vertices)
    options = large.join(pulls, graph.lookup(volumes), ["label"])
    options = graph.hubs.join(options, graph.lookup(current), ["vertex"])

    stays = F.col("label") == F.col("current")
    may_move = F.pmod(F.xxhash64(F.lit(seed), "vertex"), 100) < MOVING_PERCENT
    others = F.col("volume") - F.when(stays, F.col("strength")).otherwise(0)
    gain = F.col("pull") - F.col("strength") / total_weight * others
    choice = F.when(
        stays | may_move, F.struct(gain.alias("gain"), stays.alias("stays"), "label")
    )
    fit = F.max(F.when(stays, gain))
    return options.groupBy("vertex", "strength").agg(
        F.max(choice)["label"].alias("label"),
        fit.alias("fit"),
        (F.max(gain) > fit).alias("restless"),
    )
