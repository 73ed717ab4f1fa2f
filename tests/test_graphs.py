"""Test graph operators against their textbook definitions."""

from collections import Counter, defaultdict
from contextlib import suppress
from itertools import combinations, pairwise
from pathlib import Path
from random import Random

import pytest

from tallyard.operators import communities as louvain
from tallyard.operators.adjacency import Adjacency
from tallyard.operators.communities import detect_communities
from tallyard.operators.components import connected_components
from tallyard.operators.cores import core_numbers
from tallyard.operators.graph import Graph, pagerank
from tallyard.session import session_options
from tests.building import create_df
from tests.comparing import to_sorted_rows

WeightedEdges = dict[tuple[int, int], int]


def build_hub_clique_tail_graph() -> WeightedEdges:
    rng = Random(0)
    edges = [(0, leaf) for leaf in range(1, 50)] + list(combinations(range(50, 56), 2))
    edges += [tuple(sorted(rng.sample(range(1, 56), 2))) for _ in range(60)]
    edges += [*pairwise(range(55, 64)), (70, 71)]
    return {edge: rng.randint(1, 5) for edge in edges}


def build_adjacency(edges: WeightedEdges) -> dict[int, dict[int, int]]:
    adjacency = defaultdict(dict)
    for (a, b), weight in edges.items():
        adjacency[a][b] = adjacency[b][a] = weight
    return dict(adjacency)


def create_arcs_df(spark, edges: WeightedEdges):
    arcs = [
        (a, b, w)
        for a, neighbours in build_adjacency(edges).items()
        for b, w in neighbours.items()
    ]
    return create_df(spark, "vertex int, neighbour int, weight bigint", arcs)


def compute_reference_core_numbers(edges: WeightedEdges) -> dict[int, int]:
    """Compute core numbers by repeatedly removing the minimum-degree vertex (peeling)."""
    adjacency = build_adjacency(edges)
    cores = {}
    core = 0
    while adjacency:
        vertex = min(adjacency, key=lambda v: len(adjacency[v]))
        core = cores[vertex] = max(core, len(adjacency[vertex]))
        for neighbour in adjacency.pop(vertex):
            del adjacency[neighbour][vertex]
    return cores


@pytest.fixture(params=["plain", "as if huge"])
def either_size(request):
    if request.param == "as if huge":
        request.getfixturevalue("tiny_thresholds")


def test_connected_components_handles_long_chain_across_partitions(
    spark, tiny_thresholds
):
    chain = Random(0).sample(range(100, 1_100), 1_000)
    edges = [*pairwise(chain), *((0, leaf) for leaf in range(1, 60))]
    vertices_df = create_df(
        spark, "vertex int", [(v,) for v in [*chain, *range(60), 99]]
    )
    with session_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        components_df = connected_components(
            vertices_df, create_df(spark, "item_a int, item_b int", edges)
        )
        component_sizes = Counter(
            to_sorted_rows(components_df.select("label", "n_members"))
        )
    assert component_sizes == {(100, 1_000): 1_000, (0, 60): 60, (99, 1): 1}


def test_pagerank_matches_power_iteration(spark, either_size):
    edges = build_hub_clique_tail_graph()
    adjacency = build_adjacency(edges)
    ranks = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(7):
        contributions = {
            vertex: ranks[vertex] / sum(adjacency[vertex].values())
            for vertex in adjacency
        }
        ranks = {
            vertex: 0.15 / len(adjacency)
            + 0.85 * sum(contributions[n] * w for n, w in neighbours.items())
            for vertex, neighbours in adjacency.items()
        }
    ranks_df = pagerank(create_arcs_df(spark, edges), steps=7).select(
        "vertex", "centrality"
    )
    assert dict(to_sorted_rows(ranks_df)) == pytest.approx(ranks)


def build_dense_graph() -> WeightedEdges:
    rng = Random(0)
    return {tuple(sorted(rng.sample(range(2_000), 2))): 1 for _ in range(60_000)}


def get_shuffle_file_sizes(spark) -> dict[Path, int]:
    """Return the size of each shuffle file, skipping files that Spark deletes during the scan."""
    sizes = {}
    for local_dir in (
        spark.sparkContext._jsc.sc().env().blockManager().getLocalDiskDirs()
    ):
        for file in Path(local_dir).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
    return sizes


def run_and_measure_shuffle(
    spark, monkeypatch, algorithm, edges: WeightedEdges
) -> tuple[list[tuple], int]:
    """Run ``algorithm`` with too many vertices to broadcast; return its rows and shuffle bytes."""
    monkeypatch.setattr("tallyard.workspace.DROP_SHUFFLE_FILES", {})
    existing_files = get_shuffle_file_sizes(spark)
    with session_options(spark, {"spark.tallyard.broadcast_rows": "5"}):
        result_df = algorithm(create_arcs_df(spark, edges))
    shuffle_bytes = sum(
        size
        for file, size in get_shuffle_file_sizes(spark).items()
        if file not in existing_files
    )
    return to_sorted_rows(result_df), shuffle_bytes


def test_pagerank_does_not_reshuffle_edges_each_iteration(spark, monkeypatch):
    edges = build_dense_graph()
    rows, shuffle_bytes = run_and_measure_shuffle(spark, monkeypatch, pagerank, edges)
    assert sum(centrality for _, _, centrality in rows) == pytest.approx(1)
    assert shuffle_bytes < 45 * len(edges)


def test_core_numbers_match_peeling_algorithm(spark, either_size):
    edges = build_hub_clique_tail_graph()
    adjacency = build_adjacency(edges)
    expected = [
        (vertex, len(adjacency[vertex]), core)
        for vertex, core in compute_reference_core_numbers(edges).items()
    ]
    assert sorted(to_sorted_rows(core_numbers(create_arcs_df(spark, edges)))) == sorted(
        expected
    )


def test_core_numbers_do_not_reshuffle_edges_each_iteration(spark, monkeypatch):
    edges = build_dense_graph()
    rows, shuffle_bytes = run_and_measure_shuffle(
        spark, monkeypatch, core_numbers, edges
    )
    assert {vertex: core for vertex, _, core in rows} == compute_reference_core_numbers(
        edges
    )
    assert shuffle_bytes < 45 * len(edges)


def test_core_numbers_converge_in_few_iterations_on_long_chain(spark, monkeypatch):
    cycle_edges = [*pairwise(range(2_000, 2_300)), (2_000, 2_299)]
    edges = build_hub_clique_tail_graph() | dict.fromkeys(
        [*pairwise(range(63, 1_000)), *cycle_edges], 1
    )
    original_send, steps = Graph.send, []
    monkeypatch.setattr(
        Graph, "send", lambda *args: steps.append(1) or original_send(*args)
    )
    original_iterate = Adjacency.iterate

    def iterate_spy(adjacency, values, update, combine, n_steps):
        steps.extend([1] * n_steps)
        return original_iterate(adjacency, values, update, combine, n_steps)

    monkeypatch.setattr(Adjacency, "iterate", iterate_spy)

    cores_df = core_numbers(create_arcs_df(spark, edges)).select("vertex", "core")
    assert dict(to_sorted_rows(cores_df)) == compute_reference_core_numbers(edges)
    assert len(steps) < 100


def test_early_chain_search_does_not_change_core_numbers(spark, monkeypatch):
    rng = Random(1)
    edges = {
        tuple(sorted(rng.sample(range(start, start + 60), 2))): 1
        for start in range(0, 1_200, 60)
        for _ in range(50 + start // 6)
    }
    monkeypatch.setattr("tallyard.operators.cores.STEPS_PER_CHAIN_SEARCH", 2)
    cores_df = core_numbers(create_arcs_df(spark, edges)).select("vertex", "core")
    assert dict(to_sorted_rows(cores_df)) == compute_reference_core_numbers(edges)


def test_detects_planted_communities_despite_hub_vertex(spark):
    rng = Random(0)
    planted_communities = [range(start, start + 12) for start in range(1, 61, 12)]
    internal_pairs = [
        pair for community in planted_communities for pair in combinations(community, 2)
    ]
    edges = {pair: 3 for pair in internal_pairs if rng.random() < 0.7}
    edges |= {(0, vertex): 2 for vertex in range(1, 61)}
    edges |= {(a[0], b[-1]): 1 for a, b in pairwise(planted_communities)}

    communities_df = detect_communities(create_arcs_df(spark, edges)).select(
        "vertex", "label", "inside_share"
    )
    memberships = {
        vertex: (label, inside_share)
        for vertex, label, inside_share in to_sorted_rows(communities_df)
    }
    label_sets = [
        {memberships[vertex][0] for vertex in community}
        for community in planted_communities
    ]
    assert [len(labels) for labels in label_sets] == [1] * 5
    assert len(set.union(*label_sets)) == 5
    assert all(memberships[vertex][1] > 0.7 for vertex in range(1, 61))


def test_louvain_local_moves_run_until_convergence(spark, monkeypatch):
    rng = Random(0)
    planted_communities = [range(start, start + 150) for start in range(0, 450, 150)]
    internal_pairs = [
        pair for community in planted_communities for pair in combinations(community, 2)
    ]
    edges = {pair: 1 for pair in internal_pairs if rng.random() < 0.1}
    edges |= {tuple(sorted(rng.sample(range(450), 2))): 1 for _ in range(300)}
    original_move, steps = louvain._move, []

    def move_spy(*args, seed):
        steps.append(seed[1])
        return original_move(*args, seed)

    monkeypatch.setattr(louvain, "_move", move_spy)
    communities_df = detect_communities(create_arcs_df(spark, edges)).select(
        "vertex", "label"
    )
    assert dict(to_sorted_rows(communities_df)) == {
        vertex: community[0]
        for community in planted_communities
        for vertex in community
    }
    assert max(steps) > 6
