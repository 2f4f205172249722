import random

import pytest

from lumbung.operators import graphs
from lumbung.operators.graphs import connected_components, follow_chains, shortest_paths
from tests.support import brute_force
from tests.support.comparison import collect_sorted
from tests.support.tables import to_arrow_table


def cycle_edges(nodes):
    return list(zip(nodes, [*nodes[1:], nodes[0]]))


def path(nodes):
    return cycle_edges(nodes)[:-1]


def test_follow_chains_detects_roots_orphans_and_cycles(frame):
    parents = dict(
        path(range(70))
        + cycle_edges(range(100, 116))
        + cycle_edges([200])
        + path(range(300, 305))
    )
    parents |= {69: None, 304: 999, 400: 101, 401: 400, 500: None}
    parents |= {child: 69 for child in range(1000, 1300)}
    result_df = follow_chains(
        frame("id long, boss long", parents.items()), "id", "boss"
    )
    assert collect_sorted(result_df) == sorted(
        brute_force.resolve_parent_chains(parents)
    )


def test_shortest_paths_on_chains_cycles_and_shortcuts(frame):
    edges = (
        path(range(40))
        + cycle_edges(range(50, 57))
        + [(3, 20), (60, 60), (1, 2), (1, None), (56, 30)]
    )
    result_df = shortest_paths(frame("a int, b int", edges), "a", "b")
    assert collect_sorted(result_df) == sorted(brute_force.all_pairs_distances(edges))


def test_connected_components_on_path_star_and_random_edges(frame):
    rng = random.Random(6)
    edges = path(range(150)) + [(500, leaf) for leaf in range(200, 500)]
    edges += [(rng.randint(600, 800), rng.randint(600, 800)) for _ in range(120)]
    edges += [(900, 900), (901, None), (1, 0), (2**63 - 1, -(2**63))]
    result_df = connected_components(frame("x long, y long", edges), "x", "y")
    assert collect_sorted(result_df) == sorted(brute_force.components(edges))


def test_shortest_distances_on_long_branching_chain_take_few_passes(spark, monkeypatch):
    edges = (
        path(range(150))
        + cycle_edges(range(700, 705))
        + [(n, 700 + n % 5) for n in range(150)]
    )
    edges += cycle_edges(range(800, 805)) + [
        (802, 10),
        (20, 90),
        (21, 0),
        (9, 9),
        (1, None),
        (1, 2),
    ]
    calls = []
    materialize = graphs.materialize_counted
    monkeypatch.setattr(
        graphs,
        "materialize_counted",
        lambda *args: calls.append(args) or materialize(*args),
    )
    monkeypatch.setattr(graphs, "_PLAIN_LEVELS", 1)
    edges_df = spark.createDataFrame(to_arrow_table("a int, b int", edges))
    result_df = graphs.shortest_distances_to(
        edges_df, spark.sql("VALUES 149, 149, 900")
    )
    expected = brute_force.steps_to(edges, [149, 900])
    assert collect_sorted(result_df) == sorted(expected.items())
    assert len(calls) < max(expected.values()) / 8


@pytest.mark.parametrize(
    "algorithm", [follow_chains, shortest_paths, connected_components]
)
def test_empty_graph_returns_no_rows(frame, algorithm):
    assert algorithm(frame("x long, y long", []), "x", "y").count() == 0
