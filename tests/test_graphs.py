import random
from itertools import pairwise

import numpy as np
import pytest

from logkiln.operators import graphs
from logkiln.reports import expected_sql, queries
from tests.snapshots import connect


def make_edges_df(spark, edges):
    return spark.createDataFrame(edges, "src string, dst string, weight bigint")


def exact_page_rank(edges):
    """Compute exact PageRank scores by solving the linear system directly."""
    index = {
        name: n
        for n, name in enumerate({name for *nodes, _ in edges for name in nodes})
    }
    transitions = np.zeros((len(index), len(index)))
    for source, target, weight in edges:
        transitions[index[target], index[source]] = weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    system = np.eye(len(index)) - 0.85 * transitions / transitions.sum(axis=0)
    scores = np.linalg.solve(system, np.full(len(index), 0.15) / len(index))
    return dict(zip(index, scores, strict=True))


def test_page_rank_matches_exact_solution_within_tolerance(spark, data_dir):
    edges = [
        row[:3]
        for row in connect(data_dir).execute(expected_sql.PATH_TRANSITIONS).fetchall()
    ]
    actual = dict(queries.path_rank(spark, data_dir).collect())
    assert actual == pytest.approx(exact_page_rank(edges), rel=1e-3)


def test_page_rank_handles_split_hub_rank_sink_and_dangling_nodes(spark):
    edges = [("hub", f"leaf{n}", n + 1) for n in range(40)]
    edges += [("leaf0", "hub", 1), ("leaf1", "x", 1), ("x", "y", 1), ("y", "x", 1)]
    actual = dict(
        graphs.page_rank(make_edges_df(spark, edges), links_per_task=7).collect()
    )
    assert actual == pytest.approx(exact_page_rank(edges), rel=1e-3)
    assert sum(actual.values()) == pytest.approx(1)


def test_shortest_paths_have_no_depth_limit_and_use_smallest_predecessor(spark):
    chain = ["z", *(f"n{depth}" for depth in range(3, 21))]
    pairs = [
        ("/", "b"),
        ("/", "a"),
        ("b", "z"),
        ("a", "z"),
        ("z", "/"),
        ("cut-off", "a"),
    ]
    edges_df = make_edges_df(spark, [(*pair, 1) for pair in [*pairs, *pairwise(chain)]])
    actual = set(
        map(tuple, graphs.shortest_paths(edges_df, "/", links_per_task=1).collect())
    )
    expected_base = {
        ("/", 0, None),
        ("a", 1, "/"),
        ("b", 1, "/"),
        ("z", 2, "a"),
        ("cut-off", None, None),
    }
    assert actual == expected_base | {
        (name, int(name[1:]), predecessor) for predecessor, name in pairwise(chain)
    }


def test_all_nodes_are_unreachable_when_source_is_not_in_graph(spark):
    result_df = graphs.shortest_paths(make_edges_df(spark, [("a", "b", 1)]), "/")
    assert sorted(result_df.collect()) == [("a", None, None), ("b", None, None)]


def test_connected_components_of_long_chains_and_star(spark):
    ordered = [f"a{n:04}" for n in range(600)]
    shuffled = random.Random(1).sample([f"b{n:04}" for n in range(600)], 600)
    star = [("c9999", f"c{n:04}") for n in range(50)]
    pairs = [*pairwise(ordered), *pairwise(shuffled), *star, *star]
    actual = graphs.connected_components(
        make_edges_df(spark, [(*pair, 1) for pair in pairs])
    ).collect()
    assert sorted(actual) == sorted(
        {(name, f"{name[0]}0000") for pair in pairs for name in pair}
    )


def test_shortest_paths_expands_each_node_once(spark, monkeypatch):
    expanded_nodes = []
    original_propagate = graphs._Graph.propagate

    def spy_propagate(graph, state, steps, **updates):
        expanded_nodes.extend(row.name for row in state.collect() * steps)
        return original_propagate(graph, state, steps, **updates)

    monkeypatch.setattr(graphs._Graph, "propagate", spy_propagate)
    graphs.shortest_paths(
        make_edges_df(spark, [(*pair, 1) for pair in pairwise("abcadb")]), "a"
    )
    assert sorted(expanded_nodes) == ["a", "b", "c", "d"]
