import random
from collections import defaultdict

import pytest

from tests import brute_force
from tests.support import collect_sorted_rows
from tripmill.operators import graphs
from tripmill.sources.datasets import create_literal_df


@pytest.fixture
def edges():
    """Return a random graph on nodes 0-11 with many tied weights. Node 12 is dangling and 13 is isolated."""
    rng = random.Random(2)
    pairs = [tuple(rng.sample(range(12), 2)) for _ in range(50)]
    return {pair: rng.randint(1, 3) for pair in [*pairs, (0, 12)]}


def edge_frame(spark, edges, weight_col):
    rows = [(*pair, weight) for pair, weight in edges.items()]
    return create_literal_df(
        spark, rows, f"source bigint, target bigint, {weight_col} bigint"
    )


def test_pagerank_converges_to_reference_scores(spark, edges):
    nodes_df = spark.range(14).toDF("node")
    edges_df = edge_frame(spark, edges, "weight")
    scores = dict(collect_sorted_rows(graphs.pagerank(nodes_df, edges_df)))
    assert scores == pytest.approx(brute_force.pagerank(range(14), edges), abs=1e-9)


def test_shortest_paths_prefer_fewer_hops_at_equal_cost(spark, edges):
    paths_df = graphs.shortest_paths(edge_frame(spark, edges, "cost"))
    assert collect_sorted_rows(paths_df) == brute_force.shortest_paths(edges)


def test_connected_components_handles_long_chain_star_and_isolated_nodes(spark):
    chain = [(n, n + 1) for n in range(199)]
    star = [(200, n) for n in range(201, 260)]
    edges_df = edge_frame(
        spark, dict.fromkeys([*chain, *star, (260, 260), (261, None)], 1), "weight"
    )
    components = defaultdict(list)
    for node, label in collect_sorted_rows(
        graphs.connected_components(spark.range(262).toDF("node"), edges_df)
    ):
        components[label].append(node)
    assert sorted(components.values()) == [
        [*range(200)],
        [*range(200, 260)],
        [260],
        [261],
    ]
