from contextlib import closing
from random import Random

import pytest

from patentloom.operators import network as networks
from patentloom.operators.pagerank import page_rank
from tests.checks import to_multiset


@pytest.fixture(scope="module")
def network(spark) -> networks.Network:
    rng = Random(4)
    sizes = [20, *rng.choices([1, 2, 3, 4], k=90)]
    pairs = [
        (group, f"m{member}")
        for group, size in enumerate(sizes)
        for member in rng.sample(range(40), size)
    ]
    return networks.Network(
        spark.createDataFrame(pairs, "group int, member string"),
        "group",
        "member",
        largest_team=4,
    )


def test_page_rank_shuffles_edges_once_across_iterations(network, shuffled):
    page_rank(network)
    assert (
        sum(shuffle.rows for shuffle in shuffled if "weight" in shuffle.columns)
        <= network.edges.count()
    )


@pytest.mark.parametrize("hub_ties", [0, 20, 1000])
def test_partitioned_edges_send_matches_network_send(network, hub_ties):
    with closing(networks.PartitionedEdges(network, hub_ties)) as partitioned_edges:
        amounts = partitioned_edges.nodes.filter("ties > 0").selectExpr(
            "node", "home", "node % 7 + ties AS amount"
        )
        actual, expected = (
            graph.send(amounts).groupBy("node").sum("amount")
            for graph in (partitioned_edges, network)
        )
        assert to_multiset(actual) == to_multiset(expected)
