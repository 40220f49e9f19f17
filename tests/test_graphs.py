import random

import pytest
from patentloom.operators.components import connected_components
from patentloom.operators.distances import shortest_distances
from patentloom.operators.identities import split_shared_members
from patentloom.operators.network import Network
from patentloom.operators.pagerank import page_rank
from patentloom.plans import companies
from tests import brute_force
from tests.checks import to_multiset, get_reference_rows

MEMBERSHIPS_SCHEMA = "group string, member string"
COMPANY_MEMBERSHIPS_SQL = """-- needs: clean_companies, source_assignees
    SELECT 'name ' || name, company_id FROM clean_companies WHERE trim(name, ' ') != '' AND name != 'Unknown Assignee'
    UNION SELECT 'self ' || company_id, company_id FROM clean_companies
    UNION SELECT '2023 ' || disamb_assignee_id_20230630, disamb_assignee_id_20251231 FROM source_assignees
    UNION SELECT '2024 ' || disamb_assignee_id_20240930, disamb_assignee_id_20251231 FROM source_assignees"""


def build_coinventor_graph(source_dir: str) -> dict:
    return brute_force.compute_edge_weights(
        row[:2] for row in get_reference_rows(source_dir, "inventorships")
    )


def assert_page_rank(scores: dict, weights: dict) -> None:
    assert scores == pytest.approx(brute_force.page_rank(weights), rel=0.01)
    assert not scores or sum(scores.values()) == pytest.approx(1, abs=1e-9)


def test_connected_components_handles_long_chain_and_large_group_across_partitions(
    spark, settings
):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"})
    settings({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"})
    memberships = [
        (f"link{i}", f"m{i + step:05d}") for i in range(3000) for step in (0, 1)
    ]
    memberships += [("giant", f"n{i:05d}") for i in range(3000)] + [("alone", "z")]
    components_df = connected_components(
        spark.createDataFrame(memberships, MEMBERSHIPS_SCHEMA), "group", "member"
    )
    expected_by_prefix = {"m": ("m00000", 3001), "n": ("n00000", 3000), "z": ("z", 1)}
    assert to_multiset(components_df) == to_multiset(
        {(member, *expected_by_prefix[member[0]]) for _, member in memberships}
    )


def test_graph_metrics_for_large_groups_match_pairwise_reference(spark):
    rng = random.Random(6)
    group_sizes = [30, 25, 9, *rng.choices([1, 2, 2, 3], k=45)]
    memberships = [
        (f"g{group}", f"m{member}")
        for group, size in enumerate(group_sizes)
        for member in rng.sample(range(110), size)
    ]
    weights = brute_force.compute_edge_weights(memberships)
    source = memberships[0][1]

    network = Network(
        spark.createDataFrame(memberships, MEMBERSHIPS_SCHEMA),
        "group",
        "member",
        largest_team=4,
    )

    assert dict(network.neighbour_counts().collect()) == {
        member: len(neighbours) for member, neighbours in weights.items()
    }
    assert_page_rank(dict(page_rank(network).collect()), weights)
    assert dict(shortest_distances(network, source).collect()) == dict.fromkeys(
        weights
    ) | brute_force.shortest_path_lengths(weights, source)
    assert dict(shortest_distances(network, "nobody").collect()) == dict.fromkeys(
        weights
    )


def test_shortest_distances_on_long_chain(spark):
    memberships = [(f"link{i}", f"m{i + step}") for i in range(3000) for step in (0, 1)]
    memberships += [("apart", "y"), ("apart", "z")]
    network = Network(
        spark.createDataFrame(memberships, MEMBERSHIPS_SCHEMA), "group", "member"
    )
    distances_df = shortest_distances(network, "m0", single_levels=2)
    assert distances_df.dtypes == [("member", "string"), ("distance", "int")]
    assert dict(distances_df.collect()) == {f"m{i}": i for i in range(3001)} | {
        "y": None,
        "z": None,
    }


def test_shortest_distances_when_remaining_graph_spans_multiple_partitions(
    spark, settings
):
    rng = random.Random(3)
    memberships = [
        (f"g{group}", f"m{member}")
        for group in range(700)
        for member in rng.sample(range(300), 3)
    ]
    weights = brute_force.compute_edge_weights(memberships)
    source = memberships[0][1]
    network = Network(
        spark.createDataFrame(memberships, MEMBERSHIPS_SCHEMA), "group", "member"
    )
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k"})
    settings({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"})
    distances = dict(shortest_distances(network, source, single_levels=1).collect())
    assert distances == dict.fromkeys(weights) | brute_force.shortest_path_lengths(
        weights, source
    )


def test_splits_shared_id_by_connected_components_of_its_unshared_neighbours(spark):
    teams = {
        "1": "x a",
        "2": "x a b",
        "3": "x y b",
        "4": "x y c",
        "5": "x",
        "6": "b c",
        "7": "y c",
    }
    memberships = [
        (group, member) for group, team in teams.items() for member in team.split()
    ]
    shared_ids_df = spark.createDataFrame([("x",), ("y",)], "member string")
    expected_identities = [
        ("x", "123"),
        ("x", "4"),
        ("x", "5"),
        ("y", "3"),
        ("y", "47"),
        ("a", "12"),
        ("b", "236"),
        ("c", "467"),
    ]
    assert to_multiset(
        split_shared_members(
            spark.createDataFrame(memberships, MEMBERSHIPS_SCHEMA), shared_ids_df
        )
    ) == to_multiset(
        (member, group, member in "xy", groups[0], len(groups))
        for member, groups in expected_identities
        for group in groups
    )
