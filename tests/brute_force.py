"""Brute-force reference implementations of the algorithms that cannot be expressed in SQL."""

from collections import defaultdict
from collections.abc import Iterable
from itertools import permutations

import numpy as np


def read_tsv(text: str) -> tuple[list[list[str]], bool]:
    """Parse TSV text and return its complete records and whether it ends in an unterminated quoted field."""
    records = []
    record = []
    value = ""
    position = 0
    is_blank_line = True
    text += "\n"
    while position < len(text):
        at_field_start = position == 0 or text[position - 1] in "\t\n"
        character = text[position]
        position += 1
        if character == '"' and at_field_start:
            while not text.startswith('"', position) or text.startswith('""', position):
                if position >= len(text):
                    return records, True
                value += text[position]
                position += 2 if text[position] == '"' else 1
            position, is_blank_line = position + 1, False
        elif character == "\n":
            if not is_blank_line:
                records.append([*record, value])
            record, value, is_blank_line = [], "", True
        elif character == "\t":
            record = [*record, value]
            value = ""
            is_blank_line = False
        elif not text.startswith("\r\n", position - 1):
            value, is_blank_line = value + character, False
    return records, False


def compute_edge_weights(memberships: Iterable[tuple]) -> dict[str, dict[str, int]]:
    """Build an adjacency map weighted by the number of groups that each pair of members shares."""
    groups, weights = defaultdict(set), {}
    for group, member in memberships:
        groups[group].add(member)
        weights.setdefault(member, {})
    for members in groups.values():
        for source, target in permutations(members, 2):
            weights[source][target] = weights[source].get(target, 0) + 1
    return weights


def shortest_path_lengths(weights: dict, source: str) -> dict[str, int]:
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in weights[node]:
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def connected_components(weights: dict) -> list[tuple]:
    """Return (node, smallest node in its component, component size) for each node."""
    component_by_node = {}
    for node in sorted(weights):
        if node not in component_by_node:
            reachable = shortest_path_lengths(weights, node)
            component_by_node |= dict.fromkeys(reachable, (node, len(reachable)))
    return [(node, *component) for node, component in component_by_node.items()]


def page_rank(weights: dict, damping: float = 0.85) -> dict[str, float]:
    index = {node: i for i, node in enumerate(weights)}
    transitions = np.zeros((len(index), len(index)))
    for node, edges in weights.items():
        total_weight = sum(edges.values())
        for neighbour, weight in edges.items():
            transitions[index[neighbour], index[node]] = weight / total_weight
        if not edges:
            transitions[:, index[node]] = 1 / len(index)
    teleport = np.full(len(index), (1 - damping) / max(len(index), 1))
    return dict(
        zip(
            index, np.linalg.solve(np.eye(len(index)) - damping * transitions, teleport)
        )
    )


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[j] + (source_char != target_char),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]
