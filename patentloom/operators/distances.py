"""Single-source shortest path distances in a network.

Most members are within a few steps of the source and are found by breadth-first search (BFS). The rest form long
chains where each BFS level would add very few, so they are partitioned by component and traversed locally in each task.
"""

import heapq
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentloom.operators.components import find_component_roots
from patentloom.operators.joins import skew_join, union_all
from patentloom.operators.network import Network
from patentloom.storage.scratch import Snapshot, materialize

SINGLE_LEVELS = 12
_UNREACHED = np.iinfo(np.int64).max


def _relax_local_distances(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run Dijkstra's algorithm on one partition's edges and yield ``node, hops`` for each improved distance."""
    if not (edges := [batch for batch in batches if batch.num_rows]):
        return
    table = pa.Table.from_batches(edges)
    encoded = pa.concat_arrays(
        table["one"].chunks + table["other"].chunks
    ).dictionary_encode()
    endpoints = encoded.indices.to_numpy()
    initial_hops = np.empty(len(encoded.dictionary), np.int64)
    initial_hops[endpoints] = (
        pa.concat_arrays(table["to_one"].chunks + table["to_other"].chunks)
        .fill_null(_UNREACHED)
        .to_numpy()
    )
    adjacency = np.roll(endpoints, len(table))[np.argsort(endpoints)]
    offsets = np.r_[0, np.cumsum(np.bincount(endpoints))]

    hops = initial_hops.copy()
    reached = np.flatnonzero(initial_hops < _UNREACHED)
    heap = sorted(zip(initial_hops[reached].tolist(), reached.tolist(), strict=True))
    while heap:
        distance, node = heapq.heappop(heap)
        neighbours = adjacency[offsets[node] : offsets[node + 1]]
        for neighbour in neighbours[hops[neighbours] > distance + 1].tolist():
            hops[neighbour] = distance + 1
            heapq.heappush(heap, (distance + 1, neighbour))
    improved = np.flatnonzero(hops < initial_hops)
    yield pa.record_batch(
        {"node": encoded.dictionary.take(improved), "hops": hops[improved]}
    )


def _distances_from_frontier(memberships: DataFrame, frontier: DataFrame) -> DataFrame:
    """Return ``member, steps`` from the nearest frontier member. A step is two hops: member to group to member."""
    node_keys = {name: F.concat(F.lit(name[0]), name) for name in ("member", "group")}
    edges = materialize(
        memberships.select(
            node_keys["member"].alias("one"), node_keys["group"].alias("other")
        )
    )
    distances = materialize(
        frontier.select(
            node_keys["member"].alias("node"), F.lit(0).cast("long").alias("hops")
        )
    )
    components = materialize(find_component_roots(edges))
    reachable_roots = (
        components.join(distances, "node", "left_semi").select("root").distinct()
    )
    edges = materialize(
        skew_join(
            edges,
            skew_join(components, reachable_roots, "root", "left_semi").toDF(
                "one", "root"
            ),
            "one",
        )
    )

    previous_snapshots = []
    while True:
        seeded = skew_join(edges, distances.toDF("one", "to_one"), "one", "left")
        seeded = skew_join(seeded, distances.toDF("other", "to_other"), "other", "left")
        # Rebalancing splits a component that is too large for one task, at the cost of extra iterations.
        relaxed = seeded.hint("rebalance", "root").mapInArrow(
            _relax_local_distances, "node string, hops long"
        )
        updates = Snapshot(relaxed, count=F.count("*"))
        if not updates.figures["count"]:
            members = distances.filter("hops > 0 AND hops % 2 = 0")
            return members.selectExpr(
                "substr(node, 2) AS member", "int(hops DIV 2) AS steps"
            )
        merged = Snapshot(
            distances.unionByName(updates.rows)
            .groupBy("node")
            .agg(F.min("hops").alias("hops"))
        )
        for snapshot in (*previous_snapshots, updates):
            snapshot.release()
        distances = merged.rows
        previous_snapshots = [merged]


def shortest_distances(
    network: Network, source: str | None = None, single_levels: int = SINGLE_LEVELS
) -> DataFrame:
    """Return ``member, distance`` from ``source`` (default: the member with the most groups); null if unreachable.

    An edge from a BFS level can only reach the previous, same or next level, so each iteration reads two levels and
    writes one, however many members have been visited. After ``single_levels`` levels, the remaining components are
    traversed locally. The result does not depend on that threshold.
    """
    if source is None:
        start = network.nodes.orderBy(F.desc("groups"), "member").limit(1)
    else:
        start = network.nodes.filter(F.col("member") == source)

    levels = [
        Snapshot(start.select("node", F.lit(0).alias("distance")), size=F.count("*"))
    ]
    while levels[-1].figures["size"] and (distance := len(levels)) <= single_levels:
        reached = network.send(levels[-1].rows.select("node", F.lit(1).alias("amount")))
        candidates = [
            reached.select("node", F.lit(distance).alias("distance")),
            *(level.rows for level in levels[-2:]),
        ]
        min_distances = (
            union_all(candidates)
            .groupBy("node")
            .agg(F.min("distance").alias("distance"))
        )
        levels.append(
            Snapshot(
                min_distances.filter(F.col("distance") == distance), size=F.count("*")
            )
        )

    visited = start.sparkSession.read.schema(levels[0].rows.schema).parquet(
        *(level.path for level in levels)
    )
    bfs_distances = network.nodes.join(visited, "node", "left").select(
        "member", "distance"
    )
    if not levels[-1].figures["size"]:
        return bfs_distances
    remaining = skew_join(
        network.memberships,
        bfs_distances.filter(F.col("distance") < single_levels),
        "member",
        "left_anti",
    )
    frontier_distances = _distances_from_frontier(
        remaining, bfs_distances.filter(F.col("distance") == single_levels)
    )
    total_distance = F.coalesce("distance", F.col("steps") + single_levels)
    return bfs_distances.join(frontier_distances, "member", "left").select(
        "member", total_distance.alias("distance")
    )


# Pickle the task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
