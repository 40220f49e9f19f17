"""Connected components by iterative graph contraction.

Each iteration partitions the edges by node, and every task contracts each of its local components to a randomly
chosen root. The roots assigned to a node in different partitions form the next, smaller graph. Random roots shrink
even a long chain by a constant factor per iteration, so the number of iterations is logarithmic in the graph size
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

import sys
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentloom.operators.joins import skew_join
from patentloom.storage.scratch import Snapshot, materialize


def label_components(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each node from 0 to ``n_nodes`` - 1 with the smallest node in its connected component."""
    root = np.arange(n_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return root


def _find_local_roots(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each node's root within one partition. ``at_home`` marks nodes with outgoing edges in the partition."""
    if not (edges := [batch for batch in batches if batch.num_rows]):
        return
    endpoints = pa.chunked_array(
        [batch[column] for column in ("node", "neighbour") for batch in edges]
    )
    encoded = endpoints.combine_chunks().dictionary_encode()
    unique_nodes = encoded.dictionary.to_numpy(zero_copy_only=False)
    hash_order = np.argsort(
        pd.util.hash_array(unique_nodes, hash_key=f"{seed:016d}", categorize=False)
    )
    node_ids = encoded.dictionary.take(hash_order)
    nodes, neighbours = np.split(np.argsort(hash_order)[encoded.indices.to_numpy()], 2)
    roots = label_components(nodes, neighbours, len(node_ids))
    is_local = np.bincount(nodes, minlength=len(node_ids)) > 0
    yield pa.record_batch(
        {"node": node_ids, "root": node_ids.take(roots), "at_home": is_local}
    )


def find_component_roots(edges: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Return ``node, root`` for every endpoint of ``edges`` (two string columns). Connected nodes share a root.

    Duplicate edges are harmless. Set ``deduplicate`` when they are common to drop them first, at the cost of a shuffle.
    """
    levels = []
    edges = edges.toDF("one", "other")
    for seed in count():
        symmetric_edges = edges.selectExpr(
            "stack(2, one, other, other, one) AS (node, neighbour)"
        )
        # Rebalancing bounds the partition size, splitting the edges of a high-degree node if necessary.
        partitioned = (
            symmetric_edges.distinct() if seed or deduplicate else symmetric_edges
        ).hint("rebalance", "node")
        local_roots = partitioned.mapInArrow(
            partial(_find_local_roots, seed),
            "node string, root string, at_home boolean",
        )
        # A node has at most one root per partition.
        roots = local_roots.groupBy("node").agg(
            F.max_by("root", "at_home").alias("root"),
            F.collect_set("root").alias("all"),
        )
        level = Snapshot(roots, unsettled=F.count_if(F.size("all") > 1))
        levels.append(level.rows.select("node", "root"))
        if not level.figures["unsettled"]:
            break
        edges = (
            level.rows.select("root", F.explode("all"))
            .toDF("one", "other")
            .where("one != other")
        )

    final_roots = levels.pop()
    for level in reversed(levels):
        joined = skew_join(level, final_roots.toDF("root", "final"), "root", "left")
        final_roots = joined.select("node", F.coalesce("final", "root").alias("root"))
    return final_roots


def relabel_by_min_member(
    labelled: DataFrame, member_col: str, label_col: str
) -> DataFrame:
    """Replace each label with ``component`` (its smallest member) and ``size`` (its member count)."""
    summary = labelled.groupBy(label_col).agg(
        F.min(member_col).alias("component"), F.count("*").alias("size")
    )
    # Labels may be heavily skewed. Materializing gives Spark the summary's size, so it can broadcast a small one.
    return skew_join(labelled, materialize(summary), label_col).drop(label_col)


def connected_components(
    memberships: DataFrame, group_col: str, member_col: str
) -> DataFrame:
    """Return ``member, component, size`` for members linked by shared groups. A component's id is its smallest member.

    A group of n members becomes a star of n edges, which avoids generating all n squared pairs.
    """
    centres = memberships.groupBy(group_col).agg(F.min(member_col).alias("centre"))
    star_edges = skew_join(memberships, centres, group_col).select(member_col, "centre")
    return relabel_by_min_member(
        materialize(find_component_roots(star_edges).toDF(member_col, "root")),
        member_col,
        "root",
    )


# Pickle the task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
