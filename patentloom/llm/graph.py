"""Connected components over integer ids."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentloom.llm.frames import Batches, Stored
from patentloom.operators.components import (
    label_components,
    relabel_by_min_member,
    find_component_roots,
)

LINKS_PER_TASK = 1_000_000


def _find_local_components(batches: Batches) -> Batches:
    if edge_batches := list(batches):
        endpoints = np.concatenate(
            [batch[side].to_numpy() for side in (0, 1) for batch in edge_batches]
        )
        ids, nodes = np.unique(endpoints, return_inverse=True)
        yield pa.record_batch(
            {
                "id": ids,
                "component": ids[label_components(*np.split(nodes, 2), len(ids))],
            }
        )


def components(edge_list: DataFrame) -> Stored:
    """Return ``id, component`` for each node in a two-column edge list. Components are labeled by their smallest id.

    Graphs with up to ``LINKS_PER_TASK`` edges run in a single task. Larger ones use iterative distributed contraction.
    """
    with Stored(edge_list.toDF("one", "other")) as edges:
        if edges.count <= LINKS_PER_TASK:
            return Stored(
                edges.rows.coalesce(1).mapInArrow(
                    _find_local_components, "id long, component long"
                )
            )
        roots = find_component_roots(
            edges.rows.select(
                F.col("one").cast("string"), F.col("other").cast("string")
            )
        )
        with Stored(
            roots.select(F.col("node").cast("long").alias("id"), "root")
        ) as node_roots:
            return Stored(
                relabel_by_min_member(node_roots.rows, "id", "root").select(
                    "id", "component"
                )
            )
