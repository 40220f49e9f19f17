"""Subtree aggregation for trees of any size and depth, using time-forward processing.

Spark sorts the nodes in reverse level order, so every node precedes its parent. A task traverses them in that order
and passes each node's totals to its parent through a priority queue that spills to disk.

The tree is partitioned into *shards*: connected subgraphs, each identified by its root node. The same traversal runs
three times regardless of tree depth: within all shards, across the roots of non-leaf shards, and within non-leaf shards
again to propagate the totals of their child shards. Node ids are structs of two longs, ``high`` and ``low``.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentloom.llm.frames import Batches, Stored, limit_arrow_batch_size
from patentloom.llm.spilling_queue import SpillingQueue
from patentloom.operators.joins import skew_join, repartition_by_keys

QUEUE_CAPACITY = 1 << 17
_SORT_KEY_WIDTH = 5


def _iter_sort_keys(
    batch: pa.RecordBatch, node_col: str, depth_col: str
) -> Iterator[tuple[int, ...]]:
    """Iterate over each row's flattened ``(shard, -depth, node)`` sort key. Key order matches the traversal order."""
    key_columns = [
        *batch["shard"].flatten(),
        pc.negate(batch[depth_col]),
        *batch[node_col].flatten(),
    ]
    return zip(
        *(column.fill_null(0).to_numpy().tolist() for column in key_columns),
        strict=True,
    )


def _accumulate_partition(
    amounts: Sequence[str], capacity: int, batches: Batches
) -> Batches:
    with SpillingQueue(_SORT_KEY_WIDTH + len(amounts), capacity) as queue:
        for batch in filter(len, batches):
            node_amounts = zip(
                *(batch[name].to_numpy().tolist() for name in amounts), strict=True
            )
            propagate_flags = batch["sends"].to_numpy(zero_copy_only=False).tolist()
            sort_keys = _iter_sort_keys(batch, "node", "depth"), _iter_sort_keys(
                batch, "parent", "parent_depth"
            )
            results = []
            for node_key, parent_key, should_propagate, totals in zip(
                *sort_keys, propagate_flags, node_amounts, strict=True
            ):
                n_children = 0
                for message in queue.pop_below((*node_key[:-1], node_key[-1] + 1)):
                    n_children, totals = n_children + 1, tuple(
                        map(add, totals, message[_SORT_KEY_WIDTH:])
                    )
                if should_propagate:
                    queue.push(parent_key + totals)
                results.append((n_children, *totals))
            aggregates = dict(
                zip(
                    ("n_children", *amounts), np.array(results, np.int64).T, strict=True
                )
            )
            yield pa.record_batch(
                [aggregates.get(name, batch[name]) for name in batch.schema.names],
                batch.schema,
            )


def _aggregate_within_shards(
    nodes: DataFrame, should_propagate: Column, amounts: Sequence[str], capacity: int
) -> DataFrame:
    """Sum ``amounts`` and count ``n_children`` bottom-up within each shard.

    A node contributes to its parent only if ``should_propagate`` is true.
    """
    limit_arrow_batch_size(nodes.sparkSession)
    rows = nodes.withColumns(
        {"sends": should_propagate, "n_children": F.lit(0).cast("long")}
    )
    ordered = repartition_by_keys(rows, "shard").sortWithinPartitions(
        "shard.high", "shard.low", F.desc("depth"), "node"
    )
    return ordered.mapInArrow(
        partial(_accumulate_partition, amounts, capacity), rows.schema
    ).drop("sends")


def _sums(columns: Sequence[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]


def _add_totals(
    nodes: DataFrame, increments: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add the ``columns`` of ``increments`` to those of the matching nodes, leaving unmatched nodes unchanged."""
    joined = nodes.join(
        increments.select("node", F.struct(*columns).alias("extra")), "node", "left"
    )
    return joined.withColumns(
        {name: F.expr(f"{name} + coalesce(extra.{name}, 0)") for name in columns}
    ).drop("extra")


def _with_parent_shard(roots: DataFrame, pending_nodes: DataFrame) -> DataFrame:
    """Add ``parent_shard`` and its ``shard_depth`` to each shard root, looking up its parent in ``pending_nodes``."""
    depths = pending_nodes.filter("node = shard").selectExpr(
        "shard", "depth AS shard_depth"
    )
    parents = skew_join(pending_nodes, depths, "shard").selectExpr(
        "node AS parent", "shard AS parent_shard", "shard_depth"
    )
    return skew_join(roots, parents, "parent", "left")


def _aggregate_across_shards(
    roots: DataFrame, amounts: Sequence[str], capacity: int
) -> DataFrame:
    """Return ``parent`` and the final totals of each shard root, given its within-shard totals.

    There may be very many leaf shards, so they are summed with a Spark aggregation. Only the roots of non-leaf shards
    are traversed.
    """
    leaf_shards = roots.filter("exits = 0")
    leaf_totals = leaf_shards.groupBy(F.col("parent_shard").alias("node")).agg(
        *_sums(amounts)
    )
    shard_tree = _add_totals(
        roots.filter("exits > 0"), leaf_totals, amounts
    ).selectExpr(
        "named_struct('high', 0L, 'low', 0L) AS shard",
        "node",
        "depth",
        "parent_shard AS parent",
        "shard_depth AS parent_depth",
        "parent AS hook",
        *amounts,
    )
    aggregated = _aggregate_within_shards(
        shard_tree, F.isnotnull("parent"), amounts, capacity
    )
    return aggregated.select(F.col("hook").alias("parent"), *amounts).unionByName(
        leaf_shards.select("parent", *amounts)
    )


def subtree_totals(
    nodes: DataFrame, amounts: Sequence[str], capacity: int = QUEUE_CAPACITY
) -> Stored:
    """Sum each long-typed column in ``amounts`` over every node's subtree and add ``n_children``.

    ``nodes`` must have ``node``, ``parent`` (null for a root), ``depth``, ``shard`` and ``exits`` (1 if the node has a
    child in another shard, otherwise 0). Each shard is traversed by a single task, and one task traverses the roots of
    all non-leaf shards. A task keeps at most ``capacity`` messages in memory.
    """
    has_local_parent = F.col("node") != F.col("shard")
    metric_cols = ["n_children", *amounts]
    with_parent_depth = nodes.withColumn("parent_depth", F.col("depth") - 1)
    with Stored(
        _aggregate_within_shards(
            with_parent_depth, has_local_parent, [*amounts, "exits"], capacity
        )
    ) as local_totals:
        pending_nodes = local_totals.rows.filter("exits > 0").select(
            "shard", "depth", "node", "parent", "parent_depth"
        )
        roots = local_totals.rows.filter(~has_local_parent).select(
            "node", "parent", "depth", "exits", *amounts
        )
        with Stored(_with_parent_shard(roots, pending_nodes)) as linked_roots:
            root_totals = _aggregate_across_shards(
                linked_roots.rows, amounts, capacity
            ).withColumn("n_children", F.lit(1))
            child_shard_totals = root_totals.groupBy(F.col("parent").alias("node")).agg(
                *_sums(metric_cols)
            )
            zeroed = pending_nodes.withColumns(
                dict.fromkeys(metric_cols, F.lit(0).cast("long"))
            )
            increments = _add_totals(
                zeroed, child_shard_totals, metric_cols
            ).withColumnRenamed("n_children", "n_shards")
            propagated = _aggregate_within_shards(
                increments, has_local_parent, amounts, capacity
            ).withColumn("n_children", F.col("n_shards"))
            completed = _add_totals(
                local_totals.rows.filter("exits > 0"), propagated, metric_cols
            )
            return Stored(
                local_totals.rows.filter("exits = 0")
                .unionByName(completed)
                .drop("exits", "parent_depth")
            )
