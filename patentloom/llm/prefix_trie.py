"""Build a trie of conversation prefixes and measure the savings from computing each shared prefix once.

Turns are rows of ``conv_id, turn, role, text``. Texts are hashed map-side and are shuffled only to break ties between
turns with the same number in one conversation. Long conversations and large groups are always split across tasks.

With ``span`` near the cube root of the turn count, conversations are split into bands of ``span`` turns, and a node
with more than ``span`` members gets its own shard. A shard therefore has at most ``span**2`` nodes, and at most
``2 * turns / span`` shards have child shards.
"""

import hashlib
import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patentloom.llm.arrays import run_offsets, to_lists
from patentloom.llm.frames import IndexedFrame, Stored, map_batches, map_rows
from patentloom.llm.time_forward import QUEUE_CAPACITY, subtree_totals
from patentloom.operators.joins import (
    broadcast_if_small,
    skew_join,
    repartition_by_keys,
)

# Conversations with more turns than this use a distributed sort.
TURNS_PER_TASK = 1000
_MIN_SPAN = 64
_HASH_HALVES = ("high", "low")


def _normalize_turns(turns: DataFrame) -> DataFrame:
    text_cols = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    return turns.select(F.col("conv_id").cast("long"), "turn", *text_cols).filter(
        F.isnotnull("conv_id")
    )


def _find_frequent_values(
    rows: DataFrame, column: str, threshold: int
) -> DataFrame | None:
    """Return the values that occur more than ``threshold`` times with their ``count``, or None if there are none."""
    frequent = Stored(rows.groupBy(column).count().filter(F.col("count") > threshold))
    if frequent.count:
        return broadcast_if_small(frequent.rows, frequent.count)
    frequent.release()
    return None


def _with_depths(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``depth``, each row's 1-based position in its conversation, and ``ends``, which flags the last row."""
    window = Window.partitionBy("conv_id").orderBy(*order)
    depth_cols = {
        "depth": F.row_number().over(window).cast("long"),
        "ends": F.lead("conv_id").over(window).isNull(),
    }
    if (
        long_conv_ids := _find_frequent_values(rows, "conv_id", TURNS_PER_TASK)
    ) is None:
        return rows.withColumns(depth_cols)
    short_convs, long_convs = (
        skew_join(rows, long_conv_ids, "conv_id", how)
        for how in ("left_anti", "left_semi")
    )
    # The last sort key acts as a salt, so even identical rows can be spread across tasks.
    indexed = IndexedFrame(
        long_convs.withColumn("origin", F.spark_partition_id()),
        "conv_id",
        *order,
        "origin",
    ).rows
    bounds = indexed.groupBy("conv_id").agg(
        F.min("position").alias("start"), F.max("position").alias("stop")
    )
    long_with_depths = skew_join(indexed, bounds, "conv_id").selectExpr(
        *rows.columns, "position - start + 1 AS depth", "position = stop AS ends"
    )
    return short_convs.withColumns(depth_cols).unionByName(long_with_depths)


def order_turns(turns: DataFrame) -> DataFrame:
    """Return ``conv_id, depth, role, text``, where ``depth`` is a turn's 1-based position in its conversation.

    Turns are ordered by ``turn`` (nulls first), then by role and text. A null role or text becomes an empty string,
    duplicate rows count as separate turns, rows with a null ``conv_id`` are dropped, and other columns are ignored.
    """
    return _with_depths(_normalize_turns(turns), "turn", "role", "text").select(
        "conv_id", "depth", "role", "text"
    )


def _fingerprint_turns(turns: DataFrame, size: Column) -> DataFrame:
    """Return ``conv_id, depth, ends, size`` and a two-part hash of depth, role and text. See :func:`order_turns`."""
    rows = _normalize_turns(turns).withColumn("slot", F.xxhash64("conv_id", "turn"))
    tie_break = F.lit(0)
    if (ties := _find_frequent_values(rows, "slot", 1)) is not None:
        rows = skew_join(rows, ties, "slot", "left")
        tie_break = F.when(F.isnotnull("count"), F.struct("role", "text"))
    content_hash = F.sha2(F.concat_ws(":", F.octet_length("role"), "role", "text"), 256)
    hashed = rows.withColumns(
        {"tie_break": tie_break, "size": size, "content": content_hash}
    ).selectExpr(
        "conv_id",
        "turn",
        "tie_break",
        "bigint(coalesce(size, 0)) AS size",
        "xxhash64(left(content, 32)) AS high",
        "xxhash64(right(content, 32)) AS low",
    )
    hash_cols = (F.xxhash64("depth", half).alias(half) for half in _HASH_HALVES)
    return _with_depths(hashed, "turn", "tie_break").select(
        "conv_id", "depth", "ends", "size", *hash_cols
    )


def _build_node_id(high: Column, low: Column) -> Column:
    return F.struct(high.cast("long").alias("high"), low.cast("long").alias("low"))


def _build_path_steps(fingerprints: DataFrame, span: int) -> DataFrame:
    """Return ``conv_id, depth, band, ends, size, node, parent`` for every turn.

    A node's 128-bit id is the XOR of its turn hashes, each of which includes the turn's depth. This allows a running
    XOR to be computed independently within each band and then combined with the totals of the preceding bands.
    """
    turns = fingerprints.withColumn("band", F.expr(f"(depth - 1) DIV {span}"))
    bands = turns.groupBy("conv_id", "band").agg(
        F.count("*").alias("turns"), *map(F.bit_xor, _HASH_HALVES)
    )
    conv_window = Window.partitionBy("conv_id").orderBy("band")
    carries = bands.toDF("conv_id", "band", "turns", *_HASH_HALVES).filter(
        F.col("turns") == span
    )
    carry = _build_node_id(
        *(F.bit_xor(half).over(conv_window) for half in _HASH_HALVES)
    ).alias("carry")
    carries = carries.select("conv_id", (F.col("band") + 1).alias("band"), carry)

    band_window = Window.partitionBy("conv_id", "band").orderBy("depth")
    node = [
        F.bit_xor(half).over(band_window).bitwiseXOR(F.zeroifnull(f"carry.{half}"))
        for half in _HASH_HALVES
    ]
    parent = [F.col(f"node.{half}").bitwiseXOR(F.col(half)) for half in _HASH_HALVES]
    steps = turns.join(carries, ["conv_id", "band"], "left").withColumn(
        "node", _build_node_id(*node)
    )
    return steps.select(
        "conv_id",
        "depth",
        "band",
        "ends",
        "size",
        "node",
        _build_node_id(*parent).alias("parent"),
    )


def _build_root_steps(fingerprints: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """Return one root step per conversation. Conversations without turns end at the root."""
    members = fingerprints.filter("depth = 1").selectExpr("conv_id", "false AS ends")
    if conv_ids is not None:
        extra_members = conv_ids.selectExpr("bigint(conv_id)", "true AS ends").dropna()
        members = (
            members.unionByName(extra_members)
            .groupBy("conv_id")
            .agg(F.min("ends").alias("ends"))
        )
    return members.selectExpr(
        "*", "0L AS depth", "-1L AS band", "0L AS size"
    ).withColumn("node", _build_node_id(F.lit(0), F.lit(0)))


def _aggregate_nodes(members: DataFrame, span: int) -> DataFrame:
    """Aggregate (node, member) rows into one row per node, in the schema that :func:`subtree_totals` expects."""
    hot_nodes = (
        members.groupBy("node")
        .count()
        .filter(F.col("count") > span)
        .select("node", F.lit(True).alias("crowded"))
    )
    band_window = Window.partitionBy("conv_id", "band").orderBy("depth")
    shard_root = F.first(
        F.when(F.isnull("crowded"), F.col("node")), ignorenulls=True
    ).over(band_window)
    sharded = skew_join(members, hot_nodes, "node", "left").withColumn(
        "shard", F.coalesce(shard_root, "node")
    )
    nodes = sharded.groupBy("node", "parent", "shard", "depth", "size").agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.count_if("ends").alias("n_ends"),
    )
    return nodes.selectExpr(
        "*",
        "1L AS n_nodes",
        "bigint(n_ends = n_convs) AS n_leaves",
        "(n_convs - 1) * size AS saved_tokens",
        f"bigint(n_ends < n_convs AND (n_convs > {span} OR depth % {span} = 0)) AS exits",
    )


class PrefixTrie:
    """A trie with one node per distinct conversation prefix, comparing role and text in :func:`order_turns` order.

    The root, at depth 0, has no text. A node's members are the conversations with that prefix. It is identified by its
    ``depth`` and ``conv_id``, the smallest member id. ``conv_ids`` may list additional conversations that have no turns
    and end at the root. ``size`` computes a turn's size from ``role`` and ``text``, by default the text's UTF-8 bytes.
    Texts of any length are hashed by Spark and never reach Python. Without conversations the trie has no nodes.

    ``nodes`` has ``conv_id, depth, parent_conv_id, n_convs, n_ends, n_children``, plus subtree totals that include the
    node itself: ``n_nodes, n_leaves`` and ``saved_tokens``, the sum of ``size * (n_convs - 1)``.

    ``endings`` maps each conversation (``member``) to the ``conv_id`` and ``depth`` of its terminal node.
    """

    def __init__(
        self,
        turns: DataFrame,
        conv_ids: DataFrame | None = None,
        size: Column | None = None,
        span: int | None = None,
        capacity: int = QUEUE_CAPACITY,
    ):
        self._turns = turns
        with Stored(
            _fingerprint_turns(turns, F.octet_length("text") if size is None else size)
        ) as hashed:
            span = span or max(_MIN_SPAN, round(math.cbrt(hashed.count)))
            members = Stored(
                _build_path_steps(hashed.rows, span).unionByName(
                    _build_root_steps(hashed.rows, conv_ids), True
                )
            )
        sum_cols = ["n_leaves", "saved_tokens", "n_nodes"]
        nodes = subtree_totals(
            _aggregate_nodes(members.rows, span), sum_cols, capacity
        ).rows

        parents = nodes.filter("n_children > 0").selectExpr(
            "node AS parent", "conv_id AS parent_conv_id"
        )
        self.nodes = skew_join(nodes, parents, "parent", "left").select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            *sum_cols,
            "n_ends",
        )
        last_steps = members.rows.filter("ends").selectExpr("conv_id AS member", "node")
        self.endings = skew_join(last_steps, nodes.filter("n_ends > 0"), "node").select(
            "member", "conv_id", "depth"
        )

    def with_texts(self) -> DataFrame:
        """Join each node to its last turn's ``role`` and ``text``, giving the prefix-deduplicated conversations."""
        return self.nodes.join(order_turns(self._turns), ["conv_id", "depth"], "left")


def _concat_members(batch: pa.RecordBatch) -> tuple:
    """Collapse each run of a node's members into one row with the first member and all ids, comma-separated."""
    offsets = np.union1d(
        *(run_offsets(batch[name].to_numpy()) for name in ("conv_id", "depth"))
    )
    return *batch.take(offsets[:-1]).columns, pc.binary_join(
        to_lists(batch["member"].cast("string"), offsets), ","
    )


def _digest_members(runs: Iterator[tuple]) -> Iterator[tuple]:
    for node, node_runs in groupby(runs, itemgetter(0, 1)):
        digest = hashlib.sha256()
        for index, (*_, members) in enumerate(node_runs):
            digest.update(("," + members if index else members).encode())
        yield *node, digest.hexdigest()


def with_ending_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, a checksum of the ascending, comma-separated ids that end at each node.

    Hashing is inherently sequential, but the ids are sorted and serialised in parallel, so the task that hashes a
    large group only has to stream preformatted text.
    """
    sort_cols = ["conv_id", "depth", "member"]
    schema = "conv_id long, depth long, member long, members string"
    runs = map_batches(
        trie.endings.select(*sort_cols).orderBy(*sort_cols), _concat_members, schema
    )
    sorted_runs = repartition_by_keys(runs, "conv_id", "depth").sortWithinPartitions(
        *sort_cols
    )
    digests = map_rows(
        sorted_runs, _digest_members, "conv_id long, depth long, ends_sha256 string"
    )
    joined = trie.nodes.join(digests, ["conv_id", "depth"], "left").fillna(
        hashlib.sha256().hexdigest(), "ends_sha256"
    )
    return joined.select(*joined.drop("n_ends", "n_nodes").columns, "n_ends", "n_nodes")
