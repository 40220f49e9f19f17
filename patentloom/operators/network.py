"""Co-occurrence graph in which the edge weight between two members is the number of groups they share."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentloom.operators.joins import (
    broadcast_if_small,
    skew_join,
    repartition_by_keys,
    union_all,
)
from patentloom.operators.sets import union_sizes
from patentloom.storage.scratch import Snapshot, materialize

LARGEST_TEAM = 128
HUB_DEGREE_THRESHOLD = 1000


class Network:
    """A graph materialized for iterative algorithms, with numeric node ids so that iterations shuffle integers.

    Groups of up to ``largest_team`` members are stored as weighted edges. Larger groups (``_crowds``) stay membership
    lists and pass messages through a per-group sum, which gives the same results at a cost linear in the group size.

    ``nodes`` has each ``member`` with its ``node`` id, its number of ``groups`` and its weighted degree (``ties``).
    ``totals`` has the node count (``members``), the non-isolated node count (``tied``), and the sum (``ties``) and
    maximum (``most_ties``) of the weighted degrees. ``memberships`` has each ``group`` and ``member`` with the group's
    ``size``. ``edges`` has each ``node`` and ``neighbour`` with the number of small groups they share (``weight``).
    """

    def __init__(
        self,
        memberships: DataFrame,
        group_col: str,
        member_col: str,
        largest_team: int = LARGEST_TEAM,
    ):
        """Build the graph from ``memberships``, which must hold distinct pairs of ``group_col`` and ``member_col``."""
        pairs = memberships.select(
            F.col(group_col).alias("group"), F.col(member_col).alias("member")
        )
        group_sizes = pairs.groupBy("group").agg(F.count("*").alias("size"))
        self.memberships = materialize(skew_join(pairs, group_sizes, "group"))

        is_large_group = F.col("size") > largest_team
        member_stats = self.memberships.groupBy("member").agg(
            F.count("*").alias("groups"),
            F.sum(F.col("size") - 1).alias("ties"),
            F.bool_or(is_large_group).alias("in_crowd"),
        )
        nodes = Snapshot(
            member_stats.withColumn("node", F.monotonically_increasing_id()),
            members=F.count("*"),
            tied=F.count_if(F.col("ties") > 0),
            ties=F.sum("ties"),
            most_ties=F.max("ties"),
            in_crowds=F.count_if("in_crowd"),
        )
        self.nodes = nodes.rows
        self.totals = nodes.figures

        indexed_memberships = skew_join(
            self.memberships, self.nodes.select("member", "node"), "member"
        )
        self.edges = materialize(
            _build_edges(
                indexed_memberships.filter(~is_large_group & (F.col("size") > 1))
            )
        )
        self._crowds = None
        if self.totals["in_crowds"]:
            self._crowds = Snapshot(
                indexed_memberships.filter(is_large_group),
                crowds=F.round(F.sum(1 / F.col("size"))),
            )

    def send(self, amounts: DataFrame) -> DataFrame:
        """Send each ``node``'s ``amount`` along its weighted edges. Sum the result by node to get incoming totals."""
        return self.deliver(skew_join(self.edges, amounts, "node"), amounts)

    def deliver(self, edge_amounts: DataFrame, amounts: DataFrame) -> DataFrame:
        """Like :meth:`send`, given ``edge_amounts``: the edges already joined with their source node's ``amount``."""
        messages = edge_amounts.selectExpr(
            "neighbour AS node", "amount * weight AS amount"
        )
        if self._crowds is None:
            return messages
        large_groups = self._crowds.rows.select("group", "node")
        sent = skew_join(large_groups, amounts, "node")
        group_totals = sent.groupBy("group").agg(F.sum("amount").alias("amount"))
        received = skew_join(
            large_groups,
            broadcast_if_small(group_totals, self._crowds.figures["crowds"]),
            "group",
        )
        return union_all(
            [
                messages,
                received.select("node", "amount"),
                sent.selectExpr("node", "-amount AS amount"),
            ]
        )

    def neighbour_counts(self) -> DataFrame:
        """Return ``member, neighbours``: the number of distinct other members that each member shares a group with."""
        counts = self.nodes.join(
            self.edges.groupBy("node").agg(F.count("*").alias("neighbours")),
            "node",
            "left",
        )
        if self._crowds is not None:
            memberships_to_recount = skew_join(
                self.memberships, self.nodes.filter("in_crowd"), "member", "left_semi"
            )
            neighbourhood_sizes = union_sizes(
                memberships_to_recount.selectExpr("member AS key", "group AS set"),
                self.memberships.selectExpr("group AS set", "member"),
            )
            counts = counts.join(
                neighbourhood_sizes.toDF("member", "circle"), "member", "left"
            )
            counts = counts.withColumn(
                "neighbours", F.coalesce(F.col("circle") - 1, "neighbours")
            )
        return counts.select("member", "neighbours").fillna(0)


class PartitionedEdges:
    """A network's edges, partitioned once and cached, so that iterations over all nodes shuffle only the amounts.

    A node's edges are partitioned by ``home``, the smallest node id among itself and its neighbours. Neighbours usually
    share this key, so their messages are combined map-side before the shuffle. Hubs, nodes whose weighted degree
    exceeds ``hub_threshold``, have a null ``home`` and are never used as one, which bounds the number of edges per key.
    ``nodes`` has the columns ``node, ties, home``.
    """

    def __init__(self, network: Network, hub_threshold: int = HUB_DEGREE_THRESHOLD):
        self._network = network
        is_hub = F.col("ties") > hub_threshold
        self._hubs = Snapshot(
            network.nodes.filter(is_hub).select("node"), count=F.count("*")
        )
        hubs = broadcast_if_small(self._hubs.rows, self._hubs.figures["count"])
        self._from_hubs = Snapshot(skew_join(network.edges, hubs, "node", "left_semi"))
        non_hub_edges = skew_join(network.edges, hubs, "node", "left_anti")

        min_neighbours = (
            non_hub_edges.groupBy("neighbour")
            .agg(F.min("node"))
            .toDF("node", "nearest")
        )
        partition_key = F.when(~is_hub, F.least("node", "nearest")).alias("home")
        self.nodes = materialize(
            network.nodes.join(min_neighbours, "node", "left").select(
                "node", "ties", partition_key
            )
        )
        partitioned_edges = repartition_by_keys(
            non_hub_edges.join(self.nodes.drop("ties"), "node"), "home"
        )
        self._filed = partitioned_edges.sortWithinPartitions("home", "node").persist()
        # Materialize the cache: Spark only uses its partitioning once it is populated.
        self._filed.count()

    def send(self, amounts: DataFrame) -> DataFrame:
        """Like :meth:`Network.send`, given one row of ``node, home, amount`` per non-isolated node."""
        amount_map = F.map_from_entries(
            F.collect_list(F.struct("node", "amount"))
        ).alias("amounts")
        amounts_by_key = (
            amounts.filter("home IS NOT NULL").groupBy("home").agg(amount_map)
        )
        edge_amounts = self._filed.join(
            amounts_by_key.hint("merge"), "home"
        ).withColumn("amount", F.expr("amounts[node]"))
        if hub_count := self._hubs.figures["count"]:
            hub_edges = skew_join(
                self._from_hubs.rows,
                broadcast_if_small(amounts.filter("home IS NULL"), hub_count),
                "node",
            )
            edge_amounts = edge_amounts.drop("amounts").unionByName(hub_edges)
        return self._network.deliver(edge_amounts, amounts)

    def close(self) -> None:
        """Unpersist the cached edges and release the hub snapshots."""
        self._filed.unpersist()
        self._hubs.release()
        self._from_hubs.release()


def _build_edges(memberships: DataFrame) -> DataFrame:
    groups = memberships.groupBy("group").agg(F.collect_list("node").alias("team"))
    return (
        groups.withColumn("node", F.explode("team"))
        .withColumn("neighbour", F.explode("team"))
        .filter("node != neighbour")
        .groupBy("node", "neighbour")
        .agg(F.count("*").alias("weight"))
    )
