"""Disambiguate people who share an id, based on the co-members of their groups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentloom.operators.components import relabel_by_min_member, find_component_roots
from patentloom.operators.joins import fanout_join, skew_join
from patentloom.storage.scratch import materialize


def _node_key(group_col: str) -> Column:
    return F.to_json(F.struct(F.col("member").alias("m"), F.col(group_col).alias("g")))


def split_shared_members(memberships: DataFrame, shared_ids: DataFrame) -> DataFrame:
    """Resolve distinct ``group, member`` pairs to people and return ``member, group, is_shared, person, size``.

    ``shared_ids`` lists each ``member`` that represents several people. Two of its groups belong to the same person if
    they are connected by a chain of common co-members, none with a shared id. Every other member is a single person.
    ``person`` is the person's smallest group, and ``size`` is their group count.
    """
    shared_ids = materialize(shared_ids.select("member"))
    ambiguous = materialize(skew_join(memberships, shared_ids, "member", "left_semi"))
    unambiguous = skew_join(memberships, shared_ids, "member", "left_anti")

    # Link all groups in which a shared id occurs with the same co-member to the smallest of those groups.
    co_members = unambiguous.select("group", F.col("member").alias("companion"))
    pairs = materialize(
        fanout_join(co_members, ambiguous, "group", "inner", like=co_members)
    )
    pair_stats = pairs.groupBy("member", "companion").agg(
        F.min("group").alias("first"), F.count("*").alias("meetings")
    )
    edges = skew_join(
        pairs, pair_stats.filter("meetings > 1"), ["member", "companion"]
    ).filter("group != first")
    roots = find_component_roots(edges.select(_node_key("group"), _node_key("first")))

    with_roots = skew_join(
        ambiguous.withColumn("node", _node_key("group")), roots, "node", "left"
    )
    labelled = materialize(
        with_roots.select("member", "group", F.coalesce("root", "node").alias("label"))
    )
    disambiguated = relabel_by_min_member(labelled, "group", "label").withColumn(
        "is_shared", F.lit(True)
    )
    member_stats = unambiguous.groupBy("member").agg(
        F.min("group").alias("component"), F.count("*").alias("size")
    )
    resolved = disambiguated.unionByName(
        skew_join(unambiguous, member_stats, "member").withColumn(
            "is_shared", F.lit(False)
        )
    )
    return resolved.select(
        "member", "group", "is_shared", F.col("component").alias("person"), "size"
    )
