"""Pair generation for the few outputs that need explicit pairs.

Large groups are split into tiles of bounded size, and the tile pairs are distributed across the cluster, so no task
holds a whole group or writes all of its pairs. Analyses that only need to traverse pairs do not use this module.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentloom.operators.joins import skew_join

TILE_SIZE = 128


def pairs_within_groups(
    df: DataFrame, group_col: str, member_col: str, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return one row per unordered pair of members in a group, with ``<member_col>_a`` < ``<member_col>_b``.

    Input rows must be distinct. Any other columns must be constant within a group and are passed through.
    """
    passthrough_cols = [name for name in df.columns if name != member_col]
    large_groups = (
        df.groupBy(group_col)
        .agg(F.ceil(F.count("*") / tile_size).alias("tiles"))
        .filter(F.col("tiles") > 1)
    )
    num_tiles = F.coalesce("tiles", F.lit(1))
    tile, other_tile = F.col("tile"), F.col("partner")
    tile_pairs = (
        skew_join(df, large_groups, group_col, "left")
        .withColumn("tile", F.pmod(F.xxhash64(member_col), num_tiles))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .groupBy(
            *passthrough_cols,
            F.least(tile, other_tile).alias("low"),
            F.greatest(tile, other_tile).alias("high"),
        )
        .agg(
            F.collect_list(F.when(tile <= other_tile, F.col(member_col))).alias("lows"),
            F.collect_list(F.when(tile > other_tile, F.col(member_col))).alias("highs"),
        )
    )
    is_same_tile = F.col("low") == F.col("high")
    other_members = F.when(
        is_same_tile, F.slice("lows", F.col("index") + 2, F.size("lows"))
    ).otherwise(F.col("highs"))
    pairs = tile_pairs.select(
        "*", F.posexplode("lows").alias("index", "one")
    ).withColumn("other", F.explode(other_members))
    return pairs.select(
        *passthrough_cols,
        F.least("one", "other").alias(f"{member_col}_a"),
        F.greatest("one", "other").alias(f"{member_col}_b"),
    )


def _explode_tiles(array_col: str, tile_size: int) -> Column:
    starts = F.sequence(F.lit(1), F.size(array_col), F.lit(tile_size))
    return F.explode(
        F.transform(starts, lambda start: F.slice(array_col, start, tile_size))
    )


def cross_join_arrays(
    df: DataFrame, left: str, right: str, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Explode the array columns ``left`` and ``right`` into their Cartesian product, keeping the column names."""
    is_large = F.size(left).cast("long") * F.size(right) > tile_size**2
    tiled = (
        df.filter(is_large)
        .withColumn(left, _explode_tiles(left, tile_size))
        .withColumn(right, _explode_tiles(right, tile_size))
    )
    rebalanced = df.filter(~is_large).unionByName(tiled.hint("rebalance"))
    return rebalanced.withColumn(left, F.explode(left)).withColumn(
        right, F.explode(right)
    )
