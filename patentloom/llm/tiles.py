"""Co-locate the members of hash buckets in bounded-size tasks without materialising candidate pairs.

An item belongs to many buckets, mostly with the same neighbours. To avoid shuffling it once per bucket, it is assigned
to a single *block*: a weight-bounded group of items that have the same largest bucket. A *tile* is a pair of blocks
that share a bucket, or a block paired with itself. Every colliding pair is therefore compared in exactly one tile.
"""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentloom.llm.arrays import (
    distinct,
    from_binary,
    from_lists,
    run_offsets,
    to_binary,
)
from patentloom.llm.frames import Batches, Stored, map_batches, prefilter_by_keys
from patentloom.operators.joins import skew_join, repartition_by_keys

KEYS_PER_PART = 500_000


def _partition_keys(parts: int, batch: pa.RecordBatch) -> tuple:
    keys = np.sort(from_lists(batch[0])[0].view(np.uint64))
    # Keep at most two copies of each key: that is enough to detect a duplicate and avoids skew from hot keys.
    keys = np.delete(keys, np.flatnonzero(keys[2:] == keys[:-2]))
    partition_ids = (keys >> 32) * parts >> 32
    offsets = run_offsets(partition_ids)
    return partition_ids[offsets[:-1]], to_binary(keys.view(np.uint8), 8 * offsets)


def _find_duplicate_buckets(parcels: pa.Table) -> pa.Table:
    keys = np.sort(from_binary(parcels["keys"].combine_chunks())[0].view(np.int64))
    return pa.table({"bucket": distinct(keys[1:][keys[1:] == keys[:-1]])})


def find_bucket_collisions(items: DataFrame, n_keys: int) -> Stored:
    """Explode ``buckets`` into one row per item and ``bucket``, keeping only buckets that occur more than once.

    ``n_keys`` is the total number of bucket keys. Most buckets occur once, so to filter them out cheaply, only the
    keys are shuffled, range-partitioned and packed as binary.
    """
    partitioner = partial(_partition_keys, n_keys // KEYS_PER_PART + 1)
    packed_keys = map_batches(
        items.select("buckets"), partitioner, "part long, keys binary"
    )
    with Stored(
        packed_keys.groupBy("part").applyInArrow(_find_duplicate_buckets, "bucket long")
    ) as duplicates:
        members = items.withColumn("bucket", F.explode("buckets")).drop("buckets")
        return Stored(
            skew_join(
                prefilter_by_keys(members, duplicates, "bucket"),
                duplicates.rows,
                "bucket",
            )
        )


def find_shared_buckets(items: DataFrame, n_keys: int) -> Stored:
    """Run :func:`find_bucket_collisions` on ``id, weight, buckets`` and add bucket ``size`` and ``leader`` (min id)."""
    with find_bucket_collisions(
        items.select("id", "weight", "buckets"), n_keys
    ) as members:
        bucket_stats = members.rows.groupBy("bucket").agg(
            F.count("*").alias("size"), F.min("id").alias("leader")
        )
        return Stored(skew_join(members.rows, bucket_stats, "bucket"))


def assign_blocks(
    members: DataFrame, blocking_col: str, block_weight: int
) -> DataFrame:
    """Return ``id, block``, grouping items by the ``blocking_col`` value of their largest bucket.

    Each group is hash-partitioned into the fewest blocks whose average weight is at most ``block_weight``.
    """
    blocking_keys = members.groupBy("id").agg(
        F.max(F.struct("size", blocking_col))[blocking_col].alias("home"),
        F.max("weight").alias("weight"),
    )
    block_counts = blocking_keys.groupBy("home").agg(
        F.ceil(F.sum("weight") / block_weight).alias("blocks")
    )
    block = F.xxhash64("home", F.pmod(F.xxhash64("id"), "blocks"))
    return skew_join(blocking_keys, block_counts, "home").select(
        "id", block.alias("block")
    )


def assign_tiles(probe_members: DataFrame, target_members: DataFrame) -> DataFrame:
    """Replicate each probe row once per target block in its bucket and add the ``tile`` id of that block pair.

    ``side`` is -1 or 1 for the two blocks of a tile, or 0 if a block is paired with itself. Two rows of a tile should
    be compared when their sides sum to 0.
    """
    bucket_blocks = target_members.select(
        "bucket", F.col("block").alias("host")
    ).distinct()
    probe_block = F.col("block")
    target_block = F.col("host")
    tile = F.xxhash64(
        F.least(probe_block, target_block), F.greatest(probe_block, target_block)
    )
    side = (
        F.when(probe_block < target_block, -1)
        .when(probe_block > target_block, 1)
        .otherwise(0)
    )
    return skew_join(probe_members, bucket_blocks, "bucket").withColumns(
        {"tile": tile, "side": side}
    )


def _rebatch_by_tile(batches: Batches) -> Batches:
    buffered, current_tile = [], None
    for batch in batches:
        tiles = batch["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        if last_tile_start or (buffered and current_tile != tiles[-1]):
            yield pa.concat_batches([*buffered, batch.slice(0, last_tile_start)])
            buffered = []
        buffered.append(batch.slice(last_tile_start))
        current_tile = tiles[-1]
    if buffered:
        yield pa.concat_batches(buffered)


def map_tiles(
    rows: DataFrame, function: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Apply a function to batches of whole tiles, ordered by tile, side and id."""
    ordered = repartition_by_keys(rows, "tile").sortWithinPartitions(
        "tile", "side", "id"
    )
    return map_batches(ordered, function, schema, _rebatch_by_tile)
