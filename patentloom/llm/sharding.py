"""Size-balanced sharding using longest-processing-time (LPT) scheduling (Graham, 1969)."""

from collections import Counter
from heapq import heappop, heappush
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentloom.llm.frames import IndexedFrame, Stored
from patentloom.operators.joins import broadcast_if_small, skew_join

_SCHEDULE_SCHEMA = pa.schema(
    {"load": pa.int64(), "takers": pa.list_(pa.int32()), "ends": pa.list_(pa.int64())}
)


def distribute_groups(
    heap: list[tuple[int, int]], group_size: int, n_groups: int
) -> Counter:
    """Assign each of ``n_groups`` equal-sized groups to the least-loaded shard and return the group count per shard.

    ``heap`` holds ``(load, shard)`` entries and is updated in place. Shards within one group of the minimum load are
    filled round-robin until they reach the next shard's load. Full rounds are assigned in bulk, so the running time
    does not grow with ``n_groups``.
    """
    if not group_size:
        return Counter({heap[0][1]: n_groups})
    groups_per_shard = Counter()
    while n_groups:
        least_loaded = [heappop(heap)]
        while (
            heap
            and len(least_loaded) < n_groups
            and heap[0] < (least_loaded[0][0] + group_size, least_loaded[0][1])
        ):
            least_loaded.append(heappop(heap))
        rounds = n_groups // len(least_loaded)
        if heap:
            rounds = min(
                rounds, max(1, (heap[0][0] - least_loaded[-1][0]) // group_size)
            )
        for load, shard in least_loaded:
            heappush(heap, (load + rounds * group_size, shard))
            groups_per_shard[shard] += rounds
        n_groups -= rounds * len(least_loaded)
    return groups_per_shard


def _plan_shard_allocation(groups: DataFrame, n_shards: int) -> DataFrame:
    """Return, for each group size, the target shards and the end position of each shard's range of groups.

    Groups of equal size are interchangeable, so scheduling only needs the size histogram. The histogram is small
    enough to collect: for a total size of n, there are fewer than sqrt(2n) distinct sizes.
    """
    histogram = (
        groups.groupBy("load").count().toArrow().sort_by([("load", "descending")])
    )
    heap, n_assigned, shard_ids, end_positions = (
        [(0, shard) for shard in range(n_shards)],
        0,
        [],
        [],
    )
    for group_size, n_groups in zip(
        histogram["load"].to_pylist(), histogram["count"].to_pylist(), strict=True
    ):
        groups_per_shard = distribute_groups(heap, group_size, n_groups)
        shard_ids.append(list(groups_per_shard))
        end_positions.append(
            [n_assigned + end for end in accumulate(groups_per_shard.values())]
        )
        n_assigned += n_groups
    return groups.sparkSession.createDataFrame(
        pa.table([histogram["load"], shard_ids, end_positions], schema=_SCHEDULE_SCHEMA)
    )


def assign_shards(
    df: DataFrame, n_shards: int, group_col: Column, size_col: Column, order_col: Column
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` (position within the shard) columns, replacing them if they exist.

    Rows with the same ``group_col``, including null, go to the same shard. Groups are assigned to the least-loaded
    shard in descending order of total ``size_col``, which keeps the largest shard within 4/3 of the optimum. Ties are
    broken by group value and shard number, and null or negative sizes count as 0. Slots are contiguous and ordered by
    ``group_col``, then ``order_col``. No group, however large, has to be processed by a single task.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    weight = F.greatest(size_col.cast("long"), F.lit(0))
    wrapped = df.select(
        F.struct(group_col.alias("value")).alias("group"),
        weight.alias("size"),
        order_col.alias("order"),
        F.struct("*").alias("row"),
    )
    with (
        Stored(wrapped) as items,
        IndexedFrame(
            items.rows.groupBy("group").agg(F.sum("size").alias("load")),
            F.desc("load"),
            "group",
        ) as groups,
    ):
        range_index = F.size(F.filter("ends", lambda end: end <= F.col("position")))
        scheduled = skew_join(
            groups.rows, _plan_shard_allocation(groups.rows, n_shards), "load"
        )
        group_shards = scheduled.select(
            "group", F.get("takers", range_index).alias("shard")
        )
        indexed = IndexedFrame(
            skew_join(items.rows, group_shards, "group"), "shard", "group", "order"
        ).rows

    shard_offsets = broadcast_if_small(
        indexed.groupBy("shard").agg(F.min("position").alias("start")), n_shards
    )
    row = (
        F.col("row")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("position") - F.col("start"))
    )
    return indexed.join(shard_offsets, "shard").select(row.alias("row")).select("row.*")


def write_shards(df: DataFrame, output_dir: str) -> None:
    """Write the rows as Parquet to a new directory, partitioned by ``shard`` and sorted by ``slot``."""
    df.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)
