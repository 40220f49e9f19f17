import random
from collections import defaultdict
from itertools import combinations, product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from patentloom.operators.joins import (
    fanout_join,
    pad_missing_keys,
    scan_join,
    skew_join,
)
from patentloom.operators.pairs import cross_join_arrays, pairs_within_groups
from patentloom.operators.ranking import number_rows, rank_by_count, top_n_per_group
from patentloom.operators.sequences import with_previous, with_range_bucket
from patentloom.operators.sets import build_bitmaps, union_sizes
from patentloom.operators.similarity import find_similar_texts
from tests.brute_force import edit_distance
from tests.checks import to_multiset, final_plan


@pytest.fixture
def as_on_a_cluster(settings):
    """Lower Spark's size thresholds so that small datasets are shuffled and split like large ones."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    return spark.range(90_000, numPartitions=8).select(
        key.alias("key"), F.xxhash64("id").alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_splits_hot_key_between_aggregations(as_on_a_cluster, lopsided, how):
    dimension = (
        lopsided.groupBy("key").agg(F.max("value").alias("top")).filter("top > 0")
    )
    means = (F.avg("value"), F.avg("value" if how == "left_semi" else "top"))
    plain_joined = lopsided.join(dimension, "key", how).groupBy("key").agg(*means)
    skew_joined = skew_join(lopsided, dimension, "key", how).groupBy("key").agg(*means)
    assert "skew=true" not in final_plan(plain_joined)
    assert "skew=true" in final_plan(skew_joined)


@pytest.mark.parametrize("forced", ["true", "false"])
def test_scan_join_splits_hot_key_regardless_of_force_setting(
    as_on_a_cluster, settings, spark, lopsided, forced
):
    settings({"spark.sql.adaptive.forceOptimizeSkewedJoin": forced})
    joined = scan_join(lopsided, spark.range(1000).toDF("key"), "key")
    assert "skew=true" in final_plan(joined.distinct())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(spark, how):
    left = spark.createDataFrame(
        [("a", 1), ("a", 1), ("b", 2), (None, 3)], "key string, one int"
    )
    right = spark.createDataFrame(
        [("a", 4), ("a", 5), ("c", 6), (None, 7)], "key string, other int"
    )
    assert to_multiset(skew_join(left, right, "key", how)) == to_multiset(
        left.join(right, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_fanout_join_spreads_skewed_output_across_tasks(as_on_a_cluster, spark, how):
    left = spark.range(40_000).select(
        F.nullif(F.col("id") % 20, F.lit(19)).alias("key"), F.xxhash64("id").alias("a")
    )
    right = spark.range(1500).select(
        F.when(F.col("id") < 10, F.col("id")).otherwise(0).alias("key"), "id"
    )
    metrics = (
        F.count("*").alias("count"),
        F.sum(F.hash("key", "a", "id")).alias("checksum"),
    )

    tasks = (
        fanout_join(left, right, "key", how, like=left)
        .groupBy(F.spark_partition_id())
        .agg(*metrics)
        .collect()
    )

    total = left.join(right, "key", how).agg(*metrics).first()
    assert (
        sum(task["count"] for task in tasks),
        sum(task["checksum"] for task in tasks),
    ) == total
    assert max(task["count"] for task in tasks) < 0.2 * total["count"]


def test_padding_adds_one_row_per_missing_key(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("z", 3)], "key string, value int")
    keys = spark.createDataFrame([("a",), ("b",)], "key string")
    assert to_multiset(pad_missing_keys(df, keys, "key")) == to_multiset(
        [("a", 1), ("a", 2), ("z", 3), ("b", None)]
    )


def test_histogram_ranks_match_window_ranks(lopsided):
    counts = lopsided.groupBy(F.col("value") % 500).count()
    assert to_multiset(rank_by_count(counts, "count")) == to_multiset(
        counts.withColumn("rank", F.rank().over(Window.orderBy(F.desc("count"))))
    )


def test_top_n_applies_group_limit_before_shuffle(lopsided):
    plan = final_plan(top_n_per_group(lopsided, "key", 3, "value", "value"))
    assert plan.index("Exchange hashpartitioning") < plan.index("3, Partial")


def test_top_n_uses_salting_for_large_n(lopsided):
    position = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("value")))
    top_rows = top_n_per_group(lopsided, "key", 1500, "value", "value")
    assert "pmod(hash(value" in final_plan(top_rows)
    assert to_multiset(top_rows) == to_multiset(
        lopsided.withColumn("position", position).filter("position <= 1500")
    )


def test_rows_are_numbered_across_partitions(as_on_a_cluster, lopsided):
    numbered = number_rows(lopsided, "key", "value").collect()
    assert [row["position"] for row in sorted(numbered)] == list(range(1, 90_001))


def test_with_previous_matches_lag_across_range_buckets(as_on_a_cluster, lopsided):
    lagged = with_previous(
        with_range_bucket(lopsided, ["value"]), "key", ["value"], ["value"]
    ).collect()
    expected = lopsided.withColumn(
        "previous",
        F.lag(F.struct("value")).over(Window.partitionBy("key").orderBy("value")),
    )
    assert len({row["stretch"] for row in lagged if row["key"] == 0}) > 8
    assert to_multiset(
        (row["key"], row["value"], row["previous"]) for row in lagged
    ) == to_multiset(expected)


def test_tiling_generates_each_pair_exactly_once(spark):
    groups = {
        group: [f"m{i}" for i in range(size)]
        for group, size in enumerate([1, 2, 4, 5, 40])
    }
    members = spark.createDataFrame(
        [
            (group, member)
            for group, member_ids in groups.items()
            for member in member_ids
        ],
        "group int, member string",
    )
    expected = [
        (group, *pair)
        for group, member_ids in groups.items()
        for pair in combinations(sorted(member_ids), 2)
    ]
    assert to_multiset(
        pairs_within_groups(members, "group", "member", tile_size=4)
    ) == to_multiset(expected)


def test_cross_join_arrays_returns_full_product_for_long_arrays(spark):
    arrays = [
        (list(range(left)), list(range(right)))
        for left, right in [(1, 1), (3, 3), (10, 7), (1, 20)]
    ]
    joined = cross_join_arrays(
        spark.createDataFrame(arrays, "left array<int>, right array<int>"),
        "left",
        "right",
        tile_size=3,
    )
    assert to_multiset(joined) == to_multiset(
        pair for left, right in arrays for pair in product(left, right)
    )


def test_union_sizes_match_python_set_unions(spark):
    rng = random.Random(2)
    sets = {
        set_id: set(rng.sample(range(60), rng.choice([0, 1, 3, 3, 40])))
        for set_id in range(20)
    }
    key_sets = {(rng.randrange(30), rng.randrange(20)) for _ in range(70)}
    unions = defaultdict(set)
    for key, selected_id in key_sets:
        unions[key] |= sets[selected_id]
    members = [
        (set_id, member) for set_id, member_ids in sets.items() for member in member_ids
    ]
    sizes = union_sizes(
        spark.createDataFrame(list(key_sets), "key int, set int"),
        spark.createDataFrame(members, "set int, member int"),
    )
    assert to_multiset(sizes) == to_multiset(
        (key, len(union)) for key, union in unions.items() if union
    )


def test_similar_ids_map_to_distinct_bits(spark):
    edge_case_ids = [
        "",
        "0",
        "00000",
        "000000",
        "0000000",
        "D000000",
        "000000\n",
        " 000000",
        "+00000",
        "٠٠٠٠٠٠",
        "D",
        "9" * 40,
    ]
    ids = [*edge_case_ids, *map(str, range(999_900, 1_000_100))]
    members = spark.createDataFrame(
        [(1, member) for member in ids * 2], "set int, member string"
    )
    assert to_multiset(
        union_sizes(spark.createDataFrame([(0, 1)], "key int, set int"), members)
    ) == to_multiset([(0, len(ids))])
    assert build_bitmaps(members).count() == len(edge_case_ids) + 4


@pytest.mark.parametrize("longest_short", [48, 6])
def test_finds_all_pairs_within_edit_distance_two(spark, longest_short):
    rng, alphabet = random.Random(4), "abcé𝛌"
    texts = set()
    for length in [1, 3, 6, 7, 8, 9, 12, 13, 20, 47, 49, 75]:
        original = "".join(rng.choices(alphabet, k=length))
        for _ in range(25):
            text = original
            for _ in range(rng.randint(0, 3)):
                pos = rng.randint(0, len(text))
                text = (
                    text[:pos]
                    + rng.choice(["", rng.choice(alphabet)])
                    + text[pos + rng.randint(0, 1) :]
                )
            texts.add(text)
    distances = [
        (a, b, edit_distance(a, b))
        for a, b in combinations(sorted(texts), 2)
        if abs(len(a) - len(b)) <= 2
    ]
    matches = find_similar_texts(
        spark.createDataFrame([(text,) for text in texts], "text string"), longest_short
    ).collect()
    assert to_multiset((*sorted(row[:2]), row[2]) for row in matches) == to_multiset(
        pair for pair in distances if pair[2] <= 2
    )
