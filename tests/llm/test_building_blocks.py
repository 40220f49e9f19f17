import tracemalloc
from bisect import bisect_left

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from patentloom.llm import frames, graph
from patentloom.llm.arrays import row_keys, to_offsets
from patentloom.llm.elias_fano import EliasFano, encode
from patentloom.llm.frames import IndexedFrame, Stored, sparse_left_join
from patentloom.llm.packing import pack_sorted, unpack_sorted
from patentloom.llm.tiles import assign_blocks, map_tiles
from patentloom.llm.words import EncodedWords
from tests.checks import to_multiset
from tests.llm.corpus import shingles, words

NUMBERS = st.integers(0, 3) | st.integers(0, 300) | st.integers(0, 2**40)
ROWS = st.lists(st.tuples(NUMBERS, NUMBERS, NUMBERS), min_size=1)


@given(st.lists(st.none() | st.text("abAÄ \t\n\v\x1c\xa0")), st.integers(1, 5))
def test_words_and_shingles_match_reference(texts, shingle_size):
    encoded = EncodedWords.of(pa.array(texts, pa.string()))
    vocabulary = encoded.vocabulary.to_pylist()
    columns, offsets = encoded.shingles(shingle_size)
    decoded = [
        tuple(vocabulary[code] for code in row if code < len(vocabulary))
        for row in zip(*columns, strict=True)
    ]
    for row, text in enumerate(texts):
        assert [
            vocabulary[code]
            for code in encoded.codes[encoded.offsets[row] : encoded.offsets[row + 1]]
        ] == words(text)
        assert sorted(decoded[offsets[row] : offsets[row + 1]]) == sorted(
            shingles(text, shingle_size)
        )


@given(ROWS)
def test_row_keys_preserve_sort_order_and_uniqueness(rows):
    keys = row_keys(np.array(rows).T)
    assert [rows[index] for index in np.argsort(keys)] == sorted(rows)
    assert len(set(keys)) == len(set(rows))


@given(st.lists(ROWS.map(sorted), min_size=1))
def test_pack_sorted_round_trips(groups):
    columns = np.array([row for rows in groups for row in rows]).T
    offsets = to_offsets(list(map(len, groups)))
    unpacked_columns, unpacked_offsets = unpack_sorted(pack_sorted(columns, offsets))
    assert np.array_equal(unpacked_columns, columns) and np.array_equal(
        unpacked_offsets, offsets
    )


@given(st.lists(NUMBERS, min_size=1).map(sorted), st.lists(NUMBERS))
def test_elias_fano_supports_random_access_and_successor_search(values, extra_targets):
    sequence = EliasFano(*encode(np.array(values)))
    targets = values + extra_targets
    assert sequence[np.arange(len(values))].tolist() == values
    assert sequence.successor(np.array(targets)).tolist() == [
        bisect_left(values, target) for target in targets
    ]
    assert sequence.search(np.array(targets))[1].tolist() == [
        target in values for target in targets
    ]
    assert [
        part.tolist() for part in sequence.with_next(np.arange(len(values) - 1))
    ] == [values[:-1], values[1:]]


def test_elias_fano_bits_per_value_is_log2_mean_gap_plus_two():
    values = np.sort(np.random.default_rng(0).integers(10_000 * 2**10, size=10_000))
    assert 8 * sum(map(len, encode(values))) / len(values) < 12.1


def test_loading_elias_fano_allocates_less_than_encoded_size():
    values = np.random.default_rng(0).integers(3000, size=500_000).cumsum()
    buffers = encode(values)
    tracemalloc.start()
    sequence = EliasFano(*buffers)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < sum(map(len, buffers))
    assert (sequence[sequence.successor(values)] == values).all()


def test_row_indices_are_contiguous_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert to_multiset(
        IndexedFrame(spark.range(500), F.desc("id")).rows
    ) == to_multiset((499 - index, index) for index in range(500))


@pytest.mark.parametrize("bound", [0, 10])
def test_sparse_left_join_is_consistent_with_and_without_broadcast(
    spark, monkeypatch, bound
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", bound)
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "key long")
    lookup = Stored(
        spark.createDataFrame([(1, "a"), (3, "b")], "key long, note string")
    )
    assert to_multiset(sparse_left_join(df, lookup, "key")) == to_multiset(
        [(1, "a"), (1, "a"), (2, None), (None, None)]
    )


@pytest.mark.parametrize("per_task", [5, 1000])
def test_connected_components_are_independent_of_task_count(
    spark, monkeypatch, per_task
):
    monkeypatch.setattr(graph, "LINKS_PER_TASK", per_task)
    edges_df = spark.createDataFrame(
        [(node, node + 1) for node in range(9, 120)] + [(-1, -20)], "a long, b long"
    )
    assert to_multiset(graph.components(edges_df).rows) == to_multiset(
        [*((node, 9) for node in range(9, 121)), (-1, -20), (-20, -20)]
    )


def test_oversized_bucket_is_split_into_bounded_blocks(spark):
    bucket_df = spark.range(20_000).selectExpr(
        "id", "1 AS weight", "20000 AS size", "0L AS leader"
    )
    sizes = [
        row["count"]
        for row in assign_blocks(bucket_df, "leader", 1000)
        .groupBy("block")
        .count()
        .collect()
    ]
    assert len(sizes) == 20 and max(sizes) < 1200


def test_tiles_are_not_split_across_arrow_batches(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    df = spark.range(900).selectExpr(
        "id", "0 AS side", "CAST(sqrt(id) AS long) AS tile"
    )
    sizes_df = map_tiles(
        df,
        lambda batch: np.unique(batch["tile"], return_counts=True),
        "tile long, size long",
    )
    assert to_multiset(sizes_df) == to_multiset(
        (tile, 2 * tile + 1) for tile in range(30)
    )
