import zlib
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from patentloom.cli import main
from patentloom.llm import queries
from patentloom.llm.sharding import assign_shards, distribute_groups, write_shards
from tests.checks import to_multiset
from tests.llm.corpus import create_documents_df


def greedy_shard_loads(sizes: list[int], n_shards: int) -> list[int]:
    loads = [0] * n_shards
    for size in sorted(sizes, reverse=True):
        loads[loads.index(min(loads))] += size
    return loads


def shard_by_text(docs_df, n_shards):
    return assign_shards(
        docs_df, n_shards, F.col("text"), F.length("text"), F.col("doc_id")
    )


@given(
    st.dictionaries(st.integers(0, 60) | st.integers(0, 5000), st.integers(1, 200)),
    st.integers(1, 9),
)
def test_bulk_assignment_matches_sequential_greedy_assignment(histogram, n_shards):
    heap = [(0, shard) for shard in range(n_shards)]
    loads = [0] * n_shards
    for size, count in sorted(histogram.items(), reverse=True):
        for shard, n_assigned in distribute_groups(heap, size, count).items():
            loads[shard] += size * n_assigned
    assert loads == greedy_shard_loads(list(Counter(histogram).elements()), n_shards)


def test_query_balances_bytes_and_colocates_duplicate_texts(
    spark, sample_dir, sample_texts
):
    rows = queries.document_shards(spark, sample_dir).collect()
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes")
        for doc_id, text in sample_texts.items()
    ]
    assert to_multiset(row[:4] for row in rows) == to_multiset(expected)
    text_counts = Counter(sample_texts.values())
    assert len({(sample_texts[row.doc_id], row.shard) for row in rows}) == len(
        text_counts
    )
    shards = [[row for row in rows if row.shard == shard] for shard in range(8)]
    group_sizes = [
        (len(text.encode()) + 1) * count for text, count in text_counts.items()
    ]
    assert [sum(row.size for row in shard) for shard in shards] == greedy_shard_loads(
        group_sizes, 8
    )
    assert all(
        sorted(row.slot for row in shard) == list(range(len(shard))) for shard in shards
    )


def test_query_runs_from_cli(spark, data_root, tmp_path):
    input_dir = str(data_root / "sf0.001")
    output_dir = str(tmp_path / "result")
    assert (
        main(
            ["document_shards", input_dir, "--shards", "3", "--parquet", output_dir],
            [queries],
        )
        == 0
    )
    assert to_multiset(
        spark.read.parquet(output_dir).select("shard").distinct()
    ) == to_multiset([(0,), (1,), (2,)])


def test_assigns_and_writes_edge_case_rows(spark, tmp_path):
    rows = [
        (1, "x" * 500_000),
        (2, "bb"),
        (2, "bb"),
        (None, "aaaa"),
        (4, "c"),
        (5, None),
        (6, None),
        (7, ""),
    ]
    assigned_df = shard_by_text(create_documents_df(spark, rows), 3)
    write_shards(assigned_df, str(tmp_path / "shards"))
    expected = [
        (1, 0, 0),
        (None, 1, 0),
        (4, 1, 1),
        (5, 2, 0),
        (6, 2, 1),
        (7, 2, 2),
        (2, 2, 3),
        (2, 2, 4),
    ]
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert to_multiset(
        written_df.select("doc_id", "shard", "slot", "position")
    ) == to_multiset((*row, "position") for row in expected)


def test_query_groups_null_and_empty_texts_together(spark, tmp_path):
    create_documents_df(spark, [(1, None), (2, ""), (3, "éé")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assigned_df = queries.document_shards(spark, str(tmp_path))
    assert to_multiset(
        assigned_df.selectExpr("doc_id", "size", "text_crc32 = 0", "shard", "slot")
    ) == to_multiset([(1, 1, True, 1, 0), (2, 1, True, 1, 1), (3, 5, False, 0, 0)])


def test_empty_input_returns_no_rows(spark):
    assert shard_by_text(create_documents_df(spark, []), 8).count() == 0


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="at least one"):
        shard_by_text(create_documents_df(spark, []), 0)
