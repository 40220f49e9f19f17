"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import heapq
import re
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from patentloom.llm import prefix_trie, queries
from patentloom.llm.definitions import SHARED_PREFIXES_SQL
from patentloom.llm.prefix_trie import PrefixTrie, order_turns, with_ending_digests
from patentloom.llm.spilling_queue import SpillingQueue
from patentloom.llm.time_forward import subtree_totals
from tests.checks import to_multiset, final_plan
from tests.llm.conversations import SCHEMA, group_turns_by_conversation, trie_rows
from tests.llm.corpus import create_documents_df


@given(
    st.lists(st.tuples(st.booleans(), st.integers(-(2**63), 2**63 - 1))),
    st.integers(1, 5),
)
def test_spilling_queue_matches_in_memory_heap(operations, capacity):
    reference_heap = []
    with SpillingQueue(2, capacity) as queue:
        for is_push, value in operations:
            if is_push:
                queue.push((value, 1))
                heapq.heappush(reference_heap, (value, 1))
            else:
                expected = [
                    heapq.heappop(reference_heap)
                    for _ in range(sum(entry < (value,) for entry in reference_heap))
                ]
                assert list(queue.pop_below((value,))) == expected


def test_queue_merges_thousands_of_spilled_runs():
    values = [(value,) for value in Random(0).sample(range(10**6), 6000)]
    with SpillingQueue(1, 2) as queue:
        for value in values:
            queue.push(value)
        assert queue.spills == 3000 and list(queue.pop_below((10**6,))) == sorted(
            values
        )


def test_trie_matches_hand_computed_example(spark):
    chats = {
        1: ["hi", "héllo", "bye"],
        2: ["hi", "héllo"],
        3: ["hi", "yo"],
        10: ["hi", "héllo"],
    }
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, texts in chats.items()
        for turn, text in enumerate(texts)
    ]
    conv_ids_df = spark.createDataFrame([(7,), (7,), (1,), (None,)], "conv_id long")
    trie = PrefixTrie(
        create_documents_df(spark, [*rows, (4, 0, "system", "hi")], SCHEMA), conv_ids_df
    )
    columns = "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens role text".split()
    assert to_multiset(trie.with_texts().select(*columns)) == to_multiset(
        [
            (1, 0, None, 6, 2, 3, 18, None, None),
            (1, 1, 1, 4, 2, 2, 18, "user", "hi"),
            (1, 2, 1, 3, 1, 1, 12, "user", "héllo"),
            (1, 3, 1, 1, 0, 1, 0, "user", "bye"),
            (3, 2, 1, 1, 0, 1, 0, "user", "yo"),
            (4, 1, 1, 1, 0, 1, 0, "system", "hi"),
        ]
    )
    assert to_multiset(trie.endings) == to_multiset(
        [(1, 1, 3), (2, 1, 2), (10, 1, 2), (3, 3, 2), (4, 4, 1), (7, 1, 0)]
    )


@pytest.mark.parametrize("span", [1, 4])
def test_shard_size_is_bounded_with_hot_prefixes_duplicates_and_long_chain(
    spark, settings, monkeypatch, span
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng, max_shard_sizes = Random(span), []
    chats = (
        [rng.choices("aaab", k=rng.randint(1, 11)) for _ in range(80)]
        + ["abcdefghi"] * 40
        + ["a" * 90]
    )
    rows = [
        (3 * i - 20, turn, "user", text)
        for i, chat in enumerate(chats)
        for turn, text in enumerate(chat)
    ]

    def subtree_totals_spy(nodes, *args):
        totals = subtree_totals(nodes, *args)
        max_shard_sizes.append(
            totals.rows.groupBy("shard").count().agg(F.max("count")).first()[0]
        )
        return totals

    monkeypatch.setattr(prefix_trie, "subtree_totals", subtree_totals_spy)
    monkeypatch.setattr(prefix_trie, "TURNS_PER_TASK", 9)
    trie = PrefixTrie(
        create_documents_df(spark, rng.sample(rows, len(rows)), SCHEMA),
        span=span,
        capacity=2,
    )
    assert to_multiset(with_ending_digests(trie)) == to_multiset(
        trie_rows(group_turns_by_conversation(rows))
    )
    assert max_shard_sizes[0] <= span**2


@pytest.mark.parametrize("turns_per_task", [1, prefix_trie.TURNS_PER_TASK])
def test_handles_edge_case_rows(spark, monkeypatch, turns_per_task):
    monkeypatch.setattr(prefix_trie, "TURNS_PER_TASK", turns_per_task)
    rows = [
        *[
            (1, None, None, None),
            (1, 0, "b", "x"),
            (1, 0, "a", "y"),
            (1, 0, "a", "y"),
            (None, 0, "a", "lost"),
        ],
        *[(2, -5, "", ""), (2, 9, "a", "y"), (3, 0, "a:", "b"), (4, 0, "a", ":b")],
        *[(conv_id, 0, "user", "𝛌" * 2_000_000) for conv_id in (5, 6)],
    ]
    assert to_multiset(
        with_ending_digests(PrefixTrie(create_documents_df(spark, rows, SCHEMA)))
    ) == to_multiset(trie_rows(group_turns_by_conversation(rows)))


def test_turn_ties_are_broken_by_text_in_long_and_short_conversations(
    spark, monkeypatch
):
    monkeypatch.setattr(prefix_trie, "TURNS_PER_TASK", 5)
    rng = Random(7)
    rows = [
        (
            rng.randrange(60),
            rng.choice([None, 0, 1, 2]),
            *rng.choices([None, *"ab"], k=2),
        )
        for _ in range(300)
    ]
    turns_df = create_documents_df(spark, rows, SCHEMA)
    chats = group_turns_by_conversation(rows)
    expected = [
        (conv_id, depth, *turn)
        for conv_id, chat in chats.items()
        for depth, turn in enumerate(chat, 1)
    ]
    assert to_multiset(order_turns(turns_df)) == to_multiset(expected)
    assert to_multiset(with_ending_digests(PrefixTrie(turns_df))) == to_multiset(
        trie_rows(chats)
    )


def test_text_column_is_read_once_and_dropped_before_first_shuffle(
    spark, tmp_path, computed, monkeypatch
):
    monkeypatch.setattr(prefix_trie.Stored, "release", lambda _: None)
    rows = [
        (conv_id, turn, "user", f"turn {turn}")
        for conv_id in range(9)
        for turn in range(3)
    ]
    spark.createDataFrame(rows, SCHEMA).write.parquet(
        turns_path := str(tmp_path / "turns")
    )
    PrefixTrie(spark.read.parquet(turns_path))
    (plan,) = [
        plan for plan in map(final_plan, computed) if re.search(r"\btext#", plan)
    ]
    assert "Exchange" in plan and not re.search(
        r"\btext#", plan.rpartition("Exchange")[0]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        with_ending_digests(PrefixTrie(create_documents_df(spark, [], SCHEMA))).count()
        == 0
    )


def test_query_matches_reference_sql(spark, sample_dir, sample_database):
    expected = sample_database.sql(SHARED_PREFIXES_SQL)
    result_df = queries.shared_prefixes(spark, sample_dir)
    assert result_df.columns == expected.columns and to_multiset(
        result_df
    ) == to_multiset(expected.fetchall())
