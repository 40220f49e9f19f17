import numpy as np
import pytest

from patentloom.llm import jaccard, queries
from patentloom.llm.arrays import mix64, to_offsets
from patentloom.llm.definitions import NEAR_DUPLICATE_GROUPS_SQL
from patentloom.llm.jaccard import Banding
from patentloom.llm.near_duplicates import (
    drop_near_duplicates,
    compute_fast_sketches,
    find_near_duplicates,
)
from tests.checks import to_multiset
from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    generate_text,
    shingles,
    similar_pairs,
    label_connected_components,
)

LONG_TEXT = generate_text(1, 60_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, " \n\t"),
    (5, "One"),
    (6, " one\n"),
    (7, "É"),
    (8, "é"),
    (9, "a b c"),
    (9, "a b c"),
    (None, "A B C"),
    (None, "alone"),
    (11, LONG_TEXT),
    (10, apply_random_edits(LONG_TEXT, 0, 50)),
    (12, "p q r s t"),
    (13, "p q r s t u"),
    (14, "k l m n"),
    (15, "k l m n o"),
    (6, "another text under one id"),
]


@pytest.mark.parametrize("size", [3, 30, 3000])
def test_sketches_fill_every_coordinate_and_estimate_similarity(size):
    hash_sets = [
        mix64(np.arange(size) + trial * 10_000 + shift)
        for trial in range(40)
        for shift in (0, size // 3)
    ]
    sketches = compute_fast_sketches(
        np.concatenate(hash_sets), to_offsets([size] * len(hash_sets)), 128
    )
    assert (sketches >> 32).max() <= 128
    similarities = (sketches[::2] == sketches[1::2]).mean(axis=1)
    assert (
        abs(similarities.mean() - 0.5) < 0.03
        and np.abs(similarities - 0.5).max() < 0.17
    )
    assert np.array_equal(
        compute_fast_sketches(hash_sets[5], to_offsets([size]), 128)[0], sketches[5]
    )


def test_lsh_banding_meets_target_recall():
    banding = Banding.tuned(0.8, 0.99999, 256)
    assert (
        banding == (38, 6)
        and banding.recall(0.8) >= 0.99999
        and banding.recall(0.2) < 0.003
    )
    with pytest.raises(ValueError, match="recall"):
        Banding.tuned(0.8, 1, 256)


@pytest.mark.parametrize(
    ("size", "block_bytes"), [(2, 20_000), (5, jaccard.BLOCK_BYTES)]
)
def test_groups_near_threshold_match_brute_force(spark, monkeypatch, size, block_bytes):
    monkeypatch.setattr(jaccard, "BLOCK_BYTES", block_bytes)
    variants = [
        apply_random_edits(generate_text(0, 120), seed, seed % 10)
        for seed in range(150)
    ]
    edit_chain = [generate_text(1, 100)]
    for seed in range(40):
        edit_chain.append(apply_random_edits(edit_chain[-1], seed, 2))
    shared_prefix_texts = [
        f"{generate_text(2, 60)} {generate_text(seed, seed)}" for seed in range(3, 40)
    ]
    all_texts = variants + edit_chain + shared_prefix_texts
    texts = dict(
        zip(
            np.random.default_rng(0).permutation(len(all_texts)).tolist(),
            all_texts,
            strict=True,
        )
    )
    group_ids = label_connected_components(texts, similar_pairs(texts, size))
    expected = [
        (
            doc_id,
            len(shingles(text, size)),
            group_ids[doc_id],
            doc_id == group_ids[doc_id],
        )
        for doc_id, text in texts.items()
    ]
    assert to_multiset(
        find_near_duplicates(create_documents_df(spark, texts.items()), size)
    ) == to_multiset(expected)


def test_handles_edge_case_rows(spark):
    result_df = find_near_duplicates(
        create_documents_df(spark, EDGE_CASE_ROWS), 2
    ).drop("n_shingles")
    canonical_rows = [
        (doc_id, doc_id, True)
        for doc_id in (1, 2, 3, 4, 5, 6, 7, 8, 9, 9, None, 10, 12, 14, 15)
    ]
    assert to_multiset(result_df) == to_multiset(
        [
            *canonical_rows,
            (6, 5, False),
            (None, 9, False),
            (11, 10, False),
            (13, 12, False),
        ]
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS)
    deduplicated_df = drop_near_duplicates(docs_df, 2)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        (doc_id,) for doc_id in (1, 2, 3, 4, 5, 6, 7, 8, 9, None, 10, 12, 14, 15)
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, sample_dir, sample_database):
    expected = sample_database.sql(NEAR_DUPLICATE_GROUPS_SQL).fetchall()
    assert to_multiset(queries.near_duplicate_groups(spark, sample_dir)) == to_multiset(
        expected
    )
