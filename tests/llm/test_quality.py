import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from patentloom.llm import quality, queries
from patentloom.llm.quality import fit_ranking, rank_quality, extract_text_features
from tests.checks import to_multiset
from tests.llm.corpus import create_documents_df, generate_text, words

LABELS_SCHEMA = "doc_id long, quality int"


def test_fit_recovers_weights_from_noisy_preferences(spark):
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    left, right = rng.normal(size=(2, 6000, 3))
    left_preferred = rng.random((6000, 1)) < 1 / (
        1 + np.exp(-(left - right) @ true_weights[:, None])
    )
    pairs = zip(
        np.where(left_preferred, left, right).tolist(),
        np.where(left_preferred, right, left).tolist(),
        strict=True,
    )
    weights = fit_ranking(
        spark.createDataFrame(pairs, "better array<float>, worse array<float>"), 3
    )
    assert weights == pytest.approx(true_weights, abs=0.15)


def reference_features(text: str | None) -> list[float]:
    text_bytes = (text or "").encode()
    tokens = words(text)
    byte_classes = [
        rb"\0-\x08\v\f\x0e-\x1f\x7f",
        b"a-z",
        b"A-Z",
        b"0-9",
        b" \t",
        b"\r\n",
        b".,;:",
        b"!?",
        b"\"'()-",
    ]
    byte_classes += [b"#$%&*+=@^_`~", rb"/<>\[\\\]{|}", rb"\x80-\xff"]
    length_bins = pairwise([0, 3, 4, 6, 9, 13, 20, np.inf])
    bigrams = list(pairwise(tokens))
    word_stats = [
        sum(low <= len(word) < high for word in tokens) for low, high in length_bins
    ] + [
        len(tokens) - len(set(tokens)),
        max(Counter(tokens).values(), default=0),
        sum(left == right for left, right in bigrams),
        len(bigrams) - len(set(bigrams)),
    ]
    ratios = [
        len(re.findall(b"[%s]" % byte_class, text_bytes)) / max(len(text_bytes), 1)
        for byte_class in byte_classes
    ]
    ratios += [count / max(len(tokens), 1) for count in word_stats]
    return [
        *ratios,
        *np.sqrt(ratios),
        *(
            1 / (1 + (len(tokens) / scale) ** 2)
            for scale in (3, 10, 20, 40, 80, 300, 1000)
        ),
    ]


def test_features_match_reference(spark):
    texts = [
        None,
        "",
        " ",
        "one",
        "No no NO! (a b) a b\n\x01 3% <ö>",
        generate_text(0, 500, "xb"),
        "x" * 30,
    ]
    for doc_id, features in extract_text_features(
        create_documents_df(spark, enumerate(texts))
    ).collect():
        assert features == pytest.approx(reference_features(texts[doc_id]))


def test_fit_matches_grid_search_and_warns_if_not_converged(spark, monkeypatch):
    differences = np.random.default_rng(1).normal([0.8, -0.3], 1, (200, 2))
    pairs = [(difference, [0.0, 0.0]) for difference in differences.tolist()]
    preferences_df = spark.createDataFrame(
        pairs, "better array<double>, worse array<double>"
    )
    grid = np.mgrid[-3:3:0.02, -3:3:0.02].reshape(2, -1)
    best_weights = grid[:, np.logaddexp(0, -differences @ grid).sum(axis=0).argmin()]
    assert fit_ranking(preferences_df, 2) == pytest.approx(best_weights, abs=0.08)

    monkeypatch.setattr(quality, "_MAX_NEWTON_STEPS", 1)
    with pytest.warns(RuntimeWarning, match="not settled"):
        fit_ranking(preferences_df, 2)


def test_predicts_held_out_labels(spark, sample_dir, sample_database):
    labels = dict(sample_database.sql("SELECT doc_id, quality FROM labels").fetchall())
    rows = queries.quality_scores(spark, sample_dir).collect()
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) > 0.9
    assert all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.above_quantile for row in rows]) == pytest.approx(
        0.85, abs=0.005
    )


def test_handles_edge_case_rows_and_labels(spark):
    # Every other text is corrupted on purpose.
    rows = [
        (
            doc_id,
            (
                generate_text(doc_id, 80)
                if doc_id % 2
                else generate_text(doc_id, 80).replace(" ", "### ")
            ),
        )
        for doc_id in range(40)
    ]
    edge_case_rows = [
        (50, None),
        (51, ""),
        (52, generate_text(0, 80_000)),
        (None, rows[1][1]),
        rows[1],
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(30)] + [
        (0, 0),
        (2, 1),
        (None, 1),
        (31, None),
        (999, 0),
    ]
    scored_rows = rank_quality(
        create_documents_df(spark, rows + edge_case_rows),
        create_documents_df(spark, labels, LABELS_SCHEMA),
        max_labelled=25,
    ).collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == 45 and all(0 <= score <= 1 for score in scores.values())
    assert all((scores[doc_id] > 0.5) == doc_id % 2 for doc_id in range(40))
    assert scores[50] == scores[51] and scores[None] == scores[1]


def test_all_rows_score_equally_without_labels(spark):
    result_df = rank_quality(
        create_documents_df(spark, [(1, "a"), (2, None)]),
        create_documents_df(spark, [], LABELS_SCHEMA),
    )
    assert to_multiset(result_df) == to_multiset(
        [(1, 0.0, 0.5, True), (2, 0.0, 0.5, True)]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        rank_quality(
            create_documents_df(spark, []),
            create_documents_df(spark, [(1, 1)], LABELS_SCHEMA),
        ).count()
        == 0
    )
