import math
import zlib
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from patentloom.llm import language_model, parcels, queries, vocabulary
from patentloom.llm.definitions import UNIGRAM_SCORES_SQL
from patentloom.llm.language_model import LanguageModel
from patentloom.llm.ngrams import SMOOTHING_CANDIDATES
from tests.checks import to_multiset
from tests.llm.corpus import create_documents_df, generate_text, words

END, SMOOTHING = "\n", 2.0
TEXTS = [
    f"{generate_text(seed, 12)} of the same {generate_text(seed % 7, 9)} of the {generate_text(seed, 3)}"
    for seed in range(200)
]


def build_reference_scorer(
    train_texts: list[str], order: int, quantize: bool, smoothing: float = SMOOTHING
):
    """Return a pure-Python reference implementation of the model's text scoring function."""
    ngram_counts = Counter()
    context_counts = Counter()
    for text in train_texts:
        tokens = [END, *words(text), END]
        for end in range(1, len(tokens)):
            for start in range(max(0, end - order + 1), end + 1):
                ngram_counts[tuple(tokens[start : end + 1])] += 1
                context_counts[tuple(tokens[start:end])] += 1
    smoothed_total = context_counts[()] + 0.1 * (
        sum(len(ngram) == 1 for ngram in ngram_counts) + 1
    )
    step = math.log10(2 + context_counts[()] * (1 + smoothing)) / 254

    def maybe_quantize(value: float) -> float:
        return (
            10 ** (round(math.log10(value) / step) * step)
            if quantize and value
            else value
        )

    def probability(ngram: tuple[str, ...]) -> float:
        if len(ngram) == 1:
            return (ngram_counts[ngram] + 0.1) / smoothed_total
        backoff = smoothing / (smoothing + context_counts[ngram[:-1]] ** 0.25)
        discounted_prob = maybe_quantize(
            (1 - backoff) * ngram_counts[ngram] / max(context_counts[ngram[:-1]], 1)
        )
        # A unigram's backoff weight is derived from its count rather than stored, so it is not quantized.
        return discounted_prob + (
            maybe_quantize(backoff) if len(ngram) > 2 else backoff
        ) * probability(ngram[1:])

    def score(text: str | None) -> float:
        tokens = (END, *words(text), END)
        return sum(
            math.log10(probability(tokens[max(0, end - order) : end]))
            for end in range(2, len(tokens) + 1)
        )

    return score


def find_best_smoothing(train_texts: list[str]) -> float:
    """Return the smoothing value that maximizes leave-one-out bigram likelihood, computed in pure Python."""
    bigrams = [
        bigram for text in train_texts for bigram in pairwise([END, *words(text), END])
    ]
    bigram_counts = Counter(bigrams)
    unigram_counts = Counter(word for _, word in bigrams)
    smoothed_total = len(bigrams) + 0.1 * (len(unigram_counts) + 1)
    loo_counts = Counter(
        (
            bigram_counts[bigram] - 1,
            unigram_counts[bigram[0]] - 1,
            unigram_counts[bigram[1]] - 1,
        )
        for bigram in bigrams
    )

    def probability(
        smoothing: float, bigram_count: int, context_count: int, word_count: int
    ) -> float:
        backoff = smoothing / (smoothing + context_count**0.25)
        return (1 - backoff) * bigram_count / max(context_count, 1) + backoff * (
            word_count + 0.1
        ) / smoothed_total

    return max(
        SMOOTHING_CANDIDATES.tolist(),
        key=lambda candidate: sum(
            n * math.log(probability(candidate, *counts))
            for counts, n in loo_counts.items()
        ),
    )


@pytest.mark.parametrize("n_shards", [1, 4096, 4097, 25_000_000])
def test_strides_respect_max_fan_out(n_shards):
    strides = parcels.strides(n_shards)
    assert strides[-1] == 1 and len(strides) <= 3
    assert all(
        math.ceil(prev_stride / stride) <= parcels.MAX_FAN_OUT
        for prev_stride, stride in pairwise([n_shards, *strides])
    )


@pytest.mark.parametrize(
    ("order", "shard_tokens", "fan_out"),
    [(2, 1_000_000, 4096), (3, 200, 4096), (4, 40, 4096), (3, 200, 4)],
)
def test_scores_match_brute_force_regardless_of_sharding(
    spark, monkeypatch, order, shard_tokens, fan_out
):
    monkeypatch.setattr(parcels, "MAX_FAN_OUT", fan_out)
    monkeypatch.setattr(parcels, "BUNDLE_BYTES", 10 * shard_tokens)
    monkeypatch.setattr(language_model, "SHARD_TOKENS", shard_tokens)
    monkeypatch.setattr(vocabulary, "PART_BYTES", 10 * shard_tokens)
    train_texts = [*TEXTS, "", None, TEXTS[0]]
    model = LanguageModel(
        create_documents_df(spark, enumerate(train_texts)),
        order=order,
        smoothing=SMOOTHING,
    )
    unseen_texts = [
        f"OF the same unheard{seed} of the {generate_text(seed, 2)}"
        for seed in range(300, 330)
    ]
    texts = [*TEXTS[:30], *unseen_texts, None, "", generate_text(999, 30_000)]
    score_quantized = build_reference_scorer(train_texts, order, True)
    score_exact = build_reference_scorer(train_texts, order, False)
    for row in model.score(create_documents_df(spark, enumerate(texts))).collect():
        assert row.n_tokens == len(words(texts[row.doc_id])) + 1
        assert row.score == pytest.approx(score_quantized(texts[row.doc_id]), rel=1e-5)
        assert row.score == pytest.approx(
            score_exact(texts[row.doc_id]), abs=0.02 * row.n_tokens
        )


def test_hot_bigram_does_not_skew_shards(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 2000)
    texts = [
        " ".join(f"of the w{doc_id}x{pos}" for pos in range(100))
        for doc_id in range(100)
    ]
    model = LanguageModel(create_documents_df(spark, enumerate(texts)))
    sizes = [row.n_grams for row in model.shards.collect()]
    assert len(sizes) == 16 and max(sizes) < 1.2 * min(sizes)
    assert model.smoothing == find_best_smoothing(texts)


def test_query_matches_reference_sql_and_beats_unigram_baseline_on_held_out_text(
    spark, sample_dir, sample_database, sample_texts
):
    folds = [
        {"doc_id": doc_id, "held_out": zlib.crc32(str(doc_id).encode()) % 10 == 0}
        for doc_id in sample_texts
    ]
    expected = (
        sample_database.register("folds", pa.Table.from_pylist(folds))
        .sql(UNIGRAM_SCORES_SQL)
        .fetchall()
    )
    rows = sorted(queries.language_model_scores(spark, sample_dir).collect())
    assert [row[:6] for row in rows] == [
        (*row[:5], pytest.approx(row[5])) for row in sorted(expected)
    ]
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
    train_texts = [sample_texts[row.doc_id] for row in rows if not row.held_out]
    score = build_reference_scorer(
        train_texts, 3, True, find_best_smoothing(train_texts)
    )
    assert [row.score for row in rows] == pytest.approx(
        [score(sample_texts[row.doc_id]) for row in rows], rel=1e-5
    )


def test_all_tokens_are_unknown_without_training_rows(spark):
    docs_df = create_documents_df(spark, [(1, "a b"), (1, "a b"), (None, None)])
    scores_df = LanguageModel(docs_df, F.col("doc_id") > 1).score()
    assert to_multiset(scores_df) == to_multiset(
        [(1, 3, 0, 0.0, 0.0), (1, 3, 0, 0.0, 0.0), (None, 1, 0, 0.0, 0.0)]
    )


def test_empty_input_returns_no_rows(spark):
    assert LanguageModel(create_documents_df(spark, [])).score().count() == 0
