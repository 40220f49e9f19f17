from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from patentloom.errors import SourceError
from patentloom.llm import queries
from patentloom.llm.crf import Features, LinearChainCRF
from patentloom.llm.language_id import (
    LanguageTagger,
    fit_language_tagger,
    extract_normalized_words,
)
from tests.checks import to_multiset
from tests.llm.corpus import create_documents_df, generate_text

SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def tagger(spark):
    rows = [
        (seed, generate_text(seed, 300, lang), lang)
        for lang, count in (("xa", 60), ("xb", 4))
        for seed in range(count)
    ]
    invalid_rows = [
        (None, generate_text(0, 50), None),
        (1, None, "xc"),
        (2, "123", "xc"),
    ]
    return fit_language_tagger(
        create_documents_df(spark, rows + invalid_rows, SCHEMA), per_language=20
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([4, 1, 3])
    crf = LinearChainCRF(None, rng.normal(size=(3, 3)))
    potentials = rng.random((8, 3))
    marginals = np.zeros((8, 3))
    transitions = np.zeros((3, 3))
    for chain in np.split(np.arange(8), lengths.cumsum()[:-1]):
        weights = {
            labels: potentials[chain, labels].prod()
            * np.exp(sum(crf.transitions[pair] for pair in pairwise(labels)))
            for labels in product(range(3), repeat=len(chain))
        }
        for labels, weight in weights.items():
            marginals[chain, labels] += weight / sum(weights.values())
            for pair in pairwise(labels):
                transitions[pair] += weight / sum(weights.values())
    assert crf.forward_backward(potentials, lengths) == (
        pytest.approx(marginals),
        pytest.approx(transitions),
    )


def reference_marginals(potentials: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Compute the marginals of one chain with the standard log-space forward-backward algorithm."""
    scores = np.log(potentials)
    forward = scores.copy()
    backward = np.zeros_like(scores)
    for i in range(1, len(scores)):
        forward[i] += np.logaddexp.reduce(forward[i - 1][:, None] + transitions, axis=0)
        backward[-i - 1] = np.logaddexp.reduce(
            transitions + scores[-i] + backward[-i], axis=1
        )
    return np.exp(forward + backward - np.logaddexp.reduce(forward[-1]))


@pytest.mark.parametrize("persistence", [1, 25])
def test_long_chain_marginals_match_reference(persistence):
    rng = np.random.default_rng(1)
    lengths = np.array([0, 1000, 128, 0, 129, 256, 0])
    crf = LinearChainCRF(None, persistence * np.eye(3) + rng.normal(size=(3, 3)))
    potentials = rng.uniform(0.9, 1, (lengths.sum(), 3))
    expected = [
        reference_marginals(chain, crf.transitions)
        for chain in np.split(potentials, lengths.cumsum())
        if len(chain)
    ]
    assert crf.forward_backward(potentials, lengths)[0] == pytest.approx(
        np.vstack(expected)
    )


def test_features_are_padded_char_ngrams_and_whole_word():
    words = ["ab", "abcdé", "bcd", "é"]
    slot_by_feature = {}
    features = Features.of(extract_normalized_words(pa.array([" ".join(words)])))
    for word, (start, end) in zip(words, pairwise(features.offsets), strict=True):
        for extra_chars, pos in product(range(4), range(end - start)):
            ngram = f" {word} "[pos : pos + extra_chars + 1]
            feature = (
                (word,)
                if extra_chars == pos == 0
                else ngram if len(ngram) > extra_chars else None
            )
            assert (
                slot_by_feature.setdefault(
                    feature, features.slots[extra_chars, start + pos]
                )
                == features.slots[extra_chars, start + pos]
            )
    assert slot_by_feature[None] == 0 and len(set(slot_by_feature.values())) == len(
        slot_by_feature
    )


def test_gradient_matches_finite_difference():
    rng = np.random.default_rng(2)
    true_labels = (0, 1, 1, 0)
    words = extract_normalized_words(pa.array(["kato ber kato an"]))
    features = Features.of(words).take(words.codes)
    crf, direction = (
        LinearChainCRF(
            *(rng.normal(0, 0.2, param.shape) for param in LinearChainCRF.blank(2))
        )
        for _ in range(2)
    )
    direction.emissions[0] = 0

    def log_likelihood(step: float) -> float:
        perturbed = LinearChainCRF(
            *(param + step * delta for param, delta in zip(crf, direction, strict=True))
        )
        emission_scores = np.array(
            [
                perturbed.emissions[features.slots[:, a:b]].sum((0, 1))
                for a, b in pairwise(features.offsets)
            ]
        )
        scores = {
            labels: emission_scores[range(4), labels].sum()
            + sum(perturbed.transitions[pair] for pair in pairwise(labels))
            for labels in product(range(2), repeat=4)
        }
        return scores[true_labels] - np.logaddexp.reduce(list(scores.values()))

    derivative = sum(
        map(np.vdot, crf.gradient(features, np.array([true_labels])), direction)
    )
    assert derivative == pytest.approx(
        (log_likelihood(1e-5) - log_likelihood(-1e-5)) / 2e-5, rel=1e-4
    )


def test_long_text_score_is_mean_marginal(spark, tagger):
    text = " ".join(
        generate_text(seed, 25, "xb" if seed % 3 else "xa") for seed in range(40)
    )
    words = extract_normalized_words(pa.array([text]))
    crf = LinearChainCRF(*tagger.field.value)
    mean_marginals = reference_marginals(
        crf.potentials(Features.of(words))[words.codes], crf.transitions
    ).mean(axis=0)
    assert tagger.identify(create_documents_df(spark, [(1, text)])).first()[1:3] == (
        "xb",
        pytest.approx(mean_marginals[1], abs=1e-6),
    )


def test_script_without_spaces_is_weighted_by_length(spark):
    rng = np.random.default_rng(3)
    han_texts = [
        "".join(map(chr, rng.integers(0x4E00, 0x4F00, 2000))) for _ in range(7)
    ]
    rows = [(1, text, "zh") for text in han_texts[1:]] + [
        (2, generate_text(seed, 200), "xa") for seed in range(6)
    ]
    mixed_df = create_documents_df(
        spark, [(1, f"{han_texts[0]} {generate_text(9, 3)}")]
    )
    row = (
        fit_language_tagger(create_documents_df(spark, rows, SCHEMA))
        .identify(mixed_df)
        .first()
    )
    assert row.lang == "zh" and row.segments == [(0, 2000, "zh"), (2000, 3, "xa")]


def test_language_ties_are_broken_alphabetically(spark):
    untrained_tagger = LanguageTagger(
        ["xa", "xb"], spark.sparkContext.broadcast(tuple(LinearChainCRF.blank(2)))
    )
    assert untrained_tagger.identify(
        create_documents_df(spark, [(1, "an el")])
    ).first()[1:3] == ("xa", 0.5)


def test_rejects_too_many_distinct_labels(spark):
    with pytest.raises(SourceError, match="more than 64 values"):
        fit_language_tagger(
            spark.range(1000).selectExpr("'word' AS text", "string(id) AS lang")
        )


def test_learned_transitions_favor_same_language(tagger):
    transitions = LinearChainCRF(*tagger.field.value).transitions
    assert tagger.languages == ["xa", "xb"]
    assert np.diag(transitions).min() > transitions[[0, 1], [1, 0]].max() + 1


def test_detects_language_segment_boundaries(spark, tagger):
    text = f"{generate_text(100, 199)} kato schung {generate_text(101, 48, 'xb')} verkeit mira {generate_text(102, 49)}"
    row = tagger.identify(create_documents_df(spark, [(1, text)])).first()
    assert row.segments == [(0, 200, "xa"), (200, 50, "xb"), (250, 50, "xa")]
    assert (row.lang, row.score) == ("xa", pytest.approx(250 / 300, abs=0.01))


def test_handles_edge_case_rows(spark, tagger):
    non_alphabetic_rows = [(1, None), (2, ""), (3, "12 + ½ ́ 😀")]
    rows = [
        (4, "SCHUNGBER!"),
        (4, "SCHUNGBER!"),
        (None, generate_text(7, 90_000)),
        (5, "keit" * 50_000),
    ]
    docs_df = create_documents_df(spark, non_alphabetic_rows + rows)
    actual = [
        (row.doc_id, row.lang, round(row.score, 1))
        for row in tagger.identify(docs_df).collect()
    ]
    expected_identified = [
        (4, "xb", 1.0),
        (4, "xb", 1.0),
        (None, "xa", 1.0),
        (5, "xb", 1.0),
    ]
    assert to_multiset(actual) == to_multiset(
        [(doc_id, "und", 0.0) for doc_id, _ in non_alphabetic_rows]
        + expected_identified
    )
    assert to_multiset(tagger.keep_identified(docs_df)) == to_multiset(
        create_documents_df(spark, rows)
    )


def test_predicts_language_of_held_out_documents(spark, sample_dir, sample_database):
    languages = dict(
        sample_database.sql("SELECT doc_id, lang FROM documents").fetchall()
    )
    rows = queries.predicted_languages(spark, sample_dir).collect()
    assert len(rows) == len(languages) and all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )


def test_fit_keeps_all_languages_despite_duplicate_and_non_alphabetic_texts(spark):
    rows = [
        (generate_text(seed, 30, lang), lang)
        for lang in ("xa", "xb")
        for seed in range(10)
    ]
    duplicates_df = spark.range(100_000).selectExpr("'kato mira'", "'xa'")
    numeric_df = spark.range(100_000).selectExpr("string(id)", "'xb'")
    labelled_df = (
        spark.createDataFrame(rows, "text string, lang string")
        .union(duplicates_df)
        .union(numeric_df)
    )
    assert fit_language_tagger(labelled_df, per_language=20).languages == ["xa", "xb"]


def test_tagger_fit_on_empty_input_predicts_undetermined(spark):
    untrained_tagger = fit_language_tagger(create_documents_df(spark, [], SCHEMA))
    assert untrained_tagger.identify(create_documents_df(spark, [])).count() == 0
    assert untrained_tagger.identify(create_documents_df(spark, [(1, "word")])).first()[
        :3
    ] == (1, "und", 1.0)
