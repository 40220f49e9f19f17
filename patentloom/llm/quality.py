"""Rank documents by quality with a Bradley-Terry model trained on pairwise preferences.

A document's strength is linear in its features, and the better document is preferred with probability
``sigmoid(strength difference)``. The weights minimise the logistic loss on the feature differences of the pairs.
"""

import warnings
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentloom.llm.arrays import (
    from_binary,
    from_lists,
    matrix_to_lists,
    parent_indices,
    run_offsets,
)
from patentloom.llm.frames import Stored, map_batches, select_texts
from patentloom.llm.words import EncodedWords
from patentloom.operators.joins import skew_join

# Byte classes whose proportions are used as features. The remaining bytes (control codes) form one more class.
_BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\r\n",
    b".,;:",
    b"!?",
    b"\"'()-",
    b"#$%&*+=@^_`~",
    b"/<>[\\]{|}",
    bytes(range(128, 256)),
)
_WORD_LENGTH_THRESHOLDS = (3, 4, 6, 9, 13, 20)
_TEXT_LENGTH_THRESHOLDS = (3, 10, 20, 40, 80, 300, 1000)
N_FEATURES = 2 * (len(_BYTE_CLASSES) + 1 + len(_WORD_LENGTH_THRESHOLDS) + 1 + 4) + len(
    _TEXT_LENGTH_THRESHOLDS
)
_MAX_NEWTON_STEPS = 50
_RIDGE_PENALTY = 1e-5
_GROUP_SIZE = 8
_DECIMALS = 3


def _compute_proportions(
    doc_idx: np.ndarray, kind: np.ndarray, n_kinds: int, totals: np.ndarray
) -> np.ndarray:
    counts = np.bincount(
        doc_idx * n_kinds + kind, minlength=len(totals) * n_kinds
    ).reshape(-1, n_kinds)
    return counts / np.maximum(totals, 1)[:, None]


def _compute_repetition_features(words: EncodedWords) -> np.ndarray:
    """Return the proportions of repeated words, the most frequent word, consecutive repeats and repeated bigrams."""
    doc_idx = parent_indices(words.offsets)
    lengths = np.diff(words.offsets)
    doc_word_keys = doc_idx * (len(words.vocabulary) + 1) + words.codes
    runs = run_offsets(np.sort(doc_word_keys))
    top_word_counts = np.zeros(len(lengths), np.int64)
    np.maximum.at(top_word_counts, doc_idx[runs[:-1]], np.diff(runs))
    counts = (
        lengths - np.bincount(doc_idx[runs[:-1]], minlength=len(lengths)),
        top_word_counts,
        lengths
        - np.bincount(doc_idx[run_offsets(doc_word_keys)[:-1]], minlength=len(lengths)),
        np.maximum(lengths - 1 - np.diff(words.shingles(2)[1]), 0),
    )
    return np.stack(counts, axis=1) / np.maximum(lengths, 1)[:, None]


def _featurize_batch(batch: pa.RecordBatch) -> tuple:
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES, 1):
        byte_to_class[list(class_bytes)] = class_id
    data, offsets = from_binary(batch["text"])
    words = EncodedWords.of(batch["text"])
    n_words = np.diff(words.offsets)
    length_bins = np.searchsorted(
        _WORD_LENGTH_THRESHOLDS, pc.utf8_length(words.vocabulary).to_numpy(), "right"
    )
    ratios = np.hstack(
        [
            _compute_proportions(
                parent_indices(offsets),
                byte_to_class[data],
                len(_BYTE_CLASSES) + 1,
                np.diff(offsets),
            ),
            _compute_proportions(
                parent_indices(words.offsets),
                length_bins[words.codes],
                len(_WORD_LENGTH_THRESHOLDS) + 1,
                n_words,
            ),
            _compute_repetition_features(words),
        ]
    )
    brevity = 1 / (1 + (n_words[:, None] / _TEXT_LENGTH_THRESHOLDS) ** 2)
    return batch["doc_id"], matrix_to_lists(
        np.hstack([ratios, np.sqrt(ratios), brevity]).astype(np.float32)
    )


def extract_text_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, features`` with character, word length, repetition and text length features in [0, 1]."""
    return map_batches(
        select_texts(docs), _featurize_batch, "doc_id long, features array<float>"
    )


def build_preference_pairs(
    labelled: DataFrame, n_minority: int, n_rounds: int = 3
) -> DataFrame:
    """Build ``better, worse`` feature pairs from ``doc_id, good, features``; ``n_minority`` is the minority class size.

    Each round hashes the rows into small buckets and pairs each with one random row of the other label in its bucket.
    """
    replicated = labelled.withColumn(
        "match", F.explode(F.sequence(F.lit(1), F.lit(n_rounds)))
    )
    row_hash = F.xxhash64("match", "doc_id", "features")
    bucketed = replicated.withColumn(
        "group",
        F.struct("match", F.pmod(row_hash, F.lit(max(1, n_minority // _GROUP_SIZE)))),
    )
    sampled = bucketed.groupBy("group", (~F.col("good")).alias("good")).agg(
        F.min_by("features", row_hash).alias("other")
    )
    return skew_join(bucketed, sampled, ["group", "good"]).selectExpr(
        "if(good, features, other) AS better", "if(good, other, features) AS worse"
    )


def _logistic_terms(
    inputs: np.ndarray, targets: np.ndarray, counts: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the logistic loss, gradient and Hessian as one flat array that can be summed across batches."""
    margins = inputs @ weights
    softplus = np.logaddexp(0, margins)
    probs = np.exp(margins - softplus)
    hessian = (inputs.T * (counts * probs * (1 - probs))) @ inputs
    return np.hstack(
        [
            counts @ (softplus - targets * margins),
            (counts * (probs - targets)) @ inputs,
            hessian.ravel(),
        ]
    )


def _minimise(objective: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Run Newton's method with a ridge penalty, halving any step that raises the loss. Warn if it does not converge."""
    weights = np.zeros(size)
    step = np.zeros(size)
    best_loss = np.inf
    for _ in range(_MAX_NEWTON_STEPS):
        candidate = weights - step
        (loss,), gradient, hessian = np.split(objective(candidate), [1, 1 + size])
        loss = loss + _RIDGE_PENALTY / 2 * candidate @ candidate
        gradient = gradient + _RIDGE_PENALTY * candidate
        if loss > best_loss:
            step = step / 2
            continue
        weights, best_loss = candidate, loss
        step = np.linalg.solve(
            hessian.reshape(size, size) + _RIDGE_PENALTY * np.eye(size), gradient
        )
        if gradient @ step <= 1e-3 * loss:
            return weights
    warnings.warn(
        f"The fit has not settled after {_MAX_NEWTON_STEPS} steps.",
        RuntimeWarning,
        stacklevel=2,
    )
    return weights


def _pairwise_loss_terms(weights: np.ndarray, batch: pa.RecordBatch) -> tuple:
    better, worse = (
        from_lists(batch[side])[0].astype(np.float64) for side in ("better", "worse")
    )
    ones = np.ones(batch.num_rows)
    return (
        [
            _logistic_terms(
                (better - worse).reshape(batch.num_rows, -1), ones, ones, weights
            )
        ],
    )


def fit_ranking(preferences: DataFrame, size: int = N_FEATURES) -> np.ndarray:
    """Fit Bradley-Terry weights to the ``better, worse`` feature arrays. Return zeros if there are no rows.

    Each iteration makes one pass over the pairs and collects only the sums of the loss and its derivatives.
    """
    with Stored(preferences.select("better", "worse").dropna()) as pairs:

        def compute_mean_terms(weights: np.ndarray) -> np.ndarray:
            terms = map_batches(
                pairs.rows,
                partial(_pairwise_loss_terms, weights),
                "terms array<double>",
            )
            sums = (
                terms.select(F.posexplode("terms"))
                .groupBy("pos")
                .agg(F.sum("col").alias("sum"))
            )
            return sums.toArrow().sort_by("pos")["sum"].to_numpy() / pairs.count

        # Round off floating-point noise that depends on the summation order.
        return (
            _minimise(compute_mean_terms, size).round(6)
            if pairs.count
            else np.zeros(size)
        )


def strength(weights: np.ndarray) -> Column:
    """Return the Bradley-Terry strength: the dot product of the ``features`` column and the weights."""
    return F.expr(
        " + ".join(
            f"features[{index}] * {weight!r}D"
            for index, weight in enumerate(weights.tolist())
        )
    )


def _fit_platt_scaling(labelled: DataFrame) -> Column:
    """Fit Platt scaling on a histogram of the labelled rows to map ``strength`` to the probability of ``good``."""
    bins = (
        labelled.groupBy(F.round("strength", _DECIMALS), F.col("good").cast("int"))
        .count()
        .collect()
    )
    if not bins:
        return F.lit(0.5)
    strengths, labels, counts = np.array(sorted(bins), np.float64).T
    n_positive = counts @ labels
    n_negative = counts @ (1 - labels)
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.stack([strengths, np.ones(len(strengths))], axis=1)
    slope, intercept = _minimise(
        partial(_logistic_terms, inputs, targets, counts / counts.sum()), 2
    ).tolist()
    return 1 / (1 + F.exp(-(F.col("strength") * slope + intercept)))


def reaches_quantile(scored: DataFrame, quantile: float) -> Column:
    """Return whether ``strength``, rounded to three decimals, is at or above the given quantile of all rows."""
    rounded = F.round("strength", _DECIMALS)
    histogram = (
        scored.groupBy(rounded.alias("value")).count().toArrow().sort_by("value")
    )
    if not histogram.num_rows:
        return F.lit(True)
    cum_counts = histogram["count"].to_numpy().cumsum()
    cutoff_idx = min(
        np.searchsorted(cum_counts, quantile * cum_counts[-1], "right"),
        len(cum_counts) - 1,
    )
    return rounded >= histogram["value"][cutoff_idx].as_py()


def rank_quality(
    docs: DataFrame,
    labels: DataFrame,
    drop_quantile: float = 0.15,
    max_labelled: int = 50_000,
) -> DataFrame:
    """Return ``doc_id, strength, score, kept`` per row, trained on ``labels`` with ``doc_id`` and ``quality`` (0 or 1).

    ``score`` is the calibrated probability of quality 1, and ``kept`` is false for the bottom ``drop_quantile`` of rows
    by strength. The model is fitted on at most ``max_labelled`` labelled ids, sampled by hash; only the text is scored.

    Null, unmatched and conflicting labels are ignored, and duplicates count once. Unless both classes are present, all
    rows tie and are kept; with no labels at all, every score is 0.5.
    """
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), (F.col("quality") == 1).alias("good")
    ).dropna()
    consistent = (
        valid_labels.groupBy("doc_id")
        .agg(F.min("good").alias("good"), F.max("good").alias("best"))
        .filter("good = best")
    )
    sample = (
        consistent.drop("best")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )

    features = Stored(extract_text_features(docs)).rows
    examples = skew_join(features, sample, "doc_id").distinct()
    with Stored(examples, good=F.count_if("good")) as labelled:
        n_minority = min(
            labelled.figures["good"], labelled.count - labelled.figures["good"]
        )
        strength_col = strength(
            fit_ranking(build_preference_pairs(labelled.rows, n_minority))
        ).alias("strength")
        score = _fit_platt_scaling(labelled.rows.select("good", strength_col))
    scored = features.select("doc_id", strength_col)
    return scored.withColumns(
        {"score": score, "kept": reaches_quantile(scored, drop_quantile)}
    )
