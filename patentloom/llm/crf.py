"""Numerical routines for a word-level linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001)."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow.compute as pc

from patentloom.llm.arrays import (
    from_binary,
    mix64,
    concat_ranges,
    to_offsets,
    window_hashes,
)
from patentloom.llm.words import EncodedWords

FEATURE_BITS = 18
_MAX_NGRAM_LENGTH = 4
_CHUNK_WORDS = 128


class Features(NamedTuple):
    """Hashed word features. ``slots`` has one row per n-gram length and one column per character; 0 means no feature.

    Words are padded with spaces, so boundary n-grams represent prefixes and suffixes. The leading space's column also
    holds a whole-word feature, whose weights act as the lexicon.
    """

    slots: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: EncodedWords) -> Self:
        """Extract features for each distinct word."""
        padded = pc.binary_join_element_wise("", words.vocabulary, "", " ")
        char_hashes = mix64(
            np.frombuffer(
                from_binary(padded)[0].tobytes().decode().encode("utf-32-le"), np.uint32
            )
        )
        lengths = pc.utf8_length(padded).to_numpy()
        offsets = to_offsets(lengths)
        remaining = np.repeat(offsets[1:], lengths) - np.arange(offsets[-1])
        slots = np.empty((_MAX_NGRAM_LENGTH, len(char_hashes)), np.int32)
        for ngram_idx in range(_MAX_NGRAM_LENGTH):
            slots[ngram_idx] = (
                window_hashes(char_hashes, range(ngram_idx + 1)) >> 64 - FEATURE_BITS
            )
            slots[ngram_idx] *= remaining > ngram_idx
        slots[0, offsets[:-1]] = words.vocabulary_hashes() >> 64 - FEATURE_BITS
        return cls(slots, offsets)

    def take(self, indices: np.ndarray) -> Self:
        """Select the features of the words at ``indices``."""
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        return Features(
            self.slots[:, concat_ranges(self.offsets[indices], lengths)],
            to_offsets(lengths),
        )


def _compute_forward_messages(
    potentials: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return each word's label probabilities given all preceding words in its sequence.

    Sequences are split into chunks that are processed as a batch. Each chunk's outgoing message feeds the next chunk,
    which is recomputed if that message changed. The influence of the initial message decays quickly, so two passes
    are usually enough regardless of sequence length.
    """
    positions = concat_ranges(np.zeros_like(lengths), lengths)
    starts = np.flatnonzero(positions % _CHUNK_WORDS == 0)
    sizes = np.diff(starts, append=len(positions))
    has_next = np.append(positions[starts[1:]] > 0, False)
    incoming = np.full_like(potentials, 1 / len(transitions))
    ones = np.ones((len(transitions), 1))
    chunks = np.arange(len(starts))
    while len(chunks):
        chunks = chunks[np.argsort(-sizes[chunks], kind="stable")]
        active_starts = starts[chunks]
        active_counts = len(chunks) - np.bincount(sizes[chunks]).cumsum()[:-1]
        message = incoming[active_starts]
        for step, n_active in enumerate(active_counts):
            indices = active_starts[:n_active] + step
            incoming[indices] = message[:n_active]
            message = (
                message[:n_active] * potentials.take(indices, axis=0)
            ) @ transitions
            message /= message @ ones
        to_propagate = np.flatnonzero(has_next[chunks])
        chunks = chunks[to_propagate] + 1
        message = message[to_propagate]
        changed = ~np.isclose(
            message, incoming[starts[chunks]], rtol=1e-12, atol=0
        ).all(axis=1)
        incoming[starts[chunks]] = message
        chunks = chunks[changed]
    return incoming


class LinearChainCRF(NamedTuple):
    """CRF weights: ``emissions`` is indexed by (feature, label) and ``transitions`` by (previous label, label)."""

    emissions: np.ndarray
    transitions: np.ndarray

    @classmethod
    def blank(cls, n_labels: int) -> Self:
        """Create a CRF with all weights initialised to zero."""
        return cls(
            np.zeros((1 << FEATURE_BITS, n_labels), np.float32),
            np.zeros((n_labels, n_labels), np.float32),
        )

    def potentials(self, features: Features) -> np.ndarray:
        """Return emission potentials for each word and label, relative to the word's highest-scoring label."""
        char_scores = sum(
            self.emissions.take(slots, axis=0) for slots in features.slots
        )
        scores = np.add.reduceat(char_scores, features.offsets[:-1]).astype(np.float64)
        return np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -100))

    def forward_backward(
        self, potentials: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-word label marginals and expected transition counts for full sequences of the given lengths."""
        transitions = np.exp(self.transitions.astype(np.float64))
        ones = np.ones((len(self.transitions), 1))
        forward = _compute_forward_messages(potentials, lengths, transitions)
        backward = _compute_forward_messages(
            potentials[::-1].copy(), lengths[::-1], transitions.T
        )[::-1]
        backward *= potentials
        marginals = forward * backward
        normalisers = marginals @ ones

        forward *= potentials
        forward /= forward @ (transitions @ ones)
        forward[lengths.cumsum() - 1] = 0
        backward /= normalisers
        marginals /= normalisers
        return marginals, forward[:-1].T @ backward[1:] * transitions

    def gradient(self, features: Features, labels: np.ndarray) -> Self:
        """Compute the log-likelihood gradient for ``labels`` (one row per sequence) given the word features."""
        lengths = np.full(len(labels), labels.shape[1])
        marginals, expected = self.forward_backward(self.potentials(features), lengths)
        residuals = np.repeat(
            np.eye(len(expected))[labels.ravel()] - marginals,
            np.diff(features.offsets),
            axis=0,
        )
        slots = features.slots.ravel()
        n_slots = len(self.emissions)
        emissions = np.stack(
            [
                np.bincount(slots, np.tile(col, _MAX_NGRAM_LENGTH), n_slots)
                for col in residuals.T
            ],
            axis=1,
        )
        emissions[0] = 0
        observed = np.zeros_like(expected)
        np.add.at(observed, (labels[:, :-1], labels[:, 1:]), 1)
        return LinearChainCRF(
            emissions.astype(np.float32), (observed - expected).astype(np.float32)
        )
