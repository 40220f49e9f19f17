"""Shared code for language model tasks: chunks of word ids, n-gram smoothing and shard assignment."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from patentloom.llm.arrays import (
    from_lists,
    hash_rows,
    row_keys,
    run_offsets,
    to_offsets,
)
from patentloom.llm.packing import unpack

_PSEUDO_COUNT = 0.1
_QUANTISATION_LEVELS = 254
# Candidate values for the smoothing parameter, from 64 down to 1/4.
SMOOTHING_CANDIDATES = 2 ** np.arange(6, -2.5, -0.5)


class Statistics(NamedTuple):
    """Model parameters and summary statistics, small enough to broadcast.

    Word ids start at 1 in descending order of count; 0 means unknown. ``first_ids`` and ``counts`` run-length encode
    the word counts with one entry per distinct count, which takes fewer than sqrt(2n) entries for n tokens.

    ``crowded`` holds the sorted hashes of hot contexts (those occurring more than ``crowd`` times), and
    ``crowded_counts`` their counts. ``strides`` gives the number of shards per destination at each routing hop.
    """

    order: int
    smoothing: float
    n_tokens: int
    n_words: int
    n_shards: int
    first_ids: np.ndarray
    counts: np.ndarray
    crowd: int
    strides: tuple[int, ...]
    crowded: np.ndarray = np.zeros(0, np.int64)
    crowded_counts: np.ndarray = np.zeros(0, np.int64)

    def counts_of(self, ids: np.ndarray) -> np.ndarray:
        """Return the training count of each word id."""
        return self.counts[np.searchsorted(self.first_ids, ids, "right") - 1]

    def unigram(self, counts: np.ndarray) -> np.ndarray:
        """Return additively smoothed unigram probabilities. Unknown words share one extra vocabulary entry."""
        return (counts + _PSEUDO_COUNT) / (
            self.n_tokens + _PSEUDO_COUNT * (self.n_words + 1)
        )

    def backoff(self, counts: np.ndarray) -> np.ndarray:
        """Return the backoff weights of contexts with the given counts. An unseen context has weight 1."""
        return self.smoothing / (self.smoothing + np.sqrt(np.sqrt(counts)))

    def likelihoods(
        self,
        word_ids: np.ndarray,
        counts: np.ndarray,
        context_counts: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Return the leave-one-out log-likelihood of the given bigrams for each of the ``SMOOTHING_CANDIDATES``.

        The bigrams end in ``word_ids`` and occur ``counts`` times in total, their first words ``context_counts`` times.
        Each contributes ``weights`` occurrences. A term that does not depend on the smoothing parameter is omitted.
        """
        candidates = self._replace(smoothing=SMOOTHING_CANDIDATES[:, None])
        is_repeated = counts > 1
        # A singleton bigram is unseen once left out, so only its context matters.
        singleton_context_counts, singleton_weights = np.unique(
            context_counts[~is_repeated], return_counts=True
        )
        adjusted_context_counts = context_counts[is_repeated] - 1
        unigram = self.unigram(self.counts_of(word_ids[is_repeated]) - 1)
        relative_freq = (counts[is_repeated] - 1) / adjusted_context_counts
        probabilities = relative_freq + candidates.backoff(adjusted_context_counts) * (
            unigram - relative_freq
        )
        return (
            np.log(probabilities) @ weights[is_repeated]
            + np.log(candidates.backoff(singleton_context_counts - 1))
            @ singleton_weights
        )

    def _step(self) -> float:
        return np.log10(2 + self.n_tokens * (1 + self.smoothing)) / _QUANTISATION_LEVELS

    def quantised(
        self, length: int, counts: np.ndarray, context_counts: np.ndarray
    ) -> np.ndarray:
        """Quantise each n-gram's smoothed probability and, if it can be a context, its backoff to one byte each."""
        probability = (1 - self.backoff(context_counts)) * counts / context_counts
        values = (
            [probability, self.backoff(counts)]
            if length < self.order
            else [probability]
        )
        codes = np.minimum(
            np.rint(np.log10(np.stack(values, axis=1)) / -self._step()),
            _QUANTISATION_LEVELS,
        ).astype(np.uint8)
        codes[:, 0] += 1
        return codes

    def codebooks(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the tables that decode quantised probabilities and backoffs. Zero bytes denote an unseen n-gram."""
        backoffs = 10 ** (-self._step() * np.arange(_QUANTISATION_LEVELS + 1))
        return np.append(0, backoffs), backoffs

    def is_frequent(self, ids: np.ndarray) -> np.ndarray:
        """Return a mask of the words that are frequent enough to be part of a hot context."""
        first_rare_id = np.append(self.first_ids, self.n_words + 1)[
            1 + np.count_nonzero(self.counts > self.crowd)
        ]
        return (ids > 0) & (ids < first_rare_id)

    def crowded_prefixes(
        self, ngrams: Sequence[np.ndarray]
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each context length, the indices of n-grams with a hot prefix of that length, and the prefix counts."""
        rows = np.flatnonzero(self.is_frequent(ngrams[0]))
        for length in range(1, self.order):
            prefix_hashes = hash_rows(column[rows] for column in ngrams[:length]).view(
                np.int64
            )
            positions = np.searchsorted(self.crowded, prefix_hashes)
            is_hot = self.crowded.take(positions, mode="clip") == prefix_hashes
            rows = rows[is_hot]
            yield length, rows, self.crowded_counts[positions[is_hot]]

    def shards_of(self, ngrams: Sequence[np.ndarray], stride: int) -> np.ndarray:
        """Return the group of ``stride`` consecutive shards that holds each n-gram.

        The shard key is the shortest prefix that is not hot, which avoids skew from frequent words.
        """
        keys = hash_rows(ngrams[:1])
        for length, rows, _ in self.crowded_prefixes(ngrams):
            keys[rows] = hash_rows(column[rows] for column in ngrams[: length + 1])
        return (keys % self.n_shards // stride).astype(
            np.min_scalar_type(self.n_shards // stride)
        )


class Chunk(NamedTuple):
    """Dictionary-encoded documents: sorted word ``ids``, ``tokens`` as indices into them, and document ``offsets``."""

    ids: np.ndarray
    tokens: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, row: pa.RecordBatch, only_training: bool = False) -> Self:
        """Unpack a chunk from a vocabulary-encoded row."""
        codes = unpack(row["codes"])[0]
        entries = unpack(row["entries"])[0]
        lengths = from_lists(row["lengths"])[0]
        ids = np.empty_like(entries)
        ids[entries] = unpack(row["ids"].flatten())[0]
        if only_training:
            is_training = from_lists(row["training"])[0]
            codes = codes[np.repeat(is_training, lengths)]
            lengths = lengths[is_training]
        ids, ranks = np.unique(ids, return_inverse=True)
        return cls(ids, ranks.astype(np.int32).take(codes), to_offsets(lengths))

    def grams(self, order: int) -> list[np.ndarray]:
        """Return the n-gram starting just before each token. Texts are padded on both sides with the end marker."""
        columns = [np.roll(self.tokens, 1), self.tokens]
        ends = self.offsets[1:] - 1
        while len(columns) < order:
            columns.append(np.roll(columns[-1], -1))
            columns[-1][ends] = self.tokens[ends]
        return columns

    def tally(self, statistics: Statistics) -> "Tally":
        """Count each distinct n-gram and assign its destination for the first routing hop."""
        return Tally.of(
            self.grams(statistics.order), statistics, statistics.strides[0], self.ids
        )


class Tally(NamedTuple):
    """Distinct ``grams`` in ascending order, with their ``shards`` (or shard groups) and ``counts``.

    ``dealt`` is the permutation that sorts them by shard. ``tokens`` holds the token positions, grouped by n-gram.
    """

    grams: list[np.ndarray]
    shards: np.ndarray
    dealt: np.ndarray
    tokens: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls,
        columns: list[np.ndarray],
        statistics: Statistics,
        stride: int,
        ids: np.ndarray | None = None,
    ) -> Self:
        """Count n-grams of word ids, or of indices into the sorted ``ids``."""
        sort_indices, offsets = argsort_with_run_offsets(columns)
        unique_rows = sort_indices[offsets[:-1]]
        ngrams = [
            (
                column.take(unique_rows)
                if ids is None
                else ids.take(column.take(unique_rows))
            )
            for column in columns
        ]
        shards = statistics.shards_of(ngrams, stride)
        return cls(
            ngrams,
            shards,
            np.argsort(shards, kind="stable"),
            sort_indices,
            np.diff(offsets),
        )

    def places(self) -> np.ndarray:
        """Return the index of each token's n-gram in shard order."""
        ngram_ranks = np.empty(len(self.dealt), np.int32)
        token_ranks = np.empty(len(self.tokens), np.int32)
        ngram_ranks[self.dealt] = np.arange(len(ngram_ranks), dtype=np.int32)
        token_ranks[self.tokens] = np.repeat(ngram_ranks, self.counts)
        return token_ranks


def argsort_with_run_offsets(
    columns: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the rows, and the offsets of the runs of equal rows in that order."""
    keys = row_keys(columns)
    sort_indices = np.argsort(keys)
    return sort_indices, run_offsets(keys.take(sort_indices))
