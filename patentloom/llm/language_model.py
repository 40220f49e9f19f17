"""A corpus-wide n-gram language model, stored as a sharded Elias-Fano trie in the shared folder.

The model is not pruned, and neither the vocabulary nor the n-grams are broadcast. Each document chunk's distinct
n-grams are packed and shuffled to the shards: once for counting, and again for lookup during scoring.

Smoothing uses interpolation with weights tied to the context count (Jelinek and Mercer, 1980): a context seen c times
has backoff weight ``smoothing / (smoothing + c ** 0.25)``. This needs no list of a context's continuations, so they can
span many shards. The smoothing parameter is fitted by leave-one-out estimation (Ney, Essen and Kneser, 1994) over all
training bigrams: shards are first written with counts, then converted to probabilities once the parameter is known.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentloom.llm.arrays import (
    from_binary,
    hash_rows,
    parent_indices,
    to_binary,
    to_offsets,
)
from patentloom.llm.frames import Batches, Stored, map_batches, row_by_row
from patentloom.llm.ngram_trie import (
    Trie,
    convert_trie,
    iter_node_start_rows,
    write_trie,
)
from patentloom.llm.ngrams import (
    SMOOTHING_CANDIDATES,
    Chunk,
    Statistics,
    argsort_with_run_offsets,
)
from patentloom.llm.packing import pack, unpack, unpack_sorted
from patentloom.llm.parcels import (
    RESPONSE_SCHEMA,
    split_batches_by_shard,
    unpack_responses,
    partition_by_shard,
    route_counts_to_shards,
    fetch_ngram_values,
    ngram_columns,
    strides,
)
from patentloom.llm.vocabulary import Vocabulary, tokenise
from patentloom.operators.joins import broadcast_if_small
from patentloom.storage.files import to_uri
from patentloom.storage.scratch import create_scratch_folder

SHARD_TOKENS = 1_000_000
_MAX_HOT_KEYS = 1_000_000
_SHARD_COUNTS_SCHEMA = (
    "shard long, path string, n_grams long, likelihoods array<double>"
)
_SHARDS_SCHEMA = "shard long, path string, n_grams long, n_bytes long"
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


def _count_frequent_prefixes(shared: Broadcast, row: pa.RecordBatch) -> tuple:
    statistics = Statistics(*shared.value)
    chunk = Chunk.of(row, only_training=True)
    is_frequent = statistics.is_frequent(chunk.ids)
    ngrams = chunk.grams(statistics.order)
    rows, prefixes = np.arange(len(chunk.tokens)), []
    for length in range(1, statistics.order):
        rows = rows[is_frequent[ngrams[length - 1][rows]]]
        prefixes.append(
            hash_rows(chunk.ids[column[rows]] for column in ngrams[:length])
        )
    return np.unique(np.concatenate(prefixes).view(np.int64), return_counts=True)


def _statistics(count_histogram: pa.Table, chunks: DataFrame, order: int) -> Statistics:
    """Compute corpus statistics. At most ``_MAX_HOT_KEYS`` contexts per length can be hot, bounding driver memory."""
    first_ids, counts, words_per_count = (
        np.append(0, count_histogram[name].to_numpy())
        for name in ("first_id", "count", "n_words")
    )
    n_tokens = int(counts @ words_per_count)
    n_shards = max(1, math.ceil(n_tokens / SHARD_TOKENS))
    hot_threshold = max(SHARD_TOKENS // 8, n_tokens // _MAX_HOT_KEYS)
    n_words = int(words_per_count.sum())
    statistics = Statistics(
        order,
        math.nan,
        n_tokens,
        n_words,
        n_shards,
        first_ids,
        counts,
        hot_threshold,
        strides(n_shards),
    )
    if counts.max() <= hot_threshold:
        return statistics
    counter = partial(
        _count_frequent_prefixes,
        chunks.sparkSession.sparkContext.broadcast(tuple(statistics)),
    )
    prefixes = map_batches(chunks, counter, "prefix long, uses long", row_by_row)
    totals = prefixes.groupBy("prefix").agg(F.sum("uses").alias("uses"))
    hot_prefixes = (
        totals.filter(F.col("uses") > hot_threshold).toArrow().sort_by("prefix")
    )
    return statistics._replace(
        crowded=hot_prefixes["prefix"].to_numpy(),
        crowded_counts=hot_prefixes["uses"].to_numpy(),
    )


def _merge_counts(partial_counts: Sequence[list[np.ndarray]]) -> list[np.ndarray]:
    """Sum partial counts by n-gram and return the n-gram columns followed by a count column."""
    *ngrams, counts = map(np.concatenate, zip(*partial_counts, strict=True))
    order, group_offsets = argsort_with_run_offsets(ngrams)
    first_rows = order[group_offsets[:-1]]
    return [
        *(column[first_rows] for column in ngrams),
        np.diff(to_offsets(counts[order])[group_offsets]),
    ]


def _count_shard(statistics: Statistics, path: str, parcels: Batches) -> dict:
    partial_counts = []
    for batch in parcels:
        if sum(len(part[0]) for part in partial_counts[1:]) > 2 * SHARD_TOKENS:
            partial_counts = [_merge_counts(partial_counts)]
        ngrams, _ = unpack_sorted(batch.select(ngram_columns(statistics.order)).columns)
        partial_counts.append([*ngrams, unpack(batch["counts"])[0]])
    *ngrams, counts = partial_counts = _merge_counts(partial_counts)

    levels = list(iter_node_start_rows(ngrams))
    cumulative_counts = to_offsets(counts)
    totals = [
        np.diff(cumulative_counts[nodes], append=cumulative_counts[-1])
        for nodes in levels
    ]
    local_bigram_counts = totals[1].copy()
    for length, rows, global_counts in statistics.crowded_prefixes(ngrams):
        totals[length - 1][
            np.searchsorted(levels[length - 1], rows, "right") - 1
        ] = global_counts
    n_children = [
        np.diff(np.searchsorted(nodes, parents), append=len(nodes))
        for parents, nodes in pairwise(levels)
    ]
    level_values = [
        *map(np.concatenate, zip(totals[:-1], n_children, strict=True)),
        totals[-1],
    ]
    write_trie(
        path,
        ngrams,
        [
            from_binary(pack(values, np.array([0, len(values)])))[0]
            for values in level_values
        ],
    )
    likelihoods = statistics.likelihoods(
        ngrams[1][levels[1]],
        totals[1],
        np.repeat(totals[0], n_children[0]),
        local_bigram_counts,
    )
    return {
        "path": path,
        "n_grams": sum(map(len, levels[1:])),
        "likelihoods": likelihoods.tolist(),
    }


def _select_smoothing(shard_counts: DataFrame) -> float:
    """Pick the ``SMOOTHING_CANDIDATES`` value maximizing bigram likelihood over all shards; ties go to the largest."""
    totals = shard_counts.agg(
        *(
            F.zeroifnull(F.sum(F.get("likelihoods", i)))
            for i in range(len(SMOOTHING_CANDIDATES))
        )
    ).first()
    return float(SMOOTHING_CANDIDATES[np.argmax(list(totals))])


def _smooth_levels(
    statistics: Statistics, packed: list[np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield each level's quantised values, computed from its nodes' n-gram counts and child counts."""
    levels = [unpack(to_binary(data, np.array([0, len(data)])))[0] for data in packed]
    yield np.zeros(0, np.uint8)
    for length, (parents, nodes) in enumerate(pairwise(levels), 2):
        context_counts = np.repeat(*np.split(parents, 2))
        yield statistics.quantised(length, nodes[: len(context_counts)], context_counts)


def _smooth_shard(shared: Broadcast, folder: str, row: pa.RecordBatch) -> list:
    path = _new_shard_path(folder, row["shard"][0])
    n_bytes = convert_trie(
        row["path"][0].as_py(), path, partial(_smooth_levels, Statistics(*shared.value))
    )
    return [row["shard"], [path], row["n_grams"], [n_bytes]]


def _new_shard_path(folder: str, shard: pa.Scalar) -> str:
    """Return a unique path per task attempt; only files from successful attempts enter the shard manifest."""
    return f"{folder}/{shard}-{uuid4().hex}.arrow"


def _look_up_ngrams(shared: Broadcast, parcels: Batches) -> Batches:
    statistics = Statistics(*shared.value)
    current_path = None
    trie = None
    for batch in split_batches_by_shard(parcels):
        if (path := batch["path"][0].as_py()) != current_path:
            current_path, trie = path, path and Trie(path)
        ngrams, offsets = unpack_sorted(
            batch.select(ngram_columns(statistics.order)).columns
        )
        values = (
            trie.lookup(ngrams)
            if trie
            else np.zeros((offsets[-1], 2 * statistics.order - 3), np.uint8)
        )
        # Hot contexts resolve on every shard, even those that store none of their continuations.
        for (_, parent_rows, context_counts), (length, rows, counts) in pairwise(
            statistics.crowded_prefixes(ngrams)
        ):
            codes = statistics.quantised(
                length, counts, context_counts[np.searchsorted(parent_rows, rows)]
            )
            values[rows, 2 * length - 4 : 2 * length - 2] = codes
        packed = to_binary(values.ravel(), offsets * values.shape[1])
        yield pa.record_batch(
            {"chunk": batch["chunk"], "shard": batch["shard"], "values": packed}
        )


def _sum_document_scores(shared: Broadcast, row: pa.RecordBatch) -> list:
    statistics = Statistics(*shared.value)
    chunk = Chunk.of(row)
    values = unpack_responses(chunk.tally(statistics), row).T
    probabilities, backoffs = statistics.codebooks()
    counts = statistics.counts_of(chunk.ids)
    unigram = statistics.unigram(counts)
    tokens = chunk.tokens.astype(np.intp)
    token_probs = (
        probabilities.take(values[0])
        + np.roll(statistics.backoff(counts)[tokens], 1) * unigram[tokens]
    )
    position = (
        np.arange(len(token_probs)) - chunk.offsets[parent_indices(chunk.offsets)]
    )
    for lag in range(1, statistics.order - 1):
        backoff_codes, prob_codes = np.roll(
            values[2 * lag - 1 : 2 * lag + 1], lag, axis=1
        )
        token_probs = np.where(
            position < lag,
            token_probs,
            probabilities.take(prob_codes) + backoffs.take(backoff_codes) * token_probs,
        )
    per_token = (
        (counts > 0).astype(np.int64)[tokens],
        np.log10(unigram)[tokens],
        np.log10(token_probs),
    )
    sums = [np.add.reduceat(terms, chunk.offsets[:-1]) for terms in per_token]
    return [row["doc_ids"].flatten(), np.diff(chunk.offsets), *sums]


class LanguageModel:
    """An n-gram model trained on the documents matching ``learn_from`` (all documents by default).

    Texts are split on ASCII whitespace, with A to Z lowercased and one end-of-text token appended; a null or empty text
    yields only that token. Duplicate rows are counted each time they occur. With no training tokens, every token is
    out of vocabulary and has probability 1.

    ``smoothing`` is fitted unless provided. ``shards`` lists the ``path, n_grams, n_bytes`` of the trie files.
    Each text is scored in full by a single worker, regardless of length.
    """

    def __init__(
        self,
        docs: DataFrame,
        learn_from: Column | None = None,
        order: int = 3,
        smoothing: float | None = None,
    ):
        if order < 2 or (smoothing is not None and smoothing <= 0):
            raise ValueError("The order must be at least 2 and the smoothing positive.")
        spark = docs.sparkSession
        with tokenise(
            docs, F.lit(True) if learn_from is None else learn_from
        ) as chunks:
            self._vocabulary = Vocabulary(chunks)
            self._own_chunks = self._vocabulary.encode(chunks).rows
        statistics = _statistics(self._vocabulary.steps, self._own_chunks, order)
        self.order = order
        self.n_tokens = statistics.n_tokens
        broadcast_stats = spark.sparkContext.broadcast(tuple(statistics))
        self._folder = create_scratch_folder(spark, "trie")
        counts_folder = create_scratch_folder(spark, "counts")
        counts_uri = to_uri(spark, counts_folder.path)

        def count_ngrams(key: tuple[pa.Scalar, ...], parcels: Batches) -> Batches:
            summary = _count_shard(
                Statistics(*broadcast_stats.value),
                _new_shard_path(counts_uri, key[0]),
                parcels,
            )
            yield pa.RecordBatch.from_pylist([{"shard": key[0].as_py()} | summary])

        with Stored(
            route_counts_to_shards(self._own_chunks, broadcast_stats)
            .groupBy("shard")
            .applyInArrow(count_ngrams, _SHARD_COUNTS_SCHEMA)
        ) as shard_counts:
            self.smoothing = smoothing or _select_smoothing(shard_counts.rows)
            self._statistics = spark.sparkContext.broadcast(
                tuple(statistics._replace(smoothing=self.smoothing))
            )
            smoother = partial(
                _smooth_shard, self._statistics, to_uri(spark, self._folder.path)
            )
            self._shards = Stored(
                map_batches(shard_counts.rows, smoother, _SHARDS_SCHEMA, row_by_row)
            )
        counts_folder.remove()
        self.shards = self._shards.rows

    def _answer(self, parcels: DataFrame) -> DataFrame:
        paths = broadcast_if_small(
            self.shards.select("shard", "path"), self._shards.count
        )
        return partition_by_shard(parcels.join(paths, "shard", "left")).mapInArrow(
            partial(_look_up_ngrams, self._statistics), RESPONSE_SCHEMA
        )

    def score(self, docs: DataFrame | None = None) -> DataFrame:
        """Return ``doc_id, n_tokens, n_known, base_score, score`` per row of ``docs`` (default: the model's input).

        ``score`` is the log10 probability of the whole text; ``base_score`` is the same under the unigram model.
        """
        chunks = self._own_chunks
        if docs is not None:
            with tokenise(docs, F.lit(False)) as tokenised:
                chunks = self._vocabulary.encode(tokenised).rows
        chunks_with_values = fetch_ngram_values(chunks, self._statistics, self._answer)
        return map_batches(
            chunks_with_values,
            partial(_sum_document_scores, self._statistics),
            _SCORES_SCHEMA,
            row_by_row,
        )

    def release(self) -> None:
        """Free the storage used by the trie and vocabulary. Results of :meth:`score` remain readable."""
        self._folder.remove()
        self._shards.release()
        self._vocabulary.release()
