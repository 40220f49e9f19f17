"""Benchmark contamination detection in training documents using spaced seeds (Ma, Tromp and Li, 2002).

A seed is the hash of the words that a mask selects, so it is unaffected by substitutions in the positions that the mask
ignores. The word windows around the seeds are deduplicated on both sides, joined on seed and compared position by
position. A hot seed, shared by many benchmark windows as in a prompt template, is replaced by masks that ignore only as
many positions as may differ. Every match on those is a true overlap, so one benchmark window per key is sufficient, and
the join never fans out to all document-item pairs unless the pairs themselves are requested.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentloom.llm.arrays import (
    hash_rows,
    concat_ranges,
    run_offsets,
    to_lists,
    to_offsets,
    window_hashes,
)
from patentloom.llm.frames import (
    DOCUMENT_KEY_TYPE,
    Stored,
    to_keyed_texts,
    map_batches,
    join_document_annotations,
)
from patentloom.llm.words import EncodedWords
from patentloom.operators.joins import fanout_join, skew_join

MAX_PARTNERS = 16
_NON_WORD_PATTERN = r"[^\pL\pM\pN]+"
_BLOOM_BITS_PER_SEED = 1024
_MAX_BLOOM_BITS = 1 << 28
_BLOOM_PROBE_SHIFTS = (0, 32)

# Maps each mask's selected positions to the (window length, offset in window) pairs where it is applied.
SeedMasks = dict[tuple[int, ...], list[tuple[int, int]]]


class OverlapConfig(NamedTuple):
    """Overlap criteria: ``window`` aligned words with at most ``substitutions`` mismatches.

    A shorter item must match over its full length, with proportionally fewer mismatches. An item under ``min_words``
    must match exactly and counts only as a *short* match, since it may occur by chance. In ``masks``, 1 marks a hashed
    word and 0 an ignored word.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8
    masks: tuple[str, ...] = ("1111111", "111010111", "111010000111")

    def positions(self) -> list[list[int]]:
        """Return the selected positions of each mask."""
        return [
            [position for position, bit in enumerate(mask) if bit == "1"]
            for mask in self.masks
        ]

    def tolerance(self, length: int) -> int:
        """Return the number of substitutions allowed in a window of this length."""
        return (
            length * self.substitutions // self.window
            if length >= self.min_words
            else 0
        )

    def selections(self, length: int) -> list[list[int]]:
        """Return the word positions of each seed in a window of this length.

        For shorter windows, positions are assigned round-robin to groups, and each pair of groups forms a seed.
        """
        if length == self.window:
            return [
                [shift + pos for pos in mask]
                for mask in self.positions()
                for shift in range(length - mask[-1])
            ]
        n_groups = self.tolerance(length) + 2
        return [
            [pos for pos in range(length) if pos % n_groups in pair]
            for pair in combinations(range(n_groups), 2)
        ]

    def is_lossless(self) -> bool:
        """Check that every allowed combination of substitutions leaves at least one seed intact."""
        return 0 <= self.substitutions < self.window < 64 and all(
            any(
                seed and set(substituted).isdisjoint(seed)
                for seed in self.selections(length)
            )
            for length in range(1, self.window + 1)
            for substituted in combinations(range(length), self.tolerance(length))
        )


def _words(batch: pa.RecordBatch) -> EncodedWords:
    return EncodedWords.of(batch["text"]).stripped(_NON_WORD_PATTERN)


def _build_seed_masks(items: DataFrame, overlap: OverlapConfig) -> SeedMasks:
    """Build the seed masks for the window lengths present in the benchmark items."""
    lengths = map_batches(
        items,
        lambda batch: [np.diff(_words(batch).offsets).clip(max=overlap.window)],
        "length long",
    )
    placements = {}
    for (length,) in lengths.filter("length > 0").distinct().collect():
        for seed in filter(None, overlap.selections(length)):
            placements.setdefault(tuple(pos - seed[0] for pos in seed), []).append(
                (length, seed[0])
            )
    return placements


def _build_bloom_filter(hashes: DataFrame, count: int) -> np.ndarray:
    """Build a Bloom filter of at most 32 MB. Exceeding its capacity only sends more false positives to the join."""
    n_bits = min(
        _MAX_BLOOM_BITS, 1 << (_BLOOM_BITS_PER_SEED * (count + 1)).bit_length()
    )
    probes = [
        F.shiftrightunsigned("hash", shift).bitwiseAND(n_bits - 1)
        for shift in _BLOOM_PROBE_SHIFTS
    ]
    set_bits = hashes.select(F.explode(F.array(*probes)).alias("bit"))
    blocks = (
        set_bits.groupBy(F.expr("bit div 64"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))"))
        .toArrow()
    )
    bitset = np.zeros(n_bits // 64, "<i8")
    bitset[blocks[0].to_numpy()] = blocks[1].to_numpy()
    return bitset.view(np.uint8)


def _probe_bloom_filter(
    sieve: np.ndarray, hashes: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    for shift in _BLOOM_PROBE_SHIFTS:
        bit = (hashes[starts] >> shift & 8 * len(sieve) - 1).view(np.int64)
        starts = starts[(sieve[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).view(bool)]
    return starts


def _extract_windows(
    placements: SeedMasks, full: int, sieve: Broadcast | None, batch: pa.RecordBatch
) -> tuple:
    """Extract document windows around hits in the Bloom filter ``sieve``, or all benchmark windows if it is None."""
    words = _words(batch)
    hashes = words.hashes()
    remaining = words.remaining()
    records = [np.empty((4, 0), np.int64)]
    for mask, mask_placements in placements.items():
        masked, hits = window_hashes(hashes, mask), np.flatnonzero(remaining > mask[-1])
        hits = _probe_bloom_filter(sieve.value, masked, hits) if sieve else hits
        preceding = (
            hits - words.offsets[np.searchsorted(words.offsets, hits, "right") - 1]
        )
        for length, shift in mask_placements:
            in_bounds = (preceding >= shift) & (remaining[hits] + shift >= length)
            pos = hits[
                (
                    in_bounds
                    if sieve or length == full
                    else in_bounds & (preceding + remaining[hits] == length)
                )
            ]
            seeds = hash_rows([masked[pos], np.uint64(length), np.uint64(shift)])
            records.append(
                [
                    pos - shift,
                    np.full(len(pos), length),
                    seeds.view(np.int64),
                    masked[pos].view(np.int64),
                ]
            )
    records = np.hstack(records)
    starts, lengths, seeds, masked = records[
        :, np.argsort(records[0] * 64 + records[1])
    ]
    offsets = run_offsets(starts * 64 + lengths)
    starts = starts[offsets[:-1]]
    lengths = lengths[offsets[:-1]]
    doc_idx = np.searchsorted(words.offsets, starts, "right") - 1
    windows = to_lists(
        hashes[concat_ranges(starts, lengths)].view(np.int64), to_offsets(lengths)
    )
    return (
        batch["doc"].take(doc_idx),
        starts - words.offsets[doc_idx],
        windows,
        *(to_lists(x, offsets) for x in (seeds, masked)),
    )


def _materialize_windows(
    docs: DataFrame,
    placements: SeedMasks,
    overlap: OverlapConfig,
    sieve: Broadcast | None = None,
) -> Stored:
    schema = f"doc {DOCUMENT_KEY_TYPE}, start int, words array<long>, seeds array<long>, hashes array<long>"
    windows = map_batches(
        docs, partial(_extract_windows, placements, overlap.window, sieve), schema
    )
    return Stored(
        windows.withColumn("window", F.xxhash64("words")).drop(
            *["hashes"] if sieve else []
        )
    )


def _with_join_keys(
    windows: DataFrame, crowded: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Explode windows to one row per join ``key``, with ``certain`` set if a key match guarantees an overlap.

    The hot seeds in ``crowded`` are replaced by more selective keys.
    """
    seeded = skew_join(
        windows.withColumn("key", F.explode("seeds")).drop("seeds"),
        crowded,
        "key",
        "left",
    )
    ignorable = (
        combinations(range(length), overlap.tolerance(length))
        for length in range(1, overlap.window + 1)
    )
    masks = (
        ", ".join(f"{sum(1 << pos for pos in ignored)}L" for ignored in position_sets)
        for position_sets in ignorable
    )
    ignored = f"explode(element_at(array({', '.join(f'array({literals})' for literals in masks)}), size(words)))"
    refined = (
        seeded.filter("certain")
        .drop("key")
        .distinct()
        .withColumn("ignored", F.expr(ignored))
    )
    refined_key = F.expr(
        "xxhash64(ignored, filter(words, (word, at) -> getbit(ignored, at) = 0))"
    )
    coarse = seeded.filter(F.isnull("certain")).fillna(False, "certain")
    return coarse.unionByName(refined.withColumn("key", refined_key).drop("ignored"))


def _verified(met: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Keep the candidate window pairs within the substitution limit, adding their matching positions as ``same``."""
    min_matches = F.lit(
        [length - overlap.tolerance(length) for length in range(1, overlap.window + 1)]
    )
    matched_positions = F.expr(
        "filter(sequence(0, size(words) - 1), at -> words[at] = get(item_words, at))"
    )
    return met.withColumn("same", matched_positions).filter(
        F.size("same") >= F.element_at(min_matches, F.size("words"))
    )


@contextmanager
def _prepare_seed_join(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig
) -> Iterator[tuple[DataFrame, ...]]:
    """Yield window locations and keyed windows (see :func:`_with_join_keys`) for the documents, then for the items."""
    if not overlap.is_lossless():
        raise ValueError(f"These masks would miss some overlaps: {overlap}.")
    item_texts = to_keyed_texts(
        benchmark.select(F.col("item_id").alias("doc_id"), "text")
    )
    placements = _build_seed_masks(item_texts, overlap)
    with _materialize_windows(item_texts, placements, overlap) as item_windows:
        hashes = item_windows.rows.select(F.explode("hashes").alias("hash"))
        bloom_filter = docs.sparkSession.sparkContext.broadcast(
            _build_bloom_filter(hashes, item_windows.count * len(overlap.masks))
        )
        by_window = item_windows.rows.groupBy(
            "window", "words", F.sort_array("seeds").alias("seeds")
        )
        with (
            Stored(by_window.agg(F.min("doc").alias("item"))) as distinct_item_windows,
            _materialize_windows(
                to_keyed_texts(docs), placements, overlap, bloom_filter
            ) as doc_windows,
            Stored(
                doc_windows.rows.select(
                    "window", "words", F.sort_array("seeds").alias("seeds")
                ).distinct()
            ) as distinct_doc_windows,
        ):
            seed_counts = (
                distinct_item_windows.rows.select(F.explode("seeds").alias("key"))
                .groupBy("key")
                .count()
            )
            with Stored(
                seed_counts.filter(F.col("count") > MAX_PARTNERS).selectExpr(
                    "key", "true AS certain"
                )
            ) as hot_seeds:
                column_mapping = {"window": "item_window", "words": "item_words"}
                yield (
                    doc_windows.rows.select("doc", "start", "window"),
                    _with_join_keys(
                        distinct_doc_windows.rows, hot_seeds.rows, overlap
                    ).drop("certain"),
                    item_windows.rows.selectExpr(
                        "window AS item_window", "doc.doc_id AS item_id"
                    ).distinct(),
                    _with_join_keys(
                        distinct_item_windows.rows, hot_seeds.rows, overlap
                    ).withColumnsRenamed(column_mapping),
                )


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``doc, item_id, first_word, last_word, matched_words`` for each overlapping document-item pair.

    Short matches are included. ``benchmark`` has ``item_id, text`` and may be of any size. Words are compared ignoring
    case and punctuation, and indexed from 0. ``doc`` is a struct containing the ``doc_id``. Duplicate rows on either
    side count once, and null or empty texts never match. The masks are validated to be lossless. Each text, whatever
    its length, is processed whole by a single worker and needs about twenty times its size in memory.
    """
    with _prepare_seed_join(docs, benchmark, overlap) as (
        doc_locations,
        doc_keys,
        item_locations,
        item_keys,
    ):
        verified = _verified(
            fanout_join(doc_keys, item_keys, "key", "inner", like=doc_keys), overlap
        )
        with Stored(
            verified.select("window", "item_window", "same").distinct()
        ) as pairs:
            by_item = fanout_join(
                pairs.rows, item_locations, "item_window", "inner", like=pairs.rows
            )
            matches = Stored(by_item.drop("item_window").distinct())
        with matches:
            doc_matches = fanout_join(
                doc_locations, matches.rows, "window", "inner", like=doc_locations
            )
            words = doc_matches.select("*", F.explode("same").alias("at")).selectExpr(
                "doc", "item_id", "start + at AS word"
            )
            spans = (
                words.distinct()
                .groupBy("doc", "item_id")
                .agg(
                    F.min("word").alias("first_word"),
                    F.max("word").alias("last_word"),
                    F.count("*").alias("matched_words"),
                )
            )
            return Stored(spans).rows


def _summarize_overlaps(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig
) -> Stored:
    """Return ``doc, first_item, matched_words, short_matches`` for each document with at least one overlap."""
    with _prepare_seed_join(docs, benchmark, overlap) as (
        doc_locations,
        doc_keys,
        _,
        item_keys,
    ):
        key_groups = item_keys.groupBy(
            "key", F.when(~F.col("certain"), F.col("item_window"))
        )
        representatives = key_groups.agg(
            F.min(F.struct("item", "item_words")).alias("first")
        ).select("key", "first.*")
        verified = _verified(skew_join(doc_keys, representatives, "key"), overlap)
        matched_windows = verified.groupBy(
            "window", F.size("words").alias("length")
        ).agg(F.min("item").alias("item"))
        is_long = F.col("length") >= min(overlap.min_words, overlap.window)
        start = F.col("start")
        covered_ranges = F.collect_set(
            F.when(is_long, F.sequence(start, start + F.col("length") - 1))
        )
        summary = (
            skew_join(doc_locations, matched_windows, "window")
            .groupBy("doc")
            .agg(
                F.min(F.when(is_long, F.col("item")))["doc_id"].alias("first_item"),
                F.size(F.array_distinct(F.flatten(covered_ranges))).alias(
                    "matched_words"
                ),
                F.size(F.collect_set(F.when(~is_long, F.col("window")))).alias(
                    "short_matches"
                ),
            )
        )
        return Stored(summary)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``doc_id, contaminated, first_item, matched_words, short_matches`` for every input row.

    A document is contaminated if it overlaps an item of at least ``overlap.min_words`` words (see
    :func:`find_benchmark_overlaps`). ``first_item`` is the smallest such ``item_id``, and ``matched_words`` counts the
    words in overlapping windows. ``short_matches`` counts the distinct shorter items that it contains in full.
    """
    annotated = skew_join(
        to_keyed_texts(docs).drop("text"),
        _summarize_overlaps(docs, benchmark, overlap).rows,
        "doc",
        "left",
    )
    return annotated.fillna(0, ["matched_words", "short_matches"]).selectExpr(
        "doc.doc_id",
        "matched_words > 0 AS contaminated",
        "first_item",
        "matched_words",
        "short_matches",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the documents that :func:`flag_contaminated` marks as contaminated, preserving all input columns."""
    annotated = join_document_annotations(
        docs, _summarize_overlaps(docs, benchmark, overlap)
    )
    return annotated.filter(F.zeroifnull("matched_words") == 0).select("row.*")
