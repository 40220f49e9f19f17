"""Detect exact duplicates of earlier passages without exploding the text to one row per word.

Each sliding window of words has an *anchor*, a single-value MinHash that it usually shares with its neighbours. This
splits a text into *runs* of windows, about one run per 16 words. Identical windows have the same anchor. Most anchors
occur only once and are filtered out by key alone. Most remaining runs are exact duplicates of an earlier run. Only the
few that are left, at the boundaries of repeated passages, are compared window by window.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentloom.llm.arrays import (
    from_lists,
    parent_indices,
    concat_ranges,
    run_offsets,
    to_lists,
    to_offsets,
    window_hashes,
)
from patentloom.llm.frames import (
    DOCUMENT_KEY_TYPE,
    Stored,
    map_batches,
    prefilter_by_keys,
)
from patentloom.llm.tiles import find_bucket_collisions
from patentloom.llm.words import EncodedWords
from patentloom.operators.joins import skew_join


def _rolling_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the window of ``size`` values starting at each index by combining the hashes of shorter windows."""
    width = 1
    while width < size:
        step = min(5 * width, size) - width
        hashes = window_hashes(hashes, [*range(0, step, width), step])
        width = width + step
    return hashes


def _runs(
    words: EncodedWords, hashes: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first word index, window count and anchor of each run. No run is longer than a window."""
    shingle_size = max(1, size * 2 // 5)
    min_hashes = _rolling_hashes(hashes, shingle_size).copy()
    width = 1
    while step := min(width, size - shingle_size + 1 - width):
        min_hashes[:-step] = np.minimum(min_hashes[:-step], min_hashes[step:])
        width += step
    starts = np.flatnonzero(words.remaining() >= size)
    anchors = min_hashes[starts].view(np.int64)
    anchor_offsets = run_offsets(anchors + parent_indices(words.offsets)[starts])
    run_starts = np.flatnonzero(
        (np.arange(len(starts)) - anchor_offsets[parent_indices(anchor_offsets)])
        % width
        == 0
    )
    return (
        starts[run_starts],
        np.diff(run_starts, append=len(starts)),
        anchors[run_starts],
    )


def _compute_anchors(size: int, batch: pa.RecordBatch) -> tuple:
    words = EncodedWords.of(batch["text"])
    starts, _, anchors = _runs(words, words.hashes(), size)
    return batch["doc"], to_lists(anchors, np.searchsorted(starts, words.offsets))


def _extract_candidate_runs(size: int, batch: pa.RecordBatch) -> tuple:
    words = EncodedWords.of(batch["text"])
    hashes = words.hashes()
    shared_anchors = np.sort(from_lists(batch["anchors"])[0])
    runs = _runs(words, hashes, size)
    is_candidate = (
        shared_anchors.take(np.searchsorted(shared_anchors, runs[-1]), mode="clip")
        == runs[-1]
    )
    starts, lengths, anchors = (column[is_candidate] for column in runs)
    doc_indices = np.searchsorted(words.offsets, starts, "right") - 1
    windows = _rolling_hashes(hashes, size)[concat_ranges(starts, lengths)].view(
        np.int64
    )
    return (
        batch["doc"].take(doc_indices),
        starts - words.offsets[doc_indices],
        anchors,
        to_lists(windows, to_offsets(lengths)),
    )


def _find_shared_runs(docs: DataFrame, size: int) -> Stored:
    """Return the runs whose anchor occurs more than once, with hashes of their ``windows`` and of the whole run."""
    anchors = map_batches(
        docs,
        partial(_compute_anchors, size),
        f"doc {DOCUMENT_KEY_TYPE}, buckets array<long>",
    )
    with (
        Stored(anchors, keys=F.sum(F.size("buckets"))) as sketches,
        find_bucket_collisions(
            sketches.rows, sketches.figures["keys"] or 0
        ) as collisions,
    ):
        candidates = Stored(
            collisions.rows.groupBy("doc").agg(F.collect_set("bucket").alias("anchors"))
        )
    with candidates:
        candidate_docs = skew_join(
            prefilter_by_keys(docs, candidates, "doc"), candidates.rows, "doc"
        )
        schema = f"doc {DOCUMENT_KEY_TYPE}, start int, anchor long, windows array<long>"
        runs = map_batches(
            candidate_docs, partial(_extract_candidate_runs, size), schema
        )
        run_columns = {
            "run": F.monotonically_increasing_id(),
            "content": F.xxhash64("windows"),
            "n": F.size("windows"),
        }
        return Stored(runs.withColumns(run_columns))


def _flag_repeats(spans: DataFrame, size: int) -> DataFrame:
    """Add an ``is_repeat`` flag to runs or windows.

    A span is a repeat if an identical one starts in an earlier document, or at least ``size`` words before it.
    """
    key_columns = ["anchor", "content"]
    first_occurrences = spans.groupBy(*key_columns).agg(
        F.min(F.struct("doc", "start")).alias("first"), F.count("*").alias("uses")
    )
    is_repeat = F.expr(
        f"first IS NOT NULL AND (first.doc != doc OR first.start + {size} <= start)"
    )
    duplicate_keys = first_occurrences.filter("uses > 1").drop("uses")
    return (
        skew_join(spans, duplicate_keys, key_columns, "left")
        .withColumn("is_repeat", is_repeat)
        .drop("first")
    )


def _unpacked(passage: Column) -> Column:
    start = F.shiftright(passage, 32)
    end = passage % 2**32
    return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def find_repeated_passages(docs: DataFrame, size: int) -> Stored:
    """Return ``doc, passages`` for keyed documents, with the ``start`` and ``end`` word offsets of repeated windows.

    A window of ``size`` words is repeated if an identical one ends before it starts, in the same or an earlier
    document. Passages may overlap.
    """
    with (
        _find_shared_runs(docs, size) as runs,
        Stored(_flag_repeats(runs.rows.drop("windows"), size)) as flagged_runs,
    ):
        original_runs = flagged_runs.rows.filter("NOT is_repeat")
        shared_anchors = original_runs.groupBy("anchor").count().filter("count > 1")
        with Stored(
            skew_join(original_runs, shared_anchors, "anchor", "left_semi").select(
                "run"
            )
        ) as candidate_ids:
            candidate_runs = prefilter_by_keys(runs.rows, candidate_ids, "run").join(
                candidate_ids.rows, "run", "left_semi"
            )
            exploded = candidate_runs.select(
                "doc", "start", "anchor", F.posexplode("windows").alias("at", "content")
            )
            windows = exploded.selectExpr(
                "doc", "start + at AS start", "anchor", "content", "1 AS n"
            )
            repeats = (
                flagged_runs.rows.drop("run")
                .unionByName(_flag_repeats(windows, size))
                .filter("is_repeat")
            )
            # Pack start and end into one long: collect_set is much cheaper on primitives than on structs.
            packed = F.collect_set(
                F.expr(f"shiftleft(bigint(start), 32) + start + n + {size - 1}")
            )
            return Stored(
                repeats.groupBy("doc").agg(
                    F.transform(packed, _unpacked).alias("passages")
                )
            )
