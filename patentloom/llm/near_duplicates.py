"""Near-duplicate document detection using fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentloom.llm.arrays import mix64, parent_indices, concat_ranges, to_offsets
from patentloom.llm.frames import Stored, to_keyed_texts, join_document_annotations
from patentloom.llm.jaccard import Banding, SimilarityConfig, cluster_by_similarity
from patentloom.llm.words import EncodedWords

_EMPTY_SENTINEL = np.iinfo(np.uint64).max
_MAX_SKETCH_LENGTH = 256


def compute_fast_sketches(
    hashes: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Sketch each non-empty set so that coordinates match with probability equal to the Jaccard similarity.

    In each of the first ``length`` rounds, every element is hashed to a random bin, and each bin keeps the minimum
    value from the earliest round that hit it. A set is done once all its bins are filled, after about
    ``length * log(length)`` hashes, so a large set costs one hash per element. Any bin still empty gets a dedicated
    round in which all elements hash to it. Elements within a round are sampled without replacement, which gives
    Chernoff bounds on the number of matching coordinates.
    """
    salts = mix64(np.arange(2 * length))
    sketches = np.full((len(offsets) - 1, length), _EMPTY_SENTINEL)
    has_empty_bins = np.ones(len(sketches), bool)
    set_indices = parent_indices(offsets)
    active_hashes = hashes
    for round_index in range(length):
        salted_hashes = mix64(active_hashes ^ salts[round_index])
        bins = ((salted_hashes & 0xFFFFFFFF) * length >> 32).astype(np.int64)
        np.minimum.at(
            sketches.reshape(-1),
            set_indices * length + bins,
            salted_hashes >> 32 | round_index << 32,
        )
        has_empty_bins[has_empty_bins] = (
            sketches[has_empty_bins].max(axis=1) == _EMPTY_SENTINEL
        )
        is_active = has_empty_bins[set_indices]
        set_indices = set_indices[is_active]
        active_hashes = active_hashes[is_active]
        if not len(set_indices):
            return sketches

    sets, bins = np.nonzero(sketches == _EMPTY_SENTINEL)
    sizes = np.diff(offsets)[sets]
    salted_hashes = mix64(
        hashes[concat_ranges(offsets[sets], sizes)]
        ^ np.repeat(salts[length + bins], sizes)
    )
    sketches[sets, bins] = (
        np.minimum.reduceat(salted_hashes >> 32, to_offsets(sizes)[:-1]) | length << 32
    )
    return sketches


def _sketch_shingles(
    words: EncodedWords, shingle_words: int, length: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = words.shingle_hashes(shingle_words)
    return compute_fast_sketches(hashes, offsets, length), np.diff(offsets)


def _cluster_documents(
    docs: DataFrame, shingle_words: int, threshold: float, recall: float
) -> Stored:
    banding = Banding.tuned(threshold, recall, _MAX_SKETCH_LENGTH)
    return cluster_by_similarity(
        to_keyed_texts(docs),
        SimilarityConfig(shingle_words, threshold, banding, _sketch_shingles),
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.99999,
) -> DataFrame:
    """Cluster near-duplicate documents and return ``doc_id, n_shingles, component_id, kept`` for every row.

    Two documents match if the Jaccard similarity of their word shingle sets is at least ``threshold``. A pair exactly
    at the threshold is found with probability ``recall``, and every match is verified against the full sets.
    ``component_id`` is the smallest id in the connected component, and ``kept`` flags the rows with that id.

    A text shorter than a shingle counts as one shingle; a null or blank text has none and never matches. Duplicate rows
    get identical results. Rows with a null id are clustered like any other; if all ids in a component are null,
    ``component_id`` is also null and its rows are kept.
    """
    clusters = _cluster_documents(docs, shingle_words, threshold, recall).rows
    clustered_docs = clusters.select(
        "place.doc.doc_id",
        "n_shingles",
        F.col("first.doc.doc_id").alias("component_id"),
    )
    blank_docs = to_keyed_texts(docs).filter(
        ~F.coalesce("text", F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    )
    all_docs = clustered_docs.unionByName(
        blank_docs.selectExpr(
            "doc.doc_id", "0L AS n_shingles", "doc.doc_id AS component_id"
        )
    )
    return all_docs.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.99999,
) -> DataFrame:
    """Deduplicate documents to one row per :func:`find_near_duplicates` component, preserving all columns.

    The row with the smallest id is kept exactly once, even if it is duplicated. All rows without words are kept.
    """
    with _cluster_documents(docs, shingle_words, threshold, recall) as clusters:
        doc_counts = clusters.rows.groupBy(
            "place.doc", (F.col("place") == F.col("first")).alias("first")
        ).count()
        duplicates = Stored(
            doc_counts.filter("NOT first OR count > 1").select("doc", "first"),
            repeated=F.count_if("first"),
        )
    annotated = join_document_annotations(docs, duplicates)
    deduplicated = annotated.filter("first IS NULL")
    if duplicates.figures["repeated"]:
        deduplicated = deduplicated.unionByName(
            annotated.filter("first").dropDuplicates(["doc"])
        )
    return deduplicated.select("row.*")
