"""Cluster similar texts with LSH banding, exact Jaccard verification and connected components.

All candidate pairs are covered without materializing them. Identical texts are deduplicated first. Each text is then
compared within its block and with its bucket leaders, which connects a near-duplicate group of any size in linear time.
Only the remaining pairs are compared in tiles: those that share a bucket, belong to different components and have not
been compared yet.
"""

import hashlib
import math
from collections.abc import Callable
from fractions import Fraction
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentloom.llm.arrays import (
    distinct,
    from_lists,
    hash_rows,
    matrix_to_lists,
    mix64,
    parent_indices,
    concat_ranges,
    row_keys,
)
from patentloom.llm.frames import (
    DOCUMENT_KEY_TYPE,
    Stored,
    map_batches,
    prefilter_by_keys,
)
from patentloom.llm.graph import components
from patentloom.llm.tiles import (
    assign_blocks,
    map_tiles,
    assign_tiles,
    find_shared_buckets,
)
from patentloom.llm.words import EncodedWords
from patentloom.operators.joins import skew_join

BLOCK_BYTES = 3 << 20
_MIN_WEIGHT = 2048


class Banding(NamedTuple):
    """LSH banding: ``bands`` bands of ``rows`` sketch coordinates each. Texts collide if any whole band matches."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, recall: float, max_coordinates: int) -> Self:
        """Return the most selective banding that achieves ``recall`` for pairs exactly at the threshold."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the recall in (0, 1)."
            )
        for rows in range(max_coordinates, 0, -1):
            bands = max_coordinates // rows
            if cls(bands, rows).recall(threshold) >= recall:
                min_bands = next(
                    count
                    for count in range(1, bands + 1)
                    if cls(count, rows).recall(threshold) >= recall
                )
                return cls(min_bands, rows)
        return cls(math.ceil(math.log1p(-recall) / math.log1p(-threshold)), 1)

    def recall(self, similarity: float) -> float:
        """Return the collision probability for two sets with the given Jaccard similarity."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def buckets(self, sketches: np.ndarray) -> np.ndarray:
        """Hash each sketch into one bucket per band."""
        banded = mix64(sketches).reshape(len(sketches), self.bands, self.rows)
        return hash_rows([*banded.transpose(2, 0, 1), np.arange(self.bands)]).view(
            np.int64
        )


class SimilarityConfig(NamedTuple):
    """Settings for candidate generation and similarity verification.

    ``sketch`` takes words, a shingle size and a sketch length, and returns each text's sketch and shingle count.
    Texts with fewer than ``min_words`` words never match. The optional ``difference`` describes how a text differs
    from its cluster representative.
    """

    shingle_words: int
    threshold: float
    banding: Banding
    sketch: Callable[[EncodedWords, int, int], tuple[np.ndarray, np.ndarray]]
    min_words: int = 1
    difference: Callable[[Column, Column], Column] | None = None


class TextSplitter(NamedTuple):
    """Strategy for splitting documents into the parts to compare.

    ``place`` is the type of a part's location: a struct whose first field is ``doc``. ``cut`` returns the locations,
    texts and words of all parts in a batch of keyed documents. ``pick`` returns ``id, text`` for selected parts, given
    a document's ``text`` and a ``wanted`` list of ids and locations.
    """

    place: str
    cut: Callable[[pa.RecordBatch], tuple[pa.Array, pa.Array, EncodedWords]]
    pick: Callable[[DataFrame], DataFrame]


def _extract_whole_texts(
    batch: pa.RecordBatch,
) -> tuple[pa.Array, pa.Array, EncodedWords]:
    return (
        pa.StructArray.from_arrays([batch["doc"]], ["doc"]),
        batch["text"],
        EncodedWords.of(batch["text"]),
    )


WHOLE_TEXT_SPLITTER = TextSplitter(
    f"struct<doc: {DOCUMENT_KEY_TYPE}>",
    _extract_whole_texts,
    lambda docs: docs.selectExpr("wanted[0].id AS id", "text"),
)


def _sketch_batch(
    similarity: SimilarityConfig, cut: Callable, batch: pa.RecordBatch
) -> tuple:
    locations, texts, words = cut(batch)
    lengths = np.diff(words.offsets)
    has_min_words = lengths >= similarity.min_words
    offsets = np.append(0, np.cumsum(lengths[has_min_words]))
    words = words._replace(
        codes=words.codes[np.repeat(has_min_words, lengths)], offsets=offsets
    )
    sketches, n_shingles = similarity.sketch(
        words, similarity.shingle_words, math.prod(similarity.banding)
    )
    texts = texts.filter(has_min_words).cast(pa.binary())
    digests = [
        hashlib.sha256(text).digest()[:16]
        for text in texts.to_numpy(zero_copy_only=False)
    ]
    weights = np.maximum(pc.binary_length(texts).to_numpy(), _MIN_WEIGHT)
    return (
        locations.filter(has_min_words),
        digests,
        weights,
        n_shingles,
        matrix_to_lists(similarity.banding.buckets(sketches)),
    )


def _verify_candidates(similarity: SimilarityConfig, batch: pa.RecordBatch) -> tuple:
    """Return enough edges to connect all candidate pairs whose exact Jaccard similarity meets the threshold."""
    columns, offsets = EncodedWords.of(batch["text"]).shingles(similarity.shingle_words)
    shingles = np.unique(row_keys(columns), return_inverse=True)[1]
    sizes = np.diff(offsets)
    numerator, denominator = (
        Fraction(similarity.threshold).limit_denominator(10**6).as_integer_ratio()
    )
    side = batch["side"].to_numpy()
    initial_components = batch["component"].to_numpy()
    component_ids, labels = np.unique(initial_components, return_inverse=True)

    buckets, bucket_offsets = from_lists(batch["buckets"])
    row_indices = parent_indices(bucket_offsets)
    group_keys = buckets ^ batch["tile"].to_numpy()[row_indices]
    order = np.argsort(group_keys, kind="stable")
    sorted_rows = row_indices[order]
    candidate_starts = np.argsort(order) + 1
    n_candidates = (
        np.searchsorted(group_keys[order], group_keys, "right") - candidate_starts
    )

    shingle_mask = np.zeros(len(shingles), bool)
    for row in distinct(row_indices[n_candidates > 0]):
        bucket_slice = slice(bucket_offsets[row], bucket_offsets[row + 1])
        candidates = sorted_rows[
            concat_ranges(candidate_starts[bucket_slice], n_candidates[bucket_slice])
        ]
        candidates = candidates[
            (labels[candidates] != labels[row]) & (side[candidates] == -side[row])
        ]
        if not len(candidates):
            continue
        candidates = distinct(candidates)
        row_shingles = shingles[offsets[row] : offsets[row + 1]]
        candidate_sizes = sizes[candidates]
        shingle_mask[row_shingles] = True
        overlap = np.add.reduceat(
            shingle_mask[shingles[concat_ranges(offsets[candidates], candidate_sizes)]],
            candidate_sizes.cumsum() - candidate_sizes,
            dtype=int,
        )
        shingle_mask[row_shingles] = False
        matches = candidates[
            overlap * denominator
            >= (sizes[row] + candidate_sizes - overlap) * numerator
        ]
        if len(matches):
            label_map = np.arange(len(component_ids))
            label_map[labels[matches]] = labels[row]
            labels = label_map[labels]
    is_merged = component_ids[labels] != initial_components
    return initial_components[is_merged], component_ids[labels][is_merged]


def _links(
    assignments: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified edges between components, given each text's tile, side and bucket assignments."""
    tile_members = assignments.groupBy("tile", "side", "id", "component").agg(
        F.collect_set("bucket").alias("buckets")
    )
    return map_tiles(
        skew_join(tile_members, texts, "id"),
        partial(_verify_candidates, similarity),
        "one long, other long",
    )


def _with_component(rows: DataFrame, component_map: Stored) -> DataFrame:
    return skew_join(rows, component_map.rows, "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return members of buckets spanning multiple blocks and components, with the largest component as ``prevails``."""
    component_stats = members.groupBy("bucket", "component").agg(
        F.count("*").alias("size"),
        F.min("block").alias("low"),
        F.max("block").alias("high"),
    )
    buckets = component_stats.groupBy("bucket").agg(
        F.max(F.struct("size", "component"))["component"].alias("prevails"),
        ((F.count("*") > 1) & (F.min("low") != F.max("high"))).alias("open"),
    )
    return skew_join(
        members.drop("block"), buckets.filter("open").drop("open"), "bucket"
    )


def _find_components(
    shared_buckets: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> Stored:
    """Return ``id, component`` for texts with at least one verified match."""
    with Stored(
        skew_join(
            shared_buckets, assign_blocks(shared_buckets, "leader", BLOCK_BYTES), "id"
        ).filter("id != leader")
    ) as non_leaders:
        block_assignments = non_leaders.rows.selectExpr(
            "block AS tile", "0 AS side", "bucket", "explode(array(id, leader)) AS id"
        )
        initial_components = components(
            _links(
                block_assignments.withColumn("component", F.col("id")),
                texts,
                similarity,
            )
        )
        unresolved = Stored(
            _find_unresolved_members(
                _with_component(non_leaders.rows, initial_components)
            )
        )
    with unresolved:
        if not unresolved.count:
            return initial_components
        # Put a bucket's largest component in separate blocks, which need not be compared with each other.
        in_largest = F.col("component") == F.col("prevails")
        blocks = assign_blocks(
            unresolved.rows.withColumn("home", F.xxhash64("prevails", in_largest)),
            "home",
            BLOCK_BYTES,
        )
        with (
            initial_components,
            Stored(skew_join(unresolved.rows, blocks, "id")) as members,
        ):
            minority_members = members.rows.filter(~in_largest)
            tile_assignments = assign_tiles(minority_members, members.rows).unionByName(
                assign_tiles(members.rows.filter(in_largest), minority_members)
            )
            return components(
                _links(tile_assignments, texts, similarity).union(
                    initial_components.rows
                )
            )


def _find_non_representatives(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``digest, first`` and, if configured, ``difference`` for non-representative component members."""
    representatives = members.groupBy("component").agg(
        F.min(F.struct("place", "id")).alias("head")
    )
    duplicates = skew_join(members, representatives, "component").filter(
        "id != head.id"
    )
    duplicates = duplicates.selectExpr(
        "digest", "head.place AS first", "id", "head.id AS of"
    )
    if not similarity.difference:
        return duplicates.select("digest", "first")
    text_pairs = skew_join(
        duplicates.join(texts, "id"), texts.toDF("of", "first_text"), "of"
    )
    difference = similarity.difference(F.col("text"), F.col("first_text"))
    return text_pairs.select("digest", "first", difference.alias("difference"))


def _materialize_part_texts(
    docs: DataFrame, splitter: TextSplitter, candidates: Stored
) -> Stored:
    """Materialize ``id, text`` once per candidate part, even if the input has duplicate rows."""
    parts_by_doc = candidates.rows.groupBy("doc").agg(
        F.collect_list(F.struct("id", "place")).alias("wanted")
    )
    texts = Stored(
        splitter.pick(
            skew_join(prefilter_by_keys(docs, candidates, "doc"), parts_by_doc, "doc")
        )
    )
    if texts.count == candidates.count:
        return texts
    with texts:
        return Stored(texts.rows.dropDuplicates(["id"]))


def cluster_by_similarity(
    docs: DataFrame,
    similarity: SimilarityConfig,
    splitter: TextSplitter = WHOLE_TEXT_SPLITTER,
    only_later: bool = False,
) -> Stored:
    """Cluster the parts of keyed documents and return ``place, n_shingles, first`` for each with enough words.

    ``first`` is the smallest ``place`` in the cluster and identifies its representative; ``only_later`` excludes the
    representatives. If ``similarity.difference`` is set, the result includes a ``difference`` column, which is null
    for texts identical to their representative.
    """
    schema = f"place {splitter.place}, digest binary, weight int, n_shingles long, buckets array<long>"
    sketched = map_batches(
        docs, partial(_sketch_batch, similarity, splitter.cut), schema
    )
    with Stored(sketched.withColumn("id", F.monotonically_increasing_id())) as sketches:
        deduplicated = sketches.rows.groupBy("digest").agg(
            *(F.min(name).alias(name) for name in ("id", "place", "weight")),
            F.any_value("buckets").alias("buckets"),
            F.count("*").alias("copies"),
        )
        with (
            Stored(deduplicated) as unique_sketches,
            find_shared_buckets(
                unique_sketches.rows, unique_sketches.count * similarity.banding.bands
            ) as shared_buckets,
            Stored(
                unique_sketches.rows.select("id", "digest", "place", "place.doc").join(
                    shared_buckets.rows[["id"]].distinct(), "id"
                )
            ) as candidates,
            _materialize_part_texts(docs, splitter, candidates) as texts,
            _find_components(shared_buckets.rows, texts.rows, similarity) as clusters,
        ):
            non_representatives = _find_non_representatives(
                clusters.rows.join(candidates.rows.drop("doc"), "id"),
                texts.rows,
                similarity,
            )
            exact_duplicates = unique_sketches.rows.filter("copies > 1").selectExpr(
                "digest", "place AS original"
            )
            duplicates = exact_duplicates.join(non_representatives, "digest", "full")
            all_parts = sketches.rows[["digest", "place", "n_shingles"]]
            clustered = skew_join(
                all_parts, duplicates, "digest", "inner" if only_later else "left"
            )
            clustered = clustered.withColumn(
                "first", F.coalesce("first", "original", "place")
            ).drop("digest", "original")
            return Stored(
                clustered.filter("first != place") if only_later else clustered
            )
