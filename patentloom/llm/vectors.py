"""Near-duplicate embedding detection using Euclidean p-stable LSH (Datar, Immorlica, Indyk and Mirrokni, 2004).

False-positive bucket collisions become more frequent as the dataset grows. Members of small buckets are therefore
prefiltered using 64-byte sketches, the sign bits of additional random projections (Charikar, 2002), so a full vector
is only shuffled to tiles where it may have a match.
"""

import math
from collections import Counter
from collections.abc import Mapping
from functools import partial
from itertools import accumulate, pairwise, product
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentloom.llm.arrays import (
    distinct,
    from_binary,
    from_lists,
    hash_rows,
    matrix_to_lists,
    run_offsets,
    to_binary,
)
from patentloom.llm.frames import IndexedFrame, Stored, map_batches
from patentloom.llm.graph import components
from patentloom.llm.tiles import (
    assign_blocks,
    map_tiles,
    assign_tiles,
    find_shared_buckets,
)
from patentloom.operators.components import label_components
from patentloom.operators.joins import skew_join, repartition_by_keys

BLOCK_VECTORS = 1024
# Approximate cost of a false-positive collision, relative to the cost of one bucket key.
_VISIT_COST = 30
_MAX_PROJECTIONS = 80
_COSINE_STEPS = 200
_SKETCH_BITS = 512
# The maximum bucket size for the sketch prefilter, and its share of the false negatives allowed by the target recall.
_MAX_SCREENED, _SCREEN_MISSES = 256, 0.02


def _collision_probability(width: float, distance: float) -> float:
    """Return the probability that two points at ``distance`` collide under one quantised Gaussian projection."""
    ratio = width / distance
    return (
        math.erf(ratio / math.sqrt(2))
        + math.sqrt(2 / math.pi) * math.expm1(-(ratio**2) / 2) / ratio
    )


class LshTables(NamedTuple):
    """Parameters for ``count`` hash tables, each keyed by ``projections`` random projections with bin ``width``."""

    count: int
    projections: int
    width: float

    @classmethod
    def tuned(
        cls, threshold: float, recall: float, distance_histogram: Mapping[float, float]
    ) -> Self:
        """Return the lowest-cost parameters that find a pair exactly at the threshold with probability ``recall``.

        The cost per vector is its bucket keys plus its expected false-positive collisions, based on the histogram
        from :func:`estimate_distance_histogram`.
        """
        if not (0 < threshold < 1 and 0 < recall < 1):
            raise ValueError("The threshold and the recall must lie in (0, 1).")
        radius = math.sqrt(2 - 2 * threshold)

        def size_for_recall(projections: int, width: float) -> Self:
            log_miss_probability = math.log1p(
                -(_collision_probability(width, radius) ** projections)
            )
            return cls(
                math.ceil(math.log1p(-recall) / log_miss_probability),
                projections,
                width,
            )

        def estimate_cost(tables: Self) -> float:
            expected_collisions = (
                count
                * _collision_probability(tables.width, distance) ** tables.projections
                for distance, count in distance_histogram.items()
            )
            return tables.count * (1 + _VISIT_COST * sum(expected_collisions))

        param_grid = product(range(1, _MAX_PROJECTIONS + 1), (2, 3, 4, 5))
        return min(
            (
                size_for_recall(n_projections, width_factor * radius)
                for n_projections, width_factor in param_grid
            ),
            key=estimate_cost,
        )


def _normalise_vectors(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    values, offsets = from_lists(vectors)
    values = values.astype(np.float64)
    lengths = np.diff(offsets)
    # Scaling by a power of two is exact and keeps the squares from overflowing.
    values = np.ldexp(
        values,
        -np.repeat(
            np.frexp(np.maximum.reduceat(np.abs(values), offsets[:-1]))[1], lengths
        ),
    )
    return (
        values / np.repeat(np.sqrt(np.add.reduceat(values**2, offsets[:-1])), lengths),
        offsets,
    )


def estimate_distance_histogram(
    sample: pa.ListArray, n_vectors: int, threshold: float
) -> Counter[float]:
    """Estimate how many of the ``n_vectors`` lie at each distance from a typical vector, using the sample's pairs.

    Pairs within twice the threshold distance are excluded, since LSH cannot cheaply separate them from true matches.
    """
    values, offsets = _normalise_vectors(sample)
    lengths, histogram = np.diff(offsets), Counter()
    for length in distinct(lengths):
        matrix = values[offsets[:-1][lengths == length, None] + np.arange(length)]
        cosines = (
            np.rint(
                (matrix @ matrix.T)[np.triu_indices(len(matrix), 1)] * _COSINE_STEPS
            )
            / _COSINE_STEPS
        )
        for cosine, n_pairs in zip(
            *np.unique(cosines[cosines < 4 * threshold - 3], return_counts=True),
            strict=True,
        ):
            histogram[math.sqrt(2 - 2 * cosine)] += (
                n_vectors * int(n_pairs) / math.comb(len(sample), 2)
            )
    return histogram or Counter({math.sqrt(2): n_vectors})


def _hash_vectors(tables: LshTables, batch: pa.RecordBatch) -> tuple:
    values, offsets = _normalise_vectors(batch["vector"])
    lengths = np.diff(offsets)
    buckets = np.empty((len(lengths), tables.count), np.uint64)
    for length in distinct(lengths):
        rows = np.flatnonzero(lengths == length)
        matrix = values[offsets[rows] + np.arange(length)[:, None]]
        rng = np.random.default_rng(length)
        for table in range(tables.count):
            projected = rng.standard_normal((tables.projections, length)) @ matrix
            bins = np.floor(
                projected / tables.width + rng.random((tables.projections, 1))
            ).astype(np.int64)
            buckets[rows, table] = hash_rows([*bins, rng.integers(2**63, size=1)])
    return batch["id"], matrix_to_lists(buckets.view(np.int64))


def max_hamming_distance(threshold: float, miss_rate: float) -> int:
    """Return the sketch Hamming distance that a pair at the threshold exceeds with probability at most ``miss_rate``."""
    p_flip = math.acos(threshold) / math.pi
    n_bits = _SKETCH_BITS
    probabilities = (
        math.comb(n_bits, k) * p_flip**k * (1 - p_flip) ** (n_bits - k)
        for k in range(n_bits, -1, -1)
    )
    return n_bits - sum(tail <= miss_rate for tail in accumulate(probabilities))


def _compute_sketches(batch: pa.RecordBatch) -> tuple:
    values, offsets = _normalise_vectors(batch["vector"])
    lengths = np.diff(offsets)
    sketches = np.empty((len(lengths), _SKETCH_BITS // 8), np.uint8)
    for length in distinct(lengths):
        rows = np.flatnonzero(lengths == length)
        hyperplanes = np.random.default_rng([length, _SKETCH_BITS]).standard_normal(
            (length, _SKETCH_BITS)
        )
        sketches[rows] = np.packbits(
            values[offsets[rows, None] + np.arange(length)] @ hyperplanes > 0, axis=1
        )
    return batch["id"], to_binary(
        sketches.ravel(), np.arange(len(lengths) + 1) * sketches.shape[1]
    )


def _get_run_starts_and_sizes(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each element, the start index and length of its run of equal values."""
    offsets = run_offsets(values)
    return np.repeat(offsets[:-1], np.diff(offsets)), np.repeat(
        np.diff(offsets), np.diff(offsets)
    )


def _filter_batch_by_sketch(tolerance: int, batch: pa.RecordBatch) -> tuple:
    """Keep members whose sketch is within ``tolerance`` bits of another sketch in the same bucket.

    The batch must contain whole buckets. Each bucket's size and minimum id are recomputed from the remaining members.
    """
    sketches = (
        from_binary(batch["sketch"])[0].view(np.uint64).reshape(batch.num_rows, -1)
    )
    ids = batch["id"].to_numpy()
    buckets = batch["tile"].to_numpy()
    starts, sizes = _get_run_starts_and_sizes(buckets)
    has_match = np.zeros(len(ids), bool)
    pending = np.arange(len(ids))
    step = 1
    while len(pending := pending[~has_match[pending] & (sizes[pending] > step)]):
        candidates = (
            starts[pending] + (pending - starts[pending] + step) % sizes[pending]
        )
        has_match[pending] = (
            np.bitwise_count(sketches[pending] ^ sketches[candidates]).sum(axis=1)
            <= tolerance
        )
        step += 1
    starts, sizes = _get_run_starts_and_sizes(buckets[has_match])
    return ids[has_match], buckets[has_match], sizes, ids[has_match][starts]


def _prune_candidates(
    members: DataFrame, vectors: DataFrame, tolerance: int
) -> DataFrame:
    is_small = F.col("size") <= _MAX_SCREENED
    sketches = map_batches(
        vectors.select("id", "vector"), _compute_sketches, "id long, sketch binary"
    )
    member_sketches = skew_join(
        members.filter(is_small).selectExpr("bucket AS tile", "0 AS side", "id"),
        sketches,
        "id",
    )
    candidates = map_tiles(
        member_sketches,
        partial(_filter_batch_by_sketch, tolerance),
        "id long, bucket long, size long, leader long",
    )
    return members.filter(~is_small).unionByName(
        candidates.withColumn("weight", F.lit(1))
    )


def _compare_within_tiles(threshold: float, batch: pa.RecordBatch) -> tuple:
    """Return the id, neighbour count and tile-local component root of each row that has a match in its tile."""
    values, offsets = _normalise_vectors(batch["vector"])
    ids, side, copies = (batch[name].to_numpy() for name in ("id", "side", "copies"))
    neighbour_counts = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for start, end in pairwise(run_offsets(batch["tile"].to_numpy()).tolist()):
        matrix = values[offsets[start] : offsets[end]].reshape(end - start, -1)
        right_start = np.searchsorted(side[start:end], 0)
        src, dst = np.nonzero(
            matrix[: right_start or None] @ matrix[right_start:].T >= threshold
        )
        is_upper_triangle = src < dst + right_start
        if is_upper_triangle.any():
            src = src[is_upper_triangle]
            dst = dst[is_upper_triangle] + right_start
            np.add.at(neighbour_counts, start + src, copies[start + dst])
            np.add.at(neighbour_counts, start + dst, copies[start + src])
            roots[start:end] = start + label_components(src, dst, end - start)
    has_match = neighbour_counts > 0
    return ids[has_match], neighbour_counts[has_match], ids[roots[has_match]]


def _find_neighbours(
    unique_vectors: DataFrame,
    count: int,
    tables: LshTables,
    threshold: float,
    tolerance: int,
) -> Stored:
    hashed = map_batches(
        repartition_by_keys(unique_vectors, "id"),
        partial(_hash_vectors, tables),
        "id long, buckets array<long>",
    )
    with find_shared_buckets(
        hashed.withColumn("weight", F.lit(1)), count * tables.count
    ) as collisions:
        candidates = Stored(
            _prune_candidates(collisions.rows, unique_vectors, tolerance)
        )
    with (
        candidates,
        Stored(
            skew_join(
                candidates.rows,
                assign_blocks(candidates.rows, "leader", BLOCK_VECTORS),
                "id",
            )
        ) as block_members,
    ):
        tile_members = (
            assign_tiles(block_members.rows, block_members.rows)
            .select("tile", "side", "id")
            .distinct()
        )
        tile_vectors = skew_join(tile_members, unique_vectors, "id")
        return Stored(
            map_tiles(
                tile_vectors,
                partial(_compare_within_tiles, threshold),
                "id long, reached long, root long",
            )
        )


def find_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.999,
    tuning_sample: int = 1000,
) -> DataFrame:
    """Cluster near-duplicates, returning ``vec_id, n_links, component_id, kept`` for each ``vec_id, embedding`` row.

    Two vectors match if their cosine similarity, in double precision, is at least ``threshold``. A pair exactly at the
    threshold is found with probability ``recall`` regardless of dataset size, more similar pairs with higher
    probability, and pairs below the threshold never. ``n_links`` counts the other rows that match directly,
    ``component_id`` is the smallest id in the connected component, and ``kept`` flags the rows with that id. Matches
    are counted within tiles and never materialised as an edge list. Since embeddings are often anisotropic, the LSH
    tables are tuned on the pairwise distances of ``tuning_sample`` vectors; this affects only the cost.

    Null, empty and zero vectors, and those containing a null or non-finite value, match nothing. Vectors of different
    dimensions never match each other. Duplicate rows match each other. Rows with a null id are processed like any
    other; a component with only null ids has a null ``component_id`` and is kept.
    """
    if not 0 < recall < 1:
        raise ValueError("The recall must lie in (0, 1).")
    sketch_miss_rate = _SCREEN_MISSES * (1 - recall)
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_valid = F.coalesce(
        is_finite & F.exists("embedding", lambda value: value != 0), F.lit(False)
    )
    rows = embeddings.select(
        F.col("vec_id").cast("long"),
        F.when(is_valid, F.col("embedding")).alias("vector"),
    )
    valid_rows = rows.filter("vector IS NOT NULL")
    deduplicated = valid_rows.groupBy("vector").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies")
    )

    with IndexedFrame(deduplicated, F.asc_nulls_last("first"), "vector") as indexed:
        unique_vectors = indexed.rows.withColumnRenamed("position", "id")
        sample = (
            unique_vectors.orderBy(F.xxhash64("id"))
            .limit(tuning_sample)
            .toArrow()["vector"]
            .combine_chunks()
        )
        distance_histogram = estimate_distance_histogram(
            sample, indexed.count, threshold
        )
        tables = LshTables.tuned(
            threshold, recall + sketch_miss_rate, distance_histogram
        )
        tolerance = max_hamming_distance(threshold, sketch_miss_rate)
        with (
            _find_neighbours(
                unique_vectors.drop("first"),
                indexed.count,
                tables,
                threshold,
                tolerance,
            ) as matches,
            components(
                matches.rows.filter("id != root").select("id", "root")
            ) as component_labels,
        ):
            canonical_ids = unique_vectors.selectExpr(
                "id AS component", "first AS smallest"
            )
            neighbour_counts = matches.rows.groupBy("id").agg(
                F.sum("reached").alias("reached")
            )
            matched = skew_join(component_labels.rows, canonical_ids, "component").join(
                neighbour_counts, "id"
            )
            summary = unique_vectors.join(matched, "id", "left").selectExpr(
                "vector",
                "copies - 1 + coalesce(reached, 0) AS n_links",
                "coalesce(smallest, first) AS component_id",
            )
            result = Stored(
                skew_join(valid_rows, summary, "vector").drop("vector")
            ).rows

    invalid_rows = rows.filter("vector IS NULL").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return result.unionByName(invalid_rows).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )
