"""Join-based spherical k-means on sparse vectors. Centroids are stored as a table, so any vocabulary size works."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patentloom.operators.joins import skew_join
from patentloom.storage.scratch import Snapshot, materialize

# Coordinates are fixed-point integers at this scale, so sums do not depend on the order of addition.
_FIXED_POINT_SCALE = 1 << 20
_MIN_RELATIVE_GAIN = 0.01


def _select_seeds(vectors: DataFrame, n_clusters: int) -> DataFrame:
    """Select one seed item per cluster, taking the distinct vectors with the smallest hashes."""
    hashes = vectors.groupBy("item").agg(
        F.bit_xor(F.xxhash64("term", "weight")).alias("lot")
    )
    seeds = (
        hashes.groupBy("lot")
        .agg(F.min("item").alias("item"))
        .orderBy("lot")
        .limit(n_clusters)
    )
    sorted_seeds = seeds.agg(
        F.sort_array(F.collect_list(F.struct("lot", "item")))["item"].alias("items")
    )
    return sorted_seeds.select(F.posexplode("items").alias("cluster_id", "item"))


def _compute_centroids(
    vectors: DataFrame, assignments: DataFrame, n_clusters: int
) -> Snapshot:
    """Sum weights by term, with one column per cluster. The snapshot's ``figures`` hold each column's squared norm."""
    sums = {
        f"sum_{i}": F.sum(F.when(F.col("cluster_id") == i, F.col("weight")))
        for i in range(n_clusters)
    }
    squared_norms = {
        name: F.sum(
            F.col(name).cast("decimal(18,0)") * F.col(name).cast("decimal(18,0)")
        )
        for name in sums
    }
    by_term = vectors.join(assignments.dropna(), "item").groupBy("term")
    return Snapshot(
        by_term.agg(*(total.alias(name) for name, total in sums.items())),
        **squared_norms,
    )


def _assign_clusters(
    vectors: DataFrame, centroids: DataFrame, norms: dict[str, float]
) -> DataFrame:
    """Return ``item, cluster_id`` by highest cosine similarity, for items that share a term with any centroid."""
    unit_centroids = centroids.select(
        "term",
        *((F.col(name) / (norm or 1)).alias(name) for name, norm in norms.items()),
    )
    similarities = F.array(
        *(F.sum(F.ceil(F.col("weight") * F.col(name))) for name in norms)
    )
    scored = (
        skew_join(vectors, unit_centroids, "term")
        .groupBy("item")
        .agg(similarities.alias("cosines"))
    )
    return scored.selectExpr(
        "item", "int(array_position(cosines, array_max(cosines)) - 1) AS cluster_id"
    )


def spherical_k_means(term_weights: DataFrame, n_clusters: int) -> DataFrame:
    """Cluster ``item, term, weight`` rows (one positive weight per item and term) and return ``item, cluster_id``.

    Stops when an iteration improves total cosine similarity by less than 1%. Equal vectors share a cluster. Ties and
    items with no similarity to any centroid go to the first cluster. Partitioning and row order do not affect results.
    """
    item_norm = F.sqrt(F.sum(F.col("weight") ** 2).over(Window.partitionBy("item")))
    vectors = materialize(
        term_weights.withColumn(
            "weight",
            F.round(F.col("weight") / item_norm * _FIXED_POINT_SCALE).cast("long"),
        )
    )
    assignments = _select_seeds(vectors, n_clusters)
    objective = 0.0
    previous_centroids = None
    while True:
        centroids = _compute_centroids(vectors, assignments, n_clusters)
        if previous_centroids:
            previous_centroids.release()
        norms = {
            name: math.sqrt(centroids.figures[name] or 0)
            for name in centroids.rows.columns[1:]
        }
        assignments = _assign_clusters(vectors, centroids.rows, norms)
        if sum(norms.values()) <= objective * (1 + _MIN_RELATIVE_GAIN):
            return (
                vectors.select("item")
                .distinct()
                .join(assignments, "item", "left")
                .fillna(0, "cluster_id")
            )
        objective = sum(norms.values())
        previous_centroids = centroids
