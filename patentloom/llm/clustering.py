"""K-means clustering of embeddings. Integer arithmetic makes results independent of partitioning and row order.

Each iteration scans the materialized vectors once. Tasks pre-aggregate their partitions, so only partial sums are
shuffled.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentloom.llm.arrays import from_lists, matrix_to_lists, run_offsets
from patentloom.llm.centroid_search import Codebook, widen_if_needed
from patentloom.llm.frames import Batches, Stored, map_batches

# Centroids are held on the driver and broadcast, at eight bytes per component.
MAX_CENTROID_COMPONENTS = 1 << 24
_MAX_COMPONENT = 1 << 62
_MAX_LONG = (1 << 63) - 1


def _quantise(dimensions: int, scale: int, batch: pa.RecordBatch) -> tuple:
    values = from_lists(batch["embedding"])[0].reshape(-1, dimensions)
    is_finite = np.isfinite(values).all(axis=1)
    max_abs = _MAX_COMPONENT / scale
    quantised = np.floor(values[is_finite].clip(-max_abs, max_abs) * scale).astype(
        np.int64
    )
    return batch["vec_id"].filter(is_finite), matrix_to_lists(quantised)


def _batch_to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return from_lists(batch["vector"])[0].reshape(batch.num_rows, -1)


def _sum_by_cluster(
    codebook: Broadcast, shape: tuple[int, int], batches: Batches
) -> Batches:
    """Yield a partition's non-zero sums by cluster and position. An extra final position holds the vector count."""
    totals = np.zeros((shape[0], shape[1] + 1), object)
    for batch in filter(len, batches):
        vectors = _batch_to_matrix(batch)
        cluster = codebook.value.nearest(vectors).cluster
        order = np.argsort(cluster)
        offsets = run_offsets(cluster[order])
        sums = np.add.reduceat(widen_if_needed(vectors[order]), offsets[:-1])
        totals[cluster[order][offsets[:-1]]] += np.column_stack(
            [sums, np.diff(offsets)]
        )
    cluster, position = np.nonzero(totals)
    total = pa.array(totals[cluster, position].tolist(), pa.decimal128(38, 0))
    yield pa.record_batch({"cluster": cluster, "position": position, "total": total})


def _assign_clusters(codebook: Broadcast, batch: pa.RecordBatch) -> tuple:
    nearest = codebook.value.nearest(_batch_to_matrix(batch))
    overflow_mask = nearest.distance > _MAX_LONG
    distance = pa.array(
        np.where(overflow_mask, 0, nearest.distance).astype(np.int64),
        mask=overflow_mask,
    )
    return batch["vec_id"], nearest.cluster, distance, nearest.measured


class KMeansModel:
    """K-means model fitted to all ``vec_id, embedding`` rows. Other columns are ignored.

    Only vectors with exactly ``dimensions`` finite, non-null components are used. Each component ``x`` is quantised to
    ``floor(scale * x)`` and clipped to a magnitude of 2**62. Centroids are initialised from the vectors with the lowest
    SHA-256 of ``<seed>:<vec_id>``, in hash order with null IDs last. If there are fewer vectors than ``clusters``,
    every vector becomes a centroid.

    Each iteration updates every centroid to the floored mean of its assigned vectors; empty clusters keep their
    centroid. Duplicate rows are counted individually, and empty input produces no centroids.
    """

    def __init__(
        self,
        embeddings: DataFrame,
        clusters: int,
        dimensions: int,
        rounds: int = 5,
        scale: int = 256,
        seed: int = 0,
    ):
        if (
            min(clusters, dimensions, scale) < 1
            or clusters * dimensions > MAX_CENTROID_COMPONENTS
        ):
            raise ValueError(
                f"The centroids need 1 to {MAX_CENTROID_COMPONENTS} components and a positive scale."
            )
        self._context = embeddings.sparkSession.sparkContext
        self._dimensions, self._scale = dimensions, scale
        self._vectors = Stored(self._quantised(embeddings))
        sample_key = F.sha2(
            F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256
        )
        initial_centroids = (
            self._vectors.rows.orderBy(sample_key.asc_nulls_last(), "vector")
            .limit(clusters)
            .toArrow()
        )
        self.centroids = from_lists(initial_centroids["vector"].combine_chunks())[
            0
        ].reshape(-1, dimensions)
        for _ in range(rounds if self._vectors.count else 0):
            previous_centroids = self.centroids
            self.centroids = self._moved_centroids()
            if np.array_equal(previous_centroids, self.centroids):
                break

    def _quantised(self, embeddings: DataFrame) -> DataFrame:
        typed_df = embeddings.select(
            F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
        )
        valid_df = typed_df.filter(F.array_size("embedding") == self._dimensions)
        return map_batches(
            valid_df,
            partial(_quantise, self._dimensions, self._scale),
            "vec_id long, vector array<long>",
        )

    def _moved_centroids(self) -> np.ndarray:
        codebook = self._context.broadcast(Codebook(self.centroids))
        sum_fn = partial(_sum_by_cluster, codebook, self.centroids.shape)
        partials_df = self._vectors.rows.drop("vec_id").mapInArrow(
            sum_fn, "cluster long, position long, total decimal(38)"
        )
        sums = (
            partials_df.groupBy("cluster", "position")
            .agg(F.sum("total").alias("total"))
            .toArrow()
        )
        codebook.destroy()
        totals = np.zeros((len(self.centroids), self._dimensions + 1), object)
        totals[sums["cluster"].to_numpy(), sums["position"].to_numpy()] = [
            *map(int, sums["total"].to_pylist())
        ]
        new_centroids = self.centroids.copy()
        non_empty = totals[:, -1] > 0
        new_centroids[non_empty] = totals[non_empty, :-1] // totals[non_empty, -1:]
        return new_centroids

    def assign(self, embeddings: DataFrame | None = None) -> DataFrame:
        """Return ``vec_id, cluster, distance, n_measured`` for each valid vector, using the training data by default.

        Ties are broken by lowest ``cluster``. ``distance`` is the squared distance, or null if it overflows int64; the
        assignment is exact either way. ``n_measured`` is the number of centroid distances computed after pruning.
        """
        vectors_df = (
            self._vectors.rows if embeddings is None else self._quantised(embeddings)
        )
        if embeddings is not None and not len(self.centroids):
            raise ValueError("A clustering without centroids cannot assign vectors.")
        assign_fn = partial(
            _assign_clusters, self._context.broadcast(Codebook(self.centroids))
        )
        return map_batches(
            vectors_df,
            assign_fn,
            "vec_id long, cluster int, distance long, n_measured int",
        )

    def centroid_table(self) -> DataFrame:
        """Return ``cluster, centroid`` rows, with centroids in quantised units."""
        cluster_ids = np.arange(len(self.centroids), dtype=np.int32)
        table = pa.table(
            {"cluster": cluster_ids, "centroid": matrix_to_lists(self.centroids)}
        )
        return self._vectors.rows.sparkSession.createDataFrame(table)

    def release(self) -> None:
        """Release the materialized training vectors. Other DataFrames can still be passed to :meth:`assign`."""
        self._vectors.release()


def compute_inertia(assigned_df: DataFrame) -> DataFrame:
    """Sum squared distances per cluster and overall, returning ``cluster, cluster_size, cluster_inertia, inertia``.

    Sums that overflow int64 are null.
    """
    decimal_sum = F.sum(F.col("distance").cast("decimal(28)"))
    inertia = F.when(F.count("distance") == F.count("*"), decimal_sum.try_cast("long"))
    stats_df = assigned_df.groupBy("cluster").agg(
        F.count("*").alias("cluster_size"), inertia.alias("cluster_inertia")
    )
    return stats_df.withColumn("inertia", assigned_df.agg(inertia).scalar())
