import hashlib
import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from patentloom.llm import queries
from patentloom.llm.centroid_search import Codebook
from patentloom.llm.clustering import KMeansModel, compute_inertia
from patentloom.llm.definitions import EMBEDDING_CLUSTERS_SQL
from tests.checks import to_multiset
from tests.llm.corpus import create_documents_df

SCHEMA = "vec_id long, embedding array<double>"


def nearest(vector: list[int], centroids: list[list[int]]) -> tuple[int, int]:
    distances = [
        sum((x - c) ** 2 for x, c in zip(vector, centroid, strict=True))
        for centroid in centroids
    ]
    return distances.index(min(distances)), min(distances)


def k_means(rows: list[tuple], n_clusters: int, n_iterations: int) -> tuple[list, list]:
    vectors = [
        (vec_id, [math.floor(256 * x) for x in embedding]) for vec_id, embedding in rows
    ]
    hash_ordered = sorted(
        vectors,
        key=lambda row: (
            row[0] is None,
            hashlib.sha256(f"0:{row[0]}".encode()).digest(),
            row[1],
        ),
    )
    centroids = [vector for _, vector in hash_ordered[:n_clusters]]
    for _ in range(n_iterations):
        clusters = [[] for _ in centroids]
        for _, vector in vectors:
            clusters[nearest(vector, centroids)[0]].append(vector)
        centroids = [
            [sum(x) // len(x) for x in zip(*cluster)] or prev
            for cluster, prev in zip(clusters, centroids)
        ]
    return centroids, [
        (vec_id, *nearest(vector, centroids)) for vec_id, vector in vectors
    ]


@given(st.data(), st.integers(1, 5), st.sampled_from([2, 100, 2**26, 2**62]))
def test_centroid_search_matches_full_scan_including_ties_and_large_values(
    data, dim, max_abs
):
    matrices = st.lists(
        st.lists(st.integers(-max_abs, max_abs), min_size=dim, max_size=dim),
        min_size=1,
        max_size=12,
    )
    centroids = data.draw(matrices)
    vectors = data.draw(matrices)
    result = Codebook(np.array(centroids)).nearest(np.array(vectors))
    assert [*zip(result.cluster, result.distance)] == [
        nearest(vector, centroids) for vector in vectors
    ]


def test_centroid_search_prunes_by_mean_and_deviation():
    by_mean = Codebook(np.array([[mean] * 4 for mean in range(0, 1000, 10)])).nearest(
        np.array([[502] * 4])
    )
    assert (by_mean.cluster[0], by_mean.distance[0], by_mean.measured[0]) == (50, 16, 1)
    by_deviation = Codebook(
        np.array([[std, -std] for std in range(0, 1000, 10)])
    ).nearest(np.array([[2, -2]]))
    assert (
        by_deviation.cluster[0],
        by_deviation.distance[0],
        by_deviation.measured[0],
    ) == (0, 8, 1)


def test_tie_at_mean_bound_resolves_to_lowest_cluster_id():
    assert (
        Codebook(np.array([[1, 1], [-1, -1], [1, -1]]))
        .nearest(np.array([[0, 0]]))
        .cluster[0]
        == 0
    )


def test_embedding_clusters_match_reference_sql(spark, sample_dir, sample_database):
    expected = sample_database.sql(EMBEDDING_CLUSTERS_SQL)
    result_df = queries.embedding_clusters(spark, sample_dir)
    assert result_df.columns == expected.columns and to_multiset(
        result_df
    ) == to_multiset(expected.fetchall())


@pytest.mark.parametrize("partitions", [1, 7])
def test_kmeans_matches_brute_force_with_duplicates_and_empty_clusters(
    spark, partitions
):
    points = np.random.default_rng(0).normal(size=(120, 3)).tolist()
    rows = [*enumerate(points + [points[0]] * 120), (5, points[5]), (None, points[6])]
    model = KMeansModel(
        create_documents_df(spark, rows, SCHEMA).repartition(partitions),
        12,
        3,
        rounds=2,
    )
    centroids, assignments = k_means(rows, 12, 2)
    assert (
        model.centroids.tolist() == centroids
        and len({cluster for _, cluster, _ in assignments}) < 12
    )
    assert to_multiset(model.assign().drop("n_measured")) == to_multiset(assignments)


def test_kmeans_handles_invalid_embeddings_and_distance_overflow(spark):
    invalid_embeddings = [
        None,
        [],
        [1.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        *enumerate(invalid_embeddings),
        (10, [-0.001, 0.0]),
        (11, [0.0, 0.004]),
        (11, [0.0, 0.004]),
    ]
    model = KMeansModel(create_documents_df(spark, rows, SCHEMA), 1, 2)
    assert model.centroids.tolist() == [[-1, 0]]
    assert to_multiset(model.assign()) == to_multiset(
        [(10, 0, 0, 1), (11, 0, 2, 1), (11, 0, 2, 1)]
    )
    assert to_multiset(compute_inertia(model.assign())) == to_multiset([(0, 3, 4, 4)])

    outliers_df = model.assign(
        create_documents_df(spark, [(1, [2.0**23, 0.0]), (2, [1e300, 0.0])], SCHEMA)
    )
    assert to_multiset(outliers_df) == to_multiset(
        [(1, 0, (2**31 + 1) ** 2, 1), (2, 0, None, 1)]
    )
    assert to_multiset(compute_inertia(outliers_df)) == to_multiset(
        [(0, 2, None, None)]
    )


def test_large_vector_components_are_averaged_without_precision_loss(spark):
    rows = [(vec_id, [2.0**53 + 2 * vec_id, -1.0]) for vec_id in range(9)]
    assert (
        KMeansModel(create_documents_df(spark, rows, SCHEMA), 2, 2).centroids.tolist()
        == k_means(rows, 2, 5)[0]
    )


def test_handles_empty_table_and_rejects_too_many_centroids(spark, tmp_path):
    create_documents_df(spark, [], SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert queries.embedding_clusters(spark, str(tmp_path)).count() == 0
    with pytest.raises(ValueError, match="components"):
        KMeansModel(create_documents_df(spark, [], SCHEMA), 10**6, 64)
