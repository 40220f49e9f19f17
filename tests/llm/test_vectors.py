import math

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from patentloom.llm import queries, vectors
from patentloom.llm.definitions import EMBEDDING_GROUPS_SQL
from patentloom.llm.vectors import (
    LshTables,
    find_similar_vectors,
    max_hamming_distance,
    estimate_distance_histogram,
)
from tests.checks import to_multiset
from tests.llm.corpus import create_documents_df

SCHEMA = "vec_id long, embedding array<double>"


def test_clusters_spanning_multiple_tiles_match_reference_sql(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(vectors, "BLOCK_VECTORS", 16)
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(60, 32))[np.r_[[0] * 150, rng.integers(60, size=200)]]
    points = (
        centroids + rng.normal(size=centroids.shape) * rng.uniform(0, 0.35, (350, 1))
    ).astype(np.float32)
    table = pa.table(
        {
            "vec_id": rng.permutation(370),
            "embedding": list(np.vstack([points, points[140:160]])),
        }
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    expected = (
        duckdb.connect()
        .register("embeddings", table)
        .sql(EMBEDDING_GROUPS_SQL)
        .fetchall()
    )
    assert to_multiset(queries.embedding_groups(spark, str(tmp_path))) == to_multiset(
        expected
    )


def test_links_pairs_just_above_threshold_and_none_below(spark):
    rng, rows = np.random.default_rng(1), []
    for pair in range(1200):
        base, orthogonal = np.linalg.qr(rng.normal(size=(64, 2)))[0].T
        cosine = 0.950001 if pair < 1000 else 0.949999
        rows += [
            (2 * pair, base.tolist()),
            (
                2 * pair + 1,
                (3 * (cosine * base + math.sqrt(1 - cosine**2) * orthogonal)).tolist(),
            ),
        ]
    linked_ids = [
        row.vec_id
        for row in find_similar_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
        if row.n_links
    ]
    assert len(linked_ids) >= 0.995 * 2000 and max(linked_ids) < 2000


def test_lsh_tuning_uses_more_projections_for_larger_inputs():
    small, large = (
        LshTables.tuned(0.95, 0.999, {math.sqrt(2): count}) for count in (10**4, 10**9)
    )
    assert large.projections > small.projections


def test_anisotropic_vectors_use_more_lsh_tables_and_preserve_recall(spark):
    rng = np.random.default_rng(2)
    isotropic = rng.normal(size=(1000, 64))
    anisotropic = isotropic + 1.5
    isotropic_lsh, anisotropic_lsh = (
        LshTables.tuned(
            0.95, 0.999, estimate_distance_histogram(pa.array(list(points)), 1000, 0.95)
        )
        for points in (isotropic, anisotropic)
    )
    assert anisotropic_lsh.count > 3 * isotropic_lsh.count

    points = np.vstack(
        [anisotropic, anisotropic[:300] + rng.normal(0, 0.55, (300, 64))]
    )
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    expected = (unit_vectors @ unit_vectors.T >= 0.95).sum(axis=1) - 1
    rows = sorted(
        find_similar_vectors(
            spark.createDataFrame(list(enumerate(points.tolist())), SCHEMA)
        ).collect()
    )
    link_counts = np.array([row.n_links for row in rows])
    assert (
        link_counts <= expected
    ).all() and link_counts.sum() >= 0.99 * expected.sum() > 200


def test_sketches_prune_dissimilar_anisotropic_vectors_before_shuffle(
    spark, monkeypatch
):
    row_counts, map_tiles = {}, vectors.map_tiles

    def map_tiles_spy(df, *args):
        row_counts["vectors" if "vector" in df.columns else "sketches"] = df.count()
        return map_tiles(df, *args)

    monkeypatch.setattr(vectors, "map_tiles", map_tiles_spy)
    points = np.random.default_rng(3).normal(size=(8000, 64)) + 1.5
    result_df = find_similar_vectors(
        spark.createDataFrame(
            pa.table({"vec_id": np.arange(8000), "embedding": list(points)})
        )
    )
    assert result_df.filter("kept AND n_links = 0").count() == len(points)
    assert row_counts["vectors"] < len(points) < row_counts["sketches"] / 10


def test_max_hamming_distance_matches_binomial_quantile():
    distances = np.random.default_rng(4).binomial(
        512, math.acos(0.95) / math.pi, 1_000_000
    )
    assert (
        max_hamming_distance(0.95, 0.01)
        == np.quantile(distances, 0.99)
        < max_hamming_distance(0.95, 1e-5)
    )


def test_cosine_threshold_is_inclusive(spark):
    rows = [(1, [1.0, 0.0, 0.0, 0.0]), (2, [1.0, 1.0, 1.0, 1.0])]
    assert to_multiset(
        find_similar_vectors(create_documents_df(spark, rows, SCHEMA), 0.5)
    ) == to_multiset([(1, 1, 1, True), (2, 1, 1, False)])


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (None, [1e-300, 1e-300]),
        (22, [1.0, 1.0, 0.0]),
    ]
    result_df = find_similar_vectors(
        create_documents_df(
            spark, [*enumerate(invalid_vectors), *rows, (None, [-1.0, -1.0])], SCHEMA
        )
    )
    linked_rows = [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (21, 3, 20, False),
        (None, 3, 20, False),
    ]
    assert to_multiset(result_df) == to_multiset(
        linked_rows + [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 22, None)]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_similar_vectors(create_documents_df(spark, [], SCHEMA)).count() == 0
