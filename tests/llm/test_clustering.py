"""k-means against plain assignment of every vector in every round."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from offersieve.llm import clustering

from ..conftest import data_dir


def plain_clusters(rows, k=40, rounds=5):
    """(vec_id, cluster, distance) and centroids from all distances between vectors and centroids."""
    kept = {}
    for vec_id, values in rows:
        if values is not None and len(values) == 64 and all(v is not None and np.isfinite(v) for v in values):
            kept[vec_id] = [int(np.floor(float(v) * 256)) for v in values]
    ids = sorted(kept, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    vectors = np.array([kept[i] for i in ids])
    centroids = vectors[:k].copy()
    for moved in range(rounds + 1):
        squares = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        cluster = squares.argmin(axis=1)
        if moved < rounds:
            for c in set(cluster.tolist()):
                own = vectors[cluster == c]
                centroids[c] = own.sum(axis=0) // len(own)
    return ids, cluster, squares.min(axis=1), centroids


def test_corpus_clusters_equal_plain_assignment(spark):
    folder = data_dir("odd")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()]
    ids, cluster, distance, centroids = plain_clusters(rows)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    inertia = np.bincount(cluster, distance, len(centroids)).astype(int).tolist()
    want = {(i, c, d, inertia[c], sum(inertia), digests[c]) for i, c, d in zip(ids, cluster.tolist(), distance.tolist())}
    got = clustering.corpus_clusters(spark, folder)
    assert got.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert {tuple(r) for r in got.collect()} == want and len(want) > 400


@pytest.mark.parametrize("seed", range(20))
def test_no_vector_comes_nearer_than_the_bounds_allow(seed):
    rng = np.random.default_rng(seed)
    k, dimensions = 6, 5
    before = rng.integers(-500, 500, (k, dimensions))
    after = before + rng.integers(-200, 200, (k, dimensions)) * rng.integers(0, 2, (k, 1))
    radius = rng.uniform(0, 400, k)
    loosened = clustering.loosening(before, after, radius)
    moves = np.linalg.norm(after - before, axis=1)
    for c in range(k):
        way = rng.normal(size=(3000, dimensions))
        points = before[c] + way / np.linalg.norm(way, axis=1)[:, None] * radius[c] * rng.uniform(0, 1, (3000, 1)) ** 0.2
        for other in set(range(k)) - {c}:
            nearer = np.linalg.norm(points - before[other], axis=1) - np.linalg.norm(points - after[other], axis=1)
            assert nearer.max() <= loosened[c] + 1e-6
    assert (loosened <= moves.max()).all()


def test_a_sphere_that_no_centroid_heads_for_keeps_its_bound():
    before = np.array([[0, 0], [100, 0]])
    assert clustering.loosening(before, np.array([[0, 0], [150, 0]]), np.array([10.0, 0]))[0] == 0
    sideways = clustering.loosening(before, np.array([[0, 0], [100, 50]]), np.array([10.0, 0]))[0]
    assert 0 <= sideways < 10


@pytest.mark.parametrize(
    "vectors",
    [
        [],
        [None, [], [1.0], [None] * 64, [float("nan")] * 64],
        [[1.0] * 64] * 5 + [[-2.5] * 64],
        [[1e30] * 64, [-1e30] * 64, [0.5] * 64],
    ],
)
def test_odd_vectors(spark, vectors):
    # other columns may have any name
    table = spark.createDataFrame([(i, v, 9) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, cluster int")
    found, centroids = clustering.cluster_vectors(table, clusters=4, rounds=2)
    whole = [i for i, v in enumerate(vectors) if v and len(v) == 64 and None not in v and v[0] == v[0]]
    rows = found.collect()
    assert sorted(r.vec_id for r in rows) == whole and len(centroids) == min(4, len(whole))
    assert all(r.distance == 0 for r in rows)
