"""Centroid clustering against a plain calculation in integers."""

import hashlib

import numpy as np
import pytest

from requestflow.llm.centroids import cluster_vectors, nearest_centroids, simplex


def plain_clusters(ids, whole, clusters, rounds):
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"2:{ids[i]}".encode()).hexdigest())
    centroids = whole[order[:clusters]]
    for left in range(rounds, -1, -1):
        distance = ((whole[:, None] - centroids[None]) ** 2).sum(2)
        nearest = distance.argmin(1)
        if left:
            means = [whole[nearest == c].sum(0) // max(1, (nearest == c).sum()) for c in range(len(centroids))]
            centroids = np.where(np.bincount(nearest, minlength=len(centroids))[:, None] > 0, means, centroids)
    return nearest, distance.min(1), centroids


@pytest.mark.parametrize("spread", [0.02, 1.0])
def test_clusters_equal_a_plain_calculation(spark, tmp_path, spread):
    draw = np.random.default_rng(1)
    x = draw.normal(size=(6, 8))[draw.integers(0, 6, 300)] + spread * draw.normal(size=(300, 8))
    x[50:60] = x[0]  # repeated vectors tie
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (901, [1.0] * 7), (902, [float("nan")] * 8), (903, [None] * 8), (904, [float("inf")] * 8)]
    table = spark.createDataFrame(rows + odd, "id long, vector array<double>")
    found = cluster_vectors(spark, table, str(tmp_path / "a"), clusters=12, rounds=3, length=8, pivots=5).toPandas()
    found = found.sort_values("id")
    nearest, distance, centroids = plain_clusters(range(300), np.floor(256 * x).astype(int), 12, 3)
    assert list(found.id) == list(range(300))
    assert (found.cluster == nearest).all() and (found.distance == distance).all()
    assert (found.inertia == distance.sum()).all()
    assert (found.cluster_inertia == np.bincount(nearest, distance)[nearest]).all()
    text = ",".join(map(str, centroids[nearest[0]].tolist()))
    assert found.centroid_sha256.iloc[0] == hashlib.sha256(text.encode()).hexdigest()


def test_bounds_rule_out_most_centroids_of_clustered_vectors():
    draw = np.random.default_rng(2)
    middles = draw.normal(size=(30, 64)) * 40
    vectors = np.floor(middles[draw.integers(0, 30, 3000)] + draw.normal(size=(3000, 64)) * 8).astype(np.int64)
    base = simplex(vectors[:40], 24)
    _, _, compared = nearest_centroids(vectors, base.apexes(vectors), vectors[:40], base)
    assert compared < 5 * len(vectors)


def test_few_equal_huge_and_no_vectors(spark, tmp_path):
    same = spark.createDataFrame([(1, [0.5, -0.5])] * 3 + [(None, [3e38, 0.0])], "id long, vector array<double>")
    rows = cluster_vectors(spark, same, str(tmp_path / "a"), length=2).collect()
    assert sorted((r.id or 0, r.distance) for r in rows) == [(0, 0), (1, 0), (1, 0), (1, 0)]
    assert cluster_vectors(spark, same.limit(0), str(tmp_path / "b"), length=2).count() == 0
