"""Clusters equal those of comparing every vector with every centroid."""

from __future__ import annotations

import hashlib

import numpy as np

from cardtier.llm.vector_clusters import LIMIT, cluster_vectors

SCHEMA = "vec_id long, embedding array<double>, cluster int"


def plain_clusters(ids, vectors, clusters, rounds, scale, seed):
    vectors = np.clip(np.floor(scale * np.array(vectors)), -LIMIT, LIMIT).astype(np.int64)
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"{seed}:{ids[i]}".encode()).hexdigest())
    centroids = vectors[order[:clusters]].copy()
    distances = lambda: ((vectors[:, None] - centroids[None])**2).sum(2)
    for _ in range(rounds):
        nearest = distances().argmin(1)
        for k in set(nearest):
            own = vectors[nearest == k]
            centroids[k] = own.sum(0) // len(own)
    found = distances()
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return {i: (int(row.argmin()), int(row.min()), names[row.argmin()]) for i, row in zip(ids, found)}


def test_equals_plain_clustering(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(0, 0.3, (300, 8)).tolist() + [[0.5] * 8] * 40 + [[1e9] + [0.0] * 7]
    rows = [(i, v, 0) for i, v in enumerate(vectors)]
    odd = [(900, None, 0), (901, [0.1] * 7, 0), (902, [0.1] * 7 + [None], 0), (903, [float("nan")] * 8, 0),
           (904, [float("inf")] + [0.0] * 7, 0), (905, [], 0)]
    found = cluster_vectors(spark.createDataFrame(rows + odd, SCHEMA).repartition(3), 12, 3, 8, 256, 2).collect()
    expected = plain_clusters(range(len(vectors)), vectors, 12, 3, 256, 2)
    assert {r.vec_id: (r.cluster, r.distance, r.centroid_sha256) for r in found} == expected
    assert {r.inertia for r in found} == {sum(d for _, d, _ in expected.values())}
    for r in found:
        assert r.cluster_inertia == sum(d for c, d, _ in expected.values() if c == r.cluster)


def test_few_and_no_vectors(spark):
    one = cluster_vectors(spark.createDataFrame([(7, [0.25, 0.5], 0), (7, [0.25, 0.5], 0)], SCHEMA), 40, 2, 2).collect()
    assert [(r.vec_id, r.cluster, r.distance) for r in one] == [(7, 0, 0)] * 2
    assert cluster_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
