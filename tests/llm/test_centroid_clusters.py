"""Clusters of vectors against plain loops over all vectors and centroids."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from tessera.llm.centroid_clusters import Centroids, centroid_clusters, hilbert_index


def expected_clusters(rows, k, rounds, size, scale):
    kept = [(i, [math.floor(scale * float(np.float32(x))) for x in v]) for i, v in rows if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    centers = [v for _, v in sorted((r for r in kept if r[0] is not None), key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), i) for i, c in enumerate(centers))

    for _ in range(rounds):
        groups = [[] for _ in centers]
        for _, v in kept:
            groups[nearest(v)[1]].append(v)
        centers = [[sum(column) // len(own) for column in zip(*own, strict=True)] if own else c for own, c in zip(groups, centers, strict=True)]
    found = [(i, *nearest(v)[::-1]) for i, v in kept]
    inertia = [sum(d for _, c, d in found if c == cluster) for cluster in range(len(centers))]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centers]
    return sorted(((i, c, d, inertia[c], sum(inertia), digest[c]) for i, c, d in found), key=repr)


@pytest.mark.parametrize("spread", [0.02, 0.5])
def test_clusters_equal_plain_loops(spark, spread):
    rng = np.random.default_rng(5)
    middles = rng.normal(size=(6, 12))
    rows = [(i, (middles[i % 6] + rng.normal(scale=spread, size=12)).tolist()) for i in range(900)]
    rows += rows[:5] + [(1000 + i, rows[0][1]) for i in range(300)]
    rows += [(2000, None), (2001, []), (2002, [0.5] * 11), (2003, [None] + [0.5] * 11), (2004, [math.nan] * 12), (2005, [math.inf] * 12), (None, [0.25] * 12)]
    table = spark.createDataFrame([(*row, 7) for row in rows], "vec_id long, embedding array<float>, cluster int")
    got = centroid_clusters(table.repartition(5), k=8, rounds=4, size=12).collect()
    assert sorted((tuple(r) for r in got), key=repr) == expected_clusters(rows, 8, 4, 12, 1024)


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert sorted((r.vec_id, r.cluster, r.inertia) for r in centroid_clusters(table, size=2).collect()) == [(1, 0, 0), (2, 0, 0)]
    assert centroid_clusters(table).collect() == []


def test_curve_visits_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    path = cells[np.argsort(hilbert_index(cells, 3))]
    assert sorted(hilbert_index(cells, 3)) == list(range(512))
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_candidates_hold_every_nearest_centroid():
    rng = np.random.default_rng(6)
    ruled_out = 0
    for _ in range(200):
        centroids = Centroids(rng.integers(-1000, 1000, (8, 4)))
        points = rng.integers(-1000, 1000, 4) + rng.integers(-150, 150, (50, 4))
        near = centroids.candidates(points.min(0), points.max(0))
        ruled_out += 8 - len(near)
        assert set(centroids.nearest(points, np.arange(8))[0]) <= set(near)
    assert ruled_out > 800
