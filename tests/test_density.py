"""Density clusters against a brute-force search over all pairs of points."""

from __future__ import annotations

import math
import random

import pytest

from tessera.catalog import clustering
from tessera.plans import density


def brute_force(points: list[tuple[int, list[float], int]], eps: float, min_weight: int) -> set[tuple]:
    near = {i: [(math.dist(p, q), j) for j, q, _ in points if math.dist(p, q) <= eps] for i, p, _ in points}
    weight = {i: w for i, _, w in points}
    core = {i for i in near if sum(weight[j] for _, j in near[i]) >= min_weight}
    cluster: dict[int, int] = {}
    for start in sorted(core):
        open_points = [] if start in cluster else [start]
        while open_points:
            point = open_points.pop()
            if point not in cluster:
                cluster[point] = start
                open_points += [j for _, j in near[point] if j in core and j not in cluster]
    rows = {(i, "core", cluster[i]) for i in core}
    for i in set(near) - core:
        around = [pair for pair in near[i] if pair[1] in core]
        rows.add((i, "border", cluster[min(around)[1]]) if around else (i, "noise", None))
    return rows


def frame(spark, points):
    return spark.createDataFrame(points, "id long, coords array<double>, weight long")


@pytest.mark.parametrize("dim, eps, min_weight", [(1, 1.0, 4), (2, 2.0, 9), (2, 0.7, 3), (5, 4.0, 6)])
def test_equals_brute_force(spark, monkeypatch, dim, eps, min_weight):
    monkeypatch.setattr(density, "POINTS_A_PIECE", 7)
    dice = random.Random(dim * 10 + min_weight)
    # Whole and half numbers, so that many distances tie or equal eps; half of all points crowd one spot.
    spots = [[dice.randrange(40) / 2 for _ in range(dim)] for _ in range(150)] + [[dice.gauss(5, 0.2) for _ in range(dim)] for _ in range(150)]
    points = [(7 * i % 1009, spot, dice.randrange(4)) for i, spot in enumerate(spots)]
    found = density.density_clusters(frame(spark, points), dim, eps, min_weight).collect()
    assert len(found) == len(points) and {tuple(r) for r in found} == brute_force(points, eps, min_weight)


def test_chain_border_and_noise(spark):
    points = [(9, [0.0], 1), (4, [1.0], 1), (5, [2.0], 1), (6, [3.0], 1), (1, [4.0], 1), (2, [5.5], 1), (3, [9.0], 1)]
    found = {tuple(r) for r in density.density_clusters(frame(spark, points), 1, 1.0, 3).collect()}
    assert found == {(4, "core", 4), (5, "core", 4), (6, "core", 4), (9, "border", 4), (1, "border", 4), (2, "noise", None), (3, "noise", None)}


def test_no_points(spark):
    assert density.density_clusters(frame(spark, []), 2, 1.0, 1).collect() == []


@pytest.mark.parametrize("dataset, eps, min_weight", [("geo2", 50.0, 100), ("feat8", 4.0, 5)])
def test_table_with_odd_rows(spark, odd, dataset, eps, min_weight):
    points = [(r.id, r.coords, r.weight) for r in clustering._points(spark, odd, dataset).collect()]
    found = clustering.density_clustering_of(spark, odd, dataset, eps, min_weight).collect()
    assert {tuple(r) for r in found} == brute_force(points, eps, min_weight) and len(found) == len(points)
