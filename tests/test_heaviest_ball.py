"""Heaviest balls and their bounds against distances between all points."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.operators import heaviest_ball as heaviest_ball_module
from tessera.operators.heaviest_ball import Grid, cell_sums, heaviest_ball
from tessera.operators.leaves import Leaves, with_leaves


@pytest.mark.parametrize(("dim", "radius"), [(1, 0.3), (2, 0.05), (2, 1.0), (2, 30.0), (3, 0.8), (5, 2.0)])
def test_heaviest_ball_equals_all_pairs(spark, dim, radius):
    rng = np.random.default_rng(dim)
    points = np.concatenate([rng.normal(size=(500, dim)), rng.normal(5, 0.1, size=(500, dim)), np.ones((400, dim)), rng.integers(0, 4, (300, dim))])
    weights = rng.integers(0, 5, len(points))
    squares = np.zeros((len(points), len(points)))
    for axis in range(dim):
        squares += (points[:, None, axis] - points[None, :, axis]) ** 2
    balls = (np.sqrt(squares) <= radius) @ weights
    order = rng.permutation(len(points))
    rows = [(int(o), 7000 + i, p.tolist(), int(w)) for i, (o, p, w) in enumerate(zip(order, points, weights, strict=True))]
    table = spark.createDataFrame(rows, "ord long, id long, coords array<double>, weight long").repartition(4)
    grid = Grid.over(points.min(0), points.max(0), radius)
    sums = cell_sums(table, grid)
    best = min(np.flatnonzero(balls == balls.max()), key=lambda i: order[i])
    assert sums[1].sum() == weights.sum()
    assert heaviest_ball(table, grid, sums, radius, dim) == (order[best], 7000 + best, tuple(points[best]))
    assert grid.bounds(sums[1], radius, False)[1].max() >= balls.max()


def test_balls_around_whole_clusters_need_no_weighing(spark, monkeypatch):
    rng = np.random.default_rng(1)
    points = np.concatenate([rng.normal(size=(300, 8)), rng.normal(1000, 1, size=(400, 8))])
    table = with_leaves(spark.createDataFrame([(i, i, p.tolist(), 1) for i, p in enumerate(points)], "ord long, id long, coords array<double>, weight long"), "ord").persist()
    monkeypatch.setattr(heaviest_ball_module, "_weighed", None)
    leaves = Leaves.of(table, 8)
    assert heaviest_ball(table, leaves, cell_sums(table, leaves), 100.0, 8)[0] == 300


@pytest.mark.parametrize("radius", [0.5, 2.5, 8.0])
def test_leaves_find_the_heaviest_ball_in_all_dimensions(spark, radius):
    rng = np.random.default_rng(2)
    points = np.concatenate([rng.normal(size=(900, 6)), rng.normal(4, 0.3, size=(900, 6)), np.ones((300, 6)), rng.normal(0, 500, size=(20, 6))])
    balls = (np.sqrt(((points[:, None] - points[None]) ** 2).sum(2)) <= radius).sum(1)
    rows = [(i, i, p.tolist(), 1) for i, p in enumerate(points)]
    table = with_leaves(spark.createDataFrame(rows, "ord long, id long, coords array<double>, weight long"), "ord").persist()
    leaves = Leaves.of(table, 6)
    assert heaviest_ball(table, leaves, cell_sums(table, leaves), radius, 6)[0] == balls.argmax()


@pytest.mark.parametrize("radius", [3.0, 60.0, 700.0])
def test_only_points_on_the_edge_are_compared(spark, monkeypatch, radius):
    rng = np.random.default_rng(3)
    points = np.concatenate([rng.normal(size=(900, 3)), rng.normal(50, 1, size=(600, 3)), rng.normal(0, 500, size=(40, 3))])
    balls = (np.sqrt(((points[:, None] - points[None]) ** 2).sum(2)) <= radius).sum(1)
    rows = [(i, i, p.tolist(), 1) for i, p in enumerate(points)]
    table = with_leaves(spark.createDataFrame(rows, "ord long, id long, coords array<double>, weight long"), "ord").persist()
    leaves = Leaves.of(table, 3)
    batches = heaviest_ball(table, leaves, cell_sums(table, leaves), radius, 3)
    monkeypatch.setattr(heaviest_ball_module, "_weighed", None)
    assert heaviest_ball(table, leaves, cell_sums(table, leaves), radius, 3) == batches and batches[0] == balls.argmax()
    monkeypatch.undo()
    monkeypatch.setattr(heaviest_ball_module, "EDGE_POINTS", -1)
    assert heaviest_ball(table, leaves, cell_sums(table, leaves), radius, 3) == batches


@pytest.mark.parametrize("radius", [0.7, 2.0])
def test_many_points_on_the_edge_are_compared_by_blocks(spark, monkeypatch, radius):
    rng = np.random.default_rng(4)
    points = np.concatenate([rng.normal(size=(1500, 4)), rng.normal(9, 1, size=(1200, 4)), np.ones((400, 4)), rng.normal(0, 500, size=(20, 4))])
    weights = rng.integers(0, 4, len(points))
    balls = (np.sqrt(((points[:, None] - points[None]) ** 2).sum(2)) <= radius) @ weights
    rows = [(i, i, p.tolist(), int(w)) for i, (p, w) in enumerate(zip(points, weights, strict=True))]
    table = with_leaves(spark.createDataFrame(rows, "ord long, id long, coords array<double>, weight long"), "ord").persist()
    leaves = Leaves.of(table, 4)
    passes, weighed = [], heaviest_ball_module._weighed
    monkeypatch.setattr(heaviest_ball_module, "_weighed", lambda *a: passes.append(1) or weighed(*a))
    for name, value in {"EDGE_POINTS": -1, "FIRST_CANDIDATES": 5, "CANDIDATES_AT_ONCE": 5, "LEAST_BLOCK": 300}.items():
        monkeypatch.setattr(heaviest_ball_module, name, value)
    assert heaviest_ball(table, leaves, cell_sums(table, leaves), radius, 4)[0] == balls.argmax()
    assert len(passes) == 1
