"""Point queries against their DuckDB statements, on the regular and the odd tables."""

from __future__ import annotations

import numpy as np
import pytest
from conftest import assert_same

from tessera.catalog import points
from tessera.operators import geometry as geo

CASES = [
    (points.nearest_center, points.NEAREST_CENTER_SQL),
    (points.center_distances, points.CENTER_DISTANCES_SQL),
    (points.cluster_summary, points.CLUSTER_SUMMARY_SQL),
    (points.farthest_point, points.FARTHEST_POINT_SQL),
    (points.kcenter_objective, points.KCENTER_OBJECTIVE_SQL),
    (points.objective_by_z, points.OBJECTIVE_BY_Z_SQL),
    (points.outlier_points, points.OUTLIER_POINTS_SQL),
    (points.uncovered_points, points.UNCOVERED_POINTS_SQL),
    (points.uncovered_weight, points.UNCOVERED_WEIGHT_SQL),
    (points.kmeans_cost, points.KMEANS_COST_SQL),
    (points.kmedian_cost, points.KMEDIAN_COST_SQL),
    (points.radius_join, points.RADIUS_JOIN_SQL),
    (points.ball_weights, points.BALL_WEIGHTS_SQL),
    (points.heaviest_ball, points.HEAVIEST_BALL_SQL),
    (points.closest_pair, points.CLOSEST_PAIR_SQL),
    (points.duplicate_point_groups, points.DUPLICATE_POINT_GROUPS_SQL),
    (points.initial_radius, points.INITIAL_RADIUS_SQL),
    (points.point_set_profile, points.POINT_SET_PROFILE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf001, odd, query, sql):
    for folder in (sf001, odd):
        assert_same(query(spark, folder), folder, sql)


def test_ball_weights_join_groups_and_not_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(5)
    coords = np.concatenate([rng.normal(size=(1500, 2)), np.ones((300, 2)), rng.normal(0, 1e6, size=(20, 2))])
    weights = rng.integers(0, 5, len(coords))
    inside = np.sqrt(((coords[:, None] - coords[None]) ** 2).sum(2)) <= 2.0
    joined, join = [], geo.radius_join
    monkeypatch.setattr(geo, "radius_join", lambda *a, **more: joined.append(join(*a, **more)) or joined[0])
    rows = [(i, p.tolist(), int(w)) for i, (p, w) in enumerate(zip(coords, weights, strict=True))]
    got = geo.ball_weights(spark.createDataFrame(rows, "id long, coords array<double>, weight long"), 2, 2.0).collect()
    want = [(i, int(w), int(n)) for i, (w, n) in enumerate(zip(inside @ weights, inside.sum(1), strict=True))]
    assert sorted(map(tuple, got)) == want
    assert joined[0].count() < inside.sum() / 10


def test_closest_pair_joins_within_a_short_distance(spark, tmp_path, monkeypatch):
    rng = np.random.default_rng(3)
    coords = np.concatenate([rng.normal(size=(3000, 8)), rng.normal(0, 1e5, size=(5, 8))])
    coords[2000] = coords[7] + 1e-4
    rows = [("feat8", i, p.tolist(), 1) for i, p in enumerate(coords)]
    spark.createDataFrame(rows, "dataset string, point_id long, coords array<double>, weight long").write.parquet(str(tmp_path / "point_vectors.parquet"))
    tried, join = [], geo.radius_join
    monkeypatch.setattr(geo, "radius_join", lambda left, right, dim, radius, **more: tried.append(radius) or join(left, right, dim, radius, **more))
    found = points.closest_pair_of(spark, str(tmp_path), "feat8").collect()
    assert [(r.left_id, r.right_id) for r in found] == [(7, 2000)]
    assert len(tried) == 1 and tried[0] < 3
