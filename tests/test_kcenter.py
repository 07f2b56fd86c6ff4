"""Greedy covering, traversal and coresets on small hand-traced point sets.

The point sets below are small made-up inputs built for these tests; the expected centers,
radii and guesses were traced by hand from the rules of the search.
"""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.catalog import clustering, points
from tessera.operators import geometry as geo
from tessera.plans import kcenter as kc

SEVEN = [(0, 0), (1, 0), (0, 1), (10, 0), (11, 0), (10, 1), (100, 0)]

CASES = [
    # points, weights, k, z, alpha, first r, last r, guesses, center ids, objective
    (SEVEN, None, 2, 1, 0.0, 0.5, 0.5, 1, [0, 3], 1.0),
    (SEVEN, None, 2, 0, 0.0, 0.5, 4.0, 4, [0, 6], 11.0),
    (SEVEN, None, 2, 0, 2.0, 0.5, 2.0, 3, [1, 6], 10.0),
    (SEVEN, {6: 5}, 2, 3, 0.0, 0.5, 0.5, 1, [6, 0], 1.0),
    ([(0, 0), (2, 0), (-3, 0)], None, 1, 0, 0.0, 1.0, 2.0, 2, [0], 3.0),
    ([(0, 0), (2, 0), (3, 0)], None, 1, 0, 0.0, 1.0, 1.0, 1, [1], 2.0),
    ([(0, 0), (1, 0)], None, 2, 0, 0.0, 0.5, 0.5, 1, [0], 1.0),
    ([(0, 0), (0, 0), (0, 0), (1, 0), (100, 0)], None, 2, 0, 0.0, 0.5, 0.5, 1, [0, 4], 1.0),
]


def _frame(spark, pts, weights=None):
    rows = [(i, i, [float(x) for x in p], (weights or {}).get(i, 1)) for i, p in enumerate(pts)]
    return spark.createDataFrame(rows, "ord BIGINT, id BIGINT, coords ARRAY<DOUBLE>, weight BIGINT")


@pytest.mark.parametrize("case", CASES)
@pytest.mark.parametrize("route", ["distributed", "in_task"])
def test_search(spark, case, route):
    pts, weights, k, z, alpha, r0, r1, guesses, ids, objective = case
    df = _frame(spark, pts, weights)
    if route == "distributed":
        result = kc.greedy_cover(df, 2, k, z, alpha)
    else:
        result = kc.local_search(df, 2, k, z, alpha)
    assert [pid for _, pid, _ in result.centers] == ids
    assert (result.initial_radius, result.final_radius, result.guesses) == (r0, r1, guesses)
    score = geo.kcenter_objective(df, 2, kc.center_list(result), z).collect()[0]
    assert score["objective"] == pytest.approx(objective)


def test_objective_cases(spark):
    # distances 1, 10, 2 and 5, 10, 1 with z = 1; 3, 4 with z = 2 leaves nothing
    for dists, z, want in [([1, 10, 2], 1, 2.0), ([5, 10, 1], 1, 5.0), ([3, 4], 2, 0.0)]:
        df = spark.createDataFrame([(float(d),) for d in dists], "distance DOUBLE")
        assert geo.kth_largest(df, "distance", z).collect()[0][0] == want


def test_coreset_and_two_rounds(spark):
    df = _frame(spark, SEVEN).select("id", "coords")
    coreset = kc.weighted_coreset(df, 2, 2, 1, 1).orderBy("center_rank").collect()
    assert [r["id"] for r in coreset] == [0, 6, 4, 5]
    assert [r["weight"] for r in coreset] == [3, 1, 2, 1]
    result = kc.kcenter_outliers(df, 2, 2, 1, 1, 2.0)
    assert [pid for _, pid, _ in result.centers] == [0, 4]
    assert result.initial_radius == pytest.approx(math.sqrt(2) / 2)
    assert result.guesses == 1


@pytest.mark.parametrize("at_once", [1, 40, 1024])
def test_coreset_routes_agree(spark, odd, monkeypatch, at_once):
    pts = clustering._points(spark, odd, "geo2").select("id", "coords").persist()
    # Whole coordinates make many distances equal, and a bucket of its own has one spot only.
    pts = pts.withColumn("coords", F.when(F.col("id") % 3 == 0, F.array(F.lit(1.0), F.lit(1.0))).otherwise(F.transform("coords", lambda x: F.round(x / 400))))
    in_task = sorted(map(tuple, kc.weighted_coreset(pts, 2, 3, 5, 3).collect()))
    monkeypatch.setattr(kc, "MAX_TASK_COORDS", 0)
    monkeypatch.setattr(kc, "FARTHEST_AT_ONCE", at_once)
    spread = sorted(map(tuple, kc.weighted_coreset(pts, 2, 3, 5, 3).collect()))
    assert in_task == spread
    assert len(in_task) == 1 + 9 + 9 and sum(r[4] for r in in_task) == pts.count()


def test_farthest_first_gaps_do_not_grow(spark, sf001):
    from tessera.catalog import clustering

    rows = clustering.farthest_first(spark, sf001).orderBy("center_rank").collect()
    gaps = [r["gap"] for r in rows[1:]]
    assert rows[0]["gap"] is None
    assert gaps == sorted(gaps, reverse=True)
    first = spark.read.parquet(f"{sf001}/point_vectors.parquet").where(F.col("dataset") == "geo2")
    assert rows[0]["id"] <= first.agg(F.max("point_id")).collect()[0][0]


def test_kmedian_is_near_the_planted_centers(spark, sf001):
    given = points.kmedian_cost_of(spark, sf001, "feat8", "feat8_near").first()["cost"]
    found = sum(r.cost for r in clustering.kmedian_clustering(spark, sf001).collect())
    assert found <= 1.1 * given


def test_best_of_random_starts(spark, odd):
    points = {r.id: r.coords for r in clustering._points(spark, odd, "feat8").collect()}
    rows = clustering.kcenter_best_start_of(spark, odd, "feat8", 4, 5, runs=3, seed=2).collect()
    assert [r.run for r in rows] == [0, 1, 2] and len({tuple(r.center_ids) for r in rows}) > 1
    for r in rows:
        gaps = sorted((min(math.dist(p, points[c]) for c in r.center_ids) for p in points.values()), reverse=True)
        assert math.isclose(r.objective, gaps[5])
        assert r.objective <= 11 * r.final_radius + r.coreset_radius
        assert r.final_radius == r.initial_radius * 2 ** (r.guesses - 1)
    assert [r.run for r in rows if r.is_best] == [min(rows, key=lambda r: (r.objective, r.run)).run]
    assert clustering.kcenter_best_start_of(spark, odd, "feat8", 4, 5, runs=3, seed=2).collect() == rows


@pytest.mark.parametrize(("k", "z", "alpha"), [(3, 0, 0.0), (4, 6, 0.0), (4, 6, 2.0), (2, 40, 0.0)])
def test_search_equals_a_plain_one_without_weighing_hopeless_guesses(spark, monkeypatch, k, z, alpha):
    rng = np.random.default_rng(k + z)
    pts = np.concatenate([rng.normal(size=(200, 3)), rng.normal(60, 1, size=(150, 3)), rng.integers(0, 3, (40, 3)), rng.normal(0, 900, size=(12, 3))])
    weights = rng.integers(0, 4, len(pts))
    dist = np.sqrt(((pts[:, None] - pts[None]) ** 2).sum(2))
    first = dist[: k + z + 1, : k + z + 1]
    r, guesses = first[first > 0].min() / 2, 1
    while True:
        left, centers = np.ones(len(pts), bool), []
        while len(centers) < k and weights[left].sum() > 0:
            balls = np.where(left, (dist <= (1 + 2 * alpha) * r) @ (weights * left), -1)
            centers.append(int(balls.argmax()))
            left &= (dist[centers[-1]] >= (3 + 4 * alpha) * r) & (np.arange(len(pts)) != centers[-1])
        if weights[left].sum() <= z:
            break
        r, guesses = 2 * r, guesses + 1
    searched = []
    plain = kc._greedy_centers
    monkeypatch.setattr(kc, "_greedy_centers", lambda *a: searched.append(a[3]) or plain(*a))
    table = _frame(spark, pts.tolist(), dict(enumerate(weights.tolist())))
    result = kc.greedy_cover(table, 3, k, z, alpha)
    assert [c[1] for c in result.centers] == centers and result.guesses == guesses
    assert math.isclose(result.final_radius, r) and len(searched) < guesses
    monkeypatch.setattr(kc, "MAX_LOCAL_POINTS", 0)
    assert kc.greedy_cover(table, 3, k, z, alpha) == result == kc.local_search(table, 3, k, z, alpha)


@pytest.mark.parametrize("in_task", [True, False])
def test_coreset_knows_how_far_its_points_lie(spark, monkeypatch, in_task):
    if not in_task:
        monkeypatch.setattr(kc, "MAX_TASK_COORDS", 0)
    coreset = kc.weighted_coreset(_frame(spark, SEVEN).select("id", "coords"), 2, 1, 0, 2).collect()
    for r in coreset:
        others = [c.coords for c in coreset if c.bucket == r.bucket]
        gaps = [[math.dist(p, c) for c in others] for i, p in enumerate(SEVEN) if i % 2 == r.bucket]
        assert r.reach == max(g[others.index(r.coords)] for g in gaps if min(g) == g[others.index(r.coords)])
