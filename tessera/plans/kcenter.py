"""k-center clustering: farthest-first traversal, weighted coresets and greedy covering with outliers.

The driver steers short loops and holds only what the loops decide: at most k (or k+z+1 per
bucket) centers and a few scalars. Every pass over the points is a Spark job over a persisted
DataFrame: centers enter the plan as literal expressions (or as a small broadcast table with one
row per bucket), and each step ends in a global or per-bucket argmax, so only one row per
bucket ever reaches the driver.

Ordering and ties follow one rule everywhere: an ``ord`` column gives the point order (point id
for a whole data set, (bucket, rank) for a coreset), and the earliest point wins every tie.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.vectors import array_squared_distance
from tessera.operators import geometry as geo
from tessera.operators.components import settled
from tessera.operators.heaviest_ball import cell_sums, heaviest_ball, points_inside
from tessera.operators.leaves import Leaves, coordinates, with_leaves
from tessera.operators.ordering import top_rows_per_group

# Rows fetched to find the first distinct points before switching to a distributed dedupe.
_FIRST_FETCH_ROUNDS = 2


@dataclass
class SearchResult:
    """Outcome of the greedy covering search."""

    centers: list[tuple[int, int, tuple[float, ...]]] = field(default_factory=list)  # (ord, id, coords)
    initial_radius: float = 0.0
    final_radius: float = 0.0
    guesses: int = 0


def _key(coords: Sequence[float]) -> tuple[float, ...]:
    return tuple(float(v) + 0.0 for v in coords)


def first_distinct_points(
    points: DataFrame, m: int, order_col: str = "id"
) -> list[tuple[int, tuple[float, ...]]]:
    """The first ``m`` points in ``order_col`` order, skipping repeats of earlier coordinates.

    A short top-n read usually suffices; when repeats dominate, a distributed dedupe keeps the
    earliest point of every coordinate vector instead, so nothing unbounded reaches the driver.
    """
    fetch = 2 * m + 16
    for _ in range(_FIRST_FETCH_ROUNDS):
        rows = points.orderBy(order_col).select(order_col, "coords").limit(fetch).collect()
        taken: list[tuple[int, tuple[float, ...]]] = []
        seen: set[tuple[float, ...]] = set()
        for r in rows:
            key = _key(r["coords"])
            if key in seen:
                continue
            seen.add(key)
            taken.append((int(r[order_col]), key))
            if len(taken) == m:
                return taken
        if len(rows) < fetch:
            return taken
        fetch *= 8
    firsts = (
        points.select(order_col, F.transform("coords", lambda x: x + F.lit(0.0)).alias("_k"))
        .groupBy("_k")
        .agg(F.min(order_col).alias(order_col))
        .orderBy(order_col)
        .limit(m)
        .collect()
    )
    return [(int(r[order_col]), _key(r["_k"])) for r in firsts]


def _distance(a: Sequence[float], b: Sequence[float]) -> float:
    total = 0.0
    for x, y in zip(a, b, strict=True):
        d = x - y
        total += d * d
    return math.sqrt(total)


def half_min_distance(coords: Sequence[Sequence[float]]) -> float:
    """Half the smallest distance between two of a few points (0.0 for fewer than two)."""
    best = math.inf
    for i in range(len(coords)):
        for j in range(i + 1, len(coords)):
            best = min(best, _distance(coords[i], coords[j]))
    return 0.0 if best == math.inf else best / 2.0


# ------------------------------------------------------------------ farthest-first traversal


def farthest_first(points: DataFrame, dim: int, k: int, order_col: str = "id") -> list[tuple[int, int, float | None]]:
    """Farthest-first traversal over a whole table: ``(center_rank, id, gap)`` per center.

    Center 0 is the earliest point; each next center is the point farthest from its nearest
    chosen center (earliest on ties). Stops after k centers or when that distance is 0.
    """
    if k < 1:
        raise ValueError("k must be >= 1")
    pts = points.select(order_col, "id", "coords").persist()
    try:
        first = pts.orderBy(order_col).limit(1).collect()
        if not first:
            return []
        centers = [(0, _key(first[0]["coords"]))]
        out: list[tuple[int, int, float | None]] = [(0, int(first[0]["id"]), None)]
        for rank in range(1, k):
            d = geo.min_distance("coords", dim, centers)
            best = (
                pts.select(order_col, "id", "coords", d.alias("_d"))
                .orderBy(F.col("_d").desc(), F.col(order_col).asc())
                .limit(1)
                .collect()[0]
            )
            if best["_d"] == 0.0:
                break
            centers.append((rank, _key(best["coords"])))
            out.append((rank, int(best["id"]), float(best["_d"])))
        return out
    finally:
        pts.unpersist()


# ------------------------------------------------------------------ weighted coreset (round 1)


# Largest bucket (points x dimensions) summarized inside one task; larger buckets are traversed over many tasks.
MAX_TASK_COORDS = 20_000_000
# Farthest points of a large bucket from which its next centers are chosen in one pass.
FARTHEST_AT_ONCE = 1024
CORESET_SCHEMA = "bucket INT, center_rank INT, id BIGINT, coords ARRAY<DOUBLE>"


def _distances(pts: np.ndarray, center: np.ndarray) -> np.ndarray:
    """Distances to one point, added left to right, so that comparisons match the Spark expressions exactly."""
    total = np.zeros(len(pts))
    for axis in range(pts.shape[1]):
        apart = pts[:, axis] - center[axis]
        total = total + apart * apart
    return np.sqrt(total)


def _bucket_traversal(dim: int, m: int):
    """Farthest-first traversal and weights of one bucket, with points taken in id order."""

    def run(pdf):
        pdf = pdf.sort_values("id", kind="stable")
        ids = pdf["id"].to_numpy()
        pts = np.array(pdf["coords"].tolist(), dtype="float64").reshape(len(ids), dim)
        chosen = [0]
        near = _distances(pts, pts[0])
        owner = np.zeros(len(ids), dtype="int64")
        for rank in range(1, m):
            nxt = int(np.argmax(near))
            if near[nxt] == 0.0:
                break
            chosen.append(nxt)
            apart = _distances(pts, pts[nxt])
            owner[apart < near] = rank
            near = np.minimum(near, apart)
        weights = np.bincount(owner, minlength=len(chosen))
        reach = np.zeros(len(chosen))
        np.maximum.at(reach, owner, near)
        return pd.DataFrame({
            "bucket": int(pdf["bucket"].iloc[0]),
            "center_rank": np.arange(len(chosen), dtype="int32"),
            "id": ids[chosen].astype("int64"),
            "coords": [pts[i].tolist() for i in chosen],
            "weight": weights.astype("int64"),
            "reach": reach,
        })

    return run


def _next_centers(dim: int, m: int):
    """The next centers of one bucket, taken from its farthest points only.

    All other points are at most as far as the last of them. So the traversal goes on as long as one of these points
    is farther than that from all centers, and the farthest one is right in any case.
    """

    def run(pdf):
        pdf = pdf.sort_values("id", kind="stable")
        ids, near = pdf["id"].to_numpy(), pdf["near"].to_numpy()
        pts = np.array(pdf["coords"].tolist(), dtype="float64").reshape(len(ids), dim)
        first = int(pdf["centers"].iloc[0])
        others = near.min() if len(ids) == FARTHEST_AT_ONCE else 0.0
        chosen: list[int] = []
        while first + len(chosen) < m and near.max() > (others if chosen else 0.0):
            chosen.append(int(np.argmax(near)))
            near = np.minimum(near, _distances(pts, pts[chosen[-1]]))
        return pd.DataFrame({
            "bucket": int(pdf["bucket"].iloc[0]),
            "center_rank": np.arange(first, first + len(chosen), dtype="int32"),
            "id": ids[chosen].astype("int64"),
            "coords": [pts[i].tolist() for i in chosen],
        })

    return run


def _large_coreset(pts: DataFrame, dim: int, m: int) -> DataFrame:
    """Coreset of buckets of any size. Each point carries its nearest center, and every pass adds many centers."""
    spark = pts.sparkSession
    carried = pts.select("bucket", "id", "coords", F.struct(F.lit(float("inf")).alias("d"), F.lit(-1).alias("rank")).alias("near"))
    centers = spark.createDataFrame([], CORESET_SCHEMA)
    while True:
        counts = centers.groupBy("bucket").agg(F.count("*").alias("centers"))
        far = top_rows_per_group(
            carried.where("near.d > 0").select("bucket", "id", "coords", F.col("near.d").alias("near")),
            ["bucket"], [F.col("near").desc(), F.col("id").asc()], FARTHEST_AT_ONCE, name="_place",
        ).drop("_place")
        open_buckets = far.join(counts, "bucket", "left").fillna(0, ["centers"]).where(F.col("centers") < m)
        found = settled(open_buckets.groupBy("bucket").applyInPandas(_next_centers(dim, m), CORESET_SCHEMA))
        if not found.head(1):
            break
        centers = settled(centers.union(found))
        fresh = found.groupBy("bucket").agg(F.collect_list(F.struct("center_rank", "coords")).alias("_fresh"))
        nearest = F.aggregate(
            F.coalesce("_fresh", F.array().cast("array<struct<center_rank:int,coords:array<double>>>")),
            F.col("near"),
            lambda best, c: F.least(best, F.struct(F.sqrt(array_squared_distance("coords", c["coords"])).alias("d"), c["center_rank"].alias("rank"))),
        )
        carried = settled(carried.join(fresh, "bucket", "left").select("bucket", "id", "coords", nearest.alias("near")))
    served = carried.groupBy("bucket", F.col("near.rank").alias("center_rank")).agg(F.count("*").alias("weight"), F.max("near.d").alias("reach"))
    return centers.join(served, ["bucket", "center_rank"], "left").fillna(0, ["weight", "reach"]).select(*centers.columns, "weight", "reach")


def weighted_coreset(points: DataFrame, dim: int, k: int, z: int, buckets: int) -> DataFrame:
    """Round one of distributed k-center with outliers.

    ``bucket = id mod L``. Inside every bucket, k+z+1 farthest-first centers are chosen (fewer if the bucket runs out
    of distinct points). A center's weight is the number of the bucket's points nearest to it (earlier rank on ties).
    A bucket that fits one task is summarized there in a single pass; if one doesn't, all are traversed together, each
    spread over many tasks. The coreset stays on the executors.

    Returns ``bucket, center_rank, id, coords, weight, reach``; ``reach`` is the distance of the farthest of these points.
    """
    if k < 1 or z < 0 or buckets < 1:
        raise ValueError("need k >= 1, z >= 0, L >= 1")
    m = k + z + 1
    pts = points.select("id", "coords", F.pmod(F.col("id"), F.lit(buckets)).cast("int").alias("bucket")).persist()
    try:
        largest = pts.groupBy("bucket").count().agg(F.max("count")).collect()[0][0] or 0
        if largest * dim > MAX_TASK_COORDS:
            return settled(_large_coreset(pts, dim, m))
        return settled(pts.groupBy("bucket").applyInPandas(_bucket_traversal(dim, m), f"{CORESET_SCHEMA}, weight BIGINT, reach DOUBLE"))
    finally:
        pts.unpersist()


# ------------------------------------------------------------------ greedy covering (round 2)


def _uncovered_expr(coords: str, dim: int, centers: Sequence[tuple[int, int, tuple]], cover: float) -> Column:
    if not centers:
        return F.lit(True)
    d = geo.min_distance(coords, dim, [(i, c) for i, (_, _, c) in enumerate(centers)])
    return d >= F.lit(float(cover))


# Largest weighted point set searched inside one task, in blocks of distances that need about 100 MB.
MAX_LOCAL_POINTS = 32768
BLOCK_POINTS = 128
# Most points that are compared to show a radius too small.
MAX_APART = 256


def _traversal(pts: np.ndarray, m: int) -> tuple[list[int], list[float]]:
    """Up to ``m`` rows, each farthest from those before, and that distance; the first ``i`` are at least ``gaps[i - 1]`` apart."""
    chosen, gaps, near = [0], [math.inf], _distances(pts, pts[0])
    while len(chosen) < m and near.max() > 0:
        chosen.append(int(np.argmax(near)))
        gaps.append(float(near[chosen[-1]]))
        near = np.minimum(near, _distances(pts, pts[chosen[-1]]))
    return chosen, gaps


def uncoverable_gap(points: DataFrame, k: int, z: float) -> float:
    """A distance so large that any ``k`` centers that cover less than half of it leave more than ``z`` weight uncovered.

    It comes from points that lie at least so far apart that a center covers one of them at most. 0.0 if there are too few.
    """
    m = min(k + int(math.floor(z)) + 1, MAX_APART)

    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if len(batch):
                held = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks().to_batches()[0]
                held = held.take(pa.array(_traversal(coordinates(held), m)[0]))
        if held is not None:
            yield held

    schema = "coords array<double>, weight double"
    some = points.where("weight > 0").select("coords", F.col("weight").cast("double").alias("weight")).mapInArrow(spread, schema)
    rows = some.repartition(1).mapInArrow(spread, schema).collect()
    if not rows:
        return 0.0
    return _uncoverable_gap(np.array([row["coords"] for row in rows]), np.array([row["weight"] for row in rows]), k, z)


def _uncoverable_gap(pts: np.ndarray, weights: np.ndarray, k: int, z: float) -> float:
    """As :func:`uncoverable_gap`, for points in memory."""
    if not len(pts):
        return 0.0
    chosen, gaps = _traversal(pts, min(k + int(math.floor(z)) + 1, MAX_APART))
    for i, gap in enumerate(gaps, 1):
        if np.sort(weights[chosen[:i]])[: max(0, i - k)].sum() > z:
            return gap * (1 - 1e-9)
    return 0.0


def _greedy_centers(pts: np.ndarray, weights: np.ndarray, k: int, ball: float, cover: float) -> tuple[list[int], float]:
    """Up to ``k`` rows whose balls hold most uncovered weight, the first row on ties, and the weight left uncovered.

    Balls are weighed once; afterwards only the points that a new center covers are taken out of them.
    """
    left, balls, centers = np.arange(len(pts)), np.zeros(len(pts)), []

    def held(rows: np.ndarray, by: np.ndarray) -> np.ndarray:
        parts = [points_inside(pts[rows[i : i + BLOCK_POINTS]], pts[by], ball) @ weights[by] for i in range(0, len(rows), BLOCK_POINTS)]
        return np.concatenate(parts)

    while len(centers) < k and weights[left].sum() > 0:
        if not centers:
            balls = held(left, left)
        centers.append(int(left[np.argmax(balls[left])]))
        covered = _distances(pts[left], pts[centers[-1]]) < cover
        covered |= left == centers[-1]
        gone, left = left[covered], left[~covered]
        if len(left) and len(centers) < k:
            balls[left] = balls[left] - held(left, gone) if len(gone) < len(left) else held(left, left)
    return centers, float(weights[left].sum())


def greedy_cover(
    points: DataFrame, dim: int, k: int, z: float, alpha: float = 0.0, order_col: str = "ord"
) -> SearchResult:
    """At most k centers leaving at most z weight uncovered, by greedy covering and radius doubling.

    ``points`` has ``order_col, id, coords, weight``. For each guess r, every center is the point
    whose ball of radius (1+2 alpha) r holds most uncovered weight (earliest point on ties). Sums
    over the leaves of a tree bound the balls, and only points that can win are weighed exactly.
    Guesses at which no k centers can cover enough count as failed without a search.
    """
    if k < 1 or z < 0 or alpha < 0:
        raise ValueError("need k >= 1, z >= 0, alpha >= 0")
    pts = points.select(F.col(order_col).alias("ord"), "id", "coords", "weight").persist()
    placed = None
    try:
        taken = first_distinct_points(pts, k + int(math.floor(z)) + 1, order_col="ord")
        if not taken:
            return SearchResult()
        if len(taken) < 2:
            first = pts.orderBy("ord").limit(1).collect()[0]
            return SearchResult([(int(first["ord"]), int(first["id"]), _key(first["coords"]))], 0.0, 0.0, 1)
        r0 = half_min_distance([c for _, c in taken])
        # points that lie near each other come one after the other, so that most of them are weighed together
        placed = with_leaves(pts, "ord").repartitionByRange("leaf").sortWithinPartitions("leaf").persist()
        leaves = Leaves.of(placed, dim)
        whole = cell_sums(placed, leaves)
        gap = uncoverable_gap(pts, k, z)
        r = r0
        guesses = 0
        while True:
            guesses += 1
            if r == 0.0 or math.isinf(r):
                raise ArithmeticError("radius search reached 0 or infinity before covering the points")
            ball, cover = (1 + 2 * alpha) * r, (3 + 4 * alpha) * r
            if 2 * cover <= gap:
                r *= 2.0
                continue
            centers: list[tuple[int, int, tuple]] = []
            while True:
                left = placed.where(_uncovered_expr("coords", dim, centers, cover))
                if len(centers) == k:
                    uncovered_weight = left.agg(F.sum("weight")).collect()[0][0] or 0
                    break
                sums = cell_sums(left, leaves) if centers else whole
                uncovered_weight = sums[1].sum()
                coverable = (k - len(centers)) * leaves.bounds(sums[1], cover)[1].max()
                if uncovered_weight <= 0 or uncovered_weight - coverable > z:
                    # nothing is left, or the remaining centers cannot take in enough for certain
                    break
                if sum(row["points"] for row in sums[0]) <= MAX_LOCAL_POINTS // 4:
                    rest = left.select("ord", "id", "coords", "weight").orderBy("ord").toArrow().combine_chunks().to_batches()[0]
                    coords = coordinates(rest)
                    chosen, uncovered_weight = _greedy_centers(coords, rest.column("weight").to_numpy().astype(float), k - len(centers), ball, cover)
                    centers += [(rest["ord"][i].as_py(), rest["id"][i].as_py(), _key(coords[i])) for i in chosen]
                    break
                centers.append(heaviest_ball(left, leaves, sums, ball, dim))
            if uncovered_weight <= z:
                return SearchResult(centers, r0, r, guesses)
            r *= 2.0
    finally:
        pts.unpersist()
        if placed is not None:
            placed.unpersist()


def _local_search(dim: int, k: int, z: float, alpha: float):
    """Greedy covering with radius doubling on a small weighted point set, in NumPy.

    Same rules as :func:`greedy_cover`: points in ``ord`` order, earliest point on ties,
    inclusive balls, strict coverage, distances added left to right.
    """

    def run(pdf):
        pdf = pdf.sort_values("ord", kind="stable")
        ords = pdf["ord"].to_numpy()
        ids = pdf["id"].to_numpy()
        w = pdf["weight"].to_numpy().astype("float64")
        pts = np.array(pdf["coords"].tolist(), dtype="float64").reshape(len(ids), dim)
        m = k + int(math.floor(z)) + 1
        taken: list[int] = []
        seen: set[tuple] = set()
        for i in range(len(ids)):
            key = _key(pts[i])
            if key in seen:
                continue
            seen.add(key)
            taken.append(i)
            if len(taken) == m:
                break
        out = {"ords": [], "ids": [], "coords": [], "initial_radius": 0.0, "final_radius": 0.0, "guesses": 0}
        if len(taken) == 1:
            out.update(ords=[int(ords[0])], ids=[int(ids[0])], coords=[pts[0].tolist()], guesses=1)
        elif len(taken) >= 2:
            r0 = half_min_distance([tuple(pts[i]) for i in taken])
            gap = _uncoverable_gap(pts[w > 0], w[w > 0], k, z)
            r, guesses = r0, 0
            while True:
                guesses += 1
                if r == 0.0 or math.isinf(r):
                    raise ArithmeticError("radius search reached 0 or infinity before covering the points")
                ball, cover = (1 + 2 * alpha) * r, (3 + 4 * alpha) * r
                if 2 * cover <= gap:
                    r *= 2.0
                    continue
                centers, uncovered_weight = _greedy_centers(pts, w, k, ball, cover)
                if uncovered_weight <= z:
                    out.update(ords=[int(ords[c]) for c in centers], ids=[int(ids[c]) for c in centers],
                               coords=[pts[c].tolist() for c in centers], initial_radius=r0, final_radius=r, guesses=guesses)
                    break
                r *= 2.0
        return pd.DataFrame([out])

    return run


def local_search(points: DataFrame, dim: int, k: int, z: float, alpha: float) -> SearchResult:
    """Run the greedy search in one task on a small point set (``ord, id, coords, weight``)."""
    found = points.groupBy(F.lit(0).alias("_all")).applyInPandas(
        _local_search(dim, k, z, alpha),
        "ords ARRAY<BIGINT>, ids ARRAY<BIGINT>, coords ARRAY<ARRAY<DOUBLE>>, initial_radius DOUBLE, final_radius DOUBLE, guesses INT",
    ).collect()
    if not found:
        return SearchResult()
    row = found[0]
    centers = [(int(o), int(i), _key(c)) for o, i, c in zip(row["ords"], row["ids"], row["coords"], strict=True)]
    return SearchResult(centers, float(row["initial_radius"]), float(row["final_radius"]), int(row["guesses"]))


def search_frame(spark: SparkSession, result: SearchResult) -> DataFrame:
    """``center_rank, id, initial_radius, final_radius, guesses`` for a search result."""
    rows = [
        (rank, pid, result.initial_radius, result.final_radius, result.guesses)
        for rank, (_, pid, _) in enumerate(result.centers)
    ]
    return spark.createDataFrame(
        rows, "center_rank INT, id BIGINT, initial_radius DOUBLE, final_radius DOUBLE, guesses INT"
    )


def coreset_points(coreset: DataFrame, k: int, z: int) -> DataFrame:
    """Coreset rows as weighted points ordered by (bucket, center_rank)."""
    m = k + z + 1
    return coreset.select(
        (F.col("bucket").cast("long") * F.lit(m) + F.col("center_rank")).alias("ord"),
        "id",
        "coords",
        "weight",
    )


def kcenter_outliers(points: DataFrame, dim: int, k: int, z: int, buckets: int, alpha: float = 2.0) -> SearchResult:
    """Two rounds: per-bucket weighted coresets, then greedy covering on their union.

    The union holds at most L*(k+z+1) points; when that is small it is searched inside one
    task, otherwise with the distributed search.
    """
    return solve_coreset(weighted_coreset(points, dim, k, z, buckets), dim, k, z, buckets, alpha)


def solve_coreset(coreset: DataFrame, dim: int, k: int, z: int, buckets: int, alpha: float) -> SearchResult:
    """Round two: greedy covering on the weighted coreset in (bucket, center_rank) order."""
    weighted = coreset_points(coreset, k, z)
    if buckets * (k + z + 1) <= MAX_LOCAL_POINTS:
        return local_search(weighted, dim, k, z, alpha)
    return greedy_cover(weighted, dim, k, z, alpha)


def center_list(result: SearchResult) -> list[tuple[int, tuple[float, ...]]]:
    """Centers of a search result as ``(center_rank, coords)`` for the distance operators."""
    return [(rank, c) for rank, (_, _, c) in enumerate(result.centers)]
