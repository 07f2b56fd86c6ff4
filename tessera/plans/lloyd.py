"""Center-moving clustering: Lloyd's k-means and a Weiszfeld k-median, both over weighted points.

Every iteration is one pass over the persisted points: centers are literal expressions, each
point is assigned in place, and one grouped aggregation returns k rows of weighted sums. Only
those k rows reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.vectors import coordinate_terms
from tessera.operators import geometry as geo

Centers = list[tuple[int, tuple[float, ...]]]


def _assign(dim: int, centers: Centers):
    return geo.nearest_struct("coords", dim, centers)


def kmeans(points: DataFrame, dim: int, start: Sequence[tuple[int, Sequence[float]]], iterations: int) -> Centers:
    """Lloyd iterations from ``start``; stops after ``iterations`` or once no assignment changes.

    A center with no positive assigned weight stays where it is.
    """
    if iterations < 1:
        raise ValueError("iterations must be >= 1")
    current: Centers = [(int(r), tuple(float(v) for v in c)) for r, c in start]
    previous: Centers | None = None
    terms = coordinate_terms("coords", dim)
    for _ in range(iterations):
        rank = _assign(dim, current)["center_rank"]
        changed = F.lit(0) if previous is None else (rank != _assign(dim, previous)["center_rank"]).cast("int")
        rows = (
            points.select(rank.alias("_r"), "weight", *[t.alias(f"_x{i}") for i, t in enumerate(terms)],
                          changed.alias("_changed"))
            .groupBy("_r")
            .agg(
                F.sum("weight").alias("_w"),
                F.sum("_changed").alias("_changed"),
                *[F.sum(F.col("weight") * F.col(f"_x{i}")).alias(f"_s{i}") for i in range(dim)],
            )
            .collect()
        )
        if previous is not None and sum(r["_changed"] for r in rows) == 0:
            break
        sums = {int(r["_r"]): r for r in rows}
        moved: Centers = []
        for r, c in current:
            row = sums.get(r)
            if row is not None and row["_w"] and row["_w"] > 0:
                moved.append((r, tuple(row[f"_s{i}"] / row["_w"] for i in range(dim))))
            else:
                moved.append((r, c))
        previous, current = current, moved
    return current


def spread_starts(points: DataFrame, dim: int, k: int, seed: int = 1, candidates: int = 6) -> Centers:
    """``k`` starting centers for k-median, each the best of some candidates.

    Candidates are drawn with chance proportional to weight times distance to the nearest center so far: a point's
    hash gives it a waiting time that is shorter the larger that product is. The one that lowers the cost most stays.
    """
    centers: Centers = []
    for rank in range(k):
        far = _assign(dim, centers)["distance"] if centers else F.lit(1.0)
        share = F.col("weight") * far
        drawn = []
        for draw in range(candidates):
            chance = (F.pmod(F.xxhash64("id", F.lit((seed * k + rank) * candidates + draw)), F.lit(1 << 40)) + 1) / float((1 << 40) + 1)
            drawn.append(F.min_by("coords", F.struct(-F.log(chance) / share, "id")))
        found = [tuple(c) for c in points.where(share > 0).agg(*drawn).first() if c is not None]
        if not found:
            break
        costs = points.agg(*(F.sum(F.col("weight") * _assign(dim, [*centers, (rank, c)])["distance"]) for c in found)).first()
        centers.append((rank, found[min(range(len(found)), key=costs.__getitem__)]))
    return centers


def kmedian(points: DataFrame, dim: int, start: Sequence[tuple[int, Sequence[float]]], iterations: int) -> Centers:
    """Alternate assignment with one Weiszfeld step per cluster toward its weighted geometric
    median (points sitting on the center are left out of the step)."""
    current: Centers = [(int(r), tuple(float(v) for v in c)) for r, c in start]
    terms = coordinate_terms("coords", dim)
    for _ in range(iterations):
        near = _assign(dim, current)
        inv = F.when(near["distance"] > 0, F.col("weight") / near["distance"]).otherwise(F.lit(0.0))
        rows = (
            points.select(near["center_rank"].alias("_r"), inv.alias("_inv"),
                          *[t.alias(f"_x{i}") for i, t in enumerate(terms)])
            .groupBy("_r")
            .agg(F.sum("_inv").alias("_w"), *[F.sum(F.col("_inv") * F.col(f"_x{i}")).alias(f"_s{i}") for i in range(dim)])
            .collect()
        )
        sums = {int(r["_r"]): r for r in rows}
        moved: Centers = []
        for r, c in current:
            row = sums.get(r)
            if row is not None and row["_w"] and row["_w"] > 0:
                moved.append((r, tuple(row[f"_s{i}"] / row["_w"] for i in range(dim))))
            else:
                moved.append((r, c))
        if moved == current:
            break
        current = moved
    return current


def assignment_summary(points: DataFrame, dim: int, centers: Centers, squared: bool) -> DataFrame:
    """Per center: final coordinates, points, weight and cost (weighted squared or plain distance)."""
    spark = points.sparkSession
    near = _assign(dim, centers)
    d = near["distance"]
    cost = F.col("weight") * (d * d if squared else d)
    served = points.select(near["center_rank"].alias("center_rank"), "weight", cost.alias("_cost")).groupBy(
        "center_rank"
    ).agg(
        F.count(F.lit(1)).alias("points"),
        F.sum("weight").alias("weight"),
        F.sum("_cost").alias("cost"),
    )
    table = spark.createDataFrame([(r, list(c)) for r, c in centers], "center_rank INT, coords ARRAY<DOUBLE>")
    return table.join(F.broadcast(served), "center_rank", "left").select(
        "center_rank",
        "coords",
        F.coalesce("points", F.lit(0)).cast("long").alias("points"),
        F.coalesce("weight", F.lit(0)).cast("long").alias("weight"),
        F.coalesce("cost", F.lit(0.0)).alias("cost"),
    )
