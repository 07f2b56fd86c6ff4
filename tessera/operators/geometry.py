"""Distance operators over point DataFrames ``id, coords, weight``.

Centers are few (a named center set, or the k centers of a solution) and are embedded in the
plan as literal expressions: every point is scored where it lies, with no join and no shuffle
of points. Point-to-point work (balls, range joins) uses an equi-join on grid cells slightly
wider than the radius, followed by the exact distance test.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.vectors import coordinate_terms, squared_distance, squared_distance_to
from tessera.operators.components import settled

Centers = Sequence[tuple[int, Sequence[float]]]

# Grid cells are this much wider than the radius, so rounding cannot push a close pair two
# cells apart.
CELL_MARGIN = 1e-9
# Most coordinates used for grid cells; more dimensions add neighbor cells faster than pruning.
MAX_GRID_DIMS = 3
# Diagonal of the cells that group near points, as a share of the radius, and most points of one group.
GROUP_SPAN = 1 / 3
GROUP_POINTS = 64


def nearest_struct(coords, dim: int, centers: Centers) -> Column:
    """``struct(distance, center_rank)`` of the nearest center; the lowest rank wins ties. Without centers both are null."""
    terms = coordinate_terms(coords, dim)
    options = [
        F.struct(
            F.sqrt(squared_distance_to(terms, c)).alias("distance"),
            F.lit(int(rank)).alias("center_rank"),
        )
        for rank, c in centers
    ]
    if not options:
        return F.struct(F.lit(None).cast("double").alias("distance"), F.lit(None).cast("int").alias("center_rank"))
    return options[0] if len(options) == 1 else F.least(*options)


def min_distance(coords, dim: int, centers: Centers) -> Column:
    """Distance to the nearest center (no rank), infinite without centers."""
    terms = coordinate_terms(coords, dim)
    dists = [F.sqrt(squared_distance_to(terms, c)) for _, c in centers] or [F.lit(float("inf"))]
    return dists[0] if len(dists) == 1 else F.least(*dists)


def nearest_center(points: DataFrame, dim: int, centers: Centers) -> DataFrame:
    """Every point with the rank of its nearest center and the distance to it."""
    near = nearest_struct("coords", dim, centers)
    return points.select(
        "*", near["center_rank"].alias("center_rank"), near["distance"].alias("distance")
    )


def center_distances(points: DataFrame, dim: int, centers: Centers) -> DataFrame:
    """One row per (point, center): squared and plain distance."""
    terms = coordinate_terms("coords", dim)
    pairs = F.array(
        *[
            F.struct(
                F.lit(int(rank)).alias("center_rank"),
                squared_distance_to(terms, c).alias("squared_distance"),
            )
            for rank, c in centers
        ]
    )
    exploded = points.select("id", F.explode(pairs).alias("_p"))
    return exploded.select(
        "id",
        F.col("_p.center_rank").alias("center_rank"),
        F.col("_p.squared_distance").alias("squared_distance"),
        F.sqrt(F.col("_p.squared_distance")).alias("distance"),
    )


def uncovered(points: DataFrame, dim: int, centers: Centers, radius: float) -> DataFrame:
    """Points at distance >= radius from every center (coverage is strict), with that distance."""
    d = min_distance("coords", dim, centers)
    return points.select("*", d.alias("distance")).where(F.col("distance") >= F.lit(float(radius)))


def kth_largest(values: DataFrame, column: str, z: int) -> DataFrame:
    """One row ``objective``: the (z+1)-th largest value of ``column``, 0.0 when there are <= z rows.

    A top-(z+1) keeps at most z+1 values per task, so the cost does not depend on the row count
    beyond one scan.
    """
    if z < 0:
        raise ValueError("z must be >= 0")
    top = values.select(F.col(column).alias("_v")).orderBy(F.col("_v").desc()).limit(z + 1)
    return top.agg(
        F.when(F.count(F.lit(1)) == z + 1, F.min("_v")).otherwise(F.lit(0.0)).alias("objective")
    )


def kcenter_objective(points: DataFrame, dim: int, centers: Centers, z: int) -> DataFrame:
    """``points, objective``: point count and the (z+1)-th largest nearest-center distance."""
    near = points.select(min_distance("coords", dim, centers).alias("distance"))
    objective = kth_largest(near, "distance", z).scalar()
    return points.agg(F.count(F.lit(1)).alias("points")).select("points", objective.alias("objective"))


def grid_width(radius: float, span: float) -> float:
    """Cell width for a radius join: a hair wider than the radius, never so small that
    cell numbers lose precision for coordinates as large as ``span``."""
    return max(float(radius) * (1.0 + CELL_MARGIN), float(span) * 1e-12, 1e-300)


def coordinate_span(points: DataFrame, dim: int, axes: int = MAX_GRID_DIMS) -> float:
    """Largest absolute coordinate over the first ``axes`` dimensions, those of the grid by default (one aggregate)."""
    terms = coordinate_terms("coords", min(dim, axes))
    row = points.agg(F.greatest(*[F.max(F.abs(t)) for t in terms]) if len(terms) > 1
                     else F.max(F.abs(terms[0]))).collect()[0]
    return float(row[0] or 0.0)


def _cells(coords, dim: int, width: float) -> list[Column]:
    return [F.floor(t / F.lit(width)).cast("long") for t in coordinate_terms(coords, min(dim, MAX_GRID_DIMS))]


def radius_join(
    left: DataFrame,
    right: DataFrame,
    dim: int,
    radius: float,
    span: float | None = None,
    left_cols: Sequence[str] = (),
    right_cols: Sequence[str] = (),
) -> DataFrame:
    """All pairs (a from left, b from right) at Euclidean distance <= radius.

    Output: ``left_id, right_id, distance``, ``left_coords``, ``right_coords`` and the requested
    extra columns prefixed with ``left_`` / ``right_``. Right points sit in their grid cell;
    left points are copied to the 3^g neighboring cells (g <= 3 grid dimensions), so every
    close pair meets in exactly one cell, and the exact test removes the rest.
    """
    if radius < 0:
        raise ValueError("radius must be >= 0")
    if span is None:
        span = max(coordinate_span(left, dim), coordinate_span(right, dim))
    width = grid_width(radius, span)
    g = min(dim, MAX_GRID_DIMS)
    r_cells = _cells("coords", dim, width)
    right_side = right.select(
        F.col("id").alias("right_id"),
        F.col("coords").alias("right_coords"),
        *[F.col(c).alias(f"right_{c}") for c in right_cols],
        F.array(*r_cells).alias("_cell"),
    )
    l_cells = _cells("coords", dim, width)
    neighbors = F.array(
        *[
            F.array(*[cell + F.lit(off) for cell, off in zip(l_cells, offsets, strict=True)])
            for offsets in itertools.product((-1, 0, 1), repeat=g)
        ]
    )
    left_side = left.select(
        F.col("id").alias("left_id"),
        F.col("coords").alias("left_coords"),
        *[F.col(c).alias(f"left_{c}") for c in left_cols],
        F.explode(neighbors).alias("_cell"),
    )
    joined = left_side.join(right_side, "_cell")
    sq = squared_distance(coordinate_terms("left_coords", dim), coordinate_terms("right_coords", dim))
    return (
        joined.select("*", F.sqrt(sq).alias("distance"))
        .where(F.col("distance") <= F.lit(float(radius)))
        .drop("_cell")
    )


def _near_groups(points: DataFrame, dim: int, width: float) -> DataFrame:
    """Groups of up to ``GROUP_POINTS`` points that lie in one cell of the given width.

    ``coords`` is the middle of the box around the members and ``reach`` the distance from there to its corners.
    """
    terms = coordinate_terms("coords", dim)
    numbers = [t.alias(f"x{i}") for i, t in enumerate(terms)]
    place = F.row_number().over(Window.partitionBy("_small").orderBy(*terms[:MAX_GRID_DIMS]))
    placed = points.withColumn("_small", F.array(*[F.floor(t / F.lit(width)) for t in terms]))
    boxes = placed.withColumn("_run", F.floor((place - 1) / GROUP_POINTS)).groupBy("_small", "_run").agg(
        F.min("id").alias("id"),
        F.array(*map(F.min, terms)).alias("_low"),
        F.array(*map(F.max, terms)).alias("_high"),
        F.sum("weight").alias("weight"),
        F.count(F.lit(1)).alias("points"),
        F.collect_list(F.struct(*numbers, "weight")).alias("members"),
    )
    corners = list(zip(coordinate_terms("_low", dim), coordinate_terms("_high", dim), strict=True))
    groups = boxes.withColumn("coords", F.array(*[low + (high - low) / 2 for low, high in corners]))
    sides = [F.greatest(m - low, high - m) for m, (low, high) in zip(terms, corners, strict=True)]
    reach = F.sqrt(squared_distance(sides, [F.lit(0.0)] * dim))
    return groups.select("id", "coords", "weight", "points", "members", reach.alias("reach"))


def ball_weights(points: DataFrame, dim: int, radius: float, span: float | None = None) -> DataFrame:
    """Per point: total weight and number of points within ``radius`` (itself included).

    Points near each other form small groups. A group wholly within a ball counts by its totals, and only members of
    groups that the ball's edge can cut are compared one by one. So the work grows much slower than the number of
    pairs where points lie dense.
    """
    if radius < 0:
        raise ValueError("radius must be >= 0")
    points = settled(points.select("id", "coords", "weight"))
    if span is None:
        span = coordinate_span(points, dim, dim)
    diagonal = grid_width(radius, span) * GROUP_SPAN
    groups = _near_groups(points, dim, diagonal / math.sqrt(dim))
    # members lie within half a diagonal of the middle, and a little more as cell borders are rounded
    near = radius_join(
        groups, points, dim, radius + 0.51 * diagonal, span, left_cols=["reach", "weight", "points", "members"]
    ).where(F.col("distance") - F.col("left_reach") <= F.lit(radius * (1.0 + CELL_MARGIN)))
    whole = F.col("distance") + F.col("left_reach") <= F.lit(radius * (1.0 - CELL_MARGIN))
    # a whole group stays one row without a member
    counted = near.select(
        F.col("right_id").alias("id"), "right_coords", "left_weight", "left_points",
        F.explode_outer(F.when(~whole, F.col("left_members"))).alias("_member"),
    )
    single = F.col("_member").isNotNull()
    member = [F.col(f"_member.x{i}") for i in range(dim)]
    apart = F.sqrt(squared_distance(member, coordinate_terms("right_coords", dim)))
    return counted.where(~single | (apart <= F.lit(float(radius)))).groupBy("id").agg(
        F.sum(F.when(single, F.col("_member.weight")).otherwise(F.col("left_weight"))).cast("long").alias("ball_weight"),
        F.sum(F.when(single, F.lit(1)).otherwise(F.col("left_points"))).cast("long").alias("neighbors"),
    )
