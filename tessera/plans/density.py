"""Density clustering: connected dense regions of a weighted point set, with sparse points as noise.

Points fall into grid cells so small that two points of one cell are always neighbours. A cell that holds enough
weight thus consists of core points only, and core points of one cell always share a cluster. Distances between
single points are computed only where the boxes around the cells' points leave the answer open, so a cell with a
large share of all points is never compared with itself.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.vectors import coordinate_terms, squared_distance
from tessera.operators.components import connected_components, settled
from tessera.operators.geometry import MAX_GRID_DIMS

#: Points of one cell that are compared in one piece; fuller cells are spread over several join keys.
POINTS_A_PIECE = 20_000


def _length(gaps: list[Column]) -> Column:
    """Euclidean length of coordinate differences, added in the same order as distances between points."""
    return F.sqrt(squared_distance(gaps, [F.lit(0.0)] * len(gaps)))


def _distance(a: str, b: str, dim: int) -> Column:
    return F.sqrt(squared_distance(coordinate_terms(a, dim), coordinate_terms(b, dim)))


def _gap(low: str, high: str, other_low: str, other_high: str, dim: int) -> Column:
    """Smallest distance that two points in two boxes can have; a point is a box with equal corners."""
    corners = zip(*(coordinate_terms(c, dim) for c in (low, high, other_low, other_high)), strict=True)
    return _length([F.greatest(c - b, a - d, F.lit(0.0)) for a, b, c, d in corners])


def _span(point: str, low: str, high: str, dim: int) -> Column:
    """Largest distance from a point to a point in a box."""
    corners = zip(*(coordinate_terms(c, dim) for c in (point, low, high)), strict=True)
    return _length([F.greatest(F.abs(x - a), F.abs(b - x)) for x, a, b in corners])


def _boxes(points: DataFrame, dim: int) -> DataFrame:
    """Per cell: the corners of the box around its points, their weight, the lowest id and outermost points."""
    terms = coordinate_terms("coords", dim)
    axes = terms[:MAX_GRID_DIMS]
    return points.groupBy("cell").agg(
        F.array(*map(F.min, terms)).alias("low"),
        F.array(*map(F.max, terms)).alias("high"),
        F.sum("weight").alias("weight"),
        F.min("id").alias("first"),
        F.array(*(pick("coords", axis) for axis in axes for pick in (F.min_by, F.max_by))).alias("outermost"),
    )


def _close_boxes(boxes: DataFrame, others: DataFrame, dim: int, eps: float) -> DataFrame:
    """Pairs of boxes with a gap of at most eps; the second one's columns start with ``near_``."""
    reach = math.ceil(math.sqrt(dim) * (1 + 1e-9))
    block = [F.floor(F.get("cell", F.lit(i)) / reach) for i in range(min(dim, MAX_GRID_DIMS))]
    around = [F.array(*(b + step for b, step in zip(block, steps, strict=True))) for steps in itertools.product((-1, 0, 1), repeat=len(block))]
    left = boxes.withColumn("_block", F.explode(F.array(*around)))
    right = others.select(F.array(*block).alias("_block"), *(F.col(c).alias(f"near_{c}") for c in others.columns))
    return left.join(right, "_block").where(_gap("low", "high", "near_low", "near_high", dim) <= eps).drop("_block")


def _with_points(rows: DataFrame, points: DataFrame, *columns: str) -> DataFrame:
    """``rows`` with every point of their ``near_cell``; the points' columns start with ``near_``."""
    full = points.groupBy("cell").count().where(F.col("count") > POINTS_A_PIECE)
    pieces = full.select("cell", F.ceil(F.col("count") / POINTS_A_PIECE).alias("_pieces"))
    one = F.coalesce("_pieces", F.lit(1))
    split = points.join(pieces, "cell", "left").withColumn("_piece", F.pmod(F.xxhash64("id"), one))
    right = split.select(F.col("cell").alias("near_cell"), "_piece", *(F.col(c).alias(f"near_{c}") for c in columns))
    left = rows.join(pieces.withColumnRenamed("cell", "near_cell"), "near_cell", "left")
    return left.withColumn("_piece", F.explode(F.sequence(F.lit(0).cast("long"), one - 1))).join(right, ["near_cell", "_piece"])


def _loose_points(points: DataFrame, dim: int, eps: float, min_weight: int) -> DataFrame:
    """The points that are not core points.

    Only points of light cells can be loose. Boxes wholly within eps of a point give a lower bound of the weight
    around it, all boxes within reach an upper one; single points are weighed where the bounds disagree.
    """
    boxes = settled(_boxes(points, dim).drop("first", "outermost"))
    light = boxes.where(F.col("weight") < min_weight)
    close = _close_boxes(light, boxes, dim, eps).select("cell", "near_cell", "near_low", "near_high", "near_weight")
    around = points.drop("weight").join(close, "cell").where(_gap("coords", "coords", "near_low", "near_high", dim) <= eps)
    around = around.withColumn("inside", _span("coords", "near_low", "near_high", dim) <= eps).drop("near_low", "near_high")
    bounds = around.groupBy("id").agg(
        F.sum(F.when(F.col("inside"), F.col("near_weight")).otherwise(0)).alias("least"), F.sum("near_weight").alias("most")
    )
    bounds = settled(bounds.where(F.col("least") < min_weight))
    unsure = bounds.where(F.col("most") >= min_weight)
    partly = around.where(~F.col("inside")).drop("near_weight").join(unsure.select("id"), "id")
    within = _with_points(partly, points, "coords", "weight").where(_distance("coords", "near_coords", dim) <= eps)
    weighed = unsure.join(within.groupBy("id").agg(F.sum("near_weight").alias("more")), "id", "left")
    loose = weighed.where(F.col("least") + F.coalesce("more", F.lit(0)) < min_weight)
    return points.join(bounds.where(F.col("most") < min_weight).select("id").union(loose.select("id")), "id")


def _cell_clusters(core: DataFrame, boxes: DataFrame, dim: int, eps: float) -> DataFrame:
    """``cell, cluster`` of all cells with core points.

    Cells whose outermost points are neighbours are joined first. Points are then compared only between cells that
    still lie in different clusters.
    """
    pairs = settled(_close_boxes(boxes, boxes, dim, eps).where("first < near_first").select(
        "cell", "low", "high", "first", "near_cell", "near_low", "near_high", "near_first",
        F.exists("outermost", lambda a: F.exists("near_outermost", lambda b: F.sqrt(
            squared_distance(coordinate_terms(a, dim), coordinate_terms(b, dim))) <= eps)).alias("linked"),
    ))
    links = pairs.where("linked").select(F.col("first").alias("a"), F.col("near_first").alias("b"))
    joined = settled(connected_components(links))
    own = joined.select(F.col("node").alias("first"), F.col("component").alias("a"))
    near = joined.select(F.col("node").alias("near_first"), F.col("component").alias("b"))
    apart = pairs.where("not linked").join(own, "first", "left").join(near, "near_first", "left")
    apart = apart.withColumns({"a": F.coalesce("a", "first"), "b": F.coalesce("b", "near_first")}).where("a != b")
    facing = core.select("cell", "coords").join(apart, "cell").where(_gap("coords", "coords", "near_low", "near_high", dim) <= eps)
    met = _with_points(facing.select("coords", "near_cell", "a", "b"), core, "coords")
    bridges = met.where(_distance("coords", "near_coords", dim) <= eps).select("a", "b").distinct()
    merged = connected_components(bridges.union(joined.select("component", "node")))
    return boxes.join(merged.withColumnRenamed("node", "first"), "first", "left").select(
        "cell", F.coalesce("component", "first").alias("cluster")
    )


def density_clusters(points: DataFrame, dim: int, eps: float, min_weight: int) -> DataFrame:
    """``id, role, cluster`` of every point of ``points (id, coords, weight)``.

    A ``core`` point has at least ``min_weight`` within ``eps``, itself included. Core points within eps of each other
    share a cluster, named by its lowest core id. A ``border`` point is no core point and joins the cluster of the
    nearest core point within eps, the lowest id on ties. The rest is ``noise``, with a null cluster. Ids are unique,
    coordinates finite and weights not negative. No points give no rows.
    """
    if not eps > 0 or min_weight < 1:
        raise ValueError("need eps > 0 and min_weight >= 1")
    width = eps / math.sqrt(dim) * (1 - 1e-9)
    cell = F.array(*(F.floor(t / F.lit(width)) for t in coordinate_terms("coords", dim)))
    points = settled(points.select("id", "coords", "weight", cell.alias("cell")))
    loose = settled(_loose_points(points, dim, eps, min_weight))
    core = settled(points.join(loose.select("id"), "id", "left_anti"))
    boxes = settled(_boxes(core, dim))
    clusters = settled(_cell_clusters(core, boxes, dim, eps))
    close = _close_boxes(_boxes(loose, dim).select("cell", "low", "high"), boxes.select("cell", "low", "high"), dim, eps)
    facing = loose.join(close.select("cell", "near_cell", "near_low", "near_high"), "cell")
    facing = facing.where(_gap("coords", "coords", "near_low", "near_high", dim) <= eps).select("id", "coords", "near_cell")
    met = _with_points(facing, core, "id", "coords").withColumn("apart", _distance("coords", "near_coords", dim)).where(F.col("apart") <= eps)
    nearest = met.groupBy("id").agg(F.min(F.struct("apart", "near_id", "near_cell")).alias("core"))
    border = nearest.select("id", F.col("core.near_cell").alias("cell")).join(clusters, "cell").select("id", "cluster")
    others = loose.select("id").join(border, "id", "left")
    return core.join(clusters, "cell").select("id", F.lit("core").alias("role"), "cluster").union(
        others.select("id", F.when(F.col("cluster").isNull(), "noise").otherwise("border"), "cluster")
    )
