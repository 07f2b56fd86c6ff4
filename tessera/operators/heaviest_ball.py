"""The point whose ball holds most weight, found by bounds from summed weights of grid cells or leaves.

A bounded number of cells is summed in one pass. The sums around a cell bound the ball of every point in it from
above and below. Where both agree, the weight is known; other points are weighed exactly, in batches from the highest
bound down, until no bound reaches the best weight found. No table of pairs is built.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tessera.functions.vectors import coordinate_terms
from tessera.operators.leaves import Leaves, coordinates

#: Cells along each axis, by the number of axes that the grid uses; further coordinates are not cut.
CELLS_PER_AXIS = {1: 1 << 16, 2: 1024, 3: 96}
#: Cells that fit into a ball's radius, unless the grid would get too large.
CELLS_PER_RADIUS = 64
#: Candidates weighed in the first pass and in any later one; the first ones often leave few others.
FIRST_CANDIDATES, CANDIDATES_AT_ONCE = 2048, 32768
POINTS_AT_ONCE = 256
#: Most points on the edges of all balls with which every candidate is weighed in one pass, and distances computed at once.
EDGE_POINTS, DISTANCES_AT_ONCE = 32768, 1 << 22
#: Points of a block where more of them are compared: one in so many of all points, within these limits.
BLOCKS, LEAST_BLOCK, LARGEST_BLOCK = 64, 8192, 65536


@dataclass
class Grid:
    """Cells over the box of the points, as wide as the radius allows."""

    low: tuple[float, ...]
    width: float
    side: int

    @staticmethod
    def over(low: Sequence[float], high: Sequence[float], radius: float) -> Grid:
        axes = min(len(low), max(CELLS_PER_AXIS))
        extent = max(h - l for l, h in zip(low[:axes], high[:axes], strict=True))
        width = max(radius / CELLS_PER_RADIUS, extent / (CELLS_PER_AXIS[axes] - 1), 1e-300)
        return Grid(tuple(low[:axes]), width, int(extent / width) + 1)

    @property
    def cells(self) -> int:
        return self.side ** len(self.low)

    def cell(self, coords: str = "coords"):
        """Number of the point's cell, as a column."""
        number = F.lit(0).cast("long")
        for term, low in zip(coordinate_terms(coords, len(self.low)), self.low, strict=True):
            step = F.floor((term - F.lit(low)) / F.lit(self.width))
            number = number * self.side + F.least(F.greatest(step, F.lit(0)), F.lit(self.side - 1))
        return number

    def bounds(self, weights: np.ndarray, radius: float, flat: bool) -> tuple[np.ndarray, np.ndarray]:
        """Least and most weight that a ball around a point of each cell can hold. ``flat``: the grid cuts all coordinates."""
        axes, slack = len(self.low), 1e-9 * (radius + self.width * self.side)
        outer, inner = (radius + slack) / self.width, (radius - slack) / self.width
        reach = int(outer) + 2
        sums = np.pad(weights.reshape((self.side,) * axes), [(reach, reach)] * (axes - 1) + [(reach + 1, reach)]).cumsum(-1)

        def run(offset: tuple[int, ...], cells: int) -> np.ndarray:
            """Weight of the cells at the offset and up to this many before and after them on the last axis."""
            rows = sums[tuple(slice(reach + o, reach + o + self.side) for o in offset)]
            return rows[..., reach + cells + 1 : reach + cells + 1 + self.side] - rows[..., reach - cells : reach - cells + self.side]

        least, most = np.zeros((2, *(self.side,) * axes))
        for offset in itertools.product(range(-reach, reach + 1), repeat=axes - 1):
            near = outer**2 - sum(max(abs(o) - 1, 0) ** 2 for o in offset)
            far = inner**2 - sum((abs(o) + 1) ** 2 for o in offset)
            if near >= 0:
                most += run(offset, int(math.sqrt(near)) + 1)
            if flat and far >= 1:
                least += run(offset, int(math.sqrt(far)) - 1)
        return least.ravel(), most.ravel()


def _boxes(points: np.ndarray) -> tuple[list[slice], np.ndarray, np.ndarray]:
    """Runs of the points with their lowest and highest coordinates."""
    first = np.arange(0, len(points), POINTS_AT_ONCE)
    return [slice(i, i + POINTS_AT_ONCE) for i in first], np.minimum.reduceat(points, first), np.maximum.reduceat(points, first)


def points_inside(some: np.ndarray, others: np.ndarray, radius: float) -> np.ndarray:
    """Which points lie within the radius of each other. Products of matrices decide, and exact distances where these come close."""
    middle = others.mean(0)
    a, b = some - middle, others - middle
    squares_a, squares_b = (a * a).sum(1), (b * b).sum(1)
    squares = np.column_stack([-2 * a, squares_a, np.ones(len(a))]) @ np.column_stack([b, np.ones(len(b)), squares_b]).T
    unsure = 1e-12 * (squares_a.max() + squares_b.max() + radius * radius + np.abs(middle).max() * radius)
    inside = squares <= radius * radius - unsure
    if np.count_nonzero(squares <= radius * radius + unsure) != np.count_nonzero(inside):
        i, j = np.nonzero((squares <= radius * radius + unsure) & ~inside)
        exact = np.zeros(len(i))
        for axis in range(some.shape[1]):
            apart = some[i, axis] - others[j, axis]
            exact += apart * apart
        inside[i, j] = np.sqrt(exact) <= radius
    return inside


def _weighed(points: DataFrame, candidates: np.ndarray, radius: float) -> np.ndarray:
    """Total weight of the points within the radius of each candidate; points stay where they are.

    Runs of points that lie wholly inside or outside the balls of a run of candidates are not compared one by one.
    """
    slack = 1e-9 * radius

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(candidates))
        runs, least, most = _boxes(candidates)
        for batch in batches:
            if not len(batch):
                continue
            coords, weights = coordinates(batch), batch.column("weight").to_numpy().astype(float)
            for part, low, high in zip(*_boxes(coords), strict=True):
                nearest = np.sqrt((np.maximum(np.maximum(low - most, least - high), 0) ** 2).sum(1))
                farthest = np.sqrt((np.maximum(high - least, most - low) ** 2).sum(1))
                for i in np.flatnonzero(nearest <= radius + slack):
                    if farthest[i] <= radius - slack:
                        total[runs[i]] += weights[part].sum()
                    else:
                        total[runs[i]] += points_inside(candidates[runs[i]], coords[part], radius) @ weights[part]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(candidates))), pa.array(total)], ["candidate", "weight"])

    rows = points.select("coords", "weight").mapInArrow(sums, "candidate long, weight double").groupBy("candidate").agg(F.sum("weight")).collect()
    found = np.zeros(len(candidates))
    for candidate, weight in rows:
        found[candidate] = weight
    return found


def cell_sums(points: DataFrame, grid: Grid | Leaves) -> tuple[list[Row], np.ndarray]:
    """``cell, weight, points, first`` of each cell with points, and the weights of all cells; ``first`` is its earliest point."""
    earliest = F.min(F.struct("ord", "id", "coords"))
    cells = points.groupBy(grid.cell().alias("cell")).agg(F.sum("weight").alias("weight"), F.count("*").alias("points"), earliest.alias("first")).collect()
    weights = np.zeros(grid.cells)
    for row in cells:
        weights[row["cell"]] = row["weight"]
    return cells, weights


def _best_by_edges(points: DataFrame, leaves: Leaves, sums: tuple[list[Row], np.ndarray], radius: float, least: np.ndarray, wanted: np.ndarray) -> Row | None:
    """``weight, ord, id, coords`` of the heaviest ball around points of the ``wanted`` leaves, the earliest one on ties.

    Most weight lies in leaves that a ball holds as a whole. Only points of leaves that its edge can cut are compared;
    if these are too many for a task, there is no result.
    """
    cut = leaves.edges(radius)
    near = leaves.numbers[cut[np.isin(leaves.numbers, wanted)].any(axis=0)]
    if sum(row["points"] for row in sums[0] if row["cell"] in set(near.tolist())) > EDGE_POINTS:
        return None
    edge = points.where(F.col("leaf").isin(near.tolist())).select("leaf", "coords", "weight").toArrow().combine_chunks().to_batches()
    if not edge:
        return None
    leaf, others, weights = edge[0].column("leaf").to_numpy(), coordinates(edge[0]), edge[0].column("weight").to_numpy().astype(float)
    cuts = {number: leaves.numbers[row] for number, row in zip(leaves.numbers.tolist(), cut, strict=True) if number in set(wanted.tolist())}

    def heaviest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, coords = batch.column("leaf").to_numpy(), coordinates(batch)
            held = np.full(len(batch), -1.0)
            for cell in np.unique(cells):
                if int(cell) in cuts:
                    rows, by = np.flatnonzero(cells == cell), np.flatnonzero(np.isin(leaf, cuts[int(cell)]))
                    held[rows] = least[cell]
                    step = max(1, DISTANCES_AT_ONCE // max(1, len(by)))
                    for some in (rows[i : i + step] for i in range(0, len(rows) if len(by) else 0, step)):
                        held[some] += points_inside(coords[some], others[by], radius) @ weights[by]
            if len(batch):
                first = np.lexsort((batch.column("ord").to_numpy(), -held))[:1]
                best = batch.take(pa.array(first)).select(["ord", "id", "coords"])
                yield pa.RecordBatch.from_arrays([pa.array(held[first]), *best.columns], ["weight", *best.schema.names])

    found = points.select("leaf", "ord", "id", "coords").mapInArrow(heaviest, "weight double, ord long, id long, coords array<double>")
    return found.orderBy(F.desc("weight"), "ord").first()


def _best_by_blocks(points: DataFrame, leaves: Leaves, sums: tuple[list[Row], np.ndarray], radius: float, least: np.ndarray, wanted: np.ndarray) -> Row | None:
    """As :func:`_best_by_edges`, for any number of points on the edges.

    Leaves that lie near each other form blocks. Each two blocks meet in a group of their own, so a group's size is bounded.
    """
    cut, counts = leaves.edges(radius), {row["cell"]: row["points"] for row in sums[0]}
    size = min(LARGEST_BLOCK, max(LEAST_BLOCK, sum(counts.values()) // BLOCKS))
    blocks, before = {}, 0
    for leaf in sorted(counts):
        # a leaf larger than a block is dealt over several
        blocks[leaf] = range(before // size, before // size + -(-counts[leaf] // size))
        before += counts[leaf]
    cuts = {leaf: [other for other in leaves.numbers[row].tolist() if other in counts] for leaf, row in zip(leaves.numbers.tolist(), cut, strict=True)}
    candidates = set(wanted.tolist())

    def met(leaf: int, by: set[int] | dict[int, int]) -> list[int]:
        return sorted({block for other in cuts[leaf] if other in by for block in blocks[other]})

    plan = [(leaf, own[0], len(own), float(least[leaf]), met(leaf, counts) if leaf in candidates else [], met(leaf, candidates)) for leaf, own in blocks.items()]
    plan = points.sparkSession.createDataFrame(plan, "leaf long, first long, parts long, least double, edges array<long>, candidates array<long>")
    dealt = points.join(F.broadcast(plan), "leaf").withColumn("own", F.col("first") + F.pmod(F.xxhash64("ord"), "parts"))
    some = dealt.select("leaf", "ord", "coords", "least", F.col("own").alias("block"), F.posexplode("edges").alias("place", "other"))
    some = some.withColumn("weight", F.when(F.col("place") == 0, F.col("least")).otherwise(0.0)).drop("place", "least")
    others = dealt.select(*[F.col(c).alias(c) for c in ("leaf", "coords")], F.col("weight").cast("double").alias("weight"), F.explode("candidates").alias("block"), F.col("own").alias("other"))

    def weigh(some: pa.Table, others: pa.Table) -> pa.Table:
        held = some.column("weight").to_numpy().copy()
        if len(some) and len(others):
            (some,), (others,) = some.combine_chunks().to_batches(), others.combine_chunks().to_batches()
            cells, coords = some.column("leaf").to_numpy(), coordinates(some)
            leaf, edge, weights = others.column("leaf").to_numpy(), coordinates(others), others.column("weight").to_numpy()
            for cell in np.unique(cells):
                rows, by = np.flatnonzero(cells == cell), np.flatnonzero(np.isin(leaf, cuts[int(cell)]))
                for part in (by[i : i + 4 * POINTS_AT_ONCE] for i in range(0, len(by), 4 * POINTS_AT_ONCE)):
                    for run in (rows[i : i + POINTS_AT_ONCE] for i in range(0, len(rows), POINTS_AT_ONCE)):
                        held[run] += points_inside(coords[run], edge[part], radius) @ weights[part]
        return pa.table({"ord": some.column("ord"), "weight": held})

    pairs = some.groupBy("block", "other").cogroup(others.groupBy("block", "other")).applyInArrow(weigh, "ord long, weight double")
    best = pairs.groupBy("ord").agg(F.sum("weight").alias("weight")).orderBy(F.desc("weight"), "ord").first()
    return best and points.where(F.col("ord") == best["ord"]).select(F.lit(best["weight"]).alias("weight"), "ord", "id", "coords").first()


def heaviest_ball(points: DataFrame, grid: Grid | Leaves, sums: tuple[list[Row], np.ndarray], radius: float, dim: int) -> tuple[int, int, tuple[float, ...]]:
    """The ``(ord, id, coords)`` among ``points (ord, id, coords, weight)`` whose ball holds most of their weight.

    The earliest point wins ties. ``sums`` are the points' own sums by cell; there must be a point.
    """
    cells, weights = sums
    least, most = grid.bounds(weights, radius, isinstance(grid, Leaves) or dim == len(grid.low))
    known = [row for row in cells if least[row["cell"]] == most[row["cell"]]]
    best = max(((least[row["cell"]], -row["first"]["ord"], row["first"]) for row in known), default=(-1.0, 0, None), key=lambda b: b[:2])
    floor = max(least[row["cell"]] for row in cells)
    open_cells = np.full(len(weights), -1.0)
    for row in cells:
        if least[row["cell"]] < most[row["cell"]]:
            open_cells[row["cell"]] = most[row["cell"]]

    def bounded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bound = pa.array(open_cells[batch.column("cell").to_numpy()])
            yield pa.RecordBatch.from_arrays([*batch.columns, bound], [*batch.schema.names, "bound"])

    reach = points.select(grid.cell().alias("cell"), "ord", "id", "coords").mapInArrow(bounded, "cell long, ord long, id long, coords array<double>, bound double")
    last, at_once = None, FIRST_CANDIDATES
    while open_cells.max() >= max(floor, best[0]):
        # each better ball leaves fewer leaves whose points can win, and so fewer edges
        wanted = np.flatnonzero(open_cells >= max(floor, best[0]))
        by_leaves = (_best_by_edges, _best_by_blocks)[: 1 if last is None else 2] if isinstance(grid, Leaves) else ()
        if row := next(filter(None, (find(points, grid, sums, radius, least, wanted) for find in by_leaves)), None):
            best = max(best, (row["weight"], -row["ord"], row), key=lambda b: b[:2])
            break
        due = reach.where(F.col("bound") >= max(floor, best[0]))
        if best[2] is not None:
            # a ball that weighs the same only wins from an earlier point
            due = due.where((F.col("bound") > best[0]) | (F.col("ord") < best[2]["ord"]))
        if last is not None:
            due = due.where((F.col("bound") < last["bound"]) | ((F.col("bound") == last["bound"]) & (F.col("ord") > last["ord"])))
        rows = due.orderBy(F.desc("bound"), "ord").limit(at_once).collect()
        if not rows:
            break
        last, more = rows[-1], len(rows) == at_once
        rows.sort(key=lambda row: row["cell"])
        exact = _weighed(points, np.array([row["coords"] for row in rows]), radius)
        best = max(best, *((weight, -row["ord"], row) for weight, row in zip(exact.tolist(), rows, strict=True)), key=lambda b: b[:2])
        if not more:
            break
        at_once = CANDIDATES_AT_ONCE
    first = best[2]
    return (int(first["ord"]), int(first["id"]), tuple(float(x) + 0.0 for x in first["coords"]))
