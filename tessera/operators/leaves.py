"""Points divided into compact leaves of a tree over all their coordinates, with distance bounds between the leaves.

The tree comes from a bounded sample and only settles how well the bounds prune. Each leaf's box is that of all its
points, so the bounds hold for every point.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.vectors import coordinate_terms

MAX_LEAVES = 1024
SAMPLED_POINTS = 32 * MAX_LEAVES


def coordinates(batch: pa.RecordBatch) -> np.ndarray:
    """The ``coords`` of a batch as a matrix."""
    return batch.column("coords").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)


@dataclass
class Tree:
    """Inner nodes with an axis, a cut and two children; a child below 0 is the leaf ``-1 - child``."""

    axes: np.ndarray
    cuts: np.ndarray
    children: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @staticmethod
    def over(sample: np.ndarray) -> Tree:
        """Cuts the leaf with the largest spread in half, again and again."""

        def spread(rows: np.ndarray) -> tuple[float, int]:
            extent = np.ptp(sample[rows], axis=0)
            return -len(rows) * float(extent.max()), int(extent.argmax())

        rows = np.arange(len(sample))
        heap, nodes, slots, count = [(*spread(rows), 0, rows, None)], [], [], 1
        while len(heap) < MAX_LEAVES and heap[0][0] < 0:
            _, axis, _, rows, slot = heapq.heappop(heap)
            values = sample[rows, axis]
            cut = values.min() / 2 + values.max() / 2
            above = values > cut
            if above.all() or not above.any():
                heapq.heappush(heap, (0.0, axis, count, rows, slot))
                count += 1
                continue
            nodes.append((axis, cut))
            slots.append([0, 0])
            if slot is not None:
                slots[slot[0]][slot[1]] = len(nodes) - 1
            for side, part in enumerate((rows[~above], rows[above])):
                heapq.heappush(heap, (*spread(part), count, part, (len(nodes) - 1, side)))
                count += 1
        parts = {slot: rows for *_, rows, slot in heap}
        boxes, due = [], [None] if None in parts else [(0, 1), (0, 0)]
        while due:
            # from left to right, so that leaves with close numbers lie near each other
            slot = due.pop()
            if slot in parts:
                if slot is not None:
                    slots[slot[0]][slot[1]] = -1 - len(boxes)
                boxes.append((sample[parts[slot]].min(0), sample[parts[slot]].max(0)))
            else:
                node = slots[slot[0]][slot[1]]
                due += [(node, 1), (node, 0)]
        low, high = (np.array(side) for side in zip(*boxes, strict=True))
        reach = (high - low) / 2
        return Tree(np.array([n[0] for n in nodes], int), np.array([n[1] for n in nodes]), np.array(slots, int).reshape(-1, 2), low - reach, high + reach)

    def leaf(self, points: np.ndarray) -> np.ndarray:
        """The leaf of each point. Points far outside the sampled ones have a leaf of their own, so that they widen no other."""
        at = np.zeros(len(points), int) if len(self.axes) else np.full(len(points), -1)
        while (inner := np.flatnonzero(at >= 0)).size:
            node = at[inner]
            at[inner] = self.children[node, (points[inner, self.axes[node]] > self.cuts[node]).astype(int)]
        leaf = -1 - at
        outside = ((points < self.low[leaf]) | (points > self.high[leaf])).any(axis=1)
        return leaf + outside * len(self.low)


def with_leaves(points: DataFrame, order_col: str) -> DataFrame:
    """``points`` with the number of their ``leaf``. There must be a point."""
    sample = points.orderBy(F.xxhash64(order_col), order_col).limit(SAMPLED_POINTS).select("coords").toArrow().combine_chunks()
    tree = Tree.over(np.concatenate([coordinates(batch) for batch in sample.to_batches()]))

    def placed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tree.leaf(coordinates(batch)))], [*batch.schema.names, "leaf"])

    return points.mapInArrow(placed, points.select("*", F.lit(0).cast("long").alias("leaf")).schema)


@dataclass
class Leaves:
    """The leaves of a table with a column ``leaf``, and the least and largest distance between points of each two."""

    side: int
    numbers: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray

    @staticmethod
    def of(points: DataFrame, dim: int) -> Leaves:
        terms = coordinate_terms("coords", dim)
        rows = points.groupBy("leaf").agg(F.array(*map(F.min, terms)), F.array(*map(F.max, terms))).collect()
        numbers = np.array([row[0] for row in rows], int)
        low, high = (np.array([row[i] for row in rows], float).reshape(-1, dim) for i in (1, 2))
        nearest, farthest = np.zeros((2, len(rows), len(rows)))
        for axis in range(dim):
            gap = low[None, :, axis] - high[:, None, axis]
            nearest += np.maximum(np.maximum(gap, gap.T), 0) ** 2
            farthest += np.minimum(gap, gap.T) ** 2
        return Leaves(int(numbers.max()) + 1, numbers, np.sqrt(nearest), np.sqrt(farthest))

    @property
    def cells(self) -> int:
        return self.side

    def cell(self) -> Column:
        return F.col("leaf")

    def edges(self, radius: float) -> np.ndarray:
        """Which leaves (columns) the edge of a ball around a point of each leaf (rows) can cut, in the order of ``numbers``."""
        slack = 1e-9 * radius
        return (self.nearest <= radius + slack) & (self.farthest > radius - slack)

    def bounds(self, weights: np.ndarray, radius: float, flat: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Least and most weight that a ball around a point of each leaf can hold."""
        own, slack = weights[self.numbers], 1e-9 * radius
        least, most = np.zeros((2, self.side))
        least[self.numbers] = (self.farthest <= radius - slack) @ own
        most[self.numbers] = (self.nearest <= radius + slack) @ own
        return least, most


def close_pair_distance(points: DataFrame) -> float | None:
    """A small distance above 0 at which two of the ``points (id, coords)`` lie apart, or none if no neighbours differ.

    Only points that follow each other in a leaf are compared, so there can be closer pairs.
    """

    def closest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coords, best = coordinates(batch), np.inf
            for first in range(0, len(coords), 256):
                run = coords[first : first + 256]
                squares = np.zeros((len(run), len(run)))
                for axis in range(run.shape[1]):
                    apart = run[:, axis, None] - run[None, :, axis]
                    squares += apart * apart
                best = min(best, np.sqrt(squares[squares > 0].min(initial=np.inf)))
            yield pa.RecordBatch.from_arrays([pa.array([best])], ["distance"])

    placed = with_leaves(points, "id").repartition("leaf").sortWithinPartitions("leaf", "coords")
    found = placed.mapInArrow(closest, "distance double").agg(F.min("distance")).first()[0]
    return None if found is None or np.isinf(found) else float(found)
