"""Cluster vectors around centroids, with zone maps that rule out most centroids for whole blocks of vectors.

Vectors are put in the order of a Hilbert curve and cut into blocks, each with the box around its vectors. Over a box,
one centroid can be farther away than another one everywhere; what is left are the block's candidates, and only those
are compared with its vectors. A block with one candidate takes part by its stored sum. All arithmetic is on integers,
so results don't depend on how vectors are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tessera.operators.components import settled
from tessera.session import read_table

CURVE_AXES, CURVE_BITS = 8, 7
BLOCK_VECTORS = 1024
#: Distances of vectors with components below this size fit into 64 bits.
LARGEST = 1 << 27

BLOCKS = pa.schema([("vec_ids", pa.list_(pa.int64())), ("points", pa.binary()), *((name, pa.list_(pa.int64())) for name in ("low", "high", "total"))])


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position of each row of cells (numbers below 2**bits, one per axis) on the Hilbert curve."""
    axes = [cells[:, i].astype(np.int64) for i in range(cells.shape[1])]
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for i, axis in enumerate(axes):
            upper = axis >> bit & 1 == 1
            swapped = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[0] = axes[0] ^ np.where(upper, below, swapped)
            if i:
                axes[i] = axis ^ swapped
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turned = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(axes[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    place = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            place = place << 1 | (axis ^ turned) >> bit & 1
    return place


@dataclass
class Centroids:
    """Integer centroids, one per row, and what it takes to compare them over a box."""

    points: np.ndarray
    squares: np.ndarray = field(init=False)
    rising: np.ndarray = field(init=False)
    falling: np.ndarray = field(init=False)

    def __post_init__(self):
        apart = self.points[:, None] - self.points[None]
        squares = (self.points * self.points).sum(1)
        self.squares, self.rising, self.falling = squares[:, None] - squares[None], np.maximum(apart, 0), np.minimum(apart, 0)

    def candidates(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The centroids that are nearest to some point of the box, among others perhaps.

        For centroids a and b, the squared distance to a less that to b is linear in the point, so its least value over
        the box lies in a corner. If it is positive, b is nearer everywhere.
        """
        least = self.squares - 2 * (self.rising @ high + self.falling @ low)
        return np.flatnonzero(~(least > 0).any(1))

    def nearest(self, points: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid of each point, the smallest on ties, and the squared distance."""
        distances = np.stack([((points - self.points[c]) ** 2).sum(1) for c in among])
        best = distances.argmin(0)
        return among[best], distances[best, np.arange(len(points))]


def whole_vectors(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """``vec_id, point``: vectors of ``size`` finite components, each times ``scale`` and rounded down."""
    given = F.col("embedding").cast("array<double>")
    finite = F.forall(given, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where((F.size("embedding") == size) & finite)
    return kept.select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(given, lambda x: F.floor(x * F.lit(float(scale)))).alias("point"))


def starting_points(points: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest hashes."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return np.array([row.point for row in points.where("vec_id is not null").orderBy(order, "point").limit(k).collect()], np.int64)


def zone_blocks(points: DataFrame, start: np.ndarray) -> DataFrame:
    """The vectors in blocks along the curve, over the axes on which the starting points lie farthest apart."""
    low, high = start.min(0), start.max(0)
    axes = np.sort(np.argsort(low - high, kind="stable")[:CURVE_AXES])
    low, width = low[axes], np.maximum(high[axes] - low[axes], 1)

    def placed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.array(batch.column("point").to_pylist(), np.int64).reshape(len(batch), -1)
            cells = ((cells[:, axes] - low) / width + 0.5) / 2 * (1 << CURVE_BITS)
            place = hilbert_index(np.clip(cells, 0, (1 << CURVE_BITS) - 1), CURVE_BITS)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place)], [*batch.schema.names, "place"])

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for first in range(0, len(batch), BLOCK_VECTORS):
                part = batch.slice(first, BLOCK_VECTORS)
                own = np.array(part.column("point").to_pylist(), np.int64)
                if np.abs(own).max() >= LARGEST:
                    raise ValueError("a vector is too large for exact distances; take a smaller scale")
                box = {"low": own.min(0), "high": own.max(0), "total": own.sum(0)}
                rows.append({"vec_ids": part.column("vec_id").to_pylist(), "points": own.astype("<i4").tobytes(), **box})
            yield pa.RecordBatch.from_pylist(rows, BLOCKS)

    order = ["place", "vec_id"]
    along = points.mapInArrow(placed, "vec_id long, point array<long>, place long").repartitionByRange(*order).sortWithinPartitions(*order)
    return settled(along.mapInArrow(blocks, from_arrow_schema(BLOCKS)))


def _block_points(points: bytes, size: int) -> np.ndarray:
    return np.frombuffer(points, "<i4").reshape(-1, size).astype(np.int64)


def moved(blocks: DataFrame, centroids: Centroids) -> Centroids:
    """Every centroid in the middle of the vectors nearest to it, rounded down; one without vectors stays."""
    k, size = centroids.points.shape

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((k, size + 1), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                near = centroids.candidates(np.array(row["low"]), np.array(row["high"]))
                if len(near) == 1:
                    totals[near[0]] += [*row["total"], len(row["points"]) // (4 * size)]
                    continue
                points = _block_points(row["points"], size)
                cluster, _ = centroids.nearest(points, near)
                for c in near:
                    own = points[cluster == c]
                    totals[c] += [*own.sum(0), len(own)]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k)), pa.array(totals.tolist(), pa.list_(pa.int64()))], ["cluster", "totals"])

    parts = blocks.select("low", "high", "total", "points").mapInArrow(sums, "cluster long, totals array<long>")
    by_axis = parts.select("cluster", F.posexplode("totals").alias("axis", "part")).groupBy("cluster", "axis").agg(F.sum("part").alias("all"))
    totals = np.zeros((k, size + 1), np.int64)
    for cluster, axis, total in by_axis.collect():
        totals[cluster, axis] = total
    counts = totals[:, size:]
    return Centroids(np.where(counts > 0, totals[:, :size] // np.maximum(counts, 1), centroids.points))


def assigned(blocks: DataFrame, centroids: Centroids) -> DataFrame:
    """``vec_id, cluster, distance`` of every vector; the distance is squared."""
    size = centroids.points.shape[1]

    def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                near = centroids.candidates(np.array(row["low"]), np.array(row["high"]))
                cluster, distance = centroids.nearest(_block_points(row["points"], size), near)
                arrays = [pa.array(row["vec_ids"], pa.int64()), pa.array(cluster.astype(np.int32)), pa.array(distance)]
                yield pa.RecordBatch.from_arrays(arrays, ["vec_id", "cluster", "distance"])

    return blocks.select("vec_ids", "low", "high", "points").mapInArrow(compared, "vec_id long, cluster int, distance long")


def centroid_clusters(vectors: DataFrame, k: int = 8, rounds: int = 10, size: int = 64, scale: int = 1024, seed: int = 3) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` for ``vectors (vec_id, embedding)``.

    Vectors with exactly ``size`` finite components take part, each component times ``scale`` and rounded down; others
    have no row. The first centroids are the ``k`` vectors whose ids have the smallest hashes. In each round every
    vector goes to its nearest centroid, the smaller number on ties, and the centroids move to the middle of their
    vectors. ``distance`` is squared; the inertias are its sums over the vector's cluster and over all.

    Repeated rows take part and are returned once each. A vector without id takes part but is no first centroid. With
    fewer vectors than ``k`` there are fewer clusters; without any there are no rows. Other columns are ignored.
    """
    points = whole_vectors(vectors, size, scale)
    start = starting_points(points, k, seed)
    summary = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    if not len(start):
        spark = vectors.sparkSession
        return spark.createDataFrame([], f"vec_id long, distance long, {summary}").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
    blocks, centroids = zone_blocks(points, start), Centroids(start)
    for _ in range(rounds):
        centroids = moved(blocks, centroids)
    found = settled(assigned(blocks, centroids))
    inertias = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, point)).encode()).hexdigest() for point in centroids.points.tolist()]
    rows = [(cluster, inertia, sum(inertias.values()), digests[cluster]) for cluster, inertia in inertias.items()]
    clusters = vectors.sparkSession.createDataFrame(rows, summary)
    return found.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings in eight clusters."""
    return centroid_clusters(read_table(spark, folder, "embeddings"))
