"""Clustering queries over typed points: traversal, coresets, greedy covering and reports."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.catalog.retail import customer_product_breadth
from tessera.functions.vectors import finite_vector
from tessera.operators import geometry as geo
from tessera.operators.ordering import with_position
from tessera.plans import kcenter as kc
from tessera.plans import lloyd
from tessera.plans.density import density_clusters
from tessera.session import read_table
from tessera.sources.points import clean_points, dimension_of, load_centers


def _points(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    return clean_points(read_table(spark, folder, "point_vectors"), dataset)


def farthest_first_of(spark, folder, dataset: str, k: int) -> DataFrame:
    """k-center without outliers by farthest-first traversal over the whole data set."""
    rows = kc.farthest_first(_points(spark, folder, dataset), dimension_of(dataset), k)
    return spark.createDataFrame(rows, "center_rank INT, id BIGINT, gap DOUBLE")


def weighted_coreset_of(spark, folder, dataset: str, k: int, z: int, buckets: int) -> DataFrame:
    """Per-bucket weighted coreset (bucket = point_id mod L); weights count the bucket's points."""
    pts = _points(spark, folder, dataset).select("id", "coords")
    return kc.weighted_coreset(pts, dimension_of(dataset), k, z, buckets).drop("reach")


def weighted_kcenter_of(spark, folder, dataset: str, k: int, z: int, alpha: float = 0.0) -> DataFrame:
    """Greedy covering with radius doubling over the whole weighted data set, in point_id order."""
    pts = _points(spark, folder, dataset).select(F.col("id").alias("ord"), "id", "coords", "weight")
    result = kc.greedy_cover(pts, dimension_of(dataset), k, z, alpha)
    return kc.search_frame(spark, result)


def kcenter_outliers_of(spark, folder, dataset: str, k: int, z: int, buckets: int, alpha: float = 2.0) -> DataFrame:
    """Coresets over L buckets, then greedy covering on their union in (bucket, rank) order."""
    pts = _points(spark, folder, dataset).select("id", "coords")
    result = kc.kcenter_outliers(pts, dimension_of(dataset), k, z, buckets, alpha)
    return kc.search_frame(spark, result)


def _scaled_search(pts: DataFrame, dim: int, k: int, z: int, alpha: float) -> tuple[kc.SearchResult, int, int, DataFrame]:
    """The search's result, the numbers of points and buckets, and the coreset."""
    n = pts.count()
    buckets = max(1, math.isqrt(n // (k + z + 1)))
    coreset = kc.weighted_coreset(pts, dim, k, z, buckets)
    return kc.solve_coreset(coreset, dim, k, z, buckets, alpha), n, buckets, coreset


def _with_outliers(near: DataFrame, z: int, tie: str = "id") -> DataFrame:
    """``near (id, distance, ...)`` with ``is_outlier`` set for the ``z`` farthest points, by ``tie`` where they are as far."""
    far = near.orderBy(F.col("distance").desc(), F.col(tie).asc()).limit(z).select("id", F.lit(True).alias("_far"))
    return near.join(far, "id", "left").withColumn("is_outlier", F.col("_far").isNotNull()).drop("_far")


def clustered_points(points: DataFrame, k: int, z: int) -> DataFrame:
    """Cluster a table ``point_id, coords`` of any dimension around ``k`` of its points, the ``z`` farthest ones flagged.

    The dimension is that of the lowest ``point_id`` whose coordinates are all finite; rows of another dimension, with
    null or other than finite coordinates, and copies of a ``point_id`` are left out. Further columns are ignored.
    ``center_id`` is the point that the nearest center stands on. No clean points: no rows.
    """
    size = F.size("coords")
    finite = points.where(finite_vector("coords", size) & (size > 0))
    dim = finite.agg(F.min_by(size, "point_id")).collect()[0][0] or 0
    pts = finite.where(size == dim).select(F.col("point_id").alias("id"), "coords").dropDuplicates(["id"]).persist()
    try:
        result = _scaled_search(pts, dim, k, z, 2.0)[0]
    finally:
        pts.unpersist()
    near = geo.nearest_center(pts, dim, kc.center_list(result))
    centers = F.array(*[F.lit(pid) for _, pid, _ in result.centers]).cast("array<long>")
    return _with_outliers(near, z).select("id", F.get(centers, F.col("center_rank")).alias("center_id"), "distance", "is_outlier")


def customer_segments(spark: SparkSession, folder: str, k: int = 5, z: int = 10) -> DataFrame:
    """Known customers grouped by how many products and transactions they bought, the ``z`` farthest ones flagged.

    Each customer is a point (products, transactions), numbered by customer id. ``segment`` is the rank of the
    nearest center and ``center_customer`` the customer it stands on. No known customers: no rows.
    """
    known = customer_product_breadth(spark, folder).where("customer_id != ''")
    numbered = with_position(known, ["customer_id"], name="id", start=0)
    pts = numbered.withColumn("coords", F.array(*[F.col(c).cast("double") for c in ("products", "transactions")])).persist()
    try:
        result = _scaled_search(pts.select("id", "coords"), 2, k, z, 2.0)[0]
        chosen = [pid for _, pid, _ in result.centers]
        names = {r["id"]: r["customer_id"] for r in pts.where(F.col("id").isin(chosen)).select("id", "customer_id").collect()}
    finally:
        pts.unpersist()
    if not chosen:
        return spark.createDataFrame(
            [], "customer_id STRING, products BIGINT, transactions BIGINT, segment INT, center_customer STRING, "
            "distance DOUBLE, is_outlier BOOLEAN"
        )
    near = geo.nearest_center(pts, 2, kc.center_list(result)).withColumnRenamed("center_rank", "segment")
    center = F.element_at(F.array(*[F.lit(names[pid]) for pid in chosen]), F.col("segment") + 1)
    return _with_outliers(near, z, "customer_id").select(
        "customer_id",
        "products",
        "transactions",
        "segment",
        center.alias("center_customer"),
        "distance",
        "is_outlier",
    )


def kcenter_outliers_scaled_of(spark, folder, dataset: str, k: int, z: int, alpha: float = 2.0) -> DataFrame:
    """As :func:`kcenter_outliers_of`, with about as many buckets as a bucket has points for each coreset center.

    Buckets and coreset then both grow with the square root of the data. No points: no rows.
    """
    pts = _points(spark, folder, dataset).select("id", "coords").persist()
    try:
        result, n, buckets, coreset = _scaled_search(pts, dimension_of(dataset), k, z, alpha)
        size = coreset.count()
    finally:
        pts.unpersist()
    return kc.search_frame(spark, result).select(
        "*", F.lit(n).cast("long").alias("n"), F.lit(buckets).alias("buckets"), F.lit(size).cast("long").alias("coreset_points")
    )


def kcenter_best_start_of(spark, folder, dataset: str, k: int, z: int, runs: int = 5, seed: int = 0) -> DataFrame:
    """One row per run of :func:`kcenter_outliers_scaled_of` from a random start; the smallest objective is marked.

    A run numbers the points anew in the order of a seeded hash of their ids. Buckets follow from the number and a
    traversal starts at the lowest one, so both become random, yet do not depend on how the table is stored.
    ``coreset_radius`` is the largest distance from a point to its bucket's coreset. No points: no rows.
    """
    dim = dimension_of(dataset)
    pts = _points(spark, folder, dataset).select(F.col("id").alias("point_id"), "coords").persist()
    rows = []
    try:
        for run in range(runs if pts.head(1) else 0):
            shuffled = pts.withColumn("_hash", F.xxhash64(F.lit(seed), F.lit(run), F.col("point_id")))
            numbered = with_position(shuffled, ["_hash", "point_id"], name="id", start=0)
            result, _, _, coreset = _scaled_search(numbered.select("id", "coords"), dim, k, z, 2.0)
            chosen = [number for _, number, _ in result.centers]
            names = {r["id"]: r["point_id"] for r in numbered.where(F.col("id").isin(chosen)).collect()}
            reach = coreset.agg(F.max("reach")).collect()[0][0]
            objective = geo.kcenter_objective(pts, dim, kc.center_list(result), z).collect()[0]["objective"]
            found = (result.initial_radius, result.final_radius, result.guesses, float(reach))
            rows.append((run, float(objective), *found, [names[number] for number in chosen]))
    finally:
        pts.unpersist()
    best = min(rows, key=lambda row: row[1])[0] if rows else None
    return spark.createDataFrame(
        [(*row, row[0] == best) for row in rows],
        "run INT, objective DOUBLE, initial_radius DOUBLE, final_radius DOUBLE, guesses INT, coreset_radius DOUBLE, "
        "center_ids ARRAY<BIGINT>, is_best BOOLEAN",
    )


def kcenter_outlier_labels_of(
    spark, folder, dataset: str, k: int, z: int, buckets: int, alpha: float = 2.0
) -> DataFrame:
    """Every clean point with its cluster, distance, and whether it is one of the z outliers."""
    dim = dimension_of(dataset)
    pts = _points(spark, folder, dataset)
    result = kc.kcenter_outliers(pts.select("id", "coords"), dim, k, z, buckets, alpha)
    near = geo.nearest_center(pts, dim, kc.center_list(result)).select("id", "center_rank", "distance")
    return _with_outliers(near, z)


def clustering_report_of(
    spark, folder, dataset: str, k: int, z: int, buckets: int | None = None, alpha: float | None = None
) -> DataFrame:
    """One row: sizes, parameters, search effort and objective of one k-center-with-outliers run."""
    dim = dimension_of(dataset)
    pts = _points(spark, folder, dataset).persist()
    try:
        if buckets is not None:
            alpha = 2.0 if alpha is None else alpha
            result = kc.kcenter_outliers(pts.select("id", "coords"), dim, k, z, buckets, alpha)
        else:
            alpha = 0.0 if alpha is None else alpha
            weighted = pts.select(F.col("id").alias("ord"), "id", "coords", "weight")
            result = kc.greedy_cover(weighted, dim, k, z, alpha)
        score = geo.kcenter_objective(pts, dim, kc.center_list(result), z).collect()[0]
    finally:
        pts.unpersist()
    row = (
        int(score["points"]), int(k), int(z), buckets, float(alpha),
        result.initial_radius, result.final_radius, result.guesses, float(score["objective"]),
        [pid for _, pid, _ in result.centers],
    )
    return spark.createDataFrame(
        [row],
        "n BIGINT, k INT, z BIGINT, buckets INT, alpha DOUBLE, initial_radius DOUBLE, final_radius DOUBLE, "
        "guesses INT, objective DOUBLE, center_ids ARRAY<BIGINT>",
    )


def coreset_quality_report_of(spark, folder, dataset: str, k: int, z: int, buckets: int) -> DataFrame:
    """Objective of the two-round coreset solution against greedy covering on all points."""
    dim = dimension_of(dataset)
    pts = _points(spark, folder, dataset).select("id", "coords").persist()
    try:
        mr = kc.kcenter_outliers(pts, dim, k, z, buckets, 2.0)
        unit = pts.select(F.col("id").alias("ord"), "id", "coords", F.lit(1).cast("long").alias("weight"))
        full = kc.greedy_cover(unit, dim, k, z, 0.0)
        a = geo.kcenter_objective(pts, dim, kc.center_list(mr), z).collect()[0]
        b = geo.kcenter_objective(pts, dim, kc.center_list(full), z).collect()[0]
    finally:
        pts.unpersist()
    ratio = None if b["objective"] == 0.0 else float(a["objective"]) / float(b["objective"])
    return spark.createDataFrame(
        [(int(a["points"]), float(a["objective"]), float(b["objective"]), ratio, mr.guesses, full.guesses)],
        "n BIGINT, objective_coreset DOUBLE, objective_full DOUBLE, ratio DOUBLE, guesses_coreset INT, "
        "guesses_full INT",
    )


# ---------------------------------------------------------------- registered parameter sets

TRAVERSAL_DATASET, TRAVERSAL_K = "geo2", 6
CORESET_DATASET, CORESET_K, CORESET_Z, CORESET_L = "geo2", 6, 5, 4
GREEDY_DATASET, GREEDY_K, GREEDY_Z, GREEDY_ALPHA = "geo2", 6, 300, 0.0
OUTLIERS_DATASET, OUTLIERS_K, OUTLIERS_Z, OUTLIERS_L, OUTLIERS_ALPHA = "geo2", 6, 5, 4, 2.0
SCALED_DATASET, SCALED_K, SCALED_Z = "feat8", 7, 20
REPORT_DATASET, REPORT_K, REPORT_Z, REPORT_L = "feat8", 7, 5, 4
QUALITY_DATASET, QUALITY_K, QUALITY_Z, QUALITY_L = "feat8", 7, 5, 4


def farthest_first(spark: SparkSession, folder: str) -> DataFrame:
    return farthest_first_of(spark, folder, TRAVERSAL_DATASET, TRAVERSAL_K)


def weighted_coreset(spark: SparkSession, folder: str) -> DataFrame:
    return weighted_coreset_of(spark, folder, CORESET_DATASET, CORESET_K, CORESET_Z, CORESET_L)


def weighted_kcenter(spark: SparkSession, folder: str) -> DataFrame:
    return weighted_kcenter_of(spark, folder, GREEDY_DATASET, GREEDY_K, GREEDY_Z, GREEDY_ALPHA)


def kcenter_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return kcenter_outliers_of(
        spark, folder, OUTLIERS_DATASET, OUTLIERS_K, OUTLIERS_Z, OUTLIERS_L, OUTLIERS_ALPHA
    )


def kcenter_outliers_scaled(spark: SparkSession, folder: str) -> DataFrame:
    return kcenter_outliers_scaled_of(spark, folder, SCALED_DATASET, SCALED_K, SCALED_Z)


def kcenter_best_start(spark: SparkSession, folder: str) -> DataFrame:
    return kcenter_best_start_of(spark, folder, SCALED_DATASET, SCALED_K, SCALED_Z)


def kcenter_outlier_labels(spark: SparkSession, folder: str) -> DataFrame:
    return kcenter_outlier_labels_of(
        spark, folder, OUTLIERS_DATASET, OUTLIERS_K, OUTLIERS_Z, OUTLIERS_L, OUTLIERS_ALPHA
    )


def clustering_report(spark: SparkSession, folder: str) -> DataFrame:
    return clustering_report_of(spark, folder, REPORT_DATASET, REPORT_K, REPORT_Z, REPORT_L)


def coreset_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return coreset_quality_report_of(spark, folder, QUALITY_DATASET, QUALITY_K, QUALITY_Z, QUALITY_L)


KMEANS_DATASET, KMEANS_SET, KMEANS_ITERATIONS = "geo2", "geo2_random", 20
KMEDIAN_DATASET, KMEDIAN_K, KMEDIAN_ITERATIONS = "feat8", 7, 10
DENSITY_DATASET, DENSITY_EPS, DENSITY_WEIGHT = "geo2", 50.0, 100


def kmeans_clustering_of(spark, folder, dataset: str, center_set: str, iterations: int) -> DataFrame:
    """Lloyd's k-means from a named set of starting centers over the weighted clean points."""
    dim = dimension_of(dataset)
    pts = _points(spark, folder, dataset).persist()
    try:
        start = load_centers(read_table(spark, folder, "center_sets"), center_set)
        final = lloyd.kmeans(pts, dim, start, iterations)
        return _materialized(lloyd.assignment_summary(pts, dim, final, squared=True))
    finally:
        pts.unpersist()


def kmedian_clustering_of(spark, folder, dataset: str, k: int, iterations: int) -> DataFrame:
    """k-median: spread starting centers, then assignment and Weiszfeld steps."""
    dim = dimension_of(dataset)
    pts = _points(spark, folder, dataset).persist()
    try:
        final = lloyd.kmedian(pts, dim, lloyd.spread_starts(pts, dim, k), iterations)
        return _materialized(lloyd.assignment_summary(pts, dim, final, squared=False))
    finally:
        pts.unpersist()


def density_clustering_of(spark, folder, dataset: str, eps: float, min_weight: int) -> DataFrame:
    """Connected dense regions of any shape; every clean point is a core, border or noise point."""
    return density_clusters(_points(spark, folder, dataset), dimension_of(dataset), eps, min_weight)


def _materialized(summary: DataFrame) -> DataFrame:
    """A k-row summary computed now, before its input is released."""
    return summary.sparkSession.createDataFrame(summary.collect(), summary.schema)


def kmeans_clustering(spark: SparkSession, folder: str) -> DataFrame:
    return kmeans_clustering_of(spark, folder, KMEANS_DATASET, KMEANS_SET, KMEANS_ITERATIONS)


def kmedian_clustering(spark: SparkSession, folder: str) -> DataFrame:
    return kmedian_clustering_of(spark, folder, KMEDIAN_DATASET, KMEDIAN_K, KMEDIAN_ITERATIONS)


def density_clustering(spark: SparkSession, folder: str) -> DataFrame:
    return density_clustering_of(spark, folder, DENSITY_DATASET, DENSITY_EPS, DENSITY_WEIGHT)
