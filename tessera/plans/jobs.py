"""Whole jobs: ingest raw lines into typed tables, report popularity, cluster raw point files.

Written tables live in a caller-given folder. A load writes its rows under ``run_id=<id>`` and
then a manifest naming the files it loaded; readers take only runs that have a manifest, so a
load that stops half-way leaves nothing visible, and a rerun skips files already committed.
"""

from __future__ import annotations

import logging
import os
import time
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators import geometry as geo
from tessera.operators import popularity as pop
from tessera.plans import kcenter as kc
from tessera.sources import points as point_sources
from tessera.sources.transactions import ALL_COUNTRIES, parse_export_lines, purchases

log = logging.getLogger(__name__)


def _exists(spark, path: str) -> bool:
    """True when a Parquet table can be read at ``path``."""
    try:
        spark.read.parquet(path)
    except AnalysisException:
        return False
    return True


def committed(spark, target: str, table: str) -> DataFrame | None:
    """Rows of ``table`` from the runs recorded in the manifest, or None before the first load."""
    manifest = os.path.join(target, "_manifest")
    path = os.path.join(target, table)
    if not (_exists(spark, manifest) and _exists(spark, path)):
        return None
    runs = spark.read.parquet(manifest).select("run_id").distinct()
    return spark.read.parquet(path).join(F.broadcast(runs), "run_id", "left_semi")


def ingest_export_lines(lines: DataFrame, target: str) -> DataFrame:
    """Load raw export lines into ``target``: typed ``transactions`` and a ``quarantine`` of
    invalid lines with file, line number and reason. Files already in the manifest are skipped,
    and copies of a line (same file and line number) are written once. Returns the committed
    typed table.
    """
    spark = lines.sparkSession
    manifest = os.path.join(target, "_manifest")
    fresh = lines
    if _exists(spark, manifest):
        done = spark.read.parquet(manifest).select("file_name").distinct()
        fresh = lines.join(done, "file_name", "left_anti")
    run_id = uuid.uuid4().hex
    # copies go while a line is still one text, which is much smaller to sort and shuffle than its parsed fields
    once = fresh.select("file_name", "line_no", "line").dropDuplicates(["file_name", "line_no"])
    parsed = parse_export_lines(once).persist()
    try:
        typed = parsed.where(F.col("reason").isNull()).select(
            "file_name", "line_no", "transaction_id", "product_id", "description", "quantity",
            "invoice_date", "unit_price", "customer_id", "country",
        )
        typed.write.mode("errorifexists").parquet(os.path.join(target, "transactions", f"run_id={run_id}"))
        parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason").write.mode(
            "errorifexists"
        ).parquet(os.path.join(target, "quarantine", f"run_id={run_id}"))
        files = parsed.select("file_name").distinct().withColumn("run_id", F.lit(run_id))
        files.write.mode("append").parquet(manifest)
    finally:
        parsed.unpersist()
    return committed(spark, target, "transactions").drop("run_id")


@dataclass
class PopularityRun:
    """Result of the popularity job: the report plus the counts it logs."""

    table: DataFrame
    lines: int
    pairs: int
    quarantine: str


class InvalidLineError(ValueError):
    """Raised in strict mode for the first invalid line."""


def popularity_job(
    lines: DataFrame, h: int, country: str = ALL_COUNTRIES, strict: bool = False, quarantine: str | None = None
) -> PopularityRun:
    """Read every line with the fixed positional schema, validate it, set invalid lines aside
    (or fail on the first one in strict mode), and report products by distinct buyers: the
    top ``h`` when ``h > 0``, every product by id when ``h == 0``."""
    if h < 0:
        raise ValueError("h must be >= 0")
    parsed = parse_export_lines(lines)
    invalid = parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    if strict:
        first = invalid.orderBy("file_name", "line_no").limit(1).collect()
        if first:
            r = first[0]
            raise InvalidLineError(f"{r['file_name']}:{r['line_no']}: {r['reason']}")
    if quarantine:
        invalid.write.mode("overwrite").parquet(quarantine)
    pairs = pop.distinct_pairs(purchases(lines, country)).persist()
    counts = lines.agg(F.count(F.lit(1)).alias("n")).collect()[0]["n"]
    n_pairs = pairs.count()
    log.info("lines read: %d, distinct product-customer pairs: %d", counts, n_pairs)
    popularity = pop.product_popularity(pairs)
    table = pop.top_products(popularity, h) if h > 0 else pop.list_products(popularity)
    return PopularityRun(table, int(counts), int(n_pairs), quarantine or "")


@dataclass
class ClusteringRun:
    """Report row of a clustering job and the phase times in seconds."""

    row: tuple
    times: dict[str, float] = field(default_factory=dict)


def write_points(points: DataFrame, rejected: DataFrame, target: str) -> DataFrame:
    """Write a typed point table and its rejected lines; return the table as written."""
    spark = points.sparkSession
    points.write.mode("overwrite").parquet(os.path.join(target, "points"))
    rejected.write.mode("overwrite").parquet(os.path.join(target, "rejected"))
    written = spark.read.parquet(os.path.join(target, "points"))
    log.info("points read: %d", written.count())
    return written


def sequential_clustering_job(
    point_lines: DataFrame, dataset: str, k: int, z: int, alpha: float, rejected: str
) -> ClusteringRun:
    """Read a raw 2-D point file, solve weighted k-center with outliers (unit weights, id order)
    and score the centers on every point; search time is reported apart from reading and scoring.
    Lines that are no points are written to ``rejected``, a new folder, with their reasons."""
    times: dict[str, float] = {}
    t = time.perf_counter()
    point_sources.rejected_point_lines(point_lines, dataset, quoted=True).write.parquet(rejected)
    pts = point_sources.numbered_points(point_lines, dataset, quoted=True).select("id", "coords").persist()
    n = pts.count()
    times["read"] = time.perf_counter() - t
    dim = 2
    t = time.perf_counter()
    weighted = pts.select(F.col("id").alias("ord"), "id", "coords", F.lit(1).cast("long").alias("weight"))
    result = kc.greedy_cover(weighted, dim, k, z, alpha)
    times["search"] = time.perf_counter() - t
    t = time.perf_counter()
    objective = geo.kcenter_objective(pts, dim, kc.center_list(result), z).collect()[0]["objective"] if n else 0.0
    times["objective"] = time.perf_counter() - t
    pts.unpersist()
    log.info("sequential k-center times: %s", times)
    row = (n, k, z, float(alpha), result.initial_radius, result.final_radius, result.guesses,
           float(objective), [pid for _, pid, _ in result.centers])
    return ClusteringRun(row, times)


def two_round_clustering_job(
    point_lines: DataFrame, dataset: str, k: int, z: int, buckets: int, rejected: str
) -> ClusteringRun:
    """Read a raw d-dimensional point file, build coresets over L buckets, solve on their union
    (alpha 2) and score on all points; load, round one, round two and objective are timed apart.
    Lines that are no points are written to ``rejected``, a new folder, with their reasons."""
    times: dict[str, float] = {}
    t = time.perf_counter()
    point_sources.rejected_point_lines(point_lines, dataset, quoted=False).write.parquet(rejected)
    pts = point_sources.numbered_points(point_lines, dataset, quoted=False).select("id", "coords").persist()
    n = pts.count()
    times["load"] = time.perf_counter() - t
    if n == 0:
        return ClusteringRun((0, k, z, buckets, 0.0, 0.0, 0, 0.0, []), times)
    dim = len(pts.select("coords").first()[0])
    t = time.perf_counter()
    coreset = kc.weighted_coreset(pts, dim, k, z, buckets)
    times["round1"] = time.perf_counter() - t
    t = time.perf_counter()
    result = kc.solve_coreset(coreset, dim, k, z, buckets, 2.0)
    times["round2"] = time.perf_counter() - t
    t = time.perf_counter()
    objective = geo.kcenter_objective(pts, dim, kc.center_list(result), z).collect()[0]["objective"]
    times["objective"] = time.perf_counter() - t
    pts.unpersist()
    log.info("two-round k-center times: %s", times)
    row = (n, k, z, buckets, result.initial_radius, result.final_radius, result.guesses,
           float(objective), [pid for _, pid, _ in result.centers])
    return ClusteringRun(row, times)
