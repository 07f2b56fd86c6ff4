"""Point queries over the typed point table ``point_vectors`` and the center sets ``center_sets``.

Each query names the data set and parameters it runs with; the operator functions it calls
take them as arguments. The SQL constants state the same results for DuckDB.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.vectors import coordinate_terms, squared_distance_to
from tessera.operators import geometry as geo
from tessera.operators.leaves import close_pair_distance
from tessera.operators.ordering import top_rows
from tessera.session import read_table
from tessera.sources.points import DATASET_DIMENSIONS, clean_points, dimension_of, load_centers


def _points(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    return clean_points(read_table(spark, folder, "point_vectors"), dataset)


def _centers(spark: SparkSession, folder: str, center_set: str):
    return load_centers(read_table(spark, folder, "center_sets"), center_set)


# ---------------------------------------------------------------- operators with parameters


def nearest_center_of(spark, folder, dataset: str, center_set: str) -> DataFrame:
    """Every clean point with its nearest center (lowest rank on ties) and the distance."""
    dim = dimension_of(dataset)
    near = geo.nearest_center(_points(spark, folder, dataset), dim, _centers(spark, folder, center_set))
    return near.select("id", "center_rank", "distance")


def center_distances_of(spark, folder, dataset: str, center_set: str) -> DataFrame:
    """Distance from every clean point to every center of the set."""
    dim = dimension_of(dataset)
    return geo.center_distances(_points(spark, folder, dataset), dim, _centers(spark, folder, center_set))


def cluster_summary_of(spark, folder, dataset: str, center_set: str) -> DataFrame:
    """Per center: points and weight served, farthest and mean distance; idle centers included."""
    dim = dimension_of(dataset)
    centers = _centers(spark, folder, center_set)
    near = geo.nearest_center(_points(spark, folder, dataset), dim, centers)
    served = near.groupBy("center_rank").agg(
        F.count(F.lit(1)).alias("points"),
        F.sum("weight").cast("long").alias("weight"),
        F.max("distance").alias("max_distance"),
        F.avg("distance").alias("mean_distance"),
    )
    ranks = spark.createDataFrame([(int(r),) for r, _ in centers], "center_rank INT")
    return ranks.join(F.broadcast(served), "center_rank", "left").select(
        "center_rank",
        F.coalesce("points", F.lit(0)).cast("long").alias("points"),
        F.coalesce("weight", F.lit(0)).cast("long").alias("weight"),
        "max_distance",
        "mean_distance",
    )


def farthest_point_of(spark, folder, dataset: str, center_set: str) -> DataFrame:
    """The clean point farthest from its nearest center, lowest id on ties."""
    dim = dimension_of(dataset)
    d = geo.min_distance("coords", dim, _centers(spark, folder, center_set))
    scored = _points(spark, folder, dataset).select("id", d.alias("distance"))
    return scored.orderBy(F.col("distance").desc(), F.col("id").asc()).limit(1)


def kcenter_objective_of(spark, folder, dataset: str, center_set: str, z: int) -> DataFrame:
    """Point count and the (z+1)-th largest nearest-center distance."""
    dim = dimension_of(dataset)
    return geo.kcenter_objective(_points(spark, folder, dataset), dim, _centers(spark, folder, center_set), z)


def objective_by_z_of(spark, folder, dataset: str, center_set: str, max_z: int) -> DataFrame:
    """The objective for every outlier budget 0..max_z, from one top-(max_z+1) of distances."""
    dim = dimension_of(dataset)
    d = geo.min_distance("coords", dim, _centers(spark, folder, center_set))
    top = (
        _points(spark, folder, dataset)
        .select(d.alias("distance"))
        .orderBy(F.col("distance").desc())
        .limit(max_z + 1)
    )
    ranked = top.select(
        (F.row_number().over(Window.orderBy(F.col("distance").desc())) - 1).cast("int").alias("z"),
        "distance",
    )
    budgets = spark.range(max_z + 1).select(F.col("id").cast("int").alias("z"))
    return budgets.join(F.broadcast(ranked), "z", "left").select(
        "z", F.coalesce("distance", F.lit(0.0)).alias("objective")
    )


def outlier_points_of(spark, folder, dataset: str, center_set: str, z: int) -> DataFrame:
    """The z points farthest from their nearest center, with positions 1..z."""
    dim = dimension_of(dataset)
    near = geo.nearest_center(_points(spark, folder, dataset), dim, _centers(spark, folder, center_set))
    ranked = top_rows(near, [F.col("distance").desc(), F.col("id").asc()], z)
    return ranked.select(F.col("position").cast("int").alias("position"), "id", "center_rank", "distance")


def uncovered_points_of(spark, folder, dataset: str, center_set: str, radius: float) -> DataFrame:
    """Clean points at distance >= radius from every center."""
    dim = dimension_of(dataset)
    left = geo.uncovered(_points(spark, folder, dataset), dim, _centers(spark, folder, center_set), radius)
    return left.select("id", "weight", "distance")


def uncovered_weight_of(spark, folder, dataset: str, center_set: str, radius: float, z: int) -> DataFrame:
    """Uncovered point count and weight, and whether the weight fits the budget z."""
    left = uncovered_points_of(spark, folder, dataset, center_set, radius)
    total = F.coalesce(F.sum("weight"), F.lit(0)).cast("long")
    return left.agg(F.count(F.lit(1)).alias("points"), total.alias("weight")).select(
        "points", "weight", (F.col("weight") <= F.lit(int(z))).alias("within_budget")
    )


def kmeans_cost_of(spark, folder, dataset: str, center_set: str) -> DataFrame:
    """Points, weight and total weighted squared distance to the nearest center."""
    dim = dimension_of(dataset)
    centers = _centers(spark, folder, center_set)
    terms = coordinate_terms("coords", dim)
    sqs = [squared_distance_to(terms, c) for _, c in centers]
    s = sqs[0] if len(sqs) == 1 else F.least(*sqs)
    pts = _points(spark, folder, dataset)
    return pts.agg(
        F.count(F.lit(1)).alias("points"),
        F.coalesce(F.sum("weight"), F.lit(0)).cast("long").alias("weight"),
        F.coalesce(F.sum(F.col("weight") * s), F.lit(0.0)).alias("cost"),
    )


def kmedian_cost_of(spark, folder, dataset: str, center_set: str) -> DataFrame:
    """Points and total weighted distance to the nearest center."""
    dim = dimension_of(dataset)
    d = geo.min_distance("coords", dim, _centers(spark, folder, center_set))
    return _points(spark, folder, dataset).agg(
        F.count(F.lit(1)).alias("points"),
        F.coalesce(F.sum(F.col("weight") * d), F.lit(0.0)).alias("cost"),
    )


def radius_join_of(spark, folder, dataset: str, radius: float) -> DataFrame:
    """Ordered pairs of clean points within ``radius``, self pairs included."""
    dim = dimension_of(dataset)
    pts = _points(spark, folder, dataset)
    return geo.radius_join(pts, pts, dim, radius).select("left_id", "right_id", "distance")


def ball_weights_of(spark, folder, dataset: str, radius: float) -> DataFrame:
    """Per clean point: weight and number of clean points within ``radius``."""
    return geo.ball_weights(_points(spark, folder, dataset), dimension_of(dataset), radius)


def heaviest_ball_of(spark, folder, dataset: str, radius: float) -> DataFrame:
    """The clean point whose ball holds the most weight, lowest id on ties."""
    balls = ball_weights_of(spark, folder, dataset, radius)
    return balls.orderBy(F.col("ball_weight").desc(), F.col("id").asc()).limit(1).select("id", "ball_weight")


def closest_pair_of(spark, folder, dataset: str) -> DataFrame:
    """The two nearest clean points with different coordinates.

    Neighbours in a tree's leaves give a small distance that two points have, and one grid join
    within it finds the closest pair. If no neighbours differ, a radius guess from the bounding box
    is tried, and the radius doubles while no pair of distinct points lies within it. The first try
    that finds a pair holds the exact answer, since closer pairs always fall inside it.
    """
    dim = dimension_of(dataset)
    pts = _points(spark, folder, dataset).select("id", "coords").persist()
    try:
        terms = coordinate_terms("coords", dim)
        stats = pts.agg(
            F.count(F.lit(1)).alias("n"),
            *[F.min(t).alias(f"lo{i}") for i, t in enumerate(terms)],
            *[F.max(t).alias(f"hi{i}") for i, t in enumerate(terms)],
        ).collect()[0]
        n = stats["n"]
        empty = spark.createDataFrame([], "left_id BIGINT, right_id BIGINT, distance DOUBLE")
        if n < 2:
            return empty
        extents = [stats[f"hi{i}"] - stats[f"lo{i}"] for i in range(dim)]
        span = max(max(abs(stats[f"hi{i}"]), abs(stats[f"lo{i}"])) for i in range(dim))
        diameter = math.sqrt(sum(e * e for e in extents))
        if diameter == 0.0:
            return empty
        volume_side = max(diameter / max(n, 1) ** (1.0 / dim), diameter * 1e-9)
        radius = close_pair_distance(pts) or volume_side
        while True:
            pairs = geo.radius_join(pts, pts, dim, radius, span=span).where(
                (F.col("left_id") < F.col("right_id")) & (F.col("distance") > 0.0)
            )
            best = (
                pairs.orderBy("distance", "left_id", "right_id")
                .limit(1)
                .select("left_id", "right_id", "distance")
                .collect()
            )
            if best:
                row = best[0]
                return spark.createDataFrame(
                    [(int(row[0]), int(row[1]), float(row[2]))],
                    "left_id BIGINT, right_id BIGINT, distance DOUBLE",
                )
            if radius > diameter:
                return empty
            radius *= 2.0
    finally:
        pts.unpersist()


def duplicate_point_groups_of(spark, folder, dataset: str) -> DataFrame:
    """Coordinate vectors held by two or more clean points, with their ids and total weight.

    ``x + 0.0`` turns -0.0 into 0.0, so coordinates group by numeric value.
    """
    pts = _points(spark, folder, dataset)
    keyed = pts.select("id", "weight", F.transform("coords", lambda x: x + F.lit(0.0)).alias("coords"))
    groups = keyed.groupBy("coords").agg(
        F.array_sort(F.collect_list("id")).alias("ids"),
        F.count(F.lit(1)).alias("n"),
        F.sum("weight").cast("long").alias("total_weight"),
    )
    return groups.where(F.col("n") >= 2)


def initial_radius_of(spark, folder, dataset: str, k: int, z: int) -> DataFrame:
    """Half the smallest distance among the first k+z+1 distinct points in id order."""
    from tessera.plans.kcenter import first_distinct_points, half_min_distance

    taken = first_distinct_points(_points(spark, folder, dataset), k + z + 1)
    radius = half_min_distance([c for _, c in taken])
    return spark.createDataFrame([(len(taken), radius)], "taken BIGINT, initial_radius DOUBLE")


def point_set_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per typed data set: rows, points, clean points, rejects, weight, distinct vectors, bounding box."""
    table = read_table(spark, folder, "point_vectors")
    dim = F.col("_dim")
    dims = None
    for name, d in DATASET_DIMENSIONS.items():
        dims = (F.when(F.col("dataset") == name, F.lit(d)) if dims is None
                else dims.when(F.col("dataset") == name, F.lit(d)))
    rows = table.groupBy("dataset").agg(F.count(F.lit(1)).alias("row_count"))
    with_dim = table.select("dataset", "point_id", "coords", "weight", dims.alias("_dim"))
    clean_flag = (
        dim.isNotNull() & F.col("coords").isNotNull() & (F.size("coords") == dim)
        & F.forall("coords", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    )
    per_point = with_dim.select("dataset", "point_id", "coords", "weight", clean_flag.alias("clean")) \
        .dropDuplicates(["dataset", "point_id"])
    counts = per_point.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("points"),
        F.count(F.when(F.col("clean"), F.lit(1))).alias("clean"),
        F.coalesce(F.sum(F.when(F.col("clean"), F.col("weight"))), F.lit(0)).cast("long").alias("total_weight"),
        F.count_distinct(F.when(F.col("clean"), F.transform("coords", lambda x: x + F.lit(0.0)))).alias(
            "distinct_coords"
        ),
    )
    coords = per_point.where("clean").select("dataset", F.posexplode("coords").alias("pos", "value"))
    extent = coords.groupBy("dataset", "pos").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    boxes = extent.groupBy("dataset").agg(
        F.array_sort(F.collect_list(F.struct("pos", "lo", "hi"))).alias("_box")
    ).select(
        "dataset",
        F.transform("_box", lambda s: s["lo"]).alias("min_coords"),
        F.transform("_box", lambda s: s["hi"]).alias("max_coords"),
    )
    return (
        rows.join(counts, "dataset")
        .join(boxes, "dataset", "left")
        .select(
            "dataset", "row_count", "points", "clean",
            (F.col("points") - F.col("clean")).alias("rejected"),
            "total_weight", "distinct_coords", "min_coords", "max_coords",
        )
    )


# ---------------------------------------------------------------- registered parameter sets

NEAREST_DATASET, NEAREST_SET = "geo2", "geo2_tied"
DISTANCES_DATASET, DISTANCES_SET = "feat8", "feat8_near"
SUMMARY_DATASET, SUMMARY_SET = "geo2", "geo2_tied"
FARTHEST_DATASET, FARTHEST_SET = "emb24", "emb24_random"
OBJECTIVE_DATASET, OBJECTIVE_SET, OBJECTIVE_Z = "geo2", "geo2_near", 5
BY_Z_DATASET, BY_Z_SET, BY_Z_MAX = "feat8", "feat8_near", 20
OUTLIER_DATASET, OUTLIER_SET, OUTLIER_Z = "geo2", "geo2_near", 5
COVER_DATASET, COVER_SET, COVER_RADIUS, COVER_Z = "geo2", "geo2_near", 300.0, 100
KMEANS_DATASET, KMEANS_SET = "geo2", "geo2_random"
KMEDIAN_DATASET, KMEDIAN_SET = "feat8", "feat8_near"
BALL_DATASET, BALL_RADIUS = "geo2", 10.0
CLOSEST_DATASET = "feat8"
DUPLICATE_DATASET = "geo2"
INITIAL_DATASET, INITIAL_K, INITIAL_Z = "geo2", 6, 5


def nearest_center(spark: SparkSession, folder: str) -> DataFrame:
    """geo2 points against the set holding one center twice (ties go to the lower rank)."""
    return nearest_center_of(spark, folder, NEAREST_DATASET, NEAREST_SET)


def center_distances(spark: SparkSession, folder: str) -> DataFrame:
    return center_distances_of(spark, folder, DISTANCES_DATASET, DISTANCES_SET)


def cluster_summary(spark: SparkSession, folder: str) -> DataFrame:
    return cluster_summary_of(spark, folder, SUMMARY_DATASET, SUMMARY_SET)


def farthest_point(spark: SparkSession, folder: str) -> DataFrame:
    return farthest_point_of(spark, folder, FARTHEST_DATASET, FARTHEST_SET)


def kcenter_objective(spark: SparkSession, folder: str) -> DataFrame:
    return kcenter_objective_of(spark, folder, OBJECTIVE_DATASET, OBJECTIVE_SET, OBJECTIVE_Z)


def objective_by_z(spark: SparkSession, folder: str) -> DataFrame:
    return objective_by_z_of(spark, folder, BY_Z_DATASET, BY_Z_SET, BY_Z_MAX)


def outlier_points(spark: SparkSession, folder: str) -> DataFrame:
    return outlier_points_of(spark, folder, OUTLIER_DATASET, OUTLIER_SET, OUTLIER_Z)


def uncovered_points(spark: SparkSession, folder: str) -> DataFrame:
    return uncovered_points_of(spark, folder, COVER_DATASET, COVER_SET, COVER_RADIUS)


def uncovered_weight(spark: SparkSession, folder: str) -> DataFrame:
    return uncovered_weight_of(spark, folder, COVER_DATASET, COVER_SET, COVER_RADIUS, COVER_Z)


def kmeans_cost(spark: SparkSession, folder: str) -> DataFrame:
    return kmeans_cost_of(spark, folder, KMEANS_DATASET, KMEANS_SET)


def kmedian_cost(spark: SparkSession, folder: str) -> DataFrame:
    return kmedian_cost_of(spark, folder, KMEDIAN_DATASET, KMEDIAN_SET)


def radius_join(spark: SparkSession, folder: str) -> DataFrame:
    return radius_join_of(spark, folder, BALL_DATASET, BALL_RADIUS)


def ball_weights(spark: SparkSession, folder: str) -> DataFrame:
    return ball_weights_of(spark, folder, BALL_DATASET, BALL_RADIUS)


def heaviest_ball(spark: SparkSession, folder: str) -> DataFrame:
    return heaviest_ball_of(spark, folder, BALL_DATASET, BALL_RADIUS)


def closest_pair(spark: SparkSession, folder: str) -> DataFrame:
    return closest_pair_of(spark, folder, CLOSEST_DATASET)


def duplicate_point_groups(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_point_groups_of(spark, folder, DUPLICATE_DATASET)


def initial_radius(spark: SparkSession, folder: str) -> DataFrame:
    return initial_radius_of(spark, folder, INITIAL_DATASET, INITIAL_K, INITIAL_Z)


# ---------------------------------------------------------------- DuckDB statements


def _clean_sql(dataset: str) -> str:
    dim = DATASET_DIMENSIONS[dataset]
    return f"""clean AS (
  SELECT DISTINCT ON (point_id) point_id AS id, coords, weight FROM point_vectors
  WHERE dataset = '{dataset}' AND coords IS NOT NULL AND len(coords) = {dim}
    AND list_bool_and(list_transform(coords, lambda x: x IS NOT NULL AND isfinite(x)))
)"""


def _sq_sql(a: str, b: str, dim: int) -> str:
    terms = [f"(({a}[{i}] - {b}[{i}]) * ({a}[{i}] - {b}[{i}]))" for i in range(1, dim + 1)]
    expr = terms[0]
    for t in terms[1:]:
        expr = f"({expr} + {t})"
    return expr


def _nearest_sql(dataset: str, center_set: str) -> str:
    dim = DATASET_DIMENSIONS[dataset]
    return f"""{_clean_sql(dataset)},
centers AS (SELECT center_rank, coords FROM center_sets WHERE center_set = '{center_set}'),
dists AS (
  SELECT p.id, p.weight, c.center_rank, {_sq_sql('p.coords', 'c.coords', dim)} AS sq,
         sqrt({_sq_sql('p.coords', 'c.coords', dim)}) AS distance
  FROM clean p, centers c
),
nearest AS (
  SELECT * FROM dists QUALIFY row_number() OVER (PARTITION BY id ORDER BY distance, center_rank) = 1
)"""


NEAREST_CENTER_SQL = f"""
WITH {_nearest_sql(NEAREST_DATASET, NEAREST_SET)}
SELECT id, center_rank, distance FROM nearest
"""

CENTER_DISTANCES_SQL = f"""
WITH {_nearest_sql(DISTANCES_DATASET, DISTANCES_SET)}
SELECT id, center_rank, sq AS squared_distance, distance FROM dists
"""

CLUSTER_SUMMARY_SQL = f"""
WITH {_nearest_sql(SUMMARY_DATASET, SUMMARY_SET)}
SELECT c.center_rank, count(n.id)::BIGINT AS points, coalesce(sum(n.weight), 0)::BIGINT AS weight,
       max(n.distance) AS max_distance, avg(n.distance) AS mean_distance
FROM centers c LEFT JOIN nearest n ON n.center_rank = c.center_rank
GROUP BY c.center_rank
"""

FARTHEST_POINT_SQL = f"""
WITH {_nearest_sql(FARTHEST_DATASET, FARTHEST_SET)}
SELECT id, distance FROM nearest ORDER BY distance DESC, id LIMIT 1
"""

KCENTER_OBJECTIVE_SQL = f"""
WITH {_nearest_sql(OBJECTIVE_DATASET, OBJECTIVE_SET)}
SELECT (SELECT count(*) FROM nearest)::BIGINT AS points,
       coalesce((SELECT distance FROM nearest ORDER BY distance DESC LIMIT 1 OFFSET {OBJECTIVE_Z}), 0.0) AS objective
"""

OBJECTIVE_BY_Z_SQL = f"""
WITH {_nearest_sql(BY_Z_DATASET, BY_Z_SET)},
ranked AS (SELECT (row_number() OVER (ORDER BY distance DESC) - 1)::INT AS z, distance FROM nearest)
SELECT b.z::INT AS z, coalesce(r.distance, 0.0) AS objective
FROM range(0, {BY_Z_MAX + 1}) b(z) LEFT JOIN ranked r ON r.z = b.z
"""

OUTLIER_POINTS_SQL = f"""
WITH {_nearest_sql(OUTLIER_DATASET, OUTLIER_SET)}
SELECT row_number() OVER (ORDER BY distance DESC, id)::INT AS position, id, center_rank, distance
FROM nearest ORDER BY distance DESC, id LIMIT {OUTLIER_Z}
"""

UNCOVERED_POINTS_SQL = f"""
WITH {_nearest_sql(COVER_DATASET, COVER_SET)}
SELECT id, weight, distance FROM nearest WHERE distance >= {COVER_RADIUS}
"""

UNCOVERED_WEIGHT_SQL = f"""
WITH {_nearest_sql(COVER_DATASET, COVER_SET)},
left_over AS (SELECT * FROM nearest WHERE distance >= {COVER_RADIUS})
SELECT count(*)::BIGINT AS points, coalesce(sum(weight), 0)::BIGINT AS weight,
       coalesce(sum(weight), 0) <= {COVER_Z} AS within_budget
FROM left_over
"""

KMEANS_COST_SQL = f"""
WITH {_nearest_sql(KMEANS_DATASET, KMEANS_SET)}
SELECT count(*)::BIGINT AS points, coalesce(sum(weight), 0)::BIGINT AS weight,
       coalesce(sum(weight * sq), 0.0) AS cost
FROM nearest
"""

KMEDIAN_COST_SQL = f"""
WITH {_nearest_sql(KMEDIAN_DATASET, KMEDIAN_SET)}
SELECT count(*)::BIGINT AS points, coalesce(sum(weight * distance), 0.0) AS cost FROM nearest
"""

_BALL_DIM = DATASET_DIMENSIONS[BALL_DATASET]
RADIUS_JOIN_SQL = f"""
WITH {_clean_sql(BALL_DATASET)}
SELECT a.id AS left_id, b.id AS right_id, sqrt({_sq_sql('a.coords', 'b.coords', _BALL_DIM)}) AS distance
FROM clean a JOIN clean b
  ON abs(a.coords[1] - b.coords[1]) <= {BALL_RADIUS} AND abs(a.coords[2] - b.coords[2]) <= {BALL_RADIUS}
WHERE sqrt({_sq_sql('a.coords', 'b.coords', _BALL_DIM)}) <= {BALL_RADIUS}
"""

BALL_WEIGHTS_SQL = f"""
WITH {_clean_sql(BALL_DATASET)}
SELECT a.id, sum(b.weight)::BIGINT AS ball_weight, count(*)::BIGINT AS neighbors
FROM clean a JOIN clean b
  ON abs(a.coords[1] - b.coords[1]) <= {BALL_RADIUS} AND abs(a.coords[2] - b.coords[2]) <= {BALL_RADIUS}
WHERE sqrt({_sq_sql('a.coords', 'b.coords', _BALL_DIM)}) <= {BALL_RADIUS}
GROUP BY a.id
"""

HEAVIEST_BALL_SQL = f"""
WITH {_clean_sql(BALL_DATASET)},
balls AS (
  SELECT a.id, sum(b.weight)::BIGINT AS ball_weight
  FROM clean a JOIN clean b
    ON abs(a.coords[1] - b.coords[1]) <= {BALL_RADIUS} AND abs(a.coords[2] - b.coords[2]) <= {BALL_RADIUS}
  WHERE sqrt({_sq_sql('a.coords', 'b.coords', _BALL_DIM)}) <= {BALL_RADIUS}
  GROUP BY a.id
)
SELECT id, ball_weight FROM balls ORDER BY ball_weight DESC, id LIMIT 1
"""

_CLOSEST_DIM = DATASET_DIMENSIONS[CLOSEST_DATASET]
CLOSEST_PAIR_SQL = f"""
WITH {_clean_sql(CLOSEST_DATASET)},
pairs AS (
  SELECT a.id AS left_id, b.id AS right_id, sqrt({_sq_sql('a.coords', 'b.coords', _CLOSEST_DIM)}) AS distance
  FROM clean a JOIN clean b ON a.id < b.id
)
SELECT left_id, right_id, distance FROM pairs WHERE distance > 0
ORDER BY distance, left_id, right_id LIMIT 1
"""

DUPLICATE_POINT_GROUPS_SQL = f"""
WITH {_clean_sql(DUPLICATE_DATASET)}
SELECT list_transform(coords, lambda x: x + 0.0) AS coords, list_sort(list(id)) AS ids,
       count(*)::BIGINT AS n, sum(weight)::BIGINT AS total_weight
FROM clean GROUP BY list_transform(coords, lambda x: x + 0.0) HAVING count(*) >= 2
"""

_INITIAL_DIM = DATASET_DIMENSIONS[INITIAL_DATASET]
INITIAL_RADIUS_SQL = f"""
WITH {_clean_sql(INITIAL_DATASET)},
firsts AS (
  SELECT list_transform(coords, lambda x: x + 0.0) AS coords, min(id) AS id
  FROM clean GROUP BY list_transform(coords, lambda x: x + 0.0)
),
taken AS (SELECT * FROM firsts ORDER BY id LIMIT {INITIAL_K + INITIAL_Z + 1})
SELECT (SELECT count(*) FROM taken)::BIGINT AS taken,
       coalesce((SELECT min(sqrt({_sq_sql('a.coords', 'b.coords', _INITIAL_DIM)})) / 2
                 FROM taken a JOIN taken b ON a.id < b.id), 0.0) AS initial_radius
"""

POINT_SET_PROFILE_SQL = """
WITH dims AS (SELECT * FROM (VALUES ('geo2', 2), ('feat8', 8), ('emb24', 24)) t(dataset, dim)),
rows_ AS (SELECT dataset, count(*)::BIGINT AS row_count FROM point_vectors GROUP BY dataset),
per_point AS (
  SELECT DISTINCT ON (p.dataset, p.point_id) p.dataset, p.point_id, p.coords, p.weight,
         coalesce(d.dim IS NOT NULL AND p.coords IS NOT NULL AND len(p.coords) = d.dim
           AND list_bool_and(list_transform(p.coords, lambda x: x IS NOT NULL AND isfinite(x))), false) AS clean
  FROM point_vectors p LEFT JOIN dims d ON d.dataset = p.dataset
),
counts AS (
  SELECT dataset, count(*)::BIGINT AS points, count(*) FILTER (WHERE clean)::BIGINT AS clean,
         coalesce(sum(weight) FILTER (WHERE clean), 0)::BIGINT AS total_weight,
         count(DISTINCT list_transform(coords, lambda x: x + 0.0)) FILTER (WHERE clean)::BIGINT AS distinct_coords
  FROM per_point GROUP BY dataset
),
coords AS (
  SELECT dataset, unnest(generate_series(1, len(coords))) AS pos, unnest(coords) AS value
  FROM per_point WHERE clean
),
extent AS (SELECT dataset, pos, min(value) AS lo, max(value) AS hi FROM coords GROUP BY dataset, pos),
boxes AS (
  SELECT dataset, list(lo ORDER BY pos) AS min_coords, list(hi ORDER BY pos) AS max_coords
  FROM extent GROUP BY dataset
)
SELECT r.dataset, r.row_count, c.points, c.clean, (c.points - c.clean)::BIGINT AS rejected,
       c.total_weight, c.distinct_coords, b.min_coords, b.max_coords
FROM rows_ r JOIN counts c USING (dataset) LEFT JOIN boxes b USING (dataset)
"""
