"""Whole jobs over raw inputs: popularity report, transaction and point ingestion, clustering reports.

Jobs that write tables put them in a fresh folder under the shared root of the session
(``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.catalog.retail import EXPORT_LINES_SQL
from tessera.operators import geometry as geo
from tessera.plans import jobs
from tessera.session import read_table, scratch_path
from tessera.sources import points as point_sources

REPORT_TOP = 0
INGEST_DATASET = "cloud3"
WEIGHTED_DATASET = "plane"
RAW_OBJECTIVE_DATASET, RAW_OBJECTIVE_SET, RAW_OBJECTIVE_Z = "cloud3", "cloud3_near", 5
SEQUENTIAL_DATASET, SEQUENTIAL_K, SEQUENTIAL_Z, SEQUENTIAL_ALPHA = "plane", 3, 0, 0.0
MR_DATASET, MR_K, MR_Z, MR_L = "cloud7", 5, 3, 4


def popularity_report(spark: SparkSession, folder: str, h: int = REPORT_TOP, country: str = "all",
                      strict: bool = False) -> DataFrame:
    """The retail job on raw export lines: top ``h`` products by distinct buyers, or the full
    list by product id when ``h`` is 0; invalid lines go to a quarantine table."""
    lines = read_table(spark, folder, "txn_lines")
    run = jobs.popularity_job(lines, h, country, strict, quarantine=scratch_path(spark, "popularity-quarantine"))
    return run.table


def transactions_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed transactions from raw export lines, loaded once per file, invalid lines set aside."""
    target = scratch_path(spark, "transactions")
    return jobs.ingest_export_lines(read_table(spark, folder, "txn_lines"), target)


def points_ingest(spark: SparkSession, folder: str, dataset: str = INGEST_DATASET) -> DataFrame:
    """Typed, numbered points of a raw data set where every field is a coordinate."""
    point_lines = read_table(spark, folder, "point_lines")
    pts = point_sources.numbered_points(point_lines, dataset)
    rejected = point_sources.rejected_point_lines(point_lines, dataset)
    return jobs.write_points(pts, rejected, scratch_path(spark, f"points-{dataset}"))


def weighted_points_ingest(spark: SparkSession, folder: str, dataset: str = WEIGHTED_DATASET) -> DataFrame:
    """Typed 2-D points with unit weight from a raw quoted-CSV data set."""
    point_lines = read_table(spark, folder, "point_lines")
    pts = point_sources.numbered_points(point_lines, dataset, quoted=True).select(
        "id", "coords", F.lit(1).cast("long").alias("weight")
    )
    rejected = point_sources.rejected_point_lines(point_lines, dataset, quoted=True)
    return jobs.write_points(pts, rejected, scratch_path(spark, f"weighted-{dataset}"))


def point_quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected raw point lines per data set, file and reason."""
    point_lines = read_table(spark, folder, "point_lines")
    names = [r[0] for r in point_lines.select("dataset").distinct().orderBy("dataset").collect()]
    parts = [point_sources.rejected_point_lines(point_lines, name) for name in names]
    if not parts:
        return spark.createDataFrame([], "dataset STRING, file_name STRING, reason STRING, lines BIGINT")
    rejected = parts[0]
    for p in parts[1:]:
        rejected = rejected.unionByName(p)
    return rejected.groupBy("dataset", "file_name", "reason").agg(F.count(F.lit(1)).alias("lines"))


def raw_points_objective(spark: SparkSession, folder: str) -> DataFrame:
    """The k-center objective of a named center set over the accepted lines of a raw data set."""
    point_lines = read_table(spark, folder, "point_lines")
    pts = point_sources.numbered_points(point_lines, RAW_OBJECTIVE_DATASET)
    centers = point_sources.load_centers(read_table(spark, folder, "center_sets"), RAW_OBJECTIVE_SET)
    dim = len(centers[0][1])
    scored = geo.kcenter_objective(pts, dim, centers, RAW_OBJECTIVE_Z)
    return scored.select(F.col("points").alias("n"), "objective")


def kcenter_sequential_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read a raw 2-D point file, solve k-center with outliers on all of it, report and score."""
    run = jobs.sequential_clustering_job(
        read_table(spark, folder, "point_lines"), SEQUENTIAL_DATASET, SEQUENTIAL_K, SEQUENTIAL_Z, SEQUENTIAL_ALPHA,
        scratch_path(spark, "rejected-points"),
    )
    return spark.createDataFrame(
        [run.row],
        "n BIGINT, k INT, z BIGINT, alpha DOUBLE, initial_radius DOUBLE, final_radius DOUBLE, guesses INT, "
        "objective DOUBLE, center_ids ARRAY<BIGINT>",
    )


def kcenter_mr_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read a raw d-dimensional point file, run the two-round method over L buckets, report and score."""
    run = jobs.two_round_clustering_job(
        read_table(spark, folder, "point_lines"), MR_DATASET, MR_K, MR_Z, MR_L, scratch_path(spark, "rejected-points")
    )
    return spark.createDataFrame(
        [run.row],
        "n BIGINT, k INT, z BIGINT, buckets INT, initial_radius DOUBLE, final_radius DOUBLE, guesses INT, "
        "objective DOUBLE, center_ids ARRAY<BIGINT>",
    )


POPULARITY_REPORT_SQL = f"""
WITH {EXPORT_LINES_SQL},
popularity AS (
  SELECT product_id, count(DISTINCT customer_id)::BIGINT AS popularity FROM purchases GROUP BY product_id
)
SELECT row_number() OVER (ORDER BY product_id)::BIGINT AS position, product_id, popularity FROM popularity
"""

TRANSACTIONS_INGEST_SQL = rf"""
WITH {EXPORT_LINES_SQL}
SELECT DISTINCT ON (file_name, line_no) file_name, line_no, transaction_id, product_id, f[3] AS description,
       quantity, f[5] AS invoice_date,
       CASE WHEN regexp_matches(regexp_replace(f[6], '^\s+|\s+$', '', 'g'),
                                '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                 AND isfinite(TRY_CAST(regexp_replace(f[6], '^\s+|\s+$', '', 'g') AS DOUBLE))
            THEN TRY_CAST(regexp_replace(f[6], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS unit_price,
       customer_id, country
FROM lines WHERE reason IS NULL
"""

# DuckDB statement of raw point parsing: trimmed decimal fields that are finite numbers.
_NUMBER = r"""(regexp_matches(regexp_replace({f}, '^\s+|\s+$', '', 'g'),
                 '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
  AND coalesce(isfinite(TRY_CAST(regexp_replace({f}, '^\s+|\s+$', '', 'g') AS DOUBLE)), false))"""
_VALUE = r"TRY_CAST(regexp_replace({f}, '^\s+|\s+$', '', 'g') AS DOUBLE)"


def _coordinate_lines_sql(dataset: str) -> str:
    number = _NUMBER.format(f="x")
    value = _VALUE.format(f="x")
    return f"""
split_ AS (
  SELECT file_name, line_no, line, string_split(line, ',') AS f FROM point_lines WHERE dataset = '{dataset}'
),
checked AS (
  SELECT file_name, line_no, line, len(f) AS n_fields,
         line <> '' AND list_bool_and(list_transform(f, lambda x: {number})) AS passes,
         list_transform(f, lambda x: {value}) AS vals
  FROM split_
),
first_dim AS (SELECT n_fields AS d FROM checked WHERE passes ORDER BY file_name, line_no LIMIT 1),
classified AS (
  SELECT c.*, CASE WHEN line = '' THEN 'empty' WHEN NOT passes THEN 'not_numeric'
                   WHEN n_fields <> coalesce((SELECT d FROM first_dim), -1) THEN 'wrong_dimension' END AS reason
  FROM checked c
),
accepted AS (
  SELECT (row_number() OVER (ORDER BY file_name, line_no) - 1)::BIGINT AS id, vals AS coords, file_name, line_no
  FROM classified WHERE reason IS NULL
)"""


def _quoted_lines_sql(dataset: str) -> str:
    f1 = r"""regexp_extract(line, '^("[^"]*"|[^,"]*)', 1)"""
    f2 = r"""regexp_extract(line, '^(?:"[^"]*"|[^,"]*),("[^"]*"|[^,"]*)', 1)"""

    def unquote(f: str) -> str:
        return f"""(CASE WHEN {f} LIKE '"%"' THEN {f}[2:len({f}) - 1] ELSE {f} END)"""

    x, y = unquote(f1), unquote(f2)
    return f"""
classified AS (
  SELECT file_name, line_no, line,
         CASE WHEN line = '' THEN 'empty'
              WHEN NOT contains(regexp_replace(line, '"[^"]*"', '', 'g'), ',') THEN 'wrong_dimension'
              WHEN NOT ({_NUMBER.format(f=x)} AND {_NUMBER.format(f=y)}) THEN 'not_numeric' END AS reason,
         [{_VALUE.format(f=x)}, {_VALUE.format(f=y)}] AS vals
  FROM point_lines WHERE dataset = '{dataset}'
),
accepted AS (
  SELECT (row_number() OVER (ORDER BY file_name, line_no) - 1)::BIGINT AS id, vals AS coords, file_name, line_no
  FROM classified WHERE reason IS NULL
)"""


POINTS_INGEST_SQL = f"""
WITH {_coordinate_lines_sql(INGEST_DATASET)}
SELECT id, coords, file_name, line_no FROM accepted
"""

WEIGHTED_POINTS_INGEST_SQL = f"""
WITH {_quoted_lines_sql(WEIGHTED_DATASET)}
SELECT id, coords, 1::BIGINT AS weight FROM accepted
"""

POINT_QUARANTINE_SUMMARY_SQL = f"""
WITH plane AS (
  WITH {_quoted_lines_sql('plane')}
  SELECT 'plane' AS dataset, file_name, reason FROM classified WHERE reason IS NOT NULL
),
cloud3 AS (
  WITH {_coordinate_lines_sql('cloud3')}
  SELECT 'cloud3' AS dataset, file_name, reason FROM classified WHERE reason IS NOT NULL
),
cloud7 AS (
  WITH {_coordinate_lines_sql('cloud7')}
  SELECT 'cloud7' AS dataset, file_name, reason FROM classified WHERE reason IS NOT NULL
)
SELECT dataset, file_name, reason, count(*)::BIGINT AS lines
FROM (SELECT * FROM plane UNION ALL SELECT * FROM cloud3 UNION ALL SELECT * FROM cloud7)
GROUP BY ALL
"""

RAW_POINTS_OBJECTIVE_SQL = f"""
WITH {_coordinate_lines_sql(RAW_OBJECTIVE_DATASET)},
centers AS (SELECT center_rank, coords FROM center_sets WHERE center_set = '{RAW_OBJECTIVE_SET}'),
nearest AS (
  SELECT a.id, min(sqrt(list_reduce(list_transform(list_zip(a.coords, c.coords), lambda t: (t[1] - t[2]) * (t[1] - t[2])),
                                   lambda u, v: u + v))) AS distance
  FROM accepted a, centers c GROUP BY a.id
)
SELECT (SELECT count(*) FROM accepted)::BIGINT AS n,
       coalesce((SELECT distance FROM nearest ORDER BY distance DESC LIMIT 1 OFFSET {RAW_OBJECTIVE_Z}), 0.0) AS objective
"""
