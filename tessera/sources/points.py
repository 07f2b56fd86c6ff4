"""Point sources: typed point tables, given center sets and raw point files.

A clean point is one distinct ``point_id`` whose coordinates are non-null, have the data set's
dimension and are all finite. Copies of a row (same ``point_id``) are identical, so filtering
before removing copies gives the same points and shuffles fewer rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.fields import comma_fields, parse_decimal
from tessera.functions.vectors import finite_vector
from tessera.operators.ordering import with_position

# Dimension of each typed point data set.
DATASET_DIMENSIONS = {"geo2": 2, "feat8": 8, "emb24": 24}

# Most centers turned into literal expressions; larger center sets are refused.
MAX_LITERAL_CENTERS = 4096

REASON_EMPTY = "empty"
REASON_NOT_NUMERIC = "not_numeric"
REASON_WRONG_DIMENSION = "wrong_dimension"

# Raw 2-D point files are read as CSV with double-quote quoting, other data sets split on commas.
QUOTED_DATASETS = ("plane",)


def dimension_of(dataset: str) -> int:
    try:
        return DATASET_DIMENSIONS[dataset]
    except KeyError:
        raise ValueError(f"unknown point data set {dataset!r}") from None


def clean_points(point_vectors: DataFrame, dataset: str, dim: int | None = None) -> DataFrame:
    """``id, coords, weight`` of the clean points of one typed data set."""
    dim = dim or dimension_of(dataset)
    return (
        point_vectors.where((F.col("dataset") == dataset) & finite_vector("coords", dim))
        .select(F.col("point_id").alias("id"), "coords", "weight")
        .dropDuplicates(["id"])
    )


def load_centers(
    center_sets: DataFrame, center_set: str, limit: int = MAX_LITERAL_CENTERS
) -> list[tuple[int, tuple[float, ...]]]:
    """The centers of one named set as ``(center_rank, coords)``, in rank order.

    Center sets are small by nature; the read is capped and a larger set is an error.
    """
    rows = (
        center_sets.where(F.col("center_set") == center_set)
        .select("center_rank", "coords")
        .orderBy("center_rank")
        .limit(limit + 1)
        .collect()
    )
    if len(rows) > limit:
        raise ValueError(f"center set {center_set!r} has more than {limit} centers")
    if not rows:
        raise ValueError(f"center set {center_set!r} is empty or missing")
    return [(int(r["center_rank"]), tuple(float(v) for v in r["coords"])) for r in rows]


def parse_coordinate_lines(point_lines: DataFrame, dataset: str) -> DataFrame:
    """Lines of one raw data set where every field is a coordinate.

    Returns ``file_name, line_no, line, n_fields, values, passes`` where ``passes`` means every
    trimmed field is a finite decimal number.
    """
    lines = point_lines.where(F.col("dataset") == dataset).select("file_name", "line_no", "line")
    fields = comma_fields("line")
    parsed = lines.select("file_name", "line_no", "line", fields.alias("_f"))
    values = F.transform("_f", lambda t: parse_decimal(t))
    passes = (F.col("line") != "") & F.forall("_values", lambda v: v.isNotNull())
    return parsed.select(
        "file_name", "line_no", "line", F.size("_f").alias("n_fields"), values.alias("_values")
    ).select("file_name", "line_no", "line", "n_fields", F.col("_values").alias("values"),
             passes.alias("passes"))


def first_dimension(parsed: DataFrame) -> int | None:
    """Field count of the first passing line in (file_name, line_no) order."""
    first = (
        parsed.where("passes")
        .orderBy("file_name", "line_no")
        .select("n_fields")
        .limit(1)
        .collect()
    )
    return int(first[0][0]) if first else None


def coordinate_line_reasons(parsed: DataFrame, dim: int | None) -> DataFrame:
    """``reason`` per line (null when accepted) for data sets where every field is a coordinate."""
    reason = (
        F.when(F.col("line") == "", F.lit(REASON_EMPTY))
        .when(~F.col("passes"), F.lit(REASON_NOT_NUMERIC))
        .when(F.col("n_fields") != F.lit(dim if dim is not None else -1), F.lit(REASON_WRONG_DIMENSION))
    )
    return parsed.withColumn("reason", reason)


def parse_quoted_lines(point_lines: DataFrame, dataset: str) -> DataFrame:
    """Lines of a raw 2-D data set read as quoted CSV; only the first two fields count.

    Returns ``file_name, line_no, line, x, y, reason`` with ``reason`` null when accepted.
    A line has two or more fields when it holds a comma outside double quotes.
    """
    lines = point_lines.where(F.col("dataset") == dataset).select("file_name", "line_no", "line")
    unquoted = F.from_csv(
        F.col("line"), "x STRING, y STRING", {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}
    )
    outside_quotes = F.regexp_replace(F.col("line"), '"[^"]*"', "")
    parsed = lines.select(
        "file_name",
        "line_no",
        "line",
        outside_quotes.contains(",").alias("_two"),
        unquoted.alias("_csv"),
    )
    x = parse_decimal(F.col("_csv.x"))
    y = parse_decimal(F.col("_csv.y"))
    reason = (
        F.when(F.col("line") == "", F.lit(REASON_EMPTY))
        .when(~F.col("_two"), F.lit(REASON_WRONG_DIMENSION))
        .when(x.isNull() | y.isNull(), F.lit(REASON_NOT_NUMERIC))
    )
    return parsed.select("file_name", "line_no", "line", x.alias("x"), y.alias("y"), reason.alias("reason"))


def raw_point_lines(point_lines: DataFrame, dataset: str, quoted: bool | None = None) -> DataFrame:
    """Every line of one raw data set with ``coords`` (null when rejected) and ``reason``.

    ``quoted`` reads lines as quoted CSV whose first two fields are the coordinates; otherwise every field is one.
    Unless given, it follows from the data set.
    """
    if dataset in QUOTED_DATASETS if quoted is None else quoted:
        parsed = parse_quoted_lines(point_lines, dataset)
        return parsed.select(
            "file_name", "line_no", "line",
            F.when(F.col("reason").isNull(), F.array("x", "y")).alias("coords"),
            "reason",
        )
    parsed = parse_coordinate_lines(point_lines, dataset)
    dim = first_dimension(parsed)
    checked = coordinate_line_reasons(parsed, dim)
    return checked.select(
        "file_name", "line_no", "line",
        F.when(F.col("reason").isNull(), F.col("values")).alias("coords"),
        "reason",
    )


def numbered_points(point_lines: DataFrame, dataset: str, quoted: bool | None = None) -> DataFrame:
    """Accepted lines numbered 0, 1, ... in (file_name, line_no) order: ``id, coords, file_name, line_no``.

    Identical coordinates on different lines stay separate points.
    """
    accepted = raw_point_lines(point_lines, dataset, quoted).where(F.col("reason").isNull())
    numbered = with_position(
        accepted.select("file_name", "line_no", "coords"), ["file_name", "line_no"], name="id", start=0
    )
    return numbered.select("id", "coords", "file_name", "line_no")


def rejected_point_lines(point_lines: DataFrame, dataset: str, quoted: bool | None = None) -> DataFrame:
    """Rejected lines of one raw data set with file, line number and reason."""
    return raw_point_lines(point_lines, dataset, quoted).where(F.col("reason").isNotNull()).select(
        F.lit(dataset).alias("dataset"), "file_name", "line_no", "line", "reason"
    )
