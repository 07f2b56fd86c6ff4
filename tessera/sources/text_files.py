"""Plain text files as a table of numbered lines, the form that the parsers of exports and point files take."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _decoded(path: Column) -> Column:
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name, line_no, line`` of all UTF-8 text files below ``folder``.

    A line ends at LF, CR LF or CR. ``file_name`` is the file's own name, or the value of ``file_name=...`` where the
    file lies in a partition folder of that column. Large files are read in blocks by many tasks: a line's number is
    its place in its block plus the lines of the file's earlier blocks, so the way files are split changes nothing.
    """
    blocks = spark.read.option("recursiveFileLookup", True).text(folder).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"),
    )
    sizes = blocks.groupBy("path", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("path", "block", "first", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"))
    path = _decoded(F.col("path"))
    partition = F.regexp_extract(path, "/file_name=([^/]*)/[^/]*$", 1)
    name = F.when(partition != "", _decoded(partition)).otherwise(F.substring_index(path, "/", -1))
    return blocks.join(starts, ["path", "block"]).select(
        name.alias("file_name"), (F.col("before") + F.col("place") - F.col("first") + 1).alias("line_no"), "line"
    )


def load_folders(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """``dataset, file_name, line_no, line`` of several folders, given as ``{dataset: folder}``."""
    parts = [numbered_lines(spark, folder).select(F.lit(name).alias("dataset"), "*") for name, folder in folders.items()]
    loaded = parts[0]
    for part in parts[1:]:
        loaded = loaded.unionByName(part)
    return loaded
