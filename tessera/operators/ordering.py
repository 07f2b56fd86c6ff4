"""Ordering helpers: global positions without funnelling rows through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import shared_root


def with_position(
    df: DataFrame, order: Sequence[Column | str], name: str = "position", start: int = 1
) -> DataFrame:
    """Add consecutive positions ``start, start+1, ...`` in ``order`` across the whole table.

    The order must be total (no ties), which makes positions deterministic. Rows are range
    partitioned on the order and sorted inside each partition; the partition number and a
    per-partition row number are captured in one pass and checkpointed, so the partition
    sizes and the rows always agree. A partition's offset is the number of rows in all
    earlier partitions: one row per partition, joined back as a broadcast.
    """
    shared_root(df.sparkSession)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    tagged = ranged.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_row"),
    ).checkpoint(eager=True)
    offsets = (
        tagged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(
            "_part",
            (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"),
        )
    )
    local = F.col("_row") - F.shiftleft(F.col("_part").cast("long"), 33)
    return tagged.join(F.broadcast(offsets), "_part").select(
        *[F.col(c) for c in df.columns],
        (F.col("_offset") + local + F.lit(start)).cast("long").alias(name),
    )


def top_rows(df: DataFrame, order: Sequence[Column], h: int, name: str = "position") -> DataFrame:
    """The first ``h`` rows in ``order`` with positions 1..h (a top-k: partial top-h per task)."""
    if h < 1:
        raise ValueError("h must be at least 1")
    top = df.orderBy(*order).limit(h)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long"))


def top_rows_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    h: int,
    name: str = "position",
) -> DataFrame:
    """The first ``h`` rows of every group, with positions 1..h inside the group.

    ``row_number() <= h`` lets the optimizer keep at most ``h`` rows per group in each task
    before the shuffle, so a group holding most of the rows does not overload one task.
    """
    if h < 1:
        raise ValueError("h must be at least 1")
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(name, F.row_number().over(w))
    return ranked.where(F.col(name) <= h).withColumn(name, F.col(name).cast("long"))
