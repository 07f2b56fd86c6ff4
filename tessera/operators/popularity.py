"""Product popularity: the number of distinct buyers of each product.

All operators work on a purchases DataFrame with raw ``product_id`` and ``customer_id``
strings. Distinct pairs are computed with a two-level hash aggregate (partial per task, final
after a shuffle on the pair), so a product or country holding a large share of the lines is
collapsed inside each task before anything moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ordering import top_rows, top_rows_per_group, with_position


def distinct_pairs(purchases: DataFrame) -> DataFrame:
    """Unique (product, customer) purchase pairs; repeat purchases and copied lines give one row."""
    return purchases.select("product_id", "customer_id").distinct()


def product_popularity(pairs: DataFrame) -> DataFrame:
    """Distinct buyers per product from distinct pairs (keyed reduction)."""
    return pairs.groupBy("product_id").agg(F.count(F.lit(1)).alias("popularity"))


def popularity_by_partition(pairs: DataFrame, partitions: int = 4) -> DataFrame:
    """The same counts added up from ``partitions`` parts of the distinct pairs, with the count of each part.

    Equal to :func:`product_popularity`; a cross-check of the keyed route.
    """
    part = F.pmod(F.xxhash64("product_id", "customer_id"), F.lit(partitions)).cast("int")
    partial = pairs.groupBy("product_id", part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    found = partial.groupBy("product_id").agg(F.sum("n").alias("popularity"), F.map_from_entries(F.collect_list(F.struct("part", "n"))).alias("by_part"))
    counts = F.transform(F.sequence(F.lit(0), F.lit(partitions - 1)), lambda k: F.coalesce(F.try_element_at("by_part", k), F.lit(0).cast("long")))
    return found.select("product_id", "popularity", counts.alias("partial_counts"))


def popularity_by_group(purchases: DataFrame, group: list[str]) -> DataFrame:
    """Distinct buyers per (group..., product) in one pass, e.g. per country."""
    keys = [*group, "product_id"]
    return (
        purchases.select(*keys, "customer_id")
        .distinct()
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("popularity"))
    )


def _popularity_order():
    return [F.col("popularity").desc(), F.col("product_id").asc()]


def top_products(popularity: DataFrame, h: int) -> DataFrame:
    """The ``h`` most popular products, ties by product id, with positions 1..h."""
    return top_rows(popularity, _popularity_order(), h).select(
        "position", "product_id", "popularity"
    )


def top_products_per_group(popularity: DataFrame, group: list[str], h: int) -> DataFrame:
    """The ``h`` most popular products inside each group, with positions 1..h per group."""
    ranked = top_rows_per_group(popularity, group, _popularity_order(), h)
    return ranked.select(*group, "position", "product_id", "popularity")


def list_products(popularity: DataFrame) -> DataFrame:
    """Every product with its popularity, positioned by product id in binary string order."""
    return with_position(popularity, [F.col("product_id").asc()]).select(
        "position", "product_id", "popularity"
    )


def popularity_growth(purchases: DataFrame) -> DataFrame:
    """Buyers per month and product, split into new and returning ones, with the total so far.

    ``purchases`` has ``product_id, customer_id, month``. One aggregate per buyer and product gathers the months, at
    most one entry a month, so repeated purchases are collapsed before anything else is counted.
    """
    months = purchases.groupBy("product_id", "customer_id").agg(F.collect_set("month").alias("months"))
    visits = months.select("product_id", F.array_min("months").alias("first"), F.explode("months").alias("month"))
    new = F.count_if(F.col("month") == F.col("first"))
    counts = visits.groupBy("month", "product_id").agg(F.count(F.lit(1)).alias("buyers"), new.alias("new_buyers"))
    so_far = Window.partitionBy("product_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.select(
        "month",
        "product_id",
        "buyers",
        "new_buyers",
        (F.col("buyers") - F.col("new_buyers")).alias("returning_buyers"),
        F.sum("new_buyers").over(so_far).alias("total_buyers"),
    )
