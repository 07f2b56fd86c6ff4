"""The published table of daily buyers per product, and its correction when a late feed file arrives.

A correction counts only the products and days again that the late records touch, and appends the rows that changed
under a higher revision. Readers take the newest revision of each product and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.components import settled
from tessera.sources.feed import records, utc_date

DAILY_COLUMNS = ("product_id", "customer_id", "quantity", "invoice_ts")
KEYS = ["sale_date", "product_id"]
FIGURES = ["buyers", "units", "records"]


def daily_buyers(recs: DataFrame) -> DataFrame:
    """``sale_date, product_id, buyers, units, records`` of the purchases among distinct feed records."""
    bought = recs.where(F.col("quantity") > 0)
    return bought.groupBy(utc_date("invoice_ts").alias("sale_date"), "product_id").agg(
        F.count_distinct(F.struct("customer_id")).alias("buyers"),
        F.sum("quantity").cast("long").alias("units"),
        F.count(F.lit(1)).alias("records"),
    )


def publish_daily_buyers(feed: DataFrame, table: str) -> None:
    """Write the daily table of a feed to a new folder."""
    daily_buyers(records(feed, *DAILY_COLUMNS)).withColumn("revision", F.lit(0)).write.parquet(table)


def published_daily_buyers(spark: SparkSession, table: str) -> DataFrame:
    """The daily table as it stands, with the ``revision`` of each row."""
    newest = F.max(F.struct("revision", *FIGURES)).alias("newest")
    return spark.read.parquet(table).groupBy(*KEYS).agg(newest).select(*KEYS, "newest.*")


def correct_daily_buyers(table: str, feed: DataFrame, late: DataFrame) -> DataFrame:
    """Bring the published table to the figures of both files; return the rows that changed, before and after.

    A ``seq`` that the feed has already is not late, whatever its values. The same file changes nothing when it comes
    again, and running a correction once more that was cut off completes it.
    """
    known, extra = records(feed, *DAILY_COLUMNS), records(late, *DAILY_COLUMNS)
    extra = settled(extra.join(known.select("seq"), "seq", "left_anti").where(F.col("quantity") > 0))
    touched = extra.select(utc_date("invoice_ts").alias("sale_date"), "product_id").distinct()
    both = known.unionByName(extra).withColumn("sale_date", utc_date("invoice_ts")).join(touched, KEYS, "left_semi")
    before = published_daily_buyers(feed.sparkSession, table).withColumnsRenamed({c: f"{c}_before" for c in FIGURES})
    after = daily_buyers(both.drop("sale_date")).withColumnsRenamed({c: f"{c}_after" for c in FIGURES})
    compared = after.join(before, KEYS, "left").fillna(0, [f"{c}_before" for c in FIGURES])
    differs = F.array(*(f"{c}_before" for c in FIGURES)) != F.array(*(f"{c}_after" for c in FIGURES))
    changed = settled(compared.where(differs))
    revision = (F.coalesce("revision", F.lit(-1)) + 1).alias("revision")
    changed.select(*KEYS, *(F.col(f"{c}_after").alias(c) for c in FIGURES), revision).write.mode("append").parquet(table)
    return changed.select(*KEYS, *(f"{c}_{when}" for c in FIGURES for when in ("before", "after")))
