"""Queries over the online-store feed ``txn_feed``: popularity, late data, moments, sketches, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.catalog.retail import EXPORT_LINES_SQL
from tessera.operators import popularity as pop
from tessera.operators import sketches
from tessera.operators.ordering import top_rows_per_group
from tessera.plans.daily_buyers import DAILY_COLUMNS, correct_daily_buyers, daily_buyers, publish_daily_buyers
from tessera.session import read_table, scratch_path
from tessera.sources.feed import feed_purchases, records
from tessera.sources.transactions import purchases

DEFAULT_TOP = 10
DEFAULT_LATENESS_US = 3_600_000_000
HEAVY_PHI, HEAVY_EPS = 0.01, 0.001
STICKY_DELTA = 0.01
CM_EPS, CM_DELTA = 0.001, 0.01
CS_EPS, CS_DELTA = 0.01, 0.01
SAMPLE_PER_COUNTRY = 100
SAMPLE_SEED = 7
BLOOM_RATE = 0.01


def sketch_key(column: str):
    """Never-empty text for HLL sketches, which skip empty strings: ``''`` is a real customer."""
    return F.concat(F.lit("c:"), F.col(column))


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "txn_feed")


def feed_product_popularity(spark: SparkSession, folder: str, country: str = "all") -> DataFrame:
    """Distinct buyers per product in the feed; a guest (null) buyer counts as one.

    Distinct pairs absorb replayed rows, so no separate removal of copies is needed.
    """
    return pop.product_popularity(pop.distinct_pairs(feed_purchases(_feed(spark, folder), country)))


def feed_top_products(spark: SparkSession, folder: str, h: int = DEFAULT_TOP, country: str = "all") -> DataFrame:
    """The ``h`` feed products with the most distinct buyers."""
    return pop.top_products(feed_product_popularity(spark, folder, country), h)


def daily_product_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct buyers, units and purchase records per product and UTC sale day."""
    return daily_buyers(records(_feed(spark, folder), *DAILY_COLUMNS))


def daily_buyers_correction(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the daily table of the feed, correct it by the feed's second file, and list what changed."""
    feed, table = _feed(spark, folder), scratch_path(spark, "daily-buyers")
    publish_daily_buyers(feed, table)
    return correct_daily_buyers(table, feed, read_table(spark, folder, "txn_feed_backlog"))


def feed_late_records(spark: SparkSession, folder: str, lateness_us: int = DEFAULT_LATENESS_US) -> DataFrame:
    """Records that reached the feed more than ``lateness_us`` after the sale."""
    feed = _feed(spark, folder)
    delay = F.unix_micros("append_ts") - F.unix_micros("invoice_ts")
    late = feed.where(F.col("invoice_ts").isNotNull() & (delay > F.lit(int(lateness_us))))
    return records(late, "transaction_id", "product_id", "invoice_ts", "append_ts").select(
        "seq", "transaction_id", "product_id", "invoice_ts", "append_ts", delay.alias("delay_us")
    )


def product_frequency_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Exact F0, F1 and F2 of product ids over distinct records."""
    counts = records(_feed(spark, folder), "product_id").groupBy("product_id").agg(F.count(F.lit(1)).alias("f"))
    return counts.agg(
        F.count(F.lit(1)).alias("f0"),
        F.coalesce(F.sum("f"), F.lit(0)).cast("long").alias("f1"),
        F.coalesce(F.sum(F.col("f") * F.col("f")), F.lit(0)).cast("long").alias("f2"),
    )


def count_min_product_counts(spark: SparkSession, folder: str, eps: float = CM_EPS, delta: float = CM_DELTA) -> DataFrame:
    """Count-min estimates of records per product (never below the true count)."""
    return sketches.count_min_estimates(records(_feed(spark, folder), "product_id"), "product_id", eps, delta)


def count_sketch_product_counts(spark: SparkSession, folder: str, eps: float = CS_EPS, delta: float = CS_DELTA) -> DataFrame:
    """Count-sketch estimates of records per product (unbiased, two-sided error)."""
    return sketches.count_sketch_estimates(records(_feed(spark, folder), "product_id"), "product_id", eps, delta)


def approx_second_moment(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate of the second frequency moment of product ids from signed counters."""
    return sketches.second_moment_estimate(records(_feed(spark, folder), "product_id"), "product_id")


def heavy_hitter_products(spark: SparkSession, folder: str, phi: float = HEAVY_PHI, eps: float = HEAVY_EPS) -> DataFrame:
    """Products with at least a phi share of records, from mergeable frequent-item summaries.

    Reported: estimate >= (phi - eps) N; estimates lie in [f - eps N, f], so every product with
    f >= phi N is reported and none with f < (phi - eps) N.
    """
    if not 0 < eps < phi:
        raise ValueError("need 0 < eps < phi")
    recs = records(_feed(spark, folder), "product_id")
    n = recs.agg(F.count(F.lit(1))).scalar()
    summary = sketches.frequent_summaries(recs, "product_id", eps)
    return summary.where(F.col("est_count") >= (F.lit(phi - eps) * n))


def sticky_sampling_products(
    spark: SparkSession, folder: str, phi: float = HEAVY_PHI, eps: float = HEAVY_EPS, delta: float = STICKY_DELTA, seed: int = 61
) -> DataFrame:
    """Products with at least a phi share of records, by sticky sampling in seq order."""
    return sketches.sticky_counts(records(_feed(spark, folder), "product_id"), "product_id", "seq", phi, eps, delta, seed)


def stratified_sample_feed(spark: SparkSession, folder: str, m: int = SAMPLE_PER_COUNTRY, seed: int = SAMPLE_SEED) -> DataFrame:
    """``m`` records per raw country value (null is its own stratum), uniform within each.

    Each record gets a seeded hash of its seq as a random key; a stratum keeps its m smallest
    keys. At most m rows per stratum leave each task before the shuffle.
    """
    recs = records(_feed(spark, folder), "product_id", "customer_id", "country")
    keyed = recs.withColumn("_key", F.xxhash64(F.lit(int(seed)), F.col("seq")))
    picked = top_rows_per_group(keyed, ["country"], [F.col("_key"), F.col("seq")], m, name="_pos")
    return picked.select("country", "seq", "product_id", "customer_id")


def combined_channel_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct buyers per product across store exports and the online feed; a guest in the
    feed and an empty customer in the exports are the same unknown buyer."""
    store = purchases(read_table(spark, folder, "txn_lines")).select("product_id", "customer_id")
    online = feed_purchases(_feed(spark, folder)).select(
        "product_id", F.coalesce("customer_id", F.lit("")).alias("customer_id")
    )
    return pop.product_popularity(pop.distinct_pairs(store.unionByName(online)))


def bloom_customer_membership(spark: SparkSession, folder: str, rate: float = BLOOM_RATE) -> DataFrame:
    """Which feed customers may be known store customers, through a Bloom filter of the store's
    customers (no false negatives; false positives near ``rate``)."""
    known = purchases(read_table(spark, folder, "txn_lines")).select("customer_id")
    estimate = known.agg(F.hll_sketch_estimate(F.hll_sketch_agg(sketch_key("customer_id"), 12))).collect()[0][0] or 0
    bits, hashes = sketches.bloom_size(int(estimate * 1.1) + 16, rate)
    words = sketches.bloom_words(known.distinct(), "customer_id", bits, hashes)
    probes = _feed(spark, folder).where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return sketches.bloom_probe(probes, "customer_id", words, bits, hashes)


def approx_distinct_buyers(spark: SparkSession, folder: str, country: str = "all") -> DataFrame:
    """Approximate distinct buyers per product from mergeable HLL sketches (no exact distinct)."""
    bought = purchases(read_table(spark, folder, "txn_lines"), country)
    return bought.groupBy("product_id").agg(
        F.round(F.hll_sketch_estimate(F.hll_sketch_agg(sketch_key("customer_id"), 12)))
        .cast("long")
        .alias("est_popularity")
    )


FEED_PRODUCT_POPULARITY_SQL = """
SELECT product_id, count(DISTINCT coalesce(customer_id, chr(0) || 'guest'))::BIGINT AS popularity
FROM txn_feed WHERE quantity > 0 GROUP BY product_id
"""

FEED_TOP_PRODUCTS_SQL = f"""
WITH popularity AS (
  SELECT product_id, count(DISTINCT coalesce(customer_id, chr(0) || 'guest'))::BIGINT AS popularity
  FROM txn_feed WHERE quantity > 0 GROUP BY product_id
)
SELECT row_number() OVER (ORDER BY popularity DESC, product_id)::BIGINT AS position, product_id, popularity
FROM popularity ORDER BY popularity DESC, product_id LIMIT {DEFAULT_TOP}
"""

DAILY_PRODUCT_BUYERS_SQL = """
WITH recs AS (SELECT DISTINCT ON (seq) * FROM txn_feed)
SELECT CAST(invoice_ts AT TIME ZONE 'UTC' AS DATE) AS sale_date, product_id,
       count(DISTINCT coalesce(customer_id, chr(0) || 'guest'))::BIGINT AS buyers,
       sum(quantity)::BIGINT AS units, count(*)::BIGINT AS records
FROM recs WHERE quantity > 0 GROUP BY ALL
"""

DAILY_BUYERS_CORRECTION_SQL = """
WITH recs AS (
  SELECT DISTINCT ON (seq) * FROM (
    SELECT true AS early, * FROM txn_feed
    UNION ALL BY NAME SELECT false AS early, * FROM txn_feed_backlog WHERE seq NOT IN (SELECT seq FROM txn_feed)
  )
),
daily AS (
  SELECT CAST(invoice_ts AT TIME ZONE 'UTC' AS DATE) AS sale_date, product_id,
         count(DISTINCT coalesce(customer_id, chr(0) || 'guest')) FILTER (early)::BIGINT AS buyers_before,
         count(DISTINCT coalesce(customer_id, chr(0) || 'guest'))::BIGINT AS buyers_after,
         coalesce(sum(quantity) FILTER (early), 0)::BIGINT AS units_before, sum(quantity)::BIGINT AS units_after,
         count(*) FILTER (early)::BIGINT AS records_before, count(*)::BIGINT AS records_after
  FROM recs WHERE quantity > 0 GROUP BY ALL
)
SELECT * FROM daily WHERE records_before < records_after
"""

FEED_LATE_RECORDS_SQL = f"""
WITH recs AS (SELECT DISTINCT ON (seq) * FROM txn_feed)
SELECT seq, transaction_id, product_id, invoice_ts, append_ts,
       (epoch_us(append_ts) - epoch_us(invoice_ts))::BIGINT AS delay_us
FROM recs WHERE invoice_ts IS NOT NULL AND epoch_us(append_ts) - epoch_us(invoice_ts) > {DEFAULT_LATENESS_US}
"""

PRODUCT_FREQUENCY_MOMENTS_SQL = """
WITH recs AS (SELECT DISTINCT ON (seq) seq, product_id FROM txn_feed),
f AS (SELECT product_id, count(*) AS f FROM recs GROUP BY product_id)
SELECT count(*)::BIGINT AS f0, coalesce(sum(f), 0)::BIGINT AS f1, coalesce(sum(f * f), 0)::BIGINT AS f2 FROM f
"""


COMBINED_CHANNEL_POPULARITY_SQL = f"""
WITH {EXPORT_LINES_SQL},
both_channels AS (
  SELECT product_id, customer_id FROM purchases
  UNION ALL
  SELECT product_id, coalesce(customer_id, '') FROM txn_feed WHERE quantity > 0
)
SELECT product_id, count(DISTINCT customer_id)::BIGINT AS popularity FROM both_channels GROUP BY product_id
"""
