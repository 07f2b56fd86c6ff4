"""Streaming queries over the feed table, run to completion and read back.

Each query streams ``txn_feed`` into its own fresh folder under the session's shared root and
returns the table the stream produced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import scratch_path
from tessera.sources.feed import FEED_COLUMNS, FEED_SCHEMA
from tessera.streaming import feed_jobs

POPULARITY = "product_id STRING, popularity BIGINT"
RESERVOIR_SIZE = 1000
RESERVOIR_SEED = 5


def _stream(spark: SparkSession, folder: str) -> DataFrame:
    return feed_jobs.feed_stream(spark, folder, "txn_feed")


def feed_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The feed landed once per seq in a typed table."""
    out, ckpt = feed_jobs.job_folders(scratch_path(spark, "feed-ingest"))
    feed_jobs.ingest_feed(_stream(spark, folder), out, ckpt)
    return feed_jobs.landed(spark, out).select(FEED_COLUMNS)


def streaming_product_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct buyers per product kept up to date by a stateful stream."""
    out, ckpt = feed_jobs.job_folders(scratch_path(spark, "feed-popularity"))
    feed_jobs.running_popularity(_stream(spark, folder), out, ckpt)
    return feed_jobs.latest(spark, out, POPULARITY)


def windowed_popularity_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly distinct buyers per product by event time, late records dropped by a watermark."""
    out, ckpt = feed_jobs.job_folders(scratch_path(spark, "feed-hourly"))
    feed_jobs.hourly_popularity(_stream(spark, folder), out, ckpt)
    return spark.read.parquet(out)


def reservoir_sample_feed(spark: SparkSession, folder: str, m: int = RESERVOIR_SIZE, seed: int = RESERVOIR_SEED) -> DataFrame:
    """A uniform fixed-size sample of distinct feed records kept while streaming."""
    out, ckpt = feed_jobs.job_folders(scratch_path(spark, "feed-reservoir"))
    feed_jobs.reservoir_sample(_stream(spark, folder), out, ckpt, m, seed)
    return feed_jobs.latest(spark, out, FEED_SCHEMA).select("seq", "product_id", "customer_id", "country", "quantity")


def approx_distinct_customers_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct known customers from a sketch kept in streaming state."""
    out, ckpt = feed_jobs.job_folders(scratch_path(spark, "feed-customers"))
    feed_jobs.distinct_customer_sketch(_stream(spark, folder), out, ckpt)
    state = feed_jobs.latest(spark, out, "sketch binary")
    return state.select(F.round(F.hll_sketch_estimate("sketch")).cast("long").alias("est_customers"))


def stream_restart_check(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed record with its product's popularity, after both jobs stopped between the feed's two files.

    The jobs read ``txn_feed`` and stop; restarted from their checkpoints they find ``txn_feed_backlog`` beside it.
    A record in both files keeps the values of the first. ``popularity`` is null for products never bought.
    """
    landed, landed_progress = feed_jobs.job_folders(scratch_path(spark, "restart-ingest"))
    counts, counts_progress = feed_jobs.job_folders(scratch_path(spark, "restart-popularity"))
    for files in (["txn_feed"], ["txn_feed", "txn_feed_backlog"]):
        feed_jobs.ingest_feed(feed_jobs.feed_stream(spark, folder, *files), landed, landed_progress)
        feed_jobs.running_popularity(feed_jobs.feed_stream(spark, folder, *files), counts, counts_progress)
    records = feed_jobs.landed(spark, landed).select(FEED_COLUMNS)
    return records.join(feed_jobs.latest(spark, counts, POPULARITY), "product_id", "left").select(*FEED_COLUMNS, "popularity")


FEED_INGEST_STREAM_SQL = """
SELECT DISTINCT ON (seq) seq, append_ts, transaction_id, product_id, description, quantity, invoice_ts,
       unit_price, customer_id, country
FROM txn_feed
"""

STREAMING_PRODUCT_POPULARITY_SQL = """
SELECT product_id, count(DISTINCT coalesce(customer_id, chr(0) || 'guest'))::BIGINT AS popularity
FROM txn_feed WHERE quantity > 0 GROUP BY product_id
"""

STREAM_RESTART_CHECK_SQL = """
WITH records AS (
  SELECT DISTINCT ON (seq) seq, append_ts, transaction_id, product_id, description, quantity, invoice_ts,
         unit_price, customer_id, country
  FROM txn_feed
  UNION ALL
  SELECT DISTINCT ON (seq) seq, append_ts, transaction_id, product_id, description, quantity, invoice_ts,
         unit_price, customer_id, country
  FROM txn_feed_backlog WHERE seq NOT IN (SELECT seq FROM txn_feed)
),
counts AS (
  SELECT product_id, count(DISTINCT coalesce(customer_id, chr(0) || 'guest'))::BIGINT AS popularity
  FROM records WHERE quantity > 0 GROUP BY product_id
)
SELECT records.*, popularity FROM records LEFT JOIN counts USING (product_id)
"""
