"""The online-store feed: typed transaction records appended in ``seq`` order.

Replayed micro-batches repeat whole rows with the same ``seq``; a record is one distinct seq.
Queries whose result ignores repeats (distinct pairs, sketches that are idempotent) skip the
deduplication; counting queries remove copies first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEED_COLUMNS = [
    "seq",
    "append_ts",
    "transaction_id",
    "product_id",
    "description",
    "quantity",
    "invoice_ts",
    "unit_price",
    "customer_id",
    "country",
]

FEED_SCHEMA = (
    "seq BIGINT, append_ts TIMESTAMP, transaction_id STRING, product_id STRING, description STRING, "
    "quantity BIGINT, invoice_ts TIMESTAMP, unit_price DOUBLE, customer_id STRING, country STRING"
)

MICROS_PER_DAY = 86_400_000_000


def records(feed: DataFrame, *columns: str) -> DataFrame:
    """One row per distinct seq, keeping only the requested columns (and seq)."""
    cols = ["seq", *[c for c in columns if c != "seq"]]
    return feed.select(*cols).dropDuplicates(["seq"])


def feed_purchases(feed: DataFrame, country: str = "all") -> DataFrame:
    """Feed rows with a positive quantity, optionally in one country (null never matches)."""
    rows = feed.where(F.col("quantity") > 0)
    if country != "all":
        rows = rows.where(F.col("country") == F.lit(country))
    return rows


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(MICROS_PER_DAY)).cast("int"))
