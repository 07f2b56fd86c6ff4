"""Retail queries over the raw export lines table ``txn_lines``.

Every query takes a Spark session and a folder of Parquet tables. The SQL constants beside
the queries state the same results for DuckDB over the same tables and serve as their tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import itemsets
from tessera.operators import popularity as pop
from tessera.session import read_table
from tessera.sources.transactions import ALL_COUNTRIES, calendar_date, parse_export_lines, purchases

DEFAULT_TOP = 10


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "txn_lines")


def buyer_product_pairs(
    spark: SparkSession, folder: str, country: str = ALL_COUNTRIES, bought: DataFrame | None = None
) -> DataFrame:
    """Distinct (product, customer) purchase pairs, a reusable input of popularity queries.

    ``bought`` holds the purchases if the caller has them already.
    """
    return pop.distinct_pairs(purchases(_lines(spark, folder), country) if bought is None else bought)


def pair_count(spark: SparkSession, folder: str, country: str = ALL_COUNTRIES) -> DataFrame:
    """Lines read (valid or not, copies included) and distinct purchase pairs, in one pass.

    Every line is keyed by its purchase pair, or by null when it is not a purchase; one
    aggregation then gives both the line total and the number of non-null keys.
    """
    parsed = parse_export_lines(_lines(spark, folder))
    is_purchase = (
        F.col("reason").isNull()
        & (F.col("quantity") > 0)
        & (F.lit(True) if country == ALL_COUNTRIES else F.col("country") == F.lit(country))
    )
    keyed = parsed.select(
        F.when(is_purchase, F.col("product_id")).alias("p"),
        F.when(is_purchase, F.col("customer_id")).alias("c"),
        is_purchase.alias("k"),
    )
    per_key = keyed.groupBy("p", "c", "k").agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("lines"),
        F.count(F.when(F.col("k"), F.lit(1))).cast("long").alias("pairs"),
    )


def product_popularity(spark: SparkSession, folder: str, country: str = ALL_COUNTRIES) -> DataFrame:
    """Distinct buyers per purchased product, unordered."""
    return pop.product_popularity(buyer_product_pairs(spark, folder, country))


def popularity_growth(spark: SparkSession, folder: str, country: str = ALL_COUNTRIES) -> DataFrame:
    """New and returning buyers per month and product; purchases without a readable date are left out."""
    bought = purchases(_lines(spark, folder), country)
    dated = bought.withColumn("month", F.trunc(calendar_date(F.col("invoice_date")), "month")).where("month is not null")
    return pop.popularity_growth(dated)


def popularity_by_partition(
    spark: SparkSession, folder: str, partitions: int = 4, country: str = ALL_COUNTRIES
) -> DataFrame:
    """Distinct buyers per product, added up from the counts of ``partitions`` parts of the purchase pairs."""
    return pop.popularity_by_partition(buyer_product_pairs(spark, folder, country), partitions)


def top_products(
    spark: SparkSession, folder: str, h: int = DEFAULT_TOP, country: str = ALL_COUNTRIES
) -> DataFrame:
    """The ``h`` products with the most distinct buyers."""
    return pop.top_products(product_popularity(spark, folder, country), h)


def list_products(spark: SparkSession, folder: str, country: str = ALL_COUNTRIES) -> DataFrame:
    """Every purchased product with its popularity, positioned by product id."""
    return pop.list_products(product_popularity(spark, folder, country))


def popularity_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct buyers per product in every country at once."""
    return pop.popularity_by_group(purchases(_lines(spark, folder)), ["country"]).select(
        "country", "product_id", "popularity"
    )


def top_products_per_country(spark: SparkSession, folder: str, h: int = DEFAULT_TOP) -> DataFrame:
    """The ``h`` most popular products within each country."""
    return pop.top_products_per_group(popularity_by_country(spark, folder), ["country"], h)


def country_buyer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per country: distinct buyers, distinct products, purchase lines and units.

    Copies of a line (same file and line number) are dropped first, so redelivered files
    count once in lines and units; only the narrow purchase columns are shuffled for that.
    """
    lines = (
        purchases(_lines(spark, folder))
        .select("file_name", "line_no", "country", "customer_id", "product_id", "quantity")
        .dropDuplicates(["file_name", "line_no"])
    )
    return lines.groupBy("country").agg(
        F.count_distinct("customer_id").alias("buyers"),
        F.count_distinct("product_id").alias("products"),
        F.count(F.lit(1)).alias("purchase_lines"),
        F.sum("quantity").cast("long").alias("units"),
    )


def customer_product_breadth(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: distinct products and distinct transactions bought."""
    return (
        purchases(_lines(spark, folder))
        .groupBy("customer_id")
        .agg(
            F.count_distinct("product_id").alias("products"),
            F.count_distinct("transaction_id").alias("transactions"),
        )
    )


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid lines per export file and reason; a redelivered file counts once."""
    parsed = parse_export_lines(_lines(spark, folder))
    return (
        parsed.where(F.col("reason").isNotNull())
        .groupBy("file_name", "reason")
        .agg(F.count_distinct("line_no").alias("lines"))
    )


# DuckDB statement of the shared parsing: split on commas, 1-based fields, trimmed integer test.
EXPORT_LINES_SQL = r"""
parsed AS (
  SELECT file_name, line_no, line, string_split(line, ',') AS f FROM txn_lines
),
typed AS (
  SELECT file_name, line_no, line, f, len(f) AS n_fields,
         f[1] AS transaction_id, f[2] AS product_id, f[7] AS customer_id, f[8] AS country,
         regexp_replace(f[4], '^\s+|\s+$', '', 'g') AS q_text
  FROM parsed
),
checked AS (
  SELECT *, CASE WHEN regexp_matches(q_text, '^[+-]?[0-9]+$') THEN TRY_CAST(q_text AS BIGINT) END AS quantity
  FROM typed
),
lines AS (
  SELECT *, CASE WHEN line = '' THEN 'empty' WHEN n_fields < 8 THEN 'short'
                 WHEN quantity IS NULL THEN 'bad_quantity' END AS reason
  FROM checked
),
purchases AS (
  SELECT * FROM lines WHERE reason IS NULL AND quantity > 0
)"""

BUYER_PRODUCT_PAIRS_SQL = f"""
WITH {EXPORT_LINES_SQL}
SELECT DISTINCT product_id, customer_id FROM purchases
"""

PAIR_COUNT_SQL = f"""
WITH {EXPORT_LINES_SQL}
SELECT (SELECT count(*) FROM txn_lines)::BIGINT AS lines,
       (SELECT count(*) FROM (SELECT DISTINCT product_id, customer_id FROM purchases))::BIGINT AS pairs
"""

PRODUCT_POPULARITY_SQL = f"""
WITH {EXPORT_LINES_SQL}
SELECT product_id, count(DISTINCT customer_id)::BIGINT AS popularity
FROM purchases GROUP BY product_id
"""

POPULARITY_GROWTH_SQL = f"""
WITH {EXPORT_LINES_SQL},
dated AS (
  SELECT product_id, customer_id, date_trunc('month', coalesce(
    TRY_CAST(nullif(regexp_extract(f[5], '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})( |$)', 1), '') AS DATE),
    CAST(try_strptime(nullif(regexp_extract(f[5], '^([0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}})( |$)', 1), ''), '%m/%d/%Y') AS DATE)
  ))::DATE AS month
  FROM purchases
),
visits AS (
  SELECT DISTINCT month, product_id, customer_id, min(month) OVER (PARTITION BY product_id, customer_id) AS first
  FROM dated WHERE month IS NOT NULL
),
counts AS (
  SELECT month, product_id, count(*)::BIGINT AS buyers, count(*) FILTER (month = first)::BIGINT AS new_buyers
  FROM visits GROUP BY month, product_id
)
SELECT month, product_id, buyers, new_buyers, buyers - new_buyers AS returning_buyers,
       sum(new_buyers) OVER (PARTITION BY product_id ORDER BY month)::BIGINT AS total_buyers
FROM counts
"""

TOP_PRODUCTS_SQL = f"""
WITH {EXPORT_LINES_SQL},
popularity AS (
  SELECT product_id, count(DISTINCT customer_id)::BIGINT AS popularity FROM purchases GROUP BY product_id
)
SELECT row_number() OVER (ORDER BY popularity DESC, product_id ASC)::BIGINT AS position,
       product_id, popularity
FROM popularity ORDER BY popularity DESC, product_id ASC LIMIT {DEFAULT_TOP}
"""

LIST_PRODUCTS_SQL = f"""
WITH {EXPORT_LINES_SQL},
popularity AS (
  SELECT product_id, count(DISTINCT customer_id)::BIGINT AS popularity FROM purchases GROUP BY product_id
)
SELECT row_number() OVER (ORDER BY product_id)::BIGINT AS position, product_id, popularity
FROM popularity
"""

POPULARITY_BY_COUNTRY_SQL = f"""
WITH {EXPORT_LINES_SQL}
SELECT country, product_id, count(DISTINCT customer_id)::BIGINT AS popularity
FROM purchases GROUP BY country, product_id
"""

TOP_PRODUCTS_PER_COUNTRY_SQL = f"""
WITH {EXPORT_LINES_SQL},
popularity AS (
  SELECT country, product_id, count(DISTINCT customer_id)::BIGINT AS popularity
  FROM purchases GROUP BY country, product_id
),
ranked AS (
  SELECT country, row_number() OVER (PARTITION BY country ORDER BY popularity DESC, product_id)::BIGINT AS position,
         product_id, popularity
  FROM popularity
)
SELECT * FROM ranked WHERE position <= {DEFAULT_TOP}
"""

COUNTRY_BUYER_COUNTS_SQL = f"""
WITH {EXPORT_LINES_SQL},
one_copy AS (
  SELECT DISTINCT ON (file_name, line_no) file_name, line_no, country, customer_id, product_id, quantity
  FROM purchases
)
SELECT country, count(DISTINCT customer_id)::BIGINT AS buyers, count(DISTINCT product_id)::BIGINT AS products,
       count(*)::BIGINT AS purchase_lines, sum(quantity)::BIGINT AS units
FROM one_copy GROUP BY country
"""

CUSTOMER_PRODUCT_BREADTH_SQL = f"""
WITH {EXPORT_LINES_SQL}
SELECT customer_id, count(DISTINCT product_id)::BIGINT AS products,
       count(DISTINCT transaction_id)::BIGINT AS transactions
FROM purchases GROUP BY customer_id
"""

QUARANTINE_SUMMARY_SQL = f"""
WITH {EXPORT_LINES_SQL}
SELECT file_name, reason, count(DISTINCT line_no)::BIGINT AS lines
FROM lines WHERE reason IS NOT NULL GROUP BY file_name, reason
"""


# ---------------------------------------------------------------- market baskets

MIN_PAIR_COUNT = 20
MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.5
RECOMMENDED = 5


def invoice_baskets(spark: SparkSession, folder: str, bought: DataFrame | None = None) -> DataFrame:
    """The distinct products of every transaction with a purchase; ``bought`` as in :func:`buyer_product_pairs`."""
    return itemsets.baskets(purchases(_lines(spark, folder)) if bought is None else bought)


def frequent_product_pairs(spark: SparkSession, folder: str, min_count: int = MIN_PAIR_COUNT) -> DataFrame:
    """Product pairs bought together in at least ``min_count`` transactions."""
    return itemsets.frequent_pairs(purchases(_lines(spark, folder)), min_count)


def frequent_itemsets(spark: SparkSession, folder: str, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Itemsets of any size in at least a ``min_support`` share of baskets."""
    return itemsets.frequent_itemsets(invoice_baskets(spark, folder), min_support)


def association_rules(
    spark: SparkSession,
    folder: str,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    bought: DataFrame | None = None,
) -> DataFrame:
    """Rules with support, confidence and lift from the frequent itemsets; ``bought`` as in :func:`buyer_product_pairs`."""
    return itemsets.mined_rules(invoice_baskets(spark, folder, bought), min_support, min_confidence)


def product_recommendations(
    spark: SparkSession,
    folder: str,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    n: int = RECOMMENDED,
) -> DataFrame:
    """For each known customer the ``n`` products not bought yet that association rules suggest most strongly.

    The lines are read and parsed once, for the rules and for what each customer has.
    """
    bought = purchases(_lines(spark, folder)).select("transaction_id", "product_id", "customer_id").persist()
    try:
        known = buyer_product_pairs(spark, folder, bought=bought).where("customer_id != ''")
        return itemsets.recommendations(known, association_rules(spark, folder, min_support, min_confidence, bought), n)
    finally:
        bought.unpersist()


def sampled_frequent_itemsets(spark: SparkSession, folder: str, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Frequent itemsets estimated from a uniform sample of baskets."""
    return itemsets.sampled_itemsets(invoice_baskets(spark, folder), min_support)


INVOICE_BASKETS_SQL = f"""
WITH {EXPORT_LINES_SQL}
SELECT transaction_id, list_sort(list(DISTINCT product_id)) AS items,
       count(DISTINCT product_id)::INT AS n_items
FROM purchases GROUP BY transaction_id
"""

FREQUENT_PRODUCT_PAIRS_SQL = f"""
WITH {EXPORT_LINES_SQL},
lines_ AS (SELECT DISTINCT transaction_id, product_id FROM purchases)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*)::BIGINT AS support
FROM lines_ a JOIN lines_ b ON a.transaction_id = b.transaction_id AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING count(*) >= {MIN_PAIR_COUNT}
"""
