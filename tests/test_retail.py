"""Retail queries against their DuckDB statements, on the regular and the odd tables."""

from __future__ import annotations

import datetime

import pytest
from conftest import assert_same
from pyspark.sql import functions as F

from tessera.catalog import retail
from tessera.operators import itemsets
from tessera.sources.transactions import calendar_date

CASES = [
    (retail.buyer_product_pairs, retail.BUYER_PRODUCT_PAIRS_SQL),
    (retail.pair_count, retail.PAIR_COUNT_SQL),
    (retail.product_popularity, retail.PRODUCT_POPULARITY_SQL),
    (retail.popularity_growth, retail.POPULARITY_GROWTH_SQL),
    (retail.top_products, retail.TOP_PRODUCTS_SQL),
    (retail.list_products, retail.LIST_PRODUCTS_SQL),
    (retail.popularity_by_country, retail.POPULARITY_BY_COUNTRY_SQL),
    (retail.top_products_per_country, retail.TOP_PRODUCTS_PER_COUNTRY_SQL),
    (retail.country_buyer_counts, retail.COUNTRY_BUYER_COUNTS_SQL),
    (retail.customer_product_breadth, retail.CUSTOMER_PRODUCT_BREADTH_SQL),
    (retail.quarantine_summary, retail.QUARANTINE_SUMMARY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf001, odd, query, sql):
    for folder in (sf001, odd):
        assert_same(query(spark, folder), folder, sql)


def test_partition_counts_add_up(spark, odd):
    direct = {r.product_id: r.popularity for r in retail.product_popularity(spark, odd).collect()}
    for partitions in (1, 5):
        rows = retail.popularity_by_partition(spark, odd, partitions).collect()
        assert {r.product_id: r.popularity for r in rows} == direct
        assert all(len(r.partial_counts) == partitions and sum(r.partial_counts) == r.popularity for r in rows)


def test_dates_of_both_exporters(spark):
    readable = {"2025-03-04 10:00": (3, 4), "2025-03-04": (3, 4), "3/4/2025 9:05": (3, 4), "03/04/2025": (3, 4), "12/31/2025 ": (12, 31)}
    others = ["", " 2025-03-04", "2025-03-04T10:00", "2025-02-30", "13/1/2025", "2/29/2025", "2025-3-4", "3/4/25", "3-4-2025", "3/4/20255"]
    texts = spark.createDataFrame([(t,) for t in [*readable, *others]], "text string")
    found = dict(texts.select("text", calendar_date(F.col("text"))).collect())
    assert found == {t: datetime.date(2025, *day) for t, day in readable.items()} | dict.fromkeys(others)


def test_growth_tells_new_buyers_from_returning_ones(spark, odd):
    rows = sorted(retail.popularity_growth(spark, odd, "France").collect())
    total: dict[str, int] = {}
    for r in rows:
        total[r.product_id] = total.get(r.product_id, 0) + r.new_buyers
        assert r.total_buyers == total[r.product_id] and r.buyers == r.new_buyers + r.returning_buyers
    popularity = dict(retail.product_popularity(spark, odd, "France").collect())
    assert total and all(total[product] <= popularity[product] for product in total)


def test_frequent_pairs_spread_over_tasks_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(itemsets, "PAIRS_IN_A_TASK", 50)
    rows = [(f"t{t}", f"p{p}") for t in range(60) for p in range(6) if (t + p) % 5]
    pairs = itemsets.frequent_pairs(spark.createDataFrame(rows, "transaction_id string, product_id string"), 3)
    assert "REPARTITION_BY_NUM" in pairs._jdf.queryExecution().executedPlan().toString()
    baskets = [{p for t, p in rows if t == f"t{i}"} for i in range(60)]
    want = {(a, b): sum(a in s and b in s for s in baskets) for a in set().union(*baskets) for b in set().union(*baskets) if a < b}
    assert {(r.product_a, r.product_b): r.support for r in pairs.collect()} == {pair: n for pair, n in want.items() if n >= 3}
