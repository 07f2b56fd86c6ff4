"""Feed queries: exact ones against DuckDB, sketches and samples against their guarantees."""

from __future__ import annotations

import datetime
import math

import pytest
from conftest import assert_same, duck, rows_of

from tessera.catalog import feed
from tessera.plans import daily_buyers
from tessera.sources.feed import FEED_SCHEMA

CASES = [
    (feed.feed_product_popularity, feed.FEED_PRODUCT_POPULARITY_SQL),
    (feed.feed_top_products, feed.FEED_TOP_PRODUCTS_SQL),
    (feed.daily_product_buyers, feed.DAILY_PRODUCT_BUYERS_SQL),
    (feed.daily_buyers_correction, feed.DAILY_BUYERS_CORRECTION_SQL),
    (feed.feed_late_records, feed.FEED_LATE_RECORDS_SQL),
    (feed.product_frequency_moments, feed.PRODUCT_FREQUENCY_MOMENTS_SQL),
    (feed.combined_channel_popularity, feed.COMBINED_CHANNEL_POPULARITY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf001, odd, query, sql):
    for folder in (sf001, odd):
        assert_same(query(spark, folder), folder, sql)


def _true_counts(folder):
    con = duck(folder)
    rows = con.execute(
        "SELECT product_id, count(*) FROM (SELECT DISTINCT ON (seq) seq, product_id FROM txn_feed) GROUP BY 1"
    ).fetchall()
    return dict(rows)


def test_count_min_never_underestimates(spark, odd):
    truth = _true_counts(odd)
    n = sum(truth.values())
    est = dict(feed.count_min_product_counts(spark, odd).collect())
    assert set(est) == set(truth)
    assert all(est[p] >= f for p, f in truth.items())
    assert sum(est[p] > f + feed.CM_EPS * n for p, f in truth.items()) <= max(1, 0.05 * len(truth))


def test_count_sketch_error(spark, odd):
    truth = _true_counts(odd)
    f2 = sum(f * f for f in truth.values())
    est = dict(feed.count_sketch_product_counts(spark, odd).collect())
    assert set(est) == set(truth)
    bound = feed.CS_EPS * math.sqrt(f2)
    assert sum(abs(est[p] - f) > bound for p, f in truth.items()) <= max(1, 0.05 * len(truth))


def test_second_moment(spark, odd):
    truth = _true_counts(odd)
    f2 = sum(f * f for f in truth.values())
    (row,) = feed.approx_second_moment(spark, odd).collect()
    assert abs(row[0] - f2) <= 0.1 * f2


def test_heavy_hitters_guarantee(spark, odd):
    truth = _true_counts(odd)
    n = sum(truth.values())
    got = dict(feed.heavy_hitter_products(spark, odd).collect())
    for p, f in truth.items():
        if f >= feed.HEAVY_PHI * n:
            assert p in got
        if f < (feed.HEAVY_PHI - feed.HEAVY_EPS) * n:
            assert p not in got
    for p, est in got.items():
        assert truth[p] - feed.HEAVY_EPS * n <= est <= truth[p]


def test_stratified_sample_counts(spark, odd):
    con = duck(odd)
    sizes = dict(
        con.execute(
            "SELECT country, count(*) FROM (SELECT DISTINCT ON (seq) seq, country FROM txn_feed) GROUP BY 1"
        ).fetchall()
    )
    rows = feed.stratified_sample_feed(spark, odd).collect()
    seqs = [r["seq"] for r in rows]
    assert len(seqs) == len(set(seqs))
    got = {}
    for r in rows:
        got[r["country"]] = got.get(r["country"], 0) + 1
    assert got == {c: min(feed.SAMPLE_PER_COUNTRY, n) for c, n in sizes.items()}


def test_bloom_has_no_false_negatives(spark, odd):
    con = duck(odd)
    from tessera.catalog.retail import EXPORT_LINES_SQL

    known = {r[0] for r in con.execute(f"WITH {EXPORT_LINES_SQL} SELECT DISTINCT customer_id FROM purchases").fetchall()}
    rows = feed.bloom_customer_membership(spark, odd).collect()
    negatives = [r for r in rows if r["customer_id"] not in known]
    assert all(r["maybe_known"] for r in rows if r["customer_id"] in known)
    if negatives:
        assert sum(r["maybe_known"] for r in negatives) <= max(2, 0.02 * len(negatives))


def test_approx_distinct_buyers(spark, sf001):
    from tessera.catalog import retail

    exact = dict(retail.product_popularity(spark, sf001).collect())
    est = dict(feed.approx_distinct_buyers(spark, sf001).collect())
    assert set(est) == set(exact)
    assert sum(abs(est[p] - f) > 0.05 * f for p, f in exact.items()) <= max(1, 0.05 * len(exact))


def test_correction_brings_the_published_table_up_to_date(spark, tmp_path):
    # Made-up records: the late file holds a new one, one that the feed has with another value, and a return.
    def records_of(*rows):
        full = [(seq, None, "t", product, None, quantity, datetime.datetime(2025, 3, day), None, buyer, None) for seq, product, quantity, day, buyer in rows]
        return spark.createDataFrame(full, FEED_SCHEMA)

    first = records_of((1, "a", 2, 1, None), (2, "a", 1, 1, "x"), (3, "b", 1, 2, "x"))
    late = records_of((9, "a", 5, 1, None), (9, "a", 5, 1, None), (3, "b", 7, 2, "x"), (8, "b", -1, 2, "y"), (7, "b", 1, 3, "y"))
    table = str(tmp_path / "daily")
    daily_buyers.publish_daily_buyers(first, table)
    march = [datetime.date(2025, 3, day) for day in range(4)[1:]]
    changed = daily_buyers.correct_daily_buyers(table, first, late)
    assert rows_of(changed) == [(march[0], "a", 2, 2, 3, 8, 2, 3), (march[2], "b", 0, 1, 0, 1, 0, 1)]
    assert daily_buyers.correct_daily_buyers(table, first, late).collect() == []
    now = daily_buyers.published_daily_buyers(spark, table).drop("revision")
    assert rows_of(now) == [(march[0], "a", 2, 8, 3), (march[1], "b", 1, 1, 1), (march[2], "b", 1, 1, 1)]
