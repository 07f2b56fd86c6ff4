"""Recommendations and customer segments against plain Python over the same rows."""

from __future__ import annotations

import math

from tessera.catalog import clustering, retail
from tessera.operators import itemsets


def _suggested(pairs, rules, n):
    """Recommendations by looking at every rule for every customer."""
    bought = {}
    for product, customer in pairs:
        bought.setdefault(customer, set()).add(product)
    rows = []
    for customer, products in bought.items():
        found = {}
        for antecedent, consequent, confidence in rules:
            if set(antecedent) <= products and consequent not in products:
                found.setdefault(consequent, []).append(confidence)
        ranked = sorted(found, key=lambda product: (-max(found[product]), product))[:n]
        rows += [(customer, i + 1, p, max(found[p]), len(found[p])) for i, p in enumerate(ranked)]
    return sorted(rows)


def test_recommendations_of_small_rules(spark):
    pairs = [("a", "1"), ("b", "1"), ("a", "1"), ("a", "2"), ("a", "3"), ("b", "3"), ("c", "3"), ("x", "4")]
    rules = [(["a"], "c", 0.6), (["a", "b"], "c", 0.9), (["a"], "b", 0.6), (["b"], "d", 0.9), (["a", "b"], "e", 0.5)]
    got = itemsets.recommendations(
        spark.createDataFrame(pairs, "product_id string, customer_id string"),
        spark.createDataFrame(rules, "antecedent array<string>, consequent string, confidence double"),
        2,
    )
    assert sorted(map(tuple, got.collect())) == _suggested(pairs, rules, 2)
    assert [tuple(r) for r in got.where("customer_id = '1'").orderBy("position").collect()] == [("1", 1, "c", 0.9, 2), ("1", 2, "d", 0.9, 1)]


def test_recommendations_of_the_exports(spark, sf001):
    pairs = [(r.product_id, r.customer_id) for r in retail.buyer_product_pairs(spark, sf001).collect() if r.customer_id]
    rules = [(r.antecedent, r.consequent, r.confidence) for r in retail.association_rules(spark, sf001).collect()]
    got = retail.product_recommendations(spark, sf001).collect()
    assert rules and sorted(map(tuple, got)) == _suggested(pairs, rules, 5)


def test_segments_name_the_nearest_center_and_the_farthest_customers(spark, sf0001, odd):
    for folder in (sf0001, odd):
        rows = clustering.customer_segments(spark, folder, k=3, z=4).collect()
        breadth = {r.customer_id: (r.products, r.transactions) for r in retail.customer_product_breadth(spark, folder).collect()}
        breadth.pop("", None)
        assert {r.customer_id: (r.products, r.transactions) for r in rows} == breadth
        centers = dict(sorted({r.segment: r.center_customer for r in rows}.items()))
        for r in rows:
            gaps = [(math.dist(breadth[r.customer_id], breadth[c]), rank) for rank, c in centers.items()]
            assert (r.distance, r.segment) == min(gaps)
        far = sorted(rows, key=lambda r: (-r.distance, r.customer_id))[:4]
        assert {r.customer_id for r in rows if r.is_outlier} == {r.customer_id for r in far}


def test_own_points_of_any_dimension(spark):
    rows = [(i, [float(i % 7), float(i % 5), float(i // 50 * 40)]) for i in range(100, 200)]
    odd_rows = [(3, None), (4, []), (5, [math.nan, 1.0, 1.0]), (201, [1.0, 2.0]), (202, [1.0, math.inf, 2.0]), rows[0], (203, [900.0, 0.0, 0.0])]
    table = spark.createDataFrame(rows + odd_rows, "point_id long, coords array<double>")
    found = clustering.clustered_points(table, k=2, z=1).collect()
    coords = dict(rows) | {203: [900.0, 0.0, 0.0]}
    assert sorted(r.id for r in found) == sorted(coords)
    centers = {r.center_id for r in found}
    assert all(math.isclose(r.distance, min(math.dist(coords[r.id], coords[c]) for c in centers)) for r in found)
    assert len(centers) == 2 and {r.id for r in found if r.is_outlier} == {203}
    assert {coords[r.center_id][2] for r in found if not r.is_outlier} == {80.0, 120.0}


def test_own_points_without_any(spark):
    table = spark.createDataFrame([(1, None), (2, [math.nan])], "point_id long, coords array<double>")
    assert clustering.clustered_points(table, k=2, z=1).collect() == []
