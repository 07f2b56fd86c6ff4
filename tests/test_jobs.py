"""Clustering jobs, frequent products and scaled clustering on small made-up inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.catalog import clustering, ingest
from tessera.operators.sketches import sticky_counts
from tessera.plans import jobs


def test_clustering_jobs_set_rejected_lines_aside(spark, tmp_path):
    text = ["0,0", "", "1,x", "0,1", "7", "9,9", "9,8"]
    lines = spark.createDataFrame([("d", "f", i + 1, line) for i, line in enumerate(text)], "dataset string, file_name string, line_no long, line string")
    run = jobs.sequential_clustering_job(lines, "d", 2, 0, 0.0, str(tmp_path / "one"))
    assert run.row[0] == 4 and run.row[7] == 1.0
    jobs.two_round_clustering_job(lines, "d", 2, 0, 1, str(tmp_path / "two"))
    for name in ("one", "two"):
        rejected = spark.read.parquet(str(tmp_path / name)).select("line_no", "reason").collect()
        assert sorted(map(tuple, rejected)) == [(2, "empty"), (3, "not_numeric"), (5, "wrong_dimension")]


def test_weighted_points_have_two_coordinates_in_any_data_set(spark, sf0001):
    sizes = ingest.weighted_points_ingest(spark, sf0001, "cloud3").select(F.size("coords")).distinct().collect()
    assert [tuple(r) for r in sizes] == [(2,)]


def test_sticky_sampling_keeps_its_bounds(spark):
    n, phi, eps = 200_000, 0.05, 0.01
    # product a has 30 % of the records, b 5 %, c 3.5 %; all others are rare
    share = F.col("seq") % 1000
    product = F.when(share < 300, "a").when(share < 350, "b").when(share < 385, "c").otherwise(F.concat(F.lit("r"), F.col("seq") % 7919))
    records = spark.range(n).withColumnRenamed("id", "seq").withColumn("product_id", product).persist()
    for seed in range(5):
        got = {r.product_id: r.est_count for r in sticky_counts(records, "product_id", "seq", phi, eps, 0.001, seed).collect()}
        assert set(got) == {"a", "b"}
        assert 0.3 * n - eps * n <= got["a"] <= 0.3 * n and 0.05 * n - eps * n <= got["b"] <= 0.05 * n
    records.unpersist()


def test_scaled_clustering_is_the_two_round_method_with_grown_buckets(spark, sf0001):
    rows = clustering.kcenter_outliers_scaled_of(spark, sf0001, "geo2", 3, 2).collect()
    n, buckets = rows[0].n, rows[0].buckets
    assert buckets**2 * 6 <= n < (buckets + 1) ** 2 * 6 and rows[0].coreset_points <= buckets * 6
    plain = clustering.kcenter_outliers_of(spark, sf0001, "geo2", 3, 2, buckets).collect()
    assert [tuple(r)[:5] for r in rows] == [tuple(r) for r in plain]
