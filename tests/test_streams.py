"""Streaming jobs restarted between feed files, the newer half first and one replayed, give the same final tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from conftest import assert_same, rows_of
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.catalog import streams
from tessera.sources.feed import FEED_SCHEMA
from tessera.streaming import feed_jobs


def _split_feed(spark, folder):
    feed = spark.read.parquet(os.path.join(folder, "txn_feed.parquet"))
    cut = feed.agg(F.percentile_approx("seq", 0.5)).collect()[0][0]
    source = tempfile.mkdtemp(prefix="feed-source-")
    staged = tempfile.mkdtemp(prefix="feed-staged-")
    feed.where(F.col("seq") <= cut).coalesce(1).write.parquet(os.path.join(staged, "first"))
    feed.where(F.col("seq") > cut).coalesce(1).write.parquet(os.path.join(staged, "second"))
    return feed, source, staged


def _publish(spark, staged, name, source):
    """The files again under a new name, as a late or repeated delivery."""
    folder = tempfile.mkdtemp(prefix=f"{name}-", dir=source)
    spark.read.parquet(os.path.join(staged, name)).coalesce(1).write.mode("overwrite").parquet(folder)


def test_restart_between_files(spark, odd):
    feed, source, staged = _split_feed(spark, odd)
    work = tempfile.mkdtemp(prefix="feed-jobs-")
    ingest_out, ingest_ckpt = os.path.join(work, "ingest"), os.path.join(work, "ingest-ckpt")
    pop_out, pop_ckpt = os.path.join(work, "pop"), os.path.join(work, "pop-ckpt")

    def stream():
        return spark.readStream.schema(feed.schema).option("recursiveFileLookup", "true").parquet(source)

    for part in ("second", "first", "first"):
        _publish(spark, staged, part, source)
        feed_jobs.ingest_feed(stream(), ingest_out, ingest_ckpt)
        feed_jobs.running_popularity(stream(), pop_out, pop_ckpt)

    landed = spark.read.parquet(ingest_out)
    assert landed.count() == feed.select("seq").distinct().count()
    assert landed.select("seq").distinct().count() == landed.count()

    expected = (
        feed.where(F.col("quantity") > 0)
        .select("product_id", "customer_id")
        .distinct()
        .groupBy("product_id")
        .count()
    )
    got = feed_jobs.latest(spark, pop_out, streams.POPULARITY)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_stop_between_the_two_files(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(streams.stream_restart_check(spark, folder), folder, streams.STREAM_RESTART_CHECK_SQL)


JOBS = [streams.feed_ingest_stream, streams.streaming_product_popularity, streams.reservoir_sample_feed, streams.stream_restart_check]


@pytest.mark.parametrize("job", JOBS)
def test_tables_of_many_files_and_empty_tables(spark, sf0001, job):
    parts, empty = tempfile.mkdtemp(prefix="feed-parts-"), tempfile.mkdtemp(prefix="feed-empty-")
    for name in ("txn_feed", "txn_feed_backlog"):
        table = spark.read.parquet(os.path.join(sf0001, f"{name}.parquet"))
        table.repartition(4).write.parquet(os.path.join(parts, f"{name}.parquet"))
        table.limit(0).write.parquet(os.path.join(empty, f"{name}.parquet"))
    whole = job(spark, sf0001)
    assert rows_of(job(spark, parts)) == rows_of(whole)
    nothing = job(spark, empty)
    assert nothing.columns == whole.columns and nothing.collect() == []


def test_hourly_buyers_are_counted_exactly(spark, tmp_path):
    values = {"seq": "id", "invoice_ts": "timestamp_seconds(if(id < 20000, 1800000000, 1800020000))", "product_id": "if(id < 20000, 'A', 'B')",
              "customer_id": "cast(id % 7000 as string)", "quantity": "1"}
    feed = spark.range(20001).select(*[F.expr(values.get(f.name, "null")).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(FEED_SCHEMA)])
    feed.write.parquet(str(tmp_path / "txn_feed.parquet"))
    rows = streams.windowed_popularity_stream(spark, str(tmp_path)).collect()
    assert [(r.product_id, r.buyers) for r in rows] == [("A", 7000)]
