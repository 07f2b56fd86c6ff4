"""Structured Streaming jobs over the online-store feed.

Every job reads the feed with ``readStream`` and keeps its progress in a checkpoint folder, so a
stopped job restarted on the same folders resumes where it stopped. Results go either to the
file sink (exactly-once through its commit log) or, for small running summaries, to a table
partitioned by micro-batch id that each batch overwrites in its own partition: a retried batch
rewrites the same partition, and readers take the newest one.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.feed import FEED_SCHEMA
from tessera.session import table_path

def feed_stream(spark: SparkSession, folder: str, *tables: str) -> DataFrame:
    """The feed as a stream of the files of these Parquet ``tables`` of a folder, each a file or a folder of part files."""
    return spark.readStream.schema(FEED_SCHEMA).parquet(table_path(folder, f"{{{','.join(tables)}}}"))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_feed(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Append each distinct ``seq`` once to a Parquet table at ``target``, in whatever order records arrive.

    A micro-batch adds the records that no earlier one wrote, as a partition of its own, ``batch_id``. It looks
    them up among the written ones in its range of ``seq``. A retried batch replaces its partition.
    """

    def land(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(["seq"])
        low, high = batch.agg(F.min("seq"), F.max("seq")).first()
        written = _versions(batch.sparkSession, target)
        if written is not None and low is not None:
            earlier = written.where((F.col("batch_id") < batch_id) & F.col("seq").between(low, high))
            fresh = fresh.join(earlier.select("seq"), "seq", "left_anti").select(batch.columns)
        _write_version(fresh, target, batch_id)

    query = (
        stream.writeStream.foreachBatch(land)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def _versions(spark: SparkSession, table: str) -> DataFrame | None:
    try:
        return spark.read.parquet(table)
    except AnalysisException:
        return None


def _latest_version(spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
    versions = _versions(spark, table)
    if versions is None:
        return None
    if before is not None:
        versions = versions.where(F.col("batch_id") < before)
    latest = versions.agg(F.max("batch_id")).collect()[0][0]
    if latest is None:
        return None
    return versions.where(F.col("batch_id") == latest).drop("batch_id")


def _write_version(df: DataFrame, table: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(int(batch_id)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(table)
    )


def latest(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The newest version of a table written per micro-batch; without rows before the first record arrives."""
    found = _latest_version(spark, table)
    return spark.createDataFrame([], schema) if found is None else found


def landed(spark: SparkSession, table: str) -> DataFrame:
    """The records that ``ingest_feed`` wrote so far."""
    written = _versions(spark, table)
    return spark.createDataFrame([], FEED_SCHEMA) if written is None else written.drop("batch_id")


def running_popularity(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Distinct buyers per product, updated every micro-batch; guests (null) count as one.

    The stream keeps every seq and every distinct (product, customer) pair in its state: of a record
    delivered again only the first delivery counts, even if the values differ, and repeated purchases
    add nothing. It writes the full count table per batch.
    """
    records = stream.select("seq", "product_id", "customer_id", "quantity").dropDuplicates(["seq"])
    pairs = records.where(F.col("quantity") > 0).select("product_id", "customer_id").dropDuplicates(
        ["product_id", "customer_id"]
    )
    counts = pairs.groupBy("product_id").agg(F.count(F.lit(1)).alias("popularity"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        _write_version(batch, target, batch_id)

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def hourly_popularity(stream: DataFrame, target: str, checkpoint: str, lateness: str = "1 hour") -> None:
    """Distinct buyers per product per event-time hour, with a watermark on
    ``invoice_ts``: records later than ``lateness`` behind the newest sale are dropped, and an
    hour is written once the watermark has passed it. The state holds each open hour's buyers,
    which are few, and no sketch of a fixed size for each product and hour."""
    buyer = F.coalesce(F.concat(F.lit("c:"), F.col("customer_id")), F.lit("guest"))
    hourly = (
        stream.withWatermark("invoice_ts", lateness)
        .where(F.col("quantity") > 0)
        .groupBy(F.window("invoice_ts", "1 hour"), "product_id")
        .agg(F.size(F.collect_set(buyer)).cast("long").alias("buyers"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "product_id",
            "buyers",
        )
    )
    query = (
        hourly.writeStream.outputMode("append")
        .format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def reservoir_sample(stream: DataFrame, target: str, checkpoint: str, m: int, seed: int) -> None:
    """A uniform sample of ``m`` distinct records kept across micro-batches.

    Every record gets a seeded hash of its seq as a random key; the sample is the m smallest
    keys seen so far. Each batch offers its own m smallest, merged with the previous sample, so
    the state never holds more than m rows and a replayed record (same seq, same key) is kept once.
    """
    cols = ["seq", "product_id", "customer_id", "country", "quantity"]

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        keyed = batch.select(*cols, F.xxhash64(F.lit(int(seed)), F.col("seq")).alias("_key"))
        offered = keyed.dropDuplicates(["seq"]).orderBy("_key", "seq").limit(m)
        previous = _latest_version(spark, target, before=batch_id)
        merged = offered if previous is None else offered.unionByName(previous)
        sample = merged.dropDuplicates(["seq"]).orderBy("_key", "seq").limit(m)
        _write_version(sample, target, batch_id)

    query = (
        stream.writeStream.foreachBatch(step)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def distinct_customer_sketch(stream: DataFrame, target: str, checkpoint: str, lg_k: int = 14) -> None:
    """An HLL sketch of distinct non-null customer ids, merged batch by batch into state.

    HLL is idempotent, so replayed records change nothing; lg_k 14 gives a relative standard
    error near 0.8%.
    """

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch.where(F.col("customer_id").isNotNull()).agg(
            F.hll_sketch_agg(F.concat(F.lit("c:"), F.col("customer_id")), lg_k).alias("sketch")
        )
        previous = _latest_version(spark, target, before=batch_id)
        merged = fresh if previous is None else fresh.unionByName(previous)
        state = merged.where(F.col("sketch").isNotNull()).agg(F.hll_union_agg("sketch", True).alias("sketch"))
        _write_version(state, target, batch_id)

    query = (
        stream.writeStream.foreachBatch(step)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def job_folders(root: str) -> tuple[str, str]:
    """Output and checkpoint folders of one streaming job under ``root``."""
    return os.path.join(root, "output"), os.path.join(root, "checkpoint")
