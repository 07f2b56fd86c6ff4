"""Small-memory summaries of a keyed stream of records, built as mergeable Spark aggregates.

Each sketch is a table of counters keyed by (row, bucket), filled by one grouped aggregation:
partial counters form inside every task and only counters cross the network, so the sketch
costs one pass over the records whatever their skew. Hash functions are xxhash64 of a seeded
row number and the key, so every row of a sketch uses an independent function.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest sketch table joined as a broadcast; larger sketches use a shuffle join.
MAX_BROADCAST_CELLS = 2_000_000


def _hash(key: Column, seed: int, row: Column) -> Column:
    return F.xxhash64(F.lit(int(seed)), row, key)


def _bucket(key: Column, seed: int, row: Column, width: int) -> Column:
    return F.pmod(_hash(key, seed, row), F.lit(int(width)))


def _sign(key: Column, seed: int, row: Column) -> Column:
    return F.when(F.pmod(_hash(key, seed + 1_000_003, row), F.lit(2)) == 0, F.lit(1)).otherwise(F.lit(-1))


def _rows(depth: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(int(depth) - 1)))


def _join_cells(keyed: DataFrame, cells: DataFrame, depth: int, width: int) -> DataFrame:
    small = depth * width <= MAX_BROADCAST_CELLS
    return keyed.join(F.broadcast(cells) if small else cells, ["_row", "_bucket"], "left")


def count_min_size(eps: float, delta: float) -> tuple[int, int]:
    """(depth, width) of a count-min sketch with error eps*N at probability 1-delta."""
    return max(1, math.ceil(math.log(1.0 / delta))), max(1, math.ceil(math.e / eps))


def count_min_estimates(records: DataFrame, key: str, eps: float, delta: float, seed: int = 17) -> DataFrame:
    """Estimated count of every distinct key: the smallest of its counters, never below the truth."""
    depth, width = count_min_size(eps, delta)
    k = F.col(key)
    cells = (
        records.select(_rows(depth).alias("_row"), k.alias("_k"))
        .select("_row", _bucket(F.col("_k"), seed, F.col("_row"), width).alias("_bucket"))
        .groupBy("_row", "_bucket")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    keys = records.select(k.alias(key)).distinct()
    keyed = keys.select(key, _rows(depth).alias("_row")).select(
        key, "_row", _bucket(F.col(key), seed, F.col("_row"), width).alias("_bucket")
    )
    joined = _join_cells(keyed, cells, depth, width)
    return joined.groupBy(key).agg(F.min(F.coalesce("_c", F.lit(0))).cast("long").alias("est_count"))


def count_sketch_size(eps: float, delta: float) -> tuple[int, int]:
    """(depth, width): each row errs by more than eps*sqrt(F2) with chance <= 1/6, and the
    median of ``depth`` rows (odd) with chance <= exp(-2 depth / 9) <= delta."""
    width = max(1, math.ceil(6.0 / (eps * eps)))
    depth = max(1, math.ceil(4.5 * math.log(1.0 / delta)))
    return depth | 1, width


def count_sketch_estimates(records: DataFrame, key: str, eps: float, delta: float, seed: int = 29) -> DataFrame:
    """Unbiased count estimates: the median over rows of sign times counter."""
    depth, width = count_sketch_size(eps, delta)
    k = F.col(key)
    cells = (
        records.select(_rows(depth).alias("_row"), k.alias("_k"))
        .select(
            "_row",
            _bucket(F.col("_k"), seed, F.col("_row"), width).alias("_bucket"),
            _sign(F.col("_k"), seed, F.col("_row")).alias("_s"),
        )
        .groupBy("_row", "_bucket")
        .agg(F.sum("_s").alias("_c"))
    )
    keys = records.select(k.alias(key)).distinct()
    keyed = keys.select(key, _rows(depth).alias("_row")).select(
        key,
        "_row",
        _bucket(F.col(key), seed, F.col("_row"), width).alias("_bucket"),
        _sign(F.col(key), seed, F.col("_row")).alias("_s"),
    )
    joined = _join_cells(keyed, cells, depth, width)
    votes = joined.select(key, (F.col("_s") * F.coalesce("_c", F.lit(0))).alias("_v"))
    return votes.groupBy(key).agg(
        F.element_at(F.array_sort(F.collect_list("_v")), F.lit(depth // 2 + 1)).cast("long").alias("est_count")
    )


def second_moment_estimate(records: DataFrame, key: str, width: int = 4000, depth: int = 9, seed: int = 41) -> DataFrame:
    """Estimate of F2 = sum of squared key counts: median over rows of the sum of squared
    signed counters (each row has variance <= 2 F2^2 / width)."""
    k = F.col(key)
    cells = (
        records.select(_rows(depth).alias("_row"), k.alias("_k"))
        .select(
            "_row",
            _bucket(F.col("_k"), seed, F.col("_row"), width).alias("_bucket"),
            _sign(F.col("_k"), seed, F.col("_row")).alias("_s"),
        )
        .groupBy("_row", "_bucket")
        .agg(F.sum("_s").cast("double").alias("_c"))
    )
    per_row = cells.groupBy("_row").agg(F.sum(F.col("_c") * F.col("_c")).alias("_f2"))
    middle = F.get(F.array_sort(F.collect_list("_f2")), F.lit(depth // 2))
    return per_row.agg(F.coalesce(middle, F.lit(0.0)).alias("f2_estimate"))


def _misra_gries(counters: pd.Series, capacity: int) -> pd.Series:
    if len(counters) > capacity:
        cut = counters.nlargest(capacity + 1).iloc[-1]
        counters = counters - cut
        counters = counters[counters > 0]
    return counters


def frequent_summaries(records: DataFrame, key: str, eps: float) -> DataFrame:
    """Misra-Gries summaries with ceil(1/eps) counters, one per task, merged into one summary.

    Each task folds its batches into a summary (count the batch, add, subtract the
    (capacity+1)-th largest counter); the summaries are then added per key and reduced once
    more. Every estimate satisfies f - eps*N <= est <= f. Output: ``key, est_count``.
    """
    capacity = max(1, math.ceil(1.0 / eps))

    def summarize(batches):
        counters = pd.Series(dtype="int64")
        for pdf in batches:
            counts = pdf[key].value_counts()
            counters = _misra_gries(counters.add(counts, fill_value=0).astype("int64"), capacity)
        yield pd.DataFrame({key: counters.index.astype(object), "est_count": counters.values.astype("int64")})

    partial = records.select(key).mapInPandas(summarize, f"{key} STRING, est_count BIGINT")
    merged = partial.groupBy(key).agg(F.sum("est_count").alias("est_count"))
    cut_row = merged.orderBy(F.col("est_count").desc()).limit(capacity + 1).agg(
        F.when(F.count(F.lit(1)) > capacity, F.min("est_count")).otherwise(F.lit(0)).alias("_cut")
    )
    cut = cut_row.scalar()
    return merged.select(key, (F.col("est_count") - cut).alias("est_count")).where(F.col("est_count") > 0)


def sticky_counts(records: DataFrame, key: str, order: str, phi: float, eps: float, delta: float, seed: int = 61) -> DataFrame:
    """Sticky sampling: a key is counted from its first sampled record on, in ``order``.

    Records are sampled by a seeded hash of ``order``, about 2/eps * ln(1/(phi*delta)) of them however many there are,
    so no more keys than that are counted. With probability at least 1 - delta every key with a phi share of the N
    records has ``est_count`` within eps*N below its true count; no estimate is above it. Reported are the keys with
    an estimate of (phi - eps) * N or more.
    """
    if not (0 < eps < phi and 0 < delta < 1):
        raise ValueError("need 0 < eps < phi and 0 < delta < 1")
    n = records.count()
    rate = min(1.0, 2.0 / eps * math.log(1.0 / (phi * delta)) / max(n, 1))
    draw = F.pmod(F.xxhash64(F.lit(int(seed)), F.col(order)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    first = records.where(draw < rate).groupBy(key).agg(F.min(order).alias("_first"))
    counted = records.select(key, order).join(first, key).where(F.col(order) >= F.col("_first"))
    counts = counted.groupBy(key).agg(F.count(F.lit(1)).alias("est_count"))
    return counts.where(F.col("est_count") >= (phi - eps) * n)


def bloom_size(n: int, rate: float) -> tuple[int, int]:
    """(bits, hashes) of a Bloom filter for n keys at a target false-positive rate."""
    n = max(1, n)
    bits = max(64, math.ceil(-n * math.log(rate) / (math.log(2) ** 2)))
    hashes = max(1, round(bits / n * math.log(2)))
    return bits, hashes


def _bit_of(position: str) -> Column:
    """A 64-bit word with only the bit of ``position`` within its word set."""
    return F.expr(f"shiftleft(CAST(1 AS BIGINT), CAST(pmod({position}, 64) AS INT))").alias("_bit")


def bloom_words(keys: DataFrame, key: str, bits: int, hashes: int, seed: int = 53) -> DataFrame:
    """The filter as set bits grouped into 64-bit words: ``_word, _mask``."""
    pos = _bucket(F.col(key), seed, F.col("_row"), bits)
    return (
        keys.select(key, _rows(hashes).alias("_row"))
        .select(pos.alias("_pos"))
        .select(F.floor(F.col("_pos") / 64).cast("long").alias("_word"), _bit_of("_pos"))
        .groupBy("_word")
        .agg(F.bit_or("_bit").alias("_mask"))
    )


def bloom_probe(probes: DataFrame, key: str, words: DataFrame, bits: int, hashes: int, seed: int = 53) -> DataFrame:
    """``key, maybe_known``: true when every hashed bit of the probe is set (no false negatives)."""
    pos = _bucket(F.col(key), seed, F.col("_row"), bits)
    wanted = (
        probes.select(key, _rows(hashes).alias("_row"))
        .select(key, pos.alias("_pos"))
        .select(key, F.floor(F.col("_pos") / 64).cast("long").alias("_word"), _bit_of("_pos"))
    )
    small = bits // 64 <= MAX_BROADCAST_CELLS
    joined = wanted.join(F.broadcast(words) if small else words, "_word", "left")
    hit = F.coalesce(F.col("_mask").bitwiseAND(F.col("_bit")) != 0, F.lit(False))
    return joined.groupBy(key).agg(F.bool_and(hit).alias("maybe_known"))
