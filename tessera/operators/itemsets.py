"""Market-basket analysis: baskets, frequent pairs, frequent itemsets and association rules.

Itemsets of any size come from Spark ML's parallel FP-growth, which grows conditional trees per
item group instead of listing candidate sets. Pair counting follows the A-priori rule: only
items that are frequent on their own can form a frequent pair, so baskets are cut down to those
items before pairs are formed.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.components import settled
from tessera.operators.ordering import top_rows_per_group
from tessera.session import shared_root

#: Product pairs that one task forms and counts, on average.
PAIRS_IN_A_TASK = 4_000_000


def baskets(purchases: DataFrame) -> DataFrame:
    """``transaction_id, items, n_items``: distinct products of each transaction, sorted."""
    return purchases.groupBy("transaction_id").agg(
        F.array_sort(F.collect_set("product_id")).alias("items")
    ).select("transaction_id", "items", F.size("items").cast("int").alias("n_items"))


def frequent_pairs(purchases: DataFrame, min_count: int) -> DataFrame:
    """Unordered product pairs bought together in at least ``min_count`` transactions."""
    if min_count < 1:
        raise ValueError("min_count must be >= 1")
    lines = purchases.select("transaction_id", "product_id").distinct()
    item_support = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    frequent = item_support.where(F.col("_n") >= min_count).select("product_id")
    kept = settled(lines.join(frequent, "product_id", "left_semi"))
    sizes = kept.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("_n"))
    due = sizes.agg(F.sum(F.col("_n") * (F.col("_n") - 1) / 2)).first()[0] or 0
    # a task counts the pairs of its own transactions, so more pairs need more tasks, not larger ones
    tasks = max(kept.sparkSession.sparkContext.defaultParallelism, math.ceil(due / PAIRS_IN_A_TASK))
    kept = kept.repartition(tasks, "transaction_id")
    a = kept.select("transaction_id", F.col("product_id").alias("product_a"))
    b = kept.select("transaction_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "transaction_id").where(F.col("product_a") < F.col("product_b"))
    return (
        pairs.groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("support"))
        .where(F.col("support") >= min_count)
    )


def frequent_itemsets(basket_items: DataFrame, min_support: float) -> DataFrame:
    """``items, size, support`` of every itemset in at least ceil(min_support * B) baskets."""
    if not 0 < min_support <= 1:
        raise ValueError("min_support must be in (0, 1]")
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(
        basket_items.select("items")
    )
    found = model.freqItemsets
    return found.select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("long").alias("support"),
    )


def mined_rules(basket_items: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """The association rules of the baskets, whose itemsets are mined once and kept in the checkpoint folder."""
    shared_root(basket_items.sparkSession)
    basket_items = basket_items.persist()
    try:
        n_baskets = basket_items.count()
        found = frequent_itemsets(basket_items, min_support).checkpoint()
    finally:
        basket_items.unpersist()
    return association_rules(found, n_baskets, min_confidence)


def recommendations(pairs: DataFrame, rules: DataFrame, n: int) -> DataFrame:
    """``customer_id, position, product_id, confidence, rules``: the ``n`` products that rules suggest most strongly.

    A rule applies to a customer of ``pairs (product_id, customer_id)`` who has every product of its antecedent and
    not its consequent. A product is as strong as its best applying rule; ties go to the smaller product id, and
    ``rules`` counts the applying ones. Purchases are counted per antecedent, so no customer's products are
    collected into one row. The pairs are gone through once, and those of products that rules name are kept in the
    checkpoint folder.
    """
    # products of rules are frequent ones, whose number does not grow with the purchases
    named = rules.select(F.explode(F.array_append("antecedent", F.col("consequent"))).alias("product_id")).distinct()
    pairs = settled(pairs.select("product_id", "customer_id").distinct().join(F.broadcast(named), "product_id", "left_semi"))
    by_antecedent = rules.groupBy("antecedent").agg(F.collect_list(F.struct("consequent", "confidence")).alias("_suggested"))
    parts = by_antecedent.select("antecedent", F.explode("antecedent").alias("product_id"))
    held = pairs.join(parts, "product_id").groupBy("customer_id", "antecedent").agg(F.count(F.lit(1)).alias("_held"))
    complete = held.where(F.col("_held") == F.size("antecedent")).join(by_antecedent, "antecedent")
    suggested = complete.select("customer_id", F.inline("_suggested")).withColumnRenamed("consequent", "product_id")
    strongest = suggested.groupBy("customer_id", "product_id").agg(
        F.max("confidence").alias("confidence"), F.count(F.lit(1)).alias("rules")
    )
    fresh = strongest.join(pairs, ["customer_id", "product_id"], "left_anti")
    ranked = top_rows_per_group(fresh, ["customer_id"], [F.col("confidence").desc(), F.col("product_id").asc()], n)
    return ranked.select("customer_id", F.col("position").cast("int").alias("position"), "product_id", "confidence", "rules")


def association_rules(itemsets: DataFrame, n_baskets: int, min_confidence: float) -> DataFrame:
    """Rules X -> y from frequent itemsets: support of X plus y, confidence and lift.

    Each itemset of two or more products yields one candidate per member y; the support of
    the antecedent and of {y} come from the itemsets themselves (every subset of a frequent
    itemset is frequent), joined on the sorted item array.
    """
    whole = itemsets.where(F.col("size") >= 2).select("items", F.col("support").alias("_joint"))
    candidates = whole.select(
        "_joint", F.explode("items").alias("consequent"), "items"
    ).select(
        F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "_joint"
    )
    supports = itemsets.select(F.col("items").alias("antecedent"), F.col("support").alias("_ante"))
    singles = itemsets.where(F.col("size") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("support").alias("_single")
    )
    rules = candidates.join(supports, "antecedent").join(singles, "consequent")
    confidence = F.col("_joint") / F.col("_ante")
    return rules.select(
        "antecedent",
        "consequent",
        F.col("_joint").alias("support"),
        confidence.alias("confidence"),
        (confidence * F.lit(float(n_baskets)) / F.col("_single")).alias("lift"),
    ).where(F.col("confidence") >= F.lit(float(min_confidence)))


def sample_size(min_support: float, error: float = 0.2, delta: float = 0.05, itemsets: float = 1e6) -> int:
    """Baskets to sample so every estimated share is within ``error * min_support`` of the truth
    with probability ``1 - delta`` over up to ``itemsets`` itemsets (Hoeffding and a union bound)."""
    t = error * min_support
    return math.ceil(math.log(2.0 * itemsets / delta) / (2.0 * t * t))


def sampled_itemsets(basket_items: DataFrame, min_support: float, seed: int = 11) -> DataFrame:
    """``items, est_fraction`` of itemsets frequent in a seeded uniform sample of baskets.

    The sample keeps baskets whose hashed transaction id falls under the sampling fraction;
    when the needed sample is as large as the input, every basket is used.
    """
    total = basket_items.count()
    if total == 0:
        return basket_items.sparkSession.createDataFrame([], "items ARRAY<STRING>, est_fraction DOUBLE")
    fraction = min(1.0, sample_size(min_support) / total)
    if fraction < 1.0:
        u = F.pmod(F.xxhash64(F.lit(int(seed)), F.col("transaction_id")), F.lit(1 << 30)) / F.lit(float(1 << 30))
        sample = basket_items.where(u < F.lit(fraction)).persist()
    else:
        sample = basket_items
    n = sample.count() if fraction < 1.0 else total
    found = frequent_itemsets(sample, min_support)
    return found.select("items", (F.col("support") / F.lit(float(n))).alias("est_fraction"))
