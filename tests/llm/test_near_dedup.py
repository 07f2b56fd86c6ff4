"""Sketches and near duplicates against brute force. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tessera.llm.near_dedup import EMPTY, near_duplicates, similarity_sketches

WORDS = [a + b for a in "ba de fi go ku la me no pi ru sa to".split() for b in "bel dor fin gam kel lun mor nit".split()]


def shingles_of(text: str | None, size: int) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(zip(*(words[i:] for i in range(size)), strict=False)) if len(words) >= size else frozenset([tuple(words)] if words else [])


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(14)
    texts = [None, "", " \n", "one", "ONE", "Two words", "x" * 9000]
    for _ in range(25):
        base = [rng.choice(WORDS) for _ in range(rng.choice([4, 9, 40, 300]))]
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 5])):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts.append(" ".join(copy))
    sets, component = [shingles_of(t, 5) for t in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, node int, component string")
    rows = near_duplicates(docs.repartition(3)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {i: (len(s), component[i], component[i] == i) for i, s in enumerate(sets)}
    odd = near_duplicates(docs.limit(20).union(docs.limit(5)).withColumn("doc_id", F.when(F.col("doc_id") != 12, F.col("doc_id")))).collect()
    assert len(odd) == 25 and [(r.component_id, r.kept) for r in odd if r.doc_id is None] == [(None, True)]
    assert near_duplicates(docs.limit(0)).collect() == []


def test_sketches_estimate_similarity_of_small_and_large_sets():
    rng, size = np.random.default_rng(15), 256
    for shared, alone in ((1, 0), (3, 1), (20, 5), (900, 300)):
        hashes = rng.integers(0, 1 << 63, shared + 2 * alone).astype(np.uint64)
        both = np.concatenate([hashes[: shared + alone], hashes[:shared], hashes[shared + alone :]])
        sketches = similarity_sketches(both, np.array([0, shared + alone, shared + alone, len(both)]), size)
        assert (sketches[[0, 2]] != EMPTY).all() and (sketches[1] == EMPTY).all()
        assert abs((sketches[0] == sketches[2]).mean() - shared / (shared + 2 * alone)) < 0.13
