"""Edges between nodes that share keys, for the search of connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.text_bytes import mixed
from tessera.session import scratch_path


def written(frame: DataFrame, name: str) -> DataFrame:
    """The frame's rows as a table in the shared folder. Spark knows its size and joins it accordingly."""
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def merged_entries(keys: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer ``keys, nodes`` with the same components: nodes of one task that share keys stand under one node.

    So a key has one entry for each task at most, besides the one that ties each merged node to its stand-in.
    """
    own, at = np.unique(nodes, return_inverse=True)
    order = np.argsort(keys, kind="stable")
    at, first = at[order], np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    least, seen = np.arange(len(own)), None
    while len(own) and not np.array_equal(least, seen):
        seen = least.copy()
        np.minimum.at(least, at, np.repeat(np.minimum.reduceat(least[at], first), np.diff(first, append=len(at))))
        least = least[least]
    merged = np.flatnonzero(least != np.arange(len(own)))
    ties = np.unique(np.concatenate([merged, least[merged]]))
    tied = mixed(own[least[ties]].astype(np.uint64) ^ np.uint64(0x5851F42D4C957F2D))
    return np.concatenate([keys[order][first], tied]), np.concatenate([own[least[at[first]]], own[ties]]).astype(np.int64)


def shared_key_edges(entries: DataFrame) -> DataFrame:
    """``a, b`` that tie all nodes with a common key in ``entries (key, node)`` to the smallest of them."""
    by_key = Window.partitionBy("key").orderBy("node")
    return entries.withColumn("a", F.first("node").over(by_key)).where("a < node").select("a", F.col("node").alias("b"))
