"""Near duplicates by MinHash: fast similarity sketches, bands over their coordinates, and a check of the whole sets.

A sketch has a fixed number of coordinates. In each round every shingle falls into one of them by its hash, and the
smallest hash of the first round that reaches a coordinate fills it; later rounds aim at one coordinate each, so none
stays empty, however short the text. Equal coordinates then estimate the similarity with the bounds of independent
draws. Documents that agree in a whole band of coordinates become candidates, and their full sets decide.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import merged_entries, shared_key_edges
from tessera.llm.set_join import Threshold, document_sets, linked_components
from tessera.llm.text_bytes import bytes_of, mixed, shingles, span_hashes, text_blocks, word_spans
from tessera.operators.components import connected_components, settled
from tessera.session import read_table

#: Two sets at a similarity of 0.85 share no band once in four million pairs.
BANDS, BAND_COORDINATES = 48, 8
SKETCHED_BYTES = 1 << 26
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def similarity_sketches(hashes: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """``size`` coordinates for each set; ``offsets`` are the n+1 bounds of the sets in ``hashes``. An empty set keeps empty ones."""
    counts = np.diff(offsets)
    sketches = np.full(len(counts) * size, EMPTY)
    owner = np.repeat(np.arange(len(counts)), counts)
    missing = np.where(counts > 0, size, 0)
    for turn in range(2 * size):
        if not len(hashes):
            break
        drawn = mixed(hashes + np.uint64(turn * 0x9E3779B97F4A7C15 % (1 << 64)))
        place = ((drawn >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64) if turn < size else turn - size
        cell = owner * size + place
        free = sketches[cell] == EMPTY
        cell = cell[free]
        np.minimum.at(sketches, cell, np.uint64(turn << 32) | drawn[free] & np.uint64(0xFFFFFFFF))
        missing -= np.bincount(np.unique(cell) // size, minlength=len(counts))
        wanted = missing[owner] > 0
        if not wanted.all():
            hashes, owner = hashes[wanted], owner[wanted]
    return sketches.reshape(-1, size)


def band_keys(sketches: np.ndarray, bands: int) -> np.ndarray:
    """One key for each sketch and band; equal keys mean equal coordinates throughout the band."""
    coordinates = sketches.reshape(len(sketches), bands, -1)
    keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), coordinates.shape[:2])
    for i in range(coordinates.shape[2]):
        keys = mixed(keys ^ coordinates[:, :, i])
    return keys


def sketched(batch: pa.RecordBatch, words: int, bands: int, coordinates: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and document ids of all texts that have words."""
    data, offsets = bytes_of(batch.column("text"))
    starts, ends, rows = word_spans(data, offsets)
    found, at = shingles(span_hashes(data, starts, ends, fold=True), rows, words)
    full = np.diff(at) > 0
    keys = band_keys(similarity_sketches(found, at, bands * coordinates)[full], bands)
    return keys.ravel(), np.repeat(batch.column("doc_id").to_numpy(zero_copy_only=False)[full], bands)


def band_entries(docs: DataFrame, words: int, bands: int, coordinates: int) -> DataFrame:
    """``key, node``: documents with a common key are candidates, directly or over others."""

    def indexed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in text_blocks(batches, most=SKETCHED_BYTES):
            parts = [sketched(batch, words, bands, coordinates) for batch in text_blocks([some])]
            keys, nodes = merged_entries(*(np.concatenate(p) for p in zip(*parts, strict=True)))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(nodes)], ["key", "node"])

    return docs.where("doc_id is not null").mapInArrow(indexed, "key long, node long")


def near_duplicates(docs: DataFrame, words: int = 5, part: int = 17, whole: int = 20, bands: int = BANDS, coordinates: int = BAND_COORDINATES) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every row of ``docs (doc_id, text, ...)``.

    Two documents link when the sets of their lower-cased ``words``-word shingles have an intersection of at least
    ``part`` / ``whole`` of their union; a text with fewer words is one shingle. ``component_id`` is the smallest
    doc_id that links reach, and that document is ``kept``. A document without words or text links with nothing and
    is kept. Rows that repeat a doc_id count as one document. A row without doc_id has no component and is kept.
    Other columns are ignored.

    Sketches find candidates by chance: a linked pair is missed with probability (1 - s**coordinates)**bands, where s
    is its similarity.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    clusters = connected_components(shared_key_edges(band_entries(docs, words, bands, coordinates)))
    found = linked_components(docs, settled(document_sets(docs, words)), clusters, words, Threshold(part, whole))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with their size in five-word shingles and the component of those at least 0.85 similar."""
    return near_duplicates(read_table(spark, folder, "documents"), words=5, part=17, whole=20)
