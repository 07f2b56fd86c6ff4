"""Find short test items inside long documents by size-partitioned MinHash, then by exact containment.

Items fall into partitions by size. For each partition, documents are seen as overlapping windows twice as long as
its largest item, so a copied item lies whole in some window and makes up a good part of it, however long the
document is. Signatures keep the smallest shingle hash of each of several bins. Only a window that holds a
shingle of an item's signature can match, so only such windows get a signature. Every candidate is then verified.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text_bytes import bytes_of, folded_shingle_sets, shingles, span_hashes, text_blocks, word_spans
from tessera.session import read_table

BINS_PER_SHINGLE = 4
_FILTER_BITS = 20


class ItemIndex:
    """MinHash signatures of the items, by size partition, and their shingle sets."""

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        self.items = items
        self.signatures: dict[int, dict[int, list[int]]] = {}
        for i, (_, own) in enumerate(items):
            largest = 1 << int(len(own) - 1).bit_length()
            known = self.signatures.setdefault(largest, {})
            for value in _signature(own, largest).tolist():
                known.setdefault(value, []).append(i)
        self.values = np.array(sorted({v for known in self.signatures.values() for v in known}), np.uint64)
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.values >> np.uint64(64 - _FILTER_BITS)] = True

    def hits(self, found: np.ndarray) -> np.ndarray:
        """Positions of shingles that are in some signature."""
        maybe = np.flatnonzero(self.filter[found >> np.uint64(64 - _FILTER_BITS)])
        at = np.minimum(np.searchsorted(self.values, found[maybe]), len(self.values) - 1)
        return maybe[self.values[at] == found[maybe]]

    def contained(self, document: np.ndarray, hits: np.ndarray, percent: int) -> Iterator[tuple[int, int, int]]:
        """``item_id, shared shingles, item shingles`` of items contained in a document, given its hits."""
        values = np.unique(document[hits]).tolist()
        candidates = {i for known in self.signatures.values() for value in values for i in known.get(value, ())}
        if candidates:
            own = np.unique(document)
            for i in sorted(candidates):
                item, wanted = self.items[i]
                at = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
                shared = int((own[at] == wanted).sum())
                if 100 * shared >= percent * len(wanted):
                    yield item, shared, len(wanted)


def _signature(found: np.ndarray, largest: int) -> np.ndarray:
    """The smallest hash in each bin that has any."""
    bins = found % np.uint64(BINS_PER_SHINGLE * largest)
    order = np.lexsort((found, bins))
    return found[order[np.concatenate([[True], np.diff(bins[order]) != 0])]] if len(found) else found


def item_indexes(spark: SparkSession, items: DataFrame, words: int, most_shingles: int) -> Iterator:
    """Broadcast indexes of the items ``(item_id, text)``, each of at most ``most_shingles`` shingles or one item."""
    block, size = [], 0
    for row in items.select(F.col("item_id").cast("long"), "text").where("item_id is not null").toLocalIterator():
        own = folded_shingle_sets(pa.array([row.text], pa.string()), words)[0]
        if len(own):
            if block and size + len(own) > most_shingles:
                yield spark.sparkContext.broadcast(ItemIndex(block))
                block, size = [], 0
            block.append((row.item_id, own))
            size += len(own)
    if block:
        yield spark.sparkContext.broadcast(ItemIndex(block))


def _found(batch: pa.RecordBatch, index: ItemIndex, words: int, percent: int) -> Iterator[tuple[int, int, int, int]]:
    """Row number and contained item for the documents of a batch."""
    data, offsets = bytes_of(batch.column("text"))
    starts, ends, rows = word_spans(data, offsets)
    document, at = shingles(span_hashes(data, starts, ends, fold=True), rows, words)
    hits = index.hits(document)
    owner = np.searchsorted(at, hits, "right") - 1
    for row in np.unique(owner).tolist():
        for match in index.contained(document[at[row] : at[row + 1]], hits[owner == row] - at[row], percent):
            yield row, *match


def contained_items(docs: DataFrame, items: DataFrame, words: int = 5, percent: int = 80, most_shingles: int = 1_000_000) -> DataFrame:
    """``doc_id, item_id, shared, item_shingles``: items of which a document has at least ``percent`` of the shingles.

    Shingles are runs of ``words`` lower-cased words. An item with fewer words is found only in documents of exactly
    these words. Null or empty texts match nothing. Items go to the executors in blocks of at most ``most_shingles``,
    and each block sees all documents. Repeated rows give one result.
    """
    schema = "doc_id long, item_id long, shared long, item_shingles long"
    found = docs.sparkSession.createDataFrame([], schema)
    for index in item_indexes(docs.sparkSession, items, words, most_shingles):

        def search(batches: Iterable[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in text_blocks(batches):
                ids = batch.column("doc_id").to_pylist()
                rows = [(ids[row], *match) for row, *match in _found(batch, index.value, words, percent)]
                columns = list(zip(*rows, strict=True)) or [()] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "shared", "item_shingles"])

        found = found.union(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, schema))
    return found.distinct()


def without_items(docs: DataFrame, items: DataFrame, words: int = 5, percent: int = 80, most_shingles: int = 1_000_000) -> DataFrame:
    """The documents, with all their columns, that contain none of the items."""
    for index in item_indexes(docs.sparkSession, items, words, most_shingles):

        def clean(batches: Iterable[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in text_blocks(batches):
                keep = np.ones(len(batch), bool)
                keep[[row for row, *_ in _found(batch, index.value, words, percent)]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain passages of the benchmark, with the item and how much of it."""
    return contained_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
