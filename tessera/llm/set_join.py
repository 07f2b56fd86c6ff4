"""Jaccard join of documents over their word shingles, exact for every pair, without comparing all pairs.

The order of shingle hashes is cut into position blocks, so many that two sets above the threshold must agree
in some whole blocks; the index is keyed by block contents, so everything else is skipped. Documents that
share a key form a candidate cluster. Within a cluster one set is compared with all others. A set that is not linked
to it derives its answer from that of a very similar set, by the shingles in which the two differ; without such a
set it searches an inverted index, rarest shingles first and within the range of sizes that can link.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.components import shared_key_edges, written
from tessera.llm.text_bytes import folded_shingle_sets, mixed, text_blocks
from tessera.operators.components import connected_components, settled
from tessera.session import read_table

SCHEMES = 8
ANSWERS_KEPT = 7
#: Size of the filter that keeps most texts in place when only those with certain ids are needed elsewhere.
FILTER_BITS = 1 << 24


@dataclass
class Threshold:
    """Sets link when their intersection is at least ``part`` / ``whole`` of their union."""

    part: int
    whole: int
    edges: list[int] = field(default_factory=lambda: [1])

    def size_class(self, size: int) -> int:
        """Classes are so wide that linked sets lie in the same class or in neighbouring ones."""
        while self.edges[-1] <= size:
            self.edges.append(self.edges[-1] * self.whole // self.part + 1)
        return bisect_right(self.edges, size) - 1

    def most_different(self, size_class: int) -> int:
        """How many shingles two linked sets can have in only one of them, if the smaller set is of this class."""
        self.size_class(self.edges[min(size_class, len(self.edges) - 1)])
        largest = self.edges[size_class + 1] - 1
        return (largest + largest * self.whole // self.part) * (self.whole - self.part) // (self.whole + self.part)

    def least_shared(self, size: np.ndarray, other: np.ndarray) -> np.ndarray:
        """The smallest intersection with which sets of these sizes link."""
        return -(-self.part * (size + other) // (self.whole + self.part))

    def block_keys(self, shingles: np.ndarray) -> list[BlockKeys]:
        """Keys of a set, sorted and without repeats, for its own size class and the one below.

        With D shingles in only one of two sets, at least m - D of m blocks agree. Blocks that are empty in both say
        nothing; a set with more empty blocks than the spare ones adds the keys of another cut, the last with its
        empty blocks.
        """
        found = []
        own = self.size_class(len(shingles))
        for size_class in {own, max(0, own - 1)}:
            most = self.most_different(size_class)
            spare = most // 4
            blocks, keys = np.uint64(most + 1 + spare), []
            for scheme in range(SCHEMES):
                values = np.sort(mixed(shingles + np.uint64(scheme))) if scheme else shingles
                block = ((values >> np.uint64(32)) * blocks) >> np.uint64(32)
                first = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]]))
                tag = np.uint64((size_class * SCHEMES + scheme) << 40)
                keys.append(mixed(np.add.reduceat(values, first) ^ mixed(block[first] + tag)))
                empty = int(blocks) - len(first)
                if empty <= spare:
                    break
            else:
                keys.append(mixed(np.setdiff1d(np.arange(int(blocks), dtype=np.uint64), block[first]) + tag + np.uint64(1 << 39)))
            found.append(BlockKeys(size_class, np.concatenate(keys), 1 + spare - empty if len(keys) == 1 else 1))
        return found

    def prefix(self, size: np.ndarray | int) -> np.ndarray | int:
        """Two linked sets have a common shingle among this many first ones of each, in any order that both follow."""
        return size - -(-self.part * size // self.whole) + 1


@dataclass
class BlockKeys:
    """Index entries of one set for linked sets whose smaller one is of the given size class."""

    size_class: int
    keys: np.ndarray
    #: Any linked set has at least this many of the keys.
    shared: int


def set_print(shingles: np.ndarray) -> tuple[int, int]:
    """128 bits that tell sets apart."""
    return tuple(int(np.add.reduce(mixed(shingles + np.uint64(salt))).view(np.int64)) for salt in (11, 12))


def document_sets(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, n_shingles, set_a, set_b`` of every row; the last two are 0 for a document without words."""

    def described(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            sets = folded_shingle_sets(batch.column("text"), words)
            prints = np.array([set_print(s) if len(s) else (0, 0) for s in sets], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(prints[:, 0]), pa.array(prints[:, 1])],
                ["doc_id", "n_shingles", "set_a", "set_b"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(described, "doc_id long, n_shingles long, set_a long, set_b long")


def index_entries(docs: DataFrame, words: int, threshold: Threshold) -> DataFrame:
    """``key, node, size_class, shared``: the index entries of the documents; of equal sets in one task only the first has entries."""

    def indexed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in text_blocks(batches):
            rows = []
            for node, shingles in zip(batch.column("doc_id").to_pylist(), folded_shingle_sets(batch.column("text"), words), strict=True):
                if node is None or not len(shingles) or (known := set_print(shingles)) in seen:
                    continue
                seen.add(known)
                rows += [(own.keys, node, own.size_class, own.shared) for own in threshold.block_keys(shingles)]
            keys = np.concatenate([np.zeros(0, np.uint64), *(row[0] for row in rows)]).view(np.int64)
            others = np.repeat(np.array([row[1:] for row in rows], np.int64).reshape(-1, 3), [len(row[0]) for row in rows], axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(keys), *map(pa.array, others.T)], ["key", "node", "size_class", "shared"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(indexed, "key long, node long, size_class long, shared long")


def _repeated(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by key, those whose key is there more than once."""
    held, again = None, False
    for batch in batches:
        if len(batch):
            rows = batch if held is None else pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            keys = rows.column("key").to_numpy()
            same = np.concatenate([[again], keys[1:] == keys[:-1], [False]])
            yield rows.slice(0, len(rows) - 1).filter(pa.array((same[1:] | same[:-1])[:-1]))
            held, again = rows.slice(len(rows) - 1), bool(same[-2])
    if again:
        yield held


def candidate_clusters(entries: DataFrame) -> DataFrame:
    """``node, component``: linked documents are in the same component.

    A linked document has so many keys in common with one other that many of its keys must occur elsewhere. Documents
    that only have a passage in common with others fall short of that, and don't tie clusters together.
    """
    by_key = entries.repartition("key").sortWithinPartitions("key")
    repeated = settled(by_key.mapInArrow(_repeated, entries.schema))
    entry = Window.partitionBy("node", "size_class")
    strong = repeated.select("key", "node", F.count("*").over(entry).alias("found"), F.max("shared").over(entry).alias("least")).where("found >= least")
    return connected_components(shared_key_edges(strong.select("key", "node")))


def differing_counts(items: np.ndarray, rows: np.ndarray, bounds: np.ndarray, owners: np.ndarray, x: int, known: int, shared: np.ndarray) -> np.ndarray:
    """How many items set x shares with every set, from those that a ``known`` set shares: only items in one of the two are looked up."""
    own, other = items[rows[x] : rows[x + 1]], items[rows[known] : rows[known + 1]]
    shared = shared.copy()
    for listed, sign in ((np.setdiff1d(own, other, True), 1), (np.setdiff1d(other, own, True), -1)):
        spans = [owners[bounds[i] : bounds[i + 1]] for i in listed]
        if spans:
            shared += sign * np.bincount(np.concatenate(spans), minlength=len(shared))
    return shared


def link_sets(sets: list[np.ndarray], threshold: Threshold) -> np.ndarray:
    """For each set a number that it shares with exactly the sets it is linked to, directly or over others."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    m, labels = len(sets), np.arange(len(sets))
    rows = np.concatenate([[0], np.cumsum(sizes)])
    _, items, often = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True, return_counts=True)
    rank = np.empty(len(often), np.int64)
    rank[np.argsort(often, kind="stable")] = np.arange(len(often))
    often = np.sort(often)
    items = np.sort(np.repeat(np.arange(m), sizes) * len(often) + rank[items]) - np.repeat(np.arange(m), sizes) * len(often)

    owner = np.repeat(np.arange(m), sizes)
    owners, bounds = owner[np.argsort(items, kind="stable")], np.concatenate([[0], np.cumsum(often)])

    def counted(x: int) -> np.ndarray:
        flags = np.zeros(len(often), np.int64)
        flags[items[rows[x] : rows[x + 1]]] = 1
        return np.add.reduceat(flags[items], rows[:-1])

    def join(x: int, shared: np.ndarray) -> None:
        for label in np.unique(labels[shared >= threshold.least_shared(sizes[x], sizes)]):
            labels[labels == label] = labels[x]

    leader = int(np.argmax(np.add.reduceat(often[items], rows[:-1]) / sizes))
    answers = [(leader, counted(leader))]
    join(*answers[0])
    rest = np.flatnonzero(labels != labels[leader])
    if m == 2 or not len(rest):
        return labels[np.argsort(order)]
    prefix = threshold.prefix(sizes)
    place = np.arange(len(items)) - np.repeat(rows[:-1], sizes)
    listed = np.flatnonzero(place < np.repeat(prefix, sizes))
    lists = np.sort(items[listed] * m + owner[listed])
    for x in map(int, rest):
        known, shared = max(answers, key=lambda a: a[1][x])
        if 4 * (sizes[x] + sizes[known] - 2 * shared[x]) <= sizes[x]:
            join(x, differing_counts(items, rows, bounds, owners, x, known, shared))
            continue
        own = items[rows[x] : rows[x] + prefix[x]]
        own = own[often[own] > 1] * m
        first = np.searchsorted(sizes, -(-threshold.part * sizes[x] // threshold.whole))
        last = np.searchsorted(sizes, threshold.whole * sizes[x] // threshold.part, "right")
        spans = zip(np.searchsorted(lists, own + first), np.searchsorted(lists, own + last), strict=True)
        found = [lists[a:b] for a, b in spans if b - a > 1]
        if found and (labels[np.concatenate(found) % m] != labels[x]).any():
            answers = [*answers[-ANSWERS_KEPT:], (x, counted(x))]
            join(*answers[-1])
    return labels[np.argsort(order)]


def _linked_groups(words: int, threshold: Threshold):
    """Links within each run of rows of one candidate group; rows come sorted by group."""

    def linked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, nodes, sets = None, [], []

        def links() -> pa.RecordBatch:
            labels = link_sets(sets, threshold) if len(sets) > 1 else np.zeros(len(sets), int)
            ids, first = np.array(nodes, np.int64), {}
            heads = np.array([first.setdefault(label, node) for label, node in zip(labels, nodes, strict=True)], np.int64)
            return pa.RecordBatch.from_arrays([pa.array(heads[heads != ids]), pa.array(ids[heads != ids])], ["a", "b"])

        for batch in text_blocks(batches):
            keys = zip(*(batch.column(c).to_pylist() for c in ("cluster", "left", "right", "node")), strict=True)
            for (*key, node), shingles in zip(keys, folded_shingle_sets(batch.column("text"), words), strict=True):
                if key != group:
                    if nodes:
                        yield links()
                    group, nodes, sets = key, [], []
                if len(shingles):
                    nodes.append(node)
                    sets.append(shingles)
        if nodes:
            yield links()

    return linked


def meeting_places(members: DataFrame, threshold: Threshold, block_shingles: int) -> DataFrame:
    """``node, cluster, left, right``: where each of the ``members (cluster, node, n)`` is compared with others.

    A cluster of up to ``block_shingles`` shingles meets in one place. A larger one is cut by size, so finely that
    linked sets lie in the same band or in neighbouring ones, and then by hash; each two blocks that can hold links meet.
    """
    whole = members.groupBy("cluster").agg(F.sum("n").alias("all"), F.count("*").alias("sets")).where("sets > 1")
    step = math.log(threshold.whole / threshold.part) * 1.0001
    band = F.when(F.col("all") > block_shingles, F.floor(F.log("n") / step)).otherwise(F.lit(0))
    placed = members.join(whole, "cluster").select("cluster", "node", "n", band.alias("band"))
    bands = placed.groupBy("cluster", "band").agg(F.ceil(F.sum("n") / block_shingles).alias("cuts"))
    placed = placed.join(bands, ["cluster", "band"]).select("cluster", "node", F.struct("band", F.pmod(F.xxhash64("node"), "cuts").alias("cut")).alias("block"))
    blocks = bands.select("cluster", F.explode(F.sequence(F.lit(0).cast("long"), F.col("cuts") - 1)).alias("cut"), "band").select("cluster", F.struct("band", "cut").alias("left"))
    pairs = blocks.join(blocks.withColumnRenamed("left", "right"), "cluster").where("left <= right and right.band <= left.band + 1")
    pairs = pairs.select("*", F.explode(F.array_distinct(F.array("left", "right"))).alias("block"))
    return placed.join(pairs, ["cluster", "block"]).select("node", "cluster", "left", "right")


def with_likely(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` with the column ``likely``: true for each row whose doc_id is among ``ids (doc_id)`` and for few others.

    All tasks get a filter of bounded size, so that a join by id has to move few other texts.
    """
    bit = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(FILTER_BITS))
    bits = ids.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("_word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("_bits"))
    likely = F.col("doc_id").isNotNull() & F.coalesce(F.getbit("_bits", (bit % 64).cast("int")) == 1, F.lit(False))
    return docs.withColumn("_word", F.shiftright(bit, 6)).join(F.broadcast(bits), "_word", "left").select(*docs.columns, likely.alias("likely"))


def linked_components(docs: DataFrame, sets: DataFrame, clusters: DataFrame, words: int, threshold: Threshold, block_shingles: int = 1_000_000) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row of ``sets``, by the links inside the candidate ``clusters (node, component)``.

    Of documents with equal sets one stands for all. Ids and sizes settle which documents meet; each text then moves
    to its place, or to several in a very large cluster. Tables of ids grow with the data, so they are merged with others
    and never sent whole to the driver.
    """
    same = ["set_a", "set_b"]
    worded = sets.where("n_shingles > 0 and doc_id is not null")
    in_cluster = worded.join(clusters.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster")).hint("merge"), "doc_id", "left")
    prints = settled(in_cluster.groupBy(same).agg(F.min("doc_id").alias("node"), F.max("n_shingles").alias("n"), F.min("cluster").alias("cluster")))
    places = written(meeting_places(prints.where("cluster is not null"), threshold, block_shingles), "meeting-places")
    due = with_likely(docs, places.select(F.col("node").alias("doc_id"))).where("likely")
    rows = due.join(places.hint("merge"), F.col("doc_id") == F.col("node")).select("cluster", "left", "right", "node", "text")
    rows = rows.repartition("cluster", "left", "right").sortWithinPartitions("cluster", "left", "right")
    linked = connected_components(rows.mapInArrow(_linked_groups(words, threshold), "a long, b long"))
    labels = prints.join(linked.hint("merge"), "node", "left").select(*same, F.coalesce("component", "node").alias("component_id"))
    found = worded.join(labels.hint("merge"), same).groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
    return sets.join(found.hint("merge"), "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def jaccard_components(docs: DataFrame, words: int = 5, part: int = 4, whole: int = 5, block_shingles: int = 1_000_000) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row of ``docs (doc_id, text, ...)``.

    Two documents link when the sets of their lower-cased ``words``-word shingles have an intersection of at least
    ``part`` / ``whole`` of their union; a text with fewer words is one shingle. ``component_id`` is the smallest
    doc_id that links reach. A document without words or text links with nothing and is its own component. Rows
    that repeat a doc_id count as one document. A row without doc_id has no component. Other columns are ignored.

    Candidate clusters larger than ``block_shingles`` are compared block by block, so memory stays bounded.
    """
    threshold = Threshold(part, whole)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    clusters = candidate_clusters(index_entries(docs, words, threshold))
    return linked_components(docs, settled(document_sets(docs, words)), clusters, words, threshold, block_shingles)


def one_of_each_group(docs: DataFrame, words: int = 5, part: int = 4, whole: int = 5) -> DataFrame:
    """The documents without near duplicates: of each component the one with the smallest doc_id stays.

    Documents without words stay, as do rows without doc_id. Of rows that repeat both doc_id and text one stays.
    """
    ids = settled(jaccard_components(docs, words, part, whole).where("doc_id is not null").groupBy("doc_id").agg(F.min("component_id").alias("component_id"), F.count("*").alias("times")))
    marked = ids.where("doc_id != component_id or times > 1").select("doc_id", F.expr("doc_id != component_id").alias("_gone"))
    marked = written(marked, "near-duplicates")
    docs = with_likely(docs, marked)
    looked_up = docs.where("likely").join(marked.hint("merge"), "doc_id", "left").where("not coalesce(_gone, false)").dropDuplicates(["doc_id", "text"])
    return docs.where("not likely").drop("likely").union(looked_up.select([c for c in docs.columns if c != "likely"]))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with their size in three-word shingles and the component of those at least 0.9 similar."""
    return jaccard_components(read_table(spark, folder, "documents"), words=3, part=9, whole=10)
