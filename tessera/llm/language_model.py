"""Score texts by a word bigram model with deleted interpolation.

The probability of a token mixes three estimates: its share among the tokens that follow the word before it, its
share among all tokens, and a smoothed share that no token lacks. How much each counts depends on how often the
word before was seen; these weights are learned by expectation-maximisation on tokens of held-out blocks, with the
counts of all other blocks.

Documents are kept as compressed blocks. Each block asks for the counts of its distinct words and word pairs, sorted
by hash range; one task sums one range over all blocks and answers each block. So every pair crosses the network once
for each block that has it, not once for each occurrence, and no key is larger than the number of blocks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.components import settled
from tessera.llm.text_bytes import bytes_of, mixed, span_hashes, text_blocks, word_spans
from tessera.session import read_table

BLOCK_BYTES = 8 << 20
HELD_OUT = 10
CLASSES = 24
STEPS_PER_DOUBLING = 8
_END = np.uint64(0x5DEECE66D1234567)


def _planes(values: np.ndarray) -> bytes:
    """The numbers with their first bytes together, then the second ones and so on, compressed."""
    return zlib.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def _values(planes: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(zlib.decompress(planes), np.uint8).reshape(size, -1).T).view(kind).ravel()


class BlockTokens:
    """Tokens of the documents of one block: their hashes, those of pairs, and where each document begins."""

    def __init__(self, block: dict):
        data = np.frombuffer(zstandard.decompress(block["texts"]) if block["texts"] else b"", np.uint8)
        offsets = np.frombuffer(block["offsets"], np.int64)
        self.train = np.frombuffer(block["train"], bool)
        starts, ends, rows = word_spans(data, offsets)
        docs = len(rows) - 1
        self.rows = rows + np.arange(docs + 1)
        self.tokens = np.full(len(starts) + docs, _END)
        last = np.zeros(len(self.tokens), bool)
        last[self.rows[1:] - 1] = True
        self.tokens[~last] = span_hashes(data, starts, ends, fold=True)
        self.pairs = mixed(np.concatenate([[_END], self.tokens[:-1]]) * np.uint64(3) + self.tokens)
        self.trained = np.repeat(self.train, np.diff(self.rows))

    def distinct(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For words and for pairs: sorted hashes, counts in training documents, and each token's place among them."""
        for hashes in (self.tokens, self.pairs):
            found, place = np.unique(hashes, return_inverse=True)
            yield found, np.bincount(place[self.trained], minlength=len(found)).astype(np.uint32), place


def text_store(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Rows ``(doc_id, train, text)`` in compressed blocks; each block is one row. Multiples of HELD_OUT name the held-out blocks."""

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for number, batch in enumerate(text_blocks(batches, most=block_bytes)):
            data, offsets = bytes_of(batch.column("text"))
            train = np.array(batch.column("train").to_pylist(), bool)
            row = {"block": ((part << 24) + number) * HELD_OUT + (part + number) % HELD_OUT, "ids": pa.array(batch.column("doc_id")).to_pylist()}
            row |= {"texts": zstandard.compress(data.tobytes(), 3), "offsets": offsets.tobytes(), "train": train.tobytes()}
            yield pa.RecordBatch.from_pylist([row], pa.schema(fields))

    fields = [("block", pa.int64()), ("ids", pa.list_(pa.int64())), ("texts", pa.binary()), ("offsets", pa.binary()), ("train", pa.binary())]
    return docs.select("doc_id", "train", "text").mapInArrow(packed, "block long, ids array<long>, texts binary, offsets binary, train binary")


def corpus_counts(blocks: DataFrame, ranges: int) -> DataFrame:
    """``block, pair, part, counts, types, tokens``: for each block the corpus counts of its words or pairs in a hash range.

    ``types`` and ``tokens`` count the distinct and all training tokens of the range; one row of each range has them.
    """

    def asked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                for pair, (found, counts, _) in enumerate(BlockTokens(block).distinct()):
                    edges = np.searchsorted(found, np.arange(1, ranges, dtype=np.uint64) * np.uint64((1 << 64) // ranges))
                    slices = list(zip([0, *edges], [*edges, len(found)], strict=True))
                    columns = [[block["block"]] * ranges, [bool(pair)] * ranges, range(ranges)]
                    columns += [[_planes(np.diff(found[a:b], prepend=np.uint64(0))) for a, b in slices], [_planes(counts[a:b]) for a, b in slices]]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["block", "pair", "part", "hashes", "counts"])

    kinds = [pa.int64(), pa.bool_(), pa.int64(), pa.binary(), pa.binary()]

    def summed(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        hashes = [np.cumsum(_values(r["hashes"], "<u8")) for r in rows]
        found, place = np.unique(np.concatenate(hashes), return_inverse=True)
        total = np.bincount(place, np.concatenate([_values(r["counts"], "<u4") for r in rows]), len(found)).astype(np.uint64)
        answers = np.split(total[place], np.cumsum([len(h) for h in hashes])[:-1])
        out = [{k: r[k] for k in ("block", "pair", "part")} | {"counts": _planes(a), "types": 0, "tokens": 0} for r, a in zip(rows, answers, strict=True)]
        out[0] |= {"types": int((total > 0).sum()), "tokens": int(total.sum())}
        return pa.Table.from_pylist(out, pa.schema(fields))

    fields = [("block", pa.int64()), ("pair", pa.bool_()), ("part", pa.int64()), ("counts", pa.binary()), ("types", pa.int64()), ("tokens", pa.int64())]
    requests = blocks.mapInArrow(asked, "block long, pair boolean, part long, hashes binary, counts binary")
    return requests.groupBy("pair", "part").applyInArrow(summed, "block long, pair boolean, part long, counts binary, types long, tokens long")


class Estimates:
    """The three estimates for every token of a block, and the class of the word before it."""

    def __init__(self, tokens: BlockTokens, answers: list[dict], words: int, types: int, without_own: bool = False):
        known = {}
        for pair, (_, own, place) in enumerate(tokens.distinct()):
            parts = sorted((r for r in answers if r["pair"] == bool(pair)), key=lambda r: r["part"])
            counts = np.concatenate([_values(r["counts"], "<u8") for r in parts]).astype(np.int64)
            known[pair] = (counts - own if without_own else counts)[place]
        if without_own:
            words -= int(tokens.trained.sum())
        self.counts = known[0]
        before = np.concatenate([self.counts[-1:], self.counts[:-1]])
        self.classes = np.minimum(np.log2(before + 1).astype(np.int64), CLASSES - 1)
        self.smooth = (self.counts + 0.5) / (words + 0.5 * (types + 1))
        self.single = self.counts / max(words, 1)
        self.pair = known[1] / np.maximum(before, 1)


def mixture_weights(ratios: list[tuple[int, int, int, int]], rounds: int = 60) -> np.ndarray:
    """Weights of the pair, single and smoothed estimate for each class of the word before, by expectation-maximisation.

    ``ratios`` has rows ``(class, pair step, single step, tokens)``: tokens of held-out blocks by how much larger
    than the smoothed estimate the other two are. A class without such tokens takes the weights of the class below.
    """
    weights = np.tile([0.0, 0.0, 1.0], (CLASSES, 1))
    table = np.array(ratios, np.float64).reshape(-1, 4)
    size = lambda steps: np.where(steps < -9000, 0, np.exp2(steps / STEPS_PER_DOUBLING))
    for k in range(CLASSES):
        own = table[table[:, 0] == k]
        if not len(own):
            weights[k] = weights[max(k - 1, 0)] if k > 1 else weights[k]
            continue
        parts = np.stack([size(own[:, 1]) * (k > 0), size(own[:, 2]), np.ones(len(own))], 1)
        mix = np.array([0.4 * (k > 0), 0.4, 0.2]) / (0.6 + 0.4 * (k > 0))
        for _ in range(rounds):
            share = parts * mix
            mix = (share / share.sum(1, keepdims=True) * own[:, 3:]).sum(0) / own[:, 3].sum()
        weights[k] = (mix + [1e-6 * (k > 0), 0, 1e-6]) / (1 + 1e-6 + 1e-6 * (k > 0))
    return weights


def _steps(ratio: np.ndarray) -> np.ndarray:
    return np.where(ratio > 0, np.round(np.log2(np.maximum(ratio, 1e-300)) * STEPS_PER_DOUBLING), -9999).astype(np.int64)


def scored_texts(docs: DataFrame, block_bytes: int = BLOCK_BYTES, least_blocks: int = 40) -> DataFrame:
    """Score every row of ``docs (doc_id, text, train, ...)`` by a model of the texts with ``train``.

    Tokens are words with A-Z lower-cased, and an end. Returns ``doc_id, train, n_tokens, n_known, train_tokens,
    base_score, score``: tokens of the text, those seen in training, tokens in training, and the log10 probability of
    the text by smoothed word counts alone and by the mixture. A null or empty text is its end alone; null ``train``
    counts as false. Repeated rows are scored each, and count each time in training.

    A block has at most ``block_bytes`` of text or one document; there are about ``least_blocks`` or more.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block_bytes = min(block_bytes, size // least_blocks + 1)
    store = settled(text_store(docs.select(F.col("doc_id").cast("long"), F.coalesce("train", F.lit(False)).alias("train"), "text"), block_bytes))
    ranges = store.count() // 2 + 8
    answers = settled(corpus_counts(store, ranges))
    types, words = answers.where("not pair").agg(F.coalesce(F.sum("types"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))).first()
    counts = answers.select("block", "pair", "part", "counts")

    def compared(_: tuple, block: pa.Table, own: pa.Table) -> pa.Table:
        tokens = BlockTokens(block.to_pylist()[0])
        e = Estimates(tokens, own.to_pylist(), words, types, without_own=True)
        rows = np.stack([e.classes, _steps(e.pair / e.smooth), _steps(e.single / e.smooth)], 1)[tokens.trained]
        found, often = np.unique(rows, axis=0, return_counts=True)
        return pa.table([*(pa.array(found[:, i]) for i in range(3)), pa.array(often)], ["class", "pair", "single", "tokens"])

    held, asked = (frame.where(F.col("block") % HELD_OUT == 0).groupBy("block") for frame in (store, counts))
    ratios = held.cogroup(asked).applyInArrow(compared, "class long, pair long, single long, tokens long").groupBy("class", "pair", "single").agg(F.sum("tokens"))
    weights = mixture_weights([tuple(r) for r in ratios.collect()])

    def scored(_: tuple, block: pa.Table, own: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        tokens = BlockTokens(row)
        e = Estimates(tokens, own.to_pylist(), words, types)
        mix = weights[e.classes]
        logs = np.log10(mix[:, 0] * e.pair + mix[:, 1] * e.single + mix[:, 2] * e.smooth)
        sums = [np.add.reduceat(x, tokens.rows[:-1]) for x in (e.counts > 0, np.log10(e.smooth), logs)]
        columns = [pa.array(row["ids"], pa.int64()), pa.array(tokens.train), pa.array(np.diff(tokens.rows)), pa.array(sums[0].astype(np.int64))]
        columns += [pa.array(np.full(len(tokens.train), words)), pa.array(sums[1]), pa.array(sums[2])]
        return pa.table(columns, ["doc_id", "train", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    schema = "doc_id long, train boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return store.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(scored, schema)


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents by a model of four fifths of them, told apart by a checksum of doc_id."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    scores = scored_texts(docs.withColumn("train", ~held_out))
    return scores.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
