"""Concatenate the tokens of all documents and cut them into sequences of equal length.

The first pass tokenizes each document and notes how many tokens its partition held before it. The sums of the
partitions then give every document its place in the whole stream, and the second pass cuts it at multiples of the
sequence length. Only one number per partition passes through the driver.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text_bytes import bytes_of, span_hashes, text_blocks
from tessera.operators.components import settled
from tessera.session import read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How byte-level BPE vocabularies of this family split a text before they merge bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Strings that stand for one id wherever a text has them.
SPECIAL = {"<|endoftext|>": 50256}
MOST_UNITS = 200_000
#: First bytes of characters that are no white space; a space before them begins a unit.
OPENS_WORD = np.zeros(256, bool)
OPENS_WORD[0x21:0x80] = OPENS_WORD[0xC3:0xE1] = OPENS_WORD[0xE4:0xF5] = True


class UnitTokens:
    """Token ids of units: a space and what follows, up to the next such space.

    The split pattern always cuts before a space that a word follows, so units can be tokenized on their own. Each
    different one is tokenized once, by its hash, and its ids are then copied to all its places at once.
    """

    def __init__(self, ranks: str, end_id: int):
        table = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens=SPECIAL)
        self.widths = np.zeros(max(*table.values(), *SPECIAL.values()) + 1, np.int64)
        for token, rank in (table | {text.encode(): rank for text, rank in SPECIAL.items()}).items():
            self.widths[rank] = len(token)
        self.end_id = end_id
        self.forget()

    def forget(self) -> None:
        """Only the end, as unit 0, stays known."""
        self.known: dict[int, int] = {}
        self.ids, self.sizes = np.array([self.end_id], "<u4"), np.ones(1, np.int64)

    def units_of(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of each unit; new ones are tokenized."""
        hashes, first, at = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) + len(hashes) > MOST_UNITS:
            self.forget()
        numbers = np.array([self.known.get(h, 0) for h in hashes.tolist()], np.int64)
        new = np.flatnonzero(numbers == 0)
        lone = (data[starts[first[new]]] != 0x20) | ~OPENS_WORD[data[np.minimum(starts[first[new]] + 1, len(data) - 1)]]
        found = [self.joint_tokens(data, starts[first[new[~lone]]], ends[first[new[~lone]]])]
        found += [self.joint_tokens(data, starts[i : i + 1], ends[i : i + 1]) for i in first[new[lone]]]
        new = np.concatenate([new[~lone], new[lone]])
        numbers[new] = len(self.sizes) + np.arange(len(new))
        self.known.update(zip(hashes[new].tolist(), numbers[new].tolist(), strict=True))
        self.ids, self.sizes = (np.concatenate([old, *more]) for old, more in zip((self.ids, self.sizes), zip(*found, strict=True), strict=True))
        return numbers[at]

    def joint_tokens(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of units, tokenized as one text, and how many each has. If there are several, each begins with a space and a word."""
        sizes = ends - starts
        after = np.cumsum(sizes)
        joined = data[np.repeat(ends - after, sizes) + np.arange(sizes.sum())]
        ids = self.encoding.encode_to_numpy(joined.tobytes().decode(), allowed_special="all").astype("<u4")
        return ids, np.diff(np.searchsorted(np.cumsum(self.widths[ids]), after) + 1, prepend=0)

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each with its end, and the n+1 offsets of the texts in them."""
        data, offsets = bytes_of(texts)
        opens = np.zeros(len(data) + 1, bool)
        opens[:-2] = (data[:-1] == 0x20) & OPENS_WORD[data[1:]]
        opens[np.maximum(offsets[1:] - 1, 0)] = False
        opens[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(opens)
        rows = np.searchsorted(starts, offsets)
        units = self.units_of(data, starts, np.append(starts[1:], len(data))[: len(starts)])
        units = np.insert(units, rows[1:], 0)
        counts, begins = self.sizes[units], (np.cumsum(self.sizes) - self.sizes)[units]
        after = np.cumsum(counts)
        ids = self.ids[np.repeat(begins - after + counts, counts) + np.arange(after[-1] if len(after) else 0)]
        return ids, np.concatenate([[0], after[rows[1:] + np.arange(len(texts))]])


def tokenized(docs: DataFrame, ranks: str, end_id: int) -> DataFrame:
    """``part, before, doc_id, doc_tokens, ids``: each document's ids, ended by ``end_id``, and the ids before it in its partition."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, part, before = UnitTokens(shared.value, end_id), TaskContext.get().partitionId(), 0
        for batch in text_blocks(batches):
            ids, offsets = tokens.of(batch.column("text"))
            narrow = ids.astype("<u2") if not len(ids) or ids.max() < 1 << 16 else ids
            bounds = pa.py_buffer((offsets * narrow.itemsize).astype("<i4"))
            rows = pa.Array.from_buffers(pa.binary(), len(batch), [None, bounds, pa.py_buffer(narrow)])
            columns = [pa.array(np.full(len(batch), part)), pa.array(before + offsets[:-1]), batch.column("doc_id"), pa.array(np.diff(offsets)), rows]
            before += len(ids)
            yield pa.RecordBatch.from_arrays(columns, ["part", "before", "doc_id", "doc_tokens", "ids"])

    schema = "part long, before long, doc_id long, doc_tokens long, ids binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encoded, schema)


def packed_pieces(docs: DataFrame, ranks_file: str, length: int = 1024, end_id: int = 0) -> DataFrame:
    """One row per piece of a document of ``docs (doc_id, text, ...)`` in the packed sequences.

    ``start`` counts the document's ids before the piece, ``ids`` holds its ``length`` ids as little-endian 32-bit
    numbers, ``doc_tokens`` counts all ids of the document with its end. ``sequence_id`` and ``offset`` say where
    the piece lies. Only the last sequence can be shorter than ``length``. A null or empty text is its end alone;
    every row is packed, repeated ones and those without doc_id too. The strings in ``SPECIAL`` become their ids.
    """
    with open(ranks_file) as file:
        kept = settled(tokenized(docs, file.read(), end_id))
    sums = sorted(map(tuple, kept.groupBy("part").agg(F.sum("doc_tokens")).collect()))
    bases = dict(zip([part for part, _ in sums], accumulate([n for _, n in sums], initial=0), strict=False))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, "ids"):
            rows = []
            for part, before, doc_id, tokens, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids = np.frombuffer(ids, "<u4" if len(ids) == 4 * tokens else "<u2").astype("<u4").tobytes()
                first = bases[part] + before
                edges = [0, *range(length - first % length, tokens, length), tokens]
                rows += [(doc_id, a, b - a, tokens, (first + a) // length, (first + a) % length, ids[4 * a : 4 * b]) for a, b in zip(edges[:-1], edges[1:], strict=True)]
            columns = list(zip(*rows, strict=True)) or [()] * 7
            names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, columns, strict=True)], names)

    schema = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return kept.mapInArrow(cut, schema)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where the tokens of every document lie in sequences of 1024, with a checksum of each piece."""
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    pieces = packed_pieces(read_table(spark, folder, "documents"), ranks_file)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
