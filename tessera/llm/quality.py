"""Quality rules over text statistics, with an isolation forest for documents that no single rule catches.

The forest cuts the statistics of a sample at random values until each document stands alone. Unusual documents are
alone after few cuts, so a short mean path marks them. The threshold comes from labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text_bytes import bytes_of, combined, mixed, span_hashes, text_blocks, word_spans
from tessera.operators.components import settled
from tessera.session import read_table

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks", "n_odd_words")
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
MARKS = b"!?.,;:"


def _table(marked: Iterable[int]) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(marked)] = True
    return table


_SYMBOLS, _MARKS, _UPPER = _table(SYMBOLS), _table(MARKS), _table(range(ord("A"), ord("Z") + 1))
_LETTERS = _table([*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)])


def _by_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set in each row."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[offsets])


def _repeats(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags of values that repeat an earlier one of their row, and of all that occur in it more than once."""
    own = mixed(hashes + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(own, kind="stable")
    same = own[order[1:]] == own[order[:-1]]
    later, several = np.zeros(len(own), bool), np.zeros(len(own), bool)
    later[order[1:][same]] = True
    several[order[1:][same]] = True
    several[order[:-1][same]] = True
    return later, several


def text_counts(texts: pa.Array) -> np.ndarray:
    """One row of ``COUNTS`` for each text."""
    data, offsets = bytes_of(texts)
    starts, ends, rows = word_spans(data, offsets)
    owner = np.repeat(np.arange(len(texts)), np.diff(rows))
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts] += 1
    inside[ends] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool) if len(data) else np.zeros(0, bool)

    newline = np.flatnonzero(data == 0x0A)
    line_starts = np.unique(np.concatenate([offsets[:-1], newline + 1]))
    line_starts = line_starts[line_starts < len(data)]
    next_row = offsets[np.searchsorted(offsets, line_starts, "right")] if len(line_starts) else line_starts
    at = np.searchsorted(newline, line_starts)
    line_ends = np.minimum(np.append(newline, len(data))[at], next_row)
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    line_rows = np.searchsorted(offsets, line_starts, "right") - 1
    dup_lines = _repeats(span_hashes(data, line_starts, line_ends), line_rows)[0]

    hashes = span_hashes(data, starts, ends)
    windows = combined(hashes, 3)
    whole = owner[: len(windows)] == owner[2:] if len(windows) else np.zeros(0, bool)
    first = np.flatnonzero(whole)
    first = first[_repeats(windows[first], owner[first])[1]]
    repeated = np.zeros(len(starts), bool)
    for i in range(3):
        repeated[first + i] = True

    letters = np.concatenate([[0], np.cumsum(_LETTERS[data], dtype=np.int64)])
    odd = 2 * (letters[ends] - letters[starts]) < ends - starts
    columns = [np.diff(rows), _by_row(inside & ((data & 0xC0) != 0x80), offsets), _by_row(_SYMBOLS[data], offsets)]
    columns += [np.bincount(line_rows[dup_lines], minlength=len(texts)), _by_row(repeated, rows)]
    return np.stack([*columns, _by_row(_UPPER[data], offsets), _by_row(_MARKS[data], offsets), _by_row(odd, rows)], 1)


def document_counts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``COUNTS`` of every row; a null text has no words."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            counts = text_counts(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c) for c in counts.T.astype(np.int64))], ["doc_id", *COUNTS])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(counted, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS))


def base_failed() -> F.Column:
    """Too short, or mostly words of repeated passages."""
    return (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED_PERCENT)


def rule_statistics(counts: np.ndarray) -> np.ndarray:
    """Word length and the shares of symbols, repeats, capitals, marks and odd words, on scales where small shares differ."""
    words, chars, symbols, lines, repeated, upper, marks, odd = np.asarray(counts, np.float64).T
    words, chars = np.maximum(words, 1), np.maximum(chars, 1)
    shares = [symbols / words, lines / words * 10, repeated / words, upper / chars * 4, marks / words, odd / words]
    return np.stack([chars / words / 8, *np.sqrt(shares)], 1)


def _usual_path(n: np.ndarray | int) -> np.ndarray:
    """Mean path length to one of n points in a random tree."""
    n = np.asarray(n, np.float64)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / np.maximum(n, 1), np.maximum(n - 1, 0))


class IsolationForest:
    """Complete binary trees of random cuts; ``scores`` are near 1 for points that few cuts isolate."""

    def __init__(self, points: np.ndarray, trees: int = 100, sample: int = 256, seed: int = 5):
        random = np.random.default_rng(seed)
        sample = min(sample, len(points))
        self.depth = max(1, int(np.ceil(np.log2(max(sample, 2)))))
        size = 2 ** (self.depth + 1)
        self.feature, self.cut = np.zeros((trees, size), np.int64), np.full((trees, size), np.inf)
        self.path, self.usual = np.zeros((trees, size)), float(max(_usual_path(sample), 1))
        for tree in range(trees):
            groups = {1: points[random.choice(len(points), sample, replace=False)]}
            for node in range(1, size):
                own = groups.pop(node, None)
                level = node.bit_length() - 1
                if own is None:
                    self.path[tree, node] = self.path[tree, node // 2]
                    continue
                self.path[tree, node] = level + _usual_path(len(own))
                wide = np.flatnonzero(own.max(0) > own.min(0)) if len(own) > 1 else []
                if level < self.depth and len(wide):
                    f = self.feature[tree, node] = random.choice(wide)
                    cut = self.cut[tree, node] = random.uniform(own[:, f].min(), own[:, f].max())
                    groups[2 * node], groups[2 * node + 1] = own[own[:, f] <= cut], own[own[:, f] > cut]

    def scores(self, points: np.ndarray) -> np.ndarray:
        total, rows = np.zeros(len(points)), np.arange(len(points))
        for feature, cut, path in zip(self.feature, self.cut, self.path, strict=True):
            node = np.ones(len(points), np.int64)
            for _ in range(self.depth):
                node = 2 * node + (points[rows, feature[node]] > cut[node])
            total += path[node]
        return np.exp2(-total / len(self.feature) / self.usual)


def quality_threshold(bins: list[tuple[float, int, int]]) -> float:
    """The score above which documents are rejected, with the fewest errors per class.

    ``bins`` has rows ``(score, good, bad)`` of labelled documents. Without labels of both kinds nothing is rejected.
    """
    scores, good, bad = np.array(sorted(bins), np.float64).reshape(-1, 3).T
    if not good.sum() or not bad.sum():
        return 1.0
    errors = (good.sum() - np.cumsum(good)) / good.sum() + np.cumsum(bad) / bad.sum()
    return float(scores[int(np.argmin(errors))])


def judged_documents(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> DataFrame:
    """``doc_id, COUNTS, base_failed, anomaly, kept`` for every row of ``docs (doc_id, text, ...)``.

    ``labels (doc_id, quality)`` has 1 for good and 0 for bad documents; null or repeated labels do no harm. The
    forest sees at most about ``sample`` documents that pass the base rules, spread by a hash of doc_id. All labelled documents set the threshold. Documents that fail the base rules are not kept.
    """
    counts = settled(document_counts(docs).withColumn("base_failed", base_failed()))
    labels = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    passed = counts.where("not base_failed")
    # Each task sends its lowest hashes to the driver, so hashes that are surely too high for the sample go first.
    share = min(1.0, 2 * sample / max(passed.count(), 1))
    low = passed.where(F.xxhash64("doc_id") <= F.lit(int(share * (2**64 - 2**12)) - 2**63)) if share < 1 else passed
    fitted = low.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).select(*COUNTS).toPandas().to_numpy()
    forest = docs.sparkSession.sparkContext.broadcast(IsolationForest(rule_statistics(fitted)) if len(fitted) else None)

    def judged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = rule_statistics(np.stack([batch.column(c).to_numpy() for c in COUNTS], 1))
            scores = forest.value.scores(points) if forest.value else np.zeros(len(points))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "anomaly"])

    scored = counts.mapInArrow(judged, f"{', '.join(f'{n} {t}' for n, t in counts.dtypes)}, anomaly double")
    bins = scored.where("not base_failed").join(labels, "doc_id").groupBy(F.round("anomaly", 3).alias("score"))
    threshold = quality_threshold([tuple(r) for r in bins.agg(F.sum((F.col("quality") == 1).cast("long")), F.sum((F.col("quality") == 0).cast("long"))).collect()])
    return scored.withColumn("kept", ~F.col("base_failed") & (F.round("anomaly", 3) <= threshold))


def kept_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts of all documents and whether to keep each."""
    judged = judged_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return judged.select("doc_id", *COUNTS[:5], "base_failed", "kept", "anomaly")
