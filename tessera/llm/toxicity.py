"""Toxicity of documents by subword embeddings under a linear softmax.

A window of words is the mean of the embeddings of its character n-grams, and a linear softmax over that mean tells
toxic from clean. Embeddings and softmax are trained together. A misspelt word shares most of its n-grams with the
word it stands for, so it needs no training of its own. A document is as toxic as its most toxic window, so a
short insult counts however long the text is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text_bytes import bytes_of, text_blocks
from tessera.session import read_table

BUCKET_BITS = 17
SIZES = (3, 4, 5)
WINDOW = 4
DIMENSION = 6
#: Sums are rounded by block, so another size would train a slightly different model.
TRAINING_BLOCK_BYTES = 1 << 21

_FOLD = np.full(256, 0x20, np.uint32)
for _low, _high, _add in ((0x30, 0x3A, 0), (0x61, 0x7B, 0), (0x41, 0x5B, 0x20), (0x80, 0x100, 0)):
    _FOLD[_low:_high] = np.arange(_low, _high) + _add


@dataclass
class Subwords:
    """Texts as n-grams: ``grams`` has (bucket, valid) for each size and byte; words begin at ``starts``."""

    grams: list[tuple[np.ndarray, np.ndarray]]
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def subwords(texts: pa.Array) -> Subwords:
    """Words are runs of letters and digits, A-Z lower-cased; an n-gram may take in the edge before and after its word."""
    data, offsets = bytes_of(texts)
    spaced = np.full(len(data) + len(texts) + max(SIZES), 0x20, np.uint32)
    spaced[np.arange(len(data)) + np.repeat(np.arange(1, len(texts) + 1), np.diff(offsets))] = _FOLD[data]
    inside = spaced != 0x20
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    n = len(data) + len(texts)
    code, core, grams = spaced[:n].copy(), np.ones(n, bool), []
    for size in range(2, max(SIZES) + 1):
        code *= np.uint32(0x01000193)
        code += spaced[size - 1 : size - 1 + n]
        if size > 2:
            core &= inside[size - 2 : size - 2 + n]
        if size in SIZES:
            grams.append(((code * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS), core.copy()))
    return Subwords(grams, starts, ends, np.searchsorted(starts, offsets + np.arange(len(texts) + 1)))


def _windows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word of each window, and the row offsets in the windows."""
    counts = -(-np.diff(rows) // WINDOW)
    at = np.concatenate([[0], np.cumsum(counts)])
    return np.repeat(rows[:-1], counts) + WINDOW * (np.arange(at[-1]) - np.repeat(at[:-1], counts)), at


def _highest(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The largest value of each row; minus infinity for a row without any."""
    out = np.full(len(at) - 1, -np.inf)
    full = np.diff(at) > 0
    if full.any():
        out[full] = np.maximum.reduceat(values, at[:-1][full])
    return out


@dataclass
class ToxicityModel:
    """What each n-gram adds to a window's logit, and the line from a document's highest logit to its score."""

    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def windows(self, own: Subwords) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Logit, first and last byte of every window, and the row offsets in them."""
        total, count = np.zeros(len(own.grams[0][0]) + 1), np.zeros(len(own.grams[0][0]) + 1, np.int64)
        for bucket, valid in own.grams:
            total[1:] += self.weights[bucket] * valid
            count[1:] += valid
        total, count = np.cumsum(total), np.cumsum(count)
        first, at = _windows(own.rows)
        lasts = np.minimum(first + WINDOW, np.repeat(own.rows[1:], np.diff(at))) - 1
        a, b = own.starts[first] - 1, own.ends[lasts]
        return (total[b] - total[a]) / np.maximum(count[b] - count[a], 1), a, b, at

    def logits(self, texts: pa.Array) -> np.ndarray:
        values, _, _, at = self.windows(subwords(texts))
        return _highest(values, at)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Between 0 and 1; 0 for a text without words."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.logits(texts) + self.shift, -500, 500)))


def _first_weights(blocks: list[tuple[pa.Array, np.ndarray]]) -> np.ndarray:
    """How much more often toxic documents have each n-gram, to choose the first windows to learn from."""
    seen = np.full((2, 1 << BUCKET_BITS), 2.0)
    for texts, toxic in blocks:
        own = subwords(texts)
        edges = np.append(own.starts, len(own.grams[0][0]) + 1)[own.rows] - 1
        for label, a, b in zip(toxic, edges[:-1], edges[1:], strict=True):
            for_text = np.concatenate([bucket[a:b][valid[a:b]] for bucket, valid in own.grams])
            seen[label, np.unique(for_text)] += 1
    odds = np.log(seen[1] / seen[0] * np.sum(seen[0]) / np.sum(seen[1]))
    return np.where(odds > 1.5, odds, 0).astype(np.float32)


def _telling_windows(model: ToxicityModel, blocks: list[tuple[pa.Array, np.ndarray]], clean: int) -> Iterator[tuple[np.ndarray, int]]:
    """Buckets and label of the most toxic window of each toxic document and the ``clean`` most toxic ones of each clean one."""
    for texts, toxic in blocks:
        own = subwords(texts)
        values, first, last, at = model.windows(own)
        for label, a, b in zip(toxic, at[:-1], at[1:], strict=True):
            for w in a + np.argsort(-values[a:b], kind="stable")[: 1 if label else clean]:
                yield np.concatenate([bucket[first[w] : last[w]][valid[first[w] : last[w]]] for bucket, valid in own.grams]), int(label)


def _fit(windows: list[tuple[np.ndarray, int]], steps: int, rate: float, seed: int) -> np.ndarray:
    """Embeddings and softmax, trained together; returns what each bucket adds to the logit.

    All parameters of a kind share one step size, so n-grams of few windows hardly move.
    """
    windows = [w for w in windows if len(w[0])]
    label = np.array([y for _, y in windows], np.float32)
    sizes = np.array([len(b) for b, _ in windows])
    used, place = np.unique(np.concatenate([b for b, _ in windows]), return_inverse=True)
    where, starts = np.repeat(np.arange(len(windows)), sizes), np.cumsum(sizes) - sizes
    order = np.argsort(place, kind="stable")
    firsts = np.searchsorted(place[order], np.arange(len(used)))
    weight = np.where(label == 1, 0.5 / label.sum(), 0.5 / (len(label) - label.sum())).astype(np.float32)

    random = np.random.default_rng(seed)
    table = random.normal(0, 0.1, (len(used), DIMENSION)).astype(np.float32)
    params = [table, random.normal(0, 0.5, (DIMENSION, 2)).astype(np.float32), np.zeros(2, np.float32)]
    moments = [np.zeros_like(p) for p in params]
    for step in range(1, steps + 1):
        mean = np.add.reduceat(table[place], starts, axis=0) / sizes[:, None].astype(np.float32)
        logits = mean @ params[1] + params[2]
        odds = 1 / (1 + np.exp(np.clip(logits[:, 0] - logits[:, 1], -60, 60)))
        slope = ((odds - label) * weight)[:, None] * np.array([-1, 1], np.float32)
        up = slope @ params[1].T / sizes[:, None].astype(np.float32)
        gradients = [np.add.reduceat(up[where[order]], firsts, axis=0), mean.T @ slope, slope.sum(0)]
        for p, g, m in zip(params, gradients, moments, strict=True):
            m += 0.2 * (g - m)
            p -= rate / np.sqrt(step) * m / (np.abs(m).max() + 1e-9)
    weights = np.zeros(1 << BUCKET_BITS, np.float32)
    weights[used] = table @ (params[1][:, 1] - params[1][:, 0])
    return weights


def train(texts: pa.Array, toxic: np.ndarray, rounds: int = 3, steps: int = 40, rate: float = 1.0, seed: int = 3) -> ToxicityModel:
    """Learn from the most toxic windows, then find these anew with what was learnt, and so on."""
    if not len(toxic) or toxic.all() or not toxic.any():
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), 1.0, 20.0 if len(toxic) and toxic.all() else -20.0)
    table = pa.record_batch([texts, pa.array(toxic)], ["text", "toxic"])
    blocks = [(b.column("text"), b.column("toxic").to_numpy()) for b in text_blocks([table], most=TRAINING_BLOCK_BYTES)]
    model, windows = ToxicityModel(_first_weights(blocks)), []
    for _ in range(rounds):
        chosen = list(_telling_windows(model, blocks, 3))
        windows = [w for w in windows if not w[1]] + chosen
        if len({y for b, y in windows if len(b)}) == 2:
            model = ToxicityModel(_fit(windows, steps, rate, seed))
    highest = np.concatenate([model.logits(b) for b, _ in blocks])
    known = np.isfinite(highest)
    model.slope, model.shift = _line(highest[known], toxic[known] == 0, toxic[known] == 1)
    return model


def _line(logits: np.ndarray, clean: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and shift so that the scores cross one half where the fewest documents, by share of their class, err.

    ``clean`` and ``toxic`` count the documents at each logit.
    """
    order = np.argsort(logits)
    ordered, clean, toxic = logits[order], clean[order].astype(np.int64), toxic[order].astype(np.int64)
    errors = np.cumsum(toxic) / max(toxic.sum(), 1) + (clean.sum() - np.cumsum(clean)) / max(clean.sum(), 1)
    best = np.flatnonzero(errors <= errors.min() + 1e-12)
    best = int(best[len(best) // 2])
    cut = (ordered[best] + ordered[min(best + 1, len(ordered) - 1)]) / 2
    slope = 4 / max((ordered * toxic).sum() / toxic.sum() - cut if toxic.any() else 1.0, 1e-6)
    return float(slope), float(-slope * cut)


def fitted_model(docs: DataFrame, labels: DataFrame, per_class: int = 1000):
    """A model as a broadcast, its weights learnt from at most ``per_class`` toxic and as many clean documents.

    These are spread by a hash of doc_id. All labelled documents set the cut between toxic and clean.
    ``labels (doc_id, toxic)``: null labels are left out.
    """
    known = labels.select(F.col("doc_id").cast("long"), "toxic").where("doc_id is not null and toxic in (0, 1)")
    chosen = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for k in (0, 1)]
    rows = docs.select(F.col("doc_id").cast("long"), "text").join(chosen[0].union(chosen[1]), "doc_id").orderBy("doc_id", "toxic", F.xxhash64("text"))
    sample = rows.select("text", "toxic").limit(4 * per_class).toArrow().combine_chunks()
    texts = sample.column("text").combine_chunks() if len(sample) else pa.array([], pa.string())
    toxic = np.array(sample.column("toxic").to_pylist(), np.int64)
    model = train(texts, toxic)
    if len(set(toxic.tolist())) == 2:
        _set_cut(model, docs, known)
    return docs.sparkSession.sparkContext.broadcast(model)


def _set_cut(model: ToxicityModel, docs: DataFrame, labels: DataFrame) -> None:
    """Set the model's line by the logits of all labelled documents, counted in steps of a hundredth of the line's unit."""
    sent, unit = docs.sparkSession.sparkContext.broadcast(model), 100 * model.slope

    def measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            logits = sent.value.logits(batch.column("text"))
            known = np.isfinite(logits)
            steps = np.round(unit * logits[known]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").filter(pa.array(known)), pa.array(steps)], ["doc_id", "step"])

    # steps are joined with the labels, not texts: these would all be shuffled
    steps = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(measured, "doc_id long, step long").join(labels, "doc_id")
    counts = steps.groupBy("step").agg(F.count_if(F.col("toxic") == 0), F.count_if(F.col("toxic") == 1)).collect()
    if counts:
        step, clean, toxic = np.array(counts, np.int64).T
        model.slope, model.shift = _line(step / unit, clean, toxic)


def toxicity_scores(docs: DataFrame, model) -> DataFrame:
    """``doc_id, score, predicted`` for every row; a null text counts as empty and scores 0."""

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            scores = model.value.scores(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, "doc_id long, score double, predicted int")


def without_toxic(docs: DataFrame, model) -> DataFrame:
    """The documents, with all their columns, that score below one half."""

    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            yield batch.filter(pa.array(model.value.scores(batch.column("text")) < 0.5))

    return docs.mapInArrow(clean, docs.schema)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learnt from the labels of four fifths of them, told apart by a checksum of doc_id."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = fitted_model(docs, read_table(spark, folder, "labels").where(~held_out))
    return toxicity_scores(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
