"""Identify the language of texts by error-correcting output codes.

Every language has a codeword. For each of its bits a binary classifier over character n-grams separates the
languages with a 1 from those with a 0. The language whose codeword has the smallest loss under all classifiers is
the answer, so a few wrong bits do no harm; a text for which two codewords are about as near is flagged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.text_bytes import bytes_of, text_blocks
from tessera.session import read_table

UNKNOWN = "und"
BUCKET_BITS = 12
LEAST_MARGIN = 0.2
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[ord("A") : ord("Z") + 1] += 32
_FOLD[[*range(0x21, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80), *range(0x20)]] = 0x20


def ngram_shares(texts: pa.Array) -> np.ndarray:
    """For each text the square roots of the shares of its hashed two- and three-byte runs; all 0 without any.

    A-Z count as a-z; digits, punctuation and control characters count as spaces.
    """
    data, offsets = bytes_of(texts)
    code = _FOLD[data]
    two = (code[:-1] << np.uint32(8)) + code[1:]
    three = (two[:-1] << np.uint32(8)) + code[2:]
    two, three = ((x * np.uint32(0x9E3779B1) + np.uint32(salt)) >> np.uint32(32 - BUCKET_BITS) for x, salt in ((two, 0x5BD1E995), (three, 0)))
    shares = np.zeros((len(texts), 1 << BUCKET_BITS), np.float32)
    for row, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
        if b - a > 1:
            counts = np.bincount(three[a : b - 2], minlength=1 << BUCKET_BITS) if b - a > 2 else 0
            counts = counts + np.bincount(two[a : b - 1], minlength=1 << BUCKET_BITS)
            shares[row] = np.sqrt(counts / counts.sum())
    return shares


def codewords(languages: int, seed: int = 1) -> np.ndarray:
    """Codewords of -1 and 1: for few languages all ways to split them in two, else the farthest apart of many random draws."""
    if languages < 2:
        return np.ones((languages, 1), np.float32)
    if languages <= 6:
        columns = (np.arange(1, 2 ** (languages - 1))[None, :] >> np.arange(languages)[:, None]) & 1
        return (1 - 2 * columns).astype(np.float32)
    random, best = np.random.default_rng(seed), None
    for _ in range(200):
        draw = np.where(random.random((languages, 15 * int(np.ceil(np.log2(languages))))) < 0.5, -1, 1)
        draw = draw[:, np.abs(draw.sum(0)) < languages]
        nearest = (draw.shape[1] - (draw @ draw.T - 2 * draw.shape[1] * np.eye(languages)).max()) / 2
        if best is None or nearest > best[0]:
            best = nearest, draw
    return best[1].astype(np.float32)


@dataclass
class LanguageModel:
    """The classifiers of all bits, and the codeword of each language."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def decode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of the nearest language, its share of the evidence, and whether the next one is about as near."""
        margins = ngram_shares(texts) @ self.weights + self.bias
        loss = np.logaddexp(0, -margins[:, None, :] * self.codes[None, :, :]).mean(2)
        near = np.exp(-(loss - loss.min(1, keepdims=True)) * self.codes.shape[1])
        share = near.max(1) / near.sum(1)
        ordered = np.sort(loss, 1)
        close = ordered[:, 1] - ordered[:, 0] < LEAST_MARGIN if loss.shape[1] > 1 else np.zeros(len(loss), bool)
        return loss.argmin(1), share, close


def train(texts: pa.Array, languages: list[str], steps: int = 150, rate: float = 0.5) -> LanguageModel | None:
    """Fit the classifiers of all bits at once by logistic regression; None without texts."""
    known = sorted(set(languages))
    if not known:
        return None
    codes = codewords(len(known))
    x, label = ngram_shares(texts), np.array([known.index(name) for name in languages])
    target, each = codes[label], 1 / np.bincount(label)[label][:, None].astype(np.float32) / len(known)
    weights, bias = np.zeros((x.shape[1], codes.shape[1]), np.float32), np.zeros(codes.shape[1], np.float32)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        slope = -target / (1 + np.exp(np.clip(target * (x @ weights + bias), -50, 50))) * each
        gradient = x.T @ slope + 1e-6 * weights
        first += 0.1 * (gradient - first)
        second += 0.01 * (gradient**2 - second)
        weights -= rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
        bias -= rate * slope.sum(0)
    return LanguageModel(known, codes, weights, bias)


def fitted_model(docs: DataFrame, per_language: int = 300):
    """A model of at most ``per_language`` texts of each ``lang``, spread by a hash of doc_id; as a broadcast.

    So few ids are chosen that they go to the texts, and no other text moves.
    Rows without doc_id, lang or text are left out.
    """
    known = docs.where("doc_id is not null and lang is not null and text is not null")
    by_language = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.select("doc_id", "lang").withColumn("place", F.row_number().over(by_language)).where(F.col("place") <= per_language)
    rows = known.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "lang").distinct()), "doc_id").orderBy("lang", "doc_id", F.xxhash64("text"))
    sample = rows.select("text", "lang").toArrow().combine_chunks()
    texts = sample.column("text").combine_chunks() if len(sample) else pa.array([], pa.string())
    return docs.sparkSession.sparkContext.broadcast(train(texts, sample.column("lang").to_pylist()))


def identified(docs: DataFrame, model) -> DataFrame:
    """``doc_id, lang_pred, score, ambiguous`` for every row.

    A null text or one without a letter is ``und`` with score 0, as is every text if the model knows no language.
    """

    def decoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            lettered = batch.column("lettered").to_numpy(zero_copy_only=False)
            if model.value is None:
                names, share, close = [UNKNOWN] * len(batch), np.zeros(len(batch)), np.zeros(len(batch), bool)
            else:
                best, share, close = model.value.decode(batch.column("text"))
                names = [model.value.languages[k] if ok else UNKNOWN for k, ok in zip(best, lettered, strict=True)]
            columns = [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(np.where(lettered, share, 0.0).astype(float)), pa.array(close | ~lettered)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "ambiguous"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    return docs.select(F.col("doc_id").cast("long"), "text", lettered).mapInArrow(decoded, "doc_id long, lang_pred string, score double, ambiguous boolean")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all documents, learnt from three quarters of them, told apart by a checksum of doc_id."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    return identified(docs, fitted_model(docs.where(~held_out))).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
