"""Find credentials in texts: one automaton for all rules picks the texts, each rule's own pattern then gives the spans."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.automaton import Automaton
from tessera.llm.text_bytes import bytes_of, text_blocks
from tessera.session import read_table


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds spans; one counts if its ``group`` has ``least`` characters.

    ``trigger`` is the pattern for the automaton, which every text with such a span contains. It counts only as far as
    it takes to leave most texts out, because every step counted multiplies the automaton's states.
    """

    name: str
    pattern: str
    trigger: str
    least: int = 1
    group: int = 0
    fold: bool = False


_KEYWORD = r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
RULES = (
    Rule("assign", _KEYWORD + r"([A-Za-z0-9+/_.=-]+)", _KEYWORD + r"[A-Za-z0-9+/_.=-]{2}", 6, 2, fold=True),
    Rule("access", r"AKIA[A-Z0-9]+", r"AKIA[A-Z0-9]{4}", 20),
    Rule("hex", r"[0-9a-f]+", r"[0-9a-f]{12}", 24),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", r"-----BEGIN "),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", r"eyJ[A-Za-z0-9_-]{4}"),
    Rule("hub_token", r"gh[pousr]_[A-Za-z0-9]{36,}", r"gh[pousr]_[A-Za-z0-9]{4}"),
)
BASE_RULES = 3


def found_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id, secrets`` for every row; ``secrets`` is an array of ``kind, start, end`` by start, then in the order of the rules.

    Spans of one rule do not overlap and count characters from 0, the end not included. A null text has none.
    """
    machine = docs.sparkSession.sparkContext.broadcast(Automaton([(r.trigger, r.fold) for r in rules]))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scanned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # ASCII alone, so that folding takes in no other letters that Unicode holds to be equal
        patterns = [re.compile(r.pattern, re.A | (re.I if r.fold else 0)) for r in rules]
        for batch in text_blocks(batches):
            texts = batch.column("text")
            data, offsets = bytes_of(texts)
            at, bits = machine.value.ends(data)
            marked = np.zeros(len(batch), np.int64)
            np.bitwise_or.at(marked, np.searchsorted(offsets, at, "right") - 1, bits)
            spans = [None if not hit else [] for hit in marked]
            for row in np.flatnonzero(marked).tolist():
                text = texts[row].as_py() or ""
                for k, (rule, pattern) in enumerate(zip(rules, patterns, strict=True)):
                    if marked[row] >> k & 1:
                        spans[row] += [(m.start(), k, m.end()) for m in pattern.finditer(text) if m.end(rule.group) - m.start(rule.group) >= rule.least]
            secrets = [[{"kind": rules[k].name, "start": a, "end": b} for a, k, b in sorted(s or [])] for s in spans]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(secrets, kind)], ["doc_id", "secrets"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scanned, "doc_id long, secrets array<struct<kind: string, start: long, end: long>>")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of all documents: how many of each common kind, a digest of their places, and all places."""
    found = found_secrets(read_table(spark, folder, "documents"))
    base = [r.name for r in RULES[:BASE_RULES]]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda *names: F.filter("secrets", lambda s: s["kind"].isin(*names))
    counts = [F.size(of(name)).cast("long").alias(f"n_{name}") for name in base]
    digest = F.sha2(listed(of(*base)), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
