"""Repair the structure of conversations: at most one system turn, then user and assistant turns in alternation.

The turns are aligned to every feasible length of the alternating string of roles, as in an edit distance; the best
alignment so far bounds the band of cells that another length may fill. Among the cheapest edits the alphabetically
first ones win. Long conversations are cut into parts that are aligned side by side, for each role that could come
before and after; a pass over the parts' costs then picks those that fit together best, so the result does not
depend on the cuts.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tessera.operators.components import settled

DELETE, INSERT, REROLE, UNFINISHED = 3, 2, 2, 1
SPACES = "\x20\t\n\v\f\r"
ROLES = {"u": "user", "a": "assistant"}
#: The last role so far, by its initial; "-" before the first turn. What it costs to end a conversation there.
ENDING = {"-": "", "s": "II", "u": "I", "a": ""}

COUNTS = [(name, pa.int64()) for name in ("conv_id", "part", "blank", "duplicate", "truncated", "illegal")]
OPTION = pa.struct([("before", pa.string()), ("after", pa.string()), ("cost", pa.int64()), ("audit", pa.string())])
TURN = pa.struct([("role", pa.string()), ("text", pa.string()), ("copies", pa.int64())])
PARTS = pa.schema([*COUNTS, ("initials", pa.list_(pa.string())), ("options", pa.list_(OPTION)), ("turns", pa.list_(TURN))])
CHOICES = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("before", pa.string()), ("cost", pa.int64()), ("audit", pa.string()), ("joint", pa.int64())])
REPAIRED = pa.schema([*COUNTS, ("cost", pa.int64()), ("audit", pa.string()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])


def turn_kind(role: str, text: str, repeated: bool) -> tuple[str, str]:
    """The turn's first fault, or "", and its letter in a part's pattern.

    The letter is ``x`` for a turn that must go, else the role's initial (``o`` for other roles), a capital if the
    text has no end.
    """
    said = text.rstrip(SPACES)
    if not said or repeated:
        return ("duplicate" if said else "blank"), "x"
    initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
    return ("", initial) if said[-1] in ".!?" else ("truncated", initial.upper())


def imbalance(turns: int) -> int:
    """The least cost of this many turns too many, or too few if negative."""
    return turns * DELETE if turns > 0 else -turns * INSERT


def aligned(pattern: str, target: str, most: int) -> tuple[int, str] | None:
    """The cheapest, then alphabetically first edits that turn the pattern into the target, if they cost at most ``most``.

    Nothing is inserted after the last turn.
    """
    n, length = len(pattern), len(target)
    excess = n - pattern.count("x") - length
    spare = most - pattern.count("x") * DELETE - imbalance(excess)
    if spare < 0:
        return None
    wide = spare // (DELETE + INSERT)
    never = most + 1
    costs = [[never] * (length + 2) for _ in range(n + 1)]
    costs[n][length] = 0
    free = n - pattern.count("x")
    for i in range(n - 1, -1, -1):
        kind, row, below = pattern[i], costs[i], costs[i + 1]
        free -= kind != "x"
        late = UNFINISHED if kind.isupper() else 0
        for j in range(min(length, free - min(0, excess) + wide), max(0, free - max(0, excess) - wide) - 1, -1):
            best = below[j] + DELETE
            if j < length:
                if target[j] != "s":
                    best = min(best, row[j + 1] + INSERT)
                if kind != "x" and (kind.lower() == target[j] or target[j] != "s"):
                    best = min(best, below[j + 1] + late + (0 if kind.lower() == target[j] else REROLE))
            row[j] = best
    if costs[0][0] > most:
        return None
    i, j, audit = 0, 0, []
    while i < n:
        here = costs[i][j]
        if costs[i + 1][j] + DELETE == here:
            audit.append("D")
            i += 1
        elif j < length and target[j] != "s" and costs[i][j + 1] + INSERT == here:
            audit.append("I")
            j += 1
        else:
            audit.append("K" if pattern[i].lower() == target[j] else "R")
            i, j = i + 1, j + 1
    return costs[0][0], "".join(audit)


def targets(before: str, after: str, turns: int) -> list[str]:
    """Role strings that lead from one last role to another, those of nearly ``turns`` roles first; at most 2 * turns + 3 long."""
    found = [""] if before == after else []
    if before == "-":
        found += ["s"] if after == "s" else []
        starts = ["", "s"]
    else:
        starts = [""]
    if after in ROLES:
        first = "a" if before == "u" else "u"
        line = (first + ("u" if first == "a" else "a")) * (turns + 2)
        found += [start + line[:n] for start in starts for n in range(1, 2 * turns + 3) if line[n - 1] == after]
    return sorted(found, key=lambda target: imbalance(turns - len(target)))


@lru_cache(50_000)
def part_options(pattern: str, first: bool) -> list[tuple[str, str, int, str]]:
    """``before, after, cost, audit`` of the best edits of a part, for all roles before and after it."""
    forced = pattern.count("x")
    turns = len(pattern) - forced
    options = []
    for before in "-" if first else ENDING:
        for after in ENDING:
            best = None
            for target in targets(before, after, turns):
                least = forced * DELETE + imbalance(turns - len(target))
                limit = best[0] if best else DELETE * len(pattern) + INSERT * len(target)
                if least > limit:
                    break
                reach = 4
                while not (found := aligned(pattern, target, min(limit, least + reach))) and least + reach < limit:
                    reach *= 4
                if found and (best is None or found < best):
                    best = found
            if best:
                options.append((before, after, *best))
    return options


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Different turns in the order of their conversations, with the number of ``copies`` and whether the same was said before."""
    given = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    said = F.md5(F.concat_ws(":", F.length("role"), "role", "text"))
    rows = settled(given.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies")).withColumn("said", said))
    again = rows.groupBy("conv_id", "said").agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("times")).where("times > 1").drop("times")
    rows = rows.join(again, ["conv_id", "said"], "left").withColumn("repeated", F.coalesce(F.struct("turn") > F.col("first"), F.lit(False)))
    order = ["conv_id", "turn", "role", "text"]
    return rows.select(*order, "copies", "repeated").repartitionByRange(*order).sortWithinPartitions(*order)


def described_part(number: int, first: bool, rows: list[dict]) -> dict:
    """One row of ``PARTS``."""
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    pattern, initials = "", [row["role"][:1] for row in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    for row in rows:
        fault, kind = turn_kind(row["role"], row["text"], row["repeated"])
        pattern += kind
        if fault:
            faults[fault] += 1
        faults["blank" if fault == "blank" else "duplicate"] += row["copies"] - 1
        illegal += row["copies"] - 1
    options = [{"before": before, "after": after, "cost": cost, "audit": audit} for before, after, cost, audit in part_options(pattern, first)]
    turns = [{name: row[name] for name in ("role", "text", "copies")} for row in rows]
    return {"conv_id": rows[0]["conv_id"], "part": number, **faults, "illegal": illegal, "initials": [initials[0], initials[-1]], "options": options, "turns": turns}


def _parts(turns_per_part: int):
    """Cut the sorted turns of a task into parts of one conversation each; a task may begin amid a conversation."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, first, rows = TaskContext.get().partitionId() << 33, False, []
        for batch in batches:
            parts = []
            for row in batch.to_pylist():
                if rows and (row["conv_id"] != rows[0]["conv_id"] or len(rows) == turns_per_part):
                    parts.append(described_part(number, first, rows))
                    number, first, rows = number + 1, row["conv_id"] != rows[0]["conv_id"], []
                rows.append(row)
            yield pa.RecordBatch.from_pylist(parts, PARTS)
        if rows:
            yield pa.RecordBatch.from_pylist([described_part(number, first, rows)], PARTS)

    return cut


def fitting_options(parts: list[dict]) -> list[dict]:
    """For each part of a conversation, in order, the option that belongs to the cheapest, then alphabetically first edits of the whole."""
    costs = [{role: INSERT * len(audit) for role, audit in ENDING.items()}]
    for part in reversed(parts):
        here = {}
        for o in part["options"]:
            if o["after"] in costs[-1]:
                here[o["before"]] = min(here.get(o["before"], math.inf), o["cost"] + costs[-1][o["after"]])
        costs.append(here)
    role, chosen = "-", []
    for part in parts:
        least = costs.pop()[role]
        fit = [o for o in part["options"] if o["before"] == role and o["cost"] + costs[-1].get(o["after"], math.inf) == least]
        chosen.append(dict(min(fit, key=lambda o: o["audit"])))
        role = chosen[-1]["after"]
    chosen[-1]["cost"] += INSERT * len(ENDING[role])
    chosen[-1]["audit"] += ENDING[role]
    return chosen


def _chosen(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The options to take; the rows come sorted by conversation and part."""
    rows = (row for batch in batches for row in batch.to_pylist())
    out = []
    for conversation, own in groupby(rows, key=lambda row: row["conv_id"]):
        parts, last = list(own), None
        for part, option in zip(parts, fitting_options(parts), strict=True):
            joint = last is not None and last + part["initials"][0] not in ("su", "ua", "au")
            last = part["initials"][1]
            out.append({**option, "conv_id": conversation, "part": part["part"], "joint": int(joint)})
        if len(out) > 1000:
            yield pa.RecordBatch.from_pylist(out, CHOICES)
            out = []
    yield pa.RecordBatch.from_pylist(out, CHOICES)


def edited(part: dict) -> dict:
    """The part after its chosen edits; of a turn with copies only the first may stay."""
    given, role, audit, made = iter(part["turns"]), part["before"], [], []
    for edit in part["audit"]:
        due = "a" if role == "u" else "u"
        turn = {"text": "", "copies": 1} if edit == "I" else next(given)
        if edit != "D":
            made.append({"role": turn["role"] if edit == "K" else ROLES[due], "text": turn["text"]})
            role = made[-1]["role"][:1]
        audit.append(edit + "D" * (turn["copies"] - 1))
    audit = "".join(audit)
    return {**part, "cost": part["cost"] + DELETE * (len(audit) - len(part["audit"])), "audit": audit, "turns": made}


def _edited(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pylist([edited(part) for part in batch.to_pylist()], REPAIRED)


def repaired_parts(turns: DataFrame, turns_per_part: int = 64) -> DataFrame:
    """The repaired conversations of ``turns (conv_id, turn, role, text)``, in parts that are in order by ``part``.

    Columns: ``conv_id, part``; the number of turns with the faults ``blank``, ``duplicate`` (same role and text as an
    earlier turn) and ``truncated`` (no end of a sentence), of which a turn's first counts; ``illegal`` neighbours;
    the ``cost`` of the edits and their letters in ``audit`` (Keep, Rerole, Delete, Insert); and the resulting
    ``turns (role, text)``.

    Turns are ordered by ``turn``, nulls first, then role and text. A null role or text counts as one space. Rows without
    conv_id are left out; other columns are ignored. An empty table gives no rows.
    """
    parts = settled(ordered_turns(turns).mapInArrow(_parts(turns_per_part), from_arrow_schema(PARTS)))
    narrow = parts.select("conv_id", "part", "initials", "options").repartition("conv_id").sortWithinPartitions("conv_id", "part")
    chosen = narrow.mapInArrow(_chosen, from_arrow_schema(CHOICES))
    both = parts.drop("initials", "options").join(chosen, ["conv_id", "part"]).withColumn("illegal", F.col("illegal") + F.col("joint"))
    return both.mapInArrow(_edited, from_arrow_schema(REPAIRED))


def repair_report(turns: DataFrame, turns_per_part: int = 64) -> DataFrame:
    """One row for each conversation of ``turns``: missing turn numbers (``gaps``), the sums of its parts, and a checksum of its repaired turns."""
    numbered = turns.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id"))
    gaps = numbered.agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    own = F.struct("part", "audit", F.when(F.size("turns") > 0, lines).alias("lines"))
    counts = ("blank", "duplicate", "truncated", "illegal", "cost")
    whole = repaired_parts(turns, turns_per_part).groupBy("conv_id").agg(*(F.sum(c).alias(c) for c in counts), F.sort_array(F.collect_list(own)).alias("own"))
    digest = F.sha2(F.array_join("own.lines", "\n"), 256).alias("repaired_sha256")
    return gaps.join(whole, "conv_id").select("conv_id", "gaps", *counts, F.array_join("own.audit", "").alias("audit"), digest)
