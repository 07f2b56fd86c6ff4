"""Repaired conversations against a search over all edits. The turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from functools import cache
from itertools import groupby

from tessera.llm.turn_repair import repair_report, repaired_parts

SPACES = "\x20\t\n\v\f\r"


def cheapest(rows):
    """Cost, audit and turns of the best edits, by trying every edit at every turn and role."""
    earlier, faults = set(), []
    for _, role, text in rows:
        said = text.strip(SPACES)
        faults.append("blank" if not said else "duplicate" if (role, text) in earlier else "truncated" if said[-1] not in ".!?" else "")
        earlier.add((role, text))

    @cache
    def best(i, last, inserted):
        found = [(0, "", ())] if i == len(rows) and last in ("", "a") else []
        due = "assistant" if last == "u" else "user"
        if inserted < 2:
            cost, audit, turns = best(i, due[0], inserted + 1)
            found.append((cost + 2, "I" + audit, (f"{due}:", *turns)))
        if i < len(rows):
            _, role, text = rows[i]
            edits = [("D", 3, last, ())]
            if faults[i] not in ("blank", "duplicate"):
                late = faults[i] == "truncated"
                if role[:1] == due[0] or (role[:1] == "s" and not last):
                    edits.append(("K", late, role[0], (f"{role}:{text}",)))
                edits.append(("R", 2 + late, due[0], (f"{due}:{text}",)))
            for edit, price, now, made in edits:
                cost, audit, turns = best(i + 1, now, 0)
                found.append((cost + price, edit + audit, made + turns))
        return min(found, default=(10**9, "", ()))

    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    return *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, *best(0, "", 0)


def made_up_turns():
    rng, rows = random.Random(3), []
    texts = ["Yes.", "No!", "Why?", "cut of", "", " \n", "\xa0", "a: b.\nc.", None]
    for conversation in range(150):
        for turn in range(rng.choice([1, 3, 6, 12])):
            role = rng.choice(["user", "assistant", ("user", "assistant")[turn % 2], "system", "tool", "", None])
            text = rng.choice(texts) if rng.random() < 0.4 else f"{turn} {rng.random()}."
            number = rng.choice([turn, turn, turn, None, 2 * turn])
            rows += [(conversation, number, role, text)] * rng.choice([1, 1, 1, 2, 4])
    return rows + [(None, 1, "user", "x."), (900, 5, "assistant", "same.")] + [(901, 1, "user", "again.")] * 70


def test_repairs_equal_a_search_over_all_edits(spark):
    rows = made_up_turns()
    table = spark.createDataFrame([(*row, 0) for row in rows], "conv_id long, turn long, role string, text string, part int")
    rows = [(c, n, " " if r is None else r, " " if t is None else t) for c, n, r, t in rows if c is not None]
    expected = {}
    for conversation, own in groupby(sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, *r[2:])), key=lambda r: r[0]):
        own = [row[1:] for row in own]
        numbers = {n for n, _, _ in own if n is not None}
        *counts, cost, audit, turns = cheapest(own)
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        expected[conversation] = (gaps, *counts, cost, audit, hashlib.sha256("\n".join(turns).encode()).hexdigest())
    for turns_per_part in (2, 64):
        assert {r[0]: tuple(r[1:]) for r in repair_report(table, turns_per_part).collect()} == expected


def test_no_turns_give_no_repairs(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repaired_parts(table).count() == repair_report(table).count() == 0
