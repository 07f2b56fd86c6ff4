"""One deterministic automaton for many patterns, run over all bytes of many texts at once.

Patterns know literals, classes ``[...]``, groups, ``|``, ``?``, ``*``, ``+``, ``{n}``, ``{n,}`` and ``\\xHH``. They are
joined to one automaton without choices by subset construction, and states that behave alike are merged.
"""

from __future__ import annotations

import re

import numpy as np

LANES = 4096
_TOKEN = re.compile(r"\\x[0-9A-Fa-f]{2}|\\.|\[(?:\\.|[^\]\\])+\]|\{\d+,?\}|.", re.S)


class _Builder:
    """Nondeterministic automaton of one pattern after another: ``moves[state]`` has (bytes, next), ``free`` needs no byte."""

    def __init__(self):
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.moves) - 1

    def pattern(self, tokens: list[str], start: int, fold: bool) -> int:
        """Add the alternatives up to a closing bracket or the end; returns the last state."""
        end = self.state()
        while True:
            self.free[self.sequence(tokens, start, fold)].append(end)
            if not tokens or tokens[0] == ")":
                return end
            tokens.pop(0)

    def sequence(self, tokens: list[str], start: int, fold: bool) -> int:
        at = start
        while tokens and tokens[0] not in "|)":
            piece = [tokens.pop(0)]
            if piece[0] == "(":
                depth = 1
                while depth:
                    piece.append(tokens.pop(0))
                    depth += {"(": 1, ")": -1}.get(piece[-1], 0)
            least, most = 1, 1
            if tokens and (tokens[0] in "?*+" or tokens[0][0] == "{" and len(tokens[0]) > 1):
                sign = tokens.pop(0)
                least = int(sign.strip("{},")) if sign[0] == "{" else int(sign == "+")
                most = least if sign[0] == "{" and "," not in sign else 1 if sign == "?" else None
            for _ in range(least):
                at = self.once(piece, at, fold)
            if most is None:
                loop = self.state()
                self.free[at].append(loop)
                self.free[self.once(piece, loop, fold)].append(loop)
                at = loop
            elif most > least:
                last = self.once(piece, at, fold)
                self.free[at].append(last)
                at = last
        return at

    def once(self, piece: list[str], start: int, fold: bool) -> int:
        if piece[0] == "(":
            return self.pattern(piece[1:-1], start, fold)
        end = self.state()
        sign = re.compile(piece[0].encode(), re.S | (re.I if fold else 0))
        self.moves[start].append((frozenset(b for b in range(256) if sign.fullmatch(bytes([b]))), end))
        return end


class Automaton:
    """``accepts[state]`` has a bit for each pattern that ends there; the search for new matches never stops."""

    def __init__(self, patterns: list[tuple[str, bool]]):
        build, ends = _Builder(), {}
        start = build.state()
        for k, (pattern, fold) in enumerate(patterns):
            own = build.state()
            build.free[start].append(own)
            ends[build.pattern(_TOKEN.findall(pattern), own, fold)] = 1 << k

        def closed(states: set[int]) -> frozenset[int]:
            todo, seen = list(states), set(states)
            while todo:
                for following in build.free[todo.pop()]:
                    if following not in seen:
                        seen.add(following)
                        todo.append(following)
            return frozenset(seen)

        used = sorted({allowed for moves in build.moves for allowed, _ in moves}, key=sorted)
        alike: dict[tuple[bool, ...], list[int]] = {}
        for byte in range(256):
            alike.setdefault(tuple(byte in allowed for allowed in used), []).append(byte)
        first = closed({start})
        known, todo, rows = {first: 0}, [first], []
        while len(rows) < len(todo):
            row, moves = np.zeros(256, np.int64), [m for s in todo[len(rows)] for m in build.moves[s]]
            for group in alike.values():
                states = closed({end for allowed, end in moves if group[0] in allowed}) | first
                if states not in known:
                    known[states] = len(known)
                    todo.append(states)
                row[group] = known[states]
            rows.append(row)
        table, accepts = np.array(rows), np.array([sum(ends.get(s, 0) for s in states) for states in todo])
        groups = np.unique(accepts, return_inverse=True)[1]
        while True:
            finer = np.unique(np.concatenate([groups[:, None], groups[table]], 1), axis=0, return_inverse=True)[1].ravel()
            if finer.max() == groups.max():
                break
            groups = finer
        one = np.unique(groups, return_index=True)[1]
        table, self.accepts, self.start = groups[table[one]], accepts[one], int(groups[0])
        same, self.kinds = np.unique(table, axis=1, return_inverse=True)
        self.kinds = self.kinds.ravel().astype(np.intp)
        self.columns = same.shape[1]
        self.table = (same * self.columns).astype(np.intp).ravel()

    def ends(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes at which some pattern ends, and the bits of those patterns.

        The bytes are cut into lanes that advance together. A lane starts as if nothing came before; where the lane
        before ends in another state, it is run again from there.
        """
        if not len(data):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        steps = max(64, -(-len(data) // LANES))
        lanes = -(-len(data) // steps)
        padded = np.zeros(lanes * steps, np.uint8)
        padded[: len(data)] = data
        kinds = np.ascontiguousarray(self.kinds[padded].reshape(lanes, steps).T)
        states = np.empty((steps, lanes), np.intp)
        begin = np.full(lanes, self.start * self.columns, np.intp)
        todo = np.arange(lanes)
        while len(todo):
            state = begin[todo]
            for step in range(steps):
                state = self.table[state + kinds[step, todo]] if len(todo) < lanes else self.table[state + kinds[step]]
                if len(todo) < lanes:
                    going = states[step, todo] != state
                    if not going.any():
                        break
                    states[step, todo] = state
                else:
                    states[step] = state
            after = np.concatenate([begin[:1], states[-1, :-1]])
            todo = np.flatnonzero(after != begin)
            begin = after
        found = (self.accepts != 0)[states // self.columns].T.ravel()[: len(data)]
        at = np.flatnonzero(found)
        return at, self.accepts[states.T.ravel()[at] // self.columns]
