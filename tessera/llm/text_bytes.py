"""Words, hashes and shingles of many texts at once, by NumPy over the UTF-8 bytes of an Arrow column.

A null text counts as empty everywhere. Words are runs of characters other than space, tab, newline,
vertical tab, form feed and carriage return. Hashes are 64-bit and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: The arrays made for a block take about fifty times its bytes in each Python worker.
BLOCK_BYTES = 1 << 19

_SEPARATORS = np.zeros(256, bool)
_SEPARATORS[[0x20, *range(0x09, 0x0E)]] = True
_EXACT = np.random.default_rng(20).integers(1, 1 << 63, 256).astype(np.uint64)
_FOLDED = _EXACT.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _EXACT[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_ODD = np.random.default_rng(21).integers(1, 1 << 62, 16).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column and the n+1 offsets of its rows."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text", most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``most`` bytes of text each; a longer text stays whole, in a slice of its own."""
    for batch in batches:
        offsets = bytes_of(batch.column(column))[1]
        first = 0
        while first < len(batch):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
            yield batch.slice(first, last - first)
            first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the n+1 offsets of the rows in them."""
    inside = ~_SEPARATORS[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1), modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, BLOCK_BYTES), base, np.uint64)
        known[0] = 1
        _powers[base] = known = np.multiply.accumulate(known)
    return known[:n]


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    h = hashes ^ (hashes >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = False) -> np.ndarray:
    """A hash of the bytes of each span; ``fold`` takes A-Z as a-z."""
    values = (_FOLDED if fold else _EXACT)[data]
    values *= _power(_BASE, len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])
    return mixed((sums[ends] - sums[starts]) * _power(_BASE_INVERSE, len(data) + 1)[starts])


def combined(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` neighbouring values."""
    n = max(0, len(hashes) - size + 1)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total += hashes[i : i + n] * _ODD[i]
    return mixed(total)


def shingles(hashes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words of each row, and the row offsets in them.

    A row with fewer words has its whole sequence as its one shingle; a row without words has none.
    """
    counts = np.diff(offsets)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    found = combined(padded, size)[: len(hashes)]
    keep = np.ones(len(hashes), bool)
    for back in range(1, size):
        at = offsets[1:] - back
        keep[at[counts >= back]] = False
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        total = counts[short].astype(np.uint64)
        for i in range(size - 1):
            more = counts[short] > i
            total[more] += hashes[offsets[short[more]] + i] * _ODD[i]
        found[offsets[short]] = mixed(total * _ODD[-1])
        keep[offsets[short]] = True
    sizes = np.where(counts >= size, counts - size + 1, counts > 0)
    return found[keep], np.concatenate([[0], np.cumsum(sizes)])


def folded_shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """For each text, the sorted distinct hashes of its lower-cased word shingles."""
    data, offsets = bytes_of(texts)
    starts, ends, rows = word_spans(data, offsets)
    found, at = shingles(span_hashes(data, starts, ends, fold=True), rows, size)
    return [np.unique(found[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
