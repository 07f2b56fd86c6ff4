"""Vector expressions over ``ARRAY<DOUBLE>`` coordinate columns.

Distances are unrolled over a known dimension, so they compile into whole-stage code, and the
squared differences are added left to right (first coordinate first) in every code path, which
keeps ties and boundary cases identical across operators.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coordinate_terms(coords, dim: int) -> list[Column]:
    """The first ``dim`` coordinates of an array column as separate expressions."""
    arr = _col(coords)
    return [F.get(arr, i) for i in range(dim)]


def squared_distance(a: Sequence[Column], b: Sequence[Column]) -> Column:
    """Sum of squared coordinate differences, added left to right."""
    total = None
    for x, y in zip(a, b, strict=True):
        diff = x - y
        term = diff * diff
        total = term if total is None else total + term
    return total if total is not None else F.lit(0.0)


def squared_distance_to(terms: Sequence[Column], point: Sequence[float]) -> Column:
    """Squared distance from coordinate expressions to a fixed point given as numbers."""
    return squared_distance(terms, [F.lit(float(v)) for v in point])


def array_squared_distance(a, b) -> Column:
    """Squared distance of two array columns of any (equal) length, added left to right."""
    diffs = F.zip_with(_col(a), _col(b), lambda x, y: (x - y) * (x - y))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, v: acc + v)


def euclidean_distance(squared: Column) -> Column:
    """Euclidean distance from a squared distance."""
    return F.sqrt(squared)


def finite_vector(coords, dim: int) -> Column:
    """True when the array is non-null, has ``dim`` entries and all of them are finite numbers."""
    arr = _col(coords)
    inf = F.lit(float("inf"))
    return (
        arr.isNotNull()
        & (F.size(arr) == dim)
        & F.forall(arr, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != inf))
    )
