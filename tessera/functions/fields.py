"""Parsing of delimited text fields with built-in expressions (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer field: optional sign and decimal digits, nothing else.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# A decimal number: optional sign, digits with optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def comma_fields(line) -> Column:
    """Split on every comma, keeping empty trailing fields; no quoting."""
    return F.split(_col(line), ",", -1)


def field(fields, position: int) -> Column:
    """1-based field of a split line, null when the line is shorter."""
    return F.get(_col(fields), position - 1)


def strip_space(text) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")


def parse_integer(text) -> Column:
    """64-bit integer of a trimmed text field, or null if it is not sign-and-digits in range."""
    trimmed = strip_space(text)
    return F.when(trimmed.rlike(INTEGER_PATTERN), trimmed.try_cast("bigint"))


def parse_decimal(text) -> Column:
    """Finite double of a trimmed decimal field, or null (quotes, nan, inf and blanks fail)."""
    trimmed = strip_space(text)
    value = trimmed.try_cast("double")
    finite = ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.when(trimmed.rlike(DECIMAL_PATTERN) & finite, value)
