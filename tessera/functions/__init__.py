"""Column expressions shared by sources and operators."""

from tessera.functions.fields import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    comma_fields,
    field,
    parse_decimal,
    parse_integer,
    strip_space,
)
from tessera.functions.vectors import (
    coordinate_terms,
    euclidean_distance,
    finite_vector,
    squared_distance,
    squared_distance_to,
)

__all__ = [
    "DECIMAL_PATTERN",
    "INTEGER_PATTERN",
    "comma_fields",
    "field",
    "parse_decimal",
    "parse_integer",
    "strip_space",
    "coordinate_terms",
    "euclidean_distance",
    "finite_vector",
    "squared_distance",
    "squared_distance_to",
]
