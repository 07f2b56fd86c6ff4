"""Sources: raw export lines, the online-store feed, raw point files and typed point tables."""

from tessera.sources.transactions import (
    ALL_COUNTRIES,
    invalid_lines,
    parse_export_lines,
    purchases,
    typed_transactions,
    valid_lines,
)

__all__ = [
    "ALL_COUNTRIES",
    "invalid_lines",
    "parse_export_lines",
    "purchases",
    "typed_transactions",
    "valid_lines",
]
