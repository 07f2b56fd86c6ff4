"""Raw point-of-sale export lines: positional parsing, validation and purchases.

Each export line holds eight comma-separated fields with no quoting:
TransactionID, ProductID, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country.
A line is valid when it has at least eight fields and the quantity, trimmed of white space, is
a 64-bit integer. Ids, customers and countries stay raw strings: ``'007'`` and ``'7'`` are
different customers, an empty customer is one customer, and ``'Spain'`` differs from ``'spain'``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.fields import comma_fields, field, parse_decimal, parse_integer

ALL_COUNTRIES = "all"

# Positions (1-based) of the eight fields of an export line.
TRANSACTION_FIELDS = {
    "transaction_id": 1,
    "product_id": 2,
    "description": 3,
    "quantity": 4,
    "invoice_date": 5,
    "unit_price": 6,
    "customer_id": 7,
    "country": 8,
}

# Reasons for setting a line aside, in the order they are tested.
REASON_EMPTY = "empty"
REASON_SHORT = "short"
REASON_BAD_QUANTITY = "bad_quantity"


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Split ``line`` into typed positional columns and a ``reason`` (null for a valid line).

    Input columns: ``file_name``, ``line_no``, ``line``. Unused output columns are pruned by
    the optimizer, so callers pay only for the fields they read.
    """
    parsed = lines.select("file_name", "line_no", "line", comma_fields("line").alias("_fields"))
    f = F.col("_fields")
    quantity = parse_integer(field(f, TRANSACTION_FIELDS["quantity"]))
    reason = (
        F.when(F.col("line") == "", F.lit(REASON_EMPTY))
        .when(F.size(f) < 8, F.lit(REASON_SHORT))
        .when(quantity.isNull(), F.lit(REASON_BAD_QUANTITY))
    )
    return parsed.select(
        "file_name",
        "line_no",
        "line",
        field(f, 1).alias("transaction_id"),
        field(f, 2).alias("product_id"),
        field(f, 3).alias("description"),
        quantity.alias("quantity"),
        field(f, 5).alias("invoice_date"),
        parse_decimal(field(f, 6)).alias("unit_price"),
        field(f, 7).alias("customer_id"),
        field(f, 8).alias("country"),
        reason.alias("reason"),
    )


def country_filter(country_col: Column, country: str) -> Column:
    """Exact, case- and space-sensitive country match; ``'all'`` keeps every row."""
    if country == ALL_COUNTRIES:
        return F.lit(True)
    return country_col == F.lit(country)


def valid_lines(lines: DataFrame) -> DataFrame:
    """Parsed lines that pass validation."""
    return parse_export_lines(lines).where(F.col("reason").isNull())


def purchases(lines: DataFrame, country: str = ALL_COUNTRIES) -> DataFrame:
    """Valid lines with a positive quantity, optionally within one country."""
    parsed = valid_lines(lines)
    return parsed.where((F.col("quantity") > 0) & country_filter(F.col("country"), country))


def calendar_date(text: Column) -> Column:
    """The date that a text starts with, as ``2025-03-14`` or ``3/14/2025``, or null.

    The text ends there or goes on with a space, as before a time of day. Days that no calendar has give null.
    """
    dashed = F.regexp_extract(text, r"^([0-9]{4}-[0-9]{2}-[0-9]{2})( |$)", 1)
    slashed = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( |$)"
    month, day, year = (F.regexp_extract(text, slashed, part) for part in (1, 2, 3))
    rebuilt = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(dashed != "", dashed).otherwise(rebuilt).try_cast("date")


def invalid_lines(lines: DataFrame) -> DataFrame:
    """Lines set aside, with file, line number and reason."""
    return parse_export_lines(lines).where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason"
    )


def typed_transactions(lines: DataFrame) -> DataFrame:
    """One typed row per valid line, in the fixed positional schema."""
    return valid_lines(lines).select(
        "file_name",
        "line_no",
        "transaction_id",
        "product_id",
        "description",
        "quantity",
        "invoice_date",
        "unit_price",
        "customer_id",
        "country",
    )
