"""Normalization of order IDs, tracking numbers and phone numbers across sources."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lpad,
    ltrim,
    regexp_replace,
    substring,
    upper,
    when,
)

from cartwake.functions.text import (
    ColumnOrName,
    blank_to_null,
    collapse_whitespace,
    is_filled,
    strip,
    tidy,
    remove_substrings,
)


def storefront_order_id(name: ColumnOrName) -> Column:
    """Derive the order ID by trimming a storefront order name and removing every `#` and `.0`; null if blank."""
    noise = ("#", ".0")
    return when(
        is_filled(remove_substrings(name, *noise)),
        remove_substrings(strip(name), *noise),
    )


def warehouse_order_id(document: ColumnOrName) -> Column:
    """Derive the order ID by removing every `#` from an ERP document name and trimming; null if blank."""
    return tidy(remove_substrings(document, "#"))


def sales_key(document: ColumnOrName) -> Column:
    """Build the join key between ERP transfers and sales orders.

    Collapses whitespace in the document name and removes leading `#` characters. Returns null if blank.
    """
    return blank_to_null(ltrim(collapse_whitespace(document), lit("#")))


def original_order_id(order_id: ColumnOrName) -> Column:
    """Return the original order ID by removing the `re_` reshipment prefix from a carrier's order ID."""
    return tidy(regexp_replace(order_id, r"(?i)\Are_", ""))


def table_key(text: ColumnOrName) -> Column:
    """Normalize a table key by trimming it and removing the `.0` that spreadsheets append; null if blank."""
    return blank_to_null(regexp_replace(strip(text), r"\.0\z", ""))


def repair_awb(text: ColumnOrName) -> Column:
    """Normalize a tracking number, reversing spreadsheet number formatting.

    `1.2345E+11` becomes `123450000000`, `778.0` becomes `778` and `ab 12` becomes `AB12`. Returns null if blank.
    """
    text = strip(text)
    # Values of 10^18 or more overflow the decimal type and stay in scientific notation.
    expanded = when(
        text.rlike(r"\A[0-9]+(?:\.[0-9]+)?[eE]\+[0-9]+\z"),
        text.try_cast("decimal(38,20)"),
    )
    digits = coalesce(expanded.cast("bigint").cast("string"), text)
    return blank_to_null(upper(regexp_replace(digits, r"(?U)\.0\z|\s+", "")))


def local_phone(text: ColumnOrName) -> Column:
    """Normalize an Egyptian mobile number to the 11-digit national format, or null if it cannot be converted.

    Non-ASCII digits are accepted and left unchanged.
    """
    digits = regexp_replace(text, r"(?U)\D+", "")
    return when(
        digits.rlike(r"\A(?:20|0)?.{10}\z"), lpad(substring(digits, -10, 10), 11, "0")
    ).when(length(digits) == 9, lpad(digits, 11, "01"))


def phone_validation(text: ColumnOrName) -> Column:
    """Return `Valid` for the international format (`20` and ten digits, with or without `+`), else `Invalid`."""
    return when(
        remove_substrings(strip(text), "+").rlike(r"(?U)\A20\d{10}\z"), "Valid"
    ).otherwise("Invalid")
