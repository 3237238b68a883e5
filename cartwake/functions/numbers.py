"""Parsing and formatting of numbers as exact decimals."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, when, zeroifnull

from cartwake.functions.text import ColumnOrName, to_column, strip

# Allows 14 integer digits: any larger value in an amount or quantity field is a misplaced identifier.
NUMBER_TYPE = "decimal(32,18)"

# Cap the digit count: longer values overflow with any three-digit exponent, and casting them takes quadratic time.
_DIGITS = r"(?=\.?[0-9])0*+[0-9]{0,1013}+(?:\.[0-9]*+)?"
_NUMERAL = rf"(?U)\A\s*+[+-]?{_DIGITS}(?:[eE][+-]?0*[0-9]{{1,3}})?\s*+\z"


def to_number(text: ColumnOrName) -> Column:
    """Parse `text` as a decimal (ASCII digits only). Invalid values such as `1,250` and `2 pcs` return null."""
    text = to_column(text)
    return when(text.rlike(_NUMERAL), strip(text).try_cast(NUMBER_TYPE))


def null_to_zero(number: ColumnOrName) -> Column:
    return zeroifnull(number)


def to_number_or_zero(text: ColumnOrName) -> Column:
    return null_to_zero(to_number(text))


def format_plain_number(number: ColumnOrName, decimal_places: int = 18) -> Column:
    """Format `number` without an exponent or trailing zeros: 2.0 becomes `2` and 2.50 becomes `2.5`."""
    return call_function(
        "format_number", to_column(number), lit("0." + "#" * decimal_places)
    )


def total(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum `amount` over the group's rows that match `where`, returning 0 if there are no non-null values."""
    return null_to_zero(
        F.sum(amount if where is None else when(where, to_column(amount)))
    )
