"""Projections, filters and schema checks. None of them starts a job."""

import calendar
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr
from pyspark.sql.types import DecimalType, StringType, StructField

from cartwake.errors import MissingColumnsError
from cartwake.functions.text import blank_to_null, collapse_whitespace


def quoted(name: str) -> str:
    """A column name as SQL, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def aliased_columns(**expressions: str) -> list[Column]:
    """Columns from SQL expressions, named by their keywords."""
    return [
        expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]


def unique_column_name(df: DataFrame, name: str) -> str:
    """A name for a working column that none of the caller's columns has."""
    taken = {existing.lower() for existing in df.columns}
    while (name := f"_{name}") in taken:
        continue
    return name


def prevent_inlining(value: Column) -> Column:
    """`value` for `withColumn`, if it is costly. The optimizer would otherwise copy it into each later filter."""
    return explode(array(value))


def require_columns(df: DataFrame, required: Iterable[str], table: str) -> DataFrame:
    """`df` itself, or an error that names every missing column of this `table`."""
    present = set(df.columns)
    if missing := [name for name in required if name not in present]:
        raise MissingColumnsError(table, missing)
    return df


def map_columns(
    df: DataFrame, names: Mapping[str, str], keep_others: bool = False
) -> DataFrame:
    """Rename the columns that exist, ignoring padding and no-break spaces in their headers.

    Where two headers lead to the same name, the leftmost wins.
    """
    sources: dict[str, str] = {}
    for header in df.columns:
        cleaned = header.replace("\xa0", " ").strip()
        if keep_others or cleaned in names:
            sources.setdefault(names.get(cleaned, cleaned), header)
    return df.selectExpr(
        *(f"{quoted(header)} AS {quoted(name)}" for name, header in sources.items())
    )


def conform_to_schema(df: DataFrame, schema: Iterable[StructField]) -> DataFrame:
    """Exactly the columns of `schema`, in its order: missing ones are null, others keep their type."""
    present = set(df.columns)
    return df.selectExpr(
        *(
            (
                quoted(field.name)
                if field.name in present
                else f"CAST(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            )
            for field in schema
        )
    )


def filter_since(
    df: DataFrame, date_columns: Sequence[str], start: date, months_back: int = 0
) -> DataFrame:
    """The rows where any of `date_columns` is on or after `start`, less `months_back` months.

    Null dates fail. Columns that `df` lacks are skipped, and if it has none of them all rows stay.
    """
    year, month = divmod(start.year * 12 + start.month - 1 - months_back, 12)
    start = start.replace(
        year, month + 1, min(start.day, calendar.monthrange(year, month + 1)[1])
    )
    types = dict(df.dtypes)
    # A literal of the column's own type lets the comparison reach the Parquet or database scan.
    tests = [
        f"{quoted(name)} >= CAST('{start}' AS {types[name]})"
        for name in date_columns
        if name in types
    ]
    return df.filter(" OR ".join(tests)) if tests else df


def exclude_rows(df: DataFrame, name: str, values: Sequence[str]) -> DataFrame:
    """Drop the rows whose collapsed text in column `name` is one of `values`. Nulls stay."""
    return df.filter(~collapse_whitespace(name).isin(*values).eqNullSafe(True))


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Make the blank cells of every text column null."""
    names = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns({name: blank_to_null(col(quoted(name))) for name in names})


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Decimals as doubles, for results that leave the library. Amounts are exact up to this last step."""
    return df.selectExpr(
        *(
            (
                f"CAST({quoted(field.name)} AS double) AS {quoted(field.name)}"
                if isinstance(field.dataType, DecimalType)
                else quoted(field.name)
            )
            for field in df.schema
        )
    )


def union_by_name(*tables: DataFrame) -> DataFrame:
    """All rows of all `tables`, matched by column name; a column that a table lacks is null in its rows."""
    return reduce(
        lambda above, below: above.unionByName(below, allowMissingColumns=True), tables
    )
