"""Read previously published, string-only report sheets from a cell grid."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from cartwake.functions.lookups import lookup
from cartwake.functions.text import tidy
from cartwake.operators.grids import SHEET, rows_under_headers, top_row_headers


def read_published_sheets(
    grid: DataFrame, sheet_name: str, header_mapping: Mapping[str, str]
) -> DataFrame:
    """Return the rows of every sheet named `sheet_name`, with columns renamed according to `header_mapping`.

    Cell values are trimmed; blank cells and missing columns are null.
    """
    rows = grid.filter(grid["sheet"] == sheet_name)
    columns = list(header_mapping.values())
    records = rows_under_headers(
        rows, top_row_headers(rows), columns, lambda cell: lookup(cell, header_mapping)
    )
    return records.select(
        *SHEET, "row_no", *(tidy(name).alias(name) for name in columns)
    )
