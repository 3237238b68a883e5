"""Read CSV files with a header row as numbered records of strings."""

from pyspark.sql import DataFrame

from cartwake.operators.grids import SHEET, top_row_headers
from cartwake.operators.skew import skew_join


def read_records(grid: DataFrame) -> DataFrame:
    """Return file_id, record_no, header and cells, with cells truncated or null-padded to the header's length."""
    records = skew_join(
        grid.filter("row_no > 1"),
        top_row_headers(grid),
        SHEET,
        spread_by=["row_no"],
        how="inner",
    )
    return records.selectExpr(
        "file_id",
        "row_no - 1 AS record_no",
        "transform(header, name -> coalesce(name, '')) AS header",
        "transform(header, (name, place) -> get(cells, place)) AS cells",
    )
