"""Parse Excel workbooks and CSV files into a single cell grid.

Spark's CSV reader applies one header to all files and does not expose row numbers, which determine precedence among
duplicate keys. Workbooks are not splittable. Parsing is therefore parallelized by file.
"""

from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull, lit
from pyspark.sql.pandas.types import from_arrow_schema

from cartwake.operators.skew import with_membership_flag
from cartwake.session import materialize, get_shuffle_partitions
from cartwake.sources import parsing, xlsx
from cartwake.sources.folders import file_suffix

CSV, XLSX = ".csv", ".xlsx"

# Pickle the parser modules by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(parsing)
cloudpickle.register_pickle_by_value(xlsx)


@dataclass(frozen=True)
class FileCells:
    # Rows from fully parsed files: file_id, file_name, sheet_no, sheet, row_no and cells.
    rows: DataFrame
    # One summary row per file: file_id, file_name, row_count and error.
    files: DataFrame

    def unreadable(self) -> DataFrame:
        return self.files.where("error IS NOT NULL").selectExpr(
            "file_id", "file_name", "error AS reason"
        )

    def without_records(self) -> DataFrame:
        """Return the unreadable, empty and header-only files, each with a `reason`."""
        reason = "coalesce(error, CASE row_count WHEN 0 THEN 'empty' WHEN 1 THEN 'only a header' END) AS reason"
        return self.files.selectExpr("file_id", "file_name", reason).where(
            "reason IS NOT NULL"
        )


def read_cells(files: DataFrame, sheet: Column | None = None) -> FileCells:
    """Parse the `.csv` and `.xlsx` files in a directory listing. For workbooks, read `sheet` (default: the first).

    Each file is parsed in a single streaming pass and the grid is materialized. Empty cells are null.
    """
    sheet_col = (lit(None) if sheet is None else sheet).cast("string").alias("sheet")
    input_files = files.where(
        isnotnull("stored_name") & file_suffix("file_name").isin(CSV, XLSX)
    )
    input_files = input_files.select(
        "file_id", "file_name", "location", "stored_name", sheet_col
    )
    partitioned = input_files.repartition(get_shuffle_partitions(files.sparkSession))
    parsed = materialize(
        partitioned.mapInArrow(
            parsing.read_files, from_arrow_schema(parsing.PARSED_ROW_SCHEMA)
        ),
        "grid",
    )

    summaries = parsed.where("row_no IS NULL").select(
        "file_id", "file_name", "row_count", "error"
    )
    partially_parsed = summaries.where("error IS NOT NULL AND row_count > 0").select(
        "file_id"
    )
    rows = with_membership_flag(
        parsed.where("row_no IS NOT NULL"),
        partially_parsed,
        "is_void",
        spread_by=["row_no"],
    )
    return FileCells(
        rows.where("NOT is_void").drop("row_count", "error", "is_void"), summaries
    )
