"""Parse raw carrier workbooks into export rows with standardized column names."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrays_overlap,
    coalesce,
    col,
    desc,
    exists,
    expr,
    isnotnull,
    isnull,
    lower,
    sort_array,
    transform,
    when,
)

from cartwake.carriers import (
    CARRIERS,
    Carrier,
    detect_carrier,
    filter_by_carriers,
    resolve_by_carrier,
)
from cartwake.errors import InputError
from cartwake.functions.lookups import collection_literal
from cartwake.functions.text import header_text, is_filled
from cartwake.notices import describe_rows
from cartwake.operators.columns import cast_decimals_to_double, union_by_name
from cartwake.operators.grids import SHEET, rows_under_headers
from cartwake.operators.keys import top_n_per_key
from cartwake.plans.shipping.exports import write_shipment_file
from cartwake.rules import RuleBook
from cartwake.schemas import CARRIER_FIELDS
from cartwake.session import materialize, new_scratch_path
from cartwake.settings import DEFAULTS, Settings
from cartwake.sources.catalog import read_rules, read_table
from cartwake.sources.file_cells import XLSX, FileCells, read_cells
from cartwake.sources.folders import file_suffix, land_files, read_folder
from cartwake.workspace import Workspace

_DROP_FOLDERS = r"\A(?:shipping|inbox)/"
_WORKBOOK_SUFFIXES = (XLSX, ".xls")
_REQUIRED_COLUMN = "awb"


def route_files(files: DataFrame, carriers: Sequence[Carrier] = CARRIERS) -> DataFrame:
    """Add each file's `carrier` and routing `outcome`: routed, unmatched, or ignored (not a workbook)."""
    is_workbook = file_suffix("file_name").isin(*_WORKBOOK_SUFFIXES)
    outcome = (
        when(isnotnull("carrier"), "routed")
        .when(is_workbook, "unmatched")
        .otherwise("ignored")
    )
    carrier = when(is_workbook, detect_carrier("file_name", carriers))
    return files.withColumn("carrier", carrier).withColumn("outcome", outcome)


def read_data_sheets(
    workbooks: DataFrame, carriers: Sequence[Carrier] = CARRIERS
) -> FileCells:
    """Read the cells of each workbook's shipment data sheet, as configured for its carrier."""
    return read_cells(
        route_files(workbooks, carriers),
        resolve_by_carrier(lambda carrier: carrier.data_sheet, carriers),
    )


def _filter_data_sheet_rows(grid: DataFrame, carriers: Sequence[Carrier]) -> DataFrame:
    def is_data_sheet(carrier: Carrier) -> Column:
        return (
            col("sheet") == carrier.data_sheet
            if carrier.data_sheet
            else col("sheet_no") == 1
        )

    return filter_by_carriers(grid, carriers).filter(
        resolve_by_carrier(is_data_sheet, carriers)
    )


def _find_headers(sheet_rows: DataFrame, carriers: Sequence[Carrier]) -> DataFrame:
    """Return each sheet's `header` and `header_row`: the first row after row 1 with the carrier's marker, else row 1."""

    def has_marker(carrier: Carrier) -> Column | bool:
        marker = carrier.header_marker
        return marker is not None and exists(
            "cells", lambda cell: lower(cell).contains(marker)
        )

    return (
        sheet_rows.filter(
            (col("row_no") == 1) | resolve_by_carrier(has_marker, carriers)
        )
        .groupBy(*SHEET, "carrier")
        .agg(expr("min_by(struct(row_no, cells), struct(row_no = 1, row_no)) AS found"))
        .selectExpr(
            *SHEET, "carrier", "found.row_no AS header_row", "found.cells AS header"
        )
    )


def _find_last_data_rows(
    sheet_rows: DataFrame, carriers: Sequence[Carrier]
) -> DataFrame:
    """Return `last_row`, the row before the footer, for sheets that can have one. Row numbers may have gaps."""
    with_footer_size = sheet_rows.withColumn(
        "footer_rows", resolve_by_carrier(lambda carrier: carrier.footer_rows, carriers)
    )
    max_footer_rows = max(carrier.footer_rows for carrier in carriers)
    tail_rows = top_n_per_key(
        with_footer_size.filter("footer_rows > 0"),
        SHEET,
        [desc("row_no")],
        max_footer_rows + 1,
        "from_end",
    )
    return tail_rows.filter("from_end = footer_rows + 1").selectExpr(
        *SHEET, "row_no AS last_row"
    )


def promote_headers(
    grid: DataFrame, rules: RuleBook, carriers: Sequence[Carrier] = CARRIERS
) -> DataFrame:
    """Return the data rows of each carrier data sheet with standardized column names and unchanged values.

    When banner rows precede the header, the sheet also ends in footer rows; both are dropped.
    """
    sheet_rows = _filter_data_sheet_rows(grid, carriers)
    headers = _find_headers(sheet_rows, carriers).join(
        _find_last_data_rows(sheet_rows, carriers), SHEET, "left"
    )

    def standardize_header(cell: Column) -> Column:
        header = header_text(cell)
        return resolve_by_carrier(
            lambda carrier: rules.rule_set("header", carrier.name).label(header),
            carriers,
        )

    return (
        rows_under_headers(
            sheet_rows.drop("carrier"),
            headers,
            list(CARRIER_FIELDS),
            standardize_header,
        )
        .filter(
            "(header_row > 1 AND last_row > header_row AND row_no > last_row) IS NOT TRUE"
        )
        .selectExpr(*SHEET, "row_no", "file_name", "carrier", *CARRIER_FIELDS)
    )


def check_headers(
    grid: DataFrame,
    rules: RuleBook,
    carriers: Sequence[Carrier] = CARRIERS,
    strict: bool = False,
) -> DataFrame:
    """Report each data sheet's `missing` and `unknown` headers, and mark it `accepted` if it has an AWB column.

    In `strict` mode, raise `InputError` if any sheet is rejected.
    """

    def expected_headers(label: str | None = None) -> Column:
        return resolve_by_carrier(
            lambda carrier: collection_literal(
                rules.rule_set("header", carrier.name).terms(label), "array<string>"
            ),
            carriers,
        )

    actual_headers = F.filter(
        transform(coalesce("header", array()), header_text), is_filled
    )
    sheets = _find_headers(
        _filter_data_sheet_rows(grid, carriers), carriers
    ).withColumn("header", actual_headers)
    results = sheets.withColumns(
        {
            "missing": sort_array(array_except(expected_headers(), "header")),
            "unknown": sort_array(array_except("header", expected_headers())),
            "accepted": arrays_overlap("header", expected_headers(_REQUIRED_COLUMN)),
        }
    ).drop("header")
    if strict:
        rejected = results.filter("NOT accepted").select(
            *SHEET, expected_headers(_REQUIRED_COLUMN).alias("required")
        )
        if details := describe_rows(rejected):
            raise InputError(f"sheets lack required columns: {details}")
    return results


def read_workbook_folder(workspace: Workspace, folder: str) -> DataFrame:
    """Read a folder of raw carrier workbooks into export rows with the schema of the `carrier_rows` feed.

    Workbooks that are unreadable or match no carrier are recorded in the `skipped_workbooks` table.
    """
    carriers = workspace.settings.carriers
    files = route_files(read_folder(workspace.spark, folder), carriers)
    cells = read_data_sheets(files.filter("outcome = 'routed'"), carriers)
    skipped = files.filter("outcome != 'ignored'").filter(
        isnull("carrier") | (file_suffix("file_name") != XLSX)
    )
    skip_reasons = skipped.selectExpr(
        "file_id",
        "file_name",
        "IF(carrier IS NULL, 'no carrier', 'not .xlsx') AS reason",
    )
    workspace.set_aside(
        "skipped_workbooks",
        union_by_name(cells.unreadable(), skip_reasons),
        "workbooks were skipped",
    )
    return materialize(
        promote_headers(cells.rows, workspace.rules, carriers), "export-rows"
    )


def load_workbook_folder(workspace: Workspace, folder: str) -> DataFrame:
    """Read a folder of raw carrier workbooks and publish the unified shipment file."""
    return write_shipment_file(workspace, read_workbook_folder(workspace, folder))


def land_workbooks(spark: SparkSession, data_dir: str) -> str:
    """Write the workbooks in `export_files` to a new scratch directory and return its path."""
    files = read_table(spark, data_dir, "export_files").filter("content IS NOT NULL")
    return land_files(
        files.filter(file_suffix("file_name").isin(*_WORKBOOK_SUFFIXES)),
        new_scratch_path(spark, "workbooks"),
    )


def route_carrier_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route files in the drop folders to carriers by file name, flagging unmatched and ignored files."""
    incoming_files = read_table(spark, data_dir, "export_files").filter(
        col("folder").rlike(_DROP_FOLDERS)
    )
    return route_files(incoming_files).select(
        "file_id", "file_name", "carrier", "outcome"
    )


def scan_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed workbooks into a cell grid, tolerating invalid styles and corrupt files."""
    cells = read_data_sheets(read_folder(spark, land_workbooks(spark, data_dir)))
    workspace = Workspace.trial(spark, data_dir)
    workspace.set_aside(
        "skipped_workbooks", cells.unreadable(), "workbooks are unreadable"
    )
    return union_by_name(cells.rows, cells.unreadable()).selectExpr(
        "file_id", "row_no", "reason IS NULL AS readable", "cells"
    )


def promote_sheet_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the header in each carrier sheet, drop banners and footers, and standardize the column names."""
    return promote_headers(
        read_table(spark, data_dir, "sheet_rows"), read_rules(spark, data_dir)
    ).drop("file_name")


def check_sheet_columns(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate each carrier sheet's header against the expected columns, reporting missing and unknown ones."""
    return check_headers(
        read_table(spark, data_dir, "sheet_rows"),
        read_rules(spark, data_dir),
        strict=strict,
    )


def load_carrier_workbooks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the end-to-end load from raw carrier workbooks to the unified shipment file."""
    workspace = Workspace.trial(spark, data_dir, settings)
    return cast_decimals_to_double(
        load_workbook_folder(workspace, land_workbooks(spark, data_dir))
    )
