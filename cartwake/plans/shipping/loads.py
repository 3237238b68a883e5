"""Load exports and backfills into the shipment table, and read published shipment reports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, when

from cartwake.carriers import resolve_by_carrier
from cartwake.functions.dates import parse_iso_date, report_date, parse_serial_date
from cartwake.functions.identifiers import repair_awb
from cartwake.functions.numbers import to_number
from cartwake.notices import log
from cartwake.operators.columns import (
    cast_decimals_to_double,
    blanks_to_null,
    filter_since,
    union_by_name,
)
from cartwake.operators.grids import rows_under_headers, top_row_headers
from cartwake.operators.keys import prepare_merge_batch
from cartwake.operators.packed_texts import with_texts_packed
from cartwake.plans.shipping.cells import DATE_COLUMNS
from cartwake.plans.shipping.exports import EXPORT_COLUMNS, unify_exports
from cartwake.rules import RuleBook
from cartwake.schemas import ROW_ORDER
from cartwake.session import materialize, new_scratch_path, run_concurrently
from cartwake.settings import DEFAULTS, Settings
from cartwake.sources.catalog import read_table
from cartwake.sources.csv_files import read_records
from cartwake.sources.file_cells import CSV, XLSX, read_cells
from cartwake.sources.folders import file_suffix, land_files, read_folder
from cartwake.sources.published_sheets import read_published_sheets
from cartwake.workspace import Workspace

# Sheet name and header-to-column mapping for published shipment reports.
PUBLISHED_SHEET = "Shipping Companies"
PUBLISHED_HEADERS = {
    "AWB": "awb",
    "Return AWB": "return_awb",
    "OrderID": "order_id",
    "Phone": "phone",
    "Date Shipped": "date_shipped",
    "Status": "status",
    "Status Date": "status_date",
    "Shipping Company": "carrier",
}

_BACKFILL_FOLDERS = "backfill/"


def build_shipment_batch(shipments: DataFrame, settings: Settings) -> DataFrame:
    """Deduplicate unified `shipments` by `awb`, keeping the last row by configured carrier order, file and row."""
    order_by = [
        resolve_by_carrier(settings.carriers.index, settings.carriers),
        *ROW_ORDER,
    ]
    required_columns = ["awb", "carrier", *ROW_ORDER]
    return with_texts_packed(
        shipments, lambda df: prepare_merge_batch(df, "awb", order_by), required_columns
    ).drop(*ROW_ORDER)


def merge_shipments(workspace: Workspace, shipments: DataFrame) -> DataFrame:
    """Upsert unified `shipments` into the shipment table."""
    return workspace.table("stored_shipments").upsert(
        build_shipment_batch(shipments, workspace.settings), ["awb"]
    )


def build_backfill_batch(grid: DataFrame, rules: RuleBook) -> DataFrame:
    """Parse the cell grid of pre-cleaned shipment files into typed records, keeping the last record per `awb`.

    Serial dates are only parsed in workbooks; numbers in CSV files are not treated as dates.
    """
    columns = [*EXPORT_COLUMNS, "reshipping"]
    resolve_header = rules.rule_set("header", "Backfill").label
    records = blanks_to_null(
        rows_under_headers(grid, top_row_headers(grid), columns, resolve_header)
    )
    is_workbook = file_suffix("file_name") == XLSX
    typed = records.withColumns(
        {
            name: coalesce(
                parse_iso_date(name), when(is_workbook, parse_serial_date(name))
            )
            for name in DATE_COLUMNS
        }
        | {
            "attempts": to_number("attempts").cast("bigint"),
            "cod_value": to_number("cod_value"),
        }
    )
    return prepare_merge_batch(typed, "awb", ROW_ORDER).selectExpr(*columns)


def backfill_from_folder(
    workspace: Workspace, folder: str, suffixes: Sequence[str] = (CSV, XLSX)
) -> DataFrame:
    """Upsert the pre-cleaned files in `folder` that match `suffixes` into the shipment table, and return the table.

    Files that yield no records are listed in the `skipped_backfills` table.
    """
    files = read_folder(workspace.spark, folder)
    is_supported = file_suffix("file_name").isin(*suffixes)
    cells = read_cells(files.filter(is_supported))
    skip_reason = (
        when(~is_supported, "unsupported suffix")
        .when(isnull("stored_name"), "no content")
        .alias("reason")
    )
    skipped = union_by_name(
        cells.without_records(),
        files.select("file_id", "file_name", skip_reason).filter("reason IS NOT NULL"),
    )
    _, batch = run_concurrently(
        workspace.spark,
        lambda: workspace.set_aside(
            "skipped_backfills", skipped, "backfill files give no rows"
        ),
        lambda: materialize(
            build_backfill_batch(cells.rows, workspace.rules), "backfill"
        ),
    )
    table = workspace.table("stored_shipments").upsert(batch, ["awb"])
    log.info("backfill loaded %d shipments", batch.count())
    return table


def read_published_shipments(grid: DataFrame, start_date: date) -> DataFrame:
    """Read published shipment reports into a typed DataFrame, starting one month before `start_date`.

    The one-month lookback includes parcels that shipped earlier and were still in transit on `start_date`.
    """
    typed = read_published_sheets(grid, PUBLISHED_SHEET, PUBLISHED_HEADERS).withColumns(
        {name: repair_awb(name) for name in ("awb", "return_awb")}
        | {name: report_date(name) for name in DATE_COLUMNS}
    )
    return filter_since(typed, DATE_COLUMNS, start_date, months_back=1)


def sync_shipments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert the unified carrier rows into the shipment table, keeping the last row per tracking number."""
    workspace = Workspace.trial(spark, data_dir, settings)
    shipments = unify_exports(workspace.feed("carrier_rows"), workspace.rules, settings)
    return cast_decimals_to_double(merge_shipments(workspace, shipments))


def scan_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed CSV exports as text records in file order, regardless of their schema."""
    workspace = Workspace.trial(spark, data_dir)
    files = workspace.feed("export_files").filter(file_suffix("file_name") == CSV)
    cells = read_cells(
        read_folder(spark, land_files(files, new_scratch_path(spark, "csv-exports")))
    )
    workspace.set_aside(
        "skipped_csv_files", cells.without_records(), "CSV files give no rows"
    )
    return read_records(cells.rows)


def backfill_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pre-cleaned CSV files into the shipment table, and report other files in the backfill folders as skipped."""
    workspace = Workspace.trial(spark, data_dir)
    is_candidate = (file_suffix("file_name") == CSV) | col("folder").startswith(
        _BACKFILL_FOLDERS
    )
    folder = land_files(
        workspace.feed("export_files").filter(is_candidate),
        new_scratch_path(spark, "backfills"),
    )
    return cast_decimals_to_double(backfill_from_folder(workspace, folder, [CSV]))


def backfill_from_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pre-cleaned workbooks and CSV files from the office's backfill folders into the shipment table."""
    workspace = Workspace.trial(spark, data_dir)
    files = workspace.feed("office_files").filter(
        col("folder").startswith(_BACKFILL_FOLDERS)
    )
    return cast_decimals_to_double(
        backfill_from_folder(
            workspace, land_files(files, new_scratch_path(spark, "backfills"))
        )
    )


def load_published_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse published all-text shipment reports into a typed DataFrame, repairing their tracking numbers."""
    return read_published_shipments(
        read_table(spark, data_dir, "sheet_rows"), settings.deliveries_from
    )
