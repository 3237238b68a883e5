"""Parse a folder of raw ERP workbooks into transfer lines and sales orders."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    explode,
    lit,
    transform,
)

from cartwake.errors import InputError
from cartwake.functions.dates import serial_time
from cartwake.functions.lookups import collection_literal
from cartwake.functions.text import header_text
from cartwake.notices import describe_rows
from cartwake.operators.columns import union_by_name
from cartwake.operators.grids import rows_under_top_row, top_row_headers
from cartwake.operators.skew import with_membership_flag
from cartwake.plans.warehouse.exports import filter_erp_export_files, newest_exports
from cartwake.rules import RuleSet
from cartwake.schemas import ROW_ORDER, SALES_FIELDS, TRANSFER_FIELDS
from cartwake.session import materialize, new_scratch_path
from cartwake.sources.file_cells import FileCells, read_cells
from cartwake.sources.folders import land_files, read_folder
from cartwake.workspace import Workspace

# Target table, columns and required columns per feed. A workbook missing a required column is rejected.
_TABLES_BY_FEED = {"transfer": "transfer_lines", "sale": "erp_orders"}
_COLUMNS_BY_FEED = {"transfer": list(TRANSFER_FIELDS), "sale": list(SALES_FIELDS)}
_REQUIRED_COLUMNS_BY_FEED = {
    "transfer": ["source_document", "product", "quantity"],
    "sale": ["order_reference"],
}
_TIME_COLUMNS = ("scheduled_date", "order_date")


def select_latest_workbooks(
    files: DataFrame, required_feeds: Sequence[str] = ()
) -> DataFrame:
    """Filter a folder listing to the files selected by `newest_exports`."""
    return files.join(
        newest_exports(files, required_feeds).select("file_id"), "file_id"
    )


def read_erp_workbooks(workspace: Workspace, files: DataFrame) -> dict[str, DataFrame]:
    """Read the ERP exports in a folder listing into the transfer_lines and erp_orders feeds.

    Date serials are converted to timestamp strings; other cells are unchanged. A workbook that is unreadable or lacks
    a required column yields no rows, and is recorded with its rejection reason in the `refused_erp_workbooks` table.
    """
    exports = filter_erp_export_files(files)
    cells = read_cells(exports)
    header_rules = {
        feed: workspace.header_rules.rule_set("header", feed)
        for feed in _TABLES_BY_FEED
    }
    missing_content = exports.filter("stored_name IS NULL").selectExpr(
        "file_id", "file_name", "'no content' AS reason"
    )
    incomplete = (
        _find_incomplete_workbooks(cells, feed, header_rules[feed])
        for feed in _TABLES_BY_FEED
    )
    rejected = materialize(
        union_by_name(missing_content, cells.unreadable(), *incomplete),
        "refused-workbooks",
    )
    workspace.set_aside("refused_erp_workbooks", rejected, "ERP workbooks were refused")
    valid_rows = with_membership_flag(
        cells.rows, rejected.select("file_id"), "is_refused", ["row_no"]
    ).filter("NOT is_refused")
    return {
        name: _grid_to_feed_rows(
            _filter_by_feed(valid_rows, feed),
            _COLUMNS_BY_FEED[feed],
            header_rules[feed],
        )
        for feed, name in _TABLES_BY_FEED.items()
    }


def read_erp_folder(workspace: Workspace, folder: str) -> dict[str, DataFrame]:
    """Read one drop folder into export_files, transfer_lines and erp_orders, using the latest workbook per feed.

    This is the strict reader for jobs that modify a stored table. Each feed contains only the columns present in its
    workbook, so each job can validate its own required columns. An unreadable export raises `InputError`.
    """
    files = read_folder(workspace.spark, folder)
    cells = read_cells(select_latest_workbooks(files))
    feeds = {"export_files": files}
    if read_errors := describe_rows(cells.unreadable()):
        raise InputError(f"ERP exports cannot be read: {read_errors}")
    for feed, name in _TABLES_BY_FEED.items():
        rows = _filter_by_feed(cells.rows, feed)
        header_rules = workspace.header_rules.rule_set("header", feed)
        column_names = (
            top_row_headers(rows)
            .select(explode(_map_column_names(header_rules)))
            .distinct()
        )
        available_columns = {column for (column,) in column_names.collect()}
        feeds[name] = _grid_to_feed_rows(
            rows,
            [
                column
                for column in _COLUMNS_BY_FEED[feed]
                if column in available_columns
            ],
            header_rules,
        )
    return feeds


def _filter_by_feed(df: DataFrame, feed: str) -> DataFrame:
    return filter_erp_export_files(df).filter(col("feed") == feed)


def _map_column_names(header_rules: RuleSet) -> Column:
    return transform(
        coalesce("header", array()), lambda cell: header_rules.label(header_text(cell))
    )


def _find_incomplete_workbooks(
    cells: FileCells, feed: str, header_rules: RuleSet
) -> DataFrame:
    """Return a feed's readable workbooks that lack required columns, with a `reason` listing those columns."""
    readable = _filter_by_feed(cells.files.filter("error IS NULL"), feed).join(
        top_row_headers(cells.rows), "file_id", "left"
    )
    missing_columns = array_join(
        array_except(
            collection_literal(_REQUIRED_COLUMNS_BY_FEED[feed], "array<string>"),
            _map_column_names(header_rules),
        ),
        ", ",
    )
    incomplete = readable.withColumn("missing", missing_columns).filter("missing != ''")
    return incomplete.selectExpr(
        "file_id", "file_name", "'lacks required columns: ' || missing AS reason"
    )


def _grid_to_feed_rows(
    grid: DataFrame, columns: Sequence[str], header_rules: RuleSet
) -> DataFrame:
    timestamp_exprs = {
        name: coalesce(serial_time(name).cast("string"), name)
        for name in _TIME_COLUMNS
        if name in columns
    }
    return (
        rows_under_top_row(grid, columns, header_rules)
        .withColumns(timestamp_exprs)
        .select(*ROW_ORDER, *columns)
    )


def load_erp_folder(workspace: Workspace, folder: str) -> DataFrame:
    """Load all ERP workbooks in `folder`, including superseded ones, into the transfer_lines and erp_orders tables.

    Overwrites both tables and returns their union with a `feed` column.
    """
    feeds = read_erp_workbooks(workspace, read_folder(workspace.spark, folder))
    tables = {
        feed: workspace.table(name).replace(feeds[name])
        for feed, name in _TABLES_BY_FEED.items()
    }
    combined = union_by_name(
        *(df.withColumn("feed", lit(feed)) for feed, df in tables.items())
    )
    return combined.select(*ROW_ORDER, "feed", *(TRANSFER_FIELDS | SALES_FIELDS))


def land_erp_workbooks(workspace: Workspace) -> str:
    """Write the ERP exports from the `office_files` feed to a new scratch folder and return its path."""
    return land_files(
        filter_erp_export_files(workspace.feed("office_files")),
        new_scratch_path(workspace.spark, "erp-workbooks"),
    )


def load_erp_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load transfer lines and sales orders from a folder of raw ERP workbooks."""
    workspace = Workspace.trial(spark, data_dir)
    return load_erp_folder(workspace, land_erp_workbooks(workspace))
