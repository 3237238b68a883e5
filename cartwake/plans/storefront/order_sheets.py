"""Ingest orders that arrive in all-text spreadsheets rather than through the API, such as phone orders.

Each row is one order, with `basket` formatted as `A + B`, `total` as `150` or `100 + 50`, and `tags` as `a, b`.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, coalesce, col, lit, posexplode

from cartwake.functions.classifiers import lookup_catalogue_name
from cartwake.functions.lines import bundle_parts, is_bundle, parse_manual_totals
from cartwake.functions.text import header_text
from cartwake.operators.columns import (
    quoted,
    require_columns,
    union_by_name,
    unique_column_name,
)
from cartwake.operators.grids import rows_under_top_row, top_row_headers, with_positions
from cartwake.operators.skew import with_membership_flag
from cartwake.plans.storefront.orders import with_confirmation
from cartwake.rules import Rule, RuleBook, RuleSet
from cartwake.schemas import ROW_ORDER
from cartwake.session import materialize
from cartwake.sources.file_cells import read_cells
from cartwake.sources.folders import read_folder
from cartwake.workspace import Workspace

# Maps order sheet headers to column names. Only Tags is optional.
HEADERS = {
    "OrderID": "order_id",
    "SKU": "basket",
    "Item Total": "total",
    "Tags": "tags",
}
_LINE_COLUMNS = (
    "order_id",
    "position",
    "sku",
    "product",
    "item_total",
    "is_bundle",
    "tags",
    "confirmation",
)


def parse_sheet_lines(sheet: DataFrame, rules: RuleBook) -> DataFrame:
    """Explode each row's basket into one priced line per item, including empty items. Requires no shuffle.

    `tags` may be an array or a comma-separated string. Null cells are treated as empty.
    Extra columns are passed through to every line.
    """
    require_columns(sheet, HEADERS.values(), "the order sheet")
    extra_columns = [
        quoted(name)
        for name in sheet.columns
        if name.lower() not in (*HEADERS.values(), *_LINE_COLUMNS)
    ]
    basket = coalesce("basket", lit(""))
    pos_col = unique_column_name(sheet, "place")
    item_col = unique_column_name(sheet, "piece")
    items = arrays_zip(
        bundle_parts(basket).alias("sku"),
        parse_manual_totals(basket, "total").alias("total"),
    )
    sku = col(item_col)["sku"]
    derived_columns = {
        "position": col(pos_col).cast("bigint") + 1,
        "sku": sku,
        "product": lookup_catalogue_name(sku, sku, rules),
        "item_total": col(item_col)["total"],
    }
    orders = with_confirmation(sheet, rules).withColumn("is_bundle", is_bundle(basket))
    return (
        orders.select("*", posexplode(items).alias(pos_col, item_col))
        .withColumns(derived_columns)
        .select(*_LINE_COLUMNS, *extra_columns)
    )


def load_order_sheets(workspace: Workspace, folder: str) -> DataFrame:
    """Overwrite the `sheet_order_lines` table with order lines parsed from the workbooks and CSV files in `folder`.

    Files that are unreadable or missing a required column are skipped and recorded in `refused_order_sheets`.
    """
    cells = read_cells(read_folder(workspace.spark, folder))
    columns = list(HEADERS.values())
    header_rules = RuleSet(Rule(header, name) for header, name in HEADERS.items())
    layouts = with_positions(
        top_row_headers(cells.rows),
        columns[:-1],
        lambda cell: header_rules.label(header_text(cell)),
    )
    valid_files = layouts.filter("array_min(positions) > 0").select("file_id")
    invalid_files = cells.files.filter("error IS NULL").join(
        valid_files, "file_id", "left_anti"
    )
    reason = lit(f"needs the columns {', '.join(list(HEADERS)[:-1])}").alias("reason")
    rejected = materialize(
        union_by_name(
            cells.unreadable(), invalid_files.select("file_id", "file_name", reason)
        ),
        "refused",
    )
    workspace.set_aside("refused_order_sheets", rejected, "order sheets were refused")

    grid = with_membership_flag(
        cells.rows, rejected.select("file_id"), "is_refused", ["row_no"]
    ).filter("NOT is_refused")
    orders = (
        rows_under_top_row(grid, columns, header_rules)
        .select(*ROW_ORDER, *columns)
        .dropna("all", subset=columns)
    )
    return workspace.table("sheet_order_lines").replace(
        parse_sheet_lines(orders, workspace.rules)
    )
