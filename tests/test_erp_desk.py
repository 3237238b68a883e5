"""Test building the review and pick sheets from raw ERP workbooks and preserving manual edits across runs.

All notes and workbooks, including the corrupt ones, are synthetic test data.
"""

import csv
from pathlib import Path

import pytest

from cartwake.errors import InputError, MissingExportError
from cartwake.plans.warehouse import sql
from cartwake.plans.warehouse.desk import (
    collect_sheet_notes,
    erp_daily_run,
    run_daily_erp_pipeline,
)
from cartwake.plans.warehouse.workbooks import land_erp_workbooks, load_erp_workbooks
from tests.builders import (
    SALES_FILE,
    TRANSFER_FILE,
    listed,
    collect_sorted_rows,
    make_sheet_grid,
    make_workbook,
)
from tests.compare import assert_same_rows, connect

TRANSFER_HEADER = ["Source\xa0Document ", "Product", "Qty", "Scheduled Date", "Product"]
TRANSFERS_WORKBOOK = make_workbook(
    {
        "S": [
            TRANSFER_HEADER,
            ["#1", "Kettle", 2],
            [None, "Lamp", 1],
            ["#2", "Kettle", 3],
        ]
    }
)
SALES_WORKBOOK = make_workbook(
    {"S": [["Order Reference", "Phone"], ["1", "+201000000001"]]}
)


def list_published_files(workspace, report_name: str) -> list[Path]:
    return sorted(
        Path(workspace.report(report_name).folder().removeprefix("file:")).glob("*.csv")
    )


def read_csv_rows(path: Path) -> list[list[str]]:
    return list(csv.reader(path.read_text().splitlines(keepends=True)))


def read_published_rows(workspace, report_name: str) -> list[list[str]]:
    return [
        row
        for path in list_published_files(workspace, report_name)
        for row in read_csv_rows(path)[1:]
    ]


def edit_published_row(
    workspace, report_name: str, row_key: str, start_column: int, *values: str
) -> None:
    for path in list_published_files(workspace, report_name):
        rows = read_csv_rows(path)
        with path.open("w", newline="") as csv_file:
            csv.writer(csv_file).writerows(
                [*row[:start_column], *values] if row[0] == row_key else row
                for row in rows
            )


def test_loads_valid_workbooks_and_logs_rejection_reasons(
    spark, workspace_with, caplog
):
    raw_dates = [46023.5, "46023.00015625", 100_000, " 3/8/2026"]
    sheet_rows = [
        TRANSFER_HEADER,
        *([" #1", "Kettle", 2.5, raw_date, "second"] for raw_date in raw_dates),
        [],
        [*[None] * 5, "stray"],
    ]
    files = [
        listed(
            1,
            TRANSFER_FILE,
            content=make_workbook({"S": sheet_rows, "Help": [["x"], ["y"]]}),
        ),
        listed(2, SALES_FILE, content=SALES_WORKBOOK),
        listed(
            3,
            TRANSFER_FILE,
            content=make_workbook({"S": [["Source Document"], ["#3"]]}),
        ),
        listed(
            4,
            SALES_FILE,
            content=make_workbook({"S": [[], ["Order Reference"], ["4"]]}),
        ),
        listed(5, SALES_FILE, content=SALES_WORKBOOK[:100]),
        listed(6, SALES_FILE),
        listed(7, f"~${SALES_FILE}", content=SALES_WORKBOOK),
    ]
    result = load_erp_workbooks(spark, workspace_with(office_files=files).data_dir)
    assert collect_sorted_rows(
        result,
        "file_id",
        "row_no",
        "feed",
        "source_document",
        "product",
        "scheduled_date",
        "phone",
    ) == [
        (1, 2, "transfer", " #1", "Kettle", "2026-01-01 12:00:00", None),
        (1, 3, "transfer", " #1", "Kettle", "2026-01-01 00:00:14", None),
        (1, 4, "transfer", " #1", "Kettle", "100000", None),
        (1, 5, "transfer", " #1", "Kettle", " 3/8/2026", None),
        (1, 7, "transfer", None, None, None, None),
        (2, 2, "sale", None, None, None, "+201000000001"),
    ]
    rejection_reasons = (
        "columns: product, quantity",
        "columns: order_reference",
        "BadZipFile",
        "no content",
    )
    assert all(reason in caplog.text for reason in rejection_reasons)


def test_reads_notes_verbatim_by_header_or_position(spark, workspace_with):
    grid = make_sheet_grid(
        (
            "review",
            [
                ["Revision Completed", " Source Document"],
                [" done", "#1"],
                ["", None],
                ["nan"],
            ],
        ),
        ("review", [None, ["no header", "#2"]]),
        (
            "pick",
            [
                ["Note", "Product"],
                ["Kettle", "2", "", "", "shelf 4", ""],
                [None, None, "lost?", ""],
            ],
        ),
        ("Pick", [["x"], ["y"]]),
    )
    assert collect_sorted_rows(
        collect_sheet_notes(spark, workspace_with(published_sheets=grid).data_dir)
    ) == [
        (1, 1, 2, 1, "review", "#1", None, " done", None),
        (1, 1, 4, 2, "review", None, None, "nan", None),
        (2, 1, 2, 3, "review", None, None, None, None),
        (3, 1, 2, 4, "pick", "Kettle", "2", None, [None, "shelf 4"]),
        (3, 1, 3, 5, "pick", None, None, "lost?", None),
    ]


def test_preserves_manual_sheet_edits_across_runs(workspace_with):
    headers = ["Product", "Qty", "Notes", "", "Shelf"]
    workspace = workspace_with(
        office_files=[
            listed(1, TRANSFER_FILE, content=TRANSFERS_WORKBOOK),
            listed(2, SALES_FILE, content=SALES_WORKBOOK),
        ],
        published_sheets=make_sheet_grid(
            ("review", [["Source Document", "Revision Completed"], ["#1", "old mark"]]),
            (
                "pick",
                [
                    headers,
                    ["Gone", "9", "two\nlines", None, "far right"],
                    [None, None, "no product"],
                ],
            ),
        ),
    )
    landing_dir = land_erp_workbooks(workspace)
    run_daily_erp_pipeline(workspace, landing_dir)
    assert read_csv_rows(list_published_files(workspace, "pick_sheet")[0])[0] == headers
    edit_published_row(workspace, "pick_sheet", "Product", 5, "", "Notes", " by, whom ")
    edit_published_row(workspace, "review", "#2", -1, 'checked, "twice"')
    edit_published_row(
        workspace, "pick_sheet", "Lamp", 1, "77", "fragile", "top shelf", ""
    )

    run_daily_erp_pipeline(workspace, landing_dir)
    assert read_csv_rows(list_published_files(workspace, "pick_sheet")[0])[0] == [
        *headers,
        "",
        "Notes",
        " by, whom ",
    ]
    review_notes = {row[0]: row[-1] for row in read_published_rows(workspace, "review")}
    assert review_notes == {"#1": "old mark", "#2": 'checked, "twice"'}
    rows = read_published_rows(workspace, "pick_sheet")
    assert [row[5:] for row in rows] == [["", "", ""]] * 5
    assert [row[:5] for row in rows] == [
        ["Gone", "", "two\nlines", "", "far right"],
        ["", "", "no product", "", ""],
        ["Kettle", "5", "", "", ""],
        ["Lamp", "1", "fragile", "top shelf", ""],
        ["Total", "6", "", "", ""],
    ]

    list_published_files(workspace, "review")[0].write_bytes(b'saved "badly\xff')
    with pytest.raises(InputError, match="notes would be lost"):
        run_daily_erp_pipeline(workspace, landing_dir)


def test_daily_run_raises_when_feed_has_no_workbook(spark, workspace_with):
    with pytest.raises(MissingExportError, match="sale"):
        erp_daily_run(
            spark,
            workspace_with(
                office_files=[listed(1, TRANSFER_FILE, content=TRANSFERS_WORKBOOK)]
            ).data_dir,
        )


def test_daily_run_matches_reference_sql_for_review_and_pick_sheet(spark, shop_data):
    connection = connect(shop_data)
    connection.register("loaded", load_erp_workbooks(spark, shop_data).toArrow())
    connection.register("notes", collect_sheet_notes(spark, shop_data).toArrow())
    table_sources = {"export_files": "office_files", "report_notes": "notes"}
    table_sources |= {
        "transfer_lines": "loaded WHERE feed = 'transfer'",
        "erp_orders": "loaded WHERE feed = 'sale'",
    }
    for table_name, source_sql in table_sources.items():
        columns = ", ".join(connection.table(table_name).columns)
        connection.sql(
            f"DROP VIEW {table_name}; CREATE TABLE {table_name} AS SELECT {columns} FROM {source_sql}"
        )
    sheets = erp_daily_run(spark, shop_data)
    expected_review = connection.sql(sql.REVIEW)
    assert_same_rows(
        sheets.filter("sheet = 'review'").select(*expected_review.columns),
        expected_review,
    )
    pick_sheet = sheets.filter("sheet = 'pick'").selectExpr(
        "note_id", "product", "pick_quantity AS quantity", "note"
    )
    assert_same_rows(pick_sheet, connection.sql(sql.PICK_SHEET))


def test_does_not_fall_back_to_older_workbook_when_latest_is_rejected(
    spark, workspace_with
):
    files = [
        listed(1, TRANSFER_FILE, content=TRANSFERS_WORKBOOK),
        listed(2, TRANSFER_FILE),
        listed(3, SALES_FILE, content=b""),
    ]
    sheets = erp_daily_run(spark, workspace_with(office_files=files).data_dir)
    assert collect_sorted_rows(sheets, "sheet", "product", "pick_quantity") == [
        ("pick", "Total", 0)
    ]
