import json
import uuid
from datetime import date

import pytest

from cartwake.cli import main
from cartwake.workspace import Workspace
from tests.builders import (
    BOSTA_FILE,
    RULES,
    make_file_rows,
    make_order_node,
    make_page_body,
    collect_sorted_rows,
    make_sheet_grid,
    version,
    make_workbook,
    write_tables,
)


@pytest.fixture
def new_shop(spark, tmp_path) -> Workspace:
    """Return a workspace containing only the lookup rules."""
    data_dir = write_tables(tmp_path / "shop", lookup_rules=RULES)
    return Workspace(spark, data_dir, data_dir)


def test_builds_report_from_raw_workbooks_for_new_shop(new_shop, tmp_path):
    (tmp_path / BOSTA_FILE).write_bytes(
        make_workbook({"S": [["Tracking Number", "Delivery State"], [77, "On hold"]]})
    )
    assert (
        main(
            [
                "shipping-day",
                new_shop.data_dir,
                "--carrier-folder",
                str(tmp_path),
                "--today",
                "2027-02-03",
            ]
        )
        == 0
    )
    assert collect_sorted_rows(
        new_shop.table("stored_shipments").read(), "awb", "status_date"
    ) == [("77", date(2027, 2, 3))]
    assert main(["report", new_shop.data_dir, "shipment_chains"]) == 0
    assert collect_sorted_rows(new_shop.report("shipment_chains").read()) == [
        ("77", "77", "In Progress", "0", "false")
    ]


def test_strips_custom_shop_prefix_from_order_ids(new_shop):
    rows = make_file_rows(
        {"awb": "1", "order_ref": "corner-shop:#7"},
        {"awb": "2", "order_ref": "myshop:8"},
    )
    write_tables(
        new_shop.data_dir,
        carrier_rows=[row | {"file_name": BOSTA_FILE} for row in rows],
    )
    options = ["--shop-prefix", "corner-shop:", "--skip", "reconcile", "publish"]
    assert main(["shipping-day", new_shop.data_dir, *options]) == 0
    assert collect_sorted_rows(
        new_shop.table("stored_shipments").read(), "awb", "order_id"
    ) == [("1", "7"), ("2", "myshop:8")]


def test_load_pages_accepts_start_time_with_utc_offset(new_shop, tmp_path):
    (tmp_path / "page-1.json").write_text(
        make_page_body(make_order_node(version(1, "#1")))
    )
    options = ["--page-folder", str(tmp_path), "--start", "2026-09-01T15:00+03:00"]
    assert main(["load-pages", new_shop.data_dir, *options]) == 0
    assert collect_sorted_rows(
        new_shop.table("stored_orders").read(), "order_id", "created_hour"
    ) == [("1", "15:00")]


def test_builds_order_report_from_edited_sheets(workspace_with):
    sheets = {
        "Shopify Data": [
            ["Created Date", "OrderID", "Final Order Price"],
            ["2026-04-30", "1", "9"],
            ["2026-05-01", " 1", "10.50"],
            ["5/2/2026", "2", "x"],
            ["2026-05-03", "3"],
            ["2026-05-03", "4"],
            ["2020-01-01", "too old"],
        ],
        "Warehouse Shipping": [
            ["OrderID", "Date", "AWB", "Escalation - OPS", "Transit Days"],
            ["1", "2026-05-09", "77", "call", "2.0"],
            ["2", "2026-05-04", "77", "older"],
            ["9", "2026-05-04", "78", "no order"],
            ["2", "2026-05-04", "78"],
        ],
    }
    workspace = workspace_with(published_sheets=make_sheet_grid(*sheets.items()))
    assert (
        main(
            [
                "order-deliveries",
                workspace.data_dir,
                "--output",
                workspace.output_dir,
                "--from-sheets",
            ]
        )
        == 0
    )
    report = workspace.report("order_deliveries").read()
    assert collect_sorted_rows(
        report, "order_id", "awb", "final_price", "transit_days", "escalation"
    ) == [
        ("1", "77", "10.5", "2", "call"),
        ("2", "78", "", "", ""),
        ("3", "", "", "", ""),
        ("4", "", "", "", ""),
    ]


@pytest.mark.parametrize(
    ("job", "result"),
    [
        ("load-orders", "reports/orders"),
        ("export-lines --start 2026-08-01", "reports/flat_orders"),
        ("load-warehouse --fill-down", "warehouse_orders"),
        ("review", "reports/pick_sheet"),
        ("stream shipment-status --files-per-batch 1", "status_board"),
        (
            "report daily_open_backlog --loaded-on 2026-02-01",
            "reports/daily_open_backlog",
        ),
    ],
)
def test_job_commits_result_to_output_directory(spark, odd_data, tmp_path, job, result):
    command, *options = job.split()
    assert main([command, odd_data, *options, "--output", str(tmp_path)]) == 0
    assert (tmp_path / result / "_versions" / "00000001.json").exists()


def test_missing_input_logs_error_and_returns_nonzero_exit_code(new_shop, caplog):
    assert main(["load-warehouse", new_shop.data_dir]) == 1
    assert "transfer_lines is missing" in caplog.text
