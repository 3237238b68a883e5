"""Tests for folder, workbook, CSV and API page sources. The malformed files are synthetic."""

import csv
import io
import os
import random
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from cartwake.cli import main
from cartwake.errors import InputError, MissingColumnsError, MissingExportError
from cartwake.plans.shipping import sql
from cartwake.plans.shipping.loads import (
    backfill_from_folder,
    backfill_from_workbooks,
    backfill_shipments,
    scan_csv_exports,
)
from cartwake.plans.shipping.sheets import (
    check_headers,
    load_carrier_workbooks,
    load_workbook_folder,
    scan_workbooks,
)
from cartwake.plans.warehouse.consolidation import load_warehouse_orders
from cartwake.plans.warehouse.review import publish_review
from cartwake.plans.warehouse.workbooks import read_erp_folder
from cartwake.sources.file_cells import read_cells
from cartwake.sources.folders import land_files, read_folder
from cartwake.sources.order_pages import page_orders, parse_pages
from tests.builders import (
    ARAMEX_FILE,
    BOSTA_FILE,
    MYLERZ_FILE,
    SALES_FILE,
    TRANSFER_FILE,
    make_table_df,
    listed,
    page,
    make_page_body,
    collect_sorted_rows,
    make_workbook,
)
from tests.compare import assert_same_rows, connect
from tests.odd_tables import WORDS


@pytest.fixture
def drop(tmp_path):
    """Return a function that writes files to a drop folder with increasing modification times."""

    def write_files(files: dict[str, bytes]) -> str:
        folder = tmp_path / "drop folder"
        folder.mkdir()
        for mtime_offset, (name, content) in enumerate(files.items()):
            (folder / name).write_bytes(content)
            os.utime(
                folder / name, (1_000_000 + mtime_offset, 1_000_000 + mtime_offset)
            )
        return str(folder)

    return write_files


def test_read_folder_assigns_ids_by_mtime_and_includes_empty_files(spark, drop):
    files_df = read_folder(
        spark, drop({"z 100%.csv": b"z", "a (1).csv": b"", ".hidden": b"x"})
    )
    cells = read_cells(files_df)
    assert collect_sorted_rows(cells.files, "file_id", "file_name", "row_count") == [
        (1, "z 100%.csv", 1),
        (2, "a (1).csv", 0),
    ]
    assert collect_sorted_rows(cells.rows, "file_id", "cells") == [(1, ["z"])]


def test_large_folder_is_listed_on_executor_and_numbered_across_partitions(
    spark, drop, configure, monkeypatch
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    names = [
        f"{number}.csv" for number in random.Random(1).sample(range(12_000), 12_000)
    ]
    folder = drop(dict.fromkeys(names, b""))
    with monkeypatch.context() as patch:
        patch.setattr(os, "scandir", None)
        files_df = read_folder(spark, folder)
    assert collect_sorted_rows(files_df, "file_id", "file_name") == list(
        enumerate(names, 1)
    )


def test_finds_latest_exports_in_nested_drop_folders(workspace_with, tmp_path):
    workspace = workspace_with()
    root = tmp_path / "erp"
    older_file = TRANSFER_FILE.replace(".xlsx", " (1).xlsx")
    files = [
        older_file,
        TRANSFER_FILE,
        f"~${TRANSFER_FILE}",
        f"north/{older_file}",
        f"south/2026/{SALES_FILE}",
        f".bin/{older_file}",
    ]
    for mtime, name in enumerate(files):
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).touch()
        os.utime(root / name, (mtime, mtime))
    assert (
        main(
            [
                "newest-exports",
                workspace.data_dir,
                str(root),
                "--output",
                workspace.output_dir,
            ]
        )
        == 0
    )
    assert collect_sorted_rows(
        workspace.report("newest_exports").read(),
        "folder",
        "file_name",
        "modified_at",
        "candidates",
    ) == [
        (str(root), TRANSFER_FILE, "1970-01-01 00:00:01", "2"),
        (f"{root}/north", older_file, "1970-01-01 00:00:03", "1"),
        (f"{root}/south/2026", SALES_FILE, "1970-01-01 00:00:04", "1"),
    ]


def test_read_folder_raises_on_missing_folder(spark, tmp_path):
    with pytest.raises(MissingExportError):
        read_folder(spark, str(tmp_path / "nowhere"))


def test_land_files_raises_on_existing_folder(spark, tmp_path):
    with pytest.raises(InputError, match="exists"):
        land_files(make_table_df(spark, "export_files"), str(tmp_path))


def test_workbooks_round_trip_and_unreadable_files_yield_placeholder_row(
    spark, workspace_with, caplog
):
    sheet = [[" a ", None, 46023.5, "", "<&>"], [], [None, "نص\nآخر", None, ""]]
    rich_text_row = '<row><c t="inlineStr"><is><r><t>ab</t></r><r><t>c</t></r><rPh><t>x</t></rPh></is></c></row>'
    sparse_row = '<row r="9"><c r="AB9"><v>1E+3</v></c></row>'
    files = [
        listed(
            1, "shared.XLSX", content=make_workbook({"Data": sheet, "Help": [["no"]]})
        ),
        listed(
            2,
            ARAMEX_FILE,
            content=make_workbook(
                {"Summary": [["no"]], "Detailed Data": sheet}, inline=True
            ),
        ),
        listed(
            3,
            "جرد/_odd: name.xlsx",
            content=make_workbook({"Data": rich_text_row + sparse_row}),
        ),
        listed(4, ARAMEX_FILE, content=make_workbook({"Summary": [["no"]]})),
        listed(5, "cut.xlsx", content=make_workbook({"Data": sheet})[:300]),
        listed(
            6,
            "broken midway.xlsx",
            content=make_workbook({"Data": rich_text_row + "<row>"}),
        ),
        listed(7, "empty.xlsx", content=b""),
        listed(8, "unlanded.xlsx"),
        listed(9, "other.pdf", content=b"x"),
    ]
    grid_df = scan_workbooks(spark, workspace_with(export_files=files).data_dir)
    expected_cells = {1: [" a ", None, "46023.5", None, "<&>"], 3: [None, "نص\nآخر"]}
    assert collect_sorted_rows(grid_df) == [
        *(
            (file_id, row_no, True, row)
            for file_id in (1, 2)
            for row_no, row in expected_cells.items()
        ),
        (3, 1, True, ["abc"]),
        (3, 9, True, [None] * 27 + ["1E+3"]),
        *((file_id, None, False, None) for file_id in (4, 5, 6, 7)),
    ]
    assert "no sheet named 'Detailed Data'" in caplog.text


def test_load_workbook_folder_writes_shipment_file(workspace_with, drop):
    header_rows = [
        ["Report"],
        [],
        ["Status", "Reference\xa0Number ", "x", "Tracking Number", "Reference Number"],
    ]
    footer_rows = [[], ["Total"], ["Printed"]]
    folder = drop(
        {
            MYLERZ_FILE: make_workbook(
                {
                    "S": [
                        *header_rows,
                        ["Undelivered", "#RE_1", "x", 11, "no"],
                        *footer_rows,
                    ]
                }
            ),
            BOSTA_FILE: make_workbook(
                {"S": [["Tracking Number", "Type"], [12, "EXCHANGE_return"]]}
            ),
            ARAMEX_FILE: b"not a workbook",
            "download.xlsx": make_workbook({"S": [["Tracking Number"], [13]]}),
            "mylerz_old.xls": b"legacy",
        }
    )
    workspace = workspace_with()
    shipments_df = load_workbook_folder(workspace, folder)
    assert collect_sorted_rows(
        shipments_df,
        "row_no",
        "awb",
        "order_id",
        "status",
        "shipment_type",
        "flyers_cost",
    ) == [
        (2, "12", None, "In Progress", "Exchange Request", 7),
        (4, "11", "1", "OFR", "Outbound", 0),
    ]
    assert collect_sorted_rows(workspace.report("shipments").read(), "awb") == [
        ("11",),
        ("12",),
    ]
    assert collect_sorted_rows(
        workspace.table("skipped_workbooks").read(), "file_id"
    ) == [(3,), (4,), (5,)]


def test_load_carrier_workbooks_matches_reference_sql(spark, shop_data):
    connection = connect(shop_data)
    connection.register("grid", scan_workbooks(spark, shop_data).toArrow())
    sheets_sql = "SELECT *, 1 AS sheet_no, 'Detailed Data' AS sheet FROM grid JOIN export_files USING (file_id)"
    rows_sql = f"SELECT promoted.*, file_name FROM ({sql.PROMOTED_SHEETS}) promoted JOIN export_files USING (file_id)"
    connection.sql(f"CREATE OR REPLACE VIEW sheet_rows AS {sheets_sql} WHERE readable")
    connection.sql(f"DROP VIEW carrier_rows; CREATE TABLE carrier_rows AS {rows_sql}")
    assert len(connection.table("carrier_rows")) > 0
    assert_same_rows(
        load_carrier_workbooks(spark, shop_data), connection.sql(sql.UNIFIED_SHIPMENTS)
    )


def test_strict_header_check_reports_missing_required_column(spark, rules):
    row = {
        "file_id": 1,
        "sheet_no": 1,
        "row_no": 1,
        "file_name": BOSTA_FILE,
        "sheet": "S",
        "cells": ["Type"],
    }
    with pytest.raises(InputError, match="Tracking Number"):
        check_headers(make_table_df(spark, "sheet_rows", row), rules, strict=True)


def _reference_csv_records(file_id: int, content: bytes) -> list[tuple]:
    csv.field_size_limit(2**30)
    try:
        rows = list(
            filter(
                None,
                csv.reader(
                    io.StringIO(content.decode("utf-8-sig"), newline=""), strict=True
                ),
            )
        )
    except (UnicodeDecodeError, csv.Error):
        return []
    return [
        (
            file_id,
            row_no,
            rows[0],
            [cell or None for cell in (cells + [""] * len(rows[0]))[: len(rows[0])]],
        )
        for row_no, cells in enumerate(rows[1:], 1)
    ]


def test_scan_csv_exports_matches_stdlib_reader(spark, shop_data):
    files = connect(shop_data).sql(
        "SELECT file_id, content FROM export_files WHERE file_name ILIKE '%.csv' ORDER BY 1"
    )
    expected = [
        record
        for file in files.fetchall()
        if file[1]
        for record in _reference_csv_records(*file)
    ]
    assert expected
    assert collect_sorted_rows(scan_csv_exports(spark, shop_data)) == expected


def test_scan_csv_exports_handles_edge_cases(spark, workspace_with, caplog):
    rng, buffer = random.Random(1), io.StringIO()
    cells = [*WORDS, "", " ", '"', ",", "\n\n", "\r"]
    csv.writer(buffer).writerows(
        rng.choices(cells, k=rng.randint(1, 5)) for _ in range(2_500)
    )
    contents = [
        b"\xef\xbb\xbfa,b,c\r\n" + buffer.getvalue().encode(),
        b'\n\na,,a\n\n007,5" nail\n""\n,\nlast',
        b'long\n"' + b'x""\n' * 100_000 + b'"\n',
        *(b"", b"only,header\n", b"a\n\xff\n", b'a\nfine\n"never closed\n'),
    ]
    files = [
        listed(file_id, "backfill.CSV", content=content)
        for file_id, content in enumerate(contents)
    ]
    expected = [
        record
        for file in enumerate(contents)
        for record in _reference_csv_records(*file)
    ]
    assert Counter(record[0] for record in expected) == {0: 2_500, 1: 4, 2: 1}
    assert (
        collect_sorted_rows(
            scan_csv_exports(spark, workspace_with(export_files=files).data_dir)
        )
        == expected
    )
    assert all(
        reason in caplog.text
        for reason in (
            "empty",
            "only a header",
            "not valid UTF-8",
            "ends inside quotes",
        )
    )


def test_scan_csv_exports_splits_only_on_line_feed_and_skips_partly_corrupt_files(
    spark, workspace_with
):
    contents = [b'a,b\nx\ry,"q"r\r\n', b"a\n" + b"fine\n" * 20_000 + b"\xff"]
    files = [
        listed(file_id, "some.csv", content=content)
        for file_id, content in enumerate(contents)
    ]
    assert collect_sorted_rows(
        scan_csv_exports(spark, workspace_with(export_files=files).data_dir), "cells"
    ) == [(["x\ry", "qr"],)]


def test_csv_backfill_logs_skipped_files_in_backfill_folders_only(
    spark, workspace_with, caplog
):
    contents = {
        "a.csv": b"AWB\n1\n",
        "b.txt": b"AWB\n2\n",
        "c.xlsx": make_workbook({"S": [["AWB"], ["3"]]}),
        "d.csv": None,
    }
    files = [
        listed(file_id, name, folder="backfill/a", content=contents[name])
        for file_id, name in enumerate(contents)
    ]
    files.append(listed(9, "elsewhere.txt", content=b"x"))
    assert collect_sorted_rows(
        backfill_shipments(spark, workspace_with(export_files=files).data_dir), "awb"
    ) == [("1",)]
    for name, reason in {
        "b.txt": "unsupported suffix",
        "c.xlsx": "unsupported suffix",
        "d.csv": "no content",
    }.items():
        assert f"file_name='{name}', reason='{reason}'" in caplog.text
    assert "elsewhere" not in caplog.text


def test_workbook_backfill_parses_serial_dates_and_keeps_last_record_per_key(
    spark, workspace_with, caplog
):
    header = ["AWB", "Status", "Date Shipped"]
    first_sheet = [
        header,
        [1, "first", 46023.9],
        [2, "first", " 2026-01-05"],
        [],
        ["3.0", "first", 46024],
    ]
    contents = {
        "a.XLSX": make_workbook({"Data": first_sheet, "More": [header, [9]]}),
        "b.csv": b"AWB,Status,Date Shipped\n3,second,46024\n",
        "no key.xlsx": make_workbook({"Data": [["Status"], ["x"]]}, inline=True),
        "cut.xlsx": make_workbook({"Data": first_sheet})[:200],
    }
    files = [
        listed(file_id, name, folder="backfill/a", content=contents[name])
        for file_id, name in enumerate(contents)
    ]
    files.append(listed(8, "elsewhere.csv", content=b"AWB\n8\n"))
    shipments_df = backfill_from_workbooks(
        spark, workspace_with(office_files=files).data_dir
    )
    expected = [
        ("1", "first", date(2026, 1, 1)),
        ("2", "first", date(2026, 1, 5)),
        ("3", "second", None),
    ]
    assert (
        collect_sorted_rows(shipments_df, "awb", "status", "date_shipped") == expected
        and "cut.xlsx" in caplog.text
    )


def test_backfill_overwrites_all_columns_except_costs(spark, workspace_with):
    existing_rows = [
        {"awb": "1", "status": "Lost", "hub": "giza", "shipping_cost": Decimal(5)}
    ]
    existing_rows.append({"awb": "2", "status": "Lost"})
    earlier_csv = b"AWB,Status\n1,Returned\n3,Returned\n"
    later_csv = b"x,COD Value,AWB,Status,Status,Date Shipped,Number Of attempts\n"
    later_csv += b"x,9,1,first,no\nx,1.5, 1.0 , Delivered,no, 2026-01-02,2.9\nx,,nan,dropped\nx,EGP,4,None,no,1/2/2026,x\n"
    files = [
        listed(2, "a.csv", content=later_csv),
        listed(1, "b.csv", content=earlier_csv),
    ]
    shipments_df = backfill_shipments(
        spark,
        workspace_with(export_files=files, stored_shipments=existing_rows).data_dir,
    )
    assert collect_sorted_rows(
        shipments_df,
        "awb",
        "status",
        "date_shipped",
        "attempts",
        "cod_value",
        "hub",
        "shipping_cost",
    ) == [
        ("1", " Delivered", date(2026, 1, 2), 2, 1.5, None, 5.0),
        ("2", "Lost", None, None, None, None, None),
        ("3", "Returned", None, None, None, None, None),
        ("4", None, None, None, None, None, None),
    ]


def test_backfill_reports_skipped_files_and_is_idempotent(workspace_with, drop, caplog):
    caplog.set_level("INFO", "cartwake")
    workspace = workspace_with()
    folder = drop({"good.csv": b"AWB\n1\n", "empty.csv": b"", "notes.txt": b"AWB\n2\n"})
    assert collect_sorted_rows(
        backfill_from_folder(workspace, folder)
    ) == collect_sorted_rows(backfill_from_folder(workspace, folder))
    skipped = collect_sorted_rows(
        workspace.table("skipped_backfills").read(), "file_name", "reason"
    )
    assert skipped == [("empty.csv", "empty"), ("notes.txt", "unsupported suffix")]
    assert "loaded 1 shipments" in caplog.text


def test_erp_jobs_read_latest_raw_workbooks(workspace_with, drop):
    header = ["Source\xa0Document ", "Scheduled Date", "Product", "Unknown"]
    folder = drop(
        {
            TRANSFER_FILE.replace(").", ") (9)."): make_workbook(
                {"S": [header, ["#stale"]]}
            ),
            TRANSFER_FILE: make_workbook(
                {"S": [header, ["#1", 46023.5, "Kettle"], [None, None, "Lamp"]]}
            ),
            SALES_FILE: make_workbook(
                {"S": [["Phone", "Order Reference"], ["+201000000001", "1"]]}
            ),
            f"~${TRANSFER_FILE}": b"lock",
        }
    )
    workspace = workspace_with()
    workspace = workspace.with_feeds(**read_erp_folder(workspace, folder))
    review_rows = collect_sorted_rows(
        publish_review(workspace),
        "source_document",
        "scheduled_date",
        "product",
        "phone_validation",
    )
    assert review_rows == [("#1", "2026-01-01 12:00:00", "Kettle\nLamp", "Valid")]
    with pytest.raises(MissingColumnsError, match="reference, customer, city"):
        load_warehouse_orders(workspace)


def test_read_erp_folder_raises_on_unreadable_export(workspace_with, drop):
    with pytest.raises(InputError, match="BadZipFile"):
        read_erp_folder(workspace_with(), drop({TRANSFER_FILE: b"cut off"}))


def test_parse_pages_rejects_malformed_json_but_tolerates_field_type_mismatches(spark):
    mistyped_order = {
        "name": "#1",
        "tags": {"no": "list"},
        "lineItems": {"edges": [{"node": {"quantity": "two", "sku": "K1"}}]},
    }
    valid_body = make_page_body(mistyped_order, {"name": "#2"})
    bodies = [
        valid_body,
        valid_body.replace("false", "fals"),
        valid_body.replace('"', "'"),
        valid_body + " x",
        make_page_body(mistyped_order, errors=[]),
    ]
    parsed_df = parse_pages(
        make_table_df(
            spark,
            "order_pages",
            *(page(page_id, body) for page_id, body in enumerate(bodies)),
        )
    )
    failures = [
        failure for _, failure in collect_sorted_rows(parsed_df, "page_id", "failure")
    ]
    assert failures == [None, *["not one complete JSON object"] * 3, "errors: []"]
    orders = collect_sorted_rows(
        page_orders(parsed_df), "order_name", "tags", "line_items.sku"
    )
    assert orders == [("#1", None, ["K1"]), ("#2", None, None)]


def test_order_tags_are_parsed_from_array_or_string(spark):
    cases = [
        (["a, B", None, " نص "], ["a, B", None, " نص "]),
        ("a, B", ["a", "B"]),
        (" ,\xa0نص,,a ,a", ["نص", "a", "a"]),
        ('["a", "b"]', ['["a"', '"b"]']),
        ([7, True], ["7", "true"]),
        ("", []),
        ([], []),
        (None, None),
        (7, None),
    ]
    body = make_page_body(*({"tags": raw_tags} for raw_tags, _ in cases))
    orders_df = page_orders(
        parse_pages(make_table_df(spark, "order_pages", page(1, body)))
    )
    assert collect_sorted_rows(orders_df, "position", "tags") == [
        (position, expected) for position, (_, expected) in enumerate(cases, 1)
    ]
