"""Tests for pick sheets refreshed in place and order sheets with only string columns. All data is synthetic."""

import pytest
from pyspark.sql.functions import expr, lit, split

from cartwake.cli import main
from cartwake.functions.lines import parse_manual_totals
from cartwake.plans.storefront.order_sheets import parse_sheet_lines
from cartwake.plans.storefront.orders import classify_order_tags
from cartwake.streaming.orders import stream_orders
from tests.builders import (
    RULES,
    assert_expression_results,
    make_table_df,
    make_file_rows,
    collect_sorted_rows,
    make_df,
    version,
    make_workbook,
    write_tables,
)
from tests.compare import assert_same_rows


def make_transfer_lines(*lines: tuple[str, str]) -> list[dict]:
    return make_file_rows(
        *({"product": product, "quantity": quantity} for product, quantity in lines)
    )


def test_manual_totals_are_assigned_by_position_or_split_evenly(spark):
    cases = [
        ("A+B+C", "100+50", [100, 50, 0]),
        ("A + B", "1+2+3", [1, 2]),
        ("A+B", "+ +EGP 7.5+-2", [7.5, 2]),
        ("A+B+C", "x+1.2.3+1,250", [0, 0, 1250]),
        ("A+B", "-90 EGP", [45, 45]),
        ("+", None, [0, 0]),
        ("A", " -1e2 ", [-100]),
        ("A", "100+50", [0]),
    ]
    assert_expression_results(
        spark, parse_manual_totals("sku", "total"), "sku string, total string", cases
    )


def test_sheet_lines_match_for_string_and_array_tags(spark, rules):
    rows = [
        ("1", "K1 + X9+", "100+50", " A,,Order Confirmed , a", "desk"),
        ("2", None, None, None, None),
    ]
    sheet_df = make_df(
        spark,
        "order_id string, basket string, total string, tags string, `taken.by` string",
        rows,
    )
    order_fields = ["a", "order confirmed", "a"], "Confirmed", "desk"
    assert collect_sorted_rows(
        parse_sheet_lines(sheet_df.withColumn("SKU", lit("clash")), rules)
    ) == [
        ("1", 1, "K1", "Kettle", 100, True, *order_fields),
        ("1", 2, "X9", "X9", 50, True, *order_fields),
        ("1", 3, None, None, 0, True, *order_fields),
        ("2", 1, None, None, 0, False, [], "No Tag", None),
    ]
    assert_same_rows(
        parse_sheet_lines(sheet_df.withColumn("tags", split("tags", ",")), rules),
        parse_sheet_lines(sheet_df, rules),
    )


def test_order_sheets_command_loads_lines_and_reports_rejected_files(
    workspace_with, tmp_path
):
    workspace = workspace_with()
    folder = tmp_path / "sheets"
    folder.mkdir()
    (folder / "a.csv").write_text(
        'Tags,OrderID,SKU,Item Total\n"test, x",7,K1+L2,30\n,,,\n'
    )
    (folder / "b.xlsx").write_bytes(
        make_workbook({"S": [["OrderID", "SKU", "Item\xa0Total"], [8, "L2", 12.5]]})
    )
    (folder / "c.csv").write_text("OrderID,SKU\n9,K1\n")
    assert (
        main(
            [
                "order-sheets",
                workspace.data_dir,
                str(folder),
                "--output",
                workspace.output_dir,
            ]
        )
        == 0
    )
    assert collect_sorted_rows(
        workspace.table("sheet_order_lines").read(),
        "order_id",
        "sku",
        "item_total",
        "confirmation",
    ) == [
        ("7", "K1", 15, "Test"),
        ("7", "L2", 15, "Test"),
        ("8", "L2", 12.5, "No Tag"),
    ]
    assert collect_sorted_rows(
        workspace.table("refused_order_sheets").read(), "file_name"
    ) == [("c.csv",)]


def test_feed_accepts_tags_as_comma_separated_string(spark, tmp_path):
    versions_df = make_table_df(
        spark, "order_versions", *(version(i, f"#{i}") for i in range(3))
    )
    tags = expr("array('a, B', ' , via Bosta,No Answer', NULL)[version_id]")
    versions_df.withColumn("tags", tags).write.parquet(
        f"{tmp_path}/order_versions.parquet"
    )
    data_dir = write_tables(tmp_path, lookup_rules=RULES)
    assert collect_sorted_rows(classify_order_tags(spark, data_dir)) == [
        ("0", ["a", "b"], "a", "Unknown"),
        ("1", ["via bosta", "no answer"], "No Answer", "Bosta"),
        ("2", [], "No Tag", "Unknown"),
    ]
    assert collect_sorted_rows(stream_orders(spark, data_dir), "confirmation") == [
        ("No Answer",),
        ("No Tag",),
        ("a",),
    ]
