"""End-to-end job tests on small handwritten datasets, covering outputs, validation, logging and reruns."""

import re
from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from cartwake.errors import (
    DuplicateKeysError,
    InputError,
    MissingColumnsError,
    MissingExportError,
)
from cartwake.plans.deliveries.reconciliation import (
    join_orders_to_deliveries,
    reconcile,
)
from cartwake.plans.deliveries.runs import Stages, run_full_refresh, run_shipping_day
from cartwake.plans.insights.orders import three_way_order_match
from cartwake.plans.shipping.exports import (
    clean_bosta_export,
    inspect_exports,
    write_shipment_file,
)
from cartwake.plans.storefront.loads import load_order_versions, load_pages
from cartwake.plans.storefront.snapshot import export_flat_lines, rebuild_line_table
from cartwake.plans.warehouse.consolidation import (
    consolidate_orders,
    load_warehouse_orders,
)
from cartwake.plans.warehouse.exports import newest_exports, find_duplicate_sales
from cartwake.settings import DEFAULTS
from tests.builders import (
    BOSTA_FILE,
    NOON,
    TRANSFER_FILE,
    make_table_df,
    listed,
    make_file_rows,
    make_order_node,
    page,
    make_page_body,
    collect_sorted_rows,
    make_df,
    version,
    write_tables,
)

FEEDS = {
    "order_versions": [
        version(1, "#1", line_items=[{"sku": "K1", "quantity": 2, "unit_price": "100"}])
    ],
    "transfer_lines": make_file_rows(
        {
            "source_document": "#1",
            "reference": "77",
            "scheduled_date": "2026-09-02 10:00:00",
            "product": "Kettle",
        }
    ),
    "carrier_rows": make_file_rows(
        {"awb": "77.0", "status": "Teleported", "date_shipped": "09-02-2026"},
        {
            "awb": "77",
            "status": "Delivered",
            "date_shipped": "09-02-2026",
            "status_date": "09-07-2026",
        },
        {"awb": "78", "file_name": "download.xlsx"},
        file_name=BOSTA_FILE,
    ),
    "stored_shipments": [
        {"awb": "77", "status": "In Progress"},
        {"awb": "70", "date_shipped": date(2026, 9, 9)},
    ],
}
TRANSFER_EXPORT = [listed(1, TRANSFER_FILE)]


def snapshot_files(folder: str) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


class TestRuns:
    def test_full_refresh_publishes_only_after_all_loads_succeed_and_is_retryable(
        self, workspace_with
    ):
        workspace = workspace_with(**FEEDS)
        with pytest.raises(MissingExportError, match="transfer"):
            run_full_refresh(workspace, orders_start=NOON)
        assert (
            workspace.report("deliveries").folder() is None
            and workspace.report("order_deliveries").folder() is None
        )

        write_tables(workspace.data_dir, export_files=TRANSFER_EXPORT)
        input_snapshot = snapshot_files(workspace.data_dir)
        report_df = run_full_refresh(workspace)
        assert collect_sorted_rows(
            report_df,
            "order_id",
            "awb",
            "final_price",
            "product",
            "transit_days",
            "delivery_class",
        ) == [
            (None, "70", None, None, None, None),
            ("1", "77", 200, "Kettle", 4, "Delayed"),
        ]
        published_df = workspace.report("order_deliveries").read()
        assert collect_sorted_rows(published_df, "order_id", "created_date") == [
            ("", ""),
            ("1", "2026-09-01"),
        ]
        assert snapshot_files(workspace.data_dir) == input_snapshot

    def test_shipping_day_logs_stages_and_is_idempotent(self, workspace_with, caplog):
        caplog.set_level("INFO", "cartwake")
        workspace = workspace_with(**FEEDS)
        for _ in range(2):
            run_shipping_day(workspace)
            published_rows = collect_sorted_rows(
                workspace.report("deliveries").read(),
                "position",
                "awb",
                "status",
                "shipping_cost",
            )
            assert published_rows == [
                ("1", "70", "", "0"),
                ("2", "77", "Delivered", "7"),
            ]
        expected_messages = (
            "download.xlsx",
            "Teleported",
            "{'Bosta': 2}",
            "clean: 2",
            "merge: 2",
            "reconcile: 2",
            "publish: 2",
        )
        assert all(message in caplog.text for message in expected_messages)

    def test_stages_can_be_skipped_unless_required_downstream(self, workspace_with):
        workspace = workspace_with(**FEEDS)
        assert collect_sorted_rows(
            run_shipping_day(
                workspace, Stages(clean=False, merge=False, publish=False)
            ),
            "awb",
        ) == [("70",)]
        assert workspace.report("deliveries").folder() is None
        for disabled_stage in ("clean", "reconcile"):
            with pytest.raises(InputError):
                Stages(**{disabled_stage: False})

    def test_reports_all_unknown_statuses(self, spark, workspace_with, caplog):
        rows = make_file_rows(
            *({"status": f"new {number}"} for number in range(70)), file_name=BOSTA_FILE
        )
        workspace = workspace_with(carrier_rows=rows)
        inspect_exports(workspace, workspace.feed("carrier_rows"))
        assert workspace.table("unknown_statuses").read().count() == 70
        clean_bosta_export(spark, workspace.data_dir)
        table_path, scratch_path = re.findall(
            "all 70 are in (.*)", "\n".join(caplog.messages)
        )
        assert (
            table_path.endswith("unknown_statuses")
            and spark.read.parquet(scratch_path).count() == 70
        )

    def test_no_shipment_file_is_written_without_carrier_rows(self, workspace_with):
        workspace = workspace_with(carrier_rows=FEEDS["carrier_rows"][2:])
        assert write_shipment_file(workspace, workspace.feed("carrier_rows")).isEmpty()
        assert workspace.report("shipments").folder() is None


class TestReconciliation:
    def test_requires_only_awb_column(self, spark):
        rows_without_awb = [("", NOON, "a"), (None, NOON, "b")]
        warehouse_df = make_df(
            spark,
            "awb string, scheduled_at timestamp_ntz, city string",
            rows_without_awb,
        )
        shipments_df = make_df(
            spark, "awb string, date_shipped date", [("", NOON.date())]
        )
        assert collect_sorted_rows(
            reconcile(warehouse_df, shipments_df, DEFAULTS),
            "awb",
            "city",
            "data_source",
        ) == [
            (None, "a", "Warehouse Only"),
            (None, "b", "Warehouse Only"),
            ("", None, "Shipping"),
        ]
        with pytest.raises(MissingColumnsError, match="stored_shipments.*awb"):
            reconcile(warehouse_df, shipments_df.drop("awb"), DEFAULTS)

    def test_order_delivery_join_null_fills_missing_columns_and_keeps_extra_columns(
        self, spark
    ):
        orders_df = make_df(
            spark, "order_id string, created_date date", [("1", NOON.date())]
        )
        deliveries_df = make_df(
            spark,
            "order_id string, report_date date, escalation string",
            [("1", NOON.date(), "call")],
        )
        joined_df = join_orders_to_deliveries(orders_df, deliveries_df, DEFAULTS)
        assert collect_sorted_rows(joined_df, "order_id", "status", "escalation") == [
            ("1", None, "call")
        ]


class TestStorefront:
    def test_line_table_prices_items_splits_bundles_and_includes_order_columns(
        self, workspace_with
    ):
        items = [
            {"sku": "K1 + X9", "name": "Set", "quantity": 2, "unit_price": "150"},
            {"sku": "L2", "quantity": 5, "current_quantity": 1, "unit_price": "50"},
            {"sku": "gone", "quantity": 1, "current_quantity": 0, "unit_price": "999"},
        ]
        charges = {"shipping_price": "30", "total_discounts": "20"}
        versions = [
            version(
                1, "#1", line_items=items, fulfillment_status="FULFILLED", **charges
            ),
            version(
                2,
                "#2",
                line_items=items[2:],
                financial_status="REFUNDED",
                total_discounts="400",
            ),
        ]
        lines_df = rebuild_line_table(workspace_with(order_versions=versions * 2))
        assert collect_sorted_rows(
            lines_df,
            "order_id",
            "position",
            "product",
            "item_total",
            "final_price",
            "item_fulfillment",
        ) == [
            ("1", 1, "Lamp", 50, 360, "fulfilled"),
            ("1", 2, "Kettle", 150, 360, "fulfilled"),
            ("1", 3, "Set", 150, 360, "fulfilled"),
            ("2", 1, "REFUNDED_ORDER", 0, 0, "unfulfilled"),
        ]

    def test_export_can_filter_by_created_at(self, workspace_with):
        versions = [
            version(1, "#1", tags=["a", "b"]),
            version(2, "#2", created_at=NOON - timedelta(days=1)),
        ]
        workspace = workspace_with(order_versions=versions)
        export_flat_lines(workspace, NOON, applies_to="created_at")
        assert collect_sorted_rows(
            workspace.report("flat_orders").read(), "order_id", "tags"
        ) == [("1", "a|b")]

    def test_incremental_load_resumes_from_bookmark_and_is_visible_to_queries(
        self, spark, workspace_with
    ):
        workspace = workspace_with(order_versions=[version(1, "#1", source_name="web")])
        workspace = replace(workspace, output_dir=workspace.data_dir)
        with pytest.raises(InputError, match="start"):
            load_order_versions(workspace)
        load_order_versions(workspace, start=datetime(2026, 1, 1))

        late_versions = [
            version(
                minutes, f"#{minutes}", updated_at=NOON - timedelta(minutes=minutes)
            )
            for minutes in (5, 6)
        ]
        write_tables(
            workspace.data_dir, order_versions=[*late_versions, version(9, "#1")]
        )
        load_result = load_order_versions(workspace)
        assert load_result.start == NOON - timedelta(minutes=5)
        actions = collect_sorted_rows(
            load_result.with_actions, "order_id", "source_name", "action"
        )
        assert actions == [("1", None, "updated"), ("5", None, "inserted")]
        assert collect_sorted_rows(
            three_way_order_match(spark, workspace.data_dir), "order_id"
        ) == [("1",), ("5",)]

    def test_load_pages_quarantines_failed_pages_and_keeps_newer_stored_orders(
        self, workspace_with
    ):
        nodes = [
            make_order_node(version(0, name, source_name="page"))
            for name in ("#1", "#2", "#3")
        ]
        pages = [
            page(1, make_page_body(*nodes[:2])),
            page(2, make_page_body(nodes[2], errors="busy")),
        ]
        pages.append(page(3, None, http_status=502))
        existing_rows = [
            {
                "order_id": "1",
                "updated_at": NOON + timedelta(seconds=1),
                "source_name": "stored",
            }
        ]
        workspace = workspace_with(order_pages=pages, stored_orders=existing_rows)
        assert collect_sorted_rows(
            load_pages(workspace, NOON).after, "order_id", "source_name"
        ) == [("1", "stored"), ("2", "page")]
        reasons = collect_sorted_rows(
            workspace.table("failed_pages").read(), "page_id", "reason"
        )
        assert reasons == [(2, "errors: busy"), (3, "HTTP status 502")]


class TestWarehouse:
    @pytest.mark.parametrize("small_rows", [1, 1000])
    def test_consolidation_deduplicates_equal_quantities(self, spark, small_rows):
        line_values = [
            ("1", "A", "1"),
            ("1", "B", "5"),
            ("1", "A", "1.0"),
            ("2", "B", "2"),
            ("2", "A", "2"),
        ]
        rows = [
            {"source_document": order_id, "product": product, "quantity": quantity}
            for order_id, product, quantity in line_values
        ]
        lines_df = make_table_df(
            spark,
            "transfer_lines",
            *make_file_rows(*rows, {"source_document": " ", "quantity": "x"}, city="c"),
        )
        assert collect_sorted_rows(
            consolidate_orders(lines_df, small_rows),
            "order_id",
            "product",
            "quantity",
            "city",
        ) == [
            (None, None, "0", "c"),
            ("1", "A, B", "2, 5", "c"),
            ("2", "B, A", "2", "c"),
        ]

    @pytest.mark.parametrize(
        ("fill", "products"), [(False, "Kettle"), (True, "Kettle, Lamp")]
    )
    def test_loads_continuation_lines_only_with_forward_fill(
        self, workspace_with, fill, products
    ):
        lines = make_file_rows(
            {"source_document": "#1.0", "product": "Kettle"}, {"product": "Lamp"}
        )
        workspace = workspace_with(transfer_lines=lines, export_files=TRANSFER_EXPORT)
        assert collect_sorted_rows(
            load_warehouse_orders(workspace, fill), "order_id", "product"
        ) == [("1", products)]

    def test_missing_export_error_includes_feed_name(self, spark):
        with pytest.raises(MissingExportError, match="feed: sale$"):
            newest_exports(
                make_table_df(spark, "export_files", *TRANSFER_EXPORT),
                ["transfer", "sale"],
            )

    def test_strict_mode_raises_on_duplicate_sales_keys(self, spark):
        sales_df = make_table_df(
            spark,
            "erp_orders",
            *make_file_rows({"order_reference": "#S1"}, {"order_reference": " S1"}),
        )
        with pytest.raises(DuplicateKeysError, match="S1"):
            find_duplicate_sales(sales_df, strict=True)
