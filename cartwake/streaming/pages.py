"""Streaming jobs for raw API pages, read from the `order_pages` feed or directly from a landing folder.

Pages are keyed by id. Each order row records its source page and position, so ties between versions are broken
deterministically, regardless of which batches they arrive in.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cartwake.notices import warn_if_any_rows
from cartwake.operators.columns import (
    cast_decimals_to_double,
    conform_to_schema,
    union_by_name,
)
from cartwake.operators.keys import deduplicate_by_key
from cartwake.plans.storefront.orders import get_latest_versions
from cartwake.plans.storefront.pages import PAGE_SORT_COLUMNS, materialize_parsed_pages
from cartwake.plans.storefront.snapshot import order_rows
from cartwake.schemas import LONG, STORED_ORDERS, build_struct
from cartwake.session import materialize, new_scratch_path, run_concurrently
from cartwake.settings import DEFAULTS, Settings
from cartwake.sources.order_pages import failed_pages, page_orders, parse_pages
from cartwake.sources.page_files import list_empty_pages, land_pages, read_page_stream
from cartwake.streaming.runner import AVAILABLE_NOW, Pace, read_feed_stream, run_stream
from cartwake.workspace import Workspace

QUARANTINE_TABLE = "quarantined_pages"
_VERSION_ORDER_COLUMNS = ["updated_at", *PAGE_SORT_COLUMNS]


def _quarantine_failed_pages(workspace: Workspace, failures: DataFrame) -> None:
    """Add failed pages to the quarantine table and warn about them, skipping any that are already quarantined."""
    table = workspace.table(QUARANTINE_TABLE)
    new_failures = deduplicate_by_key(
        failures, ["page_id"], ["fetched_at", "reason", "body"]
    )
    if current_version := table.current().number:
        new_failures = new_failures.join(
            table.read().select("page_id"), "page_id", "left_anti"
        )
    new_failures = materialize(new_failures, "failed-pages")
    if not current_version or not new_failures.isEmpty():
        table.upsert(new_failures, ["page_id"])
        warn_if_any_rows(
            new_failures.select("page_id", "reason"),
            "pages failed",
            f"{workspace.output_dir}/{QUARANTINE_TABLE}",
        )


def _run_page_stream(
    workspace: Workspace,
    table_name: str,
    upsert_orders: Callable[[Workspace, DataFrame], object],
    pace: Pace,
    folder: str | None,
    checkpoint_dir: str | None,
) -> DataFrame:
    """Pass the latest version of each order in a batch's valid pages to `upsert_orders`, and quarantine failed pages."""

    def process_batch(batch_workspace: Workspace, pages: DataFrame) -> None:
        parsed_pages = materialize_parsed_pages(pages)
        empty_pages = (
            [parse_pages(list_empty_pages(pages.sparkSession, folder))]
            if folder
            else []
        )
        orders = get_latest_versions(
            page_orders(parsed_pages).filter("updated_at IS NOT NULL"),
            PAGE_SORT_COLUMNS,
        )
        run_concurrently(
            pages.sparkSession,
            lambda: _quarantine_failed_pages(
                batch_workspace, failed_pages(union_by_name(parsed_pages, *empty_pages))
            ),
            lambda: upsert_orders(batch_workspace, orders),
        )

    if folder is None:
        return run_stream(
            workspace,
            table_name,
            read_feed_stream(workspace, "order_pages", pace),
            process_batch,
            pace,
            checkpoint_dir,
        )
    stream = read_page_stream(workspace.spark, folder, pace.files_per_batch)
    checkpoint_dir = (
        checkpoint_dir or f"{workspace.output_dir}/progress/{table_name}-from-folder"
    )
    return run_stream(
        workspace, table_name, stream, process_batch, pace, checkpoint_dir
    )


def follow_order_pages(
    workspace: Workspace, pace: Pace = AVAILABLE_NOW, folder: str | None = None
) -> DataFrame:
    """Maintain each order's latest state in `live_page_orders`, and write failed pages to `quarantined_pages`.

    Pages are read from the raw files in `folder` if given, otherwise from the feed.
    """

    def upsert_orders(batch_workspace: Workspace, orders: DataFrame) -> None:
        states = orders.selectExpr(
            "order_id",
            *PAGE_SORT_COLUMNS,
            "updated_at",
            "cancelled_at",
            "fulfillment_status",
            "financial_status",
            "total_price",
            "bigint(zeroifnull(array_size(line_items))) AS line_count",
        )
        batch_workspace.table("live_page_orders").upsert(
            states, ["order_id"], newer_by=_VERSION_ORDER_COLUMNS
        )

    return _run_page_stream(
        workspace, "live_page_orders", upsert_orders, pace, folder, None
    )


def run_live_storefront(
    workspace: Workspace,
    folder: str,
    table_name: str = "stored_orders",
    checkpoint_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Stream raw pages from `folder` into the order table `table_name`, and return the table.

    Each page is read once, with progress tracked in `checkpoint_dir`. Each batch is upserted atomically and replaces an
    order's entire row unless the existing row is newer, so arrival order, restarts and duplicate pages do not affect
    the result. The table gains `page_id` and `position` columns, which are null for rows from other loads. Each failed
    page is written to `quarantined_pages` once, with its failure reason.
    """

    def upsert_orders(batch_workspace: Workspace, orders: DataFrame) -> None:
        rows = order_rows(
            orders, batch_workspace.rules, batch_workspace.settings, *PAGE_SORT_COLUMNS
        )
        batch_workspace.table(table_name).upsert(
            rows,
            ["order_id"],
            newer_by=_VERSION_ORDER_COLUMNS,
            new_columns=PAGE_SORT_COLUMNS,
        )

    orders = _run_page_stream(
        workspace, table_name, upsert_orders, pace, folder, checkpoint_dir
    )
    return conform_to_schema(
        orders,
        [*STORED_ORDERS, *build_struct(**dict.fromkeys(PAGE_SORT_COLUMNS, LONG))],
    )


def stream_order_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw API pages as a stream, keeping each order's latest state and quarantining failed pages."""
    return follow_order_pages(Workspace.trial(spark, data_dir)).drop("position")


def storefront_live_run(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the API pages to a folder as raw files, then stream that folder into a copy of the stored order table."""
    workspace = Workspace.trial(spark, data_dir, settings)
    folder = new_scratch_path(spark, "pages")
    land_pages(workspace.feed("order_pages"), folder)
    return cast_decimals_to_double(
        run_live_storefront(workspace, folder).drop("position")
    )
