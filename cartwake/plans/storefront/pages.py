"""Parse raw API pages into orders and check that each poll completed pagination."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cartwake.functions.orders import tracking_numbers
from cartwake.operators.columns import filter_since, aliased_columns
from cartwake.session import materialize
from cartwake.settings import DEFAULTS, Settings
from cartwake.sources.catalog import read_table
from cartwake.sources.order_pages import (
    ORDER_NAME_SCHEMA,
    failed_pages,
    page_orders,
    parse_pages,
)
from cartwake.workspace import Workspace

# Tie-breakers for duplicate orders with the same update time: keep the last one ingested.
PAGE_SORT_COLUMNS = ("page_id", "position")


def materialize_parsed_pages(pages: DataFrame) -> DataFrame:
    """Parse `pages` and materialize the result for reuse. Only failed pages retain their body."""
    parsed_pages = parse_pages(pages).withColumn(
        "body", expr("IF(failure IS NULL, NULL, body)")
    )
    return materialize(parsed_pages, "pages")


def read_orders_from_pages(workspace: Workspace, start: datetime) -> DataFrame:
    """Return nested orders updated at or after `start` (UTC). Quarantine failed pages in the `failed_pages` table."""
    parsed_pages = materialize_parsed_pages(workspace.feed("order_pages"))
    workspace.set_aside(
        "failed_pages",
        failed_pages(parsed_pages),
        "pages failed",
        ["page_id", "reason"],
    )
    return filter_since(page_orders(parsed_pages), ["updated_at"], start)


def summarize_polls(pages: DataFrame) -> DataFrame:
    """Summarize each poll. It is `complete` if its pages are valid, numbered 1 to n, and only the last has no next page."""
    return (
        parse_pages(pages, ORDER_NAME_SCHEMA)
        .groupBy("poll_id")
        .agg(
            *aliased_columns(
                started_at="min(fetched_at)",
                page_count="count(*)",
                failed_pages="count(failure)",
                order_count="coalesce(sum(array_size(edges)), 0)",
                complete="""(
                    min(page_no) = 1 AND max(page_no) = count(*) AND count(DISTINCT page_no) = count(*)
                    AND count_if(has_next_page) = count(*) - 1
                    AND min(page_no) FILTER (WHERE NOT has_next_page) = count(*)
                ) IS TRUE""",
            )
        )
    )


def scan_order_pages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse raw API pages into a table of nested orders updated since the start time and return its main fields."""
    workspace = Workspace.trial(spark, data_dir, settings)
    orders = workspace.table("page_orders").replace(
        read_orders_from_pages(workspace, settings.updates_from)
    )
    return orders.withColumn(
        "tracking_numbers", tracking_numbers("fulfillments")
    ).selectExpr(
        *PAGE_SORT_COLUMNS,
        "order_name",
        "created_at",
        "updated_at",
        "cancelled_at",
        "financial_status",
        "tags",
        "total_price",
        "shipping_address.phone",
        "coalesce(line_items.sku, array()) AS skus",
        "tracking_numbers",
    )


def audit_order_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag incomplete polls so that an API error is not mistaken for the end of pagination."""
    return summarize_polls(read_table(spark, data_dir, "order_pages"))
