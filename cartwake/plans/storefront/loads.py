"""Incremental loads of the order table. Older versions never overwrite newer ones, so loads are idempotent."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.errors import InputError
from cartwake.functions.dates import timestamp_ntz_literal
from cartwake.operators.columns import (
    cast_decimals_to_double,
    conform_to_schema,
    filter_since,
)
from cartwake.plans.storefront.orders import get_latest_versions
from cartwake.plans.storefront.pages import PAGE_SORT_COLUMNS, read_orders_from_pages
from cartwake.plans.storefront.snapshot import publish_order_rows
from cartwake.settings import DEFAULTS, Settings
from cartwake.workspace import Workspace


@dataclass(frozen=True)
class OrderLoadResult:
    """The order table after loading updates since `start`, with each row's `action`: inserted, updated or kept."""

    start: datetime
    with_actions: DataFrame

    @property
    def after(self) -> DataFrame:
        return self.with_actions.drop("action")


def bookmark(orders: DataFrame, overlap: timedelta) -> datetime:
    """Return the start time of the next load in UTC: the table's latest `updated_at` minus `overlap`.

    The bookmark is derived from the table itself, so it can never advance past the stored data.
    """
    max_updated_at = orders.agg(F.max("updated_at")).first()[0]
    if max_updated_at is None:
        raise InputError(
            "the order table has no update time yet; give the first load a start"
        )
    return max_updated_at - overlap


def _merge_orders(
    workspace: Workspace, orders: DataFrame, start: datetime
) -> OrderLoadResult:
    table = workspace.table("stored_orders")
    # The upsert replaces the entire row, which also clears any source page recorded by a streaming load.
    batch = conform_to_schema(
        publish_order_rows(workspace, orders), table.current().schema
    )
    return OrderLoadResult(
        start,
        table.upsert(batch, ["order_id"], newer_by=["updated_at"], action="action"),
    )


def load_order_versions(
    workspace: Workspace, start: datetime | None = None
) -> OrderLoadResult:
    """Upsert orders updated at or after `start` (default: the bookmark) into the order table."""
    start = start or bookmark(
        workspace.table("stored_orders").read(), workspace.settings.bookmark_overlap
    )
    versions = filter_since(workspace.feed("order_versions"), ["updated_at"], start)
    return _merge_orders(workspace, get_latest_versions(versions), start)


def load_pages(workspace: Workspace, start: datetime) -> OrderLoadResult:
    """Read orders updated at or after `start` from the raw API pages and upsert them into the order table."""
    return _merge_orders(
        workspace,
        get_latest_versions(
            read_orders_from_pages(workspace, start), PAGE_SORT_COLUMNS
        ),
        start,
    )


def incremental_orders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert orders updated since the stored bookmark into the order table."""
    result = load_order_versions(Workspace.trial(spark, data_dir, settings))
    return cast_decimals_to_double(
        result.with_actions.withColumn("bookmark", timestamp_ntz_literal(result.start))
    )


def load_order_pages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the end-to-end load from raw API pages to the order table."""
    return cast_decimals_to_double(
        load_pages(
            Workspace.trial(spark, data_dir, settings), settings.updates_from
        ).after
    )
