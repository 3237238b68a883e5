"""Filters and projections of the stored tables, shared by reports and models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cartwake.functions.numbers import to_number_or_zero
from cartwake.functions.text import tidy


def exclude_cancelled_orders(orders: DataFrame) -> DataFrame:
    """Return the orders that were not cancelled."""
    return orders.filter("fulfillment_status IS DISTINCT FROM 'cancelled'")


def get_dated_sales(orders: DataFrame) -> DataFrame:
    return exclude_cancelled_orders(orders).filter("created_date IS NOT NULL")


def explode_sales_lines(orders: DataFrame) -> DataFrame:
    """Explode the parallel lists from `get_dated_sales` into rows of created_date, sku, quantity and item_total."""
    line_items = get_dated_sales(orders).selectExpr(
        "created_date",
        "inline(arrays_zip(split(sku, ','), split(nvl(quantity, ''), ','), split(nvl(item_total, ''), ',')))"
        " AS (sku, quantity, item_total)",
    )
    parsed_cols = {
        "sku": tidy("sku"),
        "quantity": to_number_or_zero("quantity"),
        "item_total": to_number_or_zero("item_total"),
    }
    return line_items.withColumns(parsed_cols).filter("sku IS NOT NULL")


def filter_outbound(shipments: DataFrame, *statuses: str) -> DataFrame:
    """Return outbound shipments, optionally filtered to the given `statuses`."""
    outbound = shipments.filter("shipment_type = 'Outbound'")
    return outbound.filter(col("status").isin(*statuses)) if statuses else outbound
