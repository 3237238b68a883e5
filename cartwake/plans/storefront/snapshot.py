"""Flatten nested orders into the raw line export, the cleaned line table and the order table."""

from datetime import datetime
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from cartwake.functions.classifiers import payment_class
from cartwake.functions.identifiers import local_phone
from cartwake.functions.lines import (
    line_lists,
    lines_or_placeholder,
    order_lines,
    build_priced_lines,
    split_bundles,
)
from cartwake.functions.lookups import replace_values
from cartwake.functions.orders import is_refunded
from cartwake.notices import log_metrics
from cartwake.operators.columns import cast_decimals_to_double, filter_since
from cartwake.plans.storefront.checks import compute_discount_stats, value_distributions
from cartwake.plans.storefront.orders import (
    get_latest_versions,
    with_calendar,
    with_confirmation,
    with_fulfillments,
    with_order_header_fields,
    with_pricing,
)
from cartwake.rules import RuleBook
from cartwake.schemas import STORED_ORDERS
from cartwake.session import materialize, run_concurrently
from cartwake.settings import DEFAULTS, Settings
from cartwake.workspace import Workspace

_EXPORTED_COLUMNS = (
    "created_at updated_at cancelled_at fulfilled_at fulfillment_status payment_status gateway discount_code "
    "discount_amount shipping_cost source_name customer_name phone street city tags awb branch carrier"
).split()
_LINE_COLUMNS = (
    "sku",
    "product",
    "product_type",
    "quantity",
    "item_total",
    "is_bundle",
)


def _resolve_order_fields(orders: DataFrame, rules: RuleBook) -> DataFrame:
    """Add the storefront's header, pricing and fulfillment fields, and a `lines` array with at least one element."""
    lines = lines_or_placeholder(
        "lines",
        is_refunded("financial_status"),
        col("fulfillment_status") == "cancelled",
    )
    enriched_orders = with_fulfillments(
        with_pricing(with_order_header_fields(orders)), rules
    )
    return enriched_orders.withColumn("lines", order_lines("line_items")).withColumn(
        "lines", lines
    )


def _clean_orders(orders: DataFrame, rules: RuleBook, settings: Settings) -> DataFrame:
    """Normalize orders using the shop's business rules, price their `lines` and split bundles."""
    return (
        with_confirmation(
            with_calendar(_resolve_order_fields(orders, rules), settings), rules
        )
        .withColumns(
            {
                "phone": local_phone("phone"),
                "city": replace_values("city", settings.city_aliases),
                "payment": payment_class("gateway", rules),
                "lines": build_priced_lines("lines", rules),
            }
        )
        .withColumn("lines", split_bundles("lines", rules))
    )


def _explode_lines(orders: DataFrame, order_columns: list[str]) -> DataFrame:
    lines = orders.selectExpr(
        "order_id", *order_columns, "posexplode_outer(lines) AS (index, line)"
    )
    return lines.selectExpr(
        "order_id", "index + 1L AS position", *order_columns, "line.*"
    )


def build_flat_lines(orders: DataFrame, rules: RuleBook) -> DataFrame:
    """Explode current `orders` to one row per line item without splitting bundles. Empty orders keep one row."""
    return _explode_lines(_resolve_order_fields(orders, rules), _EXPORTED_COLUMNS)


def build_cleaned_lines(
    orders: DataFrame, rules: RuleBook, settings: Settings
) -> DataFrame:
    """Explode current `orders` to one row per non-bundle line or bundle component, with cleaned order columns."""
    order_columns = [
        name for name in STORED_ORDERS.names if name not in ("order_id", *_LINE_COLUMNS)
    ]
    item_fulfillment = expr(
        "IF(fulfillment_status = 'fulfilled', 'fulfilled', 'unfulfilled')"
    )
    lines = _explode_lines(_clean_orders(orders, rules, settings), order_columns)
    return lines.withColumn("item_fulfillment", item_fulfillment)


def order_rows(
    orders: DataFrame, rules: RuleBook, settings: Settings, *extra_columns: str
) -> DataFrame:
    """Flatten current `orders` to the order table schema, plus any `extra_columns`."""
    flat_orders = _clean_orders(orders, rules, settings).withColumns(
        line_lists("lines")
    )
    return flat_orders.selectExpr(*STORED_ORDERS.names, *extra_columns)


def export_flat_lines(
    workspace: Workspace,
    start: datetime,
    applies_to: Literal["created_at", "updated_at"] = "updated_at",
) -> DataFrame:
    """Publish the lines of orders created or updated at or after `start` (UTC) as the `flat_orders` report."""
    if applies_to not in ("created_at", "updated_at"):
        raise ValueError(
            f"the start applies to created_at or updated_at, not {applies_to!r}"
        )
    orders = get_latest_versions(
        filter_since(workspace.feed("order_versions"), [applies_to], start)
    )
    lines = materialize(build_flat_lines(orders, workspace.rules), "flat-orders")
    compute_distributions = partial(
        value_distributions, lines.withColumn("line_count", lit(1))
    )
    run_concurrently(
        workspace.spark,
        lambda: workspace.report("flat_orders").publish(lines),
        lambda: workspace.keep_figures(
            "line_distributions", compute_distributions(), "lines by value"
        ),
        lambda: log_metrics(compute_discount_stats(lines, {"line": "1"}), "discounts"),
    )
    return lines


def publish_order_rows(workspace: Workspace, orders: DataFrame) -> DataFrame:
    """Flatten current `orders`, publish them as the `orders` report, and return the typed rows."""
    flat_orders = materialize(
        order_rows(orders, workspace.rules, workspace.settings), "order-rows"
    )
    workspace.report("orders").publish(flat_orders)
    return flat_orders


def rebuild_line_table(workspace: Workspace) -> DataFrame:
    """Overwrite the `order_lines` table with the cleaned lines of all current orders."""
    orders = get_latest_versions(workspace.feed("order_versions"))
    return workspace.table("order_lines").replace(
        build_cleaned_lines(orders, workspace.rules, workspace.settings)
    )


def flatten_orders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export recently updated orders as flat rows, one per line item, keeping cancelled and empty orders."""
    return cast_decimals_to_double(
        export_flat_lines(
            Workspace.trial(spark, data_dir, settings), settings.updates_from
        )
    )


def clean_order_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Price the order lines, look up product names in the catalog, and split bundles into components."""
    lines = rebuild_line_table(Workspace.trial(spark, data_dir, settings))
    return lines.select("order_id", "position", *_LINE_COLUMNS)


def storefront_snapshot(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flatten nested orders into the order table, with one priced and classified row per order."""
    workspace = Workspace.trial(spark, data_dir, settings)
    return cast_decimals_to_double(
        publish_order_rows(
            workspace, get_latest_versions(workspace.feed("order_versions"))
        )
    )
