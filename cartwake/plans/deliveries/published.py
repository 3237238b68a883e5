"""Build the order-to-delivery report from the two shared sheets, including manual edits made after publishing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, struct
from pyspark.sql.types import StructType

from cartwake.functions.dates import erp_time
from cartwake.functions.numbers import to_number
from cartwake.functions.text import tidy
from cartwake.operators.columns import (
    cast_decimals_to_double,
    filter_since,
    union_by_name,
)
from cartwake.operators.grids import SHEET, rows_under_top_row
from cartwake.operators.keys import deduplicate_by_key
from cartwake.operators.skew import skew_join
from cartwake.rules import RuleBook
from cartwake.schemas import DATE, LONG, MONEY, STRING, build_struct, texts
from cartwake.session import materialize
from cartwake.settings import DEFAULTS, Settings
from cartwake.workspace import Workspace

ORDER_SHEET = "Shopify Data"
DELIVERY_SHEET = "Warehouse Shipping"
# Sheet schemas, excluding the key columns: the order id and, for deliveries, the tracking number.
ORDER_SHEET_SCHEMA = build_struct(
    created_date=DATE,
    final_price=MONEY,
    **texts("payment discount_code phone"),
    discount_amount=MONEY,
    **texts("created_day created_hour confirmation city"),
)
DELIVERY_SHEET_SCHEMA = build_struct(
    report_date=DATE,
    **texts("product quantity return_awb status"),
    status_date=DATE,
    transit_days=LONG,
    **texts("problem_reason delivery_class"),
    attempts=LONG,
    return_date=DATE,
    return_days=LONG,
    **texts("shipped_with shipment_type reshipping escalation"),
)

_PARSERS = {
    STRING: tidy,
    DATE: lambda cell: erp_time(cell).cast(DATE),
    MONEY: to_number,
    LONG: lambda cell: to_number(cell).cast(LONG),
}


def _parse_sheet(
    grid: DataFrame,
    rules: RuleBook,
    sheet: str,
    keys: str,
    schema: StructType,
    position_col: str,
) -> DataFrame:
    """Parse all sheets named `sheet` into typed rows, storing each row's source position in `position_col`."""
    fields = [*build_struct(**texts(keys)), *schema]
    headers = rules.rule_set("header", sheet)
    rows = rows_under_top_row(
        grid.filter(col("sheet") == sheet), [field.name for field in fields], headers
    )
    typed_columns = (
        _PARSERS[field.dataType](field.name).alias(field.name) for field in fields
    )
    return rows.select(struct(*SHEET, "row_no").alias(position_col), *typed_columns)


def join_order_delivery_sheets(
    grid: DataFrame, rules: RuleBook, settings: Settings
) -> DataFrame:
    """Full outer join the order and delivery sheets on order id, deduplicating by tracking number.

    Deduplication prefers the latest delivery, then the latest order, then the earliest source rows. Deliveries with a
    tracking number join only to the top-ranked order row. Those without one are all kept and join to every match.
    """
    orders = _parse_sheet(
        grid, rules, ORDER_SHEET, "order_id", ORDER_SHEET_SCHEMA, "order_row"
    )
    deliveries = _parse_sheet(
        grid,
        rules,
        DELIVERY_SHEET,
        "order_id awb",
        DELIVERY_SHEET_SCHEMA,
        "delivery_row",
    )
    orders = materialize(
        filter_since(orders, ["created_date"], settings.orders_from), "order-sheets"
    )
    deliveries = materialize(
        filter_since(deliveries, ["report_date"], settings.orders_from),
        "delivery-sheets",
    )

    latest_orders = deduplicate_by_key(
        orders, ["order_id"], [desc("created_date"), "order_row"]
    )
    with_awb = skew_join(
        deliveries.filter("awb IS NOT NULL"),
        latest_orders,
        ["order_id"],
        ["delivery_row"],
    )
    with_awb = deduplicate_by_key(
        with_awb, ["awb"], [desc("report_date"), desc("created_date"), "delivery_row"]
    )
    without_awb = skew_join(
        deliveries.filter("awb IS NULL"), orders, ["order_id"], ["delivery_row"]
    )
    delivery_order_ids = deliveries.selectExpr(
        "order_id", "true AS is_paired"
    ).distinct()
    unmatched_orders = skew_join(
        orders, delivery_order_ids, ["order_id"], ["order_row"]
    ).filter("is_paired IS NULL")
    source_expr = "IF(order_row IS NULL, 'Warehouse', 'Shopify') AS data_source"
    combined = union_by_name(with_awb, without_awb, unmatched_orders)
    return combined.selectExpr(
        "order_id",
        "awb",
        *ORDER_SHEET_SCHEMA.names,
        *DELIVERY_SHEET_SCHEMA.names,
        source_expr,
    )


def publish_joined_sheets(workspace: Workspace) -> DataFrame:
    """Overwrite the `order_deliveries` report from the `published_sheets` feed and return the typed rows."""
    joined = join_order_delivery_sheets(
        workspace.feed("published_sheets"), workspace.header_rules, workspace.settings
    )
    joined = materialize(joined, "followed-orders")
    workspace.report("order_deliveries").publish(joined)
    return joined


def follow_published_orders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join and publish the manually edited storefront and delivery sheets, including returns and escalations."""
    return cast_decimals_to_double(
        publish_joined_sheets(Workspace.trial(spark, data_dir, settings))
    )
