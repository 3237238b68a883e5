"""Reconcile warehouse orders with shipments, and join storefront orders to the resulting deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, coalesce, col, desc, expr

from cartwake.functions.dates import full_days_between
from cartwake.functions.shipments import (
    delivery_class,
    total_shipping_cost,
    ndr_by_service_level,
)
from cartwake.functions.text import blank_to_null, tidy
from cartwake.operators.columns import (
    cast_decimals_to_double,
    conform_to_schema,
    filter_since,
    aliased_columns,
    require_columns,
)
from cartwake.operators.keys import deduplicate_by_key
from cartwake.operators.ordered import sort_and_number
from cartwake.operators.packed_texts import with_texts_packed
from cartwake.operators.skew import skew_join
from cartwake.schemas import (
    DELIVERIES,
    STORED_ORDERS,
    STORED_SHIPMENTS,
    WAREHOUSE_ORDERS,
)
from cartwake.settings import DEFAULTS, Settings
from cartwake.sinks.reports import Report
from cartwake.sizing import materialize_if_needed
from cartwake.sources.catalog import read_table
from cartwake.workspace import Workspace

_DELIVERY_KEY = ("awb", "order_id")

# Delivery columns sourced only from the warehouse.
_WAREHOUSE_COLUMNS = (
    "quantity product order_status order_count invoiced online_payment price_excl_tax price_incl_tax net_price city"
).split()

# Columns of the order-to-delivery report, grouped by source table.
_ORDER_COLUMNS = (
    "created_date final_price payment discount_code phone discount_amount created_day created_hour confirmation city"
).split()
_DELIVERY_COLUMNS = (
    "report_date product quantity return_awb status status_date transit_days problem_reason delivery_class attempts"
).split()
# Columns added manually to a delivery report; passed through when present.
_FOLLOW_UP_COLUMNS = (
    "return_date",
    "return_days",
    "shipped_with",
    "type",
    "reshipping",
    "escalation",
)


def reconcile(
    warehouse: DataFrame, shipments: DataFrame, settings: Settings
) -> DataFrame:
    """Return one delivery per tracking number in either input, plus one per warehouse order with no tracking number.

    Warehouse data takes precedence for the order and dispatch date; carrier data takes precedence for parcel status.
    """
    service_levels = settings.service_levels
    transit_start = coalesce("scheduled_at", col("date_shipped").cast("timestamp_ntz"))
    resolved_columns = {
        "report_date": transit_start.cast("date"),
        "order_id": coalesce("warehouse_order_id", blank_to_null("order_id")),
        "status": coalesce(tidy("status"), tidy("warehouse_status")),
        "payment_type": coalesce(tidy("payment_type"), tidy("warehouse_payment_type")),
        "shipping_cost": total_shipping_cost("shipping_cost", "flyers_cost"),
        "transit_days": full_days_between(transit_start, "status_date"),
        # Both sides passed the start date filter, so a date is null only when that side of the join is missing.
        "data_source": expr(
            """CASE WHEN scheduled_at IS NULL THEN 'Shipping' WHEN date_shipped IS NULL THEN 'Warehouse Only'
               ELSE 'WH-Shipping' END"""
        ),
    }
    sla_columns = {
        "delivery_class": delivery_class("status", "transit_days", service_levels),
        "ndr": ndr_by_service_level(
            "status", "shipment_type", "problem_reason", "transit_days", service_levels
        ),
    }
    joined = _full_join_on_awb(warehouse, shipments, settings)
    return (
        joined.withColumns(resolved_columns)
        .withColumns(sla_columns)
        .selectExpr(*DELIVERIES.names)
    )


def _full_join_on_awb(
    warehouse: DataFrame, shipments: DataFrame, settings: Settings
) -> DataFrame:
    """Full outer join on tracking number with one shuffle per side. Unique join keys on both sides prevent skew."""
    # Orders with no tracking number never match; a secondary key keeps them distinct and spreads them across partitions.
    fallback_key = (
        "order_id" if "order_id" in warehouse.columns else "to_json(struct(*))"
    )
    warehouse = conform_to_schema(
        require_columns(warehouse, ["awb"], "warehouse_orders"), WAREHOUSE_ORDERS
    )
    shipments = conform_to_schema(
        require_columns(shipments, ["awb"], "stored_shipments"), STORED_SHIPMENTS
    )
    parcels = filter_since(shipments, ["date_shipped"], settings.deliveries_from).drop(
        "product"
    )
    orders = (
        filter_since(warehouse, ["scheduled_at"], settings.deliveries_from)
        .withColumn("awb", tidy("awb"))
        .selectExpr(
            "awb",
            f"IF(awb IS NULL, {fallback_key}, '') AS unlabelled",
            "scheduled_at",
            *(
                f"{name} AS warehouse_{name}"
                for name in ("order_id", "status", "payment_type")
            ),
            *_WAREHOUSE_COLUMNS,
        )
    )
    join_keys = ["awb", "unlabelled"]
    parcels = parcels.withColumn("unlabelled", expr("IF(awb IS NULL, order_id, '')"))
    return deduplicate_by_key(
        orders, join_keys, ["warehouse_order_id"], keep="last"
    ).join(parcels, join_keys, "full")


def read_deliveries(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Read the stored warehouse orders and shipments and reconcile them on the fly."""
    warehouse, shipments = (
        read_table(spark, data_dir, name)
        for name in ("warehouse_orders", "stored_shipments")
    )
    return reconcile(warehouse, shipments, settings)


def join_orders_to_deliveries(
    orders: DataFrame, deliveries: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row per delivery joined to its storefront order, plus one per order with no delivery."""
    follow_up_fields = [
        field for field in deliveries.schema if field.name in _FOLLOW_UP_COLUMNS
    ]
    delivery_columns = [*_DELIVERY_COLUMNS, *(field.name for field in follow_up_fields)]
    orders = conform_to_schema(
        require_columns(orders, ["order_id"], "stored_orders"), STORED_ORDERS
    )
    deliveries = conform_to_schema(
        require_columns(deliveries, ["order_id"], "deliveries"),
        [*DELIVERIES, *follow_up_fields],
    )
    start_date = settings.orders_from
    joined = skew_join(
        filter_since(deliveries, ["report_date"], start_date).selectExpr(
            "order_id", "awb", *delivery_columns
        ),
        filter_since(orders, ["created_date"], start_date).selectExpr(
            "order_id", *_ORDER_COLUMNS
        ),
        ["order_id"],
        spread_by=["awb"],
        how="full",
    )
    source_expr = "IF(created_date IS NULL, 'Warehouse', 'Shopify') AS data_source"
    return joined.selectExpr(
        "order_id", "awb", *_ORDER_COLUMNS, *delivery_columns, source_expr
    )


def resolve_awb_owners(warehouse: DataFrame, orders: DataFrame) -> DataFrame:
    """Select one order per tracking number by latest scheduled date, then latest created date, then lowest order id."""
    dated_orders = warehouse.select(
        "order_id", "scheduled_at", tidy("awb").alias("awb")
    ).join(orders.select("order_id", "created_date"), "order_id", "left")
    owner_expr = """min_by(struct(order_id, scheduled_at, created_date), struct(
        scheduled_at IS NULL, -unix_date(date(scheduled_at)), created_date IS NULL, -unix_date(created_date), order_id
    ))"""
    return (
        dated_orders.groupBy(
            "awb", expr("IF(awb IS NULL, order_id, NULL) AS unlabelled")
        )
        .agg(*aliased_columns(owner=owner_expr, order_count="count(*)"))
        .selectExpr(
            "owner.order_id",
            "awb",
            "owner.scheduled_at",
            "owner.created_date",
            "order_count",
        )
    )


def rebuild_deliveries(workspace: Workspace) -> DataFrame:
    """Reconcile the stored tables as is and overwrite the `deliveries` table, sorted oldest first."""
    warehouse, shipments = (
        workspace.table(name).read_as_found()
        for name in ("warehouse_orders", "stored_shipments")
    )
    deliveries = reconcile(warehouse, shipments, workspace.settings)
    # The delivery key breaks ties, which also lets a high-volume day span several partitions.
    sort_keys = ("report_date", "status_date", *_DELIVERY_KEY)
    sorted_df = with_texts_packed(
        deliveries,
        lambda df: df.orderBy(*map(asc_nulls_last, sort_keys)),
        used=sort_keys,
    )
    return workspace.table("deliveries").replace(sorted_df)


def publish_deliveries(workspace: Workspace, deliveries: DataFrame) -> Report:
    """Overwrite the `deliveries` report, sorted newest first, with row numbers in `position`."""
    sort_keys = [desc("report_date"), *_DELIVERY_KEY]
    numbered = with_texts_packed(
        deliveries,
        lambda df: sort_and_number(df, sort_keys, "position"),
        used=("report_date", *_DELIVERY_KEY),
    )
    return workspace.report("deliveries").publish(numbered)


def publish_order_deliveries(workspace: Workspace, deliveries: DataFrame) -> DataFrame:
    """Overwrite the `order_deliveries` table and report, and return the typed rows."""
    joined = join_orders_to_deliveries(
        workspace.table("stored_orders").read(), deliveries, workspace.settings
    )
    joined = workspace.table("order_deliveries").replace(joined)
    workspace.report("order_deliveries").publish(joined)
    return joined


def reconcile_deliveries(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile warehouse orders with shipments to report transit days, delays, failed attempts and unmatched parcels."""
    return cast_decimals_to_double(
        rebuild_deliveries(Workspace.trial(spark, data_dir, settings))
    )


def publish_delivery_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the current reconciliation as string columns, newest first, and read the report back."""
    report = publish_deliveries(
        Workspace.trial(spark, data_dir, settings),
        read_deliveries(spark, data_dir, settings),
    )
    return report.read().withColumn("position", col("position").cast("bigint"))


def order_to_delivery(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each storefront order to its deliveries and publish the report."""
    workspace = Workspace.trial(spark, data_dir, settings)
    deliveries = read_deliveries(spark, data_dir, settings).select(
        "order_id", "awb", *_DELIVERY_COLUMNS
    )
    return cast_decimals_to_double(
        publish_order_deliveries(
            workspace, materialize_if_needed(deliveries, "deliveries")
        )
    )


def latest_order_per_awb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one warehouse order per tracking number, keeping the latest when several orders share it."""
    return resolve_awb_owners(
        read_table(spark, data_dir, "warehouse_orders"),
        read_table(spark, data_dir, "stored_orders"),
    )
