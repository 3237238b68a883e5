"""Order reports: cross-system reconciliation, fulfillment funnel, lead times and duplicate detection."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, expr, struct

from cartwake.functions.dates import days_between
from cartwake.functions.text import is_filled, list_members
from cartwake.operators.columns import aliased_columns, union_by_name
from cartwake.operators.ordered import OrderedGroups
from cartwake.plans.insights.facts import get_dated_sales, filter_outbound
from cartwake.settings import DEFAULTS, Settings
from cartwake.sources.catalog import read_table


def three_way_order_match(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile orders across storefront, warehouse and carrier data, and classify any discrepancies."""
    storefront_orders = read_table(spark, data_dir, "stored_orders").select(
        "order_id",
        col("source_name").isin(*settings.counter_channels).alias("counter_sale"),
        *aliased_columns(sold="true", cancelled="fulfillment_status = 'cancelled'"),
    )
    warehouse_orders = read_table(spark, data_dir, "warehouse_orders").selectExpr(
        "order_id", "true AS picked"
    )
    shipments = read_table(spark, data_dir, "stored_shipments").selectExpr(
        "order_id", "true AS shipped", "status = 'Delivered' AS delivered"
    )
    # Union the three sources and aggregate once to avoid two full outer joins.
    return (
        union_by_name(storefront_orders, warehouse_orders, shipments)
        .filter(is_filled("order_id"))
        .groupBy("order_id")
        .agg(
            *aliased_columns(
                in_storefront="count(sold) > 0",
                in_warehouse="count(picked) > 0",
                parcels="count(shipped)",
                finding="""CASE
                    WHEN count(sold) = 0 THEN 'not_in_storefront'
                    WHEN bool_or(cancelled) AND bool_or(delivered) THEN 'cancelled_but_delivered'
                    WHEN bool_or(cancelled) THEN 'cancelled'
                    WHEN count(picked) = 0 THEN 'not_in_warehouse'
                    WHEN count(shipped) = 0 AND count_if(counter_sale) = 0 THEN 'not_shipped'
                    ELSE 'matched'
                END""",
            )
        )
    )


def order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders at each funnel stage from placement to delivery, by confirmation status and payment type."""
    picked_orders = read_table(spark, data_dir, "warehouse_orders").selectExpr(
        "order_id", "true AS was_picked"
    )
    outcomes = (
        filter_outbound(read_table(spark, data_dir, "stored_shipments"))
        .groupBy("order_id")
        .agg(
            *aliased_columns(
                arrived="count_if(status = 'Delivered') > 0",
                came_back="count_if(status = 'Returned') > 0",
            )
        )
    )
    return (
        read_table(spark, data_dir, "stored_orders")
        .join(picked_orders, "order_id", "left")
        .join(outcomes, "order_id", "left")
        .groupBy(
            "confirmation", expr("IF(payment != 'COD', 'Paid', 'COD') AS payment_kind")
        )
        .agg(
            *aliased_columns(
                placed="count(*)",
                picked="count(was_picked)",
                shipped="count(arrived)",
                delivered="count_if(arrived)",
                returned="count_if(came_back AND NOT arrived)",
                delivered_value="double(zeroifnull(sum(final_price) FILTER (WHERE arrived)))",
            )
        )
    )


def find_repeat_orders(orders: DataFrame, within_days: int = 1) -> DataFrame:
    """Find orders placed at most `within_days` days after the previous order with the same phone and SKUs."""
    baskets = (
        get_dated_sales(orders)
        .filter(is_filled("phone") & is_filled("sku"))
        .select(
            "order_id",
            "created_date",
            "phone",
            array_join(list_members("sku"), ", ").alias("basket"),
        )
    )
    basket_groups = OrderedGroups(["phone", "basket"], ["created_date", "order_id"])
    return (
        basket_groups.fold(
            basket_groups.slice_hot(baskets).withColumn(
                "previous", struct(*basket_groups.order)
            ),
            {"previous": "last"},
        )
        .withColumn("gap_days", days_between("previous.created_date", "created_date"))
        .filter(f"IF(basket = '', NULL, gap_days) <= {within_days}")
        .selectExpr(
            "order_id",
            "previous.order_id AS previous_order_id",
            "phone",
            "basket",
            "gap_days",
        )
    )


def suspected_duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag orders that repeat a customer's basket within a day, so duplicates can be caught before shipping."""
    return find_repeat_orders(read_table(spark, data_dir, "stored_orders"))


def compute_lead_times(
    orders: DataFrame, warehouse_orders: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Compute the days per stage and the slowest stage for each delivered order with a creation date.

    The delivery date comes from the first delivered outbound parcel, and the ship date from the first outbound
    parcel of any status. Parcels are pre-aggregated per order before any shuffle, so the join key is unique in
    all three inputs.
    """
    first_delivery_expr = "min(struct(status_date, awb, carrier)) FILTER (WHERE status = 'Delivered' AND status_date IS NOT NULL)"
    order_shipments = (
        filter_outbound(shipments)
        .groupBy("order_id")
        .agg(*aliased_columns(shipped="min(date_shipped)", arrival=first_delivery_expr))
    )
    milestones = ["created_date", "picked", "shipped", "arrival.status_date"]
    stage_bounds = dict(
        zip(("warehouse", "handover", "carrier"), pairwise(milestones), strict=True)
    )
    slowest_stage_expr = """
        CASE
            WHEN warehouse_days + handover_days + carrier_days IS NULL THEN NULL
            WHEN warehouse_days >= greatest(handover_days, carrier_days) THEN 'warehouse'
            ELSE IF(handover_days >= carrier_days, 'handover', 'carrier')
        END
    """
    return (
        orders.filter("created_date IS NOT NULL")
        .select("order_id", "created_date")
        .join(order_shipments.filter("arrival IS NOT NULL"), "order_id")
        .join(
            warehouse_orders.selectExpr("order_id", "date(scheduled_at) AS picked"),
            "order_id",
            "left",
        )
        .select(
            "order_id",
            "created_date",
            "arrival.awb",
            "arrival.carrier",
            *(
                days_between(*bounds).alias(f"{stage}_days")
                for stage, bounds in stage_bounds.items()
            ),
            days_between(milestones[0], milestones[-1]).alias("total_days"),
        )
        .withColumn("slowest_stage", expr(slowest_stage_expr))
    )


def order_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order-to-delivery lead times and each order's slowest stage (warehouse, handover or carrier)."""
    tables = ("stored_orders", "warehouse_orders", "stored_shipments")
    return compute_lead_times(*(read_table(spark, data_dir, name) for name in tables))
