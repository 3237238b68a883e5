"""Customer reports, using the phone number as the customer key."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    struct,
)

from cartwake.functions.dates import truncate_to_month
from cartwake.functions.identifiers import local_phone
from cartwake.functions.text import blank_to_null, fold, is_filled
from cartwake.operators.columns import aliased_columns, union_by_name
from cartwake.operators.graph import with_connected_components
from cartwake.operators.ordered import OrderedGroups
from cartwake.operators.skew import with_group_aggregates
from cartwake.plans.insights.facts import get_dated_sales, filter_outbound
from cartwake.plans.storefront.orders import read_current_orders
from cartwake.session import materialize
from cartwake.sources.catalog import read_table

# 2^14 registers per HyperLogLog sketch: at most 16 kB, for a standard error below 1%.
_SKETCH_BITS = 14


def assign_households(orders: DataFrame) -> DataFrame:
    """Cluster the phone numbers in current `orders` into households, linked by shared orders or street addresses."""
    addresses = {"shipping": col("shipping_address"), "billing": col("billing_address")}
    contact_structs = [
        struct(
            local_phone(address["phone"]).alias("phone"),
            fold(blank_to_null(address["address1"])).alias("street"),
            fold(blank_to_null(address["city"])).alias("town"),
        ).alias(address_type)
        for address_type, address in addresses.items()
    ]
    # Attribute each order to one phone to avoid double counting, as both phones end up in the same household.
    contacts = orders.select(*contact_structs).selectExpr(
        "shipping.phone AS partner",
        "stack(2, shipping, 1, billing, int(shipping.phone IS NULL)) AS (contact, orders)",
    )
    contact_counts = materialize(
        contacts.filter("contact.phone IS NOT NULL")
        .groupBy("contact.phone", "contact.street", "contact.town", "partner")
        .agg(*aliased_columns(orders="sum(orders)")),
        "contacts",
    )
    # Link each phone to the minimum phone at its address instead of generating all pairwise edges.
    phone_addresses = contact_counts.dropna(subset=["street", "town"]).drop("partner")
    address_edges = with_group_aggregates(
        phone_addresses, ["street", "town"], ["phone"], F.min("phone").alias("partner")
    )
    edges = contact_counts.select("phone", "partner").union(
        address_edges.select("phone", "partner")
    )
    members = with_connected_components(
        contact_counts.groupBy("phone").agg(*aliased_columns(orders="sum(orders)")),
        "phone",
        edges,
        "household",
    )
    metrics = aliased_columns(phones="count(*)", order_count="sum(orders)")
    return with_group_aggregates(members, ["household"], ["phone"], *metrics).select(
        "phone", "household", "phones", "order_count"
    )


def build_delivery_history(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """For each order, summarize the delivery outcomes for its phone number before the order date.

    Orders and outcomes are unioned into one timeline per phone, which avoids joining orders to parcels.
    """
    outcomes = filter_outbound(shipments, "Delivered", "Returned").filter(
        is_filled("phone") & isnotnull("status_date")
    )
    events = union_by_name(
        orders.selectExpr(
            "phone", "created_date AS day", "false AS is_outcome", "order_id AS id"
        ),
        outcomes.selectExpr(
            "phone",
            "status_date AS day",
            "true AS is_outcome",
            "awb AS id",
            "bigint(status = 'Delivered') AS delivered",
            "bigint(status = 'Returned') AS returned",
            "IF(status = 'Returned', status_date, NULL) AS last_return_date",
        ),
    )
    # Orders sort before outcomes within a day, so an order's history excludes same-day outcomes.
    phone_groups = OrderedGroups(["phone"], ["day", "is_outcome", "id"])
    running_aggs = {"delivered": "sum", "returned": "sum", "last_return_date": "max"}
    history = phone_groups.fold(phone_groups.slice_hot(events), running_aggs)
    return history.filter("NOT is_outcome").selectExpr(
        "id AS order_id",
        "zeroifnull(delivered) AS prior_delivered",
        "zeroifnull(returned) AS prior_returned",
        "last_return_date",
        "try_divide(returned, delivered + returned) AS return_share",
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link phone numbers into households through shared orders and street addresses."""
    return assign_households(read_current_orders(spark, data_dir))


def customer_return_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer's point-in-time delivery history for each order, for use in confirmation calls."""
    orders, shipments = (
        read_table(spark, data_dir, name)
        for name in ("stored_orders", "stored_shipments")
    )
    return build_delivery_history(orders, shipments)


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention for cohorts defined by first-order month."""
    # Both windows have one row per month in each partition, regardless of a customer's order volume.
    return (
        get_dated_sales(read_table(spark, data_dir, "stored_orders"))
        .filter(is_filled("phone"))
        .groupBy("phone", truncate_to_month("created_date").alias("month"))
        .agg(*aliased_columns(orders="count(*)", spent="sum(final_price)"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("phone")))
        .groupBy(
            "cohort",
            expr(
                "(year(month) - year(cohort)) * 12L + month(month) - month(cohort) AS months_since"
            ),
        )
        .agg(
            *aliased_columns(
                customers="count(*)",
                order_count="sum(orders)",
                revenue="double(zeroifnull(sum(spent)))",
            )
        )
        .withColumn(
            "retention",
            col("customers") / F.max("customers").over(Window.partitionBy("cohort")),
        )
    )


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct customers per province using monthly HyperLogLog sketches."""
    cumulative_window = Window.partitionBy("city").orderBy("month")
    return (
        read_table(spark, data_dir, "stored_orders")
        .filter(isnotnull("created_date") & is_filled("phone"))
        .groupBy("city", truncate_to_month("created_date").alias("month"))
        .agg(
            count("*").alias("order_count"),
            hll_sketch_agg("phone", _SKETCH_BITS).alias("sketch"),
        )
        .select(
            "city",
            "month",
            "order_count",
            hll_sketch_estimate("sketch").alias("customers"),
            hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
                "customers_to_date"
            ),
        )
    )
