"""Reading a nested order: its current version, headers, prices, fulfillments, calendar and classes.

Choosing the current version is the only shuffle. Every `with_...` step adds columns to an order's row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, dayname, exists, get, greatest, lit, lower

from cartwake.functions import orders as order
from cartwake.functions.classifiers import (
    clean_tags,
    classify_confirmation_status,
    payment_class,
    split_tags,
    get_courier_from_tags,
)
from cartwake.functions.dates import (
    format_hour_minute,
    to_local_time,
    derive_pickup_date,
    week_name,
    full_days_between,
)
from cartwake.functions.identifiers import storefront_order_id
from cartwake.functions.lines import final_price, gross_value
from cartwake.functions.numbers import to_number_or_zero
from cartwake.functions.text import blank_to_null, tidy
from cartwake.operators.columns import cast_decimals_to_double
from cartwake.operators.keys import deduplicate_by_key
from cartwake.rules import RuleBook
from cartwake.settings import DEFAULTS, Settings
from cartwake.sources.catalog import read_rules, read_table


def with_tag_list(orders: DataFrame) -> DataFrame:
    """Convert `tags` to an array if it is a comma-separated string."""
    return (
        orders.withColumn("tags", split_tags("tags"))
        if ("tags", "string") in orders.dtypes
        else orders
    )


def with_order_id(versions: DataFrame) -> DataFrame:
    """Add `order_id`, drop versions where it is null, and normalize `tags` to an array."""
    versions_with_id = with_tag_list(versions).withColumn(
        "order_id", storefront_order_id("order_name")
    )
    return versions_with_id.filter("order_id IS NOT NULL")


def get_latest_versions(
    versions: DataFrame, tie_breakers: Sequence[str] = ("version_id",)
) -> DataFrame:
    """Return the latest version of each order. Polls overlap, so this must run before any aggregation."""
    return deduplicate_by_key(
        with_order_id(versions),
        ["order_id"],
        ["updated_at", *tie_breakers],
        keep="last",
    )


def read_current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_versions(read_table(spark, data_dir, "order_versions"))


def with_statuses(orders: DataFrame) -> DataFrame:
    """Normalize fulfillment_status, payment_status and source_name."""
    return orders.withColumns(
        {
            "fulfillment_status": order.fulfillment_status(
                "fulfillment_status", "financial_status", "cancelled_at"
            ),
            "payment_status": order.payment_status("financial_status"),
            "source_name": blank_to_null("source_name"),
        }
    )


def with_checkout(orders: DataFrame) -> DataFrame:
    """Add the first gateway and the first discount_code."""
    return orders.withColumns(
        {
            "gateway": tidy(get("gateways", 0)),
            "discount_code": blank_to_null(get("discount_codes", 0)),
        }
    )


def with_contact(orders: DataFrame) -> DataFrame:
    """Add customer_name, phone, city (the province) and street."""
    addresses = col("shipping_address"), col("billing_address")
    address_fields = {"customer_name": "name", "phone": "phone", "city": "province"}
    contact_columns = {
        name: order.get_contact_field(*addresses, field)
        for name, field in address_fields.items()
    }
    return orders.withColumns(contact_columns | {"street": order.street(*addresses)})


def with_order_header_fields(orders: DataFrame) -> DataFrame:
    return with_contact(with_checkout(with_statuses(orders)))


def with_charges(orders: DataFrame) -> DataFrame:
    """Add shipping_cost and discount_amount."""
    discount = order.discount_amount(
        "current_discounts",
        "total_discounts",
        "subtotal_price",
        "total_price",
        col("shipping_cost"),
    )
    return orders.withColumn(
        "shipping_cost", to_number_or_zero("shipping_price")
    ).withColumn("discount_amount", discount)


def with_pricing(orders: DataFrame) -> DataFrame:
    """Add gross (the line item total), shipping_cost, discount_amount and final_price."""
    # Read line_items first: nested schema pruning at the scan only applies to the first projection.
    priced_orders = with_charges(orders.withColumn("gross", gross_value("line_items")))
    return priced_orders.withColumn(
        "final_price", final_price("gross", "shipping_cost", "discount_amount")
    )


def with_fulfillments(orders: DataFrame, rules: RuleBook) -> DataFrame:
    """Add awb, fulfilled_at (UTC), carrier and branch."""
    fulfillments = col("fulfillments")
    return orders.withColumns(
        {
            "awb": order.concat_tracking_numbers(fulfillments),
            "fulfilled_at": order.fulfilled_at(fulfillments),
            "carrier": order.get_shipping_company(fulfillments),
            "branch": order.extract_branch_number(fulfillments),
        }
    ).withColumn("branch", order.lookup_branch_name("branch", rules))


def with_calendar(orders: DataFrame, settings: Settings) -> DataFrame:
    """Add local dates, times and calendar labels for creation and fulfillment, and the days between them."""
    is_confirmed = exists(
        "tags", lambda tag: lower(tag).contains(settings.confirmed_tag)
    )
    local_timestamps = {
        "created": to_local_time("created_at", settings.time_zone),
        "fulfilled": to_local_time(
            order.fulfilled_at("fulfillments"), settings.time_zone
        ),
    }
    calendar_columns = {
        "created_date": col("created").cast("date"),
        "created_hour": format_hour_minute("created"),
        "created_day": dayname("created"),
        "week_name": week_name("created"),
        "fulfilled_date": derive_pickup_date(
            "fulfilled", is_confirmed, settings.today, settings.cutoff_hour
        ),
        "fulfillment_hour": format_hour_minute("fulfilled"),
        "fulfillment_days": greatest(full_days_between("created", "fulfilled"), lit(0)),
    }
    return (
        orders.withColumns(local_timestamps)
        .withColumns(calendar_columns)
        .drop(*local_timestamps)
    )


def with_confirmation(orders: DataFrame, rules: RuleBook) -> DataFrame:
    """Clean the tags (an array or comma-separated string) and derive the confirmation status from them."""
    cleaned_orders = with_tag_list(orders).withColumn("tags", clean_tags("tags"))
    return cleaned_orders.withColumn(
        "confirmation", classify_confirmation_status("tags", rules)
    )


def order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's statuses, first gateway, first discount code and contact details."""
    return with_order_header_fields(read_current_orders(spark, data_dir)).selectExpr(
        "order_id",
        "fulfillment_status",
        "payment_status",
        "gateway",
        "discount_code",
        "customer_name",
        "phone",
        "city",
        "street",
        "source_name",
    )


def order_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's gross value, discount and final price from its line items and amounts."""
    priced_orders = with_pricing(read_current_orders(spark, data_dir))
    return cast_decimals_to_double(
        priced_orders.select(
            "order_id", "gross", "shipping_cost", "discount_amount", "final_price"
        )
    )


def order_fulfillments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each order's fulfillments as tracking numbers, latest timestamp, carrier and branch."""
    orders = with_fulfillments(
        read_current_orders(spark, data_dir), read_rules(spark, data_dir)
    )
    return orders.select("order_id", "awb", "fulfilled_at", "carrier", "branch")


def order_calendar(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each order's local times, calendar labels and fulfillment days, applying the afternoon cutoff."""
    orders = read_current_orders(spark, data_dir)
    return with_calendar(orders, settings).drop(
        *(name for name in orders.columns if name != "order_id")
    )


def classify_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each order as cash on delivery or a prepayment type based on its gateway name."""
    payment = payment_class("gateway", read_rules(spark, data_dir))
    return with_checkout(read_current_orders(spark, data_dir)).select(
        "order_id", "gateway", payment.alias("payment")
    )


def classify_order_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each order's tags and derive the confirmation status and courier from them."""
    rules = read_rules(spark, data_dir)
    orders = with_confirmation(read_current_orders(spark, data_dir), rules)
    return orders.select(
        "order_id",
        "tags",
        "confirmation",
        get_courier_from_tags("tags", rules).alias("courier"),
    )
