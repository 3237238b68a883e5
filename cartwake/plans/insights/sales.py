"""Sales reports: revenue, discount code performance and branch fulfillment speed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, unix_date, upper

from cartwake.functions.dates import truncate_to_month
from cartwake.functions.numbers import total
from cartwake.functions.text import blank_to_null, tidy
from cartwake.operators.columns import (
    cast_decimals_to_double,
    aliased_columns,
    union_by_name,
)
from cartwake.plans.insights.facts import get_dated_sales
from cartwake.sources.catalog import read_table


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders, revenue and discounts by month, province and channel, with subtotals and a grand total."""
    dimensions = ["month", "city", "source_name"]
    # Pre-aggregate at the finest grain so that order rows are not replicated for each grouping set.
    base_totals = (
        get_dated_sales(read_table(spark, data_dir, "stored_orders"))
        .withColumns(
            {
                "month": truncate_to_month("created_date"),
                "discount": col("discount_amount"),
            }
        )
        .groupBy(*dimensions)
        .agg(
            *aliased_columns(
                orders="count(*)",
                priced="count(final_price)",
                paid="sum(final_price)",
                off="sum(discount)",
            )
        )
    )
    metrics = {
        "order_count": "zeroifnull(sum(orders))",
        "revenue": "double(zeroifnull(sum(paid)))",
        "discounts": "double(zeroifnull(sum(off)))",
        "mean_order_value": "try_divide(double(sum(paid)), sum(priced))",
    }
    subtotals = base_totals.groupingSets(
        [dimensions[:depth] for depth in (3, 2, 1)], *dimensions
    ).agg(
        *aliased_columns(
            depth="int(3 - grouping(city) - grouping(source_name))", **metrics
        )
    )
    grand_total = base_totals.agg(*aliased_columns(depth="0", **metrics))
    return union_by_name(subtotals, grand_total).select("depth", *dimensions, *metrics)


def discount_code_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, customers, first orders, cancellations, revenue and discounts by discount code."""
    orders = read_table(spark, data_dir, "stored_orders").withColumns(
        {"discount_code": upper(tidy("discount_code")), "phone": blank_to_null("phone")}
    )
    is_active = expr("fulfillment_status IS DISTINCT FROM 'cancelled'")
    code_totals = orders.groupBy("discount_code").agg(
        *aliased_columns(order_count="count(*)", customers="count(DISTINCT phone)"),
        count_if(~is_active).alias("cancelled"),
        total("final_price", where=is_active).alias("revenue"),
        total("discount_amount", where=is_active).alias("discounts"),
    )
    first_order_counts = (
        orders.filter("phone IS NOT NULL AND created_date IS NOT NULL")
        .groupBy("phone")
        .agg(
            *aliased_columns(
                first_code="min_by(discount_code, struct(created_date, order_id))"
            )
        )
        .groupBy("first_code")
        .count()
    )
    return cast_decimals_to_double(
        code_totals.join(
            first_order_counts, expr("discount_code <=> first_code"), "left"
        ).selectExpr(
            "discount_code",
            "order_count",
            "customers",
            "cancelled",
            "zeroifnull(count) AS first_orders",
            "revenue",
            "discounts",
        )
    )


def branch_fulfillment_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily fulfillment counts and lead times per branch, with rolling seven-day metrics."""
    daily_totals = (
        read_table(spark, data_dir, "stored_orders")
        .filter("fulfilled_date IS NOT NULL AND fulfillment_days IS NOT NULL")
        .groupBy("branch", "fulfilled_date")
        .agg(
            *aliased_columns(
                order_count="count(*)",
                within_a_day="count_if(fulfillment_days = 0)",
                max_days="max(fulfillment_days)",
                waited="sum(fulfillment_days)",
            )
        )
    )
    # Each window partition has one row per day, regardless of the branch's order volume.
    rolling_window = (
        Window.partitionBy("branch")
        .orderBy(unix_date("fulfilled_date"))
        .rangeBetween(-6, 0)
    )
    week_orders = F.sum("order_count").over(rolling_window)
    rolling_metrics = {
        "week_orders": week_orders,
        "week_mean_days": F.sum("waited").over(rolling_window) / week_orders,
    }
    return daily_totals.withColumns(rolling_metrics).drop("waited")
