"""Product reports: top sellers, market basket analysis, return rates and catalogue gaps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    desc,
    explode,
    explode_outer,
    expr,
    flatten,
    lit,
    lower,
    transform,
    when,
)

from cartwake.functions.dates import truncate_to_month
from cartwake.functions.lines import bundle_parts
from cartwake.functions.orders import extract_branch_number
from cartwake.functions.text import (
    blank_to_null,
    is_filled,
    list_members,
    split_comma_list,
)
from cartwake.operators.baskets import find_frequent_pairs
from cartwake.operators.columns import aliased_columns
from cartwake.operators.keys import deduplicate_by_key, top_n_per_key
from cartwake.plans.insights.facts import (
    filter_outbound,
    explode_sales_lines,
    exclude_cancelled_orders,
)
from cartwake.plans.storefront.orders import read_current_orders
from cartwake.session import materialize
from cartwake.sizing import materialize_if_needed
from cartwake.sources.catalog import read_rules, read_table


def top_products_by_month(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """List each month's top products by line-item revenue, with their share of monthly revenue."""
    monthly_sku_sales = (
        explode_sales_lines(read_table(spark, data_dir, "stored_orders"))
        .groupBy(truncate_to_month("created_date").alias("month"), "sku")
        .agg(*aliased_columns(units="sum(quantity)", revenue="sum(item_total)"))
    )
    monthly_sku_sales = materialize_if_needed(monthly_sku_sales, "monthly-skus")
    monthly_totals = monthly_sku_sales.groupBy("month").agg(
        *aliased_columns(month_revenue="sum(revenue)")
    )
    top_skus = top_n_per_key(
        monthly_sku_sales, ["month"], [desc("revenue"), "sku"], places, "place"
    )
    return top_skus.join(monthly_totals, "month").selectExpr(
        "month",
        "bigint(place)",
        "sku",
        "double(units)",
        "double(revenue)",
        "try_divide(double(revenue), double(month_revenue)) AS share",
    )


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of orders returned undelivered and the most common return reason for each SKU."""
    closed_shipments = filter_outbound(
        read_table(spark, data_dir, "stored_shipments"), "Delivered", "Returned"
    )
    is_returned = col("status") == "Returned"
    outcomes = deduplicate_by_key(
        closed_shipments, ["order_id"], ["date_shipped", "awb"], keep="last"
    ).select(
        "order_id",
        is_returned.alias("came_back"),
        when(is_returned, blank_to_null("problem_reason")).alias("reason"),
    )
    return (
        read_table(spark, data_dir, "stored_orders")
        .join(outcomes, "order_id")
        .select(explode(list_members("sku")).alias("sku"), "came_back", "reason")
        .groupBy("sku", "reason")
        .agg(*aliased_columns(orders="count(*)", returns="count_if(came_back)"))
        .groupBy("sku")
        .agg(
            *aliased_columns(
                order_count="sum(orders)",
                returned="sum(returns)",
                return_rate="sum(returns) / sum(orders)",
                top_reason="min_by(reason, struct(-returns, reason)) FILTER (WHERE reason IS NOT NULL)",
            )
        )
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, min_orders: int = 3
) -> DataFrame:
    """Find product pairs frequently ordered together and compute their lift, to identify bundle candidates."""
    orders = exclude_cancelled_orders(read_table(spark, data_dir, "stored_orders"))
    baskets = materialize(
        orders.select("order_id", list_members("sku").alias("skus")), "baskets"
    )
    basket_count = baskets.filter("size(skus) > 0").count()
    pairs = find_frequent_pairs(baskets, min_orders).toDF(
        "sku_a", "sku_b", "together", "orders_a", "orders_b"
    )
    return pairs.withColumn(
        "lift",
        expr(f"double(together) * {basket_count} / (double(orders_a) * orders_b)"),
    )


def catalogue_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of the SKUs, locations and product aliases that match no mapping rule."""
    rules = read_rules(spark, data_dir)
    order_terms = read_current_orders(spark, data_dir).select(
        flatten(transform(array_compact("line_items.sku"), bundle_parts)).alias("skus"),
        array(extract_branch_number("fulfillments")).alias("locations"),
    )
    carrier_terms = read_table(spark, data_dir, "carrier_rows").select(
        lit("product_alias"), split_comma_list(lower("product"))
    )
    terms = (
        order_terms.selectExpr(
            "stack(2, 'sku', skus, 'branch', locations) AS (rule_set, terms)"
        )
        .union(carrier_terms)
        .select("rule_set", explode_outer("terms").alias("term"))
        .filter(is_filled("term"))
    )
    # Products that already use their catalogue name need no alias.
    rule_sets = {name: rules.rule_set(name) for name in ("sku", "branch")}
    rule_sets["product_alias"] = (
        rules.rule_set("product_alias")
        .keeping_labels(rule_sets["sku"])
        .with_terms(str.lower)
    )
    labels = (
        when(col("rule_set") == name, rule_set.label("term"))
        for name, rule_set in rule_sets.items()
    )
    return (
        terms.filter(coalesce(*labels).isNull())
        .groupBy("rule_set", "term")
        .agg(*aliased_columns(uses="count(*)"))
    )
