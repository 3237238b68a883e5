"""Data quality metrics for storefront loads, and a field-level order change log."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count_if

from cartwake.functions.lines import count_exported_lines
from cartwake.functions.orders import is_refunded
from cartwake.operators.columns import aliased_columns
from cartwake.operators.keys import deduplicate_by_key
from cartwake.operators.ordered import OrderedGroups
from cartwake.operators.skew import HotKeys, rank_by_count
from cartwake.plans.storefront.orders import (
    read_current_orders,
    with_charges,
    with_order_id,
    with_statuses,
)
from cartwake.settings import DEFAULTS, Settings
from cartwake.sources.catalog import read_table

_COUNTED_FIELDS = ["fulfillment_status", "payment_status", "source_name"]
_TRACKED_FIELDS = ("fulfillment_status", "financial_status", "total_price", "tags")


def value_distributions(rows: DataFrame) -> DataFrame:
    """Sum `line_count` for each status and channel value, and rank the values within each field."""
    unpivoted = rows.unpivot("line_count", _COUNTED_FIELDS, "field", "value").filter(
        "value IS NOT NULL"
    )
    counts = unpivoted.groupBy("field", "value").agg(
        *aliased_columns(line_count="sum(line_count)")
    )
    return rank_by_count(counts, "field", "value", "line_count").drop("group_total")


def compute_discount_stats(rows: DataFrame, weights: Mapping[str, str]) -> DataFrame:
    """Compute `discount_amount` statistics, one row per grain. `weights` maps each grain to a SQL row weight."""
    stats_exprs = [f"""struct(
            '{grain}' AS grain,
            coalesce(sum({weight}), 0) AS row_count,
            coalesce(sum({weight}) FILTER (WHERE discount_amount > 0), 0) AS discounted,
            double(coalesce(sum(discount_amount * {weight}), 0)) AS total,
            double(sum(discount_amount * {weight})) / sum({weight}) AS mean,
            double(max(discount_amount)) AS maximum
        )""" for grain, weight in weights.items()]
    return rows.selectExpr(f"inline(array({', '.join(stats_exprs)}))")


def detect_field_changes(versions: DataFrame) -> DataFrame:
    """Return one row per tracked field that changed between consecutive order versions, ordered by `updated_at`."""
    versions = with_order_id(versions).withColumn("tags", concat_ws("|", "tags"))
    snapshots = deduplicate_by_key(
        versions, ["order_id", "updated_at"], ["version_id"], keep="last"
    ).selectExpr(
        "order_id", "updated_at", f"struct({', '.join(_TRACKED_FIELDS)}) AS new"
    )
    version_groups = OrderedGroups(["order_id"], ["updated_at"])
    sliced = version_groups.slice_hot(
        snapshots, HotKeys.find(versions, version_groups.keys)
    )
    with_previous = version_groups.fold(
        sliced.withColumn("old", col("new")), {"old": "last"}
    ).filter("old IS NOT NULL")
    stack_args = ", ".join(
        f"'{field}', old.{field}, new.{field}" for field in _TRACKED_FIELDS
    )
    return with_previous.selectExpr(
        "order_id",
        "updated_at",
        f"stack({len(_TRACKED_FIELDS)}, {stack_args}) AS (field, old_value, new_value)",
    ).filter("old_value IS DISTINCT FROM new_value")


def order_mix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count total, cancelled, refunded and point-of-sale orders as a sanity check on each load.

    `other` is the total minus the cancelled and refunded counts, so an order that is both is subtracted twice.
    """
    counts = read_current_orders(spark, data_dir).agg(
        *aliased_columns(order_count="count(*)", cancelled="count(cancelled_at)"),
        count_if(is_refunded("financial_status")).alias("refunded"),
        count_if(col("source_name").isin(*settings.counter_channels)).alias("pos"),
    )
    return counts.selectExpr("*", "order_count - cancelled - refunded AS other")


def order_value_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of order lines by fulfillment status, payment status and sales channel."""
    orders = with_statuses(read_current_orders(spark, data_dir))
    return value_distributions(
        orders.withColumn("line_count", count_exported_lines("line_items"))
    )


def discount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize discounts at order grain and at line grain, where the export repeats them on every line."""
    orders = with_charges(read_current_orders(spark, data_dir)).withColumn(
        "lines", count_exported_lines("line_items")
    )
    return compute_discount_stats(orders, {"order": "1", "line": "lines"})


def order_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a field-level change log from the versions of each order, regardless of arrival order."""
    return detect_field_changes(read_table(spark, data_dir, "order_versions"))
