"""Aggregate transfer lines to one row per order and upsert them into the warehouse table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, row_number

from cartwake.functions.dates import erp_time
from cartwake.functions.identifiers import warehouse_order_id
from cartwake.functions.numbers import to_number_or_zero, format_plain_number
from cartwake.functions.text import tidy
from cartwake.notices import log_metrics
from cartwake.operators.columns import (
    cast_decimals_to_double,
    aliased_columns,
    union_by_name,
)
from cartwake.operators.keys import prepare_merge_batch
from cartwake.operators.lists import (
    SMALL_GROUP_ROWS,
    get_first_occurrences,
    concat_distinct,
    collect_ordered_rows,
    split_by_group_size,
    with_row_sequence,
)
from cartwake.operators.packed_texts import with_texts_packed
from cartwake.plans.warehouse.exports import (
    validate_export_schema,
    forward_fill_transfer_headers,
    newest_exports,
    order_profiles,
    filter_rows_by_exports,
    aggregate_order_profiles,
)
from cartwake.schemas import TRANSFER_FIELDS, WAREHOUSE_ORDERS
from cartwake.session import materialize, run_concurrently
from cartwake.settings import DEFAULTS, Settings
from cartwake.sizing import materialize_if_needed
from cartwake.sources.catalog import read_table
from cartwake.workspace import Workspace

_LINE_TEXT_COLUMNS = (
    "pricelist_item",
    "order_status",
    "price_excl_tax",
    "price_incl_tax",
)
_PRODUCT_TEXT_COLUMNS = ("product", "quantity", *_LINE_TEXT_COLUMNS)
_ORDER_TEXT_COLUMNS = [
    name
    for name in WAREHOUSE_ORDERS.names
    if name not in ("order_id", "scheduled_at", *_PRODUCT_TEXT_COLUMNS)
]
_ORDER_SORT_COLUMNS = ("scheduled_at", "order_id")

_OPTIONAL_COLUMNS = (
    "status",
    "priority",
    "address",
    "source_location",
    "batch_transfer",
    "destination_location",
    "customer_street",
)
REQUIRED_TRANSFER_COLUMNS = [
    name for name in TRANSFER_FIELDS if name not in _OPTIONAL_COLUMNS
]


def consolidate_orders(
    lines: DataFrame,
    small_group_rows: int = SMALL_GROUP_ROWS,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Aggregate to one row per order, concatenating each text column's distinct values in first-seen order.

    Line-level values are aggregated per product, then deduplicated across the order's products.
    Equal quantities therefore appear once; `aggregate_product_totals` keeps products and quantities aligned.
    `scheduled_at` is null if an order has conflicting timestamps. Lines with a null order ID form one row.
    `sizes` can supply each order's precomputed `row_count`, which saves one of the three passes over the lines.
    """
    cleaned_lines = with_row_sequence(
        lines.withColumnRenamed("reference", "awb")
    ).select(
        "seq",
        warehouse_order_id("source_document").alias("order_id"),
        to_number_or_zero("quantity").alias("quantity"),
        erp_time("scheduled_date").alias("earliest"),
        *(
            tidy(name).alias(name)
            for name in ("product", *_LINE_TEXT_COLUMNS, *_ORDER_TEXT_COLUMNS)
        ),
    )
    small_groups, large_groups = split_by_group_size(
        cleaned_lines.withColumn("latest", col("earliest")),
        "order_id",
        small_group_rows,
        sizes,
    )
    # Rows that only contribute a text value have a null quantity.
    agg_exprs = {
        "quantity": "sum(quantity)",
        "earliest": "min(earliest)",
        "latest": "max(latest)",
    }
    product_aggs = aliased_columns(
        seq="min(seq) FILTER (WHERE quantity IS NOT NULL)", **agg_exprs
    )
    group_keys_by_column = dict.fromkeys(
        _LINE_TEXT_COLUMNS, ("order_id", "product")
    ) | dict.fromkeys(_ORDER_TEXT_COLUMNS, ("order_id",))
    reduced_lines = union_by_name(
        small_groups,
        get_first_occurrences(large_groups, group_keys_by_column, **agg_exprs),
    )
    # Repartition by order_id so the product-level and order-level aggregations share one shuffle.
    products = (
        with_texts_packed(
            reduced_lines, lambda df: df.repartition("order_id"), used=["order_id"]
        )
        .groupBy("order_id", "product")
        .agg(
            collect_ordered_rows(_LINE_TEXT_COLUMNS).alias("lines"),
            collect_ordered_rows(_ORDER_TEXT_COLUMNS).alias("headers"),
            *product_aggs,
        )
        .withColumns(
            concat_distinct("lines", _LINE_TEXT_COLUMNS)
            | {"quantity": format_plain_number("quantity")}
        )
    )
    orders = products.groupBy("order_id").agg(
        collect_ordered_rows(_PRODUCT_TEXT_COLUMNS, where="quantity IS NOT NULL").alias(
            "products"
        ),
        *aliased_columns(
            headers="sort_array(flatten(collect_list(headers)))",
            scheduled_at="IF(min(earliest) = max(latest), min(earliest), NULL)",
        ),
    )
    text_columns = concat_distinct("products", _PRODUCT_TEXT_COLUMNS) | concat_distinct(
        "headers", _ORDER_TEXT_COLUMNS
    )
    return orders.withColumns(text_columns).selectExpr(*WAREHOUSE_ORDERS.names)


def extract_product_lines(lines: DataFrame, settings: Settings) -> DataFrame:
    """Forward-fill continuation lines and select seq, order_id, product, price_incl_tax and a numeric quantity."""
    return with_row_sequence(forward_fill_transfer_headers(lines, settings)).select(
        "seq",
        warehouse_order_id("source_document").alias("order_id"),
        *(tidy(name).alias(name) for name in ("product", "price_incl_tax")),
        to_number_or_zero("quantity").alias("quantity"),
    )


def aggregate_product_totals(lines: DataFrame, settings: Settings) -> DataFrame:
    """Sum quantity by order and product. `position` ranks each order's products by first occurrence."""
    totals_by_price = (
        extract_product_lines(lines, settings)
        .groupBy("order_id", "product", "price_incl_tax")
        .agg(
            *aliased_columns(
                seq="min(seq)", quantity="sum(quantity)", line_count="count(*)"
            )
        )
    )
    # Pre-aggregation leaves one row per order, product and price, regardless of the order's line count.
    product_totals = (
        totals_by_price.repartition("order_id")
        .groupBy("order_id", "product")
        .agg(
            collect_ordered_rows(["price_incl_tax"]).alias("prices"),
            *aliased_columns(
                seq="min(seq)", quantity="sum(quantity)", line_count="sum(line_count)"
            ),
        )
        .withColumns(concat_distinct("prices", ["price_incl_tax"]))
    )
    position = (
        row_number().over(Window.partitionBy("order_id").orderBy("seq")).cast("bigint")
    )
    return product_totals.select(
        "order_id",
        "product",
        position.alias("position"),
        "quantity",
        "line_count",
        "price_incl_tax",
    )


def consolidate_exports(
    workspace: Workspace, required_feeds: Sequence[str] = (), fill: bool = False
) -> DataFrame:
    """Consolidate the latest transfer exports into the `warehouse_batch` table, oldest order first.

    With `fill`, continuation lines are forward-filled from the preceding order instead of grouped under a null ID.
    """
    lines = validate_export_schema(
        workspace.feed_as_found("transfer_lines"),
        "transfer_lines",
        REQUIRED_TRANSFER_COLUMNS,
    )
    lines = filter_rows_by_exports(
        lines, newest_exports(workspace.feed("export_files"), required_feeds)
    )
    if fill:
        lines = materialize_if_needed(
            forward_fill_transfer_headers(lines, workspace.settings), "filled-lines"
        )
    profiles = materialize(order_profiles(lines, workspace.settings), "order-profiles")
    # orderBy samples its input first, so materialize the orders to avoid consolidating them twice.
    _, orders = run_concurrently(
        workspace.spark,
        lambda: log_metrics(aggregate_order_profiles(profiles), "transfer lines"),
        lambda: materialize(consolidate_orders(lines, sizes=profiles), "consolidated"),
    )
    sorted_orders = with_texts_packed(
        orders, lambda df: df.orderBy(*_ORDER_SORT_COLUMNS), used=_ORDER_SORT_COLUMNS
    )
    return workspace.table("warehouse_batch").replace(sorted_orders)


def load_warehouse_orders(workspace: Workspace, fill: bool = False) -> DataFrame:
    """Consolidate the latest transfer exports, upsert them into the warehouse table, and return the table."""
    orders = consolidate_exports(workspace, required_feeds=["transfer"], fill=fill)
    batch = with_texts_packed(
        orders,
        lambda df: prepare_merge_batch(df, "order_id", _ORDER_SORT_COLUMNS),
        used=_ORDER_SORT_COLUMNS,
    )
    return workspace.table("warehouse_orders").upsert(batch, ["order_id"])


def read_latest_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    exports = newest_exports(read_table(spark, data_dir, "export_files"))
    return filter_rows_by_exports(
        read_table(spark, data_dir, "transfer_lines"), exports
    )


def consolidate_warehouse(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Consolidate the ERP's transfer lines into one row per order, keeping every distinct value."""
    return consolidate_exports(Workspace.trial(spark, data_dir, settings))


def sync_warehouse_orders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Consolidate the transfer exports and upsert them into the warehouse table."""
    return load_warehouse_orders(Workspace.trial(spark, data_dir, settings))


def order_product_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum quantity by order and product so that products and quantities stay aligned."""
    return cast_decimals_to_double(
        aggregate_product_totals(read_latest_transfers(spark, data_dir), settings)
    )


def warehouse_order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders whose lines have conflicting tracking numbers or timestamps, which prevents matching them to a parcel."""
    cleaned_lines = read_latest_transfers(spark, data_dir).select(
        warehouse_order_id("source_document").alias("order_id"),
        tidy("reference").alias("awb"),
        erp_time("scheduled_date").cast("string").alias("scheduled_at"),
    )
    return (
        cleaned_lines.unpivot("order_id", ["awb", "scheduled_at"], "field", "value")
        .dropna()
        .groupBy("order_id", "field")
        .agg(
            *aliased_columns(
                distinct_values="count(DISTINCT value)",
                lowest="min(value)",
                highest="max(value)",
            )
        )
        .filter("distinct_values > 1")
    )
