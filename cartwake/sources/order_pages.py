"""Parse raw responses from the storefront's order API."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    exists,
    expr,
    from_json,
    get,
    lit,
    posexplode,
    schema_of_variant,
    size,
    struct,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, StructType, VariantType

from cartwake.functions.classifiers import split_tags
from cartwake.functions.dates import utc_time
from cartwake.operators.columns import prevent_inlining
from cartwake.schemas import (
    ADDRESS,
    BOOLEAN,
    LONG,
    STRING,
    STRING_ARRAY,
    TRACKING,
    build_struct,
    texts,
)

_MONEY_SCHEMA = build_struct(shopMoney=build_struct(amount=STRING))
_LINE_ITEM_SCHEMA = build_struct(
    **texts("name title sku"),
    quantity=LONG,
    currentQuantity=LONG,
    originalUnitPriceSet=_MONEY_SCHEMA,
    discountedTotalSet=_MONEY_SCHEMA,
    product=build_struct(productType=STRING),
)
ORDER = build_struct(
    **texts(
        "name createdAt updatedAt cancelledAt displayFulfillmentStatus displayFinancialStatus sourceName"
    ),
    paymentGatewayNames=STRING_ARRAY,
    discountCodes=STRING_ARRAY,
    # Either an array or a comma-separated string.
    tags=VariantType(),
    shippingAddress=ADDRESS,
    billingAddress=ADDRESS,
    subtotalPriceSet=_MONEY_SCHEMA,
    totalPriceSet=_MONEY_SCHEMA,
    totalShippingPriceSet=_MONEY_SCHEMA,
    totalDiscountsSet=_MONEY_SCHEMA,
    currentTotalDiscountsSet=_MONEY_SCHEMA,
    lineItems=build_struct(edges=ArrayType(build_struct(node=_LINE_ITEM_SCHEMA))),
    fulfillments=ArrayType(
        build_struct(
            createdAt=STRING, trackingInfo=TRACKING, location=build_struct(id=STRING)
        )
    ),
)
# Minimal schema for jobs that only count the orders on a page.
ORDER_NAME_SCHEMA = build_struct(name=STRING)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}


def _parse_page_body(page_schema: StructType) -> Column:
    """Parse the body inside a JSON envelope. Without it, the parser would ignore content after the first value."""
    envelope = concat(lit('{"pages":['), "body", lit('],"closed":true}'))
    return from_json(
        envelope,
        build_struct(pages=ArrayType(page_schema), closed=BOOLEAN, damaged=STRING),
        _STRICT_JSON_OPTIONS,
    )


def _is_single_json_object(envelope: Column) -> Column:
    values = envelope["pages"]
    return (
        envelope["damaged"].isNull()
        & envelope["closed"]
        & (size(values) == 1)
        & get(values, 0).isNotNull()
    )


def parse_pages(pages: DataFrame, order_schema: StructType = ORDER) -> DataFrame:
    """Parse each page, adding a `failure` reason for failed pages, and `edges` and `has_next_page` for valid ones.

    A page is valid only if its HTTP status is 200 and its body is one complete JSON object without errors.
    Data in failed pages is ignored because it may be partial.
    """
    connection_schema = build_struct(
        pageInfo=build_struct(hasNextPage=BOOLEAN, endCursor=STRING),
        edges=ArrayType(build_struct(node=order_schema)),
    )
    # A field type mismatch also marks the record as corrupt, so fall back to a syntax-only check if the full parse fails.
    is_valid_json = _is_single_json_object(col("parsed")) | exists(
        array(_parse_page_body(build_struct(errors=STRING))), _is_single_json_object
    )
    failure_expr = """
        CASE
            WHEN http_status IS NULL THEN 'no response'
            WHEN http_status != 200 THEN 'HTTP status ' || http_status
            WHEN is_whole IS NOT TRUE THEN 'not one complete JSON object'
            ELSE 'errors: ' || get(parsed.pages, 0).errors
        END AS failure
    """
    return (
        pages.withColumn(
            "parsed",
            prevent_inlining(
                _parse_page_body(
                    build_struct(
                        errors=STRING, data=build_struct(orders=connection_schema)
                    )
                )
            ),
        )
        .withColumn("is_whole", is_valid_json)
        .selectExpr("*", failure_expr)
        .withColumn(
            "orders",
            expr("IF(failure IS NULL, get(parsed.pages, 0).data.orders, NULL)"),
        )
        .selectExpr(
            *pages.columns,
            "failure",
            "orders.edges",
            "orders.pageInfo.hasNextPage AS has_next_page",
        )
    )


def failed_pages(parsed_pages: DataFrame) -> DataFrame:
    """Return the failed pages with their raw columns and a failure `reason`."""
    return (
        parsed_pages.filter("failure IS NOT NULL")
        .drop("edges", "has_next_page")
        .withColumnRenamed("failure", "reason")
    )


def _parse_tags(tags: Column) -> Column:
    """Convert tags to an array based on each row's variant type. Types other than array or string return null."""
    tags_string, tags_array = (
        try_variant_get(tags, "$", data_type)
        for data_type in ("string", "array<string>")
    )
    return when(schema_of_variant(tags) == "STRING", split_tags(tags_string)).otherwise(
        tags_array
    )


def page_orders(parsed_pages: DataFrame) -> DataFrame:
    """Explode valid pages into order version rows, each with its `page_id` and `position` on the page."""
    nodes = parsed_pages.select(
        "page_id", "fetched_at", posexplode("edges.node").alias("index", "node")
    )
    fulfillments = transform(
        "node.fulfillments",
        lambda fulfillment: struct(
            utc_time(fulfillment["createdAt"]).alias("created_at"),
            fulfillment["trackingInfo"].alias("tracking"),
            fulfillment["location"]["id"].alias("location_id"),
        ),
    )
    timestamp_fields = {
        "created_at": "node.createdAt",
        "updated_at": "node.updatedAt",
        "cancelled_at": "node.cancelledAt",
    }
    array_columns = {
        "tags": _parse_tags(col("node.tags")),
        "fulfillments": fulfillments,
    }
    typed_nodes = nodes.withColumns(
        {name: utc_time(field) for name, field in timestamp_fields.items()}
        | array_columns
    )
    return typed_nodes.selectExpr(
        "page_id",
        "index + 1L AS position",
        "fetched_at AS landed_at",
        "node.name AS order_name",
        *timestamp_fields,
        "node.displayFulfillmentStatus AS fulfillment_status",
        "node.displayFinancialStatus AS financial_status",
        "node.sourceName AS source_name",
        "node.paymentGatewayNames AS gateways",
        "node.discountCodes AS discount_codes",
        "tags",
        "node.shippingAddress AS shipping_address",
        "node.billingAddress AS billing_address",
        "node.subtotalPriceSet.shopMoney.amount AS subtotal_price",
        "node.totalPriceSet.shopMoney.amount AS total_price",
        "node.totalShippingPriceSet.shopMoney.amount AS shipping_price",
        "node.totalDiscountsSet.shopMoney.amount AS total_discounts",
        "node.currentTotalDiscountsSet.shopMoney.amount AS current_discounts",
        """transform(node.lineItems.edges.node, item -> struct(
            item.name, item.title, item.sku, item.quantity,
            item.currentQuantity AS current_quantity,
            item.originalUnitPriceSet.shopMoney.amount AS unit_price,
            item.discountedTotalSet.shopMoney.amount AS discounted_total,
            item.product.productType AS product_type
        )) AS line_items""",
        "fulfillments",
    )
