"""DuckDB reference SQL for the delivery reports under the default settings. Favors readability over performance."""

from pyspark.sql.types import StructType

from cartwake import schemas
from cartwake.functions.sql import (
    columns,
    is_not_blank,
    number,
    try_parse_timestamp,
    plain,
    parse_report_date,
    tidied,
    select_sheet_rows,
    null_if_blank,
)
from cartwake.plans.deliveries.published import (
    DELIVERY_SHEET_SCHEMA,
    ORDER_SHEET_SCHEMA,
)
from cartwake.plans.shipping.sql import MERGED_SHIPMENTS, repair_awb_sql
from cartwake.plans.storefront.sql import INCREMENTAL_ORDERS
from cartwake.plans.warehouse.sql import MERGED_WAREHOUSE_ORDERS


def _reconciliation_sql(warehouse: str, shipments: str) -> str:
    return f"""
    WITH picked AS (
        SELECT * FROM (SELECT * REPLACE ({tidied("awb")} AS awb) FROM {warehouse}
            WHERE scheduled_at >= DATE '2026-01-01')
        QUALIFY awb IS NULL OR order_id = max(order_id) OVER (PARTITION BY awb)
    ),
    shipped AS (SELECT * FROM {shipments} WHERE date_shipped >= DATE '2026-01-01'),
    paired AS (
        SELECT coalesce(scheduled_at, date_shipped)::DATE AS report_date, awb, return_awb,
            coalesce(picked.order_id, {null_if_blank("shipped.order_id")}) AS order_id, date_shipped,
            coalesce({tidied("shipped.status")}, {tidied("picked.status")}) AS status, status_date,
            (coalesce(shipping_cost, 0) + coalesce(flyers_cost, 0))::DOUBLE AS shipping_cost,
            floor((epoch(status_date) - epoch(coalesce(scheduled_at, date_shipped))) / 86400)::BIGINT AS transit_days,
            phone, quantity, picked.product, attempts, problem_reason,
            coalesce({tidied("shipped.payment_type")}, {tidied("picked.payment_type")}) AS payment_type,
            cod_value::DOUBLE AS cod_value, carrier, shipment_type,
            CASE WHEN shipped.awb IS NULL THEN 'Warehouse Only' WHEN picked.order_id IS NULL THEN 'Shipping'
                ELSE 'WH-Shipping' END AS data_source,
            order_status, order_count, invoiced, online_payment, price_excl_tax, price_incl_tax, net_price, city
        FROM picked FULL JOIN shipped USING (awb)
    )
    SELECT {columns(schemas.DELIVERIES)} FROM paired, LATERAL (SELECT
        CASE WHEN status = 'Lost' THEN 'Lost'
            WHEN transit_days IS NULL THEN NULL
            WHEN status IN ('In Progress', 'OFR', 'Delivered', 'Returned')
                THEN IF(transit_days <= 3, 'On Time', 'Delayed')
            WHEN status = 'Exchanged' THEN IF(transit_days <= 5, 'On Time', 'Delayed')
        END AS delivery_class,
        CASE WHEN status IN ('Delivered', 'Returned', 'Exchanged', 'Lost') THEN NULL
            WHEN coalesce(shipment_type, '') NOT IN ('Outbound', 'Exchange Request') THEN NULL
            WHEN {is_not_blank("problem_reason")} THEN 'Failed Attempt'
            WHEN status IN ('In Progress', 'Not Found') AND transit_days > IF(shipment_type = 'Outbound', 3, 4)
                THEN 'Failed Attempt'
        END AS ndr
    )
    """


def _order_deliveries_sql(orders: str, deliveries: str) -> str:
    return f"""
    SELECT order_id, delivery.awb, created_date, final_price::DOUBLE AS final_price, payment, discount_code, sale.phone,
        discount_amount::DOUBLE AS discount_amount, created_day, created_hour, confirmation, sale.city,
        report_date, delivery.product, delivery.quantity, return_awb, status, status_date, transit_days, problem_reason,
        delivery_class, attempts, IF(sale.order_id IS NULL, 'Warehouse', 'Shopify') AS data_source
    FROM (SELECT * FROM {orders} WHERE created_date >= DATE '2025-03-01') sale
        FULL JOIN (SELECT * FROM ({deliveries}) WHERE report_date >= DATE '2025-03-01') delivery USING (order_id)
    """


DELIVERIES = _reconciliation_sql("warehouse_orders", "stored_shipments")
DELIVERIES_AFTER_EXPORTS = _reconciliation_sql(
    "warehouse_orders", f"({MERGED_SHIPMENTS})"
)
ORDER_DELIVERIES = _order_deliveries_sql("stored_orders", DELIVERIES)
ORDER_DELIVERIES_AFTER_REFRESH = _order_deliveries_sql(
    f"({INCREMENTAL_ORDERS})",
    _reconciliation_sql(f"({MERGED_WAREHOUSE_ORDERS})", f"({MERGED_SHIPMENTS})"),
)

PUBLISHED_DELIVERIES = f"""
SELECT row_number() OVER (ORDER BY report_date DESC, awb NULLS FIRST, order_id NULLS FIRST) AS position,
    coalesce(COLUMNS(*)::VARCHAR, '')
FROM (
    SELECT * REPLACE ({plain("shipping_cost")} AS shipping_cost, {plain("cod_value")} AS cod_value) FROM ({DELIVERIES})
)
"""

AWB_OWNERS = f"""
SELECT *, IF(awb IS NULL, 1, count(*) OVER (PARTITION BY awb)) AS order_count
FROM (SELECT order_id, {tidied("awb")} AS awb, scheduled_at FROM warehouse_orders)
    LEFT JOIN (SELECT order_id, created_date FROM stored_orders) USING (order_id)
QUALIFY awb IS NULL OR 1 = row_number() OVER (
    PARTITION BY awb ORDER BY scheduled_at::DATE DESC NULLS LAST, created_date DESC NULLS LAST, order_id
)
"""

_COMPARED_COLUMNS = ("status", "delivery_class", "ndr", "data_source")
_CONTEXT_COLUMNS = ("order_id", "carrier", "phone", "problem_reason")
REPORT_CHANGES = f"""
SELECT awb,
    CASE WHEN earlier.awb IS NULL THEN 'added' WHEN later.awb IS NULL THEN 'removed' ELSE 'changed' END AS change,
    {", ".join(f"IF(later.awb IS NULL, earlier.{name}, later.{name}) AS {name}" for name in _CONTEXT_COLUMNS)},
    {", ".join(f"earlier.{name} AS old_{name}, later.{name} AS new_{name}" for name in _COMPARED_COLUMNS)}
FROM ({DELIVERIES}) earlier FULL JOIN ({DELIVERIES_AFTER_EXPORTS}) later USING (awb)
WHERE awb IS NOT NULL AND ({" OR ".join(f"earlier.{name} IS DISTINCT FROM later.{name}" for name in _COMPARED_COLUMNS)})
"""


def _parse_sheet_sql(sheet: str, keys: list[str], schema: StructType) -> str:
    def parse_date(expr: str) -> str:
        timestamp_expr = try_parse_timestamp(
            expr, r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", "%Y-%m-%d %H:%M:%S"
        )
        return f"coalesce({parse_report_date(expr)}, {timestamp_expr})::DATE"

    parsers = {
        schemas.STRING: tidied,
        schemas.DATE: parse_date,
        schemas.MONEY: lambda expr: f"{number(expr)}::DOUBLE",
        schemas.LONG: lambda expr: f"trunc({number(expr)})::BIGINT",
    }
    exprs = {key: tidied(key) for key in keys} | {
        field.name: parsers[field.dataType](field.name) for field in schema
    }
    select_list = ", ".join(f"{expr} AS {name}" for name, expr in exprs.items())
    return f"(SELECT [file_id, sheet_no, row_no] AS place, {select_list} FROM {select_sheet_rows(sheet, list(exprs))})"


JOINED_SHEETS = f"""
WITH sales AS (FROM {_parse_sheet_sql("Shopify Data", ["order_id"], ORDER_SHEET_SCHEMA)} WHERE created_date >= '2025-03-01'),
deliveries AS (
    FROM {_parse_sheet_sql("Warehouse Shipping", ["order_id", "awb"], DELIVERY_SHEET_SCHEMA)} WHERE report_date >= '2025-03-01'
)
SELECT order_id, awb, {columns(ORDER_SHEET_SCHEMA)}, {columns(DELIVERY_SHEET_SCHEMA)},
    IF(sales.place IS NULL, 'Warehouse', 'Shopify') AS data_source
FROM sales FULL JOIN deliveries USING (order_id)
QUALIFY awb IS NULL OR 1 = row_number() OVER (
    PARTITION BY awb ORDER BY report_date DESC, created_date DESC NULLS LAST, deliveries.place, sales.place
)
"""

RETURN_FINDINGS = f"""
WITH booked AS (
    SELECT {repair_awb_sql("awb")} AS parcel, min(return_date) AS booked_date
    FROM {_parse_sheet_sql("Warehouse Shipping", ["awb"], schemas.build_struct(return_date=schemas.DATE))}
    WHERE parcel IS NOT NULL GROUP BY parcel
)
SELECT coalesce(stored.awb, parcel) AS awb, order_id, carrier, status, status_date, booked_date,
    CASE WHEN stored.awb IS NULL THEN 'unknown_parcel' WHEN coalesce(status, '') != 'Returned' THEN 'not_reported'
        WHEN parcel IS NULL THEN 'not_listed' WHEN booked_date IS NULL THEN 'not_booked' ELSE 'booked' END AS finding,
    coalesce(booked_date, DATE '2026-08-03') - status_date AS days_waited
FROM stored_shipments stored FULL JOIN booked ON stored.awb = parcel
WHERE booked_date IS NOT NULL OR status = 'Returned'
"""
