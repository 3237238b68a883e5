"""DuckDB reference queries for the storefront results under default settings. Written for clarity, not speed."""

import json

from cartwake.functions.sql import (
    columns,
    is_not_blank,
    matches_rule,
    label,
    number,
    phone,
    plain,
    tidied,
    trim_whitespace,
    null_if_blank,
)
from cartwake.schemas import STORED_ORDERS

ORDER_ID = null_if_blank(
    f"replace(replace({trim_whitespace('order_name')}, '#', ''), '.0', '')"
)
VERSIONS = (
    f"(SELECT *, {ORDER_ID} AS order_id FROM order_versions WHERE order_id IS NOT NULL)"
)
CURRENT_ORDERS = f"(SELECT DISTINCT ON (order_id) * FROM {VERSIONS} ORDER BY updated_at DESC, version_id DESC)"


def _contact_sql(field: str) -> str:
    return null_if_blank(
        f"coalesce(nullif(shipping_address.{field}, ''), billing_address.{field})"
    )


def _street_sql(address: str) -> str:
    return trim_whitespace(f"concat({address}.address1, ' ', {address}.address2)")


_STREET = null_if_blank(
    f"coalesce(nullif({_street_sql('shipping_address')}, ''), {_street_sql('billing_address')})"
)


def _to_cairo_time(utc_timestamp: str) -> str:
    return f"(({utc_timestamp}) AT TIME ZONE 'UTC') AT TIME ZONE 'Africa/Cairo'"


def _build_order_query(select_sql: str, orders_sql: str = CURRENT_ORDERS) -> str:
    """Prefix `select_sql` with the CTEs that transform the orders returned by `orders_sql`."""
    return f"""
    WITH current_orders AS {orders_sql},
    headers AS (
        SELECT order_id,
            IF(financial = 'refunded' OR cancelled_at IS NOT NULL, 'cancelled',
                coalesce(lower({tidied("fulfillment_status")}), 'unfulfilled')) AS fulfillment_status,
            CASE WHEN financial IN ('paid', 'fully_paid', 'authorized') THEN 'paid'
                WHEN financial IN ('partially_paid', 'partially_refunded') THEN 'partially_paid'
                WHEN financial IN ('refunded', 'voided') THEN 'refunded'
                WHEN financial = 'pending' OR financial IS NULL THEN 'unpaid' ELSE financial END AS payment_status,
            {tidied("gateways[1]")} AS gateway, {null_if_blank("discount_codes[1]")} AS discount_code,
            {_contact_sql("name")} AS customer_name, {_contact_sql("phone")} AS phone, {_contact_sql("province")} AS city,
            {_STREET} AS street,
            {null_if_blank("source_name")} AS source_name
        FROM (SELECT *, lower({tidied("financial_status")}) AS financial FROM current_orders)
    ),
    items AS (
        SELECT order_id, place, {null_if_blank("item.sku")} AS sku,
            {null_if_blank("coalesce(nullif(item.name, ''), item.title)")} AS product,
            {null_if_blank("item.product_type")} AS product_type,
            coalesce(item.current_quantity, item.quantity) AS quantity,
            coalesce({number("item.unit_price")}, 0) AS unit_price
        FROM current_orders, unnest(line_items) WITH ORDINALITY AS entries(item, place)
        WHERE quantity IS DISTINCT FROM 0
    ),
    lines AS (
        FROM items
        UNION ALL
        SELECT order_id, 1, NULL,
            CASE WHEN lower(financial_status) = 'refunded' THEN 'REFUNDED_ORDER'
                WHEN headers.fulfillment_status = 'cancelled' THEN 'CANCELLED_ORDER' ELSE 'EMPTY_ORDER' END,
            NULL, 0, 0
        FROM current_orders JOIN headers USING (order_id) ANTI JOIN items USING (order_id)
    ),
    charges AS (
        SELECT order_id, coalesce({number("shipping_price")}, 0) AS shipping_cost,
            ({number("subtotal_price")} - {number("total_price")} + shipping_cost) * 100 AS cents,
            (IF(cents % 2 = 0.5, floor(cents), round(cents)) * 0.01)::DECIMAL(24, 10) AS implied,
            coalesce({number("current_discounts")}, {number("total_discounts")}, IF(cents > 0, implied, 0))
                AS discount_amount
        FROM current_orders
    ),
    pricing AS (
        SELECT order_id, gross::DOUBLE AS gross, shipping_cost::DOUBLE AS shipping_cost,
            discount_amount::DOUBLE AS discount_amount,
            greatest(gross + shipping_cost - discount_amount, 0)::DOUBLE AS final_price
        FROM charges JOIN (SELECT order_id, sum(unit_price * coalesce(quantity, 0)) AS gross FROM lines
            GROUP BY 1) USING (order_id)
    ),
    dispatches AS (
        SELECT order_id, place, dispatch.*
        FROM current_orders, unnest(fulfillments) WITH ORDINALITY AS entries(dispatch, place)
    ),
    tracked AS (
        SELECT order_id,
            string_agg(DISTINCT entry.number, ', ' ORDER BY entry.number) FILTER ({is_not_blank("entry.number")}) AS awb,
            coalesce(
                first(entry.company ORDER BY created_at DESC, place, slot)
                    FILTER (created_at IS NOT NULL AND {is_not_blank("entry.company")}),
                last(entry.company ORDER BY place, slot) FILTER ({is_not_blank("entry.company")})
            ) AS carrier
        FROM dispatches, unnest(tracking) WITH ORDINALITY AS entries(entry, slot)
        GROUP BY order_id
    ),
    located AS (
        SELECT order_id, max(created_at) AS fulfilled_at,
            string_split(arg_max(location_id, place) FILTER ({is_not_blank("location_id")}), '/')[-1] AS site
        FROM dispatches GROUP BY order_id
    ),
    fulfilled AS (
        SELECT order_id, awb, fulfilled_at, carrier,
            coalesce({label("branch", matches_rule("site"))}, {null_if_blank("site")}) AS branch
        FROM current_orders LEFT JOIN tracked USING (order_id) LEFT JOIN located USING (order_id)
    ),
    calendar AS (
        SELECT order_id, placed::DATE AS created_date, strftime(placed, '%H:%M') AS created_hour,
            strftime(placed, '%a') AS created_day,
            'Week ' || IF(day(placed) > 28, 4, (day(placed) + 6) // 7) AS week_name,
            sent::DATE + IF(sent::DATE = DATE '2026-11-15' AND hour(sent) >= 14 AND confirmed, 1, 0) AS fulfilled_date,
            strftime(sent, '%H:%M') AS fulfillment_hour,
            greatest((epoch_us(sent) - epoch_us(placed)) // 86400000000, 0) AS fulfillment_days
        FROM (
            SELECT order_id, {_to_cairo_time("created_at")} AS placed, {_to_cairo_time("fulfilled_at")} AS sent,
                len([tag FOR tag IN tags IF tag ILIKE '%order confirmed%']) > 0 AS confirmed
            FROM current_orders JOIN fulfilled USING (order_id)
        )
    ),
    payments AS (
        SELECT order_id, gateway,
            IF(gateway IS NULL, 'COD', coalesce({label("payment", matches_rule("lower(gateway)"))}, 'Paid - ' || gateway))
                AS payment
        FROM headers
    ),
    tag_lists AS (
        SELECT order_id, [lower({trim_whitespace("tag")}) FOR tag IN coalesce(tags, []) IF tag != ''] AS tags
        FROM current_orders
    ),
    tag_labels AS (
        SELECT order_id, arg_min(label, rule_id) FILTER (rule_set = 'confirmation') AS confirmation,
            first(label ORDER BY place, rule_id) FILTER (rule_set = 'courier') AS courier
        FROM tag_lists, unnest(tags) WITH ORDINALITY AS entries(tag, place), lookup_rules rule
        WHERE rule_set IN ('confirmation', 'courier') AND {matches_rule("tag")}
        GROUP BY order_id
    ),
    tagged AS (
        SELECT order_id, tags, coalesce(confirmation, tags[1], 'No Tag') AS confirmation,
            coalesce(courier, 'Unknown') AS courier
        FROM tag_lists LEFT JOIN tag_labels USING (order_id)
    ),
    named_lines AS (
        SELECT * REPLACE (
            coalesce({label("sku", f"term = {trim_whitespace('sku')}")}, product) AS product, coalesce(quantity, 0) AS quantity
        ), coalesce(contains(sku, '+'), false) AS is_bundle
        FROM lines
    ),
    split_lines AS (
        SELECT order_id, place, 0 AS slot, sku, product, product_type, quantity,
            (quantity * unit_price)::DOUBLE AS item_total, is_bundle
        FROM named_lines WHERE NOT is_bundle
        UNION ALL
        SELECT order_id, place, slot, {tidied("piece")},
            coalesce({label("sku", f"term = {trim_whitespace('piece')}")}, product),
            product_type, 1, abs(quantity * unit_price)::DOUBLE / len(string_split(sku, '+')), true
        FROM named_lines, unnest(string_split(sku, '+')) WITH ORDINALITY AS pieces(piece, slot) WHERE is_bundle
    ),
    clean_lines AS (
        SELECT * EXCLUDE (place, slot),
            row_number() OVER (PARTITION BY order_id ORDER BY is_bundle, place, slot) AS position
        FROM split_lines
    ),
    line_lists AS (
        SELECT order_id, first(is_bundle ORDER BY position) AS is_bundle,
            any_value(product_type ORDER BY position) AS product_type,
            nullif(string_agg(coalesce(sku, ''), ', ' ORDER BY position), '') AS sku,
            nullif(string_agg(coalesce(product, ''), ', ' ORDER BY position), '') AS product,
            string_agg(quantity, ', ' ORDER BY position) AS quantity,
            string_agg({plain("printf('%.4f', item_total)")}, ', ' ORDER BY position) AS item_total
        FROM clean_lines GROUP BY order_id
    ),
    flat_orders AS (
        SELECT calendar.*, line_lists.* EXCLUDE (order_id), updated_at, discount_code, discount_amount, final_price,
            fulfillment_status, customer_name, {phone("phone")} AS phone, IF(city = 'Helwan', 'Cairo', city) AS city,
            carrier, confirmation, branch, payment, payment_status, source_name, awb
        FROM (SELECT order_id, updated_at FROM current_orders)
            JOIN headers USING (order_id) JOIN pricing USING (order_id) JOIN fulfilled USING (order_id)
            JOIN calendar USING (order_id) JOIN payments USING (order_id) JOIN tagged USING (order_id)
            JOIN line_lists USING (order_id)
    )
    {select_sql}
    """


HEADERS = _build_order_query("SELECT * FROM headers")
PRICING = _build_order_query("SELECT * FROM pricing")
FULFILLMENTS = _build_order_query("SELECT * FROM fulfilled")
CALENDAR = _build_order_query("SELECT * FROM calendar")
PAYMENTS = _build_order_query("SELECT * FROM payments")
TAGS = _build_order_query("SELECT * FROM tagged")
CLEAN_LINES = _build_order_query(
    "SELECT order_id, position, sku, product, product_type, quantity, item_total, is_bundle FROM clean_lines"
)
SNAPSHOT = _build_order_query(f"SELECT {columns(STORED_ORDERS)} FROM flat_orders")

FLAT_LINES = _build_order_query("""
SELECT order_id, row_number() OVER (PARTITION BY order_id ORDER BY place) AS position,
    created_at, updated_at, cancelled_at, fulfilled_at, headers.fulfillment_status, payment_status, gateway,
    discount_code, discount_amount, shipping_cost, headers.source_name, customer_name, phone, street, city, tags,
    awb, branch, carrier, sku, product, product_type, quantity, unit_price::DOUBLE AS unit_price
FROM current_orders JOIN headers USING (order_id) JOIN pricing USING (order_id) JOIN fulfilled USING (order_id)
    JOIN lines USING (order_id)
WHERE updated_at >= TIMESTAMP '2026-08-01'
""")

VALUE_DISTRIBUTIONS = _build_order_query("""
SELECT field, value, count(*) AS line_count, rank() OVER (PARTITION BY field ORDER BY count(*) DESC) AS place
FROM (SELECT fulfillment_status, payment_status, source_name FROM headers JOIN lines USING (order_id))
    UNPIVOT (value FOR field IN (fulfillment_status, payment_status, source_name))
GROUP BY field, value
""")

DISCOUNT_FIGURES = _build_order_query("""
SELECT grain, count(amount) AS row_count, count(*) FILTER (amount > 0) AS discounted,
    coalesce(sum(amount), 0)::DOUBLE AS total, sum(amount)::DOUBLE / row_count AS mean, max(amount)::DOUBLE AS maximum
FROM (VALUES ('order'), ('line')) grains(grain) LEFT JOIN (
    SELECT 'order' AS grain, discount_amount AS amount FROM charges
    UNION ALL
    SELECT 'line', discount_amount FROM charges JOIN lines USING (order_id)
) USING (grain)
GROUP BY grain
""")

ORDER_MIX = f"""
SELECT count(*) AS order_count, count(cancelled_at) AS cancelled,
    count(*) FILTER (lower(financial_status) = 'refunded') AS refunded,
    count(*) FILTER (source_name IN ('pos', 'shopify_pos')) AS pos, order_count - cancelled - refunded AS other
FROM {CURRENT_ORDERS}
"""

CHANGE_LOG = f"""
WITH states AS (
    SELECT DISTINCT ON (order_id, updated_at) order_id, updated_at, fulfillment_status, financial_status, total_price,
        coalesce(array_to_string(tags, '|'), '') AS tags
    FROM {VERSIONS} ORDER BY version_id DESC
)
SELECT order_id, updated_at, field, lag(new_value) OVER history AS old_value, new_value
FROM states UNPIVOT INCLUDE NULLS (new_value FOR field IN (fulfillment_status, financial_status, total_price, tags))
WINDOW history AS (PARTITION BY order_id, field ORDER BY updated_at)
QUALIFY row_number() OVER history > 1 AND old_value IS DISTINCT FROM new_value
"""


def build_orders_upsert_sql(batch_sql: str) -> str:
    return f"""
    WITH accepted AS (
        SELECT batch.*, IF(stored.order_id IS NULL, 'inserted', 'updated') AS action
        FROM ({batch_sql}) batch LEFT JOIN stored_orders stored ON batch.order_id = stored.order_id
        WHERE NOT coalesce(stored.updated_at > batch.updated_at, false)
    )
    SELECT *, 'kept' AS action FROM stored_orders ANTI JOIN accepted USING (order_id)
    UNION ALL BY NAME
    SELECT * FROM accepted
    """


_WATERMARK = "(SELECT max(updated_at) - INTERVAL 5 MINUTE FROM stored_orders)"

INCREMENTAL_ORDERS = f"""
SELECT *, {_WATERMARK} AS bookmark FROM ({build_orders_upsert_sql(f"SELECT * FROM ({SNAPSHOT}) WHERE updated_at >= {_WATERMARK}")})
"""

_PAGES = """(
    SELECT *, IF(http_status = 200 AND json_valid(body), body, NULL)::JSON AS document,
        coalesce(json_type(document) = 'OBJECT' AND coalesce(json_type(document, '$.errors'), 'NULL') = 'NULL', false)
            AS good,
        IF(good, json_extract(document, '$.data.orders.edges[*]'), NULL) AS edges,
        IF(good, json_extract_string(document, '$.data.orders.pageInfo.hasNextPage'), NULL) AS has_next_page
    FROM order_pages
)"""

POLL_AUDIT = f"""
SELECT poll_id, min(fetched_at) AS started_at, count(*) AS page_count, count(*) FILTER (NOT good) AS failed_pages,
    coalesce(sum(len(edges)), 0)::BIGINT AS order_count,
    bool_and(coalesce(page_no = place AND has_next_page = IF(place = pages, 'false', 'true'), false)) AS complete
FROM (
    SELECT *, row_number() OVER (PARTITION BY poll_id ORDER BY page_no) AS place,
        count(*) OVER (PARTITION BY poll_id) AS pages
    FROM {_PAGES}
)
GROUP BY poll_id
"""


def _text(path: str, json_column: str = "node") -> str:
    return f"json_extract_string({json_column}, '$.{path}')"


def _json_timestamp(path: str, json_column: str = "node") -> str:
    return f"try_cast({_text(path, json_column)} AS TIMESTAMP)"


def _parse_json_field(path: str, schema: object, json_column: str = "node") -> str:
    return f"from_json(json_extract({json_column}, '$.{path}'), '{json.dumps(schema)}')"


_ADDRESS = dict.fromkeys(
    ("name", "phone", "province", "address1", "address2"), "VARCHAR"
)

PAGE_VERSIONS = f"""(
    SELECT page_id, position, {_text("name")} AS order_name, {ORDER_ID} AS order_id,
        {_json_timestamp("createdAt")} AS created_at, {_json_timestamp("updatedAt")} AS updated_at, {_json_timestamp("cancelledAt")} AS cancelled_at,
        {_text("displayFulfillmentStatus")} AS fulfillment_status,
        {_text("displayFinancialStatus")} AS financial_status,
        {_text("sourceName")} AS source_name, {_parse_json_field("paymentGatewayNames", ["VARCHAR"])} AS gateways,
        {_parse_json_field("discountCodes", ["VARCHAR"])} AS discount_codes,
        IF(json_type(node, '$.tags') = 'VARCHAR',
            [{trim_whitespace("tag")} FOR tag IN string_split({_text("tags")}, ',') IF {trim_whitespace("tag")} != ''],
            {_parse_json_field("tags", ["VARCHAR"])}) AS tags,
        {_parse_json_field("shippingAddress", _ADDRESS)} AS shipping_address,
        {_parse_json_field("billingAddress", _ADDRESS)} AS billing_address,
        {_text("subtotalPriceSet.shopMoney.amount")} AS subtotal_price,
        {_text("totalPriceSet.shopMoney.amount")} AS total_price,
        {_text("totalShippingPriceSet.shopMoney.amount")} AS shipping_price,
        {_text("totalDiscountsSet.shopMoney.amount")} AS total_discounts,
        {_text("currentTotalDiscountsSet.shopMoney.amount")} AS current_discounts,
        [{{
            name: {_text("name", "item")}, title: {_text("title", "item")}, sku: {_text("sku", "item")},
            quantity: {_text("quantity", "item")}::BIGINT, current_quantity: {_text("currentQuantity", "item")}::BIGINT,
            unit_price: {_text("originalUnitPriceSet.shopMoney.amount", "item")},
            product_type: {_text("product.productType", "item")}
        }} FOR item IN json_extract(node, '$.lineItems.edges[*].node')] AS line_items,
        [{{
            created_at: {_json_timestamp("createdAt", "dispatch")}, location_id: {_text("location.id", "dispatch")},
            tracking: {_parse_json_field("trackingInfo", [{"number": "VARCHAR", "company": "VARCHAR"}], "dispatch")}
        }} FOR dispatch IN json_extract(node, '$.fulfillments[*]')] AS fulfillments
    FROM (SELECT page_id, json_extract(unnest(edges), '$.node') AS node, generate_subscripts(edges, 1) AS position
        FROM {_PAGES})
)"""

CURRENT_PAGE_ORDERS = f"""(
    SELECT DISTINCT ON (order_id) * FROM {PAGE_VERSIONS} WHERE order_id IS NOT NULL AND updated_at IS NOT NULL
    ORDER BY updated_at DESC, page_id DESC, position DESC
)"""

PAGE_ORDERS = f"""
SELECT page_id, position, order_name, created_at, updated_at, cancelled_at, financial_status, tags, total_price,
    shipping_address.phone AS phone, [item.sku FOR item IN line_items] AS skus,
    [entry.number FOR entry IN flatten([dispatch.tracking FOR dispatch IN fulfillments])] AS tracking_numbers
FROM {PAGE_VERSIONS} WHERE updated_at >= TIMESTAMP '2026-08-01'
"""

_PAGE_BATCH = _build_order_query(
    "SELECT * FROM flat_orders WHERE updated_at >= TIMESTAMP '2026-08-01'",
    CURRENT_PAGE_ORDERS,
)

ORDERS_FROM_PAGES = (
    f"SELECT * EXCLUDE (action) FROM ({build_orders_upsert_sql(_PAGE_BATCH)})"
)

ROWS_FROM_ALL_PAGES = _build_order_query(
    "FROM flat_orders JOIN (SELECT order_id, page_id FROM current_orders) USING (order_id)",
    CURRENT_PAGE_ORDERS,
)
