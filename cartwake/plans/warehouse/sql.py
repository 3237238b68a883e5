"""Reference DuckDB SQL for the warehouse results under the default settings. Favors readability over performance."""

from cartwake.functions.sql import (
    collapsed,
    columns,
    string_agg_distinct,
    number,
    try_parse_timestamp,
    plain,
    parse_report_date,
    normalize_stored_key,
    tidied,
    select_sheet_rows,
    null_if_blank,
)
from cartwake.plans.storefront.sql import CURRENT_ORDERS
from cartwake.schemas import WAREHOUSE_ORDERS

_ORDER_ID = tidied("replace(source_document, '#', '')")
_NOT_GROUP_HEADER_FILTER = f"{collapsed('priority')} IS DISTINCT FROM 'Undefined (71)'"


def _build_select_list(build_expr, column_names: str) -> str:
    return ", ".join(f"{build_expr(name)} AS {name}" for name in column_names.split())


def _sales_key(column: str) -> str:
    return null_if_blank(f"ltrim({collapsed(column)}, '#')")


LATEST_EXPORTS = """
SELECT DISTINCT ON (folder, feed) folder, feed, file_id, file_name, modified_at,
    count(*) OVER (PARTITION BY folder, feed) AS candidates
FROM export_files JOIN (VALUES ('transfer', 'Transfer (stock.picking)'),
    ('sale', 'Sales Order (sale.order)')) feeds(feed, prefix)
    ON starts_with(file_name, prefix) AND ends_with(file_name, '.xlsx')
ORDER BY modified_at DESC, file_name DESC, file_id DESC
"""
_IS_LATEST_EXPORT = f"file_id IN (SELECT file_id FROM ({LATEST_EXPORTS}))"

_FORWARD_FILLED_COLUMNS = _build_select_list(
    lambda name: f"last_value({null_if_blank(name)} IGNORE NULLS) OVER (PARTITION BY file_id ORDER BY row_no)",
    "priority reference address source_location destination_location customer scheduled_date source_document",
)
FILLED_TRANSFERS = f"SELECT * REPLACE ({_FORWARD_FILLED_COLUMNS}) FROM transfer_lines WHERE {_NOT_GROUP_HEADER_FILTER}"

TRANSFER_PROFILES = f"""
SELECT file_id, count(*) AS row_count, count(*) - count({tidied("source_document")}) AS blank_orders,
    count(*) - count({tidied("product")}) AS blank_products,
    count(*) FILTER ({tidied("product")} = '[BWA] Bosta Delivery') AS fee_lines,
    count(DISTINCT coalesce({_ORDER_ID}, '')) AS distinct_orders
FROM transfer_lines GROUP BY file_id
"""

DUPLICATE_SALES = f"""
SELECT file_id, {_sales_key("order_reference")} AS order_key, count(*) AS occurrences,
    min(row_no) AS first_row, max(row_no) AS last_row, count(DISTINCT {collapsed("phone")}) AS phones
FROM erp_orders WHERE order_key IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

_LINE_TEXT_COLUMNS = "pricelist_item order_status price_excl_tax price_incl_tax"
_ORDER_TEXT_COLUMNS = (
    "payment_type customer city status priority address source_location batch_transfer order_count invoiced "
    "online_payment net_price"
)
_SCHEDULED_TIMESTAMP = try_parse_timestamp(
    "scheduled_date", r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", "%Y-%m-%d %H:%M:%S"
)


def _concat_distinct_by_seq(name: str) -> str:
    return string_agg_distinct(name, "seq")


CONSOLIDATED_ORDERS = f"""
WITH cells AS (
    SELECT {_ORDER_ID} AS order_id, row_number() OVER (ORDER BY file_id, row_no) AS seq, {tidied("reference")} AS awb,
        coalesce({_SCHEDULED_TIMESTAMP}, {parse_report_date("scheduled_date")}) AS scheduled_at,
        coalesce({number("quantity")}, 0) AS quantity, {_build_select_list(tidied, f"product {_LINE_TEXT_COLUMNS} {_ORDER_TEXT_COLUMNS}")}
    FROM transfer_lines WHERE {_IS_LATEST_EXPORT}
),
products AS (
    SELECT order_id, product, {plain("sum(quantity)")} AS quantity, {_build_select_list(_concat_distinct_by_seq, _LINE_TEXT_COLUMNS)}, min(seq) AS seq
    FROM cells GROUP BY order_id, product
),
line_half AS (SELECT order_id, {_build_select_list(_concat_distinct_by_seq, f"product quantity {_LINE_TEXT_COLUMNS}")} FROM products GROUP BY order_id),
order_half AS (
    SELECT order_id, IF(count(DISTINCT scheduled_at) = 1, min(scheduled_at), NULL) AS scheduled_at,
        {_build_select_list(_concat_distinct_by_seq, f"awb {_ORDER_TEXT_COLUMNS}")}
    FROM cells GROUP BY order_id
)
SELECT {columns(WAREHOUSE_ORDERS)}
FROM order_half JOIN line_half AS lines(line_order_id) ON order_id IS NOT DISTINCT FROM line_order_id
"""

MERGED_WAREHOUSE_ORDERS = f"""
WITH keyed AS (SELECT *, {normalize_stored_key("order_id")} AS table_key FROM ({CONSOLIDATED_ORDERS})),
winners AS (
    SELECT DISTINCT ON (table_key) * FROM keyed WHERE table_key IS NOT NULL
    ORDER BY scheduled_at DESC NULLS LAST, order_id DESC
),
batch AS (SELECT * EXCLUDE (table_key) REPLACE (table_key AS order_id) FROM winners)
SELECT * FROM warehouse_orders ANTI JOIN batch USING (order_id) UNION ALL BY NAME SELECT * FROM batch
"""

PRODUCT_TOTALS = f"""
WITH cells AS (
    SELECT {_ORDER_ID} AS order_id, row_number() OVER (ORDER BY file_id, row_no) AS seq,
        coalesce({number("quantity")}, 0) AS quantity, {_build_select_list(tidied, "product price_incl_tax")}
    FROM ({FILLED_TRANSFERS}) WHERE {_IS_LATEST_EXPORT}
)
SELECT order_id, product, rank() OVER (PARTITION BY order_id ORDER BY min(seq)) AS position,
    sum(quantity)::DOUBLE AS quantity, count(*) AS line_count, {_build_select_list(_concat_distinct_by_seq, "price_incl_tax")}
FROM cells GROUP BY order_id, product
"""

_REVIEW_LIST_COLUMNS = "product quantity price_excl_tax price_incl_tax net_price"
_REVIEW_FIRST_VALUE_COLUMNS = (
    "priority reference address source_location destination_location scheduled_date online_payment customer "
    "order_count customer_street"
)

REVIEW = rf"""
WITH cells AS (
    SELECT file_id, row_no, {_build_select_list(collapsed, f"source_document {_REVIEW_LIST_COLUMNS} {_REVIEW_FIRST_VALUE_COLUMNS}")}
    FROM ({FILLED_TRANSFERS}) WHERE {_IS_LATEST_EXPORT}
),
documents AS (
    SELECT source_document, {_build_select_list(lambda name: f"any_value({name} ORDER BY file_id, row_no)", _REVIEW_FIRST_VALUE_COLUMNS)},
        {_build_select_list(lambda name: string_agg_distinct(name, "file_id, row_no", "chr(10)"), _REVIEW_LIST_COLUMNS)}
    FROM cells GROUP BY source_document
),
sales AS (
    SELECT {_sales_key("order_reference")} AS order_key, list({collapsed("phone")} ORDER BY file_id, row_no) AS phones
    FROM erp_orders WHERE {_IS_LATEST_EXPORT} GROUP BY 1
),
marks AS (
    SELECT {collapsed("entry")} AS source_document,
        any_value({collapsed("note")} ORDER BY note_id) AS revision_completed
    FROM report_notes WHERE sheet = 'review' GROUP BY 1
)
SELECT source_document, priority, reference, address, source_location, destination_location, scheduled_date,
    online_payment, customer, product, quantity, price_excl_tax, price_incl_tax, net_price, order_count,
    customer_street, list_any_value(phones) AS phone,
    IF(regexp_full_match(replace(phones[1], '+', ''), '20\p{{Nd}}{{10}}'), 'Valid', 'Invalid') AS phone_validation,
    revision_completed
FROM documents LEFT JOIN marks USING (source_document) LEFT JOIN sales ON order_key = {_sales_key("source_document")}
"""

PICK_LIST = f"""
SELECT grouping(name) = 1 AS is_total, coalesce(name, 'Total') AS product,
    coalesce(sum({number("quantity")}), 0)::DOUBLE AS quantity
FROM (SELECT {collapsed("product")} AS name, quantity FROM transfer_lines WHERE {_IS_LATEST_EXPORT} AND {_NOT_GROUP_HEADER_FILTER})
WHERE name != '[BWA] Bosta Delivery'
GROUP BY ROLLUP (name)
"""

PICK_SHEET = f"""
SELECT note_id, product, quantity, note
FROM (SELECT note_id, {collapsed("entry")} AS product, note FROM report_notes WHERE sheet = 'pick')
    FULL JOIN (SELECT DISTINCT ON (product) * FROM ({PICK_LIST}) ORDER BY is_total DESC) USING (product)
"""

REFRESHED_PICK_GRIDS = f"""
WITH figures AS (
    SELECT DISTINCT ON (product) grouping(name) = 1 AS is_total, coalesce(name, 'Total') AS product,
        {plain("coalesce(sum(units), 0)")} AS figure, min([file_id, row_no]) AS first_line
    FROM (
        SELECT file_id, row_no, {collapsed("product")} AS name, {number("quantity")} AS units
        FROM transfer_lines WHERE {_IS_LATEST_EXPORT} AND {_NOT_GROUP_HEADER_FILTER}
    )
    WHERE name != '[BWA] Bosta Delivery' GROUP BY ROLLUP (name) ORDER BY is_total DESC
),
typed AS (SELECT *, {collapsed("cells[1]")} AS product FROM published_sheets WHERE sheet = 'pick'),
sheets AS (
    SELECT file_id, sheet_no, max(row_no) AS last_row, min(cells) FILTER (row_no = 1) AS top FROM typed GROUP BY ALL
),
refreshed AS (
    SELECT file_id, sheet_no, 1::BIGINT AS row_no, list_concat(['Product', 'Qty'], top[3:]) AS cells FROM sheets
    UNION ALL
    SELECT file_id, sheet_no, row_no, list_concat([cells[1], figure], cells[3:])
    FROM typed LEFT JOIN figures USING (product) WHERE row_no > 1
    UNION ALL
    SELECT file_id, sheet_no,
        last_row + row_number() OVER (PARTITION BY file_id, sheet_no ORDER BY is_total, first_line), [product, figure]
    FROM (FROM sheets, figures) ANTI JOIN (FROM typed WHERE row_no > 1) USING (file_id, sheet_no, product)
)
SELECT file_id, sheet_no, row_no,
    [coalesce(cell, '') FOR cell IN cells[:list_max([IF(cell != '', place, 0) FOR cell, place IN cells])]] AS cells
FROM refreshed
"""

PICKING_DIFFERENCES = rf"""
WITH asked AS (
    SELECT order_id, upper({tidied("piece")}) AS sku, sum(coalesce(item.current_quantity, item.quantity, 0)) AS units
    FROM {CURRENT_ORDERS}, unnest(line_items) items(item), unnest(string_split(item.sku, '+')) pieces(piece)
    WHERE sku IS NOT NULL GROUP BY ALL
),
taken AS (
    SELECT order_id, upper({tidied(r"regexp_extract(product, '(?s)^\[(.*?)\]', 1)")}) AS sku, sum(quantity) AS units
    FROM ({PRODUCT_TOTALS}) WHERE product != '[BWA] Bosta Delivery' AND sku IS NOT NULL GROUP BY ALL
)
SELECT order_id, sku, coalesce(asked.units, 0)::DOUBLE AS ordered, coalesce(taken.units, 0) AS picked,
    picked - ordered AS difference
FROM asked FULL JOIN taken USING (order_id, sku)
WHERE ordered != picked AND order_id IN (SELECT order_id FROM asked INTERSECT SELECT order_id FROM taken)
"""

ORDER_CONFLICTS = f"""
SELECT order_id, field, count(DISTINCT value) AS distinct_values, min(value) AS lowest, max(value) AS highest
FROM (
    SELECT {_ORDER_ID} AS order_id, {tidied("reference")} AS awb,
        coalesce({_SCHEDULED_TIMESTAMP}, {parse_report_date("scheduled_date")})::VARCHAR AS scheduled_at
    FROM transfer_lines WHERE {_IS_LATEST_EXPORT} AND order_id IS NOT NULL
) UNPIVOT (value FOR field IN (awb, scheduled_at))
GROUP BY order_id, field HAVING distinct_values > 1
"""

SHEET_NOTES = f"""
WITH notes AS (
    FROM {select_sheet_rows("review", ["entry", "note"])}
    UNION ALL BY NAME
    SELECT *, cells[1] AS entry, cells[2] AS quantity, cells[3] AS note,
        cells[4:list_max([IF(cell != '', place, 0) FOR cell, place IN cells])] AS further
    FROM published_sheets WHERE sheet = 'pick' AND row_no > 1
)
SELECT file_id, sheet_no, row_no, row_number() OVER (ORDER BY file_id, sheet_no, row_no) AS note_id, sheet,
    {_build_select_list(lambda name: f"nullif({name}, '')", "entry quantity note")},
    IF(len(further) > 0, [nullif(cell, '') FOR cell IN further], NULL) AS more_notes
FROM notes WHERE array_to_string(cells, '') != ''
"""
