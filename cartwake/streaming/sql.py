"""DuckDB SQL for the expected contents of the streaming tables after all input has been processed."""

from cartwake.functions.sql import normalize_stored_key, tidied, trim_whitespace
from cartwake.plans.shipping.sql import ROUTED_ROWS, normalize_status_sql
from cartwake.plans.storefront.sql import (
    CURRENT_ORDERS,
    CURRENT_PAGE_ORDERS,
    ROWS_FROM_ALL_PAGES,
    SNAPSHOT,
    VERSIONS,
    build_orders_upsert_sql,
)

LIVE_ORDERS = f"SELECT flat.*, version_id FROM ({SNAPSHOT}) flat JOIN {CURRENT_ORDERS} USING (order_id)"

LIVE_PAGE_ORDERS = f"""
SELECT order_id, page_id, updated_at, cancelled_at, fulfillment_status, financial_status, total_price,
    len(line_items) AS line_count
FROM {CURRENT_PAGE_ORDERS}
"""

LIVE_STORED_ORDERS = (
    f"SELECT * EXCLUDE (action) FROM ({build_orders_upsert_sql(ROWS_FROM_ALL_PAGES)})"
)

HOURLY_ORDERS = f"""
SELECT date_trunc('hour', updated_at) AS hour_start, source_name, count(DISTINCT (order_id, updated_at)) AS updates,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT order_id) FILTER (cancelled_at IS NOT NULL) AS cancelled_orders
FROM {VERSIONS} GROUP BY ALL
"""

STATUS_BOARD = f"""
WITH last_rows AS (
    SELECT DISTINCT ON (parcel) *, count(*) OVER same_parcel AS sightings,
        count({tidied("problem_reason")}) OVER same_parcel > 0 AS had_problem
    FROM (SELECT *, {normalize_stored_key("awb")} AS parcel FROM {ROUTED_ROWS} WHERE parcel IS NOT NULL)
    WINDOW same_parcel AS (PARTITION BY parcel)
    ORDER BY file_id DESC, row_no DESC
)
SELECT parcel AS awb, carrier, file_id, {normalize_status_sql(trim_whitespace("status"))} AS status, sightings, had_problem
FROM last_rows
"""

TRACKING_MATCHES = f"""
WITH announced AS (
    SELECT order_id, {normalize_stored_key("entry.number")} AS awb, min(updated_at) AS announced_at
    FROM {VERSIONS}, unnest(fulfillments) dispatches(dispatch), unnest(dispatch.tracking) entries(entry)
    WHERE awb IS NOT NULL GROUP BY ALL
)
SELECT announced.*, count(file_id) AS carrier_reports, min(file_id) AS first_file_id
FROM announced LEFT JOIN carrier_rows ON announced.awb = {normalize_stored_key("carrier_rows.awb")}
GROUP BY ALL
"""
